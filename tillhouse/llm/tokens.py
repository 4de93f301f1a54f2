"""Encode full texts as token IDs using a `tokenizers` vocabulary file."""

from __future__ import annotations

import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.arrays import concat_ranges

# Number of words retained in each of a worker's token ID caches.
REMEMBERED_WORDS = 400_000

_WORDS_PER_CALL = 1_000
_SPACING_PROBE = " It's  12 o'clock.\n\tÉté,\r\n(again) \x0b\x0c! ? end "
# The Latin, Greek and Cyrillic letters, none of which is a combining character.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]

# Concatenated token IDs for a batch of strings, and the token count of each string.
Encoded = tuple[np.ndarray, np.ndarray]


def _take(ids: np.ndarray, lengths: np.ndarray, indices: np.ndarray) -> Encoded:
    starts = np.cumsum(lengths) - lengths
    return ids[concat_ranges(starts[indices], lengths[indices])], lengths[indices]


def _as_list(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


class _WordCache:
    """Cache of token IDs for previously encoded words."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int32)

    def recall(
        self, words: pa.Array, encode: Callable[[list[str]], Encoded]
    ) -> Encoded:
        """Return token IDs and counts for `words`, calling `encode` only on cache misses."""
        if len(self._words) > REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words = self._words[:REMEMBERED_WORDS]
            self._lengths = self._lengths[:REMEMBERED_WORDS]
            self._ids = self._ids[: self._lengths.sum()]
        distinct = words.dictionary_encode()
        # Build the hash table from this batch's words, which is cheaper than from the whole cache.
        batch_indices = (
            pc.index_in(self._words, distinct.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = distinct.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))

        chunks = (
            misses[n : n + _WORDS_PER_CALL]
            for n in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids, lengths = zip(
            (self._ids, self._lengths), *map(encode, map(_as_list, chunks))
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(
            lengths, dtype=np.int32
        )
        return _take(
            self._ids, self._lengths, cache_indices[distinct.indices.to_numpy()]
        )


class Encoder:
    """Encode text to the tokenizer's exact IDs, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a word's encoding is independent of context, so each
    distinct word is encoded once and texts are assembled by array lookups. If the model also has an
    end-of-word suffix, words of plain letters take a fast path: they are lowercased, split from
    trailing punctuation and passed directly to the model, avoiding most tokenizer overhead. Each
    letter and punctuation mark is tested up front and used on this path only if the IDs match.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._drops_spacing = self._can_cut(_SPACING_PROBE, _SPACING_PROBE.split())
        self._plain_words = _WordCache()
        self._other_words = _WordCache()

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._letters = self._marks = ""
        if suffix and not any(token[0].isalpha() for token in added):
            tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
            self._ends_word = np.array([token.endswith(suffix) for token in tokens])
            self._letters = "".join(filter(self._is_plain, _LETTERS))
            self._marks = "".join(
                m for m in string.punctuation if self._can_cut(f"a{m}", ["a", m])
            )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _can_cut(self, text: str, pieces: list[str]) -> bool:
        return self._ids_of(text) == list(
            chain.from_iterable(map(self._ids_of, pieces))
        )

    def _is_plain(self, letter: str) -> bool:
        word = f"{letter}a{letter}"
        return self._encode_plain([pc.utf8_lower(word).as_py()])[
            0
        ].tolist() == self._ids_of(word)

    def _encode_plain(self, words: list[str]) -> Encoded:
        tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)])[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _encode_other(self, words: list[str]) -> Encoded:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
        return np.array(encoded.ids, np.uint32), lengths

    def _encode_distinct(self, words: pa.Array) -> Encoded:
        """Encode each word as a plain prefix and punctuation suffix, or whole as a fallback."""
        prefixes, suffixes = pc.ascii_rtrim(words, self._marks), pc.utf8_ltrim(
            words, self._letters
        )
        word_len, prefix_len, suffix_len = (
            pc.binary_length(part).to_numpy() for part in (words, prefixes, suffixes)
        )
        is_plain = (prefix_len > 0) & (prefix_len + suffix_len == word_len)
        lengths = np.zeros((2, len(words)), np.int32)
        prefixes, suffixes = pc.utf8_lower(prefixes.filter(is_plain)), pc.if_else(
            is_plain, suffixes, words
        )
        prefix_ids, lengths[0, is_plain] = self._plain_words.recall(
            prefixes, self._encode_plain
        )
        suffix_ids, lengths[1] = self._other_words.recall(suffixes, self._encode_other)
        interleaved = np.arange(lengths.size).reshape(2, -1).T.ravel()
        return _take(np.r_[prefix_ids, suffix_ids], lengths.ravel(), interleaved)[
            0
        ], sum(lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the end offset of each text."""
        if not self._drops_spacing:
            ids_per_text = [
                np.array(self._ids_of(text), np.uint32) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), np.cumsum(
                [len(ids) for ids in ids_per_text]
            )
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids, lengths = _take(
            *self._encode_distinct(words.dictionary), words.indices.to_numpy()
        )
        return ids, np.r_[0, np.cumsum(lengths)][word_lists.offsets.to_numpy()[1:]]
