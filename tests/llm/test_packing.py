from __future__ import annotations

import os
import random
from collections import Counter, deque

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import rows_of
from tests.llm.corpus import documents, random_text
from tillhouse.llm import packing, tokens


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_round_robin(queues, quanta, token_cost):
    """Interleave the queues using the standard sequential deficit round-robin algorithm."""
    queues, deficits, stream = list(map(deque, queues)), [0] * len(queues), []
    while any(queues):
        for queue_id, queue in enumerate(queues):
            deficits[queue_id] += quanta[queue_id]
            while queue and deficits[queue_id] >= token_cost:
                deficits[queue_id] -= token_cost
                stream.append(queue.popleft())
    return stream


@pytest.mark.parametrize("seed", range(20))
def test_closed_form_matches_sequential_deficit_round_robin(seed):
    rng = random.Random(seed)
    sizes = [[rng.randint(1, 90) for _ in range(rng.randint(1, 9))] for _ in range(4)]
    docs = [
        (q, sum(doc_sizes[:n]), size)
        for q, doc_sizes in enumerate(sizes)
        for n, size in enumerate(doc_sizes)
    ]
    weights = [rng.choice([0.01, 1, 2.5, 7]) for _ in sizes]
    schedule = packing.DeficitRoundRobin(
        list(map(sum, sizes)), weights, rng.choice([16, 48])
    )
    queues = [
        [
            (doc, n)
            for doc, (q, _, size) in enumerate(docs)
            if q == queue_id
            for n in range(size)
        ]
        for queue_id in range(4)
    ]
    stream = reference_round_robin(queues, schedule.earned.tolist(), 2**schedule.bits)
    expected = [
        (doc, n, position)
        for position, (doc, n) in enumerate(stream)
        if position % 16 == 0 or stream[position - 1] != (doc, n - 1)
    ]
    assert list(zip(*schedule.pieces(*np.array(docs).T, 16))) == sorted(expected)


def test_positions_are_exact_at_100_trillion_tokens():
    totals = [7 * 10**13, 3 * 10**13]
    last_tokens = np.array([0, 1]), np.array(totals) - 1, np.array([1, 1])
    _, _, positions = packing.DeficitRoundRobin(totals, totals, 2048).pieces(
        *last_tokens, 2048
    )
    assert positions.max() == 10**14 - 1


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 40)
    rng = random.Random(8)
    encoder = tokens.Encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *" \n\t\x0b\xa0\x1ć\x00'.!1",
        *"It s 'll İ ΟΣ 饺 😀 e <|endoftext|>".split(),
    ]
    for _ in range(40):
        fragments.append(chr(rng.randrange(0x500)))
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(12)
        ]
        ids, end_offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
        ] == expected


def test_edge_case_documents_round_trip_through_full_windows(spark):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (3, random_text(20_000, 1), "a"),
        (None, "no id", "b"),
    ]
    rows += [(5, "twice", "b")] * 2 + [
        (n, random_text(n, n), "bc"[n % 2]) for n in range(10, 60)
    ]
    pieces = packing.pack_documents(
        documents(spark, rows), get_tokenizer_path(), end_id=1, window=64
    )
    windows = sorted(packing.assemble_windows(pieces, pad_id=9, window=64).collect())
    assert [w.sequence_id for w in windows] == list(range(len(windows)))
    assert {w.tokens for w in windows[:-1]} == {64}
    token_matrix = np.array([np.frombuffer(w.ids, "<u4") for w in windows])
    assert (token_matrix[-1, windows[-1].tokens :] == 9).all()

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoded = [
        (n, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for n, text, _ in rows
    ]
    assert Counter(
        (p.doc_id, p.doc_tokens, p.start + n, token_matrix[p.sequence_id, p.offset + n])
        for p in pieces.collect()
        for n in range(p.length)
    ) == Counter(
        (doc, len(ids), n, token_id)
        for doc, ids in encoded
        for n, token_id in enumerate(ids)
    )


def test_windows_match_target_mixture_regardless_of_partitioning(spark):
    docs = documents(spark, [(n, "word " * 49, "ab"[n % 2]) for n in range(60)])
    coalesced, repartitioned = (
        packing.pack_documents(
            df, get_tokenizer_path(), 1, window=100, weights={"a": 3, "b": 1}
        )
        for df in (docs.coalesce(1), docs.repartition(7))
    )
    assert rows_of(coalesced) == rows_of(repartitioned)
    mixture = rows_of(
        coalesced.groupBy("sequence_id").pivot("source", ["a", "b"]).sum("length")
    )
    assert [row[1:] for row in mixture] == [(75, 25)] * 20 + [(None, 100)] * 10
    with pytest.raises(ValueError, match="positive weight"):
        packing.pack_documents(docs, get_tokenizer_path(), 1, weights={"a": 1})


def test_long_tail_sources_share_one_queue_without_data_loss(spark):
    rows = [(n, "word " * 24, f"site{n}" if n % 4 == 0 else "large") for n in range(80)]
    pieces = packing.pack_documents(
        documents(spark, rows), get_tokenizer_path(), 1, window=100, own_queues=1
    )
    assert rows_of(pieces, "doc_id", "length", "source") == [
        (n, 25, source) for n, _, source in rows
    ]
    tail_positions = rows_of(
        pieces.filter("source != 'large'"), "sequence_id", "offset"
    )
    assert tail_positions == [(window, 75) for window in range(20)]


def test_empty_input(spark):
    assert packing.pack_documents(
        documents(spark, []), get_tokenizer_path(), 1
    ).isEmpty()
