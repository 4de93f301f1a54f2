"""Pack documents into training windows that all have the same mixture of sources.

Each source's documents form a queue of tokens. Deficit round-robin (Shreedhar and Varghese, 1995)
visits the queues in cycles: each queue is credited with its share of a window, emits as many whole
tokens as its credit allows, and carries the remainder forward as its deficit. The number of tokens
emitted after any cycle has a closed form, so a task can compute the deficits from its documents'
queue offsets alone. The distributed output is therefore identical to that of a sequential packer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit, posexplode, rpad

from tillhouse.functions.measures import total
from tillhouse.llm.arrays import (
    split_batches_by_bytes,
    array_literal,
    concat_ranges,
    broadcast_model,
    materialize_in_small_batches,
)
from tillhouse.llm.tokens import Encoder
from tillhouse.operators.grouping import aggregate
from tillhouse.operators.running import add_running_totals

WINDOW = 2048
# With more queues than this, each would emit only a few tokens per cycle.
MAX_DEDICATED_QUEUES = 256


class DeficitRoundRobin:
    """Deficit round-robin schedule for queues of `totals` tokens, at `quantum` tokens per cycle."""

    def __init__(
        self, totals: Sequence[int], weights: Sequence[float], quantum: int
    ) -> None:
        # Credits use exact fixed-point arithmetic, with as much precision as 64-bit products allow.
        self.bits = (62 - quantum.bit_length()) // 2
        total_weight = sum(map(Fraction, weights))
        cycle_credits = [
            math.ceil(Fraction(w) / total_weight * (quantum << self.bits))
            for w in weights
        ]
        self.earned = np.array(cycle_credits, np.int64)
        self._totals = np.array(totals, np.int64)
        self._lifetimes = self._cycle_of(np.arange(len(totals)), self._totals - 1) + 1

    def _sent(self, queue: np.ndarray | int, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after `cycles` cycles."""
        cycles = np.minimum(cycles, self._lifetimes[queue])
        credit = self.earned[queue]
        low = cycles & ((1 << self.bits) - 1)
        emitted = (cycles >> self.bits) * credit + (low * credit >> self.bits)
        return np.minimum(emitted, self._totals[queue])

    def _cycle_of(self, queue: np.ndarray, token_index: np.ndarray) -> np.ndarray:
        """Return the cycle in which a queue emits the token at `token_index` (both zero-based)."""
        high, low = np.divmod(token_index + 1, self.earned[queue])
        return (high << self.bits) + ((low << self.bits) - 1) // self.earned[queue]

    def pieces(
        self, queue: np.ndarray, doc_start: np.ndarray, length: np.ndarray, window: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split documents that begin at offset `doc_start` of their `queue` into scheduled pieces.

        Returns each piece's document index, offset in the document and position in the output stream.
        """
        # A queue emits at least `step` tokens per turn, so probing at that stride covers every turn.
        step = np.maximum(self.earned[queue] >> self.bits, 1)
        num_probes = length // step + 2
        doc = np.repeat(np.arange(len(queue)), num_probes)
        offsets = np.minimum(
            concat_ranges(np.zeros_like(num_probes), num_probes) * step[doc],
            length[doc] - 1,
        )
        cycle = self._cycle_of(queue[doc], doc_start[doc] + offsets)
        is_new = _run_start_mask(doc) | _run_start_mask(cycle)
        doc, cycle = doc[is_new], cycle[is_new]

        queue, doc_start, doc_end = (
            queue[doc],
            doc_start[doc],
            (doc_start + length)[doc],
        )
        emitted = self._sent(queue, cycle)
        begin, end = np.maximum(emitted, doc_start), np.minimum(
            self._sent(queue, cycle + 1), doc_end
        )
        turn_start = sum(
            self._sent(other, cycle + (other < queue))
            for other in range(len(self.earned))
        )
        shift = turn_start - emitted

        first_window = (begin + shift) // window
        num_windows = (end - 1 + shift) // window - first_window + 1
        doc, doc_start, begin, shift = (
            np.repeat(x, num_windows) for x in (doc, doc_start, begin, shift)
        )
        position = np.maximum(
            concat_ranges(first_window, num_windows) * window, begin + shift
        )
        # Merge consecutive turns into one piece if no other queue emits tokens between them.
        is_new = (
            _run_start_mask(doc)
            | _run_start_mask(shift)
            | _run_start_mask(position // window)
        )
        return doc[is_new], (position - shift - doc_start)[is_new], position[is_new]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.r_[True, values[1:] != values[:-1]]


def _as_binary(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of `ids`, split at the indices in `starts`."""
    offsets = (np.r_[starts, len(ids)] * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _tokenize(
    docs: DataFrame, encoder: Encoder, end_id: int, token_dtype: str
) -> DataFrame:
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            ids, ends = broadcast_encoder.value.encode(batch["text"])
            ids = np.insert(ids.astype(token_dtype), ends, end_id)
            lengths = np.diff(ends, prepend=0) + 1
            yield (
                batch.drop_columns("text")
                .append_column("doc_tokens", pa.array(lengths))
                .append_column("ids", _as_binary(ids, np.cumsum(lengths) - lengths))
            )

    texts = docs.selectExpr(
        "bigint(doc_id)",
        "string(source)",
        "make_valid_utf8(coalesce(text, '')) AS text",
    )
    return texts.mapInArrow(
        encode, "doc_id bigint, source string, doc_tokens bigint, ids binary"
    )


def _build_queues(
    tokenized: DataFrame, weights: Mapping[str | None, float] | None, own_queues: int
) -> tuple[list[str | None], list[int], list[float]]:
    """Return the sources with a dedicated queue, and each queue's token count and weight.

    Any remaining sources share one additional queue, which comes last.
    """
    limit = own_queues if weights is None else len(weights) + 1
    token_counts = aggregate(tokenized, ["source"], tokens="sum(doc_tokens)")
    top_sources = dict(
        token_counts.orderBy(desc("tokens"), "source").limit(limit).collect()
    )
    sources = sorted(top_sources, key=lambda source: (source is not None, source))
    totals = [top_sources[source] for source in sources]
    if weights is not None:
        if unweighted := [
            source for source in sources if not weights.get(source, 0) > 0
        ]:
            raise ValueError(f"Every source needs a positive weight: {unweighted}")
        return sources, totals, [weights[source] for source in sources]
    if len(sources) == limit:
        if remaining_tokens := tokenized.selectExpr(total("doc_tokens")).first()[
            0
        ] - sum(totals):
            totals.append(remaining_tokens)
    return sources, totals, totals


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    weights: Mapping[str | None, float] | None = None,
    windows_per_cycle: int = 1,
    own_queues: int = MAX_DEDICATED_QUEUES,
) -> DataFrame:
    """Tokenize (doc_id, source, text) rows, append `end_id` to each, and pack them into windows.

    Returns one row per piece: `doc_id`, `source`, `doc_tokens`, `start` in the document, `length`,
    `sequence_id`, `offset` in the sequence, and `ids` as little-endian unsigned 32-bit integers.
    Every token belongs to exactly one piece, and every window except the last is full.

    `weights` maps each source to a positive target share, which defaults to its share of all
    tokens. When a source is exhausted, its share is redistributed proportionally. Increasing
    `windows_per_cycle` produces longer pieces, and the mixture then holds over that many windows.
    Queues are ordered by id regardless of partitioning, and large sources are spread across
    tasks. Without `weights`, sources beyond the `own_queues` largest share a single queue, which
    gets their combined share of every window.

    Null or empty text yields only `end_id`, and long text spans multiple windows. A null source is
    treated as its own source, and null ids sort last. Duplicate rows are all packed, with ties on
    id broken by a hash. Other columns are ignored, and empty input returns no rows.
    """
    encoder = Encoder(tokenizer_path)
    token_dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
    tokenized = materialize_in_small_batches(
        _tokenize(docs, encoder, end_id, token_dtype).selectExpr(
            "*", "xxhash64(ids) AS digest", "monotonically_increasing_id() AS serial"
        )
    )
    sources, totals, queue_weights = _build_queues(tokenized, weights, own_queues)
    schedule = DeficitRoundRobin(totals, queue_weights, window * windows_per_cycle)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids"):
            lengths = batch["doc_tokens"].to_numpy()
            queue = batch["queue"].to_numpy()
            doc_start = batch["queued"].to_numpy() - lengths
            doc, start, position = schedule.pieces(queue, doc_start, lengths, window)
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), token_dtype).astype(
                "<u4"
            )
            split_offsets = (np.cumsum(lengths) - lengths)[doc] + start
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(doc)
                        for name in ("doc_id", "source", "doc_tokens")
                    },
                    "start": start,
                    "length": np.diff(split_offsets, append=len(ids)),
                    "sequence_id": position // window,
                    "offset": position % window,
                    "ids": _as_binary(ids, split_offsets),
                }
            )

    queue_lookup = docs.sparkSession.range(1).select(
        posexplode(array_literal(sources, "string")).alias("queue", "owner")
    )
    assignments = (
        tokenized.join(broadcast(queue_lookup), expr("source <=> owner"), "left")
        .select("serial", "queue", "doc_id", "digest", "doc_tokens")
        .fillna({"queue": len(sources)})
    )
    running_totals = add_running_totals(
        assignments, ["queue"], ["doc_id", "digest"], queued="doc_tokens"
    )
    return tokenized.join(
        running_totals.select("serial", "queue", "queued"), "serial"
    ).mapInArrow(
        split_into_pieces,
        "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint,"
        " sequence_id bigint, offset bigint, ids binary",
    )


def assemble_windows(pieces: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Return each sequence's padded `ids`, count of non-padding `tokens` and piece `offsets`."""
    sequences = aggregate(
        pieces,
        ["sequence_id"],
        tokens="sum(length)",
        pieces="sort_array(collect_list(struct(offset, ids)))",
    )
    concatenated_ids = expr(
        "aggregate(pieces.ids, binary(''), (done, ids) -> concat(done, ids))"
    )
    padded_ids = rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "tokens", offsets, padded_ids.alias("ids"))
