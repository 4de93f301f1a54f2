"""Split CSV files that are too large for one task into parts that can be parsed independently.

Whether a line break ends a record depends on every quote before it, so each block of lines is first
scanned from both possible initial states: inside and outside quotes. Combining a file's scans in
order gives the actual record boundaries. Each part between two boundaries gets a copy of the header
and is then parsed by the same expressions as any other file. File content is not shuffled.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from tillhouse.operators.grouping import aggregate, over
from tillhouse.scratch import checkpoint
from tillhouse.sources import csv_files
from tillhouse.sources.tree_files import FileTree, flat_map_rows

_RECORD = re.compile(csv_files.RECORD_PATTERN.encode())
_QUOTED = re.compile(csv_files.QUOTED_PATTERN.encode())
# A quoted field, or a quote that does not open one.
_RESOLVED_QUOTE_PATTERN = rf'(?<![^,\n]){csv_files.QUOTED_PATTERN}|(?<=[^,\n])"'
_UP_TO_OPEN_QUOTE = re.compile(rf'(?:[^"]++|{_RESOLVED_QUOTE_PATTERN})*+"'.encode())
_FIRST_RECORD_END = re.compile(rf'(?:[^"\n]++|{_RESOLVED_QUOTE_PATTERN})*+\n'.encode())

_FILE_SCHEMA = "file_path string, arrived_at timestamp_ntz, byte_count bigint"
_FILE_COLUMNS = ["file_path", "arrived_at", "byte_count"]


class _QuoteScan(NamedTuple):
    """Quote state transitions for a block of complete lines, from both possible initial states."""

    start: int
    is_utf8: bool
    # Whether the block ends inside quotes when it starts outside or inside them, respectively.
    opens: bool
    stays_open: bool
    # When starting inside quotes: whether that field ends in this block, and the next record's offset.
    closes: bool
    resumes: int | None

    @classmethod
    def of(cls, block: bytes, start: int) -> _QuoteScan:
        quote_prefixed = b'"' + block
        record_match = _FIRST_RECORD_END.match(quote_prefixed)
        return cls(
            start,
            is_utf8=block.isascii() or block.decode(errors="ignore").encode() == block,
            opens=bool(_UP_TO_OPEN_QUOTE.match(block)),
            stays_open=bool(_UP_TO_OPEN_QUOTE.match(quote_prefixed)),
            closes=bool(_QUOTED.match(quote_prefixed)),
            resumes=start + record_match.end() - 1 if record_match else None,
        )


def _find_line_start(file: BinaryIO, offset: int) -> int:
    """Return the byte offset of the first line that starts at or after `offset`."""
    if offset == 0:
        return 0
    file.seek(offset - 1)
    return offset - 1 + len(file.readline())


def _read(file: BinaryIO, start: int, end: int) -> bytes:
    file.seek(start)
    return file.read(end - start)


def _scan_block(tree: FileTree, path: str, *details: object) -> Iterator[tuple]:
    *details, split_start, split_end = details
    with tree.open(path) as file:
        start = _find_line_start(file, split_start)
        block = _read(file, start, _find_line_start(file, split_end))
    if block:
        yield path, *details, _QuoteScan.of(block, start), False
    if start == 0 and block.startswith(codecs.BOM_UTF8):
        # Whether these bytes are a BOM or Latin-1 text can only be determined from the whole file.
        yield path, *details, _QuoteScan.of(block[3:], 3), True


def _find_record_boundaries(*file: object) -> Iterator[tuple]:
    *file, raw_scans, scan_after_bom = file
    scans = [_QuoteScan(**scan) for scan in raw_scans]
    is_utf8 = all(scan.is_utf8 for scan in scans)
    if is_utf8 and scan_after_bom:
        scans[0] = _QuoteScan(**scan_after_bom)
    last_closing_index = max(
        (n for n, scan in enumerate(scans) if scan.closes), default=-1
    )
    boundaries, in_quotes = {file[-1]}, False
    for index, scan in enumerate(scans):
        # Treat an unterminated quote as literal text.
        in_quotes = in_quotes and index <= last_closing_index
        boundaries.add(scan.resumes if in_quotes else scan.start)
        in_quotes = scan.stays_open if in_quotes else scan.opens
    for start, end in pairwise(sorted(boundaries - {None})):
        yield *file, is_utf8, start, end


def _count_records(tree: FileTree, path: str, *part: object) -> Iterator[tuple]:
    with tree.open(path) as file:
        records = _RECORD.findall(_read(file, *part[-2:]))
    yield path, *part, len(records), records[0] if records else None


def _load_part(tree: FileTree, path: str, *part: object) -> Iterator[tuple]:
    *details, is_utf8, start, end, header = part
    with tree.open(path) as file:
        content = (header + b"\r\n" if header else b"") + _read(file, start, end)
    yield path, *details, is_utf8, content.decode("utf-8" if is_utf8 else "latin-1")


def read_in_parts(
    tree: FileTree, files_df: DataFrame, part_bytes: int, num_partitions: int
) -> DataFrame:
    """Decode files like `csv_files.decode`, but return one row per part of about `part_bytes` bytes."""
    blocks_df = files_df.selectExpr(
        *_FILE_COLUMNS, f"explode(sequence(0, byte_count - 1, {part_bytes})) AS first"
    ).selectExpr("*", f"least(first + {part_bytes}, byte_count) AS last")
    block_scans_df = flat_map_rows(
        blocks_df.repartition(num_partitions, "file_path", "first"),
        partial(_scan_block, tree),
        f"{_FILE_SCHEMA}, survey struct<start bigint, is_utf8 boolean, opens boolean, stays_open boolean,"
        " closes boolean, resumes bigint>, after_mark boolean",
    )
    file_scans_df = aggregate(
        block_scans_df,
        _FILE_COLUMNS,
        surveys="sort_array(collect_list(IF(after_mark, NULL, survey)))",
        after_mark="max(IF(after_mark, survey, NULL))",
    )
    part_schema = f"{_FILE_SCHEMA}, is_utf8 boolean, start bigint, end bigint"
    parts_df = flat_map_rows(
        file_scans_df, _find_record_boundaries, part_schema
    ).repartition(num_partitions, "file_path", "start")
    record_counts_df = flat_map_rows(
        parts_df,
        partial(_count_records, tree),
        f"{part_schema}, records bigint, first_record binary",
    )
    preceding_window = over(
        ["file_path"], ["start"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    part_metadata_df = checkpoint(record_counts_df).selectExpr(
        *_FILE_COLUMNS,
        f"nullif(sum(records) {preceding_window}, 0) - 1 AS lines_before",
        "is_utf8",
        "start",
        "end",
        f"first(first_record) IGNORE NULLS {preceding_window} AS header",
    )
    return flat_map_rows(
        part_metadata_df.repartition(num_partitions, "file_path", "start"),
        partial(_load_part, tree),
        f"{_FILE_SCHEMA}, lines_before bigint, is_utf8 boolean, text string",
    )
