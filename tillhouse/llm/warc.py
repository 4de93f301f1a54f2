"""Read WARC archives, derive metadata and plain-text records, and write the results.

Records are independent, so no step requires a shuffle. Ids and dates are derived deterministically
from the source record, so a retried task writes byte-identical output.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm import warc_records
from tillhouse.llm.arrays import BATCH_BYTES, split_batches_by_bytes
from tillhouse.llm.markup import parse_attributes, parse_page
from tillhouse.llm.warc_records import RECORD_END, MalformedRecord, Message


class Derivative(NamedTuple):
    """A derived `record` with its main headers, or the `problem` that prevented its creation."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    block_digest: str | None = None
    source_block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


_DERIVATIVE_SCHEMA = pa.schema(
    (name, pa.binary() if name == "record" else pa.string())
    for name in Derivative._fields
)


def _extract_text_and_metadata(response: Message) -> tuple[str | None, dict]:
    """Extract a response's visible text and metadata. Text is None for unsupported media types."""
    media_type = (
        response.by_name().get("content-type", "").partition(";")[0].strip().lower()
    )
    if not media_type and response.body.lstrip().startswith(b"<"):
        media_type = "text/html"
    if media_type == "text/plain":
        return warc_records.decode_payload(response), {}
    if media_type not in ("text/html", "application/xhtml+xml"):
        return None, {}
    page = parse_page(warc_records.decode_payload(response))
    tags = [(tag, parse_attributes(text)) for tag, text in page.references]
    metadata = {
        "title": page.title,
        "metas": [attrs for tag, attrs in tags if tag == "meta"],
        "links": [
            {"tag": tag, "url": url}
            for tag, attrs in tags
            if (url := attrs.get("href") or attrs.get("src"))
        ],
    }
    return "\n".join(block.text for block in page.blocks), {"html": metadata}


def derive_records(data: bytes) -> list[Derivative]:
    """Return a response's metadata record, followed by its conversion record if it has text."""
    try:
        source = warc_records.parse_record(data)
    except MalformedRecord as error:
        return [Derivative(problem=str(error))]
    headers = source.by_name()
    if headers.get("warc-type", "").lower() != "response":
        return []
    source_id = headers.get("warc-record-id")
    uri = headers.get("warc-target-uri")
    if not source_id:
        return [Derivative(target_uri=uri, problem="no WARC-Record-ID")]
    problems, digests, text = [], {}, None
    metadata = {
        "warc": {"version": source.first_line, "headers": source.fields},
        "digests": digests,
    }

    def record_and_verify_digest(part: str, content: bytes) -> None:
        declared = headers.get(f"warc-{part}-digest")
        digests[part] = declared or warc_records.digest(content)
        if warc_records.verify_digest(declared, content) is False:
            problems.append(f"{part} digest does not match")

    record_and_verify_digest("block", source.body)
    try:
        response = Message.parse(source.body, "HTTP")
        metadata["http"] = {
            "status_line": response.first_line,
            "headers": response.fields,
        }
        record_and_verify_digest("payload", response.body)
        text, page_metadata = _extract_text_and_metadata(response)
        metadata |= page_metadata
    except MalformedRecord as error:
        problems.append(str(error))

    def make_derivative(warc_type: str, media_type: str, content: str) -> Derivative:
        block = content.encode(errors="replace")
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{source_id} {digests['block']} {warc_type}"
        )
        record_id = f"<{record_uuid.urn}>"
        block_digest = warc_records.digest(block)
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": uri,
            "WARC-Date": headers.get("warc-date"),
            "WARC-Block-Digest": block_digest,
            "Content-Type": media_type,
        }
        return Derivative(
            *(warc_type, record_id, source_id, uri, block_digest),
            source_block_digest=digests["block"],
            source_payload_digest=digests.get("payload"),
            problem="; ".join(problems) or None,
            record=warc_records.build_record(fields, block),
        )

    conversions = (
        []
        if text is None
        else [make_derivative("conversion", "text/plain; charset=utf-8", text)]
    )
    metadata |= {
        "conversion": conversions[0].record_id if conversions else None,
        "problems": problems,
    }
    return [
        make_derivative("metadata", "application/json", json.dumps(metadata)),
        *conversions,
    ]


def build_derivatives(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per `Derivative` of the complete WARC records in the binary column `record`.

    Both derivatives reference their response by id and copy its URI and date. The metadata record's
    JSON holds all WARC and HTTP headers in order, the digests (which are also verified), and the id
    of the conversion record. Non-response records are skipped.

    A null, empty or malformed record produces one row with only `problem` set. Records are never
    truncated, duplicates produce identical rows, and empty input returns an empty result. Columns
    in `carry` are passed through unless they collide with an output column; others are ignored.
    """
    passthrough = [
        records.schema[name] for name in carry if name.lower() not in Derivative._fields
    ]

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "record"):
            derived_rows = [
                (index, *derivative)
                for index, record in enumerate(batch["record"])
                for derivative in derive_records(record.as_py() or b"")
            ]
            if derived_rows:
                indices, *values = zip(*derived_rows)
                columns = {
                    field.name: batch[field.name].take(list(indices))
                    for field in passthrough
                }
                columns |= {
                    f.name: pa.array(data, f.type)
                    for f, data in zip(_DERIVATIVE_SCHEMA, values)
                }
                yield pa.record_batch(columns)

    schema = StructType([*passthrough, *from_arrow_schema(_DERIVATIVE_SCHEMA)])
    return records.select(*(field.name for field in passthrough), "record").mapInArrow(
        convert_batches, schema
    )


def _iter_records(content: bytes) -> Iterator[tuple[int | None, bytes | None]]:
    stream = io.BytesIO(content)
    try:
        yield from warc_records.split_archive(
            gzip.GzipFile(fileobj=stream) if content.startswith(b"\x1f\x8b") else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of `file`, uncompressed `offset` and `record`.

    A task holds one raw file in memory, which Spark limits to 2 GB, and decompresses it record by
    record. If a gzip stream is truncated or corrupt, the rest of the file becomes one row with a
    null record.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "offset": pa.int64(), "record": pa.binary()}
        )
        rows, buffered_bytes = [], 0
        for file, content in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            for offset, record in _iter_records(content.as_py()):
                rows.append({"file": file.as_py(), "offset": offset, "record": record})
                buffered_bytes += len(record or b"")
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    schema = "file string, offset bigint, record binary"
    return files.select("path", "content").mapInArrow(split_files, schema)


def write_archives(
    derivatives: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write WARC files to a new directory, partitioned by `warc_type`."""
    # The text writer passes bytes through and restores the record terminator as its line separator.
    strip_terminator = f"string(substr(record, 1, length(record) - {len(RECORD_END)}))"
    records = derivatives.where("record IS NOT NULL").selectExpr(
        "warc_type", strip_terminator
    )
    records.write.partitionBy("warc_type").text(
        output_dir, compression, RECORD_END.decode()
    )
