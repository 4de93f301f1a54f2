"""All WARC records in these tests, including the corrupted ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json

import pytest

from tests.builders import physical_plan, rows_of
from tests.llm.corpus import table
from tillhouse.llm import warc, warc_records

PAGE = '<title>Café</title><meta name=a content="b"><p>Crème <a href="/x?a&amp;b">brûlée</a><p>2'


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    payload,
    http_headers="Content-Type: text/html",
    record_id=1,
    kind="response",
    digest=None,
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        "WARC-Date: 2025-01-02T03:04:05Z\r\nWARC-Target-URI: https://example.org/\r\n"
        f"WARC-Payload-Digest: {digest or sha1(payload)}\r\nX-Note: folded\r\n  line\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def opened(record):
    """Parse a record into headers and block, validating its content length and block digest."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    assert fields["WARC-Block-Digest"] == sha1(rest[:-4])
    return fields, rest[:-4].decode()


def test_derivatives_are_linked_and_preserve_headers_and_digests():
    source = response(
        PAGE.encode(), "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b"
    )
    (metadata, metadata_body), (conversion, text) = (
        opened(derived.record) for derived in warc.derive_records(source)
    )
    assert text == "Crème brûlée\n2"
    for fields, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert fields["WARC-Type"] == warc_type
        assert fields["WARC-Refers-To"] == "<urn:test:1>"
        assert fields["WARC-Date"] == "2025-01-02T03:04:05Z"
        assert fields["WARC-Target-URI"] == "https://example.org/"
    metadata_body = json.loads(metadata_body)
    assert (
        metadata_body["conversion"]
        == conversion["WARC-Record-ID"]
        != metadata["WARC-Record-ID"]
    )
    assert metadata_body["digests"]["payload"] == sha1(PAGE.encode())
    assert ["X-Note", "folded line"] in metadata_body["warc"]["headers"]
    assert metadata_body["http"]["headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b"],
    ]
    assert metadata_body["html"] == {
        "title": "Café",
        "metas": [{"name": "a", "content": "b"}],
        "links": [{"tag": "a", "url": "/x?a&b"}],
    }


def test_chunked_compressed_latin_1_is_decoded():
    compressed = gzip.compress("<p>Zoë".encode("latin-1"))
    chunks = b"5\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    http_headers = (
        "Content-Type: text/html; charset=ISO-8859-1\r\nContent-Encoding: gzip"
    )
    _, conversion = warc.derive_records(
        response(chunks, f"{http_headers}\r\nTransfer-Encoding: chunked")
    )
    assert (opened(conversion.record)[1], conversion.problem) == ("Zoë", None)


def test_handles_malformed_and_edge_case_records(spark):
    records = [
        None,
        b"",
        response(b"cut short")[:-9],
        response(b"", kind="request"),
        response(b""),
    ]
    records += [
        response(b"\x89PNG", "Content-Type: image/png"),
        response(b"x", digest=sha1(b"y")),
    ]
    records.append(
        response(b"not packed", "Content-Type: text/plain\r\nContent-Encoding: gzip")
    )
    rows = [*enumerate(records), *[(None, response(b"<p>word" * 200_000))] * 2]
    input_df = table(spark, rows, "id int, record binary, problem int")
    derived_df = warc.build_derivatives(input_df, carry=["id", "problem"])
    assert rows_of(derived_df, "id", "warc_type", "problem") == [
        (0, None, "no WARC header"),
        (1, None, "no WARC header"),
        (2, None, "block is shorter than its Content-Length"),
        (4, "conversion", None),
        (4, "metadata", None),
        (5, "metadata", None),
        (6, "conversion", "payload digest does not match"),
        (6, "metadata", "payload digest does not match"),
        (7, "metadata", "payload cannot be inflated"),
        *[(None, "conversion", None)] * 2,
        *[(None, "metadata", None)] * 2,
    ]
    (large_row,) = set(
        rows_of(derived_df.filter("id IS NULL AND warc_type = 'conversion'"), "record")
    )
    assert opened(large_row[0])[1] == "\n".join(["word"] * 200_000)
    assert "Exchange" not in physical_plan(derived_df)
    assert warc.build_derivatives(input_df.limit(0)).isEmpty()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip_byte_for_byte(spark, tmp_path, compression):
    payload = b"a record inside:\r\n\r\nWARC/1.0\r\n\r\n"
    records = [
        response(payload, "Content-Type: text/plain", record_id)
        for record_id in range(6)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"junk\n" + b"".join(records[:3]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[3:]))
    )
    (tmp_path / "in" / "c.warc.gz").write_bytes(gzip.compress(records[0])[:40])
    records_df = warc.read_archives(spark, str(tmp_path / "in"))
    assert [row[2] for row in rows_of(records_df)] == [b"junk\n", *records, None]

    derived_df = warc.build_derivatives(records_df)
    warc.write_archives(derived_df, str(tmp_path / "out"), compression)
    written = rows_of(warc.read_archives(spark, str(tmp_path / "out")), "record")
    assert written == rows_of(derived_df.filter("record IS NOT NULL"), "record")
    assert [warc_records.parse_record(row[0]).body for row in written[:6]] == [
        payload
    ] * 6
