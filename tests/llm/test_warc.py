"""Tests that derived WARC records are valid and reference their source response. All pages are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lawloom.llm.html_text import parse_html
from lawloom.llm.warc import (
    build_derivatives,
    derive_records,
    read_warc,
    write_derivatives,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_values

PAGE = "<title>Caf\xe9</title><meta name=a content='b'><p>One &amp; <a href=\"/x?a=1&amp;b\">two</a></p>three"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    body=b"",
    http_headers="Content-Type: text/html",
    *,
    payload=None,
    kind="response",
    name="<urn:uuid:1>",
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Date: 2025-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://a.example/\r\nX-Note: one\r\n two\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(payload or body)}\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_warc_record(record):
    warc_header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    assert (
        warc_header.startswith(b"WARC/1.1\r\n")
        and rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    assert fields["WARC-Block-Digest"] == sha1(rest[:-4])
    return fields, rest[:-4].decode()


def test_metadata_and_conversion_records_reference_source_response():
    body = PAGE.encode("latin-1")
    derivatives = build_derivatives(
        response(
            body, "Content-Type: text/html; charset=ISO-8859-1\r\nVia: a\r\nVia: b"
        )
    )
    (metadata, metadata_json), (conversion, text) = (
        parse_warc_record(row["record"]) for row in derivatives
    )

    assert (metadata["WARC-Type"], conversion["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert text == "Café\nOne & two\nthree"
    assert metadata["WARC-Record-ID"] != conversion["WARC-Record-ID"]
    expected_headers = {
        "WARC-Refers-To": "<urn:uuid:1>",
        "WARC-Date": "2025-01-02T03:04:05Z",
        "WARC-Target-URI": "http://a.example/",
        "WARC-Source-Payload-Digest": sha1(body),
    }
    assert metadata.items() >= expected_headers.items() <= conversion.items()
    envelope = json.loads(metadata_json)["Envelope"]
    assert (
        envelope["WARC-Header-Metadata"].items()
        >= {"X-Note": "one two", "WARC-Payload-Digest": sha1(body)}.items()
    )
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert (
        http_metadata["Response-Message"]["Status"],
        http_metadata["Headers"]["Via"],
    ) == ("200", "a, b")
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "a", "content": "b"}]},
        "Links": [{"path": "A@/href", "url": "/x?a=1&b"}],
    }


def test_decodes_chunked_gzip_payload():
    compressed = gzip.compress(b"<p>packed</p>")
    chunked = b"".join(
        b"%x;x=y\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:20], compressed[20:], b"")
    )
    headers = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
    _, conversion = build_derivatives(response(chunked, headers, payload=compressed))
    assert (
        conversion["source_intact"]
        and parse_warc_record(conversion["record"])[1] == "packed"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<script>var a = "</p>";</SCRIPT>a<!-- <p> -->b<style>p {}</style>', "ab"),
        (
            '<!DOCTYPE html><b>bo</b>ld <img alt="a > b"> 1 < 2<br>&#233;&nbsp;\n x',
            "bold 1 < 2\né x",
        ),
        ("kept<!-- never closed" + "<!--" * 100_000, "kept"),
        ("kept" + "<a x='" * 100_000, "kept"),
        ("<p>word " * 100_000, "\n".join(["word"] * 100_000)),
    ],
    ids=range(5),
)
def test_extracts_visible_text(html, text):
    assert parse_html(html).text == text


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, 500), st.integers(0, 9), st.binary(max_size=9))
def test_corrupted_input_yields_valid_records_or_error(
    offset, num_removed, inserted_bytes
):
    original = response(PAGE.encode(), "Content-Type: text/html; charset=utf-8")
    for row in build_derivatives(
        original[:offset] + inserted_bytes + original[offset + num_removed :]
    ):
        assert parse_warc_record(row["record"]) if "record" in row else row["error"]


def test_handles_edge_case_rows(spark):
    records = [
        None,
        b"",
        response(b"cut off")[:-6],
        response(kind="request"),
        response(),
        response(b"\x89PNG", "Content-Type: image/png"),
        response(b"not gzip", "Content-Encoding: gzip"),
        response(b"original").replace(b"original", b"tampered"),
    ]
    input_df = with_conflicting_columns(
        table(spark, enumerate(records), "number long, record binary"),
        "error",
        "warc_type",
    )
    assert collect_sorted_values(
        derive_records(input_df, keep=["number"]),
        "number",
        "warc_type",
        "source_intact",
        "error",
    ) == [
        (0, None, None, "not a WARC record"),
        (1, None, None, "not a WARC record"),
        (2, None, None, "truncated block"),
        (4, "conversion", True, None),
        (4, "metadata", True, None),
        (5, "metadata", True, None),
        (6, "metadata", True, "compressed payload is broken or too large"),
        (7, "conversion", False, None),
        (7, "metadata", False, None),
    ]
    assert collect_sorted_values(derive_records(input_df.union(input_df)), "record")[
        ::2
    ] == collect_sorted_values(derive_records(input_df), "record")
    assert derive_records(input_df.limit(0)).isEmpty()


def test_warc_file_round_trip(spark, tmp_path):
    records = [
        response(f"<p>{n} é\r\n\r\nWARC/1.0\r\n".encode(), name=f"<urn:uuid:{n}>")
        for n in range(4)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(
        records[0] + b"stray bytes\r\n" + records[1]
    )
    (tmp_path / "in/packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:])) + b"\x1f\x8b\x08"
    )

    warc_df = read_warc(spark, str(tmp_path / "in"))
    assert collect_sorted_values(warc_df, "record") == [
        None,
        *records,
        b"stray bytes\r\n",
    ]
    derived_df = derive_records(warc_df)
    write_derivatives(derived_df, str(tmp_path / "out"))
    written_records = collect_sorted_values(
        read_warc(spark, str(tmp_path / "out")), "record"
    )
    assert len(written_records) == 8 and written_records == collect_sorted_values(
        derived_df.dropna(subset="record"), "record"
    )
