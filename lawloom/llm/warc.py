"""Build web crawl derivatives: a metadata record and a plain-text record for each response.

Each derivative references its response in ``WARC-Refers-To`` and preserves its target URI, date and digests. The
metadata record contains all WARC and HTTP headers of the response as JSON. New record ids are hashes of the source,
so a retried task writes identical records. No shuffle is required.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lawloom.llm import warc_format
from lawloom.llm.cluster import ship_library
from lawloom.llm.html_text import Page, parse_html
from lawloom.llm.warc_format import MalformedRecordError, Message

_DERIVED_SCHEMA = pa.schema(
    {
        "warc_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "error": pa.string(),
        "record": pa.binary(),
    }
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_RECORDS_PER_BATCH = 256


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, with the file ``path`` and raw ``record``.

    A task holds one whole file in memory at its on-disk size. A corrupt gzip stream yields a null record, and the
    rest of that file is skipped.
    """
    ship_library(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "path string, record binary")


def derive_records(
    records: DataFrame, *, record_col: str = "record", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per derivative with the source's ``keep`` columns, the main headers and the full ``record``.

    A response yields a record of ``warc_type`` 'metadata' and, if it is HTML or plain text (even empty), one of
    type 'conversion'. ``source_intact`` indicates whether the response's digests match; if it has none, the flag is
    null and the digests are computed. A payload that cannot be decoded, or is a decompression bomb of over 64 MiB,
    yields only metadata, with an ``error``. A null or malformed record yields a row with only ``error`` set. Other
    record types are skipped, and duplicate responses yield duplicate rows.
    """
    if conflicting_cols := {name.lower() for name in keep} & set(_DERIVED_SCHEMA.names):
        raise ValueError(f"The result has its own columns {sorted(conflicting_cols)}")
    ship_library(records.sparkSession)
    sources = records.select(*keep, F.col(record_col).cast("binary").alias("record"))
    return sources.mapInArrow(
        _derive_batches,
        StructType([*sources.schema[:-1], *from_arrow_schema(_DERIVED_SCHEMA)]),
    )


def write_derivatives(derivatives: DataFrame, output_dir: str) -> None:
    """Write gzipped WARC files partitioned by ``warc_type`` to ``output_dir``, which must not exist yet."""
    text = F.col("record").cast("string")
    without_terminator = F.left(text, F.length(text) - len(warc_format.RECORD_END))
    writer = (
        derivatives.where(F.isnotnull("record"))
        .select("warc_type", without_terminator)
        .write.partitionBy("warc_type")
    )
    writer.text(output_dir, compression="gzip", lineSep=warc_format.RECORD_END.decode())


def build_derivatives(data: bytes | None) -> list[dict]:
    """Build the output rows for one raw WARC record."""
    try:
        response = warc_format.parse_record(data)
    except MalformedRecordError as error:
        return [{"error": str(error)}]
    warc_headers = response.by_name()
    if warc_headers.get("warc-type", "").lower() != "response":
        return []
    if not warc_headers.get("warc-record-id"):
        return [{"error": "no record id"}]

    http = Message.parse(response.body)
    if not http.first_line.startswith("HTTP/"):
        http = Message(
            "",
            [
                (
                    "Content-Type",
                    warc_headers.get("content-type", "application/octet-stream"),
                )
            ],
            response.body,
        )
    http_headers = http.by_name()
    is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
    payload = warc_format.decode_chunked_body(http.body) if is_chunked else http.body
    source_cols = _source_columns(warc_headers, response.body, payload, http.body)
    try:
        page = _parse_page(payload, http_headers)
    except MalformedRecordError as error:
        page, source_cols["error"] = None, str(error)

    blocks = {"metadata": _build_metadata_json(response, http, len(payload), page)}
    if page:
        blocks["conversion"] = page.text
    return [
        _build_derivative_row(
            warc_type, text.encode(errors="replace"), warc_headers, source_cols
        )
        for warc_type, text in blocks.items()
    ]


def _source_columns(
    warc_headers: dict[str, str], block: bytes, payload: bytes, raw_body: bytes
) -> dict:
    block_digest = warc_headers.get("warc-block-digest")
    payload_digest = warc_headers.get("warc-payload-digest")
    checks = (
        {warc_format.digest_matches(block_digest, block)} if block_digest else set()
    )
    if payload_digest:
        # Crawlers differ in whether they compute the payload digest before or after dechunking.
        matches_dechunked = warc_format.digest_matches(payload_digest, payload)
        checks.add(
            matches_dechunked or warc_format.digest_matches(payload_digest, raw_body)
        )
    checks.discard(None)
    return {
        "refers_to": warc_headers["warc-record-id"],
        "target_uri": warc_headers.get("warc-target-uri"),
        "source_block_digest": block_digest or warc_format.digest(block),
        "source_payload_digest": payload_digest or warc_format.digest(payload),
        "source_intact": all(checks) if checks else None,
    }


def _parse_page(payload: bytes, headers: dict[str, str]) -> Page | None:
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    text = warc_format.decode_text(
        warc_format.decompress_payload(
            payload, headers.get("content-encoding", "").lower()
        ),
        content_type,
    )
    return parse_html(text) if media_type in _HTML_TYPES else Page(text, None, [], [])


def _build_metadata_json(
    response: Message, http: Message, payload_length: int, page: Page | None
) -> str:
    http_metadata = {
        "Response-Message": dict(
            zip(
                ("Version", "Status", "Reason"),
                http.first_line.split(None, 2),
                strict=False,
            )
        ),
        "Headers": http.as_written(),
        "Entity-Length": payload_length,
    }
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    envelope = {
        "Format": "WARC",
        "WARC-Header-Metadata": response.as_written(),
        "Payload-Metadata": {"HTTP-Response-Metadata": http_metadata},
    }
    return json.dumps({"Envelope": envelope})


def _build_derivative_row(
    warc_type: str, block: bytes, warc_headers: dict[str, str], source_cols: dict
) -> dict:
    uuid_name = (
        f"{warc_type} {source_cols['refers_to']} {source_cols['source_block_digest']}"
    )
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name)}>"
    block_digest = warc_format.digest(block)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_headers.get("warc-date"),
        "WARC-Target-URI": source_cols["target_uri"],
        "WARC-Refers-To": source_cols["refers_to"],
        "WARC-Truncated": warc_headers.get("warc-truncated"),
        "WARC-Source-Block-Digest": source_cols["source_block_digest"],
        "WARC-Source-Payload-Digest": source_cols["source_payload_digest"],
        "WARC-Block-Digest": block_digest,
        "Content-Type": _CONTENT_TYPES[warc_type],
    }
    record = warc_format.build_record(fields, block)
    return source_cols | {
        "warc_type": warc_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "record": record,
    }


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _RECORDS_PER_BATCH):
            sources = batch.slice(start, _RECORDS_PER_BATCH)
            derivatives = [
                build_derivatives(record) for record in sources["record"].to_pylist()
            ]
            source_indices = pa.array(
                [index for index, rows in enumerate(derivatives) for _ in rows],
                pa.int32(),
            )
            passthrough = sources.drop_columns("record").take(source_indices)
            derived_batch = pa.RecordBatch.from_pylist(
                [row for rows in derivatives for row in rows], _DERIVED_SCHEMA
            )
            yield pa.record_batch(
                [*passthrough.columns, *derived_batch.columns],
                [*passthrough.column_names, *_DERIVED_SCHEMA.names],
            )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for records in batched(
                _iter_file_records(content.as_buffer()), _RECORDS_PER_BATCH
            ):
                yield pa.record_batch(
                    {
                        "path": [path] * len(records),
                        "record": pa.array(records, pa.binary()),
                    }
                )


def _iter_file_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    try:
        yield from warc_format.split_records(
            gzip.open(stream) if stream.peek(2).startswith(b"\x1f\x8b") else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
