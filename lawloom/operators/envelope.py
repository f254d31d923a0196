"""Decoding, validation, deduplication and encoding of JSON message envelopes.

A record is *valid* if its value is a JSON object whose type, timestamp and status are each absent or valid.
*Log order* sorts by producer timestamp, then position (topic, partition, offset). *Events* are deduplicated
valid records: the first record per event id in log order, plus all records without an id.
*Event order* sorts by event time, then log order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lawloom.functions.columns import ColumnLike, as_column, alias_columns, or_default
from lawloom.functions.nested import to_compact_json, build_struct, append_json_field
from lawloom.functions.text import is_non_empty, parse_unsigned_int
from lawloom.functions.times import format_iso_timestamp, parse_iso_timestamp
from lawloom.operators.frames import with_column_evaluated_once
from lawloom.operators.json_reader import with_parsed_json
from lawloom.operators.keyed import first_per_key, join_by_key
from lawloom.schemas import record
from lawloom.topics import EVENT_TYPES, LAW_TOPIC, MESSAGE_STATUSES

PARTITION_COLUMNS = ["topic", "partition_no"]
POSITION_COLUMNS = (*PARTITION_COLUMNS, "offset_no")
LOG_ORDER = ("produced_at", *POSITION_COLUMNS)
EVENT_ORDER = ("event_time", *LOG_ORDER)

HEADER_FIELDS = "event_id event_type timestamp source version correlation_id causation_id message_status retry_count max_retries"
LAW_ID_SCHEMA = record("law_id")

SOURCE_NAME = "lawloom"
DEFAULT_EVENT_TYPE = "LAW_UPDATED"
DEFAULT_VERSION = "1.0"
DEFAULT_STATUS = "PENDING"
DEFAULT_MAX_RETRIES = 3


def filter_by_topics(log: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Return the records in the given topics, or all records if ``topics`` is None."""
    return log if topics is None else log.filter(F.col("topic").isin(*topics))


def decode(log: DataFrame, payload_schema: StructType = LAW_ID_SCHEMA) -> DataFrame:
    """Add the typed envelope columns, ``data`` parsed with ``payload_schema``, and ``defect``.

    ``defect`` holds the validation error, or null for a valid record. Invalid records get a null event id.
    """
    envelope = F.col("_envelope")
    parsed = with_parsed_json(
        log, "_envelope", "msg_value", record(HEADER_FIELDS, data=payload_schema)
    )
    raw_timestamp = envelope["timestamp"]
    timestamped = with_column_evaluated_once(
        parsed,
        "event_time",
        F.when(raw_timestamp.isNull(), F.col("produced_at")).otherwise(
            parse_iso_timestamp(raw_timestamp)
        ),
    )
    validation_error = (
        F.when(F.col("msg_value").isNull(), "null_value")
        .when(envelope.isNull(), "not_json_object")
        .when(~envelope["event_type"].isin(*EVENT_TYPES), "bad_event_type")
        .when(F.col("event_time").isNull(), "bad_timestamp")
        .when(~envelope["message_status"].isin(*MESSAGE_STATUSES), "bad_message_status")
    )
    return timestamped.select(
        *log.columns,
        *alias_columns(
            defect=validation_error,
            event_id=F.when(validation_error.isNull(), envelope["event_id"]),
            event_type=or_default(envelope["event_type"], DEFAULT_EVENT_TYPE),
            event_time="event_time",
            source=envelope["source"],
            version=or_default(envelope["version"], DEFAULT_VERSION),
            correlation_id=envelope["correlation_id"],
            causation_id=envelope["causation_id"],
            message_status=or_default(envelope["message_status"], DEFAULT_STATUS),
            retry_count=parse_unsigned_int(envelope["retry_count"], 0),
            max_retries=parse_unsigned_int(
                envelope["max_retries"], DEFAULT_MAX_RETRIES
            ),
            data=envelope["data"],
        ),
    )


def decode_valid_records(
    log: DataFrame, payload_schema: StructType = LAW_ID_SCHEMA
) -> DataFrame:
    """Decode the log and return its valid records, including duplicates."""
    return decode(log, payload_schema).filter(F.col("defect").isNull()).drop("defect")


def deduplicate_events(records: DataFrame) -> DataFrame:
    """Keep the first record of each event id in log order, and every record without an id."""
    keyed_records = records.withColumn(
        "_unnamed",
        F.when(F.col("event_id").isNull(), F.concat_ws(":", *POSITION_COLUMNS)),
    )
    return first_per_key(keyed_records, ["event_id", "_unnamed"], LOG_ORDER).drop(
        "_unnamed"
    )


def find_duplicate_positions(records: DataFrame) -> DataFrame:
    """Return the positions of the records that :func:`deduplicate_events` drops, without reading their payloads."""
    positions = records.filter(F.col("event_id").isNotNull()).select(
        "event_id", F.struct(*LOG_ORDER).alias("place")
    )
    event_stats = positions.groupBy("event_id").agg(
        *alias_columns(first=F.min("place"), copies=F.count("*"))
    )
    duplicates = join_by_key(
        positions, event_stats.filter("copies > 1"), ["event_id"], "inner"
    )
    return (
        duplicates.filter("place > first").select("place.*").select(*POSITION_COLUMNS)
    )


def events(
    log: DataFrame,
    topics: Sequence[str] | None,
    payload_schema: StructType,
    *columns: ColumnLike
) -> DataFrame:
    """Return the valid, deduplicated events in ``topics`` with their id, timestamps, position and ``columns``.

    ``columns`` are projected from the decoded records before deduplication to avoid shuffling unused data.
    """
    return deduplicate_events(
        decode_valid_records(filter_by_topics(log, topics), payload_schema).select(
            "event_id", *EVENT_ORDER, *columns
        )
    )


def payload_error_reason() -> Column:
    """Return the payload error that prevents a valid decoded record from being stored, or null."""
    is_missing_law_id = (F.col("topic") == LAW_TOPIC) & ~is_non_empty("data.law_id")
    return F.when(F.col("data").isNull(), "no_data").when(
        is_missing_law_id, "no_law_id"
    )


def encode(
    event_id: ColumnLike,
    event_type: ColumnLike,
    event_time: ColumnLike,
    payload_json: Column,
    **overrides: ColumnLike
) -> Column:
    """Wrap ``payload_json`` in a JSON envelope with all header fields.

    ``overrides`` replaces the defaults of the remaining fields, such as ``correlation_id``.
    """
    header_fields = {
        "event_id": as_column(event_id),
        "event_type": as_column(event_type),
        "timestamp": format_iso_timestamp(event_time),
        "source": F.lit(SOURCE_NAME),
        "version": F.lit(DEFAULT_VERSION),
        "correlation_id": F.lit(None),
        "causation_id": F.lit(None),
        "message_status": F.lit(DEFAULT_STATUS),
        "retry_count": F.lit(0),
        "max_retries": F.lit(DEFAULT_MAX_RETRIES),
    }
    return append_json_field(
        to_compact_json(build_struct(**header_fields | overrides)), "data", payload_json
    )


def dead_letters(
    failed_records: DataFrame, reason: ColumnLike, consumer_group: str, now: Column
) -> DataFrame:
    """Convert failed log records to dead-letter rows, preserving the original position, key and value."""
    return failed_records.select(
        *alias_columns(
            original_topic="topic",
            original_partition="partition_no",
            original_offset="offset_no",
            original_key="msg_key",
            original_value="msg_value",
            error_reason=reason,
            error_time=now,
            consumer_group=F.lit(consumer_group),
        )
    )
