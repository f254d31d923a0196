"""Ingestion streams for raw records: archiving, event deduplication and dead-letter handling."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns, or_default
from lawloom.functions.text import utf8_size
from lawloom.functions.times import timestamp_literal
from lawloom.operators.envelope import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    dead_letters,
    decode,
    payload_error_reason,
    decode_valid_records,
)
from lawloom.schemas import DATE, TOPIC_LOG, merge_schemas, record
from lawloom.sources.topic_log import TopicLog, incoming_log
from lawloom.sources.warehouse import Transaction, Warehouse
from lawloom.streaming.history import DedupResult, admit
from lawloom.streaming.runner import StreamJob
from lawloom.topics import DATA_TOPICS


def with_failures(decoded: DataFrame, payload_error: Column) -> DataFrame:
    """Select event metadata plus ``data`` for valid records, or ``failure`` and the raw message for invalid ones."""
    failure = F.coalesce("defect", payload_error)
    return decoded.select(
        "event_id",
        "event_type",
        *EVENT_ORDER,
        "msg_key",
        *alias_columns(
            failure=failure,
            msg_value=F.when(failure.isNotNull(), F.col("msg_value")),
            data=F.when(failure.isNull(), F.col("data")),
        ),
    )


def write_dead_letters(dedup: DedupResult, consumer_group: str, now: datetime) -> None:
    """Write the failed records of a deduplicated batch to the stream's ``dead_letters`` table."""

    def build_dead_letters(events: DataFrame) -> DataFrame:
        return dead_letters(
            events.filter(F.col("failure").isNotNull()),
            "failure",
            consumer_group,
            timestamp_literal(now),
        )

    dedup.keep(
        "dead_letters",
        build_dead_letters,
        key=("original_topic", "original_partition", "original_offset"),
    )


def dead_letter_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    group_id: str = "validator",
    now: datetime = AS_OF,
) -> DataFrame:
    """Validate the data topics and store every failed message, unmodified, with its error reason.

    A malformed record is dead-lettered each time it is sent, a well-formed one with an invalid payload only once.
    """
    job = StreamJob(
        Warehouse.for_job(spark, data_dir, out_dir), f"dead-letters-{group_id}"
    )

    def process_batch(batch: DataFrame, transaction: Transaction) -> None:
        write_dead_letters(admit(job, transaction, batch), group_id, now)

    records = (log or incoming_log(job.warehouse)).stream(DATA_TOPICS)
    job.drain(
        with_failures(decode(records), payload_error_reason()).drop("data"),
        process_batch,
    )
    return job.read("dead_letters")


def event_dedup_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Maintain a table of well-formed, deduplicated events from all topics."""
    job = StreamJob(Warehouse.for_job(spark, data_dir, out_dir), "distinct-events")
    records = decode_valid_records((log or incoming_log(job.warehouse)).stream())
    job.drain(
        records.select("event_id", "event_type", *EVENT_ORDER, "msg_key"),
        lambda batch, transaction: admit(job, transaction, batch),
    )
    return job.read("events").select(
        *POSITION_COLUMNS, "msg_key", "event_id", "event_type", "event_time"
    )


def topic_archive_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Write every record to ``archive``, partitioned by topic and date, and return per-partition statistics.

    The file sink's commit log guarantees exactly-once output across restarts. Batch jobs that read the log
    can use ``archive`` as their data directory, so partition pruning skips the topics they do not need.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    archive_path = f"{warehouse.root}/archive/topic_log.parquet"
    records = (
        (log or incoming_log(warehouse))
        .stream()
        .withColumn("archive_date", F.col("produced_at").cast("date"))
    )
    writer = records.writeStream.partitionBy("topic", "archive_date").trigger(
        availableNow=True
    )
    query = writer.start(
        archive_path,
        "parquet",
        checkpointLocation=f"{warehouse.root}/streams/archive/checkpoint",
    )
    query.awaitTermination()

    archive = spark.read.schema(
        merge_schemas(TOPIC_LOG, record(archive_date=DATE))
    ).parquet(archive_path)
    # Partition paths do not distinguish '' from null. Topics are never null, so restore ''.
    return archive.groupBy(or_default("topic", "").alias("topic"), "archive_date").agg(
        *alias_columns(
            records=F.count("*"),
            null_values=F.count_if(F.col("msg_value").isNull()),
            size_bytes=F.sum(utf8_size("msg_value")),
            first_at=F.min("produced_at"),
            last_at=F.max("produced_at"),
        )
    )
