"""Streams that maintain materialized views: event counts, job states, the law replica and the alert outbox."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns
from lawloom.functions.text import utf8_size
from lawloom.functions.times import decimal_seconds_between, timestamp_literal
from lawloom.operators.envelope import (
    EVENT_ORDER,
    LOG_ORDER,
    dead_letters,
    decode,
    decode_valid_records,
)
from lawloom.operators.job_status import (
    STATUS_PAYLOAD_SCHEMA,
    job_states,
    status_changes,
)
from lawloom.operators.keyed import semi_join_by_key, anti_join_by_key, last_per_key
from lawloom.operators.notifications import (
    NOTIFICATION_PAYLOAD,
    ROUTES,
    Route,
    outbox_rows,
)
from lawloom.schemas import record
from lawloom.sources.scratch import materialize
from lawloom.sources.topic_log import TopicLog, incoming_log
from lawloom.sources.warehouse import Transaction, Warehouse
from lawloom.streaming.history import admit
from lawloom.streaming.runner import StreamJob
from lawloom.topics import LAW_CHANGE_TOPIC, NOTIFICATION_TOPIC, STATUS_TOPIC

LATE_AFTER_SECONDS = 3600
_REPLICA_PAYLOAD = record("law_name law_type ministry_name enforcement_date")


def hourly_event_counts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Count messages, bytes and late messages per event-time hour and event type.

    There is no watermark, because events that arrive weeks late must still be counted. The state stays
    small regardless: one row per hour and type.
    """
    job = StreamJob(Warehouse.for_job(spark, data_dir, out_dir), "hourly-counts")
    metrics = {
        "messages": F.count("*"),
        "size_bytes": F.sum(utf8_size("msg_value")),
        "late_messages": F.count_if(
            decimal_seconds_between("event_time", "produced_at") > LATE_AFTER_SECONDS
        ),
    }
    counts = (
        decode_valid_records((log or incoming_log(job.warehouse)).stream())
        .groupBy(F.window("event_time", "1 hour"), "event_type")
        .agg(*alias_columns(**metrics))
        .select(F.col("window.start").alias("window_start"), "event_type", *metrics)
    )

    def process_batch(updated_counts: DataFrame, transaction: Transaction) -> None:
        versions = updated_counts.unionByName(job.read_like("counts", updated_counts))
        transaction.replace(
            job.own("counts"),
            last_per_key(versions, ["window_start", "event_type"], ["messages"]),
        )

    job.drain(counts, process_batch, output_mode="update")
    return job.read("counts")


def job_state_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Maintain one row per job with its current state. A duplicate of an old message never reverts the state."""
    job = StreamJob(Warehouse.for_job(spark, data_dir, out_dir), "job-states")

    def process_batch(batch: DataFrame, transaction: Transaction) -> None:
        dedup = admit(job, transaction, batch)
        changes, replay_keys = status_changes(dedup.new), status_changes(
            dedup.withdrawn
        ).select("job_id")
        if dedup.withdraws:
            changes = changes.unionByName(
                semi_join_by_key(
                    status_changes(dedup.earlier()), replay_keys, ["job_id"]
                )
            )

        def update_states(existing: DataFrame) -> DataFrame:
            return job_states(
                changes, earlier=anti_join_by_key(existing, replay_keys, ["job_id"])
            )

        affected_keys = changes.select("job_id").union(replay_keys)
        transaction.rewrite(
            job.own("states"),
            affected_keys,
            update_states,
            initial=job_states(changes).limit(0),
        )

    records = decode_valid_records(
        (log or incoming_log(job.warehouse)).stream([STATUS_TOPIC]),
        STATUS_PAYLOAD_SCHEMA,
    )
    job.drain(
        records.select("event_id", "event_type", *EVENT_ORDER, "data"), process_batch
    )
    return job.read("states").drop("first", "last")


def law_cdc_apply_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Maintain a replica of the law list from the CDC topic, which is keyed by law id.

    A deleted law stays in the table as a tombstone, so a late-arriving older change
    cannot restore it. Records that are neither an upsert nor a delete are quarantined.
    """
    job = StreamJob(Warehouse.for_job(spark, data_dir, out_dir), "law-replica")
    is_delete = F.col("msg_value").isNull() | (
        F.col("defect").isNull() & (F.col("event_type") == "LAW_DELETED")
    )
    error_reason = F.coalesce("defect", F.when(F.col("data").isNull(), "no_data"))
    skip_reason = F.when(F.col("msg_key").isNull(), "no_key").when(
        ~is_delete, error_reason
    )
    records = decode(
        (log or incoming_log(job.warehouse)).stream([LAW_CHANGE_TOPIC]),
        _REPLICA_PAYLOAD,
    ).select(
        *LOG_ORDER,
        "msg_key",
        "data.*",
        *alias_columns(
            is_deleted=is_delete,
            skipped=skip_reason,
            msg_value=F.when(skip_reason.isNotNull(), F.col("msg_value")),
        ),
    )

    def process_batch(batch: DataFrame, transaction: Transaction) -> None:
        batch = materialize(batch)
        is_skipped = F.col("skipped").isNotNull()
        changes = (
            batch.filter(~is_skipped)
            .drop("skipped", "msg_value")
            .withColumnRenamed("msg_key", "law_id")
        )

        def merge_changes(existing: DataFrame) -> DataFrame:
            return last_per_key(changes.unionByName(existing), ["law_id"], LOG_ORDER)

        transaction.rewrite(
            job.own("laws"),
            changes.select("law_id").distinct(),
            merge_changes,
            initial=changes.limit(0),
        )
        transaction.append(
            job.own("quarantine"),
            dead_letters(
                batch.filter(is_skipped), "skipped", job.name, timestamp_literal(now)
            ),
        )

    job.drain(records, process_batch)
    laws = job.read("laws").filter(~F.col("is_deleted"))
    return laws.select(
        "law_id", *_REPLICA_PAYLOAD.names, F.col("produced_at").alias("changed_at")
    )


def notification_dispatch_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    routes: Mapping[str, Route] = ROUTES,
) -> DataFrame:
    """Write one row per deduplicated notification and destination to the alert outbox.

    If a notification's first occurrence arrives after a duplicate, its rows replace the duplicate's.
    """
    job = StreamJob(Warehouse.for_job(spark, data_dir, out_dir), "alert-outbox")

    def process_batch(batch: DataFrame, transaction: Transaction) -> None:
        admit(job, transaction, batch).keep(
            "outbox", lambda events: outbox_rows(events, routes)
        )

    records = decode_valid_records(
        (log or incoming_log(job.warehouse)).stream([NOTIFICATION_TOPIC]),
        NOTIFICATION_PAYLOAD,
    )
    job.drain(records.select("event_id", *LOG_ORDER, "data"), process_batch)
    return job.read("outbox").drop("topic")
