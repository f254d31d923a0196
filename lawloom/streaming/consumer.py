"""A general-purpose consumer that reads bounded input, routes it by topic, and counts every record's outcome."""

import math
import time
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns, or_default
from lawloom.functions.nested import build_struct
from lawloom.operators.envelope import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    decode,
    payload_error_reason,
)
from lawloom.operators.frames import union_all
from lawloom.operators.job_status import STATUS_PAYLOAD_SCHEMA, status_changes
from lawloom.operators.law_upserts import article_writes, content_writes, law_writes
from lawloom.operators.notifications import NOTIFICATION_PAYLOAD, outbox_rows
from lawloom.operators.ordering import with_row_number
from lawloom.schemas import merge_schemas
from lawloom.sources.scratch import materialize_counting, new_scratch_path
from lawloom.sources.topic_log import TopicLog, incoming_log
from lawloom.sources.warehouse import Transaction, Warehouse
from lawloom.streaming.copy_loader import DATA_PAYLOAD
from lawloom.streaming.history import DedupResult, admit
from lawloom.streaming.intake import write_dead_letters, with_failures
from lawloom.streaming.runner import StreamJob
from lawloom.topics import (
    ARTICLE_TOPIC,
    CONTENT_TOPIC,
    LAW_TOPIC,
    NOTIFICATION_TOPIC,
    STATUS_TOPIC,
)

DEFAULT_GROUP = "store-writers"
# Records in the first chunk of a time-limited run. Later chunks are sized from throughput and the remaining time.
FIRST_TIMED_PORTION = 5000

# Maps each handled topic to its output table and the function that transforms its events.
HANDLERS = {
    LAW_TOPIC: ("law_writes", law_writes),
    CONTENT_TOPIC: ("content_writes", content_writes),
    ARTICLE_TOPIC: ("article_writes", article_writes),
    STATUS_TOPIC: ("status_changes", status_changes),
    NOTIFICATION_TOPIC: ("alerts", outbox_rows),
}
_PAYLOAD_SCHEMA = merge_schemas(
    DATA_PAYLOAD, STATUS_PAYLOAD_SCHEMA, NOTIFICATION_PAYLOAD
)


class _ConsumerRun:
    """A single run of a consumer group, which may stop partway through a micro-batch."""

    def __init__(
        self,
        job: StreamJob,
        group_id: str,
        max_messages: int | None,
        max_seconds: float | None,
        now: datetime,
    ) -> None:
        self._job = job
        self._group_id = group_id
        self._now = now
        self._allowance = math.inf if max_messages is None else max_messages
        self._began = time.monotonic()
        self._deadline = math.inf if max_seconds is None else self._began + max_seconds
        self._taken = 0
        self._run_no = job.warehouse.note(job.own("runs"), 0) + 1

    def apply(self, batch_df: DataFrame, transaction: Transaction) -> None:
        if self._allowance > 0 and time.monotonic() < self._deadline:
            self._handle(self._next_portion(batch_df, transaction), transaction)
            return
        self._job.pause()
        if not self._job.has("counters"):
            self._handle(batch_df.limit(0), transaction)

    def _handle(self, records: DataFrame, transaction: Transaction) -> None:
        needs_payload = F.col("topic").isin(*HANDLERS) & (
            F.col("topic") != NOTIFICATION_TOPIC
        )
        validated_df = with_failures(
            decode(records, _PAYLOAD_SCHEMA),
            F.when(needs_payload, payload_error_reason()),
        )
        dedup_result = admit(self._job, transaction, validated_df)

        write_dead_letters(dedup_result, self._group_id, self._now)
        for table, handler in HANDLERS.values():
            dedup_result.keep(table, partial(_apply_handler, handler))
        counters_df = _compute_batch_counters(records, dedup_result).withColumn(
            "run_no", F.lit(self._run_no)
        )
        transaction.append(self._job.own("counters"), counters_df)
        transaction.notes[self._job.own("runs")] = self._run_no

    def _portion_size(self) -> float:
        """Return the record limit for the next chunk. Time-limited runs size it to take about half the remaining time."""
        if self._deadline == math.inf:
            return self._allowance
        current_time = time.monotonic()
        estimated_size = (
            self._taken
            / (current_time - self._began)
            * (self._deadline - current_time)
            / 2
            if self._taken
            else 0
        )
        return min(self._allowance, max(int(estimated_size), FIRST_TIMED_PORTION))

    def _next_portion(self, batch_df: DataFrame, transaction: Transaction) -> DataFrame:
        """Select the next chunk of the micro-batch by offset order, resuming after the last consumed position."""
        cursor_key = self._job.own("last_taken")
        last_position = self._job.warehouse.note(cursor_key)
        chunk_size = self._portion_size()
        pending_df = (
            batch_df.filter(
                F.struct(*POSITION_COLUMNS) > _position_struct(last_position)
            )
            if last_position
            else batch_df
        )
        transaction.notes[cursor_key] = None
        if chunk_size == math.inf:
            return pending_df

        positions_df, pending_count = materialize_counting(
            pending_df.select(*POSITION_COLUMNS)
        )
        self._allowance -= min(pending_count, chunk_size)
        self._taken += min(pending_count, chunk_size)
        if pending_count <= chunk_size:
            return pending_df
        end_position = (
            with_row_number(positions_df, "row_no", POSITION_COLUMNS)
            .filter(F.col("row_no") == chunk_size)
            .drop("row_no")
            .first()
        )
        transaction.notes[cursor_key] = list(end_position)
        self._job.repeat()
        return pending_df.filter(
            F.struct(*POSITION_COLUMNS) <= _position_struct(end_position)
        )


def _apply_handler(
    handler: Callable[[DataFrame], DataFrame], events: DataFrame
) -> DataFrame:
    """Apply a handler to the valid events and add the source record's log position to each output row."""
    output_df = handler(events.filter(F.col("failure").isNull()))
    return output_df.select(
        "*",
        *(
            f"write_order.{name}"
            for name in POSITION_COLUMNS
            if name not in output_df.columns
        ),
    )


def _position_struct(values: Sequence) -> Column:
    topic, partition_no, offset_no = map(F.lit, values)
    return build_struct(
        topic=topic,
        partition_no=partition_no.cast("long"),
        offset_no=offset_no.cast("long"),
    )


def _compute_batch_counters(records: DataFrame, dedup_result: DedupResult) -> DataFrame:
    """Compute a batch's counter deltas per partition. Retracted events are reclassified as duplicates."""
    outcome = (
        F.when(F.col("failure").isNotNull(), "failed")
        .when(F.col("topic").isin(*HANDLERS), "processed")
        .otherwise("unknown")
    )
    outcome_names = ("processed", "unknown", "failed")

    def build_deltas(events: DataFrame, weight: int) -> DataFrame:
        return events.select(
            *PARTITION_COLUMNS,
            *(
                F.when(outcome == name, weight).alias(f"{name}_count")
                for name in outcome_names
            ),
        )

    read_counts_df = records.select(
        *PARTITION_COLUMNS,
        *alias_columns(records=F.lit(1), next_offset=F.col("offset_no") + 1),
    )
    return _aggregate_counters(
        union_all(
            [
                read_counts_df,
                build_deltas(dedup_result.new, 1),
                build_deltas(dedup_result.withdrawn, -1),
            ]
        )
    )


def _aggregate_counters(counters_df: DataFrame) -> DataFrame:
    total, processed, unknown, failed = (
        or_default(F.sum(name), 0)
        for name in ("records", "processed_count", "unknown_count", "failed_count")
    )
    return counters_df.groupBy(*PARTITION_COLUMNS).agg(
        *alias_columns(
            records=total,
            processed_count=processed,
            duplicate_count=total - processed - unknown - failed,
            unknown_count=unknown,
            failed_count=failed,
            next_offset=F.max("next_offset"),
        )
    )


def consume(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    group_id: str = DEFAULT_GROUP,
    topics: Sequence[str] | None = None,
    max_messages: int | None = None,
    max_seconds: float | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Consume from the group's last position until the backlog is drained or a limit is reached.

    ``max_messages`` is an exact limit. With ``max_seconds``, the backlog is processed in bounded chunks and
    no chunk starts after the deadline. Each topic's events are written to its handler's table, failures to
    the dead-letter table, and each run's counters to ``counters``.

    Keep ``topics`` the same across runs, because a group never rewinds to records it has skipped. Returns
    the group's cumulative counters per partition.
    """
    job = StreamJob(Warehouse.for_job(spark, data_dir, out_dir), f"consumer-{group_id}")
    run = _ConsumerRun(job, group_id, max_messages, max_seconds, now)
    files_per_batch = (
        None if max_seconds is None else spark.sparkContext.defaultParallelism
    )
    job.drain(
        (log or incoming_log(job.warehouse, files_per_batch)).stream(topics), run.apply
    )
    return _aggregate_counters(job.read("counters"))


def consumer_stop_and_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Consume the whole log in two runs to show that a restart neither loses nor duplicates records.

    The first run stops after ``stop_after`` records, which defaults to half the log.
    """
    out_dir = out_dir or new_scratch_path(spark, "run")
    if stop_after is None:
        stop_after = (
            incoming_log(Warehouse.for_job(spark, data_dir, out_dir)).read().count()
            // 2
        )
    consume(spark, data_dir, out_dir=out_dir, max_messages=stop_after)
    return consume(spark, data_dir, out_dir=out_dir)
