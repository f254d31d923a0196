"""Batch status messages, and the job states and sync status derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, lookup_value
from lawloom.functions.keys import deterministic_event_id
from lawloom.functions.nested import to_compact_json, build_struct
from lawloom.functions.text import is_non_empty, parse_unsigned_int
from lawloom.operators.envelope import LOG_ORDER, encode
from lawloom.operators.frames import conform_to_schema
from lawloom.schemas import SYNC_STATUS, record
from lawloom.topics import BATCH_COMPLETED, BATCH_FAILED, BATCH_STARTED, STATUS_TOPIC

JOB_TYPES = ("FULL_SYNC", "INCREMENTAL_SYNC", "VALIDATION")
JOB_STATUSES = ("PENDING", "RUNNING", "SUCCESS", "FAILED")
FINAL_STATUSES = ("SUCCESS", "FAILED")
STATUS_BY_EVENT_TYPE = {
    BATCH_STARTED: "RUNNING",
    BATCH_COMPLETED: "SUCCESS",
    BATCH_FAILED: "FAILED",
}
SYNC_TYPES = {"FULL_SYNC": "FULL", "INCREMENTAL_SYNC": "INCREMENTAL"}

STATUS_PAYLOAD_SCHEMA = record("job_id job_type processed_count error_count")


def job_time() -> Column:
    """Return the end time of a job in the ledger, falling back to its start time."""
    return F.coalesce("end_time", "start_time")


def build_status_messages(
    statuses: DataFrame, correlation_id: Column | str | None = None
) -> DataFrame:
    """Add the message columns to rows with ``event_type``, ``event_time`` and the payload fields.

    A failure always reports at least one error, and a job's start event is sent before its end event.
    """
    error_count = F.greatest(
        "error_count", F.when(F.col("event_type") == BATCH_FAILED, 1)
    )
    event_id = deterministic_event_id("job_id", "event_type")
    payload_json = to_compact_json(F.struct(*STATUS_PAYLOAD_SCHEMA.names))
    return statuses.withColumn("error_count", error_count).withColumns(
        {
            "topic": F.lit(STATUS_TOPIC),
            "msg_key": F.when(is_non_empty("job_id"), F.col("job_id")).otherwise(
                event_id
            ),
            "msg_value": encode(
                event_id,
                "event_type",
                "event_time",
                payload_json,
                correlation_id=F.lit(correlation_id),
            ),
            "subject": F.col("job_id"),
            "send_order": build_struct(
                "job_id", closes=F.col("event_type") != BATCH_STARTED
            ),
        }
    )


def status_changes(decoded: DataFrame) -> DataFrame:
    """Return the status topic's BATCH_ events as typed rows, including those without a job id."""
    is_status_event = (F.col("topic") == STATUS_TOPIC) & F.col("event_type").isin(
        *STATUS_BY_EVENT_TYPE
    )
    return decoded.filter(is_status_event).select(
        *LOG_ORDER,
        "data.job_id",
        "data.job_type",
        *alias_columns(
            state=lookup_value("event_type", STATUS_BY_EVENT_TYPE),
            state_time="event_time",
            processed_count=parse_unsigned_int("data.processed_count"),
            error_count=parse_unsigned_int("data.error_count"),
        ),
    )


def job_states(changes: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Return one row per job with its latest state, start and failure counts, and ``first`` status change.

    ``earlier`` is a previous result, built from other changes, to merge with. Changes may arrive out of order.
    """
    is_start = F.col("state") == "RUNNING"
    state_columns = (
        "state",
        "state_time",
        "job_type",
        "processed_count",
        "error_count",
    )
    states = changes.filter(is_non_empty("job_id")).select(
        "job_id",
        *state_columns,
        *alias_columns(
            starts=is_start.cast("long"),
            failures=(F.col("state") == "FAILED").cast("long"),
            first_started_at=F.when(is_start, F.col("state_time")),
            first=F.struct(*LOG_ORDER, "job_type", "state_time"),
            last=F.struct(*LOG_ORDER),
        ),
    )
    agg_funcs = {
        "starts": F.sum,
        "failures": F.sum,
        "first_started_at": F.min,
        "first": F.min,
        "last": F.max,
    }
    history_aggs = {name: agg_func(name) for name, agg_func in agg_funcs.items()}
    grouped = (states if earlier is None else states.unionByName(earlier)).groupBy(
        "job_id"
    )
    merged = grouped.agg(
        *alias_columns(
            current=F.max_by(F.struct(*state_columns), "last"), **history_aggs
        )
    )
    return merged.select("job_id", "current.*", *history_aggs)


def get_last_incremental_sync(jobs: DataFrame) -> DataFrame:
    """Return a single row with the maximum ``last_sync_date`` of all successful incremental syncs."""
    successful_syncs = jobs.filter(
        (F.col("job_type") == "INCREMENTAL_SYNC") & (F.col("status") == "SUCCESS")
    )
    return successful_syncs.agg(F.max("last_sync_date").alias("last_sync_date"))


def merge_sync_status(stored: DataFrame, jobs: DataFrame) -> DataFrame:
    """Merge ``jobs`` into the sync status table.

    For each sync type, keeps the latest attempt and the latest success that has a sync date. The table
    stores the timestamps used for ranking, so the result does not depend on how jobs are batched or ordered.
    """
    is_synced = (F.col("status") == "SUCCESS") & F.col("last_sync_date").isNotNull()
    candidates = jobs.filter(F.col("job_type").isin(*SYNC_TYPES)).select(
        "last_sync_date",
        *alias_columns(
            sync_type=lookup_value("job_type", SYNC_TYPES),
            synced_job_id="job_id",
            synced_at=F.when(is_synced, job_time()),
            total_laws_count=parse_unsigned_int("processed_laws", 0),
            total_articles_count=parse_unsigned_int("processed_articles", 0),
            latest_job_id="job_id",
            latest_at=job_time(),
            latest_status="status",
            is_new=F.lit(True),
        ),
    )
    success_struct = F.struct(
        "synced_at",
        "synced_job_id",
        "is_new",
        "last_sync_date",
        "total_laws_count",
        "total_articles_count",
    )
    merged = (
        candidates.unionByName(stored.withColumn("is_new", F.lit(False)))
        .groupBy("sync_type")
        .agg(
            F.max(F.when(F.col("synced_at").isNotNull(), success_struct))
            .dropFields("is_new")
            .alias("success"),
            F.max(
                F.struct("latest_at", "latest_job_id", "is_new", "latest_status")
            ).alias("attempt"),
        )
    )
    return conform_to_schema(
        merged.select("sync_type", "success.*", "attempt.*"), SYNC_STATUS
    )
