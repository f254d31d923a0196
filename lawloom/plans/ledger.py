"""Jobs that update and query the job ledger and sync status."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import matching_labels, alias_columns, or_default
from lawloom.functions.text import is_non_empty, parse_unsigned_int
from lawloom.functions.times import (
    descending_time_key,
    seconds_between,
    timestamp_literal,
)
from lawloom.operators.envelope import events
from lawloom.operators.frames import union_all
from lawloom.operators.job_status import (
    FINAL_STATUSES,
    JOB_STATUSES,
    JOB_TYPES,
    STATUS_PAYLOAD_SCHEMA,
    job_states,
    merge_sync_status,
    status_changes,
)
from lawloom.operators.keyed import semi_join_by_key
from lawloom.operators.ordering import get_top_rows, with_row_number
from lawloom.sources.job_ledger import read_ledger, record_jobs
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import STATUS_TOPIC

_COUNTER_COLUMNS = ("processed_laws", "processed_articles", "error_count")


def job_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF
) -> DataFrame:
    """Merge status messages into the ledger and return it with each job's ``action``.

    A job's last message sets its status and counters. Messages with no job id, or for a new job of an
    unknown type, are written to ``quarantine/status_events``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    ledger = read_ledger(warehouse, missing_ok=True)
    log = warehouse.read("topic_log")
    changes = materialize(
        status_changes(
            events(log, [STATUS_TOPIC], STATUS_PAYLOAD_SCHEMA, "event_type", "data")
        )
    )
    states = job_states(changes).select("job_id", F.struct("*").alias("told"))

    is_existing = F.col("status").isNotNull()
    has_message = F.col("told").isNotNull()
    insert_values = {
        "job_type": F.col("told.first.job_type"),
        "start_time": F.col("told.first.state_time"),
        "created_at": timestamp_literal(now),
    }
    upsert_values = {
        "status": F.col("told.state"),
        "end_time": F.when(
            F.col("told.state").isin(*FINAL_STATUSES), F.col("told.state_time")
        ),
        "processed_laws": or_default("told.processed_count", 0).cast("string"),
        "error_count": or_default("told.error_count", 0).cast("string"),
    }
    merged = materialize(
        ledger.join(states, "job_id", "full")
        .withColumns(
            {
                name: F.when(is_existing, F.col(name)).otherwise(value)
                for name, value in insert_values.items()
            }
            | {
                name: F.when(has_message, value).otherwise(F.col(name))
                for name, value in upsert_values.items()
            }
            | {
                "action": F.when(~is_existing, "inserted")
                .when(has_message, "updated")
                .otherwise("kept")
            }
        )
        .drop("told")
    )
    is_accepted = (F.col("action") != "inserted") | or_default(
        F.col("job_type").isin(*JOB_TYPES), False
    )
    missing_id_events = changes.filter(~is_non_empty("job_id")).withColumn(
        "problem", F.lit("no_job_id")
    )
    invalid_type_events = semi_join_by_key(
        changes, merged.filter(~is_accepted), ["job_id"]
    ).withColumn("problem", F.lit("bad_job_type"))
    with warehouse.transaction() as transaction:
        upserted_jobs = merged.filter(is_accepted & (F.col("action") != "kept"))
        record_jobs(
            warehouse,
            transaction,
            upserted_jobs.select(*ledger.columns).subtract(ledger),
        )
        transaction.replace(
            "quarantine/status_events",
            missing_id_events.unionByName(invalid_type_events),
        )
    return merged.filter(is_accepted).select(
        "job_id",
        "job_type",
        "status",
        "start_time",
        "end_time",
        *(
            parse_unsigned_int(counter).alias(counter)
            for counter in ("processed_laws", "error_count")
        ),
        "action",
    )


def sync_status_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the ledger's last successful run and latest attempt per sync type into ``sync_status``."""
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    merged = merge_sync_status(
        warehouse.read_or_empty("sync_status"), read_ledger(warehouse)
    )
    return warehouse.save("sync_status", merged).drop("synced_at", "latest_at")


def job_metrics(
    spark: SparkSession, data_dir: str, *, job_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the given jobs (default: all) with duration, outcome flags, parsed counters and validation issues."""
    jobs = read_ledger(Warehouse(spark, data_dir))
    if job_ids is not None:
        jobs = jobs.filter(F.col("job_id").isin(list(job_ids)))
    parse_failures = (
        F.col(counter).isNotNull() & parse_unsigned_int(counter).isNull()
        for counter in _COUNTER_COLUMNS
    )
    issues = {
        "no_job_id": F.col("job_id") == "",
        "bad_job_type": ~F.col("job_type").isin(*JOB_TYPES),
        "bad_status": ~F.col("status").isin(*JOB_STATUSES),
        "bad_counter": F.greatest(*parse_failures),
    }
    return jobs.select(
        "job_id",
        "job_type",
        "status",
        *alias_columns(
            duration_seconds=seconds_between("start_time", "end_time"),
            is_completed=F.col("status").isin(*FINAL_STATUSES),
            is_successful=F.col("status") == "SUCCESS",
            **{counter: parse_unsigned_int(counter) for counter in _COUNTER_COLUMNS},
            issues=matching_labels(issues),
        ),
    )


def job_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 20,
    days: int = 7,
    now: datetime = AS_OF
) -> DataFrame:
    """List the most 'recent' jobs and all 'failed' jobs from the last ``days`` days, each ranked newest first."""
    jobs = read_ledger(Warehouse(spark, data_dir))
    order_by = [descending_time_key("start_time"), "job_id"]
    failed_jobs = jobs.filter(
        (F.col("status") == "FAILED")
        & (F.col("start_time") >= timestamp_literal(now - timedelta(days)))
    )
    watchlists = {
        "recent": get_top_rows(jobs, order_by, limit),
        "failed": with_row_number(failed_jobs, "rank_no", order_by),
    }
    output_columns = (
        "job_id",
        "rank_no",
        "job_type",
        "status",
        "start_time",
        "end_time",
        "error_details",
    )
    return union_all(
        df.select(F.lit(name).alias("list_name"), *output_columns)
        for name, df in watchlists.items()
    )
