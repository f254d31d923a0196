"""Alert escalation for components with consecutive failures."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, or_default
from lawloom.operators.frames import union_all
from lawloom.operators.job_status import FINAL_STATUSES, job_time
from lawloom.operators.notifications import Route, resolve_route
from lawloom.operators.ordering import with_row_number
from lawloom.sources.job_ledger import read_ledger
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Warehouse

# Successes are recorded in the alert history but do not trigger notifications.
FAILURES_ONLY = {"INFO": Route(enabled=False)}

_ALERT_KEY = ["origin", "origin_id"]
_COMPONENT_KEY = ["origin", "component"]


def failure_escalation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    critical_streak: int = 3,
    routes: Mapping[str, Route] = FAILURES_ONLY,
) -> DataFrame:
    """Alert on every finished job and failed API call, escalating to CRITICAL after repeated failures.

    ``streak`` counts consecutive failures per job type or endpoint. ``routes`` overrides the default routing for
    the given levels. Alerts not raised by an earlier run are appended to ``alert_history`` and, if their level is
    enabled, to ``escalation_outbox`` once per room. Returns all alerts, both existing and new.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    is_job = F.col("origin") == "job"
    streak = F.col("streak")
    level = (
        F.when(streak == 0, "INFO")
        .when(streak >= critical_streak, "CRITICAL")
        .when(is_job & (F.col("component") == "VALIDATION"), "WARNING")
        .otherwise("ERROR")
    )
    alertable_df = (
        _with_failure_streaks(_read_attempts(warehouse))
        .filter(is_job | F.col("failed"))
        .withColumn("level", level)
    )
    routed_df = alertable_df.withColumn("route", resolve_route(F.col("level"), routes))
    alerts = materialize(
        routed_df.select(
            *_ALERT_KEY, "component", "raised_at", "streak", "level", "route.*"
        )
    )

    existing_alerts = (
        warehouse.read("alert_history")
        if warehouse.has("alert_history")
        else alerts.limit(0)
    )
    with warehouse.transaction() as transaction:
        new_alerts = transaction.append_now(
            "alert_history", alerts.join(existing_alerts, _ALERT_KEY, "left_anti")
        )
        transaction.append(
            "escalation_outbox",
            new_alerts.withColumn("room", F.explode("rooms")).drop("enabled", "rooms"),
        )
    return alerts


def _read_attempts(warehouse: Warehouse) -> DataFrame:
    finished_jobs = read_ledger(warehouse).filter(F.col("status").isin(*FINAL_STATUSES))
    job_attempts = finished_jobs.select(
        *alias_columns(origin=F.lit("job"), origin_id="job_id", component="job_type"),
        *alias_columns(raised_at=job_time(), failed=F.col("status") == "FAILED"),
    )
    api_attempts = warehouse.read("api_responses").select(
        *alias_columns(
            origin=F.lit("api"),
            origin_id=F.col("response_id").cast("string"),
            component="endpoint",
        ),
        *alias_columns(raised_at="fetched_at", failed=F.col("error_class").isNotNull()),
        "response_id",
    )
    return materialize(union_all([job_attempts, api_attempts.distinct()]))


def _with_failure_streaks(attempts: DataFrame) -> DataFrame:
    """Add ``streak``, the failure count since the last success. Both passes distribute each component across tasks."""
    numbered_df = materialize(
        with_row_number(
            attempts, "place", ["raised_at", "response_id", "origin_id"], _COMPONENT_KEY
        )
    )
    running_max_columns = {"last_success": F.when(~F.col("failed"), F.col("place"))}
    last_success_df = with_row_number(
        numbered_df,
        "row_no",
        ["place"],
        _COMPONENT_KEY,
        earlier_maxima=running_max_columns,
    )
    streak = F.when(
        F.col("failed"), F.col("place") - or_default("last_success", 0)
    ).otherwise(0)
    return last_success_df.withColumn("streak", streak)
