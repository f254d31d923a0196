"""Run metrics and reconciliation derived from the topic log, and system health checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lawloom.functions.columns import matching_labels, alias_columns, or_default
from lawloom.functions.measures import health_window_start, is_degraded
from lawloom.functions.nested import build_struct
from lawloom.functions.text import (
    is_non_empty,
    render_template,
    utf8_size,
    parse_unsigned_int,
)
from lawloom.functions.times import seconds_between
from lawloom.operators.envelope import (
    EVENT_ORDER,
    LOG_ORDER,
    POSITION_COLUMNS,
    decode,
    events,
    decode_valid_records,
)
from lawloom.operators.keyed import first_per_key, top_per_key
from lawloom.schemas import record
from lawloom.sources.law_store import LawStore
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import (
    ARTICLE_TOPIC,
    BATCH_COMPLETED,
    BATCH_FAILED,
    BATCH_STARTED,
    CONTENT_TOPIC,
    DATA_TOPICS,
    LAW_TOPIC,
    STATUS_TOPIC,
)

MAX_REPORTED_WARNINGS = 5

_SUMMARY_TEMPLATE = """\
Run {correlation_id} finished in {seconds} s
Laws: {new_laws} new, {updated_laws} updated
Articles: {new_articles} new, {updated_articles} updated{warnings}"""


def produce_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return producer metrics per run: messages, failures, bytes, throughput and health."""
    records = decode_valid_records(Warehouse(spark, data_dir).read("topic_log")).filter(
        F.col("correlation_id").isNotNull()
    )
    has_failed = F.col("message_status") == "FAILED"
    sent_count = F.count_if(~has_failed)
    failed_count = F.count_if(has_failed)
    duration = seconds_between(F.min("produced_at"), F.max("produced_at"))
    return records.groupBy("correlation_id").agg(
        *alias_columns(
            messages_sent=sent_count,
            messages_failed=failed_count,
            bytes_sent=F.sum(F.when(has_failed, 0).otherwise(utf8_size("msg_value"))),
            first_at=F.min("produced_at"),
            last_at=F.max("produced_at"),
            duration_seconds=duration,
            messages_per_second=or_default(F.try_divide(sent_count, duration), 0.0),
            error_rate=failed_count / F.count("*"),
            health=F.when(
                is_degraded(failed_count, F.count("*")), "degraded"
            ).otherwise("healthy"),
        )
    )


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's received event count with the count in its final status, and list missing stages."""
    payload_schema = record("processed_count error_count")
    reported = (
        parse_unsigned_int("data.processed_count", 0)
        + parse_unsigned_int("data.error_count", 0)
    ).alias("reported")
    log = Warehouse(spark, data_dir).read("topic_log")
    received_events = events(
        log,
        [*DATA_TOPICS, STATUS_TOPIC],
        payload_schema,
        "correlation_id",
        "event_type",
        reported,
    )

    def is_status(*event_types: str) -> Column:
        return (F.col("topic") == STATUS_TOPIC) & F.col("event_type").isin(*event_types)

    law_count, content_count, article_count = (
        F.count_if(F.col("topic") == t)
        for t in (LAW_TOPIC, CONTENT_TOPIC, ARTICLE_TOPIC)
    )
    expected_count = F.max_by(
        "reported",
        F.when(is_status(BATCH_COMPLETED, BATCH_FAILED), F.struct(*LOG_ORDER)),
    )
    count_diff = expected_count - law_count - content_count - article_count
    missing_stage_checks = {
        "start": F.count_if(is_status(BATCH_STARTED)) == 0,
        "laws": law_count == 0,
        "contents": content_count == 0,
        "articles": article_count == 0,
        "end": expected_count.isNull(),
    }
    runs = received_events.filter(F.col("correlation_id").isNotNull()).groupBy(
        "correlation_id"
    )
    return runs.agg(
        *alias_columns(
            law_events=law_count,
            content_events=content_count,
            article_events=article_count,
            expected_events=expected_count,
            shortfall=count_diff,
            outcome=F.when(expected_count.isNull(), "OPEN")
            .when(count_diff == 0, "COMPLETED")
            .otherwise("FAILED"),
            missing_stages=matching_labels(missing_stage_checks),
        )
    )


def run_problem_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an alert message for each run that fails reconciliation.

    The level is ERROR if the reported and received event counts differ, and WARNING if the run only
    has missing stages.
    """
    runs = run_reconciliation(spark, data_dir)
    has_failed = F.col("outcome") == "FAILED"
    has_missing_stages = F.size("missing_stages") > 0
    template_values = {
        "run": "correlation_id",
        "expected": "expected_events",
        "arrived": F.col("expected_events") - F.col("shortfall"),
        "stages": F.array_join("missing_stages", ", "),
    }
    message = F.concat_ws(
        "\n",
        render_template("Run {run} needs attention", template_values),
        F.when(
            has_failed,
            render_template(
                "It reported {expected} events, but {arrived} arrived", template_values
            ),
        ),
        F.when(
            has_missing_stages,
            render_template("Missing stages: {stages}", template_values),
        ),
    )
    level = F.when(has_failed, "ERROR").otherwise("WARNING")
    return runs.filter(has_failed | has_missing_stages).select(
        "correlation_id", *alias_columns(level=level, message=message)
    )


def run_summary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a summary message per run: new and updated laws and articles, duration and the first warnings.

    A write counts as new if it is the first for its key in the entire log and the key is not in the
    standby environment. Each warning identifies an event without a law id.
    """
    store = LawStore.open(spark, data_dir)
    payload_schema = record("law_id", articles=ArrayType(record("article_no")))
    article_nos = F.when(
        F.col("topic") == ARTICLE_TOPIC, F.col("data.articles.article_no")
    ).alias("article_nos")
    received_events = events(
        store.warehouse.read("topic_log"),
        DATA_TOPICS,
        payload_schema,
        "correlation_id",
        "data.law_id",
        article_nos,
    )
    received_events = materialize(received_events.drop("event_id"))
    has_law_id = is_non_empty("law_id")
    is_law_write = has_law_id & (F.col("topic") == LAW_TOPIC)

    exploded_articles = received_events.filter(has_law_id).withColumn(
        "article_no", F.explode("article_nos")
    )
    article_writes = exploded_articles.fillna({"article_no": ""})
    top_level_articles = store.standby("law_articles").filter(
        F.coalesce("paragraph_no", "item_no", "subitem_no").isNull()
    )
    new_laws = _count_new_keys(
        received_events.filter(is_law_write),
        store.standby("law_list").select("law_id"),
        "new_laws",
    )
    new_articles = _count_new_keys(
        article_writes,
        top_level_articles.select(F.col("law_key").alias("law_id"), "article_no"),
        "new_articles",
    )

    run_events = received_events.filter(F.col("correlation_id").isNotNull())
    runs = run_events.groupBy("correlation_id").agg(
        *alias_columns(
            laws=F.count_if(is_law_write),
            articles=F.sum(F.when(has_law_id, F.array_size("article_nos"))),
            processing_seconds=seconds_between(
                F.min("produced_at"), F.max("produced_at")
            ),
        )
    )
    for aggregate in (
        new_laws,
        new_articles,
        _collect_first_warnings(run_events.filter(~has_law_id)),
    ):
        runs = runs.join(aggregate, "correlation_id", "left")
    summaries = runs.fillna(0, ["articles", "new_laws", "new_articles"]).select(
        "correlation_id",
        *alias_columns(
            new_laws="new_laws",
            updated_laws=F.col("laws") - F.col("new_laws"),
            new_articles="new_articles",
            updated_articles=F.col("articles") - F.col("new_articles"),
            processing_seconds="processing_seconds",
            warnings=F.coalesce("warnings", F.array()),
        ),
    )
    warning_text = F.concat(
        F.lit("\nEvents without a law id: "), F.array_join("warnings", ", ")
    )
    extra_values = {
        "seconds": F.round("processing_seconds", 1),
        "warnings": F.when(F.size("warnings") > 0, warning_text),
    }
    return summaries.withColumn(
        "message",
        render_template(
            _SUMMARY_TEMPLATE, {name: name for name in summaries.columns} | extra_values
        ),
    )


def system_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statute API and producer health for each 30-minute window in which either was active.

    A component is 'unhealthy' if it had no activity and 'degraded' if its error rate exceeded 10%.
    """
    warehouse = Warehouse(spark, data_dir)
    calls = (
        warehouse.read("api_responses")
        .select("response_id", "fetched_at", "error_class", "response_ms")
        .distinct()
    )
    api_metrics = calls.groupBy(health_window_start("fetched_at")).agg(
        *alias_columns(
            api_calls=F.count("*"),
            api_failures=F.count("error_class"),
            avg_response_ms=F.avg("response_ms"),
        )
    )
    # Tombstones have no envelope and do not count as failures.
    has_failed = F.coalesce(
        F.col("defect") != "null_value", F.col("message_status") == "FAILED"
    )
    records_by_window = decode(warehouse.read("topic_log")).groupBy(
        health_window_start("produced_at")
    )
    log_metrics = records_by_window.agg(
        *alias_columns(log_records=F.count("*"), log_failures=F.count_if(has_failed))
    )
    windows = api_metrics.join(log_metrics, "window_start", "full")

    def classify_health(total_col: str, failures_col: str) -> Column:
        degraded = is_degraded(F.col(failures_col), F.col(total_col))
        return (
            F.when(F.col(total_col) == 0, "unhealthy")
            .when(degraded, "degraded")
            .otherwise("healthy")
        )

    api_count_cols = ("api_calls", "api_failures")
    log_count_cols = ("log_records", "log_failures")
    all_healthy = (classify_health(*api_count_cols) == "healthy") & (
        classify_health(*log_count_cols) == "healthy"
    )
    return windows.fillna(0, [*api_count_cols, *log_count_cols]).select(
        "window_start",
        *api_count_cols,
        "avg_response_ms",
        classify_health(*api_count_cols).alias("api_status"),
        *log_count_cols,
        classify_health(*log_count_cols).alias("log_status"),
        F.when(all_healthy, "healthy").otherwise("unhealthy").alias("overall_status"),
    )


def _count_new_keys(
    writes: DataFrame, existing_keys: DataFrame, output_col: str
) -> DataFrame:
    """Count the keys first written by each run, excluding those in ``existing_keys``."""
    key_cols = existing_keys.columns
    first_writes = first_per_key(
        writes.select(*key_cols, "correlation_id", *EVENT_ORDER), key_cols, EVENT_ORDER
    )
    return (
        first_writes.join(existing_keys.distinct(), key_cols, "left_anti")
        .groupBy("correlation_id")
        .agg(F.count("*").alias(output_col))
    )


def _collect_first_warnings(invalid_events: DataFrame) -> DataFrame:
    first_events = top_per_key(
        invalid_events, ["correlation_id"], LOG_ORDER, MAX_REPORTED_WARNINGS
    )
    entry = build_struct("rank_no", text=F.concat_ws(":", *POSITION_COLUMNS))
    return first_events.groupBy("correlation_id").agg(
        F.sort_array(F.collect_list(entry))["text"].alias("warnings")
    )
