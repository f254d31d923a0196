"""Data quality checks: validation of incoming laws, source freshness and store integrity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import (
    ColumnLike,
    matching_labels,
    alias_columns,
    or_default,
)
from lawloom.functions.nested import build_struct
from lawloom.functions.text import is_non_empty
from lawloom.functions.times import parse_law_date, seconds_between, timestamp_literal
from lawloom.operators.envelope import LOG_ORDER, events
from lawloom.operators.frames import union_all
from lawloom.schemas import ARTICLE_KEY, record
from lawloom.sources.law_store import LawStore
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import LAW_TOPIC

REQUIRED_FIELDS = record("law_id law_master_no law_name enforcement_date")
MAX_NAME_LENGTH = 500
PASSING_SCORE = 0.95
MAX_REPORTED_ISSUES = 10


def law_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming law event that fails validation, with all the rules it violates."""
    validated = _validate_laws(Warehouse(spark, data_dir)).withColumn(
        "issue_count", F.size("issues")
    )
    invalid_events = validated.filter(F.col("issue_count") > 0)
    return invalid_events.select(
        "partition_no", "offset_no", "event_id", "law_id", "issues", "issue_count"
    )


def law_quality_gate(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Check that at least 95% of incoming laws pass validation, and return a single-row report.

    An empty load fails. The report includes the first few issues as a starting point for debugging.
    """
    return write_quality_report(Warehouse.for_job(spark, data_dir, out_dir))


def write_quality_report(warehouse: Warehouse) -> DataFrame:
    """Write the :func:`law_quality_gate` report to ``reports/quality_gate`` and return it."""
    validated = materialize(
        _validate_laws(warehouse).select(*LOG_ORDER, "law_id", "issues")
    )
    order = [*LOG_ORDER, "rule_no"]
    issues = validated.select("*", F.posexplode("issues").alias("rule_no", "issue"))
    entry = build_struct(
        *order, text=F.concat_ws(": ", or_default("law_id", "unknown"), "issue")
    )
    first_issues = (
        issues.orderBy(*order)
        .limit(MAX_REPORTED_ISSUES)
        .agg(F.sort_array(F.collect_list(entry))["text"])
    )

    valid_count = F.count_if(F.size("issues") == 0)
    score = or_default(F.try_divide(valid_count, F.count("*")), 0.0)
    metrics = validated.agg(
        *alias_columns(
            total_laws=F.count("*"),
            valid_laws=valid_count,
            quality_score=score,
            is_valid=score >= PASSING_SCORE,
            total_issues=or_default(F.sum(F.size("issues")), 0),
        )
    )
    return warehouse.report(
        "quality_gate", metrics.withColumn("first_issues", first_issues.scalar())
    )


def data_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age_hours: float = 25,
    now: datetime = AS_OF,
) -> DataFrame:
    """Label each ministry, topic and API endpoint 'fresh' if updated within ``max_age_hours``, otherwise 'stale'."""
    store = LawStore.open(spark, data_dir)

    def get_last_updates(
        source_kind: str, df: DataFrame, source_col: str, timestamp_col: ColumnLike
    ) -> DataFrame:
        grouped = df.filter(F.col(source_col).isNotNull()).groupBy(
            F.col(source_col).alias("source_name")
        )
        return grouped.agg(F.max(timestamp_col).alias("last_update")).select(
            F.lit(source_kind).alias("source_kind"), "*"
        )

    succeeded_at = F.when(F.col("error_class").isNull(), F.col("fetched_at"))
    sources = union_all(
        [
            get_last_updates(
                "ministry", store.active("law_list"), "ministry_name", "updated_at"
            ),
            get_last_updates(
                "topic", store.warehouse.read("topic_log"), "topic", "produced_at"
            ),
            get_last_updates(
                "endpoint",
                store.warehouse.read("api_responses"),
                "endpoint",
                succeeded_at,
            ),
        ]
    )
    age = seconds_between("last_update", timestamp_literal(now)) / 3600
    return sources.withColumns(
        {
            "age_hours": age,
            "status": F.when(age <= max_age_hours, "fresh").otherwise("stale"),
        }
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published laws with orphaned, missing or duplicate rows. The store enforces no foreign keys."""
    store = LawStore.open(spark, data_dir)
    law_id = or_default("law_id", "").alias("law_id")
    one = F.lit(1)
    article_counts = store.active("law_articles").groupBy(law_id, *ARTICLE_KEY).count()
    row_counts = union_all(
        [
            store.active("law_list").select(law_id, *alias_columns(list_rows=one)),
            store.active("law_content").select(
                law_id, *alias_columns(content_rows=one)
            ),
            article_counts.select(
                "law_id",
                *alias_columns(
                    article_rows="count", surplus_article_rows=F.col("count") - 1
                ),
            ),
        ]
    )
    counts_by_law = row_counts.groupBy("law_id").agg(
        *(or_default(F.sum(name), 0).alias(name) for name in row_counts.columns[1:])
    )
    in_law_list = F.col("list_rows") > 0
    findings = matching_labels(
        {
            "no_law_id": F.col("law_id") == "",
            "orphan": ~in_law_list,
            "repeated_law": F.col("list_rows") > 1,
            "no_content": in_law_list & (F.col("content_rows") == 0),
            "no_articles": in_law_list & (F.col("article_rows") == 0),
            "repeated_articles": F.col("surplus_article_rows") > 0,
        }
    )
    return counts_by_law.withColumn("findings", findings).filter(F.size("findings") > 0)


def _validate_laws(warehouse: Warehouse) -> DataFrame:
    enforcement_date = "data.enforcement_date"
    rules = {
        f"missing_{field}": ~is_non_empty(f"data.{field}")
        for field in REQUIRED_FIELDS.names
    } | {
        "bad_enforcement_date": is_non_empty(enforcement_date)
        & parse_law_date(enforcement_date).isNull(),
        "name_too_long": F.length("data.law_name") > MAX_NAME_LENGTH,
    }
    issues = matching_labels(rules).alias("issues")
    return events(
        warehouse.read("topic_log"), [LAW_TOPIC], REQUIRED_FIELDS, "data.law_id", issues
    )
