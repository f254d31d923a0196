"""Partition monitoring: sizes, skew, health, consumer lag and hot keys.

Each job reads the live ``log`` if provided, or the ``topic_log`` table otherwise. The ``topic_partitions``
table lists the declared partitions, since empty partitions cannot be inferred from the records.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.functions.columns import (
    matching_labels,
    alias_columns,
    or_default,
    lookup_value,
)
from lawloom.functions.measures import distribution_score
from lawloom.functions.nested import build_struct
from lawloom.functions.text import render_template, utf8_size
from lawloom.operators.envelope import PARTITION_COLUMNS, filter_by_topics
from lawloom.operators.keyed import top_per_key
from lawloom.operators.lag import compute_consumer_group_lag
from lawloom.sources.offsets import read_committed_offsets
from lawloom.sources.topic_log import TopicLog
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import (
    ARTICLE_TOPIC,
    CONTENT_TOPIC,
    DATA_TOPICS,
    LAW_TOPIC,
    NOTIFICATION_TOPIC,
    STATUS_TOPIC,
    SUCCESSOR_SUFFIX,
)

BYTES_PER_MB = 1_048_576
ESTIMATED_RECORD_BYTES = 1024

# Thresholds for partition size variance, in MB squared.
WARNING_VARIANCE = 500
HIGH_VARIANCE = 1000


class TopicCapacity(NamedTuple):
    """A topic's per-consumer throughput (messages per second) and its minimum and maximum partition counts."""

    rate: int
    fewest: int
    most: int


TOPIC_CAPACITIES = {
    LAW_TOPIC: TopicCapacity(10, 1, 5),
    CONTENT_TOPIC: TopicCapacity(50, 2, 10),
    ARTICLE_TOPIC: TopicCapacity(200, 6, 20),
    STATUS_TOPIC: TopicCapacity(5, 1, 1),
    NOTIFICATION_TOPIC: TopicCapacity(20, 1, 3),
}
DEFAULT_CAPACITY = TopicCapacity(50, 1, 12)
# Capacity planning assumes 70% consumer utilization over a day.
BUSY_SECONDS_PER_DAY = 60_480

_MIGRATION_STEPS = (
    "Create {new_topic} with {recommended_partitions} partitions",
    "Move the senders over, a tenth at a time within 24 hours",
    "Copy the records of {topic} with the topic_migration job",
    "Retire {topic}",
)


def partition_metrics(
    spark: SparkSession, data_dir: str, *, log: TopicLog | None = None
) -> DataFrame:
    """Return the offsets, record count and size of every declared or non-empty partition.

    ``estimated_bytes`` is derived from offsets only, for comparison with the actual ``size_bytes``.
    """
    warehouse = Warehouse(spark, data_dir)
    declared = warehouse.read_or_empty("topic_partitions").select(
        *PARTITION_COLUMNS, F.lit(True).alias("is_declared")
    )
    offset_span = or_default(F.col("end_offset") - F.col("begin_offset"), 0)
    return declared.join(
        _aggregate_partition_metrics(_read_records(warehouse, log)),
        PARTITION_COLUMNS,
        "full",
    ).select(
        *PARTITION_COLUMNS,
        *alias_columns(
            is_declared=or_default("is_declared", False),
            record_count=or_default("record_count", 0),
            size_bytes=or_default("size_bytes", 0),
            begin_offset="begin_offset",
            end_offset="end_offset",
            offset_span=offset_span,
            estimated_bytes=offset_span * ESTIMATED_RECORD_BYTES,
            last_produced_at="last_produced_at",
        ),
    )


def topic_skew_analysis(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] | None = None,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Report data skew across the declared partitions of the given topics (all topics by default).

    A partition is hot if it exceeds 1.5 times the average size, and cold if it is non-empty but below
    half the average.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    return warehouse.report("topic_skew", _compute_topic_skew(warehouse, log, topics))


def partition_health_report(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Rate each data topic as 'good', 'warning' or 'critical' and recommend changes.

    ``overall_health`` is the worst rating across these topics.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    partition_count = F.col("total_partitions")
    variance = F.col("size_variance")
    is_critical = F.size("hot_partitions") > 0
    is_skewed = variance > WARNING_VARIANCE
    recommendations = matching_labels(
        {
            "high_variance": variance > HIGH_VARIANCE,
            "hot_partitions": is_critical,
            "many_cold": F.size("cold_partitions") * 10 > partition_count * 3,
            "fewer_partitions": (F.col("topic") == LAW_TOPIC) & (partition_count > 5),
            "more_partitions": (F.col("topic") == ARTICLE_TOPIC)
            & (partition_count < 10),
        }
    )

    def classify_health(critical: Column, skewed: Column) -> Column:
        return F.when(critical, "critical").when(skewed, "warning").otherwise("good")

    def collect_issues(condition: Column, template: str) -> Column:
        issue = render_template(
            template,
            {
                "topic": "topic",
                "hot": "hot_partitions",
                "variance": F.round(variance, 1),
            },
        )
        return F.sort_array(F.collect_list(F.when(condition, issue)))

    topic_health = build_struct(
        "topic",
        partition_count=partition_count,
        size_variance=variance,
        recommendations=F.when(F.size(recommendations) > 0, recommendations).otherwise(
            F.lit(["ok"])
        ),
        health=classify_health(is_critical, is_skewed),
    )
    report = _compute_topic_skew(warehouse, log, DATA_TOPICS).agg(
        *alias_columns(
            overall_health=classify_health(
                F.bool_or(is_critical), F.bool_or(is_skewed)
            ),
            topics=F.sort_array(F.collect_list(topic_health)),
            critical_issues=collect_issues(
                is_critical, "{topic}: hot partitions {hot}"
            ),
            warnings=collect_issues(
                is_skewed, "{topic}: partition sizes have a variance of {variance}"
            ),
        )
    )
    return warehouse.report("partition_health", report).select(
        F.inline("topics"), "overall_health"
    )


def partition_rebalance_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] | None = None,
    out_dir: str | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Recommend a partition count and key strategy per topic, treating its records as one day's volume.

    Topics that need a different partition count get a ``new_topic``, plus migration steps in the report.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    recommended_partitions = estimate_required_partitions(
        F.col("topic"), F.col("total_messages")
    )
    plan = _compute_topic_skew(warehouse, log, topics).select(
        "topic",
        *alias_columns(
            current_partitions="total_partitions",
            total_messages="total_messages",
            recommended_partitions=recommended_partitions,
            key_strategy=F.when(
                F.col("size_variance") > HIGH_VARIANCE, "improved_hash_with_time"
            ).otherwise("current"),
            new_topic=F.when(
                recommended_partitions != F.col("total_partitions"),
                F.concat("topic", F.lit(SUCCESSOR_SUFFIX)),
            ),
        ),
    )
    steps = F.array(
        *(
            render_template(step, {name: name for name in plan.columns})
            for step in _MIGRATION_STEPS
        )
    )
    plan_with_steps = plan.withColumn(
        "migration_steps",
        F.when(F.col("new_topic").isNull(), F.array()).otherwise(steps),
    )
    return warehouse.report("rebalance_plan", plan_with_steps).drop("migration_steps")


def consumer_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: Sequence[str] | None = None,
    log: TopicLog | None = None,
) -> DataFrame:
    """Return each consumer group's lag per declared partition, measured in offsets, records and age.

    Includes offsets that consumers have committed to the warehouse directory. For a group with no
    committed offset, lag is measured from the partition's first record.
    """
    warehouse = Warehouse(spark, data_dir)
    return compute_consumer_group_lag(
        filter_by_topics(read_committed_offsets(warehouse), topics),
        _read_records(warehouse, log, topics),
    )


def hot_keys(
    spark: SparkSession, data_dir: str, *, limit: int = 10, log: TopicLog | None = None
) -> DataFrame:
    """Return the top keys by record count in each topic, to help diagnose hot partitions."""
    records = _read_records(Warehouse(spark, data_dir), log)
    key_stats = (
        records.filter(F.col("msg_key").isNotNull())
        .groupBy("topic", "msg_key")
        .agg(
            *alias_columns(
                records=F.count("*"),
                size_bytes=F.sum(utf8_size("msg_value")),
                partitions=F.count_distinct("partition_no"),
            )
        )
    )
    top_keys = top_per_key(key_stats, ["topic"], [F.desc("records"), "msg_key"], limit)
    return top_keys.join(records.groupBy("topic").count(), "topic").select(
        "topic",
        "msg_key",
        "rank_no",
        "records",
        "size_bytes",
        "partitions",
        (F.col("records") / F.col("count")).alias("topic_share"),
    )


def estimate_required_partitions(topic: Column, daily_messages: Column) -> Column:
    """Estimate the partition count needed for a topic's daily volume, clamped to its allowed range."""
    rate, min_partitions, max_partitions = (
        lookup_value(
            topic,
            {name: capacity[index] for name, capacity in TOPIC_CAPACITIES.items()},
            default,
        )
        for index, default in enumerate(DEFAULT_CAPACITY)
    )
    required_partitions = F.floor(daily_messages / (rate * BUSY_SECONDS_PER_DAY))
    return F.least(F.greatest(required_partitions, min_partitions), max_partitions)


def _read_records(
    warehouse: Warehouse, log: TopicLog | None, topics: Sequence[str] | None = None
) -> DataFrame:
    return (
        log.read(topics)
        if log
        else filter_by_topics(warehouse.read("topic_log"), topics)
    )


def _aggregate_partition_metrics(records: DataFrame) -> DataFrame:
    return records.groupBy(*PARTITION_COLUMNS).agg(
        *alias_columns(
            record_count=F.count("*"),
            size_bytes=F.sum(utf8_size("msg_value")),
            begin_offset=F.min("offset_no"),
            end_offset=F.max("offset_no") + 1,
            last_produced_at=F.max("produced_at"),
        )
    )


def _compute_topic_skew(
    warehouse: Warehouse, log: TopicLog | None, topics: Sequence[str] | None
) -> DataFrame:
    """Compute skew metrics per declared topic. Hot and cold checks use integer byte counts to avoid rounding errors."""
    declared = filter_by_topics(warehouse.read("topic_partitions"), topics)
    partitions = declared.join(
        _aggregate_partition_metrics(_read_records(warehouse, log, topics)),
        PARTITION_COLUMNS,
        "left",
    )
    size_bytes = or_default("size_bytes", 0)
    record_count = or_default("record_count", 0)
    topic_stats = partitions.groupBy("topic").agg(
        *alias_columns(
            total_partitions=F.count("*"),
            total_messages=F.sum(record_count),
            total_size_mb=F.sum(size_bytes) / BYTES_PER_MB,
            avg_size_mb=F.avg(size_bytes) / BYTES_PER_MB,
            max_size_mb=F.max(size_bytes) / BYTES_PER_MB,
            min_size_mb=F.min(size_bytes) / BYTES_PER_MB,
            size_variance=F.var_pop(size_bytes / BYTES_PER_MB),
            _total=F.sum(size_bytes),
            _sizes=F.sort_array(
                F.collect_list(build_struct("partition_no", size=size_bytes))
            ),
            _score=distribution_score(F.var_pop(record_count), F.sum(record_count)),
        )
    )
    twice_partition_count = 2 * F.col("total_partitions")
    total_bytes = F.col("_total")
    hot = F.filter(
        "_sizes",
        lambda partition: partition["size"] * twice_partition_count > 3 * total_bytes,
    )
    cold = F.filter(
        "_sizes",
        lambda partition: (partition["size"] > 0)
        & (partition["size"] * twice_partition_count < total_bytes),
    )
    outliers = alias_columns(
        hot_partitions=hot["partition_no"], cold_partitions=cold["partition_no"]
    )
    return topic_stats.select(
        "*", *outliers, *alias_columns(distribution_score="_score")
    ).drop("_total", "_sizes", "_score")
