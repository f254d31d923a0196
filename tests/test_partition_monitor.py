"""Tests for partition monitoring thresholds and the generated reports."""

from pyspark.sql import functions as F

from lawloom.plans import partitions
from lawloom.plans.key_strategies import key_strategy_compare
from lawloom.sources.topic_log import FolderLog
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import ARTICLE_TOPIC, CONTENT_TOPIC, LAW_TOPIC
from tests.support import add_file, log_record, collect_rows, collect_sorted_values


def make_topic_tables(sizes_by_topic):
    partition_sizes = [
        (topic, n, size)
        for topic, sizes in sizes_by_topic.items()
        for n, size in enumerate(sizes)
    ]
    return {
        "topic_partitions": [
            {"topic": topic, "partition_no": n} for topic, n, _ in partition_sizes
        ],
        "topic_log": [
            log_record(topic, 1, partition=n) | {"msg_value": "x" * size}
            for topic, n, size in partition_sizes
        ],
    }


def test_hot_and_cold_partition_thresholds_are_exclusive(spark, tables):
    data_dir = tables(
        **make_topic_tables(
            {"at": [150, 50, 100], "beyond": [151, 49, 100], "idle": [0, 1]}
        )
    )
    skew_df = partitions.topic_skew_analysis(spark, data_dir)
    expected = [("at", [], []), ("beyond", [0], [1]), ("idle", [1], [])]
    assert (
        collect_sorted_values(skew_df, "topic", "hot_partitions", "cold_partitions")
        == expected
    )
    assert collect_sorted_values(
        partitions.topic_skew_analysis(spark, data_dir, topics=["at"]), "topic"
    ) == ["at"]


def test_partition_metrics_accepts_custom_log(spark, tables, tmp_path):
    add_file(str(tmp_path), "topic_log", [log_record("live", 7)])
    log = FolderLog(spark, str(tmp_path / "topic_log.parquet"))
    metrics_df = partitions.partition_metrics(
        spark, tables(**make_topic_tables({"stored": [5]})), log=log
    )
    assert collect_sorted_values(
        metrics_df, "topic", "is_declared", "record_count"
    ) == [("live", False, 1), ("stored", True, 0)]


def test_partition_skew_produces_warnings_and_rebalance_plans(
    spark, tables, out_dir, monkeypatch
):
    # Treat one byte as a megabyte so that small records can reach the variance thresholds.
    monkeypatch.setattr(partitions, "BYTES_PER_MB", 1)
    data_dir = tables(
        **make_topic_tables(
            {LAW_TOPIC: [100, 170], CONTENT_TOPIC: [100, 150], ARTICLE_TOPIC: [9] * 10}
        )
    )
    health_df = partitions.partition_health_report(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_values(
        health_df, "topic", "recommendations", "health", "overall_health"
    ) == [
        (ARTICLE_TOPIC, ["ok"], "good", "warning"),
        (CONTENT_TOPIC, ["ok"], "warning", "warning"),
        (LAW_TOPIC, ["high_variance"], "warning", "warning"),
    ]
    partitions.partition_rebalance_plan(spark, data_dir, out_dir=out_dir)

    read_table = Warehouse(spark, out_dir).read
    (report,) = collect_rows(read_table("reports/partition_health"))
    assert (
        len(report["topics"]),
        len(report["warnings"]),
        report["critical_issues"],
    ) == (3, 2, [])
    plans = {
        plan["topic"]: plan
        for plan in collect_rows(read_table("reports/rebalance_plan"))
    }
    assert plans[LAW_TOPIC]["key_strategy"] == "improved_hash_with_time"
    assert (
        plans[ARTICLE_TOPIC]["migration_steps"][0]
        == "Create legal-article-events-v2 with 6 partitions"
    )
    assert plans[CONTENT_TOPIC]["migration_steps"] == []


def test_partition_count_scales_with_volume_within_bounds(spark):
    cases = [
        (LAW_TOPIC, 0, 1),
        (LAW_TOPIC, 1_814_399, 2),
        (LAW_TOPIC, 1_814_400, 3),
        ("other", 10**12, 12),
    ]
    volumes_df = spark.createDataFrame(
        cases, "topic string, messages long, wanted long"
    )
    estimates_df = volumes_df.withColumn(
        "needed",
        partitions.estimate_required_partitions(F.col("topic"), F.col("messages")),
    )
    assert collect_sorted_values(estimates_df, "topic", "messages", "needed") == cases


def test_key_strategy_report_flags_significant_improvement(spark, tables, out_dir):
    single_law_rows = [
        {"id": n, "env": "BLUE", "law_id": "A", "ministry_code": str(n)}
        for n in range(1, 31)
    ]
    scores = collect_rows(
        key_strategy_compare(spark, tables(law_list=single_law_rows), out_dir=out_dir)
    )
    law_scores = {
        row["strategy"]: row["distribution_score"]
        for row in scores
        if row["table_name"] == "law_list"
    }
    (report,) = collect_rows(Warehouse(spark, out_dir).read("reports/key_strategies"))
    assert law_scores["optimized"] > law_scores["legacy"] + 10
    assert (
        report["law_score_clearly_improves"]
        and report["optimized_average_score"] > report["legacy_average_score"]
    )
