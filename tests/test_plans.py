"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from lawloom.operators import block_join, keyed
from lawloom.operators.keyed import join_by_key, last_per_key, bloom_filter_by_key
from lawloom.plans.document_reads import processing_log_latest
from lawloom.plans.law_reads import recent_laws
from lawloom.plans.law_writes import article_upsert
from lawloom.plans.quality import law_quality_issues
from tests.support import collect_sorted_values


@pytest.fixture
def session(spark):
    """Return a session with untruncated plan output and auto-broadcast disabled to simulate large tables."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_broadcast_session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return no_broadcast_session


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_message_plan_pushes_down_filter_and_parses_and_shuffles_once(
    session, awkward_dir, plan_of
):
    plan = plan_of(law_quality_issues(session, awkward_dir))
    assert "EqualTo(topic,legal-law-events)" in plan
    assert not re.search(r"Filter .*from_json", plan)
    assert len(re.findall(r"Project .*from_json", plan)) == plan.count("Exchange") == 1


def test_recent_laws_pushes_down_env_filter_and_prunes_columns(
    session, awkward_dir, plan_of
):
    plan = plan_of(recent_laws(session, awkward_dir))
    assert "EqualTo(env,GREEN)" in plan and "TakeOrderedAndProject" in plan
    assert "law_detail_link" not in plan


def test_upsert_shuffles_article_content_once_without_raw_payload(
    session, awkward_dir, monkeypatch, capsys
):
    dataframe_cls = type(session.range(0))
    get_writer = dataframe_cls.write.fget

    def explain_and_get_writer(df):
        df.explain("formatted")
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(explain_and_get_writer))
    article_upsert(session, awkward_dir)
    shuffles = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert not any("data#" in columns for columns in shuffles)
    content_shuffles = [
        columns for columns in shuffles if "article_content#" in columns
    ]
    assert sorted(
        "sent" if "write_order#" in columns else "stored"
        for columns in content_shuffles
    ) == ["sent", "stored"]


def test_deduplication_reduces_rows_before_shuffle(session, awkward_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(processing_log_latest(session, awkward_dir)),
    )
    df = session.range(10).withColumn("key", F.col("id") % 2)
    assert "partial_max_by" in plan_of(last_per_key(df, ["key"], ["id"]))


def test_join_with_own_aggregate_splits_skewed_partition(session, plan_of):
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(50_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 100 == 0, F.col("id"))
    )
    joined_df = join_by_key(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


def test_block_join_distributes_two_sided_skew_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(block_join, "BLOCK_ROWS", 5)
    left_df = spark.range(70).selectExpr("id AS a", "least(id, 9) AS key")
    right_df = spark.range(90).selectExpr("id AS b", "least(id, 9) AS key")
    joined_df = block_join.join_in_blocks(left_df, right_df, ["key"])
    assert collect_sorted_values(joined_df, "a", "b") == collect_sorted_values(
        left_df.join(right_df, "key"), "a", "b"
    )
    rows_per_task = collect_sorted_values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(rows_per_task) < sum(rows_per_task) / 4


@pytest.mark.parametrize(
    ("words", "most_kept"), [(keyed.FILTER_WORDS, 1001), (128, 4000)]
)
def test_bloom_filter_keeps_all_matches_without_shuffling_rows(
    session, plan_of, monkeypatch, words, most_kept
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", words)
    history_df, batch_df = (
        session.range(num_rows).selectExpr("nullif(string(id), '0') AS key")
        for num_rows in (50_000, 1000)
    )
    filtered_df = bloom_filter_by_key(history_df, batch_df, ["key"])
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_of(filtered_df)) == [
        "_groupingexpression"
    ]
    keys = collect_sorted_values(filtered_df, "key")
    assert (
        set(keys) >= set(collect_sorted_values(batch_df, "key"))
        and len(keys) <= most_kept
    )
