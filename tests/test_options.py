"""Tests that job options filter or modify results as documented."""

from datetime import date

import pytest

from lawloom.plans.api_ingest import incremental_collect_publish
from lawloom.plans.law_reads import law_lookup, law_search
from lawloom.plans.table_upkeep import consolidate_tables
from lawloom.sources.topic_log import FolderLog
from lawloom.streaming.consumer import consume
from lawloom.streaming.matching import law_content_match_stream
from lawloom.streaming.matching_sql import LAW_CONTENT_MATCHES
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    log_record,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


def test_law_search_filters_by_text_and_type_and_paginates(spark, tables):
    law_types = ["act", "rule", "act", "act"]
    laws = [
        {"id": n, "env": "BLUE", "law_name_korean": "항만법", "law_type_name": law_type}
        for n, law_type in enumerate(law_types)
    ]
    hits_df = law_search(
        spark, tables(law_list=laws), text="항만", law_type="act", page_size=2
    )
    assert collect_sorted_values(hits_df, "id", "page_no", "total_hits") == [
        (0, 1, 3),
        (2, 1, 3),
        (3, 2, 3),
    ]


def test_empty_input_returns_empty_result(spark, awkward_dir, out_dir):
    assert law_lookup(spark, awkward_dir, law_ids=[]).isEmpty()
    assert consolidate_tables(spark, out_dir).isEmpty()


def test_last_sync_date_lookback_is_capped_at_thirty_days(spark, awkward_dir):
    laws_df = incremental_collect_publish(
        spark, awkward_dir, last_sync_date=date(2020, 1, 1), batch_size=1
    )
    assert set(collect_sorted_values(laws_df, "since_date")) == {date(2025, 6, 1)}
    assert collect_sorted_values(laws_df, "batch_no") == list(range(laws_df.count()))


def test_wider_match_window_with_one_file_per_micro_batch(spark, tables):
    records = generate_edge_case_tables(seed=1)["topic_log"]
    data_dir = tables(topic_log=records[::2])
    add_file(data_dir, "topic_log", records[1::2])
    log = FolderLog(spark, f"{data_dir}/topic_log.parquet", files_per_batch=1)
    expected = run_sql(
        LAW_CONTENT_MATCHES.replace("INTERVAL 1 HOUR", "INTERVAL 11 HOUR"), data_dir
    )
    assert_same_rows(
        collect_rows(law_content_match_stream(spark, data_dir, log=log, hours=11)),
        expected,
    )


def test_max_messages_applies_across_micro_batches(spark, tables, out_dir):
    data_dir = tables()
    for offset in (0, 2, 4):
        add_file(
            data_dir,
            "topic_log",
            [log_record("other", offset), log_record("other", offset + 1)],
        )
    log = FolderLog(spark, f"{data_dir}/topic_log.parquet", files_per_batch=1)
    runs = (
        consume(spark, data_dir, out_dir=out_dir, log=log, max_messages=limit)
        for limit in (3, 1, 99)
    )
    assert [
        collect_sorted_values(counters_df, "records", "unknown_count")
        for counters_df in runs
    ] == [[(3, 3)], [(4, 4)], [(6, 6)]]
