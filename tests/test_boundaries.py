"""Boundary value tests with hand-computed expected results."""

import json
from datetime import datetime, timedelta

from lawloom.clock import AS_OF
from lawloom.plans.api_ingest import api_retry_schedule
from lawloom.plans.law_reads import law_articles_ordered
from lawloom.plans.lineage import law_order_audit, law_version_history
from lawloom.plans.log_upkeep import topic_compaction
from lawloom.plans.quality import data_freshness, law_quality_gate
from lawloom.plans.sizing import message_size_tiers
from lawloom.schemas import SOURCE_DOCUMENTS
from lawloom.sources.warehouse import Warehouse
from lawloom.streaming.intake import topic_archive_stream
from lawloom.streaming.matching import law_content_match_stream
from lawloom.topics import CONTENT_TOPIC, LAW_TOPIC
from tests.support import NOON, log_record, collect_sorted_values

TICK = timedelta(microseconds=1)


def test_document_at_exact_size_limit_is_kept(spark, tables, out_dir):
    base_doc = dict.fromkeys(SOURCE_DOCUMENTS.names[1:]) | {
        "title": "",
        "id": '가"\n\x01\x7f😀',
    }
    overhead = len(
        json.dumps(base_doc, separators=(",", ":"), ensure_ascii=False).encode()
    )
    feed = [
        base_doc | {"feed_seq": size, "title": "x" * (size - overhead)}
        for size in (943_718, 943_719)
    ]
    tiers_df = message_size_tiers(spark, tables(source_documents=feed), out_dir=out_dir)
    assert collect_sorted_values(tiers_df, "original_bytes", "tier") == [
        (943_718, "normal"),
        (943_719, "dropped"),
    ]
    assert collect_sorted_values(
        Warehouse(spark, out_dir).read("trimmed_documents"), "feed_seq"
    ) == [943_718]


def test_quality_gate_passes_at_exactly_95_percent_valid(spark, tables):
    valid_law = {
        "law_id": "A",
        "law_master_no": "M",
        "law_name": "😀" * 500,
        "enforcement_date": "20240229",
    }
    invalid_law = {"law_name": "x" * 501, "enforcement_date": " ", "law_master_no": " "}
    records = [
        log_record(LAW_TOPIC, n, data)
        for n, data in enumerate([valid_law] * 19 + [invalid_law])
    ]
    issues = [
        "unknown: missing_law_id",
        "unknown: bad_enforcement_date",
        "unknown: name_too_long",
    ]
    assert tuple(law_quality_gate(spark, tables(topic_log=records)).first()) == (
        20,
        19,
        0.95,
        True,
        3,
        issues,
    )


def test_data_exactly_25_hours_old_is_fresh(spark, tables):
    cutoff = AS_OF - timedelta(hours=25)
    records = [
        log_record(topic, 1) | {"produced_at": produced_at}
        for topic, produced_at in [("at", cutoff), ("past", cutoff - TICK)]
    ]
    freshness_df = data_freshness(spark, tables(topic_log=records))
    assert collect_sorted_values(freshness_df, "source_name", "status") == [
        ("at", "fresh"),
        ("past", "stale"),
    ]


def test_exponential_backoff_is_capped_at_30_minutes(spark, tables):
    failed_response = {
        "endpoint": "law_list",
        "fetched_at": NOON,
        "error_class": "TimeoutError",
    }
    data_dir = tables(
        api_responses=[
            failed_response | {"response_id": n, "attempt": n} for n in range(5)
        ]
    )
    expected = [(300, True), (600, True), (1200, True), (1800, False), (1800, False)]
    assert (
        collect_sorted_values(
            api_retry_schedule(spark, data_dir), "delay_seconds", "should_retry"
        )
        == expected
    )


def test_articles_sort_in_lexicographic_and_natural_order(spark, tables):
    rows = [
        {"id": n, "env": "BLUE", "law_key": "A", "article_no": article_no}
        for n, article_no in enumerate(["제3조", "2", "10", None])
    ]
    ordered_df = law_articles_ordered(spark, tables(law_articles=rows))
    assert [
        article_no
        for _, article_no in collect_sorted_values(ordered_df, "text_seq", "article_no")
    ] == [None, "10", "2", "제3조"]
    assert [
        article_no
        for _, article_no in collect_sorted_values(
            ordered_df, "natural_seq", "article_no"
        )
    ] == [None, "2", "제3조", "10"]


def test_version_history_orders_late_events_by_event_time(spark, tables):
    arrivals = [(1, "old"), (2, "old"), (5, "old"), (3, "new")]
    records = [
        log_record(
            LAW_TOPIC, n, {"law_id": "A", "law_name": name}, timestamp=f"2025-06-0{day}"
        )
        for n, (day, name) in enumerate(arrivals)
    ]
    data_dir = tables(topic_log=records)
    assert collect_sorted_values(
        law_version_history(spark, data_dir),
        "version_no",
        "law_name",
        "event_count",
        "valid_to",
    ) == [
        (1, "old", 2, datetime(2025, 6, 3)),
        (2, "new", 1, datetime(2025, 6, 5)),
        (3, "old", 1, None),
    ]
    assert tuple(law_order_audit(spark, data_dir).first()) == (
        "A",
        4,
        1,
        1,
        2 * 86_400.0,
        True,
    )


def test_compaction_keeps_key_rewritten_after_tombstone(spark, tables):
    writes = [
        ("back", "1"),
        ("back", None),
        ("back", ""),
        ("gone", "1"),
        ("gone", None),
        (None, "1"),
    ]
    records = [
        log_record("t", n, key=key) | {"msg_value": value}
        for n, (key, value) in enumerate(writes)
    ]
    data_dir = tables(
        topic_log=records,
        topic_partitions=[
            {"topic": "t", "partition_no": 0, "cleanup_policy": "compact"}
        ],
    )
    assert collect_sorted_values(
        topic_compaction(spark, data_dir), "msg_key", "msg_value", "superseded"
    ) == [("back", "", 2)]


def test_content_join_includes_one_hour_boundary(spark, tables):
    def make_event(topic, offset, event_time):
        return log_record(
            topic,
            offset,
            {"law_id": "A"},
            correlation_id="run",
            timestamp=event_time.isoformat(),
        )

    hour = timedelta(hours=1)
    content_events = [
        make_event(CONTENT_TOPIC, n, NOON + delay)
        for n, delay in enumerate([-hour - TICK, -hour, hour, hour + TICK])
    ]
    law_events = [
        make_event(LAW_TOPIC, 10, NOON),
        make_event(LAW_TOPIC, 11, NOON + 3 * hour),
    ]
    matches_df = law_content_match_stream(
        spark, tables(topic_log=content_events + law_events)
    )
    assert collect_sorted_values(matches_df, "law_offset", "delay_seconds") == [
        (10, -3600.0),
        (10, 3600.0),
        (11, None),
    ]


def test_topic_names_round_trip_through_archive_partition_paths(spark, tables):
    topics = sorted(["", " ", "007", "_hidden", "a/b=%20", "A", "a", "법😀", "null"])
    archive_df = topic_archive_stream(
        spark, tables(topic_log=[log_record(topic, 1) for topic in topics])
    )
    assert collect_sorted_values(archive_df, "topic") == topics
