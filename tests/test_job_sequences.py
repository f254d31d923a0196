"""Tests that jobs run in sequence on a shared directory read and preserve each other's output."""

import json
from datetime import timedelta

import pytest

from lawloom.plans.api_ingest import api_full_load
from lawloom.plans.daily import daily_load_and_publish
from lawloom.plans.document_writes import document_patch
from lawloom.plans.law_writes import law_upsert
from lawloom.plans.ledger import job_metrics
from lawloom.plans.log_upkeep import topic_retention
from lawloom.plans.messages import envelope_decode
from lawloom.plans.partitions import consumer_lag
from lawloom.plans.publishing import (
    blue_green_diff,
    blue_green_rollback,
    blue_green_switch,
    standby_full_sync,
)
from lawloom.sources.law_store import LawStore
from lawloom.sources.topic_log import outgoing_log
from lawloom.sources.warehouse import Warehouse
from lawloom.streaming.document_changes import document_change_stream
from lawloom.streaming.intake import event_dedup_stream
from lawloom.streaming.standby import consume_to_standby, consumer_group_catch_up
from lawloom.topics import LAW_TOPIC, NOTIFICATION_TOPIC
from tests.support import NOON, add_file, log_record, collect_sorted_values

PARTITION = {
    "topic": LAW_TOPIC,
    "partition_no": 0,
    "cleanup_policy": "delete",
    "retention_ms": 86_400_000,
}


def law_event(offset, name="name", law_id="A", **envelope):
    return log_record(
        LAW_TOPIC,
        offset,
        {"law_id": law_id, "law_name": name, "promulgation_date": name},
        **envelope,
    )


def test_records_appended_after_retention_are_visible_to_all_readers(spark, tables):
    def expired_event(offset):
        return law_event(offset) | {"produced_at": NOON - timedelta(days=9)}

    def run_retention(**options):
        report_df = topic_retention(spark, data_dir, out_dir=data_dir, **options)
        return collect_sorted_values(
            report_df, "kept_records", "expired_records", "first_kept_offset"
        )

    data_dir = tables(
        topic_log=[expired_event(1), law_event(5)], topic_partitions=[PARTITION]
    )
    assert run_retention() == [(1, 1, 5)]
    add_file(data_dir, "topic_log", [law_event(3), expired_event(6)])
    for reader in (envelope_decode, event_dedup_stream):
        assert collect_sorted_values(reader(spark, data_dir), "offset_no") == [
            1,
            3,
            5,
            6,
        ]
    assert run_retention() == [(2, 1, 3)]
    assert run_retention(now=NOON + timedelta(days=1, minutes=5)) == [(1, 1, 5)]


def test_events_after_full_sync_merge_into_synced_rows(spark, tables, out_dir):
    base_row = {"id": 1, "law_id": "A"}
    synced_row = base_row | {
        "env": "BLUE",
        "law_name_korean": "synced",
        "law_abbr_name": "new",
        "promulgation_date": "new",
    }
    data_dir = tables(
        law_list=[synced_row, base_row | {"env": "GREEN", "law_abbr_name": "old"}],
        topic_log=[law_event(10)],
    )
    consume_to_standby(spark, data_dir, out_dir=out_dir)
    standby_full_sync(spark, data_dir, out_dir=out_dir)

    def consume_and_read_standby(record):
        add_file(data_dir, "topic_log", [record])
        consume_to_standby(spark, data_dir, out_dir=out_dir)
        laws_df = LawStore.open(spark, out_dir).standby("law_list")
        return collect_sorted_values(
            laws_df, "law_name_korean", "law_abbr_name", "promulgation_date"
        )

    assert consume_and_read_standby(law_event(5, "late")) == [("synced", "new", "new")]
    assert consume_and_read_standby(law_event(20, "resent", event_id="x")) == [
        ("resent", "new", "new")
    ]
    assert consume_and_read_standby(law_event(15, law_id="", event_id="x")) == [
        ("name", "new", "new")
    ]


@pytest.mark.parametrize("job", [law_upsert, consume_to_standby])
def test_feed_seq_in_payload_does_not_change_event_order(spark, tables, out_dir, job):
    payloads = [
        {"law_id": "A", "law_name": "first", "feed_seq": 9},
        {"law_id": "A", "law_name": "second"},
    ]
    records = [
        log_record(LAW_TOPIC, offset, payload, timestamp="2025-06-30")
        for offset, payload in enumerate(payloads)
    ]
    job(spark, tables(topic_log=records), out_dir=out_dir)
    assert collect_sorted_values(
        LawStore.open(spark, out_dir).standby("law_list"), "law_name_korean"
    ) == ["second"]


def test_same_day_switches_and_rollbacks_report_correct_outcomes(
    spark, tables, out_dir
):
    def run_switch():
        blue_green_switch(spark, data_dir, out_dir=out_dir)
        return collect_sorted_values(
            Warehouse(spark, out_dir).read("reports/switch"),
            "outcome",
            "gate_passed",
            "serving_env",
        )

    data_dir = tables()
    for _ in range(2):
        assert run_switch() == [("switched", True, "GREEN")]
        assert run_switch() == [("skipped", None, "GREEN")]
        assert set(
            collect_sorted_values(
                blue_green_rollback(spark, data_dir, out_dir=out_dir), "serving_env"
            )
        ) == {"BLUE"}


def test_daily_run_after_rollback_reports_active_environment(spark, tables, out_dir):
    data_dir = tables(source_documents=[{"feed_seq": 1, "id": "A"}])
    daily_load_and_publish(spark, data_dir, out_dir=out_dir)
    blue_green_rollback(spark, data_dir, out_dir=out_dir)
    serving_envs = set(
        collect_sorted_values(
            daily_load_and_publish(spark, data_dir, out_dir=out_dir), "serving_env"
        )
    )
    assert serving_envs == {LawStore.open(spark, out_dir).active_env} == {"GREEN"}


def test_rejected_switch_sends_notification(spark, tables, out_dir):
    blue_green_switch(
        spark, tables(law_list=[{"id": 1, "env": "BLUE"}]), out_dir=out_dir
    )
    (record,) = (
        outgoing_log(Warehouse(spark, out_dir)).read([NOTIFICATION_TOPIC]).collect()
    )
    notification = json.loads(record.msg_value)["data"]
    assert (record.msg_key, notification["severity"]) == (
        "0",
        "error",
    ) and "stay on BLUE" in notification["message"]


def test_patch_job_and_change_stream_process_each_request_once(spark, tables, out_dir):
    def make_request(request_id):
        details = json.dumps({"title": f"title {request_id}"})
        return {
            "id": request_id,
            "document_id": "a",
            "action": "UPDATE",
            "details": details,
            "status": "pending",
        }

    data_dir = tables(
        legal_documents=[{"id": "a", "title": "", "content": "", "doc_type": "act"}]
    )
    for request_id, job in enumerate(
        [document_patch, document_change_stream, document_patch], start=1
    ):
        add_file(data_dir, "processing_logs", [make_request(request_id)])
        job(spark, data_dir, out_dir=out_dir)

    logs_df = Warehouse(spark, out_dir).read("processing_logs")
    assert len(set(collect_sorted_values(logs_df, "id"))) == logs_df.count() == 6
    assert collect_sorted_values(logs_df.filter("status = 'success'"), "details") == [
        make_request(n)["details"] for n in (1, 2, 3)
    ]


def test_full_load_does_not_match_unrelated_rows_or_hide_later_jobs(
    spark, tables, out_dir
):
    body = json.dumps({"LawSearch": {"law": [{"법령ID": "B"}]}})
    response = {
        "response_id": 1,
        "endpoint": "law_list",
        "fetched_at": NOON,
        "body": body,
    }
    data_dir = tables(
        api_responses=[response], law_list=[{"id": 1, "env": "BLUE", "law_id": "A"}]
    )
    api_full_load(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_values(blue_green_diff(spark, out_dir), "difference") == [
        "only_active",
        "only_standby",
    ]

    add_file(
        data_dir,
        "batch_jobs",
        [{"job_id": "later", "job_type": "X", "status": "RUNNING", "start_time": NOON}],
    )
    durations = dict(
        collect_sorted_values(job_metrics(spark, out_dir), "job_id", "duration_seconds")
    )
    assert (
        durations.pop("later") is None
        and 0 < durations["FULL_SYNC_20250701_000000"] < 600
    )


def test_consumer_lag_reflects_standby_consumer_commits(spark, tables, out_dir):
    data_dir = tables(
        topic_log=[law_event(4), law_event(7)], topic_partitions=[PARTITION]
    )
    consume_to_standby(spark, data_dir, out_dir=out_dir)
    lags = collect_sorted_values(
        consumer_lag(spark, out_dir), "consumer_group", "committed_offset", "offset_lag"
    )
    assert lags == [("blue", None, 4), ("green", 8, 0)]


def test_catch_up_resumes_from_committed_offset_and_clears_lag(spark, tables, out_dir):
    partitions = [
        PARTITION | {"committed_green": 5},
        PARTITION | {"partition_no": 1, "committed_green": 99},
    ]
    skipped_events = [
        law_event(2, event_id="x"),
        law_event(3, partition=1),
        law_event(4, partition=7),
    ]
    pending_events = [
        law_event(5, law_id="B", event_id="x"),
        law_event(6, event_id="x"),
        law_event(8, law_id=""),
    ]
    data_dir = tables(
        topic_log=[*skipped_events, *pending_events], topic_partitions=partitions
    )
    report_df = consumer_group_catch_up(spark, data_dir, out_dir=out_dir).drop("topic")
    assert collect_sorted_values(report_df, *report_df.columns) == [
        ("blue", 0, None, 0, 0, None, 7, 7),
        ("blue", 1, None, 0, 0, None, 1, 1),
        ("green", 0, 5, 3, 1, 9, 4, 0),
        ("green", 1, 99, 0, 0, 99, 0, 0),
    ]
    assert collect_sorted_values(
        LawStore.open(spark, out_dir).standby("law_list"), "law_id"
    ) == ["B"]
    assert collect_sorted_values(
        consumer_lag(spark, out_dir).filter("consumer_group = 'green'"), "offset_lag"
    ) == [0, 0]
