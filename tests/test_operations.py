"""Tests that supervised runs, alert escalation and backfills record their progress and are idempotent on restart."""

import json
from datetime import date, timedelta
from itertools import pairwise

import pytest

from lawloom.operators.notifications import Route
from lawloom.plans import supervision
from lawloom.plans.backfill import run_date_backfill
from lawloom.plans.escalation import failure_escalation
from lawloom.plans.ledger import job_metrics
from lawloom.plans.publishing import blue_green_switch
from lawloom.plans.supervision import RunFailedError, supervised_publish_run
from lawloom.sources.law_store import LawStore
from lawloom.sources.topic_log import outgoing_log
from lawloom.sources.warehouse import Warehouse
from lawloom.streaming.copy_loader import ReplicaLoader
from lawloom.topics import LAW_TOPIC, NOTIFICATION_TOPIC, STATUS_TOPIC
from tests.support import NOON, log_record, collect_rows, collect_sorted_values

VALID_LAW = {
    "law_id": "A",
    "law_master_no": "M",
    "law_name": "name",
    "enforcement_date": "20250101",
}


def fail(*_):
    raise OSError("made-up failure")


def sent(spark, out_dir, topic):
    records_df = outgoing_log(Warehouse(spark, out_dir)).read([topic])
    return [
        json.loads(value) for value in collect_sorted_values(records_df, "msg_value")
    ]


def test_supervised_run_resumes_after_failure(spark, tables, out_dir, monkeypatch):
    data_dir = tables(topic_log=[log_record(LAW_TOPIC, 1, VALID_LAW)])
    with monkeypatch.context() as patch:
        patch.setattr(supervision, "load_standby", fail)
        validation_task, failed_task, skipped_task = collect_rows(
            supervised_publish_run(spark, data_dir, out_dir=out_dir)
        )
    assert (
        failed_task["status"],
        failed_task["error_count"],
        failed_task["msg_key"],
    ) == ("FAILED", 1, "0")
    assert "made-up failure" in failed_task["message"]
    assert {value for value in skipped_task.values() if value is not None} == {
        "switch",
        "SKIPPED",
    }
    assert collect_sorted_values(
        supervised_publish_run(spark, data_dir, out_dir=out_dir, task="switch"),
        "status",
    ) == ["SKIPPED"]

    completed_tasks, rerun_tasks = (
        collect_rows(supervised_publish_run(spark, data_dir, out_dir=out_dir))
        for _ in range(2)
    )
    assert completed_tasks == rerun_tasks and completed_tasks[0] == validation_task
    assert [(task["status"], task["processed_laws"]) for task in completed_tasks] == [
        ("SUCCESS", 1)
    ] * 3
    assert all(
        a["start_time"] < a["end_time"] < b["start_time"]
        for a, b in pairwise(completed_tasks)
    )
    assert collect_sorted_values(
        job_metrics(spark, out_dir), "duration_seconds"
    ) == sorted(t["duration_seconds"] for t in completed_tasks)
    messages = sorted(
        notification["data"]["message"]
        for notification in sent(spark, out_dir, NOTIFICATION_TOPIC)
    )
    assert messages == sorted(
        task["message"] for task in [failed_task, *completed_tasks]
    )
    assert LawStore.open(spark, out_dir).active_env == "GREEN"


def test_quality_gate_failure_is_recorded_and_raised_without_notifications(
    spark, tables, out_dir
):
    active_rows = [{"id": n, "env": "BLUE"} for n in range(2)]
    data_dir = tables(
        topic_log=[log_record(LAW_TOPIC, 1, VALID_LAW)], law_list=active_rows
    )
    with pytest.raises(RunFailedError, match="switch failed: GREEN has less than 95%"):
        supervised_publish_run(
            spark, data_dir, out_dir=out_dir, notify=False, raise_on_failure=True
        )
    assert collect_sorted_values(job_metrics(spark, out_dir), "status") == [
        "FAILED",
        "SUCCESS",
        "SUCCESS",
    ]
    assert LawStore.open(spark, out_dir).active_env == "BLUE"
    assert not Warehouse(spark, f"{out_dir}/sent").has("topic_log")


def test_switch_task_keeps_already_published_environment_active(spark, tables, out_dir):
    data_dir = tables()
    supervised_publish_run(spark, data_dir, out_dir=out_dir, task="load", notify=False)
    blue_green_switch(spark, data_dir, out_dir=out_dir)
    report_df = supervised_publish_run(
        spark, data_dir, out_dir=out_dir, task="switch", notify=False
    )
    assert collect_sorted_values(report_df, "task", "status") == [("switch", "SUCCESS")]
    assert LawStore.open(spark, out_dir).active_env == "GREEN"


def test_third_consecutive_failure_is_critical_and_alerts_once_per_room(
    spark, tables, out_dir
):
    statuses = ["FAILED", "SUCCESS", "FAILED", "RUNNING", "FAILED", "FAILED"]
    jobs = [
        {
            "job_id": f"j{n}",
            "job_type": "VALIDATION",
            "status": status,
            "start_time": NOON + timedelta(n),
        }
        for n, status in enumerate(statuses)
    ]
    response = {"endpoint": "law_list", "fetched_at": NOON}
    failed_responses = [
        response | {"response_id": n, "error_class": "APIError"}
        for n in (8, 9, 9, 10, 12)
    ]
    data_dir = tables(
        batch_jobs=jobs,
        api_responses=[*failed_responses, response | {"response_id": 11}],
    )
    routes = {
        "WARNING": Route(["alerts"], enabled=False),
        "CRITICAL": Route(["pager", "desk"], ["@b", "@a"]),
    }
    for _ in range(2):
        alerts_df = failure_escalation(spark, data_dir, out_dir=out_dir, routes=routes)

    assert collect_sorted_values(alerts_df, "origin_id", "streak", "level") == [
        ("10", 3, "CRITICAL"),
        ("12", 1, "ERROR"),
        ("8", 1, "ERROR"),
        ("9", 2, "ERROR"),
        ("j0", 1, "WARNING"),
        ("j1", 0, "INFO"),
        ("j2", 1, "WARNING"),
        ("j4", 2, "WARNING"),
        ("j5", 3, "CRITICAL"),
    ]
    warehouse = Warehouse(spark, out_dir)
    assert warehouse.read("alert_history").count() == 9
    outbox = collect_sorted_values(
        warehouse.read("escalation_outbox").filter("origin = 'job'"),
        "origin_id",
        "room",
        "mentions",
    )
    assert outbox == [
        ("j1", "general", []),
        ("j5", "desk", ["@a", "@b"]),
        ("j5", "pager", ["@a", "@b"]),
    ]


def test_backfill_supports_partial_date_ranges_and_resumes_after_failure(
    spark, tables, out_dir, monkeypatch
):
    articles = {
        "content_type": "articles",
        "articles": [{"article_no": 1}, {"article_no": 1}, None],
    }
    feed = [
        {"id": "A", "title": "latest", "published_date": "2025-01-02T23:00:00-09:00"},
        {"id": "A", "title": "earlier", "published_date": "20250101"},
        {"id": "B", "title": "changed", "published_date": "2025-01-01"},
        {"id": "A", "published_date": "2025-01-02"} | articles,
        {"id": "", "published_date": "2025-01-02"},
        {"id": "C", "published_date": "soon"},
    ]
    documents = [
        document | {"feed_seq": feed_seq} for feed_seq, document in enumerate(feed)
    ]
    data_dir = tables(
        source_documents=documents * 2,
        law_list=[{"id": 1, "env": "GREEN", "law_id": "B"}],
    )
    assert (
        run_date_backfill(
            spark, data_dir, out_dir=out_dir, end_date=date(2025, 1, 1)
        ).count()
        == 1
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(ReplicaLoader, "load", fail)
        run_date_backfill(spark, data_dir, out_dir=out_dir)
    report_df = run_date_backfill(spark, data_dir, out_dir=out_dir)

    assert collect_sorted_values(report_df, *report_df.columns) == [
        (date(2025, 1, 1), 2, 2, 0, 0, 0, 1, 1, 0, 0),
        (date(2025, 1, 2), 3, 1, 0, 1, 1, 0, 1, 2, 0),
    ]
    store = LawStore.open(spark, out_dir)
    assert collect_sorted_values(
        store.standby("law_list"), "env", "law_name_korean"
    ) == [("GREEN", "changed"), ("GREEN", "latest")]
    assert collect_sorted_values(store.standby("law_articles"), "article_no") == [
        "",
        "1",
    ]
    status_events = sorted(
        (event["correlation_id"], event["event_type"])
        for event in sent(spark, out_dir, STATUS_TOPIC)
    )
    assert status_events == [
        (f"daily_2025010{day}", f"BATCH_{status}")
        for day in "12"
        for status in ("COMPLETED", "STARTED")
    ]
    assert collect_sorted_values(
        store.warehouse.read("quarantine/backfill_documents"), "feed_seq", "problem"
    ) == [(4, "no_id")]
    assert collect_sorted_values(
        store.warehouse.read("quarantine/undated_documents"), "id"
    ) == ["C"]
