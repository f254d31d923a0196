"""Tests that blue-green publishing is validated for completeness, idempotent per request and atomic."""

import json
from datetime import date

import pytest

from lawloom.plans import daily
from lawloom.plans.law_reads import law_lookup
from lawloom.plans.publishing import (
    blue_green_diff,
    blue_green_rollback,
    blue_green_switch,
    standby_full_sync,
    store_init,
)
from lawloom.schemas import LAW_TABLES, TABLES
from lawloom.sources.law_store import LawStore
from lawloom.sources.producer import IncompleteSendError, SendHook
from lawloom.sources.topic_log import FolderLog, outgoing_log
from lawloom.sources.warehouse import CountMismatchError, Warehouse
from lawloom.topics import STATUS_TOPIC
from tests.support import LossyLog, collect_rows, collect_sorted_values


def laws(blue_count, green_count):
    counts_by_env = {"BLUE": blue_count, "GREEN": green_count}
    return [
        {"env": env, "id": n, "law_id": f"LAW-{n}"}
        for env, count in counts_by_env.items()
        for n in range(count)
    ]


def collect_settings(df):
    return dict(collect_sorted_values(df, "config_key", "config_value"))


def fail(*_):
    raise OSError("made-up failure")


@pytest.mark.parametrize(
    ("green", "serving", "verdict"), [(19, "GREEN", "VALID"), (18, "BLUE", "INVALID")]
)
def test_completeness_check_passes_at_exactly_95_percent(
    spark, tables, out_dir, green, serving, verdict
):
    data_dir = tables(law_list=laws(20, green))
    assert (
        collect_settings(blue_green_switch(spark, data_dir, out_dir=out_dir))[
            "DATA_VALIDATION_STATUS"
        ]
        == verdict
    )
    report_df = Warehouse(spark, out_dir).read("reports/switch")
    assert collect_sorted_values(report_df, "previous_env", "serving_env") == [
        ("BLUE", serving)
    ]
    assert LawStore(Warehouse(spark, out_dir).at(1)).setting("SYNC_STATUS") == "SYNCING"

    blue_green_switch(spark, data_dir, out_dir=out_dir)
    assert LawStore.open(spark, out_dir).active_env == serving


def test_error_during_validation_leaves_active_env_unchanged(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr(LawStore, "totals", fail)
    with pytest.raises(OSError, match="made-up"):
        blue_green_switch(spark, tables(law_list=laws(1, 1)), out_dir=out_dir)
    settings = collect_settings(LawStore.open(spark, out_dir).settings())
    assert settings == {"SYNC_STATUS": "FAILED", "DATA_VALIDATION_STATUS": "INVALID"}


def test_rollback_is_idempotent_per_request_id(spark, tables, out_dir):
    data_dir = tables(law_list=laws(3, 1))
    for request_id, expected_env in [
        ("first", "GREEN"),
        ("first", "GREEN"),
        ("second", "BLUE"),
    ]:
        blue_green_rollback(spark, data_dir, out_dir=out_dir, request_id=request_id)
        assert LawStore.open(spark, out_dir).active_env == expected_env


def test_diff_is_empty_after_full_sync(spark, awkward_dir, out_dir):
    standby_full_sync(spark, awkward_dir, out_dir=out_dir)
    assert collect_rows(blue_green_diff(spark, out_dir)) == []


def test_incomplete_sync_leaves_standby_unchanged(spark, tables, out_dir, monkeypatch):
    data_dir = tables(law_list=laws(3, 1))
    replace_copy = LawStore.replace_copy
    monkeypatch.setattr(
        LawStore,
        "replace_copy",
        lambda *args: replace_copy(*args[:-1], args[-1].limit(2)),
    )
    with pytest.raises(CountMismatchError):
        standby_full_sync(spark, data_dir, out_dir=out_dir)
    assert (
        LawStore(Warehouse.for_job(spark, data_dir, out_dir))
        .standby("law_list")
        .count()
        == 1
    )


def test_store_initializes_from_empty_directory(spark, out_dir):
    initial_settings = collect_settings(store_init(spark, out_dir, out_dir=out_dir))
    assert (
        initial_settings["ACTIVE_DATABASE"] == "BLUE"
        and initial_settings["GREEN_RECORD_COUNT"] == "0"
    )
    assert (
        collect_settings(store_init(spark, out_dir, out_dir=out_dir))
        == initial_settings
    )
    for table in (*LAW_TABLES, "batch_jobs", "legal_documents"):
        assert Warehouse(spark, out_dir).read(table).schema == TABLES[table]


def test_daily_run_resumes_without_repeating_completed_steps(
    spark, tables, out_dir, monkeypatch
):
    texts = ["first", "", "third", ""]
    feed = [
        {
            "feed_seq": 10 * law_no + version,
            "id": f"LAW-{law_no}",
            "content": text,
            "content_type": "full_text",
        }
        for law_no in range(6)
        for version, text in enumerate(texts[: 2 + law_no % 3])
    ]
    data_dir = tables(
        source_documents=[*feed, {"feed_seq": 99, "id": "LAW-9", "title": "new"}],
        law_list=laws(1, 1),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(daily, "switch_if_complete", fail)
        daily.daily_load_and_publish(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_values(
        law_lookup(spark, out_dir, law_ids=["LAW-9"]), "found"
    ) == [False]

    resumed_df, rerun_df = (
        daily.daily_load_and_publish(spark, data_dir, out_dir=out_dir) for _ in range(2)
    )
    assert collect_sorted_values(
        resumed_df, *resumed_df.columns
    ) == collect_sorted_values(rerun_df, *rerun_df.columns)
    assert collect_sorted_values(
        law_lookup(spark, out_dir, law_ids=["LAW-9"]), "law_name_korean"
    ) == ["new"]
    store = LawStore.open(spark, out_dir)
    assert outgoing_log(store.warehouse).read().count() == len(feed) + 3
    published_rows = collect_sorted_values(
        store.active("law_content"), "law_id", "article_content"
    )
    assert published_rows == [
        (f"LAW-{law_no}", texts[1 + law_no % 3]) for law_no in range(6)
    ]

    next_day_df = daily.daily_load_and_publish(
        spark, data_dir, out_dir=out_dir, run_date=date(2025, 7, 1)
    )
    assert collect_sorted_values(next_day_df, "standby_rows_after", "serving_env") == [
        (0, "BLUE"),
        (2, "BLUE"),
        (6, "BLUE"),
    ]


def test_failed_completeness_check_leaves_active_env_unchanged(spark, tables, out_dir):
    data_dir = tables(
        source_documents=[{"feed_seq": 1, "id": "LAW-99"}], law_list=laws(10, 8)
    )
    result_df = daily.daily_load_and_publish(spark, data_dir, out_dir=out_dir)
    assert set(collect_sorted_values(result_df, "gate_passed", "serving_env")) == {
        (False, "BLUE")
    }
    assert LawStore.open(spark, out_dir).setting("SYNC_STATUS") == "FAILED"

    # After an operator repairs and publishes the standby, retrying the daily run must not switch back.
    standby_full_sync(spark, data_dir, out_dir=out_dir)
    blue_green_switch(spark, data_dir, out_dir=out_dir)
    daily.daily_load_and_publish(spark, data_dir, out_dir=out_dir)
    assert LawStore.open(spark, out_dir).active_env == "GREEN"


class RecordingSendHook(SendHook):
    def __init__(self):
        self.calls = []

    def on_success(self, messages_df):
        self.calls.append(("sent", collect_sorted_values(messages_df, "event_id")))

    def on_failure(self, messages_df, error):
        self.calls.append(("failed", collect_sorted_values(messages_df, "event_id")))


def test_incomplete_send_is_reported_and_retried_with_same_event_ids(
    spark, tables, out_dir
):
    data_dir = tables(
        source_documents=[
            {"feed_seq": n, "id": doc_id} for n, doc_id in enumerate([*"ABC", "", None])
        ]
    )
    log = FolderLog(spark, f"{out_dir}/log")
    hook = RecordingSendHook()
    with pytest.raises(IncompleteSendError):
        daily.daily_produce_events(
            spark, data_dir, out_dir=out_dir, log=LossyLog(log), hooks=[hook]
        )
    event_ids = collect_sorted_values(
        daily.daily_produce_events(
            spark, data_dir, out_dir=out_dir, log=log, hooks=[hook]
        ),
        "event_id",
    )

    assert hook.calls == [("failed", event_ids), ("sent", event_ids)]
    status_records = collect_sorted_values(
        log.read().filter(f"topic = '{STATUS_TOPIC}'"), "offset_no", "msg_value"
    )
    statuses = [json.loads(value) for _, value in status_records]
    assert [
        (s["event_type"], s["data"]["processed_count"], s["data"]["error_count"])
        for s in statuses
    ] == [
        ("BATCH_STARTED", 0, 0),
        ("BATCH_FAILED", 1, 2),
        ("BATCH_STARTED", 0, 0),
        ("BATCH_COMPLETED", 3, 0),
    ]
    quarantined_df = Warehouse(spark, out_dir).read("quarantine/documents/2025-06-30")
    assert collect_sorted_values(quarantined_df, "feed_seq", "problem") == [
        (3, "no_id"),
        (4, "no_id"),
    ]
