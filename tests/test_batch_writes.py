"""Tests for the side outputs and idempotency of batch jobs."""

import json
from datetime import date

import pytest

from lawloom.plans.api_ingest import (
    api_full_load,
    api_list_parse,
    incremental_collect_publish,
)
from lawloom.plans.document_writes import (
    document_bulk_load,
    document_delete,
    document_patch,
)
from lawloom.plans.law_writes import article_upsert, content_upsert, law_upsert
from lawloom.plans.ledger import job_ledger_merge, sync_status_upsert
from lawloom.plans.ledger_sql import SYNC_STATUS_UPSERT
from lawloom.plans.log_upkeep import topic_migration, topic_retention
from lawloom.schemas import TOPIC_LOG
from lawloom.sources.document_store import AUDIT_ID_BASE
from lawloom.sources.job_ledger import read_ledger
from lawloom.sources.law_store import LawStore
from lawloom.sources.producer import IncompleteSendError
from lawloom.sources.topic_log import FolderLog
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import DATA_TOPICS, STATUS_TOPIC
from tests.awkward import generate_edge_case_tables
from tests.support import (
    NOON,
    LossyLog,
    add_file,
    assert_same_rows,
    log_record,
    collect_rows,
    run_sql,
    collect_sorted_values,
    write_tables,
)


def response(response_id, endpoint, body):
    text = body if isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "endpoint": endpoint,
        "fetched_at": NOON,
        "body": text,
    }


def law_list_response(response_id, *law_ids):
    laws = [
        {"법령ID": law_id, "공포일자": "20250630", "법령약칭명": "약칭"}
        for law_id in law_ids
    ]
    return response(response_id, "law_list", {"LawSearch": {"law": laws}})


def document(doc_id, **fields):
    return {
        "id": doc_id,
        "title": "title",
        "content": "text",
        "doc_type": "act",
    } | fields


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (law_upsert, "law_list"),
        (content_upsert, "law_content"),
        (article_upsert, "law_articles"),
    ],
)
def test_event_replay_is_idempotent(spark, awkward_dir, out_dir, job, table):
    def run_and_collect_standby():
        job(spark, awkward_dir, out_dir=out_dir)
        return collect_rows(LawStore.open(spark, out_dir).standby(table))

    first_run = run_and_collect_standby()
    assert len({row["id"] for row in first_run}) == len(first_run)
    assert_same_rows(run_and_collect_standby(), first_run)
    assert_same_rows(
        *(
            collect_rows(LawStore.open(spark, store_dir).active(table))
            for store_dir in (out_dir, awkward_dir)
        )
    )


def test_full_load_populates_standby_and_updates_ledger(spark, tables, out_dir):
    articles = {
        "LawArticles": {
            "법령ID": "A",
            "articles": [{"조문번호": 1}, {"조문번호": 2, "조문이동이후": "3"}],
        }
    }
    responses = [
        law_list_response(1, "A", None),
        response(2, "law_articles", articles),
        response(3, "law_content", "<html>"),
    ]
    api_full_load(spark, tables(api_responses=responses * 2), out_dir=out_dir)

    store = LawStore.open(spark, out_dir)
    read_table = store.warehouse.read
    assert collect_sorted_values(
        store.standby("law_list"), "law_id", "law_abbr_name"
    ) == [("A", "약칭")]
    assert collect_sorted_values(
        store.standby("law_articles"), "law_key", "article_move_after"
    ) == [("A", None), ("A", "3")]
    assert collect_sorted_values(
        read_ledger(store.warehouse.at(1)), "job_type", "status"
    ) == [("FULL_SYNC", "PENDING")]
    completed_jobs = collect_sorted_values(
        read_ledger(store.warehouse),
        "status",
        "processed_laws",
        "processed_articles",
        "error_count",
    )
    assert completed_jobs == [("SUCCESS", "1", "2", "1")]
    assert collect_sorted_values(
        read_table("sync_status"), "sync_type", "last_sync_date"
    ) == [("FULL", date(2025, 7, 1))]
    assert collect_sorted_values(
        read_table("quarantine/law_content_bodies"), "body", "problem"
    ) == [("<html>", "not_json_object")]
    assert collect_sorted_values(
        read_table("quarantine/law_list_without_id"), "response_id", "item_index"
    ) == [(1, 1)]


def test_malformed_bodies_are_quarantined_with_reason(spark, tables, out_dir):
    responses = [
        law_list_response(1),
        response(2, "law_list", '{"LawSearch": '),
        response(3, "law_list", {"error": "busy"}),
    ]
    assert api_list_parse(
        spark, tables(api_responses=responses), out_dir=out_dir
    ).isEmpty()
    quarantine_df = Warehouse(spark, out_dir).read("quarantine/law_list_bodies")
    assert collect_sorted_values(quarantine_df, "response_id", "problem") == [
        (2, "not_json_object"),
        (3, "unexpected_shape"),
    ]


def test_sync_date_advances_only_after_all_messages_are_sent(spark, tables, out_dir):
    data_dir = tables(
        api_responses=[law_list_response(1, "A", "B")],
        law_list=[{"id": 1, "env": "BLUE", "law_id": "A"}],
    )
    log = FolderLog(spark, f"{out_dir}/log")

    def run_sync(**options):
        return collect_sorted_values(
            incremental_collect_publish(spark, data_dir, out_dir=out_dir, **options),
            "law_id",
        )

    def read_stored_values(table, *columns):
        return collect_sorted_values(Warehouse(spark, out_dir).read(table), *columns)

    with pytest.raises(IncompleteSendError):
        run_sync(log=LossyLog(log))
    assert read_stored_values("sync_status", "last_sync_date", "latest_status") == [
        (None, "FAILED")
    ]

    assert run_sync(log=log, correlation_id="retry") == ["A", "B"]
    assert read_stored_values("sync_status", "last_sync_date", "latest_status") == [
        (date(2025, 7, 1), "SUCCESS")
    ]
    assert read_stored_values(
        "reports/incremental_sync", "total", "new_laws", "latest_date"
    ) == [(2, 1, date(2025, 6, 30))]
    assert (
        log.read()
        .filter("get_json_object(msg_value, '$.correlation_id') = 'retry'")
        .count()
        == 4
    )
    assert run_sync(log=log) == []


def test_bulk_load_logs_every_document_and_is_rerunnable(spark, tables, out_dir):
    feed = [
        document("a", feed_seq=1, tags=["x", "y"], metadata=[("language", "한국어")]),
        document(None, feed_seq=2),
        document("b", feed_seq=3, title=None),
    ]
    data_dir = tables(
        source_documents=feed, document_tags=[{"id": 4, "document_id": "a", "tag": "x"}]
    )
    for _ in range(2):
        document_bulk_load(spark, data_dir, out_dir=out_dir)

    read_table = Warehouse(spark, out_dir).read
    assert collect_sorted_values(read_table("legal_documents"), "id", "metadata") == [
        ("a", '{"language":"한국어"}')
    ]
    assert collect_sorted_values(read_table("document_tags"), "id", "tag") == [
        (4, "x"),
        (5, "y"),
    ]
    log_entries = [
        entry[1:]
        for entry in collect_sorted_values(
            read_table("processing_logs"),
            "id",
            "document_id",
            "status",
            "error_message",
        )
    ]
    assert (
        log_entries
        == [
            ("a", "success", None),
            ("unknown", "error", "missing id"),
            ("b", "error", "missing title"),
        ]
        * 2
    )
    assert collect_sorted_values(
        read_table("reports/bulk_load"), "accepted", "rejected"
    ) == [(1, 2)]


def test_json_documents_without_feed_seq_load_in_file_order(spark, tmp_path, out_dir):
    json_dir = tmp_path / "json"
    json_dir.mkdir()
    (json_dir / "1.json").write_text(
        json.dumps(
            [document("a"), document("b"), document("b", title="later")], indent=1
        )
    )
    (json_dir / "2.json").write_text(
        json.dumps(document("a", title="later")) + "\n" + json.dumps(document("c"))
    )
    loaded_df = document_bulk_load(
        spark, out_dir, json_dir=str(json_dir), out_dir=out_dir
    )
    assert collect_sorted_values(loaded_df, "id", "title") == [
        ("a", "later"),
        ("b", "later"),
        ("c", "title"),
    ]


def test_requests_are_applied_and_logged_exactly_once(spark, tables, out_dir):
    requests = [
        ("a", "UPDATE", '{"title": null, "title": "last counts"}'),
        ("a", "UPDATE", '{"title": "x", "title": null}'),
        ("gone", "UPDATE", '{"title": "x"}'),
        ("b", "DELETE", None),
        ("b", "DELETE", None),
        ("gone", "DELETE", None),
    ]
    pending_logs = [
        {
            "id": request_id,
            "document_id": doc_id,
            "action": action,
            "details": details,
            "status": "pending",
        }
        for request_id, (doc_id, action, details) in enumerate(requests, start=1)
    ]
    data_dir = tables(
        legal_documents=[document("a"), document("b")], processing_logs=pending_logs
    )
    for job in (document_patch, document_delete) * 2:
        job(spark, data_dir, out_dir=out_dir)

    read_table = Warehouse(spark, out_dir).read
    assert collect_sorted_values(read_table("legal_documents"), "id", "title") == [
        ("a", "last counts")
    ]
    succeeded_df = read_table("processing_logs").filter("status = 'success'")
    log_entries = collect_sorted_values(succeeded_df, "id", "document_id", "action")
    assert log_entries == [
        (AUDIT_ID_BASE + 1, "a", "UPDATE"),
        (AUDIT_ID_BASE + 2, "b", "DELETE"),
    ]
    assert collect_sorted_values(
        read_table("quarantine/patches"), "request_id", "problem"
    ) == [(2, "invalid"), (3, "not_found")]

    add_file(
        data_dir,
        "processing_logs",
        [{"id": 9, "document_id": "a", "action": "DELETE", "status": "pending"}],
    )
    assert collect_sorted_values(
        document_delete(spark, data_dir, out_dir=out_dir), "id", "outcome"
    ) == [("a", "deleted")]


def test_status_events_with_invalid_job_id_or_type_are_quarantined(
    spark, tables, out_dir
):
    payloads = [
        {"job_id": "new", "job_type": "VALIDATION"},
        {"job_id": ""},
        {"job_id": "odd"},
    ]
    records = [
        log_record(STATUS_TOPIC, n, payload, event_type="BATCH_STARTED")
        for n, payload in enumerate(payloads)
    ]
    data_dir = tables(topic_log=records)
    for action in ("inserted", "updated"):
        assert collect_sorted_values(
            job_ledger_merge(spark, data_dir, out_dir=out_dir), "job_id", "action"
        ) == [("new", action)]
    quarantine_df = Warehouse(spark, out_dir).read("quarantine/status_events")
    assert collect_sorted_values(quarantine_df, "offset_no", "problem") == [
        (1, "no_job_id"),
        (2, "bad_job_type"),
    ]


def test_incremental_sync_status_upsert_matches_full_recompute(
    spark, awkward_dir, tmp_path, out_dir
):
    jobs = generate_edge_case_tables(seed=1)["batch_jobs"]
    for batch_index in range(3):
        batch_dir = write_tables(
            tmp_path / f"portion-{batch_index}", batch_jobs=jobs[batch_index::3]
        )
        status_df = sync_status_upsert(spark, batch_dir, out_dir=out_dir)
    assert_same_rows(collect_rows(status_df), run_sql(SYNC_STATUS_UPSERT, awkward_dir))


def test_topic_retention_is_idempotent(spark, awkward_dir, out_dir):
    first_run, second_run = (
        collect_rows(topic_retention(spark, awkward_dir, out_dir=out_dir))
        for _ in range(2)
    )
    assert any(row["expired_records"] for row in first_run) and not any(
        row["expired_records"] for row in second_run
    )
    assert sum(row["kept_records"] for row in first_run) == sum(
        row["kept_records"] for row in second_run
    )


def test_topic_migration_preserves_all_records(spark, awkward_dir, out_dir):
    topic_migration(spark, awkward_dir, out_dir=out_dir)
    migrated_df = (
        Warehouse(spark, out_dir).read("migrated_log").select(*TOPIC_LOG.names)
    )
    assert_same_rows(
        collect_rows(migrated_df),
        run_sql(f"FROM topic_log WHERE topic IN {DATA_TOPICS}", awkward_dir),
    )
