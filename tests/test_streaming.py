"""Tests that streaming output is independent of batch boundaries, input order, restarts and replays."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from lawloom.plans.law_writes import law_rows_from_events
from lawloom.plans.publishing import blue_green_switch
from lawloom.schemas import LAW_TABLES
from lawloom.shared_sql import build_log_ctes
from lawloom.sources.law_store import LawStore
from lawloom.sources.topic_log import FolderLog
from lawloom.sources.warehouse import Warehouse
from lawloom.streaming import consumer
from lawloom.streaming.consumer import consume
from lawloom.streaming.document_changes import document_change_stream
from lawloom.streaming.intake import event_dedup_stream, topic_archive_stream
from lawloom.streaming.intake_sql import DEAD_LETTERS
from lawloom.streaming.matching_sql import LAW_CONTENT_MATCHES
from lawloom.streaming.standby import consume_to_standby
from lawloom.streaming.views import job_state_stream, notification_dispatch_stream
from lawloom.streaming.views_sql import ALERT_OUTBOX
from lawloom.topics import (
    ARTICLE_TOPIC,
    CONTENT_TOPIC,
    DATA_TOPICS,
    LAW_TOPIC,
    NOTIFICATION_TOPIC,
    STATUS_TOPIC,
)
from tests.awkward import generate_edge_case_tables
from tests.cases import STREAM_CASES
from tests.support import (
    add_file,
    assert_same_rows,
    log_record,
    collect_rows,
    run_sql,
    side_by_side,
    collect_sorted_values,
    write_tables,
)

EVENTS = f"WITH {build_log_ctes()} FROM events"
RECORD = "partition_no, offset_no"
LETTER = "original_topic, original_partition, original_offset"
# Tables read by downstream consumers, each with its key columns and the SQL for its expected rows.
STORED_TABLES = {
    "event_dedup_stream": {
        "distinct-events/events": (RECORD, EVENTS),
        "distinct-events/event_ids": (RECORD, f"{EVENTS} WHERE event_id IS NOT NULL"),
    },
    "notification_dispatch_stream": {
        "alert-outbox/outbox": (f"{RECORD}, channel, room", ALERT_OUTBOX)
    },
    "dead_letter_stream": {
        "dead-letters-validator/dead_letters": (LETTER, DEAD_LETTERS)
    },
    "consume_to_standby": {"log-to-green/dead_letters": (LETTER, DEAD_LETTERS)},
    "law_content_match_stream": {
        "law-text-matches/matches": (
            "law_offset, content_offset",
            f"FROM ({LAW_CONTENT_MATCHES}) WHERE content_offset IS NOT NULL",
        )
    },
    "consumer_stop_and_resume": {
        "consumer-store-writers/law_writes": (
            RECORD,
            f"{EVENTS} WHERE topic = '{LAW_TOPIC}' AND law_id <> ''",
        )
    },
}


def simulate_crash_before_commit(out_dir):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and Spark's commit."""
    (commits_dir,) = Path(out_dir).glob("streams/*/checkpoint/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    """Run each stream on three randomly ordered batches, simulating a crash before the last.

    Each run returns ``(rows, data_dir, out_dir)``.
    """

    def run_case(case):
        rows_by_table = generate_edge_case_tables(seed=2)
        feeds = {
            name: rows_by_table.pop(name) for name in ("topic_log", "processing_logs")
        }
        data_dir = write_tables(base_dir / str(case), **rows_by_table)
        out_dir = str(base_dir / f"{case}-out")
        for feed in feeds.values():
            random.Random(0).shuffle(feed)
        for batch_index in range(3):
            for name, feed in feeds.items():
                add_file(data_dir, name, feed[batch_index::3])
            if batch_index == 2:
                simulate_crash_before_commit(out_dir)
            result_df = case.job(spark, data_dir, out_dir=out_dir)
        return collect_rows(result_df), data_dir, out_dir

    base_dir = tmp_path_factory.mktemp("interrupted")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("lawloom.sources.buckets.BUCKET_BYTES", 1)
        patch.setattr("lawloom.sources.buckets.MAX_BUCKETS", 4)
        with side_by_side(request, run_case) as runs:
            yield runs


@pytest.mark.parametrize("case", STREAM_CASES, ids=str)
def test_output_is_unaffected_by_out_of_order_input_and_crash(
    request, spark, interrupted_runs, case
):
    rows, data_dir, out_dir = interrupted_runs[request.node.name].result()
    assert_same_rows(rows, run_sql(case.sql, data_dir))

    for table, (key_columns, sql) in STORED_TABLES.get(str(case), {}).items():
        stored_df = (
            Warehouse(spark, out_dir)
            .read(f"streams/{table}")
            .selectExpr(*key_columns.split(", "))
        )
        assert_same_rows(
            collect_rows(stored_df),
            run_sql(f"SELECT {key_columns} FROM ({sql})", data_dir),
        )


def test_log_without_files_returns_empty_table(spark, tmp_path, out_dir):
    (tmp_path / "topic_log.parquet").mkdir()
    assert event_dedup_stream(spark, str(tmp_path), out_dir=out_dir).isEmpty()
    add_file(str(tmp_path), "topic_log", [log_record(LAW_TOPIC, 1)])
    assert collect_sorted_values(
        event_dedup_stream(spark, str(tmp_path), out_dir=out_dir), "event_id"
    ) == ["event-1"]


def test_resume_fails_when_checkpoint_is_missing(spark, tables, out_dir):
    Warehouse(spark, out_dir).remember("streams/distinct-events/last_batch", 3)
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        event_dedup_stream(spark, tables(), out_dir=out_dir)


def test_archive_is_readable_as_data_dir(spark, tables, out_dir):
    topic_archive_stream(
        spark,
        tables(topic_log=[log_record(LAW_TOPIC, 1, {"law_id": "A"})]),
        out_dir=out_dir,
    )
    assert collect_sorted_values(
        law_rows_from_events(spark, f"{out_dir}/archive"), "law_id"
    ) == ["A"]


def test_late_original_events_revert_writes_from_duplicates(spark, tables, out_dir):
    def make_law_event(offset, law_id, name, **envelope):
        data = {"law_id": law_id, "law_name": name, "promulgation_date": name}
        return log_record(LAW_TOPIC, offset, data, **envelope)

    existing_rows = [
        {"id": 1, "env": env, "law_id": "A", "law_name_korean": "stored"}
        for env in ("BLUE", "GREEN")
    ]
    first_batch = [
        make_law_event(11, "A", "wrong", event_id="x"),
        make_law_event(12, "B", "wrong", event_id="y"),
        make_law_event(13, "C", "later"),
    ]
    data_dir = tables(
        law_list=existing_rows,
        topic_log=[*first_batch, make_law_event(14, "D", "first")],
    )
    consume_to_standby(spark, data_dir, out_dir=out_dir)
    (law_d_row_id,) = collect_sorted_values(
        LawStore.open(spark, out_dir).standby("law_list").filter("law_id = 'D'"), "id"
    )

    late_events = [
        make_law_event(1, "", "", event_id="x"),
        make_law_event(2, "", "", event_id="y"),
        make_law_event(3, "C", "earlier"),
    ]
    add_file(data_dir, "topic_log", [*late_events, make_law_event(15, "D", "second")])
    consume_to_standby(spark, data_dir, out_dir=out_dir)

    store = LawStore.open(spark, out_dir)
    laws_df = store.standby("law_list")
    assert collect_sorted_values(
        laws_df, "law_id", "law_name_korean", "promulgation_date"
    ) == [
        ("A", "stored", None),
        ("C", "later", "earlier"),
        ("D", "second", "first"),
    ]
    assert collect_sorted_values(laws_df.filter("law_id = 'D'"), "id") == [law_d_row_id]
    assert len(set(collect_sorted_values(laws_df, "id"))) == 3
    assert collect_sorted_values(store.active("law_list"), "law_name_korean") == [
        "stored"
    ]
    assert collect_sorted_values(
        store.warehouse.read("streams/log-to-green/dead_letters"), "original_offset"
    ) == [1, 2]

    consume_to_standby(spark, data_dir, out_dir=out_dir)
    assert Warehouse(spark, out_dir).version == store.warehouse.version


def test_new_standby_catches_up_after_switch(spark, tables, out_dir):
    payload = {"law_id": "A", "articles": [{"article_no": 1}]}
    data_dir = tables(
        topic_log=[
            log_record(topic, offset, payload)
            for offset, topic in enumerate(DATA_TOPICS)
        ]
    )
    consume_to_standby(spark, data_dir, out_dir=out_dir)
    blue_green_switch(spark, data_dir, out_dir=out_dir)
    consume_to_standby(spark, data_dir, out_dir=out_dir)

    store = LawStore.open(spark, out_dir)
    assert store.standby_env == "BLUE"
    for table in LAW_TABLES:
        (standby_row,) = collect_rows(store.standby(table).drop("id", "env"))
        assert collect_rows(store.active(table).drop("id", "env")) == [standby_row]


def test_consumer_stops_exactly_at_message_and_time_limits(spark, tables, out_dir):
    data_dir = tables()
    for start in (0, 3):
        add_file(
            data_dir,
            "topic_log",
            [
                log_record(LAW_TOPIC, n, {"law_id": "A"})
                for n in range(start, start + 3)
            ],
        )
    log = FolderLog(spark, f"{data_dir}/topic_log.parquet", files_per_batch=2)

    def consume_and_count(**limits):
        return sum(
            collect_sorted_values(
                consume(spark, data_dir, out_dir=out_dir, log=log, **limits),
                "processed_count",
            )
        )

    assert [
        consume_and_count(max_seconds=0),
        consume_and_count(max_messages=1),
        consume_and_count(max_messages=3),
        consume_and_count(),
    ] == [0, 1, 4, 6]
    assert not spark.streams.active
    counters_df = Warehouse(spark, out_dir).read(
        "streams/consumer-store-writers/counters"
    )
    assert collect_sorted_values(
        counters_df.groupBy("run_no").sum("records"), "run_no", "sum(records)"
    ) == [(2, 1), (3, 3), (4, 2)]


@pytest.mark.parametrize("files", [1, 6])
def test_consumer_resumes_after_reaching_time_limit(
    spark, tables, out_dir, monkeypatch, files
):
    data_dir = tables()
    for start in range(files):
        add_file(
            data_dir,
            "topic_log",
            [log_record(LAW_TOPIC, n, {"law_id": "A"}) for n in range(start, 6, files)],
        )
    monkeypatch.setattr(consumer, "FIRST_TIMED_PORTION", 2)
    # Use a fake clock that advances one second per commit.
    monkeypatch.setattr(
        consumer,
        "time",
        SimpleNamespace(monotonic=lambda: Warehouse(spark, out_dir).version),
    )

    partial_df, resumed_df = (
        consume(spark, data_dir, out_dir=out_dir, max_seconds=limit)
        for limit in (2, None)
    )
    assert 0 < collect_sorted_values(partial_df, "records")[0] <= 4
    assert collect_sorted_values(resumed_df, "records", "processed_count") == [(6, 6)]


@pytest.mark.parametrize(
    "job", [consume_to_standby, job_state_stream, notification_dispatch_stream, consume]
)
def test_regular_incremental_batch_does_not_rescan_old_payloads(
    spark, tables, out_dir, monkeypatch, job
):
    def make_records(start_offset, **envelope):
        data = {"law_id": "A", "job_id": "j", "articles": [{"article_no": 1}]}
        topics = enumerate(
            [*DATA_TOPICS, STATUS_TOPIC, NOTIFICATION_TOPIC], start_offset
        )
        return [
            log_record(topic, n, data, event_type="BATCH_STARTED", **envelope)
            for n, topic in topics
        ]

    data_dir = tables(topic_log=make_records(10))
    job(spark, data_dir, out_dir=out_dir)
    old_files = [
        *Path(out_dir).glob("streams/*/events/*/*.parquet"),
        *Path(data_dir).glob("topic_log.parquet/*"),
    ]
    add_file(
        data_dir,
        "topic_log",
        [*make_records(0), *make_records(20), *make_records(30, event_id="event-10")],
    )

    scanned_files = set()
    for method in ("save", "parquet"):

        def spy(
            writer, *args, original_write=getattr(DataFrameWriter, method), **kwargs
        ):
            scanned_files.update(Path(file).name for file in writer._df.inputFiles())
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, method, spy)
    job(spark, data_dir, out_dir=out_dir)
    assert any(
        file.name in scanned_files
        for file in Path(out_dir).glob("streams/*/event_ids/*/*.parquet")
    )
    assert len(old_files) > 1 and scanned_files.isdisjoint(
        file.name for file in old_files
    )


def test_consumer_routes_subscribed_topics_to_handlers(spark, tables, out_dir):
    record_by_table = {
        "law_writes": log_record(LAW_TOPIC, 1, {"law_id": "A"}),
        "content_writes": log_record(CONTENT_TOPIC, 2, {"content": "text"}),
        "article_writes": log_record(ARTICLE_TOPIC, 3, {"articles": [{}]}),
        "status_changes": log_record(
            STATUS_TOPIC, 4, {"job_id": "j"}, event_type="BATCH_STARTED"
        ),
        "alerts": log_record(NOTIFICATION_TOPIC, 5, {"title": "hello"}),
        "dead_letters": log_record(LAW_TOPIC, 6, {}),
    }
    data_dir = tables(
        topic_log=[*record_by_table.values(), log_record("unsubscribed", 7)]
    )
    topics = sorted({record["topic"] for record in record_by_table.values()})

    assert (
        collect_sorted_values(
            consume(spark, data_dir, out_dir=out_dir, group_id="g", topics=topics),
            "topic",
        )
        == topics
    )
    warehouse = Warehouse(spark, out_dir)
    for table in record_by_table:
        assert warehouse.read(f"streams/consumer-g/{table}").count() == 1, table


def test_document_changes_apply_in_request_order_not_arrival_order(
    spark, tables, out_dir
):
    def make_request(request_id, document_id, details=None):
        action = "UPDATE" if details else "DELETE"
        return {
            "id": request_id,
            "document_id": document_id,
            "action": action,
            "details": details,
            "status": "pending",
        }

    data_dir = tables(
        legal_documents=[
            {"id": doc_id, "title": "old", "content": "", "doc_type": "act"}
            for doc_id in "abc"
        ],
        document_tags=[
            {"id": n, "document_id": doc_id, "tag": "old"}
            for n, doc_id in enumerate("ab")
        ],
        processing_logs=[
            make_request(7, "c"),
            make_request(8, "a", '{"title": "newest", "tags": ["new"]}'),
            make_request(9, "b", '{"tags": ["x"]}'),
        ],
    )
    document_change_stream(spark, data_dir, out_dir=out_dir)
    late_requests = [
        make_request(1, "a", '{"title": "older", "status": "draft"}'),
        make_request(2, "b"),
        make_request(3, "c", '{"tags": [1]}'),
    ]
    add_file(data_dir, "processing_logs", late_requests)
    outcomes_df = document_change_stream(spark, data_dir, out_dir=out_dir)

    warehouse = Warehouse(spark, out_dir)
    assert collect_sorted_values(
        outcomes_df.filter("outcome = 'applied'"), "request_id"
    ) == [1, 2, 3, 7, 8]
    assert collect_sorted_values(
        warehouse.read("legal_documents"), "id", "title", "status"
    ) == [("a", "newest", "draft")]
    assert collect_sorted_values(
        warehouse.read("document_tags"), "document_id", "tag"
    ) == [("a", "new")]
