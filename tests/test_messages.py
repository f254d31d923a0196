"""Tests that published messages are valid, complete and correctly ordered."""

import hashlib
import json
from collections import defaultdict
from datetime import datetime

import pytest

from lawloom.plans.alerts import alert_template_render, error_alert_events
from lawloom.plans.messages import (
    article_event_build,
    article_event_parts,
    batch_status_event_build,
    content_event_build,
    envelope_decode,
    envelope_decode,
    law_event_build,
    message_retry_transition,
)
from lawloom.plans.runs import run_summary_messages
from lawloom.schemas import TOPIC_LOG
from lawloom.sources.topic_log import KafkaLog, from_kafka_rows, to_kafka_rows
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import LAW_TOPIC, NOTIFICATION_TOPIC, PARTITION_COUNTS
from tests.support import NOON, log_record, collect_rows, collect_sorted_values


def read_sent_records(spark, out_dir):
    return sorted(
        collect_rows(Warehouse(spark, f"{out_dir}/sent").read("topic_log")),
        key=lambda row: row["offset_no"],
    )


def collect_envelopes(df):
    return [json.loads(value) for value in collect_sorted_values(df, "msg_value")]


@pytest.mark.parametrize(
    "job",
    [
        law_event_build,
        content_event_build,
        article_event_build,
        batch_status_event_build,
        error_alert_events,
    ],
)
def test_messages_are_partitioned_by_key_and_decodable(
    spark, awkward_dir, out_dir, job
):
    messages = collect_sorted_values(
        job(spark, awkward_dir, out_dir=out_dir), "msg_value"
    )
    records = read_sent_records(spark, out_dir)
    assert sorted(record["msg_value"] for record in records) == messages

    offsets_by_partition = defaultdict(list)
    for record in records:
        key_hash = int(hashlib.md5(record["msg_key"].encode()).hexdigest(), 16)
        assert record["partition_no"] == key_hash % PARTITION_COUNTS[record["topic"]]
        offsets_by_partition[record["partition_no"]].append(record["offset_no"])
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert len(
        set(
            collect_sorted_values(envelope_decode(spark, f"{out_dir}/sent"), "event_id")
        )
    ) == len(messages)


def test_law_event_has_expected_envelope_and_payload(spark, tables):
    law = {
        "id": 1,
        "env": "BLUE",
        "law_id": "LAW-7",
        "law_name_korean": "민법",
        "enforcement_date": "20250114",
    }
    data_dir = tables(
        law_list=[
            law
            | {"updated_at": datetime(2025, 3, 9, 2, 30, 0, 5), "ministry_code": "0"}
        ]
    )
    (msg_value,) = collect_sorted_values(law_event_build(spark, data_dir), "msg_value")
    (rerun_envelope,) = collect_envelopes(law_event_build(spark, data_dir))
    assert "민법" in msg_value
    assert json.loads(msg_value) == {
        "event_id": rerun_envelope["event_id"],
        "event_type": "LAW_UPDATED",
        "timestamp": "2025-03-09T02:30:00.000005",
        "source": "lawloom",
        "version": "1.0",
        "correlation_id": None,
        "causation_id": None,
        "message_status": "PENDING",
        "retry_count": 0,
        "max_retries": 3,
        "data": {
            "law_id": "LAW-7",
            "law_master_no": "MASTER_7",
            "law_name": "민법",
            "enforcement_date": "2025-01-14",
        }
        | dict.fromkeys(
            ["promulgation_date", "law_type", "ministry_name", "revision_type"]
        ),
    }


def test_content_messages_are_not_truncated(spark, tables):
    texts = ["", "😀" * 120_000]
    rows = [
        {"id": n, "env": "BLUE", "law_id": "A", "article_content": text}
        for n, text in enumerate(texts)
    ]
    payloads = [
        envelope["data"]
        for envelope in collect_envelopes(
            content_event_build(spark, tables(law_content=rows))
        )
    ]
    sizes = {
        payload["content"]: payload.get("content_size", "left out")
        for payload in payloads
    }
    assert sizes == {"": "left out", texts[1]: 120_000}


def test_concatenated_article_parts_match_unsplit_event(spark, tables):
    article_numbers = [None, *map(str, range(24))]
    rows = [
        {"id": n, "env": "BLUE", "law_id": "A", "article_no": article_no}
        for n, article_no in enumerate(article_numbers)
    ]
    data_dir = tables(law_articles=rows)
    (unsplit_event,) = collect_envelopes(article_event_build(spark, data_dir))
    parts = collect_sorted_values(
        article_event_parts(spark, data_dir, rows_per_message=10),
        "part_no",
        "msg_value",
    )
    articles_by_part = [json.loads(value)["data"]["articles"] for _, value in parts]
    assert [len(part) for part in articles_by_part] == [10, 10, 5]
    assert [article for part in articles_by_part for article in part] == unsplit_event[
        "data"
    ]["articles"]
    assert [article["article_no"] for article in unsplit_event["data"]["articles"]] == [
        None,
        *sorted(article_numbers[1:]),
    ]


def test_part_exceeds_max_bytes_only_for_single_oversized_article(spark, tables):
    lengths = [1500, 10, 1900, 1800, 4000, 1, 1700, 9000, 3000, 20] * 3
    rows = [
        {"id": n, "env": "BLUE", "law_id": "A", "article_content": "법" * size}
        for n, size in enumerate(lengths)
    ]
    parts = collect_sorted_values(
        article_event_parts(spark, tables(law_articles=rows), max_bytes=17_000),
        "piece_no",
        "msg_value",
    )
    lengths_by_part = [
        [
            len(article["article_content"])
            for article in json.loads(value)["data"]["articles"]
        ]
        for _, value in parts
    ]
    assert [length for part in lengths_by_part for length in part] == lengths
    assert [
        part
        for part, (_, value) in zip(lengths_by_part, parts, strict=True)
        if len(value.encode()) > 17_000
    ] == [[9000]] * 3


def test_start_event_precedes_end_event_despite_inverted_timestamps(
    spark, tables, out_dir
):
    job = {
        "job_type": "FULL_SYNC",
        "status": "FAILED",
        "start_time": NOON,
        "end_time": datetime(2025, 1, 1),
    }
    batch_status_event_build(
        spark,
        tables(batch_jobs=[job | {"job_id": ""}, job | {"job_id": "j"}]),
        out_dir=out_dir,
    )
    messages = [
        (record["msg_key"], json.loads(record["msg_value"]))
        for record in read_sent_records(spark, out_dir)
    ]
    assert [envelope["event_type"] for _, envelope in messages] == [
        "BATCH_STARTED",
        "BATCH_FAILED",
    ] * 2
    assert [key for key, _ in messages] == [
        messages[0][1]["event_id"],
        messages[1][1]["event_id"],
        "j",
        "j",
    ]


def test_retry_preserves_id_and_payload_and_stores_exhausted_messages(
    spark, tables, out_dir
):
    payload = {"law_id": "A", "extra": [1, {"deep": "é😀"}]}
    retryable = log_record(
        LAW_TOPIC,
        1,
        payload,
        message_status="RETRY",
        retry_count=1,
        correlation_id="run",
    )
    exhausted = log_record(
        LAW_TOPIC, 2, payload, message_status="FAILED", retry_count=3
    )
    message_retry_transition(
        spark, tables(topic_log=[retryable, exhausted]), out_dir=out_dir
    )

    (resent,) = (
        json.loads(record["msg_value"]) for record in read_sent_records(spark, out_dir)
    )
    assert (
        resent.items()
        >= (json.loads(retryable["msg_value"]) | {"retry_count": 2}).items()
    )
    assert collect_sorted_values(
        Warehouse(spark, out_dir).read("exhausted_messages"), "original_value"
    ) == [exhausted["msg_value"]]


def test_retry_preserves_raw_payload_verbatim(spark, tables, out_dir):
    raw_payload = (
        '{ "exact": 0.12345678901234567890123, "huge": 1e400, "text": "\\u00e9" }'
    )
    msg_value = f'{{"event_id": "a", "message_status": "FAILED", "retry_count": "2", "data": {raw_payload}}} \n'
    records = [log_record(LAW_TOPIC, 1) | {"msg_value": msg_value}]
    message_retry_transition(spark, tables(topic_log=records), out_dir=out_dir)
    (resent,) = read_sent_records(spark, out_dir)
    assert raw_payload in resent["msg_value"]
    assert collect_sorted_values(
        envelope_decode(spark, f"{out_dir}/sent"), "message_status", "retry_count"
    ) == [("FAILED", 3)]


def test_configured_templates_override_defaults(spark, tables):
    job = {"job_type": "FULL_SYNC", "start_time": NOON}
    data_dir = tables(
        batch_jobs=[
            job | {"job_id": "{timestamp}", "status": "SUCCESS"},
            job | {"job_id": "bad", "status": "FAILED"},
        ],
        alert_templates=[
            {
                "template_key": "batch_success",
                "template": "{job_name}: 100% of $1, call {on_duty}",
            },
            {"template_key": "batch_failure"},
        ],
    )
    texts = collect_sorted_values(alert_template_render(spark, data_dir), "text")
    assert texts == ["{timestamp}: 100% of $1, call {on_duty}", "배치 작업 실패: bad"]


def test_alerts_render_with_template_or_fallback(spark, tables):
    job = {
        "job_type": "FULL_SYNC",
        "start_time": NOON,
        "processed_laws": "12",
        "error_details": "disk {full}",
    }
    response = {
        "response_id": 1,
        "endpoint": "law_list",
        "fetched_at": NOON,
        "error_class": "APIError",
        "response_ms": 80,
    }
    data_dir = tables(
        batch_jobs=[
            job
            | {
                "job_id": "good",
                "status": "SUCCESS",
                "end_time": NOON.replace(second=42, microsecond=7),
            },
            job | {"job_id": "bad", "status": "FAILED"},
            job | {"job_id": "busy", "status": "RUNNING"},
        ],
        api_responses=[response, response],
        topic_log=[
            log_record(
                NOTIFICATION_TOPIC, 1, {"severity": "critical", "message": "store down"}
            ),
            log_record(NOTIFICATION_TOPIC, 2, {"severity": "info"}),
        ],
    )
    alerts = collect_sorted_values(
        alert_template_render(spark, data_dir), "template", "text"
    )
    expected_substrings = {
        "api_health_warning": ["law_list", "degraded", "80ms", "APIError"],
        "batch_failure": ["bad", "disk {full}", "12개"],
        "batch_success": ["2025-06-30 12:00:42\n", "good", "12개", "42초"],
        "critical_alert": ["store down"],
        "error_alert": ["API-law_list", "APIError"],
    }
    assert [template_key for template_key, _ in alerts] == list(expected_substrings)
    assert all(
        substring in text
        for template_key, text in alerts
        for substring in expected_substrings[template_key]
    )

    custom_df = alert_template_render(
        spark,
        data_dir,
        templates={"batch_success": "{job_name} done", "error_alert": ""},
    )
    assert collect_sorted_values(custom_df.filter("text <> summary"), "text") == [
        "good done"
    ]


def test_run_summary_includes_metrics_and_warnings(spark, tables):
    records = [
        log_record(LAW_TOPIC, n, {"law_id": law_id}, correlation_id="run-1")
        for n, law_id in enumerate([*"AAA", ""])
    ]
    assert collect_sorted_values(
        run_summary_messages(spark, tables(topic_log=records)), "message"
    ) == [
        "Run run-1 finished in 180.0 s\nLaws: 1 new, 2 updated\nArticles: 0 new, 0 updated\n"
        "Events without a law id: legal-law-events:0:3"
    ]


def test_from_kafka_rows_converts_to_topic_log_schema(spark):
    kafka_df = spark.sql(
        "SELECT 't' AS topic, 2 AS partition, 5L AS offset, TIMESTAMP '2025-03-09 07:30:00.000001Z' AS timestamp,"
        " CAST(NULL AS BINARY) AS key, encode('법', 'UTF-8') AS value"
    )
    records_df = from_kafka_rows(kafka_df)
    assert records_df.schema.simpleString() == TOPIC_LOG.simpleString()
    assert tuple(records_df.first()) == (
        "t",
        2,
        5,
        datetime(2025, 3, 9, 7, 30, 0, 1),
        None,
        "법",
    )


def test_hot_key_is_distributed_across_tasks_preserving_per_law_order(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = (
        "'t' AS topic",
        "'ministry_0' AS msg_key",
        "id AS msg_value",
        "id % 100 AS subject",
        "-id AS send_order",
    )
    rows = (
        to_kafka_rows(session.range(500).selectExpr(*columns))
        .selectExpr("value", "spark_partition_id()")
        .collect()
    )

    assert len({partition_id for _, partition_id in rows}) > 12
    for law_id in range(100):
        values, partition_ids = zip(
            *(row for row in rows if row.value % 100 == law_id), strict=True
        )
        assert (
            values == tuple(range(400 + law_id, -1, -100))
            and len(set(partition_ids)) == 1
        )


def test_kafka_client_options_override_defaults(spark):
    log = KafkaLog(
        spark, "broker:9092", records_per_batch=100, client_options={"acks": "1"}
    )
    assert (
        log.sink_options().items()
        >= {"kafka.acks": "1", "kafka.compression.type": "lz4"}.items()
    )
    expected = {
        "subscribe": "a,b",
        "maxOffsetsPerTrigger": "100",
        "kafka.isolation.level": "read_committed",
    }
    assert log.source_options(["a", "b"]).items() >= expected.items()
