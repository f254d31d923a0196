"""Tests on small tables with expected results computed by hand, independently of the jobs and their reference SQL."""

import json
from datetime import timedelta

from lawloom.operators.notifications import Route
from lawloom.plans.api_ingest import law_change_detect
from lawloom.plans.law_reads import ministry_law_rollup
from lawloom.plans.quality import store_integrity_audit
from lawloom.plans.runs import (
    produce_stats,
    run_problem_messages,
    run_reconciliation,
    system_health_check,
)
from lawloom.sources.warehouse import Warehouse
from lawloom.streaming.intake import dead_letter_stream
from lawloom.streaming.views import (
    hourly_event_counts_stream,
    job_state_stream,
    law_cdc_apply_stream,
    notification_dispatch_stream,
)
from lawloom.topics import (
    CONTENT_TOPIC,
    DATA_TOPICS,
    LAW_CHANGE_TOPIC,
    LAW_TOPIC,
    NOTIFICATION_TOPIC,
    STATUS_TOPIC,
)
from tests.support import NOON, add_file, log_record, collect_sorted_values


def whole(df):
    return collect_sorted_values(df, *df.columns)


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_active_env_rows(*rows):
    return [{"id": row_id, "env": "BLUE"} | row for row_id, row in enumerate(rows)]


def test_law_change_detection(spark, tables):
    def make_list_response(response_id, *laws):
        body = json.dumps({"LawSearch": {"law": laws}})
        return {
            "response_id": response_id,
            "endpoint": "law_list",
            "fetched_at": NOON,
            "body": body,
        }

    unchanged_law = {
        "법령ID": "same",
        "법령명": "a",
        "공포일자": "20250114",
        "시행일자": "soon",
    }
    changed_law = {
        "법령ID": "changed",
        "법령명한글": "b ",
        "법령명": "b",
        "시행일자": "20250114",
    }
    existing_rows = make_active_env_rows(
        {"law_id": "same", "law_name_korean": "outdated row"},
        {"law_id": "same", "law_name_korean": "a", "promulgation_date": "2025-01-14"},
        {"law_id": "changed", "law_name_korean": "b"},
        {"law_id": "gone"},
        {"law_id": "fresh", "env": "GREEN"},
    )
    responses = [
        make_list_response(1, {"법령ID": "same"}),
        make_list_response(
            2, unchanged_law, changed_law, {"법령ID": "fresh"}, {"법령ID": ""}
        ),
    ]
    assert whole(
        law_change_detect(
            spark, tables(api_responses=responses, law_list=existing_rows)
        )
    ) == [
        ("changed", "updated", ["law_name_korean", "enforcement_date"]),
        ("fresh", "new", []),
        ("gone", "unlisted", []),
        ("same", "unchanged", []),
    ]


def test_run_reconciliation_and_problem_messages(spark, tables):
    def make_status_event(offset, run_id, status, **counts):
        return log_record(
            STATUS_TOPIC,
            offset,
            counts,
            correlation_id=run_id,
            event_type=f"BATCH_{status}",
        )

    records = [
        make_status_event(0, "whole", "STARTED"),
        *(
            log_record(topic, offset, correlation_id="whole")
            for offset, topic in enumerate(DATA_TOPICS, 1)
        ),
        log_record(LAW_TOPIC, 4, correlation_id="whole", event_id="event-1"),
        make_status_event(5, "whole", "COMPLETED", processed_count=9),
        make_status_event(6, "whole", "FAILED", processed_count="2", error_count=1),
        make_status_event(7, "short", "COMPLETED", processed_count=2, error_count="-1"),
        log_record(LAW_TOPIC, 8, correlation_id="open"),
    ]
    data_dir = tables(topic_log=records)
    assert whole(run_reconciliation(spark, data_dir)) == [
        ("open", 1, 0, 0, None, None, "OPEN", ["start", "contents", "articles", "end"]),
        ("short", 0, 0, 0, 2, 2, "FAILED", ["start", "laws", "contents", "articles"]),
        ("whole", 1, 1, 1, 3, 0, "COMPLETED", []),
    ]
    assert whole(run_problem_messages(spark, data_dir)) == [
        (
            "open",
            "WARNING",
            "Run open needs attention\nMissing stages: start, contents, articles, end",
        ),
        (
            "short",
            "ERROR",
            "Run short needs attention\nIt reported 2 events, but 0 arrived\n"
            "Missing stages: start, laws, contents, articles",
        ),
    ]


def test_failure_rate_of_exactly_10_percent_is_healthy(spark, tables):
    def make_record(offset, status):
        value = json.dumps(
            {"correlation_id": "ab"[offset // 30], "message_status": status}
        )
        return log_record(LAW_TOPIC, offset) | {"msg_value": value}

    def make_api_response(minute):
        outcome = (
            {"error_class": "APIError"}
            if minute % 30 == 0
            else {"response_ms": 10 * minute}
        )
        return {
            "response_id": minute,
            "endpoint": "law_list",
            "fetched_at": minutes_after_noon(minute),
        } | outcome

    minutes = [*range(10), *range(30, 39)]
    records = [
        make_record(offset, "PENDING" if offset % 30 else "FAILED")
        for offset in minutes
    ]
    records += [
        log_record(LAW_TOPIC, 60) | {"msg_value": None},
        log_record(LAW_TOPIC, 61) | {"msg_value": "{"},
    ]
    data_dir = tables(
        topic_log=records,
        api_responses=[*map(make_api_response, minutes), make_api_response(0)],
    )

    assert whole(produce_stats(spark, data_dir)) == [
        (
            "a",
            9,
            1,
            9 * 52,
            minutes_after_noon(0),
            minutes_after_noon(9),
            540.0,
            9 / 540,
            1 / 10,
            "healthy",
        ),
        (
            "b",
            8,
            1,
            8 * 52,
            minutes_after_noon(30),
            minutes_after_noon(38),
            480.0,
            8 / 480,
            1 / 9,
            "degraded",
        ),
    ]
    assert whole(system_health_check(spark, data_dir)) == [
        (minutes_after_noon(0), 10, 1, 50.0, "healthy", 10, 1, "healthy", "healthy"),
        (
            minutes_after_noon(30),
            9,
            1,
            345.0,
            "degraded",
            9,
            1,
            "degraded",
            "unhealthy",
        ),
        (
            minutes_after_noon(60),
            0,
            0,
            None,
            "unhealthy",
            2,
            1,
            "degraded",
            "unhealthy",
        ),
    ]


def test_integrity_audit_findings(spark, tables):
    def make_rows(*law_ids):
        return make_active_env_rows(*({"law_id": law_id} for law_id in law_ids))

    data_dir = tables(
        law_list=make_rows("sound", "twice", "twice"),
        law_content=make_rows("sound", None),
        law_articles=make_rows("sound", "", "x", "x"),
    )
    assert whole(store_integrity_audit(spark, data_dir)) == [
        ("", 0, 1, 1, 0, ["no_law_id", "orphan"]),
        ("twice", 2, 0, 0, 0, ["repeated_law", "no_content", "no_articles"]),
        ("x", 0, 0, 2, 1, ["orphan", "repeated_articles"]),
    ]


def test_ministry_rollup_subtotals(spark, tables):
    laws = make_active_env_rows(
        {"law_id": "A", "ministry_name": "former"},
        {
            "law_id": "A",
            "ministry_name": "m",
            "law_type_name": "act",
            "enforcement_date": "20250701",
        },
        {"law_id": "B", "ministry_name": "m", "enforcement_date": "2025-07-02"},
        {"law_id": "C", "enforcement_date": "20250230"},
        {"law_id": "D"},
        {"law_id": ""},
    )
    articles = make_active_env_rows(*({"law_id": law_id} for law_id in "AABZ"))
    assert whole(
        ministry_law_rollup(spark, tables(law_list=laws, law_articles=articles))
    ) == [
        ("ministry", None, None, 2, 0, 0, 0, 0.5),
        ("ministry", "m", None, 2, 1, 1, 3, 0.5),
        ("total", None, None, 4, 1, 1, 3, 1.0),
        ("type", None, None, 2, 0, 0, 0, 0.5),
        ("type", "m", None, 1, 0, 1, 1, 0.25),
        ("type", "m", "act", 1, 1, 0, 2, 0.25),
    ]


def test_job_state_across_micro_batches(spark, tables, out_dir):
    def make_status_event(offset, event_type, job_id="j", **envelope):
        return log_record(
            STATUS_TOPIC,
            offset,
            {"job_id": job_id, "error_count": offset},
            event_type=event_type,
            **envelope,
        )

    data_dir = tables(
        topic_log=[
            make_status_event(2, "BATCH_FAILED"),
            make_status_event(3, "BATCH_STARTED"),
            make_status_event(7, "BATCH_FAILED", "k"),
        ]
    )
    job_state_stream(spark, data_dir, out_dir=out_dir)
    late_events = [
        make_status_event(1, "BATCH_STARTED"),
        make_status_event(4, "BATCH_FAILED", event_id="event-2"),
        make_status_event(5, "LAW_UPDATED"),
    ]
    add_file(
        data_dir,
        "topic_log",
        [*late_events, make_status_event(6, "BATCH_FAILED", "", event_id="event-7")],
    )
    states_df = job_state_stream(spark, data_dir, out_dir=out_dir)
    assert whole(states_df) == [
        (
            "j",
            "RUNNING",
            minutes_after_noon(3),
            None,
            None,
            3,
            2,
            1,
            minutes_after_noon(1),
        )
    ]


def test_law_cdc_applies_upserts_and_deletes(spark, tables):
    def make_change_event(offset, law_id, name=None, **envelope):
        return log_record(
            LAW_CHANGE_TOPIC,
            offset,
            name and {"law_name": name},
            key=law_id,
            **envelope,
        )

    records = [
        *(
            make_change_event(offset, law_id, "first")
            for offset, law_id in enumerate(["back", "buried", "deleted", "kept", None])
        ),
        make_change_event(5, "back") | {"msg_value": None},
        make_change_event(6, "back", "again", timestamp="2000-01-01"),
        make_change_event(7, "buried") | {"msg_value": None},
        make_change_event(8, "deleted", "ignored", event_type="LAW_DELETED"),
        make_change_event(9, "kept"),
        make_change_event(10, "kept", "unsound", timestamp="soon"),
    ]
    assert whole(law_cdc_apply_stream(spark, tables(topic_log=records))) == [
        ("back", "again", None, None, None, minutes_after_noon(6)),
        ("kept", "first", None, None, None, minutes_after_noon(3)),
    ]


def test_hourly_counts_and_late_events_at_window_boundary(spark, tables):
    event_times = [
        "2025-06-30T11:00:00.000000",
        "2025-06-30T10:59:59.999999",
        "2025-06-30T19:59:59.9+09:00",
        "unreadable",
    ]
    records = [
        log_record("any", offset)
        | {"produced_at": NOON, "msg_value": json.dumps({"timestamp": event_time})}
        for offset, event_time in enumerate(event_times)
    ]
    assert whole(hourly_event_counts_stream(spark, tables(topic_log=records))) == [
        (minutes_after_noon(-120), "LAW_UPDATED", 2, 43 + 44, 2),
        (minutes_after_noon(-60), "LAW_UPDATED", 1, 43, 0),
    ]


def test_dead_letter_reasons(spark, tables):
    # Synthetic message values that do not parse as a single JSON object.
    malformed_values = [
        None,
        "",
        "[]",
        '{"event_id":"a"}],"z":[1',
        '{"event_id":"b"}],"closed":true} junk',
    ]
    records = [
        *(
            log_record(LAW_TOPIC, offset) | {"msg_value": value}
            for offset, value in enumerate(malformed_values)
        ),
        log_record(LAW_TOPIC, 5, event_type="law_updated", timestamp=""),
        log_record(LAW_TOPIC, 6, timestamp="", message_status=""),
        log_record(LAW_TOPIC, 7, message_status="", event_id="x"),
        log_record(LAW_TOPIC, 8, "text", event_id="x"),
        log_record(LAW_TOPIC, 9, {"law_id": ""}),
        log_record(LAW_TOPIC, 10, event_id="x"),
        log_record(CONTENT_TOPIC, 11, {}),
    ]
    dead_letters = collect_sorted_values(
        dead_letter_stream(spark, tables(topic_log=records)),
        "original_offset",
        "error_reason",
    )
    envelope_errors = [
        "null_value",
        *["not_json_object"] * 4,
        "bad_event_type",
        "bad_timestamp",
        "bad_message_status",
    ]
    assert dead_letters == list(enumerate([*envelope_errors, "no_data", "no_law_id"]))


def test_alert_routing_when_original_event_arrives_after_duplicate(
    spark, tables, out_dir
):
    def make_notification(offset, partition=0, event_id=None, **data):
        return log_record(
            NOTIFICATION_TOPIC, offset, data, partition=partition, event_id=event_id
        )

    records = [
        make_notification(5, event_id="x", title="resent"),
        make_notification(
            6, severity="Critical", channels=["slack", "email", "email", None]
        ),
        make_notification(7, severity="error", channels=[]),
        make_notification(8, severity="warning"),
    ]
    data_dir = tables(topic_log=records)
    routes = {"WARNING": Route(enabled=False)}
    notification_dispatch_stream(spark, data_dir, out_dir=out_dir, routes=routes)
    add_file(
        data_dir,
        "topic_log",
        [
            make_notification(
                1, partition=1, event_id="x", title="first", severity="unheard of"
            )
        ],
    )
    assert whole(
        notification_dispatch_stream(spark, data_dir, out_dir=out_dir, routes=routes)
    ) == [
        (0, 6, "email", "", None, "CRITICAL", None, None, None),
        (0, 6, "slack", "alerts", None, "CRITICAL", "@channel", None, None),
        (0, 6, "slack", "critical", None, "CRITICAL", "@channel", None, None),
        (1, 1, "slack", "general", "x", "INFO", None, "first", None),
    ]
    outbox_df = Warehouse(spark, out_dir).read("streams/alert-outbox/outbox")
    assert collect_sorted_values(outbox_df.filter("event_id = 'x'"), "title") == [
        "first"
    ]
