"""Tests that jobs are exposed as CLI commands and receive correctly typed options."""

from datetime import date, datetime

from lawloom import cli
from lawloom.operators.notifications import Route
from lawloom.sources.topic_log import KafkaLog
from tests.support import collect_sorted_values

NOW = datetime(2026, 2, 1, 3)


def parse(*args):
    return vars(cli.build_parser(NOW).parse_args(args))


def test_time_options_use_clock_defaults_unless_overridden():
    assert parse("daily_load_and_publish", "data")["run_date"] == date(2026, 1, 31)
    assert parse("daily_load_and_publish", "data", "--run-date", "2025-06-30")[
        "run_date"
    ] == date(2025, 6, 30)
    assert parse("recent_laws", "data")["now"] == NOW
    assert parse("recent_laws", "data", "--now", "2025-07-01T09:00+09:00")[
        "now"
    ] == datetime(2025, 7, 1)


def test_parses_flags_and_alert_routes():
    options = parse("supervised_publish_run", "data", "--no-notify")
    assert (options["notify"], options["raise_on_failure"]) == (False, True)
    routes = parse(
        "failure_escalation", "data", "--routes", '{"ERROR": {"rooms": ["pager"]}}'
    )["routes"]
    assert routes == {"ERROR": Route(["pager"])}


def test_search_command_saves_or_prints_results(spark, tables, out_dir, capsys):
    data_dir = tables(
        legal_documents=[
            {"id": name, "title": name, "content": ""} for name in ("100%", "1000")
        ]
    )
    search_args = ["document_search", data_dir, "--searches", '{"text": "0%"}']
    cli.run(spark, **parse(*search_args, "--save", out_dir))
    assert collect_sorted_values(spark.read.parquet(out_dir), "id") == ["100%"]
    cli.run(spark, **parse(*search_args))
    assert "100%" in capsys.readouterr().out


def test_kafka_uri_opens_kafka_log(spark):
    assert cli.open_topic_log(spark, "kafka://a:9092,b:9092") == KafkaLog(
        spark, "a:9092,b:9092"
    )
