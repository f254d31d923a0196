"""Daily pipeline: produce document events, load them into the standby replica, and publish it."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import LAST_FULL_DAY
from lawloom.functions.columns import alias_columns
from lawloom.operators.document_messages import (
    DAILY_JOB_TYPE,
    RUN_PREFIX,
    build_document_messages,
    rejection_reason,
)
from lawloom.operators.sizing import trim_to_message_limit
from lawloom.plans.publishing import REFUSED, switch_if_complete
from lawloom.sources.law_store import LawStore, other_env
from lawloom.sources.producer import BatchProducer, SendHook
from lawloom.sources.scratch import materialize_counting
from lawloom.sources.topic_log import TopicLog, outgoing_log
from lawloom.sources.warehouse import Warehouse
from lawloom.streaming.copy_loader import ReplicaLoader


def daily_produce_events(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_FULL_DAY,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    hooks: Sequence[SendHook] = (),
) -> DataFrame:
    """Send the day's documents as keyed law, content and article events, trimmed to the message size limit.

    Documents that have no id or are still too large go to ``quarantine/documents/<run date>``. Event ids
    depend only on the run date and feed position, so consumers can deduplicate events resent by a retry.
    Returns one row per event.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    messages = _produce_messages(
        warehouse, log or outgoing_log(warehouse), run_date, hooks
    )
    return messages.select(
        "feed_seq",
        "topic",
        "event_type",
        "event_id",
        "msg_key",
        "law_id",
        "law_master_no",
        "content_size",
        "article_count",
    )


def daily_load_and_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = LAST_FULL_DAY,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    hooks: Sequence[SendHook] = (),
) -> DataFrame:
    """Run the daily pipeline: produce events, load them into the standby, validate it and switch over.

    Each step checkpoints its progress, so rerunning a date resumes where it stopped and never loads or
    switches twice. Returns the row counts per table and the replica now serving reads.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    store = LawStore(warehouse)
    log = log or outgoing_log(warehouse)
    run = _format_run_name(run_date)
    end_of_day = datetime.combine(run_date + timedelta(days=1), time())

    if not warehouse.note(f"{run}/sent"):
        _produce_messages(warehouse, log, run_date, hooks)
    standby, version_before, version_after = _load_standby_once(
        store, log, run, end_of_day
    )
    # A later run may have published this replica already, in which case switching would demote it.
    gate_passed = (
        standby == store.active_env
        or switch_if_complete(store, run, end_of_day, log) != REFUSED
    )

    counts_before, counts_after = (
        LawStore(warehouse.at(version)).row_counts()
        for version in (version_before, version_after)
    )
    return (
        counts_before.select(
            "table_name",
            *alias_columns(active_rows=other_env(standby), standby_rows_before=standby),
        )
        .join(
            counts_after.select(
                "table_name", *alias_columns(standby_rows_after=standby)
            ),
            "table_name",
        )
        .withColumns(
            {"gate_passed": F.lit(gate_passed), "serving_env": F.lit(store.active_env)}
        )
    )


def create_feed_loader(store: LawStore) -> ReplicaLoader:
    """Create the consumer that loads daily and backfill events into the standby replica."""
    return ReplicaLoader(store, store.standby_env, "daily", by_feed_position=True)


def _format_run_name(run_date: date) -> str:
    return RUN_PREFIX + run_date.isoformat().replace("-", "")


def _produce_messages(
    warehouse: Warehouse, log: TopicLog, run_date: date, hooks: Sequence[SendHook]
) -> DataFrame:
    run = _format_run_name(run_date)
    is_sendable = F.col("problem").isNull()
    trimmed_df = trim_to_message_limit(warehouse.read("source_documents")).withColumn(
        "problem", rejection_reason()
    )
    documents, expected_count = materialize_counting(trimmed_df, is_sendable)

    messages = build_document_messages(
        documents.filter(is_sendable), F.lit(run_date.isoformat()).cast("date")
    )
    BatchProducer(
        log, run, DAILY_JOB_TYPE, run, datetime.combine(run_date, time()), hooks
    ).send(messages, expected_count)
    with warehouse.transaction() as transaction:
        rejected_df = documents.filter(~is_sendable).select(
            "feed_seq", "id", "title", "problem", "original_bytes"
        )
        transaction.replace(f"quarantine/documents/{run_date}", rejected_df)
        transaction.notes[f"{run}/sent"] = True
    return messages


def _load_standby_once(
    store: LawStore, log: TopicLog, run: str, now: datetime
) -> tuple[str, int, int]:
    """Load the standby once per run. Returns the replica name and the warehouse versions before and after."""
    warehouse = store.warehouse
    if warehouse.note(f"{run}/loaded") is None:
        env = store.standby_env
        version_before = warehouse.note(f"{run}/loading/{env}", warehouse.version)
        warehouse.remember(f"{run}/loading/{env}", version_before)
        create_feed_loader(store).load(log, now)
        warehouse.remember(f"{run}/loaded", [env, version_before, warehouse.version])
    return tuple(warehouse.note(f"{run}/loaded"))
