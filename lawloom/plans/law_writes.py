"""Batch jobs that upsert a topic's events into the corresponding standby table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.operators.envelope import (
    POSITION_COLUMNS,
    payload_error_reason,
    find_duplicate_positions,
    deduplicate_events,
)
from lawloom.operators.keyed import anti_join_by_key
from lawloom.operators.law_upserts import (
    ARTICLE_INGEST_SPEC,
    ARTICLE_FIELDS,
    CONTENT_INGEST_SPEC,
    LAW_INGEST_SPEC,
    LAW_UPDATE_COLUMNS,
    TableIngestSpec,
)
from lawloom.schemas import ARTICLE_KEY
from lawloom.sources.law_store import LawStore, env_table_name
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Warehouse


def law_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Upsert law events into the standby law list and return the table with each row's ``action``.

    An existing law is updated in place and keeps its promulgation date; a new law takes that date from
    its first event.
    """
    return _merge(
        Warehouse.for_job(spark, data_dir, out_dir), LAW_INGEST_SPEC, now
    ).select(
        "stored_id",
        "law_id",
        "law_name_korean",
        "law_abbr_name",
        "law_type_name",
        "ministry_name",
        "enforcement_date",
        "promulgation_date",
        "updated_at",
        "action",
    )


def content_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Upsert content events into the standby content table, leaving one current row per incoming law."""
    return _merge(
        Warehouse.for_job(spark, data_dir, out_dir), CONTENT_INGEST_SPEC, now
    ).select(
        "stored_id",
        "law_id",
        "law_name_korean",
        "article_content",
        "enforcement_date",
        "promulgation_date",
        "updated_at",
        "action",
    )


def article_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Upsert incoming articles into the standby table. Key matching is null-safe, so a replay adds no rows."""
    return _merge(
        Warehouse.for_job(spark, data_dir, out_dir), ARTICLE_INGEST_SPEC, now
    ).select(
        "stored_id",
        *ARTICLE_KEY,
        "law_id",
        "article_title",
        "article_content",
        "action",
    )


def law_rows_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert law events that have a law id to law list rows, with their source partition and offset."""
    return _extract_event_rows(
        Warehouse(spark, data_dir),
        LAW_INGEST_SPEC,
        "law_id",
        *LAW_UPDATE_COLUMNS,
        "promulgation_date",
    )


def content_rows_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert content events that have a payload to content rows, with their source partition and offset."""
    columns = (
        "law_id",
        "law_name_korean",
        "article_content",
        "enforcement_date",
        "promulgation_date",
    )
    return _extract_event_rows(
        Warehouse(spark, data_dir), CONTENT_INGEST_SPEC, *columns
    )


def article_rows_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested article events to one row per article, with its source partition and offset."""
    return _extract_event_rows(
        Warehouse(spark, data_dir),
        ARTICLE_INGEST_SPEC,
        "item_index",
        "law_key",
        "law_id",
        *ARTICLE_FIELDS,
    )


def _extract_event_rows(
    warehouse: Warehouse, spec: TableIngestSpec, *columns: str
) -> DataFrame:
    updates = spec.writes(deduplicate_events(spec.records(warehouse.read("topic_log"))))
    return updates.select("*", "write_order.*").select(
        "partition_no", "offset_no", *columns, "event_time"
    )


def _merge(warehouse: Warehouse, spec: TableIngestSpec, now: datetime) -> DataFrame:
    """Commit the merged table and the rejected events, and read the table back with ``stored_id``."""
    store = LawStore(warehouse)
    standby_env = store.standby_env
    records = materialize(
        spec.records(warehouse.read("topic_log")).withColumn(
            "problem", payload_error_reason()
        )
    )
    duplicate_positions = materialize(find_duplicate_positions(records))
    merged = spec.upsert(
        store.standby(spec.table),
        spec.writes(records),
        now,
        store.highest_id(spec.table),
        duplicate_positions,
    )
    with warehouse.transaction() as transaction:
        store.replace_copy(transaction, spec.table, standby_env, merged)
        rejected = records.filter(F.col("problem").isNotNull()).select(
            *POSITION_COLUMNS, "event_id", "problem"
        )
        transaction.replace(
            f"quarantine/{spec.table}_events",
            anti_join_by_key(rejected, duplicate_positions, POSITION_COLUMNS),
        )
    committed = warehouse.read(env_table_name(spec.table, standby_env))
    return committed.withColumn(
        "stored_id", F.when(F.col("action") != "inserted", F.col("id"))
    )
