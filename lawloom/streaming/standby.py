"""Streaming jobs that load the data topics into the standby replica of the law store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns, or_default
from lawloom.operators.envelope import PARTITION_COLUMNS, filter_by_topics
from lawloom.operators.frames import union_all
from lawloom.operators.lag import compute_consumer_group_lag
from lawloom.operators.law_upserts import (
    ARTICLE_INGEST_SPEC,
    CONTENT_INGEST_SPEC,
    LAW_INGEST_SPEC,
    TableIngestSpec,
)
from lawloom.sources.law_store import LawStore
from lawloom.sources.offsets import (
    PROGRESS_COUNTS,
    read_committed_offsets,
    read_progress,
)
from lawloom.sources.topic_log import TopicLog, incoming_log
from lawloom.sources.warehouse import Warehouse
from lawloom.streaming.copy_loader import ReplicaLoader
from lawloom.topics import DATA_TOPICS

MAIN_LOG = "log"


def load_standby(
    store: LawStore, log: TopicLog | None, group_id: str, now: datetime
) -> ReplicaLoader:
    """Load the backlog into the standby replica and return its loader."""
    loader = ReplicaLoader(
        store, store.standby_env, group_id, monitored=group_id == MAIN_LOG
    )
    loader.load(log or incoming_log(store.warehouse), now)
    return loader


def consume_to_standby(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    group_id: str = MAIN_LOG,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load the backlog of the data topics into the standby replica without affecting readers.

    Progress is tracked per ``group_id``, so use a separate one for each log; the lag monitor tracks the default.
    Returns one row per written key, read back from the store.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    loader = load_standby(store, log, group_id, now)

    def select_written_rows(spec: TableIngestSpec, **columns: str) -> DataFrame:
        return loader.written(spec).select(
            F.lit(spec.table).alias("table_name"), *alias_columns(**columns), "action"
        )

    articles = select_written_rows(
        ARTICLE_INGEST_SPEC,
        law_id="law_key",
        article_no="article_no",
        title="article_title",
        body="article_content",
    )
    contents = select_written_rows(
        CONTENT_INGEST_SPEC,
        law_id="law_id",
        title="law_name_korean",
        body="article_content",
    )
    laws = select_written_rows(
        LAW_INGEST_SPEC, law_id="law_id", title="law_name_korean"
    ).distinct()
    return union_all([articles, contents, laws])


def consumer_group_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Load the standby from its consumer group's committed offsets, and return every group's lag before and after.

    Only declared partitions are read, and deduplication ignores records before the committed offset.
    The counts cover all runs of this job into ``out_dir``, and 'before' is the group's position without those runs.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    loader, log = ReplicaLoader(
        store, store.standby_env, "catch-up", monitored=True
    ), log or incoming_log(store.warehouse)
    start_offsets = read_committed_offsets(
        store.warehouse, without_consumer=loader.job.name
    )

    def filter_uncommitted(records: DataFrame) -> DataFrame:
        is_pending = or_default(
            F.col("offset_no") >= F.col(f"committed_{loader.group}"), True
        )
        return (
            records.join(start_offsets, PARTITION_COLUMNS)
            .filter(is_pending)
            .select(*records.columns)
        )

    loader.load(log, now, select=filter_uncommitted)

    join_key = ["consumer_group", *PARTITION_COLUMNS]

    def compute_lag(offsets: DataFrame, suffix: str) -> DataFrame:
        metrics = alias_columns(
            **{f"committed_{suffix}": "committed_offset", f"lag_{suffix}": "offset_lag"}
        )
        return compute_consumer_group_lag(
            filter_by_topics(offsets, DATA_TOPICS), log.read(DATA_TOPICS)
        ).select(*join_key, *metrics)

    lag_comparison = compute_lag(start_offsets, "before").join(
        compute_lag(read_committed_offsets(store.warehouse), "after"), join_key
    )
    summary = lag_comparison.join(
        read_progress(store.warehouse, loader.job.name), join_key, "left"
    ).fillna(0, PROGRESS_COUNTS)
    return summary.select(
        *join_key,
        "committed_before",
        *PROGRESS_COUNTS,
        "committed_after",
        "lag_before",
        "lag_after",
    )
