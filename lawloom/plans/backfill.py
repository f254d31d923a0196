"""Backfill job that produces and loads the documents for a range of historical dates."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import ColumnLike, alias_columns, or_default
from lawloom.functions.times import parse_law_date
from lawloom.operators.document_messages import (
    DAILY_JOB_TYPE,
    build_document_messages,
    daily_run_id,
    rejection_reason,
)
from lawloom.operators.frames import union_all
from lawloom.operators.job_status import build_status_messages
from lawloom.operators.keyed import anti_join_by_key
from lawloom.operators.sizing import trim_to_message_limit
from lawloom.plans.daily import create_feed_loader
from lawloom.sources.law_store import LawStore
from lawloom.sources.producer import IncompleteSendError
from lawloom.sources.scratch import materialize_counting
from lawloom.sources.topic_log import TopicLog, outgoing_log
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import (
    ARTICLE_TOPIC,
    BATCH_COMPLETED,
    BATCH_FAILED,
    BATCH_STARTED,
    CONTENT_TOPIC,
    DATA_TOPICS,
    LAW_TOPIC,
    STATUS_TOPIC,
)

_BACKFILLED_DATES_TABLE = "backfilled_dates"


def run_date_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: date = date.min,
    end_date: date = date.max,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Send each document with its publication date as the run date, then load the standby replica.

    The inclusive date range is processed in one pass, and later dates take precedence.
    ``backfilled_dates`` checkpoints each date once it is sent and again once it is ``loaded``, so a restart
    repeats neither step. The active replica is not switched. Returns send and change counts, one row per date.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    warehouse = store.warehouse
    log = log or outgoing_log(store.warehouse)
    in_range = F.col("run_date").between(
        *(F.lit(day.isoformat()).cast("date") for day in (start_date, end_date))
    )

    _send_pending_dates(store, log, in_range, now)
    if not warehouse.read(_BACKFILLED_DATES_TABLE).filter("NOT loaded").isEmpty():
        create_feed_loader(store).load(log, now)
        warehouse.save(
            _BACKFILLED_DATES_TABLE,
            warehouse.read(_BACKFILLED_DATES_TABLE).withColumn("loaded", F.lit(True)),
        )
    return warehouse.read(_BACKFILLED_DATES_TABLE).filter(in_range).drop("loaded")


def _send_pending_dates(
    store: LawStore, log: TopicLog, in_range: Column, now: datetime
) -> None:
    warehouse = store.warehouse
    source_df = warehouse.read("source_documents").withColumn(
        "run_date", parse_law_date("published_date")
    )
    pending_df = source_df.filter(in_range)
    if warehouse.has(_BACKFILLED_DATES_TABLE):
        pending_df = pending_df.join(
            warehouse.read(_BACKFILLED_DATES_TABLE), "run_date", "left_anti"
        )
    is_sendable = F.col("problem").isNull()
    trimmed_df = trim_to_message_limit(pending_df).withColumn(
        "problem", rejection_reason()
    )
    documents, expected_count = materialize_counting(trimmed_df, is_sendable)

    messages = build_document_messages(documents.filter(is_sendable), F.col("run_date"))
    rejected_df = documents.filter(~is_sendable).select(
        "run_date", "feed_seq", "id", "title", "problem"
    )
    run_stats, run_count = materialize_counting(
        _compute_load_stats(store, messages, rejected_df)
    )
    if run_count:
        _send_with_run_markers(log, run_stats, messages, expected_count, now)
    with warehouse.transaction() as transaction:
        transaction.append(
            _BACKFILLED_DATES_TABLE, run_stats.withColumn("loaded", F.lit(False))
        )
        transaction.append("quarantine/backfill_documents", rejected_df)
        undated_df = source_df.filter(F.col("run_date").isNull()).select(
            "feed_seq", "id", "title", "published_date"
        )
        transaction.replace("quarantine/undated_documents", undated_df.distinct())


def _send_with_run_markers(
    log: TopicLog,
    run_stats: DataFrame,
    messages: DataFrame,
    expected_count: int,
    now: datetime,
) -> None:
    """Send a start event for each run, then all data messages, then a completed or failed event for each run."""
    sendable_count = F.col("documents") - F.col("unsent")
    zero = F.lit(0)
    run_columns = alias_columns(
        job_id=daily_run_id(F.col("run_date")),
        event_time=F.col("run_date").cast("timestamp_ntz"),
    )

    def send_status(event_type: str, processed: Column, errors: Column) -> None:
        type_columns = alias_columns(
            job_type=F.lit(DAILY_JOB_TYPE), event_type=F.lit(event_type)
        )
        statuses = run_stats.select(
            *run_columns,
            *type_columns,
            *alias_columns(processed_count=processed, error_count=errors),
        )
        log.send(build_status_messages(statuses, F.col("job_id")), now, [STATUS_TOPIC])

    send_status(BATCH_STARTED, zero, zero)
    try:
        if (sent_count := log.send(messages, now, DATA_TOPICS)) < expected_count:
            raise IncompleteSendError(
                f"The backfill sent {sent_count} of {expected_count} messages"
            )
    except Exception:
        send_status(BATCH_FAILED, zero, sendable_count)
        raise
    send_status(BATCH_COMPLETED, sendable_count, zero)


def _compute_load_stats(
    store: LawStore, messages: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Count each date's documents and the keys that loading them will insert or update in the standby."""
    topic = F.col("topic")
    laws = messages.filter(topic == LAW_TOPIC).select("run_date", "law_id")
    article_numbers = messages.filter(topic == ARTICLE_TOPIC).withColumn(
        "number", F.explode("articles.article_no")
    )
    article_no = or_default(F.col("number").cast("string"), "")
    articles = article_numbers.select(
        "run_date", *alias_columns(law_key="law_id", article_no=article_no)
    )
    top_level_articles = store.standby("law_articles").filter(
        F.coalesce("paragraph_no", "item_no", "subitem_no").isNull()
    )

    def select_deltas(df: DataFrame, **deltas: ColumnLike) -> DataFrame:
        return df.select("run_date", *alias_columns(**deltas))

    def build_upsert_deltas(
        entity: str, incoming_df: DataFrame, existing_df: DataFrame
    ) -> list[DataFrame]:
        """Count a new key as an insert on its earliest date, and every other key and date pair as an update."""
        keys = incoming_df.drop("run_date").columns
        inserted_df = anti_join_by_key(
            incoming_df.groupBy(*keys).agg(F.min("run_date").alias("run_date")),
            existing_df,
            keys,
        )
        deltas = {f"new_{entity}": F.lit(1), f"updated_{entity}": F.lit(-1)}
        return [
            select_deltas(inserted_df, **deltas),
            select_deltas(incoming_df.distinct(), **{f"updated_{entity}": F.lit(1)}),
        ]

    topics = {
        "law_events": LAW_TOPIC,
        "content_events": CONTENT_TOPIC,
        "article_events": ARTICLE_TOPIC,
    }
    deltas_df = union_all(
        [
            select_deltas(
                messages,
                documents=F.lit(1),
                **{
                    name: (topic == target).cast("int")
                    for name, target in topics.items()
                },
            ),
            select_deltas(rejected_df, documents=F.lit(1), unsent=F.lit(1)),
            *build_upsert_deltas("laws", laws, store.standby("law_list")),
            *build_upsert_deltas("articles", articles, top_level_articles),
        ]
    )
    return deltas_df.groupBy("run_date").agg(
        *(or_default(F.sum(name), 0).alias(name) for name in deltas_df.columns[1:])
    )
