"""Jobs that decode the message log and publish stored rows as messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns, lookup_value, integer_divide
from lawloom.functions.keys import deterministic_event_id
from lawloom.functions.nested import to_compact_json, build_struct, append_json_field
from lawloom.functions.text import is_non_empty, utf8_size, parse_unsigned_int
from lawloom.functions.times import timestamp_literal
from lawloom.operators.envelope import (
    LOG_ORDER,
    POSITION_COLUMNS,
    dead_letters,
    decode_valid_records,
)
from lawloom.operators.job_status import FINAL_STATUSES, job_time, build_status_messages
from lawloom.operators.keyed import last_per_key
from lawloom.operators.law_messages import (
    LAW_MESSAGE_COLUMNS,
    ARTICLE_ORDER,
    build_article_messages,
    build_content_messages,
    group_articles_by_law,
    build_law_messages,
    sent_article,
)
from lawloom.operators.laws import with_article_count
from lawloom.operators.ordering import page_index, with_row_number
from lawloom.operators.sizing import SAFE_MESSAGE_BYTES
from lawloom.sources.job_ledger import read_ledger
from lawloom.sources.law_store import LawStore
from lawloom.sources.producer import send_and_return
from lawloom.sources.scratch import materialize
from lawloom.sources.topic_log import TopicLog, outgoing_log
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import BATCH_COMPLETED, BATCH_FAILED, BATCH_STARTED

# Upper bound on the size of a message excluding its articles.
_ENVELOPE_BYTES = 4096

_ARTICLE_MESSAGE_COLUMNS = [
    "law_master_no",
    "article_count",
    "article_nos",
    "first_article_no",
    "ministry_code",
    "msg_key",
    "msg_value",
]


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid log records into typed envelope columns, using defaults for missing fields."""
    return decode_valid_records(Warehouse(spark, data_dir).read("topic_log")).select(
        *POSITION_COLUMNS,
        "event_id",
        "event_type",
        "event_time",
        "source",
        "version",
        "correlation_id",
        "causation_id",
        "message_status",
        "retry_count",
        "max_retries",
        *alias_columns(has_data=F.col("data").isNotNull(), law_id="data.law_id"),
    )


def law_event_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Send each published law as a LAW_UPDATED message, keyed by ministry or, if missing, by law and hour."""
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    laws = (
        store.active("law_list")
        .filter(is_non_empty("law_id"))
        .withColumn("send_order", F.col("id"))
    )
    messages = build_law_messages(
        laws,
        deterministic_event_id("id", "updated_at", *LAW_MESSAGE_COLUMNS),
        _changed_at(now),
    )
    columns = [
        "id",
        "law_id",
        "law_master_no",
        "law_name",
        "enforcement_date",
        "promulgation_date",
        "ministry_code",
        "event_time",
        "msg_key",
        "msg_value",
    ]
    return send_and_return(log or outgoing_log(store.warehouse), messages, columns, now)


def content_event_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Send the full text of each published law as a CONTENT_UPDATED message keyed by law and size class."""
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    contents = (
        store.active("law_content")
        .filter(is_non_empty("law_id"))
        .withColumn("send_order", F.col("id"))
    )
    contents_with_counts = with_article_count(contents, store.active("law_articles"))
    event_id = deterministic_event_id(
        "id", "updated_at", "law_id", "article_count", F.xxhash64("article_content")
    )
    messages = build_content_messages(contents_with_counts, event_id, _changed_at(now))
    columns = [
        "id",
        "law_id",
        "content_size",
        "size_class",
        "article_count",
        "msg_key",
        "msg_value",
    ]
    return send_and_return(log or outgoing_log(store.warehouse), messages, columns, now)


def article_event_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Send all published articles of each law as one ARTICLE_UPDATED message.

    A law's articles must fit into one row. For larger laws use :func:`article_event_parts`.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    grouped_articles = group_articles_by_law(
        store.active("law_articles").filter(is_non_empty("law_id"))
    )
    messages = build_article_messages(
        grouped_articles, _article_event_id(), _changed_at(now)
    ).withColumn("send_order", F.col("law_id"))
    return send_and_return(
        log or outgoing_log(store.warehouse),
        messages,
        ["law_id", *_ARTICLE_MESSAGE_COLUMNS],
        now,
    )


def article_event_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_message: int = 100,
    max_bytes: int = SAFE_MESSAGE_BYTES,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Send each law's published articles as consecutive messages, limited by row count and byte size.

    No task holds an entire law in memory, and large laws are distributed across the topic's partitions.
    Parts with large rows are split further into pieces. A message exceeds ``max_bytes`` only if a single
    article is too large to fit.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    log = log or outgoing_log(store.warehouse)
    return _send_in_parts(
        store.active("law_articles"), rows_per_message, max_bytes, log, now
    )


def long_law_event_parts(
    spark: SparkSession,
    data_dir: str,
    *,
    rows_per_message: int = 1000,
    max_bytes: int = SAFE_MESSAGE_BYTES,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Send the oversized laws in ``long_law_articles`` in parts that fit the broker's message size limit.

    Laws are split as in :func:`article_event_parts`.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    articles = warehouse.read("long_law_articles").withColumn(
        "updated_at", F.lit(None).cast("timestamp_ntz")
    )
    return _send_in_parts(
        articles, rows_per_message, max_bytes, log or outgoing_log(warehouse), now
    )


def batch_status_event_build(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Replay the job ledger as status messages: a start event per started job and an end event per finished job."""
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    zero = F.lit(0).cast("long")
    start_event = build_struct(
        event_type=F.lit(BATCH_STARTED),
        event_time="start_time",
        processed_count=zero,
        error_count=zero,
    )
    end_event = build_struct(
        event_type=lookup_value(
            "status", {"SUCCESS": BATCH_COMPLETED, "FAILED": BATCH_FAILED}
        ),
        event_time=job_time(),
        processed_count=parse_unsigned_int("processed_laws", 0),
        error_count=parse_unsigned_int("error_count", 0),
    )
    started_jobs = read_ledger(warehouse).filter(
        F.col("status").isin("RUNNING", *FINAL_STATUSES)
    )
    statuses = started_jobs.select(
        "job_id", "job_type", F.inline(F.array(start_event, end_event))
    ).filter(F.col("event_type").isNotNull())
    columns = [
        "job_id",
        "event_type",
        "job_type",
        "event_time",
        "processed_count",
        "error_count",
        "msg_value",
    ]
    return send_and_return(
        log or outgoing_log(warehouse), build_status_messages(statuses), columns, now
    )


def message_retry_transition(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Retry messages whose latest status is RETRY or FAILED and that have retries remaining.

    Each is resent with the same event ID and an updated retry state. Messages that have exhausted their
    retries are dead-lettered to ``exhausted_messages``. Returns the retry decision for each message.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    raw_if_failed = F.when(
        F.col("message_status").isin("RETRY", "FAILED"),
        F.struct("msg_key", "msg_value"),
    )
    events = decode_valid_records(warehouse.read("topic_log")).filter(
        F.col("event_id").isNotNull()
    )
    latest_events = last_per_key(
        events.select("event_id", *LOG_ORDER, raw_if_failed.alias("raw")),
        ["event_id"],
        LOG_ORDER,
    )
    retry_candidates = decode_valid_records(
        latest_events.filter(F.col("raw").isNotNull()).select(*LOG_ORDER, "raw.*")
    )

    is_retryable = F.col("retry_count") < F.col("max_retries")
    next_count = F.col("retry_count") + is_retryable.cast("int")
    next_status = F.when(next_count < F.col("max_retries"), "RETRY").otherwise("FAILED")
    decision_columns = {
        "retryable": is_retryable,
        "next_retry_count": next_count,
        "next_status": next_status,
    }
    retry_decisions = materialize(retry_candidates.withColumns(decision_columns))

    (log or outgoing_log(warehouse)).send(
        _build_retry_messages(retry_decisions.filter("retryable")), now
    )
    exhausted = retry_decisions.filter(~F.col("retryable"))
    warehouse.save(
        "exhausted_messages",
        dead_letters(
            exhausted, F.lit("no_retries_left"), "retry", timestamp_literal(now)
        ),
    )
    return retry_decisions.select(
        "event_id", "topic", "retry_count", "max_retries", *decision_columns
    )


def _changed_at(now: datetime) -> Column:
    return F.coalesce("updated_at", timestamp_literal(now))


def _article_event_id() -> Column:
    return deterministic_event_id("law_id", "updated_at", F.xxhash64("rows"))


def _build_retry_messages(retryable: DataFrame) -> DataFrame:
    """Append the next retry state to each JSON payload. Appended fields override earlier ones of the same name."""
    payload = F.rtrim("msg_value", F.lit(" \t\r\n"))
    payload_with_count = append_json_field(
        payload, "retry_count", F.col("next_retry_count").cast("string")
    )
    retry_payload = append_json_field(
        payload_with_count,
        "message_status",
        F.concat(F.lit('"'), "next_status", F.lit('"')),
    )
    message_columns = alias_columns(
        msg_value=retry_payload, subject="event_id", send_order=F.struct(*LOG_ORDER)
    )
    return retryable.select("topic", "msg_key", *message_columns)


def _send_in_parts(
    articles: DataFrame, max_rows: int, max_bytes: int, log: TopicLog, now: datetime
) -> DataFrame:
    numbered = with_row_number(
        articles.filter(is_non_empty("law_id")), "row_no", ARTICLE_ORDER, ["law_id"]
    )
    parts = numbered.withColumn("part_no", page_index("row_no", max_rows))
    grouped_articles = group_articles_by_law(
        _with_piece_no(parts, max_bytes - _ENVELOPE_BYTES), "part_no", "piece_no"
    )
    piece_keys = ["law_id", "part_no", "piece_no"]
    messages = build_article_messages(
        grouped_articles, _article_event_id(), _changed_at(now)
    ).withColumn("send_order", F.struct(*piece_keys))
    return send_and_return(log, messages, [*piece_keys, *_ARTICLE_MESSAGE_COLUMNS], now)


def _with_piece_no(parts: DataFrame, max_bytes: int) -> DataFrame:
    """Add a ``piece_no`` column that splits each part into pieces of at most ``max_bytes``.

    Articles are bucketed by starting byte offset, with a bucket size of half of ``max_bytes``. Each bucket
    becomes one piece, except that an article larger than the bucket size gets its own.
    """
    article = sent_article(F.struct("article_no", "article_title", "article_content"))
    parts_with_size = parts.withColumn("bytes", utf8_size(to_compact_json(article)) + 1)
    bucket_bytes = max_bytes // 2
    part_window = Window.partitionBy("law_id", "part_no")
    bucket = integer_divide(
        F.sum("bytes").over(part_window.orderBy("row_no")) - F.col("bytes"),
        bucket_bytes,
    )
    piece_no = (
        F.dense_rank()
        .over(part_window.orderBy("slot", F.col("bytes") > bucket_bytes))
        .cast("long")
        - 1
    )
    return parts_with_size.withColumn("slot", bucket).withColumn("piece_no", piece_no)
