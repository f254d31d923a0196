"""Ingest raw statute API responses into the law store."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.concurrency import map_concurrently
from lawloom.functions.columns import matching_labels, alias_columns, or_default
from lawloom.functions.keys import deterministic_event_id
from lawloom.functions.nested import build_struct
from lawloom.functions.text import is_non_empty, text_length
from lawloom.functions.times import parse_law_date, timestamp_literal
from lawloom.operators.api_payloads import (
    ARTICLE_ENDPOINT,
    CONTENT_ENDPOINT,
    LIST_ENDPOINT,
    Endpoint,
    get_failed_calls,
    get_latest_listings,
    get_latest_rows,
    unreadable,
)
from lawloom.operators.job_status import get_last_incremental_sync
from lawloom.operators.law_messages import LAW_MESSAGE_COLUMNS, build_law_messages
from lawloom.operators.laws import get_latest_law_rows
from lawloom.operators.ordering import (
    highest_id,
    page_index,
    with_sequential_ids,
    with_row_number,
)
from lawloom.schemas import ARTICLE_NUMBERS
from lawloom.sources.job_ledger import read_ledger, recorded_sync
from lawloom.sources.law_store import LawStore
from lawloom.sources.producer import BatchProducer
from lawloom.sources.scratch import materialize, materialize_counting
from lawloom.sources.topic_log import TopicLog, outgoing_log
from lawloom.sources.warehouse import Warehouse

DEFAULT_LOOKBACK = timedelta(days=7)
MAX_LOOKBACK = timedelta(days=30)

# The retry policy for API calls.
RETRYABLE_ERRORS = ("ConnectionError", "TimeoutError", "APIError", "TemporaryFailure")
MAX_ATTEMPTS = 3
FIRST_DELAY_SECONDS = 300
MAX_DELAY_SECONDS = 1800

_LOAD_KEYS = {
    "law_list": ["law_id"],
    "law_content": ["law_id"],
    "law_articles": ["law_id", *ARTICLE_NUMBERS],
}
_COMPARED_TEXT_COLUMNS = ("law_name_korean", "law_type_name", "ministry_name")
_COMPARED_DATE_COLUMNS = ("promulgation_date", "enforcement_date")


def api_list_parse(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse list responses into one row per listed law. Malformed response bodies are quarantined."""
    columns = [
        "response_id",
        "item_index",
        "fetched_at",
        "law_id",
        "law_serial_no",
        "law_name_korean",
        "law_type_name",
        "ministry_name",
        "ministry_code",
        "revision_type",
        "promulgation_date",
        "enforcement_date",
        "total_cnt",
    ]
    return _parse_endpoint_rows(
        Warehouse.for_job(spark, data_dir, out_dir), LIST_ENDPOINT, columns
    )


def api_content_parse(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse each law content response into one row. Malformed response bodies are quarantined."""
    columns = [
        "response_id",
        "fetched_at",
        "law_id",
        "law_name_korean",
        "article_content",
        "law_type",
        "ministry_name",
        "revision_type",
        "promulgation_date",
        "enforcement_date",
    ]
    return _parse_endpoint_rows(
        Warehouse.for_job(spark, data_dir, out_dir), CONTENT_ENDPOINT, columns
    )


def api_article_parse(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse responses into one row per article, paragraph, item or subitem. Malformed response bodies are quarantined."""
    columns = [
        "response_id",
        "item_index",
        "fetched_at",
        "law_id",
        "article_no",
        "article_title",
        "article_content",
        "paragraph_no",
        "paragraph_content",
        "item_no",
        "item_content",
        "subitem_no",
        "subitem_content",
    ]
    return _parse_endpoint_rows(
        Warehouse.for_job(spark, data_dir, out_dir), ARTICLE_ENDPOINT, columns
    )


def api_full_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the standby tables from all responses, keeping the latest row per key.

    The run is recorded in the job ledger. Malformed response bodies and rows without a law id are quarantined.
    Returns a per-law summary of the rebuilt tables.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    responses = store.warehouse.read("api_responses")
    standby_env = store.standby_env

    with recorded_sync(store.warehouse, "FULL_SYNC", now) as run:

        def load_endpoint(endpoint: Endpoint) -> tuple[int, int]:
            table = endpoint.name
            key_columns = _LOAD_KEYS[endpoint.name]
            parsed_df = materialize(endpoint.parse(responses))
            rows = endpoint.rows(parsed_df)
            latest_df, row_count = materialize_counting(
                get_latest_rows(rows, key_columns)
            )
            has_active_table = store.has_copy(table, store.active_env)
            # Reusing an id from the active table would match unrelated rows, so start after its maximum id.
            numbered_df = with_sequential_ids(
                latest_df,
                key_columns,
                after=highest_id(store.active(table)) if has_active_table else 0,
            )
            store.replace_copy(
                run.transaction,
                table,
                standby_env,
                _with_audit_timestamps(numbered_df, now),
            )
            malformed_df, error_count = materialize_counting(
                unreadable(parsed_df).distinct()
            )
            run.transaction.replace(f"quarantine/{table}_bodies", malformed_df)
            run.transaction.replace(
                f"quarantine/{table}_without_id",
                rows.filter(~is_non_empty("law_id")).distinct(),
            )
            return row_count, error_count

        endpoints = [LIST_ENDPOINT, CONTENT_ENDPOINT, ARTICLE_ENDPOINT]
        row_counts, error_counts = zip(
            *map_concurrently(spark, load_endpoint, endpoints), strict=True
        )
        run.processed_laws, _, run.processed_articles = row_counts
        run.error_count = sum(error_counts)
    return _summarize_laws(store, standby_env)


def incremental_collect_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    last_sync_date: date | None = None,
    correlation_id: str | None = None,
    batch_size: int = 50,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Publish a law event for every listed law promulgated since the last successful incremental sync.

    The lookback defaults to 7 days if there is no previous sync and is capped at 30. The sync date advances
    only after all events are sent. Returns the published laws, flagging those missing from the active table.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    watermark = (
        last_sync_date
        or get_last_incremental_sync(read_ledger(warehouse, missing_ok=True)).first()[0]
    )
    since_date = max(
        watermark or now.date() - DEFAULT_LOOKBACK, now.date() - MAX_LOOKBACK
    )

    with recorded_sync(warehouse, "INCREMENTAL_SYNC", now) as run:
        correlation_id = correlation_id or run.job_id
        listings = get_latest_listings(
            warehouse.read("api_responses"), LAW_MESSAGE_COLUMNS
        )
        existing_laws = (
            LawStore(warehouse)
            .active("law_list")
            .select("law_id", F.lit(False).alias("is_new"))
            .distinct()
        )
        recent_laws = listings.filter(
            parse_law_date("promulgation_date") > since_date
        ).join(existing_laws, "law_id", "left")
        recent_laws, run.processed_laws = materialize_counting(
            recent_laws.fillna({"is_new": True})
        )
        numbered_df = materialize(
            with_row_number(recent_laws, "send_order", ["law_id"])
        )

        event_id = deterministic_event_id(F.lit(since_date), *LAW_MESSAGE_COLUMNS)
        messages = build_law_messages(
            numbered_df, event_id, timestamp_literal(now), correlation_id
        )
        producer = BatchProducer(
            log or outgoing_log(warehouse),
            run.job_id,
            "INCREMENTAL_SYNC",
            correlation_id,
            now,
        )
        producer.send(messages, run.processed_laws)

        laws = numbered_df.select(
            "law_id",
            *alias_columns(
                law_name="law_name_korean",
                promulgation_date=parse_law_date("promulgation_date"),
                is_new="is_new",
            ),
            *alias_columns(
                batch_no=page_index("send_order", batch_size),
                since_date=F.lit(since_date),
            ),
        )
        summary = alias_columns(
            total=F.count("*"),
            new_laws=F.count_if("is_new"),
            latest_date=F.max("promulgation_date"),
        )
        run.transaction.replace("reports/incremental_sync", laws.agg(*summary), "json")
    return laws


def law_change_detect(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Classify each law as new, updated, unchanged or unlisted by comparing its latest listing with the active table.

    Dates are parsed before comparison, so format differences are ignored. Also reports the count per change type.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    tracked_columns = (*_COMPARED_TEXT_COLUMNS, *_COMPARED_DATE_COLUMNS)
    state = build_struct(
        *_COMPARED_TEXT_COLUMNS,
        **{name: parse_law_date(name) for name in _COMPARED_DATE_COLUMNS},
    )
    listed_df = get_latest_listings(
        store.warehouse.read("api_responses"), tracked_columns
    ).select("law_id", state.alias("listed"))
    stored_df = get_latest_law_rows(store.active("law_list"), *tracked_columns).select(
        "law_id", state.alias("stored")
    )

    unmatched_kind = F.when(F.col("stored").isNull(), "new").when(
        F.col("listed").isNull(), "unlisted"
    )
    changed_columns = matching_labels(
        {
            name: unmatched_kind.isNull()
            & ~F.col("listed")[name].eqNullSafe(F.col("stored")[name])
            for name in tracked_columns
        }
    )
    change_kind = unmatched_kind.when(F.size(changed_columns) > 0, "updated").otherwise(
        "unchanged"
    )
    diff_df = listed_df.join(stored_df, "law_id", "full").select(
        "law_id",
        *alias_columns(change_kind=change_kind, changed_columns=changed_columns),
    )
    changes = store.warehouse.save("law_changes", diff_df)
    change_kinds = ("new", "updated", "unchanged", "unlisted")
    store.warehouse.report(
        "law_changes",
        changes.agg(
            *(F.count_if(F.col("change_kind") == k).alias(k) for k in change_kinds)
        ),
    )
    return changes


def api_retry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether and when to retry each failed call, using capped exponential backoff."""
    attempts = F.greatest("attempt", F.lit(0))
    should_retry = (attempts < MAX_ATTEMPTS) & F.col("error_class").isin(
        *RETRYABLE_ERRORS
    )
    delay = F.least(
        FIRST_DELAY_SECONDS * F.pow(2, attempts), F.lit(MAX_DELAY_SECONDS)
    ).cast("long")
    return get_failed_calls(Warehouse(spark, data_dir).read("api_responses")).select(
        "response_id",
        "endpoint",
        "request_law_id",
        "error_class",
        *alias_columns(
            attempts=attempts,
            should_retry=should_retry,
            delay_seconds=delay,
            retry_at=F.when(
                should_retry, F.col("fetched_at") + F.make_dt_interval(secs=delay)
            ),
        ),
    )


def fetch_batch_assign(
    spark: SparkSession, data_dir: str, *, batch_size: int = 10
) -> DataFrame:
    """Split the active table's sorted law ids into consecutive batches for fetching content."""
    law_ids = (
        LawStore.open(spark, data_dir)
        .active("law_list")
        .select("law_id")
        .filter(is_non_empty("law_id"))
        .distinct()
    )
    numbered_df = with_row_number(materialize(law_ids), "row_no", ["law_id"])
    return numbered_df.groupBy(page_index("row_no", batch_size).alias("batch_no")).agg(
        *alias_columns(
            law_ids=F.sort_array(F.collect_list("law_id")),
            batch_size=F.count("*"),
            first_law_id=F.min("law_id"),
            last_law_id=F.max("law_id"),
        )
    )


def _parse_endpoint_rows(
    warehouse: Warehouse, endpoint: Endpoint, columns: list[str]
) -> DataFrame:
    endpoint = endpoint.only(columns)
    parsed_df = materialize(
        endpoint.parse(warehouse.read("api_responses")).dropDuplicates(["response_id"])
    )
    warehouse.save(f"quarantine/{endpoint.name}_bodies", unreadable(parsed_df))
    return endpoint.rows(parsed_df).select(*columns)


def _summarize_laws(store: LawStore, env: str) -> DataFrame:
    """Summarize each law's listing, content and articles in ``env``. Assumes one row per key in each table."""
    listings = store.copy("law_list", env).select(
        "law_id", F.struct("law_name_korean", "enforcement_date").alias("entry")
    )
    content_lengths = store.copy("law_content", env).select(
        "law_id", build_struct(length=text_length("article_content")).alias("text")
    )
    article_counts = store.copy("law_articles", env).groupBy("law_id").count()
    return (
        listings.join(content_lengths, "law_id", "full")
        .join(article_counts, "law_id", "full")
        .select(
            "law_id",
            *alias_columns(
                in_list=F.col("entry").isNotNull(),
                has_content=F.col("text").isNotNull(),
            ),
            "entry.*",
            *alias_columns(
                content_length="text.length", article_rows=or_default("count", 0)
            ),
        )
    )


def _with_audit_timestamps(df: DataFrame, now: datetime) -> DataFrame:
    return df.withColumns(
        dict.fromkeys(("created_at", "updated_at"), timestamp_literal(now))
    )
