"""Encode daily feed documents as law, content and article messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, or_default
from lawloom.functions.keys import (
    article_key,
    content_key,
    hourly_law_key,
    master_number,
    deterministic_event_id,
)
from lawloom.functions.nested import to_json_omit_null, to_compact_json, build_struct
from lawloom.functions.text import is_non_empty, text_length
from lawloom.functions.times import format_compact_date
from lawloom.operators.envelope import encode
from lawloom.topics import ARTICLE_TOPIC, CONTENT_TOPIC, LAW_TOPIC

RUN_PREFIX = "daily_"
DAILY_JOB_TYPE = "DAILY_PIPELINE"
# Revision type (Korean for "new") assigned to laws published from the feed.
NEW_REVISION = "신규"


def daily_run_id(run_date: Column) -> Column:
    """Return the run id for a date, used as both the job id and the correlation id."""
    return F.concat(F.lit(RUN_PREFIX), format_compact_date(run_date))


def rejection_reason() -> Column:
    """Return the reason a trimmed document cannot be published, or null if it is valid."""
    return F.when(~is_non_empty("id"), "no_id").when(
        F.col("tier") == "dropped", "too_large"
    )


def build_document_messages(documents: DataFrame, run_date: Column) -> DataFrame:
    """Build one message per trimmed document, routed to a topic by its ``content_type``."""
    master_no = master_number("id")
    sent_at = run_date.cast("timestamp_ntz")
    run_id = daily_run_id(run_date)
    enriched = documents.withColumns(
        {
            "topic": _select_by_content_type(LAW_TOPIC, CONTENT_TOPIC, ARTICLE_TOPIC),
            "event_type": _select_by_content_type(
                "LAW_UPDATED", "CONTENT_UPDATED", "ARTICLE_UPDATED"
            ),
            "event_id": deterministic_event_id(run_id, "feed_seq"),
            "law_id": F.col("id"),
            "law_master_no": _select_by_content_type(master_no, None, master_no),
            "content_size": _select_by_content_type(
                None, or_default(text_length("content"), 0), None
            ),
            "article_count": _select_by_content_type(
                None, None, or_default(F.array_size("articles"), 0).cast("long")
            ),
            "article_no": or_default(F.get("articles", 0)["article_no"], 0),
        }
    )
    key = _select_by_content_type(
        hourly_law_key("law_id", sent_at),
        content_key("law_id", "content_size"),
        article_key("law_master_no", F.lit(None), "article_no"),
    )
    value = encode(
        "event_id", "event_type", sent_at, _payload(run_date), correlation_id=run_id
    )
    return enriched.select(
        "*",
        *alias_columns(
            msg_key=key, msg_value=value, subject="law_id", send_order="feed_seq"
        )
    )


def _select_by_content_type(law: object, content: object, articles: object) -> Column:
    content_type = F.col("content_type")
    return (
        F.when(content_type == "full_text", content)
        .when(content_type == "articles", articles)
        .otherwise(law)
    )


def _payload(run_date: Column) -> Column:
    """Build the JSON payload. It always includes ``feed_seq``, which orders a law's versions even across partitions."""
    date_str = run_date.cast("string")
    header = alias_columns(
        feed_seq="feed_seq",
        law_id="law_id",
        law_name="title",
        law_type="doc_type",
        enforcement_date=date_str,
    )
    law = build_struct(
        *header,
        "law_master_no",
        promulgation_date=date_str,
        ministry_name="source",
        revision_type=F.lit(NEW_REVISION)
    )
    article_count = or_default(F.array_size("articles"), 0)
    content = build_struct(
        *header,
        "content",
        article_count=article_count,
        content_size=F.nullifzero("content_size")
    )
    articles = F.struct(
        "feed_seq", "law_id", "law_master_no", "article_no", "article_count", "articles"
    )
    return _select_by_content_type(
        to_compact_json(law),
        to_json_omit_null(content, "content_size"),
        to_compact_json(articles),
    )
