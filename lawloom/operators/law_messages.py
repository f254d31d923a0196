"""Encoding of law table rows as keyed messages.

Each message builder adds ``topic``, ``msg_key``, ``msg_value``, ``subject`` and the payload's derived columns.
A message without a law id is keyed by its event id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, or_default
from lawloom.functions.keys import (
    article_key,
    content_key,
    law_key,
    master_number,
    size_class,
)
from lawloom.functions.nested import to_json_omit_null, to_compact_json, build_struct
from lawloom.functions.text import (
    is_non_empty,
    parse_positive_int,
    text_length,
    parse_unsigned_int,
)
from lawloom.functions.times import parse_law_date
from lawloom.operators.envelope import encode
from lawloom.schemas import ARTICLE_NUMBERS
from lawloom.topics import ARTICLE_TOPIC, CONTENT_TOPIC, LAW_TOPIC

LAW_MESSAGE_COLUMNS = (
    "law_id",
    "law_name_korean",
    "law_type_name",
    "ministry_name",
    "ministry_code",
    "revision_type",
    "promulgation_date",
    "enforcement_date",
)
ARTICLE_ORDER = (*ARTICLE_NUMBERS, "id")


def build_law_messages(
    laws: DataFrame,
    event_id: Column,
    event_time: Column,
    correlation_id: str | None = None,
) -> DataFrame:
    """Build a LAW_UPDATED message for each law list row, with dates in ISO format."""
    cleaned = laws.withColumns(
        {
            "event_id": event_id,
            "event_time": event_time,
            "law_master_no": master_number("law_id"),
            "law_name": F.col("law_name_korean"),
            "law_type": F.col("law_type_name"),
            "enforcement_date": parse_law_date("enforcement_date").cast("string"),
            "promulgation_date": parse_law_date("promulgation_date").cast("string"),
            "ministry_code": parse_positive_int("ministry_code"),
        }
    )
    payload = F.struct(
        "law_id",
        "law_master_no",
        "law_name",
        "enforcement_date",
        "promulgation_date",
        "law_type",
        "ministry_name",
        "revision_type",
        "ministry_code",
    )
    key = law_key("law_id", "ministry_code", "event_time")
    return _with_envelope(
        cleaned,
        LAW_TOPIC,
        "LAW_UPDATED",
        key,
        to_json_omit_null(payload, "ministry_code"),
        correlation_id,
    )


def build_content_messages(
    contents: DataFrame, event_id: Column, event_time: Column
) -> DataFrame:
    """Build a CONTENT_UPDATED message for each law content row. Requires an ``article_count`` column."""
    content_size = or_default(text_length("article_content"), 0)
    enriched = contents.withColumns(
        {"event_id": event_id, "event_time": event_time, "content_size": content_size}
    )
    payload = build_struct(
        "law_id",
        law_name="law_name_korean",
        content="article_content",
        enforcement_date="enforcement_date",
        law_type="law_type",
        article_count="article_count",
        content_size=F.nullifzero("content_size"),
    )
    classified = enriched.withColumn("size_class", size_class("content_size"))
    key = content_key("law_id", "content_size")
    return _with_envelope(
        classified,
        CONTENT_TOPIC,
        "CONTENT_UPDATED",
        key,
        to_json_omit_null(payload, "content_size"),
    )


def group_articles_by_law(articles: DataFrame, *group_cols: str) -> DataFrame:
    """Group articles by law and ``group_cols``, collecting them into ``rows`` sorted by ``ARTICLE_ORDER``."""
    row = F.struct(*ARTICLE_ORDER, "article_title", "article_content", "ministry_code")
    return articles.groupBy("law_id", *group_cols).agg(
        *alias_columns(
            rows=F.sort_array(F.collect_list(row)), updated_at=F.max("updated_at")
        )
    )


def sent_article(row: Column) -> Column:
    """Build the message payload struct for one article row."""
    fields = {
        field: row[field]
        for field in ("article_no", "article_title", "article_content")
    }
    return build_struct(**fields, law_id="law_id")


def build_article_messages(
    grouped_articles: DataFrame, event_id: Column, event_time: Column
) -> DataFrame:
    """Build an ARTICLE_UPDATED message for each row of :func:`group_articles_by_law`, keyed by its first article."""
    first_article = F.col("rows")[0]
    enriched = grouped_articles.withColumns(
        {
            "event_id": event_id,
            "event_time": event_time,
            "law_master_no": master_number("law_id"),
            "article_count": F.size("rows").cast("long"),
            "article_nos": F.transform(
                "rows.article_no", lambda article_no: or_default(article_no, "")
            ),
            "first_article_no": parse_unsigned_int(first_article["article_no"], 0),
            "ministry_code": parse_positive_int(first_article["ministry_code"]),
        }
    )
    payload = build_struct(
        "law_id",
        "law_master_no",
        "article_count",
        articles=F.transform("rows", sent_article),
    )
    key = article_key("law_master_no", "ministry_code", "first_article_no")
    return _with_envelope(
        enriched, ARTICLE_TOPIC, "ARTICLE_UPDATED", key, to_compact_json(payload)
    ).drop("rows")


def _with_envelope(
    df: DataFrame,
    topic: str,
    event_type: str,
    key: Column,
    payload_json: Column,
    correlation_id: str | None = None,
) -> DataFrame:
    msg_value = encode(
        "event_id",
        F.lit(event_type),
        "event_time",
        payload_json,
        correlation_id=F.lit(correlation_id),
    )
    msg_key = F.when(is_non_empty("law_id"), key).otherwise(F.col("event_id"))
    subject = F.col("law_id")
    return df.withColumns(
        {
            "topic": F.lit(topic),
            "msg_key": msg_key,
            "msg_value": msg_value,
            "subject": subject,
        }
    )
