"""Upserts of law, content and article events into the three law tables.

Each event becomes one or more *writes*: rows with a subset of a table's columns and a ``write_order``,
which defaults to event order. An upsert reduces the writes to one change per key before joining the
stored table, and returns the full table with an ``action`` column: 'inserted', 'updated' or 'kept'.
If given, ``resent`` holds the log positions of duplicate events, whose writes are ignored.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lawloom.functions.columns import ColumnLike, alias_columns, or_default
from lawloom.functions.text import is_non_empty
from lawloom.functions.times import timestamp_literal
from lawloom.operators.envelope import (
    EVENT_ORDER,
    POSITION_COLUMNS,
    filter_by_topics,
    decode_valid_records,
)
from lawloom.operators.frames import union_all
from lawloom.operators.keyed import join_by_key, anti_join_by_key
from lawloom.operators.ordering import with_sequential_ids
from lawloom.schemas import ARTICLE_KEY, record
from lawloom.sources.scratch import materialize
from lawloom.topics import ARTICLE_TOPIC, CONTENT_TOPIC, LAW_TOPIC

ARTICLE_FIELDS = ("article_no", "article_title", "article_content")

LAW_PAYLOAD_SCHEMA = record(
    "law_id law_name law_type ministry_name enforcement_date promulgation_date"
)
CONTENT_PAYLOAD_SCHEMA = record(
    "law_id law_name content enforcement_date promulgation_date"
)
ARTICLE_PAYLOAD_SCHEMA = record(
    "law_id", articles=ArrayType(record(" ".join(ARTICLE_FIELDS)))
)

# Columns set when a law is updated. promulgation_date is set on insert only.
LAW_UPDATE_COLUMNS = (
    "law_name_korean",
    "law_type_name",
    "ministry_name",
    "enforcement_date",
)


def law_writes(
    decoded: DataFrame, order: Sequence[ColumnLike] = EVENT_ORDER
) -> DataFrame:
    """Return one write per law topic event that has a law id."""
    return decoded.filter(
        (F.col("topic") == LAW_TOPIC) & is_non_empty("data.law_id")
    ).select(
        *alias_columns(
            law_id="data.law_id",
            law_name_korean="data.law_name",
            law_type_name="data.law_type",
            ministry_name="data.ministry_name",
            enforcement_date="data.enforcement_date",
            promulgation_date="data.promulgation_date",
            write_order=F.struct(*order),
        )
    )


def content_writes(
    decoded: DataFrame, order: Sequence[ColumnLike] = EVENT_ORDER
) -> DataFrame:
    """Return one write per content topic event that has a payload."""
    return decoded.filter(
        (F.col("topic") == CONTENT_TOPIC) & F.col("data").isNotNull()
    ).select(
        *alias_columns(
            law_id="data.law_id",
            law_name_korean="data.law_name",
            article_content="data.content",
            enforcement_date="data.enforcement_date",
            promulgation_date="data.promulgation_date",
            write_order=F.struct(*order),
        )
    )


def article_writes(
    decoded: DataFrame, order: Sequence[ColumnLike] = EVENT_ORDER
) -> DataFrame:
    """Explode article topic events into one write per article. Missing article fields default to ''."""
    articles = decoded.filter(F.col("topic") == ARTICLE_TOPIC).select(
        "*", F.posexplode("data.articles").alias("item_index", "article")
    )
    return articles.select(
        *alias_columns(law_key="data.law_id", law_id="data.law_id"),
        *(or_default(f"article.{field}", "").alias(field) for field in ARTICLE_FIELDS),
        *(
            F.lit(None).cast("string").alias(level)
            for level in ("paragraph_no", "item_no", "subitem_no")
        ),
        F.struct(*order, "item_index").alias("write_order"),
    )


def upsert_laws(
    stored: DataFrame,
    writes: DataFrame,
    key: Sequence[str],
    now: datetime,
    highest_id: int,
    resent: DataFrame | None,
) -> DataFrame:
    """Update all stored rows of each law from its latest write, and insert new laws."""
    changes = (
        _exclude_resent_writes(writes, resent)
        .groupBy(*key)
        .agg(
            F.max_by(F.struct(*LAW_UPDATE_COLUMNS), "write_order").alias("latest"),
            F.min_by("promulgation_date", "write_order").alias("promulgation_date"),
        )
    )
    changes = _join_existing_rows(changes, stored, key)
    timestamp = timestamp_literal(now)

    is_updated = F.col("latest").isNotNull()
    new_values = {column: F.col("latest")[column] for column in LAW_UPDATE_COLUMNS} | {
        "updated_at": timestamp
    }
    updates = changes.filter(F.col("id").isNotNull()).select(*key, "latest")
    merged = join_by_key(stored, updates, key).withColumns(
        {
            column: F.when(is_updated, value).otherwise(F.col(column))
            for column, value in new_values.items()
        }
        | {"action": F.when(is_updated, "updated").otherwise("kept")}
    )
    insert_candidates = changes.select("id", *key, "promulgation_date", "latest.*")
    return union_all(
        [
            merged.drop("latest"),
            _build_inserts(insert_candidates, key, timestamp, highest_id),
        ]
    )


def upsert_whole_rows(
    stored: DataFrame,
    writes: DataFrame,
    key: Sequence[str],
    now: datetime,
    highest_id: int,
    resent: DataFrame | None,
) -> DataFrame:
    """Upsert the latest write per key, replacing all stored rows for that key and reusing their lowest id.

    The latest writes are selected and assigned ids without their payloads, which a single join adds back.
    ``writes`` is therefore read twice, and ``write_order`` must be unique.
    """
    latest_per_key = (
        _exclude_resent_writes(writes, resent)
        .groupBy(*key)
        .agg(F.max("write_order").alias("write_order"))
    )
    changes = _join_existing_rows(latest_per_key, stored, key)
    timestamp = timestamp_literal(now)
    updates = changes.filter(F.col("id").isNotNull()).withColumns(
        {"updated_at": timestamp, "action": F.lit("updated")}
    )
    unchanged = anti_join_by_key(stored, updates, key).withColumn(
        "action", F.lit("kept")
    )
    upserts = union_all(
        [updates, _build_inserts(changes, key, timestamp, highest_id)]
    ).drop(*key)
    return union_all(
        [unchanged, writes.join(upserts, "write_order").drop("write_order")]
    )


def _exclude_resent_writes(writes: DataFrame, resent: DataFrame | None) -> DataFrame:
    if resent is None:
        return writes
    return writes.join(
        resent,
        [F.col("write_order")[name] == F.col(name) for name in POSITION_COLUMNS],
        "left_anti",
    )


def _join_existing_rows(
    changes: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``id`` and ``created_at`` from the stored row with the lowest id per key, or null for new keys."""
    oldest_rows = stored.groupBy(*key).agg(
        *alias_columns(id=F.min("id"), created_at=F.min_by("created_at", "id"))
    )
    return materialize(join_by_key(changes, oldest_rows, key))


def _build_inserts(
    changes: DataFrame, key: Sequence[str], timestamp: Column, highest_id: int
) -> DataFrame:
    inserts = with_sequential_ids(
        changes.filter(F.col("id").isNull()).drop("id"), key, highest_id
    )
    return inserts.withColumns(
        {"created_at": timestamp, "updated_at": timestamp, "action": F.lit("inserted")}
    )


class TableIngestSpec(NamedTuple):
    """Configuration for ingesting a topic into a law table. Only a key's first write sets ``insert_only`` columns."""

    table: str
    topic: str
    payload: StructType
    key: Sequence[str]
    writes: Callable[..., DataFrame]
    merge: Callable[
        [DataFrame, DataFrame, Sequence[str], datetime, int, DataFrame | None],
        DataFrame,
    ]
    insert_only: Sequence[str] = ()

    def records(self, log: DataFrame) -> DataFrame:
        """Return the topic's valid records, including duplicates."""
        return decode_valid_records(
            filter_by_topics(log, [self.topic]), self.payload
        ).select("event_id", *EVENT_ORDER, "data")

    def upsert(
        self,
        stored: DataFrame,
        writes: DataFrame,
        now: datetime,
        highest_id: int,
        resent: DataFrame | None = None,
    ) -> DataFrame:
        return self.merge(stored, writes, self.key, now, highest_id, resent)


LAW_INGEST_SPEC = TableIngestSpec(
    "law_list",
    LAW_TOPIC,
    LAW_PAYLOAD_SCHEMA,
    ["law_id"],
    law_writes,
    upsert_laws,
    ["promulgation_date"],
)
CONTENT_INGEST_SPEC = TableIngestSpec(
    "law_content",
    CONTENT_TOPIC,
    CONTENT_PAYLOAD_SCHEMA,
    ["law_id"],
    content_writes,
    upsert_whole_rows,
)
ARTICLE_INGEST_SPEC = TableIngestSpec(
    "law_articles",
    ARTICLE_TOPIC,
    ARTICLE_PAYLOAD_SCHEMA,
    ARTICLE_KEY,
    article_writes,
    upsert_whole_rows,
)
INGEST_SPECS = (LAW_INGEST_SPEC, CONTENT_INGEST_SPEC, ARTICLE_INGEST_SPEC)
