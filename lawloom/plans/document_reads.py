"""Document store queries: full documents, search, pagination, the processing log and statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns, or_default, lookup_value
from lawloom.functions.nested import normalize_json_entries
from lawloom.functions.text import contains_text
from lawloom.functions.times import (
    parse_iso_timestamp,
    descending_time_key,
    timestamp_literal,
)
from lawloom.operators.documents import with_tags
from lawloom.operators.frames import union_all
from lawloom.operators.json_reader import with_parsed_json
from lawloom.operators.keyed import top_per_key
from lawloom.operators.ordering import (
    index_in_page,
    page_index,
    get_top_rows,
    with_row_number,
)
from lawloom.schemas import TEXT, record
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Search:
    """Search filters, combined with AND, and a limit and offset for pagination.

    ``text`` is matched against title and content, ignoring ASCII case. It is matched literally
    unless ``wildcards`` is set, which treats '%' and '_' as SQL LIKE wildcards.
    """

    text: str | None = None
    doc_type: str | None = None
    category: str | None = None
    status: str | None = None
    limit: int = 50
    offset: int = 0
    wildcards: bool = False

    def matches(self) -> Column:
        condition = F.lit(True)
        for field in ("doc_type", "category", "status"):
            if getattr(self, field) is not None:
                condition &= F.col(field) == getattr(self, field)
        if self.text:
            in_title, in_content = (
                contains_text(field, self.text, self.wildcards)
                for field in ("title", "content")
            )
            condition &= in_title | in_content
        return condition


# Default searches, used when the caller provides none.
SAVED_SEARCHES = (
    Search(text="QorvaNet"),
    Search(text="qorvanet", status="active", limit=20, offset=20),
    Search(doc_type="act", category="harbors"),
)


def document_assemble(
    spark: SparkSession, data_dir: str, *, ids: Sequence[str] | None = None
) -> DataFrame:
    """Return documents with their fields, tags and parsed metadata, optionally filtered by ``ids``."""
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.read("legal_documents")
    if ids is not None:
        documents = documents.filter(F.col("id").isin(list(ids)))
    tagged_df = with_tags(documents, warehouse.read("document_tags"))
    return with_parsed_json(
        tagged_df, "members", "metadata", MapType(TEXT, TEXT)
    ).select(
        "id",
        "title",
        "content",
        "doc_type",
        "category",
        "source",
        "status",
        _published_at(),
        "tags",
        normalize_json_entries("members").alias("metadata"),
    )


def document_search(
    spark: SparkSession, data_dir: str, *, searches: Sequence[Search] = SAVED_SEARCHES
) -> DataFrame:
    """Run searches, numbered from 1, and return their hits with tags, newest first.

    All searches share a single scan of the documents.
    """
    warehouse = Warehouse(spark, data_dir)
    output_columns = ("title", "doc_type", "category", "status")
    searches_by_number = dict(enumerate(searches, start=1))
    matched_searches = F.array(
        *(
            F.when(search.matches(), number).otherwise(0)
            for number, search in searches_by_number.items()
        )
    )
    candidates = warehouse.read("legal_documents").withColumn(
        "search_no", F.explode(F.array_remove(matched_searches, 0))
    )
    matches = materialize(
        candidates.select("search_no", "id", *output_columns, _published_at())
    )
    hits = union_all(
        _get_latest_documents(
            matches.filter(F.col("search_no") == number), search.limit, search.offset
        )
        for number, search in searches_by_number.items()
    )
    return _attach_tags(hits, warehouse).select(
        "search_no",
        "id",
        F.col("rank_no").alias("hit_no"),
        *output_columns,
        "published_at",
        "tags",
    )


def document_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 50
) -> DataFrame:
    """Paginate all documents, newest first, and return each with its page and row number."""
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.read("legal_documents").select("id", _published_at(), "title")
    paginated_df = with_row_number(
        documents, "place", [descending_time_key("published_at"), "id"]
    ).select(
        "id",
        *alias_columns(
            page_no=page_index("place", page_size) + 1,
            row_no=index_in_page("place", page_size) + 1,
        ),
        "published_at",
        "title",
    )
    return with_tags(paginated_df, warehouse.read("document_tags"))


def recent_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    limit: int = 20,
    now: datetime = AS_OF
) -> DataFrame:
    """Return the latest documents published in the last ``days`` days, with their tags."""
    warehouse = Warehouse(spark, data_dir)
    output_columns = ("title", "doc_type", "status")
    documents = warehouse.read("legal_documents").select(
        "id", _published_at(), *output_columns
    )
    recent_df = documents.filter(
        F.col("published_at") >= timestamp_literal(now - timedelta(days))
    )
    return _attach_tags(_get_latest_documents(recent_df, limit), warehouse).select(
        "id", "rank_no", "published_at", *output_columns, "tags"
    )


def processing_log_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    document_id: str | None = None,
    limit: int = 100
) -> DataFrame:
    """Return the latest log entries for one or every document, flagging those also among the latest overall."""
    logs = Warehouse(spark, data_dir).read("processing_logs")
    order_by = [F.desc_nulls_last("logged_at"), F.desc("id")]
    overall_top_df = (
        logs.orderBy(*order_by)
        .limit(limit)
        .select("id", F.lit(True).alias("in_overall_top"))
    )
    filtered_logs = (
        logs
        if document_id is None
        else logs.filter(F.col("document_id") == document_id)
    )
    latest_logs = top_per_key(filtered_logs, ["document_id"], order_by, limit).join(
        overall_top_df, "id", "left"
    )
    return with_parsed_json(latest_logs, "detail", "details", record("title")).select(
        "id",
        "document_id",
        "rank_no",
        or_default("in_overall_top", False).alias("in_overall_top"),
        "action",
        "logged_at",
        "status",
        "error_message",
        F.col("detail.title").alias("detail_title"),
    )


def document_stats(
    spark: SparkSession, data_dir: str, *, days: int = 7, now: datetime = AS_OF
) -> DataFrame:
    """Count documents in total and by type, category and status, plus actions logged in the last ``days`` days."""
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.read("legal_documents")
    recent_logs = warehouse.read("processing_logs").filter(
        F.col("logged_at") >= timestamp_literal(now - timedelta(days))
    )
    labels = union_all(
        [
            documents.unpivot(
                [], ["doc_type", "category", "status"], "dimension", "label"
            ),
            recent_logs.select(
                *alias_columns(dimension=F.lit("recent_action"), label="action")
            ),
        ]
    )
    filtered_labels = labels.filter(
        (F.col("dimension") != "category") | F.col("label").isNotNull()
    )
    row_count = F.count("*").alias("row_count")
    total_df = documents.agg(
        *alias_columns(dimension=F.lit("total"), label=F.lit("all")), row_count
    )
    return total_df.unionByName(
        filtered_labels.groupBy("dimension", "label").agg(row_count)
    )


def source_sync_status(
    spark: SparkSession, data_dir: str, *, source: str | None = None
) -> DataFrame:
    """Summarize the sync status of one or every source from the processing log of its stored documents.

    ``status`` is 'completed' or 'failed' based on the source's latest finished entry, or 'idle' if it has none.
    """
    warehouse = Warehouse(spark, data_dir)
    documents = warehouse.read("legal_documents")
    if source is not None:
        documents = documents.filter(F.col("source") == source)
    finished_logs = warehouse.read("processing_logs").filter(
        F.col("status").isin("success", "error")
    )
    log_stats = finished_logs.groupBy("document_id").agg(
        *alias_columns(
            logged_at=F.max("logged_at"),
            successes=F.count_if(F.col("status") == "success"),
            errors=F.count_if(F.col("status") == "error"),
            last=F.max(F.struct("id", "status")),
        )
    )
    success_count = or_default(F.sum("successes"), 0)
    error_count = or_default(F.sum("errors"), 0)
    joined_df = documents.select(F.col("id").alias("document_id"), "source").join(
        log_stats, "document_id", "left"
    )
    return joined_df.groupBy("source").agg(
        *alias_columns(
            last_sync_at=F.max("logged_at"),
            total_processed=success_count + error_count,
            successful_count=success_count,
            error_count=error_count,
            status=lookup_value(
                F.max("last")["status"],
                {"success": "completed", "error": "failed"},
                "idle",
            ),
        )
    )


def _published_at() -> Column:
    return parse_iso_timestamp("published_date").alias("published_at")


def _get_latest_documents(
    documents: DataFrame, limit: int, offset: int = 0
) -> DataFrame:
    return get_top_rows(
        documents, [F.desc_nulls_last("published_at"), "id"], limit, offset
    )


def _attach_tags(hits: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add tags to a small set of documents, filtering the tag table with a semi join before any shuffle."""
    hits = materialize(hits)
    document_ids = hits.select(F.col("id").alias("document_id"))
    return with_tags(
        hits,
        warehouse.read("document_tags").join(document_ids, "document_id", "left_semi"),
    )
