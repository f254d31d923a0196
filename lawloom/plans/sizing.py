"""Jobs that trim incoming documents to fit the message size limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, or_default, integer_divide
from lawloom.functions.nested import sorted_entries
from lawloom.operators.sizing import (
    CONTENT_LIMIT,
    SAFE_MESSAGE_BYTES,
    truncate_content,
    trim_to_message_limit,
    deduplicate_feed,
    trim_nested_columns,
)
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Warehouse

_SIZE_COLUMNS = (
    "feed_seq",
    "id",
    "original_bytes",
    "was_oversized",
    "first_pass_bytes",
    "tier",
    "final_bytes",
)


def content_sentence_truncate(
    spark: SparkSession, data_dir: str, *, limit: int = CONTENT_LIMIT
) -> DataFrame:
    """Truncate content longer than ``limit`` characters at the last sentence boundary within the limit."""
    documents = Warehouse(spark, data_dir).read("source_documents")
    return deduplicate_feed(
        documents.select("feed_seq", "id", *alias_columns(**truncate_content(limit)))
    )


def document_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each document's nested columns: keep essential metadata, limit tags and truncate articles."""
    documents = Warehouse(spark, data_dir).read("source_documents")
    trimmed = documents.select(
        "feed_seq", "id", *alias_columns(**trim_nested_columns())
    )
    return deduplicate_feed(trimmed.withColumn("metadata", sorted_entries("metadata")))


def message_size_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    safe_bytes: int = SAFE_MESSAGE_BYTES
) -> DataFrame:
    """Trim each document to fit the message size limit, and return its size at each stage.

    Writes documents that fit to ``trimmed_documents`` and size metrics for the rest to ``dropped_documents``.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    trimmed = materialize(
        trim_to_message_limit(warehouse.read("source_documents"), safe_bytes)
    )
    is_dropped = F.col("tier") == "dropped"
    with warehouse.transaction() as transaction:
        transaction.replace("trimmed_documents", trimmed.filter(~is_dropped))
        transaction.replace(
            "dropped_documents", trimmed.filter(is_dropped).select(*_SIZE_COLUMNS)
        )
    return (
        warehouse.read("trimmed_documents")
        .select(*_SIZE_COLUMNS)
        .unionByName(warehouse.read("dropped_documents"))
    )


def message_size_savings(
    spark: SparkSession, data_dir: str, *, safe_bytes: int = SAFE_MESSAGE_BYTES
) -> DataFrame:
    """Return a single-row summary of the size reduction from trimming all incoming documents.

    ``total_size_after`` sums the first-pass sizes of all documents, including dropped ones, while
    ``average_size_after`` divides that total by the number of documents that were not dropped.
    """
    trimmed = trim_to_message_limit(
        Warehouse(spark, data_dir).read("source_documents"), safe_bytes
    )
    document_count = F.count("*")
    sendable_count = F.count("final_bytes")
    bytes_before = or_default(F.sum("original_bytes"), 0)
    bytes_after = or_default(F.sum("first_pass_bytes"), 0)
    return trimmed.agg(
        *alias_columns(
            original_count=document_count,
            optimized_count=sendable_count,
            oversized_messages=F.count_if("was_oversized"),
            total_size_before=bytes_before,
            total_size_after=bytes_after,
            total_size_reduction=bytes_before - bytes_after,
            average_size_before=_integer_average(bytes_before, document_count),
            average_size_after=_integer_average(bytes_after, sendable_count),
        )
    )


def _integer_average(total: Column, count: Column) -> Column:
    return F.when(count > 0, integer_divide(total, count)).otherwise(0)
