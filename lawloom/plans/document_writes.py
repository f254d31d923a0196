"""Batch writes to the document store. Each job commits documents, tags and the audit log atomically."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import matching_labels, alias_columns, or_default
from lawloom.functions.nested import to_compact_json, build_struct
from lawloom.functions.text import text_length
from lawloom.operators.documents import REQUIRED_FIELDS, with_tags
from lawloom.operators.frames import union_all
from lawloom.operators.json_reader import with_parsed_json
from lawloom.operators.keyed import first_per_key, last_per_key
from lawloom.operators.sizing import deduplicate_feed
from lawloom.schemas import record
from lawloom.sources.document_store import DocumentStore
from lawloom.sources.json_documents import read_feed
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Warehouse


def document_bulk_load(
    spark: SparkSession,
    data_dir: str,
    *,
    json_dir: str | None = None,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Upsert the source documents, or those in ``json_dir``, and return every stored document with its ``outcome``.

    The latest version of each id replaces the stored document, and tags from all versions are merged in. A
    document missing a required field is logged as an error and does not fail the batch.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    existing_df = warehouse.read_or_empty("legal_documents")
    feed = (
        read_feed(spark, json_dir) if json_dir else warehouse.read("source_documents")
    )

    missing_fields = matching_labels(
        {field: F.col(field).isNull() for field in ("id", *REQUIRED_FIELDS)}
    )
    error = F.when(
        F.size(missing_fields) > 0,
        F.concat(F.lit("missing "), F.array_join(missing_fields, ", ")),
    )
    validated_df = feed.drop("articles").withColumns(
        {"metadata": to_compact_json("metadata"), "error_message": error}
    )
    incoming_df = materialize(deduplicate_feed(validated_df))
    is_valid = F.col("error_message").isNull()
    valid_df = incoming_df.filter(is_valid)

    latest_df = last_per_key(valid_df.drop("tags"), ["id"], ["feed_seq"])
    tags = (
        valid_df.select(
            F.col("id").alias("document_id"), F.explode("tags").alias("tag")
        )
        .dropna()
        .distinct()
    )
    details = F.when(is_valid, to_compact_json(F.struct("title"))).otherwise(
        to_compact_json(build_struct(error="error_message"))
    )
    log_entries = incoming_df.select(
        "feed_seq",
        "error_message",
        *alias_columns(
            document_id=or_default("id", "unknown"),
            action=F.lit("INSERT"),
            details=details,
        ),
    )
    with warehouse.transaction() as transaction:
        store = DocumentStore(warehouse, transaction, now)
        store.put(latest_df, tags)
        store.log(log_entries, order="feed_seq")
        counts = alias_columns(
            accepted=F.count_if(is_valid), rejected=F.count_if(~is_valid)
        )
        transaction.replace("reports/bulk_load", incoming_df.agg(*counts), "json")

    loaded_ids = valid_df.select("id", F.lit(True).alias("is_loaded")).distinct()
    existing_ids = existing_df.select("id", F.lit(True).alias("was_stored"))
    outcome = (
        F.when(F.col("is_loaded").isNull(), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    summary_df = _summarize_documents(warehouse, "published_date")
    joined_df = summary_df.join(loaded_ids, "id", "left").join(
        existing_ids, "id", "left"
    )
    return joined_df.select(*summary_df.columns, outcome.alias("outcome"))


def document_patch(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Apply pending patches in order, updating the specified fields and replacing the tags if provided.

    Invalid patches and patches for missing documents go to ``quarantine/patches``. Each request is processed
    by only one run. Returns every stored document with the number of patches this run applied to it.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    with warehouse.transaction() as transaction:
        store = DocumentStore(warehouse, transaction, now)
        rejection_reason = F.when(~F.col("is_valid"), "invalid").when(
            F.col("was_stored").isNull(), "not_found"
        )
        validated_df = store.take_pending("UPDATE").withColumn(
            "problem", rejection_reason
        )
        valid_df = validated_df.filter(F.col("problem").isNull())
        store.carry_out(valid_df)
        rejected_df = validated_df.dropna(subset="problem").select(
            "request_id", "document_id", "action", "details", "problem"
        )
        transaction.append("quarantine/patches", rejected_df)

    patch_counts = valid_df.groupBy(F.col("document_id").alias("id")).agg(
        F.count("*").alias("patches")
    )
    summary_df = with_parsed_json(
        _summarize_documents(warehouse, "metadata"),
        "parsed",
        "metadata",
        record("language"),
    )
    output_columns = (
        "id",
        "title",
        "doc_type",
        "category",
        "status",
        "content_length",
        "parsed.language",
        "tags",
    )
    return summary_df.join(patch_counts, "id", "left").select(
        *output_columns, or_default("patches", 0).alias("patches_applied")
    )


def document_delete(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Apply pending deletes: remove the documents and their tags, and log those that existed.

    Each request is processed by only one run. Returns the outcome for every known id.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    tags_before = warehouse.read("document_tags")
    with warehouse.transaction() as transaction:
        store = DocumentStore(warehouse, transaction, now)
        deletes = materialize(
            first_per_key(store.take_pending("DELETE"), ["document_id"], ["request_id"])
        )
        store.delete(deletes)
        store.log_requests(deletes.filter("was_stored"))

    is_present = F.lit(True)
    presence_flags = union_all(
        [
            deletes.select(
                *alias_columns(
                    id="document_id", listed=is_present, deleted="was_stored"
                )
            ),
            tags_before.select(*alias_columns(id="document_id", tag_before=is_present)),
            warehouse.read("document_tags").select(
                *alias_columns(id="document_id", tag_after=is_present)
            ),
            warehouse.read("legal_documents").select(
                *alias_columns(id="id", stored=is_present)
            ),
        ]
    )
    outcome = (
        F.when(F.count("deleted") > 0, "deleted")
        .when(F.count("listed") > 0, "not_found")
        .otherwise("kept")
    )
    return presence_flags.groupBy("id").agg(
        *alias_columns(
            outcome=outcome,
            tags_removed=F.count("tag_before") - F.count("tag_after"),
            in_store=F.count("stored") > 0,
            tags_left=F.count("tag_after"),
        )
    )


def _summarize_documents(warehouse: Warehouse, extra_column: str) -> DataFrame:
    documents = warehouse.read("legal_documents").select(
        "id",
        "title",
        "doc_type",
        "category",
        "status",
        extra_column,
        text_length("content").alias("content_length"),
    )
    return with_tags(documents, warehouse.read("document_tags"))
