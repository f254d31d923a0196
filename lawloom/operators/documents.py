"""Operators for tagging documents and for parsing and applying document patch requests."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lawloom.functions.columns import or_default
from lawloom.functions.nested import build_struct
from lawloom.functions.times import timestamp_literal
from lawloom.operators.frames import with_column_evaluated_once
from lawloom.operators.json_reader import ANY_OBJECT_SCHEMA, with_parsed_json
from lawloom.schemas import TEXT, record

REQUIRED_FIELDS = ("title", "content", "doc_type")
DOCUMENT_FIELDS = (
    *REQUIRED_FIELDS,
    "category",
    "source",
    "published_date",
    "status",
    "metadata",
)
PATCH_FIELDS = (*DOCUMENT_FIELDS, "tags")

_PATCH_SCHEMA = record(" ".join(PATCH_FIELDS), tags=ArrayType(TEXT))


def with_tags(documents: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tags``: the document's distinct tags in sorted order, empty if it has none."""
    tags_by_document = tags.groupBy(F.col("document_id").alias("id")).agg(
        F.sort_array(F.collect_set("tag")).alias("tags")
    )
    return documents.join(tags_by_document, "id", "left").withColumn(
        "tags", F.coalesce("tags", F.array())
    )


def get_pending_requests(logs: DataFrame, *actions: str) -> DataFrame:
    """Return the pending change requests for the given actions."""
    requests = logs.filter(
        (F.col("status") == "pending") & F.col("action").isin(*actions)
    )
    return requests.select(
        F.col("id").alias("request_id"), "document_id", "action", "details"
    )


def with_patch(requests: DataFrame) -> DataFrame:
    """Parse ``details`` as a patch, adding ``fields`` (its keys), ``patch`` (its values) and ``is_valid``.

    A valid patch has at least one field, has no unknown fields, and sets no required field to null.
    Metadata that is not a JSON object is treated as null.
    """
    parsed = with_parsed_json(requests, "patch", "details", _PATCH_SCHEMA)
    field_names = F.when(
        F.col("patch").isNotNull(),
        F.sort_array(F.array_distinct(F.json_object_keys("details"))),
    )
    parsed = with_column_evaluated_once(parsed, "fields", field_names)
    type_checked = with_parsed_json(
        parsed,
        "_shape",
        F.when(_patch_has_field("metadata"), F.col("details")),
        record(metadata=ANY_OBJECT_SCHEMA),
    )

    is_valid = (F.size("fields") > 0) & (
        F.size(F.array_except("fields", F.lit(list(PATCH_FIELDS)))) == 0
    )
    for field in REQUIRED_FIELDS:
        is_valid &= ~_patch_has_field(field) | F.col("patch")[field].isNotNull()
    metadata = F.when(F.col("_shape.metadata").isNotNull(), F.col("patch.metadata"))
    return type_checked.withColumns(
        {
            "patch": F.col("patch").withField("metadata", metadata),
            "is_valid": or_default(is_valid, False),
        }
    ).drop("_shape")


def _patch_has_field(field: str) -> Column:
    return F.array_contains("fields", field)


def merge_patches(patches: DataFrame, already_applied: Column) -> DataFrame:
    """Merge valid patches into one row per document, using the latest request for each field.

    ``set_<field>`` is a struct wrapping the new value, or null if the field is unchanged. A patch that is
    ``already_applied`` still supersedes earlier ones, but is not reapplied.
    """

    def get_latest_value(field: str) -> Column:
        value = F.when(~already_applied, build_struct(value=F.col("patch")[field]))
        return F.max_by(
            value, F.when(_patch_has_field(field), F.col("request_id"))
        ).alias(f"set_{field}")

    return patches.groupBy("document_id").agg(
        F.count("*").alias("patches"), *map(get_latest_value, PATCH_FIELDS)
    )


def apply_patches(
    documents: DataFrame, merged_patches: DataFrame, now: datetime
) -> DataFrame:
    """Apply merged patches to the document table, setting ``updated_at`` on patched rows."""
    updates = {
        field: F.when(F.col(f"set_{field}").isNull(), F.col(field)).otherwise(
            F.col(f"set_{field}.value")
        )
        for field in DOCUMENT_FIELDS
    }
    updates["updated_at"] = F.when(
        F.col("patches").isNull(), F.col("updated_at")
    ).otherwise(timestamp_literal(now))
    joined = documents.join(
        merged_patches.withColumnRenamed("document_id", "id"), "id", "left"
    )
    return joined.withColumns(updates).select(*documents.columns)
