"""Trim documents to fit the broker's message size limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import or_default
from lawloom.functions.nested import to_compact_json, build_struct
from lawloom.functions.text import text_length, utf8_size
from lawloom.functions.trimming import (
    truncate_at_sentence,
    filter_essential_metadata,
    limit_tags,
    truncate_articles,
)
from lawloom.schemas import SOURCE_DOCUMENTS

BROKER_LIMIT_BYTES = 1_048_576
SAFE_MESSAGE_BYTES = BROKER_LIMIT_BYTES * 9 // 10
CONTENT_LIMIT = 5000
HEAVY_CONTENT_LIMIT = 2000

_PAYLOAD_COLUMNS = [name for name in SOURCE_DOCUMENTS.names if name != "feed_seq"]


def deduplicate_feed(documents: DataFrame) -> DataFrame:
    """Deduplicate the feed on ``feed_seq``. Call this after trimming to reduce shuffle size."""
    return documents.dropDuplicates(["feed_seq"])


def trim_nested_columns() -> dict[str, Column]:
    """Return expressions that trim a document's nested columns for publishing."""
    return {
        "metadata": filter_essential_metadata("metadata"),
        "tags": limit_tags("tags"),
        "articles": truncate_articles("articles"),
    }


def truncate_content(limit: int) -> dict[str, Column]:
    """Return the content truncated to ``limit`` at a sentence boundary, plus two truncation metadata columns."""
    length = text_length("content")
    return {
        "content": truncate_at_sentence("content", limit),
        "content_truncated": or_default(length > limit, False),
        "original_content_length": F.when(length > limit, length),
    }


def trim_to_message_limit(
    documents: DataFrame, safe_bytes: int = SAFE_MESSAGE_BYTES
) -> DataFrame:
    """Trim and deduplicate incoming documents for publishing, adding their byte sizes and ``tier``.

    The tier is 'normal' if standard trimming is enough, 'heavy' if the content needed further truncation,
    and 'dropped' if the document is still too large.
    """
    first_pass_df = documents.withColumns(
        trim_nested_columns()
        | {
            "original_bytes": utf8_size(to_compact_json(F.struct(*_PAYLOAD_COLUMNS))),
            "cut": build_struct(**truncate_content(CONTENT_LIMIT)),
        }
    ).withColumn("first_pass_bytes", _message_bytes())

    fits_first_pass = F.col("first_pass_bytes") <= safe_bytes
    second_pass_df = first_pass_df.withColumn(
        "cut",
        F.when(fits_first_pass, F.col("cut")).otherwise(
            build_struct(**truncate_content(HEAVY_CONTENT_LIMIT))
        ),
    ).withColumn(
        "last_bytes",
        F.when(fits_first_pass, F.col("first_pass_bytes")).otherwise(_message_bytes()),
    )

    fits_limit = F.col("last_bytes") <= safe_bytes
    tiered_df = second_pass_df.withColumns(
        {
            "was_oversized": F.col("original_bytes") > safe_bytes,
            "tier": F.when(fits_first_pass, "normal")
            .when(fits_limit, "heavy")
            .otherwise("dropped"),
            "final_bytes": F.when(fits_limit, F.col("last_bytes")),
        }
    )
    return deduplicate_feed(
        tiered_df.drop("content", "last_bytes").select("*", "cut.*").drop("cut")
    )


def _message_bytes() -> Column:
    """Return the serialized document size using ``cut.content``. Only truncated documents include truncation metadata."""
    payload = F.struct(
        *(
            F.col("cut.content") if name == "content" else name
            for name in _PAYLOAD_COLUMNS
        )
    )
    truncated_payload = payload.withField("content_truncated", F.lit(True)).withField(
        "original_content_length", F.col("cut.original_content_length")
    )
    return utf8_size(
        F.when(
            F.col("cut.content_truncated"), to_compact_json(truncated_payload)
        ).otherwise(to_compact_json(payload))
    )
