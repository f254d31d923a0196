"""Message partition keys and deterministic identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lawloom.functions.columns import ColumnLike, as_column, or_default
from lawloom.functions.times import epoch_hour

KEY_SPACE = 1_000_000
MINISTRY_GROUPS = 3
ARTICLES_PER_GROUP = 10
LARGE_TEXT_THRESHOLD = 50_000
MEDIUM_TEXT_THRESHOLD = 10_000


def md5_mod(text: ColumnLike, modulus: Column | int) -> Column:
    """Return the text's MD5, read as an unsigned 128-bit integer, modulo ``modulus`` (must be below 2**31)."""
    digest = F.md5(text)
    # Split the 32 hex digits into chunks of 2, 15 and 15, since at most 15 digits (60 bits) fit in a long.
    chunks = (
        F.substring(digest, start, length)
        for start, length in ((1, 2), (3, 15), (18, 15))
    )
    remainder, *chunk_values = (F.conv(chunk, 16, 10).cast("long") for chunk in chunks)
    for chunk_value in chunk_values:
        remainder = (remainder * (F.lit(2**60) % modulus) + chunk_value) % modulus
    return remainder


def partition_for_key(key: ColumnLike, num_partitions: Column | int) -> Column:
    """Return the partition number for a key. A null key is treated as ''."""
    return md5_mod(or_default(key, ""), num_partitions)


def deterministic_event_id(*parts: ColumnLike) -> Column:
    """Derive an event id from ``parts`` alone, so that resent events can be deduplicated."""
    return F.md5(
        F.to_json(F.array(*(as_column(part).cast("string") for part in parts)))
    )


def master_number(law_id: ColumnLike) -> Column:
    """Derive the master number that a law's articles are stored under."""
    return F.concat(F.lit("MASTER_"), F.replace(law_id, F.lit("LAW-")))


def size_class(length: ColumnLike) -> Column:
    """Classify a law's text length as 'large', 'medium' or 'small'."""
    length = as_column(length)
    return (
        F.when(length > LARGE_TEXT_THRESHOLD, "large")
        .when(length > MEDIUM_TEXT_THRESHOLD, "medium")
        .otherwise("small")
    )


def _hash_key(*parts: ColumnLike) -> Column:
    return md5_mod(F.concat_ws("_", *parts), KEY_SPACE).cast("string")


def _ministry_key(code: Column) -> Column:
    return F.concat(F.lit("ministry_"), code.cast("string"))


def hourly_law_key(law_id: ColumnLike, timestamp: ColumnLike) -> Column:
    """Key a law by id and hour, to spread a frequently amended law across partitions."""
    return _hash_key(law_id, epoch_hour(timestamp))


def law_key(
    law_id: ColumnLike, ministry_code: ColumnLike, timestamp: ColumnLike
) -> Column:
    """Key a law by ministry group, falling back to id and hour if the ministry code is null."""
    return F.coalesce(
        _ministry_key(as_column(ministry_code) % MINISTRY_GROUPS),
        hourly_law_key(law_id, timestamp),
    )


def sized_content_key(law_id: ColumnLike, length: ColumnLike) -> Column:
    """Key content by law id and size class."""
    return _hash_key(law_id, size_class(length))


def content_key(law_id: ColumnLike, length: ColumnLike) -> Column:
    """Key content with :func:`sized_content_key`, falling back to the plain law id for empty content."""
    return F.when(as_column(length) > 0, sized_content_key(law_id, length)).otherwise(
        as_column(law_id)
    )


def article_key(
    master_no: ColumnLike, ministry_code: ColumnLike, article_no: ColumnLike
) -> Column:
    """Key articles by ministry (or master number if null) and by article number in buckets of ten."""
    prefix = F.coalesce(_ministry_key(as_column(ministry_code)), master_no)
    return _hash_key(
        prefix, F.lit("group"), F.floor(as_column(article_no) / ARTICLES_PER_GROUP)
    )


def notification_key(severity: ColumnLike) -> Column:
    """Return key '0' for error and critical notifications, and '1' for all others."""
    return F.when(as_column(severity).isin("error", "critical"), "0").otherwise("1")
