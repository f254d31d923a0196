"""Skew-tolerant operators for selecting, joining and upserting rows by key.

All key comparisons in this module are null-safe: two null keys are equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lawloom.functions.columns import ColumnLike

# Maximum Bloom filter size in 64-bit words. The filter stays selective up to tens of millions of keys.
FILTER_WORDS = 1 << 22


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_picked")
    )
    return aggregated.select(*keys, "_picked.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row per key in ascending ``order``. Each task shuffles one row per key."""
    return _one_per_key(df, keys, order, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    """Return the last row per key in ascending ``order``. Each task shuffles one row per key."""
    return _one_per_key(df, keys, order, F.max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank_no``.

    Spark applies a rank limit of up to 1000 before the shuffle, so each task shuffles only ``limit``
    rows of a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)
    return top_rows.withColumn("rank_no", F.col("rank_no").cast("long"))


def join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``left`` with a ``right`` that has at most one row per key.

    Null-safe equality also forces a separate shuffle of ``right`` when it was just aggregated by the
    same keys. Adaptive query execution splits a skewed partition only if both sides come from a shuffle.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )


def semi_join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    return join_by_key(left, right.select(*keys), keys, "left_semi")


def bloom_filter_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``left`` to the keys in ``right`` without shuffling ``left``. A few false positives may remain.

    Uses a blocked Bloom filter: each key in ``right`` sets three bits of one word, and the non-zero words
    (at most ``FILTER_WORDS``) are broadcast.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = F.broadcast(
        right.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return left.join(
        bloom_filter,
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "left_semi",
    )


def anti_join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    return join_by_key(left, right.select(*keys), keys, "left_anti")


def upsert_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows: an incoming row replaces all stored rows with the same key."""
    return anti_join_by_key(stored, incoming, keys).unionByName(incoming)
