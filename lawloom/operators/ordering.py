"""Row numbers and running maxima over groups that are too large for one task.

A window processes each group in a single task, or the whole table if there are no partition keys. This
module first range-partitions the rows into roughly equal ranges using sampled boundaries. The window
runs per group and range, and the results are then adjusted by the totals of the group's preceding
ranges. The boundaries are literals in the plan, so range assignment is deterministic across task
retries, and results are exact regardless of the sample.

The data is shuffled once, but its sort columns are read up to four times: pass a table scan or a
materialized DataFrame. Sort keys are ascending with nulls first and must be unique within a group;
see :func:`lawloom.functions.times.descending_time_key` for descending timestamps.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lawloom.functions.columns import (
    ColumnLike,
    as_column,
    alias_columns,
    or_default,
    integer_divide,
)
from lawloom.functions.nested import build_struct
from lawloom.operators.frames import with_column_evaluated_once

# Below this row count, range partitioning is not worth the overhead.
MIN_ROWS_TO_CUT = 25_000
MAX_RANGE_ROWS = 2_000_000
MAX_RANGES = 16_384
_RANGES_PER_CORE = 8
_SAMPLES_PER_RANGE = 32
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_row_number(
    df: DataFrame,
    name: str,
    order: Sequence[ColumnLike],
    keys: Sequence[str] = (),
    earlier_maxima: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Add the column ``name`` with consecutive 1-based row numbers within each group.

    Each entry of ``earlier_maxima`` adds a column with the maximum over the group's preceding rows
    (null for the first row). For a struct that starts with the sort key, this is equivalent to ``lag``.
    """
    maxima = dict(earlier_maxima or {})
    group_key = F.struct(*keys) if keys else F.lit(0)
    sort_key = build_struct(
        group=group_key, **{f"by_{index}": column for index, column in enumerate(order)}
    )
    keyed_df = df.withColumn("_place", sort_key)
    bounds = _RangeBounds(keyed_df.select("_place"))
    ranged_df = bounds.with_range(keyed_df)

    range_window = Window.partitionBy(*keys, "_range").orderBy(*order)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    numbered_df = ranged_df.withColumns(
        {name: F.row_number().over(range_window).cast("long")}
        | {
            column: F.max(value).over(preceding_window)
            for column, value in maxima.items()
        }
    )
    if bounds:
        offsets = _compute_range_offsets(
            ranged_df.withColumn("_group", group_key), bounds, maxima
        )
        # Safe to broadcast: at most two groups per range touch a boundary, giving at most 2 * MAX_RANGES rows.
        numbered_df = numbered_df.withColumn("_group", group_key).join(
            F.broadcast(offsets), ["_group", "_range"], "left"
        )
        numbered_df = numbered_df.withColumns(
            {name: F.col(name) + or_default("_earlier_rows", 0)}
            | {column: F.greatest(column, f"_earlier_{column}") for column in maxima}
        )
    return numbered_df.select(*df.columns, name, *maxima)


def with_sequential_ids(
    df: DataFrame, order: Sequence[ColumnLike], after: int
) -> DataFrame:
    """Assign sequential ids in the given order, starting at ``after + 1``."""
    return with_row_number(df, "id", order).withColumn("id", F.col("id") + after)


def highest_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if the table is empty."""
    return df.agg(F.max("id")).first()[0] or 0


def page_index(row_no: ColumnLike, page_size: int) -> Column:
    """Return the 0-based page index for a 1-based row number."""
    return integer_divide(as_column(row_no) - 1, page_size)


def index_in_page(row_no: ColumnLike, page_size: int) -> Column:
    """Return the 0-based position within the page for a 1-based row number."""
    return ((as_column(row_no) - 1) % page_size).cast("int")


def get_top_rows(
    df: DataFrame, order: Sequence[ColumnLike], limit: int, offset: int = 0
) -> DataFrame:
    """Return up to ``limit`` rows after skipping ``offset``, with ``rank_no`` assigned before the offset is applied.

    Each task keeps only its top ``offset + limit`` rows, and only that many are ranked.
    """
    top_df = df.orderBy(*order).limit(offset + limit)
    ranked_df = top_df.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*order)).cast("long")
    )
    return ranked_df.filter(F.col("rank_no") > offset)


def _compute_range_count(rows: int, cores: int) -> int:
    if rows < MIN_ROWS_TO_CUT:
        return 1
    return min(
        max(cores * _RANGES_PER_CORE, rows // MAX_RANGE_ROWS),
        math.isqrt(rows),
        MAX_RANGES,
    )


class _RangeBounds:
    """Sorted range boundaries, sampled from the sort keys. Each boundary starts a new range."""

    def __init__(self, sort_keys: DataFrame) -> None:
        self._place_type = sort_keys.schema["_place"].dataType
        self._places: list[dict] = []
        row_count = sort_keys.count()
        range_count = _compute_range_count(
            row_count, sort_keys.sparkSession.sparkContext.defaultParallelism
        )
        if range_count > 1:
            samples_per_range = min(_SAMPLES_PER_RANGE, row_count // range_count)
            sample = sort_keys.sample(
                range_count * samples_per_range / row_count, seed=0
            )
            bounds = F.filter(
                F.sort_array(F.collect_list("_place")),
                lambda _, index: (index + 1) % samples_per_range == 0,
            )
            self._places = json.loads(
                sample.agg(
                    F.to_json(
                        F.slice(bounds, 1, range_count - 1),
                        _MICROSECOND_TIMESTAMP_OPTIONS,
                    )
                ).first()[0]
            )

    def __len__(self) -> int:
        return len(self._places)

    def with_range(self, df: DataFrame) -> DataFrame:
        """Add ``_range``, the number of boundaries <= ``_place``, using a binary search with one step per bit."""
        df = with_column_evaluated_once(df, "_range", F.lit(0))
        for bit in reversed(range(len(self).bit_length())):
            midpoints = self._constant(self._places[2**bit - 1 :: 2 ** (bit + 1)])
            bit_value = F.when(
                F.get(midpoints, "_range") <= F.col("_place"), 1
            ).otherwise(0)
            narrowed_df = with_column_evaluated_once(
                df, "_narrowed", F.col("_range") * 2 + bit_value
            )
            df = narrowed_df.drop("_range").withColumnRenamed("_narrowed", "_range")
        return df

    def group_at(self, index: Column) -> Column:
        """Return the group key of the boundary at ``index``, or null if the index is out of range."""
        return F.get(self._constant(self._places)["group"], index)

    def _constant(self, bounds: list[dict]) -> Column:
        return F.from_json(
            F.lit(json.dumps(bounds)),
            ArrayType(self._place_type),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )


def _compute_range_offsets(
    ranged_df: DataFrame, bounds: _RangeBounds, maxima: Mapping[str, ColumnLike]
) -> DataFrame:
    """Compute the row count and maxima preceding each range, for groups that span multiple ranges."""
    lower_group = bounds.group_at(F.col("_range") - 1)
    upper_group = bounds.group_at(F.col("_range"))
    spanning_df = ranged_df.filter(
        (F.col("_group") == lower_group) | (F.col("_group") == upper_group)
    )
    totals = spanning_df.groupBy("_group", "_range").agg(
        *alias_columns(
            _rows=F.count("*"),
            **{column: F.max(value) for column, value in maxima.items()},
        )
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return totals.select(
        "_group",
        "_range",
        F.sum("_rows").over(preceding_window).alias("_earlier_rows"),
        *(
            F.max(column).over(preceding_window).alias(f"_earlier_{column}")
            for column in maxima
        ),
    )
