"""Helpers for shipping operator code and broadcasting small tables to executors."""

import io
import zipfile
from collections.abc import Callable, Sequence
from importlib import resources
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.functions.columns import ColumnLike, as_column
from lawloom.llm.arrays import iter_chunks
from lawloom.sources.files import SharedPath
from lawloom.sources.scratch import materialize_counting, new_scratch_path

MAX_BROADCAST_ROWS = 1_000_000

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on Python workers, even if not installed there. Call before building a UDF."""
    if spark.sparkContext in _contexts_with_library:
        return
    package = resources.files("lawloom")
    # If the package is not a plain directory, it came from a --py-files archive that executors already receive.
    if isinstance(package, Path):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        archive_path = SharedPath(spark, f"{new_scratch_path(spark, 'code')}.zip")
        archive_path.create(buffer.getvalue())
        archive_path.remove_at_exit()
        spark.sparkContext.addPyFile(archive_path.qualified())
    _contexts_with_library.add(spark.sparkContext)


def sanitize_utf8(value: ColumnLike) -> Column:
    """Cast to string and replace invalid UTF-8, as found in crawled data, with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(as_column(value).cast("string"))


def map_texts(
    text: ColumnLike, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Compute one value per text by applying ``function`` to small chunks. Null texts are passed as ''."""
    ship_library(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(chunk) for chunk in iter_chunks(texts)])

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in each filter on its result.
    return F.arrow_udf(process_batch, result_type).asNondeterministic()(
        sanitize_utf8(text)
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating it once and without a temporary column name."""
    return df.withColumn(names[0], struct).withColumns(
        {name: F.col(names[0])[name] for name in names}
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows.

    ``df`` should have only a few fixed-width columns. Larger tables use a shuffle join, with the same result.
    """
    materialized, row_count = materialize_counting(df)
    return (
        F.broadcast(materialized) if row_count <= MAX_BROADCAST_ROWS else materialized
    )
