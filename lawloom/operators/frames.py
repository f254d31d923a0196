"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lawloom.functions.nested import build_struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match a flat ``schema``, filling missing columns with null."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of Python values without starting a Python worker."""

    def to_struct(row: Mapping[str, object]) -> Column:
        values = {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in row.items()
        }
        return build_struct(
            **{
                field.name: F.lit(values.get(field.name)).cast(field.dataType)
                for field in schema
            }
        )

    structs = F.array(*map(to_struct, rows)).cast(ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(structs))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    With ``withColumn``, the optimizer inlines the expression into every filter on the column, which
    repeats expensive work such as parsing. Using a generator blocks this predicate pushdown.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
