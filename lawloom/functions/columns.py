"""General helpers for writing column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**values: ColumnLike) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [as_column(value).alias(name) for name, value in values.items()]


def or_default(value: ColumnLike, default: object) -> Column:
    """Replace null with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def lookup_value(value: ColumnLike, mapping: Mapping, default: object = None) -> Column:
    """Look up a value in a small constant mapping, falling back to ``default``."""
    matches = (
        F.when(as_column(value) == key, F.lit(result))
        for key, result in mapping.items()
    )
    return F.coalesce(*matches, F.lit(default))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order."""
    labels = F.array(
        *(
            F.when(condition, label).otherwise("")
            for label, condition in conditions.items()
        )
    )
    return F.array_remove(labels, "")


def integer_divide(dividend: ColumnLike, divisor: Column | int) -> Column:
    """Perform integer division. Unlike ``floor(a / b)``, this stays exact for large values."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))
