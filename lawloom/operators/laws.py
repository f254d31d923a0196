"""Views of the law tables shared by several jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import ColumnLike, or_default
from lawloom.functions.text import is_non_empty
from lawloom.operators.keyed import join_by_key, last_per_key


def get_latest_law_rows(df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return ``law_id`` and ``columns`` from the row with the highest id for each law."""
    law_rows = df.filter(is_non_empty("law_id")).select("id", "law_id", *columns)
    return last_per_key(law_rows, ["law_id"], ["id"]).drop("id")


def with_article_count(laws: DataFrame, articles: DataFrame) -> DataFrame:
    """Add ``article_count``, the number of article rows for each law."""
    counts = articles.groupBy("law_id").agg(F.count("*").alias("article_count"))
    return join_by_key(laws, counts, ["law_id"]).withColumn(
        "article_count", or_default("article_count", 0)
    )
