"""Compare partition key strategies using the stored laws."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns
from lawloom.functions.keys import (
    article_key,
    law_key,
    master_number,
    partition_for_key,
    sized_content_key,
)
from lawloom.functions.measures import distribution_score
from lawloom.functions.nested import build_struct
from lawloom.functions.text import is_non_empty, parse_positive_int
from lawloom.functions.times import timestamp_literal
from lawloom.operators.frames import union_all
from lawloom.schemas import LAW_TABLES
from lawloom.sources.law_store import LawStore
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import DATA_TOPICS, PARTITION_COUNTS

# The partition counts of each table's topic under each strategy.
STRATEGY_PARTITIONS = {
    "legacy": {"law_list": 6, "law_content": 4, "law_articles": 8},
    "optimized": {
        table: PARTITION_COUNTS[topic]
        for table, topic in zip(LAW_TABLES, DATA_TOPICS, strict=True)
    },
}
IMPROVEMENT_THRESHOLD = 10


def key_strategy_compare(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF
) -> DataFrame:
    """Score how evenly each strategy would partition the published rows, assuming one message per row.

    The legacy strategy keys by law only; the optimized strategy keys by ministry, size class and article
    group. The saved report also includes each strategy's average score and the improvement.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    message_counts = union_all(
        _count_partition_messages(store.active(table), table, now)
        for table in LAW_TABLES
    )
    scores = message_counts.groupBy("table_name", "strategy").agg(
        *alias_columns(
            total=F.sum("messages"),
            partition_sizes=F.sort_array(
                F.collect_list(F.struct("partition_no", "messages"))
            )["messages"],
            variance=F.var_pop("messages"),
            distribution_score=distribution_score(
                F.var_pop("messages"), F.sum("messages")
            ),
        )
    )

    def average_score(strategy: str, *tables: str) -> Column:
        is_included = (F.col("strategy") == strategy) & F.col("table_name").isin(
            *tables
        )
        return F.avg(F.when(is_included, F.col("distribution_score")))

    legacy_score = average_score("legacy", *LAW_TABLES)
    optimized_score = average_score("optimized", *LAW_TABLES)
    law_improvement = average_score("optimized", "law_list") - average_score(
        "legacy", "law_list"
    )
    report = scores.agg(
        *alias_columns(
            legacy_average_score=legacy_score,
            optimized_average_score=optimized_score,
            improvement_points=optimized_score - legacy_score,
            improvement_percent=F.try_divide(
                100 * (optimized_score - legacy_score), legacy_score
            ),
            law_score_clearly_improves=law_improvement > IMPROVEMENT_THRESHOLD,
            scores=F.sort_array(F.collect_list(F.struct(*scores.columns))),
        )
    )
    return store.warehouse.report("key_strategies", report).select(F.inline("scores"))


def _keys(table: str, now: datetime) -> dict[str, Column]:
    law_id = F.col("law_id")
    master_no = master_number("law_id")
    ministry_code = parse_positive_int("ministry_code")
    if table == "law_list":
        return {
            "legacy": law_id,
            "optimized": law_key(law_id, ministry_code, timestamp_literal(now)),
        }
    if table == "law_content":
        return {
            "legacy": law_id,
            "optimized": sized_content_key(law_id, F.length("article_content")),
        }
    article_no = parse_positive_int("article_no")
    group_key = F.when(article_no.isNull(), master_no).otherwise(
        article_key(master_no, ministry_code, article_no)
    )
    return {"legacy": master_no, "optimized": group_key}


def _count_partition_messages(df: DataFrame, table: str, now: datetime) -> DataFrame:
    """Count messages per partition for both strategies in a single scan, including empty partitions."""
    partition_counts = {
        strategy: by_table[table] for strategy, by_table in STRATEGY_PARTITIONS.items()
    }
    keyed = df.filter(is_non_empty("law_id")).select(
        *alias_columns(**_keys(table, now))
    )
    assignments = keyed.select(
        *(
            partition_for_key(strategy, count).alias(strategy)
            for strategy, count in partition_counts.items()
        )
    )
    message_counts = (
        build_struct(
            strategy=F.lit(strategy),
            partition_no=F.lit(partition_no),
            messages=F.count_if(F.col(strategy) == partition_no),
        )
        for strategy, count in partition_counts.items()
        for partition_no in range(count)
    )
    return assignments.agg(F.array(*message_counts).alias("loads")).select(
        F.lit(table).alias("table_name"), F.inline("loads")
    )
