"""Consumer group lag metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, or_default
from lawloom.functions.nested import build_struct
from lawloom.operators.envelope import PARTITION_COLUMNS
from lawloom.topics import CONSUMER_GROUPS


def compute_consumer_group_lag(partitions: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the lag of each consumer group on each partition declared in ``partitions``.

    A group without a committed offset starts from the earliest offset.
    """
    metrics = {"begin_offset": F.min("offset_no"), "end_offset": F.max("offset_no") + 1}
    for group in CONSUMER_GROUPS:
        is_pending = or_default(F.col("offset_no") >= F.col(f"committed_{group}"), True)
        metrics[f"pending_{group}"] = F.count_if(is_pending)
        metrics[f"oldest_{group}"] = F.min(F.when(is_pending, F.col("produced_at")))
    backlog = (
        records.join(partitions, PARTITION_COLUMNS)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*alias_columns(**metrics))
    )

    def build_lag_struct(group: str) -> Column:
        current_offset = F.coalesce(f"committed_{group}", "begin_offset")
        return build_struct(
            F.lit(group).alias("consumer_group"),
            *PARTITION_COLUMNS,
            committed_offset=f"committed_{group}",
            end_offset="end_offset",
            offset_lag=F.greatest(F.col("end_offset") - current_offset, F.lit(0)),
            pending_records=or_default(f"pending_{group}", 0),
            oldest_pending_at=f"oldest_{group}",
        )

    return partitions.join(backlog, PARTITION_COLUMNS, "left").select(
        F.inline(F.array(*map(build_lag_struct, CONSUMER_GROUPS)))
    )
