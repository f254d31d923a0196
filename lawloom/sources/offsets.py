"""Committed offsets for the consumer groups, with one group per law store environment.

``topic_partitions`` holds each group's initial offsets, from before any job in this library read the log.
Consumers save subsequent progress to ``consumer_offsets``, in the same commit as their output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import alias_columns, or_default
from lawloom.operators.envelope import PARTITION_COLUMNS
from lawloom.sources.warehouse import Transaction, Warehouse
from lawloom.topics import CONSUMER_GROUPS

PROGRESS_COUNTS = ["records_read", "events_loaded"]
_OFFSETS_TABLE = "consumer_offsets"


def save_progress(
    warehouse: Warehouse,
    transaction: Transaction,
    group: str,
    consumer: str,
    batch_df: DataFrame,
) -> None:
    """Advance a consumer to the batch's ``next_offset`` per partition and increment its counts. Offsets never decrease."""
    progress_df = batch_df.withColumns(
        {"consumer_group": F.lit(group), "consumer": F.lit(consumer)}
    )
    if warehouse.has(_OFFSETS_TABLE):
        progress_df = progress_df.unionByName(warehouse.read(_OFFSETS_TABLE))
    agg_exprs = alias_columns(
        next_offset=F.max("next_offset"),
        **{name: or_default(F.sum(name), 0) for name in PROGRESS_COUNTS},
    )
    transaction.replace(
        _OFFSETS_TABLE,
        progress_df.groupBy("consumer_group", "consumer", *PARTITION_COLUMNS).agg(
            *agg_exprs
        ),
    )


def read_progress(warehouse: Warehouse, consumer: str) -> DataFrame:
    """Return the saved offsets and counts for one consumer."""
    return warehouse.read(_OFFSETS_TABLE).filter(F.col("consumer") == consumer)


def read_committed_offsets(
    warehouse: Warehouse, without_consumer: str | None = None
) -> DataFrame:
    """Return ``topic_partitions`` with each group's committed offsets advanced to the highest its consumers saved."""
    initial_df = warehouse.read("topic_partitions")
    if not warehouse.has(_OFFSETS_TABLE):
        return initial_df
    progress_df = warehouse.read(_OFFSETS_TABLE).filter(
        ~F.col("consumer").eqNullSafe(without_consumer)
    )
    group_offsets_df = (
        progress_df.groupBy(*PARTITION_COLUMNS)
        .pivot("consumer_group", list(CONSUMER_GROUPS))
        .max("next_offset")
    )
    offset_exprs = {
        f"committed_{group}": F.greatest(f"committed_{group}", group)
        for group in CONSUMER_GROUPS
    }
    return (
        initial_df.join(group_offsets_df, PARTITION_COLUMNS, "left")
        .withColumns(offset_exprs)
        .select(*initial_df.columns)
    )
