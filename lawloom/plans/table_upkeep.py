"""Compaction of the tables that jobs append to."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from lawloom.operators.frames import create_literal_frame
from lawloom.schemas import LONG, record
from lawloom.sources.buckets import bucket_of
from lawloom.sources.warehouse import Warehouse


def consolidate_tables(
    spark: SparkSession, data_dir: str, *, max_folders: int = 50
) -> DataFrame:
    """Compact tables in place when small appends have fragmented them across too many folders.

    Every micro-batch adds a folder to a stream's tables, which slows down reads. Run this on a job's
    ``out_dir`` between runs. ``max_folders`` applies per bucket. Tables that external writers add files to
    are skipped so that files added later remain visible. Returns the compacted tables.
    """
    warehouse = Warehouse(spark, data_dir)
    folder_counts = {
        name: max(Counter(map(bucket_of, warehouse.folders(name))).values(), default=0)
        for name in warehouse.written_tables()
        if warehouse.feed_path(name) not in warehouse.folders(name)
    }
    fragmented_tables = {
        name: count
        for name, count in folder_counts.items()
        if count > max(max_folders, 1)
    }
    with warehouse.transaction() as transaction:
        for name in fragmented_tables:
            transaction.replace(name, warehouse.read(name))
    compacted_tables = [
        {"table_name": name, "former_folders": count}
        for name, count in fragmented_tables.items()
    ]
    return create_literal_frame(
        spark, compacted_tables, record("table_name", former_folders=LONG)
    )
