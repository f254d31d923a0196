"""Hash partitioning of large tables by key, with one folder per bucket."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lawloom.sources.files import SharedPath

BUCKET_BYTES = 128 << 20
MAX_BUCKETS = 1024
_GROWTH_FACTOR = 4
_BUCKET_COLUMN = "key_bucket"


def bucket_of(folder: str) -> str:
    """Return the bucket id from a table folder's path, or '' if the folder is unbucketed."""
    return folder.partition(f"/{_BUCKET_COLUMN}=")[2]


class Buckets(NamedTuple):
    key: list[str]
    count: int

    @classmethod
    def for_size(cls, key_columns: Sequence[str], size_bytes: int) -> "Buckets":
        """Choose a bucket count for the table size. It grows in large steps because each change forces a full rewrite."""
        num_buckets = 1
        while num_buckets < MAX_BUCKETS and num_buckets * BUCKET_BYTES < size_bytes:
            num_buckets *= _GROWTH_FACTOR
        return cls(list(key_columns), num_buckets)

    def write(self, rows: DataFrame, folder: str) -> list[str]:
        """Write Parquet files and return the non-empty bucket folders. Skewed buckets are split across tasks."""
        bucketed = rows.withColumn(_BUCKET_COLUMN, self._number())
        (
            bucketed.hint("rebalance", _BUCKET_COLUMN) if self.count > 1 else bucketed
        ).write.parquet(folder, partitionBy=_BUCKET_COLUMN)
        return SharedPath(rows.sparkSession, folder).subfolders()

    def may_hold(self, folders: Sequence[str], keys: DataFrame) -> list[str]:
        """Prune ``folders`` to the buckets that ``keys`` hash to, plus the folders of appended rows not yet bucketed."""
        if self.count == 1:
            return list(folders)
        candidate_buckets = {
            "",
            *map(str, keys.agg(F.collect_set(self._number())).first()[0]),
        }
        return [folder for folder in folders if bucket_of(folder) in candidate_buckets]

    def _number(self) -> Column:
        if self.count == 1:
            return F.lit(0)
        return F.pmod(
            F.xxhash64(*(F.col(name).cast("string") for name in self.key)),
            F.lit(self.count),
        )
