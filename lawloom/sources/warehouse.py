"""A file-based warehouse with atomic multi-table commits.

In its simplest form, the directory holds one ``<table>.parquet`` per table. Jobs never modify or delete
files. Spark writes each result to a new directory, then a small JSON manifest, ``_commits/<n>.json``,
lists the directories that make up each table. A job that stops before committing has no visible effect.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lawloom.concurrency import map_concurrently
from lawloom.operators.frames import empty_frame
from lawloom.schemas import TABLES
from lawloom.sources.buckets import Buckets
from lawloom.sources.files import SharedPath
from lawloom.sources.scratch import new_scratch_path

logger = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


class MissingTableError(FileNotFoundError):
    """Raised when a table does not exist in the warehouse."""


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed first. None of this transaction's writes are visible."""


class CountMismatchError(RuntimeError):
    """Raised when a copy's row count does not match its source. The copy is not published."""


class _Table(NamedTuple):
    folders: list[str]
    schema: dict
    file_format: str = "parquet"
    buckets: Buckets | None = None

    @classmethod
    def from_json(cls, fields: dict) -> "_Table":
        return cls(
            **fields | {"buckets": fields["buckets"] and Buckets(*fields["buckets"])}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if not self.folders:
            return empty_frame(spark, schema)
        return spark.read.load(
            self.folders, self.file_format, schema, **_FORMAT_OPTIONS[self.file_format]
        )

    def near(self, keys_df: DataFrame) -> "_Table":
        """Prune buckets that cannot contain the given keys, if the table is bucketed by those columns."""
        if self.buckets and self.buckets.key == keys_df.columns:
            return self._replace(folders=self.buckets.may_hold(self.folders, keys_df))
        return self

    def added_to(self, existing: "_Table | None") -> "_Table":
        return (
            existing._replace(folders=existing.folders + self.folders)
            if existing
            else self
        )


class Warehouse:
    """A snapshot of a directory's tables. It opens at the latest commit by default and advances with its own commits.

    Tables missing from the directory are read from ``base``, a read-only fallback warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root).qualified()
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self._tables = {
            name: _Table.from_json(table)
            for name, table in manifest.get("tables", {}).items()
        }
        self._notes = manifest.get("notes", {})
        qualified_base = base and SharedPath(spark, base).qualified()
        base = (
            qualified_base
            if qualified_base not in (None, self.root)
            else manifest.get("base")
        )
        self._base = Warehouse(spark, base) if base else None

    @classmethod
    def for_job(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> "Warehouse":
        """Open a warehouse that writes to ``out_dir`` and falls back to ``data_dir`` for reads.

        The two may be the same directory. Without ``out_dir`` the job is a dry run that writes to
        a new directory under ``spark.checkpoint.dir``.
        """
        return cls(spark, out_dir or new_scratch_path(spark, "run"), base=data_dir)

    def at(self, version: int) -> "Warehouse":
        """Return a snapshot at an earlier version. Version 0 is the state before the first commit."""
        return Warehouse(self.spark, self.root, self._base and self._base.root, version)

    def written_tables(self) -> list[str]:
        """Return the names of the tables committed to this directory."""
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def read(self, name: str) -> DataFrame:
        return self._require(name).read(self.spark)

    def read_near(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read a table with bucket pruning. The result includes all rows matching ``keys_df`` and may include others."""
        return self._require(name).near(keys_df).read(self.spark)

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its declared schema if it does not exist yet."""
        table = self._find(name)
        return (
            table.read(self.spark) if table else empty_frame(self.spark, TABLES[name])
        )

    def folders(self, name: str) -> list[str]:
        """Return the directories containing a table's data files."""
        return list(self._require(name).folders)

    def size(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(SharedPath(self.spark, path).size() for path in self.folders(name))

    def feed_path(self, name: str) -> str:
        """Return the unversioned ``<name>.parquet`` path that external writers append to, in this warehouse or its base."""
        path = f"{self.root}/{name}.parquet"
        return (
            path
            if self._base is None or SharedPath(self.spark, path).exists()
            else self._base.feed_path(name)
        )

    def note(self, key: str, default: Any = None) -> Any:
        """Return a small metadata value committed alongside the tables, such as a job's progress."""
        return self._notes.get(key, default)

    def remember(self, key: str, value: Any) -> None:
        """Commit a metadata value without changing any tables."""
        self._commit(self._tables, self._notes | {key: value})

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Commit the block's writes atomically. Nothing is committed if the block or any write fails."""
        transaction = Transaction(self)
        yield transaction
        transaction.flush()
        self._commit(self._tables | transaction.tables, self._notes | transaction.notes)
        logger.info(
            "Version %d of %s changes %s",
            self.version,
            self.root,
            sorted(transaction.tables),
        )

    def save(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite one table and return a DataFrame backed by the written files."""
        with self.transaction() as transaction:
            transaction.replace(name, df, file_format, partition_by)
        return self.read(name).select(*df.columns)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as the JSON table ``reports/<name>`` and read it back."""
        return self.save(f"reports/{name}", df, "json")

    def _find(self, name: str) -> _Table | None:
        if name in self._tables:
            return self._tables[name]
        unversioned_path = f"{self.root}/{name}.parquet"
        if name in TABLES and SharedPath(self.spark, unversioned_path).exists():
            return _Table([unversioned_path], TABLES[name].jsonValue())
        # Never inherit stream tables: they are only valid with their checkpoint, which stays in its own warehouse.
        return (
            self._base._find(name)
            if self._base and not name.startswith("streams/")
            else None
        )

    def _require(self, name: str) -> _Table:
        table = self._find(name)
        if table is None:
            searched_paths = (
                f"{self.root} or {self._base.root}" if self._base else self.root
            )
            raise MissingTableError(f"No table {name} in {searched_paths}")
        return table

    def _commit_file(self, name: int | str) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_commits/{name}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        version, stride = 0, 1
        while stride:
            if self._commit_file(version + stride).exists():
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def _commit(self, tables: dict[str, _Table], metadata: dict[str, Any]) -> None:
        manifest = {
            "base": self._base and self._base.root,
            "notes": metadata,
            "tables": {name: table._asdict() for name, table in tables.items()},
        }
        temp_file = self._commit_file(f"draft-{uuid.uuid4().hex}")
        try:
            self._commit_file(self.version + 1).create_from_draft(
                json.dumps(manifest), temp_file
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} changed while this job ran; run it again"
            ) from error
        self.version, self._tables, self._notes = self.version + 1, tables, metadata


class Transaction:
    """Stages metadata and at most one write per table for an atomic commit. The writes run concurrently."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._waiting: dict[str, Callable[[], _Table]] = {}
        self.tables: dict[str, _Table] = {}
        self.notes: dict[str, Any] = {}

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite a table. Unpartitioned Parquet writes preserve any existing bucketing."""
        existing = self._warehouse._tables.get(name)
        if (
            existing
            and existing.buckets
            and file_format == "parquet"
            and not partition_by
        ):
            self._schedule(
                name, lambda: self._write_buckets(name, df, existing.buckets)
            )
        else:
            self._schedule(
                name, lambda: self._write(name, df, file_format, partition_by)
            )

    def append(self, name: str, df: DataFrame) -> None:
        self._schedule(
            name, lambda: self._write(name, df).added_to(self._warehouse._find(name))
        )

    def append_now(self, name: str, df: DataFrame) -> DataFrame:
        """Append eagerly and read back only the appended rows for use in downstream steps."""
        appended = self._write(name, df)
        self._schedule(name, lambda: appended.added_to(self._warehouse._find(name)))
        return appended.read(self._warehouse.spark)

    def rewrite(
        self,
        name: str,
        keys_df: DataFrame,
        transform: Transform,
        initial: DataFrame | None = None,
        sized_like: str = "",
    ) -> None:
        """Apply ``transform``, which may insert rows but must only update or delete rows matching ``keys_df``.

        The table is bucketed by the key columns. Only the affected buckets are rewritten, along with any
        rows appended since the last rewrite. If the table does not exist yet, ``initial`` provides its
        starting rows and the size of the ``sized_like`` table determines the bucket count.
        """
        if initial is not None and not self._warehouse.has(name):
            buckets = Buckets.for_size(
                keys_df.columns, self._warehouse.size(sized_like) if sized_like else 0
            )
            self._schedule(
                name, lambda: self._write_buckets(name, transform(initial), buckets)
            )
        else:
            self._schedule(name, lambda: self._rewritten(name, keys_df, transform))

    def read(self, name: str) -> DataFrame:
        """Read a table staged by this transaction, so that it can be validated before the commit."""
        self.flush()
        return self.tables[name].read(self._warehouse.spark)

    def flush(self) -> None:
        """Run the pending writes."""
        pending_writes, self._waiting = self._waiting, {}
        written_tables = map_concurrently(
            self._warehouse.spark, lambda write: write(), pending_writes.values()
        )
        self.tables.update(zip(pending_writes, written_tables, strict=True))

    def _schedule(self, name: str, write: Callable[[], _Table]) -> None:
        if name in self._waiting or name in self.tables:
            raise ValueError(f"This transaction already writes {name}")
        self._waiting[name] = write

    def _write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> _Table:
        path = self._new_folder(name)
        writer = df.write.options(**_FORMAT_OPTIONS[file_format])
        writer.save(path, file_format, partitionBy=list(partition_by) or None)
        return _Table([path], df.schema.jsonValue(), file_format)

    def _write_buckets(self, name: str, df: DataFrame, buckets: Buckets) -> _Table:
        return _Table(
            buckets.write(df, self._new_folder(name)),
            df.schema.jsonValue(),
            buckets=buckets,
        )

    def _new_folder(self, name: str) -> str:
        return f"{self._warehouse.root}/{name}/{uuid.uuid4().hex}"

    def _rewritten(self, name: str, keys_df: DataFrame, transform: Transform) -> _Table:
        spark = self._warehouse.spark
        table = self._warehouse._require(name)
        target_buckets = Buckets.for_size(keys_df.columns, self._warehouse.size(name))
        if (
            not table.buckets
            or table.buckets.key != target_buckets.key
            or table.buckets.count < target_buckets.count
        ):
            return self._write_buckets(
                name, transform(table.read(spark)), target_buckets
            )
        affected = table.near(keys_df)
        unaffected = table._replace(
            folders=sorted(set(table.folders) - set(affected.folders))
        )
        return self._write_buckets(
            name, transform(affected.read(spark)), table.buckets
        ).added_to(unaffected)
