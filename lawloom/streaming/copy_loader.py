"""Consumer that loads the data topics into one replica of the law store.

The consumer tracks the sort order of the first and last write for every key it has written. That is
enough to decide whether a late event still applies, so a batch reads only its own payloads. A row is
rebuilt from the event history only when its key's first or last write is retracted.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.concurrency import map_concurrently
from lawloom.functions.columns import alias_columns
from lawloom.operators.envelope import (
    EVENT_ORDER,
    LOG_ORDER,
    PARTITION_COLUMNS,
    decode,
    payload_error_reason,
)
from lawloom.operators.frames import union_all
from lawloom.operators.keyed import semi_join_by_key, join_by_key, anti_join_by_key
from lawloom.operators.law_upserts import INGEST_SPECS, TableIngestSpec
from lawloom.schemas import merge_schemas, record
from lawloom.sources.law_store import LawStore
from lawloom.sources.offsets import save_progress
from lawloom.sources.scratch import materialize
from lawloom.sources.topic_log import TopicLog
from lawloom.sources.warehouse import Transaction
from lawloom.streaming.history import DedupResult, admit
from lawloom.streaming.intake import write_dead_letters, with_failures
from lawloom.streaming.runner import StreamJob
from lawloom.topics import DATA_TOPICS

DATA_PAYLOAD = merge_schemas(*(spec.payload for spec in INGEST_SPECS))


class ReplicaLoader:
    """Consumer for one replica of the store.

    Each replica's consumer tracks its own progress, so the replica that becomes the standby after a
    switchover catches up on the events that only the other replica has processed.

    Events from a daily run share a timestamp; ``by_feed_position`` breaks ties using the ``feed_seq``
    in their payloads. A ``monitored`` consumer commits its offsets under its replica's consumer group.
    """

    def __init__(
        self,
        store: LawStore,
        env: str,
        name: str,
        *,
        by_feed_position: bool = False,
        monitored: bool = False,
    ) -> None:
        self._store = store
        self._monitored = monitored
        self._payload = DATA_PAYLOAD
        self._order = EVENT_ORDER
        if by_feed_position:
            self._payload = merge_schemas(DATA_PAYLOAD, record("feed_seq"))
            self._order = (
                "event_time",
                F.col("data.feed_seq").try_cast("long").alias("feed_seq"),
                *LOG_ORDER,
            )
        self.env, self.group = env, env.lower()
        self.job = StreamJob(store.warehouse, f"{name}-to-{self.group}")

    def load(
        self,
        log: TopicLog,
        now: datetime,
        select: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Load the backlog, optionally filtered by ``select``. Each batch's writes are committed atomically."""

        def process_batch(batch: DataFrame, transaction: Transaction) -> None:
            transaction.notes[self.job.own("started_at_version")] = (
                self._started_at_version
            )
            records = select(batch) if select else batch
            dedup = admit(
                self.job,
                transaction,
                with_failures(decode(records, self._payload), payload_error_reason()),
            )
            write_dead_letters(dedup, self.group, now)
            if self._monitored:
                self._keep_progress(records, dedup)
            changed_topics = (
                dedup.new.unionByName(dedup.withdrawn)
                .agg(F.collect_set("topic"))
                .first()[0]
            )
            specs = [spec for spec in INGEST_SPECS if spec.topic in changed_topics]
            map_concurrently(
                batch.sparkSession, lambda spec: self._merge(spec, dedup, now), specs
            )

        self.job.drain(log.stream(DATA_TOPICS), process_batch)

    def written_keys(self, spec: TableIngestSpec) -> DataFrame:
        """Return the distinct keys this consumer has written to one table."""
        return self.job.read_like(
            _write_ranges_table(spec), self._store.copy(spec.table, self.env)
        ).select(*spec.key)

    def written(self, spec: TableIngestSpec) -> DataFrame:
        """Return the stored rows for the keys this consumer has written, with an ``action`` column."""
        initial_keys = (
            self._copy_at(spec, self._started_at_version).select(*spec.key).distinct()
        )
        actions = join_by_key(
            self.written_keys(spec),
            initial_keys.withColumn("action", F.lit("updated")),
            spec.key,
        )
        stored = self._store.copy(spec.table, self.env)
        return join_by_key(
            stored, actions.fillna({"action": "inserted"}), spec.key, "inner"
        )

    @property
    def _started_at_version(self) -> int:
        warehouse = self._store.warehouse
        return warehouse.note(self.job.own("started_at_version"), warehouse.version)

    def _copy_at(self, spec: TableIngestSpec, version: int) -> DataFrame:
        return LawStore(self._store.warehouse.at(version)).copy(spec.table, self.env)

    def _baseline(self, spec: TableIngestSpec) -> DataFrame:
        """Return the table as of the last write by another job. Retractions never roll back past this snapshot."""
        return self._copy_at(
            spec, self._store.last_foreign_version(spec.table, self.env, self.job.name)
        )

    def _keep_progress(self, records: DataFrame, dedup: DedupResult) -> None:
        read_counts = records.select(
            *PARTITION_COLUMNS,
            *alias_columns(records_read=F.lit(1), next_offset=F.col("offset_no") + 1),
        )
        loaded_deltas = (
            events.filter(F.col("failure").isNull()).select(
                *PARTITION_COLUMNS, F.lit(delta).alias("events_loaded")
            )
            for events, delta in ((dedup.new, 1), (dedup.withdrawn, -1))
        )
        progress = union_all([read_counts, *loaded_deltas])
        save_progress(
            self._store.warehouse,
            dedup.transaction,
            self.group,
            self.job.name,
            progress,
        )

    def _merge(self, spec: TableIngestSpec, dedup: DedupResult, now: datetime) -> None:
        """Merge a batch into one table. A write is upserted only if it sorts after its key's last applied write."""
        writes, retracted = (
            spec.writes(events, self._order) for events in (dedup.new, dedup.withdrawn)
        )
        affected_keys = writes.unionByName(retracted).select(*spec.key).distinct()
        write_ranges = _merge_write_ranges(spec, writes).limit(0)
        if has_history := self.job.has(_write_ranges_table(spec)):
            affected_keys = materialize(affected_keys)
            write_ranges = materialize(
                self.job.read_near(_write_ranges_table(spec), affected_keys)
            )

        replay_keys = affected_keys.limit(0)
        if dedup.withdraws:
            retracted_bounds = join_by_key(retracted, write_ranges, spec.key).filter(
                "write_order = first OR write_order = last"
            )
            replay_keys = materialize(retracted_bounds.select(*spec.key).distinct())
            replayed = semi_join_by_key(
                spec.writes(dedup.earlier(), self._order), replay_keys, spec.key
            )
            writes, write_ranges = writes.unionByName(
                materialize(replayed)
            ), anti_join_by_key(write_ranges, replay_keys, spec.key)
        writes_with_ranges = join_by_key(writes, write_ranges, spec.key)

        def upsert_rows(existing: DataFrame) -> DataFrame:
            if dedup.withdraws:
                restored = semi_join_by_key(self._baseline(spec), replay_keys, spec.key)
                existing = anti_join_by_key(
                    existing, replay_keys, spec.key
                ).unionByName(restored)
            if has_history and spec.insert_only:
                existing = self._backdated(
                    spec, existing, writes_with_ranges.filter("write_order < first")
                )
            newer_writes = writes_with_ranges.filter(
                "last IS NULL OR write_order > last"
            ).drop("first", "last")
            return spec.upsert(
                existing, newer_writes, now, self._store.highest_id(spec.table)
            )

        def update_ranges(existing_ranges: DataFrame) -> DataFrame:
            return _merge_write_ranges(
                spec, writes, anti_join_by_key(existing_ranges, replay_keys, spec.key)
            )

        self._store.change_copy(
            dedup.transaction,
            spec.table,
            self.env,
            self.job.name,
            affected_keys,
            upsert_rows,
        )
        dedup.transaction.rewrite(
            self.job.own(_write_ranges_table(spec)),
            affected_keys,
            update_ranges,
            initial=write_ranges.limit(0),
        )

    def _backdated(
        self, spec: TableIngestSpec, existing: DataFrame, earlier_writes: DataFrame
    ) -> DataFrame:
        """Correct the insert-only columns of rows this consumer inserted when a late-arriving write sorts first."""
        first_writes = earlier_writes.groupBy(*spec.key).agg(
            F.min_by(F.struct(*spec.insert_only), "write_order").alias("first")
        )
        joined = join_by_key(
            existing,
            anti_join_by_key(first_writes, self._baseline(spec), spec.key),
            spec.key,
        )
        first = F.col("first")
        values = {
            name: F.when(first.isNull(), F.col(name)).otherwise(first[name])
            for name in spec.insert_only
        }
        return joined.withColumns(values).drop("first")


def _write_ranges_table(spec: TableIngestSpec) -> str:
    return f"write_spans/{spec.table}"


def _merge_write_ranges(
    spec: TableIngestSpec, writes: DataFrame, *existing_ranges: DataFrame
) -> DataFrame:
    """Return the ``first`` and ``last`` write order per key across ``writes`` and ``existing_ranges``."""
    new_ranges = writes.select(
        *spec.key, *alias_columns(first="write_order", last="write_order")
    )
    return (
        union_all([new_ranges, *existing_ranges])
        .groupBy(*spec.key)
        .agg(*alias_columns(first=F.min("first"), last=F.max("last")))
    )
