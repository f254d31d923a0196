"""Exact stream deduplication that handles arbitrarily late and out-of-order duplicates.

``dropDuplicates`` keeps whichever record a task happens to see first, and with a watermark it evicts old
ids. Here the first occurrence *in log order* must be kept, and duplicates arrive days later. Each stream
therefore stores its accepted ids in the narrow ``event_ids`` table and checks every batch against it.

Partitions are consumed at different rates, so the first occurrence can arrive after a duplicate was accepted.
The duplicate is then *retracted* (``withdrawn``), and the job reverts its derived rows in the same commit.
Only then does a batch read ``events``, the table of accepted events with their payloads.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.operators.envelope import LOG_ORDER, POSITION_COLUMNS, deduplicate_events
from lawloom.operators.keyed import semi_join_by_key, anti_join_by_key
from lawloom.sources.scratch import materialize, materialize_counting
from lawloom.sources.warehouse import Transaction
from lawloom.streaming.runner import StreamJob

_DEDUP_KEY = ["event_id"]


@dataclass(frozen=True)
class DedupResult:
    """The events a batch adds and retracts. ``withdraws`` is true if there are any retractions."""

    job: StreamJob
    transaction: Transaction
    new: DataFrame
    withdrawn: DataFrame
    withdraws: bool

    def earlier(self) -> DataFrame:
        """Return the events from previous batches, excluding retracted ones. This reads the full history."""
        return anti_join_by_key(
            self.job.read_like("events", self.new), self.withdrawn, _DEDUP_KEY
        )

    def keep(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        key: Sequence[str] = POSITION_COLUMNS,
    ) -> None:
        """Incrementally maintain ``table`` as ``transform(events)``. ``key`` identifies each row's source event."""
        full_name = self.job.own(table)
        new_rows = transform(self.new)
        if self.withdraws:
            retracted_keys = transform(self.withdrawn).select(*key)
            self.transaction.rewrite(
                full_name,
                retracted_keys,
                lambda df: anti_join_by_key(df, retracted_keys, key).unionByName(
                    new_rows
                ),
            )
        else:
            self.transaction.append(full_name, new_rows)


def admit(job: StreamJob, transaction: Transaction, records: DataFrame) -> DedupResult:
    """Deduplicate a batch against the history and store its new events. Requires ``event_id`` and the log order columns."""
    new_events = deduplicate_events(records)
    retraction_count = 0
    if job.has("event_ids"):
        candidates = materialize(new_events)
        seen_ids = job.read_near("event_ids", candidates.select(*_DEDUP_KEY))
        seen_positions = seen_ids.select(
            *_DEDUP_KEY, F.struct(*LOG_ORDER).alias("holder")
        )
        is_earlier = (F.struct(*LOG_ORDER) < F.col("holder")).alias("comes_first")
        duplicates, retraction_count = materialize_counting(
            candidates.join(seen_positions, _DEDUP_KEY).select(*_DEDUP_KEY, is_earlier),
            F.col("comes_first"),
        )
        new_events = candidates.join(
            duplicates.filter(~F.col("comes_first")), _DEDUP_KEY, "left_anti"
        )

    if retraction_count:
        retracted_ids = duplicates.filter("comes_first").select(*_DEDUP_KEY)
        retracted = semi_join_by_key(
            job.read_near("events", retracted_ids), retracted_ids, _DEDUP_KEY
        )
        dedup = DedupResult(
            job,
            transaction,
            materialize(new_events),
            materialize(retracted),
            withdraws=True,
        )
        dedup.keep("events", lambda events: events, _DEDUP_KEY)
    else:
        new_events = transaction.append_now(job.own("events"), new_events)
        dedup = DedupResult(
            job, transaction, new_events, new_events.limit(0), withdraws=False
        )
    dedup.keep(
        "event_ids",
        lambda events: events.select(*_DEDUP_KEY, *LOG_ORDER).dropna(subset=_DEDUP_KEY),
        _DEDUP_KEY,
    )
    return dedup
