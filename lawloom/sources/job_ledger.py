"""The job ledger: the ``batch_jobs`` input table, merged on read with this library's entries, which take precedence.

Entries are append-only, so the cost of recording a job does not depend on the ledger's size, and jobs
that external writers later add to ``batch_jobs`` remain visible.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.operators.frames import conform_to_schema, create_literal_frame
from lawloom.operators.job_status import FINAL_STATUSES, merge_sync_status
from lawloom.operators.keyed import last_per_key, upsert_by_key
from lawloom.schemas import BATCH_JOBS
from lawloom.sources.warehouse import Transaction, Warehouse

_ENTRIES_TABLE = "batch_job_entries"


def read_ledger(warehouse: Warehouse, missing_ok: bool = False) -> DataFrame:
    """Return one row per job with its latest state."""
    if not warehouse.has(_ENTRIES_TABLE):
        return (
            warehouse.read_or_empty("batch_jobs")
            if missing_ok
            else warehouse.read("batch_jobs")
        )
    latest = last_per_key(
        warehouse.read(_ENTRIES_TABLE), ["job_id"], ["entry_no"]
    ).drop("entry_no")
    return upsert_by_key(warehouse.read_or_empty("batch_jobs"), latest, ["job_id"])


def record_jobs(
    warehouse: Warehouse, transaction: Transaction, jobs: DataFrame
) -> None:
    """Append each row to the ledger as its job's latest state. Expects one row per job."""
    entry_no = F.lit(0).cast("long")
    if warehouse.has(_ENTRIES_TABLE):
        entry_no = F.coalesce(
            warehouse.read(_ENTRIES_TABLE).agg(F.max("entry_no") + 1).scalar(), entry_no
        )
    transaction.append(
        _ENTRIES_TABLE,
        conform_to_schema(jobs, BATCH_JOBS).withColumn("entry_no", entry_no),
    )


@dataclass
class SyncRun:
    """State of a running sync job. The job updates the counters and writes its tables through ``transaction``."""

    job_id: str
    transaction: Transaction | None = None
    processed_laws: int = 0
    processed_articles: int = 0
    error_count: int = 0


@contextmanager
def recorded_sync(
    warehouse: Warehouse, job_type: str, now: datetime
) -> Iterator[SyncRun]:
    """Record a job as PENDING, then as SUCCESS or FAILED when the block exits.

    The start time is ``now`` and the duration is the elapsed time of the block and its writes. The SUCCESS
    status is committed atomically with those writes and the new sync date, so the date never advances past
    the data. A retry with the same ``now`` reuses the job id.
    """
    run = SyncRun(f"{job_type}_{now:%Y%m%d_%H%M%S}")
    timer_start = time.monotonic()

    def record_status(
        transaction: Transaction, status: str, **overrides: object
    ) -> None:
        is_final = status in FINAL_STATUSES
        row = {
            "job_id": run.job_id,
            "job_type": job_type,
            "status": status,
            "start_time": now,
            "end_time": (
                now + timedelta(seconds=time.monotonic() - timer_start)
                if is_final
                else None
            ),
            "processed_laws": run.processed_laws,
            "processed_articles": run.processed_articles,
            "error_count": run.error_count,
            "created_at": now,
        }
        job = create_literal_frame(warehouse.spark, [row | overrides], BATCH_JOBS)
        record_jobs(warehouse, transaction, job)
        if is_final:
            # This attempt supersedes any earlier attempt of the same job, even one with a later end time.
            latest_at = F.when(F.col("latest_job_id") != run.job_id, F.col("latest_at"))
            existing_status = warehouse.read_or_empty("sync_status").withColumn(
                "latest_at", latest_at
            )
            transaction.replace("sync_status", merge_sync_status(existing_status, job))

    with warehouse.transaction() as start_transaction:
        record_status(start_transaction, "PENDING")
    try:
        with warehouse.transaction() as run.transaction:
            yield run
            run.transaction.flush()
            record_status(run.transaction, "SUCCESS", last_sync_date=now.date())
    except Exception as error:
        with warehouse.transaction() as failure_transaction:
            record_status(
                failure_transaction,
                "FAILED",
                error_count=max(run.error_count, 1),
                error_details=str(error),
            )
        raise
