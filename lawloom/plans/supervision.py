"""Run the validate, load and switch tasks as one pipeline, with timing, job tracking and notifications."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.keys import notification_key
from lawloom.functions.times import seconds_between
from lawloom.operators.frames import create_literal_frame
from lawloom.operators.law_upserts import ARTICLE_INGEST_SPEC, LAW_INGEST_SPEC
from lawloom.plans.publishing import (
    MIN_COMPLETENESS_PERCENT,
    REFUSED,
    switch_if_complete,
)
from lawloom.plans.quality import write_quality_report
from lawloom.schemas import BATCH_JOBS, LONG, TIMESTAMP, record
from lawloom.sources.job_ledger import record_jobs
from lawloom.sources.law_store import LawStore
from lawloom.sources.producer import send_notification
from lawloom.sources.topic_log import TopicLog, outgoing_log
from lawloom.sources.warehouse import Warehouse
from lawloom.streaming.standby import MAIN_LOG, load_standby

logger = logging.getLogger(__name__)

_COUNTER_COLUMNS = ("processed_laws", "processed_articles", "error_count")
_OUTCOME_SCHEMA = record(
    "task status severity message",
    **dict.fromkeys(_COUNTER_COLUMNS, LONG),
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
)


class QualityGateError(RuntimeError):
    """Raised when the data fails a quality gate."""


class RunFailedError(RuntimeError):
    """Raised when a supervised task fails, after the failure is recorded and any notification is sent."""


def _validate(store: LawStore, run_id: str, now: datetime) -> tuple[int, int]:
    report = write_quality_report(store.warehouse).first()
    if not report.is_valid:
        raise QualityGateError(
            f"only {report.valid_laws} of {report.total_laws} incoming laws are valid"
        )
    return report.valid_laws, 0


def _load(store: LawStore, run_id: str, now: datetime) -> tuple[int, int]:
    loader = load_standby(store, None, MAIN_LOG, now)
    store.warehouse.remember(f"{run_id}/loaded_env", loader.env)
    return (
        loader.written_keys(LAW_INGEST_SPEC).count(),
        loader.written_keys(ARTICLE_INGEST_SPEC).count(),
    )


def _switch(store: LawStore, run_id: str, now: datetime) -> tuple[int, int]:
    # Count rows first so that nothing can fail after the cutover.
    counts = {row.table_name: row for row in store.row_counts().collect()}
    # The loaded environment may already be active, in which case switching again would undo the cutover.
    is_published = store.warehouse.note(f"{run_id}/loaded_env") == store.active_env
    if not is_published and switch_if_complete(store, run_id, now) == REFUSED:
        raise QualityGateError(
            f"{store.standby_env} has less than {MIN_COMPLETENESS_PERCENT}% of the rows that are served"
        )
    return (
        counts["law_list"][store.active_env],
        counts["law_articles"][store.active_env],
    )


class _Task(NamedTuple):
    """A task's ledger job type and its callable, which returns the law and article counts."""

    job_type: str
    work: Callable[[LawStore, str, datetime], tuple[int, int]]


TASKS = {
    "validate": _Task("VALIDATION", _validate),
    "load": _Task("INCREMENTAL_SYNC", _load),
    "switch": _Task("VALIDATION", _switch),
}


@dataclass(frozen=True)
class _Supervisor:
    store: LawStore
    run_id: str
    notices: TopicLog | None
    now: datetime

    def recorded(self, task: str) -> dict[str, Any]:
        """Return the outcome of the task's latest attempt in this run, or an empty dict if there is none."""
        return self.store.warehouse.note(f"{self.run_id}/{task}", {})

    def complete(self, task: str) -> dict[str, Any]:
        """Run the task unless it already succeeded, then send its notification unless already sent."""
        if self.recorded(task).get("status") != "SUCCESS":
            self._run(task)
        outcome = self.recorded(task)
        idempotency_key = f"{self.run_id}/{task}/announced/{outcome['status']}"
        if self.notices and not self.store.warehouse.note(idempotency_key):
            notification = {
                "title": f"{self.run_id}_{task}",
                "severity": outcome["severity"],
                "text": outcome["message"],
            }
            end_time = datetime.fromisoformat(outcome["end_time"])
            send_notification(
                self.store.warehouse.spark,
                self.notices,
                about=idempotency_key,
                now=end_time,
                **notification,
            )
            self.store.warehouse.remember(idempotency_key, True)
        return outcome

    def _run(self, task: str) -> None:
        start = _utc_now()
        running_state = {
            "task": task,
            "status": "RUNNING",
            "start_time": start.isoformat(),
        }
        self._record(running_state)
        try:
            law_count, article_count = TASKS[task].work(
                self.store, self.run_id, self.now
            )
        except Exception as error:
            logger.error(
                "Task %s failed", task, exc_info=not isinstance(error, QualityGateError)
            )
            end, counts = _utc_now(), (0, 0, 1)
            reason = str(error).strip().partition("\n")[0] or type(error).__name__
            message = f"Task {task} failed: {reason}"
            result = {
                "status": "FAILED",
                "severity": "error",
                "message": message,
                "error_details": reason,
            }
        else:
            end, counts = _utc_now(), (law_count, article_count, 0)
            seconds = (end - start).total_seconds()
            message = f"Task {task} handled {law_count} laws and {article_count} articles in {seconds:.1f} s"
            result = {"status": "SUCCESS", "severity": "info", "message": message}
        self._record(
            running_state
            | result
            | dict(zip(_COUNTER_COLUMNS, counts, strict=True))
            | {"end_time": end.isoformat()}
        )

    def _record(self, outcome: dict[str, Any]) -> None:
        warehouse = self.store.warehouse
        task = outcome["task"]
        job = {
            "job_id": f"{self.run_id}_{task}",
            "job_type": TASKS[task].job_type,
            "created_at": outcome["start_time"],
        }
        with warehouse.transaction() as transaction:
            record_jobs(
                warehouse,
                transaction,
                create_literal_frame(warehouse.spark, [outcome | job], BATCH_JOBS),
            )
            transaction.notes[f"{self.run_id}/{task}"] = outcome


def supervised_publish_run(
    spark: SparkSession,
    data_dir: str,
    *,
    task: str | None = None,
    run_id: str | None = None,
    notify: bool = True,
    raise_on_failure: bool = False,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Validate the incoming laws, load the standby and switch to it, or run only the given ``task``.

    Each task is recorded in the job ledger with its wall-clock start and end times, and its outcome is sent
    to the notification topic of ``log``. A failed quality gate or an error skips the downstream tasks, leaving
    the active environment unchanged. Rerunning the same ``run_id`` (one per day by default) retries only the
    tasks that have not succeeded. Returns one row per task.
    """
    if task is not None and task not in TASKS:
        raise ValueError(f"Unknown task {task}; the tasks are {list(TASKS)}")
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    notification_log = (log or outgoing_log(store.warehouse)) if notify else None
    supervisor = _Supervisor(
        store, run_id or f"publish_{now:%Y%m%d}", notification_log, now
    )

    outcomes, failure_message = [], None
    for name in TASKS:
        if task in (None, name):
            outcomes.append(
                {"task": name, "status": "SKIPPED"}
                if failure_message
                else supervisor.complete(name)
            )
        if not failure_message and supervisor.recorded(name).get("status") == "FAILED":
            failure_message = supervisor.recorded(name)["message"]
    if raise_on_failure and outcomes[-1]["status"] != "SUCCESS":
        raise RunFailedError(failure_message)

    msg_key = F.when(F.col("severity").isNotNull(), notification_key("severity")).alias(
        "msg_key"
    )
    timing_columns = (
        "start_time",
        "end_time",
        seconds_between("start_time", "end_time").alias("duration_seconds"),
    )
    outcomes_df = create_literal_frame(spark, outcomes, _OUTCOME_SCHEMA)
    return outcomes_df.select(
        "task",
        "status",
        *_COUNTER_COLUMNS,
        "severity",
        msg_key,
        *timing_columns,
        "message",
    )


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
