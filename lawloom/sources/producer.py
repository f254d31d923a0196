"""Producers that send a job's messages, with or without batch status events."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lawloom.operators.frames import create_literal_frame
from lawloom.operators.job_status import build_status_messages
from lawloom.operators.notifications import build_notification_messages
from lawloom.schemas import LONG, TIMESTAMP, record
from lawloom.sources.scratch import materialize
from lawloom.sources.topic_log import MESSAGE_COLUMNS, TopicLog
from lawloom.topics import (
    BATCH_COMPLETED,
    BATCH_FAILED,
    BATCH_STARTED,
    NOTIFICATION_TOPIC,
    STATUS_TOPIC,
)

logger = logging.getLogger(__name__)

_STATUS_SCHEMA = record(
    "job_id job_type event_type",
    event_time=TIMESTAMP,
    processed_count=LONG,
    error_count=LONG,
)
_NOTIFICATION_SCHEMA = record(
    "origin origin_id job_name severity detail", raised_at=TIMESTAMP
)


class IncompleteSendError(RuntimeError):
    """Raised when fewer messages than expected were written to the log."""


class SendHook:
    """Delivery callbacks for a job's messages, passed as a DataFrame with one row per message."""

    def on_success(self, messages_df: DataFrame) -> None:
        """Called after all messages have been written to the log."""

    def on_failure(self, messages_df: DataFrame, error: Exception) -> None:
        """Called when a send fails. The messages may not have been delivered and are resent when the job is retried."""


@dataclass(frozen=True)
class BatchProducer:
    """Sends a job's messages under a single correlation id."""

    log: TopicLog
    job_id: str
    job_type: str
    correlation_id: str
    now: datetime
    hooks: Sequence[SendHook] = ()

    def send(self, messages_df: DataFrame, expected_count: int) -> None:
        """Send BATCH_STARTED, the messages, then BATCH_COMPLETED. On failure, send BATCH_FAILED and re-raise."""
        self._announce(messages_df, BATCH_STARTED, 0, 0)
        sent_count = 0
        try:
            sent_count = self.log.send(messages_df, self.now)
            if sent_count < expected_count:
                raise IncompleteSendError(
                    f"{self.job_id} sent {sent_count} of {expected_count} messages"
                )
        except Exception as error:
            for hook in self.hooks:
                hook.on_failure(messages_df, error)
            self._announce(
                messages_df, BATCH_FAILED, sent_count, expected_count - sent_count
            )
            raise
        self._announce(messages_df, BATCH_COMPLETED, sent_count, 0)
        for hook in self.hooks:
            hook.on_success(messages_df)

    def _announce(
        self,
        messages_df: DataFrame,
        event_type: str,
        processed_count: int,
        error_count: int,
    ) -> None:
        status = {
            "job_id": self.job_id,
            "job_type": self.job_type,
            "event_type": event_type,
            "event_time": self.now,
            "processed_count": processed_count,
            "error_count": error_count,
        }
        status_df = create_literal_frame(
            messages_df.sparkSession, [status], _STATUS_SCHEMA
        )
        self.log.send(
            build_status_messages(status_df, self.correlation_id),
            self.now,
            [STATUS_TOPIC],
        )
        logger.info(
            "%s: %s with %d messages sent and %d failed",
            self.job_id,
            event_type,
            processed_count,
            error_count,
        )


def send_and_return(
    log: TopicLog, messages_df: DataFrame, columns: Sequence[str], now: datetime
) -> DataFrame:
    """Materialize the messages, send them without status events, and return the selected ``columns``."""
    materialized_df = materialize(
        messages_df.select(*dict.fromkeys([*columns, *MESSAGE_COLUMNS]))
    )
    log.send(materialized_df, now)
    return materialized_df.select(*columns)


def send_notification(
    spark: SparkSession,
    log: TopicLog,
    *,
    about: str,
    title: str,
    severity: str,
    text: str,
    now: datetime,
) -> None:
    """Send one notification. Notifications with the same ``about`` and ``severity`` are treated as duplicates."""
    notification = {
        "origin": severity,
        "origin_id": about,
        "job_name": title,
        "severity": severity,
        "detail": text,
    }
    notification_df = create_literal_frame(
        spark, [notification | {"raised_at": now}], _NOTIFICATION_SCHEMA
    )
    log.send(build_notification_messages(notification_df), now, [NOTIFICATION_TOPIC])
