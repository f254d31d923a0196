"""Test cases that pair each job with the reference SQL for its expected result."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from lawloom.streaming import (
    consumer,
    consumer_sql,
    document_changes,
    document_changes_sql,
    intake,
    intake_sql,
    matching,
    matching_sql,
    standby,
    standby_sql,
    views,
    views_sql,
)


class JobCase(NamedTuple):
    """A job and its reference SQL. ``unstated`` lists columns that the SQL omits and other tests cover."""

    job: Callable[..., DataFrame]
    sql: str
    unstated: Sequence[str] = ()

    def __str__(self) -> str:
        return self.job.__name__


STREAM_CASES = [
    JobCase(consumer.consumer_stop_and_resume, consumer_sql.CONSUMER_COUNTERS),
    JobCase(
        document_changes.document_change_stream, document_changes_sql.REQUEST_OUTCOMES
    ),
    JobCase(intake.dead_letter_stream, intake_sql.DEAD_LETTERS),
    JobCase(intake.event_dedup_stream, intake_sql.DISTINCT_EVENTS),
    JobCase(intake.topic_archive_stream, intake_sql.ARCHIVE_SUMMARY),
    JobCase(matching.law_content_match_stream, matching_sql.LAW_CONTENT_MATCHES),
    JobCase(standby.consume_to_standby, standby_sql.WRITTEN_KEYS),
    JobCase(standby.consumer_group_catch_up, standby_sql.CAUGHT_UP_GROUPS),
    JobCase(views.hourly_event_counts_stream, views_sql.HOURLY_EVENT_COUNTS),
    JobCase(views.job_state_stream, views_sql.JOB_STATES),
    JobCase(views.law_cdc_apply_stream, views_sql.LAW_REPLICA),
    JobCase(views.notification_dispatch_stream, views_sql.ALERT_OUTBOX),
]
