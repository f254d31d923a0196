"""Streaming interval join between law events and their content events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.functions.text import is_non_empty
from lawloom.functions.times import epoch_hour, decimal_seconds_between, seconds_between
from lawloom.operators.block_join import join_in_blocks
from lawloom.operators.envelope import EVENT_ORDER, decode_valid_records
from lawloom.operators.frames import union_all
from lawloom.sources.scratch import materialize
from lawloom.sources.topic_log import TopicLog, incoming_log
from lawloom.sources.warehouse import Transaction, Warehouse
from lawloom.streaming.history import admit
from lawloom.streaming.runner import StreamJob
from lawloom.topics import CONTENT_TOPIC, LAW_TOPIC

_TOPICS = {"law": LAW_TOPIC, "content": CONTENT_TOPIC}
_JOIN_KEY = ["correlation_id", "law_id"]


def law_content_match_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    hours: int = 1,
) -> DataFrame:
    """Join each law event to the content events of the same law and run within ``hours`` before or after it.

    A law event with no match yet gets one row with null content columns. A watermarked stream-stream
    join would drop late events and delay the most recent ones, so each batch is instead joined with
    the accepted events that share its join keys, and adds only the new matches.
    """
    job = StreamJob(Warehouse.for_job(spark, data_dir, out_dir), "law-text-matches")

    def process_batch(batch: DataFrame, transaction: Transaction) -> None:
        dedup = admit(job, transaction, batch)
        new_events = dedup.new
        retracted = dedup.withdrawn
        prior_events = dedup.new.limit(0)
        if job.has("events"):
            related_events = job.read_near("events", new_events.select(*_JOIN_KEY))
            prior_events = materialize(
                related_events.join(retracted, "event_id", "left_anti")
            )
        new_law_matches = _join_within_window(
            _select_join_side(new_events, "law"),
            _select_join_side(new_events.unionByName(prior_events), "content"),
            hours,
        )
        new_matches = new_law_matches.unionByName(
            _join_within_window(
                _select_join_side(prior_events, "law"),
                _select_join_side(new_events, "content"),
                hours,
            )
        )

        def update_matches(existing: DataFrame) -> DataFrame:
            for side in _TOPICS:
                existing = existing.join(
                    _select_join_side(retracted, side),
                    [f"{side}_partition", f"{side}_offset"],
                    "left_anti",
                )
            return new_matches.unionByName(existing)

        if dedup.withdraws:
            transaction.rewrite(
                job.own("matches"), retracted.select(*_JOIN_KEY), update_matches
            )
        else:
            transaction.append(job.own("matches"), new_matches)

    records = decode_valid_records(
        (log or incoming_log(job.warehouse)).stream(list(_TOPICS.values()))
    )
    job.drain(
        records.select("event_id", *EVENT_ORDER, "correlation_id", "data.law_id"),
        process_batch,
    )

    matches = job.read("matches")
    law_event_key = ["law_partition", "law_offset"]
    unmatched = _select_join_side(job.read("events"), "law").join(
        matches.select(*law_event_key).distinct(), law_event_key, "left_anti"
    )
    return union_all([matches, unmatched])


def _select_join_side(events: DataFrame, side: str) -> DataFrame:
    is_joinable = (
        (F.col("topic") == _TOPICS[side])
        & F.col("correlation_id").isNotNull()
        & is_non_empty("law_id")
    )
    return events.filter(is_joinable).select(
        *_JOIN_KEY,
        F.col("partition_no").alias(f"{side}_partition"),
        F.col("offset_no").alias(f"{side}_offset"),
        F.col("event_time").alias(f"{side}_time"),
    )


def _join_within_window(laws: DataFrame, contents: DataFrame, hours: int) -> DataFrame:
    """Join events at most ``hours`` apart, adding a time bucket to the join key to avoid comparing distant events.

    A bucket is as wide as a law event's window, so each window overlaps exactly two buckets.
    """
    buckets = (
        F.floor((epoch_hour("law_time") + shift) / (2 * hours))
        for shift in (-hours, hours)
    )
    candidates = join_in_blocks(
        laws.withColumn("slot", F.explode(F.array(*buckets))),
        contents.withColumn("slot", F.floor(epoch_hour("content_time") / (2 * hours))),
        [*_JOIN_KEY, "slot"],
    )
    return candidates.filter(
        F.abs(decimal_seconds_between("law_time", "content_time")) <= hours * 3600
    ).select(
        "law_partition",
        "law_offset",
        "content_partition",
        "content_offset",
        *_JOIN_KEY,
        "law_time",
        "content_time",
        seconds_between("law_time", "content_time").alias("delay_seconds"),
    )
