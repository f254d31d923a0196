"""Message log maintenance: retention, compaction and migration to new partition counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns, or_default, lookup_value
from lawloom.functions.keys import partition_for_key
from lawloom.functions.text import utf8_size
from lawloom.functions.times import decimal_seconds_between, timestamp_literal
from lawloom.operators.envelope import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    filter_by_topics,
)
from lawloom.operators.keyed import (
    semi_join_by_key,
    anti_join_by_key,
    bloom_filter_by_key,
)
from lawloom.operators.ordering import with_row_number
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import CountMismatchError, Warehouse
from lawloom.topics import DATA_TOPICS, PARTITION_COUNTS, SUCCESSOR_SUFFIX

_RETAINED_LOG_TABLE = "retained_log"
_EXPIRED_POSITIONS_TABLE = "expired_positions"


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Write unexpired records to ``retained_log`` and return record counts and freed bytes per partition.

    Records expire only in partitions with the 'delete' cleanup policy and a non-negative retention. The
    directory that producers append to is not modified, so its consumers miss no records. Subsequent runs
    process the retained records plus any new ones, and rewrite only the day partitions with expired records.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    new_records = _find_unprocessed_records(warehouse).withColumn(
        "day", F.col("produced_at").cast("date")
    )
    retained = (
        warehouse.read(_RETAINED_LOG_TABLE)
        if warehouse.has(_RETAINED_LOG_TABLE)
        else new_records.limit(0)
    )
    has_retention_limit = (F.col("cleanup_policy") == "delete") & (
        F.col("retention_ms") >= 0
    )
    retention_limits = warehouse.read("topic_partitions").filter(has_retention_limit)
    is_expired = or_default(
        decimal_seconds_between("produced_at", timestamp_literal(now)) * 1000
        > F.col("retention_ms"),
        False,
    )

    def build_candidates(existing: DataFrame) -> DataFrame:
        return existing.unionByName(new_records).join(
            retention_limits, PARTITION_COLUMNS, "left"
        )

    def apply_retention(existing: DataFrame) -> DataFrame:
        return (
            build_candidates(existing).filter(~is_expired).select(*new_records.columns)
        )

    candidates = build_candidates(retained)
    affected_days = (
        retained.join(retention_limits, PARTITION_COLUMNS)
        .filter(is_expired)
        .select("topic", "day")
    )
    with warehouse.transaction() as transaction:
        transaction.rewrite(
            _RETAINED_LOG_TABLE,
            affected_days,
            apply_retention,
            initial=retained,
            sized_like="topic_log",
        )
        transaction.append(
            _EXPIRED_POSITIONS_TABLE,
            candidates.filter(is_expired).select(*POSITION_COLUMNS),
        )

    remaining = warehouse.read(_RETAINED_LOG_TABLE)
    retained_stats = remaining.groupBy(*PARTITION_COLUMNS).agg(
        *alias_columns(kept_records=F.count("*"), first_kept_offset=F.min("offset_no"))
    )
    expired_stats = (
        candidates.filter(is_expired)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            *alias_columns(
                expired_records=F.count("*"), freed_bytes=F.sum(utf8_size("msg_value"))
            )
        )
    )
    metric_columns = ["kept_records", "expired_records", "freed_bytes"]
    return (
        retained_stats.join(expired_stats, PARTITION_COLUMNS, "full")
        .select(*PARTITION_COLUMNS, *metric_columns, "first_kept_offset")
        .fillna(0, metric_columns)
    )


def topic_compaction(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the latest record per key in each partition with the 'compact' policy to ``compacted_log``.

    Keys whose latest record is a tombstone are dropped, as are records with a null key.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    partitions_to_compact = warehouse.read("topic_partitions").filter(
        F.col("cleanup_policy") == "compact"
    )
    keyed_records = (
        warehouse.read("topic_log")
        .filter(F.col("msg_key").isNotNull())
        .join(partitions_to_compact, PARTITION_COLUMNS, "left_semi")
    )
    latest_record = F.max_by(
        F.struct("offset_no", "produced_at", "msg_value"), "offset_no"
    )
    latest_per_key = keyed_records.groupBy(*PARTITION_COLUMNS, "msg_key").agg(
        *alias_columns(last=latest_record, superseded=F.count("*") - 1)
    )
    compacted = latest_per_key.select(
        *PARTITION_COLUMNS, "msg_key", "last.*", "superseded"
    ).filter(F.col("msg_value").isNotNull())
    return warehouse.save("compacted_log", compacted)


def topic_migration(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Copy the data topics to successor topics, repartitioning by key with the current partition counts.

    ``migrated_log`` is committed only if the record counts match for every topic. Returns each record's
    old and new position so that consumers can translate their offsets.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    source_log = filter_by_topics(warehouse.read("topic_log"), DATA_TOPICS)
    target_columns = ["new_topic", "new_partition"]
    reassigned = source_log.withColumns(
        {
            "new_topic": F.concat("topic", F.lit(SUCCESSOR_SUFFIX)),
            "new_partition": partition_for_key(
                "msg_key", lookup_value("topic", PARTITION_COUNTS)
            ),
        }
    )
    numbered = with_row_number(
        reassigned,
        "new_offset",
        ["produced_at", "partition_no", "offset_no"],
        target_columns,
    )
    with warehouse.transaction() as transaction:
        migrated = numbered.withColumn("new_offset", F.col("new_offset") - 1)
        transaction.replace("migrated_log", migrated, partition_by=target_columns)
        target_log = transaction.read("migrated_log")
        source_counts, target_counts = (
            dict(log.groupBy("topic").count().collect())
            for log in (source_log, target_log)
        )
        if source_counts != target_counts:
            raise CountMismatchError(
                f"The old topics hold {source_counts} records, but the new ones {target_counts}"
            )
    return target_log.select(
        *POSITION_COLUMNS, "msg_key", *target_columns, "new_offset"
    )


def _find_unprocessed_records(warehouse: Warehouse) -> DataFrame:
    """Return records that no previous retention run has retained or expired, matching on log position only."""
    log = warehouse.read("topic_log")
    if not warehouse.has(_RETAINED_LOG_TABLE):
        return log
    processed_positions = (
        warehouse.read(_RETAINED_LOG_TABLE)
        .select(*POSITION_COLUMNS)
        .unionByName(warehouse.read(_EXPIRED_POSITIONS_TABLE))
    )
    new_positions = materialize(
        anti_join_by_key(
            log.select(*POSITION_COLUMNS), processed_positions, POSITION_COLUMNS
        )
    )
    return semi_join_by_key(
        bloom_filter_by_key(log, new_positions, POSITION_COLUMNS),
        new_positions,
        POSITION_COLUMNS,
    )
