"""The message log, backed by either Kafka or a directory of Parquet files.

Both backends return records with the ``topic_log`` schema. Both accept *messages*: rows with ``topic``,
``msg_key``, ``msg_value``, a ``subject`` such as the related law or job, and ``send_order``, any unique
sortable value. Messages with the same key and subject are appended in that order.
Delivery is at-least-once; consumers deduplicate by event id.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lawloom.functions.columns import alias_columns, or_default, lookup_value
from lawloom.functions.keys import partition_for_key
from lawloom.functions.times import timestamp_literal
from lawloom.operators.envelope import PARTITION_COLUMNS, filter_by_topics
from lawloom.operators.ordering import with_row_number
from lawloom.schemas import TOPIC_LOG
from lawloom.sources.files import SharedPath
from lawloom.sources.warehouse import Warehouse
from lawloom.topics import DEFAULT_PARTITION_COUNT, PARTITION_COUNTS

MESSAGE_COLUMNS = ("topic", "msg_key", "msg_value", "subject", "send_order")


class TopicLog(Protocol):
    """The interface that jobs use to read from and write to a message log."""

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the records currently in the given topics, or in all topics by default."""

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Stream the given topics, or all topics by default, from the earliest offset."""

    def send(
        self, messages_df: DataFrame, now: datetime, topics: Sequence[str] | None = None
    ) -> int:
        """Append the messages and return the number written. ``topics`` is an optimization hint listing all their topics."""


def stream_files(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None
) -> DataFrame:
    """Stream a Parquet table, which may be a growing directory or a single file."""
    if SharedPath(spark, path).is_file():
        # The file stream source only accepts directories and glob patterns.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    rate_limits = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**rate_limits).parquet(path)


@dataclass(frozen=True)
class FolderLog:
    """A log backed by a Parquet table. Concurrent producers are not supported."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return filter_by_topics(
            self.spark.read.schema(TOPIC_LOG).parquet(self.path), topics
        )

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        return filter_by_topics(
            stream_files(self.spark, self.path, TOPIC_LOG, self.files_per_batch), topics
        )

    def send(
        self, messages_df: DataFrame, now: datetime, topics: Sequence[str] | None = None
    ) -> int:
        """Append each message to its key's partition at the next available offset."""
        partition_count = lookup_value(
            "topic", PARTITION_COUNTS, DEFAULT_PARTITION_COUNT
        )
        partitioned_df = messages_df.select(
            *MESSAGE_COLUMNS,
            partition_for_key("msg_key", partition_count).alias("partition_no"),
        )
        records_df = with_row_number(
            partitioned_df, "row_no", ["send_order"], PARTITION_COLUMNS
        ).withColumns(
            {
                "offset_no": self._last_offset(topics) + F.col("row_no"),
                "produced_at": timestamp_literal(now),
            }
        )
        observation = Observation()
        records_df.select(*TOPIC_LOG.names).observe(
            observation, F.count("*").alias("rows")
        ).write.parquet(self.path, "append")
        return observation.get["rows"]

    def _last_offset(self, topics: Sequence[str] | None) -> Column:
        """Look up the highest offset of each row's partition in a per-partition map, defaulting to -1."""
        if not SharedPath(self.spark, self.path).exists():
            return F.lit(-1)
        partition_key = F.struct(*PARTITION_COLUMNS)
        last_offsets_df = (
            self.read(topics)
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.max("offset_no").alias("last_offset"))
        )
        offset_map = last_offsets_df.agg(
            F.map_from_entries(F.collect_list(F.struct(partition_key, "last_offset")))
        ).scalar()
        return or_default(F.try_element_at(offset_map, partition_key), -1)


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by Kafka. The session requires the ``spark-sql-kafka`` package."""

    spark: SparkSession
    bootstrap_servers: str
    records_per_batch: int | None = None
    client_options: dict[str, str] = field(default_factory=dict)

    def source_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        subscription = (
            {"subscribePattern": "(?!__).*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        rate_limits = (
            {"maxOffsetsPerTrigger": str(self.records_per_batch)}
            if self.records_per_batch
            else {}
        )
        consumer_options = self._client({"isolation.level": "read_committed"})
        return {
            "startingOffsets": "earliest",
            **subscription,
            **rate_limits,
            **consumer_options,
        }

    def sink_options(self) -> dict[str, str]:
        return self._client(
            {"acks": "all", "enable.idempotence": "true", "compression.type": "lz4"}
        )

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        return from_kafka_rows(
            self.spark.read.format("kafka")
            .options(**self.source_options(topics))
            .load()
        )

    def stream(self, topics: Sequence[str] | None = None) -> DataFrame:
        return from_kafka_rows(
            self.spark.readStream.format("kafka")
            .options(**self.source_options(topics))
            .load()
        )

    def send(
        self, messages_df: DataFrame, now: datetime, topics: Sequence[str] | None = None
    ) -> int:
        """Append the messages. Kafka assigns the record timestamps, so ``now`` is ignored."""
        observation = Observation()
        kafka_df = to_kafka_rows(messages_df).observe(
            observation, F.count("*").alias("rows")
        )
        kafka_df.write.format("kafka").options(**self.sink_options()).save()
        return observation.get["rows"]

    def _client(self, defaults: dict[str, str]) -> dict[str, str]:
        options = {
            "bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.client_options,
        }
        return {f"kafka.{name}": value for name, value in options.items()}


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records."""
    since_epoch = F.unix_micros("timestamp") * F.expr("INTERVAL 1 MICROSECOND")
    return kafka_df.select(
        "topic",
        *alias_columns(
            partition_no=F.col("partition").cast("long"),
            offset_no="offset",
            produced_at=timestamp_literal(datetime(1970, 1, 1)) + since_epoch,
            msg_key=F.col("key").cast("string"),
            msg_value=F.col("value").cast("string"),
        ),
    )


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink.

    Kafka only preserves order per producer, so a single task sends all messages with the same key and
    subject. A key shared by many subjects, such as a ministry key, is distributed across tasks.
    """
    sorted_df = messages_df.repartition(
        "topic", "msg_key", "subject"
    ).sortWithinPartitions("send_order")
    return sorted_df.select("topic", *alias_columns(key="msg_key", value="msg_value"))


def incoming_log(warehouse: Warehouse, files_per_batch: int | None = None) -> FolderLog:
    """Return a job's default input log, the ``topic_log`` table."""
    return FolderLog(warehouse.spark, warehouse.feed_path("topic_log"), files_per_batch)


def outgoing_log(warehouse: Warehouse) -> FolderLog:
    """Return a job's default output log, ``topic_log`` in the ``sent`` subdirectory."""
    return FolderLog(warehouse.spark, f"{warehouse.root}/sent/topic_log.parquet")
