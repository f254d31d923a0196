"""Stream runner that writes micro-batches to a warehouse with exactly-once semantics."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import Future
from typing import NoReturn

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lawloom.operators.frames import empty_frame
from lawloom.operators.keyed import bloom_filter_by_key
from lawloom.sources.files import SharedPath
from lawloom.sources.scratch import scratch_scope
from lawloom.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)


class StreamJob:
    """A named stream whose checkpoint, tables and metadata are stored under ``streams/<name>`` in a warehouse."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.warehouse = warehouse
        self.name = name
        self._pausing = self._repeating = False

    def own(self, relative_name: str) -> str:
        """Return the fully qualified name of one of this stream's tables or metadata keys."""
        return f"streams/{self.name}/{relative_name}"

    def has(self, table: str) -> bool:
        return self.warehouse.has(self.own(table))

    def read(self, table: str) -> DataFrame:
        return self.warehouse.read(self.own(table))

    def read_like(self, table: str, template: DataFrame) -> DataFrame:
        """Read a stream table, or return an empty DataFrame with ``template``'s schema if it does not exist yet."""
        return self.read(table) if self.has(table) else template.limit(0)

    def read_near(self, table: str, keys: DataFrame) -> DataFrame:
        """Read rows matching ``keys`` without shuffling the table. The Bloom filter may add a few false positives."""
        return bloom_filter_by_key(
            self.warehouse.read_near(self.own(table), keys), keys, keys.columns
        )

    def repeat(self) -> None:
        """Rerun the current batch after its writes commit, to process more of it. Call from within a batch."""
        self._repeating = True

    def pause(self) -> None:
        """Stop the stream after the current batch's writes commit, and replay it next run. Call from within a batch."""
        self._pausing = True

    def drain(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, Transaction], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` on every batch in the backlog, each in its own transaction, then stop.

        Spark marks a batch complete only after ``process_batch`` returns, so a crash in between replays it.
        The batch id is therefore committed with the writes, and already committed batches are skipped.
        """
        last_batch_key = self.own("last_batch")
        checkpoint = f"{self.warehouse.root}/{self.own('checkpoint')}"
        if (
            self.warehouse.note(last_batch_key, -1) >= 0
            and not SharedPath(self.warehouse.spark, checkpoint).exists()
        ):
            raise FileNotFoundError(
                f"{checkpoint} is gone, so new batches would be mistaken for known ones"
            )
        query_future: Future[StreamingQuery] = Future()

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id <= self.warehouse.note(last_batch_key, -1):
                # Stateful operators rebuild their state only when their output is consumed.
                batch.write.format("noop").mode("append").save()
                logger.info(
                    "Stream %s skips batch %d, which it had committed before a stop",
                    self.name,
                    batch_id,
                )
                return
            start_time, self._repeating = time.monotonic(), True
            while self._repeating:
                self._repeating = False
                with scratch_scope(), self.warehouse.transaction() as transaction:
                    process_batch(batch, transaction)
                    transaction.notes[last_batch_key] = (
                        batch_id - 1 if self._pausing or self._repeating else batch_id
                    )
            logger.info(
                "Stream %s applied batch %d in %.1f s",
                self.name,
                batch_id,
                time.monotonic() - start_time,
            )
            if self._pausing:
                _stop_within_batch(query_future.result())

        self._pausing = False
        writer = (
            stream.writeStream.foreachBatch(run_batch)
            .outputMode(output_mode)
            .trigger(availableNow=True)
        )
        query = writer.start(checkpointLocation=checkpoint)
        query_future.set_result(query)
        query.awaitTermination()
        if self.warehouse.note(last_batch_key) is None:
            # An empty source triggers no batch, so process an empty one to create the tables.
            with self.warehouse.transaction() as transaction:
                process_batch(
                    empty_frame(self.warehouse.spark, stream.schema), transaction
                )
                transaction.notes[last_batch_key] = -1


def _stop_within_batch(query: StreamingQuery) -> NoReturn:
    """Stop a query from within a batch. This interrupts the batch, so Spark does not mark it complete."""
    try:
        query.stop()
    except Py4JJavaError as exc:
        # Spark detects a graceful stop with a regex that overflows the stack on long stack traces.
        cause = exc.java_exception
        cause.setStackTrace(cause.getStackTrace()[:1])
        raise
    raise InterruptedError("The stream was stopped")
