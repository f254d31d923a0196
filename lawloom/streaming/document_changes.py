"""Streaming job that applies document update and delete requests as they arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns
from lawloom.operators.documents import get_pending_requests
from lawloom.operators.frames import union_all
from lawloom.operators.keyed import semi_join_by_key, join_by_key, bloom_filter_by_key
from lawloom.schemas import PROCESSING_LOGS
from lawloom.sources.document_store import DocumentStore, handled_requests
from lawloom.sources.scratch import materialize
from lawloom.sources.topic_log import stream_files
from lawloom.sources.warehouse import Transaction, Warehouse
from lawloom.streaming.runner import StreamJob


def document_change_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Apply the pending UPDATE and DELETE requests from the processing log in id order.

    Each batch updates documents, tags and the audit log in one commit, and skips requests already claimed
    by a batch job. Returns every request with its outcome: 'invalid' for a malformed patch,
    'not_found' if the document is missing or an earlier request deleted it, otherwise 'applied'.
    """
    warehouse = Warehouse.for_job(spark, data_dir, out_dir)
    job = StreamJob(warehouse, "document-changes")

    def process_batch(batch: DataFrame, transaction: Transaction) -> None:
        store = DocumentStore(warehouse, transaction, now)
        batch = materialize(batch)
        document_ids = warehouse.read("legal_documents").select(
            F.col("id").alias("document_id")
        )
        document_ids, prior_requests = (
            bloom_filter_by_key(df, batch, ["document_id"])
            for df in (document_ids, handled_requests(warehouse))
        )
        new_requests = store.take(
            batch,
            document_ids.union(
                _get_first_deletes(prior_requests).select("document_id")
            ).distinct(),
        )

        related_requests = semi_join_by_key(
            prior_requests,
            new_requests.select("document_id").distinct(),
            ["document_id"],
        )
        requests = union_all(
            [
                new_requests.withColumn("is_new", F.lit(True)),
                related_requests.withColumn("is_new", F.lit(False)),
            ]
        )
        applied = materialize(
            _with_outcome(requests).filter(F.col("outcome") == "applied")
        )
        store.carry_out(applied, already_applied=~F.col("is_new"))

    logs = stream_files(
        spark, warehouse.feed_path("processing_logs"), PROCESSING_LOGS, files_per_batch
    )
    job.drain(get_pending_requests(logs, "UPDATE", "DELETE"), process_batch)

    changed_fields = F.when(
        (F.col("outcome") == "applied") & (F.col("action") == "UPDATE"), F.col("fields")
    )
    return _with_outcome(handled_requests(warehouse)).select(
        "request_id",
        "document_id",
        "action",
        "outcome",
        *alias_columns(changed_fields=F.coalesce(changed_fields, F.array())),
    )


def _get_first_deletes(requests: DataFrame) -> DataFrame:
    deletes = requests.filter(F.col("was_stored") & (F.col("action") == "DELETE"))
    return deletes.groupBy("document_id").agg(F.min("request_id").alias("deleted_by"))


def _with_outcome(requests: DataFrame) -> DataFrame:
    """Add ``outcome`` to all requests at once, since only a document's first delete affects later requests."""
    outcome = (
        F.when((F.col("action") == "UPDATE") & ~F.col("is_valid"), "invalid")
        .when(
            F.col("was_stored").isNull() | (F.col("request_id") > F.col("deleted_by")),
            "not_found",
        )
        .otherwise("applied")
    )
    return join_by_key(
        requests, _get_first_deletes(requests), ["document_id"]
    ).withColumn("outcome", outcome)
