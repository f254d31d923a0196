"""Write operations for the document store: documents, their tags, and the processing log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from lawloom.functions.times import timestamp_literal
from lawloom.operators.documents import (
    merge_patches,
    apply_patches,
    get_pending_requests,
    with_patch,
)
from lawloom.operators.frames import conform_to_schema, empty_frame
from lawloom.operators.keyed import (
    join_by_key,
    anti_join_by_key,
    bloom_filter_by_key,
    upsert_by_key,
)
from lawloom.operators.ordering import highest_id, with_sequential_ids
from lawloom.schemas import (
    DOCUMENT_TAGS,
    LEGAL_DOCUMENTS,
    LONG,
    PROCESSING_LOGS,
    TABLES,
    TEXT,
    record,
)
from lawloom.sources.scratch import materialize
from lawloom.sources.warehouse import Transform, Transaction, Warehouse

DOCUMENTS_TABLE = "legal_documents"
TAGS_TABLE = "document_tags"
AUDIT_LOG_TABLE = "processing_logs"
DELETE_DETAILS = '{"deleted":true}'
# Ids of this library's audit entries start after this value, far above the ids used by request producers.
AUDIT_ID_BASE = 2**62

_HANDLED_REQUESTS_TABLE = "handled_requests"
_HANDLED_REQUESTS_SCHEMA = record(
    "request_id document_id action",
    request_id=LONG,
    fields=ArrayType(TEXT),
    is_valid=BooleanType(),
    was_stored=BooleanType(),
)


def handled_requests(warehouse: Warehouse) -> DataFrame:
    """Return the requests already handled by any job. They remain 'pending' in the log, which is append-only."""
    return (
        warehouse.read(_HANDLED_REQUESTS_TABLE)
        if warehouse.has(_HANDLED_REQUESTS_TABLE)
        else empty_frame(warehouse.spark, _HANDLED_REQUESTS_SCHEMA)
    )


class DocumentStore:
    """Writer for a single transaction, which modifies the documents once and appends to the log once."""

    def __init__(
        self, warehouse: Warehouse, transaction: Transaction, now: datetime
    ) -> None:
        self._warehouse = warehouse
        self._transaction = transaction
        self._now = now

    def take_pending(self, action: str) -> DataFrame:
        """Call :meth:`take` with the log's pending requests for ``action`` and the currently stored document ids."""
        requests = get_pending_requests(self._warehouse.read(AUDIT_LOG_TABLE), action)
        return self.take(
            requests,
            self._warehouse.read(DOCUMENTS_TABLE).select(
                F.col("id").alias("document_id")
            ),
        )

    def take(self, requests: DataFrame, stored_ids: DataFrame) -> DataFrame:
        """Claim the unhandled requests by marking them as handled, and return them with their patches.

        ``was_stored`` is true if a request's document is among the distinct ``stored_ids``, and null otherwise.
        """
        handled = bloom_filter_by_key(
            handled_requests(self._warehouse), requests, ["request_id"]
        )
        unhandled = with_patch(requests.join(handled, "request_id", "left_anti"))
        claimed = materialize(
            join_by_key(
                unhandled,
                stored_ids.withColumn("was_stored", F.lit(True)),
                ["document_id"],
            )
        )
        self._transaction.append(
            _HANDLED_REQUESTS_TABLE,
            conform_to_schema(claimed, _HANDLED_REQUESTS_SCHEMA),
        )
        return claimed

    def put(self, documents: DataFrame, tag_pairs: DataFrame) -> None:
        """Upsert full documents and append any new tag pairs. ``tag_pairs`` must be deduplicated."""
        timestamps = dict.fromkeys(
            ("created_at", "updated_at"), timestamp_literal(self._now)
        )
        rows = conform_to_schema(documents.withColumns(timestamps), LEGAL_DOCUMENTS)
        self._rewrite(
            DOCUMENTS_TABLE,
            rows.select("id"),
            lambda existing: upsert_by_key(existing, rows, ["id"]),
        )
        new_pairs = tag_pairs.join(
            self._warehouse.read_or_empty(TAGS_TABLE),
            ["document_id", "tag"],
            "left_anti",
        )
        self._transaction.append(TAGS_TABLE, self._tag_rows(materialize(new_pairs)))

    def delete(self, requests: DataFrame) -> None:
        """Delete the requested documents and all their tags. ``requests`` must be unique by ``document_id``."""
        ids = requests.select("document_id")
        self._rewrite(
            DOCUMENTS_TABLE,
            ids.toDF("id"),
            lambda existing: anti_join_by_key(existing, ids.toDF("id"), ["id"]),
        )
        self._rewrite(
            TAGS_TABLE,
            ids,
            lambda existing: anti_join_by_key(existing, ids, ["document_id"]),
        )

    def carry_out(
        self, requests: DataFrame, already_applied: Column | None = None
    ) -> None:
        """Apply and log valid updates and deletes of stored documents.

        A request matching ``already_applied`` is not reapplied; it only prevents earlier requests from overriding it.
        """
        is_applied = F.lit(False) if already_applied is None else already_applied
        patches = materialize(
            merge_patches(requests.filter(F.col("action") == "UPDATE"), is_applied)
        )
        deleted_ids = requests.filter(
            ~is_applied & (F.col("action") == "DELETE")
        ).select("document_id")
        tag_patches = patches.filter(F.col("set_tags").isNotNull())
        ids_with_stale_tags = (
            tag_patches.select("document_id").union(deleted_ids).distinct()
        )

        def apply_document_changes(existing: DataFrame) -> DataFrame:
            return apply_patches(
                existing.join(deleted_ids.toDF("id"), "id", "left_anti"),
                patches,
                self._now,
            )

        def apply_tag_changes(existing: DataFrame) -> DataFrame:
            applicable_patches = tag_patches.join(
                requests.filter(F.col("action") == "DELETE"), "document_id", "left_anti"
            )
            tag_pairs = applicable_patches.select(
                "document_id",
                F.explode(F.array_distinct("set_tags.value")).alias("tag"),
            )
            return anti_join_by_key(
                existing, ids_with_stale_tags, ["document_id"]
            ).unionByName(self._tag_rows(tag_pairs.dropna()))

        self._rewrite(
            DOCUMENTS_TABLE,
            patches.select("document_id").union(deleted_ids).distinct().toDF("id"),
            apply_document_changes,
        )
        self._rewrite(TAGS_TABLE, ids_with_stale_tags, apply_tag_changes)
        self.log_requests(requests.filter(~is_applied))

    def log_requests(self, requests: DataFrame) -> None:
        """Write an audit entry for each applied request."""
        details = F.when(F.col("action") == "DELETE", DELETE_DETAILS).otherwise(
            F.col("details")
        )
        self.log(
            requests.select(
                "request_id", "document_id", "action", details.alias("details")
            ),
            order="request_id",
        )

    def log(self, entries: DataFrame, order: str) -> None:
        """Append entries to the processing log. Entries with an ``error_message`` are logged as errors."""
        last_id = max(
            highest_id(
                self._warehouse.read_or_empty(AUDIT_LOG_TABLE).filter(
                    F.col("id") > AUDIT_ID_BASE
                )
            ),
            AUDIT_ID_BASE,
        )
        rows = conform_to_schema(
            with_sequential_ids(entries, [order], last_id), PROCESSING_LOGS
        )
        status = F.when(F.col("error_message").isNull(), "success").otherwise("error")
        self._transaction.append(
            AUDIT_LOG_TABLE,
            rows.withColumns(
                {"logged_at": timestamp_literal(self._now), "status": status}
            ),
        )

    def _rewrite(self, table: str, keys: DataFrame, transform: Transform) -> None:
        self._transaction.rewrite(
            table,
            keys,
            transform,
            initial=empty_frame(self._warehouse.spark, TABLES[table]),
        )

    def _tag_rows(self, tag_pairs: DataFrame) -> DataFrame:
        tags_with_ids = with_sequential_ids(
            tag_pairs,
            ["document_id", "tag"],
            highest_id(self._warehouse.read_or_empty(TAGS_TABLE)),
        )
        return conform_to_schema(
            tags_with_ids.withColumn("created_at", timestamp_literal(self._now)),
            DOCUMENT_TAGS,
        )
