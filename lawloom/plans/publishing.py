"""Blue-green publishing for the law store: standby validation, cutover and rollback."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lawloom.clock import AS_OF
from lawloom.functions.columns import alias_columns, or_default
from lawloom.functions.nested import build_struct
from lawloom.functions.text import text_length
from lawloom.operators.frames import empty_frame, create_literal_frame, union_all
from lawloom.schemas import LAW_TABLES, TABLES, record
from lawloom.sources.law_store import BLUE, ACTIVE_ENV_KEY, LawStore, env_table_name
from lawloom.sources.producer import send_notification
from lawloom.sources.topic_log import TopicLog, outgoing_log
from lawloom.sources.warehouse import CountMismatchError, Transaction, Warehouse

logger = logging.getLogger(__name__)

MIN_COMPLETENESS_PERCENT = 95

# Possible outcomes of a switch request.
SWITCHED = "switched"
REFUSED = "refused"
SKIPPED = "skipped"

_STORE_TABLES = (
    *LAW_TABLES,
    "batch_jobs",
    "sync_status",
    "legal_documents",
    "document_tags",
    "processing_logs",
)
_DIFF_EXCLUDED_COLUMNS = ("id", "env", "created_at", "updated_at")
_VALIDATION_FAILED_CONFIG = {
    "SYNC_STATUS": "FAILED",
    "DATA_VALIDATION_STATUS": "INVALID",
}
_SWITCH_REPORT_SCHEMA = record(
    "previous_env serving_env outcome", gate_passed=BooleanType()
)


def is_complete(standby_rows: Column | int, active_rows: Column | int) -> Column | bool:
    """Return whether the standby row count is at least 95% of the active count, using integer arithmetic."""
    return standby_rows * 100 >= active_rows * MIN_COMPLETENESS_PERCENT


def switch_if_complete(
    store: LawStore,
    request_id: str,
    now: datetime,
    notification_log: TopicLog | None = None,
) -> str:
    """Promote the standby environment if it passes the completeness check, and return the outcome.

    An already applied request is skipped unless it was rolled back, so a retry cannot reverse the
    cutover. If the check fails or raises, the active environment is unchanged and the failure is
    recorded in the settings. A refused switch is also reported to ``notification_log``.
    """
    warehouse = store.warehouse
    idempotency_key = f"switches/{request_id}"
    if warehouse.note(idempotency_key):
        return SKIPPED

    def commit_settings(settings: Mapping[str, object]) -> None:
        with warehouse.transaction() as transaction:
            store.set_settings(transaction, settings, "blue_green_switch", now)
            if ACTIVE_ENV_KEY in settings:
                _record_cutover(warehouse, transaction, idempotency_key)

    active = store.active_env
    standby = store.standby_env
    commit_settings({"SYNC_STATUS": "SYNCING"})
    try:
        totals = store.totals()
        if is_complete(totals[standby], totals[active]):
            status_config = {
                "SYNC_STATUS": "COMPLETED",
                "DATA_VALIDATION_STATUS": "VALID",
            }
            commit_settings(
                _build_pointer_config(standby, now)
                | status_config
                | _build_record_count_config(totals)
            )
            return SWITCHED
    except BaseException:
        commit_settings(_VALIDATION_FAILED_CONFIG)
        raise

    commit_settings(_VALIDATION_FAILED_CONFIG)
    reason = f"Readers stay on {active}: {standby} has only {totals[standby]} rows against {totals[active]}"
    logger.warning(reason)
    if notification_log:
        title = "Switch refused"
        send_notification(
            warehouse.spark,
            notification_log,
            about=idempotency_key,
            title=title,
            severity="error",
            text=reason,
            now=now,
        )
    return REFUSED


def blue_green_switch(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    log: TopicLog | None = None,
    request_id: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Promote the standby environment if it passes the completeness check, and return the resulting settings.

    A refused switch sends a notification to ``log``. A repeated ``request_id`` (default: the run date) does
    not switch again unless it was rolled back, and is recorded as skipped in ``reports/switch``.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    previous_env = store.active_env
    outcome = switch_if_complete(
        store,
        request_id or now.date().isoformat(),
        now,
        log or outgoing_log(store.warehouse),
    )
    passed = None if outcome == SKIPPED else outcome == SWITCHED
    report = {
        "previous_env": previous_env,
        "serving_env": store.active_env,
        "outcome": outcome,
        "gate_passed": passed,
    }
    store.warehouse.report(
        "switch", create_literal_frame(spark, [report], _SWITCH_REPORT_SCHEMA)
    )
    return store.settings().drop("description")


def blue_green_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    request_id: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Roll back to the standby without validation, and return per-table counts of laws lost and regained.

    A repeated ``request_id`` (default: the run date) is a no-op unless a switch has happened in between.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    idempotency_key = f"rollbacks/{request_id or now.date().isoformat()}"
    if not store.warehouse.note(idempotency_key):
        with store.warehouse.transaction() as transaction:
            store.set_settings(
                transaction,
                _build_pointer_config(store.standby_env, now),
                "blue_green_rollback",
                now,
            )
            _record_cutover(store.warehouse, transaction, idempotency_key)

    def summarize_rollback(table: str) -> DataFrame:
        is_active = F.col("env") == store.active_env
        has_law_id = F.col("law_id").isNotNull()
        counts_by_law = (
            union_all([store.active(table), store.standby(table)])
            .groupBy("law_id")
            .agg(
                *alias_columns(now=F.count_if(is_active), before=F.count_if(~is_active))
            )
        )
        return counts_by_law.agg(
            *alias_columns(
                table_name=F.lit(table),
                serving_env=F.lit(store.active_env),
                serving_rows=or_default(F.sum("now"), 0),
                laws_lost=F.count_if(has_law_id & (F.col("now") == 0)),
                laws_regained=F.count_if(has_law_id & (F.col("before") == 0)),
            )
        )

    return union_all(map(summarize_rollback, LAW_TABLES))


def standby_full_sync(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the standby tables with the active data, and return summary columns for each synced row.

    The three tables are committed atomically after their row counts are validated.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    standby = store.standby_env
    with store.warehouse.transaction() as transaction:
        for table in LAW_TABLES:
            store.replace_copy(transaction, table, standby, store.active(table))
        weighted_rows = union_all(
            df.select(*alias_columns(table_name=F.lit(table), weight=F.lit(weight)))
            for table in LAW_TABLES
            for df, weight in (
                (transaction.read(env_table_name(table, standby)), 1),
                (store.active(table), -1),
            )
        )
        count_diffs = dict(weighted_rows.groupBy("table_name").sum("weight").collect())
        if any(count_diffs.values()):
            raise CountMismatchError(
                f"The copies differ from the active tables by {count_diffs} rows"
            )

    def select_summary_columns(table: str) -> DataFrame:
        content = (
            F.col("article_content")
            if "article_content" in TABLES[table].names
            else F.lit(None)
        )
        return store.copy(table, standby).select(
            F.lit(table).alias("table_name"),
            "id",
            "env",
            "law_id",
            "law_name_korean",
            "enforcement_date",
            "updated_at",
            text_length(content).alias("content_length"),
        )

    return union_all(map(select_summary_columns, LAW_TABLES))


def store_init(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Create missing store tables, reset the settings with BLUE active, and return the settings.

    Existing rows and the last switch timestamp are preserved.
    """
    store = LawStore(Warehouse.for_job(spark, data_dir, out_dir))
    with store.warehouse.transaction() as transaction:
        for table in _STORE_TABLES:
            if not store.warehouse.has(table):
                transaction.replace(table, empty_frame(spark, TABLES[table]))

    timestamp = now.isoformat(" ", "seconds")
    settings = {
        ACTIVE_ENV_KEY: BLUE,
        "SYNC_STATUS": "IDLE",
        "DATA_VALIDATION_STATUS": "PENDING",
        "MYSQL_INIT_COMPLETED": timestamp,
    }
    if not store.setting("SWITCH_TIMESTAMP"):
        settings["SWITCH_TIMESTAMP"] = timestamp
    with store.warehouse.transaction() as transaction:
        store.set_settings(
            transaction,
            settings | _build_record_count_config(store.totals()),
            "MYSQL_INIT",
            now,
        )
    return store.settings().select("config_key", "config_value", "updated_by")


def store_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active and standby row counts with the completeness check result, per table and in total."""
    store = LawStore.open(spark, data_dir)
    counts = store.row_counts().rollup("table_name")
    active_rows = F.sum(store.active_env)
    standby_rows = F.sum(store.standby_env)
    return counts.agg(
        *alias_columns(
            active_env=F.lit(store.active_env),
            active_rows=active_rows,
            standby_rows=standby_rows,
            completeness=F.try_divide(standby_rows, active_rows),
            passes=is_complete(standby_rows, active_rows),
        )
    ).fillna("total", ["table_name"])


def blue_green_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff of the active and standby tables, to catch differences that counts would miss.

    The join key is ``id``, which a full sync preserves. Rows inserted separately in each environment do not match.
    """
    store = LawStore.open(spark, data_dir)

    def diff_table(table: str) -> DataFrame:
        diff_columns = sorted(set(TABLES[table].names) - set(_DIFF_EXCLUDED_COLUMNS))
        # Compare long text columns by hash to avoid shuffling their contents.
        values = F.array(
            *(
                F.sha2(name, 256) if name.endswith("_content") else name
                for name in diff_columns
            )
        )
        row = build_struct("law_id", values=values)
        joined = (
            store.active(table)
            .select("id", row.alias("active"))
            .join(store.standby(table).select("id", row.alias("standby")), "id", "full")
        )
        active = F.col("active.values")
        standby = F.col("standby.values")
        unmatched_side = F.when(standby.isNull(), "only_active").when(
            active.isNull(), "only_standby"
        )
        changed = F.filter(
            F.lit(diff_columns),
            lambda _, i: unmatched_side.isNull() & ~active[i].eqNullSafe(standby[i]),
        )
        return joined.filter(~active.eqNullSafe(standby)).select(
            *alias_columns(
                table_name=F.lit(table),
                id="id",
                difference=unmatched_side.otherwise("changed"),
                law_id=F.when(active.isNull(), F.col("standby.law_id")).otherwise(
                    F.col("active.law_id")
                ),
                changed_columns=changed,
            )
        )

    return union_all(map(diff_table, LAW_TABLES))


def _record_cutover(
    warehouse: Warehouse, transaction: Transaction, idempotency_key: str
) -> None:
    """Mark a cutover as applied. A rollback invalidates the preceding switch's idempotency key, and vice versa."""
    previous_key = warehouse.note("latest_move", idempotency_key)
    if previous_key.partition("/")[0] != idempotency_key.partition("/")[0]:
        transaction.notes[previous_key] = False
    transaction.notes.update({idempotency_key: True, "latest_move": idempotency_key})


def _build_pointer_config(env: str, now: datetime) -> dict[str, object]:
    return {ACTIVE_ENV_KEY: env, "SWITCH_TIMESTAMP": now.isoformat(timespec="seconds")}


def _build_record_count_config(totals: Mapping[str, int]) -> dict[str, object]:
    return {f"{env}_RECORD_COUNT": total for env, total in totals.items()}
