"""Blue/green storage for the three law tables, with settings that select the active environment."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lawloom.functions.columns import lookup_value
from lawloom.operators.frames import conform_to_schema, create_literal_frame, union_all
from lawloom.operators.ordering import highest_id
from lawloom.schemas import BLUE_GREEN_CONFIG, LAW_TABLES, TABLES, merge_schemas, record
from lawloom.sources.warehouse import Transform, Transaction, Warehouse

BLUE = "BLUE"
GREEN = "GREEN"
ENVS = (BLUE, GREEN)
SETTINGS_TABLE = "blue_green_config"
ACTIVE_ENV_KEY = "ACTIVE_DATABASE"

_SETTING_DESCRIPTIONS = {
    ACTIVE_ENV_KEY: "The copy that readers use",
    "SWITCH_TIMESTAMP": "When readers last moved",
    "DATA_VALIDATION_STATUS": "The verdict on the standby: PENDING, VALID or INVALID",
    "BLUE_RECORD_COUNT": "The rows of BLUE when they were last counted",
    "GREEN_RECORD_COUNT": "The rows of GREEN when they were last counted",
    "SYNC_STATUS": "The state of the switch: IDLE, SYNCING, COMPLETED or FAILED",
}


def other_env(env: str) -> str:
    return GREEN if env == BLUE else BLUE


def env_table_name(table: str, env: str) -> str:
    """Return the warehouse table name used for a law table in ``env`` once a job has written to it."""
    return f"{env.lower()}/{table}"


def _sole_writer_key(table: str, env: str) -> str:
    return f"{env_table_name(table, env)}/sole_writer"


def _to_storage_rows(df: DataFrame, table: str, env: str) -> DataFrame:
    """Conform rows to the storage schema. Its ``action`` column records the write operation and is hidden from readers."""
    return conform_to_schema(
        df.withColumn("env", F.lit(env)), merge_schemas(TABLES[table], record("action"))
    )


class LawStore:
    """Reads and writes the *active* environment, which serves readers, and the *standby*, which jobs load."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._active_by_version: dict[int, str] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "LawStore":
        return cls(Warehouse(spark, data_dir))

    @property
    def active_env(self) -> str:
        """Return BLUE if the active environment setting is missing or is "blue" (case-insensitive), otherwise GREEN."""
        version = self.warehouse.version
        if version not in self._active_by_version:
            self._active_by_version[version] = (
                BLUE if self.setting(ACTIVE_ENV_KEY, BLUE).upper() == BLUE else GREEN
            )
        return self._active_by_version[version]

    @property
    def standby_env(self) -> str:
        return other_env(self.active_env)

    def active(self, table: str) -> DataFrame:
        return self.copy(table, self.active_env)

    def standby(self, table: str) -> DataFrame:
        return self.copy(table, self.standby_env)

    def has_copy(self, table: str, env: str) -> bool:
        return self.warehouse.has(env_table_name(table, env)) or self.warehouse.has(
            table
        )

    def copy(self, table: str, env: str) -> DataFrame:
        """Read a law table for ``env``, falling back to its rows in the shared table until it is first written."""
        if self.warehouse.has(env_table_name(table, env)):
            return self.warehouse.read(env_table_name(table, env)).selectExpr(
                *TABLES[table].names
            )
        return self.warehouse.read(table).filter(F.col("env") == env)

    def all_rows(self, table: str) -> DataFrame:
        """Return all rows of a law table, including those whose ``env`` is neither BLUE nor GREEN."""
        written_envs = [
            env for env in ENVS if self.warehouse.has(env_table_name(table, env))
        ]
        if not written_envs:
            return self.warehouse.read(table)
        fallback_df = self.warehouse.read_or_empty(table).filter(
            ~F.col("env").isin(written_envs)
        )
        return union_all(
            [fallback_df, *(self.copy(table, env) for env in written_envs)]
        )

    def replace_copy(
        self, transaction: Transaction, table: str, env: str, df: DataFrame
    ) -> None:
        """Overwrite a law table in ``env`` with ``df``, filling missing columns with null."""
        transaction.replace(
            env_table_name(table, env), _to_storage_rows(df, table, env)
        )
        transaction.notes[_sole_writer_key(table, env)] = {}

    def change_copy(
        self,
        transaction: Transaction,
        table: str,
        env: str,
        writer: str,
        keys_df: DataFrame,
        transform: Transform,
    ) -> None:
        """Transform the rows with the given keys in ``env`` and record the ``writer``; see :meth:`Transaction.rewrite`."""

        def apply_transform(df: DataFrame) -> DataFrame:
            return _to_storage_rows(transform(df.drop("action")), table, env)

        transaction.rewrite(
            env_table_name(table, env),
            keys_df,
            apply_transform,
            initial=self.copy(table, env),
            sized_like=table,
        )
        transaction.notes[_sole_writer_key(table, env)] = {
            writer: self.last_foreign_version(table, env, writer)
        }

    def last_foreign_version(self, table: str, env: str, writer: str) -> int:
        """Return the warehouse version since which only ``writer`` has modified the table in ``env``."""
        return self.warehouse.note(_sole_writer_key(table, env), {}).get(
            writer, self.warehouse.version
        )

    def highest_id(self, table: str) -> int:
        """Return the maximum id across environments, so that new ids never collide with those of unrelated rows."""
        return highest_id(self.all_rows(table))

    def row_counts(self) -> DataFrame:
        """Return the ``BLUE`` and ``GREEN`` row counts for each ``table_name``, including empty tables."""
        return union_all(
            self.all_rows(table).agg(
                F.lit(table).alias("table_name"),
                *(F.count_if(F.col("env") == env).alias(env) for env in ENVS),
            )
            for table in LAW_TABLES
        )

    def totals(self) -> dict[str, int]:
        """Return each environment's total row count across the three tables."""
        return (
            self.row_counts()
            .agg(*(F.sum(env).alias(env) for env in ENVS))
            .first()
            .asDict()
        )

    def settings(self) -> DataFrame:
        return self.warehouse.read_or_empty(SETTINGS_TABLE)

    def setting(self, key: str, default: str | None = None) -> str | None:
        row = (
            self.settings()
            .filter(F.col("config_key") == key)
            .select("config_value")
            .first()
        )
        return row["config_value"] if row else default

    def set_settings(
        self,
        transaction: Transaction,
        values: Mapping[str, object],
        updated_by: str,
        now: datetime,
    ) -> None:
        """Upsert the given settings, preserving their descriptions and all other rows."""
        existing_df = self.settings()
        rows = [
            {
                "config_key": key,
                "config_value": str(value),
                "updated_at": now,
                "updated_by": updated_by,
            }
            for key, value in values.items()
        ]
        is_updated = F.col("config_key").isin(*values)
        descriptions_df = existing_df.filter(is_updated).select(
            "config_key", "description"
        )
        updates_df = create_literal_frame(
            self.warehouse.spark, rows, BLUE_GREEN_CONFIG
        ).drop("description")
        description = F.coalesce(
            "description", lookup_value("config_key", _SETTING_DESCRIPTIONS)
        )
        upserts_df = updates_df.join(descriptions_df, "config_key", "left").withColumn(
            "description", description
        )
        transaction.replace(
            SETTINGS_TABLE, existing_df.filter(~is_updated).unionByName(upserts_df)
        )
