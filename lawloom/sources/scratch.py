"""Intermediate tables stored in a directory shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lawloom.sources.files import SharedPath

_scoped_paths: ContextVar[list[SharedPath]] = ContextVar("made_in_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lawloom-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/lawloom-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in a long-running stream."""
    paths: list[SharedPath] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            path.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives the planner
    accurate size statistics. It is kept until the enclosing :func:`scratch_scope` or the application ends.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    frame.write.parquet(path)
    shared_path = SharedPath(spark, path)
    shared_path.remove_at_exit()
    _scoped_paths.get([]).append(shared_path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_counting(
    frame: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count all rows, or those matching ``condition``, during the write."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(frame.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]
