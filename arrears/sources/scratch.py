"""Intermediate tables stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from arrears.sources import filesystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

# For tables of keys and positions: Parquet v2 delta-encodes integers, so sequential values take almost no space.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# All scratch data from this process goes under one directory whose name is unique to the run.
_RUN_FOLDER = f"arrears-{uuid.uuid4().hex}"

# Checkpoint directories created by this process for local sessions that had none configured.
_owned_root_dirs: list[str] = []

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        _owned_root_dirs.append(tempfile.mkdtemp(prefix="arrears-"))
        spark.sparkContext.setCheckpointDir(_owned_root_dirs[-1])
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{_RUN_FOLDER}"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared checkpoint directory."""
    return f"{_scope.get() or _get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and return a scan of it.

    This truncates the lineage like a checkpoint and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.options(**(options or {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created within the block on exit, so they don't accumulate across iterations."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.remove(spark, scope_dir)


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch tables. DataFrames that read them are unusable afterwards."""
    for folder in (_get_run_folder(spark), *_owned_root_dirs):
        filesystem.remove(spark, folder)
