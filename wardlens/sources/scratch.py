"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlens.session import changed_settings
from wardlens.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_WORKSPACE_SETTINGS = {
    # Each step materializes its output, so its shuffle files can be cleaned up afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # If a retried task partitions its rows differently, retry all tasks that consume its output too.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the cluster's checkpoint directory."""
    return f"{_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_and_reload_with_metrics(
    df: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return _write_and_reload(observed_df, path), observation.get


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once by writing it to scratch storage and reading it back.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size statistics,
    so later joins broadcast the table only if it really is small.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, purpose))


def materialize_with_metrics(
    df: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the given aggregate metrics, computed in the same pass."""
    return _write_and_reload_with_metrics(
        df, scratch_folder(df.sparkSession, purpose), metrics
    )


class Workspace:
    """Temporary storage for one job's intermediate tables. See :func:`workspace`."""

    def __init__(self, folder: str):
        self._folder = folder

    def _new_path(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, self._new_path())

    def measured(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        return _write_and_reload_with_metrics(df, self._new_path(), metrics)

    def counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        materialized_df, metrics = self.measured(df, rows_written=F.count("*"))
        return materialized_df, metrics["rows_written"]


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace for intermediate tables, deleted on exit. Use :func:`materialize` for longer-lived results."""
    folder = scratch_folder(spark, purpose)
    location = Location(spark, folder)
    location.make_folder()
    try:
        with changed_settings(spark, _WORKSPACE_SETTINGS):
            yield Workspace(folder)
    finally:
        location.remove()
