"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`, where they outlive any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from hushgate.session import is_local
from hushgate.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list["ScratchFolder"]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hushgate-"))
    return sc.getCheckpointDir()


class ScratchFolder:
    """A temporary folder in the shared folder, deleted by `remove`, when its `scratch_scope` ends, or on Spark exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{get_shared_folder(spark)}/hushgate-{uuid.uuid4().hex}"
        self._system, self._location = files.resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        _scoped_folders.get([]).append(self)

    def write(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame as Parquet and read it back."""
        df.write.parquet(f"{self.path}/rows")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/rows")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so that long-running jobs do not accumulate them."""
    folders: list[ScratchFolder] = []
    reset_token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(reset_token)
        for folder in folders:
            folder.remove()


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup for steps that each write a scratch table. The tables are deleted on exit.

    Once a table is written, its upstream shuffle files are no longer needed, so Spark can delete them immediately.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope():
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage for reuse. This truncates lineage and gives the planner its actual size."""
    return ScratchFolder(df.sparkSession).write(df)


class IterationTable:
    """The materialized state of an iterative job. Only the latest version is retained."""

    def __init__(self, df: DataFrame, **metrics: Column):
        """Write the initial version. `metrics` are aggregate expressions observed during every write."""
        self._measures = [metric.alias(name) for name, metric in metrics.items()]
        self._store(df)

    def replace(self, df: DataFrame) -> None:
        """Write the next version, which may be derived from the current one, then delete the old version."""
        previous_folder = self._folder
        self._store(df)
        previous_folder.remove()

    def _store(self, df: DataFrame) -> None:
        observation = Observation()
        self._folder = ScratchFolder(df.sparkSession)
        self.rows = self._folder.write(df.observe(observation, *self._measures))
        self.totals = observation.get
