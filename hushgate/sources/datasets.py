"""Read a job's input tables and write its output tables."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from hushgate.sources import files
from hushgate.sources.schemas import TABLE_SCHEMAS
from hushgate.sources.workspace import ScratchFolder

logger = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 10

# Either a folder containing `<table>.parquet`, or a mapping from table name to Parquet path or DataFrame.
InputData = str | Mapping[str, str | DataFrame]


def get_table_filename(table: str) -> str:
    """Return the table's file or folder name within a data folder."""
    return f"{table}.parquet"


def read_table(spark: SparkSession, data: InputData, table: str) -> DataFrame:
    """Read an input table with its declared schema. A DataFrame input is returned unchanged."""
    if isinstance(data, Mapping) and table not in data:
        raise ValueError(
            f"The job reads the table {table}, but no place was given for it."
        )
    source = (
        data[table]
        if isinstance(data, Mapping)
        else f"{data}/{get_table_filename(table)}"
    )
    if isinstance(source, DataFrame):
        return source
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(source)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


class OutputFolder:
    """The folder for a job's output tables. Defaults to a scratch folder that lasts until Spark exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or ScratchFolder(spark).path

    def table(self, name: str) -> str:
        """Return the path of an output table."""
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table and read it back. Any previous output stays in place until the write completes."""
        with files.replacement(self.spark, self.table(name)) as staging_path:
            df.write.parquet(staging_path)
        return self.spark.read.schema(df.schema).parquet(self.table(name))

    def reserve(
        self, checkpoint_path: str, job_name: str, inputs: Sequence[str] = ()
    ) -> None:
        """Permanently reserve the folder for one incremental job, its inputs and its checkpoint.

        Any other writer would restart the batch ids or treat already processed records as new.
        """
        identity = files.write_json_if_absent(
            self.spark, f"{checkpoint_path}/identity.json", {"id": uuid.uuid4().hex}
        )
        writer = {"job": job_name, "inputs": list(inputs), "progress": identity["id"]}
        owner = files.write_json_if_absent(
            self.spark, self.table("_written_by.json"), writer
        )
        if owner != writer:
            raise ValueError(
                f"{self.path} is reserved for {owner}, so {writer} needs an output of its own."
            )

    def report(self, name: str, metrics: DataFrame) -> None:
        """Write run metrics as a table and log the first few rows."""
        for row in self.write(name, metrics).take(_MAX_LOGGED_ROWS):
            logger.info("%s: %s", name, row.asDict())
