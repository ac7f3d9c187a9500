"""File utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Spark's readers skip folders whose name starts with an underscore.
SUPERSEDED_FOLDER = "_superseded"
DRAFTS_FOLDER = "_drafts"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def archive_existing_path(spark: SparkSession, path: str) -> str:
    """Move any existing data at `path` to a sibling `_superseded` folder, and return `path` for writing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
        _, archive_path = resolve_hadoop_path(
            spark,
            f"{parent}/{SUPERSEDED_FOLDER}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
        )
        fs.mkdirs(archive_path.getParent())
        if not fs.rename(hadoop_path, archive_path):
            raise OSError(f"Could not move {path} out of the way.")
    return path


@contextmanager
def replacement(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` only if the block succeeds.

    Until then, the existing data at `path` stays readable, including by the job that replaces it.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    staging_path = f"{parent}/{DRAFTS_FOLDER}/{name}-{uuid.uuid4().hex}"
    yield staging_path
    archive_existing_path(spark, path)
    if not fs.rename(resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"Could not move {staging_path} to {path}.")


def list_partition_values(
    spark: SparkSession, folder: str, partition_column: str
) -> list[int]:
    """Return the sorted values of a folder's `<partition_column>=<integer>` partitions, or [] if it is missing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing from the JVM as one string to avoid a Py4J round trip per child.
    apache = spark.sparkContext._jvm.org.apache
    children = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    listing = apache.commons.lang3.ArrayUtils.toString(children)
    return sorted(map(int, re.findall(rf"/{partition_column}=(-?\d+)[,}}]", listing)))


def write_json_atomic(spark: SparkSession, path: str, payload: dict) -> None:
    """Atomically create a small JSON file. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    staging_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path)
    try:
        stream.write(json.dumps(payload).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(staging_path, hadoop_path):
        raise FileExistsError(path)


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by `write_json_atomic`, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_if_absent(spark: SparkSession, path: str, payload: dict) -> dict:
    """Write the payload if the file does not exist, and return the file's contents in either case."""
    existing = read_json_file(spark, path)
    if existing is None:
        write_json_atomic(spark, path, payload)
    return payload if existing is None else existing
