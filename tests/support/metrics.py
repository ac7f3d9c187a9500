"""Helpers for reading Spark execution metrics."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession


def count_scanned_rows(df: DataFrame, dir_name: str) -> int:
    """Execute the query and return the number of rows output by file scans under a directory with the given name."""
    scans = _get_executed_plan_nodes(df, "FileSourceScanExec")
    matching_scans = (
        scan
        for scan in scans
        if f"/{dir_name}/" in scan.relation().location().rootPaths().toString()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _get_executed_plan_nodes(df, "ShuffleExchangeExec")
    )


def measure_bytes_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action in a local session and return the bytes written to files, including scratch tables."""

    def get_total_bytes_written() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesWritten() for stats in fs_stats)

    bytes_before = get_total_bytes_written()
    action()
    return get_total_bytes_written() - bytes_before


def _get_executed_plan_nodes(df: DataFrame, node_type: str) -> Iterator:
    def find_matching_nodes(node) -> Iterator:
        class_name = node.getClass().getSimpleName()
        if class_name == node_type:
            yield node
        if class_name == "AdaptiveSparkPlanExec":
            yield from find_matching_nodes(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from find_matching_nodes(node.plan())
        for index in range(node.children().size()):
            yield from find_matching_nodes(node.children().apply(index))

    df.collect()
    return find_matching_nodes(df._jdf.queryExecution().executedPlan())
