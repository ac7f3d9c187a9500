"""Running aggregates and row numbering that stay parallel under heavy key skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from hushgate import limits
from hushgate.session import get_shuffle_partitions
from hushgate.sources.workspace import IterationTable, materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input expression.
RunningAggregate = tuple[Callable[[str], Column], Column]

_BUCKETS_PER_PARTITION = 4


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **agg_specs: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key. The current row is excluded, so the first gets null.

    The first `order_by` column must be numeric and non-null. Keys with too many rows for one task are bucketed by its
    quantiles. Each bucket gets its own window, seeded with one row that aggregates the key's preceding buckets.
    """
    aggregates = {name: agg_func(name) for name, (agg_func, _) in agg_specs.items()}

    def apply_window(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    values_df = df.withColumns({name: value for name, (_, value) in agg_specs.items()})
    key_counts = df.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
        count("*").alias("_rows")
    )
    hot_keys = key_counts.filter(
        col("_rows") > limits.ROWS_PER_SLICE.of(df.sparkSession)
    )
    if hot_keys.isEmpty():
        return apply_window(values_df, keys, order_by)

    hot_key_table = IterationTable(hot_keys, count=F.sum("_rows"))
    is_hot_key = xxhash64(*keys) == col("_key_hash")
    regular_df, skewed_df = (
        values_df.join(hot_key_table.rows, is_hot_key, how)
        for how in ("left_anti", "left_semi")
    )
    boundaries = _get_bucket_boundaries(
        skewed_df, order_by[0], hot_key_table.totals["count"]
    )
    bucketed = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_by[0],
        outputCol="_slice",
    ).transform(skewed_df)
    bucket_totals = bucketed.groupBy(*keys, "_slice").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    # Seed rows have null ordering columns, so they sort first and are easy to filter out afterwards.
    seeded = bucketed.unionByName(
        apply_window(bucket_totals, keys, ["_slice"]), allowMissingColumns=True
    )
    skewed_result = (
        apply_window(seeded, [*keys, "_slice"], order_by)
        .filter(col(order_by[0]).isNotNull())
        .drop("_slice")
    )
    return apply_window(regular_df, keys, order_by).unionByName(skewed_result)


def _get_bucket_boundaries(df: DataFrame, column: str, row_count: int) -> list[float]:
    spark = df.sparkSession
    max_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
    num_buckets = min(
        math.ceil(row_count / limits.ROWS_PER_SLICE.of(spark)), max_buckets
    )
    return sorted(
        set(
            df.approxQuantile(
                column,
                [i / num_buckets for i in range(1, num_buckets)],
                0.25 / num_buckets,
            )
        )
    )


def with_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a global 1-based row number, using a range sort to avoid a single-partition window. The order must have no ties."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # One row per sorted partition. IDs are consecutive within a partition, so an offset converts them to row numbers.
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offsets = partition_stats.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("last_id")).alias("_shift"),
    )
    with_offsets = sorted_df.join(broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so each task shuffles only a few rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
