"""Map-side pre-aggregation for stateful operators that Spark feeds one row at a time."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def preaggregate_within_partitions(
    stream_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Group rows by key within each Arrow batch, taking the maximum of every other column.

    Requires no shuffle or state. A hot key holding a third of all rows is reduced to a few rows per task.
    """
    columns = stream_df.columns
    value_columns = [name for name in columns if name not in keys]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "max") for name in value_columns])
            )
            yield from aggregated.rename_columns(
                {f"{name}_max": name for name in value_columns}
            ).select(columns).to_batches()

    return stream_df.mapInArrow(aggregate_batches, stream_df.schema)
