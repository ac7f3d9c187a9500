"""DataFrame helpers shared by the corpus operators."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hushgate.operators.joins import skew_aware_join, prefilter_by_keys

# Texts are processed in chunks of about this size, which bounds a task's arrays and keeps them in the CPU cache.
CHUNK_BYTES = 1 << 20

_ROWS_PER_BATCH = 10_000


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts in order as UTF-8 bytes, in chunks of about `chunk_bytes`. Nulls become empty texts."""
    chunk, size = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1]) + 1
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_texts(
    text_col: Column | str,
    func: Callable[[list[bytes]], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to a text column chunk by chunk in an Arrow UDF. No other column leaves the JVM."""

    def process_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return arrow_udf(process_chunks, result_type).asNondeterministic()(text_col)


def map_groups(
    df: DataFrame,
    key_col: str,
    order_col: str,
    func: Callable[..., Iterable],
    schema: str,
) -> DataFrame:
    """Call `func` with each group's key and one tuple of values per remaining column, and return the rows it produces.

    For a very large number of small groups this is much faster than `applyInArrow`. Every group must fit in memory.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_python_values(column: pa.Array) -> list:
        if pa.types.is_list(column.type):
            return np.split(
                column.flatten().to_numpy(), np.cumsum(column.value_lengths())[:-1]
            )
        return column.to_pylist()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*map(to_python_values, batch.columns))
        )
        groups = (
            (key, list(zip(*group))[1:])
            for key, group in itertools.groupby(records, itemgetter(0))
        )
        results = (result for key, columns in groups for result in func(key, *columns))
        while batch_rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), arrow_schema)

    key_first_df = df.select(
        key_col, *(column for column in df.columns if column != key_col)
    )
    return (
        key_first_df.repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
        .mapInArrow(process_partition, schema)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def document_key() -> Column:
    """Return a key that identifies and orders documents, even if `doc_id` is null or duplicated. Null ids sort first."""
    return F.struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so that rounding cannot drop a pair exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def sample_labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample up to `max_examples` labels (`doc_id`, `label`) and join their texts, keeping the sampling hash as `draw`."""
    sampled_df = (
        labels_df.withColumn("draw", xxhash64(lit(seed), "doc_id"))
        .orderBy("draw", "label")
        .limit(max_examples)
    )
    return documents_df.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")


def join_labels_to_features(
    documents_df: DataFrame,
    labels_df: DataFrame,
    featurize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join all labels to their documents' features. `featurize` runs before the join to avoid shuffling the text."""
    labelled_df = prefilter_by_keys(
        documents_df.select("doc_id", "text"),
        labels_df.select("doc_id"),
        labels_df.count(),
    )
    return skew_aware_join(featurize(labelled_df), labels_df, ["doc_id"], "inner")
