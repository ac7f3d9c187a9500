"""Pack tokenized documents into fixed-length training sequences with little padding."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from hushgate.llm.frames import iter_text_chunks, unique_column_name
from hushgate.llm.tokenizing import WordwiseTokenizer, read_tokenizer
from hushgate.sources.workspace import IterationTable

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, ids binary"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split the ids into pieces of `capacity` plus a remainder.

    Each piece has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens` (the document's total
    token count) and `ids`, encoded as little-endian unsigned 32-bit integers. Other columns are dropped.

    A null or empty text yields one piece containing only `end_id`. Rows with null or duplicate ids are split as usual.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in filter(len, batches):
            tokenizer = tokenizer or WordwiseTokenizer(tokenizer_json)
            doc_ids = batch["doc_id"]
            for encoded in tokenizer.encode(iter_text_chunks(batch["text"])):
                yield _split_into_pieces(doc_ids, encoded, end_id, capacity)
                doc_ids = doc_ids[len(encoded) :]

    id_type = documents.select("doc_id").dtypes[0][1]
    return documents.select("doc_id", "text").mapInArrow(
        tokenize_partition, f"doc_id {id_type}, {_PIECE_SCHEMA}"
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: list[np.ndarray], end_id: int, capacity: int
) -> pa.RecordBatch:
    end_token, pieces = np.array([end_id], "<u4"), []
    for row_index, ids in enumerate(encoded):
        ids = np.concatenate((ids, end_token))
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces.append((row_index, start, len(piece), len(ids), piece.tobytes()))
    row_indices, *columns = map(pa.array, zip(*pieces))
    return pa.record_batch(
        [doc_ids.take(row_indices), *columns],
        ["doc_id", "start", "length", "doc_tokens", "ids"],
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, group_pieces: int = 8192, seed: int = 0
) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) a `sequence_id` and an `offset`, contiguous from 0.

    Documents are hash-partitioned into groups of about `group_pieces` pieces, and each group is packed independently
    by first-fit decreasing. Full-length pieces are hashed separately from their document, so a long document cannot
    overload a group. The result depends on the seed, but not on row order or input partitioning.

    Other columns are passed through, so drop the token ids first if only the placement is needed. The two new columns
    overwrite existing columns of the same name. Duplicate pieces are each placed and null ids are allowed. A length
    that is null, negative or greater than `capacity` raises a ValueError.
    """
    is_valid_length = col("length").between(0, capacity).eqNullSafe(True)
    materialized = IterationTable(
        pieces.drop(*_PLACEMENT_COLUMNS),
        pieces=count("*"),
        misfits=count_if(~is_valid_length),
    )
    if materialized.totals["misfits"]:
        raise ValueError(
            f"{materialized.totals['misfits']} pieces have no length from 0 to {capacity}."
        )
    n_groups = max(math.ceil(materialized.totals["pieces"] / group_pieces), 1)
    group_col = unique_column_name(pieces, "_group")

    def pack_group(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        bins, offsets = first_fit(table["length"].to_pylist(), capacity)
        sequence_ids = pa.array(
            np.array(bins, np.int64) * n_groups + table[group_col][0].as_py()
        )
        packed = table.drop_columns(group_col).append_column(
            "sequence_id", sequence_ids
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64())).take(
            np.lexsort((offsets, bins))
        )

    assigned = _assign_groups(
        materialized.rows, group_col, n_groups, capacity, group_pieces, seed
    )
    schema = StructType(
        [
            *materialized.rows.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return assigned.groupBy(group_col).applyInArrow(pack_group, schema)


def _assign_groups(
    pieces: DataFrame,
    group_col: str,
    n_groups: int,
    capacity: int,
    group_pieces: int,
    seed: int,
) -> DataFrame:
    """Assign materialized pieces to groups by hash. Hot keys are spread by row position instead, to avoid skew."""
    hash_key = xxhash64(
        lit(seed), "doc_id", when(col("length") == capacity, col("start"))
    )
    hot_key_col = unique_column_name(pieces, "_crowded")
    row_id_col = unique_column_name(pieces, "_place")
    hot_keys = (
        pieces.groupBy(hash_key.alias(hot_key_col))
        .count()
        .filter(col("count") > group_pieces)
        .select(hot_key_col)
    )
    if hot_keys.isEmpty():
        return pieces.withColumn(group_col, pmod(hash_key, lit(n_groups)))
    with_row_ids = pieces.withColumn(row_id_col, monotonically_increasing_id())
    flagged = with_row_ids.join(hot_keys, hash_key == col(hot_key_col), "left")
    partition_key = when(col(hot_key_col).isNull(), hash_key).otherwise(col(row_id_col))
    return flagged.withColumn(group_col, pmod(partition_key, lit(n_groups))).drop(
        hot_key_col, row_id_col
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the first bin with enough space. Return the bins and the offsets within them.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    lookups and updates both take logarithmic time. See Johnson, "Fast Algorithms for Bin Packing" (1974).
    """
    n_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
