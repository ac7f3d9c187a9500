"""Detect and redact passages of a corpus that also occur in benchmark items.

Each task indexes its documents one shard at a time and searches that index for the benchmark's n-grams. The corpus
is never shuffled, so neither duplicate documents nor common passages can create a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, arrow_udf, coalesce, col, count

from hushgate.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    expand_ranges,
    build_struct_array,
)
from hushgate.llm.fm_index import FMIndex
from hushgate.llm.frames import iter_text_chunks, flatten_struct
from hushgate.llm.words import ALPHANUMERIC, WordBatch
from hushgate.sources.workspace import IterationTable

# The ellipsis is tokenized as a word, so the words on either side of a redaction cannot form a new benchmark n-gram.
REDACTION_MARKER = "[…]"

_SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint>>"
_CONTAMINATION_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}, clean_text string"
_END_OF_TEXT, _FIRST_WORD = 1, 2


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words of each `text` covered by an `ngram_size`-word n-gram of a benchmark item (`item_id`, `text`).

    Words are runs of ASCII letters, ASCII digits and characters from other scripts, with A to Z lowercased. An item
    shorter than `ngram_size` is matched as a whole. These columns are added, replacing any with the same names:

    - `n_words` and `n_hit`: the total and flagged word counts;
    - `item_ids`: the ids of the matched items, as distinct sorted strings;
    - `spans`: the merged runs of flagged words, as zero-based, half-open ranges from `first_word` to `end_word`;
    - `clean_text`: the text with each span replaced by `REDACTION_MARKER`.

    A shard holds about `shard_bytes` of whole texts. The benchmark is sent to the tasks in blocks of about
    `block_bytes`, and each block requires one pass over the corpus. Neither size affects the result.

    Rows are processed independently, including duplicates. A null or empty text has no words and is left unchanged.
    An item without words matches nothing, and an item with a null id flags words but is omitted from `item_ids`.
    """
    flagged_df = documents.withColumns(
        {"spans": array().cast(_SPANS_TYPE), "item_ids": array().cast("array<string>")}
    )
    checkpoint = None
    for block_index, items in enumerate(_blocks(benchmark, block_bytes)):
        if block_index == 1:
            checkpoint = IterationTable(flagged_df, count=count("*"))
        elif checkpoint:
            checkpoint.replace(flagged_df)
        flagged_df = flatten_struct(
            checkpoint.rows if checkpoint else flagged_df,
            _accumulate_matches(_NgramIndex(items, ngram_size), shard_bytes),
        )
    return flagged_df.withColumn("clean_text", coalesce("clean_text", "text"))


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield the benchmark items in blocks of about `block_bytes`, or one empty block if there are none."""
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).dropna(subset="text")
    block, size = [], 0
    for item in items_df.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + len(item.item_id or "") + 1
    yield block


class _NgramIndex:
    """The word n-grams of one block of benchmark items."""

    def __init__(self, items: list[Row], ngram_size: int):
        words = WordBatch([bytes(item.text) for item in items], ALPHANUMERIC)
        self.item_ids = [item.item_id for item in items]
        self.words, self.vocabulary = words.numbered()
        self.items, self.starts = words.windows(ngram_size)
        self.lengths = np.minimum(words.counts, ngram_size)[self.items]


def _accumulate_matches(ngrams: _NgramIndex, shard_bytes: int) -> Column:
    """Return a struct column that merges each row's matches for this block with those from previous blocks."""

    def search_shards(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        results, offset = [], 0
        for shard in iter_text_chunks(texts, shard_bytes):
            row_slice = slice(offset, offset + len(shard))
            results.append(
                _match_shard(shard, ngrams, spans[row_slice], item_ids[row_slice])
            )
            offset = row_slice.stop
        return pa.concat_arrays(results)

    return arrow_udf(search_shards, _CONTAMINATION_SCHEMA).asNondeterministic()(
        "text", "spans", "item_ids"
    )


def _match_shard(
    texts: list[bytes], ngrams: _NgramIndex, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    words = WordBatch(texts, ALPHANUMERIC)
    starts, ends, text_item_pairs = _find_ngram_matches(words, ngrams)

    prev_starts, prev_ends = (field.to_numpy() for field in spans.flatten().flatten())
    word_offsets = np.repeat(words.offsets[:-1], spans.value_lengths().to_numpy())
    starts, ends = _merge_spans(
        np.append(starts, prev_starts + word_offsets),
        np.append(ends, prev_ends + word_offsets),
        words,
    )
    text_indices = words.owners[starts]

    matched_ids = [set(prev_ids) for prev_ids in item_ids.to_pylist()]
    for text_index, item_index in text_item_pairs:
        matched_ids[text_index].add(ngrams.item_ids[item_index])
    relative_spans = build_struct_array(
        first_word=starts - words.offsets[text_indices],
        end_word=ends - words.offsets[text_indices],
    )
    return build_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
        ),
        spans=build_list_array(text_indices, relative_spans, len(texts)),
        clean_text=_redact_spans(texts, words, starts, ends),
    )


def _find_ngram_matches(
    words: WordBatch, ngrams: _NgramIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word indices of every n-gram match, and the distinct (text, item) index pairs."""
    word_ids, vocabulary = words.numbered()
    index = FMIndex(np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT))
    symbols = (
        pc.add(pc.index_in(ngrams.vocabulary, vocabulary), _FIRST_WORD)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, counts = index.search(
        symbols[ngrams.words], ngrams.starts, ngrams.lengths
    )

    # Deduplicate n-grams shared by several items so that each is located only once.
    matched = np.flatnonzero(counts)
    matches = np.column_stack(
        (first_rows[matched], counts[matched], ngrams.lengths[matched])
    )
    unique_matches, inverse_indices = np.unique(matches, axis=0, return_inverse=True)
    ngram_indices, suffix_rows = expand_ranges(
        unique_matches[:, 0], unique_matches[:, 1]
    )
    positions = index.locate(suffix_rows)
    text_indices = (
        np.searchsorted(
            words.offsets + np.arange(len(words.offsets)), positions, side="right"
        )
        - 1
    )
    starts = positions - text_indices

    ngram_item_pairs = np.unique(
        np.column_stack((inverse_indices, ngrams.items[matched])), axis=0
    )
    ngram_text_pairs = np.unique(np.column_stack((ngram_indices, text_indices)), axis=0)
    item_counts = np.bincount(ngram_item_pairs[:, 0])
    text_rows, item_rows = expand_ranges(
        lengths_to_offsets(item_counts)[ngram_text_pairs[:, 0]],
        item_counts[ngram_text_pairs[:, 0]],
    )
    text_item_pairs = np.unique(
        np.column_stack(
            (ngram_text_pairs[text_rows, 1], ngram_item_pairs[item_rows, 1])
        ),
        axis=0,
    )
    return starts, starts + unique_matches[ngram_indices, 2], text_item_pairs


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, words: WordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        np.diff(words.owners[starts]) != 0
    )
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _redact_spans(
    texts: list[bytes], words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Redact the spans in each text. Texts without spans become null, to avoid sending them back to the JVM."""
    text_indices = words.owners[starts]
    byte_ranges = (
        np.column_stack((words.starts[starts], words.ends[ends - 1]))
        - words.text_starts[text_indices, None]
    )
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    redacted = [None] * len(texts)
    for i in np.unique(text_indices):
        boundaries = [0, *byte_ranges[offsets[i] : offsets[i + 1]].ravel(), None]
        redacted[i] = REDACTION_MARKER.encode().join(
            texts[i][start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
    return pa.array(redacted, pa.binary()).view(pa.string())
