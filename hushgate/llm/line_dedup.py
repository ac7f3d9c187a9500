"""Remove near-duplicate lines across a corpus with an exact set-similarity join built from native Spark functions.

The prefix, positional and length filters are from Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). The bitmap filter is from Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set
Similarity Joins with Bitwise Operations" (2020). None of them introduces false negatives.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    array_union,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    contains,
    explode,
    floor,
    get,
    getbit,
    inline,
    isnotnull,
    lit,
    log2,
    ltrim,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from hushgate.functions.evaluation import with_optimizer_barrier
from hushgate.llm.frames import document_key, threshold_to_fraction, unique_column_name
from hushgate.operators.joins import skew_aware_join, prefilter_by_keys
from hushgate.sources.workspace import (
    IterationTable,
    ScratchFolder,
    intermediate_tables,
    materialize,
)

# Word delimiters within a line, other than the space character.
_NON_SPACE_WHITESPACE = "\t\v\f\r"

# Most lines have at most this many distinct words. Larger sets would saturate a 64-bit bitmap, so they use 128 bits.
_TYPICAL_WORD_COUNT = 64

# The number of words per line whose bitmap bits are set by generated code, and the size of each unrolled block.
_COMPILED_WORDS, _WORDS_PER_BLOCK = 128, 32

# Sets are compared only within a size band. Narrower bands mean fewer comparisons, but more sets that span two bands.
_BANDS_PER_DOUBLING = 3

# The number of low-order token bits dropped from postings. The resulting collisions only add extra candidates.
_SPARED_BITS = 24

# The initial number of candidates per token that a line is compared with, and the growth factor while it is unmatched.
_FIRST_PARTNERS, _MORE_PARTNERS = 16, 64


def remove_similar_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    frequency_bits: int = 16,
    hot_token_lines: int = 2_000,
) -> DataFrame:
    """Remove each line whose word set has a Jaccard similarity of at least `threshold` with an earlier line's.

    Lines are split on line feeds. Words are split on ASCII whitespace and compared exactly. Lines are ordered by
    `doc_id`, then by line number, and an earlier line counts even if it is itself removed. `text` is rewritten, and
    `n_lines` and `n_removed` are added, overwriting any existing columns with those names.

    Word frequencies are counted over the whole corpus in a table of 2 ** `frequency_bits` buckets that is sent to every
    task. A token that occurs in the prefixes of more than `hot_token_lines` lines is treated as a hot key and is never
    self-joined in a single task. Both settings affect only performance.

    Blank lines are always kept, and a null text stays null and has no lines. Null IDs sort first. Different texts with
    the same ID are ordered by their hash, and rows with the same ID and text all get the same result.
    """
    if not 1 <= frequency_bits <= 20:
        raise ValueError(f"frequency_bits must be from 1 to 20, not {frequency_bits}.")
    min_jaccard = threshold_to_fraction(threshold)
    texts = documents.select(document_key().alias("document"), "text")
    result_folder = ScratchFolder(documents.sparkSession)
    with intermediate_tables(documents.sparkSession):
        frequencies = _compute_word_frequencies(texts, frequency_bits)
        word_sets = materialize(_distinct_word_sets(texts, frequencies, min_jaccard))
        duplicate_ids = _find_duplicate_sets(
            texts,
            materialize(
                _prune_postings(word_sets, frequencies, min_jaccard, hot_token_lines)
            ),
            min_jaccard,
        )
        unique_lines = word_sets.join(duplicate_ids, "set_id", "left_anti").select(
            "origin.*"
        )
        retained_lines = result_folder.write(
            _collect_by_document(
                unique_lines, collect_list("line_number").alias("line_numbers")
            )
        )
    return _rebuild_texts(documents, retained_lines)


def _split_on_whitespace(line_col: str) -> Column:
    """Split on whitespace, keeping empty strings. Lines with only spaces use a literal split, which is twice as fast."""
    as_bytes = col(line_col).cast("binary")
    has_other_whitespace = reduce(
        operator.or_,
        (contains(as_bytes, lit(char.encode())) for char in _NON_SPACE_WHITESPACE),
    )
    return when(has_other_whitespace, split(line_col, r"\s")).otherwise(
        split(line_col, " ")
    )


def _split_words(line_col: str) -> Column:
    return array_remove(_split_on_whitespace(line_col), "")


def _lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "document", posexplode(split("text", "\n")).alias("line_number", "line")
    )


def _collect_by_document(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate rows by `document`. Spark sorts them to do so, which is much faster on a numeric key than a struct."""
    return (
        df.groupBy(col("document.text_hash").alias("text_hash"), "document")
        .agg(agg_expr)
        .drop("text_hash")
    )


@dataclass(frozen=True)
class _WordFrequencies:
    """Word counts per hash bucket. A word's bucket is given by the leading bits of its hash.

    A token is the word hash with those bits replaced by the bucket's frequency rank. Sorting tokens therefore puts
    rare words first, and distinct hashes map to distinct tokens.
    """

    spark: SparkSession
    counts: list[int]

    def flips(self) -> Column:
        """Return an array with one XOR mask per bucket, which converts that bucket's hashes to tokens.

        This is a scalar subquery because a literal would add over a megabyte to every query plan description.
        """
        num_buckets = len(self.counts)
        ranks = {
            bucket: rank
            for rank, bucket in enumerate(
                sorted(range(num_buckets), key=self.counts.__getitem__)
            )
        }
        xor_masks = [
            self._first_of(bucket ^ ranks[bucket]) for bucket in range(num_buckets)
        ]
        return self.spark.createDataFrame(pa.table({"flips": [xor_masks]})).scalar()

    def token(self, word_hash: Column, masks_col: str | None = None) -> Column:
        """Convert a word hash to its token. Lambdas cannot contain subqueries, so in one, pass a `flips()` column name."""
        bucket = _hash_slot(word_hash, len(self.counts).bit_length() - 1)
        return zeroifnull(
            word_hash.bitwiseXOR(
                (col(masks_col) if masks_col else self.flips())[bucket]
            )
        )

    def may_exceed(self, token: Column, max_count: int) -> Column:
        """Check whether the token's bucket has more than `max_count` occurrences."""
        cutoff_rank = sum(count <= max_count for count in self.counts)
        return (
            token >= self._first_of(cutoff_rank)
            if cutoff_rank < len(self.counts)
            else lit(False)
        )

    def _first_of(self, rank: int) -> int:
        return (rank << 64) // len(self.counts) - (1 << 63)


def _hash_slot(word_hash: Column, bits: int) -> Column:
    return shiftrightunsigned(word_hash, 64 - bits)


def _compute_word_frequencies(texts: DataFrame, bits: int) -> _WordFrequencies:
    words = _lines(texts).select(explode(_split_on_whitespace("line")).alias("word"))
    counts = dict(words.groupBy(_hash_slot(xxhash64("word"), bits)).count().collect())
    return _WordFrequencies(
        texts.sparkSession, [counts.get(bucket, 0) for bucket in range(1 << bits)]
    )


def _parity_bitmap(indicator: Callable[[Column], Column]) -> Column:
    """Build a 64-bit bitmap in which each of the `tokens` toggles one bit if `indicator` returns 1 rather than 0."""

    def bit_mask(token: Column) -> Column:
        return call_function(
            "shiftleft", indicator(token).cast("long"), token.bitwiseAND(63).cast("int")
        )

    size = F.size("tokens")
    empty_bitmap = lit(0).cast("long")
    remaining_tokens = F.slice("tokens", _COMPILED_WORDS + 1, size)
    bitmap = aggregate(
        remaining_tokens,
        empty_bitmap,
        lambda acc, token: acc.bitwiseXOR(bit_mask(token)),
    )
    # Spark interprets `aggregate` but generates code for these unrolled blocks. A line evaluates only those it needs.
    for end in range(_COMPILED_WORDS, 0, -_WORDS_PER_BLOCK):
        block = (
            zeroifnull(bit_mask(get("tokens", index)))
            for index in range(end - _WORDS_PER_BLOCK, end)
        )
        bitmap = reduce(
            lambda acc, mask: acc.bitwiseXOR(mask),
            block,
            when(size > end, bitmap).otherwise(empty_bitmap),
        )
    return bitmap


def _distinct_word_sets(
    texts: DataFrame, frequencies: _WordFrequencies, min_jaccard: Fraction
) -> DataFrame:
    """Return one row per distinct word set, with its first occurrence, size, prefix (rarest tokens) and bitmap.

    Each word toggles one bit of `bitmap`. Large sets also get `half`, a bitmap over a fixed half of the vocabulary.
    """
    raw_hashes = array_distinct(
        transform(_split_on_whitespace("line"), lambda word: xxhash64(word))
    )
    hashes = with_optimizer_barrier(array_remove(raw_hashes, xxhash64(lit(""))))
    hashed = _lines(texts).select(
        struct("document", "line_number").alias("origin"), hashes.alias("hashes")
    )
    tokens = sort_array(
        transform("hashes", lambda word_hash: frequencies.token(word_hash, "flips"))
    )
    tokenized = hashed.withColumn("flips", frequencies.flips()).select(
        "origin", tokens.alias("tokens")
    )
    size = F.size("tokens").cast("long")
    max_missing = call_function(
        "div",
        size * (min_jaccard.denominator - min_jaccard.numerator),
        lit(min_jaccard.denominator),
    )
    word_sets = tokenized.groupBy(
        xxhash64("tokens").alias("digest"),
        size.alias("size"),
        _parity_bitmap(lambda _: lit(1)).alias("bitmap"),
        when(
            size > _TYPICAL_WORD_COUNT,
            _parity_bitmap(lambda token: getbit(token, lit(6))),
        ).alias("half"),
        F.slice("tokens", 1, (max_missing + 1).cast("int")).alias("prefix"),
    ).agg(F.min("origin").alias("origin"))
    return word_sets.drop("digest").withColumn("set_id", monotonically_increasing_id())


def _join_side_columns(column: str) -> tuple[Column, Column]:
    """Return the column from both sides of a join, which are aliased `own` and `other`."""
    return col(f"own.{column}"), col(f"other.{column}")


def _is_similar_by_overlap(
    overlap: Column, size_sum: Column, min_jaccard: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given the size of their intersection."""
    return (
        overlap * (min_jaccard.numerator + min_jaccard.denominator)
        >= size_sum * min_jaccard.numerator
    )


def _is_similar_by_difference(
    difference: Column, size_sum: Column, min_jaccard: Fraction
) -> Column:
    """Check whether two sets meet the Jaccard threshold, given the size of their symmetric difference."""
    upper_bound = size_sum * (min_jaccard.denominator - min_jaccard.numerator)
    return (
        difference.cast("long") * (min_jaccard.denominator + min_jaccard.numerator)
        <= upper_bound
    )


def _join_postings(
    left: DataFrame,
    right: DataFrame,
    min_jaccard: Fraction,
    condition: Column,
    how: str,
) -> DataFrame:
    """Join postings on `token`, applying filters that any two similar sets pass at their rarest shared token."""
    (size, other_size), (max_size, other_max_size) = _join_side_columns(
        "size"
    ), _join_side_columns("largest_partner")
    length_and_position_filter = (other_size <= max_size) & (size <= other_max_size)
    full_xor, half_xor = (
        zeroifnull(Column.bitwiseXOR(*_join_side_columns(bitmap)))
        for bitmap in ("bitmap", "half")
    )
    hamming_distance = bit_count(half_xor) + bit_count(full_xor.bitwiseXOR(half_xor))
    bitmap_filter = _is_similar_by_difference(
        hamming_distance, size + other_size, min_jaccard
    )
    # This is implied by the other filters, but runs first because it is cheap and rejects nearly all pairs.
    prefilter = _is_similar_by_difference(
        bit_count(full_xor), size + max_size, min_jaccard
    )
    filters = [
        col("own.token") == col("other.token"),
        prefilter,
        length_and_position_filter,
        bitmap_filter,
        condition,
    ]
    return left.alias("own").join(right.alias("other"), filters, how)


def _build_prefix_postings(word_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Explode prefixes into postings. `largest_partner` is the largest set size that could first match at that token.

    If a token is the rarest that two sets share, their overlap is limited to the tokens from that position on. This is
    the positional filter, or the length filter at position 0. The join key also includes the set's size band, so sets
    of very different sizes are never compared. A set that could match a larger one is also posted in that set's band.
    """
    size = col("size")
    scaled_max_overlap = (size - col("position")) * (
        min_jaccard.numerator + min_jaccard.denominator
    )
    max_size = (
        call_function("div", scaled_max_overlap, lit(min_jaccard.numerator)) - size
    )
    exploded = word_sets.withColumn("own_band", _size_band(size)).select(
        "*", posexplode("prefix").alias("position", "token")
    )
    last_band = when(max_size > size, _size_band(max_size)).otherwise(col("own_band"))
    banded = exploded.withColumn("band", explode(sequence("own_band", last_band)))
    join_key = shiftleft(
        shiftright("token", _SPARED_BITS).bitwiseXOR(col("band")), _SPARED_BITS
    )
    return banded.select(
        join_key.alias("token"),
        "set_id",
        size,
        "bitmap",
        "half",
        max_size.alias("largest_partner"),
    )


def _size_band(size: Column) -> Column:
    return floor(log2(size + 0.5) * _BANDS_PER_DOUBLING)


def _prune_postings(
    word_sets: DataFrame,
    frequencies: _WordFrequencies,
    min_jaccard: Fraction,
    hot_token_lines: int,
) -> DataFrame:
    """Return the postings that have a candidate match, with their `origin`. Hot-token postings are kept unchecked."""
    postings = _build_prefix_postings(word_sets, min_jaccard)
    frequent_postings = postings.filter(
        frequencies.may_exceed(col("token"), hot_token_lines)
    )
    hot_tokens = materialize(
        frequent_postings.groupBy("token")
        .count()
        .filter(col("count") > hot_token_lines)
        .select("token")
    )
    # Spark reuses the shuffle only if both join sides are identical, so filter nulls before it infers a check on one side.
    cold_postings = skew_aware_join(postings, hot_tokens, ["token"], "left_anti")
    cold_postings = cold_postings.filter(
        reduce(operator.and_, map(isnotnull, cold_postings.drop("half").columns))
    )
    cold_candidates = _join_postings(
        cold_postings,
        cold_postings,
        min_jaccard,
        col("own.set_id") != col("other.set_id"),
        "left_semi",
    )
    candidates = cold_candidates.unionByName(
        skew_aware_join(frequent_postings, hot_tokens, ["token"], "left_semi")
    )
    return candidates.join(word_sets.select("set_id", "origin"), "set_id")


def _find_duplicate_sets(
    texts: DataFrame, postings: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return the `set_id` of every set that is similar to an earlier set.

    Sets that share a rare token are compared in a single self-join. One match is enough to mark a duplicate, so for a
    frequent token, each set is compared first with the earliest set and then with growing batches of the others, until
    it matches or none remain. This keeps the cost linear for large clusters of near-duplicates.
    """
    lines = materialize(_get_representative_lines(texts, postings))
    rare_postings, frequent_postings = _split_postings_by_frequency(postings)
    schedule = IterationTable(
        frequent_postings, last_turn=coalesce(F.max("turn"), lit(0))
    )
    is_earlier = col("other.origin") < col("own.origin")

    duplicate_ids = postings.select("set_id").limit(0)
    batch_start, batch_end = 0, 0
    while batch_start <= schedule.totals["last_turn"]:
        pending = schedule.rows.filter((col("turn") > 0) & (col("sets") >= batch_start))
        unmatched = pending.join(duplicate_ids, "set_id", "left_anti")
        batch = schedule.rows.filter(col("turn").between(batch_start, batch_end))
        pairs = _select_candidate_pairs(
            _join_postings(unmatched, batch, min_jaccard, is_earlier, "inner")
        )
        if batch_start == 0:
            pairs = pairs.unionByName(
                _select_candidate_pairs(
                    _join_postings(
                        rare_postings, rare_postings, min_jaccard, is_earlier, "inner"
                    )
                )
            )
        duplicate_ids = duplicate_ids.unionByName(
            materialize(_verify_pairs(pairs.distinct(), lines, min_jaccard))
        )
        batch_start = batch_end + 1
        batch_end = max(batch_end * _MORE_PARTNERS, _FIRST_PARTNERS)
    return duplicate_ids


def _split_postings_by_frequency(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split postings into rare and frequent tokens. The latter get a count (`sets`) and a comparison order (`turn`)."""
    token_counts = postings.groupBy("token").agg(F.count("*").alias("sets"))
    frequent_tokens = materialize(token_counts.filter(col("sets") > _FIRST_PARTNERS))
    frequent_postings = skew_aware_join(postings, frequent_tokens, ["token"], "inner")
    earliest_origins = frequent_postings.groupBy("token").agg(
        F.min("origin").alias("earliest")
    )
    comparison_order = when(col("origin") == col("earliest"), 0).otherwise(
        pmod(xxhash64("origin"), col("sets")) + 1
    )
    scheduled_postings = (
        skew_aware_join(frequent_postings, earliest_origins, ["token"], "inner")
        .withColumn("turn", comparison_order)
        .drop("earliest")
    )
    return (
        skew_aware_join(postings, frequent_tokens, ["token"], "left_anti"),
        scheduled_postings,
    )


def _get_representative_lines(texts: DataFrame, postings: DataFrame) -> DataFrame:
    """Re-read from `texts` the line where each set in `postings` first occurs."""
    origins = postings.select("set_id", "origin.*").distinct()
    line_refs = collect_list(struct("line_number", "set_id")).alias("wanted")
    refs_by_document = IterationTable(
        _collect_by_document(origins, line_refs), count=F.count("*")
    )
    source_texts = prefilter_by_keys(
        texts,
        refs_by_document.rows.select("document"),
        refs_by_document.totals["count"],
    ).dropDuplicates(["document"])
    split_texts = source_texts.join(refs_by_document.rows, "document").select(
        split("text", "\n").alias("lines"), "wanted"
    )
    return split_texts.select("lines", inline("wanted")).select(
        "set_id", get("lines", "line_number").alias("line")
    )


def _select_candidate_pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        *_join_side_columns("set_id"), operator.add(*_join_side_columns("size"))
    ).toDF("set_id", "other_id", "both_sizes")


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    line_pairs = skew_aware_join(
        skew_aware_join(pairs, lines, ["set_id"], "inner"),
        lines.toDF("other_id", "other"),
        ["other_id"],
        "inner",
    )
    # The set sizes are known, so derive the overlap from the union. Each word then needs only one hash table lookup.
    overlap = col("both_sizes") - F.size(
        array_union(_split_words("line"), _split_words("other"))
    )
    return (
        line_pairs.filter(
            _is_similar_by_overlap(overlap, col("both_sizes"), min_jaccard)
        )
        .select("set_id")
        .distinct()
    )


def _rebuild_texts(documents: DataFrame, retained_lines: DataFrame) -> DataFrame:
    """Rebuild each text from its retained lines and its blank lines."""
    key_col, retained_col, lines_col, indices_col = (
        unique_column_name(documents, name)
        for name in ("_key", "_listed", "_lines", "_numbers")
    )
    # Precompute the join key. As a join expression, it would rehash both texts on every sort comparison.
    keyed = documents.withColumn(key_col, document_key())
    joined = keyed.join(
        retained_lines.select(struct("*").alias(retained_col)),
        col(key_col) == col(retained_col).document,
        "left",
    )
    whitespace = lit(" " + _NON_SPACE_WHITESPACE)
    blank_indices = array_compact(
        transform(
            lines_col, lambda line, index: when(ltrim(line, whitespace) == "", index)
        )
    )
    output_indices = sort_array(
        array_union(blank_indices, coalesce(col(retained_col).line_numbers, array()))
    )
    indexed = joined.withColumn(
        lines_col, with_optimizer_barrier(split("text", "\n"))
    ).withColumn(indices_col, output_indices)
    return indexed.withColumns(
        {
            "text": with_optimizer_barrier(
                array_join(
                    transform(indices_col, lambda index: get(lines_col, index)), "\n"
                )
            ),
            "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
            "n_removed": coalesce(
                array_size(lines_col) - array_size(indices_col), lit(0)
            ).cast("long"),
        }
    ).drop(key_col, retained_col, lines_col, indices_col)
