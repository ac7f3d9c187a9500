"""Filter low-quality documents using heuristic rules and an isolation forest over text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col

from hushgate.llm.arrays import splitmix64, is_run_start, build_struct_array
from hushgate.llm.frames import (
    sample_labelled_texts,
    map_texts,
    flatten_struct,
    join_labels_to_features,
)
from hushgate.llm.isolation_forest import IsolationForest
from hushgate.llm.words import NON_SPACE, WordBatch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

# Character classes used to compute the text statistics.
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        "base_failed boolean",
        "anomaly double",
    ]
)
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score threshold above which a text is rejected."""

    forest: IsolationForest
    threshold: float


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    n_trees: int = 100,
    points_per_tree: int = 256,
    false_rejection_cost: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model from `labels` (`doc_id`, `quality`: 1 for good, 0 for bad).

    The forest is trained on a random sample of at most `max_examples` good documents, excluding those that fail the
    heuristic rules. The threshold is calibrated to minimize cost on all labelled documents that pass those rules,
    where rejecting a good document costs `false_rejection_cost` times as much as keeping a bad one.

    Null labels and ids are ignored, and duplicate rows each count. Unless both classes are present, only the
    heuristic rules reject documents.
    """
    labels = labels.select("doc_id", (col("quality") == 1).alias("label")).dropna()
    good_sample = sample_labelled_texts(
        documents, labels.filter("label"), max_examples, seed
    )
    features = good_sample.select(
        "draw",
        map_texts("text", _extract_passing_features, "array<double>").alias("features"),
    ).dropna()
    examples = features.orderBy("draw", "features").limit(max_examples).collect()
    feature_matrix = np.array([row.features for row in examples]).reshape(
        len(examples), -1 if examples else 0
    )
    forest = IsolationForest(feature_matrix, n_trees, points_per_tree, seed)

    scored = join_labels_to_features(
        documents, labels, lambda df: _with_quality_scores(df, forest).drop("text")
    )
    by_bucket = scored.filter("not base_failed").groupBy(
        ceil(col("anomaly") * _THRESHOLD_STEPS).alias("step"), "label"
    )
    histograms = np.zeros((2, _THRESHOLD_STEPS + 1))
    for bucket, label, count in by_bucket.count().collect():
        histograms[int(label), bucket] = count
    return QualityModel(
        forest, _select_min_cost_threshold(*histograms, false_rejection_cost)
    )


def _select_min_cost_threshold(
    bad_counts: np.ndarray, good_counts: np.ndarray, false_rejection_cost: float
) -> float:
    """Select the minimum-cost threshold from per-class score histograms. Ties use the middle one, as it is safest."""
    if not (bad_counts.any() and good_counts.any()):
        return 1.0
    cost = bad_counts.cumsum() + false_rejection_cost * (
        good_counts.sum() - good_counts.cumsum()
    )
    best_buckets = np.flatnonzero(cost == cost.min())
    return int(best_buckets[len(best_buckets) // 2]) / _THRESHOLD_STEPS


def evaluate_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Compute quality statistics for each full `text` and flag whether to keep it. Words are split on ASCII whitespace.

    Adds these columns, overwriting existing columns of the same name:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters among `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in trigrams that occur more than once, including the first occurrence;
    - `base_failed`: the text has fewer than 50 words, or over half of them are repeated;
    - `anomaly`: the isolation forest score; and `kept`: the text passes both the rules and the threshold.

    Rows are evaluated independently, with no shuffle. A null or empty text has no words, so it fails the rules.
    """
    is_kept = ~col("base_failed") & (col("anomaly") <= model.threshold)
    return _with_quality_scores(documents, model.forest).withColumn("kept", is_kept)


def _with_quality_scores(documents: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batch(texts: list[bytes]) -> pa.Array:
        stats = _compute_text_stats(texts)
        output_stats = {name: stats[name] for name in _COUNT_COLUMNS}
        return build_struct_array(
            **output_stats,
            base_failed=_fails_rules(stats),
            anomaly=forest.scores(_compute_features(stats)),
        )

    return flatten_struct(documents, map_texts("text", score_batch, _QUALITY_SCHEMA))


def _extract_passing_features(texts: list[bytes]) -> pa.Array:
    stats = _compute_text_stats(texts)
    return pa.array(
        list(_compute_features(stats)), pa.list_(pa.float64()), mask=_fails_rules(stats)
    )


def _fails_rules(stats: dict[str, np.ndarray]) -> np.ndarray:
    return (stats["n_words"] < MIN_WORDS) | (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )


def _compute_features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Compute per-word rates so length alone is not anomalous. Add-0.5 smoothing keeps all-zero counts from being constant."""
    per_word = [
        (count + 0.5) / (stats["n_words"] + 1)
        for name, count in stats.items()
        if name != "n_words"
    ]
    return np.column_stack(per_word)


def _compute_text_stats(texts: list[bytes]) -> dict[str, np.ndarray]:
    def count_bytes_excluding(characters: bytes) -> np.ndarray:
        return np.array(
            [len(text.translate(None, characters)) for text in texts], np.int64
        )

    words = WordBatch(texts, NON_SPACE, lower=False)
    byte_lengths = np.diff(words.text_starts) - 1
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return {
        "n_words": words.counts,
        "word_chars": count_bytes_excluding(_UNCOUNTED_BYTES),
        "n_symbols": byte_lengths - count_bytes_excluding(_SYMBOLS),
        "n_dup_lines": np.array(
            [_count_duplicate_lines(text) for text in texts], np.int64
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": byte_lengths - count_bytes_excluding(_CAPITALS),
        "n_punctuation": byte_lengths - count_bytes_excluding(_PUNCTUATION),
        "n_stutters": np.bincount(
            words.owners[1:][repeats_previous], minlength=len(texts)
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    text_indices, starts = words.windows(REPEAT_WINDOW)
    keys = words.window_hashes(REPEAT_WINDOW)[starts] ^ splitmix64(
        text_indices.astype(np.uint64)
    )
    order = np.argsort(keys)
    is_duplicate = ~is_run_start(keys[order])
    repeated_starts = starts[order[is_duplicate | np.roll(is_duplicate, -1)]]
    is_covered = np.zeros(len(words), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))
