"""Score texts with a language model trained on the corpus itself.

The model is class-based: P(token | context) = P(class | preceding classes) * P(token | class). A log-bilinear network
predicts the first factor, and token counts give the second. Each frequent token has its own class, and the rest are
bucketed by suffix. This keeps the network fixed in size and exactly normalised, while the counts remain a distributed
table that covers the full vocabulary.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from hushgate.llm.arrays import (
    find_in_sorted,
    build_list_array,
    lengths_to_offsets,
    splitmix64,
    build_struct_array,
)
from hushgate.llm.frames import map_texts, iter_text_chunks
from hushgate.llm.log_bilinear import LogBilinear, SoftmaxScorer, Trainer
from hushgate.llm.words import NON_SPACE, WordBatch
from hushgate.sources.workspace import materialize

# Tokens are word hashes. This one marks the end of every text and also pads the context of a text's first words.
END_TOKEN = 0

_NUM_SUFFIX_CLASSES = 128
_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_rest double, rare array<bigint>"


class TokenBatch:
    """The concatenated, dictionary-encoded tokens of a batch of texts."""

    def __init__(self, texts: list[bytes]):
        words = WordBatch(texts, NON_SPACE)
        encoded = pa.array(
            np.insert(words.hashes.view(np.int64), words.offsets[1:], END_TOKEN)
        ).dictionary_encode()
        self.indices = encoded.indices.to_numpy()
        self.distinct = encoded.dictionary.to_numpy()
        self.counts = words.counts + 1
        penultimate_bytes = words.bytes[np.maximum(words.ends - 2, words.starts)]
        word_suffixes = penultimate_bytes * np.uint16(256) + words.bytes[words.ends - 1]
        token_suffixes = np.empty(len(self.distinct), np.uint64)
        token_suffixes[self.indices] = np.insert(word_suffixes, words.offsets[1:], 0)
        self.endings = (splitmix64(token_suffixes) % _NUM_SUFFIX_CLASSES).astype(
            np.int32
        )

    def examples(
        self, shortlist: np.ndarray, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context (the preceding class IDs in its text) and its own class ID."""
        shortlist_indices = find_in_sorted(shortlist, self.distinct)
        class_ids = np.where(
            shortlist_indices < 0, self.endings, _NUM_SUFFIX_CLASSES + shortlist_indices
        )[self.indices]
        contexts = np.column_stack(
            [np.roll(class_ids, lag) for lag in range(1, context_size + 1)]
        )
        padding_id = _NUM_SUFFIX_CLASSES + np.searchsorted(shortlist, END_TOKEN)
        for lag in range(1, context_size):
            contexts[contexts[:, lag - 1] == padding_id, lag] = padding_id
        return contexts, class_ids


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, as returned by `fit_language_model`."""

    counts: DataFrame  # The `count` of every `token` in the training texts.
    total: int  # Total number of training tokens.
    distinct: int  # Vocabulary size.
    shortlist: np.ndarray  # Sorted tokens that have their own class.
    masses: (
        np.ndarray
    )  # Per-class sum of count + 1 over its tokens, including one unseen token.
    network: LogBilinear


def fit_language_model(
    documents: DataFrame,
    shortlist_tokens: int = 896,
    context_size: int = 2,
    dimensions: int = 16,
    num_rounds: int = 3,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on every `text`, split into words on ASCII whitespace and followed by an end token.

    ASCII letters are lowercased, and words are identified by a 64-bit hash. The corpus is sharded by `doc_id` into
    `num_rounds` shards. In each round, every task trains a replica of the network on its part of one shard, and Spark
    averages the replicas.

    Null texts are treated as empty, and duplicate rows are all counted. Empty input gives a model whose only token is
    the end token.
    """
    partial_counts = documents.select("text").mapInArrow(
        _count_tokens, "token bigint, ending int, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )
    suffix_stats = (
        counts.groupBy("ending")
        .agg(F.sum("count").alias("total"), F.count("*").alias("tokens"))
        .collect()
    )
    top_tokens = (
        counts.orderBy(col("token") != END_TOKEN, desc("count"), "token")
        .limit(shortlist_tokens)
        .collect()
    )

    shortlist = np.array(
        sorted({END_TOKEN, *(row.token for row in top_tokens)}), np.int64
    )
    masses = np.ones(_NUM_SUFFIX_CLASSES + len(shortlist))
    for suffix_class, total, num_distinct in suffix_stats:
        masses[suffix_class] += total + num_distinct
    for token, suffix_class, count in top_tokens:
        masses[suffix_class] -= count + 1
        masses[_NUM_SUFFIX_CLASSES + np.searchsorted(shortlist, token)] = count + 1

    network = LogBilinear(masses / masses.sum(), context_size, dimensions, seed)
    for shard in range(num_rounds):
        texts = documents.filter(
            pmod(xxhash64("doc_id"), lit(num_rounds)) == shard
        ).select("text")
        network = _train_and_average(
            network, texts, shortlist, learning_rate / (shard + 1), (seed, shard)
        )
    total = sum(row.total for row in suffix_stats)
    vocab_size = sum(row.tokens for row in suffix_stats)
    return LanguageModel(counts, total, vocab_size, shortlist, masses, network)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunks = map(TokenBatch, iter_text_chunks(batch["text"]))
        tables = [
            pa.table(
                [c.distinct, c.endings, np.bincount(c.indices)],
                ["token", "ending", "n"],
            )
            for c in chunks
        ]
        summed = (
            pa.concat_tables(tables)
            .group_by(["token", "ending"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from summed.rename_columns({"n_sum": "count"}).to_batches()


def _train_and_average(
    network: LogBilinear,
    texts: DataFrame,
    shortlist: np.ndarray,
    learning_rate: float,
    seed: tuple,
) -> LogBilinear:
    """Train one replica of the network per partition and return their average, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, num_tokens = copy.deepcopy(network), 0
        trainer = Trainer(
            replica,
            learning_rate,
            np.random.default_rng([*seed, TaskContext.get().partitionId()]),
        )
        for batch in batches:
            for tokens in map(TokenBatch, iter_text_chunks(batch["text"])):
                trainer.learn(*tokens.examples(shortlist, replica.context))
                num_tokens += len(tokens.indices)
        if num_tokens:
            yield pa.record_batch({"seen": [num_tokens], "weights": [replica.weights]})

    replica_weights = texts.mapInArrow(
        train_partition, "seen bigint, weights array<float>"
    ).select("seen", posexplode("weights"))
    means = (
        replica_weights.groupBy("pos")
        .agg((F.sum(col("col") * col("seen")) / F.sum("seen")).alias("mean"))
        .toArrow()
    )
    averaged = copy.deepcopy(network)
    averaged.weights[means["pos"].to_numpy()] = means["mean"].to_numpy()
    return averaged


def score_texts(
    documents: DataFrame, model: LanguageModel, broadcast_tokens: int = 1 << 21
) -> DataFrame:
    """Score each `text` in full. Return one row per input row, with its `doc_id` and:

    - `n_tokens`: the number of tokens;
    - `n_known`: the number of those tokens that were seen in training;
    - `score`: the log10 probability of the text under the model;
    - `base_score`: the log10 probability under an add-one smoothed unigram baseline.

    Counts of tokens with a relative frequency of at least 1 / `broadcast_tokens` are sent to every task, so at most
    `broadcast_tokens` counts are sent. Rarer tokens are joined to the counts table. This does not affect the result.

    A null or empty text has only the end token. IDs may be null or duplicated. Other columns are dropped.
    """
    is_common = col("count") >= model.total / broadcast_tokens
    common_counts = (
        model.counts.filter(is_common)
        .select("token", "count")
        .toArrow()
        .sort_by("token")
    )
    scorer = _Scorer(
        model, common_counts["token"].to_numpy(), common_counts["count"].to_numpy()
    )
    scored = documents.select(
        "doc_id", map_texts("text", scorer.score, _PARTIAL_SCORES_SCHEMA).alias("part")
    )
    partial_scores = materialize(
        scored.select(monotonically_increasing_id().alias("row"), "doc_id", "part.*")
    )

    rare_counts = partial_scores.select("row", explode("rare").alias("token")).join(
        model.counts.filter(~is_common), "token"
    )
    rare_totals = rare_counts.groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("log_rare")
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    return partial_scores.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        (
            log_counts - col("n_tokens") * math.log10(model.total + model.distinct + 1)
        ).alias("base_score"),
        (log_counts + col("log_rest")).alias("score"),
    )


class _Scorer:
    """Executor-side scorer holding the parts of the model that fit in a task's memory."""

    def __init__(
        self, model: LanguageModel, common_tokens: np.ndarray, common_counts: np.ndarray
    ):
        self._probabilities = SoftmaxScorer(model.network)
        self._context = model.network.context
        self._shortlist = model.shortlist
        self._log_masses = np.log10(model.masses)
        self._common_tokens = common_tokens
        self._common_counts = np.append(common_counts, 0)

    def score(self, texts: list[bytes]) -> pa.Array:
        """Return each text's rare tokens and its partial score, which omits their log10(count + 1) terms."""
        tokens = TokenBatch(texts)
        contexts, class_ids = tokens.examples(self._shortlist, self._context)
        log_rest = (
            self._probabilities.logarithms(contexts, class_ids) / math.log(10)
            - self._log_masses[class_ids]
        )
        counts = self._common_counts[
            find_in_sorted(self._common_tokens, tokens.distinct)
        ]
        rare_positions = np.flatnonzero((counts == 0)[tokens.indices])
        starts = lengths_to_offsets(tokens.counts)[:-1]
        text_indices = np.repeat(np.arange(len(texts)), tokens.counts)[rare_positions]
        return build_struct_array(
            n_tokens=tokens.counts,
            n_known=tokens.counts - np.bincount(text_indices, minlength=len(texts)),
            log_counts=np.add.reduceat(np.log10(counts + 1)[tokens.indices], starts),
            log_rest=np.add.reduceat(log_rest, starts),
            rare=build_list_array(
                text_indices,
                tokens.distinct[tokens.indices[rare_positions]],
                len(texts),
            ),
        )
