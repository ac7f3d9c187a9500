"""Generate candidates for a set similarity join by recursively bucketing sets on shared tokens.

This follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each set is first
reduced to a MinHash sketch, and two sketches match at a position with probability equal to the sets' Jaccard
similarity. A path is a sequence of tokens, and its bucket holds the sets that contain all of them. Spark splits
buckets until each fits in a task, and the task keeps splitting until they are small enough for brute force.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    size,
    substring,
    xxhash64,
)

from hushgate.llm.arrays import splitmix64, is_run_start
from hushgate.llm.frames import map_groups
from hushgate.operators.joins import skew_aware_join
from hushgate.sources.workspace import IterationTable, materialize

SKETCH_TOKENS = 128

_TOKEN_BYTES = 4
_HASH_MULTIPLIERS = (
    splitmix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_LINK_SCHEMA = "node bigint, neighbour bigint"

# Expected number of child buckets in which a pair at the similarity threshold still collides.
_BRANCHING_FACTOR = 1.2
# Number of standard deviations by which the sketches may underestimate a pair's similarity.
_SKETCH_SLACK = 4
# Maximum split rounds in Spark. A bucket that is still oversized holds sets so similar that all are candidates.
_MAX_SPLITS = 16


def compute_minhash_sketches(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return one MinHash sketch per set of hashes. Sets are given by their start offsets and must be non-empty."""
    elements = elements.astype(np.uint32)
    permuted = np.empty_like(elements)
    sketches = np.empty((len(starts), SKETCH_TOKENS), "<u4")
    for position, multiplier in enumerate(_HASH_MULTIPLIERS):
        sketches[:, position] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts
        )
    return sketches


@dataclass(frozen=True)
class ChosenPathConfig:
    """Settings and derived parameters for a Chosen Path search."""

    threshold: float = 0.8
    recall: float = 0.999
    brute_force_sets: int = 64
    sets_per_task: int = 20_000
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
            )

    @property
    def branching(self) -> float:
        """The mean number of tokens that a bucket is split on."""
        return _BRANCHING_FACTOR / self.threshold

    @property
    def recall_per_run(self) -> float:
        """The probability that a pair at the threshold shares a path at every depth, modelled as a branching process."""
        min_branches = math.floor(self.branching)
        extra_branch_prob = self.branching % 1
        survival_prob = 1.0
        for _ in range(1000):
            extinction_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - extinction_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * extinction_prob
            )
        return self.threshold * survival_prob

    @property
    def runs(self) -> int:
        """The number of independent runs needed to reach the target recall."""
        miss_prob = 1 - self.recall_per_run
        return next(
            runs for runs in itertools.count(1) if 1 - miss_prob**runs >= self.recall
        )

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching sketch tokens for two sets to be a candidate pair."""
        stddev = math.sqrt(SKETCH_TOKENS * self.threshold * (1 - self.threshold))
        return SKETCH_TOKENS * self.threshold - _SKETCH_SLACK * stddev


def find_candidate_links(sets_df: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Return edges (`node`, `neighbour`) connecting the potentially similar sets in `sets_df` (`set_id`, `sketch`).

    Each bucket emits only enough edges to connect its candidates, never all pairs. All runs share the same Spark jobs.
    """
    root_paths = [
        _step(xxhash64(lit(config.seed), lit(run))) for run in range(config.runs)
    ]
    paths_df = sets_df.select("set_id", explode(array(*root_paths)).alias("path"))
    link_dfs = []
    for depth in itertools.count(1):
        buckets_df = (
            paths_df.groupBy("path")
            .agg(count("*").alias("size"), F.min("set_id").alias("pivot"))
            .filter("size > 1")
        )
        is_oversized = col("size") > config.sets_per_task
        sketches_df = skew_aware_join(paths_df, buckets_df, ["path"], "inner").join(
            sets_df.select("set_id", "sketch"), "set_id"
        )
        members = IterationTable(sketches_df, unfinished=count_if(is_oversized))
        small_df = members.rows.filter(~is_oversized).select("path", "set_id", "sketch")
        link_dfs.append(
            map_groups(
                small_df,
                "path",
                "set_id",
                lambda *bucket: _link_bucket(*bucket, config),
                _LINK_SCHEMA,
            )
        )
        if not members.totals["unfinished"]:
            return _union_all(link_dfs)
        oversized_df = materialize(
            _with_pivot_similarity(members.rows.filter(is_oversized))
        )
        is_similar = lit(depth >= _MAX_SPLITS) | (
            col("likeness") >= config.least_agreement
        )
        link_dfs.append(
            oversized_df.filter(is_similar).select(
                col("set_id").alias("node"), col("pivot").alias("neighbour")
            )
        )
        paths_df = _extend_paths(oversized_df.filter(~is_similar), config)


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return dfs[0].unionByName(_union_all(dfs[1:])) if dfs[1:] else dfs[0]


def _step(random_hash: Column) -> Column:
    """Return the hash of the path extended with the sketch token that `random_hash` selects."""
    position = pmod(random_hash, lit(SKETCH_TOKENS)).cast("int")
    return xxhash64(
        random_hash, substring("sketch", position * _TOKEN_BYTES + 1, _TOKEN_BYTES)
    )


def _extend_paths(members_df: DataFrame, config: ChosenPathConfig) -> DataFrame:
    num_branches = floor(config.branching + pmod("path", lit(1024)) / 1024)
    branched_df = members_df.withColumn(
        "branch", explode(sequence(lit(1), num_branches))
    )
    return branched_df.select("set_id", _step(xxhash64("path", "branch")).alias("path"))


def _with_pivot_similarity(members_df: DataFrame) -> DataFrame:
    """Add `likeness`: the mean number of sketch tokens in which a bucket's sets match its pivot."""

    def matches_pivot(start: Column) -> Column:
        return substring("sketch", start, _TOKEN_BYTES) == substring(
            "pivot_sketch", start, _TOKEN_BYTES
        )

    pivots_df = members_df.filter("set_id = pivot").select(
        "path", col("sketch").alias("pivot_sketch")
    )
    match_count = size(
        F.filter(sequence(lit(1), length("sketch"), lit(_TOKEN_BYTES)), matches_pivot)
    )
    similarity_df = (
        skew_aware_join(members_df, pivots_df, ["path"], "inner")
        .groupBy("path")
        .agg(avg(match_count).alias("likeness"))
    )
    return skew_aware_join(members_df, similarity_df, ["path"], "inner")


def _link_bucket(
    path: int,
    set_ids: tuple[int],
    packed_sketches: tuple[bytes],
    config: ChosenPathConfig,
) -> Iterator[tuple]:
    """Finish splitting one bucket locally, and link each set to the first set in its connected component."""
    sketches = np.frombuffer(b"".join(packed_sketches), "<u4").reshape(
        len(set_ids), SKETCH_TOKENS
    )
    rng = (
        np.random.default_rng(abs(path))
        if len(set_ids) > config.brute_force_sets
        else None
    )
    roots = np.arange(len(set_ids))
    buckets = [roots.copy()]
    while buckets:
        members = buckets.pop()
        if len(members) <= config.brute_force_sets:
            _union_similar_sets(members, members, sketches, roots, config)
            continue
        # Brute-force sets similar to the whole bucket: splitting would replicate them faster than it shrinks the bucket.
        bucket_sketch = sketches[
            rng.choice(members, SKETCH_TOKENS), np.arange(SKETCH_TOKENS)
        ]
        needs_brute_force = (sketches[members] == bucket_sketch).mean(
            axis=1
        ) * config.branching > 0.75
        _union_similar_sets(
            members[needs_brute_force], members, sketches, roots, config
        )
        remaining = members[~needs_brute_force]
        for position in rng.integers(
            SKETCH_TOKENS, size=int(config.branching + rng.random())
        ):
            buckets += _split(remaining, sketches[remaining, position])
    return (
        (set_ids[member], set_ids[root])
        for member, root in enumerate(roots)
        if member != root
    )


def _split(members: np.ndarray, tokens: np.ndarray) -> list[np.ndarray]:
    """Group the members by token, dropping singleton groups."""
    order = np.argsort(tokens, kind="stable")
    boundaries = np.append(np.flatnonzero(is_run_start(tokens[order])), len(members))
    return [
        members[order[boundaries[run] : boundaries[run + 1]]]
        for run in np.flatnonzero(np.diff(boundaries) > 1)
    ]


def _union_similar_sets(
    queries: np.ndarray,
    candidates: np.ndarray,
    sketches: np.ndarray,
    roots: np.ndarray,
    config: ChosenPathConfig,
) -> None:
    """Compare each query set with the candidates outside its component, and merge matches in `roots` in place."""
    for query in queries:
        unconnected = candidates[roots[candidates] != roots[query]]
        if not len(unconnected):
            return
        matches = unconnected[
            (sketches[unconnected] == sketches[query]).sum(axis=1)
            >= config.least_agreement
        ]
        if len(matches):
            merge_mask = np.zeros(len(roots), bool)
            merge_mask[roots[matches]] = merge_mask[roots[query]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
