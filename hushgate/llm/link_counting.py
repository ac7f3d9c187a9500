"""Count exact Jaccard similarity links within groups of candidate sets without enumerating the pairs."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from hushgate.llm.arrays import is_run_start
from hushgate.llm.frames import map_groups
from hushgate.operators.joins import skew_aware_join
from hushgate.sources.workspace import materialize

_LINK_COUNTS_SCHEMA = "set_id bigint, n_links bigint, linked_to bigint"
_MAX_SETS_PER_TILE = 512
_ELEMENTS_PER_MATMUL = 2048


def count_links(
    members: DataFrame, threshold: Fraction, tile_elements: int
) -> DataFrame:
    """Count similarity links among the `members` (`set_id`, `group`, `copies`, `elements`) of each group.

    `group` is the `set_id` of one member, the pivot. A set can produce several output rows. Their `n_links` sum to
    the total copies of all other sets with a similarity of at least `threshold`, and their `linked_to` edges yield
    the same connected components as the full set of links.

    Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of the pivot
    (the core) are linked and can be counted without comparison. The remaining sets (the fringe) are compared with
    the whole group, in tiles of about `tile_elements` elements that are distributed across tasks.
    """
    pivots = members.filter("set_id = group").select(
        "group", col("elements").alias("pivot")
    )
    intersection_size = size(array_intersect("elements", "pivot")).cast("long")
    near_pivot = _is_similar(
        intersection_size,
        size("elements").cast("long") + size("pivot"),
        (1 + threshold) / 2,
    )
    flagged = materialize(
        skew_aware_join(members, pivots, ["group"], "inner")
        .withColumn("core", near_pivot)
        .drop("pivot")
    )

    is_core = col("core")
    weight = greatest(size("elements"), lit(tile_elements // _MAX_SETS_PER_TILE))
    group_stats = flagged.groupBy("group").agg(
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        *(
            least(
                count_if(condition),
                ceil(F.sum(weight * condition.cast("int")) / tile_elements),
            ).alias(name)
            for name, condition in (("core_tiles", is_core), ("fringe_tiles", ~is_core))
        ),
    )
    flagged = skew_aware_join(flagged, group_stats, ["group"], "inner")
    core_links = flagged.filter(is_core).select(
        "set_id",
        (col("core_copies") - col("copies")).alias("n_links"),
        col("group").alias("linked_to"),
    )
    tile_links = map_groups(
        _explode_tile_pairs(flagged),
        "meeting",
        "set_id",
        lambda *args: _count_tile_links(*args, threshold),
        _LINK_COUNTS_SCHEMA,
    )
    return core_links.unionByName(tile_links)


def _is_similar(
    intersection_size: Column | np.ndarray,
    size_sum: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    return (
        intersection_size * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )


def _explode_tile_pairs(members: DataFrame) -> DataFrame:
    """Replicate each set once per tile pair it belongs to. Core tiles are never paired with each other."""
    is_core, core_tiles, fringe_tiles = map(col, ("core", "core_tiles", "fringe_tiles"))
    set_hash = xxhash64("set_id")
    exploded = members.filter(fringe_tiles > 0).select(
        "*",
        when(is_core, fringe_tiles + pmod(set_hash, core_tiles))
        .otherwise(pmod(set_hash, fringe_tiles))
        .alias("tile"),
        explode(
            sequence(lit(0), fringe_tiles + when(is_core, 0).otherwise(core_tiles) - 1)
        ).alias("partner"),
    )
    tile_pair = least("tile", "partner").alias("lower"), greatest(
        "tile", "partner"
    ).alias("upper")
    return exploded.select(
        struct("group", *tile_pair).alias("meeting"),
        "set_id",
        "tile",
        "copies",
        "elements",
    )


def _count_tile_links(
    tile_pair: dict,
    set_ids: tuple,
    tiles: tuple,
    copies: tuple,
    sets: tuple,
    threshold: Fraction,
) -> Iterator:
    lower, upper = (
        np.flatnonzero(np.array(tiles) == tile_pair[side])
        for side in ("lower", "upper")
    )
    sizes = np.array([len(elements) for elements in sets])
    adjacency = np.zeros((len(sets), len(sets)), bool)
    adjacency[np.ix_(lower, upper)] = _is_similar(
        _intersection_sizes(sets, lower, upper),
        sizes[lower, None] + sizes[upper],
        threshold,
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    counts = adjacency @ np.array(copies)
    roots = _component_roots(adjacency)
    return (
        (set_ids[member], int(counts[member]), set_ids[roots[member]])
        for member in np.flatnonzero(counts)
    )


def _intersection_sizes(
    sets: tuple[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices of the elements shared by multiple sets."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    is_first = is_run_start(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order[is_shared]
    ]
    blocks, positions = np.divmod(
        np.cumsum(is_first[is_shared]) - 1, _ELEMENTS_PER_MATMUL
    )
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    block_offsets = np.append(np.flatnonzero(is_run_start(blocks)), len(blocks))
    for start, end in zip(block_offsets, block_offsets[1:]):
        indicator = np.zeros((len(sets), positions[end - 1] + 1), np.float32)
        indicator[set_indices[start:end], positions[start:end]] = 1
        overlaps += (indicator[rows] @ indicator[columns].T).astype(np.int64)
    return overlaps


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
