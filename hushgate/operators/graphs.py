"""Graph algorithms over an edge table with `node` and `neighbour` columns.

Each iteration consists of joins and aggregations and is materialized, so losing an executor costs at most one iteration.
"""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hushgate import limits
from hushgate.operators.joins import skew_aware_join
from hushgate.sources.workspace import IterationTable, materialize

_ITERATIONS_BETWEEN_SHORTCUTS = 12


def build_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Build an edge table from a source and a destination column, excluding self-loops."""
    return df.filter(col(src_col) != col(dst_col)).select(
        col(src_col).alias("node"), col(dst_col).alias("neighbour")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, identified by its smallest node. Edges are treated as undirected.

    Links point from the larger node to the smaller and are reassigned until every component is a star. In practice
    this takes a logarithmic number of iterations, even for long chains. See Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014).
    """
    links = edges.select(
        greatest("node", "neighbour").alias("node"),
        least("node", "neighbour").alias("parent"),
    )
    state = IterationTable(
        links.distinct().withColumn("moved", lit(True)), moved=count_if("moved")
    )
    while state.totals["moved"]:
        state.replace(_link_to_min_parent(_shortcut_to_grandparent(state.rows)))
    stars = state.rows.select("node", col("parent").alias("component"))
    return stars.unionByName(
        stars.select(col("component").alias("node"), "component").distinct()
    )


def _shortcut_to_grandparent(links: DataFrame) -> DataFrame:
    grandparents = links.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("grandparent")
    )
    return skew_aware_join(links, grandparents, ["parent"]).select(
        "node",
        coalesce("grandparent", "parent").alias("parent"),
        col("grandparent").isNotNull().alias("moved"),
    )


def _link_to_min_parent(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's smallest parent."""
    is_other_parent = col("parent") != col("least")
    relinked = skew_aware_join(
        links,
        links.groupBy("node").agg(F.min("parent").alias("least")),
        ["node"],
        "inner",
    ).select(
        when(is_other_parent, col("parent")).otherwise(col("node")).alias("node"),
        col("least").alias("parent"),
        (col("moved") | is_other_parent).alias("moved"),
    )
    return relinked.groupBy("node", "parent").agg(bool_or("moved").alias("moved"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(count("*").alias("degree"))


@contextmanager
def _message_passing_context(
    edges: DataFrame,
) -> Iterator[Callable[[DataFrame, Column], DataFrame]]:
    """Yield a function that sends a value from each node to its neighbours. Its input must have a `degree` column.

    Edges are cached between calls as adjacency lists of bounded length, so a high-degree node spans many partitions.
    """
    num_buckets = ceil(
        col("degree") / limits.NEIGHBOURS_PER_LIST.of(edges.sparkSession)
    )
    with_degree = skew_aware_join(edges, _compute_degrees(edges), ["node"], "inner")
    bucketed = with_degree.withColumn("list", pmod(xxhash64("neighbour"), num_buckets))
    adjacency = bucketed.groupBy("node", "list").agg(
        collect_list("neighbour").alias("neighbours")
    )
    adjacency = adjacency.sortWithinPartitions("node", "list").persist()

    def send_to_neighbours(nodes: DataFrame, value: Column) -> DataFrame:
        bucket_ids = explode(sequence(lit(0), num_buckets - 1)).alias("list")
        senders = nodes.filter(col("degree") > 0).select(
            "node", bucket_ids, value.alias("value")
        )
        return adjacency.join(senders, ["node", "list"], "left").select(
            explode("neighbours").alias("node"), "value"
        )

    try:
        yield send_to_neighbours
    finally:
        adjacency.unpersist()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of the distinct `nodes`. Dangling nodes spread their score evenly over all nodes."""
    edges = materialize(edges.distinct())
    # Scores have a mean of 1 while iterating and are normalized at the end.
    initial_scores = (
        nodes.join(_compute_degrees(edges), "node", "left")
        .fillna({"degree": 0})
        .withColumn("score", lit(1.0))
    )
    dangling_share = avg(when(col("degree") == 0, col("score")).otherwise(0.0))
    state = IterationTable(
        initial_scores, nodes=count("*"), unspent=coalesce(dangling_share, lit(0.0))
    )
    with _message_passing_context(edges) as send_to_neighbours:
        for _ in range(iterations):
            edge_contribs = send_to_neighbours(state.rows, col("score") / col("degree"))
            dangling_contribs = state.rows.select(
                "node", "degree", lit(state.totals["unspent"]).alias("value")
            )
            contribs_by_node = dangling_contribs.unionByName(
                edge_contribs, allowMissingColumns=True
            ).groupBy("node")
            score = 1 - damping + damping * F.sum("value")
            state.replace(
                contribs_by_node.agg(
                    F.max("degree").alias("degree"), score.alias("score")
                )
            )
    return state.rows.select(
        "node", (col("score") / max(state.totals["nodes"], 1)).alias("score")
    )


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `degree` and `core` number. Edges are treated as undirected.

    Each estimate starts at the degree and is updated to the largest k such that k neighbours have an estimate of at
    least k, until convergence. See Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition" (2013).
    """
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    edges = materialize(
        edges.select(
            inline(array(struct("node", "neighbour"), reversed_edge))
        ).distinct()
    )
    state = IterationTable(
        _compute_degrees(edges).withColumn("core", col("degree")), total=F.sum("core")
    )
    # Neighbours are pre-aggregated by value to keep the window small for high-degree nodes.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("value"))
    )
    with _message_passing_context(edges) as send_to_neighbours:
        for iteration in itertools.count(1):
            previous_total = state.totals["total"]
            counts = (
                send_to_neighbours(state.rows, col("core"))
                .groupBy("node", "value")
                .count()
            )
            candidates_by_node = counts.withColumn(
                "core", least("value", cumulative_count)
            ).groupBy("node")
            state.replace(
                candidates_by_node.agg(
                    F.sum("count").alias("degree"), F.max("core").alias("core")
                )
            )
            if state.totals["total"] == previous_total:
                return state.rows
            if iteration % _ITERATIONS_BETWEEN_SHORTCUTS == 0:
                state.replace(_propagate_core_decrements(edges, state.rows))


def _propagate_core_decrements(edges: DataFrame, estimates: DataFrame) -> DataFrame:
    """Apply in one step the decrements that would otherwise propagate one hop per iteration, e.g. along a long chain.

    A node with estimate k is critical if at most k of its neighbours have an estimate of k or more: it must be
    decremented as soon as one of them drops below k. A connected component of critical nodes with the same estimate
    is therefore decremented as a whole if any of its nodes already has fewer than k such neighbours.
    """
    neighbour_cores = estimates.select(
        col("node").alias("neighbour"), col("core").alias("their_core")
    )
    edge_cores = skew_aware_join(
        skew_aware_join(edges, estimates, ["node"], "inner"),
        neighbour_cores,
        ["neighbour"],
        "inner",
    )
    support = count_if(col("their_core") >= col("core")).alias("support")
    critical_nodes = materialize(
        edge_cores.groupBy("node", "core")
        .agg(support)
        .filter(col("support") <= col("core"))
    )

    outgoing_edges = skew_aware_join(edges, critical_nodes, ["node"], "inner")
    links = skew_aware_join(
        outgoing_edges,
        critical_nodes.withColumnRenamed("node", "neighbour"),
        ["neighbour", "core"],
        "left_semi",
    )
    components = connected_components(links)
    unsupported_components = (
        components.join(critical_nodes.filter(col("support") < col("core")), "node")
        .select("component")
        .distinct()
    )
    decrements = skew_aware_join(
        components, unsupported_components, ["component"], "left_semi"
    ).select("node", lit(1).alias("fall"))
    updated_core = col("core") - coalesce("fall", lit(0))
    return estimates.join(decrements, "node", "left").select(
        "node", "degree", updated_core.alias("core")
    )
