"""Near-duplicate detection using a Jaccard similarity self-join on the documents' word shingles."""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from hushgate.llm.arrays import lengths_to_offsets, is_run_start, build_struct_array
from hushgate.llm.chosen_path import (
    ChosenPathConfig,
    find_candidate_links,
    compute_minhash_sketches,
)
from hushgate.llm.frames import (
    document_key,
    threshold_to_fraction,
    map_texts,
    unique_column_name,
)
from hushgate.llm.link_counting import count_links
from hushgate.llm.words import NON_SPACE, WordBatch
from hushgate.operators.graphs import connected_components, build_edges
from hushgate.operators.joins import skew_aware_join, prefilter_by_keys
from hushgate.sources.workspace import (
    IterationTable,
    ScratchFolder,
    materialize,
    scratch_scope,
)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    search: ChosenPathConfig = ChosenPathConfig(),
    tile_elements: int = 500_000,
) -> DataFrame:
    """Link documents with a shingle similarity of at least `search.threshold` and cluster them by connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A shingle is `shingle_words` consecutive words,
    compared by 64-bit hash; a shorter text is a single shingle. Identical sets are deduplicated first. A chosen-path
    search then groups candidates, finding a pair at the threshold with probability `search.recall` and more similar
    pairs with higher probability. Links within those groups are exact, so there are no false positives. Returns one
    row per input row, with:

    - `doc_id`, and `document`, which is its `document_key`;
    - `class_id`: the minimum id in its cluster, including its own;
    - `n_links`: the number of other rows that are similar to it, including exact duplicates;
    - `is_first`: whether it is the first document in its cluster.

    A null or empty text has no shingles and matches nothing. Null ids sort first, but `class_id` is null only if the
    cluster has no other id. Duplicate rows count as copies and all get the same result. Other columns are dropped.
    """
    texts = documents.select(document_key().alias("document"), "text")
    signature = map_texts(
        "text",
        partial(_compute_signatures, width=shingle_words),
        "digest binary, sketch binary",
    )
    output_folder = ScratchFolder(documents.sparkSession)
    with scratch_scope():
        signatures = materialize(
            texts.select("document", signature.alias("summary")).select(
                "document", "summary.*"
            )
        )
        sets = materialize(_deduplicate_sets(signatures))
        groups = connected_components(
            build_edges(find_candidate_links(sets, search), "node", "neighbour")
        )
        members = materialize(
            _with_shingles(groups.toDF("set_id", "group"), sets, texts, shingle_words)
        )
        links = materialize(
            count_links(members, threshold_to_fraction(search.threshold), tile_elements)
        )
        clustered = skew_aware_join(
            signatures.select("document", "digest"),
            _cluster_sets(sets, links),
            ["digest"],
        ).select(
            "document.doc_id",
            "document",
            coalesce("class_id", "document.doc_id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            (coalesce("first", "document") == col("document")).alias("is_first"),
        )
        return output_folder.write(clustered)


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the first document of each `cluster_near_duplicates` cluster, with all columns and no duplicate rows."""
    key_col = unique_column_name(documents, "_document")
    first_keys = (
        clusters.filter("is_first").select(col("document").alias(key_col)).distinct()
    )
    return (
        documents.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .join(first_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = WordBatch(texts, NON_SPACE)
    text_indices, starts = words.windows(width)
    hashes = words.window_hashes(width)[starts].view(np.int64)
    sorted_hashes = map(
        np.sort,
        np.split(hashes, np.searchsorted(text_indices, np.arange(1, len(texts)))),
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def _compute_signatures(texts: list[bytes], width: int) -> pa.Array:
    """Compute a digest and a MinHash sketch of each text's shingle set. Both are null for an empty set."""
    sets = _shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = iter(
        compute_minhash_sketches(
            np.concatenate(sets), lengths_to_offsets(sizes[sizes > 0])[:-1]
        )
    )
    return build_struct_array(
        digest=pa.array(
            [
                hashlib.sha256(shingles).digest()[:16] if len(shingles) else None
                for shingles in sets
            ],
            pa.binary(),
        ),
        sketch=pa.array(
            [next(sketches).tobytes() if size else None for size in sizes], pa.binary()
        ),
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    by_digest = signatures.dropna(subset="digest").groupBy("digest")
    return by_digest.agg(
        F.min("document").alias("document"),
        F.min("document.doc_id").alias("least_id"),
        count("*").alias("copies"),
        any_value("sketch").alias("sketch"),
    ).withColumn("set_id", monotonically_increasing_id())


def _with_shingles(
    groups: DataFrame, sets: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Add shingles to the candidate sets, recomputing them to avoid storing shingles for the whole corpus."""

    def compute_shingles(chunk: list[bytes]) -> pa.Array:
        return pa.array(_shingle_sets(chunk, width), pa.list_(pa.int64()))

    candidates = IterationTable(
        groups.join(sets.select("set_id", "document", "copies"), "set_id"),
        count=count("*"),
    )
    candidate_texts = prefilter_by_keys(
        texts, candidates.rows.select("document"), candidates.totals["count"]
    ).dropDuplicates(["document"])
    elements = map_texts("text", compute_shingles, "array<bigint>").alias("elements")
    return candidate_texts.join(candidates.rows, "document").select(
        "set_id", "group", "copies", elements
    )


def _cluster_sets(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link count and cluster of every set that has a duplicate or a link, keyed by `digest`."""
    components = connected_components(
        build_edges(links, "set_id", "linked_to")
    ).withColumnRenamed("node", "set_id")
    links_and_components = links.select("set_id", "n_links").unionByName(
        components, allowMissingColumns=True
    )
    link_stats = links_and_components.groupBy("set_id").agg(
        F.sum("n_links").alias("n_links"), F.min("component").alias("component")
    )
    sets_with_stats = sets.join(link_stats, "set_id", "left").withColumns(
        {
            "n_links": zeroifnull("n_links") + col("copies") - 1,
            "component": coalesce("component", "set_id"),
        }
    )
    linked_sets = materialize(sets_with_stats.filter("n_links > 0").drop("sketch"))
    clusters = linked_sets.groupBy("component").agg(
        F.min("least_id").alias("class_id"), F.min("document").alias("first")
    )
    return skew_aware_join(linked_sets, clusters, ["component"], "inner").select(
        "digest", "n_links", "class_id", "first"
    )
