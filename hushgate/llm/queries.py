"""Jobs that run the corpus operators on a data directory of `<table>.parquet` files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from hushgate.llm.chat_formatting import render_dialogue_perspectives
from hushgate.llm.decontamination import decontaminate
from hushgate.llm.language_model import fit_language_model, score_texts
from hushgate.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from hushgate.llm.licenses import scan_licenses
from hushgate.llm.line_dedup import remove_similar_lines
from hushgate.llm.near_duplicates import cluster_near_duplicates
from hushgate.llm.packing import pack, tokenize_into_pieces
from hushgate.llm.quality import fit_quality_model, evaluate_quality
from hushgate.llm.toxicity import fit_toxicity_model, score_toxicity
from hushgate.llm.url_filters import ALLOW, BLOCK, filter_urls
from hushgate.sources.datasets import get_table_filename

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7

# Crawl policy rules as (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]


def read(spark: SparkSession, data: str, table: str) -> DataFrame:
    """Read a corpus table from the `data` directory."""
    return spark.read.parquet(f"{data}/{get_table_filename(table)}")


def default_tokenizer_path() -> str:
    """Return the path of the tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's 10-gram overlap with the benchmark and a digest of the matched item ids."""
    return decontaminate(
        read(spark, data, "documents"), read(spark, data, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def dialogue_perspectives(spark: SparkSession, data: str) -> DataFrame:
    """Render each conversation as one training text per participant, identified by `role`."""
    return render_dialogue_perspectives(
        read(spark, data, "conversations"), speaker="role"
    )


def quality_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Fit a model to the quality labels and return each document's rule statistics and whether it is kept."""
    documents = read(spark, data, "documents").select("doc_id", "text")
    evaluated = evaluate_quality(
        documents, fit_quality_model(documents, read(spark, data, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Return the matching crawl policy rule and verdict for each page's URL. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(read(spark, data, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_duplicate_classes(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    return cluster_near_duplicates(read(spark, data, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def deduplicated_lines(spark: SparkSession, data: str) -> DataFrame:
    """Remove from each document the lines that are near-duplicates of an earlier line in the corpus."""
    return remove_similar_lines(read(spark, data, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def packed_pieces(
    spark: SparkSession, data: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read(spark, data, "documents"),
        tokenizer_file or default_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    return pack(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def license_labels(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's license name matches and the labels of all matched names and notices.

    The score is 0 if nothing matches, and approaches 1 as the number of mandatory words in the best match grows.
    """
    scanned = scan_licenses(
        read(spark, data, "documents"), LICENSE_NAMES + LICENSE_NOTICES
    )
    matches = col("matches")
    name_matches = F.filter(matches, lambda match: match.template < len(LICENSE_NAMES))
    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches.first_word).alias("first_word"),
        array_max(name_matches.first_word).alias("last_word"),
        array_join(sort_array(array_distinct(name_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join(sort_array(array_distinct(matches.label)), ",").alias("labels"),
        (1 - 1 / (zeroifnull(array_max(matches.mandatory_words)) + 1)).alias("score"),
    )


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven folds."""
    documents = read(spark, data, "documents")
    held_out = _in_fold(2, of=7)
    model = fit_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on two thirds of the labels."""
    documents = read(spark, data, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(documents, read(spark, data, "labels").filter(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").cast("long").alias("n_hits"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `of` equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
