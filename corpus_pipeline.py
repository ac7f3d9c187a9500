"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory, which also contains the
quality labels and the benchmark. Every stage except the last preserves its input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from hushgate.llm.decontamination import decontaminate
from hushgate.llm.line_dedup import remove_similar_lines
from hushgate.llm.near_duplicates import deduplicate_by_cluster, cluster_near_duplicates
from hushgate.llm.packing import pack, tokenize_into_pieces
from hushgate.llm.quality import fit_quality_model, evaluate_quality
from hushgate.llm.queries import END_OF_DOCUMENT_ID, default_tokenizer_path, read
from hushgate.sources.workspace import ScratchFolder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the heuristic rules and the isolation forest. Null and empty texts are dropped."""
    model = fit_quality_model(docs, read(spark, sf_dir, "labels"))
    return evaluate_quality(_pack_row(docs), model).filter("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and recompute `n_chars`.

    Documents left blank by the removal are dropped. Documents whose text was already blank or null are kept.
    """
    other_columns = docs.drop("doc_id", "text").columns
    nested_df = docs.select(
        "doc_id", "text", struct(*map(_quoted_col, other_columns)).alias("others")
    )
    cleaned_df = remove_similar_lines(nested_df).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    column_exprs = {name: col("others")[name] for name in other_columns} | {
        "n_chars": length("text").cast("long")
    }
    return cleaned_df.select(
        *(
            column_exprs.get(name, _quoted_col(name)).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates. Texts with no words are singletons."""
    return deduplicate_by_cluster(docs, cluster_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with any contaminated span, since the text around a benchmark item often leaks its answer.

    Null and empty texts have no contaminated spans and are kept.
    """
    return (
        decontaminate(_pack_row(docs), read(spark, sf_dir, "benchmark"))
        .filter(size("spans") == 0)
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a sequence. Null text is treated as empty."""
    return pack(
        tokenize_into_pieces(docs, default_tokenizer_path(), END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in shared scratch storage."""
    docs = read(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = ScratchFolder(spark)
        with scratch_scope():
            docs = folder.write(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest the full row in a struct, so operator outputs cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")
