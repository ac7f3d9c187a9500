"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support.tables import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text with a long-tailed word distribution: a few words are common and most are rare."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace up to `num_replacements` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), min(num_replacements, len(words))):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int, long_text_words: int = 60_000) -> list[tuple]:
    """Build rows with null, empty, blank and very long texts, a very long word, a null id, and duplicate rows and ids."""
    rng = random.Random(first_id)
    texts = [
        None,
        "",
        " \t\n\r\n",
        "É\u00a0é 😀\x00x",
        generate_text(rng, long_text_words, 10**6),
        "x" * 100_000,
    ]
    duplicate_row = (first_id + len(texts), generate_text(rng, 70))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text(rng, 70)),
        (None, generate_text(rng, 70)),
    ]


def make_documents_df(spark, rows: Iterable[tuple], *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame in three partitions, adding constant `extra_columns` to test name collisions."""
    return (
        make_df(spark, DOCUMENT_SCHEMA, rows)
        .repartition(3)
        .withColumns({name: lit("mine") for name in extra_columns})
    )


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
