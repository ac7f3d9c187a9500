"""Tests for the corpus pipeline on a small synthetic corpus that exercises every stage."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hushgate.llm.queries import default_tokenizer_path, read
from hushgate.sources.workspace import materialize
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support.tables import make_arrow_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, n_chars bigint, kept string, spans string, n_lines string, row string"
JUNK, BOILERPLATE, COPY, REWRAPPED, LEAK = range(100, 105)


def write_corpus(data_dir, rows, labels=(), benchmark_items=()):
    tables = {
        "documents": (
            DOCUMENT_SCHEMA,
            [(doc_id, text, len(text or ""), *["mine"] * 4) for doc_id, text in rows],
        ),
        "labels": ("doc_id bigint, quality int", labels),
        "benchmark": ("item_id bigint, text string", benchmark_items),
    }
    for name, (schema, table_rows) in tables.items():
        pq.write_table(
            make_arrow_table(schema, table_rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        doc_id: f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}"
        for doc_id in range(60)
    }
    unique_line = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 15)
    texts |= {
        JUNK: generate_text(rng, 100).replace(" ", "### "),
        BOILERPLATE: f"{unique_line}\n{texts[0].splitlines()[0]}",
        COPY: texts[1],
        REWRAPPED: texts[2].replace("\n", " "),
        LEAK: f"{generate_text(rng, 100)} {benchmark_text}",
    }
    labels = [(doc_id, int(doc_id != JUNK)) for doc_id in texts]
    data_dir = write_corpus(
        tmp_path,
        [*texts.items(), (3, texts[3]), (200, None), (None, "")],
        labels,
        [(1, benchmark_text)],
    )

    documents_df, dropped_ids = read(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, documents_df = documents_df, materialize(
            stage(spark, documents_df, data_dir)
        )
        assert documents_df.dtypes == input_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_df.collect()}
            - {row.doc_id for row in documents_df.collect()}
        )
    assert dropped_ids == [{JUNK, 200, None}, {COPY}, {REWRAPPED}, {LEAK}]
    expected = [
        *((doc_id, texts[doc_id]) for doc_id in range(60)),
        (BOILERPLATE, unique_line),
    ]
    assert sorted(documents_df.collect()) == [
        (doc_id, text, len(text), *["mine"] * 4) for doc_id, text in expected
    ]

    decode = Tokenizer.from_file(default_tokenizer_path()).decode
    pieces = corpus_pipeline.STAGES[-1][1](spark, documents_df, data_dir).collect()
    assert (
        sorted(
            (piece.doc_id, decode(np.frombuffer(piece.ids, "<u4")[:-1]))
            for piece in pieces
        )
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows(0, 5000)], ids=["empty", "odd"]
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    eligible_rows = {row for row in rows if len((row[1] or "").split()) >= 50}
    assert pieces_df.filter("start = 0").count() == len(eligible_rows)
