"""Tests for each pipeline stage on a synthetic corpus with known expected outcomes."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_toxicity import generate_toxic_text

CLEAN, TOXIC = range(120), range(200, 240)
LOW_QUALITY_DOCS = {
    300 + n: text
    for n, text in enumerate(
        [*EDGE_CASE_TEXTS, generate_text(1).upper(), "spam " * 500]
    )
}
DUPLICATE_DOCS = {
    400: generate_text(0),
    401: replace_random_words(generate_text(1), 1, 1),
}
LONG_DOC_ID = 500


def write_corpus(spark, folder, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    conflicting_df = add_conflicting_columns(
        docs, "kept", "score", "toxicity", "size", "shard", "length"
    )
    conflicting_df.write.parquet(str(folder / "documents.parquet"))
    labels_df = docs.selectExpr(
        "doc_id", f"int(doc_id BETWEEN {TOXIC[0]} AND {TOXIC[-1]}) AS toxic"
    )
    labels_df.write.parquet(str(folder / "labels.parquet"))
    return str(folder)


@pytest.fixture
def planted(spark, tmp_path):
    texts = (
        {n: generate_text(n) for n in CLEAN}
        | {n: generate_toxic_text(n) for n in TOXIC}
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
    )
    texts[LONG_DOC_ID] = generate_text("long", 30_000)
    sources = ["a", "b", None]
    rows = [
        (n, text, "aa" if n % 9 else None, sources[n % 3]) for n, text in texts.items()
    ]
    return write_corpus(
        spark, tmp_path, [*rows, *rows[:5], (None, generate_text("no id"), "aa", "a")]
    )


def test_each_stage_outputs_expected_documents(spark, planted, tmp_path):
    docs = input_df = spark.read.parquet(f"{planted}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, planted).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs.schema == input_df.schema
        doc_level_df = docs.filter("piece = 0") if name == "packing" else docs
        ids_by_stage[name] = [
            row.doc_id
            for row in doc_level_df.select("doc_id").orderBy("doc_id").collect()
        ]

    assert set(ids_by_stage["quality_rules"]) == {
        None,
        *CLEAN,
        *TOXIC,
        *DUPLICATE_DOCS,
        LONG_DOC_ID,
    }
    assert set(ids_by_stage["toxicity"]) == {None, *CLEAN, *DUPLICATE_DOCS, LONG_DOC_ID}
    assert ids_by_stage["near_duplicates"] == [None, *CLEAN, LONG_DOC_ID]
    assert set(ids_by_stage["mixing"]) < {*CLEAN, LONG_DOC_ID} and len(
        ids_by_stage["mixing"]
    ) > len(set(ids_by_stage["mixing"]))
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_handles_empty_corpus(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert pieces_df.count() == 0 and "sequence_id" in pieces_df.columns
