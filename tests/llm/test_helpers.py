"""Tests for the helpers shared by the corpus operators."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sha1, struct

from flockmart.errors import FlockmartError
from flockmart.llm import frames
from flockmart.llm.arrays import label_components
from flockmart.llm.labelled import sample_labelled_docs
from flockmart.llm.texts import TokenizedTexts, decode_utf8, iter_slice_bounds
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents
from tests.support import get_physical_plan, rows_of

TEXTS = st.lists(st.none() | st.text("ab é\t\n\x0b\x1c\u00a0", max_size=12), min_size=1)


@given(TEXTS, st.integers(0, 3))
def test_tokenizer_splits_only_on_ascii_whitespace(texts, offset):
    tokenized = TokenizedTexts(
        pa.array(["skipped"] * offset + texts, pa.string())[offset:]
    )
    tokens = np.array(decode_utf8(tokenized.vocabulary).to_pylist(), object)[
        tokenized.codes
    ]
    actual = [
        list(doc_tokens) for doc_tokens in np.split(tokens, tokenized.bounds[1:-1])
    ]
    assert actual == [re.findall(frames.WORD, text or "") for text in texts]


@given(TEXTS)
def test_slices_cover_each_text_exactly_once(texts):
    bounds = iter_slice_bounds(pa.array(texts, pa.string()), slice_bytes=10)
    assert [text for start, end in bounds for text in texts[start:end]] == texts


def test_invalid_bytes_become_replacement_characters():
    # Synthetic input with deliberately invalid UTF-8.
    assert decode_utf8(pa.array([b"a\xff", b"ok"])).to_pylist() == ["a\ufffd", "ok"]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_connected_components_are_labelled_by_min_node(edges):
    expected = list(range(20))
    for src, dst in edges * 20:
        expected[src] = expected[dst] = min(expected[src], expected[dst])
    assert (
        label_components(20, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


def test_native_tokenizer_matches_python_regex(spark):
    tokenized_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "words", frames.words(col("text"))
    )
    assert column(tokenized_df, "words") == [
        re.findall(frames.WORD, text or "") for text in EDGE_CASE_TEXTS
    ]


def test_struct_fields_are_evaluated_once_when_filtered(spark):
    fields = struct(sha1(col("id").cast("string")).alias("ID"), lit(1).alias("one"))
    df = frames.with_struct_fields(spark.range(3).withColumn("_fields", lit(0)), fields)
    assert df.columns == ["_fields", "ID", "one"]
    assert get_physical_plan(df.filter("ID > 'a' AND ID < 'z'")).count("sha1") == 1


def test_running_total_is_ordered_by_hash_within_each_key(spark):
    df = spark.range(500).selectExpr("id", "id % 7 < 5 AS key", "xxhash64(id) AS hash")
    totals = frames.running_total(df, "key", col("hash"), col("id"), "before")
    expected = df.selectExpr("id", "sum(id) OVER (PARTITION BY key ORDER BY hash) - id")
    assert rows_of(totals.select("id", "before")) == rows_of(expected)


def test_saturated_bloom_filter_only_adds_false_positives(spark, monkeypatch):
    monkeypatch.setattr(frames, "_BITMAP_ROWS", 2)
    docs = spark.range(300).selectExpr("nullif(id, 1) AS doc_id")
    candidates, non_matches = map(
        rows_of, frames.split_by_bloom_filter(docs, docs.filter("doc_id % 10 = 0"))
    )
    assert {(n,) for n in range(0, 300, 10)} < set(candidates)
    assert (None,) in non_matches and len(candidates) + len(non_matches) == 300


def test_collect_at_most_raises_when_limit_is_exceeded(spark):
    with pytest.raises(FlockmartError, match="more than 3 things"):
        frames.collect_at_most(spark.range(4), 3, "things")


def test_labelled_sample_is_bounded_and_excludes_unknown_documents(spark):
    docs = documents(spark, ["text"] * 30)
    labels = spark.range(10, 500).selectExpr(
        "id AS doc_id", "nullif(id % 3, 2) AS good"
    )
    full_sample = sample_labelled_docs(
        docs.union(docs), labels.union(labels), "good", 100
    )
    assert column(full_sample, "label") == [n % 3 for n in range(10, 30) if n % 3 < 2]
    assert sample_labelled_docs(docs, labels, "good", 5).count() == 5
