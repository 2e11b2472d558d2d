"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from flockmart.llm import jobs, sql
from flockmart.llm import near_duplicates as module
from flockmart.llm.arrays import label_components
from flockmart.llm.frames import WORD
from flockmart.llm.near_duplicates import drop_near_duplicates, near_duplicates
from flockmart.llm.shingles import compute_intersection_sizes, build_shingle_sets
from flockmart.scratch import Scratch
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    run_corpus_query,
    add_conflicting_columns,
)
from tests.support import rows_of, settings


def shingles(text: str | None) -> set[tuple]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(WORD, lowered)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))} - {()}


def pad_with_unique_words(passage: str, prefix: object, num_words: int) -> str:
    """Append ``num_words`` synthetic words, unique to ``prefix``, to the passage."""
    return " ".join([passage, *(f"{prefix}x{i}" for i in range(num_words))])


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 75 * len(a | b):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


@given(st.lists(st.none() | st.text("aAbÄä \n", max_size=40), min_size=1, max_size=8))
def test_intersection_sizes_are_exact(texts):
    sizes = compute_intersection_sizes(
        *build_shingle_sets(pa.array(texts, pa.string()), 5)
    )
    assert sizes.tolist() == [
        [len(shingles(a) & shingles(b)) for b in texts] for a in texts
    ]


def test_matches_brute_force_on_borderline_chained_edge_case_and_long_texts(spark):
    chain = [generate_text("chain", 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 4, step))
    # The truncated texts retain exactly 75 and 74 of the original 100 shingles.
    borderline = [
        generate_text(overlap, length)
        for overlap in (75, 74)
        for length in (104, overlap + 4)
    ]
    long_text = generate_text("long", 100_000)
    same_prefix = long_text[:50_000] + generate_text("other", 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "WORD",
        "Ü",
        "ü",
        *chain[::2],
        *chain[1::2],
        long_text,
        same_prefix,
    ]
    texts += [
        replace_random_words(long_text, 500, 1),
        *(text.replace(".", "") for text in borderline),
    ]
    expected = brute_force_clusters(texts)
    assert [kept for *_, kept in expected[-5:]] == [False, True, False, True, True]
    assert rows_of(near_duplicates(documents(spark, texts))) == expected


def test_large_clusters_with_small_blocks_and_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(module, "MAX_BLOCK_DOCS", 20)
    monkeypatch.setattr("flockmart.operators.graph.FEW_EDGES", 10)
    original = generate_text("original", 150)
    shared_passage = generate_text("shared", 60)
    variants = [replace_random_words(original, 1 + n % 8, n) for n in range(240)]
    outliers = [replace_random_words(text, 3, text) for text in variants[7::8]]
    with_passage = [
        f"{shared_passage} {generate_text(n, 5 + n % 40)}" for n in range(100)
    ]
    texts = [*outliers, *variants, *with_passage, *[generate_text("copied")] * 200]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 500}):
        assert rows_of(
            near_duplicates(documents(spark, texts))
        ) == brute_force_clusters(texts)


def test_templated_pages_are_not_compared_across_blocks(spark, monkeypatch):
    member_counts = []
    original_compare = module._links_of_unsettled

    def compare_spy(members, *args):
        member_counts.append(members.count())
        return original_compare(members, *args)

    monkeypatch.setattr(module, "_links_of_unsettled", compare_spy)
    texts = [
        f"{generate_text('template', 100)} {replace_random_words(generate_text(n, 24), 24, n)}"
        for n in range(300)
    ]
    assert near_duplicates(documents(spark, texts)).filter("NOT kept").isEmpty()
    assert member_counts == [0]


def test_finds_near_duplicates_when_other_templated_pages_are_pruned(spark):
    template = generate_text("template", 100)
    pages = [pad_with_unique_words(template, n, 40) for n in range(400)]
    texts = [*pages, *(pad_with_unique_words(template, n, 39) for n in range(6))]
    expected = brute_force_clusters(texts)
    assert [component for _, _, component, kept in expected if not kept] == list(
        range(6)
    )
    assert rows_of(near_duplicates(documents(spark, texts))) == expected


def test_finds_pair_with_leaves_separated_by_many_dissimilar_documents(spark):
    passage = generate_text("passage", 100)
    # The pair shares 96 of 128 shingles, and every root it shares also occurs in the distractors.
    pair = [
        pad_with_unique_words(passage, prefix, 16) for prefix in ("short78", "short619")
    ]
    distractors = [pad_with_unique_words(passage, n, 200) for n in range(3_000)]
    dropped_df = near_duplicates(documents(spark, [*pair, *distractors])).filter(
        "NOT kept"
    )
    assert rows_of(dropped_df) == brute_force_clusters(pair)[1:] == [(1, 112, 0, False)]


def test_hot_root_is_connected_across_batches_and_partitions(spark):
    # The sketches are random, so no two leaves are similar.
    rows = [(n, random.Random(n).randbytes(32), [int(n < 25)]) for n in range(200)]
    signatures_df = spark.createDataFrame(
        rows, "doc_id long, sketch binary, roots array<long>"
    )
    small_batches = settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    with small_batches, Scratch(spark) as scratch:
        edges_df = module.find_candidate_edges(
            signatures_df, 0.75, module.ForestConfig(), scratch
        )
        endpoints = (
            np.transpose(rows_of(edges_df.select("doc_id", "other")))
            .reshape(2, -1)
            .astype(int)
        )
    assert label_components(200, *endpoints).tolist() == [0] * 25 + [25] * 175


def test_merges_two_similar_dense_clusters(spark):
    original = generate_text("crowd", 20_000)
    texts = [
        f"{text} {n}"
        for text in (original, replace_random_words(original, 450, 1))
        for n in range(30)
    ]
    deduplicated_df = near_duplicates(documents(spark, texts)).filter("kept")
    assert rows_of(deduplicated_df.select("doc_id")) == [(0,)]


def test_matches_neighbours_when_each_leaf_is_in_its_own_partition(spark, as_if_large):
    texts = [generate_text(1), replace_random_words(generate_text(1), 1, 1)]
    with settings(spark, {"spark.sql.shuffle.partitions": 16}):
        result_df = near_duplicates(
            documents(spark, texts), forest=module.ForestConfig(trees=8)
        )
        assert rows_of(result_df) == brute_force_clusters(texts)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text = generate_text(1)
    rows = [(None, text), (None, text), (3, text), (3, text), (-4, None), (-4, None)]
    rows += [(5, replace_random_words(text, 1, 1)), (6, generate_text(2))]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENTS_SCHEMA)
    docs = add_conflicting_columns(docs, "kept", "digest", "_row", "_place")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df.select("doc_id")) == [
        (None,),
        (None,),
        (-4,),
        (3,),
        (6,),
    ]


def test_handles_empty_input(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_sql(spark, sample_folder):
    actual = rows_of(jobs.near_duplicate_groups(spark, sample_folder))
    assert actual == run_corpus_query(sql.NEAR_DUPLICATE_GROUPS, sample_folder)
