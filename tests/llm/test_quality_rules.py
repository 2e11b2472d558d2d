"""Tests for the quality rules against SQL, plain Python and synthetic low-quality text."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from flockmart.llm import jobs, sql
from flockmart.llm.quality_rules import (
    QualityRules,
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_profiles,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    run_corpus_query,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, rows_of

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


@pytest.fixture(scope="module")
def corpus(spark):
    aa_docs = documents(spark, [generate_text(n) for n in range(60)], "aa")
    return aa_docs.union(
        documents(spark, [generate_text(n, lang="cc") for n in range(60)], "cc")
    )


@pytest.fixture(scope="module")
def references(corpus):
    return fit_language_profiles(corpus)


def test_counts_match_sql_on_edge_case_repetitive_and_long_texts(
    spark, references, tmp_path
):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("ab #\n\t", k=rng.randint(0, 80))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        "x\nx\n \n \nx ",
        "again " * 200_000,
    ]
    docs = documents(spark, [*texts, generate_text(1, 100_000)])
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    actual = rows_of(evaluate_quality(docs, references).select(COUNT_COLUMNS))
    assert actual == run_corpus_query(sql.QUALITY_COUNTS, tmp_path, ["documents"])


def test_jensen_shannon_distance_between_histograms(spark):
    def compute_distance(counts, probabilities):
        return (
            spark.range(1)
            .select(jensen_shannon_distance(lit(counts), lit(probabilities)))
            .first()[0]
        )

    assert compute_distance([2, 6], [0.25, 0.75]) == 0
    assert compute_distance([5, 0], [0.0, 1.0]) == 1
    assert compute_distance([0, 0], [0.5, 0.5]) is None
    expected = (math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2
    assert compute_distance([3, 0], [0.5, 0.5]) == pytest.approx(math.sqrt(expected))


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_label(
    spark, references
):
    rare_words = [word for word in generate_text(1, 400).split() if len(word) > 6]
    low_quality_texts = [
        generate_text(2).upper(),
        " | ".join(rare_words),
        " ".join(map(str, range(200))),
        generate_text(3, 49),
    ]
    texts = [
        generate_text("a"),
        generate_text("b", 50),
        generate_text("c", lang="cc"),
        *low_quality_texts,
    ]
    for lang in ("aa", None):
        quality_df = evaluate_quality(documents(spark, texts, lang), references)
        assert column(quality_df, "kept") == [True] * 3 + [False] * 4
    assert column(quality_df, "nearest_lang")[:3] == ["aa", "aa", "cc"]


def test_applies_only_base_rules_without_language_profile_or_enough_text(
    spark, references
):
    docs = documents(spark, [generate_text(1, lang="bb"), None], "bb")
    assert column(evaluate_quality(docs, references), "kept") == [True, False]
    assert column(evaluate_quality(docs, fit_language_profiles(docs)), "kept") == [
        True,
        False,
    ]
    short_docs = documents(spark, ["1 2 3 4 5"])
    assert column(
        evaluate_quality(short_docs, references, QualityRules(min_words=1)), "kept"
    ) == [True]


def test_common_words_may_have_any_length(spark):
    frequent_words = ["nicht", "zwischen", "selbstverständlich"]
    # Synthetic prose in which the three most frequent words are long.
    docs = documents(
        spark, [" ".join([generate_text(n), *frequent_words * 20]) for n in range(30)]
    )
    (profile,) = fit_language_profiles(docs)
    assert set(profile.common_words[:3]) == set(frequent_words)


def test_duplicate_spam_does_not_skew_language_profiles(spark, corpus):
    docs_with_spam = corpus.union(documents(spark, ["BUY NOW $$$ " * 100] * 300))
    assert (
        filter_by_quality(docs_with_spam, fit_language_profiles(docs_with_spam)).count()
        == corpus.count()
    )


def test_handles_conflicting_columns_duplicates_and_empty_input(spark, references):
    docs = add_conflicting_columns(
        documents(spark, [generate_text(1), ""]), "kept", "N_WORDS", "_working", "row"
    )
    assert column(evaluate_quality(docs, references), "n_words") == [120, 0]
    assert filter_by_quality(docs.union(docs), references).collect() == docs.take(1) * 2
    assert (
        evaluate_quality(docs.limit(0), fit_language_profiles(docs.limit(0))).count()
        == 0
    )


def test_job_matches_sql_and_labels_without_python_udfs_or_shuffle(
    spark, sample_folder
):
    quality_df = jobs.quality_verdicts(spark, sample_folder)
    assert not any(
        node in get_physical_plan(quality_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    assert rows_of(quality_df.select(COUNT_COLUMNS)) == run_corpus_query(
        sql.QUALITY_COUNTS, sample_folder
    )
    labelled_df = quality_df.join(
        jobs.read_table(spark, sample_folder, "labels"), "doc_id"
    )
    accuracy_df = labelled_df.where("NOT base_failed").selectExpr(
        "avg(int(int(kept) = quality))"
    )
    assert accuracy_df.first()[0] > 0.98
