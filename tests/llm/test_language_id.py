"""Tests for language identification against brute force, known spans and held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from flockmart.llm import jobs
from flockmart.llm.language_id import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, lang=lang), lang, None)
        for n in range(20)
        for lang in SYLLABLES
    ]
    rows += [
        (None, None, "aa", None),
        (1, "12 34", "digits", None),
        (2, "no label", None, None),
    ]
    return fit_language_model(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))


def test_viterbi_matches_brute_force():
    bounds = np.cumsum([0, 3, 0, 7, 1, 6, 7])
    scores = np.random.default_rng(0).normal(size=(bounds[-1], 3))
    decoded = viterbi_decode(scores, bounds, penalty=0.8)
    for start, end in pairwise(bounds):
        path_scores = {
            path: scores[range(start, end), path].sum()
            - 0.8 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(decoded[start:end]) == max(path_scores, key=path_scores.get)


def test_multilingual_text_is_segmented_into_spans(spark, model):
    parts = [
        generate_text(1, 30, "cc"),
        generate_text(2, 90, "bb"),
        generate_text(3, 24, "aa"),
    ]
    text = " \n".join(parts)
    row = (
        identify_languages(documents(spark, ["ü", text]), model)
        .filter("doc_id = 1")
        .first()
    )
    spans = [(text[span.start : span.end], span.lang) for span in row.spans]
    assert spans == list(zip(parts, ["cc", "bb", "aa"]))
    assert row.lang_pred == "bb" and 0.5 < row.score < 0.8


def test_single_foreign_word_starts_span_only_if_script_differs(spark, model):
    texts = [
        f"{generate_text(1, 20)} {foreign_word} {generate_text(2, 20)}"
        for foreign_word in ("lichheit", "постов")
    ]
    spans = column(identify_languages(documents(spark, texts), model), "spans")
    assert [[span.lang for span in doc_spans] for doc_spans in spans] == [
        ["aa"],
        ["aa", "cc", "aa"],
    ]


def test_handles_edge_case_texts_column_conflicts_duplicates_and_empty_input(
    spark, model
):
    assert model.languages == ["aa", "bb", "cc"]
    long_text = f"{generate_text(1, 20_000)} {generate_text(2, 40_000, 'bb')}"
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "漢字", long_text], None), "score", "spans"
    )
    result_df = identify_languages(docs.union(docs), model)
    predictions = column(result_df, "lang_pred")
    assert predictions[::2] == predictions[1::2] and predictions[-4::2] == ["aa", "bb"]
    assert [lang == "und" for lang in predictions[:14:2]] == [
        True,
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert all(0 <= score <= 1 for score in column(result_df, "score"))
    assert identify_languages(docs.limit(0), model).count() == 0
    assert set(
        column(identify_languages(docs, fit_language_model(docs.limit(0))), "lang_pred")
    ) == {"und"}


def test_held_out_accuracy(spark, sample_folder):
    held_out = jobs.languages(spark, sample_folder).filter("held_out")
    labelled = held_out.join(
        jobs.read_table(spark, sample_folder, "documents"), "doc_id"
    )
    assert labelled.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
