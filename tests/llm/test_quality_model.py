"""Tests for the additive model and the quality classifier built on it."""

import numpy as np
import pyarrow as pa
import pytest

from flockmart.llm import jobs
from flockmart.llm.additive import fit_additive
from flockmart.llm.quality_model import (
    FEATURES,
    fit_quality_model,
    extract_features,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


def test_pairwise_interactions_capture_xor_but_main_effects_do_not():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def held_out_accuracy(model):
        return ((model.probability(features[3000:]) > 0.5) == labels[3000:]).mean()

    interaction_model = fit_additive(features[:3000], labels[:3000], interactions=1)
    assert (
        interaction_model.pairs == [(1, 3)]
        and held_out_accuracy(interaction_model) > 0.95
    )
    assert (
        held_out_accuracy(fit_additive(features[:3000], labels[:3000], interactions=0))
        < 0.6
    )


def test_shape_function_captures_nonlinear_effect():
    features = np.random.default_rng(0).uniform(-2, 2, size=(3000, 2))
    model = fit_additive(features, np.abs(features[:, 0]) < 1, interactions=0)
    low, middle, high = model.contributions(np.array([[-1.5, 0], [0, 0], [1.5, 0]]))[
        :, 0
    ]
    assert middle > 2 and max(low, high) < -2


def test_features_match_hand_computed_values():
    features = extract_features(
        pa.array(["Go go go.", "Go go go go 42!\n\nGo go go go 42!\nend,"])
    )
    actual = dict(zip(FEATURES, features[1]))
    expected = dict(
        word_length=26 / 11,
        capitals=2 / 26,
        digits=4 / 26,
        symbols=2 / 26,
        letterless_words=2 / 11,
        repeated_words=7 / 11,
        stuttered_words=4 / 11,
        repeated_triples=3 / 11,
        repeated_lines=1 / 3,
        finished_lines=2 / 3,
    )
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_handles_edge_case_texts_conflicting_columns_duplicates_and_empty_input(spark):
    texts = [
        generate_text(n) if n % 2 else generate_text(n).upper() for n in range(60)
    ] + EDGE_CASE_TEXTS
    labels_df = spark.range(64).selectExpr(
        "id AS doc_id", "if(id = 63, NULL, id % 2) AS quality"
    )
    model = fit_quality_model(
        add_conflicting_columns(documents(spark, texts), "label", "quality"), labels_df
    )

    long_text = generate_text("long", 200_000)
    docs = add_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text.upper()]),
        "score",
        "_fields",
    )
    scored_df = score_quality(docs.union(docs), model)
    scores = column(scored_df, "score")
    assert all(0 <= score <= 1 for score in scores) and scores[-1] < 0.3 < scores[-3]
    assert scores[::2] == scores[1::2] and scores[0] == scores[2]
    assert sorted(scored_df.columns) == sorted(docs.columns)
    assert score_quality(docs.limit(0), model).count() == 0
    assert set(
        column(
            score_quality(docs, fit_quality_model(docs.limit(0), labels_df)), "score"
        )
    ) == {0.5}


def test_held_out_accuracy(spark, large_folder):
    scores_df = jobs.quality_scores(spark, large_folder)
    assert "Exchange" not in get_physical_plan(scores_df)
    labels_df = jobs.read_table(spark, large_folder, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.99 and positive_rate_by_label[0] < 0.05
