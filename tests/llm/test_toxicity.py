"""Tests for the toxicity classifier. The insults in these texts are synthetic test data."""

import random

import pyarrow as pa
import pytest

from flockmart.llm import jobs
from flockmart.llm.toxicity import (
    FEATURES,
    Lexicons,
    fit_toxicity_model,
    extract_text_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

SYNTHETIC_TOXIC_WORDS = ["zorblat", "grumfex", "snivvel"]


def generate_toxic_text(seed: object, length: int = 120) -> str:
    rng = random.Random(str(seed))
    words = generate_text(seed, length).split()
    for index in rng.sample(range(length), length // 30):
        words[index] = rng.choice(SYNTHETIC_TOXIC_WORDS)
    return " ".join(words)


def make_labels_df(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n) if n % 4 else generate_toxic_text(n) for n in range(200)]
    labels = [int(n % 4 == 0) for n in range(200)] + [0, None] * 3
    return fit_toxicity_model(
        documents(spark, texts + EDGE_CASE_TEXTS),
        make_labels_df(spark, labels),
        trees=5,
    )


def test_features_match_hand_computed_values():
    texts = [
        "YOU are an 1d10t!",
        "the idiot read one more long book, you see",
        "you",
        "i.d.i.o.t",
    ]
    features = extract_text_features(pa.array(texts), Lexicons({"idiot": 1.0}, {}, {}))
    actual = dict(zip(FEATURES, features.T.tolist(), strict=True))
    assert actual["given_density"] == [1 / 4, 1 / 9, 0, 1]
    assert actual["near_second_person"] == [1, 0, 0, 0]
    assert actual["obfuscated_terms"] == [1 / 4, 0, 0, 1]
    assert actual["capitals"] == actual["exclamations"] == [1 / 4, 0, 0, 0]


def test_learns_new_toxic_words_and_detects_obfuscated_variants(spark, model):
    assert set(SYNTHETIC_TOXIC_WORDS) <= set(model.lexicons.words)
    obfuscated = (
        generate_toxic_text("b")
        .replace("zorblat", "Z0rbl@t")
        .replace("grumfex", "grumf3x")
    )
    texts = [
        generate_text("a"),
        generate_toxic_text("a"),
        obfuscated,
        generate_text("c", 100_000),
        generate_toxic_text("c", 100_000),
    ]
    scores = column(model.score(documents(spark, texts)), "score")
    assert [score >= 0.5 for score in scores] == [False, True, True, False, True]


def test_calibration_is_monotonic_between_0_and_1(model):
    calibrated = list(model.calibration.predictions)
    assert calibrated == sorted(calibrated) and 0 <= calibrated[0] < calibrated[-1] <= 1


def test_handles_edge_case_texts_conflicting_columns_duplicates_and_empty_input(
    spark, model
):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "score", "features", "_raw", "prediction"
    )
    scored_df = model.score(docs.union(docs))
    scores = column(scored_df, "score")
    assert all(0 <= score < 0.5 for score in scores)
    assert scores[::2] == scores[1::2] and scores[0] == scores[2]
    assert sorted(scored_df.columns) == sorted(docs.columns)
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([None, 0], 0), ([1, 1], 1)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, ["one", "two"])
    assert (
        column(
            fit_toxicity_model(docs, make_labels_df(spark, labels)).score(docs), "score"
        )
        == [score] * 2
    )


def test_held_out_accuracy(spark, large_folder):
    scores_df = jobs.toxicity_scores(spark, large_folder)
    assert "Exchange" not in get_physical_plan(scores_df)
    labels_df = jobs.read_table(spark, large_folder, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
