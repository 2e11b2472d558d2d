"""Tests for the generic operators on small tables and with the large-table code paths forced."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_agg,
    col,
    count,
    count_distinct,
    lag,
    lead,
    spark_partition_id,
)

from flockmart.errors import KeyViolationError, SchemaError
from flockmart.operators.changes import diff_snapshots, apply_changes
from flockmart.operators.conform import project, combine_summaries
from flockmart.operators.joins import find_hot_keys, is_small, lookup_join, skew_join
from flockmart.operators.keys import (
    add_row_numbers,
    require_unique_keys,
    assign_surrogate_keys,
)
from flockmart.operators.merge import upsert
from flockmart.operators.quantiles import aggregate_with_quantiles
from flockmart.operators.similarity import find_one_edit_pairs
from flockmart.operators.timeline import Timeline
from flockmart.schemas import USER_TYPE
from flockmart.scratch import Scratch
from tests.support import assert_same_rows, get_physical_plan, rows_of, settings


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: half of the keys are 0, a sixth are null and the rest are unique."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id END AS key"
    return spark.range(600).selectExpr(
        "id", key_expr, "nullif(id * 7 % 11, 3) AS amount"
    )


def test_project_reorders_casts_and_drops_columns(spark):
    df = spark.createDataFrame(
        [("Visitor", 1, 0.5)], "name string, id int, extra double"
    )
    assert project(df, USER_TYPE).dtypes == [("id", "bigint"), ("name", "string")]
    with pytest.raises(SchemaError, match="missing columns: name"):
        project(df.drop("name"), USER_TYPE)


def test_combine_summaries_preserves_null_aggregates(spark):
    empty_df = spark.range(0)
    combined_df = combine_summaries(
        empty_df.selectExpr("count(*) AS n"), empty_df.selectExpr("avg(id) AS mean")
    )
    assert rows_of(combined_df) == [(0, None)]


def test_apply_changes_uses_highest_change_id_per_key(spark):
    base_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c"), (4, "d")], "id int, v string"
    )
    changes_df = spark.createDataFrame(
        [
            (9, False, 1, None),
            (2, False, 1, "late"),
            (3, True, 2, None),
            (4, True, 3, None),
        ]
        + [(5, False, 3, "back"), (6, False, 5, "new"), (6, False, 5, "new")],
        "change_id bigint, is_deleted boolean, id int, v string",
    )
    assert rows_of(apply_changes(base_df, changes_df, ["id"])) == [
        (1, None),
        (3, "back"),
        (4, "d"),
        (5, "new"),
    ]


def test_diff_snapshots_distinguishes_null_from_empty_string(spark):
    schema = "id int, a string, b string"
    before_df = spark.createDataFrame(
        [(1, None, None), (2, None, "x"), (3, None, None)], schema
    )
    after_df = spark.createDataFrame(
        [(1, None, None), (2, "", "X"), (4, None, None)], schema
    )
    expected = [(2, "changed", "a,b"), (3, "removed", None), (4, "added", None)]
    assert rows_of(diff_snapshots(before_df, after_df, ["id"])) == expected


def test_small_upsert_does_not_shuffle_unchanged_rows(spark):
    with Scratch(spark) as scratch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 2000}
    ):
        target_df = scratch.save(
            spark.range(2000).selectExpr("id AS v", "id", "'kept' AS other")
        )
        batch_df = scratch.save(
            spark.range(1999, 2001, 1, 1).selectExpr("id", "bigint(NULL) AS v")
        )
        merged_df = upsert(target_df, batch_df, ["id"])
        assert "BroadcastHashJoin" in get_physical_plan(merged_df)
        unchanged_rows = [(n, n, "kept") for n in range(1999)]
        assert_same_rows(
            rows_of(merged_df),
            [*unchanged_rows, (None, 1999, "kept"), (None, 2000, None)],
        )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    df = spark.range(3000).selectExpr("md5(string(id)) AS name").repartition(partitions)
    numbered_rows = rows_of(add_row_numbers(df, ["name"], "number", start=10))
    assert [number for _, number in numbered_rows] == list(range(10, 3010))


def test_existing_surrogate_keys_are_preserved_and_new_keys_start_after_max(spark):
    existing_df = spark.createDataFrame([("b", 7), ("c", 2)], "id string, key bigint")
    df = spark.createDataFrame([("d",), ("c",), ("a",)], "id string")
    assert rows_of(assign_surrogate_keys(df, ["id"], "key", existing_df)) == [
        ("a", 8),
        ("c", 2),
        ("d", 9),
    ]


def test_null_and_duplicate_keys_are_counted_and_rejected(spark):
    existing_df = spark.createDataFrame([("old", 1)], "id string, key bigint")
    ids = ["old", "old", "new", "new", "new", "fine", None, None, None]
    df = spark.createDataFrame([(key,) for key in ids], "id string")
    expected_message = "3 rows have a null key and 2 keys are repeated"
    with pytest.raises(KeyViolationError, match=expected_message):
        require_unique_keys(df, ["id"])
    with pytest.raises(KeyViolationError, match=expected_message):
        assign_surrogate_keys(df, ["id"], "key", existing_df)


def test_is_small_requires_known_small_input_size(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**12).limit(1))
    assert not is_small(
        spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS found")
    salted_df = lookup_join(skewed, lookup_df, "key", how, spread_by="id")
    assert "_salt" in get_physical_plan(salted_df)
    assert rows_of(salted_df) == rows_of(skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    assert find_hot_keys(skewed, "key", spread_by="id") == [0, None]
    joined_df = lookup_join(skewed, spark.range(1).toDF("key"), "key", spread_by="id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300
    assert max(partition_sizes) < 200


@pytest.mark.usefixtures("as_if_large")
def test_skew_join_matches_plain_join_with_skew_on_either_side(spark):
    def make_join_input(value_column, **rows_per_key):
        rows = [
            (key, i)
            for key, row_count in rows_per_key.items()
            for i in range(row_count)
        ]
        return spark.createDataFrame(
            rows + [(None, -1)] * 5, f"key string, {value_column} int"
        )

    left_df = make_join_input("a", both=20, left=20, right=2, neither=2)
    right_df = make_join_input("b", both=20, left=2, right=20, neither=1)
    joined_df = skew_join(left_df, right_df, "key", spread_by=("a", "b"))
    assert "_columns" in get_physical_plan(joined_df)
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key"))


@pytest.mark.parametrize(("keys", "copies"), [(1, 100), (1_200, 16)])
def test_skew_join_splits_every_hot_key_even_for_small_input(
    spark, monkeypatch, keys, copies
):
    monkeypatch.setattr("flockmart.operators.joins.HOT_ROWS_IN_PAIRING", 3)
    df = spark.range(keys * copies).selectExpr(f"id % {keys} AS key", "id")
    assert is_small(df)
    joined_df = skew_join(
        df.toDF("key", "a"), df.toDF("key", "b"), "key", spread_by=("a", "b")
    )
    grouped_by_key = joined_df.withColumn("task", spark_partition_id()).groupBy("key")
    key_stats_df = grouped_by_key.agg(count("*"), count_distinct("task") > 1)
    assert rows_of(key_stats_df) == [(key, copies**2, True) for key in range(keys)]


@pytest.mark.usefixtures("as_if_large")
def test_split_timeline_matches_plain_window_functions(skewed):
    df = skewed.dropna(subset=["key"])
    timeline = Timeline("key", "id")
    result_df = timeline.split(df, hot=[0, 1])
    result_df = timeline.running_total(result_df, col("id"), "total")
    result_df = timeline.previous(result_df, "amount", "before")
    result_df = timeline.following(result_df, "amount", "after")
    window = Window.partitionBy("key").orderBy("id")
    window_exprs = (
        F.sum("id").over(window),
        lag("amount").over(window),
        lead("amount").over(window),
    )
    expected = rows_of(df.select("id", *window_exprs))
    assert rows_of(result_df.select("id", "total", "before", "after")) == expected


@pytest.mark.usefixtures("as_if_large")
def test_quantiles_are_exact(skewed):
    quantiles = {"lowest": 0.0, "odd": 0.37, "median": 0.5, "highest": 1.0}
    result_df = aggregate_with_quantiles(
        skewed, ["key"], [count("*")], value="amount", quantiles=quantiles, row_id="id"
    )
    groups_df = skewed.groupBy("key").agg(count("*"), array_agg("amount"))
    expected = []
    for key, row_count, amounts in groups_df.collect():
        exact_values = [
            float(np.quantile(amounts, q)) if amounts else None
            for q in quantiles.values()
        ]
        expected.append((key, row_count, *exact_values))
    assert_same_rows(rows_of(result_df), expected)


def test_one_edit_pairs_match_brute_force_comparison(spark):
    rng = random.Random(3)
    random_rows = {
        (rng.randrange(2), "".join(rng.choices("ab🙏", k=rng.randrange(6))))
        for _ in range(300)
    }
    words_df = spark.createDataFrame(sorted(random_rows), "part int, word string")
    all_pairs_df = words_df.toDF("part", "a").join(words_df.toDF("part", "b"), "part")
    expected_df = all_pairs_df.filter("a < b AND levenshtein(a, b) = 1")
    assert rows_of(find_one_edit_pairs(words_df, "part", "word")) == rows_of(
        expected_df
    )
