"""Tests that sketch-based reports stay within their error bounds of the exact results."""

import math
from datetime import date

import pytest

from flockmart.plans.sql import hours_between
from flockmart.reports import estimates, jobs
from tests.support import sort_rows, rows_of, run_source_query


@pytest.fixture(params=["large_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_counts_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that each row's key and exact count match and its estimates are within tolerance."""
    assert [row[:2] for row in actual] == [row[:2] for row in sort_rows(expected)]
    for actual_row, expected_row in zip(actual, sort_rows(expected)):
        for estimate, count in zip(actual_row[2:], expected_row[2:], strict=True):
            assert abs(estimate - count) <= min(count, max(2, 0.05 * count))


def test_approx_population_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT country, count(*), count(DISTINCT id), count(DISTINCT fam_id) FROM (
            SELECT coalesce(country, 'NA') AS country, id, fam_id
            FROM (FROM person UNION ALL BY NAME FROM person_changes WHERE NOT is_deleted))
        GROUP BY ROLLUP (country) HAVING count(*) > 0"""
    assert_counts_close(
        rows_of(jobs.approx_population(spark, folder)),
        run_source_query(exact_sql, folder),
    )


def test_approx_rolling_reach_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT day::DATE, count(*) FILTER (seen = day),
            count(DISTINCT person_id) FILTER (seen > day - INTERVAL 28 DAY),
            count(DISTINCT person_id)
        FROM generate_series(DATE '2023-01-01', DATE '2024-01-22', INTERVAL 1 DAY) days(day)
        LEFT JOIN (SELECT DISTINCT activity_id, person_id, occurred_at::DATE AS seen
                   FROM person_activity WHERE person_id IS NOT NULL)
            ON seen BETWEEN day - INTERVAL 364 DAY AND day
        GROUP BY day"""
    assert_counts_close(
        rows_of(jobs.approx_rolling_reach(spark, folder)),
        run_source_query(exact_sql, folder),
    )


def test_rolling_reach_counts_person_for_exact_window_length(spark):
    activity = spark.sql(
        "SELECT 1 AS activity_id, '' AS person_id, TIMESTAMP_NTZ '2023-01-02 23:59' AS occurred_at"
    )
    reach = estimates.estimate_rolling_reach(
        activity, date(2023, 1, 1), date(2023, 1, 5), spans=[1, 3]
    )
    assert [row[2:] for row in rows_of(reach)] == [
        (0, 0),
        (1, 1),
        (0, 1),
        (0, 1),
        (0, 0),
    ]


def test_approx_task_time_quantiles_are_within_rank_error(spark, folder):
    hours_sql = hours_between("task_date_created", "task_date_completed")
    exact_sql = f"""SELECT task_type, list_sort(list({hours_sql})) FROM task
        WHERE task_status = 'Completed' AND {hours_sql} IS NOT NULL GROUP BY task_type"""
    durations = dict(run_source_query(exact_sql, folder))
    actual = rows_of(jobs.approx_task_time_quantiles(spark, folder))
    assert {row[0]: row[1] for row in actual} == {
        task_type: len(hours) for task_type, hours in durations.items()
    }
    for task_type, count, *quantiles in actual:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower = durations[task_type][
                max(math.floor((probability - 0.005) * count), 1) - 1
            ]
            upper = durations[task_type][
                min(math.ceil((probability + 0.005) * count), count) - 1
            ]
            assert lower <= estimate <= upper


def test_detects_frequent_values_in_high_cardinality_column_across_partitions(spark):
    # One value has 0.51% of the rows and another 0.39%; all others occur once.
    value = "if(id % 10000 < 51, 'over', if(id % 10000 < 90, 'under', hex(id)))"
    values_df = spark.range(1_000_000, numPartitions=20).selectExpr(value)
    ((_, value, estimate, total),) = rows_of(
        estimates.estimate_frequent_values({"made up": values_df})
    )
    assert (value, total) == ("over", 1_000_000)
    assert abs(estimate - 5_100) <= 500


def test_approx_frequent_values_are_within_tolerance(spark, folder):
    actual = rows_of(jobs.approx_frequent_values(spark, folder))
    column_names = ["person.fam_id", "person.city", "person.state", "task.process_id"]
    for name in [*column_names, "task_assignee.followup_user"]:
        table = name.split(".")[0]
        exact_sql = f"SELECT {name}, count(*) FROM {table} WHERE {name} IS NOT NULL GROUP BY ALL"
        counts = dict(run_source_query(exact_sql, folder))
        total = sum(counts.values())
        reported = {value: stats for column, value, *stats in actual if column == name}
        assert {
            value for value, count in counts.items() if count > 0.005 * total
        } <= reported.keys()
        for value, (estimate, column_total) in reported.items():
            assert column_total == total
            assert counts[value] >= 0.004 * total
            assert abs(estimate - counts[value]) <= 0.001 * total
