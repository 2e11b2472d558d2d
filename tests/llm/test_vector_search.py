"""Tests for bit-sliced vector search against brute-force k-NN."""

import numpy as np
import pytest

from flockmart.llm import jobs, sql
from flockmart.llm.bit_slices import build_bit_slices, find_top_k
from flockmart.llm.vector_search import build_index, quantise, search
from tests.llm.corpus import run_corpus_query, add_conflicting_columns
from tests.support import get_physical_plan, rows_of

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    neighbours = []
    for query_id, query_vector in vectors.items():
        scores = {
            n: sum(a * b for a, b in zip(query_vector, vector))
            for n, vector in vectors.items()
        }
        del scores[query_id]
        top_k_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        neighbours += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, start=1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize("largest", [0, 1, 40, 10**9])
@pytest.mark.parametrize("rows", [1, 5, 64, 131])
def test_single_block_with_many_ties_or_large_values(rows, largest):
    vectors = np.random.default_rng(rows).integers(-largest, largest + 1, (rows, 5))
    query_indices, row_indices, scores = find_top_k(
        *build_bit_slices(vectors), vectors, ~np.eye(rows, dtype=bool), 7
    )
    expected = brute_force_knn(dict(enumerate(vectors.tolist())), 7)
    assert sorted(zip(query_indices, row_indices, scores)) == sorted(
        (q, n, s) for q, _, n, s in expected
    )


def test_multiple_blocks_with_invalid_and_duplicate_rows(spark):
    values = np.random.default_rng(0).integers(-2, 3, (60, 4)) / 64
    valid_rows = [
        *enumerate(values.tolist()),
        *[(n, [0.5, -0.01]) for n in range(-30, 0)],
        (70, []),
    ]
    invalid_embeddings = [[float("nan")], [float("-inf")], [None, 1.0], None, [3e38]]
    rows = [
        *valid_rows,
        *valid_rows[:9],
        *enumerate(invalid_embeddings, start=80),
        (None, [1.0]),
    ]
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "vector", "block", "score"
    )

    vectors_df = quantise(embeddings_df)
    result_df = search(
        build_index(vectors_df, block_rows=16), vectors_df, 20, block_rows=25
    )
    expected_vectors = {
        n: [int(np.floor(64 * x)) for x in vector] for n, vector in valid_rows
    }
    assert rows_of(result_df) == brute_force_knn(expected_vectors, 20)


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    vectors_df = quantise(
        spark.createDataFrame([(1, [1.0]), (2, [-1.0])], EMBEDDINGS_SCHEMA)
    )
    assert rows_of(search(build_index(vectors_df), vectors_df, 5)) == [
        (1, 1, 2, -4096),
        (2, 1, 1, -4096),
    ]
    assert search(build_index(vectors_df), vectors_df.limit(0), 5).count() == 0
    assert search(build_index(vectors_df.limit(0)), vectors_df, 5).count() == 0


def test_job_matches_sql_without_cross_join(spark, sample_folder):
    result_df = jobs.nearest_vectors(spark, sample_folder)
    assert rows_of(result_df) == run_corpus_query(sql.NEAREST_VECTORS, sample_folder)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
