"""Tests for shard allocation, per-source targets and the resulting data mixtures."""

from collections import Counter

import numpy as np
import pytest

from flockmart.llm import jobs
from flockmart.llm.mixing import (
    compute_capped_targets,
    mix,
    permute_indices,
    allocate_shard_draws,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import rows_of


def test_shortfall_from_capped_sources_is_redistributed():
    sizes = {"large": 1000, "small": 10, "medium": 150, None: 0, "unwanted": 40}
    weights = {"large": 1, "small": 2, "medium": 1, None: 3}
    expected = {"large": 720, "small": 30, "medium": 450, None: 0, "unwanted": 0}
    assert compute_capped_targets(sizes, weights, 1200, 3) == pytest.approx(expected)


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_blocks_are_allocated_once_and_evenly_across_shards(shards):
    quotas = np.array([5000, 0, 1, 1234])
    offsets, counts = np.stack(
        [allocate_shard_draws(quotas, n, shards, 0) for n in range(shards)], axis=1
    )
    assert (offsets == counts.cumsum(axis=0) - counts).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1
    assert counts[:, 0] / counts.sum(axis=1) == pytest.approx(
        [5000 / 6235] * shards, abs=0.15
    )


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_permutation_is_bijective_and_consistent_on_subsets(size):
    permuted = permute_indices(np.arange(size), size, key=3)
    assert sorted(permuted) == list(range(size))
    assert (permute_indices(np.arange(size)[::2], size, key=3) == permuted[::2]).all()


def test_handles_skewed_source_edge_case_rows_and_column_conflicts(spark, as_if_large):
    rows = [
        (n, "w " * (1 + n % 97), None, "hot" if n % 4 else None) for n in range(2000)
    ]
    rows += [(-1 - n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(3000, "w " * 200_000, None, "hot"), (3001, "w", None, "unweighted")]
    ignored_rows = [(None, "no id", None, "hot"), *rows[:50]]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows + ignored_rows, DOCUMENTS_SCHEMA),
        "size",
        "copy",
        "_draw",
    )

    options = dict(
        weights={"hot": 1, None: 1, "odd": 1}, share=0.4, shards=8, block_words=100
    )
    mixture = mix(docs, **options)
    result_pdf = mixture.documents.toPandas().eval("taken = size * copies")
    assert sorted(result_pdf.doc_id) == sorted(row[0] for row in rows)
    for (_, target), source in result_pdf.query("size > 0").groupby(
        ["source_size", "target"]
    ):
        assert abs(source.taken.sum() - target) <= 1
        assert np.ptp(source.copies) <= 1 and source.copies.max() <= 3

    mixed_df = mixture.apply(docs)
    assert mixed_df.columns == docs.columns
    expected_copies = Counter(dict(zip(result_pdf.doc_id, result_pdf.copies)))
    assert (
        Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
        == expected_copies
    )
    shard_sizes = (
        mixture.draws.toPandas().merge(result_pdf).groupby("shard")["size"].sum()
    )
    assert len(shard_sizes) == 8 and shard_sizes.max() < 1.25 * shard_sizes.min()
    assert rows_of(mix(docs.repartition(3), **options).draws) == rows_of(mixture.draws)


def test_handles_empty_input_and_null_text(spark):
    for rows in ([], [(1, None, None, None)]):
        docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
        mixture = mix(docs, jobs.rotating_weights)
        assert (
            mixture.documents.count() == len(rows) and mixture.apply(docs).count() == 0
        )


def test_job_meets_source_targets(spark, sample_folder):
    docs = jobs.read_table(spark, sample_folder, "documents")
    result_pdf = jobs.source_mix(spark, sample_folder).join(docs, "doc_id").toPandas()
    assert (result_pdf["size"] == result_pdf.text.str.split().str.len()).all()
    assert (result_pdf.taken <= 3 * result_pdf["size"]).all()
    sources = result_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    weights = np.resize([1, 2, 3], len(sources))
    assert list(sources.target) == pytest.approx(
        result_pdf["size"].sum() * weights / weights.sum()
    )
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.005)
