"""Tests for sharding: balanced sizes, contiguous slots and co-location of linked documents."""

import random
import zlib

import numpy as np
from pyspark.sql import Row

from flockmart.llm import jobs
from flockmart.llm.sharding import (
    assign_shards,
    approve_moves,
    build_group_edges,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from tests.support import rows_of

NODES = "doc_id long, size long"
LINKS = "one long, other long"


def assert_shards_balanced_and_contiguous(
    assignments, num_shards: int, tolerance: float
):
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(num_shards))
    assert (abs(shard_sizes / shard_sizes.mean() - 1) <= tolerance).all()
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_full_shards_can_swap_but_not_overflow():
    forward_move, reverse_move = (
        Row(shard=shard, goal=1 - shard, lot=0, size=5, gain=2.0) for shard in (0, 1)
    )
    overflow_move = Row(shard=0, goal=1, lot=1, size=5, gain=1.0)
    assert sorted(
        approve_moves(
            [forward_move, overflow_move, reverse_move], np.array([100, 100]), (99, 101)
        )
    ) == [forward_move, reverse_move]
    assert approve_moves([forward_move], np.array([100, 100]), (99, 101)) == []


def test_colocates_graph_communities(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(600) for _ in range(4)
    ]
    nodes_df = spark.createDataFrame(
        [(n, rng.randint(1, 20)) for n in range(600)], NODES
    )
    assignments = assign_shards(
        nodes_df, spark.createDataFrame(edges, LINKS), 4, slack=0.05, max_passes=5
    )
    assignments = assignments.toPandas()
    assert_shards_balanced_and_contiguous(assignments, 4, 0.05)
    shard_by_doc = dict(zip(assignments.doc_id, assignments.shard))
    assert np.mean([shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges]) < 0.1


def test_splits_only_oversized_groups(spark, as_if_large):
    docs = spark.range(3000).selectExpr("id AS doc_id", "1 + id % 50 AS size")
    group_expr = "CASE WHEN doc_id < 1000 THEN 0 WHEN doc_id < 1600 THEN doc_id div 3 ELSE doc_id END"
    docs = docs.selectExpr("*", f"{group_expr} AS g")
    assignments_df = assign_shards(docs, build_group_edges(docs, "g"), 8)
    assignments = assignments_df.toPandas().merge(docs.toPandas())
    assert_shards_balanced_and_contiguous(assignments, 8, 0.02)
    shards_per_group = assignments.groupby("g").shard.nunique()
    assert shards_per_group[0] > 2 and shards_per_group.drop(0).max() == 1


def test_handles_degenerate_nodes_and_edges_and_empty_input(spark):
    rows = [(1, 5), (1, 9), (2, None), (None, 4), (3, 10**12), (4, 5)]
    nodes_df = add_conflicting_columns(
        spark.createDataFrame(rows, NODES), "shard", "slot", "tier"
    )
    edges_df = spark.createDataFrame(
        [(1, 4), (4, 1), (1, 1), (None, 2), (2, 99)], LINKS
    )
    assignments = {
        row.doc_id: row for row in assign_shards(nodes_df, edges_df, 3).collect()
    }
    assert {doc_id: row["size"] for doc_id, row in assignments.items()} == {
        1: 9,
        2: 0,
        3: 10**12,
        4: 5,
    }
    assert assignments[1].shard == assignments[4].shard
    assert assign_shards(nodes_df.limit(0), edges_df, 3).count() == 0


def test_written_shards_contain_each_document_once(spark, tmp_path):
    docs = add_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "slot")
    nodes_df = docs.selectExpr("doc_id", "octet_length(text) AS size")
    assignments_df = assign_shards(nodes_df, spark.createDataFrame([], LINKS), 1)
    write_shards(docs.union(docs), assignments_df, str(tmp_path / "out"))
    assert rows_of(
        spark.read.parquet(str(tmp_path / "out/shard=0")).drop("slot_")
    ) == rows_of(docs)


def test_job_colocates_identical_texts(spark, sample_folder):
    docs = jobs.read_table(spark, sample_folder, "documents").toPandas()
    assignments = jobs.document_shards(spark, sample_folder).toPandas().merge(docs)
    assert len(assignments) == len(docs)
    assert_shards_balanced_and_contiguous(assignments, 16, 0.02)
    assert assignments.groupby("text").shard.nunique().max() == 1
    text_bytes = assignments.text.str.encode("utf-8")
    assert (assignments["size"] == text_bytes.map(len) + 1).all()
    assert (assignments.text_crc32 == text_bytes.map(zlib.crc32)).all()
