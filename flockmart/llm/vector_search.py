"""Exact top-k search by integer inner product, over a bit-sliced index.

The index is a table with one row per block of vectors. Each pair of a query block and an index
block forms a tile, which returns only its local top ``k`` per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.llm.bit_slices import build_bit_slices, find_top_k
from flockmart.operators.joins import get_shuffle_partitions
from flockmart.scratch import checkpoint

INDEX_SCHEMA = (
    "block long, blocks long, ids array<long>, lowest array<long>, slices binary"
)


def quantise(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each ``embedding`` value x to floor(scale * x).

    A row is dropped if its id, its vector or a component is null, if a component is not finite,
    or if its scaled squared norm would not fit in 62 bits. Rows are deduplicated by id, keeping
    the lexicographically greatest vector. Other columns are ignored.
    """
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
    scaled = transform("embedding", lambda x: floor(x.cast("double") * scale))
    vector = when(squared_norm * scale**2 < 2.0**62, scaled)
    vectors = embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))
    return vectors.groupBy("vec_id").agg(*alias_columns(vector="max(vector)")).dropna()


def build_index(vectors: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Build a bit-sliced index of quantised ``vectors``, one row per block, ready to be stored."""

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        min_values, slices = build_bit_slices(
            _to_padded_matrix(block["vector"].combine_chunks())
        )
        payload = {
            "ids": block["vec_id"].to_numpy(),
            "lowest": min_values,
            "slices": slices.tobytes(),
        }
        metadata = {name: block[name][:1] for name in ("block", "blocks")}
        return pa.table(metadata | {name: [value] for name, value in payload.items()})

    blocked_vectors = _assign_blocks(vectors, block_rows)
    return checkpoint(
        blocked_vectors.groupBy("block").applyInArrow(encode_block, INDEX_SCHEMA)
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 512
) -> DataFrame:
    """Return the top ``k`` matches for each quantised query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. The row with the
    query's own id is excluded, ties go to the smaller id, and all candidates are returned if there
    are fewer than ``k``. Shorter vectors are zero-padded. The result is empty if either input is.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                yield _search_tile(tile, k)

    def explode_range(count: Column) -> Column:
        return explode(sequence(lit(0), count - 1))

    query_batches = checkpoint(
        _assign_blocks(queries, block_rows)
        .groupBy(*alias_columns(batch="block", batches="blocks"))
        .agg(*alias_columns(queries="collect_list(struct(vec_id, vector))"))
    )
    num_blocks = index.agg(F.max("blocks")).scalar()
    num_batches = query_batches.agg(F.max("batches")).scalar()
    # Tiles are compute-heavy for their size, so the partitions must not be coalesced.
    num_partitions = get_shuffle_partitions(index.sparkSession)
    join_keys = ["block", "batch"]
    index_side = index.withColumn("n", num_batches).withColumn(
        "batch", explode_range(col("n"))
    )
    query_side = query_batches.withColumn("n", num_blocks).withColumn(
        "block", explode_range(col("n"))
    )
    index_side, query_side = (
        df.repartition(num_partitions, *join_keys) for df in (index_side, query_side)
    )
    tiles = index_side.join(query_side.hint("merge"), join_keys)
    candidates = tiles.select("ids", "lowest", "slices", "queries").mapInArrow(
        search_tiles, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _assign_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    num_blocks = lit(max(math.ceil(vectors.count() / block_rows), 1)).cast("long")
    return vectors.withColumns(
        {"block": pmod(xxhash64("vec_id"), num_blocks), "blocks": num_blocks}
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padding or truncating them to a common width."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _search_tile(tile: pa.StructScalar, k: int) -> pa.RecordBatch:
    ids = tile["ids"].values.to_numpy()
    min_values = tile["lowest"].values.to_numpy()
    slices = np.frombuffer(tile["slices"].as_py(), np.uint64)
    slices = slices.reshape(-1, len(min_values), math.ceil(len(ids) / 64))
    query_ids, vectors = tile["queries"].values.flatten()
    candidate_mask = query_ids.to_numpy()[:, None] != ids
    query_idx, row_idx, scores = find_top_k(
        min_values,
        slices,
        _to_padded_matrix(vectors, len(min_values)),
        candidate_mask,
        k,
    )
    return pa.record_batch(
        {"query_id": query_ids.take(query_idx), "vec_id": ids[row_idx], "score": scores}
    )
