"""Mix sources to target weights using a multivariate-hypergeometric splitting tree.

Each source is treated as a stream: its documents in seeded random order, repeated as needed to meet
its target, and split into fixed-length blocks. The root of the tree holds every source's exact
block quota. Each node splits its blocks between its two children by sampling without replacement,
down to one leaf per output shard. A shard gets a range of draw indices per source, which a
permutation maps to blocks exclusive to that shard. Finally, rows are shuffled within each shard.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct, xxhash64

from flockmart.functions.columns import alias_columns
from flockmart.llm.arrays import splitmix64
from flockmart.llm.frames import (
    collect_at_most,
    deduplicate_by_id,
    running_total,
    unique_column_name,
    words,
)
from flockmart.scratch import checkpoint

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# The block size is increased if the block count would exceed numpy's hypergeometric sampler limit.
_MAX_BLOCKS = 500_000_000

# Documents starting within this many words of a source's cutoff may be swapped to meet its target.
_TRIM_WORDS = 50_000


@dataclass(frozen=True)
class Mixture:
    """The sampling plan for a mixed corpus.

    Attributes:
        documents: One row per document, with its ``doc_id``, ``size`` in words, its source's
            ``source_size`` and ``target``, and the number of ``copies`` sampled.
        draws: One row per sampled copy, with ``doc_id``, zero-based ``copy``, ``shard`` and its
            ``sort_key`` within the shard.
    """

    documents: DataFrame
    draws: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per draw, partitioned by shard and shuffled within each."""
        draw_col = unique_column_name(docs, "_draw")
        draws = self.draws.select("doc_id", struct("shard", "sort_key").alias(draw_col))
        mixed = deduplicate_by_id(docs, _dedup_order()).join(draws, "doc_id")
        return (
            mixed.repartition(f"{draw_col}.shard")
            .sortWithinPartitions(draw_col)
            .drop(draw_col)
        )


def mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_repeats: int = 3,
    shards: int | None = None,
    block_words: int = 4096,
    seed: int = 0,
    max_sources: int = 100_000,
) -> Mixture:
    """Sample whole documents so that each ``source`` contributes in proportion to its weight.

    Copy counts within a source differ by at most one. The result is deterministic for given rows
    and seed. Null is treated as a separate source, and sources without a weight are excluded.
    Null or wordless texts have size 0 and are never sampled; long texts are never truncated.
    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are
    ignored, and empty input gives an empty mixture.

    Args:
        weights: A mapping from source to weight, or a function that returns one given the list of
            all sources, sorted by code point with null last.
        share: Size of the mixture, as a fraction of the total word count of ``docs``.
        max_repeats: Maximum number of copies per document. A capped source's shortfall is
            redistributed across the other sources by weight.
        shards: Number of output shards. Defaults to one per 16 million words, and at least 64.
        max_sources: Maximum number of distinct sources; exceeding it raises an error.
    """
    spark = docs.sparkSession
    word_count = F.size(words(col("text"))).cast("long")
    metadata_cols = alias_columns(source="CAST(source AS STRING)", size=word_count)
    doc_sizes = docs.select(
        "doc_id", *metadata_cols, _dedup_order().alias("preference")
    )
    doc_sizes = checkpoint(
        deduplicate_by_id(doc_sizes, col("preference")).drop("preference")
    )

    source_sizes = dict(
        collect_at_most(doc_sizes.groupBy("source").sum("size"), max_sources, "sources")
    )
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = weights(sources) if callable(weights) else weights
    targets = compute_capped_targets(
        source_sizes, weights, share * sum(source_sizes.values()), max_repeats
    )
    total_words = sum(targets.values())
    block_words = max(block_words, math.ceil(total_words / _MAX_BLOCKS))
    quotas = [math.ceil(targets[name] / block_words) for name in sources]

    source_plan = spark.createDataFrame(
        [
            (name, i, source_sizes[name], targets[name], quotas[i])
            for i, name in enumerate(sources)
        ],
        "name string, stream int, source_size long, target double, quota long",
    )
    docs_with_plan = doc_sizes.join(
        broadcast(source_plan), expr("source <=> name")
    ).drop("source", "name")
    random_order = xxhash64("doc_id", lit(seed))
    streams = checkpoint(
        running_total(docs_with_plan, "stream", random_order, col("size"), "start")
    )

    copy_index = expr("explode(sequence(0, copies - 1))")
    copies = (
        _with_copy_counts(streams).filter("copies > 0").withColumn("copy", copy_index)
    )
    block_index = expr(
        f"least((copy * source_size + start) div {block_words}, quota - 1)"
    )
    assignments = _assign_blocks_to_shards(
        spark, shards or max(64, math.ceil(total_words / 16e6)), quotas, seed
    )
    # Force a sort-merge join: assignments grow with the corpus, but Spark would estimate their
    # size from the small shard count and broadcast them.
    draws = copies.withColumn("block", block_index).join(
        assignments.hint("merge"), ["stream", "block"]
    )
    sort_key = xxhash64("doc_id", "copy", lit(seed)).alias("sort_key")
    draws = checkpoint(draws.select("doc_id", "copy", "shard", sort_key))

    copy_counts = draws.groupBy("doc_id").count()
    documents = docs_with_plan.join(copy_counts, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        coalesce("count", lit(0)).alias("copies"),
    )
    return Mixture(documents, draws)


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, capping each source at ``max_repeats`` times its size."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [name for name in sizes if weights.get(name, 0) > 0]
    remaining_weight = sum(weights[name] for name in weighted_sources)
    for name in sorted(
        weighted_sources, key=lambda name: (sizes[name] / weights[name], weights[name])
    ):
        cap = float(max_repeats * sizes[name])
        targets[name] = min(cap, budget * weights[name] / remaining_weight)
        if targets[name] == cap:
            budget = budget - cap
            remaining_weight = remaining_weight - weights[name]
    return targets


def allocate_shard_draws(
    quotas: np.ndarray, shard: int, shards: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return a shard's first draw index and draw count for each source.

    Each tree node has its own deterministic seed, so shards can traverse the tree independently
    and get consistent results. Shard totals differ by at most one block.
    """
    total_blocks = int(quotas.sum())
    starts = np.zeros_like(quotas)
    counts = quotas
    low = 0
    high = shards
    while high - low > 1:
        middle = (low + high) // 2
        left_size = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            starts = starts + left_counts
            counts = counts - left_counts
            low = middle
    return starts, counts


def permute_indices(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(size)``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = (1 << half_bits) - 1
    permuted = indices.astype(np.uint64)
    pending = np.ones(len(indices), bool)
    while pending.any():
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in splitmix64(np.arange(6) + 6 * key):
            left, right = right, left ^ splitmix64(right ^ round_key) & mask
        permuted[pending] = left << half_bits | right
        pending = permuted >= size
    return permuted.astype(np.int64)


def approximate_subset_sum(
    sizes: np.ndarray, selected: np.ndarray, target: float
) -> np.ndarray:
    """Greedily add or remove one item at a time until the sum gets no closer to ``target``."""
    selected = selected.copy()
    while True:
        residual = target - sizes[selected].sum()
        errors = np.abs(residual - np.where(selected, -sizes, sizes))
        if errors.min() >= abs(residual):
            return selected
        selected[errors.argmin()] ^= True


def _dedup_order() -> Column:
    return xxhash64("text", "source")


def _with_copy_counts(streams: DataFrame) -> DataFrame:
    """Add ``copies``: one per full pass over the source, plus one if in the final partial pass."""

    def select_last_pass(near_cutoff: pa.Table) -> pa.Table:
        near_cutoff = near_cutoff.sort_by("start")
        starts = near_cutoff["start"].to_numpy()
        sizes = near_cutoff["size"].to_numpy()
        cutoff = near_cutoff["cut"][0].as_py()
        # Try both including and excluding the document that spans the cutoff.
        target = cutoff - starts[0]
        candidates = [
            approximate_subset_sum(sizes, ends <= cutoff, target)
            for ends in (starts + sizes, starts + 1)
        ]
        best = min(candidates, key=lambda selected: abs(target - sizes[selected].sum()))
        return pa.table({"doc_id": near_cutoff["doc_id"], "in_last_pass": best})

    pass_cols = alias_columns(
        passes="floor(target / source_size)", cut="target - passes * source_size"
    )
    with_cutoff = streams.filter("size > 0").select("*", *pass_cols)
    in_trim_window = (
        f"cut BETWEEN start - {_TRIM_WORDS} AND start + size + {_TRIM_WORDS}"
    )
    near_cutoff = with_cutoff.filter(f"cut > 0 AND {in_trim_window}")
    schema = near_cutoff.select("doc_id", lit(True).alias("in_last_pass")).schema
    last_pass_flags = near_cutoff.groupBy("stream").applyInArrow(
        select_last_pass, schema
    )
    copies = expr("passes + CAST(coalesce(in_last_pass, start < cut) AS INT)")
    return with_cutoff.join(last_pass_flags, "doc_id", "left").withColumn(
        "copies", copies
    )


def _assign_blocks_to_shards(
    spark: SparkSession, shards: int, quotas: list[int], seed: int
) -> DataFrame:
    """Return the ``shard`` assigned to each (``stream``, ``block``) pair."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            starts, counts = allocate_shard_draws(
                np.array(quotas, np.int64), shard, shards, seed
            )
            for stream in np.flatnonzero(counts):
                draw_indices = starts[stream] + np.arange(counts[stream])
                blocks = permute_indices(
                    draw_indices, quotas[stream], seed * len(quotas) + stream
                )
                id_columns = np.full(
                    (len(blocks), 2), [stream, shard], np.int32
                ).T.copy()
                yield pa.record_batch(
                    {"stream": id_columns[0], "shard": id_columns[1], "block": blocks}
                )

    shard_ids = spark.range(shards if quotas else 0)
    return shard_ids.mapInArrow(assign_blocks, "stream int, shard int, block long")
