"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start evenly distributed. Each pass joins them to their neighbours' shards and
proposes a move to the shard with the most neighbours. The move requests are aggregated into a
bounded number of batches, which are approved as far as the shard quotas allow. Unlinked documents
are assigned last to even out the shard loads.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.llm.frames import deduplicate_by_id, running_total, unique_column_name
from flockmart.operators.joins import find_hot_keys, lookup_join
from flockmart.scratch import Scratch, checkpoint

MAX_SHARDS = 1024

# Move requests for each pair of shards are split to give about this many batches in total.
_NUM_MOVE_BATCHES = 16_384

# Size tier thresholds, as multiples of the mean document size. Larger documents are assigned first.
_TIER_SIZES = (2.0, 0.5)


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    num_shards: int,
    *,
    slack: float = 0.02,
    max_passes: int = 10,
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``shard`` and ``slot`` (0-based index in shard).

    No move takes a shard more than ``slack`` above the mean shard size, so a group that is too
    large for one shard is split. A single document larger than that mean overfills its shard.
    The result depends only on the input rows, and ties are broken by hash.

    A null size counts as 0. Rows with a null id are dropped, and duplicate ids are merged, keeping
    the largest size. Duplicate links, null links, self-loops and links to unknown documents are
    ignored, as are other columns. Empty ``nodes`` gives an empty result.

    Args:
        nodes: ``doc_id`` and ``size``.
        links: Undirected edges, as two columns of ids.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be from 1 to {MAX_SHARDS}")
    with Scratch(nodes.sparkSession) as scratch:
        size_agg = alias_columns(size="CAST(coalesce(max(size), 0) AS BIGINT)")
        doc_sizes = scratch.save(
            nodes.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(*size_agg)
        )
        symmetric_expr = "stack(2, a, b, b, a) AS (doc_id, other)"
        edges = scratch.save(
            links.toDF("a", "b").filter("a <> b").selectExpr(symmetric_expr).distinct()
        )
        linked_ids = scratch.save(edges.select("doc_id").distinct())

        zero_loads = np.zeros(num_shards, np.int64)
        linked, loads = _assign_balanced(
            doc_sizes.join(linked_ids, "doc_id", "left_semi"), zero_loads, scratch
        )
        total = doc_sizes.agg(F.sum("size")).first()[0] or 0
        # Relax the lower bound, since unlinked documents can fill any shortfall afterwards.
        quota = (1 - slack) * total / num_shards - (total - loads.sum()), (
            1 + slack
        ) * total / num_shards
        linked, loads = _propagate_labels(
            linked, edges, loads, quota, max_passes, scratch
        )
        unlinked, _ = _assign_balanced(
            doc_sizes.join(linked_ids, "doc_id", "left_anti"), loads, scratch
        )

        assignments = linked.unionByName(unlinked)
        sort_key = xxhash64("doc_id", lit("slot"))
        with_slots = running_total(assignments, "shard", sort_key, lit(1), "slot")
        return checkpoint(with_slots.select("doc_id", "size", "shard", "slot"))


def build_group_edges(df: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the smallest id in its group: one edge per member, not per pair."""
    group_stats = df.groupBy(group_col).agg(
        *alias_columns(first="min(doc_id)", members="count(*)")
    )
    multi_doc_groups = group_stats.filter("members > 1")
    return lookup_join(df, multi_doc_groups, group_col, spread_by="doc_id").select(
        "doc_id", "first"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write each assigned document once, to the new directory ``path/shard=N``, in slot order."""
    shard_col = unique_column_name(docs, "shard")
    slot_col = unique_column_name(docs, "slot")
    slots = assignments.select(
        "doc_id", col("shard").alias(shard_col), col("slot").alias(slot_col)
    )
    assigned_docs = deduplicate_by_id(docs, xxhash64("text")).join(slots, "doc_id")
    assigned_docs.orderBy(shard_col, slot_col).write.partitionBy(shard_col).parquet(
        path
    )


def approve_moves(
    batches: list[Row], loads: np.ndarray, quota: tuple[float, float]
) -> list[Row]:
    """Return move batches that leave no shard further outside the quota than it already is.

    All batches start approved, so that two full shards can still swap documents. Then any shard
    outside its quota reverts its lowest-gain batch (the largest on ties) until no violations remain.
    """
    min_loads = np.minimum(loads, quota[0])
    max_loads = np.maximum(loads, quota[1])
    new_loads = _loads_after_moves(loads, batches)
    approved = set(range(len(batches)))
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    for idx, batch in enumerate(batches):
        entry = batch.gain, -batch.size, batch.shard, batch.goal, batch.lot, idx
        heapq.heappush(incoming[batch.goal], entry)
        heapq.heappush(outgoing[batch.shard], entry)

    while (violations := (new_loads > max_loads) | (new_loads < min_loads)).any():
        shard = violations.argmax()
        *_, idx = heapq.heappop(
            (incoming if new_loads[shard] > max_loads[shard] else outgoing)[shard]
        )
        if idx in approved:
            approved.remove(idx)
            new_loads[batches[idx].goal] -= batches[idx].size
            new_loads[batches[idx].shard] += batches[idx].size
    return [batches[idx] for idx in approved]


def _loads_after_moves(loads: np.ndarray, batches: list[Row]) -> np.ndarray:
    new_loads = loads.copy()
    for batch in batches:
        new_loads[batch.goal] += batch.size
        new_loads[batch.shard] -= batch.size
    return new_loads


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    loads: np.ndarray,
    quota: tuple[float, float],
    max_passes: int,
    scratch: Scratch,
) -> tuple[DataFrame, np.ndarray]:
    """Move documents to their neighbours' shards until no move is approved, up to ``max_passes``."""
    hot_keys = find_hot_keys(edges, "doc_id", "other")
    batch_keys = ["shard", "goal", "lot"]
    batches_per_pair = max(_NUM_MOVE_BATCHES // len(loads) ** 2, 1)
    for pass_idx in range(max_passes):
        neighbours = lookup_join(
            edges, assignments.drop("size"), "doc_id", spread_by="other", hot=hot_keys
        )
        requests = scratch.save(
            _with_move_requests(assignments, neighbours, pass_idx, batches_per_pair)
        )
        batch_aggs = alias_columns(size="sum(size)", gain="avg(gain)")
        batches = (
            requests.filter("gain > 0").groupBy(batch_keys).agg(*batch_aggs).collect()
        )
        if not (approved := approve_moves(batches, loads, quota)):
            break
        approved_rows = [
            (batch.shard, batch.goal, batch.lot, True) for batch in approved
        ]
        schema = "shard int, goal int, lot long, go boolean"
        approved_df = assignments.sparkSession.createDataFrame(approved_rows, schema)
        moved = requests.join(broadcast(approved_df), batch_keys, "left").withColumn(
            "shard", expr("if(go AND gain > 0, goal, shard)")
        )
        assignments = scratch.save(moved.select("doc_id", "size", "shard"))
        loads = _loads_after_moves(loads, approved)
    return assignments, loads


def _with_move_requests(
    assignments: DataFrame, neighbours: DataFrame, pass_idx: int, num_batches: int
) -> DataFrame:
    """Add each document's ``goal`` (the shard with most neighbours) and ``gain`` (cut edges saved).

    A document only follows a neighbour with a lower rank value, so two never just swap shards.
    The rank is the id in the first pass and a freshly salted hash in each later one. Documents
    that follow the same neighbour share a batch id, ``lot``.
    """
    rank = xxhash64("doc_id", lit(pass_idx)) if pass_idx else col("doc_id")
    votes = neighbours.groupBy("other", "shard").agg(
        *alias_columns(links="count(*)", leader=F.min(rank))
    )
    tiebreaker = xxhash64("other", "shard", lit(pass_idx)).alias("toss")
    options = collect_list(struct("links", tiebreaker, "shard", "leader")).alias(
        "options"
    )
    options_by_doc = votes.groupBy(col("other").alias("doc_id")).agg(options)
    with_options = assignments.join(options_by_doc, "doc_id", "left")

    def select_best_option(condition: Callable[[Column], Column]) -> Column:
        return array_max(F.filter("options", condition))

    current = select_best_option(lambda option: option["shard"] == col("shard"))
    target = select_best_option(lambda option: option["leader"] < rank)
    request_cols = alias_columns(
        goal=target["shard"],
        gain=target["links"] - coalesce(current["links"], lit(0)),
        lot=pmod(xxhash64(target["leader"]), num_batches),
    )
    return with_options.select("doc_id", "size", "shard", *request_cols)


def _assign_balanced(
    nodes: DataFrame, loads: np.ndarray, scratch: Scratch
) -> tuple[DataFrame, np.ndarray]:
    """Assign nodes to shards to balance the loads, and return the assignments and new loads.

    Each size tier is sorted by hash and split into ranges that match each shard's deficit. The
    smaller documents of the next tier correct the remaining imbalance.
    """
    mean_size = nodes.agg(avg("size")).first()[0] or 0
    tier = sum(
        (col("size") <= multiple * mean_size).cast("int") for multiple in _TIER_SIZES
    )
    tiered = nodes.withColumn("tier", tier)
    sort_key = xxhash64("doc_id")
    with_offsets = scratch.save(
        running_total(tiered, "tier", sort_key, col("size"), "at")
    )
    assignments = with_offsets.select("doc_id", "size", lit(0).alias("shard")).limit(0)
    for tier_id, tier_size in sorted(
        with_offsets.groupBy("tier").sum("size").collect()
    ):
        boundaries = lit(np.cumsum(_water_fill(loads, tier_size))[:-1].tolist())
        shard = size(
            F.filter(boundaries, lambda bound: bound <= col("at") + col("size") / 2)
        )
        tier_nodes = with_offsets.filter(col("tier") == tier_id)
        tier_assignments = tier_nodes.select("doc_id", "size", shard.alias("shard"))
        added_loads = dict(tier_assignments.groupBy("shard").sum("size").collect())
        loads = loads + [added_loads.get(shard, 0) for shard in range(len(loads))]
        assignments = assignments.union(tier_assignments)
    return assignments, loads


def _water_fill(loads: np.ndarray, amount: int) -> np.ndarray:
    """Return each shard's share of ``amount``, allocated to raise the lowest loads to one level."""
    level = ((np.sort(loads).cumsum() + amount) / np.arange(1, len(loads) + 1)).min()
    return np.maximum(level - loads, 0)
