"""Graph algorithms as repeated joins.

People are tied to each other through shared things, such as a task or a family. Such a network
is given as distinct ``(member, hub)`` rows and is never expanded into pairs of members, so a hub
of a million members costs a million rows. Intermediate results go to ``scratch``, which cuts the
lineage and lets a lost executor's work be redone from storage.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.operators.conform import union_by_name
from flockmart.operators.joins import (
    get_broadcast_threshold,
    is_small,
    lookup_join,
    get_shuffle_partitions,
)
from flockmart.scratch import Scratch

# Where a node has more than a task's share of the ties, they are dealt out in slices of so many.
TIES_PER_SLICE = 1_000
_CHECKPOINT_INTERVAL = 5
# What a tie takes in a broadcast; in a file it takes only a few bytes.
_BYTES_PER_EDGE = 64

# So many edges fit into the memory of any task.
FEW_EDGES = 500_000


def connected_components(
    links: DataFrame,
    scratch: Scratch,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """A ``component`` for each ``node`` that the two-column ``links`` tie to another node.

    Each pass shuffles the nodes by a hash, merges every node into the first one within two links
    of it, and goes on with the links between the merged nodes. A constant share of the nodes
    disappears each time, so even a long chain takes a logarithmic number of passes (local
    contraction; Łącki, Mirrokni and Włodarczyk, 2018). A component is named after one of its nodes.

    Args:
        finish: Gives ``node`` and ``component`` for at most ``FEW_EDGES`` edges in one step, which
            saves the last passes.
    """
    merges = []
    edges, remaining = scratch.save_and_count(
        _symmetrise_edges(links.toDF("node", "other"))
    )
    while remaining > (FEW_EDGES if finish else 0):
        merges.append(scratch.save(_min_within_two_hops(edges, seed=len(merges))))
        edges, remaining = scratch.save_and_count(_contract_edges(edges, merges[-1]))
    if remaining:
        merges.append(scratch.save(finish(edges)))

    components = merges.pop() if merges else edges.toDF("node", "component")
    for merged in reversed(merges):
        later = components.toDF("component", "final")
        components = lookup_join(
            merged, later, "component", "left", spread_by="node"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    pairs = "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    return links.filter("node <> other").selectExpr(pairs).distinct()


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(edges, labels, "node", spread_by="other")


def _contract_edges(edges: DataFrame, merged: DataFrame) -> DataFrame:
    """The edges that remain between the merged nodes."""
    one_end = _relabel(edges.filter("node < other"), merged)
    turned = one_end.selectExpr(
        "other AS node", "node AS other", "component AS first_end"
    )
    both_ends = _relabel(turned, merged)
    return _symmetrise_edges(
        both_ends.selectExpr("component AS node", "first_end AS other")
    )


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    def shuffled(column: str) -> Column:
        return struct(*alias_columns(place=xxhash64(column, lit(seed)), name=column))

    first = least(shuffled("node"), F.min(shuffled("other")))
    within_one = edges.groupBy("node").agg(first.alias("first"))
    told = _relabel(edges, within_one).selectExpr("other AS node", "first")
    return told.groupBy("node").agg(*alias_columns(component="min(first).name"))


def find_nearest_sources(
    ties: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """For each ``member`` that can be reached: the ``hops`` to the nearest ``source``.

    One hop joins two members of a hub, and the smallest source wins a tie. The search runs
    outwards from all sources at once until it finds nobody new. Ties hold both ways, so only the
    last two layers can be met again, and only those are checked. The ties are laid out once for
    each direction, so that a hop shuffles only its layer. Whenever half of the members are done,
    their ties are dropped.

    Args:
        sources: One column with the distinct members to start from.
    """
    members, unreached, open_ties = _index_graph(ties, scratch)
    starts = sources.toDF("member").selectExpr(
        "member", "member AS source", "0 AS hops"
    )
    first = starts.join(members, "member").select(
        "member_id", "member_degree", "source", "hops"
    )
    layer, found = scratch.save_and_count(
        first.toDF("node", "degree", "source", "hops")
    )
    layers = [layer]

    while found:
        enough = unreached // 2
        with _cached_adjacency(open_ties) as (from_members, from_hubs):
            while found and (unreached > enough or is_small(open_ties)):
                unreached -= found
                met = _propagate_min_source(
                    _propagate_min_source(layer, from_members), from_hubs
                )
                new = met.join(union_by_name(*layers[-2:]), "node", "left_anti")
                layer, found = scratch.save_and_count(
                    new.withColumn("hops", lit(len(layers)))
                )
                layers.append(layer)
        if found:
            done = scratch.together(layers[:-1]).selectExpr("node AS member_id")
            rest = lookup_join(
                open_ties, done, "member_id", "left_anti", spread_by="hub_id"
            )
            open_ties = scratch.save(rest)

    reached = (
        scratch.together(layers)
        .filter("hops > 0")
        .join(members, expr("node = member_id"))
    )
    return starts.unionByName(reached.select(starts.columns))


def compute_pagerank(
    ties: DataFrame, scratch: Scratch, iterations: int, damping: float
) -> DataFrame:
    """PageRank of each ``member``, with the number of ``hubs`` it has and its ``score``.

    In an iteration every member splits its score evenly among its hubs, and every hub splits what
    it got evenly among all its members. The ties are laid out once for each direction, under
    numeric ids, so that only the scores are shuffled from then on.
    """
    members, member_count, numbered = _index_graph(ties, scratch)
    share = 1 / max(member_count, 1)
    scores = members.select(
        *alias_columns(node="member_id", degree="member_degree", score=lit(share))
    )
    with _cached_adjacency(numbered) as (from_members, from_hubs):
        for done in range(1, iterations + 1):
            returned = _propagate_scores(
                _propagate_scores(scores, from_members), from_hubs
            )
            scores = returned.withColumn(
                "score", (1 - damping) * share + damping * col("score")
            )
            if done % _CHECKPOINT_INTERVAL == 0 or done == iterations:
                scores = scratch.save(scores)
    names = members.selectExpr("member_id AS node", "member")
    return scores.join(names, "node").selectExpr("member", "degree AS hubs", "score")


def _index_graph(ties: DataFrame, scratch: Scratch) -> tuple[DataFrame, int, DataFrame]:
    """The members with numeric ids, their number, and the ties under the ids of both ends."""
    members, member_count = scratch.save_and_count(_index_nodes(ties, "member"))
    hubs = scratch.save(_index_nodes(ties, "hub"))
    numbered = lookup_join(ties, members, "member", spread_by="hub", scratch=scratch)
    numbered = lookup_join(numbered, hubs, "hub", spread_by="member", scratch=scratch)
    return members, member_count, scratch.save(numbered.drop("member", "hub"))


@contextmanager
def _cached_adjacency(ties: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    directions = _build_outgoing_edges(ties, "member", "hub"), _build_outgoing_edges(
        ties, "hub", "member"
    )
    try:
        yield directions
    finally:
        for outgoing in directions:
            outgoing.unpersist()


def _index_nodes(ties: DataFrame, side: str) -> DataFrame:
    degrees = ties.groupBy(side).agg(F.count("*").alias(f"{side}_degree"))
    return degrees.withColumn(f"{side}_id", monotonically_increasing_id())


def _slice_count_expr(degree: str) -> str:
    return f"(({degree} - 1) div {TIES_PER_SLICE} + 1)"


def _build_outgoing_edges(ties: DataFrame, start: str, end: str) -> DataFrame:
    """The ties as seen from one side, ready to be joined on ``node`` and ``slice`` many times.

    A side without a hot node has no slices, so its nodes send from where they have received.
    """
    sliced = ties.selectExpr(
        f"{start}_id AS node",
        f"pmod(xxhash64({end}_id), {_slice_count_expr(f'{start}_degree')}) AS slice",
        f"{end}_id AS receiver",
        f"{end}_degree AS receiver_degree",
    )
    count, most = ties.agg(
        F.count("*"), coalesce(F.max(f"{start}_degree"), lit(0))
    ).first()
    if count * _BYTES_PER_EDGE <= get_broadcast_threshold(ties.sparkSession):
        return broadcast(sliced)
    if most <= max(TIES_PER_SLICE, count // get_shuffle_partitions(ties.sparkSession)):
        return (
            sliced.drop("slice")
            .repartition("node")
            .sortWithinPartitions("node")
            .persist()
        )
    return (
        sliced.repartition("node", "slice")
        .sortWithinPartitions("node", "slice")
        .persist()
    )


def _aggregate_messages(
    nodes: DataFrame, message: str, outgoing: DataFrame, combine: Callable
) -> DataFrame:
    """Send a ``message`` along all ties of the nodes, and ``combine`` what each receiver gets."""
    every_slice = f"explode(sequence(0L, {_slice_count_expr('degree')} - 1)) AS slice"
    places = ["node", every_slice] if "slice" in outgoing.columns else ["node"]
    sent = nodes.selectExpr(*places, f"{message} AS message")
    received = sent.join(outgoing, sent.columns[:-1]).groupBy("receiver")
    return received.agg(F.max("receiver_degree"), combine("message"))


def _propagate_scores(scores: DataFrame, outgoing: DataFrame) -> DataFrame:
    return _aggregate_messages(scores, "score / degree", outgoing, F.sum).toDF(
        "node", "degree", "score"
    )


def _propagate_min_source(reached: DataFrame, outgoing: DataFrame) -> DataFrame:
    return _aggregate_messages(reached, "source", outgoing, F.min).toDF(
        "node", "degree", "source"
    )
