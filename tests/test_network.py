"""Tests for the network analyses against a pure-Python reference implementation."""

from collections import defaultdict
from statistics import fmean

import pytest

from flockmart.network import jobs
from flockmart.operators.graph import (
    connected_components,
    compute_pagerank,
    find_nearest_sources,
)
from flockmart.plans.sql import ASSIGNMENTS, LOADED_PEOPLE
from flockmart.scratch import Scratch
from tests.support import assert_same_rows, rows_of, run_source_query

TASK_EDGES_SQL = f"SELECT followup_user, task_id FROM ({ASSIGNMENTS})"


@pytest.fixture(params=["sample_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


class Network:
    """In-memory bipartite graph of members and hubs, used to compute expected results."""

    def __init__(self, edges):
        self.hubs = defaultdict(set)
        self.members = defaultdict(set)
        for member, hub in edges:
            self.hubs[member].add(hub)
            self.members[hub].add(member)

    def distances(self, start):
        visited, frontier, hops = {}, {start}, 0
        while frontier:
            visited |= dict.fromkeys(frontier, hops)
            hubs = {hub for member in frontier for hub in self.hubs[member]}
            frontier = {
                member for hub in hubs for member in self.members[hub]
            } - visited.keys()
            hops += 1
        return visited

    def ranks(self, iterations):
        scores = {member: 1 / len(self.hubs) for member in self.hubs}
        for _ in range(iterations):
            contribs = {
                member: scores[member] / len(hubs) for member, hubs in self.hubs.items()
            }
            shares = {
                hub: fmean(map(contribs.get, members))
                for hub, members in self.members.items()
            }
            scores = {
                member: 0.15 / len(scores) + 0.85 * sum(shares[hub] for hub in hubs)
                for member, hubs in self.hubs.items()
            }
        return [
            (member, len(self.hubs[member]), score) for member, score in scores.items()
        ]


def test_care_network_groups_match_reference(spark, folder):
    network, expected = Network(run_source_query(TASK_EDGES_SQL, folder)), {}
    for member in network.hubs:
        if member not in expected:
            group = network.distances(member)
            tasks = {
                task for group_member in group for task in network.hubs[group_member]
            }
            expected |= dict.fromkeys(group, (min(group), len(group), len(tasks)))
    actual = rows_of(jobs.care_network_groups(spark, folder))
    assert_same_rows(actual, [(member, *group) for member, group in expected.items()])


def test_care_network_rank_matches_reference(spark, folder):
    expected = Network(run_source_query(TASK_EDGES_SQL, folder)).ranks(20)
    assert_same_rows(rows_of(jobs.care_network_rank(spark, folder)), expected)


def test_hops_to_leader_matches_reference(spark, folder):
    people = run_source_query(
        f"SELECT id, fam_id, user_type FROM ({LOADED_PEOPLE})", folder
    )
    paths = {member: [] for member, _, _ in people}
    edges = [
        (member, task)
        for member, task in run_source_query(TASK_EDGES_SQL, folder)
        if member in paths
    ]
    network = Network(
        edges + [(member, ("family", family)) for member, family, _ in people]
    )
    for leader in (member for member, _, user_type in people if user_type == "Leader"):
        for member, hops in network.distances(leader).items():
            paths[member].append((hops, leader))
    expected = [
        (member, *min(candidates, default=(None, None)))
        for member, candidates in paths.items()
    ]
    assert_same_rows(rows_of(jobs.hops_to_leader(spark, folder)), expected)


def test_connected_components_handles_long_chains(spark):
    # Two chains of a thousand nodes: the even numbers and the odd ones.
    edges = spark.range(1998).selectExpr("id", "id + 2")
    with Scratch(spark) as scratch:
        components = dict(connected_components(edges, scratch).collect())
    assert components == {node: components[node % 2] for node in range(2000)}
    assert components[0] != components[1]


def test_find_nearest_sources_traverses_100_hop_chain(spark):
    edges = spark.range(100).selectExpr(
        "explode(array(id, id + 1)) AS member", "id AS hub"
    )
    with Scratch(spark) as scratch:
        reached = rows_of(find_nearest_sources(edges, spark.range(1), scratch))
    assert reached == [(member, 0, member) for member in range(101)]


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_hub_preserves_results(spark):
    # Members 0 to 29 share one hub, and a path connects member 29 to member 31.
    pairs = [(member, 0) for member in range(30)] + [
        (29, 1),
        (30, 1),
        (30, 2),
        (31, 2),
        (40, 3),
    ]
    edges = spark.createDataFrame(pairs, "member int, hub int")
    network = Network(pairs)
    with Scratch(spark) as scratch:
        assert_same_rows(
            rows_of(compute_pagerank(edges, scratch, 3, 0.85)), network.ranks(3)
        )
        reached = find_nearest_sources(
            edges, edges.filter("member = 31").select("member"), scratch
        )
        assert dict(reached.select("member", "hops").collect()) == network.distances(31)
        components = connected_components(
            edges.selectExpr("member", "hub + 100"), scratch
        )
        assert rows_of(components.groupBy("component").count().select("count")) == [
            (2,),
            (35,),
        ]
