"""Graph analysis of the care network. ``assignments`` has one row per task and person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from flockmart.functions.columns import alias_columns
from flockmart.operators.graph import (
    connected_components,
    compute_pagerank,
    find_nearest_sources,
)
from flockmart.operators.joins import lookup_join
from flockmart.scratch import Scratch, checkpoint


def find_care_groups(assignments: DataFrame) -> DataFrame:
    """Find each assignee's group: their connected component in the graph of shared tasks.

    Linking a task's assignees to a single anchor assignee gives the same components as linking
    every pair. Each group is identified by its smallest member id.
    """
    with Scratch(assignments.sparkSession) as scratch:
        edges = scratch.save(_task_edges(assignments))
        anchors = edges.groupBy("hub").agg(*alias_columns(anchor="min(member)"))
        anchor_edges = scratch.save(
            lookup_join(edges, anchors, "hub", spread_by="member").drop("hub")
        )
        components = connected_components(anchor_edges, scratch).toDF(
            "member", "component"
        )
        members = scratch.save(
            anchor_edges.groupBy("member")
            .agg(*alias_columns(tasks_anchored="count_if(member = anchor)"))
            .join(components, "member", "left")
            .withColumn("component", coalesce("component", "member"))
        )
        groups = members.groupBy("component").agg(
            *alias_columns(
                group_id="min(member)",
                group_size="count(*)",
                group_tasks="sum(tasks_anchored)",
            )
        )
        member_groups = lookup_join(members, groups, "component", spread_by="member")
        return checkpoint(
            member_groups.selectExpr(
                "member AS followup_user", "group_id", "group_size", "group_tasks"
            )
        )


def compute_care_rank(
    assignments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each assignee's PageRank in the graph of shared tasks. The scores sum to 1."""
    with Scratch(assignments.sparkSession, compact=True) as scratch:
        ranks = compute_pagerank(
            scratch.save(_task_edges(assignments)), scratch, iterations, damping
        )
        return checkpoint(
            ranks.selectExpr("member AS followup_user", "hubs AS tasks", "score")
        )


def find_nearest_leaders(
    people: DataFrame, assignments: DataFrame, leader_type: str = "Leader"
) -> DataFrame:
    """Find each person's nearest leader via family and shared tasks; null if none is reachable.

    Paths run only through ``people``, the rows of the person dimension with ``fam_id``.
    """
    with Scratch(people.sparkSession) as scratch:
        members = scratch.save(people.selectExpr("id AS member", "fam_id", "user_type"))
        member_ids = members.select("member")
        task_edges = lookup_join(
            _task_edges(assignments), member_ids, "member", "left_semi", spread_by="hub"
        )
        # The prefixes prevent collisions between family ids and task ids.
        edges = members.selectExpr("member", "'f' || fam_id AS hub").union(
            task_edges.selectExpr("member", "'t' || hub")
        )
        leaders = members.filter(col("user_type") == leader_type).select("member")
        nearest_leaders = find_nearest_sources(scratch.save(edges), leaders, scratch)
        result = member_ids.join(nearest_leaders, "member", "left")
        return checkpoint(
            result.selectExpr("member AS id", "hops", "source AS leader_id")
        )


def _task_edges(assignments: DataFrame) -> DataFrame:
    return assignments.selectExpr("followup_user AS member", "task_id AS hub")
