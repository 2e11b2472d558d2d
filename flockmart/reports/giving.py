"""Pledge reports by segment and by family."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number

from flockmart.functions.columns import alias_columns
from flockmart.operators.quantiles import aggregate_with_quantiles
from flockmart.plans.facts import deduplicate_activities
from flockmart.scratch import checkpoint


def aggregate_pledges_by_segment(people_with_measures: DataFrame) -> DataFrame:
    """Aggregate person facts by user type and age band, with the median pledge among pledgers."""
    segment_keys = ["user_type", "per_age_interval"]
    sum_columns = ["amount_pledged", "no_of_testimony", "no_of_service_rqst"]
    facts = people_with_measures.select(
        "id", *segment_keys, *sum_columns, "no_of_days_sincejoined"
    )
    agg_exprs = alias_columns(
        people="count(*)",
        pledgers="count(pledge)",
        avg_days_sincejoined="avg(no_of_days_sincejoined)",
        **{name: f"sum({name})" for name in sum_columns},
    )
    return aggregate_with_quantiles(
        facts.withColumn(
            "pledge", expr("if(amount_pledged > 0, amount_pledged, NULL)")
        ),
        segment_keys,
        agg_exprs,
        value="pledge",
        quantiles={"median_pledged": 0.5},
        row_id="id",
    ).select(
        *segment_keys,
        "people",
        "pledgers",
        *sum_columns,
        "median_pledged",
        "avg_days_sincejoined",
    )


def rank_top_pledging_families(
    people: DataFrame, families: DataFrame, person_activity: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's ``top_n`` families by amount pledged, with their share of its total."""
    pledges = person_activity.filter("kind = 'pledge' AND amount IS NOT NULL")
    person_totals = (
        deduplicate_activities(pledges, "person_id", "amount")
        .groupBy(*alias_columns(id="person_id"))
        .agg(*alias_columns(amount="sum(amount)"))
    )
    state_keys = ["fam_country", "fam_state"]
    family_totals = checkpoint(
        person_totals.join(people.select("id", "fam_id"), "id")
        .groupBy("fam_id")
        .agg(*alias_columns(amount_pledged="sum(amount)", pledgers="count(*)"))
        .filter("amount_pledged > 0")
        .join(families.select("fam_id", *state_keys), "fam_id")
    )
    # Spark applies the rank limit within each partition before this window's shuffle.
    rank_window = Window.partitionBy(*state_keys).orderBy(
        desc("amount_pledged"), "fam_id"
    )
    rank = row_number().over(rank_window)
    top_families = family_totals.withColumn("state_rank", rank).filter(
        col("state_rank") <= top_n
    )
    state_totals = family_totals.groupBy(*state_keys).agg(
        *alias_columns(state_total="sum(amount_pledged)")
    )
    return top_families.join(state_totals, state_keys).selectExpr(
        *state_keys,
        "state_rank",
        "fam_id",
        "amount_pledged",
        "pledgers",
        "amount_pledged / state_total AS state_share",
    )
