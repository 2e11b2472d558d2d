"""Build the person fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from flockmart.functions.columns import alias_columns
from flockmart.functions.dates import date_key
from flockmart.functions.people import days_since_joined
from flockmart.functions.seeded import (
    seeded_hash,
    rounded_amount,
    uniform_int,
    weighted_choice,
)

MEASURES = ["no_of_testimony", "no_of_service_rqst", "amount_pledged"]

# Distribution parameters for the placeholder measures: a weight per count and two upper bounds.
TESTIMONY_WEIGHTS = {0: 8, 2: 5, 3: 3, 5: 2, 8: 1}
SERVICE_REQUEST_LIMIT = 10
PLEDGE_LIMIT = 330_000


def deduplicate_activities(person_activity: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` with one row per activity. Rows sharing an id are exact duplicates."""
    return person_activity.select("activity_id", *columns).distinct()


def aggregate_activity_measures(person_activity: DataFrame, as_of: date) -> DataFrame:
    """Aggregate testimonies, service requests and pledges recorded by ``as_of``, per ``id``."""
    recorded_df = person_activity.filter(col("recorded_at").cast("date") <= as_of)
    measures = alias_columns(
        no_of_testimony="count_if(kind = 'testimony')",
        no_of_service_rqst="count_if(kind = 'service_request')",
        amount_pledged="sum(amount) FILTER (WHERE kind = 'pledge')",
    )
    activities = deduplicate_activities(recorded_df, "person_id", "kind", "amount")
    return activities.groupBy(*alias_columns(id="person_id")).agg(*measures)


def generate_seeded_measures(people: DataFrame, seed: int) -> DataFrame:
    """Generate deterministic placeholder measures to test reports before activity is recorded."""
    testimony_hash, request_hash, pledge_hash = (
        seeded_hash("id", measure, seed) for measure in MEASURES
    )
    measures = alias_columns(
        no_of_testimony=weighted_choice(testimony_hash, TESTIMONY_WEIGHTS),
        no_of_service_rqst=uniform_int(request_hash, SERVICE_REQUEST_LIMIT),
        amount_pledged=rounded_amount(pledge_hash, PLEDGE_LIMIT),
    )
    return people.select("id", *measures)


def with_measures(people: DataFrame, measures: DataFrame, as_of: date) -> DataFrame:
    """Add tenure and measures to person dimension rows, defaulting missing measures to 0."""
    return (
        people.join(measures, "id", "left")
        .withColumns({name: coalesce(name, lit(0)) for name in MEASURES})
        .withColumn("no_of_days_sincejoined", days_since_joined("per_join_date", as_of))
    )


def build_person_fact(
    person_dim: DataFrame, measures: DataFrame, load_date: date
) -> DataFrame:
    """Build one fact row per person in ``person_dim``, reusing ``person_key`` as the fact key."""
    people = person_dim.select("id", "person_key", "per_join_date")
    return with_measures(people, measures, load_date).select(
        *alias_columns(person_fact_key="person_key", date_key=date_key(load_date)),
        "person_key",
        "no_of_days_sincejoined",
        *MEASURES,
        lit(load_date).alias("load_date"),
    )
