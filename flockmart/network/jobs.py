"""Network analysis jobs that run on the source tables in ``sf_dir``."""

from pyspark.sql import DataFrame, SparkSession

from flockmart.defaults import BASE_DATE
from flockmart.network import care
from flockmart.plans import views
from flockmart.plans.extract import Extract


def care_network_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of people connected by shared tasks, which also reveals isolated assignees."""
    return care.find_care_groups(
        views.read_assignments(Extract.from_folder(spark, sf_dir))
    )


def care_network_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each assignee's centrality in the care network using PageRank."""
    return care.compute_care_rank(
        views.read_assignments(Extract.from_folder(spark, sf_dir))
    )


def hops_to_leader(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each person's nearest leader and hop count; both are null if no leader is reachable."""
    source = Extract.from_folder(spark, sf_dir)
    return care.find_nearest_leaders(
        views.read_people(source, BASE_DATE), views.read_assignments(source)
    )
