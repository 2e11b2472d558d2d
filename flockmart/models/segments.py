"""Family segmentation for programme planning."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log, try_divide

from flockmart.functions.columns import alias_columns
from flockmart.functions.people import MAX_CHILD_AGE
from flockmart.models.training import ModelFolder, ModelResult, report_result
from flockmart.plans.kpis import HEADCOUNT_KPIS
from flockmart.scratch import checkpoint

_METRIC_NAME = "share of the spread left within segments"

_SHARE_FEATURES = {
    "child_share": f"count_if(per_age BETWEEN 0 AND {MAX_CHILD_AGE}) / count(*)",
    "active_share": f"{HEADCOUNT_KPIS['no_of_active_members']} / count(*)",
    "visitor_share": f"{HEADCOUNT_KPIS['no_of_visitors']} / count(*)",
    "volunteer_share": "count_if(volunteer_status) / count(*)",
}
_FEATURE_COLUMNS = ["log_members", *_SHARE_FEATURES]


def segment_families(
    people: DataFrame,
    model_store: ModelFolder,
    num_segments: int = 6,
    num_runs: int = 3,
) -> ModelResult:
    """Cluster families by size, children and involvement using k-means.

    ``people`` holds rows of the person dimension with ``fam_id``. Most families are small and
    share the same feature values, so k-means runs on the distinct profiles, weighted by family
    count. The lowest-cost model of ``num_runs`` runs is saved and holds the cluster centres.
    """
    families = checkpoint(
        people.groupBy("fam_id").agg(
            *alias_columns(members="count(*)", **_SHARE_FEATURES)
        )
    )
    features_df = families.withColumn("log_members", log("members"))
    sum_squares_expr = f"count(*) * ({' + '.join(f'var_pop({feature})' for feature in _FEATURE_COLUMNS)})"
    total_sum_squares = features_df.selectExpr(sum_squares_expr).first()[0]
    if total_sum_squares is None:
        return report_result(families.withColumn("segment", lit(0)), _METRIC_NAME, None)

    if model_store.needs_fit():
        model_store.save(_fit_best_kmeans(features_df, num_segments, num_runs))
    clustered = model_store.score(features_df)
    per_segment = clustered.groupBy("segment").agg(
        *alias_columns(spread=sum_squares_expr)
    )
    unexplained_variance = per_segment.agg(
        try_divide(F.sum("spread"), lit(total_sum_squares))
    ).first()[0]
    return report_result(
        clustered.select(*families.columns, "segment"),
        _METRIC_NAME,
        unexplained_variance,
    )


def _fit_best_kmeans(
    features_df: DataFrame, num_segments: int, num_runs: int
) -> PipelineModel:
    assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
    profiles = checkpoint(
        assembler.transform(features_df.groupBy(*_FEATURE_COLUMNS).count())
    )
    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", maxIter=30, tol=1e-3
    )
    models = [kmeans.setSeed(seed).fit(profiles) for seed in range(num_runs)]
    return PipelineModel(
        [assembler, min(models, key=lambda model: model.summary.trainingCost)]
    )
