"""Shared model utilities: feature hashing, training, persistence and evaluation."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, lit

from flockmart.functions.columns import alias_columns
from flockmart.operators.conform import union_by_name
from flockmart.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# Feature hashing needs no pass over the data, skips nulls, and handles values unseen in training.
NUM_HASHED_FEATURES = 4_096

# Number of evenly spaced thresholds used to approximate the ROC curve.
_ROC_STEPS = 10_000


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and evaluation metric. ``quality`` is ``None`` if undefined."""

    predictions: DataFrame
    measure: str
    quality: float | None


def report_result(
    predictions: DataFrame, metric_name: str, metric_value: float | None
) -> ModelResult:
    """Log the evaluation metric and return it with the predictions."""
    log.info(
        "%s: %s",
        metric_name,
        "not measurable" if metric_value is None else f"{metric_value:.4f}",
    )
    return ModelResult(predictions, metric_name, metric_value)


class ModelFolder:
    """Versioned storage for a fitted model. Scoring uses the latest version.

    Args:
        refit: If false, reuse the stored model when there is one, so that scores can be refreshed
            more often than the model is retrained.
    """

    def __init__(self, spark: SparkSession, path: str, *, refit: bool = True):
        self._versions = VersionedFolder(spark, path)
        self._refit = refit

    def needs_fit(self) -> bool:
        return self._refit or not self._versions.exists()

    def fit(
        self, stages: Sequence[Estimator | Transformer], train_df: DataFrame
    ) -> None:
        """Fit and save a pipeline, unless the stored one is being reused."""
        if self.needs_fit():
            self.save(Pipeline(stages=list(stages)).fit(train_df))

    def save(self, model: PipelineModel) -> None:
        with self._versions.staging() as version:
            model.save(version.path)
            self._versions.publish(version)

    def load(self) -> PipelineModel:
        return PipelineModel.load(self._versions.current()[0])

    def score(self, df: DataFrame) -> DataFrame:
        """Apply the stored pipeline."""
        return self.load().transform(df)


def add_smoothing_rows(train_df: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Apply add-one smoothing by appending one row with null features per ``label``.

    This lets a model be fitted even if a new congregation has no examples of a label, or no data.
    """
    label_column = explode(lit([float(label) for label in labels])).alias("label")
    prior = train_df.sparkSession.range(1, numPartitions=1).select(label_column)
    return union_by_name(train_df, prior)


def fit_binary_classifier(
    model_store: ModelFolder,
    train_df: DataFrame,
    feature_cols: list[str],
    label_col: str,
) -> None:
    """Fit and save a logistic regression for the boolean column ``label_col``."""
    stages = [
        FeatureHasher(
            inputCols=feature_cols,
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(regParam=0.02, maxIter=25, tol=1e-4),
    ]
    examples = train_df.select(
        *feature_cols, col(label_col).cast("double").alias("label")
    )
    model_store.fit(stages, add_smoothing_rows(examples, [0, 1]))


def with_probability(
    model_store: ModelFolder, df: DataFrame, output_col: str
) -> DataFrame:
    """Add the positive-class probability from a model saved by :func:`fit_binary_classifier`."""
    return model_store.score(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def area_under_roc(
    scored: DataFrame, label_col: str, probability_col: str
) -> float | None:
    """Return the approximate area under the ROC curve, or ``None`` if either class is absent."""
    bins = scored.groupBy(floor(col(probability_col) * _ROC_STEPS).alias("step")).agg(
        *alias_columns(hits=count_if(label_col), misses=count_if(~col(label_col)))
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - col("misses") / 2
    auc_expr = "try_divide(sum(hits * misses_below), double(sum(hits)) * sum(misses))"
    return (
        bins.withColumn("misses_below", negatives_below).selectExpr(auc_expr).first()[0]
    )
