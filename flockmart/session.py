"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and streams rerun the same few hundred stages; cache them to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended config; resource sizing is left to ``spark-submit``.

    Job results do not depend on these settings.
    """
    conf = DEFAULT_SPARK_CONF | (overrides or {})
    return SparkSession.builder.appName("flockmart").config(map=conf).getOrCreate()
