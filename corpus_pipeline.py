"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve the schema of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flockmart.llm import jobs, mixing, near_duplicates, quality_rules
from flockmart.llm.frames import unique_column_name
from flockmart.scratch import Scratch, create_scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.filter_by_quality(
        docs, quality_rules.fit_language_profiles(docs)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    score_col = unique_column_name(docs, "toxicity")
    scored_df = jobs.toxicity_model(spark, sf_dir).score(docs, score_col)
    return scored_df.filter(col(score_col) < jobs.TOXICITY_THRESHOLD).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight."""
    return mixing.mix(docs, jobs.rotating_weights).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each token piece a position in a training sequence."""
    return jobs.tokenize_and_pack(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet.

    The first stage drops null, empty and short texts, and the third drops duplicate rows. Rows
    with a null id are excluded from mixing. Extra columns pass through to the packing stage
    regardless of their names, and empty input produces empty output. The final output is
    retained under ``spark.checkpoint.dir``.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir, "documents")
    output_path = create_scratch_dir(spark, "corpus").path
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
