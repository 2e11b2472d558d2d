"""Holdout folds and bounded sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from flockmart.functions.columns import alias_columns

# Default limit on the number of labelled documents used to fit a classifier.
MAX_TRAINING_ROWS = 40_000


def in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id as string) % of`` equals ``fold``; false for a null id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % of == fold, lit(False))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by hash, returning ``doc_id``, ``text`` and 0/1 ``label``.

    Null labels and ids are ignored. Rows are deduplicated by id, keeping the maximum label and
    maximum text. Only the sampled texts are shuffled.
    """
    grouped_labels = labels.filter(col(label_col).isNotNull()).groupBy("doc_id")
    binary_labels = grouped_labels.agg(
        (F.max(label_col).cast("int") > 0).cast("int").alias("label")
    )
    matched = binary_labels.join(docs.select("doc_id").distinct(), "doc_id")
    # Pre-filter to low hashes to limit the rows sent to the single task that computes the top N.
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = matched.filter(uniform_hash * matched.count() <= 2 * max_rows + 100)
    sampled = candidates.orderBy(uniform_hash, "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id", "label").agg(
        *alias_columns(text="max(CAST(text AS STRING))")
    )
