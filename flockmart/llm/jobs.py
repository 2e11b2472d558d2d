"""Built-in jobs that run the corpus operators on the full tables in the ``sf_dir`` directory."""

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, md5, size, unhex

from flockmart.functions.columns import alias_columns
from flockmart.llm import (
    language_id,
    mixing,
    packing,
    quality_model,
    quality_rules,
    sharding,
    tokens,
    toxicity,
    vector_search,
)
from flockmart.llm.labelled import in_fold
from flockmart.llm.main_text import extract_main_text
from flockmart.llm.near_duplicates import near_duplicates
from flockmart.scratch import checkpoint

TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_SHARDS = 16


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing boilerplate."""
    extracted_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and span count, holding out 25% from training."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", in_fold(2, of=4)
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    scored_df = language_id.identify_languages(docs, model).withColumn(
        "n_spans", size("spans")
    )
    return scored_df.select("doc_id", "held_out", "lang_pred", "score", "n_spans")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and flag held-out rows."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality_model.fit_quality_model(docs, _read_training_labels(spark, sf_dir))
    return _select_predictions(
        quality_model.score_quality(docs, model), QUALITY_THRESHOLD
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's count and distance metrics and whether it passes the quality rules."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    return quality_rules.evaluate_quality(
        docs, quality_rules.fit_language_profiles(docs)
    ).drop("lang", "text")


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, holding out 20% of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    return toxicity.fit_toxicity_model(docs, _read_training_labels(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic and flag held-out rows."""
    scored_df = toxicity_model(spark, sf_dir).score(
        read_table(spark, sf_dir, "documents")
    )
    return _select_predictions(scored_df, TOXICITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact and near duplicates and flag the document to keep in each group."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def rotating_weights(sources: list[mixing.Source]) -> dict[mixing.Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document using round-robin source weights."""
    mixture = mixing.mix(read_table(spark, sf_dir, "documents"), rotating_weights)
    derived_cols = alias_columns(taken="size * copies")
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", *derived_cols, "copies"
    )


def tokenize_and_pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces into sequences, replacing token ids with a checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    base_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    pieces_df = tokens.tokenize_documents(docs, str(base_dir / TOKENIZER_FILE))
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document's token pieces into 2,048-token sequences and return their positions."""
    return tokenize_and_pack(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    derived_cols = alias_columns(
        size=length(text_bytes).cast("long") + 1,
        text_crc32=crc32(text_bytes),
        digest=unhex(md5(text_bytes)),
    )
    docs = checkpoint(
        read_table(spark, sf_dir, "documents").select("doc_id", *derived_cols)
    )
    assignments_df = sharding.assign_shards(
        docs, sharding.build_group_edges(docs, "digest"), NUM_SHARDS
    )
    strategy, grown_shard = alias_columns(
        law="'bytes'", grown_shard="CAST(NULL AS INT)"
    )
    sharded_df = docs.join(assignments_df.drop("size"), "doc_id")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors_df = checkpoint(
        vector_search.quantise(read_table(spark, sf_dir, "embeddings"))
    )
    queries_df = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.search(
        vector_search.build_index(vectors_df), queries_df, NUM_NEIGHBOURS
    )


def _read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "labels").filter(~in_fold(0, of=5))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    held_out = in_fold(0, of=5)
    return scored_df.select(
        "doc_id", *alias_columns(held_out=held_out, score="score", predicted=predicted)
    )
