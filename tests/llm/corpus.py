"""Small synthetic test corpora, generated from random syllables in invented languages."""

import random
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka ta ma na ko to mo ri ki su".split(),
    "bb": "el en er ung sch ber lich wei ü heit".split(),
    "cc": "по на ст ов ен ли да жи мо ре".split(),
}

# Null, empty, blank, single-word, irregularly spaced and non-ASCII texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    " two\x0b\x0cwords\n",
    "a\u00a0b \u2003 ü 漢字 😀 \x00",
    "#*$ 12",
]


@cache
def _build_vocabulary(lang: str) -> list[str]:
    rng = random.Random(lang)
    long_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(3000)
    )
    return list(dict.fromkeys([*SYLLABLES[lang], *long_words]))


def generate_text(seed: object, num_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences totalling ``num_words`` words, whose frequencies follow Zipf's law."""
    vocabulary = _build_vocabulary(lang)
    weights = [1 / rank for rank in range(2, len(vocabulary) + 2)]
    words = random.Random(str(seed)).choices(vocabulary, weights, k=num_words)
    sentences = (
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def replace_random_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list[str | None], lang: str | None = "aa"
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.select("*", *(lit("mine").alias(name) for name in ("odd.name", *names)))


def column(df: DataFrame, name: str, order_by: str = "doc_id") -> list:
    """Collect the values of one column, sorted by the ``order_by`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def run_corpus_query(
    sql: str, folder: object, tables=("documents", "embeddings")
) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in ``folder`` and return the sorted rows."""
    with duckdb.connect() as conn:
        for table in tables:
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        return sorted(conn.sql(sql).fetchall())
