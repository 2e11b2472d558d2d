"""Upserts as a DataFrame operation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from flockmart.functions.columns import alias_columns, quoted
from flockmart.operators.conform import project_partial
from flockmart.operators.joins import get_broadcast_threshold, is_small
from flockmart.scratch import SaveFn

OUTCOME_COLUMN = "_outcome"
OUTCOMES = ("inserted", "updated", "kept")

# Keys per 64-bit word of the Bloom filter, for a false positive rate of about 1 in 200.
# The filter is capped at 8 MB; beyond that, more rows fall through to the exact join.
BLOOM_KEYS_PER_WORD = 4
MAX_WORDS = 2**20
# Types for which equal values are guaranteed to have equal hashes.
_HASHABLE_TYPES = {"string", "int", "bigint", "date"}


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert ``batch`` into ``target``; both must have unique, non-null ``keys``.

    For matched rows, every column in the batch is overwritten, even with null, and other columns
    are preserved. New keys are inserted with null in any missing columns. Unmatched target rows
    are unchanged.
    """
    return upsert_with_outcome(target, batch, keys).drop(OUTCOME_COLUMN)


def upsert_with_outcome(
    target: DataFrame, batch: DataFrame, keys: list[str]
) -> DataFrame:
    """Like :func:`upsert`, but add a column that labels each row with one of ``OUTCOMES``."""
    batch = project_partial(batch, target.schema)
    if is_small(target) or not is_small(batch):
        return _merge(target, batch, keys)

    # Small batch, large target: avoid shuffling the unmatched target rows.
    unmatched = _join_on_keys(target, batch, keys, "left_anti").withColumn(
        OUTCOME_COLUMN, lit("kept")
    )
    return _merge(get_matched_rows(target, batch, keys), batch, keys).unionByName(
        unmatched
    )


def get_matched_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows of ``target`` whose key is in ``batch``.

    A small batch is broadcast. For a large one, a Bloom filter limits the target shuffle to little
    more than the matching rows.
    """
    if not is_small(batch):
        _, target = split_by_bloom_filter(target, batch, keys)
    return _join_on_keys(target, batch, keys, "left_semi")


def get_unmatched_rows(
    target: DataFrame, batch: DataFrame, keys: list[str], save: SaveFn
) -> DataFrame:
    """Return the rows of ``target`` whose key is not in ``batch``.

    Full rows are shuffled only if both the batch and the result are large, and then only the
    smaller part of the target: if the batch replaces most rows, the unmatched keys are found first.
    """
    if is_small(batch):
        return _join_on_keys(target, batch, keys, "left_anti")
    if 2 * batch.count() < target.count():
        unmatched, candidates = split_by_bloom_filter(target, batch, keys)
        return unmatched.unionByName(
            _join_on_keys(candidates, batch, keys, "left_anti")
        )
    unmatched_keys = save(_join_on_keys(target.select(*keys), batch, keys, "left_anti"))
    return get_matched_rows(target, unmatched_keys, keys)


def split_by_bloom_filter(
    target: DataFrame, batch: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows whose key is definitely not in ``batch`` and candidate matches.

    Uses a broadcast Bloom filter, so only the candidates need an exact join. Both inputs are read
    twice and should be materialised. If broadcasting is disabled, every row is a candidate.
    """
    key_cols = list(map(quoted, keys))
    key_types = target.select(key_cols).dtypes
    hash_compatible = (
        key_types == batch.select(key_cols).dtypes
        and {dtype for _, dtype in key_types} <= _HASHABLE_TYPES
    )
    if not hash_compatible or get_broadcast_threshold(target.sparkSession) < 0:
        return target.limit(0), target
    num_words = min(batch.count() // BLOOM_KEYS_PER_WORD + 1, MAX_WORDS)
    keys_sql = ", ".join(key_cols)
    word_index = f"pmod(xxhash64({keys_sql}), {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, shiftright(hash({keys_sql}), {6 * n}) & 63)" for n in range(4)
    )
    bloom_filter = batch.groupBy(*alias_columns(_word=word_index)).agg(
        *alias_columns(_bits=f"bit_or({bitmask})")
    )
    joined = target.join(broadcast(bloom_filter), expr(f"_word = {word_index}"), "left")
    may_match = expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return tuple(
        joined.filter(condition).drop("_word", "_bits")
        for condition in (~may_match, may_match)
    )


def _join_on_keys(
    target: DataFrame, batch: DataFrame, keys: list[str], how: str
) -> DataFrame:
    join_condition = " AND ".join(
        f"stored.{key} <=> batch.{key}" for key in map(quoted, keys)
    )
    # Spark underestimates the size of one column of a wide table and would broadcast millions of keys.
    batch_keys = batch.select(*keys).hint("broadcast" if is_small(batch) else "merge")
    return target.alias("stored").join(
        batch_keys.alias("batch"), expr(join_condition), how
    )


def _merge(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    join_condition = " AND ".join(
        f"stored.{key} = batch.{key}" for key in map(quoted, keys)
    )
    not_in_target = f"stored.{quoted(keys[0])} IS NULL"
    not_in_batch = f"batch.{quoted(keys[0])} IS NULL"
    batch_cols = set(map(quoted, batch.columns))
    merged_cols = [
        (
            f"if({not_in_batch}, stored.{name}, batch.{name}) AS {name}"
            if name in batch_cols
            else f"stored.{name}"
        )
        for name in map(quoted, target.columns)
    ]
    outcome = f"if({not_in_target}, 'inserted', if({not_in_batch}, 'kept', 'updated')) AS {OUTCOME_COLUMN}"
    joined = target.alias("stored").join(
        batch.alias("batch"), expr(join_condition), "full"
    )
    return joined.selectExpr(*merged_cols, outcome)
