"""Joins that handle skewed keys.

Rows with a hot key are salted across all partitions by the hash of a ``spread_by`` column, which
must vary within a key. Matching rows on the other side are replicated for each salt. Unlike a
random salt, a hash is deterministic, so a retried task sends each row to the same partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.scratch import Scratch, checkpoint

# Hot keys are detected by sampling. Missing one affects performance, but never correctness.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 3

# Many-to-many joins grow quadratically, so limit the rows of a key that each task receives.
HOT_ROWS_IN_PAIRING = 2_000

# Stored input size per bucket: large enough to avoid tiny files, small enough to sort in memory.
MIN_BUCKET_BYTES = 2**19
MAX_BUCKET_BYTES = 2**25
# Every task writes one file per bucket. Above this bucket count, the rows are repartitioned first.
MAX_BUCKETS_PER_TASK = 200

_SALT = "_salt"


def stored_size(rows: DataFrame) -> int:
    """Return the total size in bytes of the inputs to ``rows``, or a very large value if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast threshold.

    Uses stored sizes rather than estimates after filters and joins, and triggers no Spark job.
    An input of unknown size, such as a database table, is never considered small.
    """
    return stored_size(rows) <= get_broadcast_threshold(rows.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if it is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return spark._jconf.numShufflePartitions()


class BucketLayout:
    """A shared bucketing scheme for scratch tables, sized for the largest of ``tables``.

    Compressed columnar files are much smaller than shuffle data, and a table bucketed once can be
    grouped and joined on its keys repeatedly. Bucketing is skipped without ``scratch`` and for
    small tables.
    """

    def __init__(self, scratch: Scratch | None = None, *tables: DataFrame):
        self._scratch = scratch
        self._buckets = 1
        if scratch and not all(map(is_small, tables)):
            max_bytes = max(map(stored_size, tables))
            cores = tables[0].sparkSession.sparkContext.defaultParallelism
            self._buckets = max(
                min(cores, max_bytes // MIN_BUCKET_BYTES),
                max_bytes // MAX_BUCKET_BYTES + 1,
            )

    @property
    def has_buckets(self) -> bool:
        return self._buckets > 1

    def arrange(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Bucket ``rows`` by ``keys``, which should not be skewed."""
        num_buckets = self._buckets
        if not self.has_buckets:
            return rows
        if num_buckets > MAX_BUCKETS_PER_TASK:
            num_buckets = max(
                get_shuffle_partitions(rows.sparkSession), MAX_BUCKETS_PER_TASK
            )
            rows = rows.repartition(num_buckets, *keys)
        return self._scratch.save_in_buckets(rows, keys, num_buckets)


def find_hot_keys(rows: DataFrame, key: str, spread_by: str) -> list:
    """Return the ``key`` values, including null, that fill about half an average partition or more.

    The result has at most twice as many keys as there are shuffle partitions. Rows are sampled by
    hashing ``spread_by``. Spark pushes that predicate below earlier shuffles, so detection costs
    little more than a scan.
    """
    if is_small(rows):
        return []
    sample = rows.filter(F.hash(spread_by) < int((SAMPLE_FRACTION - 0.5) * 2**32))
    counts = sample.groupBy(key).count()
    threshold = counts.agg(F.sum("count")).scalar() / (
        2 * get_shuffle_partitions(rows.sparkSession)
    )
    hot_keys = counts.filter(col("count") >= greatest(threshold, lit(MIN_SAMPLED_ROWS)))
    return [
        row[key] for row in sorted(hot_keys.collect(), key=lambda row: -row["count"])
    ]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    hot: list | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per ``key``.

    A small table is broadcast; otherwise the hot keys of ``rows`` are salted. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. Callers that join the same rows repeatedly
    can pass precomputed ``hot`` keys. With ``scratch``, large inputs are bucketed by a
    :class:`BucketLayout` instead of shuffled, so prune unused columns first.
    """
    if is_small(table):
        return rows.join(broadcast(table), key, how)
    if hot is None:
        hot = find_hot_keys(rows, key, spread_by)
    layout = BucketLayout(scratch, rows, table)
    join_keys = [key]
    if hot:
        is_hot = coalesce(col(key).isin(hot), col(key).isNull() & (None in hot))
        num_salts = when(is_hot, get_shuffle_partitions(rows.sparkSession)).otherwise(1)
        rows = rows.withColumn(_SALT, _hash_salt(num_salts, spread_by))
        table = table.withColumn(_SALT, _explode_salts(num_salts))
        join_keys.append(_SALT)
    return (
        layout.arrange(rows, join_keys)
        .join(layout.arrange(table, join_keys), join_keys, how)
        .drop(_SALT)
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: str, *, spread_by: tuple[str, str]
) -> DataFrame:
    """Inner join two DataFrames with any number of hot keys on either or both sides.

    Even small inputs can produce a huge result, so keys are counted exactly rather than sampled.
    Hot keys are salted on both sides, and every left salt is joined with every right salt.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(key, *alias_columns(_left="true")).union(
        right.select(key, lit(False))
    )
    num_salts_sql = (
        f"least(ceil(count_if({{}}) / {HOT_ROWS_IN_PAIRING}), {num_partitions})"
    )
    salt_counts = alias_columns(
        _rows=num_salts_sql.format("_left"), _columns=num_salts_sql.format("NOT _left")
    )
    hot_keys = checkpoint(
        tagged_keys.dropna()
        .groupBy(key)
        .agg(*salt_counts)
        .filter("_rows * _columns > 1")
    )
    if hot_keys.isEmpty():
        return left.join(right, key)

    def salt_and_replicate(
        rows: DataFrame, hash_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        with_counts = lookup_join(
            rows, hot_keys, key, "left", spread_by=hash_col
        ).fillna(1, ["_rows", "_columns"])
        salted = with_counts.withColumn(salt_col, _hash_salt(col(salt_col), hash_col))
        # Set the partition count explicitly, or AQE would coalesce the small input partitions.
        return salted.withColumn(
            replica_col, _explode_salts(col(replica_col))
        ).repartition(num_partitions, *hot_keys.columns)

    left = salt_and_replicate(left, spread_by[0], "_rows", "_columns")
    right = salt_and_replicate(right, spread_by[1], "_columns", "_rows")
    return left.join(right.hint("merge"), hot_keys.columns).drop("_rows", "_columns")


def _hash_salt(num_salts: Column, spread_by: str) -> Column:
    return pmod(xxhash64(spread_by), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), num_salts - 1))
