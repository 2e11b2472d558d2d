"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    replace,
    row_number,
    shiftright,
    split,
    xxhash64,
)

from flockmart.errors import FlockmartError
from flockmart.operators.joins import get_shuffle_partitions

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit rows in the bitmap built by ``split_by_bloom_filter``.
_BITMAP_ROWS = 1 << 20


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null.

    Uses literal replacements because they are much faster than a regex.
    """
    normalised = coalesce(text, lit(""))
    for whitespace in "\t\n\v\f\r":
        normalised = replace(normalised, lit(whitespace), lit(" "))
    return array_remove(split(normalised, " "), "")


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name.

    The struct is passed through ``explode`` to block predicate pushdown on its fields, so it is
    evaluated once per row no matter how often the fields are referenced.
    """
    temp_col = unique_column_name(rows, "_fields")
    struct_df = rows.withColumn(temp_col, struct_col).withColumn(
        temp_col, explode(array(temp_col))
    )
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def deduplicate_by_id(docs: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row per ``doc_id`` as sorted by ``order_by``, dropping rows with a null id."""
    row_num_col = unique_column_name(docs, "_place")
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(order_by))
    valid_df = docs.filter(col("doc_id").isNotNull())
    return (
        valid_df.withColumn(row_num_col, row_num)
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising an error instead of truncating above ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise FlockmartError(f"more than {limit:,} {description}")
    return collected


def running_total(
    rows: DataFrame, key: str, order: Column, value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` per non-null ``key``, excluding the current row.

    ``order`` is a 64-bit hash. Its leading bits split each key into evenly sized buckets, which
    are summed independently and then offset. This avoids skew by spreading a hot key across all
    tasks. ``rows`` is scanned twice.
    """

    def sum_preceding(amount: Column, keys: list[str], order_by: Column) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(amount).over(window) - amount

    bucket_bits = get_shuffle_partitions(rows.sparkSession).bit_length()
    bucket_keys = [key, "_stretch"]
    bucketed_df = rows.withColumn("_stretch", shiftright(order, 64 - bucket_bits))
    totals_df = bucketed_df.groupBy(*bucket_keys).agg(F.sum(value).alias("_total"))
    offset = sum_preceding(col("_total"), [key], col("_stretch"))
    joined_df = bucketed_df.join(
        totals_df.select(*bucket_keys, offset.alias("_offset")), bucket_keys
    )
    total = col("_offset") + sum_preceding(value, bucket_keys, order)
    return joined_df.withColumn(name, total).drop("_stretch", "_offset")


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches for ``ids`` on ``doc_id``.

    The ids are hashed into a size-bounded Bloom filter, which is broadcast. A subsequent exact
    join only has to shuffle the texts of the possible matches. Beyond roughly ten million ids, the
    filter starts to saturate and the possible matches grow towards the full set of documents.
    """
    index_col = unique_column_name(docs, "_row")
    bits_col = unique_column_name(docs, "_bits")
    id_hash = xxhash64(col("doc_id").cast("long"))
    row_index = pmod(shiftright(id_hash, 6), _BITMAP_ROWS)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(id_hash, 64).cast("int")
    )
    bitmap_df = ids.groupBy(row_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(bits_col)
    )
    joined_df = docs.join(broadcast(bitmap_df), row_index == col(index_col), "left")
    is_set = coalesce(col(bits_col), lit(0)).bitwiseAND(bit_mask) != 0
    is_hit = col("doc_id").isNotNull() & is_set
    return joined_df.filter(is_hit).drop(index_col, bits_col), joined_df.filter(
        ~is_hit
    ).drop(index_col, bits_col)
