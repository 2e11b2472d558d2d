"""Fuzzy matching of strings at edit distance 1, without comparing all pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    sequence,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.scratch import SaveFn, checkpoint


def find_one_edit_pairs(
    texts: DataFrame, group_col: str, text_col: str, *, save: SaveFn = checkpoint
) -> DataFrame:
    """Return all pairs ``text_a < text_b`` within a group that have a Levenshtein distance of 1.

    ``texts`` must contain each string once per group. Every string is indexed by itself and by
    each of its single-character deletion variants. Two strings are one edit apart if and only if
    one is a variant of the other, or deleting the same position from both makes them equal. Only
    strings that share a variant are compared, so the size of the group does not matter.
    """
    # Position 0 represents the original string. A single numeric key keeps the sort cheap.
    deleted_position = explode(sequence(lit(0), length(text_col)))
    variant_hash = xxhash64(
        group_col, expr("left(text, dropped - 1) || substr(text, dropped + 1)")
    )
    candidates = save(
        texts.select(
            group_col, *alias_columns(text=col(text_col), dropped=deleted_position)
        )
        .withColumn("variant", variant_hash)
        .withColumn("sharers", count("*").over(Window.partitionBy("variant")))
        .filter("sharers > 1")
    )
    return (
        candidates.alias("a")
        .join(candidates.alias("b").hint("merge"), ["variant", group_col])
        .filter(
            "a.text < b.text AND (a.dropped = b.dropped OR least(a.dropped, b.dropped) = 0)"
        )
        .filter("levenshtein(a.text, b.text, 1) = 1")
        .select(group_col, *alias_columns(text_a="a.text", text_b="b.text"))
        .distinct()
    )
