"""Column expressions for cleaning manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    trim,
    when,
)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate the first and last names with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def title_case(text: Column | str) -> Column:
    """Title-case every run of letters, so ``non-BINARY`` becomes ``Non-Binary``.

    ``initcap`` treats only spaces as word boundaries, so unless the text is a single word, a
    temporary space is inserted after every non-letter and removed afterwards.
    """
    padded = regexp_replace(text, r"(\P{L})", "$1 ")
    title_cased = regexp_replace(initcap(padded), r"(\P{L}) ", "$1")
    return when(rlike(text, lit(r"\P{L}")), title_cased).otherwise(initcap(text))


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison, preserving accents."""
    return lower(trim(text))


def words(text: Column | str) -> Column:
    """Tokenize text into an ordered array of lowercase words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def parse_list_items(text: Column | str) -> Column:
    """Split on commas or semicolons into distinct lowercase items; null gives an empty array."""
    items = split(normalise_text(coalesce(text, lit(""))), r"\s*[,;]\s*")
    return array_distinct(array_remove(items, ""))
