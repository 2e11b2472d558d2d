"""Text quality rules based on simple counts and distance from per-language profiles.

Each language profile holds two reference histograms fitted on the corpus: one of character classes,
and one of the most frequent words with a final bin for all other words. Texts are compared with
them by Jensen-Shannon distance. Only built-in Spark expressions are used, and evaluation requires
no shuffle.
"""

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flockmart.functions.columns import alias_columns
from flockmart.llm.frames import (
    WORD,
    collect_at_most,
    unique_column_name,
    with_struct_fields,
    words,
)

SYMBOLS = "[#*$%&|<>]"

# Whitespace, lowercase letters, uppercase letters, other letters and marks, digits and sentence
# punctuation. An implicit final class covers all remaining characters.
_CHAR_CLASSES = (
    r"[\x09-\x0D]+",
    r"\p{Ll}+",
    r"[\p{Lu}\p{Lt}]+",
    r"[\p{L}\p{M}]+",
    r"\p{N}+",
    r"""[.,;:?'"()\-。、，]+""",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1

# Profile counts are medians across this many hash buckets of the corpus.
_NUM_MEDIAN_GROUPS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a text.

    Attributes:
        min_words: Minimum word count required to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams allowed by the base
            rules.
        max_class_distance: Maximum distance, from 0 to 1, for the character class histogram.
        max_word_distance: Maximum distance for the common word histogram.
        min_compared_chars: Minimum character count for comparing character classes.
        min_compared_words: Minimum word count for comparing common words.
        noise_allowance: Tolerance for sampling noise in short texts. Both distance thresholds are
            relaxed by this multiple of the divergence expected from sampling alone.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.25
    min_compared_chars: int = 200
    min_compared_words: int = 50
    noise_allowance: float = 1.5


@dataclass(frozen=True)
class LanguageProfile:
    """Reference distributions for a language. The last ``word_shares`` bin covers all other words."""

    lang: str | None
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


def fit_language_profiles(
    docs: DataFrame,
    *,
    common_words: int = 16,
    min_words: int = 1_500,
    max_languages: int = 1_000,
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` with an estimated total of at least ``min_words`` words.

    Common words are the language's most frequent words, regardless of length.
    Texts are hashed into three buckets and each count is the median across buckets. Duplicates
    share a bucket, so a heavily duplicated text cannot dominate the profile. A null ``lang`` is
    treated as a separate language. Raises an error if there are more than ``max_languages``
    languages.
    """
    text = col("text")
    bucketed_df = docs.select(
        *alias_columns(lang="CAST(lang AS STRING)", text=_text_or_empty())
    )
    bucketed_df = bucketed_df.withColumn(
        "part", pmod(xxhash64(text), _NUM_MEDIAN_GROUPS)
    )

    class_counts_df = with_struct_fields(
        bucketed_df, struct(_strip_common_chars(text).alias("unusual"))
    )
    class_counts_df = with_struct_fields(
        class_counts_df,
        struct(_count_char_classes(text, col("unusual")).alias("classes")),
    )
    class_median_exprs = [
        _median_of_sums(col("classes")[index]) for index in range(_NUM_CHAR_CLASSES)
    ]
    class_medians_df = class_counts_df.groupBy(col("lang").alias("of")).agg(
        array(*class_median_exprs).alias("classes")
    )

    # The rollup adds a subtotal row covering all words of each language.
    words_df = bucketed_df.select("lang", "part", explode(words(text)).alias("word"))
    word_counts_df = words_df.groupBy("lang", "part", "word").count()
    word_medians_df = word_counts_df.rollup("lang", "word").agg(
        *alias_columns(uses=_median_of_sums(col("count")))
    )
    frequency_rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("uses"), "word")
    )
    top_words_df = (
        word_medians_df.filter("grouping(lang) = 0 AND uses > 0")
        .withColumn("place", frequency_rank)
        .filter(col("place") <= common_words + 1)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("place", "word", "uses"))).alias("counts"))
        .filter(col("counts")[0]["uses"] * _NUM_MEDIAN_GROUPS >= min_words)
    )
    joined_df = top_words_df.join(class_medians_df, col("lang").eqNullSafe(col("of")))
    profiles = [
        _row_to_profile(row)
        for row in collect_at_most(joined_df, max_languages, "languages")
    ]
    return sorted(profiles, key=lambda profile: (profile.lang is None, profile.lang))


def evaluate_quality(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``docs`` with counts, distances and a pass/fail flag computed on each full ``text``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``nearest_lang``, ``class_distance``, ``word_distance`` and ``kept``. Existing
    columns with these names are replaced and all others pass through.

    A text is kept if it passes the base rules and is within the thresholds of any profile, so null
    or mislabeled ``lang`` values are tolerated. Only the base rules apply if there are no profiles,
    or none for the document's declared language. A null text is treated as empty and fails the base
    rules. Rows are evaluated independently, including duplicates, and empty input produces empty
    output. Ties for the nearest profile resolve to the first in the list.
    """
    vocabulary = sorted({word for profile in profiles for word in profile.common_words})
    temp_col = unique_column_name(docs, "_working")
    text = _text_or_empty()
    tokens = col(temp_col)["words"]
    uncommon_chars = col(temp_col)["unusual"]

    def step(
        df: DataFrame, metrics: dict[str, Column], **temp_fields: Column
    ) -> DataFrame:
        count_exprs = (
            count.cast("long").alias(name) for name, count in metrics.items()
        )
        return with_struct_fields(
            df,
            struct(*count_exprs, struct(*alias_columns(**temp_fields)).alias(temp_col)),
        )

    metrics_df = step(docs, {}, words=words(text), unusual=_strip_common_chars(text))
    metrics_df = step(
        metrics_df,
        {},
        words=tokens,
        unusual=uncommon_chars,
        windows=_sorted_trigram_hashes(tokens),
    )
    count_exprs = dict(
        n_words=size(tokens),
        word_chars=length(concat_ws("", tokens)),
        n_symbols=length(uncommon_chars)
        - length(regexp_replace(uncommon_chars, f"{SYMBOLS}+", "")),
        n_dup_lines=_count_duplicate_lines(text),
        n_repeat_words=_count_repeated_trigram_words(tokens, col(temp_col)["windows"]),
    )
    class_counts = _count_char_classes(text, uncommon_chars)
    word_counts = _count_vocabulary_words(tokens, vocabulary)
    metrics_df = step(metrics_df, count_exprs, classes=class_counts, uses=word_counts)

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    languages = [profile.lang for profile in profiles if profile.lang is not None]
    lang = col("lang").cast("string")
    is_unknown_language = lang.isNotNull() & ~lang.isin(languages)

    def build_result(nearest_profile: Column) -> Column:
        passes_distance_check = (
            coalesce(nearest_profile["excess"] <= 0, lit(True)) | is_unknown_language
        )
        return struct(
            *alias_columns(
                base_failed=base_failed,
                nearest_lang=nearest_profile["lang"],
                class_distance=nearest_profile["class_distance"],
                word_distance=nearest_profile["word_distance"],
                kept=~base_failed & passes_distance_check,
            )
        )

    nearest_profile = _find_nearest_profile(col(temp_col), n_words, profiles, rules)
    return with_struct_fields(metrics_df, _let(nearest_profile, build_result)).drop(
        temp_col
    )


def filter_by_quality(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with all columns unchanged."""
    wrapped_df = docs.select("text", "lang", struct("*").alias("row"))
    return evaluate_quality(wrapped_df, profiles, rules).filter("kept").select("row.*")


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between a histogram and a reference distribution.

    The result is null if the histogram is empty.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(total: Column) -> Column:
        terms = zip_with(
            counts, shares, lambda n, q: kl_term(n / total, q) + kl_term(q, n / total)
        )
        return when(total > 0, sqrt(greatest(_array_sum(terms) / 2, lit(0.0))))

    return _let(_array_sum(counts), compute_distance)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if used inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _median_of_sums(value: Column) -> Column:
    sums = [
        F.sum(when(col("part") == bucket, value).otherwise(0))
        for bucket in range(_NUM_MEDIAN_GROUPS)
    ]
    return sort_array(array(*sums))[_NUM_MEDIAN_GROUPS // 2]


def _row_to_profile(row: Row) -> LanguageProfile:
    def normalize(counts: list[int]) -> list[float]:
        return [count / max(sum(counts), 1) for count in counts]

    subtotal, *top_words = row.counts
    word_counts = [entry.uses for entry in top_words]
    word_counts.append(max(subtotal.uses - sum(word_counts), 0))
    return LanguageProfile(
        row.lang,
        normalize(row.classes),
        [entry.word for entry in top_words],
        normalize(word_counts),
    )


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _strip_common_chars(text: Column) -> Column:
    """Remove spaces and a-z. Java regex matches an explicit character set faster than a range."""
    return regexp_replace(text, f"[ {ascii_lowercase}]+", "")


def _count_char_classes(text: Column, uncommon_chars: Column) -> Column:
    """Count the characters of ``text`` per class, removing each class before matching the next."""
    space_count = octet_length(text) - octet_length(replace(text, lit(" ")))

    def get_remaining_lengths(remaining: Column, patterns: tuple[str, ...]) -> Column:
        if not patterns:
            return array(length(remaining), lit(0))
        tail_lengths = _let(
            regexp_replace(remaining, patterns[0], ""),
            lambda r: get_remaining_lengths(r, patterns[1:]),
        )
        return concat(array(length(remaining)), tail_lengths)

    def lengths_to_counts(lengths: Column, n_spaces: Column) -> Column:
        class_counts = [
            lengths[index] - lengths[index + 1] for index in range(_NUM_CHAR_CLASSES)
        ]
        n_ascii_lowercase = length(text) - lengths[0] - n_spaces
        return array(
            class_counts[0] + n_spaces,
            class_counts[1] + n_ascii_lowercase,
            *class_counts[2:],
        )

    return _let(
        get_remaining_lengths(uncommon_chars, _CHAR_CLASSES),
        lambda lengths: _let(space_count, lambda n: lengths_to_counts(lengths, n)),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _drop_first(values: Column, n: int = 1) -> Column:
    return F.slice(values, 1 + n, size(values))


def _sorted_trigram_hashes(tokens: Column) -> Column:
    """Pack each trigram into a long (hash in the high 32 bits, position in the low) and sort them."""
    trigrams = arrays_zip(tokens, _drop_first(tokens), _drop_first(tokens, 2))
    return sort_array(
        transform(
            trigrams,
            lambda trigram, index: shiftleft(xxhash64(trigram), 32).bitwiseOR(index),
        )
    )


def _adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return both entries of every adjacent pair with the same ``key``."""

    def pair_if_equal(entry: Column, next_entry: Column) -> Column:
        return call_function(
            "if", key(entry) == key(next_entry), array(entry, next_entry), array()
        )

    return flatten(zip_with(sorted_values, _drop_first(sorted_values), pair_if_equal))


def _count_repeated_trigram_words(tokens: Column, trigram_hashes: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting hashes is cheap, so only trigrams with duplicate hashes are compared word by word.
    """

    def decode_trigram(entry: Column) -> Column:
        start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        trigram_tokens = (get(tokens, start + offset) for offset in range(3))
        return struct(
            *alias_columns(spelling=concat_ws(" ", *trigram_tokens), start=start)
        )

    candidates = array_distinct(
        _adjacent_duplicates(trigram_hashes, lambda entry: shiftright(entry, 32))
    )
    sorted_trigrams = sort_array(transform(candidates, decode_trigram))
    start_positions = _let(
        sorted_trigrams,
        lambda trigrams: _adjacent_duplicates(trigrams, lambda t: t["spelling"]),
    )["start"]
    covered_positions = transform(
        start_positions, lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _count_vocabulary_words(tokens: Column, vocabulary: list[str]) -> Column:
    """Return a map from each vocabulary word present in ``tokens`` to its count."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        def get_run_end(word: Column, index: Column) -> Column:
            return when(~word.eqNullSafe(get(sorted_tokens, index + 1)), index + 1)

        def build_count_map(run_ends: Column) -> Column:
            counts = transform(
                run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(0))
            )
            return map_from_arrays(
                transform(run_ends, lambda end: sorted_tokens[end - 1]), counts
            )

        return _let(
            F.filter(transform(sorted_tokens, get_run_end), lambda end: end > 0),
            build_count_map,
        )

    return _let(
        sort_array(F.filter(tokens, lambda word: word.isin(vocabulary))),
        run_length_encode,
    )


def _find_nearest_profile(
    histograms: Column,
    n_words: Column,
    profiles: list[LanguageProfile],
    rules: QualityRules,
) -> Column:
    """Return the profile with the smallest ``excess`` over the thresholds, plus its distances."""

    def compute_excess(
        distance: Column,
        threshold: float,
        n_bins: Column,
        sample_size: Column,
        min_sample_size: int,
    ) -> Column:
        sampling_noise = (n_bins - 1) / (8 * math.log(2) * sample_size)
        adjusted_threshold = sqrt(threshold**2 + rules.noise_allowance * sampling_noise)
        return when(
            sample_size >= max(min_sample_size, 1), distance - adjusted_threshold
        ).otherwise(-1.0)

    def score_profile(profile: Column, index: Column) -> Column:
        common_word_counts = transform(
            profile["common_words"],
            lambda word: coalesce(histograms["uses"][word], lit(0)),
        )
        word_histogram = _let(
            common_word_counts,
            lambda counts: concat(counts, array(n_words - _array_sum(counts))),
        )
        distances_expr = array(
            jensen_shannon_distance(histograms["classes"], profile["class_shares"]),
            _let(
                word_histogram,
                lambda counts: jensen_shannon_distance(counts, profile["word_shares"]),
            ),
        )

        def build_score(distance_pair: Column) -> Column:
            n_chars = _array_sum(histograms["classes"])
            n_word_bins = size(profile["word_shares"])
            n_class_bins = lit(_NUM_CHAR_CLASSES)
            class_args = (
                rules.max_class_distance,
                n_class_bins,
                n_chars,
                rules.min_compared_chars,
            )
            word_args = (
                rules.max_word_distance,
                n_word_bins,
                n_words,
                rules.min_compared_words,
            )
            return struct(
                *alias_columns(
                    excess=greatest(
                        compute_excess(distance_pair[0], *class_args),
                        compute_excess(distance_pair[1], *word_args),
                    ),
                    place=index,
                    lang=profile["lang"],
                    class_distance=distance_pair[0],
                    word_distance=distance_pair[1],
                )
            )

        return _let(distances_expr, build_score)

    return array_min(transform(_profiles_to_literal(profiles), score_profile))


def _profiles_to_literal(profiles: list[LanguageProfile]) -> Column:
    fields = (
        "lang: string, class_shares: array<double>, "
        "common_words: array<string>, word_shares: array<double>"
    )
    profiles_json = json.dumps([asdict(profile) for profile in profiles])
    return from_json(lit(profiles_json), f"array<struct<{fields}>>")
