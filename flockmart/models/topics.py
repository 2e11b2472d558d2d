"""Topic assignment for free-text spiritual challenge notes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    lit,
    regexp_extract,
    transform,
    trim,
    when,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.functions.people import SENTINELS
from flockmart.functions.text import words
from flockmart.models.training import ModelResult, report_result
from flockmart.operators.joins import lookup_join
from flockmart.scratch import Scratch, checkpoint

# For a word to be a theme keyword, at least this share of notes containing it must have that theme.
_MIN_KEYWORD_SHARE = 0.8


def assign_need_topics(person: DataFrame) -> ModelResult:
    """Assign each person the theme of their ``spiritual_challenge`` note as ``spiritual_need``.

    A theme is a phrase that several people have written as their whole note, or as its heading
    before a colon. A note that mentions themes is labelled with the one it mentions most often.
    Keywords learned from those notes are then used to classify the notes that mention none.
    The theme and keyword tables have no size limit, and notes are never truncated.

    ``basis`` is ``named``, ``inferred``, ``unclear`` or ``no_note``. ``confidence`` is the theme's
    share of the note's mentions or keyword matches.
    """
    text = col("spiritual_challenge")
    note = when(~trim(text).isin(*SENTINELS), text).otherwise("")
    heading = regexp_extract(note, r"\A([^.,;:!?\r\n]*+)(?::|[.!?\s]*+\z)", 1)
    with Scratch(person.sparkSession) as scratch:
        notes = scratch.save(
            person.select(
                "id", *alias_columns(words=words(note), heading=words(heading))
            )
        )
        themes = scratch.save(find_themes(notes))
        explicit_labels = scratch.save(
            _select_top_theme(_find_theme_mentions(notes, themes), "named")
        )
        unlabelled_notes = notes.filter("size(words) > 0").join(
            explicit_labels, "id", "left_anti"
        )
        unlabelled_tokens = scratch.save(_explode_words(unlabelled_notes))
        labels = explicit_labels
        if not unlabelled_tokens.isEmpty():
            keywords = scratch.save(
                _find_theme_keywords(
                    _explode_words(notes.join(explicit_labels, "id")), explicit_labels
                )
            )
            keyword_matches = lookup_join(
                unlabelled_tokens, keywords, "word", spread_by="id"
            )
            labels = explicit_labels.union(
                _select_top_theme(keyword_matches, "inferred")
            )

        basis_expr = (
            "coalesce(basis, if(size(words) = 0, 'no_note', 'unclear')) AS basis"
        )
        joined = notes.join(
            labels.withColumnRenamed("theme", "spiritual_need"), "id", "left"
        )
        predictions = checkpoint(
            joined.selectExpr("id", "spiritual_need", basis_expr, "confidence")
        )
    coverage_expr = "try_divide(count(spiritual_need), count_if(basis <> 'no_note'))"
    coverage = predictions.selectExpr(coverage_expr).first()[0]
    return report_result(predictions, "share of notes with a theme", coverage)


def find_themes(notes: DataFrame) -> DataFrame:
    """Return each repeated heading as a ``theme`` with its ``length`` in words and ``notes`` count."""
    with_heading = notes.filter("size(heading) > 0")
    themes = with_heading.groupBy(
        *alias_columns(theme="array_join(heading, ' ')", length="size(heading)")
    )
    return themes.agg(*alias_columns(notes="count(*)")).filter("notes > 1")


def _find_theme_mentions(notes: DataFrame, themes: DataFrame) -> DataFrame:
    """Return one row for each n-gram in a note that matches a theme."""
    lengths = themes.agg(collect_set("length")).scalar()
    ngrams_expr = """flatten(transform(filter(lengths, n -> n <= size(words)), n ->
        transform(sequence(1, size(words) - n + 1), at -> array_join(slice(words, at, n), ' '))))"""
    ngrams = notes.withColumn("lengths", lengths).selectExpr(
        "id", f"explode({ngrams_expr}) AS theme"
    )
    return lookup_join(ngrams, themes, "theme", spread_by="id")


def _select_top_theme(matches: DataFrame, basis: str) -> DataFrame:
    """Select each note's most matched theme, breaking ties by the higher ``notes`` count."""
    match_counts = matches.groupBy("id", "theme", "notes").agg(
        *alias_columns(votes="count(*)")
    )
    aggregations = alias_columns(
        theme="min(struct(-votes, -notes, theme)).theme",
        basis=lit(basis),
        confidence="max(votes) / sum(votes)",
    )
    return match_counts.groupBy("id").agg(*aggregations)


def _explode_words(notes: DataFrame) -> DataFrame:
    word_hashes = transform(array_distinct("words"), lambda word: xxhash64(word))
    return notes.withColumn("word", explode(word_hashes)).drop("words", "heading")


def _find_theme_keywords(
    labelled_tokens: DataFrame, explicit_labels: DataFrame
) -> DataFrame:
    """Find words strongly associated with one ``theme``, well above that theme's base rate."""
    cooccurrences = labelled_tokens.groupBy("word", "theme").agg(
        *alias_columns(n="count(*)")
    )
    aggregations = alias_columns(
        theme="max_by(theme, n)", share="max(n) / (sum(n) + 1)"
    )
    candidates = (
        cooccurrences.groupBy("word")
        .agg(*aggregations)
        .filter(col("share") >= _MIN_KEYWORD_SHARE)
    )
    theme_counts = explicit_labels.groupBy("theme").agg(
        *alias_columns(notes="count(*)")
    )
    base_rate = col("notes") / explicit_labels.agg(count("*")).scalar()
    keywords = lookup_join(candidates, theme_counts, "theme", spread_by="word")
    return keywords.filter(col("share") > (1 + base_rate) / 2).drop("share")
