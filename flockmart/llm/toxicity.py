"""Toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The features of a text are the term densities of three lexicons, the proximity of those terms to a
second-person pronoun, and the rates of capitals, punctuation and obfuscated spelling. One is a
supplied seed lexicon; two (whole words and stems) are learned from the labels to cover any language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    reduce_groups,
    matrix_to_list_array,
    run_start_mask,
)
from flockmart.llm.frames import unique_column_name, with_struct_fields
from flockmart.llm.labelled import MAX_TRAINING_ROWS, sample_labelled_docs
from flockmart.llm.texts import (
    TokenizedTexts,
    decode_utf8,
    matches_regex,
    apply_text_udf,
    iter_slice_bounds,
)
from flockmart.scratch import Scratch

# Common English insults, used as the default seed lexicon.
INSULTS = (
    "asshole bastard bitch cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser "
    "losers moron morons scum scumbag shit stupid ugly"
).split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you your you're yours yourself tu toi vous votre du dich dir dein deine euch tú usted vosotros"
).split()

# Maps leetspeak characters in obfuscated words to the letters they replace.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$", b"oieastas"), np.uint8)
_STRIP_CHARS = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…"

_STEM_LENGTHS = (5, 7)
_PROXIMITY_WINDOW = 5
_PASSAGE_WORDS = 200
_NUM_FOLDS = 5

# Feature names in column order. These three stats apply to each lexicon and to their per-word max.
_LEXICON_STATS = ("peak", "density", "strongest")
FEATURES = (
    *(
        f"{lexicon}_{stat}"
        for lexicon in ("given", "words", "stems", "any")
        for stat in _LEXICON_STATS
    ),
    "second_person",
    "obfuscated",
    "obfuscated_terms",
    "capitals",
    "exclamations",
    "punctuation",
    "near_second_person",
    "log_words",
)


@dataclass(frozen=True)
class Lexicons:
    """Terms that indicate toxicity, each with a weight in (0, 1]."""

    given: dict[str, float]
    words: dict[str, float]
    stems: dict[str, float]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. With fewer than two classes, ``trees`` is None and it predicts ``prior``."""

    lexicons: Lexicons
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the calibrated probability that the whole ``text`` is toxic.

        Reads only ``text`` and needs no shuffle. Null texts are treated as empty, identical texts
        get the same score, and empty input gives an empty result. An existing ``output_col`` is
        replaced; all other columns pass through.
        """
        if self.trees is None:
            return docs.withColumn(output_col, lit(self.prior))
        lexicons = self.lexicons
        features = apply_text_udf(
            lambda texts: matrix_to_list_array(extract_text_features(texts, lexicons)),
            "text",
            "array<double>",
        )
        raw_col = unique_column_name(docs, "_raw")
        calibrated_col = unique_column_name(docs, "_calibrated")
        calibration = (
            self.calibration.copy()
            .setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
        )
        scored = calibration.transform(
            _with_probability(docs, self.trees, features, raw_col)
        )
        return with_struct_fields(
            scored, struct(col(calibrated_col).alias(output_col))
        ).drop(raw_col, calibrated_col)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    lexicon: Sequence[str] = INSULTS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 20_000,
    trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` of the documents labelled 0 or 1 in ``labels``.

    The sample is split into five folds. Each fold's features use lexicons learned on the other
    four, so target leakage does not make them look more reliable than on new texts. One fold is
    held out from the trees for calibration. Null labels are ignored. If there is only one class,
    every text gets that label as its score; with no labels, it gets 0.

    Args:
        max_terms: Size limit for the learned lexicons, keeping the terms in the most toxic texts
            by count.
    """
    seed_lexicon = dict.fromkeys(lexicon, 1.0)
    with Scratch(docs.sparkSession) as scratch:
        # Keep duplicate texts in the same fold to prevent label leakage between folds.
        fold = pmod(xxhash64("text"), _NUM_FOLDS).cast("int")
        sample = sample_labelled_docs(docs, labels, label_col, max_rows)
        sample = scratch.save(sample.withColumn("fold", fold))
        class_counts = dict(sample.groupBy("label").count().collect())
        prior = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
        if len(class_counts) < 2:
            return ToxicityModel(Lexicons(seed_lexicon, {}, {}), prior)

        term_stats = _collect_term_stats(sample, max_terms)
        out_of_fold_lexicons = [
            _build_lexicons(term_stats, seed_lexicon, prior, fold)
            for fold in range(_NUM_FOLDS)
        ]
        examples = scratch.save(
            _cross_fitted_features(sample, out_of_fold_lexicons).orderBy("doc_id")
        )
        booster = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=0)
        training = examples.filter("fold > 0")
        if training.select("label").distinct().count() < 2:
            training = examples
        model = booster.fit(
            training.withColumn("features", array_to_vector("features"))
        )
        holdout = _with_probability(
            examples.filter("fold = 0"), model, col("features"), "raw"
        )
        return ToxicityModel(
            _build_lexicons(term_stats, seed_lexicon, prior),
            prior,
            model,
            _calibrate(holdout),
        )


def extract_text_features(texts: pa.Array, lexicons: Lexicons) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    words = TokenizedTexts(texts)
    vocab = decode_utf8(words.vocabulary)
    normalised = _normalise_spelling(vocab)
    n_words = np.maximum(words.counts, 1)
    seed_weights = _lookup_weights(normalised, lexicons.given)
    word_weights = _lookup_weights(normalised, lexicons.words)
    stem_weights = np.max(
        [
            _lookup_weights(_extract_stems(normalised, n), lexicons.stems)
            for n in _STEM_LENGTHS
        ],
        axis=0,
    )

    features = []
    for weights in (
        seed_weights,
        word_weights,
        stem_weights,
        np.max([seed_weights, word_weights, stem_weights], axis=0),
    ):
        density = words.total(weights) / n_words
        features += [
            _max_passage_weight(words, weights),
            density,
            words.total(weights, np.maximum),
        ]

    in_lexicon = seed_weights + word_weights + stem_weights > 0
    is_second_person = (
        _lookup_weights(normalised, dict.fromkeys(SECOND_PERSON, 1.0)) > 0
    )
    is_obfuscated = matches_regex(vocab, r"\pL[0-9@$*]+\pL|^[01345@$]\pL|(\pL[._-]){3}")
    is_upper = pc.utf8_is_upper(vocab).to_numpy(zero_copy_only=False)
    has_exclamation = matches_regex(vocab, r"[!?]")
    has_punct = matches_regex(vocab, r"[[:punct:]]")
    masks = (
        is_second_person,
        is_obfuscated,
        is_obfuscated & in_lexicon,
        is_upper,
        has_exclamation,
        has_punct,
    )
    features += [words.total(mask) / n_words for mask in masks]
    features += [
        _count_cooccurrences(words, in_lexicon, is_second_person),
        np.log(n_words),
    ]
    return np.column_stack(features)


def _normalise_spelling(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and inner dots, and decode leetspeak."""
    stripped = pc.utf8_rtrim(
        pc.utf8_ltrim(pc.utf8_lower(words), _STRIP_CHARS), _STRIP_CHARS + "$@"
    )
    data, offsets = flatten_bytes(pc.replace_substring(stripped, ".", ""))
    return binary_array(_LEETSPEAK_TABLE[data], offsets).cast(pa.string())


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first ``length`` characters, or null if the word is no longer than that."""
    has_suffix = pc.greater(pc.utf8_length(words), length)
    return pc.if_else(has_suffix, pc.utf8_slice_codeunits(words, 0, length), None)


def _lookup_weights(terms: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    indices = pc.index_in(terms, pa.array(list(lexicon), pa.string())).fill_null(
        len(lexicon)
    )
    return np.array([*lexicon.values(), 0.0])[indices.to_numpy()]


def _max_passage_weight(words: TokenizedTexts, weights: np.ndarray) -> np.ndarray:
    """Return each text's peak sliding-window weight; unlike a total, it does not grow with length."""
    positions = np.flatnonzero((weights > 0)[words.codes])
    text_offsets = np.searchsorted(positions, words.bounds)
    ends = np.minimum(
        positions + _PASSAGE_WORDS, np.repeat(words.bounds[1:], np.diff(text_offsets))
    )
    # Integer sums are exact, so other texts in the slice cannot introduce rounding error.
    prefix_sums = sizes_to_offsets(
        (weights[words.codes[positions]] * 1e6).astype(np.int64)
    )
    window_sums = prefix_sums[np.searchsorted(positions, ends)] - prefix_sums[:-1]
    return reduce_groups(window_sums, text_offsets, np.maximum) / 1e6


def _count_cooccurrences(
    words: TokenizedTexts, is_target: np.ndarray, is_context: np.ndarray
) -> np.ndarray:
    """Count, per text, the target words within ``_PROXIMITY_WINDOW`` words of a context word."""
    target_pos = np.flatnonzero(is_target[words.codes])
    context_pos = np.flatnonzero(is_context[words.codes])
    text_idx = np.searchsorted(words.bounds, target_pos, side="right") - 1
    start = np.maximum(target_pos - _PROXIMITY_WINDOW, words.bounds[text_idx])
    end = np.minimum(target_pos + _PROXIMITY_WINDOW + 1, words.bounds[text_idx + 1])
    is_near = np.searchsorted(context_pos, end) > np.searchsorted(context_pos, start)
    return reduce_groups(is_near, np.searchsorted(target_pos, words.bounds))


def _collect_term_stats(sample: DataFrame, max_terms: int) -> list:
    """Collect per-fold ``toxic`` and ``all`` document counts for terms mostly in toxic texts."""

    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(batch["text"]):
                yield from _count_terms(batch[start:end])

    def sum_by_fold(column: str) -> Column:
        return array(*(F.sum(col(column)[fold]) for fold in range(_NUM_FOLDS))).alias(
            column
        )

    schema = "term string, is_stem boolean, toxic array<long>, all array<long>"
    counts = sample.mapInArrow(count_docs_per_term, schema).groupBy("term", "is_stem")
    n_toxic, n_docs = (
        expr(f"aggregate({c}, 0L, (a, b) -> a + b)") for c in ("toxic", "`all`")
    )
    candidates = counts.agg(sum_by_fold("toxic"), sum_by_fold("all")).filter(
        (n_toxic >= 2) & (2 * n_toxic > n_docs)
    )
    return candidates.orderBy(n_toxic.desc(), "term", "is_stem").take(max_terms)


def _count_terms(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts(batch["text"])
    normalised = _normalise_spelling(decode_utf8(words.vocabulary))
    fold = batch["fold"].to_numpy()
    is_toxic = batch["label"].to_numpy() == 1
    for length in (0, *_STEM_LENGTHS):
        terms = (
            (_extract_stems(normalised, length) if length else normalised)
            .fill_null("")
            .dictionary_encode()
        )
        term_codes = terms.indices.to_numpy().astype(np.int64)[words.codes]
        term_text_keys = np.sort(term_codes * len(batch) + words.text_numbers)
        term_idx, text_idx = np.divmod(
            term_text_keys[run_start_mask(term_text_keys)], len(batch)
        )
        bin_idx, num_bins = (
            term_idx * _NUM_FOLDS + fold[text_idx],
            len(terms.dictionary) * _NUM_FOLDS,
        )
        toxic_counts, all_counts = (
            matrix_to_list_array(
                np.bincount(bins, minlength=num_bins).reshape(-1, _NUM_FOLDS)
            )
            for bins in (bin_idx[is_toxic[text_idx]], bin_idx)
        )
        is_stem = np.full(len(terms.dictionary), length > 0)
        counts = {
            "term": terms.dictionary,
            "is_stem": is_stem,
            "toxic": toxic_counts,
            "all": all_counts,
        }
        yield pa.record_batch(counts).filter(pc.not_equal(terms.dictionary, ""))


def _build_lexicons(
    term_stats: list, seed_lexicon: dict, prior: float, holdout_fold: int | None = None
) -> Lexicons:
    """Keep terms whose smoothed toxic rate is well above ``prior``, excluding ``holdout_fold``."""
    lexicons = Lexicons(seed_lexicon, {}, {})
    folds = [fold for fold in range(_NUM_FOLDS) if fold != holdout_fold]
    for row in term_stats:
        n_toxic, n_docs = (
            sum(counts[fold] for fold in folds) for counts in (row.toxic, row.all)
        )
        smoothed_rate = (n_toxic + 3 * prior) / (n_docs + 3)
        weight = (smoothed_rate - prior) / (1 - prior)
        if weight > 0.45:
            (lexicons.stems if row.is_stem else lexicons.words)[row.term] = weight**4
    return lexicons


def _cross_fitted_features(
    sample: DataFrame, out_of_fold_lexicons: list[Lexicons]
) -> DataFrame:
    def compute_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        for fold, lexicons in enumerate(out_of_fold_lexicons):
            rows = np.flatnonzero(folds.to_numpy() == fold)
            fold_texts = texts.take(rows)
            for start, end in iter_slice_bounds(fold_texts):
                matrix[rows[start:end]] = extract_text_features(
                    fold_texts[start:end], lexicons
                )
        return matrix_to_list_array(matrix)

    features = arrow_udf(compute_features, "array<double>")("text", "fold")
    return sample.select("doc_id", "label", "fold", features.alias("features"))


def _with_probability(
    df: DataFrame, trees: GBTClassificationModel, features: Column, output_col: str
) -> DataFrame:
    vector_col = unique_column_name(df, "_vector")
    model = trees.copy().setFeaturesCol(vector_col).setProbabilityCol(output_col)
    model = model.setRawPredictionCol("").setPredictionCol("")
    scored = model.transform(df.withColumn(vector_col, array_to_vector(features)))
    return scored.withColumn(output_col, vector_to_array(output_col)[1]).drop(
        vector_col
    )


def _calibrate(holdout: DataFrame) -> IsotonicRegressionModel:
    """Fit isotonic calibration; a weak identity prior keeps raw scores where there is no data."""
    prior_cols = alias_columns(raw="id / 10", label="id / 10", n="0.2D")
    identity_prior = holdout.sparkSession.range(11, numPartitions=1).select(prior_cols)
    observed = holdout.groupBy("raw").agg(
        *alias_columns(label="avg(label)", n="CAST(count(*) AS DOUBLE)")
    )
    return IsotonicRegression(featuresCol="raw", weightCol="n").fit(
        observed.union(identity_prior)
    )
