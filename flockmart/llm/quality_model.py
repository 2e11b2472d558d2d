"""A quality classifier: an additive model over language-independent features of the full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flockmart.llm.additive import AdditiveModel, fit_additive
from flockmart.llm.arrays import (
    offsets_to_group_ids,
    reduce_groups,
    matrix_to_list_array,
    run_start_mask,
    splitmix64,
    struct_array,
)
from flockmart.llm.frames import with_struct_fields
from flockmart.llm.labelled import MAX_TRAINING_ROWS, sample_labelled_docs
from flockmart.llm.texts import (
    TokenizedTexts,
    decode_utf8,
    to_code_points,
    apply_text_udf,
)

FEATURES = (
    "log_words",
    "word_length",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "letterless_words",
    "sentence_ends",
    "repeated_words",
    "stuttered_words",
    "repeated_triples",
    "log_line_words",
    "repeated_lines",
    "finished_lines",
)

_PUNCTUATION = [ord(char) for char in ".,;:?'\"()-。、，"]
_SENTENCE_ENDS = [ord(char) for char in ".?!。"]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Fit the model on the documents labelled 0 or 1 in ``labels``, sampled down to ``max_rows``.

    Features are extracted on the executors, so only the sample's numeric values are collected.
    Null labels are ignored; with no labelled documents, every text scores 0.5.
    """
    features_column = apply_text_udf(
        lambda texts: matrix_to_list_array(extract_features(texts)),
        "text",
        "array<double>",
    )
    sample = sample_labelled_docs(docs, labels, label_column, max_rows)
    examples = sample.select(
        "doc_id", "label", features_column.alias("features")
    ).toArrow()
    examples = examples.sort_by("doc_id")
    features = examples["features"].combine_chunks().flatten().to_numpy()
    return fit_additive(
        features.reshape(-1, len(FEATURES)), examples["label"].to_numpy()
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability that the full ``text`` is of good quality.

    Only the text is read and no shuffle is needed. A null text is treated as empty, identical texts
    get the same score, and empty input produces empty output. An existing ``score`` column is
    replaced; all others pass through.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return struct_array(score=model.probability(extract_features(texts)))

    return with_struct_fields(docs, apply_text_udf(score_batch, "text", "score double"))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Compute ``FEATURES`` for each text; most are fractions of its characters, words or lines."""
    words = TokenizedTexts(texts)
    code_points, vocab_offsets = to_code_points(decode_utf8(words.vocabulary))
    characters = code_points.view("U1")
    word_lengths = np.diff(vocab_offsets)
    is_letter = np.strings.isalpha(characters)
    is_digit = np.strings.isdigit(characters)
    is_punctuation = np.isin(code_points, _PUNCTUATION)
    letter_counts = reduce_groups(is_letter, vocab_offsets)
    ends_sentence = np.isin(code_points[vocab_offsets[1:] - 1], _SENTENCE_ENDS)
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(words.total(word_lengths), 1)

    def char_fraction(mask: np.ndarray) -> np.ndarray:
        return words.total(reduce_groups(mask, vocab_offsets)) / n_characters

    text_ids = words.text_numbers
    word_hashes = splitmix64(words.codes)
    repeats_previous_word = ~run_start_mask(words.codes) & ~run_start_mask(text_ids)
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_hashes = (word_hashes[:-2] * 9 + word_hashes[1:-1] * 3 + word_hashes[2:])[
        in_same_text
    ]

    line_breaks_before = np.searchsorted(
        np.flatnonzero(words.data == ord("\n")), words.starts
    )
    is_line_start = run_start_mask(line_breaks_before) | run_start_mask(text_ids)
    line_offsets = np.append(np.flatnonzero(is_line_start), len(text_ids))
    position_in_line = (
        np.arange(len(text_ids)) - line_offsets[offsets_to_group_ids(line_offsets)]
    ).astype(np.uint64)
    line_hashes = reduce_groups(
        splitmix64(word_hashes + position_in_line), line_offsets
    )
    text_line_offsets = np.searchsorted(line_offsets, words.bounds)
    n_lines = np.maximum(np.diff(text_line_offsets), 1)
    line_ends_sentence = ends_sentence[words.codes[line_offsets[1:] - 1]]

    features = dict(
        log_words=np.log1p(words.counts),
        word_length=words.total(word_lengths) / n_words,
        capitals=char_fraction(np.strings.isupper(characters)),
        digits=char_fraction(is_digit),
        punctuation=char_fraction(is_punctuation),
        symbols=char_fraction(~(is_letter | is_digit | is_punctuation)),
        short_words=words.total((letter_counts > 0) & (letter_counts <= 3)) / n_words,
        letterless_words=words.total(letter_counts == 0) / n_words,
        sentence_ends=words.total(ends_sentence) / n_words,
        repeated_words=_count_duplicate_hashes(word_hashes, text_ids, len(texts))
        / n_words,
        stuttered_words=reduce_groups(repeats_previous_word, words.bounds) / n_words,
        repeated_triples=_count_duplicate_hashes(
            trigram_hashes, text_ids[2:][in_same_text], len(texts)
        )
        / n_words,
        log_line_words=np.log1p(words.counts / n_lines),
        repeated_lines=_count_duplicate_hashes(
            line_hashes, text_ids[line_offsets[:-1]], len(texts)
        )
        / n_lines,
        finished_lines=reduce_groups(line_ends_sentence, text_line_offsets) / n_lines,
    )
    return np.column_stack([features[name] for name in FEATURES])


def _count_duplicate_hashes(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the hashes in each text that repeat an earlier one. ``text_ids`` must be ascending."""
    shift = n_texts.bit_length()
    sorted_keys = np.sort(text_ids.astype(np.uint64) << (64 - shift) | hashes >> shift)
    return np.bincount(text_ids[~run_start_mask(sorted_keys)], minlength=n_texts)
