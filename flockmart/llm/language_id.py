"""Language identification with span-level labels for mixed-language text.

Each word's script is detected from its code points and restricts its candidate languages, which
are scored using character 1- to 3-grams. Viterbi decoding then assigns a language to every word,
with a switch penalty so that a foreign sentence starts a new span but an isolated word does not.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flockmart.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    list_array,
    reduce_groups,
    run_start_mask,
    splitmix64,
    struct_array,
)
from flockmart.llm.frames import collect_at_most, with_struct_fields
from flockmart.llm.texts import (
    SLICE_BYTES,
    TokenizedTexts,
    decode_utf8,
    to_code_points,
    apply_text_udf,
    iter_slice_bounds,
)

UNDETERMINED = "und"

# Maps the first code point of each Unicode range to the script of its letters.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "other",
    0x0B80: "Tamil",
    0x0C00: "other",
    0x0E00: "Thai",
    0x0E80: "other",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xD800: "other",
    0x20000: "Han",
}
_SCRIPTS = list(dict.fromkeys(SCRIPT_RANGES.values()))
_RANGE_SCRIPT_IDS = np.array(
    [_SCRIPTS.index(script) for script in SCRIPT_RANGES.values()]
)

# Feature vector layout: hashed n-gram bucket counts, followed by script counts.
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_NUM_FEATURES = _NUM_BUCKETS + len(_SCRIPTS)
_SMOOTHING_WEIGHT = 0.02

# Cap on the evidence a single word can contribute against a language, in nats.
_MAX_WORD_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by (n-gram bucket, language) and a usage mask by (script, language)."""

    languages: list[str]
    log_probability: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    docs: DataFrame, *, min_script_share: float = 0.01, max_languages: int = 256
) -> LanguageModel:
    """Fit a model from the n-gram and script counts of every ``text`` with a non-null ``lang``.

    Counts are pre-aggregated per partition, so a dominant language does not skew the shuffle. A
    language uses a script if at least ``min_script_share`` of its words are in it. A script that
    no language uses is allowed for all. Raises if there are more than ``max_languages`` languages.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_FEATURES))
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for start, end in iter_slice_bounds(texts):
                    totals[lang.as_py()] += _count_features(
                        TokenizedTexts(texts[start:end])
                    )
        for lang, feature_counts in totals.items():
            feature_ids = np.flatnonzero(feature_counts)
            columns = {
                "lang": pa.repeat(lang, len(feature_ids)),
                "cell": feature_ids,
                "n": feature_counts[feature_ids],
            }
            yield pa.record_batch(columns)

    labelled = docs.select(col("lang").cast("string"), col("text").cast("string"))
    labelled = labelled.filter("lang IS NOT NULL")
    collect_at_most(labelled.select("lang").distinct(), max_languages, "languages")
    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, cell long, n double"
    )
    table = partial_counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()

    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((_NUM_FEATURES, len(languages)))
    lang_ids = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[table["cell"].to_numpy(), lang_ids] = table["n"].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(axis=0) for part in np.split(counts, [_NUM_BUCKETS])
    )
    smoothed = (1 - _SMOOTHING_WEIGHT) * ngram_probs + _SMOOTHING_WEIGHT / _NUM_BUCKETS
    uses_script = script_shares >= min_script_share
    uses_script[~uses_script.any(axis=1)] = True
    return LanguageModel(languages, np.log(smoothed).astype(np.float32), uses_script)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and the full text's ``spans`` to ``docs``.

    Each span gives the ``start`` and exclusive ``end`` character offsets of consecutive words in
    one ``lang``. The prediction is the language with the most letters, with ties broken by name.
    The score is its fraction of the letters times the probability that those words belong to it.

    Null texts and texts without letters get ``und``, score 0 and no spans, as do all texts if the
    model has no languages. Identical texts get identical results, and empty input gives empty
    output. Existing output columns are overwritten; all others pass through. No shuffle is needed.
    """
    # Memory for a slice's scores grows with words x languages, so size the slices accordingly.
    slice_bytes = min(2 * SLICE_BYTES, 16 * SLICE_BYTES // max(len(model.languages), 1))
    predictions = apply_text_udf(
        lambda texts: _predict_languages(texts, model, switch_penalty),
        "text",
        _RESULT_SCHEMA,
        slice_bytes,
    )
    return with_struct_fields(docs, predictions)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi state of each row in a batch of sequences, given per-state scores.

    Rows are reordered by time step, longest sequence first, so that each step advances all
    active sequences in one vectorized operation.
    """
    sequence_ids = offsets_to_group_ids(offsets)
    lengths = np.diff(offsets)
    positions = np.arange(len(scores)) - offsets[sequence_ids]
    step_offsets = sizes_to_offsets(np.bincount(positions))
    packed_indices = (
        step_offsets[positions] + np.argsort(np.argsort(-lengths))[sequence_ids]
    )
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores
    steps = list(
        zip(step_offsets.tolist(), step_offsets[1:].tolist(), step_offsets[2:].tolist())
    )

    for prev_start, start, end in steps:
        prev_scores = path_scores[prev_start : prev_start + end - start]
        path_scores[start:end] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -penalty
        )

    states = path_scores.argmax(axis=1)
    rows = np.arange(len(path_scores))
    keep_state = path_scores - path_scores.max(axis=1, keepdims=True) >= -penalty
    for prev_start, start, end in reversed(steps):
        prev_slice = slice(prev_start, prev_start + end - start)
        next_states = states[start:end]
        np.copyto(
            states[prev_slice],
            next_states,
            where=keep_state[rows[prev_slice], next_states],
        )
    return states[packed_indices]


def _extract_letters(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary's lower-case letters as code points, and each entry's offsets."""
    code_points, offsets = to_code_points(pc.utf8_lower(decode_utf8(words.vocabulary)))
    is_letter = np.strings.isalpha(code_points.view("U1"))
    return code_points[is_letter].astype(np.uint64), sizes_to_offsets(
        reduce_groups(is_letter, offsets)
    )


def _detect_scripts(letters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each word's script id; mixed-script words get the one listed last in ``_SCRIPTS``."""
    script_ids = _RANGE_SCRIPT_IDS[
        np.searchsorted(list(SCRIPT_RANGES), letters, side="right") - 1
    ]
    return reduce_groups(script_ids, offsets, np.maximum)


def _hash_ngrams(letters: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the hash buckets of each letter's unigram, left-context bigram and centred trigram."""
    prev_letters = np.append(np.uint64(0), letters)
    next_letters = np.append(letters, np.uint64(0))
    prev_letters[offsets] = next_letters[offsets] = ord(" ")
    bigrams = letters | prev_letters[:-1] << 21
    ngrams = letters, bigrams, bigrams | next_letters[1:] << 42
    return [
        (splitmix64(ngram) >> 64 - _BUCKET_BITS).astype(np.intp) for ngram in ngrams
    ]


def _count_features(words: TokenizedTexts) -> np.ndarray:
    letters, offsets = _extract_letters(words)
    word_counts = np.bincount(words.codes, minlength=len(offsets) - 1)
    lengths = np.diff(offsets)
    ngram_counts = sum(
        np.bincount(buckets, np.repeat(word_counts, lengths), _NUM_BUCKETS)
        for buckets in _hash_ngrams(letters, offsets)
    )
    script_counts = np.bincount(
        _detect_scripts(letters, offsets), word_counts * (lengths > 0), len(_SCRIPTS)
    )
    return np.append(ngram_counts, script_counts)


def _score_vocabulary(
    letters: np.ndarray, offsets: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return clipped log scores by (word, language), relative to each word's best language."""
    letter_scores = sum(
        model.log_probability.take(buckets, axis=0)
        for buckets in _hash_ngrams(letters, offsets)
    )
    allowed = model.uses_script[_detect_scripts(letters, offsets)]
    scores = np.where(allowed, reduce_groups(letter_scores / 3, offsets), -np.inf)
    relative_scores = np.maximum(
        scores - scores.max(axis=1, keepdims=True), -_MAX_WORD_EVIDENCE
    )
    return np.where(allowed, relative_scores, _EXCLUDED_SCORE)


def _predict_languages(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> pa.Array:
    if not model.languages:
        fallback_model = LanguageModel(
            [UNDETERMINED], np.zeros((_NUM_BUCKETS, 1)), np.ones((len(_SCRIPTS), 1))
        )
        return _predict_languages(
            pa.nulls(len(texts), pa.string()), fallback_model, switch_penalty
        )
    words = TokenizedTexts(texts)
    letters, vocab_offsets = _extract_letters(words)
    lengths = np.diff(vocab_offsets)[words.codes]
    word_indices = np.flatnonzero(lengths)
    text_offsets = np.searchsorted(word_indices, words.bounds)
    scores = _score_vocabulary(letters, vocab_offsets, model).take(
        words.codes[word_indices], axis=0
    )
    lang_ids = viterbi_decode(scores, text_offsets, switch_penalty)

    text_ids = offsets_to_group_ids(text_offsets)
    num_langs = len(model.languages)
    letter_counts = np.bincount(
        text_ids * num_langs + lang_ids, lengths[word_indices], len(texts) * num_langs
    )
    letter_counts = letter_counts.reshape(len(texts), num_langs)
    predicted = letter_counts.argmax(axis=1)
    total_letters = letter_counts.sum(axis=1)
    evidence = reduce_groups(
        scores * (lang_ids == predicted[text_ids])[:, None], text_offsets
    )
    odds = np.exp(evidence - evidence.max(axis=1, keepdims=True), dtype=float)
    confidence = odds[np.arange(len(texts)), predicted] / odds.sum(axis=1)

    lang_names = pa.array([*model.languages, UNDETERMINED])
    span_offsets = np.append(
        np.flatnonzero(run_start_mask(lang_ids) | run_start_mask(text_ids)),
        len(text_ids),
    )
    first = span_offsets[:-1]
    last = span_offsets[1:] - 1
    spans = struct_array(
        start=_byte_to_char_offsets(
            words, words.starts[word_indices[first]], text_ids[first]
        ),
        end=_byte_to_char_offsets(
            words, words.ends[word_indices[last]], text_ids[first]
        ),
        lang=lang_names.take(lang_ids[first]),
    )
    return struct_array(
        lang_pred=lang_names.take(np.where(total_letters > 0, predicted, num_langs)),
        score=confidence * letter_counts.max(axis=1) / np.maximum(total_letters, 1),
        spans=list_array(spans, np.searchsorted(first, text_offsets)),
    )


def _byte_to_char_offsets(
    words: TokenizedTexts, byte_offsets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the concatenated texts to character offsets within each text."""
    continuations = np.flatnonzero(words.data >> 6 == 0b10)
    stacked_offsets = np.array([words.text_bounds[text_ids], byte_offsets])
    text_starts, char_offsets = stacked_offsets - np.searchsorted(
        continuations, stacked_offsets
    )
    return char_offsets - text_starts
