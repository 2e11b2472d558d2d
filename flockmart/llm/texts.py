"""Vectorized text processing and word tokenization over Arrow batches.

Each task processes its texts in slices of bounded size, so memory use scales with the longest text
rather than the partition size. Word-level operations run once per distinct word in a slice.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

from flockmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    offsets_to_group_ids,
    reduce_groups,
    run_start_mask,
)

SLICE_BYTES = 2 << 20


def iter_slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Iterate over ``(start, end)`` ranges of about ``slice_bytes`` each, never splitting a text."""
    _, offsets = flatten_bytes(texts)
    return pairwise(
        [*np.flatnonzero(run_start_mask(offsets[:-1] // slice_bytes)), len(texts)]
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    column: str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column, as an Arrow UDF that returns ``return_type``."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slice_bounds = iter_slice_bounds(texts, slice_bytes)
        return pa.concat_arrays([func(texts[start:end]) for start, end in slice_bounds])

    return arrow_udf(apply_in_slices, return_type)(col(column).cast("string"))


def decode_utf8(strings: pa.Array) -> pa.Array:
    """Decode byte strings as UTF-8, using replacement characters for invalid sequences."""
    try:
        return strings.cast(pa.binary()).cast(pa.string())
    except pa.ArrowInvalid:
        raw = strings.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array([value.decode(errors="replace") for value in raw], pa.string())


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert valid UTF-8 strings to a flat array of code points and per-string offsets."""
    data, _ = flatten_bytes(strings)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return code_points, np.append(0, np.cumsum(pc.utf8_length(strings).to_numpy()))


def matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for the regex ``pattern``."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace. A null text has no words.

    Attributes:
        vocabulary: The distinct words, as byte strings.
        codes: The vocabulary index of each word, in reading order.
        bounds: Per-text offsets into ``codes``.
        starts: The byte offset of each word in ``data``.
        data: The concatenated bytes of all texts, delimited by ``text_bounds``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_bounds = flatten_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        after_separator = np.append(True, ~in_word)
        after_separator[self.text_bounds] = True
        self.starts = np.flatnonzero(in_word & after_separator[:-1])
        before_separator = np.append(~in_word, True)
        before_separator[self.text_bounds] = True
        self.ends = np.flatnonzero(in_word & before_separator[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

        words = binary_array(
            self.data[in_word], np.append(0, np.cumsum(self.ends - self.starts))
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_group_ids(self.bounds)

    def total(self, vocab_values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-vocabulary-entry values over each text's words, summing by default."""
        return reduce_groups(vocab_values[self.codes], self.bounds, reducer)
