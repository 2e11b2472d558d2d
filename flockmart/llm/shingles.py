"""Word shingle sets, MinHash signatures, and exact intersection sizes within a block of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from flockmart.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    reduce_groups,
    run_start_mask,
    splitmix64,
)
from flockmart.llm.texts import TokenizedTexts, iter_slice_bounds

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_COLUMN_BATCH_SIZE = 2048


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    Only ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, and a
    text without words has none.
    """
    batches = [
        _shingle_batch(texts[start:end], width)
        for start, end in iter_slice_bounds(texts)
    ]
    hashes, sizes = (np.concatenate(parts) for parts in zip(*batches))
    return hashes, sizes_to_offsets(sizes)


def _shingle_batch(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts)
    lowercased = map(bytes.lower, words.vocabulary.to_numpy(zero_copy_only=False))
    vocab_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lowercased), np.uint64)

    # Zero-pad each text so that a short one still fills a single shingle.
    text_starts = words.bounds[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words.codes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, words.counts)] = vocab_hashes[words.codes]
    window_hashes = padded[:-width].copy()
    for step in range(1, width):
        window_hashes ^= window_hashes >> 29
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += padded[step : step - width]

    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    hashes = splitmix64(window_hashes[concat_ranges(text_starts, counts)])
    offsets = sizes_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], reduce_groups(is_first, offsets)


def compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return ``num_hashes`` MinHash values per set; collision probability is Jaccard similarity."""
    hashes32 = (hashes >> 32).astype(np.uint32)
    multipliers = splitmix64(np.arange(num_hashes)).astype(np.uint32) | 1
    minima = [
        reduce_groups(hashes32 * multiplier, offsets, np.minimum)
        for multiplier in multipliers
    ]
    return splitmix64(np.column_stack(minima))


def compute_intersection_sizes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact intersection size for every pair of sets in a block.

    Shingles that occur in the same sets, such as those of a shared passage, collapse into one
    weighted column of an incidence matrix. The cost for near-duplicates therefore depends mostly
    on their differences.
    """
    num_sets = len(offsets) - 1
    order = np.argsort(hashes)
    set_ids = offsets_to_group_ids(offsets)[order]
    shingle_offsets = np.append(
        np.flatnonzero(run_start_mask(hashes[order])), len(order)
    )
    doc_freqs = np.diff(shingle_offsets)
    shared_shingles = np.flatnonzero(doc_freqs > 1)
    membership_hashes = reduce_groups(splitmix64(set_ids), shingle_offsets)[
        shared_shingles
    ]
    _, representatives, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )

    intersections = np.zeros((num_sets, num_sets))
    for start in range(0, len(representatives), _COLUMN_BATCH_SIZE):
        batch = slice(start, start + _COLUMN_BATCH_SIZE)
        columns = shared_shingles[representatives[batch]]
        incidence = np.zeros((num_sets, len(columns)))
        rows = set_ids[concat_ranges(shingle_offsets[columns], doc_freqs[columns])]
        incidence[rows, offsets_to_group_ids(sizes_to_offsets(doc_freqs[columns]))] = 1
        intersections += (incidence * weights[batch]) @ incidence.T
    np.fill_diagonal(intersections, np.diff(offsets))
    return intersections.astype(np.int64)
