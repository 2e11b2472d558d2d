"""Bit-sliced arithmetic on one block of rows (Rinfret, O'Neil and O'Neil, 2001).

Slice ``b`` holds bit ``b`` of every row's value, packed 64 rows per machine word. Values are added
slice by slice with AND, OR and XOR, for all rows at once. Arrays in this module are indexed by
slice on the first axis and by word on the last.
"""

import numpy as np

# Number of queries summed per batch, small enough to keep their slices in the CPU cache.
_QUERY_BATCH_SIZE = 4


def build_bit_slices(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each attribute's minimum and the bit slices of the deltas from that minimum."""
    minimums = vectors.min(axis=0)
    deltas = (vectors - minimums).T
    num_bits = max(int(deltas.max(initial=0)).bit_length(), 1)
    return minimums, np.array(
        [_pack_bitmaps(deltas >> bit & 1) for bit in range(num_bits)]
    )


def find_top_k(
    minimums: np.ndarray,
    slices: np.ndarray,
    queries: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and exact inner products of the top ``k`` rows per query.

    Scans the sums from the most significant slice down. At each slice, a row is confirmed in the
    top ``k``, eliminated, or left tied at the cutoff. Remaining ties are broken by row order.

    Args:
        allowed: Boolean mask, indexed by query and row, of the rows that may be returned.
    """
    sums = _weighted_sums(slices, queries)
    tied = _pack_bitmaps(allowed)
    top_k = np.zeros_like(tied)
    for bit_slice in sums[::-1]:
        candidates = top_k | tied & bit_slice
        exceeds_k = _popcount(candidates) > k
        top_k = np.where(exceeds_k, top_k, candidates)
        tied &= np.where(exceeds_k, bit_slice, ~bit_slice)

    tie_mask = _unpack_bitmaps(tied)
    tie_mask &= tie_mask.cumsum(axis=1, dtype=np.int32) <= k - _popcount(top_k)
    query_idx, row_idx = np.nonzero(_unpack_bitmaps(top_k) | tie_mask)

    # The sums omit a per-query constant. Intermediate 64-bit overflow does not affect the result.
    bits = sums[:64, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    scores = (
        (bits << np.arange(len(bits), dtype=np.uint64)[:, None])
        .sum(axis=0)
        .view(np.int64)
    )
    constant = queries @ minimums + queries.clip(max=0).sum(axis=1) * (
        (1 << len(slices)) - 1
    )
    return query_idx, row_idx, scores + constant[query_idx]


def _weighted_sums(slices: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Compute the bit-sliced weighted sum of every row's attributes for each query.

    Carry-save addition defers carry propagation, so adding an attribute is a single vectorised
    step over all slices.
    """
    max_sum = int(np.abs(queries).sum(axis=1).max()) * ((1 << len(slices)) - 1)
    width = max_sum.bit_length() + 1
    num_words = slices.shape[2]
    totals, carries = np.zeros((2, len(queries), width, num_words), np.uint64)
    for attribute in range(slices.shape[1]):
        weights, weight_indices = np.unique(queries[:, attribute], return_inverse=True)
        terms = (
            _multiply_by_weights(slices[:, attribute], weights, width)
            .swapaxes(0, 1)
            .copy()
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            total = totals[batch]
            carry = carries[batch]
            term = terms[weight_indices[batch]]
            half_sum = total ^ carry
            total &= carry
            np.bitwise_or(total[:, :-1], (half_sum & term)[:, :-1], out=carry[:, 1:])
            np.bitwise_xor(half_sum, term, out=total)
    _add_in_place(totals.swapaxes(0, 1), carries.swapaxes(0, 1))
    return totals.swapaxes(0, 1)


def _multiply_by_weights(
    attribute: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Multiply an attribute by each weight's magnitude using shift-and-add.

    For negative weights, the attribute's bits are inverted first.
    """
    operand = np.where((weights < 0)[:, None], ~attribute[:, None], attribute[:, None])
    magnitudes = np.abs(weights)
    product = np.zeros((width, *operand.shape[1:]), np.uint64)
    for shift in range(int(magnitudes.max()).bit_length()):
        has_bit = (magnitudes >> shift & 1).astype(np.uint64)
        _add_in_place(
            product[shift : shift + len(operand) + 1], operand * has_bit[:, None]
        )
    return product


def _add_in_place(total: np.ndarray, term: np.ndarray) -> None:
    """Add ``term`` to ``total`` in place. ``total`` must have enough slices to avoid overflow."""
    carry = np.zeros_like(total[0])
    for i, total_bit in enumerate(total):
        term_bit = term[i] if i < len(term) else 0
        half_sum = total_bit ^ term_bit
        carry, total[i] = total_bit & term_bit | half_sum & carry, half_sum ^ carry


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)
