"""Array steps for the inside of a task.

Ragged data is held flat, with ``bounds``: group ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups with these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """For each value, the group it is in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes ``start, start + 1, ...`` of each range, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def reduce_groups(
    values: np.ndarray, bounds: np.ndarray, how: np.ufunc = np.add
) -> np.ndarray:
    """The sum, or another reduction, of each group; zero for an empty one."""
    kind = np.int64 if values.dtype == bool else values.dtype
    reduced = np.zeros((len(bounds) - 1, *values.shape[1:]), kind)
    filled = np.diff(bounds) > 0
    reduced[filled] = how.reduceat(values, bounds[:-1][filled], dtype=kind)
    return reduced


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of integers, by the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def label_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the links connect it with."""
    root = np.arange(size)
    while (apart := root[left] != root[right]).any():
        left = root[left[apart]]
        right = root[right[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (above := root[root])).any():
            root = above
    return root


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The groups of ``data`` as Arrow byte strings."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The groups of ``values`` as Arrow lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as Arrow lists."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Arrow structs with these fields."""
    return pa.record_batch(fields).to_struct_array()


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of Arrow strings and their bounds; a null has none."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
