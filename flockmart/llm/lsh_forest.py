"""LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005), implemented by sorting.

Each tree reads the signature from a different offset. The first few labels (MinHash values) are
hashed into a ``root``; the rest form the ``path``, at two bits each. Sorting by both puts the
documents in left-to-right leaf order, so those with the longest common prefix are adjacent.

Depth adapts to local density: a document's sketch is compared with those under the deepest node
it shares with a given number of other documents. In a sparse region this covers the whole root,
and sketch similarity selects the candidates. In a dense region it covers only a small subtree,
and a similar pair may sort far apart. All documents under a dense root are therefore treated as
mutual candidates, and the sketches only measure each document's centrality.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode, shiftright

from flockmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    matrix_to_list_array,
    run_start_mask,
    label_components,
)
from flockmart.llm.shingles import compute_minhashes
from flockmart.scratch import Scratch

_LABELS_PER_BYTE = 4
_LEAF_COLUMNS = ["root", "path", "doc_id"]
_SCAN_SCHEMA = "root long, path binary, doc_id long, other long, closeness double"


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters.

    Two sets with similarity ``s`` share a root in at least one tree with probability
    ``1 - (1 - s ** root_depth) ** trees``. The defaults miss about 5 pairs per million at 0.75.

    Attributes:
        neighbours: Number of other documents a region must contain before it is split.
        margin: Number of standard deviations by which a candidate's estimated similarity may
            fall below the threshold.
    """

    trees: int = 32
    root_depth: int = 4
    neighbours: int = 24
    margin: float = 4.5

    def __post_init__(self) -> None:
        if self.labels % _LABELS_PER_BYTE:
            raise ValueError(
                f"trees times root_depth must be a multiple of {_LABELS_PER_BYTE}"
            )

    @property
    def labels(self) -> int:
        return self.trees * self.root_depth


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, config: ForestConfig
) -> dict[str, pa.Array]:
    """Return each set's per-tree ``roots`` and the ``sketch`` that is rotated to form its paths."""
    minhashes = compute_minhashes(hashes, offsets, config.labels)
    roots = minhashes.reshape(len(minhashes), config.trees, config.root_depth).sum(
        axis=2
    )
    bits = np.stack([minhashes >> 63, minhashes >> 62 & 1], axis=2).reshape(
        len(minhashes), -1
    )
    sketch = np.packbits(bits.astype(bool), axis=1)
    return {
        "roots": matrix_to_list_array(roots.view(np.int64)),
        "sketch": binary_array(
            sketch.ravel(), np.arange(len(sketch) + 1) * sketch.shape[1]
        ),
    }


def find_candidate_edges(
    signatures: DataFrame, threshold: float, config: ForestConfig, scratch: Scratch
) -> DataFrame:
    """Return edges from ``doc_id`` to ``other`` that connect all candidate pairs in ``signatures``.

    A document has at most two edges per tree, regardless of its number of candidates.
    ``closeness`` is the sum of its estimated similarities to matching neighbours. Leaves are
    range-partitioned, which splits even a skewed region containing most documents. The leaves at
    partition boundaries are rescanned together, so neighbours and dense roots stay connected.
    """
    match_prob = threshold + (1 - threshold) / 4
    std_dev = (match_prob * (1 - match_prob) / config.labels) ** 0.5
    min_matches = (match_prob - config.margin * std_dev) * config.labels
    window_size = config.neighbours

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundary_rows = None
        for batch in batches:
            boundary_rows = batch[:0] if boundary_rows is None else boundary_rows
            yield _link_neighbours(
                pa.concat_batches([boundary_rows[-window_size:], batch]),
                window_size,
                min_matches,
            )
            combined = pa.concat_batches([boundary_rows, batch])
            boundary_rows = pa.concat_batches(
                [combined[:window_size], combined[window_size:][-window_size:]]
            )
        if boundary_rows is not None:
            boundary_rows = boundary_rows.append_column(
                "other", pa.nulls(len(boundary_rows), pa.int64())
            )
            yield boundary_rows.append_column(
                "closeness", pa.nulls(len(boundary_rows), pa.float64())
            )

    def scan_boundaries(leaves: pa.Table) -> pa.Table:
        ordered = leaves.sort_by([(name, "ascending") for name in _LEAF_COLUMNS])
        batch = ordered.combine_chunks().to_batches()[0]
        return pa.Table.from_batches(
            [_link_neighbours(batch, window_size, min_matches)]
        )

    sketch_bytes = config.labels // _LABELS_PER_BYTE
    start = f"CAST((tree + 1) * {config.root_depth} div {_LABELS_PER_BYTE} AS INT) + 1"
    leaves = signatures.select(
        "doc_id", "sketch", posexplode("roots").alias("tree", "root")
    )
    leaves = leaves.withColumn(
        "path", expr(f"substring(sketch || sketch, {start}, {sketch_bytes})")
    )
    ordered = leaves.select(_LEAF_COLUMNS).orderBy(_LEAF_COLUMNS)
    scanned = scratch.save(ordered.mapInArrow(scan_partition, _SCAN_SCHEMA))

    boundary_rows = scanned.filter("other IS NULL").select(_LEAF_COLUMNS)
    boundary_edges = boundary_rows.groupBy(shiftright("root", 60)).applyInArrow(
        scan_boundaries, _SCAN_SCHEMA
    )
    return (
        scanned.filter("other IS NOT NULL").union(boundary_edges).drop("root", "path")
    )


def _link_neighbours(
    leaves: pa.RecordBatch, window_size: int, min_matches: float
) -> pa.RecordBatch:
    """Link each sorted leaf to the first leaf in its connected component of candidate pairs."""
    roots = leaves["root"].to_numpy()
    same_root = roots[1:] == roots[:-1]
    shares_root = np.append(same_root, False) | np.append(False, same_root)
    ids = leaves["doc_id"].to_numpy()[shares_root]
    paths = flatten_bytes(leaves["path"])[0].reshape(len(roots), -1)[shares_root]
    roots = roots[shares_root]

    # Not every pair under a dense root is compared, so chain all its leaves regardless of sketch.
    root_sizes = np.diff(np.flatnonzero(run_start_mask(roots)), append=len(roots))
    is_dense = np.repeat(root_sizes > window_size, root_sizes)
    chained = np.flatnonzero(is_dense & ~run_start_mask(roots))

    lefts = [chained - 1]
    rights = [chained]
    closeness = np.zeros(len(ids))
    for left, right in _iter_prefix_neighbours(roots, paths, window_size):
        diff_bits = paths[left] ^ paths[right]
        match_counts = np.bitwise_count(~(diff_bits | diff_bits >> 1) & 0b01010101).sum(
            axis=1
        )
        is_similar = match_counts >= min_matches
        lefts.append(left[is_similar])
        rights.append(right[is_similar])
        for endpoints in (lefts[-1], rights[-1]):
            closeness[endpoints] += match_counts[is_similar] / (
                paths.shape[1] * _LABELS_PER_BYTE
            )

    components = label_components(
        len(ids), np.concatenate(lefts), np.concatenate(rights)
    )
    linked = np.flatnonzero(is_dense | (closeness > 0))
    null_columns = {
        name: pa.nulls(len(linked), leaves[name].type) for name in ("root", "path")
    }
    edges = {
        "doc_id": ids[linked],
        "other": ids[components[linked]],
        "closeness": closeness[linked],
    }
    return pa.record_batch(null_columns | edges)


def _iter_prefix_neighbours(
    roots: np.ndarray, paths: np.ndarray, window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of sorted leaves that are adjacent or where one is in the other's region."""
    if len(roots) < 2:
        return
    diff_bits = np.unpackbits(paths[1:] ^ paths[:-1], axis=1)
    adjacent_lcp = (
        np.where(diff_bits.any(axis=1), diff_bits.argmax(axis=1), diff_bits.shape[1])
        // 2
    )
    adjacent_lcp[roots[1:] != roots[:-1]] = -1

    # Longest common prefix (LCP) of window_size + 1 leaves; a leaf's depth is its windows' maximum.
    window_lcp = sliding_window_view(
        np.pad(adjacent_lcp, window_size), window_size
    ).min(axis=1)
    depth = sliding_window_view(window_lcp, window_size + 1).max(axis=1).clip(min=0)

    pair_lcp = adjacent_lcp
    for gap in range(1, min(window_size + 1, len(roots))):
        min_depth = np.minimum(depth[:-gap], depth[gap:]) if gap > 1 else 0
        left = np.flatnonzero(pair_lcp >= min_depth)
        yield left, left + gap
        pair_lcp = np.minimum(pair_lcp[:-1], adjacent_lcp[gap:])
