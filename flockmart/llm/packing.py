"""Vector best-fit packing of token pieces into training sequences.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths. Pieces are placed in decreasing order of length, each into the best-fitting
open sequence that has enough remaining capacity in all three dimensions.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.scratch import checkpoint


@dataclass(frozen=True)
class PackingLimits:
    """Sequence capacities and the heuristic that selects a sequence for each piece.

    Attributes:
        tokens: The length of a sequence.
        documents: The maximum number of pieces in a sequence.
        attention_share: The maximum attention cost, as a fraction of that of one full-length piece.
        weights: The weights of tokens, documents and attention cost in the heuristic.
        rule: ``norm`` minimizes the weighted norm of the capacity left after placement; ``dot``
            maximizes the weighted dot product of the remaining capacity and the piece's demand.
    """

    tokens: int = 2048
    documents: int = 128
    attention_share: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention_share) <= 0:
            raise ValueError("every capacity must be positive")
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule: {self.rule}")


def pack_pieces(
    pieces: DataFrame, limits: PackingLimits = PackingLimits(), *, pool_size: int = 4096
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Pieces are hash-partitioned into pools of about ``pool_size``, regardless of their ids, and each
    pool is packed by one task. Full-length pieces already fill a sequence and skip the shuffle.

    Only ``length`` is read, and null counts as 0. Existing ``sequence_id`` and ``offset`` columns
    are replaced; all others pass through. Duplicate rows are each packed, a piece that exceeds a
    limit by itself gets its own sequence, and ties go to the sequence opened first. Empty input
    produces empty output.
    """
    # Every piece starts in its own sequence; a packed sequence keeps its first piece's id.
    initial_columns = alias_columns(
        row=struct("*"),
        length="CAST(coalesce(length, 0) AS BIGINT)",
        sequence_id=monotonically_increasing_id(),
        offset="0L",
    )
    unpacked = checkpoint(pieces.drop("sequence_id", "offset").select(initial_columns))
    is_short = col("length") < limits.tokens
    n_pools = max(math.ceil(unpacked.filter(is_short).count() / pool_size), 1)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("sequence_id", "ascending")])
        first_piece_indices, offsets = pack_best_fit(pool["length"].to_numpy(), limits)
        assignments = pool["sequence_id"].take(first_piece_indices), offsets
        return pa.table([pool["row"], pool["length"], *assignments], pool.column_names)

    pools = unpacked.filter(is_short).groupBy(pmod(xxhash64("sequence_id"), n_pools))
    packed = pools.applyInArrow(pack_pool, unpacked.schema).union(
        unpacked.filter(~is_short)
    )
    return packed.select("row.*", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (before, next) -> concat(before, next))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            *alias_columns(
                ids=concatenated_ids, doc_ids="pieces.doc_id", lengths="pieces.length"
            ),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, limits: PackingLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order using best fit.

    Returns, for each piece, the index of the first piece in its sequence and its own token offset.
    """
    max_attention_cost = limits.attention_share * limits.tokens**2
    capacity = np.array([limits.tokens, limits.documents, max_attention_cost])
    weights = np.array(limits.weights) / capacity**2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]
    )
    remaining = np.repeat(capacity[:, None], len(lengths), axis=1).astype(float)
    first_piece_by_sequence: list[int] = []
    first_piece_indices, offsets = np.empty((2, len(lengths)), np.int64)

    for piece_index, demand in enumerate(demands):
        feasible = np.flatnonzero(
            remaining[0, : len(first_piece_by_sequence)] >= demand[0]
        )
        feasible = feasible[
            (remaining[1, feasible] >= demand[1])
            & (remaining[2, feasible] >= demand[2])
        ]
        if not len(feasible):
            chosen = len(first_piece_by_sequence)
            first_piece_by_sequence.append(piece_index)
        elif limits.rule == "norm":
            chosen = feasible[
                (
                    weights @ np.square(remaining.take(feasible, 1) - demand[:, None])
                ).argmin()
            ]
        else:
            chosen = feasible[
                ((weights * demand) @ remaining.take(feasible, 1)).argmax()
            ]
        first_piece_indices[piece_index], offsets[piece_index] = (
            first_piece_by_sequence[chosen],
            limits.tokens - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand
    return first_piece_indices, offsets
