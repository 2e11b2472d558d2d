"""Near-duplicate detection: MinHash LSH forest candidates, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are deduplicated, so each copy only costs one row.
2. Candidate edges from the forest connect the remaining documents into *clusters* (the ``family``
   column). A cluster is broader than a group of near duplicates, since candidates only need to be
   roughly similar or share an oversized root bucket.
3. Exact similarities are computed within each cluster. A large cluster is split into blocks that
   share one central *pivot*. Documents connected to the pivot are marked ``settled``; the rest are
   compared with every block, unless they have too many unique shingles to reach the threshold.
   Tasks emit only which groups they merged, never the matching pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from flockmart.functions.columns import alias_columns
from flockmart.llm.arrays import list_array, label_components, struct_array
from flockmart.llm.frames import (
    deduplicate_by_id,
    split_by_bloom_filter,
    with_struct_fields,
)
from flockmart.llm.lsh_forest import (
    ForestConfig,
    find_candidate_edges,
    compute_signatures,
)
from flockmart.llm.shingles import compute_intersection_sizes, build_shingle_sets
from flockmart.llm.texts import apply_text_udf
from flockmart.operators.graph import connected_components
from flockmart.operators.joins import lookup_join, get_shuffle_partitions
from flockmart.scratch import Scratch, checkpoint

# Target upper limits on the documents and bytes per block, which bound a task's memory.
MAX_BLOCK_DOCS = 768
MAX_BLOCK_BYTES = 4 << 20

# Smaller clusters are also split into a few blocks of this size to increase parallelism.
MIN_BLOCK_DOCS = 64
_SPREAD_BLOCKS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: the shingle size in ``words`` and the Jaccard threshold in ``percent``."""

    words: int = 5
    percent: int = 75

    def groups(self, texts: pa.ChunkedArray) -> np.ndarray:
        """Label each text in a block with the first index in its connected component of matches."""
        intersection = compute_intersection_sizes(
            *build_shingle_sets(texts.combine_chunks(), self.words)
        )
        union = (
            intersection.diagonal()[:, None] + intersection.diagonal() - intersection
        )
        return label_components(
            len(texts), *np.nonzero(100 * intersection >= self.percent * union)
        )


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Every match is verified exactly. The forest misses about one in 100,000 pairs at the default
    threshold, and far fewer above it. Texts are compared in full, without truncation.

    A null or wordless text has no shingles and matches nothing. A row with a null id is excluded
    from matching: it is kept and has a null component. Rows with a duplicate id are all returned;
    if their texts differ, only one is searched for near duplicates. Other columns are ignored,
    and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    with Scratch(docs.sparkSession) as scratch:
        signatures = scratch.save(
            with_struct_fields(texts, _signature_column(similarity, forest)).drop(
                "text"
            )
        )
        is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        first_doc = F.min(struct("doc_id", "sketch", "roots")).alias("first")
        distinct_docs = signatures.filter(is_eligible).groupBy("digest").agg(first_doc)
        distinct_docs = scratch.save(distinct_docs.select("digest", "first.*"))

        candidates = find_candidate_edges(
            distinct_docs, similarity.percent / 100, forest, scratch
        )
        members = _get_cluster_members(texts, candidates, scratch)
        components = _find_exact_components(members, similarity, scratch)

        component_by_digest = distinct_docs.join(components, "doc_id", "left").select(
            "digest", coalesce("component_id", "doc_id").alias("component_id")
        )
        doc_digests = signatures.select("doc_id", "n_shingles", "digest")
        eligible_docs = lookup_join(
            doc_digests.filter(is_eligible),
            component_by_digest,
            "digest",
            spread_by="doc_id",
        )
        excluded_docs = doc_digests.filter(~is_eligible).withColumn(
            "component_id", col("doc_id")
        )
        is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
        result = eligible_docs.unionByName(excluded_docs).select(
            "doc_id", "n_shingles", "component_id", is_kept
        )
        return checkpoint(result)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component, keeping all rows with a null id."""
    components = near_duplicates(docs, similarity, forest)
    id_stats = components.groupBy("doc_id").agg(
        *alias_columns(kept="bool_or(kept)", rows="count(*)")
    )
    duplicate_ids = checkpoint(id_stats.filter("NOT kept OR rows > 1"))
    possible_duplicates, unique_docs = split_by_bloom_filter(docs, duplicate_ids)
    remaining = possible_duplicates.join(
        duplicate_ids.filter("NOT kept"), "doc_id", "left_anti"
    )
    return unique_docs.unionByName(deduplicate_by_id(remaining, xxhash64("text")))


def _signature_column(similarity: SimilarityConfig, forest: ForestConfig) -> Column:
    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, similarity.words)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(hashes, offsets[1:-1])
        ]
        sizes = np.diff(offsets)
        return struct_array(
            n_shingles=sizes,
            digest=digests,
            **compute_signatures(hashes, offsets, forest),
        )

    schema = "n_shingles long, digest binary, roots array<long>, sketch binary"
    return apply_text_udf(compute_batch_signatures, "text", schema, slice_bytes=1 << 20)


def _find_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    def label_nodes(edges: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [edges["node"], edges["other"]], return_inverse=True
        )
        return pa.table(
            {
                "node": nodes,
                "component": nodes[label_components(len(nodes), *endpoints)],
            }
        )

    def finish_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        single_group = remaining_edges.coalesce(1).groupBy()
        return single_group.applyInArrow(label_nodes, "node long, component long")

    return connected_components(links, scratch, finish_in_single_task)


def _get_cluster_members(
    texts: DataFrame, candidates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the documents with a candidate edge, with their ``family``, ``closeness`` and text.

    Each document is assigned to the smallest ``head`` that the LSH trees link it to. Heads only
    need merging where the trees disagree, so most clusters skip the connected components search.
    """
    aggregations = alias_columns(
        heads="collect_set(other)", head="min(other)", closeness="sum(closeness)"
    )
    members = scratch.save(candidates.groupBy("doc_id").agg(*aggregations))
    merged_heads = _find_components(
        members.select("head", explode("heads")), scratch
    ).toDF("head", "merged")
    clusters = lookup_join(
        members, merged_heads, "head", "left", spread_by="doc_id"
    ).select("doc_id", "closeness", coalesce("merged", "head").alias("family"))
    candidate_texts, _ = split_by_bloom_filter(texts, members)
    return scratch.save(
        deduplicate_by_id(candidate_texts, xxhash64("text")).join(clusters, "doc_id")
    )


def _required_block_count(condition: str) -> Column:
    """Return the number of blocks needed for the cluster members that satisfy ``condition``."""
    n_docs = expr(f"count_if({condition})")
    n_bytes = expr(f"sum(if({condition}, octet_length(text), 0))")
    parallelism = least(n_docs / MIN_BLOCK_DOCS, lit(_SPREAD_BLOCKS))
    return ceil(
        greatest(n_docs / MAX_BLOCK_DOCS, n_bytes / MAX_BLOCK_BYTES, parallelism)
    )


def _apply_per_tile(
    rows: DataFrame, tile_keys: list[str], compare: Callable, schema: str
) -> DataFrame:
    # Comparison is expensive relative to its input size, so the partitions must not be coalesced.
    repartitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *tile_keys
    )
    return repartitioned.groupBy(tile_keys).applyInArrow(compare, schema)


def _find_exact_components(
    members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``doc_id`` and ``component_id`` of every cluster member, by exact similarity."""

    def group_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        doc_ids = block["doc_id"].to_numpy()
        group_ids = doc_ids[similarity.groups(block["text"])]
        in_pivot_group = np.isin(
            group_ids, group_ids[doc_ids == block["pivot"][0].as_py()]
        )
        block = block.select(["doc_id", "pivot", "block"])
        return block.append_column("group", [group_ids]).append_column(
            "settled", [in_pivot_group]
        )

    aggregations = alias_columns(
        blocks=_required_block_count("true"),
        pivot="max(struct(closeness, doc_id)).doc_id",
    )
    large_clusters = scratch.save(
        members.groupBy("family").agg(*aggregations).filter("blocks > 1")
    )
    hashed_block = "array(pmod(xxhash64(doc_id), coalesce(blocks, 1)))"
    block_members = lookup_join(
        members, large_clusters, "family", "left", spread_by="doc_id"
    ).withColumn(
        "block",
        expr(f"explode(if(doc_id = pivot, sequence(0, blocks - 1), {hashed_block}))"),
    )
    schema = "doc_id long, pivot long, block long, group long, settled boolean"
    block_groups = scratch.save(
        _apply_per_tile(block_members, ["family", "block"], group_block, schema)
    )

    groups = block_groups.filter("block = 0 OR doc_id <> pivot")
    large_cluster_members = members.join(groups.filter("pivot IS NOT NULL"), "doc_id")
    pivot_links = block_groups.filter("doc_id = pivot").select("pivot", "group")
    candidates = _prune_candidates(
        scratch.save(large_cluster_members), similarity, scratch
    )
    links = pivot_links.union(_links_of_unsettled(candidates, similarity, scratch))

    components = scratch.save(_find_components(links, scratch))
    min_ids = components.groupBy("component").agg(*alias_columns(smallest="min(node)"))
    components = lookup_join(components, min_ids, "component", spread_by="node")
    relabelled = groups.join(
        components.select(*alias_columns(group="node"), "smallest"), "group", "left"
    )
    return relabelled.select(
        "doc_id", coalesce("smallest", "group").alias("component_id")
    )


def _prune_candidates(
    members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Drop members with too many unique shingles to reach the similarity threshold.

    Shingles found in only one member add to every union but to no intersection. A pair can only
    match if the sum of their unique-to-shared shingle ratios is small enough. This avoids comparing
    pages that fill the same template with different words, however many there are.
    """

    def compute_shingle_hashes(texts: pa.Array) -> pa.Array:
        hashes, offsets = build_shingle_sets(texts, similarity.words)
        return struct_array(
            size=np.diff(offsets), hashes=list_array(hashes.view(np.int64), offsets)
        )

    shingle_sets = with_struct_fields(
        members,
        apply_text_udf(compute_shingle_hashes, "text", "size long, hashes array<long>"),
    )
    doc_shingles = shingle_sets.select(
        "doc_id", "size", explode("hashes").alias("shingle")
    )
    doc_columns = alias_columns(doc_id="min(doc_id)", size="min(size)")
    shingle_counts = doc_shingles.groupBy("shingle").agg(
        count("*").alias("n"), *doc_columns
    )
    unique_ratio = alias_columns(ratio="count(*) / greatest(min(size) - count(*), 1)")
    ratios = shingle_counts.filter("n = 1").groupBy("doc_id").agg(*unique_ratio)
    with_ratio = scratch.save(
        members.join(ratios, "doc_id", "left").fillna({"ratio": 0.0})
    )

    min_ratios = scratch.save(
        with_ratio.groupBy("family").agg(*alias_columns(lowest="min(ratio)"))
    )
    max_ratio_sum = 100 / similarity.percent - 1 + 1e-9
    with_min_ratio = lookup_join(with_ratio, min_ratios, "family", spread_by="doc_id")
    return with_min_ratio.filter(col("ratio") + col("lowest") <= max_ratio_sum)


def _links_of_unsettled(
    members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Find links between groups by comparing each block of unsettled members with all blocks."""

    def find_group_links(tile: pa.Table) -> pa.Table:
        group_ids = tile["group"].to_numpy()
        links = np.unique(
            [group_ids, group_ids[similarity.groups(tile["text"])]], axis=1
        )
        left, right = links[:, links[0] != links[1]]
        return pa.table({"left": left, "right": right})

    aggregations = alias_columns(
        open=_required_block_count("NOT settled"),
        closed=_required_block_count("settled"),
    )
    block_counts = scratch.save(
        members.groupBy("family").agg(*aggregations).filter("open > 0")
    )

    # Unsettled blocks are numbered first and pair with every block; two settled blocks never pair.
    block_id = expr(
        "if(settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open))"
    )
    other_block_id = expr("explode(sequence(0, if(settled, open, open + closed) - 1))")
    block_pairs = lookup_join(
        members, block_counts, "family", spread_by="doc_id"
    ).withColumn("met", other_block_id)
    tile_keys = alias_columns(
        low=least(block_id, "met"), high=greatest(block_id, "met")
    )
    # A tile also compares within its two blocks, so only a single-block cluster needs a self-pair.
    is_needed = (block_id != col("met")) | expr("open + closed = 1")
    tiles = block_pairs.filter(is_needed).select("family", *tile_keys, "group", "text")
    return _apply_per_tile(
        tiles, ["family", "low", "high"], find_group_links, "left long, right long"
    )
