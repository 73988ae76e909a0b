"""Exact Jaccard verification within the candidate neighbourhoods found by the similarity search.

Each text is shuffled once per tile instead of once per candidate pair, and every pair is evaluated
exactly once, so links can be counted without being materialized. A large neighbourhood is split
into blocks, and each pair of blocks forms a bounded-size tile that is processed by a single task.

Most of a large near-duplicate cluster needs no tiling. Its *core* consists of the sets so similar
to a pivot that the triangle inequality guarantees they are pairwise linked; they are compared only
with non-core sets.

Prefix filtering (Xiao et al., 2008) sends a set only to the tiles where it could have a link: under
any fixed shingle ordering, the prefixes of two linked sets overlap, so no links are lost. A set in
a long chain is then compared only with its neighbours' blocks. The pivot's shingles are ordered
last, so blocks whose sets share only a template are not compared with each other.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skerry.llm.batches import key_slices, rebatch_by_key
from skerry.llm.similarity.components import local_roots
from skerry.llm.similarity.shingles import shingle_set
from skerry.operators.joins import attach
from skerry.runtime import ScratchSpace, task_count

BLOCK_SETS, BLOCK_SHINGLES = 256, 500_000
MATRIX_CELLS = 1 << 22
LINKS_SCHEMA = "node BIGINT, other BIGINT, links BIGINT"


def pairwise_jaccard(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the pairwise Jaccard similarity matrix, with zeros on the diagonal.

    Intersection sizes come from multiplying the incidence matrix of sets and shared shingles by its transpose.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_idx, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    row_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared[shingle_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
    num_shared = int(is_shared.sum())
    width = MATRIX_CELLS // len(sets)
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, num_shared, width):
        in_slice = (col_idx >= start) & (col_idx < start + width)
        incidence = np.zeros((len(sets), min(width, num_shared - start)), np.float32)
        incidence[row_idx[in_slice], col_idx[in_slice] - start] = 1
        overlaps += incidence @ incidence.T
    np.fill_diagonal(overlaps, 0)
    return overlaps / (sizes[:, None] + sizes - overlaps)


def _verify(
    batches: Iterable[pa.RecordBatch], words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        node, block, copies = (
            batch[name].to_numpy() for name in ("node", "block", "copies")
        )
        is_diagonal = np.asarray(batch["is_diagonal"])
        other = node.copy()
        links = np.zeros(len(batch), np.int64)
        for tile in key_slices(batch["tile"].to_numpy()):
            similarity = pairwise_jaccard(
                [shingle_set(text.as_py(), words) for text in batch["text"][tile]]
            )
            adjacency = (similarity >= threshold) & (
                is_diagonal[tile] | (block[tile, None] != block[tile])
            )
            other[tile] = node[tile][
                local_roots(len(adjacency), *np.nonzero(np.tril(adjacency)))
            ]
            links[tile] = adjacency @ copies[tile]
        yield pa.record_batch({"node": node, "other": other, "links": links}).filter(
            links > 0
        )


def _block_count(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the sets matching `condition`."""
    return F.ceil(
        F.greatest(
            F.count_if(condition) / BLOCK_SETS,
            F.sum(F.when(condition, F.col("size"))) / BLOCK_SHINGLES,
        )
    )


def compare_to_pivot(
    shingles: np.ndarray, pivot: np.ndarray, threshold: float
) -> tuple[float, np.ndarray]:
    """Return a set's Jaccard similarity to the pivot, and a prefix long enough to overlap any linked set."""
    in_pivot = np.isin(shingles, pivot, assume_unique=True)
    ordered = np.append(shingles[~in_pivot], shingles[in_pivot])
    overlap = np.count_nonzero(in_pivot)
    prefix = ordered[: len(shingles) - int(threshold * len(shingles)) + 1]
    return overlap / (len(shingles) + len(pivot) - overlap), prefix.astype(np.int64)


def _with_pivot(
    members: DataFrame, words: int, threshold: float, core_similarity: float
) -> DataFrame:
    """Add the `pivot` (the neighbourhood's most duplicated set), `in_core` and `prefix` columns."""

    @F.arrow_udf("similarity DOUBLE, prefix ARRAY<BIGINT>")
    def compare_to_pivot_udf(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        cached_shingle_set = functools.lru_cache(16)(
            lambda text: shingle_set(text, words)
        )
        pairs = (
            [cached_shingle_set(value.as_py()) for value in pair]
            for pair in zip(texts, pivots)
        )
        columns = zip(*(compare_to_pivot(*pair, threshold) for pair in pairs))
        return pa.StructArray.from_arrays(
            [pa.array(values) for values in columns], ["similarity", "prefix"]
        )

    pivot = F.max_by(F.struct("node", "text"), F.struct("copies", "node")).alias(
        "pivot"
    )
    joined = attach(
        members,
        members.groupBy("neighbourhood").agg(pivot),
        ["neighbourhood"],
        reread=True,
    )
    return joined.withColumn(
        "compared", compare_to_pivot_udf("text", "pivot.text")
    ).select(
        *members.columns,
        F.col("pivot.node").alias("pivot"),
        (F.col("compared.similarity") > core_similarity).alias("in_core"),
        "compared.prefix",
    )


def _find_candidate_blocks(
    members: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return a (`node`, `partner`) row for every other block in which a node could have a link.

    The smaller of two linked sets has a tighter prefix bound, so a shared shingle must appear early in
    its prefix (`is_early`). Blocks are joined first so that each shingle counts once per block,
    regardless of how many sets contain it.
    """
    join_keys = ["neighbourhood", "shingle"]
    size = F.col("size")
    in_core = F.col("in_core")
    is_early = F.col("is_early")
    shingles = F.posexplode("prefix").alias("place", "shingle")
    prefixes = members.select("neighbourhood", "node", "block", in_core, size, shingles)
    any_early = F.bool_or(
        F.col("place") <= size - F.floor(2 * threshold / (1 + threshold) * size)
    )
    inverted_index = scratch.table(
        prefixes.groupBy(*join_keys, "block", in_core).agg(any_early.alias("is_early"))
    )
    partners = inverted_index.select(
        *join_keys, F.col("block").alias("partner"), (~in_core).alias("is_outer")
    )
    outer_pairs = inverted_index.filter(is_early & ~in_core).join(partners, join_keys)
    core_pairs = inverted_index.filter(is_early & in_core).join(
        partners.filter("is_outer"), join_keys
    )
    both_directions = F.stack(F.lit(2), "block", "partner", "partner", "block").alias(
        "block", "partner"
    )
    block_pairs = (
        outer_pairs.union(core_pairs)
        .filter("block != partner")
        .select(*join_keys, both_directions)
        .distinct()
    )
    return (
        prefixes.join(block_pairs, [*join_keys, "block"])
        .select("node", "partner")
        .distinct()
    )


def _assign_tiles(members: DataFrame, block: Column, partner: Column) -> DataFrame:
    """Assign each row to the tile for the unordered block pair (`block`, `partner`)."""
    return members.select(
        F.xxhash64(
            "neighbourhood", F.least(block, partner), F.greatest(block, partner)
        ).alias("tile"),
        (block == partner).alias("is_diagonal"),
        "node",
        block.alias("block"),
        "copies",
        "text",
    )


def verify_links(
    members: DataFrame,
    words: int,
    threshold: float,
    core_similarity: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Verify the candidates in each neighbourhood and return their links as `LINKS_SCHEMA` rows.

    `members` must be a materialized table of (`neighbourhood`, `node`, `size`, `copies`, binary `text`).
    Each output row holds a partial count (`links`) of the documents linked to `node`, and an `other`
    node in the same connected component. Sets with pivot similarity above `core_similarity` are
    assumed to be pairwise linked. Link counts are exact if `core_similarity` is at least
    (1 + threshold) / 2; connectivity is exact if it is at least `threshold`.
    """
    in_core = F.col("in_core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    size_flags = members.groupBy("neighbourhood").agg(
        (_block_count(F.lit(True)) > 1).alias("is_large")
    )
    flagged = attach(
        members, size_flags.filter("is_large"), ["neighbourhood"], "left", reread=True
    )
    large = scratch.table(
        _with_pivot(flagged.filter("is_large"), words, threshold, core_similarity)
    )
    block_counts = large.groupBy("neighbourhood").agg(
        _block_count(~in_core).alias("outer_blocks"),
        _block_count(in_core).alias("core_blocks"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
    )
    node_hash = F.xxhash64("node")
    block = F.col("block")
    block_id = F.when(in_core, outer_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, outer_blocks)
    )
    large = attach(large, block_counts, ["neighbourhood"], reread=True).withColumn(
        "block", block_id
    )
    cross_block_candidates = large.join(
        _find_candidate_blocks(large.filter(outer_blocks > 0), threshold, scratch),
        "node",
    )
    tiles = (
        _assign_tiles(flagged.filter(F.col("is_large").isNull()), F.lit(0), F.lit(0))
        .union(_assign_tiles(large.filter(~in_core), block, block))
        .union(_assign_tiles(cross_block_candidates, block, F.col("partner")))
    )
    partitioned = tiles.repartition(
        task_count(members.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")
    core_links = large.filter(in_core).select(
        "node", "pivot", F.col("core_copies") - F.col("copies")
    )
    return partitioned.mapInArrow(
        lambda batches: _verify(batches, words, threshold), LINKS_SCHEMA
    ).union(core_links)
