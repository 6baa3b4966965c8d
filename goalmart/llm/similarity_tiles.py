"""Exact pairwise comparison of a neighbourhood's shingle bags in bounded-size tiles, without emitting the pairs.

This is the fallback stage of near-duplicate detection, for texts not resolved by a leader or a similarity bound.
Each tile returns only the edges needed to connect the clusters it finds similar.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmart.llm.arrays import lengths_to_offsets, parent_indices, ranges, mix64
from goalmart.llm.components import EDGE_SCHEMA, build_star_edges
from goalmart.llm.shingles import Bags, weighted_jaccard
from goalmart.llm.tables import LookupTable
from goalmart.operators.frames import gathered
from goalmart.scratch import Workspace

BLOCK_SHINGLES = 400_000
# Fixed overhead added to each bag's size, which limits a block to about a thousand bags even if they are tiny.
_BAG_COST = 300
_MOST_LISTED_PAIRS, _MATRIX_COLUMNS = 64, 2048


def pairwise_overlaps(left: Bags, right: Bags) -> np.ndarray:
    """Compute the multiset intersection size for every pair of left and right bags."""
    # Convert multisets to sets by treating each occurrence of a shingle as a distinct token.
    tokens = [
        mix64(
            np.repeat(bags.shingles, bags.weights)
            + ranges(0, bags.weights).view(np.uint64)
        )
        for bags in (left, right)
    ]
    vocabulary, codes = np.unique(np.concatenate(tokens), return_inverse=True)
    left_codes, right_codes = np.split(codes, [len(tokens[0])])
    left_bag_ids = parent_indices(left.sizes)
    right_bag_ids = parent_indices(right.sizes)
    right_counts = np.bincount(right_codes, minlength=len(vocabulary))
    is_frequent = (
        np.bincount(left_codes, minlength=len(vocabulary)) * right_counts
        > _MOST_LISTED_PAIRS
    )
    shape = len(left.offsets) - 1, len(right.offsets) - 1

    # Count rare tokens with an inverted index and frequent tokens with matrix multiplication.
    match_counts = np.where(is_frequent, 0, right_counts)[left_codes]
    matched_bag_ids = right_bag_ids[np.argsort(right_codes)][
        ranges(lengths_to_offsets(right_counts)[left_codes], match_counts)
    ]
    flat_indices = np.repeat(left_bag_ids * shape[1], match_counts) + matched_bag_ids
    overlaps = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)
    columns = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    for start in range(0, is_frequent.sum(), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, is_frequent.sum() - start)
        left_matrix = _incidence_matrix(
            left_bag_ids, columns[left_codes] - start, (shape[0], width)
        )
        right_matrix = _incidence_matrix(
            right_bag_ids, columns[right_codes] - start, (shape[1], width)
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def find_similarity_edges(
    members: DataFrame,
    threshold: float,
    scratch: Workspace,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return edges between clusters with similar `members` (columns: `neighbourhood`, `node`, `class`, `size`, `bag`).

    Each neighbourhood is split into blocks, and each pair of blocks is a tile. The largest cluster gets dedicated
    blocks that are not compared with each other, so a huge cluster with a few candidate neighbours takes linear time.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sides = [
            tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
        ]
        left, right = (Bags.from_arrow(side["bag"].combine_chunks()) for side in sides)
        matches = np.nonzero(
            weighted_jaccard(
                pairwise_overlaps(left, right), left.sizes[:, None], right.sizes
            )
            >= threshold
        )
        endpoints = (
            side["class"].to_numpy()[indices]
            for side, indices in zip(sides, matches, strict=True)
        )
        return pa.table(build_star_edges(*endpoints))

    cluster_costs = members.groupBy("neighbourhood", "class").agg(
        F.sum(F.col("size") + _BAG_COST).alias("cost")
    )
    layouts = (
        gathered(cluster_costs)
        .groupBy("neighbourhood")
        .agg(
            F.max(F.struct("cost", "class"))["class"].alias("main_class"),
            F.ceil(F.max("cost") / block_shingles).alias("main_blocks"),
            F.ceil((F.sum("cost") - F.max("cost")) / block_shingles).alias(
                "other_blocks"
            ),
        )
    )
    with_layout = LookupTable(
        layouts.where("other_blocks > 0"), ["neighbourhood"], "tile-layouts", scratch
    ).join(members)
    is_main = F.col("class") == F.col("main_class")
    node_hash = F.xxhash64("node")
    block = F.when(is_main, -1 - F.pmod(node_hash, "main_blocks")).otherwise(
        F.pmod(node_hash, "other_blocks")
    )
    paired_blocks = F.sequence(
        F.when(is_main, 0).otherwise(-F.col("main_blocks")), F.col("other_blocks") - 1
    )
    tiles = with_layout.select(
        "class",
        "bag",
        block.alias("block"),
        F.explode(paired_blocks).alias("partner"),
        "neighbourhood",
    )
    tiles = tiles.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return tiles.groupBy("neighbourhood", "low", "high").applyInArrow(
        find_tile_edges, EDGE_SCHEMA
    )
