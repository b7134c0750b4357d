"""Exact connected components of similar sets within cells of any size, without enumerating all pairs in a cell.

Each task compares the sets in a tile of bounded size and emits only enough edges to connect them. A small cell is a
single tile. A large cell is hash-partitioned into small slices, with its most central set replicated to each; this
connects a large cluster of near-duplicates in linear time. Only the sets still outside the centre's component are then
compared with the whole cell, block by block, at a cost proportional to their count times the cell size.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.batches import Batches, find_run_bounds, align_batches_to_groups
from tallymart.llm.components import find_roots, find_local_roots, with_roots
from tallymart.llm.runtime import Workspace

SETS_PER_BLOCK = 128
# Blocks in a large cell grow by up to this factor, so each set is replicated to fewer tiles.
BLOCK_GROWTH = 8
SHINGLES_PER_BLOCK = 500_000
SLICES_PER_BLOCK = 4
SHINGLES_PER_PRODUCT = 8192


def connect_cells(
    cells: DataFrame,
    sets: DataFrame,
    threshold: float,
    ws: Workspace,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return the component roots (node, root) of the graph that links similar sets within each cell.

    `cells` has columns (cell, node, votes) and `sets` has (node, n_shingles, shingles). The member with the most
    votes is used as the cell's centre. This choice affects performance only, never the result.
    """
    count = F.count("*")
    growth_factor = F.least(
        F.greatest(F.sqrt(count / (BLOCK_GROWTH * sets_per_block)), F.lit(1)),
        F.lit(BLOCK_GROWTH),
    )
    n_blocks = F.ceil(
        F.greatest(
            count / (growth_factor * sets_per_block),
            F.sum("n_shingles") / SHINGLES_PER_BLOCK,
        )
    )
    member_sizes = cells.join(sets.select("node", "n_shingles"), "node")
    cell_layouts = member_sizes.groupBy("cell").agg(
        n_blocks.alias("blocks"), F.max_by("node", "votes").alias("centre")
    )
    members = ws.save(member_sizes.join(ws.save(cell_layouts), "cell"))

    sliced = members.withColumn("slices", 1 + (F.col("blocks") - 1) * SLICES_PER_BLOCK)
    slice_ids = F.when(
        F.col("node") == F.col("centre"), _all_buckets("slices")
    ).otherwise(F.array(_node_bucket("slices")))
    tiles = sliced.select("cell", "node", F.explode(slice_ids).alias("slice"))
    roots = find_roots(_compare_tiles(tiles, sets, threshold), ws)

    large_cell_members = with_roots(members.where("blocks > 1"), roots)
    centre_roots = large_cell_members.where("node = centre").select(
        "cell", F.col("root").alias("centre_root")
    )
    unconnected = ws.save(
        large_cell_members.join(centre_roots, "cell").where("root != centre_root")
    )
    if unconnected.isEmpty():
        return roots

    query_block_counts = ws.save(
        unconnected.groupBy("cell").agg(n_blocks.alias("parties"))
    )
    queries = unconnected.join(query_block_counts, "cell").select(
        "cell",
        "node",
        _node_bucket("parties").alias("party"),
        F.explode(_all_buckets("blocks")).alias("block"),
    )
    candidates = members.join(query_block_counts, "cell").select(
        "cell",
        "node",
        F.explode(_all_buckets("parties")).alias("party"),
        _node_bucket("blocks").alias("block"),
    )
    edges = _compare_tiles(queries.unionByName(candidates), sets, threshold)
    return find_roots(edges.unionByName(roots.withColumnRenamed("root", "other")), ws)


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    elements = np.concatenate(sets)
    order = elements.argsort()
    frequencies = np.diff(find_run_bounds(elements[order]))
    set_ids = set_ids[order[np.repeat(frequencies > 1, frequencies)]]
    frequencies = frequencies[frequencies > 1]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    offset = 0
    for start in range(0, len(frequencies), SHINGLES_PER_PRODUCT):
        counts = frequencies[start : start + SHINGLES_PER_PRODUCT]
        element_ids = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(counts), len(sets)), np.float32)
        incidence[element_ids, set_ids[offset : offset + len(element_ids)]] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
        offset += len(element_ids)
    return intersections


def _node_bucket(n_buckets_column: str) -> Column:
    return F.pmod(F.xxhash64("node"), n_buckets_column)


def _all_buckets(n_buckets_column: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n_buckets_column) - 1)


def _compare_tiles(tiles: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges (node, other) connecting the similar sets in each tile. All columns but `node` form the tile key."""
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)

    def compare_sets(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "tile"):
            roots = np.arange(len(batch))
            for start, end in pairwise(find_run_bounds(batch["tile"].to_numpy())):
                members = [
                    np.frombuffer(shingles.as_buffer(), np.uint64)
                    for shingles in batch["shingles"][start:end]
                ]
                sizes = np.array([len(shingles) for shingles in members])
                intersections = compute_intersection_sizes(members)
                is_similar = (
                    min_jaccard.denominator * intersections
                    >= min_jaccard.numerator * (sizes + sizes[:, None] - intersections)
                )
                roots[start:end] = start + find_local_roots(
                    len(members), *np.nonzero(np.triu(is_similar, 1))
                )
            non_roots = np.flatnonzero(roots != np.arange(len(batch)))
            yield pa.record_batch(
                {
                    "node": batch["node"].take(non_roots),
                    "other": batch["node"].take(roots[non_roots]),
                }
            )

    keyed = tiles.select("node", F.xxhash64(*tiles.drop("node").columns).alias("tile"))
    tile_sets = keyed.join(sets.select("node", "shingles"), "node").repartition("tile")
    # Node order determines which edges represent a component, so sort by node to keep task retries deterministic.
    return tile_sets.sortWithinPartitions("tile", "node").mapInArrow(
        compare_sets, "node long, other long"
    )
