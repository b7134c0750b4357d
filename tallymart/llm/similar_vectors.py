"""Group near-duplicate embeddings using multi-pass, sorted random-projection LSH (Charikar, 2002).

In each pass, a vector's code has one bit per random hyperplane, indicating which side it lies on. Sorting by code puts
similar vectors close together, so each is compared with a sliding window of preceding vectors. If more vectors share a
code prefix than fit in the window, the window expands to cover all of them, so dense clusters lose no links.

The sorted order is split into blocks. A task holds one block in memory at a time and streams the later vectors whose
windows overlap it. A pair is counted only in the first pass that compares it, so link counts can be summed across
passes without materializing and deduplicating the pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.batches import Batches, find_run_bounds
from tallymart.llm.components import find_roots, find_local_roots, with_component_ids
from tallymart.llm.runtime import Workspace, workspace

CODE_BITS = 48
WINDOWS_PER_BLOCK = 4
PASSES_PER_SHUFFLE = 8
QUERIES_PER_PRODUCT = 512
# monotonically_increasing_id() stores the row number within a partition in these low bits, and the partition id above.
ROW_NUMBER_BITS = 33


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    window: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Group vectors (vec_id, embedding) by similarity, returning vec_id, n_links, component_id and kept for each.

    Two vectors are linked if their cosine similarity, in double precision, is at least `threshold`. There are no false
    positives, and enough passes are run to find a pair exactly at the threshold with probability `recall`. `n_links`
    counts the other directly linked rows, `component_id` is the smallest id in the connected component, and the row
    with that id is marked `kept`.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, and neither are pairs
    of different dimensions. Identical vectors are deduplicated for the search, but each counts as a link. Every input
    row produces one output row, and sharing an id does not link rows. A null id is kept only if its group has no
    non-null id. Empty input produces an empty result. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    fingerprint = F.struct(
        F.xxhash64("embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding").alias("low"),
    )
    fingerprinted = vectors.select(
        "vec_id", "embedding", F.when(is_valid, fingerprint).alias("fingerprint")
    )

    with workspace(vectors.sparkSession, "similar-vectors") as ws:
        by_fingerprint = fingerprinted.where("fingerprint is not null").groupBy(
            "fingerprint"
        )
        deduplicated = by_fingerprint.agg(
            F.first("embedding").alias("embedding"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        distinct_vectors = ws.save(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )

        n_vectors = max(distinct_vectors.count(), 1)
        prefix_bits = min(((n_vectors - 1) // window).bit_length(), CODE_BITS)
        n_passes = passes_for_recall(threshold, prefix_bits, recall)
        ranked = _rank_codes(
            ws.save(_compute_lsh_codes(distinct_vectors, n_passes, seed)), n_vectors, ws
        )
        windows = _assign_window_blocks(ranked, prefix_bits, window, ws)
        windowed_vectors = ws.save(
            windows.join(distinct_vectors.select("node", "copies", "embedding"), "node")
        )
        edges = reduce(
            DataFrame.unionByName,
            [
                ws.save(_compare_candidates(windowed_vectors, pass_ids, threshold))
                for pass_ids in batched(range(n_passes), PASSES_PER_SHUFFLE)
            ],
        )

        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        roots = find_roots(edges, ws)
        labels = with_component_ids(distinct_vectors.drop("embedding"), roots, ws).join(
            link_counts, "node", "left"
        )
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        component_id = F.coalesce("component_id", "vec_id")
        is_representative = F.col("vec_id").eqNullSafe(component_id)
        return ws.keep(
            fingerprinted.join(labels, "fingerprint", "left").select(
                "vec_id",
                n_links.alias("n_links"),
                component_id.alias("component_id"),
                is_representative.alias("kept"),
            )
        )


def passes_for_recall(threshold: float, prefix_bits: int, recall: float) -> int:
    """Return the passes needed for a pair at the threshold to share a prefix at least once with probability `recall`."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def _build_matrices_by_dimension(
    batch: pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its row indices and vectors, scaled by powers of two so squaring cannot overflow."""
    dims = batch["embedding"].value_lengths().to_numpy()
    matrices = {}
    for dim in np.unique(dims).tolist():
        row_indices = np.flatnonzero(dims == dim)
        matrix = (
            batch["embedding"]
            .take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        matrices[dim] = row_indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
    return matrices


def _compute_lsh_codes(
    distinct_vectors: DataFrame, n_passes: int, seed: int
) -> DataFrame:
    bit_weights = 1 << np.arange(CODE_BITS)

    def project(batches: Batches) -> Batches:
        for batch in batches:
            for dim, (row_indices, matrix) in _build_matrices_by_dimension(
                batch
            ).items():
                keys = batch.select(["node", "tie"]).take(row_indices)
                for pass_id in range(n_passes):
                    hyperplanes = np.random.default_rng(
                        [seed, pass_id]
                    ).standard_normal((dim, CODE_BITS))
                    codes = keys.append_column(
                        "code", pa.array((matrix @ hyperplanes > 0) @ bit_weights)
                    )
                    yield codes.append_column(
                        "pass", pa.array(np.full(len(row_indices), pass_id))
                    )

    keyed = distinct_vectors.select(
        "node", F.col("fingerprint.high").alias("tie"), "embedding"
    )
    return keyed.mapInArrow(project, "node long, tie long, code long, pass long")


def _rank_codes(codes: DataFrame, codes_per_pass: int, ws: Workspace) -> DataFrame:
    """Add each code's `rank` within its pass, using a single range-partitioned sort."""
    sort_keys = ("pass", "code", "tie")
    sorted_codes = codes.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    numbered = ws.save(
        sorted_codes.withColumn("number", F.monotonically_increasing_id()).drop("tie")
    )
    partition_id = F.shiftright("number", ROW_NUMBER_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    global_rank = F.lit(np.array(offsets, np.int64))[partition_id] + F.col("number") % (
        1 << ROW_NUMBER_BITS
    )
    return numbered.withColumn("rank", global_rank - F.col("pass") * codes_per_pass)


def _assign_window_blocks(
    ranked: DataFrame, prefix_bits: int, window: int, ws: Workspace
) -> DataFrame:
    """Return, per node and pass, the first block its window overlaps (`firsts`) and its own block (`homes`)."""
    prefixed = ranked.withColumn(
        "prefix", F.shiftright("code", CODE_BITS - prefix_bits)
    )
    run_starts = ws.save(
        prefixed.groupBy("pass", "prefix").agg(F.min("rank").alias("run_start"))
    )
    window_start = F.greatest(F.least(F.col("rank") - window, "run_start"), F.lit(0))
    first_block, own_block = (
        F.floor(rank / (WINDOWS_PER_BLOCK * window)).cast("int")
        for rank in (window_start, F.col("rank"))
    )
    spans = F.sort_array(
        F.collect_list(
            F.struct("pass", first_block.alias("first"), own_block.alias("home"))
        )
    )
    per_node = (
        prefixed.join(run_starts, ["pass", "prefix"])
        .groupBy("node")
        .agg(spans.alias("spans"))
    )
    return per_node.select(
        "node", F.col("spans.first").alias("firsts"), F.col("spans.home").alias("homes")
    )


def _compare_candidates(
    windowed_vectors: DataFrame, pass_ids: tuple[int, ...], threshold: float
) -> DataFrame:
    """Return (node, other, links) for matches first found in these passes: a connected node and the new link count."""
    pass_id = F.col("pass")
    tile_assignments = (
        windowed_vectors.withColumn("pass", F.explode(F.lit(list(pass_ids))))
        .withColumn(
            "block",
            F.explode(F.sequence(F.col("firsts")[pass_id], F.col("homes")[pass_id])),
        )
        .withColumn("tile", F.shiftleft(pass_id.cast("long"), 32) + F.col("block"))
        # Sort a block's own vectors before the query vectors from later blocks.
        .withColumn(
            "turn",
            2 * F.col("tile")
            + (F.col("block") != F.col("homes")[pass_id]).cast("long"),
        )
        .withColumns({name: F.slice(name, 1, pass_id) for name in ("firsts", "homes")})
    )

    def compare_windows(batches: Batches) -> Batches:
        for sort_key, chunks in groupby(
            _iter_turn_batches(batches), key=lambda chunk: chunk["turn"][0].as_py()
        ):
            if sort_key % 2 == 0:
                block_vectors = _Vectors(pa.concat_batches(list(chunks)))
                yield block_vectors.link(block_vectors, threshold)
            else:
                yield from (
                    block_vectors.link(_Vectors(query_batch), threshold)
                    for query_batch in chunks
                )

    candidates = tile_assignments.select(
        "turn", "node", "copies", "embedding", "firsts", "homes"
    )
    sorted_candidates = candidates.repartition(
        F.shiftright("turn", 1)
    ).sortWithinPartitions("turn")
    return sorted_candidates.mapInArrow(
        compare_windows, "node long, other long, links long"
    )


def _iter_turn_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(find_run_bounds(batch["turn"].to_numpy())):
            for offset in range(start, end, QUERIES_PER_PRODUCT):
                yield batch.slice(offset, min(QUERIES_PER_PRODUCT, end - offset))


class _Vectors:
    """A batch of vectors from one pass, with the block ranges their windows covered in each earlier pass."""

    def __init__(self, batch: pa.RecordBatch):
        self.nodes = batch["node"].to_numpy()
        self.copies = batch["copies"].to_numpy()
        self.matrices = _build_matrices_by_dimension(batch)
        self.firsts = batch["firsts"].flatten().to_numpy().reshape(len(batch), -1).T
        self.homes = batch["homes"].flatten().to_numpy().reshape(len(batch), -1).T

    def link(self, other: "_Vectors", threshold: float) -> pa.RecordBatch:
        left, right = self._similar(other, threshold)
        for earlier_pass in range(len(self.homes)):
            is_new_pair = (
                self.firsts[earlier_pass][left] > other.homes[earlier_pass][right]
            )
            is_new_pair |= (
                other.firsts[earlier_pass][right] > self.homes[earlier_pass][left]
            )
            left = left[is_new_pair]
            right = right[is_new_pair]

        nodes, copies = self.nodes, self.copies
        if other is not self:
            nodes, copies, right = (
                np.append(nodes, other.nodes),
                np.append(copies, other.copies),
                right + len(nodes),
            )
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = find_local_roots(len(nodes), left, right)
        has_links = link_counts > 0
        return pa.record_batch(
            {
                "node": nodes[has_links],
                "other": nodes[roots[has_links]],
                "links": link_counts[has_links].astype(np.int64),
            }
        )

    def _similar(self, other: "_Vectors", threshold: float) -> np.ndarray:
        pairs = [np.empty((2, 0), np.int64)]
        for dim in self.matrices.keys() & other.matrices.keys():
            (left_rows, left_matrix), (right_rows, right_matrix) = (
                self.matrices[dim],
                other.matrices[dim],
            )
            left_norms = np.linalg.norm(left_matrix, axis=1)
            right_norms = np.linalg.norm(right_matrix, axis=1)
            is_similar = (
                left_matrix @ right_matrix.T / np.outer(left_norms, right_norms)
                >= threshold
            )
            left, right = np.divmod(
                np.flatnonzero(np.triu(is_similar, 1) if other is self else is_similar),
                len(right_matrix),
            )
            pairs.append(np.stack([left_rows[left], right_rows[right]]))
        return np.concatenate(pairs, axis=1)
