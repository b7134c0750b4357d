"""Near-duplicate detection using a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document is a set of word shingles, summarised by a MinHash signature. Documents with identical sets are collapsed
into one node. In each of several independent trees, a tree node selects some signature tokens and partitions its
documents by their values, which similar documents are likely to share. Small tree nodes are compared pairwise by
signature. `set_links` verifies the resulting candidates against the full sets, along with whole tree nodes that are too
similar to split or still oversized at the maximum depth.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallymart.llm.batches import (
    Batches,
    find_run_bounds,
    iter_text_batches,
    align_batches_to_groups,
)
from tallymart.llm.components import find_local_roots, with_component_ids
from tallymart.llm.hashing import mix64
from tallymart.llm.runtime import (
    Workspace,
    bloom_prefilter,
    pack_input_columns,
    row_key,
    unpack_input_columns,
    to_utf8_bytes,
    workspace,
)
from tallymart.llm.set_links import connect_cells
from tallymart.llm.words import TokenizedTexts, rolling_hashes
from tallymart.operators.frames import union_all

NUM_PERMUTATIONS = 128
LEAF_SIZE = 64
LEVELS_PER_ROUND = 4
MAX_ROUNDS = 3
NUM_PROBES = 24
# A pair stays a candidate if its signature agreement is at most this many standard deviations below the threshold.
SIGNATURE_MARGIN = 4.5

_PERMUTATIONS = mix64(np.arange(NUM_PERMUTATIONS)).astype(np.uint32) | np.uint32(1)


def group_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Cluster near-duplicate documents (doc_id, text), returning doc_id, n_shingles, component_id, kept and row_key.

    Texts are compared as sets of shingles of `shingle_words` consecutive words, with A-Z lowercased and each shingle
    hashed to 64 bits. Two texts are linked if their Jaccard similarity is at least the threshold. Pairs below it are
    never linked, and a pair exactly at it is found with probability `recall`. `component_id` is the smallest id in the
    document's connected component, and the document with that id is marked `kept`.

    A text with fewer words is a single shingle. Null or blank texts have no shingles and are never linked. Long texts
    are not truncated. Each input row produces one output row, and sharing an id does not link rows. A null id is kept
    only if its group has no other id. Empty input returns an empty result. Other columns are ignored.
    """
    if not (0.5 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
        )
    texts = docs.select("doc_id", row_key(), to_utf8_bytes("text").alias("data"))

    def compute_sketches(batches: Batches) -> Batches:
        for batch, data in iter_text_batches(batches):
            sets = build_shingle_sets(data, shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "fingerprint": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                    "signature": pa.array(
                        map(bytes, _compute_minhash_signatures(sets)), pa.binary()
                    ),
                }
            )

    def compute_full_sets(batches: Batches) -> Batches:
        for batch, data in iter_text_batches(batches):
            sets = pa.array(
                map(bytes, build_shingle_sets(data, shingle_words)), pa.binary()
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": batch["n_shingles"],
                    "shingles": sets,
                }
            )

    with workspace(docs.sparkSession, "near-duplicates") as work:
        schema = f"{texts.drop('data').schema.toDDL()}, n_shingles long, fingerprint binary, signature binary"
        sketches = work.save(texts.mapInArrow(compute_sketches, schema))
        nodes = work.save(_group_identical_sets(sketches))
        cells = _merge_groups_into_cells(
            _find_candidate_groups(
                nodes.select("node", "signature"), threshold, recall, leaf_size, work
            ),
            work,
        )

        nodes_in_cells = bloom_prefilter(nodes, cells, "node").join(
            cells, "node", "left_semi"
        )
        candidates = work.save(nodes_in_cells.select("node", "n_shingles", "row_key"))
        candidate_texts = bloom_prefilter(texts, candidates, "row_key").join(
            candidates, "row_key"
        )
        distinct_texts = candidate_texts.select("node", "n_shingles", "data").distinct()
        sets = work.save(
            distinct_texts.mapInArrow(
                compute_full_sets, "node long, n_shingles long, shingles binary"
            )
        )
        roots = connect_cells(cells, sets, threshold, work)

        labels = with_component_ids(
            nodes.select("node", "first_id", "fingerprint"), roots, work
        )
        labelled = sketches.join(
            labels.select("fingerprint", "component_id"), "fingerprint", "left"
        )
        component_id = F.coalesce("component_id", "doc_id")
        is_canonical = F.col("doc_id").eqNullSafe(component_id)
        return work.keep(
            labelled.select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the documents that `group_near_duplicates` keeps, with all columns. Identical rows are deduplicated."""
    canonical_keys = (
        group_near_duplicates(docs, threshold, shingle_words)
        .where("kept")
        .select("row_key")
    )
    canonical_docs = docs.select(pack_input_columns(), row_key()).join(
        canonical_keys, "row_key", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return unpack_input_columns(
        canonical_docs.withColumn("copy", row_number).where("copy = 1"), ()
    )


def build_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts(texts, lower=True)
    hashes = words.hashes()
    shingles = mix64(rolling_hashes(hashes, width))
    sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            sets.append(sorted_shingles[find_run_bounds(sorted_shingles)[:-1]])
        else:
            sets.append(
                np.array(
                    [xxh3_64_intdigest(hashes[start:end])] if end > start else [],
                    np.uint64,
                )
            )
    return sets


def trees_for_recall(threshold: float, recall: float) -> int:
    """Return the number of trees needed to find a pair at the threshold, at maximum depth, with probability `recall`.

    All trees use the same signatures, so they are only conditionally independent given the number of matching tokens.
    """
    second_token_prob = 1 / threshold - 1
    match_rates = np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
    survival_prob = 1.0
    for _ in range(MAX_ROUNDS * LEVELS_PER_ROUND):
        branch_miss_prob = 1 - match_rates * survival_prob
        survival_prob = 1 - branch_miss_prob * (
            1 - second_token_prob + second_token_prob * branch_miss_prob
        )
    survival_prob[: min_matches_for_recall(threshold, recall)] = 0
    miss_prob = _match_count_probabilities(threshold) * (1 - survival_prob)
    n_trees = 1
    while miss_prob.sum() > 1 - recall:
        miss_prob = miss_prob * (1 - survival_prob)
        n_trees = n_trees + 1
    return n_trees


def min_matches_for_recall(threshold: float, recall: float) -> int:
    """Return the minimum number of matching signature tokens, using at most half of the false-negative budget."""
    by_margin = NUM_PERMUTATIONS * threshold - SIGNATURE_MARGIN * math.sqrt(
        NUM_PERMUTATIONS * threshold * (1 - threshold)
    )
    by_recall = np.searchsorted(
        np.cumsum(_match_count_probabilities(threshold)), (1 - recall) / 2, side="right"
    )
    return min(math.ceil(by_margin), int(by_recall))


def _match_count_probabilities(similarity: float) -> np.ndarray:
    """Return the binomial distribution of the number of matching tokens in two signatures."""
    probabilities = (
        math.comb(NUM_PERMUTATIONS, k)
        * similarity**k
        * (1 - similarity) ** (NUM_PERMUTATIONS - k)
        for k in range(NUM_PERMUTATIONS + 1)
    )
    return np.fromiter(probabilities, float)


def _compute_minhash_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return the low 16 bits of the minimum hash for each set and permutation."""
    sizes = np.array([len(shingles) for shingles in sets])
    non_empty = sizes > 0
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    elements = np.concatenate(sets).astype(np.uint32)
    signatures = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint16)
    signatures[non_empty] = np.stack(
        [np.minimum.reduceat(elements * factor, starts) for factor in _PERMUTATIONS],
        axis=1,
    )
    return signatures


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16).reshape(
        -1, NUM_PERMUTATIONS
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Create one node per distinct shingle set. Node ids are only stable once the result is materialized."""
    grouped = sketches.where("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    representatives = grouped.agg(
        F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key")
    )
    return representatives.withColumn("node", F.monotonically_increasing_id())


def _find_candidate_groups(
    nodes: DataFrame, threshold: float, recall: float, leaf_size: int, work: Workspace
) -> DataFrame:
    """Return candidate groups as (head, node, votes): the smallest node, a member, and that pair's occurrence count."""
    root_paths = F.sequence(
        F.lit(1).cast("long"), F.lit(trees_for_recall(threshold, recall))
    )
    frontier = nodes.withColumn("paths", root_paths)
    leaves = []
    unsplit_groups = []
    for rounds_left in reversed(range(MAX_ROUNDS)):
        shared_paths = _find_shared_paths(frontier, threshold, work)
        if not leaves:
            # Most nodes share no path, so filter them out to avoid shuffling their signatures again.
            nodes = work.save(bloom_prefilter(nodes, shared_paths, "node"))
        leaves.append(
            shared_paths.where(F.col("size") <= leaf_size).select("path", "node")
        )
        oversized = shared_paths.where(F.col("size") > leaf_size)
        if not rounds_left or oversized.isEmpty():
            unsplit_groups.append(oversized)
            break
        dense_paths = work.save(_find_dense_paths(oversized, nodes, threshold))
        unsplit_groups.append(oversized.join(dense_paths, "path", "left_semi"))
        splittable = oversized.join(dense_paths, "path", "left_anti")
        frontier = (
            splittable.groupBy("node")
            .agg(F.collect_list("path").alias("paths"))
            .join(nodes, "node")
        )
    leaf_groups = _compare_leaves(
        union_all(leaves).join(nodes, "node"), min_matches_for_recall(threshold, recall)
    )
    members = union_all(
        [leaf_groups, *(group.select("head", "node") for group in unsplit_groups)]
    )
    return work.save(members.groupBy("head", "node").agg(F.count("*").alias("votes")))


def _find_shared_paths(
    frontier: DataFrame, threshold: float, work: Workspace
) -> DataFrame:
    """Expand the frontier by one round and return (path, node, size, head) for paths with multiple members."""
    with workspace(frontier.sparkSession, "paths") as scratch:
        expanded = scratch.save(_expand_paths(frontier, threshold))
        sizes = expanded.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("head")
        )
        return work.save(expanded.join(scratch.save(sizes.where("size > 1")), "path"))


def _expand_paths(frontier: DataFrame, threshold: float) -> DataFrame:
    """Extend each node's `paths` by LEVELS_PER_ROUND levels and return (path, node) rows.

    A tree node selects 1 / threshold tokens on average, so a pair at the threshold is expected to share one child.
    """
    second_token_cutoff = (1 / threshold - 1) * 2**32

    def expand_batches(batches: Batches) -> Batches:
        for batch in batches:
            signatures = _signature_matrix(batch)
            paths = batch["paths"].flatten().to_numpy()
            row_indices = np.repeat(
                np.arange(len(batch)), batch["paths"].value_lengths()
            )
            for _ in range(LEVELS_PER_ROUND):
                hashes = mix64(paths)
                has_second_token = hashes >> np.uint64(32) < second_token_cutoff
                hashes = np.append(hashes, mix64(~hashes[has_second_token]))
                row_indices = np.append(row_indices, row_indices[has_second_token])
                paths = (
                    hashes
                    + signatures[
                        row_indices,
                        (hashes % np.uint64(NUM_PERMUTATIONS)).view(np.int64),
                    ]
                )
            yield pa.record_batch(
                {"path": paths.view(np.int64), "node": batch["node"].take(row_indices)}
            )

    return frontier.mapInArrow(expand_batches, "path long, node long")


def _find_dense_paths(
    oversized: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Find oversized tree nodes whose members are so similar that splitting would replicate rather than separate them.

    Similarity is estimated from a sample, which only selects the search strategy; all members are searched either way.
    """

    def select_dense_paths(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "path"):
            signatures = _signature_matrix(batch)
            bounds = find_run_bounds(batch["path"].to_numpy())
            adjacent_similarity = (signatures == np.roll(signatures, -1, axis=0)).mean(
                axis=1
            )
            adjacent_similarity[bounds[1:] - 1] = 0
            similarity = np.add.reduceat(adjacent_similarity, bounds[:-1]) / np.maximum(
                np.diff(bounds) - 1, 1
            )
            # The cutoff is the Jaccard similarity of two sets whose overlap is a `threshold` fraction of each.
            yield batch.select(["path"]).take(
                bounds[:-1][similarity >= threshold / (2 - threshold)]
            )

    sample = oversized.where(
        F.pmod(F.xxhash64("path", "node"), "size") < NUM_PROBES
    ).select("path", "node")
    by_path = (
        sample.join(nodes, "node")
        .repartition("path")
        .sortWithinPartitions("path", "node")
    )
    return by_path.mapInArrow(select_dense_paths, "path long")


def _compare_leaves(leaves: DataFrame, min_matches: int) -> DataFrame:
    """Compare signatures pairwise within each leaf and label each group of matches with its smallest node (`head`)."""

    def compare_signatures(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "path"):
            signatures = _signature_matrix(batch)
            bounds = find_run_bounds(batch["path"].to_numpy())
            rows = np.arange(len(batch))
            leaf_ends = np.repeat(bounds[1:], np.diff(bounds))
            pairs, offset = [], 0
            while len(rows):
                offset += 1
                rows = rows[rows + offset < leaf_ends[rows]]
                matched = rows[
                    np.count_nonzero(
                        signatures[rows] == signatures[rows + offset], axis=1
                    )
                    >= min_matches
                ]
                pairs.append(np.stack([matched, matched + offset]))
            roots = find_local_roots(len(batch), *np.concatenate(pairs, axis=1))
            members = np.flatnonzero(np.bincount(roots)[roots] > 1)
            yield pa.record_batch(
                {
                    "head": batch["node"].take(roots[members]),
                    "node": batch["node"].take(members),
                }
            )

    by_path = leaves.repartition("path").sortWithinPartitions("path", "node")
    return by_path.mapInArrow(compare_signatures, "head long, node long")


def _merge_groups_into_cells(groups: DataFrame, work: Workspace) -> DataFrame:
    """Merge overlapping candidate groups from different trees into cells (cell, node, votes).

    Each group is assigned to the cell of the smallest node that its head was grouped with. A set is then shuffled to
    roughly one cell instead of one group per tree, without merging cells transitively.
    """
    cell_by_head = work.save(
        groups.groupBy("node")
        .agg(F.min("head").alias("cell"))
        .withColumnRenamed("node", "head")
    )
    return work.save(
        groups.join(cell_by_head, "head")
        .groupBy("cell", "node")
        .agg(F.sum("votes").alias("votes"))
    )
