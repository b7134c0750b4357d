"""Lookups against tables of any size that have a 64-bit hash column `key` and a frequency column `n`.

The most frequent entries are broadcast and the rest are joined. The cutoff affects only performance, not results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.batches import Batches, iter_text_batches
from tallymart.llm.hashing import SortedHashes, chain_hash
from tallymart.llm.runtime import Workspace
from tallymart.operators.frames import union_all

BROADCAST_ENTRIES = 1 << 19
FILTER_WORDS = 1 << 21
# Large shuffles run in multiple passes, each over a subset of the keys, so that only one subset is on disk at a time.
ROWS_PER_PASS, MAX_PASSES = 1 << 23, 8


class BloomFilter:
    """A Bloom filter for use inside tasks. No false negatives; the false positive rate grows with the table size."""

    def __init__(self, table: DataFrame):
        self._words = np.zeros(min(table.count() // 2 + 1, FILTER_WORDS), np.int64)
        word_index = F.pmod(F.shiftright("key", 12), F.lit(len(self._words))).alias(
            "word"
        )
        mask = F.expr(
            "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
        )
        word_masks = (
            table.groupBy(word_index).agg(F.bit_or(mask).alias("bits")).toArrow()
        )
        self._words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.int64)
        mask = 1 << (keys & 63) | 1 << (keys >> 6 & 63)
        return self._words[(keys >> 12) % len(self._words)] & mask == mask


@dataclass(frozen=True)
class KeySets:
    """Dictionary-encoded sets of keys, so that each recurring set is stored and looked up only once.

    `sets` holds the set id of each key, and `picks` the set id at each position. Sets must be non-empty. If both are
    omitted, each key has its own position.
    """

    keys: np.ndarray
    sets: np.ndarray | None = None
    picks: np.ndarray | None = None

    def by_place(self, values: np.ndarray) -> np.ndarray:
        """Sum per-key values into one total per position."""
        return (
            values
            if self.picks is None
            else np.bincount(self.sets, values).take(self.picks)
        )

    def occurrences(self, key_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and key of each occurrence of the keys at ascending `key_indices`, in position order."""
        if self.picks is None:
            return key_indices, self.keys[key_indices].view(np.int64)
        sizes = np.bincount(self.sets[key_indices], minlength=self.sets.max() + 1)
        keys = self.keys[
            key_indices[np.argsort(self.sets[key_indices], kind="stable")]
        ].view(np.int64)
        positions = np.flatnonzero((sizes > 0).take(self.picks))
        key_lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), keys).take(
            self.picks[positions]
        )
        return (
            np.repeat(positions, sizes[self.picks[positions]]),
            key_lists.flatten().to_numpy(),
        )


def get_pass_count(rows: int) -> int:
    return min(rows // ROWS_PER_PASS + 1, MAX_PASSES)


def run_in_passes(
    step: Callable[[Column], DataFrame], rows: int, work: Workspace
) -> DataFrame:
    """Run `step` with each pass's filter on `key` and union the saved results. `rows` determines the pass count."""
    passes = get_pass_count(rows)
    return union_all(
        [
            work.save(step(F.pmod("key", F.lit(passes)) == pass_id))
            for pass_id in range(passes)
        ]
    )


def with_hash_key(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add a `key` column containing the `chain_hash` of the given long columns."""

    def add_key(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "key", pa.array(chain_hash(batch[name].to_numpy() for name in key_cols))
            )

    return rows.mapInArrow(add_key, f"{rows.schema.toDDL()}, key long")


def split_by_frequency(table: DataFrame) -> tuple[pa.Table, DataFrame | None]:
    """Split a table into the frequent entries to broadcast and the long tail, which is None if everything fits."""
    frequency_bucket = F.floor(4 * F.log2("n"))
    capacity = BROADCAST_ENTRIES
    for bucket, count in sorted(
        table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (capacity := capacity - count) < 0:
            return table.where(frequency_bucket > bucket).toArrow(), table.where(
                frequency_bucket <= bucket
            )
    return table.toArrow(), None


def sum_weights(
    texts: DataFrame, weights: DataFrame, extract_keys, schema: str, work: Workspace
) -> DataFrame:
    """Sum each column of `weights` except `key` and `n` over each text's keys. Missing keys contribute 0.

    `extract_keys(batch, texts)` returns a batch's values for the other output columns (declared in `schema`), its keys,
    and each text's bounds within those keys. Every text must have at least one key, and keys must be unique in
    `weights`. The keys may be a `KeySets`, in which case the bounds refer to its positions.
    """
    weight_cols = weights.drop("key", "n").columns
    # Keys deferred to the join are stored in one column per bucket, so each pass reads and explodes only its own.
    bucket_cols = [f"left_{bucket}" for bucket in range(MAX_PASSES)]
    head, tail = split_by_frequency(weights)
    head_index = SortedHashes(head["key"].to_numpy())
    values = np.zeros((len(head_index) + 1, len(weight_cols)))
    for column, name in zip(values.T, weight_cols):
        column[:-1] = head[name].to_numpy()[head_index.order]
    broadcast = texts.sparkSession.sparkContext.broadcast(
        (head_index, values, None if tail is None else BloomFilter(tail))
    )

    def sum_head_weights(batches: Batches) -> Batches:
        head_index, values, tail_filter = broadcast.value
        for text_batch in iter_text_batches(batches):
            result, keys, bounds = extract_keys(*text_batch)
            key_sets = keys if isinstance(keys, KeySets) else KeySets(keys)
            indices = head_index.find(key_sets.keys)
            for name, column in zip(weight_cols, values.take(indices, axis=0).T):
                result[name] = np.add.reduceat(key_sets.by_place(column), bounds[:-1])
            if tail_filter:
                missing = np.flatnonzero(indices < 0)
                positions, tail_keys = key_sets.occurrences(
                    missing[tail_filter.passes(key_sets.keys[missing])]
                )
                bucket_ids = tail_keys % len(bucket_cols)
                for bucket, name in enumerate(bucket_cols):
                    idx = np.flatnonzero(bucket_ids == bucket)
                    result[name] = pa.ListArray.from_arrays(
                        np.searchsorted(positions[idx], bounds), tail_keys[idx]
                    )
            yield pa.record_batch(result)

    schema = ", ".join([schema, *(f"{name} double" for name in weight_cols)])
    if tail is None:
        return texts.mapInArrow(sum_head_weights, schema)
    head_sums = texts.mapInArrow(
        sum_head_weights,
        ", ".join([schema, *(f"{name} array<long>" for name in bucket_cols)]),
    )
    head_sums = work.save(head_sums.withColumn("row", F.monotonically_increasing_id()))
    aggs = [F.sum(name).alias(name) for name in weight_cols]
    passes = get_pass_count(
        head_sums.agg(F.sum(sum(map(F.size, bucket_cols)))).first()[0] or 0
    )

    def sum_tail_weights(pass_id: int) -> DataFrame:
        tail_keys = head_sums.select(
            "row", F.concat(*bucket_cols[pass_id::passes]).alias("left")
        )
        entries = tail.where(F.pmod("key", F.lit(len(bucket_cols))) % passes == pass_id)
        return (
            tail_keys.select("row", F.explode("left").alias("key"))
            .join(entries, "key")
            .groupBy("row")
            .agg(*aggs)
        )

    pass_sums = union_all(
        [work.save(sum_tail_weights(pass_id)) for pass_id in range(passes)]
    )
    tail_sums = pass_sums.groupBy("row").agg(F.struct(*aggs).alias("rest"))
    totals = {
        name: F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0))
        for name in weight_cols
    }
    return (
        head_sums.join(tail_sums, "row", "left")
        .withColumns(totals)
        .drop("row", "rest", *bucket_cols)
    )
