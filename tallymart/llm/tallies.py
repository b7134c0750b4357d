"""Exact counts of high-cardinality, mostly rare keys, where emitting one row per task and key would dominate the cost.

Each task pre-aggregates its keys and packs many partial counts into each shuffled row.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.batches import (
    Batches,
    iter_chunks,
    release_memory,
    find_run_bounds,
    iter_text_batches,
)
from tallymart.llm.hashing import multiplicative_hash, factorize_keys
from tallymart.llm.runtime import Workspace
from tallymart.llm.tokens import pack, unpack

# Number of tuples a task pre-aggregates at a time, and number of input tuples covered by one shuffle group.
TUPLES_PER_TALLY = 1 << 19
TUPLES_PER_GROUP = 1 << 20


def find_frequent_keys(
    df: DataFrame, extract_keys, min_fraction: float, min_count: int, ws: Workspace
) -> DataFrame:
    """Return (key, n) for keys from `extract_keys(batch, texts)` that reach `min_count` and `min_fraction` of the total.

    The keys are materialized in packed form to get the total, then aggregated in groups that emit only frequent keys.
    At most 1 / `min_fraction` keys therefore ever get their own row, regardless of how the input is partitioned.
    """

    def pack_keys(batches: Batches) -> Batches:
        for text_batch in iter_text_batches(batches):
            keys = extract_keys(*text_batch).view(np.int64)
            yield pa.record_batch({"total": [len(keys)], "data": [pack(keys)]})

    def to_unmarked_tuples(_: pa.RecordBatch, data: list[bytes]) -> np.ndarray:
        keys = np.concatenate([unpack(packed) for packed in data])
        return np.stack([keys, np.zeros_like(keys)]).T

    packed_keys = ws.save(df.mapInArrow(pack_keys, "total long, data binary"))
    total = packed_keys.agg(F.sum("total")).first()[0] or 0
    key_counts = count_marked_tuples(
        packed_keys.select("data"),
        to_unmarked_tuples,
        ["key"],
        total,
        floor=max(min_count, min_fraction * total),
    )
    return ws.save(key_counts.drop("marked"))


def count_marked_tuples(
    df: DataFrame,
    extract_tuples,
    key_columns: Sequence[str],
    estimated_total: int,
    floor: float = 1,
) -> DataFrame:
    """Return each distinct tuple that occurs at least `floor` times, with its count `n` and its `marked` count.

    `extract_tuples(batch, texts)` returns a 64-bit matrix of small integers or hashes: the key columns, then a flag
    column that is 1 for marked tuples. `estimated_total` is the approximate number of tuples in the input.
    """
    n_groups = (
        estimated_total // TUPLES_PER_GROUP
        + df.sparkSession.sparkContext.defaultParallelism
    )
    result_columns = [*key_columns, "n", "marked"]

    def pre_aggregate(batches: Batches) -> Batches:
        for tuples in filter(
            len,
            iter_chunks(
                (
                    extract_tuples(*text_batch)
                    for text_batch in iter_text_batches(batches)
                ),
                TUPLES_PER_TALLY,
            ),
        ):
            yield _pack_by_group(tuples, n_groups)
        release_memory()

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        *columns, n, marked = np.hstack(
            [
                unpack(packed).reshape(len(result_columns), -1)
                for packed in partial_counts["data"].to_pylist()
            ]
        )
        key_ids, unique_indices = factorize_keys(multiplicative_hash(columns))
        n, marked = (
            np.bincount(key_ids, counts).astype(np.int64) for counts in (n, marked)
        )
        is_frequent = n >= floor
        unique_indices = unique_indices[is_frequent]
        return pa.table(
            [
                *(column.take(unique_indices) for column in columns),
                n[is_frequent],
                marked[is_frequent],
            ],
            names=result_columns,
        )

    groups = df.mapInArrow(pre_aggregate, "group long, data binary").groupBy("group")
    return groups.applyInArrow(
        merge_counts, ", ".join(f"{name} long" for name in result_columns)
    )


def _pack_by_group(tuples: np.ndarray, n_groups: int) -> pa.RecordBatch:
    *columns, flags = tuples.T
    key_ids, unique_indices = factorize_keys(keys := multiplicative_hash(columns))
    counts = np.bincount(key_ids), np.bincount(
        key_ids[flags > 0], minlength=len(unique_indices)
    )
    groups = (keys.take(unique_indices).view(np.uint64) >> 32).view(
        np.int64
    ) * n_groups >> 32
    order = np.argsort(groups.astype(np.min_scalar_type(n_groups)), kind="stable")
    groups, unique_indices = groups.take(order), unique_indices.take(order)
    partial_counts = np.stack(
        [
            *(column[unique_indices] for column in columns),
            *(values.take(order) for values in counts),
        ]
    )
    bounds = find_run_bounds(groups)
    data = [
        pack(partial_counts[:, start:end].ravel()) for start, end in pairwise(bounds)
    ]
    return pa.record_batch({"group": groups[bounds[:-1]], "data": data})
