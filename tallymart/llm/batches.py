"""Helpers for rebatching and aggregating a task's Arrow batches with bounded memory."""

import ctypes
import gc
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.hashing import chain_hash

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays built from one batch fit in a CPU core's cache.
TEXT_BYTES_PER_BATCH = 1 << 19
KEYS_PER_CHUNK = 1 << 22


def iter_text_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield small batch slices, each with the texts from its binary `data` column. A text is never split."""
    for batch in batches:
        texts = batch["data"].to_pylist()
        slice_ids = np.cumsum([len(text) + 1 for text in texts]) // TEXT_BYTES_PER_BATCH
        for start, end in pairwise(find_run_bounds(slice_ids)):
            yield batch.slice(start, end - start), texts[start:end]
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak memory usage."""
    _freeze_gc_once()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


@cache
def _freeze_gc_once() -> None:
    """Freeze live objects once per worker so the garbage collection after each task skips imported modules."""
    gc.collect()
    gc.freeze()


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def align_batches_to_groups(batches: Batches, key: str) -> Batches:
    """Rebatch rows sorted by an integer key so that no group spans two batches. Group sizes must be bounded."""
    buffer = []
    for batch in filter(len, batches):
        if last_group_start := find_run_bounds(batch[key].to_numpy())[-2]:
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.concat_batches(buffer)
    release_memory()


def count_keys(df: DataFrame, extract_keys) -> DataFrame:
    """Count occurrences of each 64-bit key produced by `extract_keys(batch, texts)`, returning (key, n).

    Each task pre-aggregates its keys, so a hot key is shuffled only once per chunk of a few million keys.
    """

    def count_partition(batches: Batches) -> Batches:
        for keys in iter_chunks(
            (extract_keys(*text_batch) for text_batch in iter_text_batches(batches)),
            KEYS_PER_CHUNK,
        ):
            unique_keys, counts = np.unique(keys.view(np.int64), return_counts=True)
            yield pa.record_batch({"key": unique_keys, "n": counts})
        release_memory()

    return (
        df.mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def count_tuples_per_partition(
    df: DataFrame, extract_tuples, columns: Sequence[str]
) -> DataFrame:
    """Return partial counts `n` of the rows in the 64-bit matrices `extract_tuples(batch, texts)`; callers sum them."""

    def count_partition(batches: Batches) -> Batches:
        for tuples in iter_chunks(
            (extract_tuples(*text_batch) for text_batch in iter_text_batches(batches)),
            KEYS_PER_CHUNK // len(columns) // 2,
        ):
            keys = chain_hash(tuples.T)
            order = np.argsort(keys)
            bounds = find_run_bounds(keys[order])
            yield pa.record_batch(
                {
                    **dict(zip(columns, tuples[order[bounds[:-1]]].T)),
                    "n": np.diff(bounds),
                }
            )
        release_memory()

    return df.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in (*columns, "n"))
    )


def iter_chunks(arrays: Iterable[np.ndarray], min_rows: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of at least `min_rows` rows. The last chunk may be smaller."""
    buffer, num_rows = [], 0
    for array in arrays:
        buffer.append(array)
        num_rows += len(array)
        if num_rows >= min_rows:
            chunk = np.concatenate(buffer)
            buffer = []
            num_rows = 0
            yield chunk
    if buffer:
        yield np.concatenate(buffer)
