"""Resolve long dependency chains of conflicts between rows with multiple unique keys.

Candidate rows are range-partitioned into chunks by their order. Each chunk is processed once, by a single task, after
all earlier chunks that share a key value with it; independent chunks run in parallel. For each key value that is taken,
a chunk sends one message to the next chunk containing that value, so no candidate is processed twice.
"""

import math
import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.sources.storage import child, exists, materialize

# Approximate number of candidate rows processed by each task.
CLAIMS_PER_TASK = 250_000

# A message holds a candidate ID and the index of its taken key. Messages to this partition list accepted rows instead.
_WINNERS_PARTITION = -1
_MESSAGE_SCHEMA = "_claim long, _taken_key long"


def settle_chains(
    candidates_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    folder: str,
    per_task: int = CLAIMS_PER_TASK,
) -> DataFrame:
    """Return `order_col` for candidates that share no key with an earlier accepted row. The input must not be empty."""
    spark = candidates_df.sparkSession
    chunks_path, messages_path = (child(folder, uuid.uuid4().hex) for _ in range(2))
    linked_df = _link_chunks(
        candidates_df.select(F.col(order_col).cast("long").alias("_claim"), *keys),
        keys,
        folder,
        per_task,
    )
    linked_df.repartition("_stretch").write.partitionBy("_stretch").parquet(chunks_path)

    def read_partitions(base_path: str, schema: str, chunk_ids: list[int]) -> DataFrame:
        paths = [
            path
            for chunk_id in chunk_ids
            if exists(spark, path := child(base_path, f"_stretch={chunk_id}"))
        ]
        reader = spark.read.schema(schema)
        return (reader.option("basePath", base_path) if paths else reader).parquet(
            *paths
        )

    pending = dict(
        spark.read.parquet(chunks_path)
        .groupBy("_stretch")
        .agg(F.max("_after"))
        .collect()
    )
    while pending:
        first_pending = min(pending)
        ready = [
            chunk_id
            for chunk_id, dependency in pending.items()
            if dependency is None or dependency < first_pending
        ]
        grouped_messages = read_partitions(
            messages_path, f"{_MESSAGE_SCHEMA}, _stretch long", ready
        ).groupBy("_stretch")
        grouped_candidates = read_partitions(
            chunks_path, linked_df.schema.toDDL(), ready
        ).groupBy("_stretch")
        outgoing_df = grouped_candidates.cogroup(grouped_messages).applyInArrow(
            _walker(keys), f"{_MESSAGE_SCHEMA}, _stretch long"
        )
        outgoing_df.write.partitionBy("_stretch").parquet(messages_path, mode="append")
        for chunk_id in ready:
            del pending[chunk_id]
    return read_partitions(messages_path, _MESSAGE_SCHEMA, [_WINNERS_PARTITION]).select(
        F.col("_claim").alias(order_col)
    )


def _link_chunks(
    candidates_df: DataFrame, keys: Sequence[str], folder: str, per_task: int
) -> DataFrame:
    """Add each row's chunk ID (`_stretch`), latest upstream chunk (`_after`), and next chunk and candidate per key."""
    partitioned_df = candidates_df.repartitionByRange(
        math.ceil(candidates_df.count() / per_task), "_claim"
    )
    linked_df = chunked_df = materialize(
        partitioned_df.withColumn("_stretch", F.spark_partition_id().cast("long")),
        folder,
    )
    for key in keys:
        key_chunks_df = chunked_df.groupBy(key, "_stretch").agg(
            F.min("_claim").alias("_first")
        )
        window = Window.partitionBy(key).orderBy("_stretch")
        link_cols = {
            f"_after_{key}": F.lag("_stretch").over(window),
            f"_next_stretch_{key}": F.lead("_stretch", 1, _WINNERS_PARTITION).over(
                window
            ),
            f"_next_claim_{key}": F.lead("_first", 1, 0).over(window),
        }
        linked_df = linked_df.join(
            key_chunks_df.withColumns(link_cols).drop("_first"),
            [key, "_stretch"],
            "left",
        )
    dependency_cols = [f"_after_{key}" for key in keys]
    return linked_df.withColumn("_after", F.array_max(F.array(*dependency_cols))).drop(
        *dependency_cols
    )


def _walker(keys: Sequence[str]) -> Callable:
    """Build an Arrow function that resolves a chunk from its candidates and messages, returning outgoing messages."""

    def resolve_chunk(candidates, messages):
        candidates = candidates.sort_by("_claim")
        num_rows = len(candidates)
        candidate_ids = candidates["_claim"].to_numpy()
        # Encode each (key, value) pair as an integer ID. Every null gets its own ID, so nulls never conflict.
        value_ids = np.empty((len(keys), num_rows), np.int64)
        for key_index, key in enumerate(keys):
            codes = (
                candidates[key]
                .combine_chunks()
                .dictionary_encode()
                .indices.fill_null(-1)
                .to_numpy()
            )
            value_ids[key_index] = 2 * num_rows * key_index + np.where(
                codes < 0, num_rows + np.arange(num_rows), codes
            )
        taken_buffer = bytearray(2 * value_ids.size)
        is_taken = np.frombuffer(taken_buffer, bool)
        is_taken[
            value_ids[
                messages["_taken_key"].to_numpy(),
                np.searchsorted(candidate_ids, messages["_claim"].to_numpy()),
            ]
        ] = True

        is_accepted = np.zeros(num_rows, bool)
        for row_index, row_value_ids in enumerate(value_ids.T.tolist()):
            if not any(map(taken_buffer.__getitem__, row_value_ids)):
                is_accepted[row_index] = True
                for value_id in row_value_ids:
                    taken_buffer[value_id] = True

        outgoing = [
            np.broadcast_arrays(candidate_ids[is_accepted], 0, _WINNERS_PARTITION)
        ]
        for key_index, key in enumerate(keys):
            next_chunks = (
                candidates[f"_next_stretch_{key}"]
                .fill_null(_WINNERS_PARTITION)
                .to_numpy()
            )
            next_candidates = candidates[f"_next_claim_{key}"].fill_null(0).to_numpy()
            indices = np.unique(value_ids[key_index], return_index=True)[1]
            indices = indices[
                is_taken[value_ids[key_index, indices]]
                & (next_chunks[indices] != _WINNERS_PARTITION)
            ]
            outgoing.append(
                np.broadcast_arrays(
                    next_candidates[indices], key_index, next_chunks[indices]
                )
            )
        return pa.table(
            list(np.concatenate(outgoing, axis=1)), ["_claim", "_taken_key", "_stretch"]
        )

    return resolve_chunk
