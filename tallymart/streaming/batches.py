"""Helpers for running streaming queries in micro-batches with foreachBatch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.storage import child, materialize, scratch_folder


@dataclass(frozen=True)
class Pace:
    """Trigger settings: process available data and stop, or run at the `every` interval (e.g. '5 minutes') until stopped."""

    every: str | None = None
    max_bytes_per_batch: int = 64 << 30


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """The new or updated rows of a micro-batch. An interrupted batch is replayed on restart with the same rows and ID."""

    rows: DataFrame
    id: int
    target: str
    scratch: str

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def computed(self) -> DataFrame:
        """Materialize the batch fully and only once, which a stateful aggregation requires to commit its state."""
        return materialize(self.rows, self.scratch)


def run_stream(
    stream_df: DataFrame,
    name: str,
    target: str,
    config: Pace,
    handler: Callable[[MicroBatch], None],
) -> None:
    """Call `handler` on each micro-batch of the stream, resuming from the checkpoint `name` under `target`."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(batch_df.sparkSession) as scratch_dir:
            handler(MicroBatch(batch_df, batch_id, target, scratch_dir))

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", child(target, "_checkpoints", name))
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
