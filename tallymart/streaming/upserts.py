"""Keyed tables for streaming upserts, whose cost scales with the batch size rather than the table size.

Each batch appends only its changed rows, tagged with its batch ID, and readers select the latest row per key. Retries
are idempotent: a replayed batch sees the table as it was before its first attempt and appends the same rows again.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.dedupe import first_per_key
from tallymart.operators.frames import union_all
from tallymart.operators.key_ranges import filter_by_key_ranges
from tallymart.sources.storage import child, get_folder_stats
from tallymart.sources.tables import Table
from tallymart.streaming.batches import MicroBatch

# Compact the changes into the base once they exceed this fraction of its size, or exceed its file count.
COMPACTION_SHARE = 0.5
# Skip compaction while the changes are within both of these limits.
FEW_CHANGE_BYTES, FEW_CHANGE_FILES = 64 << 20, 64


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table at `<location>/<name>`: `changes` plus a base alternating between `base_a` and `base_b`."""

    name: str
    columns: str
    key: tuple[str, ...]

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Return the latest row per key, or an empty DataFrame if nothing has been written yet."""
        return self._newest(self._versions(spark, location)).drop("load_batch")

    def read_before(
        self, batch: MicroBatch, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the snapshot before `batch`. If `keys` is given, rows with other leading keys may be pruned."""
        if not batch.id:
            return self._layer("changes").empty(batch.spark).drop("load_batch")
        versions = self._versions(batch.spark, batch.target).where(
            F.col("load_batch") < batch.id
        )
        return self._newest(
            filter_by_key_ranges(versions, keys, self.key[0]) if keys else versions
        ).drop("load_batch")

    def upsert(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Upsert a batch's rows, which must be unique by key."""
        versions = rows.withColumn("load_batch", F.lit(batch.id)).sortWithinPartitions(
            *self.key
        )
        self._layer("changes" if batch.id else "base_a").append(versions, batch.target)
        self._compact_if_due(batch)

    def _compact_if_due(self, batch: MicroBatch) -> None:
        """Compact the live rows into the standby base, clustered by key, if the changes exceed a threshold.

        The other layers are truncated only afterwards, so a failure at any point loses no live rows.
        """
        changes, *bases = layers = self._layers()
        stats = {
            layer: get_folder_stats(batch.spark, layer.path(batch.target))
            for layer in layers
        }
        standby, active = sorted(bases, key=stats.get)
        exceeds_size_limit = stats[changes].bytes > max(
            COMPACTION_SHARE * stats[active].bytes, FEW_CHANGE_BYTES
        )
        if exceeds_size_limit or stats[changes].files > max(
            stats[active].files, FEW_CHANGE_FILES
        ):
            # This batch may be replayed, so retain the rows it superseded until the next compaction.
            versions = self._versions(batch.spark, batch.target).withColumn(
                "is_own", F.col("load_batch") == batch.id
            )
            live_rows = self._newest(versions, "is_own")
            standby.append(
                live_rows.repartitionByRange(*self.key).sortWithinPartitions(*self.key),
                batch.target,
            )
            for layer in (active, changes):
                layer.replace(layer.empty(batch.spark), batch.target)

    def _newest(self, versions: DataFrame, *extra_keys: str) -> DataFrame:
        return first_per_key(versions, [*self.key, *extra_keys], [F.desc("load_batch")])

    def _versions(self, spark: SparkSession, location: str) -> DataFrame:
        layer_dfs = [
            layer.read(spark, location)
            for layer in self._layers()
            if layer.exists(spark, location)
        ]
        return (
            union_all(layer_dfs) if layer_dfs else self._layer("changes").empty(spark)
        )

    def _layers(self) -> list[Table]:
        return [self._layer(name) for name in ("changes", "base_a", "base_b")]

    def _layer(self, name: str) -> Table:
        return Table(child(self.name, name), f"{self.columns}, load_batch bigint")
