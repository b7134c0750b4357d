"""Tables stored as plain Parquet directories with a declared schema, key and partitioning."""

import secrets
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.functions.conditions import any_of
from tallymart.operators.constraints import ForeignKey
from tallymart.operators.key_ranges import filter_by_key_ranges
from tallymart.session import run_concurrently
from tallymart.sources.storage import (
    child,
    exists,
    require_safe_to_overwrite,
    unsorted_writes,
)

# Adds a table's remaining columns to a DataFrame that already has its key columns.
PostProcessor = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at `<location>/<name>`.

    Parquet enforces no constraints. NOT NULL in `columns` and `foreign_keys` (column to parent table)
    are declarative and are validated by the load jobs.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    foreign_keys: Mapping[str, "Table"] = field(default_factory=dict, compare=False)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    @property
    def links(self) -> list[ForeignKey]:
        return [
            ForeignKey(self.name, name, parent.name, parent.key[0])
            for name, parent in self.foreign_keys.items()
        ]

    def path(self, location: str) -> str:
        return child(location, self.name)

    def exists(self, spark: SparkSession, location: str) -> bool:
        return exists(spark, self.path(location))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in self.schema
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (f"NULL AS `{name}`" for name in self.schema.names)
        return self.conform(spark.range(1).selectExpr(*null_exprs)).limit(0)

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(location))
            .select(*self.schema.names)
        )

    def read_or_empty(self, spark: SparkSession, location: str) -> DataFrame:
        return (
            self.read(spark, location)
            if self.exists(spark, location)
            else self.empty(spark)
        )

    def incomplete(self, df: DataFrame) -> DataFrame:
        """Return stored rows with a null in a required column. Parquet statistics let the scan skip other row groups."""
        has_required_null = any_of(
            F.isnull(name) for name in self.required if name != self.partition_by
        )
        if self.partition_by not in self.required:
            return df.where(has_required_null)
        # Filter separately, because a predicate mixing partition and data columns would not be pushed down.
        is_null_partition = F.isnull(self.partition_by)
        return df.where(is_null_partition).union(
            df.where(~is_null_partition & has_required_null)
        )

    def replace(self, df: DataFrame, location: str) -> None:
        """Overwrite the entire table with `df`."""
        require_safe_to_overwrite(df.sparkSession, self.path(location))
        self._write(df, location, "overwrite", {"partitionOverwriteMode": "static"})

    def replace_partitions(self, df: DataFrame, location: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(df, location, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def append(self, df: DataFrame, location: str) -> None:
        """Append rows, creating the table if it does not exist."""
        # With the default attempt ID, the commit would also publish task output left behind by a killed job.
        attempt_id = 1 + secrets.randbelow(2**31 - 2)
        self._write(
            df, location, "append", {"mapreduce.job.application.attempt.id": attempt_id}
        )

    def insert_or_ignore(
        self,
        df: DataFrame,
        location: str,
        source: DataFrame | None = None,
        post_process: PostProcessor | None = None,
    ) -> None:
        """Insert rows whose key is not yet in the table, leaving existing rows unchanged. `df` must be unique by key.

        The first key column must be an integer. If `df` is expensive to compute, pass its `source` to read that
        column from instead. Expensive columns can be deferred to `post_process`, which receives only the new rows.
        """
        if self.exists(df.sparkSession, location):
            existing_df = filter_by_key_ranges(
                self.read(df.sparkSession, location), source or df, self.key[0]
            )
            df = df.join(existing_df, list(self.key), "left_anti")
        self.append(post_process(df) if post_process else df, location)

    def _write(
        self, df: DataFrame, location: str, mode: str, options: Mapping[str, object]
    ) -> None:
        writer = self.conform(df).write.format("parquet").mode(mode).options(**options)
        with unsorted_writes(df.sparkSession):
            writer.save(self.path(location), partitionBy=self.partition_by)


def replace_tables(dfs_by_table: Mapping[Table, DataFrame], location: str) -> None:
    """Overwrite several tables under `location` concurrently."""
    spark = next(iter(dfs_by_table.values())).sparkSession
    run_concurrently(
        spark,
        (partial(table.replace, df, location) for table, df in dfs_by_table.items()),
    )
