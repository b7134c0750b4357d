"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column for `select` that produces one row per record.

    Values may be columns or literals, and each field must have the same type in all records.
    """
    first, *rest = records
    values = (F.lit(record[name]) for record in (first, *rest) for name in first)
    return F.stack(F.lit(1 + len(rest)), *values).alias(*first)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame of literals in the JVM to avoid starting a Python worker. Integers are cast to long."""

    def cast_int_to_long(value: object) -> object:
        return F.lit(value).cast("long") if type(value) is int else value

    stack_expr = explode_records(
        {name: cast_int_to_long(value) for name, value in record.items()}
        for record in records
    )
    return spark.range(1, numPartitions=1).select(stack_expr)
