"""Assign row numbers to a stored table without a shuffle.

Spark packs a table's files into tasks by size, so a sorted table is not read back in sorted order.
The order can be recovered from the file names and each row's index within its file.
"""

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.runtime import pack_input_columns, unpack_input_columns
from tallymart.operators.joins import join_lookup
from tallymart.sources.storage import materialize, new_scratch_path


def with_row_numbers(df: DataFrame, output_col: str) -> DataFrame:
    """Add zero-based row numbers to a Parquet table in storage order.

    Any other input is first materialized to shared storage in its current order. Only per-file row counts are
    collected to the driver. Empty input returns an empty result, and an existing `output_col` is replaced.
    """
    spark = df.sparkSession
    table = (
        df
        if _is_parquet_scan(df)
        else materialize(df, new_scratch_path(spark, "ordered"))
    )
    metadata = table.metadataColumn("_metadata")
    with_metadata = table.select(
        pack_input_columns(),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
    )
    row_counts = dict(with_metadata.groupBy("file").count().collect())
    files = sorted(row_counts, key=_natural_sort_key)
    starts = list(accumulate(map(row_counts.get, files), initial=0))[:-1]
    offsets = pa.table(
        {"file": pa.array(files, pa.string()), "start": pa.array(starts, pa.int64())}
    )
    with_offsets = join_lookup(with_metadata, spark.createDataFrame(offsets), ["file"])
    return unpack_input_columns(
        with_offsets.withColumn(output_col, F.col("start") + F.col("row")),
        (output_col,),
    )


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether the plan is a full Parquet scan with only projections applied."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _natural_sort_key(path: str) -> list[str | int]:
    """Return a natural sort key, so that part-99999 sorts before part-100000."""
    return [
        int(part) if index % 2 else part
        for index, part in enumerate(re.split(r"([0-9]+)", path))
    ]
