"""CSV exports for downstream tools: UTF-8, a header in every file, and values quoted only when needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.storage import require_safe_to_overwrite, unsorted_writes

# Quoted values may span lines, so the files are not splittable. Cap their size to keep reads parallel.
MAX_ROWS_PER_FILE = 3_000_000

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite `folder` with a CSV export, optionally partitioned by the `partition_by` columns."""
    require_safe_to_overwrite(df.sparkSession, folder)
    writer = df.write.options(
        **CSV_OPTIONS,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
        partitionOverwriteMode="static",
    )
    with unsorted_writes(df.sparkSession):
        writer.partitionBy(*partition_by).csv(folder, mode="overwrite")


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on any malformed record."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .csv(folder, multiLine=True, mode="FAILFAST")
    )
