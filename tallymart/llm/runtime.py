"""Shared Spark utilities for the operators: intermediate tables, row keys and input column pass-through."""

import io
import zipfile
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from pathlib import Path
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tallymart
from tallymart.sources.storage import (
    child,
    resolve_hadoop_path,
    materialize,
    new_scratch_path,
    scratch_folder,
)

CODE_ARCHIVE = "tallymart.zip"
_SHIP_PACKAGE_LOCK = Lock()

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size.
BLOOM_WORDS = 1 << 18

WORKSPACE_SPARK_CONF = {
    # Split skewed join keys across tasks, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are never read again once its output is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process text in small chunks, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1536k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
# Limit the size of off-heap buffers, which executors are slow to release.
PARQUET_SETTINGS = {
    # Each vectored read thread holds a buffer the size of a whole column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
    # A page is compressed as a whole, and by default holds at least 100 rows regardless of their size.
    "parquet.page.size.row.check.min": "2",
}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the session's Python workers, wherever it is installed."""
    sc = spark.sparkContext
    package_dir = Path(tallymart.__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if package_dir.is_dir() and not any(
            file.endswith(f"/{CODE_ARCHIVE}") for file in sc.listFiles
        ):
            file_system, path = resolve_hadoop_path(
                spark, child(new_scratch_path(spark, "code"), CODE_ARCHIVE)
            )
            with closing(file_system.create(path)) as stream:
                stream.write(_zip_package(package_dir))
            sc.addPyFile(file_system.makeQualified(path).toString())


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


@dataclass(frozen=True)
class Workspace:
    """Materializes an operator's intermediate results in shared storage, where they survive executor loss."""

    folder: str
    purpose: str

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a temporary table that lasts until the workspace closes.

        Spark cannot optimize a skewed join against an aggregate on the same key, so save the aggregate first.
        """
        return materialize(df, self.folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as a table that outlives the workspace, so the operator's result can read it."""
        return materialize(df, new_scratch_path(df.sparkSession, self.purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Open a workspace for one operator run, applying the Spark and Parquet settings above until it closes."""
    ship_package(spark)
    previous_conf = {name: spark.conf.get(name) for name in WORKSPACE_SPARK_CONF}
    previous_conf |= {name: spark.conf.get(name, None) for name in PARQUET_SETTINGS}
    try:
        for name, value in (WORKSPACE_SPARK_CONF | PARQUET_SETTINGS).items():
            spark.conf.set(name, value)
        with scratch_folder(spark) as folder:
            yield Workspace(folder, purpose)
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a non-null key from a document's id and text, so null and duplicate ids need no special handling."""
    return F.struct(
        F.xxhash64("doc_id").alias("id"),
        F.xxhash64(to_utf8_bytes("text")).alias("text"),
    ).alias("row_key")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` with a Bloom filter of the keys in `keys_df`, so rejected rows are never shuffled.

    All matching rows are kept, along with some false positives. The false positive rate grows with the number of
    keys, and from about ten million keys nearly every row passes.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(BLOOM_WORDS))
    one = F.lit(1).cast("long")
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, shift).cast("int"))
        for shift in (40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = F.broadcast(
        keys_df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    return df.join(
        bloom,
        (word_index == F.col("word")) & (F.col("bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def pack_input_columns() -> Column:
    """Pack all input columns into the struct column `given` to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("given")


def unpack_input_columns(df: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    """Select the packed input columns, then the result columns, which replace input columns of the same name."""
    input_columns = [
        name
        for name in df.schema["given"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("given")[name].alias(name) for name in input_columns), *result_columns
    )
