"""JSON documents that bundle several report results for a dashboard."""

import json
import uuid
from collections.abc import Collection, Mapping
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.session import run_concurrently
from tallymart.sources.storage import (
    child,
    entries,
    resolve_hadoop_path,
    materialize,
    scratch_folder,
)

COPY_BUFFER_BYTES = 1 << 16


def write_document(
    spark: SparkSession,
    path: str,
    sections: Mapping[str, DataFrame],
    single: Collection[str] = (),
    fields: Mapping[str, object] | None = None,
) -> None:
    """Write one JSON object containing the constant `fields` and an array of rows per section, preserving row order.

    Sections listed in `single` must have exactly one row and are written as an object instead of an array.
    Executors compute and serialise all sections concurrently. Their output is then streamed into one file, which
    replaces any existing document in a single rename. Missing directories are created. Each record is written on
    its own line so that `read_records` can split the document.
    """
    with scratch_folder(spark) as scratch_dir:
        run_concurrently(
            spark,
            (
                partial(_write_records, df, child(scratch_dir, name))
                for name, df in sections.items()
            ),
        )
        with _open_atomic_writer(spark, path) as output_stream:
            constants = [
                f"{json.dumps(name)}:{json.dumps(value)},"
                for name, value in (fields or {}).items()
            ]
            output_stream.write("".join(["{", *constants]).encode())
            for index, name in enumerate(sections):
                prefix, suffix = ("", "") if name in single else ("[", "]")
                output_stream.write(
                    f"{',' if index else ''}\n{json.dumps(name)}:{prefix}\n".encode()
                )
                _copy_records(spark, child(scratch_dir, name), output_stream)
                output_stream.write(suffix.encode())
            output_stream.write(b"}\n")


def read_document(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` fields of a small document as one row. Fails on invalid JSON or a schema mismatch."""
    return spark.read.schema(schema).json(
        path, multiLine=True, mode="FAILFAST", encoding="UTF-8"
    )


def read_records(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Read a document of any size in parallel, returning each record's `section` and JSON text (`record`).

    The result depends on an intermediate table in `folder`.
    """
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    lines_df = materialize(spark.read.text(path).select(position, "value"), folder)
    text = F.col("value")
    section = F.lit(None).cast("string")
    for (block_start, row_id), header in sorted(
        lines_df.where(text.startswith('"')).collect()
    ):
        is_after_header = F.col("place") > F.struct(
            F.lit(block_start), F.lit(row_id)
        ).cast(lines_df.schema["place"].dataType)
        section = F.when(
            is_after_header, json.loads(header.rpartition(":")[0])
        ).otherwise(section)
    records_df = lines_df.select(
        section.alias("section"), F.ltrim(text, F.lit(",")).alias("record")
    )
    return records_df.where(
        F.col("section").isNotNull() & F.col("record").startswith("{")
    )


def _write_records(rows: DataFrame, folder: str) -> None:
    """Write each row as a comma-prefixed line of JSON, including null fields."""
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    rows.select(F.concat(F.lit(","), record)).write.text(folder, compression="none")


def _copy_records(spark: SparkSession, folder: str, output_stream) -> None:
    """Append the part files in `folder` to the stream, dropping the first record's leading comma."""
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    comma_skipped = False
    for name in entries(spark, folder):
        file_system, part_path = resolve_hadoop_path(spark, child(folder, name))
        with closing(file_system.open(part_path)) as input_stream:
            comma_skipped = comma_skipped or input_stream.read() != -1
            copy_bytes(input_stream, output_stream, COPY_BUFFER_BYTES, False)


@contextmanager
def _open_atomic_writer(spark: SparkSession, path: str):
    """Yield an output stream to a temporary sibling file, which is renamed to `path` on success."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    if file_system.isDirectory(target_path):
        raise IsADirectoryError(f"The document path '{path}' is a folder")
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    try:
        with closing(file_system.create(temp_path, False)) as output_stream:
            yield output_stream
        _rename_with_overwrite(spark, file_system, temp_path, target_path)
    finally:
        file_system.delete(temp_path, False)


def _rename_with_overwrite(
    spark: SparkSession, file_system, source_path, target_path
) -> None:
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context_cls.getFileContext(file_system.getUri(), file_system.getConf()).rename(
        file_system.makeQualified(source_path),
        file_system.makeQualified(target_path),
        options,
    )
