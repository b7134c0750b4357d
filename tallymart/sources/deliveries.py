"""Ingestion of delivered text files: CSV extracts and tab-separated sheet exports, none of which use quoting.

A delivery is either a directory of UTF-8 files or its archived form, the `landing_lines` feed. Both are read
as raw lines (file_name, line_no, line_text). Spark's CSV reader is not used because column order can differ
between files, and because rejected lines must be preserved verbatim.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallymart.functions.parsing import parse_cell
from tallymart.operators.frames import explode_records
from tallymart.operators.joins import join_lookup
from tallymart.sources.feeds import LANDING_LINES
from tallymart.sources.storage import (
    computed_once,
    materialize,
    new_scratch_path,
    resolve_data_dir,
    scratch_folder,
)
from tallymart.sources.tables import Table, replace_tables

LINE_COLUMNS = ("file_name", "line_no", "line_text")
QUARANTINE_COLUMNS = f"{LANDING_LINES.columns}, reason string"

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"


@dataclass(frozen=True)
class FileLayout:
    """Layout of a delimited file type, identified by a case-sensitive file name prefix.

    The first `heading_lines` lines are headers. Fields follow the order of `columns` unless `column_name` is
    set, in which case it maps each header field on line 1 to a column name.
    """

    prefix: str
    separator: str
    columns: str
    heading_lines: int = 0
    column_name: Callable[[Column], Column] | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


def ingest(
    spark: SparkSession,
    delivery: str,
    layout: FileLayout,
    table: Table,
    location: str | None,
    check: Callable[[DataFrame], DataFrame] | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Load the layout's files, overwriting `table` with accepted lines and its quarantine table with rejected ones.

    `check` overrides `check_lines`, and `finish` transforms accepted lines into table rows. Returns the stored
    rows. If `location` is not set, the tables are written to a new directory under spark.checkpoint.dir.
    """
    source_dir = resolve_data_dir(spark, delivery)
    location = location or new_scratch_path(spark, "model")
    with scratch_folder(spark) as scratch_dir:
        fields_df = read_fields(spark, source_dir, layout, scratch_dir)
        validated_df = check(fields_df) if check else check_lines(fields_df, layout)
        text_if_rejected = F.when(F.col("outcome") == REJECTED, F.col("line_text"))
        with computed_once(
            validated_df.withColumn("line_text", text_if_rejected)
        ) as lines_df:
            accepted_df = (
                finish(filter_accepted(lines_df))
                if finish
                else filter_accepted(lines_df)
            )
            replace_tables(
                {
                    table: accepted_df,
                    get_quarantine_table(table): filter_rejected(lines_df),
                },
                location,
            )
    return table.read(spark, location)


def read_fields(
    spark: SparkSession, delivery: str, layout: FileLayout, scratch_dir: str
) -> DataFrame:
    """Read the data lines of the layout's files, with one string column per field and a `header_ok` flag.

    Fields are trimmed of spaces. Empty or missing fields become null, and extra fields are ignored.
    The result may depend on intermediate tables in `scratch_dir`.
    """
    if LANDING_LINES.exists(spark, delivery):
        lines_df = LANDING_LINES.read(spark, delivery).where(
            F.col("file_name").startswith(layout.prefix)
        )
    else:
        raw_df = spark.read.text(delivery, pathGlobFilter=f"{layout.prefix}*")
        lines_df = (
            _read_numbered_lines(raw_df, scratch_dir)
            if layout.heading_lines
            else _read_unnumbered_lines(raw_df)
        )
    return (
        _parse_fields_by_header(lines_df, layout, scratch_dir)
        if layout.column_name
        else parse_fields_by_position(lines_df, layout)
    )


def stream_lines(
    spark: SparkSession, delivery: str, layout: FileLayout, max_bytes_per_batch: int
) -> DataFrame:
    """Stream lines from files as they arrive. The layout must have no header lines."""
    if LANDING_LINES.exists(spark, delivery):
        archive_df = LANDING_LINES.stream(spark, delivery, max_bytes_per_batch)
        return archive_df.where(F.col("file_name").startswith(layout.prefix))
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
    return _read_unnumbered_lines(
        reader.text(delivery, pathGlobFilter=f"{layout.prefix}*")
    )


def parse_fields_by_position(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse lines whose fields are in schema order. See `read_fields` for the output format."""
    data_df = (
        lines_df.where(F.col("line_no") > layout.heading_lines)
        if layout.heading_lines
        else lines_df
    )
    return _extract_fields(data_df.withColumn("header_ok", F.lit(True)), layout, F.lit)


def check_lines(
    cells: DataFrame, layout: FileLayout, skip: Column | None = None
) -> DataFrame:
    """Cast fields to their schema types and tag each line with an `outcome` and, if rejected, a `reason`.

    Lines are skipped if all fields are null or the raw string fields match `skip`. A line is rejected if a field
    is malformed or a NOT NULL field is missing. An invalid header rejects every line in the file.
    """
    raw_cols = {name: F.col(name) for name in layout.schema.names}
    typed_cols = {name: F.col(f"_typed_{name}") for name in raw_cols}
    errors = []
    for field in layout.schema:
        raw_col = raw_cols[field.name]
        typed_col = typed_cols[field.name]
        if not field.nullable:
            errors.append(F.when(raw_col.isNull(), f"missing {field.name}"))
        if not isinstance(field.dataType, StringType):
            errors.append(
                F.when(
                    raw_col.isNotNull() & typed_col.isNull(), f"malformed {field.name}"
                )
            )

    is_blank = F.coalesce(*raw_cols.values()).isNull()
    status = (
        F.when(~F.col("header_ok"), "wrong header")
        .when(is_blank if skip is None else is_blank | skip, SKIPPED)
        .otherwise(F.coalesce(*errors, F.lit(ACCEPTED)))
    )
    typed_df = cells.withColumns(
        {
            f"_typed_{f.name}": parse_cell(raw_cols[f.name], f.dataType)
            for f in layout.schema
        }
    )
    validated_df = typed_df.select(
        *LINE_COLUMNS,
        *(typed_cols[name].alias(name) for name in typed_cols),
        status.alias("_verdict"),
    )
    is_rejected = ~F.col("_verdict").isin(ACCEPTED, SKIPPED)
    outcome = F.when(is_rejected, REJECTED).otherwise(F.col("_verdict"))
    # The generator blocks predicate pushdown, so filtering on the outcome does not parse each line again.
    result_df = validated_df.select(
        "*",
        explode_records(
            [{"outcome": outcome, "reason": F.when(is_rejected, F.col("_verdict"))}]
        ),
    )
    return result_df.drop("_verdict")


def filter_accepted(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("outcome") == ACCEPTED)


def filter_rejected(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(F.col("outcome") == REJECTED)


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for lines rejected while loading `table`."""
    return Table(f"quarantine_{table.name}", QUARANTINE_COLUMNS)


def _split_line(layout: FileLayout) -> Column:
    """Split a line into fields, leaving any beyond the schema unsplit in one trailing element."""
    return F.split("line_text", layout.separator, len(layout.schema) + 1)


def _extract_fields(
    lines_df: DataFrame, layout: FileLayout, get_position: Callable[[int], Column]
) -> DataFrame:
    """Extract one string column per field. `get_position` maps a schema index to the field's position in the line."""
    names = layout.schema.names
    split_df = lines_df.select("*", _split_line(layout).alias("_cells"))
    field_cols = (
        F.trim(F.get("_cells", get_position(i))).alias(name)
        for i, name in enumerate(names)
    )
    trimmed_df = split_df.select(*LINE_COLUMNS, "header_ok", *field_cols)
    return trimmed_df.withColumns(
        {name: F.when(F.col(name) != "", F.col(name)) for name in names}
    )


def _parse_fields_by_header(
    lines_df: DataFrame, layout: FileLayout, scratch_dir: str
) -> DataFrame:
    """Parse fields in each file's header order. A header (line 1) is valid if it lists exactly the schema's columns."""
    expected_names = layout.schema.names
    header_names = F.transform(
        _split_line(layout), lambda field: layout.column_name(F.trim(field))
    )
    positions = F.transform(
        F.lit(expected_names),
        lambda name: (F.array_position("names", name) - 1).cast("int"),
    )
    headers_df = (
        lines_df.where(F.col("line_no") == 1)
        .select("file_name", header_names.alias("names"))
        .where(F.sort_array("names") == F.lit(sorted(expected_names)))
        .select("file_name", positions.alias("_positions"))
    )
    lines_df = join_lookup(
        lines_df, materialize(headers_df, scratch_dir), ["file_name"]
    )
    header_ok = F.col("_positions").isNotNull()
    data_df = lines_df.where(
        (F.col("line_no") > layout.heading_lines) | ~header_ok
    ).withColumn("header_ok", header_ok)
    return _extract_fields(data_df, layout, F.col("_positions").getItem)


def _decoded_file_name() -> Column:
    """Decode the percent-encoded file name reported by Spark, preserving literal '+' characters."""
    return F.url_decode(
        F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    ).alias("file_name")


def _read_unnumbered_lines(raw_df: DataFrame) -> DataFrame:
    """Return lines with a null `line_no`, avoiding an extra pass when line position is irrelevant."""
    return raw_df.select(
        _decoded_file_name(),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _read_numbered_lines(raw_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Number the lines of each file without shuffling the whole file into one partition.

    Lines are counted per file block, and a running total of those counts gives each block's offset.
    """
    lines_df = materialize(
        raw_df.select(
            _decoded_file_name(),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        ),
        scratch_dir,
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = materialize(
        blocks_df.select(
            "file_name", "block", (last_line_no - F.col("last")).alias("shift")
        ),
        scratch_dir,
    )
    return join_lookup(lines_df, offsets_df, ["file_name", "block"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )
