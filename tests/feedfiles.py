"""Helpers for writing small test feeds and delivery files from inline rows."""

import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymart.sources.feeds import FEEDS, Feed

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
RECEIVED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)

_PRIMITIVE_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _arrow_type(type_name: str) -> pa.DataType:
    if type_name.startswith("array<"):
        return pa.list_(_arrow_type(type_name[len("array<") : -1]))
    if type_name.startswith("decimal"):
        return pa.decimal128(*map(int, re.findall(r"\d+", type_name)))
    return _PRIMITIVE_TYPES[type_name]


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return (
        date.fromisoformat(value)
        if pa.types.is_date(data_type) and isinstance(value, str)
        else value
    )


def make_records(columns: str, *rows: tuple, **constants) -> list[dict]:
    """Build records from space-separated column names and row tuples, adding `constants` to each."""
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in rows]


def make_feed_table(feed: Feed, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the feed's schema.

    Dates may be ISO strings and decimals may be any numeric type. Missing columns default to null.
    """
    column_specs = (column.split() for column in re.split(r",\s+", feed.columns))
    schema = pa.schema(
        [(name, _arrow_type(data_type)) for name, data_type in column_specs]
    )
    return pa.Table.from_pylist(
        [
            {c.name: _coerce_value(row.get(c.name), c.type) for c in schema}
            for row in rows
        ],
        schema,
    )


def write_feeds(folder: Path, **rows_by_feed: Iterable[Mapping]) -> str:
    """Write every feed to `folder` as Parquet and return the directory path. Unspecified feeds are empty."""
    assert set(rows_by_feed) <= set(FEEDS_BY_NAME)
    folder.mkdir(parents=True, exist_ok=True)
    for feed in FEEDS:
        pq.write_table(
            make_feed_table(feed, rows_by_feed.get(feed.name, [])), feed.path(folder)
        )
    return str(folder)


def landing_lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    """Write text files to a delivery directory and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_landing_files(data_dir: str) -> dict[str, list[str]]:
    """Reconstruct each text file's lines from the landing_lines feed in `data_dir`."""
    files = {}
    for row in sorted(
        read_feed_rows(data_dir, "landing_lines"), key=lambda row: row["line_no"]
    ):
        files.setdefault(row["file_name"], []).append(row["line_text"])
    return files


def read_feed_rows(data_dir: str, feed_name: str) -> list[dict]:
    return pq.read_table(FEEDS_BY_NAME[feed_name].path(data_dir)).to_pylist()
