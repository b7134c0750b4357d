"""Write, normalise and read WARC archives.

An archive compressed as a single gzip stream is not splittable. Normalising decompresses it once, rewrites each record
as a separate gzip member, and stores each member's offset and length in a sidecar index. Any number of tasks can then
read the same archive in parallel.

Tasks read and write files directly, on any file system that pyarrow supports. Each step returns a manifest of the
files committed by its successful tasks, and the next step reads only those, so the pipeline tolerates executor loss.
"""

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.llm.batches import Batches
from tallymart.llm.runtime import ship_package, to_utf8_bytes, workspace
from tallymart.sources.storage import child, resolve_hadoop_path, new_scratch_path

# The standard WARC profile for a revisit record that references an earlier record with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
RECORD_END = b"\r\n\r\n"

ARCHIVE_BYTES = 1 << 30
BYTES_PER_READ = 1 << 24
COPY_BYTES = 1 << 20
ROWS_PER_BATCH = 256
MAX_FILE_TASKS = 100_000

RECORD_COLUMNS = """record_id string, record_type string, url string, page_id long, refers_to long, payload binary,
    payload_bytes long, payload_digest string, path string, offset long"""


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page (page_id, url, html) to single-stream gzip archives and return (path, n_records).

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID becomes a response and the
    others become revisits that reference it. Output rolls over to a new archive at `archive_bytes` uncompressed bytes.

    Null html becomes an empty payload, a null URL becomes 'about:blank', and other URLs are percent-encoded as needed.
    Null IDs sort lowest, and rows tied for the largest ID all become responses. Payloads are never truncated. Empty
    input produces no archives. Other columns are ignored.
    """
    spark = pages.sparkSession
    folder = _prepare_folder_uri(spark, folder, "archives")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_id = F.col("page_id").cast("long")
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    captures = pages.select(
        page_id.alias("page_id"),
        url.alias("url"),
        to_utf8_bytes("html").alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1, the digest stored in WARC records, has known collisions.
    captures = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first_row in rows:
            path = child(folder, f"part-{uuid.uuid4().hex}.warc.gz")
            n_records = 0
            with (
                _open_atomic_output(path) as file,
                gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
            ):
                for capture in chain([first_row], rows):
                    stream.write(_serialise_record(capture, warc_date))
                    n_records += 1
                    if stream.tell() >= archive_bytes:
                        break
            yield {"path": path, "n_records": n_records}

    with workspace(spark, "manifest") as work:
        dedup_candidates = captures.where(F.length("payload") >= min_revisit_bytes)
        original = F.max(F.struct("page_id", "url")).alias("original")
        payload_groups = dedup_candidates.groupBy("content").agg(
            original, F.count("*").alias("n")
        )
        originals = work.save(payload_groups.where("n > 1").drop("n"))
        return work.keep(
            _map_partitions(
                captures.join(originals, "content", "left"),
                write_partition,
                "path string, n_records long",
            )
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return a manifest (path) of the .warc.gz files in a folder, for use with externally written archives."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files.select(F.col("_metadata.file_path").alias("path"))


def normalise_archives(manifest: DataFrame, folder: str | None = None) -> DataFrame:
    """Rewrite the archives in a manifest with one gzip member per record and return (path, index_path, n_records).

    Records of any size are streamed byte for byte. The index has one JSON line per record, with its offset, length,
    ID, type and URL. Multi-member archives are also accepted. Null paths are dropped and the rest are deduplicated.
    A truncated or malformed archive fails the job to avoid silently losing records.
    """
    spark = manifest.sparkSession
    folder = _prepare_folder_uri(spark, folder, "archives")

    def normalise_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            # Prefix a hash of the source folder, since archives in different folders may share a name.
            source_folder, _, name = row["path"].rpartition("/")
            path = child(
                folder,
                f"{hashlib.sha256(source_folder.encode()).hexdigest()[:16]}-{name}",
            )
            yield {
                "path": path,
                "index_path": f"{path}.idx",
                "n_records": _normalise_archive(row["path"], path),
            }

    with workspace(spark, "manifest") as work:
        paths = _repartition_per_file(
            work.save(manifest.select("path").dropna().distinct()), "path"
        )
        return work.keep(
            _map_partitions(
                paths,
                normalise_partition,
                "path string, index_path string, n_records long",
            )
        )


def read_records(
    manifest: DataFrame, bytes_per_read: int = BYTES_PER_READ
) -> DataFrame:
    """Read records from normalised archives, using their indexes to plan splits of about `bytes_per_read` bytes.

    For a response, `payload_bytes` and `payload_digest` (hex SHA-1) are computed from the stored `payload`. A revisit
    has no payload; it reports the original payload's size and digest, and `refers_to` holds the response's page ID.
    Records written by other tools have no page IDs.
    """

    def plan_splits(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            splits = {}
            with _open_input_file(row["index_path"]) as index_file:
                for entry in map(json.loads, index_file.read().splitlines()):
                    split = {
                        "path": row["path"],
                        "offset": entry["offset"],
                        "lengths": [],
                    }
                    splits.setdefault(entry["offset"] // bytes_per_read, split)[
                        "lengths"
                    ].append(entry["length"])
            yield from splits.values()

    def read_splits(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_input_file(row["path"]) as file:
                members, start = (
                    memoryview(file.read_at(sum(row["lengths"]), row["offset"])),
                    0,
                )
            for length in row["lengths"]:
                record = _parse_record(
                    zlib.decompress(members[start : start + length], wbits=31)
                )
                yield record | {"path": row["path"], "offset": row["offset"] + start}
                start += length

    with workspace(manifest.sparkSession, "stretches") as work:
        indexes = manifest.select("path", "index_path")
        splits = work.keep(
            _map_partitions(
                indexes, plan_splits, "path string, offset long, lengths array<long>"
            )
        )
    return _map_partitions(
        _repartition_per_file(splits, "path", "offset"), read_splits, RECORD_COLUMNS
    )


def _serialise_record(capture: Mapping, warc_date: str) -> bytes:
    """Serialise a page as a WARC response or revisit record."""
    payload = capture["payload"]
    original = capture["original"]
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )

    def build_record_id(page: Mapping) -> str:
        name = f"{page['url']} {page['page_id']} {capture['content'].hex()} {warc_date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(capture),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(capture["url"], URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": capture["page_id"],
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = quote(original["url"], URL_PUNCTUATION)
        fields["WARC-Refers-To-Date"] = warc_date
        fields["Refers-To-Page-ID"] = original["page_id"]
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, RECORD_END])


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name, skipping the first line."""
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(RECORD_END)
    fields = _parse_header_fields(header)
    http_header = b""
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(RECORD_END)
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(_parse_header_fields(http_header).get("content-length"))
        digest = _digest_to_hex(fields.get("warc-payload-digest", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _digest_to_hex(labelled_digest: str) -> str | None:
    """Convert a base32 or hex digest such as 'sha1:3I42H3S6...' to hex. Return None if it is not SHA-1."""
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def _normalise_archive(source_uri: str, target_uri: str) -> int:
    n_records = 0
    with (
        _open_input_file(source_uri) as file,
        gzip.GzipFile(fileobj=file, mode="rb") as stream,
        _open_atomic_output(f"{target_uri}.idx") as index_file,
        _open_atomic_output(target_uri) as output,
    ):
        while header := _read_next_header(stream, source_uri):
            fields, offset, compressor = (
                _parse_header_fields(header),
                output.tell(),
                zlib.compressobj(wbits=31),
            )
            output.write(compressor.compress(header))
            remaining_bytes = int(fields["content-length"])
            while remaining_bytes:
                if not (chunk := stream.read(min(remaining_bytes, COPY_BYTES))):
                    raise ValueError(f"'{source_uri}' ends inside a record.")
                output.write(compressor.compress(chunk))
                remaining_bytes -= len(chunk)
            output.write(compressor.compress(RECORD_END) + compressor.flush())
            entry = {
                "offset": offset,
                "length": output.tell() - offset,
                "id": fields.get("warc-record-id"),
                "type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            index_file.write(f"{json.dumps(entry)}\n".encode())
            n_records += 1
    return n_records


def _read_next_header(stream: BinaryIO, source_uri: str) -> bytes:
    """Read the next record header, including its terminating blank line. Return empty bytes at EOF."""
    while (header := stream.readline(COPY_BYTES)) == b"\r\n":
        pass
    while header and not header.endswith(RECORD_END):
        line = stream.readline(COPY_BYTES)
        if not line or not header.startswith(b"WARC/") or len(header) > 64 * COPY_BYTES:
            raise ValueError(f"'{source_uri}' has a malformed record header.")
        header += line
    if (
        header
        and not _parse_header_fields(header).get("content-length", "").isdecimal()
    ):
        raise ValueError(f"'{source_uri}' has a record without a length.")
    return header


def _map_partitions(df: DataFrame, partition_fn, schema_ddl: str) -> DataFrame:
    """Apply `partition_fn` to each partition. It takes an iterator of row dicts and yields row dicts."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def iter_rows(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()

    def map_batches(batches: Batches) -> Batches:
        for output_rows in batched(partition_fn(iter_rows(batches)), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema_ddl)


def _repartition_per_file(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartitionByRange(min(max(df.count(), 1), MAX_FILE_TASKS), *keys)


def _prepare_folder_uri(spark: SparkSession, folder: str | None, purpose: str) -> str:
    """Create `folder` (by default a new shared scratch folder) and return a qualified URI that any task can resolve."""
    file_system, path = resolve_hadoop_path(
        spark, folder or new_scratch_path(spark, purpose)
    )
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary output file that is renamed to `uri` on success and deleted on failure."""
    file_system, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    file = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=COPY_BYTES
    )
    try:
        with file:
            yield file
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
