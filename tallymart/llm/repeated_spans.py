"""Exact substring deduplication across a corpus using sharded suffix arrays.

A window is a substring of `min_bytes` bytes. Its core is a minimizer: a shorter substring selected from the window's
content alone. Consecutive windows with the same core form a piece. Identical windows therefore belong to pieces with
identical cores anywhere in the corpus, so sharding by core never misses a repeat.

The first shuffle contains only piece hashes. Cores that occur once cannot belong to a repeat, and identical pieces are
counted rather than copied. Distinct pieces that share a core are fetched and indexed in suffix arrays, whose longest
common prefixes (LCP) identify the repeated windows. A skewed core, with too many distinct pieces for one shard, is
handled by splitting its pieces again with longer cores, up to the full window.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallymart.llm.batches import (
    Batches,
    find_run_bounds,
    iter_text_batches,
    align_batches_to_groups,
)
from tallymart.llm.hashing import eight_byte_view
from tallymart.llm.runtime import (
    Workspace,
    bloom_prefilter,
    pack_input_columns,
    row_key,
    unpack_input_columns,
    to_utf8_bytes,
    workspace,
)
from tallymart.llm.suffix_array import build_permuted_lcp_array, build_suffix_array

SHARD_BYTES = 1 << 20
PIECES_PER_CORE = 256
MIN_WINDOW_BYTES = 16
CORE_MARKER_FORMAT = b"\xfe%05x\xff"

# A text or piece is identified by its document's row key and `base`, its starting byte offset in the document.
ROW_KEY_SCHEMA = "row_key struct<id: long, text: long>"
PIECE_SCHEMA = f"{ROW_KEY_SCHEMA}, base long, start long, length long, end long, copies long, core long, digest long"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    pieces_per_core: int = PIECES_PER_CORE,
    report_bytes: int | None = None,
) -> DataFrame:
    """Remove every repeated substring of at least `min_bytes` bytes from the documents (doc_id, text).

    All occurrences are detected on the original input and removed, including overlapping ones and those within one
    document. Matches never cross document boundaries. The added columns are `n_bytes` (UTF-8 length of the text),
    `removed` (maximal runs, as start and end byte offsets), `kept_bytes`, and `kept_text`, which also drops partial
    characters left at span boundaries. Pieces are treated as identical if their 64-bit hashes and cores match.

    Set `report_bytes` to also report repeats that are too short to remove. This adds a `repeated` column with the
    maximal runs covered by repeated substrings of that length, and does not affect what is removed.

    Null text is treated as empty. Texts shorter than `min_bytes` are unchanged, and long ones are searched in full.
    Duplicate rows are separate documents and so match each other; null or duplicate ids have no effect. Empty input
    returns an empty result. Input columns with the same name as an output column are overwritten.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}.")
    if report_bytes is not None and not MIN_WINDOW_BYTES <= report_bytes <= min_bytes:
        raise ValueError(
            f"report_bytes must be between {MIN_WINDOW_BYTES} and min_bytes."
        )
    keyed_docs = docs.select(pack_input_columns(), row_key())
    texts = docs.select(
        row_key(),
        F.lit(0).cast("long").alias("base"),
        to_utf8_bytes("text").alias("data"),
    )
    with workspace(docs.sparkSession, "repeats") as ws:
        if report_bytes:
            repeated_runs = ws.save(
                _find_repeated_runs(texts, report_bytes, pieces_per_core, ws).toDF(
                    "row_key", "repeated"
                )
            )
            texts = ws.save(_extract_long_runs(texts, repeated_runs, min_bytes))
        removed_runs = _find_repeated_runs(texts, min_bytes, pieces_per_core, ws).toDF(
            "row_key", "removed"
        )
        doc_runs = ws.keep(
            removed_runs.join(repeated_runs, "row_key", "right")
            if report_bytes
            else removed_runs
        )

    data = to_utf8_bytes("given.text")
    run_columns = {name: F.coalesce(name, F.array()) for name in doc_runs.columns[1:]}
    with_runs = keyed_docs.join(doc_runs, "row_key", "left").withColumns(
        {"n_bytes": F.length(data).cast("long"), **run_columns}
    )
    gaps = _extract_gaps(data, F.col("removed"))
    kept_columns = {
        "kept_bytes": F.array_join(gaps, "").cast("binary"),
        "kept_text": F.array_join(F.transform(gaps, _trim_partial_utf8), ""),
    }
    return unpack_input_columns(
        with_runs.withColumns(kept_columns), ("n_bytes", *run_columns, *kept_columns)
    )


def _find_repeated_runs(
    texts: DataFrame, min_bytes: int, pieces_per_core: int, ws: Workspace
) -> DataFrame:
    """Return the maximal runs (row_key, runs) covered by repeated windows, omitting documents with no repeats."""
    span_dfs = []
    for core_bytes in (min_bytes // 2, min_bytes - min_bytes // 16, min_bytes):
        spans, texts = _find_repeated_spans(
            texts, min_bytes, core_bytes, pieces_per_core, ws
        )
        span_dfs.append(spans)
        if texts.isEmpty():
            break
    return _merge_spans(reduce(DataFrame.unionByName, span_dfs))


def _extract_long_runs(
    texts: DataFrame, repeated_runs: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the text of each run of shorter repeats that spans at least `min_bytes`.

    Every occurrence of a repeat of `min_bytes` or more lies within one of these runs.
    """
    long_runs = F.filter("repeated", lambda run: run.end - run.start >= min_bytes)
    candidate_runs = repeated_runs.select("row_key", long_runs.alias("runs")).where(
        F.size("runs") > 0
    )

    def extract_run(data: Column, run: Column) -> Column:
        return F.struct(
            run.start.alias("base"),
            _slice_bytes(data, run.start, run.end).alias("data"),
        )

    matched_texts = bloom_prefilter(texts, candidate_runs, "row_key").join(
        candidate_runs, "row_key"
    )
    return matched_texts.select(
        "row_key", F.inline(_extract_slices(F.col("data"), F.col("runs"), extract_run))
    )


def _find_repeated_spans(
    texts: DataFrame,
    min_bytes: int,
    core_bytes: int,
    pieces_per_core: int,
    ws: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated spans (row_key, start, end) and the pieces of skewed cores that need another pass."""

    def split_batches(batches: Batches) -> Batches:
        for batch, data in iter_text_batches(batches):
            if max(map(len, data)) >= min_bytes:
                yield _split_into_pieces(batch, data, min_bytes, core_bytes)

    def search_shards(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(batches, "core"):
            data = batch["data"].to_pylist()
            core_bounds = find_run_bounds(batch["core"].to_numpy())
            shard_ids = np.cumsum([0, *map(len, data)])[core_bounds[:-1]] // SHARD_BYTES
            for start, end in pairwise(core_bounds[find_run_bounds(shard_ids)]):
                yield from _find_repeats_in_shard(
                    batch.slice(start, end - start),
                    data[start:end],
                    min_bytes,
                    core_bytes,
                )

    with workspace(texts.sparkSession, "pieces") as temp_ws:
        pieces = temp_ws.save(texts.mapInArrow(split_batches, PIECE_SCHEMA))
        shared_cores = temp_ws.save(
            pieces.groupBy("core")
            .agg(F.sum("copies").alias("n"))
            .where("n > 1")
            .select("core")
        )
        candidates = temp_ws.save(
            bloom_prefilter(pieces, shared_cores, "core").join(shared_cores, "core")
        )
        representative = F.min(F.struct("row_key", "base", "start", "length")).alias(
            "witness"
        )
        distinct_pieces = temp_ws.save(
            candidates.groupBy("core", "digest").agg(
                F.sum("copies").alias("n"), representative
            )
        )
        fetched_pieces = ws.save(
            _fetch_piece_bytes(texts, distinct_pieces, pieces_per_core, temp_ws)
        )

        duplicate_pieces = candidates.join(
            distinct_pieces.where("n > 1").select("core", "digest"), ["core", "digest"]
        )
        shards = (
            fetched_pieces.where(~F.col("crowded"))
            .repartition("core")
            .sortWithinPartitions("core")
        )
        matched_spans = shards.mapInArrow(
            search_shards, f"{ROW_KEY_SCHEMA}, start long, end long"
        )
        spans = ws.save(
            matched_spans.unionByName(duplicate_pieces.select(*matched_spans.columns))
        )
    return spans, fetched_pieces.where("crowded").select(*texts.columns)


def _fetch_piece_bytes(
    texts: DataFrame, distinct_pieces: DataFrame, pieces_per_core: int, ws: Workspace
) -> DataFrame:
    """Fetch the bytes of one occurrence of each distinct piece that shares its core with another."""
    core_counts = ws.save(distinct_pieces.groupBy("core").count().where("count > 1"))
    request = F.struct(
        "core",
        "witness.start",
        "witness.length",
        (F.col("count") > pieces_per_core).alias("crowded"),
    )
    piece_requests = distinct_pieces.join(core_counts, "core").select(
        "witness.row_key", "witness.base", request.alias("request")
    )
    requests_by_text = ws.save(
        piece_requests.groupBy("row_key", "base").agg(
            F.collect_list("request").alias("requests")
        )
    )

    def extract_piece(data: Column, request: Column) -> Column:
        start = request.start - F.col("base")
        return request.withField(
            "data", _slice_bytes(data, start, start + request.length)
        )

    matched_texts = bloom_prefilter(texts, requests_by_text, "row_key").join(
        requests_by_text, ["row_key", "base"]
    )
    pieces = matched_texts.select(
        "row_key",
        F.inline(_extract_slices(F.col("data"), F.col("requests"), extract_piece)),
    )
    # Deduplicate because duplicate input rows match the same request.
    return pieces.withColumnRenamed("start", "base").drop("length").distinct()


def _split_into_pieces(
    batch: pa.RecordBatch, texts: list[bytes], min_bytes: int, core_bytes: int
) -> pa.RecordBatch:
    """Split texts into pieces, collapsing consecutive duplicates (as in periodic text) into one row with `copies`."""
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    core_starts = _choose_cores(np.frombuffer(data, np.uint8), min_bytes, core_bytes)
    # Windows starting at or after these positions would cross into the next text.
    limits = np.maximum(text_offsets[1:] - min_bytes + 1, text_offsets[:-1])
    bounds = np.unique(
        np.concatenate([find_run_bounds(core_starts), text_offsets, limits])
    )
    text_indices = np.searchsorted(text_offsets, bounds[:-1], side="right") - 1
    in_bounds = bounds[:-1] < limits[text_indices]
    starts = bounds[:-1][in_bounds]
    ends = bounds[1:][in_bounds] + min_bytes - 1
    text_indices = text_indices[in_bounds]

    digests = _hash_spans(data, starts, ends)
    run_bounds = np.union1d(find_run_bounds(digests), find_run_bounds(text_indices))
    first_indices = run_bounds[:-1]
    last_indices = run_bounds[1:] - 1
    starts = starts[first_indices]
    text_indices = text_indices[first_indices]
    base_offsets = batch["base"].to_numpy()[text_indices]
    return pa.record_batch(
        {
            "row_key": batch["row_key"].take(text_indices),
            "base": base_offsets,
            "start": base_offsets + starts - text_offsets[text_indices],
            "length": ends[first_indices] - starts,
            "end": base_offsets + ends[last_indices] - text_offsets[text_indices],
            "copies": np.diff(run_bounds),
            "core": _hash_spans(
                data, core_starts[starts], core_starts[starts] + core_bytes
            ),
            "digest": digests[first_indices],
        }
    )


def _choose_cores(data: np.ndarray, min_bytes: int, core_bytes: int) -> np.ndarray:
    """Return each window's core offset: the candidate start with the smallest eight-byte hash, leftmost on ties."""
    min_keys = eight_byte_view(data)[: len(data) - core_bytes + 1] * np.uint64(
        0x9E3779B97F4A7C15
    )
    min_keys &= np.uint64(0xFFFFFFFF00000000)
    min_keys |= np.arange(len(min_keys), dtype=np.uint64)
    n_covered = 1
    n_candidates = min_bytes - core_bytes + 1
    while step := min(n_covered, n_candidates - n_covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        n_covered += step
    return min_keys.astype(np.uint32)


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _longest_common_prefix_lengths(strings: list[bytes]) -> list[int]:
    """Return the length of each string's longest common prefix with any other string."""
    lcp_lengths = [0] * len(strings)
    for left, right in pairwise(sorted(range(len(strings)), key=strings.__getitem__)):
        size = min(len(strings[left]), len(strings[right]))
        diff_bits = int.from_bytes(strings[left][:size]) ^ int.from_bytes(
            strings[right][:size]
        )
        lcp_lengths[right] = size - (diff_bits.bit_length() + 7) // 8
        lcp_lengths[left] = max(lcp_lengths[left], lcp_lengths[right])
    return lcp_lengths


def _trim_and_deduplicate_pieces(
    pieces: list[bytes], min_bytes: int, core_bytes: int
) -> dict[bytes, list[tuple[int, int]]]:
    """Map each distinct segment that needs suffix sorting to its occurrences, as (piece index, offset).

    A repeat extends from the core only as far as another piece matches, so each piece is trimmed to that range. The
    core, which all of the segment's windows contain, is replaced with a short marker. A marker is an id between two
    bytes that never appear in UTF-8, so it can only match itself.
    """
    core_starts = _choose_cores(
        np.frombuffer(b"".join(pieces), np.uint8), min_bytes, core_bytes
    )
    starts = np.cumsum([0, *map(len, pieces[:-1])])
    core_ids = {}
    segments = {}
    pieces_with_offsets = list(zip(pieces, (core_starts[starts] - starts).tolist()))
    forward_lcp = _longest_common_prefix_lengths(
        [piece[core_offset:] for piece, core_offset in pieces_with_offsets]
    )
    backward_lcp = _longest_common_prefix_lengths(
        [
            piece[: core_offset + core_bytes][::-1]
            for piece, core_offset in pieces_with_offsets
        ]
    )
    for piece_index, (piece, core_offset) in enumerate(pieces_with_offsets):
        start = core_offset + core_bytes - backward_lcp[piece_index]
        end = core_offset + forward_lcp[piece_index]
        if end - start >= min_bytes:
            marker = CORE_MARKER_FORMAT % core_ids.setdefault(
                piece[core_offset : core_offset + core_bytes], len(core_ids)
            )
            segments.setdefault(
                piece[start:core_offset]
                + marker
                + piece[core_offset + core_bytes : end],
                [],
            ).append((piece_index, start))
    return segments


def _find_repeats_in_shard(
    batch: pa.RecordBatch, pieces: list[bytes], min_bytes: int, core_bytes: int
) -> Batches:
    """Yield the spans covered by windows that occur at least twice in these pieces."""
    segments = _trim_and_deduplicate_pieces(pieces, min_bytes, core_bytes)
    window_size = min_bytes - core_bytes + len(CORE_MARKER_FORMAT % 0)
    if not segments:
        return
    data = np.frombuffer(b"".join(segments), np.uint8)
    segment_offsets = np.cumsum([0, *map(len, segments)])
    suffix_array = build_suffix_array(data)
    occurrences = list(segments.values())
    # Adjacent suffixes that start with the same window share an id. Ignore windows that cross a segment boundary.
    window_ids = np.cumsum(
        (build_permuted_lcp_array(data, suffix_array) < window_size)[suffix_array]
    )
    in_bounds = (
        np.repeat(segment_offsets[1:], np.diff(segment_offsets)) - np.arange(len(data))
        >= window_size
    )[suffix_array]
    suffix_array = suffix_array[in_bounds]
    window_ids = window_ids[in_bounds]
    occurrence_counts = np.repeat(
        list(map(len, occurrences)), np.diff(segment_offsets)
    )[suffix_array]
    repeat_starts = np.sort(
        suffix_array[np.bincount(window_ids, occurrence_counts)[window_ids] > 1]
    )

    run_bounds = find_run_bounds(repeat_starts - np.arange(len(repeat_starts)))
    segment_indices = (
        np.searchsorted(segment_offsets, repeat_starts[run_bounds[:-1]], side="right")
        - 1
    )
    matches = np.column_stack(
        [
            segment_indices,
            repeat_starts[run_bounds[:-1]] - segment_offsets[segment_indices],
            np.diff(run_bounds) + min_bytes - 1,
        ]
    ).tolist()
    spans = [
        (piece_index, offset + start, length)
        for segment_index, start, length in matches
        for piece_index, offset in occurrences[segment_index]
    ]
    piece_indices, offsets, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    starts = batch["base"].to_numpy()[piece_indices] + offsets
    yield pa.record_batch(
        {
            "row_key": batch["row_key"].take(piece_indices),
            "start": starts,
            "end": starts + lengths,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array of runs per document."""
    doc_window = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens", F.when(prev_max_end >= F.col("start"), None).otherwise(F.col("start"))
    )
    forward_filled = with_run_starts.withColumn(
        "start", F.max("opens").over(doc_window)
    )
    runs = forward_filled.groupBy("row_key", "start").agg(F.max("end").alias("end"))
    return runs.groupBy("row_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
    )


def _extract_gaps(data: Column, removed_runs: Column) -> Column:
    """Return the substrings between the removed runs. They may not be valid UTF-8."""
    starts = F.array_prepend(removed_runs["end"], 0)
    ends = F.array_append(removed_runs["start"], F.length(data))
    gaps = F.zip_with(starts, ends, lambda start, end: F.array(start, end))
    return _extract_slices(
        data,
        gaps,
        lambda text_bytes, gap: _slice_bytes(text_bytes, gap[0], gap[1]).cast("string"),
    )


def _extract_slices(
    data: Column, spans: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply `slice_fn(data, span)` to each span.

    `data` is bound to a lambda variable because Spark would otherwise copy the column's bytes for every span.
    """
    return F.transform(
        F.array(data),
        lambda text_bytes: F.transform(spans, lambda span: slice_fn(text_bytes, span)),
    )[0]


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _trim_partial_utf8(gap: Column) -> Column:
    return F.coalesce(
        F.try_validate_utf8(gap), F.btrim(F.make_valid_utf8(gap), F.lit("\ufffd"))
    )
