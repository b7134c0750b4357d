"""Build a shard's suffix array by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and its LCP array."""

import numpy as np

from tallymart.llm.batches import find_run_bounds
from tallymart.llm.hashing import eight_byte_view

_PENDING = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order of the suffixes."""
    return _sort_suffixes(np.append(data.astype(np.uint16) + 1, np.uint16(0)))[1:]


def build_permuted_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, per position, the longest common prefix (LCP) length of its suffix and its suffix array predecessor.

    If the same byte precedes both suffixes, the LCP is one less than at the previous position. Only the remaining
    (irreducible) positions are compared (Kärkkäinen, Manzini and Puglisi, 2009), eight bytes at a time.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    preceding_bytes = np.append(np.int16(-1), data)
    positions = np.flatnonzero(preceding_bytes[:-1] != preceding_bytes[predecessors])
    chunks = eight_byte_view(np.append(data, np.zeros(8, np.uint8)))

    match_ends, offset = np.zeros(size, np.int64), 0
    while len(positions):
        max_lcp = size - np.maximum(positions, predecessors[positions])
        diff_bits = (
            chunks[positions + offset] ^ chunks[predecessors[positions] + offset]
        )
        equal_bytes = (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))).astype(np.int64)
            // 8
        )
        match_ends[positions] = positions + np.minimum(offset + equal_bytes, max_lcp)
        offset += 8
        positions = positions[(diff_bits == 0) & (max_lcp > offset)]
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text that ends with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    suffix_array = _induced_sort(text, is_s_type, lms_positions)
    substring_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        suffix_array[is_lms[suffix_array]]
    ]
    names = _name_lms_substrings(text, lms_positions, substring_order)
    suffix_order = (
        substring_order if int(names.max()) + 1 == len(names) else _sort_suffixes(names)
    )
    return _induced_sort(text, is_s_type, lms_positions[suffix_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, those smaller than the next suffix. The last suffix is S-type."""
    bounds = find_run_bounds(text)
    symbols = text[bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(bounds))


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, substring_order: np.ndarray
) -> np.ndarray:
    """Name each leftmost S-type (LMS) substring by its dense rank, so equal substrings share a name."""
    starts = lms_positions[substring_order]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[substring_order]
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    if len(same_length := np.flatnonzero(~is_new)[1:]):
        widths = lengths[same_length]
        offsets = np.cumsum(widths) - widths
        current = np.arange(widths.sum()) + np.repeat(
            starts[same_length] - offsets, widths
        )
        previous = current + np.repeat(
            starts[same_length - 1] - starts[same_length], widths
        )
        is_new[same_length] = np.logical_or.reduceat(
            text[current] != text[previous], offsets
        )
    ranks = np.cumsum(is_new)
    names = np.empty(len(starts), np.min_scalar_type(ranks[-1]))
    names[substring_order] = ranks
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce L-type suffixes forwards and S-type backwards."""
    # Each symbol's bucket holds its L-type suffixes followed by its S-type suffixes.
    sub_bucket_sizes = np.bincount(
        text.astype(np.int64) * 2 + is_s_type, minlength=2 * int(text.max()) + 2
    )
    is_s_slot = np.repeat(np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes)
    bucket_bounds = np.append(0, np.cumsum(sub_bucket_sizes)[1::2])

    # A slot that holds 0 induces nothing, because position 0 has no predecessor.
    suffix_array = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    _append_to_buckets(
        suffix_array[::-1], len(text) - bucket_bounds[1:], text, lms_positions[::-1]
    )
    _run_induction_pass(suffix_array, bucket_bounds[:-1].copy(), text, ~is_s_type)
    suffix_array[1:][is_s_slot[1:]] = _PENDING
    _run_induction_pass(
        suffix_array[::-1], len(text) - bucket_bounds[1:], text, is_s_type
    )
    return suffix_array


def _run_induction_pass(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    text: np.ndarray,
    is_target_type: np.ndarray,
) -> None:
    """Scan the slots once, appending each suffix's predecessor to its bucket if it is of the target type.

    All slots before the first pending one are final, so they are processed as one batch.
    """
    follows_target = np.append(False, is_target_type[:-1])
    offset, chunk_size = 0, 256
    while offset < len(suffix_array):
        chunk = suffix_array[offset : offset + chunk_size]
        if chunk[first_pending := chunk.argmin()] == _PENDING:
            chunk = chunk[:first_pending]
        _append_to_buckets(
            suffix_array, bucket_heads, text, chunk[follows_target.take(chunk)] - 1
        )
        offset = offset + len(chunk)
        chunk_size = 4 * len(chunk) + 256


def _append_to_buckets(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    text: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    symbols = text.take(suffixes)
    symbol_order = symbols.argsort(kind="stable")
    symbols = symbols[symbol_order]
    bounds = find_run_bounds(symbols)
    run_starts = bounds[:-1]
    buckets = symbols[run_starts].astype(np.int64)
    counts = bounds[1:] - run_starts
    suffix_array[
        (bucket_heads[buckets] - run_starts).repeat(counts) + np.arange(len(symbols))
    ] = suffixes[symbol_order]
    bucket_heads[buckets] += counts
