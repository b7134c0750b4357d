"""Store texts as token IDs so that multi-pass jobs tokenize and hash them only once.

Each row holds several texts, each encoded as BEGIN, its word tokens and END. Frequent words have vocabulary IDs
starting at FIRST_WORD; all other words are represented by negative hashes.
"""

import struct

import numpy as np
import pyarrow as pa

BEGIN, END, FIRST_SHAPE, FIRST_WORD = 0, 1, 2, 258
TOKEN_SCHEMA = "texts array<struct<row: long, text_key: long, language: long>>, data binary, in_stock binary"

_HEADER = struct.Struct("<qq")


def pack(values: np.ndarray) -> bytes:
    """Encode 64-bit integers as compressed bytes. Values that fit in three bytes are stored most compactly."""
    wide_indices = np.flatnonzero(values.view(np.uint64) >= (1 << 24) - 1)
    narrow = values.astype(np.uint32) + np.uint32(1)
    narrow[wide_indices] = 0
    raw = b"".join(
        [
            *((narrow >> shift).astype(np.uint8) for shift in (0, 8, 16)),
            values[wide_indices].astype("<i8"),
        ]
    )
    return _HEADER.pack(len(values), len(raw)) + pa.compress(raw, "zstd", asbytes=True)


def _split_packed_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decompress packed data into three byte planes (least significant first) and the values too wide for them."""
    count, raw_size = _HEADER.unpack_from(data)
    raw = pa.decompress(data[_HEADER.size :], raw_size, "zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8, 3 * count).reshape(3, count), np.frombuffer(
        raw, "<i8", offset=3 * count
    )


def unpack(data: bytes) -> np.ndarray:
    planes, wide_values = _split_packed_bytes(data)
    values, wide_indices = _combine_byte_planes(*planes)
    values[wide_indices] = wide_values
    return values


def _combine_byte_planes(
    low: np.ndarray, middle: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integers decoded from three byte planes and the indices of the wide values stored separately."""
    narrow = high.astype(np.int32)
    for plane in (middle, low):
        narrow <<= 8
        narrow |= plane
    narrow -= 1
    return narrow.astype(np.int64), np.flatnonzero(narrow < 0)


class PackedIntegers:
    """Concatenated blocks of packed integers. Values are fully decoded only when accessed."""

    def __init__(self, blocks: list[bytes]):
        planes, wide = zip(*map(_split_packed_bytes, blocks))
        self.sizes = [block.shape[1] for block in planes]
        self._planes = np.hstack(planes)
        wide = np.concatenate(wide)
        low, middle, high = self._planes
        sentinel_indices = np.flatnonzero(low >> 1 | middle | high == 0)
        is_wide = low.take(sentinel_indices) == 0
        self.zeros = sentinel_indices[~is_wide]
        wide_indices = sentinel_indices[is_wide]
        self.low_bytes = low - 1
        self._wide = np.empty(len(low), np.int64)
        self.low_bytes[wide_indices], self._wide[wide_indices] = (
            wide.astype(np.uint8),
            wide,
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        values, wide_indices = _combine_byte_planes(
            *(plane.take(indices) for plane in self._planes)
        )
        values[wide_indices] = self._wide.take(indices.take(wide_indices))
        return values

    def whole(self) -> np.ndarray:
        values, wide_indices = _combine_byte_planes(*self._planes)
        values[wide_indices] = self._wide.take(wide_indices)
        return values


def build_token_row(
    texts: pa.RecordBatch, token_ids: np.ndarray, in_stock: np.ndarray
) -> dict:
    """Build one TOKEN_SCHEMA row from a batch of texts (row, text_key, language)."""
    metadata = texts.select(["row", "text_key", "language"]).to_struct_array()
    return {
        "texts": pa.ListArray.from_arrays([0, len(metadata)], metadata),
        "data": [pack(token_ids)],
        "in_stock": [np.packbits(in_stock).tobytes()],
    }


class TokenBatch:
    """The concatenated tokenized texts from a batch of stored rows."""

    def __init__(self, batch: pa.RecordBatch, data: list[bytes]):
        self.symbols = PackedIntegers(data)
        flags = (
            np.frombuffer(bits, np.uint8) for bits in batch["in_stock"].to_pylist()
        )
        flags = [
            np.unpackbits(bits, count=size)
            for bits, size in zip(flags, self.symbols.sizes)
        ]
        self.in_stock = np.concatenate(flags).view(bool)
        self._texts = batch["texts"].flatten()
        self._bounds = np.append(self.symbols.zeros, len(self.in_stock))

    def field(self, name: str) -> np.ndarray:
        """Return a metadata field, such as `row` or `language`, for each text."""
        return self._texts.field(name).to_numpy()

    def spread(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Expand per-text values to the given token positions, which must be in ascending order."""
        return np.repeat(values, np.diff(np.searchsorted(positions, self._bounds)))


def assign_passes(token_ids: np.ndarray, n_passes: int) -> np.ndarray:
    """Assign each token to a pass by its low byte modulo `n_passes`, since division is fastest on bytes."""
    low_bytes = token_ids.astype(np.uint8, copy=False)
    return low_bytes - low_bytes // n_passes * n_passes


def isin_symbols(token_ids: np.ndarray, target_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens in `target_ids`. Vocabulary IDs use a lookup table; only hashes need a search."""
    lookup = np.zeros(target_ids.max(initial=0) + 3, bool)
    lookup[target_ids[target_ids >= 0] + 1] = True
    mask = lookup.take(np.clip(token_ids + 1, 0, len(lookup) - 1))
    if len(target_hashes := target_ids[target_ids < 0]):
        hash_indices = np.flatnonzero(token_ids < 0)
        mask[hash_indices] = np.isin(token_ids.take(hash_indices), target_hashes)
    return mask


def get_ngrams_at(
    token_ids: np.ndarray | PackedIntegers, positions: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the n-grams ending at `positions` as columns, ordered from the last token to the first."""
    columns = [token_ids.take(positions)]
    while len(columns) < order:
        positions = positions - (columns[-1] != BEGIN)
        columns.append(token_ids.take(positions))
    return columns
