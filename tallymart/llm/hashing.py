"""Hashing and looking up many 64-bit keys at once, for use inside tasks."""

from collections.abc import Iterable

import numpy as np

# So many keys stay in a core's nearest caches through all the steps of a hash.
KEYS_PER_BLOCK = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for start in range(0, len(mixed), KEYS_PER_BLOCK):
        block = mixed[start : start + KEYS_PER_BLOCK]
        block ^= block >> 30
        block *= 0xBF58476D1CE4E5B9
        block ^= block >> 27
        block *= 0x94D049BB133111EB
        block ^= block >> 31
    return mixed


def chain_hash(
    columns: Iterable[np.ndarray], start: np.ndarray | int = 0
) -> np.ndarray:
    """One signed hash for each row of 64-bit columns, which depends on their order. It can go on from `start`."""
    for column in columns:
        start = mix64(column.view(np.int64) + start).view(np.int64)
    return start


def multiplicative_hash(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A cheaper hash than `chain`, for signed columns whose values are small numbers or hashes already.

    Its multiplier (Steele and Vigna, 2022) keeps rows of small numbers apart.
    """
    folded = 0
    for column in columns:
        folded += column
        folded *= 0xD1342543DE82EF95 - (1 << 64)
    return folded


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each 64-bit key a number from 0, the same exactly for equal keys; and one place of each number, ascending."""
    places = _find_representative_indices(keys)
    witnesses = np.flatnonzero(places == np.arange(len(keys)))
    numbers = np.empty(len(keys), np.int64)
    numbers[witnesses] = np.arange(len(witnesses))
    return numbers.take(places), witnesses


def _hash_to_slots(keys: np.ndarray, bits: int) -> np.ndarray:
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
    ).view(np.int64)


def _find_representative_indices(keys: np.ndarray) -> np.ndarray:
    """For each key, the one place that stands for all of its occurrences."""
    bits = len(keys).bit_length() + 1
    slots = _hash_to_slots(keys, bits)
    holders = np.empty(1 << bits, np.int32)
    holders[slots] = np.arange(len(keys), dtype=np.int32)
    places = holders.take(slots).astype(np.int64)
    del slots, holders
    if len(displaced := np.flatnonzero(keys.take(places) != keys)):
        places[displaced] = displaced.take(
            _find_representative_indices(mix64(keys.take(displaced)))
        )
    return places


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """The eight bytes at every position but the last seven, each read as one integer, without a copy."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


class SortedHashes:
    """Distinct keys stored as a sorted array of their hashes.

    Hashes are evenly spread, so their leading bits say where in the array to look, and a search takes one or two
    steps. `order` puts values that were aligned with the keys into the order of the array.
    """

    def __init__(self, keys: np.ndarray):
        hashes = mix64(keys)
        self.order = np.argsort(hashes).astype(np.int32)
        self._hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        bits = len(keys).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._first = np.searchsorted(
            self._hashes, np.arange(1 << bits, dtype=np.uint64) << self._shift
        )
        self._first = self._first.astype(np.int32)

    def __len__(self) -> int:
        return len(self.order)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the array, or -1."""
        wanted = mix64(keys)
        places = self._first.take((wanted >> self._shift).view(np.int64)).astype(
            np.int64
        )
        found = self._hashes.take(places)
        behind = np.flatnonzero(found < wanted)
        while len(behind):
            places[behind] = further = places.take(behind) + 1
            found[behind] = reached = self._hashes.take(further)
            behind = behind.compress(reached < wanted.take(behind))
        return (places + 1) * ((found == wanted) & (places < len(self))) - 1


class HashLookupTable:
    """Values by 64-bit key, with a default for all other keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        self._keys = SortedHashes(keys)
        self._values = np.append(values[self._keys.order], default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.find(keys)]


class FrequencyRankedKeys:
    """Distinct 64-bit keys of which the first are sought most often, and so are found in one step."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys, 0)
        self._bits = len(keys).bit_length() + 1
        slots = _hash_to_slots(keys, self._bits)
        ranks = np.arange(len(keys))
        self._holders = np.full(1 << self._bits, -1, np.int32)
        self._holders[slots[::-1].copy()] = ranks[::-1].copy()
        displaced = np.flatnonzero(self._holders[slots] != ranks)
        self._displaced = HashLookupTable(keys[displaced], displaced, -1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        ranks = self._holders.take(_hash_to_slots(keys, self._bits)).astype(np.int64)
        others = np.flatnonzero((self._keys.take(ranks) != keys) & (ranks >= 0))
        ranks[others] = self._displaced[keys[others]]
        return ranks
