"""The words of a batch of texts as numpy arrays, for use inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tallymart.llm.hashing import eight_byte_view, mix64

# Words up to this many bytes are hashed together, eight bytes a step. The few longer ones are hashed one by one.
SHORT_WORD_BYTES = 32

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class TokenizedTexts:
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` holds the words from `bounds[t]` up to `bounds[t + 1]`."""

    def __init__(self, texts: Sequence[bytes], lower: bool = False):
        joined = b" ".join([b"", *texts, b" " * 8])
        self._bytes = joined.lower() if lower else joined
        self.data = np.frombuffer(self._bytes, np.uint8)
        self.blank = (self.data == 32) | (self.data - np.uint8(9) <= 4)
        edges = np.flatnonzero(self.blank[1:] != self.blank[:-1])
        self.starts = edges[::2] + 1
        self.ends = edges[1::2] + 1
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The number of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        chunks = eight_byte_view(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS.take(np.minimum(lengths, 8))
        )
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, SHORT_WORD_BYTES, 8):
            left = lengths.take(longer) - done
            chunk = chunks[self.starts.take(longer) + done] & _LOW_BYTE_MASKS.take(
                np.minimum(left, 8)
            )
            hashes[longer] = mix64(hashes.take(longer) ^ chunk)
            longer = longer.compress(left > 8)
        spans = zip(self.starts[longer].tolist(), self.ends[longer].tolist())
        hashes[longer] = [
            xxh3_64_intdigest(self._bytes[start:end]) for start, end in spans
        ]
        return mix64(hashes + lengths.view(np.uint64))

    def flags(self, by_byte: bytes) -> np.ndarray:
        """For each word the bits that any of its bytes has, in a table of the 256 values."""
        bits = np.frombuffer(self._bytes.translate(by_byte), np.uint8)
        lengths = self.ends - self.starts
        chunks = eight_byte_view(bits)
        flags = chunks[self.starts] & _LOW_BYTE_MASKS.take(np.minimum(lengths, 8))
        longer = np.flatnonzero(lengths > 8)
        flags[longer] |= chunks[self.ends.take(longer) - 8]
        if len(longest := np.flatnonzero(lengths > 16)):
            edges = np.column_stack([self.starts[longest], self.ends[longest]]).ravel()
            flags[longest] = np.bitwise_or.reduceat(bits, edges)[::2]
        for shift in (32, 16, 8):
            flags |= flags >> shift
        return flags.astype(np.uint8)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of `width` consecutive hashes, which depends on their order."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for offset in range(1, width):
        combined = mix64(combined) + hashes[offset : offset + count]
    return combined
