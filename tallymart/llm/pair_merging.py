"""Byte-pair encoding (BPE) merges for pre-tokenized pieces of text.

The lowest-ranked adjacent pair is merged, leftmost first on ties, until no pair has a rank. A segment tree over the
byte positions holds that pair at its root. Each merge updates three leaves: one for the removed right token and two
for the pairs formed with the remaining neighbours. A piece of n bytes therefore takes O(n log n) steps at worst.
"""

from collections.abc import Mapping

import numpy as np

from tallymart.llm.hashing import HashLookupTable

Ranks = Mapping[bytes, int]

NO_TOKEN = -1
_NO_PAIR = 1 << 62


def merge_piece(piece: bytes, ranks: Ranks) -> list[int]:
    """Apply BPE merges to one piece and return its token ids."""
    if piece in ranks:
        return [ranks[piece]]
    length, get_rank = len(piece), ranks.get
    n_leaves = 1 << (length - 1).bit_length()
    # Each leaf encodes the pair starting at its byte as rank * n_leaves + position. Nodes hold their subtree's minimum.
    tree = [_NO_PAIR] * (2 * n_leaves)

    def update_pair_rank(position: int, rank: int | None) -> None:
        node = n_leaves + position
        min_key = _NO_PAIR if rank is None else rank * n_leaves + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            if tree[node ^ 1] < min_key:
                min_key = tree[node ^ 1]
            node >>= 1

    for position in range(length - 1):
        update_pair_rank(position, get_rank(piece[position : position + 2]))
    prev_pos = list(range(-1, length))
    next_pos = list(range(1, length + 1))
    while tree[1] != _NO_PAIR:
        left = tree[1] % n_leaves
        right = next_pos[left]
        end = next_pos[left] = next_pos[right]
        prev_pos[end] = left
        update_pair_rank(right, None)
        if left:
            update_pair_rank(prev_pos[left], get_rank(piece[prev_pos[left] : end]))
        update_pair_rank(
            left, get_rank(piece[left : next_pos[end]]) if end < length else None
        )

    tokens, start = [], 0
    while start < length:
        tokens.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return tokens


class PairTable:
    """Merge ranks keyed by token id pair, for vectorized merging of many short pieces with one segment tree each."""

    def __init__(self, ranks: Ranks):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._ranks = HashLookupTable(
            np.fromiter(pair_ranks, np.int64),
            np.fromiter(pair_ranks.values(), np.int64),
            NO_TOKEN,
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

    def merge_pieces(self, pieces: list[bytes], n_leaves: int) -> np.ndarray:
        """Return one row per piece, with each token id at its starting byte offset and NO_TOKEN elsewhere.

        `n_leaves` must be a power of two no smaller than the longest piece.
        """
        positions = np.arange(n_leaves + 1)
        n_pieces = len(pieces)
        tokens = self._byte_ids[
            np.array(pieces, f"S{n_leaves + 1}").view(np.uint8).reshape(n_pieces, -1)
        ]
        tokens[positions >= np.fromiter(map(len, pieces), np.int64)[:, None]] = NO_TOKEN
        prev_pos = np.tile(positions - 1, (n_pieces, 1))
        next_pos = np.tile(positions + 1, (n_pieces, 1))
        trees = np.empty((n_pieces, 2 * n_leaves), np.int64)
        trees[:, n_leaves:] = self._leaves(
            tokens[:, :-1], tokens[:, 1:], positions[:-1], n_leaves
        )
        for node in range(n_leaves - 1, 0, -1):
            np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1], out=trees[:, node])

        rows = np.arange(n_pieces)
        flat_trees = trees.reshape(-1)
        while len(rows := rows[trees[rows, 1] != _NO_PAIR]):
            merged_ids, left = np.divmod(trees[rows, 1], n_leaves)
            right = next_pos[rows, left]
            end = next_pos[rows, left] = next_pos[rows, right]
            prev_pos[rows, end], tokens[rows, left], tokens[rows, right] = (
                left,
                merged_ids,
                NO_TOKEN,
            )

            changed = np.stack([right, left, np.maximum(prev_pos[rows, left], 0)])
            nodes = n_leaves + changed
            tree_offsets = rows * 2 * n_leaves
            successors = next_pos[rows, changed]
            flat_trees[tree_offsets + nodes] = self._leaves(
                tokens[rows, changed], tokens[rows, successors], changed, n_leaves
            )
            for _ in range(n_leaves.bit_length() - 1):
                nodes >>= 1
                children = tree_offsets + 2 * nodes
                flat_trees[tree_offsets + nodes] = np.minimum(
                    flat_trees[children], flat_trees[children + 1]
                )
        return tokens

    def _leaves(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        positions: np.ndarray,
        n_leaves: int,
    ) -> np.ndarray:
        ranks = self._ranks[(left_ids << 32 | right_ids).ravel()].reshape(
            left_ids.shape
        )
        return np.where(ranks == NO_TOKEN, _NO_PAIR, ranks * n_leaves + positions)
