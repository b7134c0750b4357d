"""Byte-level byte-pair encoding (BPE) and decoding with a published rank table.

Text is pre-tokenized into pieces with a regex, and `pair_merging` merges the bytes of each piece into tokens.
"""

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.batches import release_memory, iter_text_batches
from tallymart.llm.pair_merging import NO_TOKEN, PairTable, Ranks, merge_piece
from tallymart.llm.pieces import split_pieces
from tallymart.llm.runtime import ship_package, to_utf8_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the default vocabulary.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The rank table is broadcast, so its size is capped. Published vocabularies have at most a few hundred thousand ranks.
MAX_RANKS = 2_000_000
MAX_CACHED_TOKENS = 500_000
SHORT_PIECE_BYTES = 64
PIECES_PER_STEP, ROWS_PER_STEP = 4096, 128

TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Defaults to the 50k vocabulary in $TOKENIZER_DIR."""
    rank_file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_RANK_FILE)
    )
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame, ranks: Ranks, pattern: str = DEFAULT_PATTERN, pack: bool = False
) -> DataFrame:
    """Tokenize each document's `text`, adding the `ids` and `n_tokens` columns.

    `ids` is an integer array or, with `pack`, a binary value of little-endian unsigned 32-bit integers, the format
    training data loaders read. Special tokens are not supported: their names are encoded as ordinary text.

    Null or empty texts produce no tokens, and texts and pieces are never truncated. Each input row, including
    duplicates, produces one output row, so empty input gives empty output. Existing output columns are overwritten.
    """
    _validate_ranks(ranks)
    ship_package(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(_Encoder(ranks, pattern))

    @F.arrow_udf("binary" if pack else "array<int>")
    def encode_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, texts in iter_text_batches(
            pa.record_batch({"data": column}) for column in columns
        ):
            ids = encoder.value.encode(texts)
            yield _pack_token_ids(ids) if pack else ids
        encoder.value.forget()
        release_memory()

    n_tokens = F.length("ids") / 4 if pack else F.size("ids")
    return docs.withColumn("ids", encode_texts(to_utf8_bytes("text"))).withColumn(
        "n_tokens", n_tokens.cast("long")
    )


def decode(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode packed or unpacked token `ids` into a binary `decoded` column.

    The result is null if `ids` is null or contains a null or unknown id. An existing `decoded` column is overwritten.
    """
    _validate_ranks(ranks)
    ship_package(df.sparkSession)
    token_by_id = {rank: token for token, rank in ranks.items()}
    vocab = df.sparkSession.sparkContext.broadcast(
        pa.array(map(token_by_id.get, range(max(token_by_id) + 2)), pa.binary())
    )

    @F.arrow_udf("binary")
    def decode_ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for start in range(0, len(column), ROWS_PER_STEP):
                ids = column.slice(start, ROWS_PER_STEP)
                yield _decode_token_ids(
                    ids if isinstance(ids, pa.ListArray) else _unpack_token_ids(ids),
                    vocab.value,
                )

    return df.withColumn("decoded", decode_ids("ids"))


class _PieceIndex(dict):
    """Assigns each piece a sequential index on first lookup and queues it in `new` until it is merged."""

    def __init__(self):
        super().__init__()
        self.new = []

    def __missing__(self, piece: str) -> int:
        self.new.append(piece.encode())
        return self.setdefault(piece, len(self))


class _Encoder:
    """BPE encoder that merges each distinct piece once and keeps the results in a bounded cache."""

    def __init__(self, ranks: Ranks, pattern: str):
        self._ranks = dict(ranks)
        self._pairs = PairTable(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern must have no capturing groups.")
        self.forget()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        if len(self._tokens.values) > MAX_CACHED_TOKENS:
            self.forget()
        piece_indices = []
        for text in texts:
            pieces = split_pieces(text, self._pattern)
            piece_indices.append(
                np.fromiter(
                    map(self._numbers.__getitem__, pieces), np.int32, len(pieces)
                )
            )
        self._tokens = pa.concat_arrays([self._tokens, self._merge(self._numbers.new)])
        self._numbers.new = []
        piece_tokens = self._tokens.take(np.concatenate(piece_indices))
        return pa.ListArray.from_arrays(
            piece_tokens.offsets.take(np.cumsum([0, *map(len, piece_indices)])),
            piece_tokens.values,
        )

    def forget(self) -> None:
        self._numbers, self._tokens = _PieceIndex(), pa.array([], TOKEN_IDS_TYPE)

    def _merge(self, pieces: list[bytes]) -> pa.ListArray:
        """Apply BPE merges to short pieces in batches of similar length, and to all other pieces individually."""
        indices_by_width = defaultdict(list)
        for index, piece in enumerate(pieces):
            is_batchable = (
                0 < len(piece) <= SHORT_PIECE_BYTES and piece not in self._ranks
            )
            indices_by_width[
                1 << (len(piece) - 1).bit_length() if is_batchable else None
            ].append(index)
        merged, order = [pa.array([], TOKEN_IDS_TYPE)], []
        for width, indices in indices_by_width.items():
            order += indices
            for batch in batched(map(pieces.__getitem__, indices), PIECES_PER_STEP):
                if width:
                    tokens = self._pairs.merge_pieces(batch, width)
                    offsets = np.append(
                        0, np.cumsum(np.count_nonzero(tokens != NO_TOKEN, axis=1))
                    )
                    merged.append(
                        pa.ListArray.from_arrays(
                            offsets, tokens[tokens != NO_TOKEN].astype(np.int32)
                        )
                    )
                else:
                    merged.append(
                        pa.array(
                            [merge_piece(piece, self._ranks) for piece in batch],
                            TOKEN_IDS_TYPE,
                        )
                    )
        return pa.concat_arrays(merged).take(np.argsort(order))


def _decode_token_ids(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    """Decode each list of ids to bytes. The last entry of `vocab` is a null sentinel for unknown ids."""
    unknown_id = len(vocab) - 1
    offsets = id_lists.offsets.to_numpy()
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = vocab.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets - offsets[0], token_bytes, mask=id_lists.is_null()
        ),
        b"",
    )


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    return pa.array(
        [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists], pa.binary()
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    return pa.array(
        [
            None if ids is None else np.frombuffer(ids, "<i4")
            for ids in packed.to_pylist()
        ],
        TOKEN_IDS_TYPE,
    )


def _validate_ranks(ranks: Ranks) -> None:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    if max(len(ranks), *ranks.values()) > MAX_RANKS:
        raise ValueError(f"A vocabulary may have at most {MAX_RANKS:,} ranks.")
