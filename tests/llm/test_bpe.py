import hashlib
import struct

import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tallymart.llm import bpe
from tallymart.llm.pair_merging import NO_TOKEN, PairTable, merge_piece
from tallymart.llm.pieces import split_pieces
from tallymart.llm.queries import token_round_trip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
AB_TOKENS = st.lists(st.sampled_from(b"ab"), min_size=2, max_size=5).map(bytes)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.DEFAULT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(
    st.lists(AB_TOKENS, unique=True),
    st.lists(st.sampled_from(b"ab"), min_size=6, max_size=40).map(bytes),
)
def test_merges_leftmost_lowest_rank_pair_first(tokens, piece):
    ranks = BYTE_VOCAB | {token: 256 + rank for rank, token in enumerate(tokens)}
    parts = [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, index = min(pairs)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    _, batched_ids = PairTable(ranks).merge_pieces(
        [b"abba", piece], 1 << (len(piece) - 1).bit_length()
    )
    assert (
        merge_piece(piece, ranks)
        == batched_ids[batched_ids != NO_TOKEN].tolist()
        == [ranks[part] for part in parts]
    )


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    encoding = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=BYTE_VOCAB, special_tokens={}
    )
    expected = bytes(encoding.encode_ordinary(all_chars)).decode()
    assert not set(split_pieces(all_chars.encode(), regex.compile(kind))) ^ set(
        expected
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, library):
    multilingual_text = "".join(
        f"a{chr(code)}1 {chr(code)}  {chr(code)}" for code in range(0x800)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "it's  they'LL \n\n x ",
        multilingual_text,
        "ab" * 30_000,
        " " * 5000,
        "one",
    ]
    texts.append("a\u0558's \U000323b0'll 1\U00011de0'd")
    docs = with_conflicting_columns(make_documents(spark, texts))
    actual = collect_sorted_by_id(bpe.decode(bpe.encode(docs, ranks), ranks))
    assert [row.ids for row in actual] == [
        library.encode_ordinary(text or "") for text in texts
    ]
    assert [row.n_tokens for row in actual] == [len(row.ids) for row in actual]
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]
    assert bpe.decode(bpe.encode(docs.limit(0), ranks), ranks).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    rows = list(enumerate([[104, 105], [], None, [104, None], [256], [999], [-1]]))
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), BYTE_VOCAB
    )
    assert [row.decoded for row in collect_sorted_by_id(decoded_df)] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(make_documents(spark, ["a"]), {b"a": 0})


def test_sample_digests_match_tiktoken(spark, sample, library):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        )
        return (doc.doc_id, len(ids), *digests)

    expected = list(
        map(
            build_expected_row,
            collect_sorted_by_id(spark.read.parquet(f"{sample}/documents.parquet")),
        )
    )
    assert collect_sorted_by_id(token_round_trip(spark, sample)) == expected
