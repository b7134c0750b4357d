import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymart.llm.queries import repeated_passages
from tallymart.llm.repeated_spans import remove_repeats
from tallymart.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
    with_conflicting_columns,
)

PARTS = st.sampled_from([b"a", b"b", b"ab", b"abaababa", b"\x00", b"\xff" * 9])
REPETITIVE_TEXTS = st.lists(PARTS, max_size=60).map(b"".join)


def brute_force_remove_spans(texts, width):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_text = [
        [hash(data[start : start + width]) for start in range(len(data) - width + 1)]
        for data in encoded
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_by_text for window_hash in hashes
    )
    for data, hashes in zip(encoded, hashes_by_text):
        removal_mask = bytearray(len(data))
        for start in (
            start
            for start, window_hash in enumerate(hashes)
            if hash_counts[window_hash] > 1
        ):
            removal_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


@given(REPETITIVE_TEXTS | st.binary())
def test_suffix_and_lcp_arrays_match_brute_force(data):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [b"", *(data[start:] for start in suffix_array)]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]
    assert (
        build_permuted_lcp_array(np.frombuffer(data, np.uint8), suffix_array)[
            suffix_array
        ].tolist()
        == expected
    )


def test_induced_sorting_recurses_on_a_long_text():
    generator = TextGenerator(1)
    text = generator.text(100)
    data = "".join(generator.edited(text, 2) for _ in range(60)).encode()
    expected = sorted(range(len(data)), key=lambda start: data[start : start + 3000])
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize(("width", "pieces_per_core"), [(400, 256), (40, 2)])
def test_span_removal_matches_brute_force_on_skewed_data(
    spark, nothing_fits, width, pieces_per_core
):
    generator = TextGenerator(2)
    passage, at_threshold, below_threshold, split_text, original = (
        generator.text(200) for _ in range(5)
    )
    texts = [f"{generator.text(30)}{passage}{generator.text(30)}" for _ in range(40)]
    texts += [
        f"{delimiter}{part}{delimiter}"
        for delimiter in "<>"
        for part in (at_threshold[:width], below_threshold[: width - 1])
    ]
    texts += [
        split_text[: width // 2],
        split_text[width // 2 : width],
        split_text,
        *(generator.edited(original, 3) for _ in range(20)),
    ]
    texts += [
        "a" * width,
        "b" * (width + 1),
        "xyz" * 5000,
        "c" * 200_000,
        f"é{'ü' * width}é",
        f"©{'ü' * width}è",
    ]
    texts += [generator.text(100_000) + passage, *EDGE_CASE_TEXTS]
    results = collect_sorted_by_id(
        remove_repeats(make_documents(spark, texts), width, pieces_per_core)
    )
    assert [(row.removed, row.kept_bytes) for row in results] == list(
        brute_force_remove_spans(texts, width)
    )


def test_sample_digests_match_brute_force(spark, sample):
    docs = collect_sorted_by_id(spark.read.parquet(f"{sample}/documents.parquet"))
    expected = [
        (
            doc.doc_id,
            size := len(doc.text.encode()),
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_remove_spans([doc.text for doc in docs], 400)
        )
    ]
    reported_repeats = brute_force_remove_spans([doc.text for doc in docs], 200)
    expected = [
        (*row, sum(end - start for start, end in spans))
        for row, (spans, _) in zip(expected, reported_repeats)
    ]
    assert collect_sorted_by_id(repeated_passages(spark, sample)) == expected


def test_short_repeated_passage_is_reported_but_not_removed(spark, tmp_path):
    generator = TextGenerator(3)
    passage = " ".join(word[:5] for word in generator.text(51).split())
    texts = [
        *(
            f"{generator.text(80)}{delimiter}{passage}{delimiter}{generator.text(80)}"
            for delimiter in " \n"
        ),
        generator.text(300),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    results = collect_sorted_by_id(repeated_passages(spark, str(tmp_path)))
    assert [(row.n_removed, row.n_repeated) for row in results] == [
        (0, len(passage)),
        (0, len(passage)),
        (0, 0),
    ]
    assert [row.kept_sha256 for row in results] == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]


def test_reporting_shorter_repeats_does_not_affect_removal(spark, nothing_fits):
    generator = TextGenerator(4)
    passage, split_text, original, duplicate = (generator.text(200) for _ in range(4))
    parts = [generator.text(100)[:length] for length in (199, 200, 399, 400)]
    texts = [f"{delimiter}{part}{delimiter}" for delimiter in "<>" for part in parts]
    texts += [f"{generator.text(30)}{passage}{generator.text(30)}" for _ in range(10)]
    texts += [
        split_text[:500],
        split_text[:300],
        split_text[200:500],
        *(generator.edited(original, 3) for _ in range(10)),
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "xyz" * 500,
        f"é{'ü' * 400}é",
        f"©{'ü' * 400}è",
        *EDGE_CASE_TEXTS,
        duplicate,
        duplicate,
    ]
    docs = make_documents(spark, texts, [None] * len(texts))
    results = remove_repeats(docs, 400, pieces_per_core=2, report_bytes=200).collect()
    result_texts = [row.text for row in results]
    assert Counter(result_texts) == Counter(texts)
    assert [(row.removed, row.kept_bytes) for row in results] == list(
        brute_force_remove_spans(result_texts, 400)
    )
    assert [row.repeated for row in results] == [
        spans for spans, _ in brute_force_remove_spans(result_texts, 200)
    ]
    assert remove_repeats(docs.limit(0), report_bytes=200).collect() == []
    with pytest.raises(ValueError, match="report_bytes"):
        remove_repeats(docs, 400, report_bytes=401)


def test_handles_edge_case_ids_conflicting_columns_and_split_multibyte_characters(
    spark,
):
    a, b, c = (TextGenerator(seed).text(100) for seed in range(3))
    docs = with_conflicting_columns(
        make_documents(
            spark, [a, a, b, f"1é{c}é1", f"2©{c}è2", None], [1] * 3 + [None] * 3
        )
    )
    actual = Counter(
        (row.doc_id, row.kept_text, row.base) for row in remove_repeats(docs).collect()
    )
    assert actual == {
        (1, "", "mine"): 2,
        (1, b, "mine"): 1,
        **{(None, text, "mine"): 1 for text in ("11", "22", "")},
    }
    assert remove_repeats(docs.limit(0)).collect() == []
