import math
from collections import Counter
from itertools import combinations

import pytest

from tallymart.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    build_shingle_sets,
    min_matches_for_recall,
    trees_for_recall,
)
from tallymart.llm.queries import near_duplicate_groups
from tallymart.llm.runtime import workspace
from tallymart.llm.set_links import connect_cells
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    make_documents,
    reference_connected_components,
    with_conflicting_columns,
    split_words,
)


def brute_force_near_duplicates(texts, threshold_pct=85):
    def build_shingles(words):
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingle_sets = [build_shingles(split_words(text, lower=True)) for text in texts]
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a
        and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_sample_groups_match_brute_force(spark, sample):
    texts = [
        doc.text
        for doc in collect_sorted_by_id(
            spark.read.parquet(f"{sample}/documents.parquet")
        )
    ]
    assert collect_sorted_by_id(
        near_duplicate_groups(spark, sample)
    ) == brute_force_near_duplicates(texts)


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, nothing_fits
):
    generator = TextGenerator(1)
    original = generator.text(150)
    chain = [generator.text(150)]
    long_text = generator.text(60_000)
    cluster_texts = [original] * 50 + [
        generator.edited(original, 1 + i % 4) for i in range(500)
    ]
    template = generator.text(90)
    templated = [f"{template} {generator.text(25)}" for _ in range(300)]
    cluster_texts += [
        *templated,
        *(generator.edited(text, 1) for text in templated[:30]),
    ]
    for _ in range(40):
        chain.append(generator.edited(chain[-1], 2))
    borderline_texts = []
    for pair_id in range(60):
        words = [f"p{pair_id}w{index}" for index in range(104)]
        borderline_texts += [
            " ".join(words),
            " ".join(words[: 89 - pair_id % 2]).upper(),
        ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *cluster_texts,
        *chain,
        *borderline_texts,
        long_text,
        generator.edited(long_text, 500),
        long_text[: len(long_text) // 2],
    ]
    generator.random.shuffle(texts)
    assert collect_sorted_by_id(
        group_near_duplicates(make_documents(spark, texts), 0.85).drop("row_key")
    ) == brute_force_near_duplicates(texts)


def test_cell_components_match_brute_force_regardless_of_pivot(spark):
    generator = TextGenerator(2)
    originals = [generator.text(100) for _ in range(3)]
    texts = [generator.edited(originals[i % 3], i % 2 + i // 30) for i in range(60)]
    shingle_sets = build_shingle_sets([text.encode() for text in texts], 5)
    shingle_rows = [
        (node, len(hashes), bytes(hashes)) for node, hashes in enumerate(shingle_sets)
    ]
    cells_df = spark.createDataFrame(
        [(0, node, node) for node in range(60)], "cell long, node long, votes long"
    )
    with workspace(spark, "test") as ws:
        shingles_df = spark.createDataFrame(
            shingle_rows, "node long, n_shingles long, shingles binary"
        )
        roots = dict(
            connect_cells(cells_df, shingles_df, 0.85, ws, sets_per_block=7).collect()
        )
    assert roots == {
        doc_id: root
        for doc_id, _, root, is_root in brute_force_near_duplicates(texts)
        if not is_root
    }


def test_higher_recall_requires_more_trees():
    assert (
        1
        == trees_for_recall(1.0, 0.999)
        < trees_for_recall(0.85, 0.9)
        < trees_for_recall(0.85, 0.999)
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.99])
@pytest.mark.parametrize("recall", [0.9999, 0.999999])
def test_meets_recall_target_when_trees_share_one_signature(threshold, recall):
    num_trees = trees_for_recall(threshold, recall)
    min_matches = min_matches_for_recall(threshold, recall)
    false_negative_rate = 0
    for num_matches in range(129):
        miss_prob = 0
        for _ in range(12):
            child_miss_prob = 1 - num_matches / 128 * (1 - miss_prob)
            miss_prob = (2 - 1 / threshold) * child_miss_prob + (
                1 / threshold - 1
            ) * child_miss_prob**2
        binomial_prob = (
            math.comb(128, num_matches)
            * threshold**num_matches
            * (1 - threshold) ** (128 - num_matches)
        )
        false_negative_rate += binomial_prob * (
            miss_prob**num_trees if num_matches >= min_matches else 1
        )
    assert false_negative_rate <= 1 - recall


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    a, b, c, d = (TextGenerator(seed).text(40) for seed in range(4))
    docs = with_conflicting_columns(
        make_documents(
            spark, [a, a, a, b, b, c, d, None], [3, 5, None, 5, 5, None, None, 9]
        )
    )
    actual = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in group_near_duplicates(docs).collect()
    )
    expected_cluster = {(3, 3, True): 1, (5, 3, False): 1, (None, 3, False): 1}
    assert actual == expected_cluster | {
        (5, 5, True): 2,
        (None, None, True): 2,
        (9, 9, True): 1,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.text for row in deduplicated_df.collect()) == Counter(
        [a, b, c, d, None]
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(make_documents(spark, []), threshold=85)
