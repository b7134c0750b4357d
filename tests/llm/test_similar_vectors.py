import math
from collections import Counter

import numpy as np

from tallymart.llm.queries import similar_vector_groups
from tallymart.llm.similar_vectors import group_similar_vectors
from tests.llm.corpus import (
    collect_sorted_by_id,
    reference_connected_components,
    with_conflicting_columns,
)

COLUMNS = "vec_id long, embedding array<double>"


def brute_force_clusters(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def rotate_to_similarity(vector, cosine, rng):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def table(spark, matrix):
    return spark.createDataFrame(list(enumerate(matrix.tolist())), COLUMNS)


def test_finds_all_edges_in_clusters_much_larger_than_window(spark, nothing_fits):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=32)
    chain = [rng.normal(size=32)]
    for _ in range(30):
        chain.append(rotate_to_similarity(chain[-1], 0.96, rng))
    dense_cluster = [rotate_to_similarity(centre, 0.99, rng) for _ in range(300)]
    matrix = rng.permutation(
        np.vstack(
            [
                *dense_cluster,
                *[centre] * 40,
                3 * centre,
                *chain,
                rng.normal(size=(500, 32)),
            ]
        )
    )
    groups_df = group_similar_vectors(table(spark, matrix), recall=0.99999, window=8)
    assert collect_sorted_by_id(groups_df) == brute_force_clusters(matrix)


def test_high_recall_at_threshold_and_no_edges_below_it(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(1000, 64))
    rotated_vectors = [
        rotate_to_similarity(vector, 0.9001 if vec_id < 500 else 0.8999, rng)
        for vec_id, vector in enumerate(base_vectors)
    ]
    results = collect_sorted_by_id(
        group_similar_vectors(
            table(spark, np.vstack([base_vectors, rotated_vectors])), window=16
        )
    )
    assert sum(row.n_links for row in results[:500]) >= 495
    assert sum(row.n_links for row in results[500:1000]) == 0


def test_sample_groups_match_brute_force(spark, sample):
    matrix = np.array(
        [
            row.embedding
            for row in collect_sorted_by_id(
                spark.read.parquet(f"{sample}/embeddings.parquet")
            )
        ]
    )
    assert collect_sorted_by_id(
        similar_vector_groups(spark, sample)
    ) == brute_force_clusters(matrix)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_embeddings * 2, 10))
    rows += [
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (None, [1.0, 0.1]),
        (3, [1.0, 0.0, 0.0]),
    ]
    rows += [(2, [0.0, 1.0])]
    vectors = with_conflicting_columns(spark.createDataFrame(rows, COLUMNS))
    assert Counter(map(tuple, group_similar_vectors(vectors).collect())) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in (2, 3, *range(10, 24))},
        (1, 3, 1, True): 1,
        (2, 3, 1, False): 2,
        (None, 3, 1, False): 1,
    }
    assert group_similar_vectors(vectors.limit(0)).collect() == []
