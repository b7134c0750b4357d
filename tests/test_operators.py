import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymart.operators import chains, dedupe
from tallymart.operators.dedupe import deduplicate_on_unique_keys, first_per_key
from tallymart.operators.frames import create_literal_df
from tallymart.operators.grids import fill_grid
from tallymart.operators.joins import fits_broadcast, find_hot_values, join_lookup
from tallymart.operators.key_ranges import filter_by_key_ranges
from tallymart.operators.ranking import roc_auc, with_rank
from tallymart.operators.spans import count_distinct_per_month
from tallymart.operators.stars import Dimension, roll_up
from tallymart.sources.storage import materialize
from tests.compare import get_query_plan, collect_sorted_rows


def test_literal_df_supports_mixed_int_and_long_values(spark):
    counts_df = create_literal_df(
        spark, [{"name": "large", "rows": 5 * 10**12}, {"name": "small", "rows": 3}]
    )
    assert collect_sorted_rows(counts_df) == [("large", 5 * 10**12), ("small", 3)]


def test_broadcast_requires_file_source_within_threshold(spark, tmp_path, settings):
    stored_df = materialize(spark.range(1000, numPartitions=1), str(tmp_path))
    assert fits_broadcast(stored_df)
    assert not fits_broadcast(stored_df, copies=10**6)
    assert not fits_broadcast(spark.sparkContext.parallelize([(1,)]).toDF("id long"))
    settings("spark.sql.autoBroadcastJoinThreshold", 100)
    assert not fits_broadcast(stored_df.limit(1))


def test_broadcast_rejects_large_row_count_regardless_of_compression(spark, tmp_path):
    assert not fits_broadcast(materialize(spark.range(1_500_000), str(tmp_path)))


def test_hot_values_require_significant_share_of_rows(spark):
    df = spark.range(50_000, numPartitions=4)
    key = F.col("id")
    assert (
        find_hot_values(df, key, 0.5 / 2000)
        == find_hot_values(df.limit(0), key, 0.1)
        == []
    )
    assert find_hot_values(
        df, F.when(key % 100 == 0, -1).otherwise(key), 0.5 / 2000
    ) == [-1]


def test_outlier_key_does_not_prevent_data_skipping(spark, tmp_path):
    stored_df = materialize(spark.range(100_000, numPartitions=50), str(tmp_path))

    def count_scanned_rows(keys: list[int]) -> int:
        filtered_df = filter_by_key_ranges(
            stored_df, spark.createDataFrame([(key,) for key in keys], "id long"), "id"
        )
        assert sorted(row.id for row in filtered_df.collect()) == [
            key for key in keys if key < 100_000
        ]
        plan = filtered_df._jdf.queryExecution().executedPlan().executedPlan().plan()
        return plan.collectLeaves().head().longMetric("numOutputRows").value()

    recent_keys = list(range(99_900, 100_100))
    assert (count_scanned_rows(recent_keys), count_scanned_rows([7, *recent_keys])) == (
        2000,
        4000,
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, settings, nothing_fits):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(24_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS k"
    )
    lookup_df = spark.range(12_000).select(
        F.col("id").cast("int").alias("k"), (F.col("id") + 1).alias("next")
    )

    joined_rows = (
        join_lookup(skewed_df, lookup_df, ["k"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    assert len(joined_rows) == 24_000
    assert all(
        row.next == (row.k + 1 if row.k < 12_000 else None) for row in joined_rows
    )
    assert (
        max(Counter(row.task for row in joined_rows if row.k == 0).values())
        <= 12_000 / 4
    )


def test_lookup_join_supports_null_safe_matching(spark, nothing_fits):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1)], "x string, y int")
    lookup_df = spark.createDataFrame([("a", None, 7)], "x string, y int, found int")
    assert collect_sorted_rows(
        join_lookup(df, lookup_df, ["x", "y"], match_nulls=True), "found"
    ) == [(None,), (7,), (7,)]
    assert (
        collect_sorted_rows(join_lookup(df, lookup_df, ["x", "y"]), "found")
        == [(None,)] * 3
    )


@pytest.mark.parametrize("threshold", [10 << 20, -1])
@pytest.mark.parametrize(
    "keep_unknown, expected", [(False, [("x", 3)]), (True, [(None, 12), ("x", 3)])]
)
def test_roll_up(spark, tmp_path, settings, threshold, keep_unknown, expected):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    facts_df = spark.createDataFrame(
        [(1, 1), (2, 2), (9, 4), (None, 8)], "k int, amount int"
    )
    labels_df = materialize(
        spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "k int, label string"),
        str(tmp_path),
    )
    assert (
        collect_sorted_rows(
            roll_up(
                facts_df,
                [Dimension(labels_df, "k", keep_unknown)],
                ["label"],
                total="amount",
            )
        )
        == expected
    )


def test_first_per_key_partially_deduplicates_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).select(
        (F.col("id") % 3).alias("k"), (1000 - F.col("id")).alias("order")
    )
    deduplicated_df = first_per_key(df, ["k"], ["order"])
    plan = get_query_plan(deduplicated_df)
    assert "Partial" in plan[plan.index("Exchange") :]
    assert collect_sorted_rows(deduplicated_df) == [(0, 1), (1, 3), (2, 2)]


def insert_sequentially(rows: list[tuple]) -> list[tuple]:
    inserted_rows = []
    for order, key, code in sorted(rows):
        if all(
            key != other_key and code != other_code
            for _, other_key, other_code in inserted_rows
        ):
            inserted_rows.append((order, key, code))
    return inserted_rows


def make_chained_conflicts(length: int) -> list[tuple]:
    """Build a chain in which each row shares its key with one adjacent row and its code with the other."""
    return [(n, n // 2, f"c{(n + 1) // 2}") for n in range(length)]


def make_random_conflicts(size: int) -> list[tuple]:
    rng = random.Random(size)
    return [
        (n, rng.choice([0, rng.randrange(40)]), f"c{rng.randrange(40)}")
        for n in range(size)
    ]


@pytest.mark.parametrize(
    "rows, per_task",
    [
        ([(1, 1, "A"), (2, 1, "B"), (3, 2, "B")], 100),
        (make_chained_conflicts(3001), 5000),
        (make_chained_conflicts(120), 50),
        (make_random_conflicts(300), 20),
        (
            [(-n, key, code) for n, key, code in make_chained_conflicts(60)]
            + [(n + 1, 99, f"hot{n}") for n in range(60)],
            25,
        ),
        (
            [
                (7 * n + chain_id, key + 100 * chain_id, f"{code}-{chain_id}")
                for chain_id in range(7)
                for n, key, code in make_chained_conflicts(30 + chain_id)
            ],
            30,
        ),
        (
            [
                (n + 100 * chain_id, key + 100 * chain_id, f"{code}-{chain_id}")
                for chain_id in range(5)
                for n, key, code in make_chained_conflicts(22)
            ],
            20,
        ),
        ([], 10),
    ],
    ids=[
        "ignored row",
        "long chain",
        "several tasks",
        "tangle",
        "hot key",
        "woven chains",
        "chains apart",
        "nothing",
    ],
)
def test_deduplicate_on_unique_keys_matches_sequential_inserts(
    spark, tmp_path, rows, per_task
):
    input_df = spark.createDataFrame(rows, "n long, key long, code string")
    deduplicated_df = deduplicate_on_unique_keys(
        input_df, ["key", "code"], "n", str(tmp_path), per_task
    )
    assert collect_sorted_rows(
        deduplicated_df, "n", "key", "code"
    ) == insert_sequentially(rows)


def test_simple_conflicts_are_resolved_with_joins_only(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(dedupe, "settle_chains")
    rows = [
        (n + 10 * chain_id, key + 10 * chain_id, f"{code}-{chain_id}")
        for chain_id in range(30)
        for n, key, code in make_chained_conflicts(chain_id % 6)
    ]
    rows += [(1000 + n, -1, f"hot{n}") for n in range(100)]
    input_df = spark.createDataFrame(rows, "n long, key long, code string")
    deduplicated_df = deduplicate_on_unique_keys(
        input_df, ["key", "code"], "n", str(tmp_path)
    )
    assert collect_sorted_rows(
        deduplicated_df, "n", "key", "code"
    ) == insert_sequentially(rows)


def test_rows_processed_and_written_scale_linearly_with_chain_length(
    spark, tmp_path, monkeypatch
):
    rows_processed = spark.sparkContext.accumulator(0)
    original_walker = chains._walker(["key", "code"])

    def walk_and_count_rows(claims, messages):
        rows_processed.add(len(claims) + len(messages))
        return original_walker(claims, messages)

    def measure_cost(length: int) -> int:
        rows_processed.value, scratch_dir = 0, tmp_path / str(length)
        input_df = spark.createDataFrame(
            make_chained_conflicts(length), "n long, key long, code string"
        )
        assert (
            deduplicate_on_unique_keys(
                input_df, ["key", "code"], "n", str(scratch_dir), per_task=100
            ).count()
            == length / 2
        )
        return rows_processed.value + sum(
            pq.read_metadata(file).num_rows for file in scratch_dir.rglob("*.parquet")
        )

    monkeypatch.setattr(chains, "_walker", lambda keys: walk_and_count_rows)
    assert measure_cost(800) == pytest.approx(2 * measure_cost(400), rel=0.05)


def test_fill_grid_keeps_null_series_and_axis_values(spark):
    cells_df = spark.createDataFrame(
        [("a", "x", 1), (None, None, 2)], "series string, axis string, value int"
    )
    expected = [(None, None, 2), (None, "x", None), ("a", None, None), ("a", "x", 1)]
    assert collect_sorted_rows(fill_grid(cells_df, "series", "axis")) == expected


def test_fill_grid_keeps_series_that_ended_before_latest_axis_values(spark):
    rows = [("old", 1, 10), ("new", 5, 20), ("new", 9, 30)]
    cells_df = spark.createDataFrame(rows, "series string, axis int, value int")
    expected = [("new", 5, 20), ("new", 9, 30), ("old", 5, None), ("old", 9, None)]
    assert (
        collect_sorted_rows(fill_grid(cells_df, "series", "axis", latest=2)) == expected
    )


def test_count_distinct_per_month_across_bitmap_word_boundaries(spark):
    rng = random.Random(3)
    start_months = [100 + rng.randrange(150) for _ in range(200)] + [159, 160]
    spans = [
        (
            rng.choice("ab"),
            rng.randrange(30),
            start,
            start + rng.choice([0, 1, 23, 130]),
        )
        for start in start_months
    ]
    entity_months = {
        (group, month, entity_id)
        for group, entity_id, first, last in spans
        for month in range(first, last + 1)
    }
    expected = Counter((group, month) for group, month, _ in entity_months)

    spans_df = spark.createDataFrame(
        spans, "group string, who int, first_month int, last_month int"
    )
    actual = collect_sorted_rows(
        count_distinct_per_month(spans_df, ["group"], "who", origin=100, name="n")
    )
    assert actual == sorted(
        (*group_key, count) for group_key, count in expected.items()
    )


def test_equal_scores_share_a_rank(spark):
    scores_df = spark.createDataFrame([(5,), (9,), (5,), (1,)], "score int")
    assert collect_sorted_rows(with_rank(scores_df, "score", "rank")) == [
        (1, 4),
        (5, 2),
        (5, 2),
        (9, 1),
    ]


def test_roc_auc_matches_pairwise_comparison(spark):
    rng = random.Random(5)
    rows = [
        (label, rng.randrange(6) + (label or 0))
        for label in rng.choices([0, 1, None], k=200)
    ]
    positives, negatives = (
        [score for label, score in rows if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)

    df = spark.createDataFrame(rows, "label int, points int")
    assert roc_auc(df, "label", ["points"]).first().auc == pytest.approx(
        u_statistic / len(positives) / len(negatives)
    )
    assert roc_auc(df.where("label = 1"), "label", ["points"]).first().auc is None
