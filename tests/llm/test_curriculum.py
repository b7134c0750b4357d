from collections import Counter

import numpy as np
import pytest

from tallymart.llm.curriculum import plan_curriculum, build_training_order
from tallymart.llm.queries import SCHEDULES, assign_round_robin_schedules, source_mix
from tests.llm.corpus import collect_sorted_by_id, with_conflicting_columns, split_words

COLUMNS = "doc_id long, source string, text string"


def make_corpus(spark, **doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return spark.createDataFrame(
        [(doc_id, source, "w " * 10) for doc_id, source in enumerate(sources)], COLUMNS
    )


def make_schedules(spark, schedules_by_source):
    return spark.createDataFrame(
        list(schedules_by_source.items()), "source string, schedule array<double>"
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    schedules_df = make_schedules(
        spark, {"a": [5.0], "b": [2.0], "c": [1.0], "d": [1.0]}
    )
    plan = plan_curriculum(
        make_corpus(spark, a=10, b=25, c=40, d=25),
        schedules_df,
        budget=1.5,
        max_epochs=2,
    ).collect()
    assert {row.source: row.target for row in plan} == {
        "a": 200,
        "b": 500,
        "c": 400,
        "d": 400,
    }
    assert Counter((row.source, len(row.positions)) for row in plan) == {
        ("a", 2): 10,
        ("b", 2): 25,
        ("c", 1): 40,
        ("d", 1): 10,
        ("d", 2): 15,
    }


def test_positions_follow_inverse_cdf_of_each_schedule(spark):
    schedules = {"fading": [2.0, 0.0], "late": [0.0, 0.0, 4.0], "level": [1.0]}
    plan = plan_curriculum(
        make_corpus(spark, fading=50, late=50, level=50),
        make_schedules(spark, schedules),
    )
    training_order = build_training_order(plan).collect()
    assert [row.position for row in training_order] == sorted(
        row.position for row in training_order
    )

    grid = np.linspace(0, 1, 100_001)
    for source, schedule in schedules.items():
        cumulative_weights = np.cumsum(
            np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
        )
        expected = grid[
            np.searchsorted(
                cumulative_weights / cumulative_weights[-1], (np.arange(50) + 0.5) / 50
            )
        ]
        assert [
            row.position for row in training_order if row.source == source
        ] == pytest.approx(expected, abs=1e-4)


def test_plan_depends_on_seed_but_not_partitioning(spark, settings):
    docs = make_corpus(spark, a=200, b=100)
    schedules_df = make_schedules(spark, {"a": [1.0], "b": [1.0, 2.0]})
    baseline = collect_sorted_by_id(plan_curriculum(docs, schedules_df, budget=0.5))
    settings("spark.sql.shuffle.partitions", 3)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        collect_sorted_by_id(
            plan_curriculum(docs.repartition(5), schedules_df, budget=0.5)
        )
        == baseline
    )
    assert (
        collect_sorted_by_id(plan_curriculum(docs, schedules_df, budget=0.5, seed=1))
        != baseline
    )


def test_sample_source_totals_are_within_half_a_document_of_target(spark, sample):
    docs = collect_sorted_by_id(spark.read.parquet(f"{sample}/documents.parquet"))
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted(sizes))
    }, {}
    while weights:
        budget_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: budget_per_weight * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }

    mix = collect_sorted_by_id(source_mix(spark, sample))
    assert [(row.size, row.source_size) for row in mix] == [
        (len(split_words(d.text)), sizes[d.source]) for d in docs
    ]
    assert [row.target for row in mix] == pytest.approx(
        [targets[doc.source] for doc in docs]
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in mix)
    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_assigns_schedules_round_robin_in_code_point_order_with_nulls_last(
    spark, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    sources = ["", "B", "a", "a10", "a9", "é", "\uff5e", "🙂", None]
    docs = spark.createDataFrame(
        [(0, source, "") for source in reversed(sources * 2)], COLUMNS
    )
    assignments = dict(assign_round_robin_schedules(docs).collect())
    assert assignments == {
        source: list(SCHEDULES[index % 3]) for index, source in enumerate(sources)
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, None, "w " * 100_000),
        (2, "blank", None),
        (3, "unlisted", "a"),
    ]
    rows += [(4, "nothing", "a"), (5, "negative", "a")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, COLUMNS))
    schedules_df = make_schedules(
        spark, {None: [1.0], "blank": [1.0], "nothing": [], "negative": [-1.0, None]}
    )
    plan = plan_curriculum(docs, schedules_df, budget=5, max_epochs=2).collect()
    assert Counter(
        (row.doc_id, row.size, row.target, len(row.positions), row.slice)
        for row in plan
    ) == {
        (1, 2, 200_008, 2, "mine"): 2,
        (None, 100_000, 200_008, 2, "mine"): 1,
        (2, 0, 0, 0, "mine"): 1,
        **{(doc_id, 1, 0, 0, "mine"): 1 for doc_id in (3, 4, 5)},
    }
    assert (
        build_training_order(plan_curriculum(docs.limit(0), schedules_df)).collect()
        == []
    )
