import json
from datetime import date
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymart.functions.blanks import share_pct
from tallymart.functions.dates import MonthSpan
from tallymart.measures import Shift, evaluate, formula
from tallymart.plans.bank import measures as bank
from tallymart.plans.catalog import evaluate_measures
from tallymart.plans.gym import measures as gym
from tests import by_hand
from tests.awkward import write_edge_case_feeds
from tests.compare import get_query_plan, collect_sorted_rows
from tests.feedfiles import make_records, write_feeds
from tests.test_bank import write_bank_feeds, make_budget_line, make_posting

REFERENCE_IMPLEMENTATIONS = {
    "bank": (by_hand.bank_view, by_hand.bank_measures),
    "gym": (by_hand.gym_view, by_hand.gym_measures),
}
MODELS = {"bank": bank.open_bank_model, "gym": gym.open_gym_model}


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> str:
    """Write edge-case feeds with only valid budget months, which the reference implementation needs to build dates."""
    data_dir = write_edge_case_feeds(
        tmp_path_factory.mktemp("measures"), seed=4, size=60
    )
    budget_path = Path(data_dir) / "bank_budget.parquet"
    pq.write_table(
        pq.read_table(budget_path).filter(pc.field("budget_month").isin(range(1, 13))),
        budget_path,
    )
    return data_dir


def assert_matches_reference(
    model: str, view: by_hand.View, group: dict, actual: dict
) -> None:
    expected = REFERENCE_IMPLEMENTATIONS[model][1](
        view.pin(**{name: [value] for name, value in group.items()})
    )
    if "year" in group and model == "bank":
        expected["year_label"] = f"FY{group['year']}"
    for name, value in actual.items():
        expected_value = expected[name]
        if (
            value is not None
            and not isinstance(value, str)
            and expected_value is not None
        ):
            value, expected_value = float(value), pytest.approx(
                float(expected_value), rel=1e-9, abs=1e-9
            )
        assert value == expected_value, f"{name} of {group}"


def test_models_define_94_unique_measures():
    assert (
        len(bank.MEASURES),
        len(gym.MEASURES),
        len({*bank.MEASURES, *gym.MEASURES}),
    ) == (48, 46, 94)


def test_catalog_evaluates_every_measure(spark, feeds):
    values_by_slice = {}
    for row in evaluate_measures(spark, feeds).collect():
        values_by_slice.setdefault((row.model, row.slice), {})[row.measure] = (
            row.text if row.value is None else row.value
        )
    views = {
        model: make_view(feeds)
        for model, (make_view, _) in REFERENCE_IMPLEMENTATIONS.items()
    }

    assert {name for actual in values_by_slice.values() for name in actual} == {
        *bank.MEASURES,
        *gym.MEASURES,
    }
    for (model, group), actual in values_by_slice.items():
        assert_matches_reference(model, views[model], json.loads(group), actual)


@pytest.mark.parametrize(
    "model, by, filters, role",
    [
        ("bank", [], {}, None),
        ("bank", ["category"], {"year": [2024]}, None),
        ("bank", ["year", "branch_id"], {"category": ["OpEx"]}, None),
        (
            "bank",
            ["quarter", "subcategory"],
            {"year": [2023, 2024], "branch_id": ["B1", "X"]},
            None,
        ),
        (
            "bank",
            ["date"],
            {"year_month": ["2024-02", "2023-02"], "is_weekend": [False]},
            None,
        ),
        (
            "gym",
            [],
            {
                "membership_plan": ["Basic", "Premium"],
                "home_location": ["North", "nowhere"],
            },
            None,
        ),
        ("gym", ["is_churned", "risk_tier"], {"nps_score": [None, 0, 9]}, None),
        (
            "gym",
            ["year", "quarter"],
            {"is_churned": ["No"], "payment_failures": [0, 1]},
            "churn_date",
        ),
        (
            "gym",
            ["home_location"],
            {"date": [date(2024, 2, 29), date(2024, 3, 30)]},
            None,
        ),
    ],
    ids=str,
)
def test_measures_match_reference_implementation(
    spark, feeds, model, by, filters, role
):
    semantic_model = MODELS[model](spark, feeds)
    view = REFERENCE_IMPLEMENTATIONS[model][0](feeds).pin(**filters)
    view = view.by(role) if role else view

    rows = [
        row.asDict()
        for row in evaluate(
            semantic_model, semantic_model.measures.keys(), by, filters, role
        ).collect()
    ]

    def get_group_key(fact: dict) -> tuple:
        fact_date = fact[view.role]
        attributes = fact | {
            name: fact_date and extract(fact_date)
            for name, extract in by_hand.DATE_PARTS.items()
        }
        return tuple(attributes.get(name) for name in by)

    group_keys = [tuple(row[name] for name in by) for row in rows]
    assert len(group_keys) == len(set(group_keys))
    assert {
        get_group_key(fact) for name in view.facts for fact in view.rows(name)
    } <= set(group_keys)
    for row in rows:
        assert_matches_reference(model, view, {name: row.pop(name) for name in by}, row)


def test_time_shifts_cover_all_years_in_fact_data(spark, tmp_path):
    amounts = {
        "2021-11-30": 5,
        "2021-12-01": 3,
        "2025-01-31": 40,
        "2025-12-31": 20,
        "2026-01-01": 10,
    }
    model = bank.open_bank_model(
        spark,
        write_bank_feeds(tmp_path, [make_posting(*row) for row in amounts.items()]),
    )
    result_df = evaluate(
        model,
        ["revenue", "revenue_ytd", "revenue_pm", "revenue_py", "year_label"],
        ["year_month"],
    )
    assert collect_sorted_rows(result_df.where("revenue IS NOT NULL")) == [
        ("2021-11", 5, 5, None, None, "FY2021"),
        ("2021-12", 3, 8, 5, None, "FY2021"),
        ("2025-01", 40, 40, None, None, "FY2025"),
        ("2025-12", 20, 60, None, None, "FY2025"),
        ("2026-01", 10, 10, 20, 40, "FY2026"),
    ]


def test_month_over_month_decrease_is_negative(spark, tmp_path):
    signups = [
        (day,)
        for day in (
            "2021-07-01",
            "2021-07-02",
            "2021-07-03",
            "2021-08-01",
            "2026-01-01",
        )
    ]
    data_dir = write_feeds(
        tmp_path,
        gym_members=make_records(
            "signup_date", *signups, member_id="M", is_churned="Yes"
        ),
    )
    result_df = evaluate(
        gym.open_gym_model(spark, data_dir),
        ["churn_mom_change", "ytd_churned"],
        ["year_month"],
    )
    expected = [
        ("2021-07", 3, 3),
        ("2021-08", -2, 4),
        ("2021-09", -1, 4),
        ("2026-01", 1, 1),
        ("2026-02", -1, 1),
    ]
    assert (
        collect_sorted_rows(result_df.where("churn_mom_change IS NOT NULL")) == expected
    )


def test_calendar_range_limits_shifted_and_unshifted_measures(spark, tmp_path):
    data_dir = write_bank_feeds(
        tmp_path,
        [make_posting(f"2024-0{month}-15", 10**month) for month in (1, 2, 3, 4)],
    )
    result_df = evaluate_measures(
        spark,
        data_dir,
        ["revenue", "revenue_ytd"],
        [],
        calendar=MonthSpan("2024-02", "2024-03"),
    )
    assert collect_sorted_rows(result_df, "measure", "value") == [
        ("revenue", 1100),
        ("revenue_ytd", 1100),
    ]


def test_day_level_slices_include_full_budget_of_overlapping_months(spark, tmp_path):
    # 1 April 2024 is a Monday and 1 June a Saturday.
    data_dir = write_bank_feeds(
        tmp_path,
        budget=[make_budget_line("2024-04", 100), make_budget_line("2024-06", 20)],
    )
    model = bank.open_bank_model(spark, data_dir)
    assert [
        row.total_budget
        for row in evaluate(model, ["total_budget"], ["day_of_week"]).collect()
    ] == [120] * 7
    assert collect_sorted_rows(evaluate(model, ["total_budget"], ["is_weekend"])) == [
        (False, 120),
        (True, 120),
    ]
    date_filter = {"date": [date(2024, 4, 17), date(2024, 4, 18), date(2024, 5, 1)]}
    assert collect_sorted_rows(
        evaluate(model, ["total_budget"], filters=date_filter)
    ) == [(100,)]


def test_calendar_labels_support_grouping_and_filtering(spark, tmp_path):
    data_dir = write_bank_feeds(
        tmp_path / "bank",
        [
            make_posting("2023-05-01", 1),
            make_posting("2024-05-01", 2),
            make_posting("2024-06-01", 4),
        ],
    )
    filters = {"fiscal_year": "FY2024", "month_name": "May"}
    result_df = evaluate(
        bank.open_bank_model(spark, data_dir),
        ["revenue", "revenue_py"],
        ["fiscal_quarter"],
        filters,
    )
    assert collect_sorted_rows(result_df) == [("FY2024 Q2", 2, 1)]
    data_dir = write_feeds(
        tmp_path / "gym", gym_members=[{"member_id": "M", "signup_date": "2024-08-01"}]
    )
    result_df = evaluate(
        gym.open_gym_model(spark, data_dir),
        ["total_members"],
        ["quarter_label", "month_name"],
    )
    assert collect_sorted_rows(result_df) == [("Q3 2024", "August", 1)]


def test_pinned_measure_alone_repeats_when_grouped_by_pinned_column(spark, feeds):
    model = bank.open_bank_model(spark, feeds)
    total_revenue = evaluate(model, ["revenue"]).first().revenue
    result_df = evaluate(
        model, ["revenue"], by=["category"], filters={"category": ["OpEx", "Tax"]}
    )
    assert collect_sorted_rows(result_df) == [
        ("OpEx", total_revenue),
        ("Tax", total_revenue),
    ]


def test_title_measures_can_be_evaluated_alone(spark, feeds):
    assert collect_sorted_rows(
        evaluate(gym.open_gym_model(spark, feeds), ["subtitle"])
    ) == [("All Plans  |  All Locations",)]
    labels_df = evaluate(
        bank.open_bank_model(spark, feeds), ["year_label"], ["region"], {"year": 2023}
    )
    assert {row.year_label for row in labels_df.collect()} == {"FY2023"}


def test_evaluate_supports_custom_measures_and_predicate_filters(spark, feeds):
    branch_count = bank.MEASURES["branch_count"]
    custom_measures = {
        "branches_ytd": branch_count.shifted(Shift.YEAR_TO_DATE),
        "share": formula(
            share_pct,
            bank.MEASURES["total_actual"],
            bank.MEASURES["total_actual"].ignoring("branch_id"),
        ),
    }
    filters = {
        "branch_id": lambda branch: branch.startswith("B"),
        "year_month": "2024-04",
    }
    result = evaluate(
        bank.open_bank_model(spark, feeds), custom_measures, filters=filters
    ).first()

    april_view = by_hand.bank_view(feeds).pin(year_month=["2024-04"])
    branch_view = april_view.pin(branch_id=["B1", "B2", "B3", "B4"])
    subtotal, total = (
        by_hand.sum_or_none(row["amount"] for row in view.rows("actuals"))
        for view in (branch_view, april_view)
    )
    assert result.branches_ytd == len(
        {row["branch_id"] for row in branch_view.ytd().rows("actuals")}
    )
    assert result.share == pytest.approx(float(100 * subtotal / total))


def test_filter_overrides_accept_lists_and_reject_date_attributes(spark, feeds):
    model = bank.open_bank_model(spark, feeds)
    total_actual = bank.MEASURES["total_actual"]
    pinned_measures = {
        "own": total_actual.where(category=["Revenue", "Provision"]),
        "built_in": "net_revenue",
    }
    result = evaluate(model, pinned_measures).first()
    assert result.own == result.built_in
    with pytest.raises(ValueError, match="to pin or ignore year"):
        evaluate(model, {"all_time": total_actual.ignoring("year")}, by=["year"])


def test_measures_on_same_fact_table_share_one_scan(spark, feeds):
    names = [
        "total_members",
        "ltv",
        "net_promoter_score",
        "ytd_revenue",
        "mrr_mom_change",
    ]
    assert (
        get_query_plan(
            evaluate(gym.open_gym_model(spark, feeds), names, ["state", "year_month"])
        ).count("FileScan")
        == 1
    )


def test_simple_measures_work_as_aggregate_columns(spark):
    members_df = spark.createDataFrame(
        [("Yes",), ("No",), ("No",), ("No",)], "is_churned string"
    )
    assert collect_sorted_rows(
        members_df.agg(gym.MEASURES["churn_rate_pct"].column(), F.count("*"))
    ) == [(25.0, 4)]
    with pytest.raises(ValueError, match="evaluate"):
        gym.MEASURES["ytd_churned"].column()


@pytest.mark.parametrize(
    "arguments, message",
    [
        ({"measures": ["profit"]}, "Unknown measure profit"),
        ({"measures": ["mrr"], "by": ["region"]}, "Unknown attribute region"),
        (
            {"measures": ["revenue"], "date_role": "churn_date"},
            "Unknown date role churn_date",
        ),
    ],
)
def test_unknown_names_raise_value_error(spark, feeds, arguments, message):
    with pytest.raises(ValueError, match=message):
        evaluate_measures(spark, feeds, **arguments)
