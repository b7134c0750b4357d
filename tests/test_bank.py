import csv
import json
import math
import random
from datetime import date
from decimal import Decimal

import pytest

from tallymart.functions.dates import MonthSpan
from tallymart.plans.bank import (
    dashboard,
    forecast,
    ingest,
    planning,
    reports,
    schema,
    sql,
    star,
    statements,
)
from tallymart.sources.deliveries import get_quarantine_table
from tallymart.sources.exports import read_csv
from tallymart.sources.feeds import BANK_ACTUALS, LANDING_LINES
from tests.cases import REFERENCE_QUERIES
from tests.compare import (
    assert_tables_equal,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.feedfiles import read_landing_files, read_feed_rows, write_feeds, write_files

SALES, COSTS = 1, 2
ACCOUNTS = [
    {
        "account_id": SALES,
        "category": "Revenue",
        "subcategory": "Trading",
        "p_l_sign": 1,
        "base_daily": 100,
    },
    {
        "account_id": COSTS,
        "category": "OpEx",
        "subcategory": "Personnel",
        "p_l_sign": -1,
        "base_daily": 10,
    },
]


def make_posting(
    posting_date: str | date, amount, account_id: int = SALES, branch: str = "B1"
) -> dict:
    return {
        "posting_date": posting_date,
        "branch_id": branch,
        "account_id": account_id,
        "amount": amount,
    }


def make_budget_line(period: str, amount, account_id: int = SALES) -> dict:
    period_fields = {
        "budget_period": period,
        "budget_year": int(period[:4]),
        "budget_month": int(period[5:]),
    }
    return {
        **period_fields,
        "branch_id": "B1",
        "account_id": account_id,
        "budget_amount": amount,
    }


def write_bank_feeds(folder, actuals=(), budget=(), branches=("B1",)) -> str:
    branch_rows = [
        {"branch_id": branch, "region": "North", "branch_type": "Online"}
        for branch in branches
    ]
    return write_feeds(
        folder,
        bank_accounts=ACCOUNTS,
        bank_branches=branch_rows,
        bank_actuals=actuals,
        bank_budget=budget,
    )


def test_monthly_budget_is_counted_once_regardless_of_posting_days(spark, tmp_path):
    actuals = [make_posting(f"2024-01-0{day}", 1_000_000) for day in (1, 2, 3)] + [
        make_posting("2024-02-01", 9_000_000)
    ]
    feeds_dir = write_bank_feeds(
        tmp_path, actuals, [make_budget_line("2024-01", 2_000_000)]
    )
    assert collect_sorted_rows(reports.annual_summary(spark, feeds_dir)) == [
        (2024, "Revenue", 3.0, 2.0, 1.0, 50.0)
    ]
    assert collect_sorted_rows(reports.annual_summary_daily_join(spark, feeds_dir)) == [
        (2024, "Revenue", 3.0, 6.0, -3.0, -50.0)
    ]


def test_yoy_growth_is_null_when_prior_year_is_missing(spark, tmp_path):
    feeds_dir = write_bank_feeds(
        tmp_path,
        [make_posting("2022-06-01", 1_000_000), make_posting("2024-06-01", 2_000_000)],
    )
    assert collect_sorted_rows(reports.yoy_growth(spark, feeds_dir)) == [
        (2024, "Revenue", 2.0, None, None)
    ]


def test_moving_average_skips_missing_month_but_prior_month_does_not(spark, tmp_path):
    monthly_revenue = {"2024-01": 1_000_000, "2024-03": 2_000_000, "2024-04": 6_000_000}
    actuals = [
        make_posting(f"{month}-01", amount) for month, amount in monthly_revenue.items()
    ]
    feeds_dir = write_bank_feeds(
        tmp_path, actuals, [make_budget_line(month, 0) for month in monthly_revenue]
    )
    assert collect_sorted_rows(
        reports.rolling_revenue(spark, feeds_dir), "rolling_3m_avg_mm"
    ) == [(1.0,), (1.5,), (3.0,)]
    march_df = statements.time_comparisons(spark, feeds_dir).where(
        "year_month = '2024-03'"
    )
    assert collect_sorted_rows(
        march_df, "revenue_ytd", "revenue_pm", "revenue_mom_ratio"
    ) == [(3_000_000, None, 0.0)]


def test_variance_of_exactly_two_percent_is_on_target(spark, tmp_path):
    actuals = [
        make_posting("2024-01-05", 3.06),
        make_posting("2024-01-05", -3.07, COSTS),
    ]
    feeds_dir = write_bank_feeds(
        tmp_path,
        actuals,
        [make_budget_line("2024-01", 3), make_budget_line("2024-01", -3, COSTS)],
    )
    status_df = statements.variance_status(spark, feeds_dir)
    assert collect_sorted_rows(status_df, "revenue_status", "opex_status") == [
        ("● On Target", "▼ Over Budget")
    ]


def test_star_load_is_rerunnable_and_serves_reports(spark, awkward, tmp_path):
    star.load_star(
        spark,
        write_bank_feeds(tmp_path / "old", [make_posting("2022-01-01", 5)]),
        str(tmp_path / "star"),
    )
    load_summary_df = star.load_star(spark, awkward, str(tmp_path / "star"))

    assert_tables_equal(load_summary_df, run_sql(sql.STAR_OUTCOMES, awkward))
    assert schema.DIM_DATE.read(spark, tmp_path / "star").count() == 1096
    for report in (reports.top_variance_accounts, statements.measure_cube):
        assert_tables_equal(
            report(spark, str(tmp_path / "star")),
            run_sql(REFERENCE_QUERIES[report], awkward),
        )
    assert "PartitionFilters: [isnotnull(year" in get_query_plan(
        reports.waterfall(spark, str(tmp_path / "star")), "formatted"
    )


def test_refresh_from_landing_directory_overwrites_existing_model(
    spark, awkward, tmp_path
):
    model_dir = str(tmp_path / "model")
    ingest.ingest_actuals(
        spark,
        write_files(tmp_path / "old", {"actual_1.csv": ["1999-01-01,N1,1,5", "x"]}),
        model_dir,
    )
    kpis_df = ingest.refresh_model(
        spark, write_files(tmp_path / "new", read_landing_files(awkward)), model_dir
    )

    assert_tables_equal(kpis_df, run_sql(sql.MODEL_HEADLINES, awkward))
    for table, query in [
        (ingest.MODEL_ACTUALS, sql.INGESTED_ACTUALS),
        (ingest.MODEL_BUDGET, sql.INGESTED_BUDGET),
        (schema.DIM_ACCOUNT, sql.INGESTED_ACCOUNTS),
        (schema.DIM_BRANCH, sql.INGESTED_BRANCHES),
    ]:
        assert_tables_equal(table.read(spark, model_dir), run_sql(query, awkward))
    total = (
        statements.income_statement(spark, model_dir)
        .groupBy()
        .sum("total_actual")
        .first()[0]
    )
    assert total == kpis_df.groupBy().sum("total_actual").first()[0]


def test_model_date_dimension_covers_given_span(spark, tmp_path):
    model_dir = str(tmp_path / "model")
    span = MonthSpan("2027-02", "2027-02")
    ingest.refresh_model(
        spark,
        write_files(tmp_path / "new", {"actual_1.csv": ["2027-02-03,B1,1,5"]}),
        model_dir,
        span,
    )
    assert schema.DIM_DATE.read(spark, model_dir).count() == 28
    posting_dates_df = star.calendar_with_postings(spark, model_dir, span).where(
        "actual_rows > 0"
    )
    assert collect_sorted_rows(posting_dates_df, "date_key") == [(date(2027, 2, 3),)]


@pytest.mark.parametrize(
    "load, feed",
    [(ingest.ingest_actuals, LANDING_LINES), (star.load_star, BANK_ACTUALS)],
)
def test_target_and_quarantine_tables_share_one_scan(
    spark, awkward, rows_scanned, load, feed
):
    scan_counter = rows_scanned(feed)
    load(spark, awkward).collect()
    assert scan_counter.value == len(read_feed_rows(awkward, feed.name))


def test_income_lines_use_configured_account_labels(spark, tmp_path):
    feeds_dir = write_bank_feeds(tmp_path, [make_posting("2024-01-01", 7)])
    columns = ("net_interest_income", "fee_income")
    assert (
        collect_sorted_rows(
            statements.regional_scorecard(spark, feeds_dir, interest_label="Trading"),
            *columns,
        )
        == [(7, None)] * 2
    )
    assert (
        collect_sorted_rows(
            statements.regional_scorecard(spark, feeds_dir, fee_label="Trading"),
            *columns,
        )
        == [(None, 7)] * 2
    )


def test_quarantine_records_source_line_and_rejection_reason(spark, tmp_path):
    # The malformed lines are synthetic test data.
    header = "period,year,month,branch_id,account_id,budget_amount"
    files = {
        "budget_monthly_1.csv": [
            header,
            "2024-01,2024,1,B1,1,5",
            ",,,",
            "2024-01,2024,1,B1,1,5.001",
        ],
        "budget_monthly_2.csv": ["period,forecast", "2024-01,5"],
    }
    ingested_df = ingest.ingest_budget(
        spark, write_files(tmp_path / "delivery", files), str(tmp_path / "model")
    )

    assert ingested_df.count() == 1
    assert collect_sorted_rows(
        get_quarantine_table(ingest.MODEL_BUDGET).read(spark, tmp_path / "model")
    ) == [
        (
            "budget_monthly_1.csv",
            4,
            "2024-01,2024,1,B1,1,5.001",
            "malformed budget_amount",
        ),
        ("budget_monthly_2.csv", 1, "period,forecast", "wrong header"),
        ("budget_monthly_2.csv", 2, "2024-01,5", "wrong header"),
    ]


def test_actuals_export_is_idempotent(spark, tmp_path):
    feeds_dir = write_bank_feeds(
        tmp_path / "feeds",
        [
            make_posting("2023-12-31", 1.5),
            make_posting("2024-01-01", -2),
            make_posting(None, 3),
        ],
    )
    for _ in range(2):
        yearly_summary_df = star.export_actuals(spark, feeds_dir, str(tmp_path))

    assert collect_sorted_rows(yearly_summary_df, "year", "row_count") == [
        (2023, 1),
        (2024, 1),
    ]
    (file,) = (tmp_path / "actuals" / "year=2023").glob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["date", "branch_id", "account_id", "amount"],
        ["2023-12-31", "B1", "1", "1.50"],
    ]


def test_exported_budget_files_match_reference_query(spark, sample, tmp_path):
    for _ in range(2):
        planning.export_budget(spark, sample, str(tmp_path))
    exported_df = read_csv(
        spark, str(tmp_path / "budget_monthly"), schema.FACT_BUDGET.columns
    )
    assert_tables_equal(exported_df, run_sql(sql.MONTHLY_BUDGET, sample))


def test_budget_uses_custom_assumptions(spark, tmp_path):
    span = MonthSpan("2030-12", "2031-01")
    assumptions = planning.Assumptions(
        span, {"Revenue": ("1.5",)}, business_days_per_month=20
    )
    budget_df = planning.export_budget(
        spark, write_bank_feeds(tmp_path / "feeds"), str(tmp_path), assumptions
    )
    expected = [
        ("2030-12", -200),
        ("2030-12", 2000),
        ("2031-01", -300),
        ("2031-01", 3000),
    ]
    assert collect_sorted_rows(budget_df, "period", "budget_amount") == expected


def test_dashboard_extract_writes_expected_json(spark, tmp_path):
    actuals = [
        make_posting("2024-02-01", 2.5),
        make_posting("2024-01-01", 3.5),
        make_posting("2024-01-01", -1.9, COSTS),
    ]
    path = tmp_path / "site" / "bank.json"
    dashboard.publish_extract(
        spark,
        write_bank_feeds(
            tmp_path / "feeds", actuals, [make_budget_line("2024-01", 7.9)]
        ),
        str(path),
    )
    document = json.loads(path.read_text())

    months = [
        (month["period"], month["a_Revenue"], month["b_Revenue"])
        for month in document["monthly"]
    ]
    assert months == [("2024-01", 4, 8), ("2024-02", 2, 0)]
    assert (
        document["regional"][0].items()
        >= {"region": "North", "a_Revenue": 6, "a_D&A": 0}.items()
    )
    assert document["opex_breakdown"] == [{"subcategory": "Personnel", "amount": -2}]
    year_summary = document["year_summary"]["2024"]
    assert year_summary == {
        "rev": 6,
        "prov": 0,
        "opex": -1,
        "da": 0,
        "tax": 0,
        "ni": 5,
        "ebitda": 5,
    }
    assert document["budget_2024"].items() >= {"Revenue": 7, "ni": 7}.items()


def test_kpi_cards_show_signed_variances_and_dash_for_nulls(spark, tmp_path):
    actuals = [
        make_posting("2024-01-01", 12_340_000),
        make_posting("2024-01-01", -5_000_000, COSTS),
    ]
    feeds_dir = write_bank_feeds(
        tmp_path,
        [*actuals, make_posting("2023-01-01", -1_000_000, COSTS)],
        [make_budget_line("2024-01", 10_000_000)],
    )
    cards = collect_sorted_rows(dashboard.kpi_cards(spark, feeds_dir))
    assert len(cards) == 6
    assert ("FY2024", "revenue", "$12.3M", "$10.0M", "+$2.3M", "+23.4%") in cards
    assert ("FY2024", "ebitda", "$7.3M", "$10.0M", "-$2.7M", "-26.6%") in cards
    assert ("FY2023", "revenue", "—", "—", "—", "—") in cards
    assert ("FY2023", "ebitda", "-$1.0M", "—", "—", "—") in cards


def test_forecast_recovers_level_seasonality_and_trend_despite_branch_closure(
    spark, tmp_path
):
    levels = {"B1": 1000, "B2": 300}

    def compute_revenue(branch: str, year: int, month: int) -> float:
        return round(levels[branch] * (1 + month / 10) * 1.1 ** (year - 2022), 2)

    branch_months = [
        (branch, year, month)
        for branch in levels
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    actuals = [
        make_posting(date(y, m, 1), compute_revenue(b, y, m), branch=b)
        for b, y, m in branch_months
        if (b, y) != ("B2", 2023)
    ]
    forecast_rows = forecast.forecast_revenue(
        spark, write_bank_feeds(tmp_path, actuals, branches=levels)
    ).collect()

    assert len(forecast_rows) == 24
    for row in forecast_rows:
        assert row.forecast_revenue == pytest.approx(
            compute_revenue(row.branch_id, 2024, int(row.year_month[5:])), rel=1e-4
        )


def test_seasonal_factors_are_near_one_for_random_noise(spark):
    rng = random.Random(2)
    branch_months = [
        (f"B{n}", year, month)
        for n in range(5)
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    rows = [
        (*branch_month, Decimal(rng.randint(10, 200))) for branch_month in branch_months
    ]
    history_df = spark.createDataFrame(
        rows, "branch_id string, year int, month int, actual decimal(28,2)"
    )
    assert forecast.fit_seasonal_trend(history_df).season == pytest.approx(
        [1] * 12, abs=0.1
    )


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_forecast_outperforms_prior_year_baseline(spark, request, tmp_path, data):
    errors_df = forecast.forecast_errors(
        spark, request.getfixturevalue(data), str(tmp_path)
    )
    evaluation_rows = forecast.FORECAST.read(spark, tmp_path).dropna().collect()

    error_by_method = dict(collect_sorted_rows(errors_df, "method", "absolute_error"))
    for method, prediction_col in (
        ("forecast", "forecast_revenue"),
        ("prior_year", "prior_year_revenue"),
    ):
        assert error_by_method[method] == pytest.approx(
            sum(
                abs(float(r[prediction_col]) - float(r.actual_revenue))
                for r in evaluation_rows
            )
        )
    assert error_by_method["forecast"] < error_by_method["prior_year"]


def test_forecast_is_finite_and_has_no_leakage_from_forecast_year(
    spark, awkward, tmp_path
):
    original_df = forecast.forecast_revenue(spark, awkward)
    assert_tables_equal(
        original_df.drop("forecast_revenue"), run_sql(sql.FORECAST_BASELINES, awkward)
    )
    assert all(math.isfinite(row.forecast_revenue) for row in original_df.collect())

    actuals = [
        (
            row | {"amount": Decimal(1)}
            if row["posting_date"] and row["posting_date"].year == 2024
            else row
        )
        for row in read_feed_rows(awkward, "bank_actuals")
    ]
    dimensions = {
        feed: read_feed_rows(awkward, feed)
        for feed in ("bank_accounts", "bank_branches")
    }
    modified_df = forecast.forecast_revenue(
        spark, write_feeds(tmp_path, bank_actuals=actuals, **dimensions)
    )
    columns = ("branch_id", "year_month", "forecast_revenue")
    assert collect_sorted_rows(modified_df, *columns) == collect_sorted_rows(
        original_df, *columns
    )
