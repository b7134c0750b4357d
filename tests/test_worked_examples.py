"""Small test cases with expected rows calculated by hand, independently of the PySpark code and the SQL."""

from datetime import date
from decimal import Decimal

import pytest

from tallymart.plans import catalog
from tallymart.plans.bank import planning, statements
from tallymart.plans.bank import reports as bank_reports
from tallymart.plans.company import bridge, dashboard, subscriptions, supply, warehouse
from tallymart.plans.gym import ingest as gym_ingest
from tallymart.plans.gym import reports as gym_reports
from tallymart.plans.quality import checks
from tallymart.streaming import bank as bank_streams
from tallymart.streaming import company as company_streams
from tests.compare import collect_sorted_rows
from tests.feedfiles import landing_lines, make_records, write_feeds

SUBSCRIPTION_COLUMNS = "subscription_key customer_key mrr signup_date churn_date"
USAGE_COLUMNS = "usage_key subscription_key usage_date feature_usage_score logins_last_30d support_tickets"
MASTER_DATA = make_records(
    "dim_key dim_kind dim_name category region country tier account_type",
    (1, "product", "Saw", "Tools", None, None, None, None),
    (2, "warehouse", "Depot", None, "West", None, None, None),
    (3, "supplier", "Acme", "Metals", None, "NZ", None, None),
    (4, "plan", "A", None, None, None, "Basic", None),
    (5, "plan", "B", None, None, None, "Gold", None),
    *(
        (key, "account", account_type, None, None, None, None, account_type)
        for key, account_type in ((6, "Revenue"), (7, "COGS"), (8, "OpEx"))
    ),
)


@pytest.fixture
def stock(tmp_path) -> str:
    inventory_counts = make_records(
        "inv_key product_key snapshot_date quantity_on_hand quantity_reserved reorder_point daily_demand",
        (1, 1, "2025-01-01", 9, 4, 9, 2),
        *[(2, 1, "2025-02-01", 1, 5, 2, 8)] * 2,
        (3, 1, "2025-02-01", 0, None, 0, None),
        (4, 1, "2025-02-01", -3, None, 0, 0),
        (5, 99, "2025-02-01", 7, 0, 0, 7),
        warehouse_key=2,
        unit_cost=2,
    )
    return write_feeds(
        tmp_path, master_data=MASTER_DATA, inventory_counts=inventory_counts
    )


@pytest.fixture
def bank(tmp_path) -> str:
    accounts = make_records(
        "account_id category subcategory p_l_sign base_daily season_factors",
        (1, "Revenue", "Trading", 1, 100, [1.5]),
        (2, "OpEx", "Rent", -1, 10, []),
        (3, "OpEx", "Staff", -1, 30, [None]),
        (4, "Suspense", "Other", 1, 0, []),
    )
    branches = make_records(
        "branch_id branch_type perf_factor",
        ("A", "Online", 1.5),
        ("B", "Shop", 0.5),
        region="North",
    )
    actuals = make_records(
        "posting_date branch_id account_id amount",
        ("2023-02-28", "A", 1, 1_000_000),
        *[("2024-01-06", "A", 1, 2_025_000)] * 2,
        ("2024-01-08", "B", 2, -600_000),
        ("2024-01-09", "B", 2, -400_000),
        ("2024-02-29", "B", 3, -3_000_000),
        ("2024-02-29", "A", 4, 50_000),
        ("2024-01-06", "a", 1, 9_000_000),
        ("2024-01-06", "A", 1, None),
    )
    budget = make_records(
        "budget_period budget_year budget_month branch_id account_id budget_amount",
        ("2024-01", 2024, 1, "B", 2, -500_000),
        ("2024-01", 2024, 1, "B", 2, -300_000),
        ("2024-03", 2024, 3, "B", 1, 700),
    )
    return write_feeds(
        tmp_path,
        bank_accounts=accounts,
        bank_branches=branches,
        bank_actuals=actuals,
        bank_budget=budget,
    )


def test_snapshots_use_first_usage_record_and_continue_after_churn(spark, tmp_path):
    usage = make_records(
        USAGE_COLUMNS,
        (2, 1, "2026-04-01", 90, 9, 9),
        (1, 1, "2026-04-20", 50, 3, None),
        (3, 1, "2026-06-01", 10, 7, 2),
    )
    feeds_dir = write_feeds(
        tmp_path,
        saas_subscriptions=make_records(
            SUBSCRIPTION_COLUMNS, (1, 1, 10, "2026-04-30", "2026-06-30")
        ),
        saas_usage=usage,
    )
    assert [
        row[4:]
        for row in collect_sorted_rows(warehouse.load_snapshots(spark, feeds_dir))
    ] == [
        (20260401, 20260401, 0, "Active", False, 10, 10, 0, 3, 50),
        (20260501, 20260401, 1, "Active", False, 10, 20, 0, 0, None),
        (20260601, 20260401, 2, "Churned", True, 10, 30, 2, 0, 10),
    ]


def test_cohort_retention_counts_distinct_customers_and_excludes_initially_inactive_cohorts(
    spark, tmp_path
):
    subscription_records = make_records(
        SUBSCRIPTION_COLUMNS,
        (1, 1, 10, "2026-04-01", "2026-05-01"),
        (2, 1, 10, "2026-04-02", None),
        (3, 2, 10, "2026-04-03", "2026-06-15"),
        (4, 3, 10, "2026-04-04", "2026-05-31"),
        (5, 4, 10, "2026-05-01", "2026-05-02"),
    )
    assert collect_sorted_rows(
        subscriptions.cohort_retention(
            spark, write_feeds(tmp_path, saas_subscriptions=subscription_records)
        )
    ) == [
        ("2026-04", 0, 3, 3, 100.0),
        ("2026-04", 1, 2, 3, 66.7),
        ("2026-04", 2, 1, 3, 33.3),
    ]


def test_mrr_bridge_classifies_all_movement_types(spark, tmp_path):
    subscription_records = make_records(
        SUBSCRIPTION_COLUMNS,
        (1, 1, 10, "2030-01-31", "2030-03-01"),
        (2, 1, 5, "2030-02-01", None),
        (3, 2, 0, "2030-01-01", "2030-02-28"),
        (4, 2, 7, "2030-05-01", None),
        (5, 3, 99, "2030-06-01", "2030-06-30"),
        (6, 4, 99, "2030-02-01", "2029-01-01"),
    )
    assert collect_sorted_rows(
        bridge.mrr_bridge(
            spark, write_feeds(tmp_path, saas_subscriptions=subscription_records)
        )
    ) == [
        ("2030-01", 0, 2, 0, 0, 2, 0, 10, 0, 0, 0, 0, 10, None),
        ("2030-02", 2, 0, 0, 1, 1, 10, 0, 0, 5, 0, 0, 15, 50.0),
        ("2030-03", 1, 0, 0, 0, 1, 15, 0, 0, 0, -10, 0, 5, 0.0),
        ("2030-04", 1, 0, 0, 0, 1, 5, 0, 0, 0, 0, 0, 5, 0.0),
        ("2030-05", 1, 0, 1, 0, 2, 5, 0, 7, 0, 0, 0, 12, 0.0),
        ("2030-06", 2, 0, 0, 0, 2, 12, 0, 0, 0, 0, 0, 12, 0.0),
    ]


def test_load_inventory_derives_value_days_of_supply_and_alert_flags(spark, stock):
    columns = "inv_key quantity_available inventory_value is_below_reorder days_of_supply stockout_flag".split()
    assert collect_sorted_rows(warehouse.load_inventory(spark, stock), *columns) == [
        (1, 5, 18, False, Decimal("4.50"), False),
        (2, 0, 2, True, Decimal("0.13"), False),
        (3, 0, 0, False, None, True),
        (4, 0, -6, True, -3, False),
        (5, 7, 14, False, 1, False),
    ]


def test_inventory_health_uses_latest_snapshot_and_averages_non_null_days_of_supply(
    spark, stock
):
    assert collect_sorted_rows(supply.inventory_health(spark, stock)) == [
        ("Tools", "West", 3, -4, -2, 1, 2, -1.4, True, True)
    ]


def test_otif_summary_includes_undelivered_orders_and_excludes_null_suppliers(
    spark, tmp_path
):
    orders = make_records(
        "arrival_no so_key supplier_key delivery_date is_in_full discount_amount",
        (1, 1, 3, "2024-01-05", True, 1),
        (2, 2, 3, "2024-01-05", None, None),
        (3, 3, 3, None, True, 0),
        (4, 3, 3, "2024-01-01", True, 0),
        (5, 4, None, "2024-01-01", True, 0),
        **{
            "product_key": 1,
            "promised_date": "2024-01-05",
            "quantity": 2,
            "unit_price": 10,
            "unit_cost": 6,
        },
    )
    summary_df = supply.otif_summary(
        spark, write_feeds(tmp_path, master_data=MASTER_DATA, sales_orders=orders)
    )
    assert collect_sorted_rows(summary_df) == [
        ("Acme", "NZ", "Tools", 3, 1, 2, 2, 33.33, 59, 23)
    ]


def test_kpi_status_thresholds_are_exclusive(spark, tmp_path):
    subscription_records = make_records(
        f"{SUBSCRIPTION_COLUMNS} plan_key",
        (1, 1, 10, "2026-06-01", None, 4),
        (2, 2, 10, "2026-05-01", "2026-06-01", 5),
    )
    gl_defaults = {"posting_date": "2024-01-01", "scenario": "Actual"}
    gl_entries = make_records(
        "gl_key account_key amount_usd",
        (1, 6, 100),
        (2, 7, 60),
        (3, 8, 24),
        **gl_defaults,
    )
    orders = make_records(
        "arrival_no so_key quantity unit_price unit_cost return_qty",
        (1, 1, 100, 0, 1, 2),
    )
    feeds_dir = write_feeds(
        tmp_path,
        master_data=MASTER_DATA,
        saas_subscriptions=subscription_records,
        gl_entries=gl_entries,
        sales_orders=orders,
    )
    assert collect_sorted_rows(dashboard.kpi_status(spark, feeds_dir)) == [
        ("latest_churn_rate", 100.0, "red"),
        ("ledger_ebitda_margin", 16.0, "green"),
        ("ledger_gp_margin", 40.0, "orange"),
        ("order_gp_margin", None, "orange"),
        ("otif_rate", 0.0, "red"),
        ("return_rate", 2.0, "red"),
    ]


def test_waterfall_includes_subtotals_when_preceding_category_is_missing(spark, bank):
    assert collect_sorted_rows(bank_reports.waterfall(spark, bank)) == [
        ("EBITDA", True, 0.1, 3.5),
        ("Net Revenue", True, 4.1, 1.5),
        ("OpEx", False, -4.0, 3.0),
        ("Pre-Tax Income", True, 0.1, 4.5),
        ("Revenue", False, 4.1, 1.0),
        ("Suspense", False, 0.1, None),
    ]


def test_opex_breakdown_includes_unbudgeted_expenses_only_in_total(spark, bank):
    assert collect_sorted_rows(bank_reports.opex_breakdown(spark, bank)) == [
        ("Rent", -1.0, -0.8, -0.2, -25.0, 25.0)
    ]


def test_cube_branch_count_is_non_additive_across_periods(spark, bank):
    cube_df = statements.measure_cube(spark, bank).where(
        "region IS NULL AND branch_type IS NULL"
    )
    assert collect_sorted_rows(cube_df.drop("region", "branch_type")) == [
        ("2023", 1_000_000, None, 1_000_000, 1_000_000, 1),
        ("2023-02", 1_000_000, None, 1_000_000, 1_000_000, 1),
        ("2024", 4_050_000, 700, 50_000, 50_000, 2),
        ("2024-01", 4_050_000, None, 3_050_000, 3_050_000, 2),
        ("2024-02", None, None, -3_000_000, -3_000_000, 2),
        ("2024-03", None, 700, None, None, 0),
        ("All", 5_050_000, 700, 1_050_000, 1_050_000, 2),
    ]


def test_saturday_planned_amount_is_product_of_factors(spark, bank):
    saturday_df = planning.daily_plan_grid(spark, bank).where(
        "plan_date = '2024-01-06'"
    )
    assert collect_sorted_rows(
        saturday_df, "category", "planned_amount", "actual_amount"
    ) == [
        ("OpEx", pytest.approx(-59.136), 0),
        ("Revenue", pytest.approx(209.934), 4_050_000),
        ("Suspense", 0, 0),
    ]


def test_streamed_postings_join_monthly_budget_without_double_counting(spark, bank):
    assert collect_sorted_rows(bank_streams.track_budget(spark, bank)) == [
        ("A", "2023-02", "Revenue", 1, 1_000_000, None, 1_000_000),
        ("A", "2024-01", "Revenue", 2, 4_050_000, None, 4_050_000),
        ("A", "2024-02", "Suspense", 1, 50_000, None, 50_000),
        ("B", "2024-01", "OpEx", 2, -1_000_000, -800_000, -200_000),
        ("B", "2024-02", "OpEx", 1, -3_000_000, None, -3_000_000),
    ]


def test_calendar_slices_cover_matching_dates_across_all_years(spark, bank):
    slices = {
        row[1:3]: row[3:] for row in catalog.calendar_slices(spark, bank).collect()
    }
    assert len(slices) == 2 + 8 + 12 + 7 + 2
    assert slices["day_of_week", "Saturday"] == (
        13_050_000,
        13_050_000,
        None,
        None,
        700,
    )
    assert slices["day_of_week", "Wednesday"] == (
        None,
        13_050_000,
        None,
        1_000_000,
        700,
    )
    assert slices["day_of_week", "Thursday"] == (None, 13_050_000, None, None, 700)
    assert slices["month_name", "Mar"] == (None, 13_050_000, 1_000_000, None, 700)
    assert slices["fiscal_quarter", "FY2023 Q2"] == (None, 1_000_000, None, None, None)


def test_churn_trend_divides_by_cumulative_signups(spark, tmp_path):
    members = make_records(
        "member_id signup_date is_churned churn_date",
        ("a", "2024-01-10", "Yes", "2024-02-01"),
        ("b", "2024-02-01", "No", "2024-02-01"),
        ("c", "2024-01-10", "Yes", "2024-02-20"),
        ("d", "2024-02-02", "yes", "2024-02-20"),
        ("e", None, "Yes", "2023-12-31"),
        ("", "2023-01-01", "Yes", "2024-02-01"),
    )
    assert collect_sorted_rows(
        gym_reports.churn_trend(spark, write_feeds(tmp_path, gym_members=members))
    ) == [
        (date(2023, 12, 31), "2023-12", 2023, 12, "December", 1, 0, None),
        (date(2024, 2, 1), "2024-02", 2024, 2, "February", 1, 3, 33.33),
        (date(2024, 2, 20), "2024-02", 2024, 2, "February", 1, 4, 25.0),
    ]


def test_ingest_summary_strips_number_formatting_and_keeps_rows_with_invalid_values(
    spark, tmp_path
):
    lines = [
        "Plan\tTotal",
        " Basic \t40\t9\t22.5%\t$29\t$1,200.50\tnote",
        "Total\t1,000\t-2\t1.234\tn/a",
        "\t1\t1",
    ]
    files = {"churn_summary_1.tsv": lines, "Churn_summary.tsv": lines}
    feeds_dir = write_feeds(tmp_path, landing_lines=landing_lines(files))
    assert collect_sorted_rows(
        gym_ingest.ingest_summary(spark, feeds_dir).drop("file_name")
    ) == [
        ("Basic", 40, 9, Decimal("22.50"), 29, Decimal("1200.50")),
        ("Total", None, -2, None, None, None),
    ]


def test_range_checks_are_inclusive_and_allowed_values_require_exact_match(
    spark, tmp_path
):
    members = make_records(
        "is_churned satisfaction_score nps_score",
        ("Yes", 5, -100),
        ("yes", 6, 101),
        ("yes", None, 100),
    )
    feeds_dir = write_feeds(
        tmp_path,
        gym_members=members,
        gl_entries=make_records("scenario", ("Actual ",), ("Budget",)),
    )
    assert collect_sorted_rows(checks.disallowed_values(spark, feeds_dir)) == [
        ("gl_entries", "scenario", "Actual ", 1),
        ("gym_members", "is_churned", "yes", 2),
        ("gym_members", "nps_score", "101", 1),
        ("gym_members", "satisfaction_score", "6", 1),
    ]


def test_usage_risk_uses_first_record_of_latest_month(spark, tmp_path):
    subscription_records = make_records(
        "subscription_key churn_date",
        (1, None),
        (2, None),
        (3, None),
        (4, "2024-02-01"),
    )
    usage = make_records(
        USAGE_COLUMNS,
        (1, 1, "2024-03-20", 19, None, 4),
        (2, 1, "2024-03-01", 90, 9, 0),
        (3, 1, "2024-02-01", 90, 9, 0),
        (4, 2, "2024-01-01", None, 0, 9),
        (5, 4, "2024-01-01", 1, 0, 9),
        (6, 9, "2024-01-01", 1, 0, 9),
    )
    risk_df = company_streams.track_usage_risk(
        spark,
        write_feeds(
            tmp_path, saas_subscriptions=subscription_records, saas_usage=usage
        ),
    )
    assert collect_sorted_rows(risk_df.drop("customer_id", "mrr")) == [
        (1, "2024-03", 19, 0, 4, "Critical"),
        (2, "2024-01", None, 0, 9, "Low"),
    ]
