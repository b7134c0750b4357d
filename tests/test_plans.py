"""Tests for physical plan properties that query results on small datasets cannot reveal."""

import re

import pytest

from tallymart.plans.bank import reports as bank_reports
from tallymart.plans.bank import statements
from tallymart.plans.company import ledger, subscriptions, supply, warehouse
from tallymart.plans.gym import reports as gym_reports
from tests.cases import REPORTS, name_of
from tests.compare import get_query_plan


def find_feed_scans(plan: str, feed: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*/{feed}\.parquet", node)
    ]


@pytest.mark.parametrize("report", REPORTS, ids=name_of)
def test_reports_use_only_equi_joins_and_stay_in_the_jvm(spark, sample, report):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InPandas|InArrow|ExistingRDD",
        get_query_plan(report(spark, sample)),
    )


def test_year_and_null_filters_are_pushed_down(spark, sample):
    (scan,) = find_feed_scans(
        get_query_plan(bank_reports.regional_pl(spark, sample), "formatted"),
        "bank_actuals",
    )
    assert (
        "GreaterThanOrEqual(posting_date,2024-01-01)" in scan
        and "IsNotNull(amount)" in scan
    )
    assert "received_at" not in scan


@pytest.mark.parametrize(
    "report, feed, day",
    [
        (ledger.finance_kpi, "gl_entries", "posting_date"),
        (subscriptions.mrr_summary, "saas_usage", "usage_date"),
    ],
)
def test_latest_period_is_pushed_down_as_date_range(spark, sample, report, feed, day):
    (scan,) = find_feed_scans(get_query_plan(report(spark, sample), "formatted"), feed)
    assert (
        f"GreaterThanOrEqual({day},2026-0" in scan
        and f"LessThanOrEqual({day},2026-06-30)" in scan
    )


def test_order_deduplication_prunes_unused_columns(spark, sample):
    (scan,) = find_feed_scans(
        get_query_plan(warehouse.calendar_with_orders(spark, sample), "formatted"),
        "sales_orders",
    )
    assert "ReadSchema: struct<arrival_no:bigint,so_key:bigint,order_date:date>" in scan


def test_ledger_lines_are_filtered_and_projected_before_deduplication(spark, sample):
    plan = get_query_plan(ledger.revenue_trend(spark, sample))
    assert re.search(
        r"Exchange hashpartitioning\([^)]*gl_key.*LeftSemi", plan, re.DOTALL
    )
    assert "description" not in plan


def test_postings_are_aggregated_before_joining_large_dimension(
    spark, sample, nothing_fits
):
    plan_lines = get_query_plan(bank_reports.cost_to_income(spark, sample)).splitlines()
    scan_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "posting_date" in line
    )
    first_after_scan = next(
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Exchange|Join|Aggregate", line)
    )
    assert "partial_sum" in first_after_scan


def test_watchlist_selects_top_n_without_shuffle(spark, sample):
    plan = get_query_plan(gym_reports.at_risk_watchlist(spark, sample))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "report, fact_column",
    [
        (bank_reports.waterfall, "posting_date"),
        (statements.branch_vs_region, "posting_date"),
        (statements.account_drilldown, "posting_date"),
        (supply.recent_category_revenue, "so_key"),
        (ledger.department_vs_budget, "gl_key"),
    ],
)
def test_reports_that_reuse_aggregates_scan_fact_table_once(
    spark, sample, report, fact_column
):
    result_df = report(spark, sample)
    result_df.collect()
    final_plan = re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1 {2}.*\n)*",
        "",
        get_query_plan(result_df),
    )
    assert len(re.findall(rf"FileScan parquet \[[^]]*{fact_column}", final_plan)) == 1
