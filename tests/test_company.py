import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest

from tallymart.functions.dates import MonthSpan
from tallymart.plans.company import (
    bridge,
    dashboard,
    ledger,
    refresh,
    schema,
    sql,
    subscriptions,
    supply,
    warehouse,
)
from tallymart.plans.company.mart import open_mart
from tallymart.plans.company.rules import SnapshotPolicy
from tallymart.plans.quality.checks import table_row_counts
from tallymart.session import run_concurrently
from tallymart.sources.feeds import GL_ENTRIES, SAAS_USAGE, SALES_ORDERS
from tests.cases import REFERENCE_QUERIES, get_module_reports
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.feedfiles import read_feed_rows, make_records, write_feeds

PLAN = {
    "dim_key": 1,
    "dim_kind": "plan",
    "dim_id": "P",
    "dim_name": "Plan",
    "tier": "Gold",
}


def make_subscription(
    key: int,
    customer_key: int,
    signup_date: str,
    churn_date: str | None = None,
    reason: str | None = None,
) -> dict:
    lifecycle_fields = {
        "signup_date": signup_date,
        "churn_date": churn_date,
        "churn_reason": reason,
    }
    return {
        "subscription_key": key,
        "customer_key": customer_key,
        "plan_key": 1,
        "mrr": 10,
        **lifecycle_fields,
    }


def make_account(
    key: int, account_type: str, is_debit_normal: bool, pl_line: str
) -> dict:
    attributes = {
        "account_type": account_type,
        "pl_line": pl_line,
        "display_order": key,
    }
    return {
        "dim_key": key,
        "dim_kind": "account",
        "is_debit_normal": is_debit_normal,
        **attributes,
    }


@pytest.fixture(scope="module")
def loaded(spark, awkward, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    warehouse.load_warehouse(spark, awkward, warehouse_dir)
    return warehouse_dir


@pytest.fixture
def small_ledger(tmp_path) -> str:
    accounts = [
        make_account(1, "Revenue", False, "Sales"),
        make_account(2, "Revenue", True, "Returns"),
        make_account(3, "OpEx", True, "Marketing"),
        make_account(4, "OpEx", True, "Marketing"),
    ]
    ledger_lines = [
        (1, 100, "Actual"),
        (2, 10, "Actual"),
        (3, 30, "Actual"),
        (4, 5, "Actual"),
        (3, 20, "Budget"),
    ]
    entries = [
        {
            "gl_key": n,
            "account_key": key,
            "posting_date": "2024-04-01",
            "amount_usd": amount,
            "scenario": scenario,
        }
        for n, (key, amount, scenario) in enumerate(ledger_lines)
    ]
    return write_feeds(tmp_path, master_data=accounts, gl_entries=entries * 2)


def test_churn_rate_is_cumulative_and_can_exceed_100_percent(spark, tmp_path):
    rows = [
        make_subscription(1, 7, "2026-04-30", "2026-05-31"),
        make_subscription(2, 7, "2026-05-01", "2026-06-01"),
    ]
    feeds_dir = write_feeds(tmp_path, master_data=[PLAN], saas_subscriptions=rows)
    actual = collect_sorted_rows(
        subscriptions.monthly_churn_rate(spark, feeds_dir),
        "year_month",
        "churn_rate_pct",
        "total_mrr",
    )
    assert actual == [
        ("2026-04", 0.0, 10),
        ("2026-05", 100.0, 20),
        ("2026-06", 200.0, 20),
    ]


def test_snapshot_policy_controls_reported_months(spark, tmp_path):
    feeds_dir = write_feeds(
        tmp_path,
        master_data=[PLAN],
        saas_subscriptions=[make_subscription(1, 7, "2030-01-15")],
    )
    policy = SnapshotPolicy(MonthSpan("2020-01", "2039-12"), months=2)
    assert collect_sorted_rows(
        subscriptions.monthly_churn_rate(spark, feeds_dir, policy), "year_month"
    ) == [("2030-01",), ("2030-02",)]


def test_null_churn_reason_is_grouped_separately_from_literal_unknown(spark, tmp_path):
    rows = [
        make_subscription(n, n, "2024-01-01", "2024-02-01", reason)
        for n, reason in enumerate([None, None, "Unknown"])
    ]
    report_df = subscriptions.churn_by_reason(
        spark, write_feeds(tmp_path, saas_subscriptions=rows)
    )
    assert collect_sorted_rows(report_df) == [
        ("Unknown", False, 1, 10, 33.33),
        ("Unknown", True, 2, 20, 66.67),
    ]


def test_returns_are_negative_in_pl_summary_but_positive_in_revenue_trend(
    spark, small_ledger
):
    pl_lines = collect_sorted_rows(
        ledger.pl_summary(spark, small_ledger),
        "display_order",
        "actual_signed",
        "budget_signed",
    )
    assert pl_lines == [(1, 100, None), (2, -10, None), (3, -30, -20), (4, -5, -20)]
    assert collect_sorted_rows(ledger.revenue_trend(spark, small_ledger)) == [
        ("FY2025-Q1", "Actual", 110)
    ]


def test_overspending_has_opposite_signed_and_displayed_flags(spark, small_ledger):
    over_budget_df = ledger.latest_period_flags(spark, small_ledger).where(
        "display_order = 3"
    )
    assert collect_sorted_rows(
        over_budget_df, "variance", "flag_signed", "flag_as_displayed"
    ) == [(-10, "Unfavorable", "Favorable")]


def test_margins_are_null_when_account_type_has_no_entries(spark, small_ledger):
    assert collect_sorted_rows(ledger.finance_kpi(spark, small_ledger)) == [
        ("FY2025-Q1", 110, None, None, None, None, None)
    ]


def test_undelivered_order_has_null_on_time_flag_but_lowers_otif_rate(spark, tmp_path):
    delivery_states = [
        ("2024-01-05", True),
        ("2024-01-06", True),
        (None, True),
        (None, False),
    ]
    orders = [
        {
            "arrival_no": n,
            "so_key": n,
            "promised_date": "2024-01-05",
            "delivery_date": day,
            "is_in_full": in_full,
        }
        for n, (day, in_full) in enumerate(delivery_states)
    ]
    duplicate_order = orders[0] | {"arrival_no": 9, "is_in_full": False}
    feeds_dir = write_feeds(tmp_path, sales_orders=[duplicate_order, *orders])

    flags = collect_sorted_rows(
        warehouse.load_orders(spark, feeds_dir), "so_key", "is_on_time", "is_otif"
    )
    assert flags == [
        (0, True, True),
        (1, False, False),
        (2, None, None),
        (3, None, False),
    ]
    assert collect_sorted_rows(
        supply.supply_chain_kpi(spark, feeds_dir), "total_orders", "otif_rate_pct"
    ) == [(4, 25.0)]


@pytest.mark.parametrize("data", ["large_sample", "awkward"])
def test_approximate_reach_is_close_to_exact_count(spark, request, data):
    feeds_dir = request.getfixturevalue(data)
    exact_by_key = {
        (row["period"], row["tier"]): row
        for row in run_sql(sql.EXACT_REACH, feeds_dir).to_pylist()
    }
    approx_rows = subscriptions.approximate_reach(spark, feeds_dir).collect()

    assert len(approx_rows) == len(exact_by_key)
    for row in approx_rows:
        expected = exact_by_key[row.period, row.tier]
        assert row.active_snapshots == expected["active_snapshots"]
        assert row.approx_customers == pytest.approx(
            expected["customers"], rel=0.03, abs=1
        )


@pytest.mark.parametrize(
    "load, feed, order",
    [
        (warehouse.load_customers, "saas_subscriptions", "subscription_key"),
        (warehouse.load_orders, "sales_orders", "arrival_no"),
        (warehouse.load_ledger, "gl_entries", "posting_date"),
    ],
)
def test_overlapping_batches_match_single_full_load(
    spark, awkward, tmp_path, load, feed, order
):
    rows = sorted(read_feed_rows(awkward, feed), key=lambda row: row[order])
    third = len(rows) // 3
    for batch_id, batch in enumerate([rows[: 2 * third], rows[third:]]):
        loaded_df = load(
            spark,
            write_feeds(tmp_path / f"batch{batch_id}", **{feed: batch}),
            str(tmp_path / "warehouse"),
        )
    assert_tables_equal(loaded_df, run_sql(REFERENCE_QUERIES[load], awkward))


def test_rerun_after_partial_load_inserts_only_missing_rows_and_reset_clears_tables(
    spark, awkward, empty, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    initial_orders = sorted(
        read_feed_rows(awkward, "sales_orders"), key=lambda row: row["arrival_no"]
    )[:50]
    preloaded_count = warehouse.load_orders(
        spark,
        write_feeds(tmp_path / "early", sales_orders=initial_orders),
        warehouse_dir,
    ).count()
    warehouse.load_snapshots(spark, awkward, warehouse_dir)
    warehouse.load_products(spark, awkward, warehouse_dir)

    summary = {
        row.table_name: row
        for row in warehouse.load_warehouse(spark, awkward, warehouse_dir).collect()
    }

    expected = {
        row["table_name"]: row
        for row in run_sql(sql.WAREHOUSE_ROW_COUNTS, awkward).to_pylist()
    }
    assert {name: row.row_count for name, row in summary.items()} == {
        n: row["row_count"] for n, row in expected.items()
    }
    assert (
        summary["fact_sales_orders"].ignored_rows
        == expected["fact_sales_orders"]["ignored_rows"] + preloaded_count
    )
    assert (
        summary["fact_monthly_snapshot"].ignored_rows
        == summary["fact_monthly_snapshot"].offered_rows
    )

    reset_summary_df = warehouse.load_warehouse(spark, empty, warehouse_dir, reset=True)
    assert collect_sorted_rows(
        reset_summary_df.where("row_count > 0"), "table_name"
    ) == [("dim_date",)]


def test_findings_count_all_constraint_violations(spark, awkward, tmp_path):
    findings_df = warehouse.load_findings(spark, awkward, str(tmp_path))

    table_data = {
        table: table.read(spark, tmp_path).toArrow().to_pydict()
        for table in schema.TABLES
    }
    expected = []
    for table, columns in table_data.items():
        expected += [
            (table.name, name, "missing_value", columns[name].count(None))
            for name in table.required
        ]
        for name, parent in table.foreign_keys.items():
            valid_keys = {None, *table_data[parent][parent.key[0]]}
            expected.append(
                (
                    table.name,
                    name,
                    "unknown_reference",
                    sum(key not in valid_keys for key in columns[name]),
                )
            )
    for table, business_key in schema.BUSINESS_KEYS.items():
        expected.append(
            (
                table.name,
                business_key,
                "repeated_code",
                sum(n > 1 for n in Counter(table_data[table][business_key]).values()),
            )
        )
    assert collect_sorted_rows(findings_df) == sorted(
        finding for finding in expected if finding[-1]
    )


def test_warehouse_reports_match_feed_reports(spark, awkward, loaded):
    reports = get_module_reports(subscriptions, bridge, ledger, supply)
    results = run_concurrently(
        spark,
        (partial(lambda job: job(spark, loaded).toArrow(), job) for job in reports),
    )
    for report, result in zip(reports, results):
        assert_tables_equal(result, run_sql(REFERENCE_QUERIES[report], awkward))


def test_full_watchlist_matches_between_warehouse_and_feeds(spark, awkward, loaded):
    warehouse_df, feeds_df = (
        subscriptions.at_risk_customers(spark, data_dir, top=10_000)
        for data_dir in (loaded, awkward)
    )
    assert_tables_equal(warehouse_df, feeds_df)


def test_refresh_loads_incrementally_by_cutoff_and_reports_warehouse_state(
    spark, tmp_path
):
    before_cutoff, at_cutoff = (
        datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=offset)
        for offset in (-1, 0)
    )
    orders = make_records(
        "arrival_no so_key unit_price received_at",
        (2, 1, 10, before_cutoff),
        (1, 1, 500, at_cutoff),
        (3, 2, 7, at_cutoff),
        quantity=1,
    )
    entries = make_records("gl_key posting_date", (1, "2025-12-31"), (2, "2026-01-01"))
    master_data = [
        PLAN,
        PLAN | {"dim_key": 2},
        PLAN | {"dim_key": 3},
        PLAN | {"dim_key": 4, "dim_id": "p"},
    ]
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        master_data=master_data,
        sales_orders=orders,
        gl_entries=entries,
    )
    output_paths = str(tmp_path / "warehouse"), str(tmp_path / "dashboard.json")

    state = {
        row[:3]: row[3:]
        for row in refresh.backfill_and_refresh(
            spark, feeds_dir, *output_paths
        ).collect()
    }

    assert len(state) == 72
    for run_no, row_count, revenue in ((1, 1, 10), (2, 2, 17)):
        assert state[run_no, "table", "fact_gl_entries"] == (row_count, None)
        assert state[run_no, "table", "fact_sales_orders"] == (row_count, None)
        assert state[run_no, "section", "sc_kpi"] == (1, revenue)
        assert state[run_no, "table", "dim_plans"] == (4, None)
        assert state[run_no, "repeated_code", "dim_plans"] == (1, None)
    assert {
        (2, *row[:2]): row[2:]
        for row in refresh.refresh(spark, feeds_dir, *output_paths).collect()
    }.items() <= state.items()


def test_backfill_and_refresh_match_reference_queries_on_loaded_rows(
    spark, sample, tmp_path
):
    full_load_feeds = ("master_data", "saas_subscriptions", "saas_usage")
    rows = {
        name: read_feed_rows(sample, name)
        for name in (
            *full_load_feeds,
            *(feed.name for feed in warehouse.CUTOFF_COLUMNS),
        )
    }
    backfill_rows = {
        feed.name: [row for row in rows[feed.name] if row[cutoff_col].year < 2026]
        for feed, cutoff_col in warehouse.CUTOFF_COLUMNS.items()
    }
    backfilled_keys = {order["so_key"] for order in backfill_rows["sales_orders"]}
    orders = backfill_rows["sales_orders"] + [
        order
        for order in rows["sales_orders"]
        if order["so_key"] not in backfilled_keys
    ]

    state_df = refresh.backfill_and_refresh(spark, sample)

    for run_no, loaded_rows in enumerate(
        [rows | backfill_rows, rows | {"sales_orders": orders}], 1
    ):
        feeds_dir = write_feeds(tmp_path / str(run_no), **loaded_rows)
        run_df = state_df.where(f"run_no = {run_no}")
        sections_df = run_df.where("kind = 'section'").selectExpr(
            "item AS section", "record_count", "control_total"
        )
        tables_df = run_df.where("kind = 'table'").selectExpr(
            "item AS table_name", "record_count AS row_count"
        )
        assert_tables_equal(
            sections_df, run_sql(sql.DASHBOARD_CONTROL_TOTALS, feeds_dir)
        )
        assert_tables_equal(
            tables_df,
            run_sql(sql.WAREHOUSE_ROW_COUNTS, feeds_dir).select(tables_df.columns),
        )


def test_reports_cover_later_years_with_custom_span(spark, tmp_path):
    product = {"dim_key": 2, "dim_kind": "product", "category": "Tools"}
    order = {
        "arrival_no": 1,
        "so_key": 1,
        "product_key": 2,
        "order_date": "2027-03-01",
        "quantity": 1,
        "unit_price": 9,
    }
    subscription_rows = [
        make_subscription(1, 1, "2027-02-01"),
        make_subscription(2, 2, "2027-02-01", "2027-03-01"),
    ]
    feeds_dir = write_feeds(
        tmp_path,
        master_data=[PLAN, product],
        sales_orders=[order],
        saas_subscriptions=subscription_rows,
    )
    span = MonthSpan("2027-01", "2027-03")
    policy = SnapshotPolicy(span)

    sections = {
        row[0]: row[1:]
        for row in dashboard.publish_dashboard(
            spark, feeds_dir, None, policy, span
        ).collect()
    }
    assert sections["revenue_category"] == (1, 9)
    assert (sections["churn_mrr"], sections["churn_monthly"]) == ((1, 10), (2, 40))
    assert ("latest_churn_rate", 50.0, "red") in collect_sorted_rows(
        dashboard.kpi_status(spark, feeds_dir, policy)
    )
    assert ("churn", "active_customers", "1") in collect_sorted_rows(
        dashboard.kpi_cards(spark, feeds_dir, policy)
    )
    assert collect_sorted_rows(
        supply.recent_category_revenue(spark, feeds_dir, span=span)
    ) == [("Tools", "2027-03", 9)]
    assert warehouse.load_calendar(spark, span=span).count() == 90


def test_publish_dashboard_scans_each_fact_feed_once(spark, awkward, rows_scanned):
    scan_counters = {
        feed.name: rows_scanned(feed) for feed in (GL_ENTRIES, SALES_ORDERS)
    }
    dashboard.publish_dashboard(spark, awkward).collect()
    assert all(
        counter.value == len(read_feed_rows(awkward, name))
        for name, counter in scan_counters.items()
    )


def test_initial_refresh_scans_each_large_feed_once(
    spark, awkward, tmp_path, rows_scanned
):
    scan_counters = {feed.name: rows_scanned(feed) for feed in warehouse.CUTOFF_COLUMNS}
    refresh.refresh(
        spark, awkward, str(tmp_path / "warehouse"), str(tmp_path / "dashboard.json")
    )
    assert all(
        counter.value == len(read_feed_rows(awkward, name))
        for name, counter in scan_counters.items()
    )


def test_incremental_load_builds_only_missing_snapshots(spark, tmp_path, rows_scanned):
    subscription_rows = [make_subscription(1, 1, "2024-01-15")] * 2 + [
        make_subscription(2, None, None)
    ]
    usage_values = [
        (1, 1, "2024-01-31", 1),
        (2, 1, "2024-02-01", 2),
        (3, 1, "2024-03-31", 3),
        (4, 1, "2024-03-01", 4),
    ]
    usage_rows = make_records(
        "usage_key subscription_key usage_date support_tickets",
        *usage_values,
        (5, 2, None, 5),
    )
    feeds_dir = write_feeds(
        tmp_path / "feeds", saas_subscriptions=subscription_rows, saas_usage=usage_rows
    )

    def load_and_count(last_month, source_dir=feeds_dir):
        policy = SnapshotPolicy(MonthSpan("2024-01", last_month))
        snapshots_df = warehouse.load_snapshots(
            spark, source_dir, str(tmp_path / "warehouse"), policy
        )
        return Counter(
            snapshots_df.select(
                "subscription_key", "snapshot_date_key", "support_tickets"
            ).collect()
        )

    expected = {(1, 20240101, 1): 2, (1, 20240201, 2): 2, (1, 20240301, 3): 2}
    expected |= {(2, date_key, 0): 1 for _, date_key, _ in expected}
    load_and_count("2024-01")
    assert load_and_count("2024-03") == expected
    scan_counter = rows_scanned(SAAS_USAGE)
    assert load_and_count("2024-03") == expected
    assert scan_counter.value == 0

    # A null key never matches an existing key, so every load inserts the row again.
    null_key_dir = write_feeds(
        tmp_path / "keyless",
        saas_subscriptions=[make_subscription(None, 1, "2024-01-01")],
    )
    assert [
        load_and_count("2024-01", null_key_dir)[None, 20240101, 0] for _ in range(2)
    ] == [1, 2]


def test_null_check_skips_files_without_nulls_in_required_columns(
    spark, tmp_path, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    table = schema.FACT_GL_ENTRIES
    warehouse_dir = str(tmp_path)
    complete_df = table.conform(
        spark.range(10).selectExpr(*(f"1 AS {name}" for name in table.schema.names))
    ).coalesce(1)
    table.append(complete_df, warehouse_dir)
    for null_cols in (
        ["amount_usd"],
        ["fiscal_period"],
        ["fiscal_period", "scenario"],
        ["description"],
    ):
        table.append(
            complete_df.limit(1)
            .drop(*null_cols)
            .selectExpr("*", *(f"NULL AS {name}" for name in null_cols)),
            warehouse_dir,
        )

    incomplete_df = table.incomplete(table.read(spark, warehouse_dir))
    assert len(incomplete_df.collect()) == 3
    scans = incomplete_df._jdf.queryExecution().executedPlan().collectLeaves()
    assert (
        sum(
            scans.apply(n).metrics().apply("numOutputRows").value()
            for n in range(scans.size())
        )
        == 3
    )


def test_warehouse_reports_share_one_ledger_scan(spark, awkward, loaded, tmp_path):
    shared_mart = open_mart(spark, loaded).for_many_reports(str(tmp_path))
    for report in get_module_reports(ledger):
        result_df = report(spark, shared_mart)
        assert not any(
            schema.FACT_GL_ENTRIES.name in file for file in result_df.inputFiles()
        )
        assert_tables_equal(result_df, run_sql(REFERENCE_QUERIES[report], awkward))


def test_row_counts_list_warehouse_tables_sorted_by_name(spark, awkward, loaded):
    counts = dict(map(tuple, table_row_counts(spark, loaded).collect()))
    assert list(counts) == sorted(
        [*(table.name for table in schema.TABLES), "load_findings"]
    )
    for expected in run_sql(sql.WAREHOUSE_ROW_COUNTS, awkward).to_pylist():
        assert counts[expected["table_name"]] == expected["row_count"]


def test_republishing_changes_only_generation_timestamp(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setenv("TALLYMART_DATA_DIR", awkward)
    path = tmp_path / "site" / "dashboard.json"
    feeds_before = {file: file.read_bytes() for file in Path(awkward).iterdir()}
    documents = []
    for _ in range(2):
        dashboard.publish_dashboard(spark, output=str(path))
        documents.append(
            json.loads(path.read_text(encoding="utf-8"), parse_float=Decimal)
        )

    first_ts, second_ts = (
        datetime.fromisoformat(document.pop("generated_at")) for document in documents
    )
    assert datetime.now(timezone.utc) - timedelta(minutes=10) < first_ts < second_ts
    assert documents[0] == documents[1]
    assert list(documents[0]) == [section.name for section in dashboard.SECTIONS]
    ordered_query = (
        f"{sql.OPEX_BY_DEPARTMENT} ORDER BY fiscal_period, department, scenario"
    )
    assert documents[0]["variance_dept"] == run_sql(ordered_query, awkward).to_pylist()
    assert feeds_before == {file: file.read_bytes() for file in Path(awkward).iterdir()}


def test_kpi_cards_show_dash_for_missing_values(spark, tmp_path):
    order = {
        "arrival_no": 1,
        "so_key": 1,
        "quantity": 1000,
        "unit_price": 2345,
        "unit_cost": 1000,
        "return_qty": 15,
    }
    rows = [make_subscription(n, n, "2026-03-10") | {"mrr": 24_025} for n in range(2)]
    cards_df = dashboard.kpi_cards(
        spark, write_feeds(tmp_path, saas_subscriptions=rows, sales_orders=[order])
    )
    pages = {}
    for page, card, text in cards_df.collect():
        pages.setdefault(page, {})[card] = text

    assert list(pages["churn"].values()) == [
        "2",
        "$48.1K",
        "$0.58M",
        "—",
        "3.0 mo",
        "—",
    ]
    assert set(pages["finance"].values()) == {"—"}
    assert list(pages["supply"].values()) == [
        "1",
        "$2.35M",
        "57.4%",
        "0.0%",
        "0.0%",
        "1.5%",
    ]
