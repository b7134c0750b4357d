"""DuckDB SQL reference queries for the checks, written directly against the feeds to give expected test results."""

from collections.abc import Iterable

from tallymart.functions.sql import count_if, days
from tallymart.plans.quality.checks import MAX_TEXT_LENGTHS
from tallymart.sources.feeds import FEEDS


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(statements)


TABLE_ROW_COUNTS = _union_all(
    f"SELECT '{feed.name}' AS table_name, count(*) AS row_count FROM {feed.name}"
    for feed in FEEDS
)

DUPLICATE_KEYS = _union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, {key}::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT content) AS versions
    FROM (SELECT {columns} FROM {table}) content WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for table, key, columns in [
        ("gl_entries", "gl_key", "*"),
        ("sales_orders", "so_key", "* EXCLUDE (arrival_no, received_at)"),
        ("inventory_counts", "inv_key", "*"),
        ("gym_members", "member_id", "* EXCLUDE (member_row)"),
        ("master_data", "dim_id", "*"),
    ]
)

_PARENT_KEY_QUERIES = {
    "posting_date": days("2022-01-01", "2024-12-31"),
    "branch_id": "(SELECT branch_id FROM bank_branches)",
    "account_id": "(SELECT account_id FROM bank_accounts)",
    "subscription_key": "(SELECT subscription_key FROM saas_subscriptions)",
    **{
        f"{kind}_key": f"(SELECT dim_key FROM master_data WHERE dim_kind = '{kind}')"
        for kind in (
            "plan",
            "segment",
            "account",
            "cost_center",
            "product",
            "supplier",
            "warehouse",
        )
    },
}

ORPHANED_KEYS = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
           (SELECT count({column}) FROM {table}) AS checked_rows,
           count({column}) AS orphan_rows, count(DISTINCT {column}) AS orphan_values
    FROM {table} WHERE {column} NOT IN {_PARENT_KEY_QUERIES[column]}"""
    for table, columns in {
        "bank_actuals": "posting_date branch_id account_id",
        "bank_budget": "branch_id account_id",
        "saas_usage": "subscription_key",
        "saas_subscriptions": "plan_key segment_key",
        "gl_entries": "account_key cost_center_key product_key",
        "sales_orders": "product_key supplier_key warehouse_key cost_center_key",
        "inventory_counts": "product_key warehouse_key supplier_key",
    }.items()
    for column in columns.split()
)

MISSING_VALUES = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {has_default} AS has_default, count(*) AS total_rows,
           {count_if(f"{column} IS NULL")} AS null_rows, has_default OR null_rows = 0 AS passed
    FROM {table}"""
    for table, columns, has_default in [
        ("bank_actuals", "posting_date branch_id account_id amount", False),
        (
            "bank_budget",
            "budget_period budget_year budget_month branch_id account_id budget_amount",
            False,
        ),
        ("gym_members", "member_id", False),
        ("saas_subscriptions", "is_trial", True),
        ("saas_usage", "support_tickets logins_last_30d", True),
        ("sales_orders", "discount_amount return_qty", True),
        ("inventory_counts", "quantity_on_order", True),
    ]
    for column in columns.split()
)

DISALLOWED_VALUES = _union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS bad_value, count(*) AS row_count
    FROM {table} WHERE {column} NOT {allowed} GROUP BY {column}"""
    for table, column, allowed in [
        ("gl_entries", "scenario", "IN ('Actual', 'Budget')"),
        (
            "bank_accounts",
            "category",
            "IN ('Revenue', 'Provision', 'OpEx', 'D&A', 'Tax')",
        ),
        ("bank_accounts", "p_l_sign", "IN (1, -1)"),
        ("bank_budget", "budget_month", "BETWEEN 1 AND 12"),
        ("gym_members", "is_churned", "IN ('Yes', 'No')"),
        ("gym_members", "has_personal_trainer", "IN ('Yes', 'No')"),
        (
            "gym_members",
            "membership_plan",
            "IN ('Basic', 'Standard', 'Premium', 'Family')",
        ),
        ("gym_members", "satisfaction_score", "BETWEEN 1 AND 5"),
        ("gym_members", "nps_score", "BETWEEN -100 AND 100"),
    ]
)

OVERLONG_TEXT = _union_all(
    f"""SELECT '{feed.name}' AS table_name, '{column}' AS column_name, {max_length} AS width,
           max(length({column}))::INT AS longest, {count_if(f"length({column}) > {max_length}")} AS overlong_rows
    FROM {feed.name}"""
    for feed, limits in MAX_TEXT_LENGTHS.items()
    for column, max_length in limits.items()
)
