"""Data quality checks on the raw feeds. Counts include duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan
from tallymart.operators import constraints
from tallymart.operators.calendar import days
from tallymart.operators.constraints import ForeignKey
from tallymart.operators.frames import union_all
from tallymart.plans.bank import schema as bank
from tallymart.plans.company import schema as company
from tallymart.plans.company.ledger import ACTUAL, BUDGET
from tallymart.plans.company.rules import extract_master_dimension
from tallymart.plans.gym.members import PLANS
from tallymart.sources import feeds
from tallymart.sources.storage import child, entries, resolve_data_dir

UNIQUE_KEYS = {
    feeds.GL_ENTRIES: "gl_key",
    feeds.SALES_ORDERS: "so_key",
    feeds.INVENTORY_COUNTS: "inv_key",
    feeds.GYM_MEMBERS: "member_id",
    feeds.MASTER_DATA: "dim_id",
}
# Ignored when counting distinct versions of a record, as they only describe when or where it was ingested.
INGESTION_METADATA_COLUMNS = ("arrival_no", "received_at", "member_row")

# Columns that are required in a star schema but nullable in the feed.
REQUIRED_COLUMNS = {
    feeds.BANK_ACTUALS: ("posting_date", "branch_id", "account_id", "amount"),
    feeds.BANK_BUDGET: (
        "budget_period",
        "budget_year",
        "budget_month",
        "branch_id",
        "account_id",
        "budget_amount",
    ),
    feeds.GYM_MEMBERS: ("member_id",),
    feeds.SAAS_SUBSCRIPTIONS: ("is_trial",),
    feeds.SAAS_USAGE: ("support_tickets", "logins_last_30d"),
    feeds.SALES_ORDERS: ("discount_amount", "return_qty"),
    feeds.INVENTORY_COUNTS: ("quantity_on_order",),
}

# Feed columns that are foreign keys to a master dimension.
MASTER_KEYS = {
    feeds.SAAS_SUBSCRIPTIONS: ("plan_key", "segment_key"),
    feeds.GL_ENTRIES: ("account_key", "cost_center_key", "product_key"),
    feeds.SALES_ORDERS: (
        "product_key",
        "supplier_key",
        "warehouse_key",
        "cost_center_key",
    ),
    feeds.INVENTORY_COUNTS: ("product_key", "warehouse_key", "supplier_key"),
}
_MASTER_TABLES = {table.key[0]: table.name for table in company.MASTER_DIMENSIONS}
FOREIGN_KEYS = (
    ForeignKey("bank_actuals", "posting_date", "bank_calendar", "date"),
    ForeignKey("bank_actuals", "branch_id", "bank_branches", "branch_id"),
    ForeignKey("bank_actuals", "account_id", "bank_accounts", "account_id"),
    ForeignKey("bank_budget", "branch_id", "bank_branches", "branch_id"),
    ForeignKey("bank_budget", "account_id", "bank_accounts", "account_id"),
    ForeignKey(
        "saas_usage", "subscription_key", "saas_subscriptions", "subscription_key"
    ),
    *(
        ForeignKey(feed.name, key, _MASTER_TABLES[key], key)
        for feed, keys in MASTER_KEYS.items()
        for key in keys
    ),
)

# Valid codes and numeric ranges per column.
ALLOWED_VALUES = {
    feeds.GL_ENTRIES: {"scenario": (ACTUAL, BUDGET)},
    feeds.BANK_ACCOUNTS: {"category": bank.CATEGORIES, "p_l_sign": (1, -1)},
    feeds.BANK_BUDGET: {"budget_month": range(1, 13)},
    feeds.GYM_MEMBERS: {
        "is_churned": ("Yes", "No"),
        "has_personal_trainer": ("Yes", "No"),
        "membership_plan": PLANS,
        "satisfaction_score": range(1, 6),
        "nps_score": range(-100, 101),
    },
}

# Column length limits that apply when the bank and gym star schemas are stored in a relational database.
MAX_TEXT_LENGTHS = {
    feeds.BANK_ACCOUNTS: {
        "account_code": 8,
        "account_name": 60,
        "category": 20,
        "subcategory": 30,
    },
    feeds.BANK_BRANCHES: {
        "branch_id": 4,
        "branch_name": 40,
        "region": 15,
        "city": 25,
        "branch_type": 20,
    },
    feeds.BANK_BUDGET: {"budget_period": 7},
    feeds.GYM_MEMBERS: {
        "member_id": 10,
        "full_name": 100,
        "age_group": 10,
        "gender": 20,
        "state": 5,
        "home_location": 30,
        "referral_source": 30,
        "favourite_class": 30,
        "membership_plan": 20,
        "service_type": 30,
        "churn_reason": 50,
    },
}


def duplicate_keys(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Report duplicate keys. One version means harmless exact duplicates; more mean conflicting records."""
    data_path = resolve_data_dir(spark, data_dir)
    return union_all(
        constraints.find_duplicate_keys(
            feed.name,
            feed.read(spark, data_path).drop(*INGESTION_METADATA_COLUMNS),
            key,
        )
        for feed, key in UNIQUE_KEYS.items()
    )


def orphans(
    spark: SparkSession,
    data_dir: str | None = None,
    span: MonthSpan = bank.CALENDAR_SPAN,
) -> DataFrame:
    """Count orphaned rows and distinct orphaned values for each foreign key in the bank and company feeds.

    Posting dates are checked against the bank calendar, which covers `span`.
    """
    data_path = resolve_data_dir(spark, data_dir)
    master_data = feeds.MASTER_DATA.read(spark, data_path)
    required_tables = {name for fk in FOREIGN_KEYS for name in (fk.table, fk.parent)}
    tables = {
        **{
            feed.name: feed.read(spark, data_path)
            for feed in feeds.FEEDS
            if feed.name in required_tables
        },
        **{
            table.name: extract_master_dimension(master_data, table)
            for table in company.MASTER_DIMENSIONS
        },
        "bank_calendar": days(spark, span),
    }
    return constraints.orphan_counts(tables, FOREIGN_KEYS)


def missing_values(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Count nulls in each required column. A column passes if it has none or if the load fills in a default."""
    data_path = resolve_data_dir(spark, data_dir)
    counts = union_all(
        constraints.null_counts(
            feed.name, feed.read(spark, data_path), columns
        ).withColumn("has_default", F.col("column_name").isin(list(feed.defaults)))
        for feed, columns in REQUIRED_COLUMNS.items()
    )
    passed = F.col("has_default") | (F.col("null_rows") == 0)
    return counts.select(
        "table_name",
        "column_name",
        "has_default",
        "total_rows",
        "null_rows",
        passed.alias("passed"),
    )


def disallowed_values(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Report values outside the allowed codes and ranges, with a row count for each."""
    data_path = resolve_data_dir(spark, data_dir)
    return union_all(
        constraints.find_invalid_values(feed.name, feed.read(spark, data_path), allowed)
        for feed, allowed in ALLOWED_VALUES.items()
    )


def overlong_text(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Report the maximum observed length and the number of rows over the limit for each length-limited column."""
    data_path = resolve_data_dir(spark, data_dir)
    return union_all(
        constraints.text_lengths(feed.name, feed.read(spark, data_path), limits)
        for feed, limits in MAX_TEXT_LENGTHS.items()
    )


def table_row_counts(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return the exact row count of each feed in a directory, or of each table if it has no feeds, sorted by name."""
    data_path = resolve_data_dir(spark, data_dir)
    entry_names = entries(spark, data_path)
    tables = {
        feed.name: feed.read(spark, data_path)
        for feed in feeds.FEEDS
        if f"{feed.name}.parquet" in entry_names
    }
    if not tables:
        # Counting needs no real columns, and a placeholder schema skips inference, which fails on an empty table.
        reader = spark.read.schema("_nothing int")
        tables = {
            name: reader.parquet(child(data_path, name))
            for name in entry_names
            if "." not in name
        }
    if not tables:
        raise FileNotFoundError(f"There are no feeds or tables in '{data_path}'.")
    return constraints.row_counts(tables).orderBy("table_name")
