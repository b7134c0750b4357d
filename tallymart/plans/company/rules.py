"""Business rules that transform source feeds into star schema rows, shared by loads, reports and streaming jobs."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions import dates
from tallymart.functions.dates import MonthSpan, date_key, month_index, month_start
from tallymart.functions.numeric import or_zero, percent, scaled_ratio
from tallymart.operators.calendar import days
from tallymart.operators.dedupe import first_per_key
from tallymart.operators.spans import explode_months
from tallymart.plans.company.schema import DIM_PRODUCTS
from tallymart.sources import feeds
from tallymart.sources.tables import Table

DAYS_PER_CONTRACT_MONTH = 30
USAGE_COLUMNS = ("support_tickets", "logins_last_30d", "feature_usage_score")


@dataclass(frozen=True)
class SnapshotPolicy:
    """Snapshot each subscription for `months` months starting at its signup month, limited to `span`."""

    span: MonthSpan = MonthSpan("2022-01", "2026-06")
    months: int = 24


DEFAULT_SNAPSHOT_POLICY = SnapshotPolicy()


def build_date_dimension(spark: SparkSession, span: MonthSpan) -> DataFrame:
    """Build the date dimension, with ISO weeks and fiscal years starting in April."""
    full_date = F.col("full_date")
    return days(spark, span, "full_date").select(
        date_key(full_date).alias("date_key"),
        full_date,
        F.year(full_date).alias("year"),
        F.quarter(full_date).alias("quarter"),
        F.month(full_date).alias("month_num"),
        dates.month_name(full_date).alias("month_name"),
        F.weekofyear(full_date).alias("week_num"),
        dates.day_name(full_date).alias("day_of_week"),
        dates.is_weekend(full_date).alias("is_weekend"),
        dates.fiscal_year(full_date).alias("fiscal_year"),
        dates.fiscal_quarter(full_date).alias("fiscal_quarter"),
        dates.year_month(full_date).alias("year_month"),
        date_key(F.trunc(full_date, "month")).alias("month_start_key"),
    )


def extract_master_dimension(master_data: DataFrame, table: Table) -> DataFrame:
    """Extract one dimension from master data, matching `dim_kind` to its key column name without '_key'."""
    key_col, code_col, name_col = table.schema.names[:3]
    df = master_data.where(F.col("dim_kind") == key_col.removesuffix("_key"))
    df = df.withColumnsRenamed(
        {"dim_key": key_col, "dim_id": code_col, "dim_name": name_col}
    )
    if table is DIM_PRODUCTS:
        df = df.withColumn(
            "gross_margin_pct",
            percent(F.col("unit_price") - F.col("unit_cost"), "unit_price", 2),
        )
    return feeds.MASTER_DATA.with_defaults(df.select(*table.schema.names))


def _subscription_status(is_churned: Column) -> Column:
    return F.when(is_churned, "Churned").otherwise("Active")


def subscription_facts(subscriptions: DataFrame) -> DataFrame:
    """Add lifecycle columns to subscriptions. The end date and churn reason are null unless churned."""
    is_churned = F.col("churn_date").isNotNull()
    contract_end = F.date_add(
        "signup_date", F.col("contract_months") * DAYS_PER_CONTRACT_MONTH
    )
    return feeds.SAAS_SUBSCRIPTIONS.with_defaults(subscriptions).withColumns(
        {
            "start_date_key": date_key("signup_date"),
            "end_date_key": F.when(is_churned, date_key(contract_end)),
            "churn_date_key": date_key("churn_date"),
            "churn_reason": F.when(is_churned, F.col("churn_reason")),
            "is_churned": is_churned,
            "status": _subscription_status(is_churned),
        }
    )


def snapshot_spans(subscriptions: DataFrame, policy: SnapshotPolicy) -> DataFrame:
    """Add each subscription's snapshot range (first_month to last_month), dropping rows with an empty range.

    signup_month and churn_month are also month indexes. Snapshots count as churned from churn_month onward.
    """
    signup_month = month_index("signup_date")
    spans = subscriptions.withColumns(
        {
            "signup_month": signup_month,
            "churn_month": month_index("churn_date"),
            "first_month": F.greatest(signup_month, F.lit(policy.span.first_index)),
            "last_month": F.least(
                signup_month + (policy.months - 1), F.lit(policy.span.last_index)
            ),
        }
    )
    return spans.where(F.col("first_month") <= F.col("last_month"))


def active_spans(subscriptions: DataFrame, policy: SnapshotPolicy) -> DataFrame:
    """Return `snapshot_spans` truncated to the months before the churn month."""
    spans = snapshot_spans(subscriptions, policy)
    active = spans.withColumn(
        "last_month", F.least("last_month", F.col("churn_month") - 1)
    )
    return active.where(F.col("first_month") <= F.col("last_month"))


def is_churned_in_month() -> Column:
    """Return whether the subscription has churned as of the snapshot `month`."""
    return F.coalesce(F.col("month") >= F.col("churn_month"), F.lit(False))


def deduplicate_usage(usage: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate usage readings by `keys`, keeping the first to arrive."""
    return first_per_key(usage, keys, ["usage_key"]).select(*keys, *USAGE_COLUMNS)


def snapshot_months(subscriptions: DataFrame, policy: SnapshotPolicy) -> DataFrame:
    """Return one row per subscription and snapshot `month`, with its key and the columns `snapshot_facts` needs."""
    exploded = snapshot_spans(subscriptions, policy).withColumn(
        "month", explode_months()
    )
    return exploded.select(
        *("subscription_key", "customer_key", "plan_key", "segment_key", "mrr"),
        *("signup_month", "churn_month", "first_month", "month"),
        date_key(month_start("month")).alias("snapshot_date_key"),
    )


def snapshot_facts(snapshots: DataFrame, usage: DataFrame) -> DataFrame:
    """Enrich `snapshot_months` rows with churn status, cumulative spend and usage metrics.

    MRR is constant per subscription, so cumulative spend is a multiplication and needs no window function.
    """
    join_keys = ["subscription_key", "month"]
    monthly_usage = deduplicate_usage(
        usage.withColumn("month", month_index("usage_date")), join_keys
    )
    with_usage = snapshots.join(monthly_usage, join_keys, "left")
    is_churned = is_churned_in_month()
    return feeds.SAAS_USAGE.with_defaults(with_usage).withColumns(
        {
            # Recomputed here to avoid carrying the column through the join.
            "snapshot_date_key": date_key(month_start("month")),
            "snapshot_year": F.year(month_start("month")),
            "cohort_date_key": date_key(month_start("signup_month")),
            "months_since_start": F.col("month") - F.col("signup_month"),
            "is_churned": is_churned,
            "status": _subscription_status(is_churned),
            "cumulative_spend": F.col("mrr")
            * (F.col("month") - F.col("first_month") + 1),
            "logins_last_30d": F.when(is_churned, 0).otherwise(
                F.col("logins_last_30d")
            ),
        }
    )


def usage_risk_level() -> Column:
    """Classify churn risk from a single usage reading. A null score is treated as low risk."""
    score = F.col("feature_usage_score")
    return (
        F.when((score < 20) & (F.col("support_tickets") > 3), "Critical")
        .when((score < 40) & (F.col("logins_last_30d") < 5), "High")
        .when(score < 60, "Medium")
        .otherwise("Low")
    )


def ledger_facts(entries: DataFrame) -> DataFrame:
    """Deduplicate ledger entries and add the posting date key and fiscal period.

    Redelivered entries are exact duplicates, so `distinct` removes them while still allowing predicate pushdown.
    """
    return entries.distinct().withColumns(
        {
            "posting_date_key": date_key("posting_date"),
            "fiscal_period": dates.fiscal_period("posting_date"),
        }
    )


def order_facts(raw_orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the first to arrive, and add revenue, margin and delivery flags.

    The flags use three-valued logic: `is_on_time` is null for an undelivered order.
    """
    orders = feeds.SALES_ORDERS.with_defaults(
        first_per_key(raw_orders, ["so_key"], ["arrival_no"])
    )
    revenue = F.col("quantity") * F.col("unit_price") - F.col("discount_amount")
    cost = F.col("quantity") * F.col("unit_cost")
    is_on_time = F.col("delivery_date") <= F.col("promised_date")
    return orders.withColumns(
        {
            **{
                f"{date_col}_key": date_key(date_col)
                for date_col in ("order_date", "promised_date", "delivery_date")
            },
            "order_year": F.year("order_date"),
            "net_revenue": revenue,
            "cogs": cost,
            "gross_profit": revenue - cost,
            "return_amount": F.col("return_qty") * F.col("unit_price"),
            "is_on_time": is_on_time,
            "is_otif": is_on_time & F.col("is_in_full"),
        }
    )


def inventory_facts(inventory_counts: DataFrame) -> DataFrame:
    """Deduplicate inventory counts and add value, availability, days of supply, and reorder and stockout flags."""
    on_hand = F.col("quantity_on_hand").cast("long")
    demand = F.col("daily_demand")
    thousandths_of_days = scaled_ratio(on_hand, F.greatest(demand, F.lit(1)), 2)
    return feeds.INVENTORY_COUNTS.with_defaults(
        inventory_counts.distinct()
    ).withColumns(
        {
            "snapshot_date_key": date_key("snapshot_date"),
            "quantity_available": F.greatest(
                on_hand - or_zero("quantity_reserved"), F.lit(0)
            ),
            "inventory_value": F.col("quantity_on_hand") * F.col("unit_cost"),
            "is_below_reorder": on_hand < F.col("reorder_point"),
            "stockout_flag": on_hand == 0,
            "days_of_supply": F.when(
                demand.isNotNull(), thousandths_of_days * Decimal("0.001")
            ),
        }
    )
