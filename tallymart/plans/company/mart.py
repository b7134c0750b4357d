"""Data access layer for the company reports, backed by either the raw feeds or a loaded warehouse.

With raw feeds, each report deduplicates its own input. The warehouse is deduplicated once at load time and
supports partition pruning, so prefer it when running many reports over large datasets.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import date_key, date_from_key, fiscal_period
from tallymart.operators.joins import join_lookup
from tallymart.operators.stars import Dimension
from tallymart.plans.company import rules, schema
from tallymart.session import run_concurrently
from tallymart.sources import feeds
from tallymart.sources.storage import materialize, resolve_data_dir
from tallymart.sources.tables import Table

# Ledger and order columns required by the reports.
LEDGER_COLUMNS = ("account_key", "cost_center_key", "amount_usd", "scenario")
ORDER_COLUMNS = (
    *(
        "product_key",
        "supplier_key",
        "order_date",
        "is_otif",
        "is_on_time",
        "is_in_full",
    ),
    *("quantity", "net_revenue", "gross_profit", "return_qty", "return_amount"),
)


@dataclass(frozen=True)
class Mart(ABC):
    spark: SparkSession
    location: str

    @abstractmethod
    def dimension(self, table: Table) -> Dimension:
        """Return the master data dimension for the given table."""

    @abstractmethod
    def subscriptions(self) -> DataFrame:
        """Return one row per subscription: keys, its customer attributes, mrr, signup_date, churn_date and churn_reason."""

    @abstractmethod
    def readings_in(self, month: date | None) -> DataFrame:
        """Return at most one usage record per subscription for the month starting on the given date."""

    @abstractmethod
    def ledger(self) -> DataFrame:
        """Return deduplicated ledger entries with LEDGER_COLUMNS and fiscal_period.

        Entries that differ only in amount may be pre-aggregated.
        """

    @abstractmethod
    def latest_period(
        self, scenario: str, accounts: DataFrame | None = None
    ) -> tuple[Column, DataFrame]:
        """Return the latest fiscal period with entries for the scenario, and all entries in that period.

        If `accounts` is given, only entries on those accounts determine the period.
        """

    @abstractmethod
    def orders(self) -> DataFrame:
        """Return deduplicated orders with at least ORDER_COLUMNS."""

    @abstractmethod
    def latest_stock(self) -> DataFrame:
        """Return deduplicated inventory counts for the latest snapshot date, with the inventory fact columns."""

    def for_many_reports(self, folder: str) -> "Mart":
        """Return an equivalent mart with shared intermediate results materialized in `folder` for reuse across reports."""
        return self

    def _read(self, source: feeds.Feed | Table) -> DataFrame:
        return source.read(self.spark, self.location)


# A report's data source: a path, an open mart, or None for the configured location.
Source = str | Mart | None


def _latest_ledger_value(
    entries: DataFrame, column: str, scenario: str, accounts: DataFrame | None
) -> Column:
    """Return the column's maximum over matching ledger entries as a literal, so scans can skip files and row groups."""
    entries = entries.where(F.col("scenario") == scenario)
    if accounts is not None:
        entries = join_lookup(
            entries, accounts.select("account_key"), ["account_key"], "left_semi"
        )
    return F.lit(entries.agg(F.max(column)).first()[0]).cast(
        entries.schema[column].dataType
    )


class FeedMart(Mart):
    def dimension(self, table):
        return Dimension(
            rules.extract_master_dimension(self._read(feeds.MASTER_DATA), table),
            table.key[0],
        )

    def subscriptions(self):
        return self._read(feeds.SAAS_SUBSCRIPTIONS)

    def readings_in(self, month):
        month_start = F.lit(month).cast("date")
        usage = self._read(feeds.SAAS_USAGE).where(
            F.col("usage_date").between(month_start, F.last_day(month_start))
        )
        return rules.deduplicate_usage(usage, ["subscription_key"])

    def ledger(self):
        return rules.ledger_facts(
            self._read(feeds.GL_ENTRIES).select(
                "gl_key", "posting_date", *LEDGER_COLUMNS
            )
        )

    def latest_period(self, scenario, accounts=None):
        # Fiscal quarter boundaries align with calendar quarters.
        period_start = F.trunc(
            _latest_ledger_value(self._postings(), "posting_date", scenario, accounts),
            "quarter",
        )
        in_period = F.col("posting_date").between(
            period_start, F.last_day(F.add_months(period_start, 2))
        )
        return fiscal_period(period_start), self.ledger().where(in_period)

    def orders(self):
        return rules.order_facts(self._read(feeds.SALES_ORDERS))

    def latest_stock(self):
        inventory = self._read(feeds.INVENTORY_COUNTS)
        return rules.inventory_facts(
            inventory.where(_is_latest(inventory, "snapshot_date"))
        )

    def for_many_reports(self, folder):
        facts = self.ledger().drop("gl_key", "posting_date_key"), self.orders().select(
            *ORDER_COLUMNS
        )
        materialized_facts = run_concurrently(
            self.spark, (partial(materialize, df, folder) for df in facts)
        )
        return DeduplicatedFeedMart(self.spark, self.location, *materialized_facts)

    def _postings(self) -> DataFrame:
        """Return ledger entries for queries that are unaffected by duplicates."""
        return self._read(feeds.GL_ENTRIES)


@dataclass(frozen=True)
class DeduplicatedFeedMart(FeedMart):
    """Feed-backed mart whose ledger entries and orders are already deduplicated."""

    merged_ledger: DataFrame
    merged_orders: DataFrame

    def ledger(self):
        return self.merged_ledger

    def orders(self):
        return self.merged_orders

    def _postings(self):
        return self.merged_ledger


class WarehouseMart(Mart):
    def dimension(self, table):
        return Dimension(self._read(table), table.key[0])

    def subscriptions(self):
        return self._read(schema.FACT_SUBSCRIPTIONS).withColumns(
            {
                "signup_date": date_from_key("start_date_key"),
                "churn_date": date_from_key("churn_date_key"),
            }
        )

    def readings_in(self, month):
        month_start = F.lit(month).cast("date")
        in_month = (F.col("snapshot_year") == F.year(month_start)) & (
            F.col("snapshot_date_key") == date_key(month_start)
        )
        snapshots = self._read(schema.FACT_MONTHLY_SNAPSHOT).where(in_month)
        return snapshots.select("subscription_key", *rules.USAGE_COLUMNS)

    def ledger(self):
        return self._read(schema.FACT_GL_ENTRIES).select(
            "fiscal_period", *LEDGER_COLUMNS
        )

    def latest_period(self, scenario, accounts=None):
        period = _latest_ledger_value(
            self.ledger(), "fiscal_period", scenario, accounts
        )
        return period, self.ledger().where(F.col("fiscal_period") == period)

    def orders(self):
        return self._read(schema.FACT_SALES_ORDERS).withColumn(
            "order_date", date_from_key("order_date_key")
        )

    def latest_stock(self):
        inventory = self._read(schema.FACT_INVENTORY_SNAPSHOT)
        return inventory.where(_is_latest(inventory, "snapshot_date_key"))

    def for_many_reports(self, folder):
        entries = self.ledger()
        totals = entries.groupBy(entries.drop("amount_usd").columns).agg(
            F.sum("amount_usd").alias("amount_usd")
        )
        return AggregatedWarehouseMart(
            self.spark, self.location, materialize(totals, folder)
        )


@dataclass(frozen=True)
class AggregatedWarehouseMart(WarehouseMart):
    """Warehouse-backed mart whose ledger is pre-aggregated by period, account, cost center and scenario."""

    ledger_totals: DataFrame

    def ledger(self):
        return self.ledger_totals


def _is_latest(df: DataFrame, date_col: str) -> Column:
    return F.col(date_col) == df.agg(F.max(date_col)).scalar()


def open_mart(spark: SparkSession, data_dir: Source) -> Mart:
    """Return the mart for a location, detecting whether it contains a loaded warehouse or raw feeds."""
    if isinstance(data_dir, Mart):
        return data_dir
    location = resolve_data_dir(spark, data_dir)
    is_warehouse = schema.DIM_ACCOUNTS.exists(spark, location)
    return WarehouseMart(spark, location) if is_warehouse else FeedMart(spark, location)
