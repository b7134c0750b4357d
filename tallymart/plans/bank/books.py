"""Input data for the bank reports, read from the raw feeds, a loaded star schema or a refreshed model."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.conditions import all_of
from tallymart.functions.dates import MonthSpan
from tallymart.functions.numeric import ColumnOrName, to_money
from tallymart.operators.frames import union_all
from tallymart.operators.stars import Dimension, roll_up
from tallymart.plans.bank import schema
from tallymart.sources import feeds
from tallymart.sources.storage import resolve_data_dir

BUDGET_GRAIN = ("branch_id", "account_id", "year", "month")


@dataclass(frozen=True)
class Books:
    """The actuals and budget facts, both with year and month columns, and the account and branch dimensions.

    Aggregations exclude rows with an unmatched branch or account unless that join key is in `keep_unknown`.
    """

    actuals: DataFrame
    budget: DataFrame
    accounts: DataFrame
    branches: DataFrame
    keep_unknown: tuple[str, ...] = ()

    def complete(self) -> "Books":
        """Drop fact rows with a null in any required column."""
        return replace(
            self,
            actuals=_filter_not_null(self.actuals, schema.FACT_ACTUAL.required),
            budget=_filter_not_null(self.budget, schema.FACT_BUDGET.required),
        )

    def of_years(self, start_year: int, end_year: int | None = None) -> "Books":
        """Filter the facts to a single year or an inclusive range of years.

        The date filter prunes row groups in the feed, and the year filter prunes partitions in the star schema.
        """
        year_filter = F.col("year").between(start_year, end_year or start_year)
        date_filter = MonthSpan.of_years(start_year, end_year).holds("posting_date")
        return replace(
            self,
            actuals=self.actuals.where(date_filter & year_filter),
            budget=self.budget.where(year_filter),
        )

    def within(self, span: MonthSpan) -> "Books":
        """Filter the facts to the years that overlap the span."""
        return self.of_years(span.years[0], span.years[-1])

    def of_categories(self, *categories: str) -> "Books":
        """Filter the account dimension to the given categories."""
        return replace(
            self, accounts=self.accounts.where(F.col("category").isin(*categories))
        )

    def with_unknown(self, *keys: str) -> "Books":
        """Keep rows that are unmatched on the given keys (`branch_id`, `account_id`), with null attributes."""
        return replace(self, keep_unknown=keys)

    def totals(self, facts: DataFrame, *by: str, **measures: ColumnOrName) -> DataFrame:
        """Sum the measures, grouped by fact columns and account or branch attributes."""
        dimensions = [
            Dimension(dim_df, key, keep_unknown=key in self.keep_unknown)
            for dim_df, key in (
                (self.accounts, "account_id"),
                (self.branches, "branch_id"),
            )
        ]
        return roll_up(facts, dimensions, by, **measures)

    def actual_totals(self, *by: str) -> DataFrame:
        """Sum the posted amounts per group as `actual`."""
        return self.totals(self.actuals, *by, actual="amount").withColumn(
            "actual", to_money("actual")
        )

    def budget_totals(self, *by: str) -> DataFrame:
        """Sum the budget amounts per group as `budget`."""
        return self.totals(self.budget, *by, budget="budget_amount").withColumn(
            "budget", to_money("budget")
        )

    def cells(self) -> DataFrame:
        """Aggregate actuals and budget to their common grain of branch, account and month.

        Postings are daily and budgets are monthly, so a row-level join would duplicate the budget for every day.
        Each output row has both sums (`actual`, `budget`; null if there are no source rows) and both row counts.
        Only accounts in the account dimension are included.
        """
        combined_facts = union_all(
            [
                self.actuals.select(*BUDGET_GRAIN, "amount"),
                self.budget.select(*BUDGET_GRAIN, "budget_amount"),
            ]
        )
        return roll_up(
            combined_facts,
            [Dimension(self.accounts, "account_id")],
            BUDGET_GRAIN,
            actual="amount",
            budget="budget_amount",
            actual_rows=F.col("amount").isNotNull().cast("int"),
            budget_rows=F.col("budget_amount").isNotNull().cast("int"),
        )

    def matched_totals(self, *by: str) -> DataFrame:
        """Sum `actual` and `budget` where a branch, account and month has both, for a like-for-like comparison."""
        matched = self.cells().where(
            F.col("actual").isNotNull() & F.col("budget").isNotNull()
        )
        totals = self.totals(matched, *by, actual="actual", budget="budget")
        return totals.withColumns(
            {measure: to_money(measure) for measure in ("actual", "budget")}
        )


def _filter_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, IS NOT NULL is pushed down to the Parquet scan."""
    return df.where(all_of(F.col(name).isNotNull() for name in columns))


def read_feeds(spark: SparkSession, data_dir: str | None) -> Books:
    """Read the raw feeds and align their column names with the star schema."""
    return Books(
        actuals=feeds.BANK_ACTUALS.read(spark, data_dir).withColumns(
            {"year": F.year("posting_date"), "month": F.month("posting_date")}
        ),
        budget=feeds.BANK_BUDGET.read(spark, data_dir).withColumnsRenamed(
            {"budget_period": "period", "budget_year": "year", "budget_month": "month"}
        ),
        accounts=feeds.BANK_ACCOUNTS.read(spark, data_dir),
        branches=feeds.BANK_BRANCHES.read(spark, data_dir),
    )


def read_star(spark: SparkSession, location: str) -> Books:
    """Read the tables written by a star schema load or a model refresh."""
    return Books(
        actuals=schema.FACT_ACTUAL.read(spark, location).withColumn(
            "month", F.month("posting_date")
        ),
        budget=schema.FACT_BUDGET.read(spark, location),
        accounts=schema.DIM_ACCOUNT.read(spark, location),
        branches=schema.DIM_BRANCH.read(spark, location),
    )


def read_books(spark: SparkSession, data_dir: str | None) -> Books:
    """Read all rows from a location that contains raw feeds, a star schema or a model."""
    location = resolve_data_dir(spark, data_dir)
    reader = read_star if schema.FACT_ACTUAL.exists(spark, location) else read_feeds
    return reader(spark, location)


def read_valid_books(spark: SparkSession, data_dir: str | None) -> Books:
    """Read a location and drop incomplete fact rows. The facts have no primary key, so they are not deduplicated."""
    return read_books(spark, data_dir).complete()
