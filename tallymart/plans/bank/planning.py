"""Driver-based planning from each account's daily base amount, seasonality and category growth rate."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan, day_name, year_month_of
from tallymart.functions.numeric import to_money_or_zero
from tallymart.operators.calendar import expand_by_day, expand_by_month
from tallymart.operators.joins import fits_broadcast
from tallymart.plans.bank import schema
from tallymart.plans.bank.books import read_feeds
from tallymart.sources import feeds
from tallymart.sources.exports import write_csv
from tallymart.sources.storage import child, new_scratch_path

# Year-over-year growth factors per category for the plan's second and third years.
GROWTH_RATES = {
    schema.REVENUE: ("1.07", "1.09"),
    schema.PROVISION: ("1.15", "1.08"),
    schema.OPEX: ("1.10", "1.12"),
    schema.DEPRECIATION: ("1.08", "1.10"),
    schema.TAX: ("1.06", "1.08"),
}
# Business volume on each weekend day as a fraction of a regular weekday.
WEEKDAY_FACTORS = {"Saturday": 0.60, "Sunday": 0.30}


@dataclass(frozen=True)
class Assumptions:
    """Planning assumptions. Categories without growth rates use the revenue rates, and years after the last rate stay flat."""

    span: MonthSpan = schema.CALENDAR_SPAN
    growth_rates: Mapping[str, tuple[str, ...]] = field(
        default_factory=GROWTH_RATES.copy
    )
    weekday_factors: Mapping[str, float] = field(default_factory=WEEKDAY_FACTORS.copy)
    business_days_per_month: int = 22


BASE_CASE = Assumptions()


def _growth_factor(assumptions: Assumptions) -> Column:
    """Return the exact cumulative growth factor for a row's `category`, from the first plan year to its `year`."""
    years = assumptions.span.years

    def compound_rates(category: str) -> Column:
        rates = [Decimal(rate) for rate in assumptions.growth_rates[category]]
        return F.lit(
            [
                math.prod(rates[:year_offset], start=Decimal(1))
                for year_offset in range(len(years))
            ]
        )

    category_factors = (
        F.when(F.col("category") == category, compound_rates(category))
        for category in assumptions.growth_rates
    )
    return F.get(
        F.coalesce(*category_factors, compound_rates(schema.REVENUE)),
        F.col("year") - years[0],
    )


def _daily_plan_by_account_month(
    accounts: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Compute the exact signed `daily_amount` per account and month, before branch and weekday factors."""
    seasonal_factor = F.coalesce(
        F.try_element_at("season_factors", F.col("month")), F.lit(Decimal(1))
    )
    sign = F.col("p_l_sign").cast("decimal(10,0)")
    daily_amount = (
        F.col("base_daily") * sign * seasonal_factor * _growth_factor(assumptions)
    )
    return expand_by_month(accounts, assumptions.span).select(
        "account_id", "category", "year", "month", daily_amount.alias("daily_amount")
    )


def monthly_budget(
    accounts: DataFrame, branches: DataFrame, assumptions: Assumptions = BASE_CASE
) -> DataFrame:
    """Build the budget for every branch, account and month. All branches get the same amounts."""
    amount = F.round(
        F.col("daily_amount") * assumptions.business_days_per_month, 2
    ).cast("decimal(14,2)")
    account_budgets = _daily_plan_by_account_month(accounts, assumptions).select(
        year_month_of().alias("period"),
        "year",
        "month",
        "account_id",
        amount.alias("budget_amount"),
    )
    if fits_broadcast(accounts, copies=assumptions.span.months):
        account_budgets = F.broadcast(account_budgets)
    # Each branch fans out to many rows, so repartition first to distribute the work across the cluster.
    num_partitions = branches.sparkSession.sparkContext.defaultParallelism
    partitioned_branches = branches.select("branch_id").repartition(
        num_partitions, "branch_id"
    )
    budget = expand_by_month(partitioned_branches, assumptions.span).join(
        account_budgets, ["year", "month"]
    )
    return schema.FACT_BUDGET.conform(budget)


def export_budget(
    spark: SparkSession,
    data_dir: str | None = None,
    output: str | None = None,
    assumptions: Assumptions = BASE_CASE,
) -> DataFrame:
    """Build the monthly budget, overwrite the CSV files in `<output>/budget_monthly` and return the budget rows.

    If `output` is omitted, writes to a new directory under spark.checkpoint.dir.
    """
    accounts = feeds.BANK_ACCOUNTS.read(spark, data_dir)
    branches = feeds.BANK_BRANCHES.read(spark, data_dir)
    budget = monthly_budget(accounts, branches, assumptions)
    write_csv(
        budget,
        child(output or new_scratch_path(spark, "bank-export"), "budget_monthly"),
    )
    return budget


def daily_plan_grid(
    spark: SparkSession,
    data_dir: str | None = None,
    assumptions: Assumptions = BASE_CASE,
) -> DataFrame:
    """Return the unrounded planned amount and the actual amount for every day, region and category.

    The plan for a branch, account and day is the product of an account, a branch and a weekday factor. Its sum
    factorizes, so branches and accounts are aggregated separately to avoid their full cross join.
    """
    books = read_feeds(spark, data_dir).complete().within(assumptions.span)
    region_weights = books.branches.groupBy("region").agg(
        F.sum("perf_factor").cast("double").alias("weight")
    )
    category_amounts = (
        _daily_plan_by_account_month(books.accounts, assumptions)
        .groupBy("category", "year", "month")
        .agg(F.sum("daily_amount").cast("double").alias("daily_amount"))
    )
    weekday_factor = F.coalesce(
        *(
            F.when(day_name("date") == day, factor)
            for day, factor in assumptions.weekday_factors.items()
        ),
        F.lit(1.0)
    )
    plan = expand_by_day(region_weights, assumptions.span).join(
        category_amounts, ["year", "month"]
    )
    actuals = books.actual_totals(
        "posting_date", "region", "category"
    ).withColumnRenamed("posting_date", "date")
    return plan.join(actuals, ["date", "region", "category"], "left").select(
        F.col("date").alias("plan_date"),
        "region",
        "category",
        (F.col("daily_amount") * F.col("weight") * weekday_factor).alias(
            "planned_amount"
        ),
        to_money_or_zero("actual").alias("actual_amount"),
    )
