"""Profit and loss (P&L) reports on the general ledger.

Ledger amounts are unsigned. P&L lines are signed by the account's normal balance, so returns reduce them.
The revenue trend and finance KPIs sum by account type instead, so returns increase revenue in those reports.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.numeric import (
    to_money,
    to_money_or_zero,
    or_zero,
    percent,
    sum_if,
)
from tallymart.operators.grids import fill_grid
from tallymart.operators.joins import join_lookup
from tallymart.operators.stars import roll_up
from tallymart.plans.company.mart import Mart, Source, open_mart
from tallymart.plans.company.schema import DIM_ACCOUNTS, DIM_COST_CENTERS

ACTUAL, BUDGET = "Actual", "Budget"
PL_LINE_COLUMNS = (
    "pl_category",
    "pl_line",
    "account_type",
    "is_debit_normal",
    "display_order",
)


def _scenario_amount(scenario: str, amount: str) -> Column:
    return F.when(F.col("scenario") == scenario, F.col(amount))


def _ledger_by_account_type(mart: Mart, account_type: str) -> DataFrame:
    """Filter the ledger to one account type. The semi-join lets the filter run before deduplication."""
    accounts = mart.dimension(DIM_ACCOUNTS).rows.where(
        F.col("account_type") == account_type
    )
    return join_lookup(
        mart.ledger(), accounts.select("account_key"), ["account_key"], "left_semi"
    )


def _pl_lines(mart: Mart, ledger: DataFrame) -> DataFrame:
    totals = roll_up(
        ledger.where(F.col("scenario").isin(ACTUAL, BUDGET)),
        [mart.dimension(DIM_ACCOUNTS)],
        [*PL_LINE_COLUMNS, "fiscal_period"],
        actual=_scenario_amount(ACTUAL, "amount_usd"),
        budget=_scenario_amount(BUDGET, "amount_usd"),
    )
    line_budget = F.sum("budget").over(Window.partitionBy("pl_line", "fiscal_period"))
    sign = F.when(~F.col("is_debit_normal"), 1).otherwise(-1)
    return (
        totals.withColumn("budget", F.when(F.col("pl_line").isNotNull(), line_budget))
        .where(F.col("actual").isNotNull())
        .select(
            *PL_LINE_COLUMNS,
            "fiscal_period",
            to_money(sign * F.col("actual")).alias("actual_signed"),
            to_money(sign * F.col("budget")).alias("budget_signed"),
        )
        .withColumn(
            "variance", to_money(F.col("actual_signed") - or_zero("budget_signed"))
        )
    )


def pl_summary(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Compare signed actuals with budget by P&L line and fiscal period. A positive variance is favorable.

    Budgets are defined at the pl_line grain, so a line displayed in two places shows its budget twice.
    """
    mart = open_mart(spark, data_dir)
    pl_lines = _pl_lines(mart, mart.ledger()).withColumn(
        "variance_pct", percent("variance", F.abs("budget_signed"), 2)
    )
    return pl_lines.orderBy(
        "fiscal_period", F.asc_nulls_last("display_order"), *PL_LINE_COLUMNS[:-1]
    )


def latest_period_flags(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return the P&L lines for the latest period with actuals, with two budget variance flags.

    flag_signed uses the signed variance, where higher is always better. flag_as_displayed follows the dashboard's
    convention, which treats a variance <= 0 as favorable on all non-revenue lines.
    """
    mart = open_mart(spark, data_dir)
    _, period_entries = mart.latest_period(ACTUAL, mart.dimension(DIM_ACCOUNTS).rows)
    variance = F.col("variance")
    is_favorable_as_displayed = F.when(
        F.col("account_type") == "Revenue", variance >= 0
    ).otherwise(variance <= 0)
    return (
        _pl_lines(mart, period_entries)
        .select(
            "fiscal_period",
            *PL_LINE_COLUMNS,
            "actual_signed",
            "budget_signed",
            "variance",
            _verdict(variance >= 0).alias("flag_signed"),
            _verdict(is_favorable_as_displayed).alias("flag_as_displayed"),
        )
        .orderBy(F.asc_nulls_last("display_order"))
    )


def _verdict(is_favorable: Column) -> Column:
    return F.when(is_favorable, "Favorable").otherwise("Unfavorable")


def revenue_trend(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return revenue by fiscal period and scenario."""
    revenue_entries = _ledger_by_account_type(open_mart(spark, data_dir), "Revenue")
    totals = revenue_entries.groupBy("fiscal_period", "scenario").agg(
        to_money(F.sum("amount_usd")).alias("revenue")
    )
    return totals.orderBy("fiscal_period", "scenario")


def revenue_vs_budget(
    spark: SparkSession, data_dir: Source = None, periods: int = 8
) -> DataFrame:
    """Return actual and budget revenue for the latest periods with actuals, most recent first."""
    return (
        _ledger_by_account_type(open_mart(spark, data_dir), "Revenue")
        .groupBy("fiscal_period")
        .agg(
            to_money(F.sum(_scenario_amount(ACTUAL, "amount_usd"))).alias(
                "actual_revenue"
            ),
            to_money_or_zero(F.sum(_scenario_amount(BUDGET, "amount_usd"))).alias(
                "budget_revenue"
            ),
        )
        .where(F.col("actual_revenue").isNotNull())
        .orderBy(F.desc("fiscal_period"))
        .limit(periods)
    )


def finance_kpi(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return a single row of revenue, gross profit, EBITDA and margins for the latest period with actuals.

    An account type with no entries is null rather than 0, so a partially loaded ledger reports no margin.
    """
    mart = open_mart(spark, data_dir)
    period, period_entries = mart.latest_period(ACTUAL)
    actuals = period_entries.where(F.col("scenario") == ACTUAL)
    totals_by_type = roll_up(
        actuals, [mart.dimension(DIM_ACCOUNTS)], ["account_type"], amount="amount_usd"
    )
    account_types = {"revenue": "Revenue", "cogs": "COGS", "opex": "OpEx"}
    totals = totals_by_type.agg(
        *(
            to_money(sum_if(F.col("account_type") == account_type, "amount")).alias(
                name
            )
            for name, account_type in account_types.items()
        )
    )
    gross_profit = to_money(F.col("revenue") - F.col("cogs"))
    ebitda = to_money(gross_profit - F.col("opex"))
    return totals.select(
        period.alias("fiscal_period"),
        "revenue",
        "cogs",
        gross_profit.alias("gross_profit"),
        percent(gross_profit, "revenue", 1).alias("gp_margin_pct"),
        ebitda.alias("ebitda"),
        percent(ebitda, "revenue", 1).alias("ebitda_margin_pct"),
    )


def _opex_totals(mart: Mart, by: list[str], **sums: Column | str) -> DataFrame:
    return roll_up(
        _ledger_by_account_type(mart, "OpEx"),
        [mart.dimension(DIM_COST_CENTERS)],
        by,
        **sums,
    )


def opex_by_department(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return operating expenses by department, fiscal period and scenario."""
    totals = _opex_totals(
        open_mart(spark, data_dir),
        ["department", "fiscal_period", "scenario"],
        amount="amount_usd",
    )
    sorted_totals = totals.orderBy(
        "fiscal_period", F.asc_nulls_last("department"), "scenario"
    )
    return sorted_totals.withColumn("amount", to_money("amount"))


def department_vs_budget(
    spark: SparkSession, data_dir: Source = None, periods: int = 4
) -> DataFrame:
    """Compare each department's opex with budget over the latest periods with entries in any scenario."""
    totals = _opex_totals(
        open_mart(spark, data_dir),
        ["department", "fiscal_period"],
        actual_amount=_scenario_amount(ACTUAL, "amount_usd"),
        budget_amount=_scenario_amount(BUDGET, "amount_usd"),
    )
    recent_totals = fill_grid(totals, "department", "fiscal_period", latest=periods)
    return recent_totals.groupBy("department").agg(
        *(
            to_money_or_zero(F.sum(name)).alias(name)
            for name in ("actual_amount", "budget_amount")
        )
    )
