"""The bank's variance and performance reports. Columns ending in _mm are in millions.

The reports cover postings and budget lines for known branches and accounts. Reports with a budget column compare
only the (branch, account, month) cells that have both actuals and a budget; `budget_reconciliation` shows the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan, year_month_of
from tallymart.functions.numeric import (
    to_millions,
    to_money,
    to_money_or_zero,
    percent,
    percent_change,
    rounded_ratio,
    sum_if,
)
from tallymart.operators.frames import explode_records
from tallymart.plans.bank import schema
from tallymart.plans.bank.books import read_valid_books
from tallymart.plans.bank.schema import CALENDAR_SPAN, OPEX, REPORT_YEAR, REVENUE

# (name, categories, sort order) for each subtotal. Category sort orders start at 1.
WATERFALL_SUBTOTALS = (
    ("Net Revenue", schema.NET_REVENUE_CATEGORIES, 1.5),
    ("EBITDA", schema.EBITDA_CATEGORIES, 3.5),
    ("Pre-Tax Income", schema.PRE_TAX_CATEGORIES, 4.5),
)


def _budget_variance_columns(scale: int) -> list[Column]:
    return [
        to_millions("actual", scale).alias("actual_mm"),
        to_millions("budget", scale).alias("budget_mm"),
        to_millions(F.col("actual") - F.col("budget"), scale).alias("variance_mm"),
    ]


def _variance_pct() -> Column:
    return percent_change("actual", "budget", 1).alias("variance_pct")


def _has_actual_and_budget() -> Column:
    return F.col("actual").isNotNull() & F.col("budget").isNotNull()


def _join_fanout_totals() -> tuple[Column, Column]:
    """Return a cell's actual and budget totals, inflated by the fan-out of joining daily rows to budget lines."""
    return F.col("actual") * F.col("budget_rows"), F.col("budget") * F.col(
        "actual_rows"
    )


def annual_summary(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Compare actuals with budget by year and account category."""
    totals = (
        read_valid_books(spark, data_dir)
        .within(span)
        .matched_totals("year", "category")
    )
    return totals.select(
        "year", "category", *_budget_variance_columns(2), _variance_pct()
    ).orderBy("year", "category")


def annual_summary_daily_join(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Compute `annual_summary` as if each daily posting were joined to its month's budget lines.

    That join counts a budget once per posting. This report exists to explain figures from tools that join this way.
    The fan-out is computed by multiplying each cell's totals, without materializing the duplicate rows.
    """
    books = read_valid_books(spark, data_dir).within(span)
    actual, budget = _join_fanout_totals()
    totals = books.totals(
        books.cells().where(_has_actual_and_budget()),
        "year",
        "category",
        actual=actual,
        budget=budget,
    )
    return totals.select(
        "year", "category", *_budget_variance_columns(2), _variance_pct()
    ).orderBy("year", "category")


def budget_reconciliation(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Sum all valid amounts by year, category and coverage (whether a cell has actuals, a budget or both).

    The daily_join columns show how much a row-level join of postings to budget lines would inflate each side.
    """
    books = read_valid_books(spark, data_dir).within(span)
    coverage = (
        F.when(_has_actual_and_budget(), "both")
        .when(F.col("budget").isNull(), "actual_only")
        .otherwise("budget_only")
    )
    fanout_actual, fanout_budget = _join_fanout_totals()
    amounts = {
        "actual_amount": "actual",
        "budget_amount": "budget",
        "daily_join_actual": fanout_actual,
        "daily_join_budget": fanout_budget,
    }
    cells = books.cells().withColumn("coverage", coverage)
    totals = books.totals(
        cells, "year", "category", "coverage", cells=F.lit(1), **amounts
    )
    return totals.withColumns({name: to_money_or_zero(name) for name in amounts})


def monthly_revenue(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Compare revenue with budget by month."""
    totals = (
        read_valid_books(spark, data_dir)
        .within(span)
        .of_categories(REVENUE)
        .matched_totals("year", "month")
    )
    return (
        totals.select(
            year_month_of().alias("year_month"),
            "year",
            "month",
            *_budget_variance_columns(2),
        )
        .withColumnsRenamed(
            {"actual_mm": "actual_revenue_mm", "budget_mm": "budget_revenue_mm"}
        )
        .orderBy("year_month")
    )


def rolling_revenue(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return monthly revenue with its budget variance and a rolling average over the last three reported months."""
    totals = (
        read_valid_books(spark, data_dir)
        .within(span)
        .matched_totals("year", "month", "category")
    )
    monthly_totals = totals.groupBy(year_month_of().alias("year_month")).agg(
        *(
            to_money_or_zero(sum_if(F.col("category") == REVENUE, name)).alias(name)
            for name in ("actual", "budget")
        )
    )
    # The window is unpartitioned, but its input is only one row per month of the span.
    rolling_window = Window.orderBy("year_month").rowsBetween(-2, Window.currentRow)
    rolling_avg_mm = rounded_ratio(
        F.sum("actual").over(rolling_window),
        F.count("*").over(rolling_window) * 1_000_000,
        2,
    )
    return monthly_totals.select(
        "year_month",
        to_millions("actual", 2).alias("actual_rev_mm"),
        to_millions("budget", 2).alias("budget_rev_mm"),
        rolling_avg_mm.alias("rolling_3m_avg_mm"),
        _variance_pct().alias("monthly_var_pct"),
    ).orderBy("year_month")


def waterfall(
    spark: SparkSession, data_dir: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a year's category totals and subtotals in income statement order, with unknown categories last."""
    totals = read_valid_books(spark, data_dir).of_years(year).actual_totals("category")
    category = F.col("category")
    position = F.nullif(
        F.array_position(F.lit(list(schema.CATEGORIES)), category), F.lit(0)
    ).cast("double")
    category_rows = totals.withColumns(
        {"is_subtotal": F.lit(False), "sort_order": position}
    )
    subtotals_wide = totals.agg(
        *(
            sum_if(category.isin(*categories), "actual").alias(name)
            for name, categories, _ in WATERFALL_SUBTOTALS
        )
    )
    subtotal_rows = subtotals_wide.select(
        explode_records(
            {
                "category": name,
                "is_subtotal": True,
                "actual": to_money(name),
                "sort_order": sort_order,
            }
            for name, _, sort_order in WATERFALL_SUBTOTALS
        )
    )
    return (
        category_rows.unionByName(subtotal_rows)
        .select(
            "category",
            "is_subtotal",
            to_millions("actual", 1).alias("actual_mm"),
            "sort_order",
        )
        .orderBy(F.asc_nulls_last("sort_order"), "category")
    )


def top_variance_accounts(
    spark: SparkSession,
    data_dir: str | None = None,
    year: int = REPORT_YEAR,
    top: int = 15,
) -> DataFrame:
    """Return the accounts with the largest absolute budget variance for the year."""
    account_columns = (
        "account_id",
        "account_code",
        "account_name",
        "category",
        "subcategory",
    )
    totals = (
        read_valid_books(spark, data_dir)
        .of_years(year)
        .matched_totals(*account_columns)
    )
    top_accounts = totals.orderBy(
        F.abs(F.col("actual") - F.col("budget")).desc(), "account_id"
    ).limit(top)
    return top_accounts.select(
        *account_columns, *_budget_variance_columns(3), _variance_pct()
    )


def regional_pl(
    spark: SparkSession, data_dir: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare a year's actuals with budget by region and account category."""
    totals = (
        read_valid_books(spark, data_dir)
        .of_years(year)
        .matched_totals("region", "category")
    )
    return totals.select("region", "category", *_budget_variance_columns(2)).orderBy(
        "region", "category"
    )


def opex_breakdown(
    spark: SparkSession, data_dir: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare a year's operating expenses with budget by subcategory, largest cost first.

    Shares are relative to total operating expenses, so they sum to less than 100% when there is unbudgeted spending.
    """
    books = read_valid_books(spark, data_dir).of_years(year).of_categories(OPEX)
    matched_amounts = {
        name: F.when(_has_actual_and_budget(), F.col(name))
        for name in ("actual", "budget")
    }
    totals = books.totals(
        books.cells(), "category", "subcategory", spent="actual", **matched_amounts
    )
    return (
        totals.withColumn("spent", F.sum("spent").over(Window.partitionBy("category")))
        .where(_has_actual_and_budget())
        .orderBy("actual", "subcategory")
        .select(
            "subcategory",
            *_budget_variance_columns(2),
            _variance_pct(),
            percent(F.abs("actual"), F.abs("spent"), 1).alias("pct_of_total_opex"),
        )
    )


def net_income_by_branch_type(
    spark: SparkSession, data_dir: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Return a year's net income (all accounts) by region and branch type, in total and per branch with postings."""
    branch_totals = (
        read_valid_books(spark, data_dir)
        .of_years(year)
        .actual_totals("branch_id", "region", "branch_type")
    )
    return (
        branch_totals.groupBy("region", "branch_type")
        .agg(F.count("*").alias("branch_count"), F.sum("actual").alias("net_income"))
        .orderBy(F.desc("net_income"), "region", "branch_type")
        .select(
            "region",
            "branch_type",
            "branch_count",
            to_millions("net_income", 2).alias("total_net_income_mm"),
            rounded_ratio("net_income", F.col("branch_count") * 1_000_000, 3).alias(
                "ni_per_branch_mm"
            ),
        )
    )


def cost_to_income(
    spark: SparkSession, data_dir: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Return operating expenses as a percentage of revenue for each region that has both, lowest ratio first."""
    totals = (
        read_valid_books(spark, data_dir)
        .of_years(year)
        .of_categories(REVENUE, OPEX)
        .actual_totals("region", "category")
    )
    revenue, opex = (
        sum_if(F.col("category") == category, "actual") for category in (REVENUE, OPEX)
    )
    return (
        totals.groupBy("region")
        .agg(revenue.alias("revenue"), F.abs(opex).alias("cost"))
        .dropna(subset=["revenue", "cost"])
        .select(
            "region",
            to_millions("revenue", 1).alias("revenue_mm"),
            to_millions("cost", 1).alias("opex_mm"),
            percent("cost", "revenue", 1).alias("cost_to_income_ratio_pct"),
        )
        .orderBy(F.asc_nulls_last("cost_to_income_ratio_pct"), "region")
    )


def yoy_growth(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return year-over-year growth by category, from the span's second year. Rising costs show as negative growth."""
    totals = (
        read_valid_books(spark, data_dir).within(span).actual_totals("year", "category")
    )
    prior_year_window = (
        Window.partitionBy("category").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        totals.withColumn("prior", F.max("actual").over(prior_year_window))
        .where(F.col("year") > span.years[0])
        .select(
            "year",
            "category",
            to_millions("actual", 1).alias("current_mm"),
            to_millions("prior", 1).alias("prior_mm"),
            percent_change("actual", "prior", 1).alias("yoy_growth_pct"),
        )
        .orderBy("year", "category")
    )
