"""Financial statements and scorecards: bank measures aggregated to the grain of each dashboard.

A measure with no underlying rows is null rather than 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import (
    MonthSpan,
    count_distinct_days_in_month,
    month_index,
    month_start,
    year_month,
    year_month_of,
)
from tallymart.functions.numeric import to_money, or_zero
from tallymart.measures import evaluate
from tallymart.operators.calendar import expand_by_month
from tallymart.operators.frames import union_all
from tallymart.operators.joins import join_lookup
from tallymart.plans.bank.books import Books, read_valid_books
from tallymart.plans.bank.measures import (
    FEE_LABEL,
    INTEREST_LABEL,
    MEASURES,
    build_bank_model,
    income_measures,
    open_bank_model,
)
from tallymart.plans.bank.schema import CALENDAR_SPAN, REVENUE


def income_statement(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return the monthly income statement for each branch, from revenue to net income.

    total_actual includes postings to unknown accounts and other categories, so it reconciles with the feed.
    """
    line_items = [
        "total_actual",
        "revenue",
        "provision",
        "net_revenue",
        "opex",
        "ebitda",
        "da",
        "pre_tax_income",
        "tax",
    ]
    return evaluate(
        open_bank_model(spark, data_dir),
        [*line_items, "net_income"],
        by=["branch_id", "year_month"],
    )


def _evaluate_populated_groups(
    spark: SparkSession, data_dir: str | None, measures: list[str], by: list[str]
) -> DataFrame:
    """Evaluate measures for every group with a posting or budget line, even on accounts the measures exclude."""
    total_measures = ["total_actual", "total_budget"]
    return evaluate(
        open_bank_model(spark, data_dir), [*measures, *total_measures], by
    ).drop(*total_measures)


def budget_variance(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return budget, variance and variance ratio for revenue, opex, EBITDA and net income by region and month.

    Actuals and budget are each summed in full, including rows with no match on the other side.
    """
    line_items = ("revenue", "opex", "ebitda", "net_income")
    metrics = ("budget", "variance", "ratio")
    measures = [
        f"{line_item}_{metric}" for line_item in line_items for metric in metrics
    ]
    return _evaluate_populated_groups(
        spark, data_dir, measures, ["region", "year", "month"]
    )


def variance_status(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Classify each branch's monthly revenue and expenses as ahead of, behind or within 2% of budget."""
    measures = ["revenue_status", "revenue_color", "opex_status"]
    return _evaluate_populated_groups(
        spark, data_dir, measures, ["branch_id", "year", "month"]
    )


def _branch_month_grid(books: Books, span: MonthSpan) -> DataFrame:
    return expand_by_month(books.branches.select("branch_id"), span).withColumn(
        "year_month", year_month_of()
    )


def time_comparisons(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return revenue and net income by branch and month, with YTD, prior-year and prior-month comparisons."""
    books = read_valid_books(spark, data_dir).within(span)
    revenue_measures = [
        "revenue",
        "revenue_ytd",
        "revenue_py",
        "revenue_yoy",
        "revenue_yoy_ratio",
        "revenue_pm",
    ]
    measures = [
        *revenue_measures,
        "revenue_mom_ratio",
        "net_income",
        "net_income_py",
        "net_income_yoy_ratio",
    ]
    group_cols = ["branch_id", "year_month"]
    return evaluate(
        build_bank_model(books, span),
        measures,
        group_cols,
        groups=_branch_month_grid(books, span),
    )


def rolling_daily_revenue(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return each branch's trailing three-month average daily revenue at month end, counting only days with revenue.

    Equivalent to the avg_daily_revenue measure. Averaging daily totals needs only their sum and count, so each
    month's days are encoded as an integer bitmask, which shuffles branch-month rows instead of branch-day rows.
    """
    books = read_valid_books(spark, data_dir).within(span).of_categories(REVENUE)
    revenue_postings = join_lookup(
        books.actuals, books.accounts.select("account_id"), ["account_id"], "left_semi"
    )
    monthly_totals = revenue_postings.groupBy(
        "branch_id", month_index("posting_date").alias("month")
    ).agg(
        F.sum("amount").alias("revenue"),
        count_distinct_days_in_month("posting_date").alias("days"),
    )
    reporting_month = F.explode(F.sequence("month", F.col("month") + 2))
    trailing_totals = (
        monthly_totals.withColumn("month", reporting_month)
        .groupBy("branch_id", year_month(month_start("month")).alias("year_month"))
        .agg(
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum("days").alias("days"),
        )
    )
    return (
        _branch_month_grid(books, span)
        .join(trailing_totals, ["branch_id", "year_month"], "left")
        .select(
            "branch_id",
            "year_month",
            or_zero("days").alias("revenue_days"),
            (F.col("revenue") / F.col("days")).alias("avg_daily_revenue"),
        )
    )


def branch_vs_region(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Compare each branch's yearly revenue and net income with its region's total and per-branch average."""
    region_measures = {
        "region_revenue": "revenue",
        "region_branch_count": "branch_count",
        "revenue_per_branch": "revenue_per_branch",
        "net_income_per_branch": "net_income_per_branch",
    }
    measures = {
        **{name: name for name in ("total_actual", "revenue", "net_income")},
        **{
            name: MEASURES[measure].ignoring("branch_id")
            for name, measure in region_measures.items()
        },
    }
    model = build_bank_model(read_valid_books(spark, data_dir).within(span))
    return evaluate(model, measures, by=["branch_id", "year", "region"]).drop(
        "total_actual"
    )


def account_drilldown(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return yearly measures by account subcategory, with a subtotal row (null subcategory) for each category.

    revenue, opex and net_income apply their own category filters. They ignore the row's category but respect its
    subcategory, so every category row shows the whole year's revenue.
    """
    books = read_valid_books(spark, data_dir).within(span).with_unknown("branch_id")
    account_year_cols = ("account_id", "year")
    yearly_books = Books(
        actuals=books.actuals.groupBy(*account_year_cols).agg(
            F.sum("amount").alias("amount")
        ),
        budget=books.budget.groupBy(*account_year_cols).agg(
            F.sum("budget_amount").alias("budget_amount")
        ),
        accounts=books.accounts,
        branches=books.branches,
        keep_unknown=books.keep_unknown,
    )
    account_year_grid = books.accounts.withColumn(
        "year", F.explode(F.lit(list(span.years)))
    )
    measures = [
        "total_actual",
        "total_budget",
        "revenue",
        "opex",
        "net_income",
        "net_income_variance",
    ]
    grouping_sets = (["year", "category", "subcategory"], ["year", "category"])
    return union_all(
        evaluate(
            build_bank_model(yearly_books),
            measures,
            group_cols,
            groups=account_year_grid,
        )
        for group_cols in grouping_sets
    )


def regional_scorecard(
    spark: SparkSession,
    data_dir: str | None = None,
    span: MonthSpan = CALENDAR_SPAN,
    interest_label: str = INTEREST_LABEL,
    fee_label: str = FEE_LABEL,
) -> DataFrame:
    """Return each region's margins, cost-to-income ratio and main income and cost lines, by year and overall.

    `interest_label` and `fee_label` are the subcategories of interest and fee income in the chart of accounts.
    """
    measures = MEASURES | income_measures(interest_label, fee_label)
    books = (
        read_valid_books(spark, data_dir)
        .within(span)
        .with_unknown("branch_id", "account_id")
    )
    ratios = ("cost_to_income", "ebitda_margin", "net_income_margin")
    line_items = (
        "net_interest_income",
        "fee_income",
        "trading_revenue",
        "personnel_cost",
        "technology_cost",
    )
    region_metrics = (
        books.actual_totals("region", "year", "category", "subcategory")
        .groupingSets([["region", "year"], ["region"]], "region", "year")
        .agg(
            *(
                measures[name].column().alias(name)
                for name in ("revenue", *ratios, *line_items)
            )
        )
    )
    year_label = MEASURES["year_label"].sliced(by=["year"], filtered=[]).column()
    return region_metrics.select(
        "region",
        year_label.alias("year_label"),
        to_money("revenue"),
        *ratios,
        *(to_money(name) for name in line_items),
    )


def measure_cube(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Aggregate the key measures for every combination of the period, region and branch type slicers.

    A period is 'All', a year or a month; a null region or branch type means all. Rows are first aggregated by
    branch and period, which makes branch counts additive because each branch has one region and one type.
    """
    books = read_valid_books(spark, data_dir).within(span)
    group_cols = ("branch_id", "region", "branch_type", "year", "month", "category")
    actuals_and_budget = union_all(
        [books.actual_totals(*group_cols), books.budget_totals(*group_cols)]
    ).where(F.col("month").between(1, 12))
    amount_measures = ("revenue", "revenue_budget", "ebitda", "net_income")
    branch_periods = (
        actuals_and_budget.withColumn(
            "period",
            F.explode(
                F.array(year_month_of(), F.col("year").cast("string"), F.lit("All"))
            ),
        )
        .groupBy("period", "branch_id", "region", "branch_type")
        .agg(
            *(
                MEASURES[name].column().alias(name)
                for name in (*amount_measures, "total_actual")
            )
        )
    )
    grouping_sets = [
        ["period", "region", "branch_type"],
        ["period", "region"],
        ["period", "branch_type"],
        ["period"],
    ]
    return branch_periods.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *(to_money(F.sum(name)).alias(name) for name in amount_measures),
        F.count("total_actual").alias("branch_count"),
    )
