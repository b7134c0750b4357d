"""The bank's 48 measures. Variances are actual minus budget, so a positive variance is favorable for costs too."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.blanks import divide, minus, relative_change
from tallymart.functions.dates import MonthSpan
from tallymart.measures import (
    Measure,
    Model,
    Shift,
    daily_average,
    distinct_count,
    formula,
    selected_year,
    total,
)
from tallymart.measures.periods import (
    DATE_ATTRIBUTES,
    MONTH_GRAIN,
    YEAR_GRAIN,
    DateAttribute,
    month_name,
    quarter,
)
from tallymart.plans.bank import schema
from tallymart.plans.bank.books import Books, read_valid_books

ACCOUNT_ATTRIBUTES = (
    "account_id",
    "account_code",
    "account_name",
    "category",
    "subcategory",
    "p_l_sign",
)
BRANCH_ATTRIBUTES = (
    "branch_id",
    "branch_name",
    "region",
    "city",
    "branch_type",
    "opened_year",
)

# Calendar display labels. The bank's fiscal year is the calendar year.
CALENDAR_LABELS = {
    "fiscal_year": DateAttribute(YEAR_GRAIN, lambda: F.concat(F.lit("FY"), "year")),
    "fiscal_quarter": DateAttribute(
        MONTH_GRAIN, lambda: F.concat(F.lit("FY"), "year", F.lit(" Q"), quarter())
    ),
    "month_name": DateAttribute(MONTH_GRAIN, lambda: F.substring(month_name(), 1, 3)),
}

# Default subcategories for interest and fee income in the chart of accounts.
INTEREST_LABEL = "Net Interest"
FEE_LABEL = "Fee & Commission"

# A value within this fraction of its budget is on target.
TOLERANCE = Decimal("0.02")

_actual = total("actuals", "actual")
_revenue = _actual.where(category=schema.REVENUE)
_opex = _actual.where(category=schema.OPEX)
_ebitda = _actual.where(category=schema.EBITDA_CATEGORIES)
_net_income = _actual.where(category=schema.CATEGORIES)

_budget = total("budget", "budget")
_revenue_budget = _budget.where(category=schema.REVENUE)
_opex_budget = _budget.where(category=schema.OPEX)
_ebitda_budget = _budget.where(category=schema.EBITDA_CATEGORIES)

_cost = formula(F.abs, _opex)
_cost_budget = formula(F.abs, _opex_budget)
_revenue_py = _revenue.shifted(Shift.PRIOR_YEAR)
_revenue_pm = _revenue.shifted(Shift.PRIOR_MONTH)
_net_income_py = _net_income.shifted(Shift.PRIOR_YEAR)
_branches = distinct_count("actuals", "branch_id")


def _variance_status(
    actual: Measure, budget: Measure, above: object, below: object, on_target: object
) -> Measure:
    """Build a measure that classifies `actual` as above budget, below budget or on target.

    The comparison uses decimals so that a value exactly at the tolerance is on target. A value with a null or
    zero budget is also on target.
    """

    def classify_variance(actual: Column, budget: Column) -> Column:
        variance = minus(actual, budget)
        threshold = F.abs(F.nullif(budget, F.lit(0))) * TOLERANCE
        return (
            F.when(variance > threshold, above)
            .when(variance < -threshold, below)
            .otherwise(on_target)
        )

    return formula(classify_variance, actual, budget)


def _year_label(year: Column) -> Column:
    return F.coalesce(F.concat(F.lit("FY"), year), F.lit("All Years"))


def income_measures(
    interest_label: str = INTEREST_LABEL, fee_label: str = FEE_LABEL
) -> dict[str, Measure]:
    """Build the interest and fee income measures for the given account subcategories."""
    return {
        "net_interest_income": _revenue.where(subcategory=interest_label),
        "fee_income": _revenue.where(subcategory=fee_label),
    }


MEASURES: dict[str, Measure] = {
    # Income statement
    "total_actual": _actual,
    "revenue": _revenue,
    "provision": _actual.where(category=schema.PROVISION),
    "net_revenue": _actual.where(category=schema.NET_REVENUE_CATEGORIES),
    "opex": _opex,
    "ebitda": _ebitda,
    "da": _actual.where(category=schema.DEPRECIATION),
    "pre_tax_income": _actual.where(category=schema.PRE_TAX_CATEGORIES),
    "tax": _actual.where(category=schema.TAX),
    "net_income": _net_income,
    # Budget. net_income_budget sums all budget in the filter context, so unlike net_income it respects category filters.
    "total_budget": _budget,
    "revenue_budget": _revenue_budget,
    "opex_budget": _opex_budget,
    "ebitda_budget": _ebitda_budget,
    "net_income_budget": _budget,
    # Variances. Only opex_ratio compares absolute values, so it is positive for overspending.
    "revenue_variance": formula(minus, _revenue, _revenue_budget),
    "revenue_ratio": formula(relative_change, _revenue, _revenue_budget),
    "opex_variance": formula(minus, _opex, _opex_budget),
    "opex_ratio": formula(relative_change, _cost, _cost_budget),
    "ebitda_variance": formula(minus, _ebitda, _ebitda_budget),
    "ebitda_ratio": formula(relative_change, _ebitda, _ebitda_budget),
    "net_income_variance": formula(minus, _net_income, _budget),
    "net_income_ratio": formula(relative_change, _net_income, _budget),
    # Time intelligence
    "revenue_ytd": _revenue.shifted(Shift.YEAR_TO_DATE),
    "revenue_py": _revenue_py,
    "revenue_yoy": formula(minus, _revenue, _revenue_py),
    "revenue_yoy_ratio": formula(relative_change, _revenue, _revenue_py),
    "net_income_py": _net_income_py,
    "net_income_yoy_ratio": formula(relative_change, _net_income, _net_income_py),
    "revenue_pm": _revenue_pm,
    "revenue_mom_ratio": formula(relative_change, _revenue, _revenue_pm),
    "avg_daily_revenue": daily_average(_revenue).shifted(Shift.TRAILING_3_MONTHS),
    # Ratios and key line items
    "cost_to_income": formula(divide, _cost, _revenue),
    "ebitda_margin": formula(divide, _ebitda, _revenue),
    "net_income_margin": formula(divide, _net_income, _revenue),
    **income_measures(),
    "trading_revenue": _revenue.where(subcategory="Trading"),
    "personnel_cost": _opex.where(subcategory="Personnel"),
    "technology_cost": _opex.where(subcategory="Technology"),
    # Regions and branches
    "region_revenue": _revenue.ignoring(
        *(name for name in BRANCH_ATTRIBUTES if name != "region")
    ),
    "branch_count": _branches,
    "revenue_per_branch": formula(divide, _revenue, _branches),
    "net_income_per_branch": formula(divide, _net_income, _branches),
    # Labels
    "year_label": formula(_year_label, selected_year()),
    "revenue_status": _variance_status(
        _revenue, _revenue_budget, "▲ Favorable", "▼ Unfavorable", "● On Target"
    ),
    "opex_status": _variance_status(
        _cost, _cost_budget, "▼ Over Budget", "▲ Under Budget", "● On Target"
    ),
    "revenue_color": _variance_status(_revenue, _revenue_budget, 1, -1, 0),
}


def build_bank_model(
    books: Books,
    calendar: MonthSpan | None = None,
    measures: Mapping[str, Measure] = MEASURES,
) -> Model:
    """Build the semantic model over `books`, optionally restricted to a calendar range."""

    def aggregate_fact(
        fact: str, date_role: str, group_cols: Sequence[str]
    ) -> DataFrame:
        if fact == "budget":
            return books.totals(books.budget, *group_cols, budget="budget_amount")
        actuals = (
            books.actuals.withColumn("date", F.col(date_role))
            if "date" in group_cols
            else books.actuals
        )
        return books.totals(actuals, *group_cols, actual="amount")

    return Model(
        spark=books.actuals.sparkSession,
        measures=measures,
        attributes=(*ACCOUNT_ATTRIBUTES, *BRANCH_ATTRIBUTES),
        date_roles=["posting_date"],
        calendar=calendar,
        read=aggregate_fact,
        monthly_facts=["budget"],
        date_attributes=DATE_ATTRIBUTES | CALENDAR_LABELS,
    )


def open_bank_model(
    spark: SparkSession,
    data_dir: str | None = None,
    calendar: MonthSpan | None = None,
    interest_label: str = INTEREST_LABEL,
    fee_label: str = FEE_LABEL,
) -> Model:
    """Build the semantic model from a data location. Rows with an unmatched branch or account get null attributes."""
    books = read_valid_books(spark, data_dir).with_unknown("branch_id", "account_id")
    measures = MEASURES | income_measures(interest_label, fee_label)
    return build_bank_model(
        books.within(calendar) if calendar else books, calendar, measures
    )
