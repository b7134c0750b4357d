"""Definitions of the 46 gym measures.

The default date role is the signup date; a measure or caller can override it with the churn date. For example,
`ytd_churned` counts this year's signups who have since churned by default, and members who churned this year when
evaluated by churn date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.blanks import divide, minus, plus, share_pct
from tallymart.functions.dates import MonthSpan
from tallymart.functions.labels import format_percent
from tallymart.functions.numeric import or_zero, percent
from tallymart.measures import (
    Measure,
    Model,
    Shift,
    count_rows,
    daily_average,
    formula,
    mean,
    selected_value,
    total,
)
from tallymart.measures.periods import with_date_columns
from tallymart.plans.gym.members import (
    ACTIVE,
    CHURNED,
    HIGH_RISK,
    MEDIUM_RISK,
    read_enriched_members,
)

FACT_TABLE = "members"
DATE_ROLES = ("signup_date", "churn_date")

# Number of monthly visits that maps to an engagement score of 100.
FULL_ENGAGEMENT_VISITS = 20
ALL_PLANS = "All Plans"
ALL_LOCATIONS = "All Locations"

_members = count_rows(FACT_TABLE)
_active = _members.where(is_churned=ACTIVE)
_churned = _members.where(is_churned=CHURNED)
_signups = _members.dated_by("signup_date")
_retained = _active.dated_by("signup_date")
_churned_by_churn_date = _churned.dated_by("churn_date")
_churned_prior_month = _churned.shifted(Shift.PRIOR_MONTH)

_churn_rate = formula(share_pct, _churned, _members)
_monthly_churn_rate = formula(
    share_pct, _churned_by_churn_date, formula(plus, _churned_by_churn_date, _active)
)
_churn_change = formula(minus, _churned, _churned_prior_month)

_fees = total(FACT_TABLE, "monthly_fee")
_mrr = _fees.where(is_churned=ACTIVE)
_mrr_lost = _fees.where(is_churned=CHURNED)
_arpu = formula(divide, _mrr, _active)
_total_revenue = total(FACT_TABLE, "total_revenue")

_avg_tenure = mean(FACT_TABLE, "tenure_months")
_avg_visits = mean(FACT_TABLE, "avg_monthly_visits")
_avg_satisfaction = mean(FACT_TABLE, "satisfaction_score")
_promoters = _members.where(nps_score=lambda score: score >= 9)
_detractors = _members.where(nps_score=lambda score: or_zero(score) <= 6)
_high_risk = _active.where(risk_tier=HIGH_RISK)
_payment_issues = _members.where(payment_failures=lambda failures: failures > 0)

_selected_plan = selected_value(
    FACT_TABLE, "membership_plan", ALL_PLANS, "Multiple Plans"
)
_selected_location = selected_value(
    FACT_TABLE, "home_location", ALL_LOCATIONS, "Multiple Locations"
)


def _annualize(monthly: Column) -> Column:
    return monthly * 12


def subtitle(plan: Column, location: Column) -> Column:
    """Build a report subtitle from the selected plan and location."""
    return F.concat_ws(
        "  |  ", F.coalesce(plan, F.lit("")), F.coalesce(location, F.lit(""))
    )


MEASURES: dict[str, Measure] = {
    # Members and churn
    "total_members": _members,
    "active_members": _active,
    "churned_members": _churned,
    "new_members": _signups,
    "churn_rate_pct": _churn_rate,
    "churn_rate_label": formula(
        lambda churned, n: format_percent(percent(or_zero(churned), n, 1)),
        _churned,
        _members,
    ),
    "monthly_churn_rate_pct": _monthly_churn_rate,
    "churn_rate_3m_avg_pct": daily_average(_monthly_churn_rate).shifted(
        Shift.TRAILING_3_MONTHS
    ),
    # Revenue. LTV divides ARPU by the overall churn rate, not the monthly churn rate.
    "mrr": _mrr,
    "mrr_lost": _mrr_lost,
    "arr": formula(_annualize, _mrr),
    "arpu": _arpu,
    "ltv": formula(divide, _arpu, formula(divide, _churned, _members)),
    "total_revenue_collected": _total_revenue,
    "revenue_lost_annualised": formula(_annualize, _mrr_lost),
    # Tenure and engagement
    "avg_tenure": _avg_tenure,
    "avg_tenure_active": _avg_tenure.where(is_churned=ACTIVE),
    "avg_tenure_churned": _avg_tenure.where(is_churned=CHURNED),
    "avg_visits": _avg_visits,
    "avg_days_since_visit": mean(FACT_TABLE, "last_visit_days_ago"),
    "engagement_score": formula(
        lambda visits: visits * 100 / FULL_ENGAGEMENT_VISITS, _avg_visits
    ),
    # Satisfaction. Members with a null NPS score count as detractors.
    "avg_satisfaction": _avg_satisfaction,
    "avg_nps": mean(FACT_TABLE, "nps_score"),
    "promoters": _promoters,
    "passives": _members.where(nps_score=(7, 8)),
    "detractors": _detractors,
    "net_promoter_score": formula(
        share_pct, formula(minus, _promoters, _detractors), _members
    ),
    "satisfaction_change": formula(
        minus, _avg_satisfaction, _avg_satisfaction.shifted(Shift.PRIOR_MONTH)
    ),
    # Risk
    "high_risk_members": _high_risk,
    "medium_risk_members": _active.where(risk_tier=MEDIUM_RISK),
    "mrr_at_risk": _mrr.where(risk_tier=HIGH_RISK),
    "at_risk_pct": formula(share_pct, _high_risk, _active),
    # Cohorts
    "cohort_size": _signups,
    "cohort_retained": _retained,
    "retention_pct": formula(share_pct, _retained, _signups),
    # Month-over-month and year-to-date
    "churn_mom_change": _churn_change,
    "churn_mom_pct": formula(share_pct, _churn_change, _churned_prior_month),
    "mrr_mom_change": formula(minus, _mrr, _mrr.shifted(Shift.PRIOR_MONTH)),
    "ytd_churned": _churned.shifted(Shift.YEAR_TO_DATE),
    "ytd_revenue": _total_revenue.shifted(Shift.YEAR_TO_DATE),
    # Payments
    "avg_payment_failures": mean(FACT_TABLE, "payment_failures"),
    "members_with_payment_issues": _payment_issues,
    "payment_failure_rate_pct": formula(share_pct, _payment_issues, _members),
    # Titles
    "selected_plan": _selected_plan,
    "selected_location": _selected_location,
    "subtitle": formula(subtitle, _selected_plan, _selected_location),
}


def build_gym_model(members: DataFrame, calendar: MonthSpan | None = None) -> Model:
    """Build the measure model from enriched members. Any member column can be used to group or filter."""

    def read_fact(fact: str, date_role: str, columns: Sequence[str]) -> DataFrame:
        return with_date_columns(members, date_role)

    return Model(
        members.sparkSession, MEASURES, members.columns, DATE_ROLES, calendar, read_fact
    )


def open_gym_model(
    spark: SparkSession, data_dir: str | None = None, calendar: MonthSpan | None = None
) -> Model:
    """Read the enriched members from `data_dir` and build the measure model."""
    return build_gym_model(read_enriched_members(spark, data_dir), calendar)
