"""Scorecards that evaluate the gym measures at the grain of each dashboard.

Values are not rounded. Unless a report states otherwise, counts and sums with no matching rows are null rather than 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan, year_month_of
from tallymart.functions.numeric import to_money_or_zero, or_zero
from tallymart.measures import evaluate, formula
from tallymart.operators.calendar import expand_by_month
from tallymart.plans.gym.measures import (
    ALL_LOCATIONS,
    ALL_PLANS,
    MEASURES,
    open_gym_model,
    subtitle,
)
from tallymart.plans.gym.members import CALENDAR_SPAN, read_enriched_members


def revenue_by_plan(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return member counts, recurring revenue, revenue lost to churn, ARPU and LTV for each plan."""
    member_measures = [
        "total_members",
        "active_members",
        "churned_members",
        "churn_rate_pct",
    ]
    revenue_measures = [
        "mrr",
        "mrr_lost",
        "arr",
        "revenue_lost_annualised",
        "arpu",
        "ltv",
        "total_revenue_collected",
    ]
    return evaluate(
        open_gym_model(spark, data_dir),
        [*member_measures, *revenue_measures],
        by=["membership_plan"],
    )


def engagement_by_club(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return tenure, visit, satisfaction and NPS measures for each club."""
    tenure = ["avg_tenure", "avg_tenure_active", "avg_tenure_churned"]
    engagement = [
        "avg_visits",
        "avg_days_since_visit",
        "engagement_score",
        "avg_satisfaction",
    ]
    nps = ["avg_nps", "promoters", "passives", "detractors", "net_promoter_score"]
    return evaluate(
        open_gym_model(spark, data_dir),
        [*tenure, *engagement, *nps],
        by=["home_location"],
    )


def risk_by_club(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return each club's at-risk active members and MRR, plus payment failure measures across all its members."""
    risk_measures = [
        "high_risk_members",
        "medium_risk_members",
        "mrr_at_risk",
        "at_risk_pct",
    ]
    payment_measures = [
        "avg_payment_failures",
        "members_with_payment_issues",
        "payment_failure_rate_pct",
    ]
    return evaluate(
        open_gym_model(spark, data_dir),
        [*risk_measures, *payment_measures],
        by=["home_location"],
    )


def _evaluate_by_month(
    spark: SparkSession, data_dir: str | None, span: MonthSpan, measures: dict
) -> DataFrame:
    months = expand_by_month(spark.range(1, numPartitions=1), span).select(
        year_month_of().alias("year_month")
    )
    return evaluate(
        open_gym_model(spark, data_dir, span),
        measures,
        by=["year_month"],
        groups=months,
    )


def signup_month_trends(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return retention, churn and MRR by signup month, with month-over-month changes and year-to-date totals."""
    measures = {
        **{name: name for name in ("cohort_size", "cohort_retained", "retention_pct")},
        "churned": "churned_members",
        **{
            name: name
            for name in ("churn_mom_change", "churn_mom_pct", "mrr", "mrr_mom_change")
        },
        **{
            name: name for name in ("satisfaction_change", "ytd_churned", "ytd_revenue")
        },
    }
    return _evaluate_by_month(spark, data_dir, span, measures)


def monthly_churn_rate(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return the monthly churn rate and its trend. Null counts are coalesced to 0.

    The rate divides the month's churns by those churns plus the month's signups who are still active. The three-month
    average is the mean of the daily rates over days with at least one churn.
    """

    def by_churn_date(name: str):
        return formula(or_zero, MEASURES[name].dated_by("churn_date"))

    measures = {
        "churned": by_churn_date("churned_members"),
        "active_signups": formula(or_zero, MEASURES["cohort_retained"]),
        "churn_rate_pct": "monthly_churn_rate_pct",
        "churn_rate_3m_avg_pct": "churn_rate_3m_avg_pct",
        "churn_mom_change": by_churn_date("churn_mom_change"),
        "ytd_churned": by_churn_date("ytd_churned"),
    }
    return _evaluate_by_month(spark, data_dir, span, measures)


def slicer_cards(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return card values and titles for every plan and club slicer combination. Null counts are coalesced to 0."""
    measure_names = ("total_members", "active_members", "mrr", "churn_rate_label")
    cards = (
        read_enriched_members(spark, data_dir)
        .cube("membership_plan", "home_location")
        .agg(
            (F.grouping("membership_plan") == 0).alias("by_plan"),
            (F.grouping("home_location") == 0).alias("by_location"),
            *(MEASURES[name].column().alias(name) for name in measure_names),
        )
    )
    plan = F.when(F.col("by_plan"), F.col("membership_plan")).otherwise(ALL_PLANS)
    location = F.when(F.col("by_location"), F.col("home_location")).otherwise(
        ALL_LOCATIONS
    )
    return cards.select(
        "by_plan",
        "by_location",
        plan.alias("selected_plan"),
        location.alias("selected_location"),
        subtitle(plan, location).alias("subtitle"),
        "total_members",
        or_zero("active_members").alias("active_members"),
        to_money_or_zero("mrr").alias("mrr"),
        "churn_rate_label",
    )
