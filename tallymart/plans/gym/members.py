"""Member data shared by all gym reports: the member sheet enriched with derived columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart.functions import dates
from tallymart.functions.dates import MonthSpan
from tallymart.functions.labels import bucket_by_lower_bound, bucket_by_upper_bound
from tallymart.operators.calendar import days, with_daily_count
from tallymart.operators.joins import join_lookup
from tallymart.plans.gym.schema import (
    DIM_LOCATIONS,
    DIM_MEMBERS,
    DIM_PLANS,
    FACT_SUBSCRIPTIONS,
)
from tallymart.sources.feeds import GYM_MEMBERS, MEMBER_SHEET_COLUMNS
from tallymart.sources.storage import resolve_data_dir
from tallymart.sources.tables import Table

CALENDAR_SPAN = MonthSpan("2023-10", "2025-04")

# Recognized values of is_churned. Members with any other value are neither churned nor active.
CHURNED, ACTIVE = "Yes", "No"
PLANS = ("Basic", "Standard", "Premium", "Family")

# Tenure buckets are keyed by inclusive upper bound, risk tiers by inclusive lower bound.
TENURE_BUCKETS = {
    3: "0–3 months",
    6: "4–6 months",
    12: "7–12 months",
    24: "13–24 months",
}
HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
LOW_RISK = "Low Risk"
RISK_TIERS = {6: HIGH_RISK, 3: MEDIUM_RISK}

DERIVED_COLUMNS = """is_churned_bool boolean, tenure_bucket string, risk_score int, risk_tier string,
    total_revenue decimal(18,2), signup_year int, signup_month int, signup_year_month string"""

MEMBERS = Table(
    "members",
    f"file_name string, line_no bigint, {MEMBER_SHEET_COLUMNS}, {DERIVED_COLUMNS}",
)

# Report input: a data directory, an enriched members DataFrame, or None for the configured directory.
Source = str | DataFrame | None


def is_churned() -> Column:
    return F.col("is_churned") == CHURNED


def is_active() -> Column:
    return F.col("is_churned") == ACTIVE


def status() -> Column:
    return F.when(is_churned(), "Churned").when(is_active(), "Active")


def _points_if(sign: Column, points: int) -> Column:
    return F.when(sign, points).otherwise(0)


def watchlist_risk_score() -> Column:
    """Sum the points for the risk indicators that qualify a member for the watchlist. Null values score 0."""
    return (
        _points_if(F.col("last_visit_days_ago") > 30, 2)
        + _points_if(F.col("satisfaction_score") <= 2, 3)
        + _points_if(F.col("nps_score") < 0, 2)
        + _points_if(F.col("payment_failures") > 1, 2)
    )


def risk_score() -> Column:
    """Return a risk score from 0 to 10: the watchlist score plus one point for low visit frequency."""
    return watchlist_risk_score() + _points_if(F.col("avg_monthly_visits") <= 2, 1)


def derived_columns() -> dict[str, Column]:
    tenure = F.col("tenure_months")
    return {
        "is_churned_bool": F.col("is_churned").eqNullSafe(CHURNED),
        "tenure_bucket": F.when(
            tenure.isNotNull(),
            bucket_by_upper_bound(tenure, TENURE_BUCKETS, "24+ months"),
        ),
        "risk_score": risk_score(),
        "risk_tier": bucket_by_lower_bound(risk_score(), RISK_TIERS, LOW_RISK),
        "total_revenue": (F.col("monthly_fee") * tenure).cast("decimal(18,2)"),
        "signup_year": F.year("signup_date"),
        "signup_month": F.month("signup_date"),
        "signup_year_month": dates.year_month("signup_date"),
    }


def enrich(sheet: DataFrame) -> DataFrame:
    """Drop rows with a null or empty member_id and add the derived columns. Duplicate IDs are kept."""
    return sheet.where(F.col("member_id") != "").withColumns(derived_columns())


def join_dimensions(spark: SparkSession, star: str) -> DataFrame:
    """Join the facts to the location, plan and member dimensions. Shared columns come from the earliest table."""
    facts = FACT_SUBSCRIPTIONS.read(spark, star)
    for dim in (DIM_LOCATIONS, DIM_PLANS, DIM_MEMBERS):
        attributes = [name for name in dim.schema.names if name not in facts.columns]
        facts = join_lookup(
            facts, dim.read(spark, star).select(*dim.key, *attributes), dim.key
        )
    return facts


def _read_members_from_star(spark: SparkSession, star: str) -> DataFrame:
    """Reconstruct the member sheet from the star schema.

    Flags other than Yes and No become null, as does the state of a member with no home location.
    """
    has_trainer = F.col("has_personal_trainer")
    stored_status = F.col("status")
    renames = {
        "subscription_key": "member_row",
        "plan_name": "membership_plan",
        "location_name": "home_location",
    }
    restored_cols = {
        "signup_date": dates.date_from_key("signup_date_key"),
        "churn_date": dates.date_from_key("churn_date_key"),
        "is_churned": F.when(stored_status == "Churned", CHURNED).when(
            stored_status == "Active", ACTIVE
        ),
        "has_personal_trainer": F.when(has_trainer, "Yes").when(~has_trainer, "No"),
    }
    sheet = (
        join_dimensions(spark, star)
        .drop("home_location")
        .withColumnsRenamed(renames)
        .withColumns(restored_cols)
    )
    return sheet.select(*StructType.fromDDL(GYM_MEMBERS.columns).names)


def read_enriched_members(spark: SparkSession, data_dir: Source) -> DataFrame:
    """Read enriched members from a directory containing a refreshed model, a star schema or the typed feed.

    A model has no single source sheet to number rows by, so its member_row is a hash of file name and line number.
    """
    if isinstance(data_dir, DataFrame):
        return data_dir
    path = resolve_data_dir(spark, data_dir)
    if MEMBERS.exists(spark, path):
        return MEMBERS.read(spark, path).withColumn(
            "member_row", F.xxhash64("file_name", "line_no")
        )
    is_star_schema = FACT_SUBSCRIPTIONS.exists(spark, path)
    return enrich(
        _read_members_from_star(spark, path)
        if is_star_schema
        else GYM_MEMBERS.read(spark, path)
    )


def member_attributes(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return each member's churn flag, tenure bucket, risk score and tier, revenue to date and signup cohort."""
    return read_enriched_members(spark, data_dir).select(
        "member_row", "member_id", *derived_columns()
    )


def with_calendar_columns(dates_df: DataFrame) -> DataFrame:
    """Derive the gym date dimension from the `date` column. Weeks start on Sunday."""
    day = F.col("date")
    return dates_df.select(
        dates.date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month_num"),
        dates.month_name(day).alias("month_name"),
        dates.sunday_week_of_year(day).alias("week_num"),
        dates.day_name(day).alias("day_of_week"),
        dates.is_weekend(day).alias("is_weekend"),
        dates.year_month(day).alias("year_month"),
        F.format_string("Q%d %d", F.quarter(day), F.year(day)).alias("quarter_label"),
    )


def calendar_with_movements(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return the gym calendar with daily signup and churn counts."""
    members = read_enriched_members(spark, data_dir)
    calendar = with_calendar_columns(days(spark, span))
    calendar = with_daily_count(
        calendar, "full_date", span, members, "signup_date", "signups"
    )
    return with_daily_count(
        calendar, "full_date", span, members.where(is_churned()), "churn_date", "churns"
    )
