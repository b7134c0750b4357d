"""Gym churn reports. Averages ignore nulls, and rates use all members in the group as the denominator."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import month_name, year_month
from tallymart.functions.labels import bucket_by_upper_bound
from tallymart.functions.numeric import (
    to_money,
    to_money_or_zero,
    percent,
    rounded_mean,
    sum_if,
)
from tallymart.operators.frames import explode_records
from tallymart.plans.gym.members import (
    Source,
    watchlist_risk_score,
    is_active,
    is_churned,
    read_enriched_members,
    status,
)

# Bands are keyed by their inclusive upper bound on monthly visits.
VISIT_BANDS = {4: "1–4 visits", 8: "5–8 visits", 12: "9–12 visits"}
TENURE_MILESTONES = (0, 3, 6, 12, 18, 24)


def _member_counts() -> list[Column]:
    return [
        F.count("*").alias("total_members"),
        F.count_if(is_churned()).alias("churned"),
    ]


def _churn_rate() -> Column:
    return percent(F.count_if(is_churned()), F.count("*"), 1).alias("churn_rate_pct")


def _active_mrr() -> Column:
    return to_money_or_zero(sum_if(is_active(), "monthly_fee"))


def _avg_satisfaction() -> Column:
    return rounded_mean("satisfaction_score", 2).alias("avg_satisfaction")


def churn_kpis(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return a single row of KPIs: member counts, churn, recurring revenue, tenure and satisfaction."""
    return read_enriched_members(spark, data_dir).agg(
        F.count("*").alias("total_members"),
        F.count_if(is_active()).alias("active_members"),
        F.count_if(is_churned()).alias("churned_members"),
        _churn_rate(),
        _active_mrr().alias("monthly_recurring_revenue"),
        rounded_mean("tenure_months", 1).alias("avg_tenure_months"),
        rounded_mean("satisfaction_score", 2).alias("avg_satisfaction_score"),
        rounded_mean("nps_score", 1).alias("avg_nps_score"),
    )


def churn_trend(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return daily churn as a percentage of cumulative signups.

    Signups and churns are aggregated by day in one pass. A running sum then avoids a range join between churns
    and signups.
    """
    events = explode_records(
        [
            {"day": F.col("signup_date"), "is_signup": True},
            {"day": F.when(is_churned(), F.col("churn_date")), "is_signup": False},
        ]
    )
    daily_counts = (
        read_enriched_members(spark, data_dir)
        .select(events)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if("is_signup").alias("signups"),
            F.count_if(~F.col("is_signup")).alias("churned_count"),
        )
    )
    # The unpartitioned window is safe because its input has only one row per day.
    return (
        daily_counts.withColumn(
            "signed_up", F.sum("signups").over(Window.orderBy("day"))
        )
        .where(F.col("churned_count") > 0)
        .select(
            F.col("day").alias("churn_date"),
            year_month("day").alias("period"),
            F.year("day").alias("year"),
            F.month("day").alias("month_num"),
            month_name("day").alias("month_name"),
            "churned_count",
            "signed_up",
            percent("churned_count", "signed_up", 2).alias("churn_rate_pct"),
        )
        .orderBy("churn_date")
    )


def churn_by_plan(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Aggregate churn, revenue, tenure and satisfaction by plan, fee and service type, highest churn rate first."""
    return (
        read_enriched_members(spark, data_dir)
        .where(F.col("membership_plan").isNotNull())
        .groupBy(
            F.col("membership_plan").alias("plan_name"), "monthly_fee", "service_type"
        )
        .agg(
            *_member_counts(),
            F.count_if(is_active()).alias("active"),
            _churn_rate(),
            _active_mrr().alias("active_mrr"),
            rounded_mean("tenure_months", 1).alias("avg_tenure_months"),
            _avg_satisfaction(),
        )
        .orderBy(F.desc("churn_rate_pct"))
    )


def churn_by_location(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Aggregate churn, visits, satisfaction and revenue by club, highest churn rate first."""
    return (
        read_enriched_members(spark, data_dir)
        .where(F.col("home_location").isNotNull())
        .groupBy(F.col("home_location").alias("location_name"), "state")
        .agg(
            *_member_counts(),
            _churn_rate(),
            rounded_mean("avg_monthly_visits", 1).alias("avg_monthly_visits"),
            _avg_satisfaction(),
            _active_mrr().alias("location_mrr"),
        )
        .orderBy(F.desc("churn_rate_pct"))
    )


def churn_reasons(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Aggregate churn and lost MRR by reason. The percentage denominator includes churns with a null reason."""
    churned = read_enriched_members(spark, data_dir).where(is_churned())
    metrics = {
        "avg_tenure_at_churn": rounded_mean("tenure_months", 1),
        "avg_satisfaction": rounded_mean("satisfaction_score", 2),
        "avg_fee": rounded_mean("monthly_fee", 2),
        "revenue_lost_monthly": to_money(F.sum("monthly_fee")),
    }
    pct_of_total = percent("churned_count", churned.agg(F.count("*")).scalar(), 1)
    return (
        churned.where(F.col("churn_reason").isNotNull())
        .groupBy("churn_reason")
        .agg(
            F.count("*").alias("churned_count"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(
            "churn_reason",
            "churned_count",
            pct_of_total.alias("pct_of_total_churn"),
            *metrics,
        )
        .orderBy(F.desc("churned_count"))
    )


def engagement_bands(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Aggregate churn and satisfaction by visit frequency band. Null visit counts fall in the highest band."""
    visits = F.col("avg_monthly_visits")
    band = F.when(visits == 0, "0 visits").otherwise(
        bucket_by_upper_bound(visits, VISIT_BANDS, "13+ visits")
    )
    return (
        read_enriched_members(spark, data_dir)
        .groupBy(band.alias("visit_frequency_band"))
        .agg(*_member_counts(), _churn_rate(), _avg_satisfaction())
        .orderBy(F.desc("churn_rate_pct"))
    )


def churn_drivers(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return the unrounded churn rate by tenure bucket and by satisfaction score. Members count once per driver."""
    bands = {
        "tenure": F.col("tenure_bucket"),
        "satisfaction": F.col("satisfaction_score").cast("string"),
    }
    return (
        read_enriched_members(spark, data_dir)
        .select(
            "is_churned",
            explode_records(
                {"driver": name, "band": band} for name, band in bands.items()
            ),
        )
        .groupBy("driver", "band")
        .agg(*_member_counts())
        .withColumn("churn_rate_pct", F.col("churned") * 100 / F.col("total_members"))
    )


def at_risk_watchlist(
    spark: SparkSession, data_dir: Source = None, top: int = 200
) -> DataFrame:
    """Return the `top` active members with a watchlist risk indicator, ordered by descending risk score, then fee."""
    return (
        read_enriched_members(spark, data_dir)
        .where(
            is_active()
            & F.col("membership_plan").isNotNull()
            & (watchlist_risk_score() > 0)
        )
        .select(
            "member_row",
            "member_id",
            "full_name",
            "home_location",
            F.col("membership_plan").alias("plan_name"),
            "monthly_fee",
            "tenure_months",
            "avg_monthly_visits",
            "last_visit_days_ago",
            "satisfaction_score",
            "nps_score",
            "payment_failures",
            "risk_score",
        )
        .orderBy(F.desc("risk_score"), F.desc_nulls_last("monthly_fee"), "member_row")
        .limit(top)
    )


def revenue_impact(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Aggregate churned members, their lost MRR and their lifetime revenue by churn month."""
    return (
        read_enriched_members(spark, data_dir)
        .where(is_churned() & F.col("churn_date").isNotNull())
        .withColumns({"year": F.year("churn_date"), "month": F.month("churn_date")})
        .groupBy("year", "month")
        .agg(
            month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
            F.count("*").alias("members_churned"),
            to_money(F.sum("monthly_fee")).alias("mrr_lost"),
            to_money(F.sum("total_revenue")).alias("ltv_lost"),
            rounded_mean("tenure_months", 1).alias("avg_tenure_lost"),
        )
        .orderBy("year", "month")
    )


def _aggregate_cohorts(members: DataFrame) -> DataFrame:
    """Return one row per signup month, with the cohort size and a retained_<n> count per tenure milestone."""
    tenure = F.col("tenure_months")
    retained_counts = (
        F.count_if(is_active() | (tenure >= n)).alias(f"retained_{n}")
        for n in TENURE_MILESTONES
    )
    return (
        members.where(F.col("signup_date").isNotNull())
        .groupBy(F.trunc("signup_date", "month").alias("start"))
        .agg(F.count("*").alias("members_in_cohort"), *retained_counts)
        .withColumn("signup_cohort", year_month("start"))
    )


def cohort_retention(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return retention by signup cohort and tenure milestone. Active members count as retained at every milestone."""
    milestones = explode_records(
        {
            "tenure_band": f"{n} mo",
            "min_months": n,
            "members_in_cohort": F.col("members_in_cohort"),
            "retained": F.col(f"retained_{n}"),
        }
        for n in TENURE_MILESTONES
    )
    return (
        _aggregate_cohorts(read_enriched_members(spark, data_dir))
        .select("signup_cohort", milestones)
        .withColumn("retention_pct", percent("retained", "members_in_cohort", 1))
        .orderBy("signup_cohort", "min_months")
    )


def cohort_heatmap(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return `cohort_retention` in wide format: one row per signup month and one percentage column per milestone."""
    retention_cols = (
        percent(f"retained_{n}", "members_in_cohort", 1).alias(f"m{n}")
        for n in TENURE_MILESTONES
    )
    cohorts = _aggregate_cohorts(read_enriched_members(spark, data_dir))
    return cohorts.select(
        "signup_cohort", "members_in_cohort", *retention_cols
    ).orderBy("signup_cohort")


def demographics(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Aggregate churn, visits and NPS by age group and gender."""
    return (
        read_enriched_members(spark, data_dir)
        .groupBy("age_group", "gender")
        .agg(
            *_member_counts(),
            _churn_rate(),
            rounded_mean("avg_monthly_visits", 1).alias("avg_visits"),
            rounded_mean("nps_score", 1).alias("avg_nps"),
        )
        .orderBy(F.asc_nulls_last("age_group"), F.asc_nulls_last("gender"))
    )


def member_profile(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Compare visit, satisfaction and payment averages for active and churned members in each risk tier."""
    avg_cols = {
        "avg_tenure_months": "tenure_months",
        "avg_visits": "avg_monthly_visits",
        "avg_days_since_visit": "last_visit_days_ago",
        "avg_satisfaction": "satisfaction_score",
        "avg_payment_failures": "payment_failures",
        "avg_fee": "monthly_fee",
    }
    return (
        read_enriched_members(spark, data_dir)
        .where(is_active() | is_churned())
        .groupBy(status().alias("status"), "risk_tier")
        .agg(
            F.count("*").alias("members"),
            *(rounded_mean(column, 2).alias(name) for name, column in avg_cols.items()),
        )
        .withColumn(
            "pct_of_status",
            percent("members", F.sum("members").over(Window.partitionBy("status")), 1),
        )
    )


def mrr_trend(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return new, lost and closing MRR for each plan and month with a signup or churn event.

    A member's dates are valid if they have a signup date and, if churned, a churn date on or after it. Fees for
    members with missing or invalid dates go into an opening balance row with a null month, as new MRR and, if churned,
    also as lost MRR. This ensures each plan's final closing MRR equals the total fees of its active members.
    """
    fee = F.col("monthly_fee")
    signup = F.col("signup_date")
    churn = F.col("churn_date")
    has_valid_dates = signup.isNotNull() & (is_active() | (churn >= signup))
    events = explode_records(
        {"day": F.when(has_valid_dates, day), "is_won": day is signup}
        for day in (signup, churn)
    )
    mrr_by_month = (
        read_enriched_members(spark, data_dir)
        .select("membership_plan", "is_churned", fee, events)
        .where(is_churned() | (is_active() & F.col("is_won")))
        .groupBy("membership_plan", F.trunc("day", "month").alias("start"))
        .agg(
            to_money_or_zero(sum_if(F.col("is_won"), fee)).alias("mrr_won"),
            to_money_or_zero(sum_if(~F.col("is_won"), fee)).alias("mrr_lost"),
        )
    )
    balance = F.sum(F.col("mrr_won") - F.col("mrr_lost")).over(
        Window.partitionBy("membership_plan").orderBy("start")
    )
    return mrr_by_month.select(
        "membership_plan",
        year_month("start").alias("year_month"),
        "mrr_won",
        "mrr_lost",
        to_money(balance).alias("closing_mrr"),
    )
