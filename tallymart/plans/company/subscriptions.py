"""Churn, retention and recurring revenue reports for the subscription business.

The reports are defined on monthly snapshots but never materialize them. Each subscription's snapshots cover
a contiguous span of months, so the reports aggregate the spans instead. This shuffles at most one row per
subscription rather than 24.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import month_index, month_name, month_start, year_month
from tallymart.functions.numeric import (
    to_money,
    to_money_or_zero,
    or_zero,
    percent,
    rounded_mean,
    sum_if,
)
from tallymart.operators.grids import fill_grid
from tallymart.operators.joins import join_null_safe, join_lookup
from tallymart.operators.spans import count_distinct_per_month, explode_months
from tallymart.plans.company import rules
from tallymart.plans.company.mart import Mart, Source, open_mart
from tallymart.plans.company.rules import DEFAULT_SNAPSHOT_POLICY, SnapshotPolicy
from tallymart.plans.company.schema import DIM_PLANS, DIM_SEGMENTS
from tallymart.sources.feeds import SAAS_USAGE
from tallymart.sources.tables import Table

RETENTION_MONTHS = 12
# 2^14 registers give a standard error of 0.8%.
SKETCH_SIZE_LOG2 = 14


def _join_dimension_attributes(
    rows: DataFrame, mart: Mart, table: Table, *attributes: str
) -> DataFrame:
    """Add the given plan or segment attributes to subscriptions, dropping rows with no matching dimension key."""
    dimension = mart.dimension(table)
    return join_lookup(
        rows,
        dimension.rows.select(dimension.key, *attributes),
        [dimension.key],
        "inner",
    )


def _snapshot_spans_with_tier(mart: Mart, policy: SnapshotPolicy) -> DataFrame:
    return _join_dimension_attributes(
        rules.snapshot_spans(mart.subscriptions(), policy), mart, DIM_PLANS, "tier"
    )


def _churn_per_month(spans: DataFrame, by: str, policy: SnapshotPolicy) -> DataFrame:
    customer_counts = count_distinct_per_month(
        spans, [by], "customer_key", policy.span.first_index, "total_customers"
    )
    monthly_totals = (
        spans.groupBy(by, "first_month", "last_month", "churn_month")
        .agg(F.count("*").alias("subscriptions"), F.sum("mrr").alias("mrr"))
        .withColumn("month", explode_months())
        .groupBy(by, "month")
        .agg(
            or_zero(sum_if(rules.is_churned_in_month(), "subscriptions")).alias(
                "churned_customers"
            ),
            to_money(F.sum("mrr")).alias("total_mrr"),
        )
    )
    return join_null_safe(
        monthly_totals, customer_counts, [by, "month"], "inner"
    ).withColumns(
        {
            "year_month": year_month(month_start("month")),
            "churn_rate_pct": percent("churned_customers", "total_customers", 2),
        }
    )


def monthly_churn_rate(
    spark: SparkSession,
    data_dir: Source = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return customer counts, churn and MRR per month and plan tier.

    Churn is treated as a state, not an event: a churned subscription is still counted in later snapshots, and its
    fee stays in total_mrr. The rate divides churned subscriptions by distinct customers, so it can exceed 100%.
    """
    month_start_date = month_start("month")
    return (
        _churn_per_month(
            _snapshot_spans_with_tier(open_mart(spark, data_dir), policy),
            "tier",
            policy,
        )
        .select(
            F.year(month_start_date).alias("year"),
            F.month(month_start_date).alias("month_num"),
            month_name(month_start_date).alias("month_name"),
            "year_month",
            "tier",
            "total_customers",
            "churned_customers",
            "churn_rate_pct",
            "total_mrr",
        )
        .orderBy("year_month", F.asc_nulls_last("tier"))
    )


def churn_rate_grid(
    spark: SparkSession,
    data_dir: Source = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return the churn rate for every combination of tier and month, along with the overall rate across tiers.

    A tier's rate is null in months with no subscriptions, so charts show a gap.
    """
    tier_and_overall = F.explode(F.array(F.struct("tier"), F.lit(None)))
    spans = _snapshot_spans_with_tier(open_mart(spark, data_dir), policy).withColumn(
        "series", tier_and_overall
    )
    rates = _churn_per_month(spans, "series", policy).select(
        "year_month", "series", "churn_rate_pct"
    )
    is_overall = F.col("series").isNull()
    overall_rate = F.max(F.when(is_overall, F.col("churn_rate_pct"))).over(
        Window.partitionBy("year_month")
    )
    return (
        fill_grid(rates, "series", "year_month")
        .withColumn("all_tiers_pct", overall_rate)
        .where(~is_overall)
        .select("year_month", "series.tier", "churn_rate_pct", "all_tiers_pct")
    )


def _retention(mart: Mart, policy: SnapshotPolicy) -> DataFrame:
    """Compute retention per signup cohort and month offset.

    All subscriptions in a cohort start in the same month, so a customer is active through their maximum offset.
    """
    spans = rules.active_spans(mart.subscriptions(), policy).where(
        F.col("first_month") == F.col("signup_month")
    )
    max_offset = F.least(
        F.max("last_month") - F.col("signup_month"), F.lit(RETENTION_MONTHS)
    )
    return (
        spans.groupBy("signup_month", "customer_key")
        .agg(max_offset.alias("furthest"))
        .groupBy("signup_month", "furthest")
        .count()
        .withColumn("months_since_start", F.explode(F.sequence(F.lit(0), "furthest")))
        .groupBy(
            year_month(month_start("signup_month")).alias("cohort_label"),
            "months_since_start",
        )
        .agg(F.sum("count").alias("active_customers"))
        .withColumn(
            "cohort_total",
            F.max("active_customers").over(Window.partitionBy("cohort_label")),
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_total", 1))
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: Source = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return the percentage of customers in each monthly cohort still active 0 to 12 months after signup."""
    return _retention(open_mart(spark, data_dir), policy).orderBy(
        "cohort_label", "months_since_start"
    )


def retention_curve(
    spark: SparkSession,
    data_dir: Source = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return the unweighted mean of the cohorts' rounded retention percentages for each month offset."""
    retention_pct_sum = F.sum(F.col("retention_pct").cast("decimal(4,1)")).cast(
        "double"
    )
    return (
        _retention(open_mart(spark, data_dir), policy)
        .groupBy("months_since_start")
        .agg(
            F.count("*").alias("cohorts"),
            (retention_pct_sum / F.count("*")).alias("avg_retention_pct"),
        )
        .orderBy("months_since_start")
    )


def cohort_heatmap(
    spark: SparkSession,
    data_dir: Source = None,
    cohorts: int = 12,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return retention for the latest cohorts, newest first, pivoted by month offset into columns m0 to m12."""
    offset = F.col("months_since_start")
    pivot_cols = (
        F.max(F.when(offset == n, F.col("retention_pct"))).alias(f"m{n}")
        for n in range(RETENTION_MONTHS + 1)
    )
    heatmap = (
        _retention(open_mart(spark, data_dir), policy)
        .groupBy("cohort_label")
        .agg(*pivot_cols)
    )
    return heatmap.orderBy(F.desc("cohort_label")).limit(cohorts)


def _latest_active_month(mart: Mart, policy: SnapshotPolicy) -> date | None:
    """Return the first day of the latest month with an active snapshot."""
    return (
        rules.active_spans(mart.subscriptions(), policy)
        .agg(month_start(F.max("last_month")))
        .first()[0]
    )


def _filter_active_in_month(
    subscriptions: DataFrame, latest_month: date | None, policy: SnapshotPolicy
) -> DataFrame:
    ends_in_latest_month = F.col("last_month") == month_index(
        F.lit(latest_month).cast("date")
    )
    return rules.active_spans(subscriptions, policy).where(ends_in_latest_month)


def mrr_summary(
    spark: SparkSession,
    data_dir: Source = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return a single row of KPIs for subscriptions active in the latest snapshot."""
    mart = open_mart(spark, data_dir)
    month = _latest_active_month(mart, policy)
    active_df = _filter_active_in_month(mart.subscriptions(), month, policy).join(
        mart.readings_in(month), "subscription_key", "left"
    )
    return active_df.agg(
        F.count_distinct("customer_key").alias("active_customers"),
        to_money(F.sum("mrr")).alias("total_mrr"),
        to_money(F.sum("mrr") * 12).alias("total_arr"),
        rounded_mean("feature_usage_score", 1).alias("avg_engagement"),
        rounded_mean(F.col("last_month") - F.col("signup_month"), 1).alias(
            "avg_tenure_months"
        ),
    )


def at_risk_customers(
    spark: SparkSession,
    data_dir: Source = None,
    top: int = 20,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return the active subscriptions with the lowest usage in the latest snapshot, breaking ties by highest MRR."""
    mart = open_mart(spark, data_dir)
    month = _latest_active_month(mart, policy)
    active_df = _filter_active_in_month(mart.subscriptions(), month, policy)
    active_df = _join_dimension_attributes(active_df, mart, DIM_PLANS, "plan_name")
    active_df = _join_dimension_attributes(
        active_df, mart, DIM_SEGMENTS, "segment_name"
    )
    return (
        SAAS_USAGE.with_defaults(
            active_df.join(mart.readings_in(month), "subscription_key", "left")
        )
        .orderBy(
            F.asc_nulls_last("feature_usage_score"), F.desc("mrr"), "subscription_key"
        )
        .limit(top)
        .select(
            "subscription_key",
            "customer_id",
            "full_name",
            "plan_name",
            "segment_name",
            "country",
            "mrr",
            F.round("feature_usage_score", 1).cast("double").alias("usage_score"),
            "logins_last_30d",
            "support_tickets",
            rules.usage_risk_level().alias("risk_level"),
        )
    )


def _latest_by_segment(
    mart: Mart, policy: SnapshotPolicy, *agg_exprs: Column
) -> DataFrame:
    active_df = _filter_active_in_month(
        mart.subscriptions(), _latest_active_month(mart, policy), policy
    )
    active_df = _join_dimension_attributes(active_df, mart, DIM_PLANS, "tier")
    active_df = _join_dimension_attributes(
        active_df, mart, DIM_SEGMENTS, "segment_name"
    )
    return active_df.groupBy("segment_name", "tier").agg(
        *agg_exprs, to_money(F.sum("mrr")).alias("total_mrr")
    )


def mrr_by_segment(
    spark: SparkSession,
    data_dir: Source = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return customer counts and MRR per segment name and plan tier in the latest snapshot, highest MRR first."""
    customer_count = F.count_distinct("customer_key").alias("customers")
    totals = _latest_by_segment(open_mart(spark, data_dir), policy, customer_count)
    return totals.orderBy(F.desc("total_mrr"), "segment_name", "tier")


def mrr_segment_grid(
    spark: SparkSession,
    data_dir: Source = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return the latest MRR for every combination of segment and tier, zero-filled for use in a stacked chart."""
    grid = fill_grid(
        _latest_by_segment(open_mart(spark, data_dir), policy), "segment_name", "tier"
    )
    return grid.withColumn("total_mrr", to_money_or_zero("total_mrr"))


def churn_by_reason(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return the number of churned subscriptions and the MRR lost per churn reason.

    A null reason is reported as 'Unknown'; reason_missing distinguishes it from a literal 'Unknown' response.
    """
    churned_df = (
        open_mart(spark, data_dir)
        .subscriptions()
        .where(F.col("churn_date").isNotNull())
    )
    return (
        churned_df.groupBy("churn_reason")
        .agg(
            F.count("*").alias("churned_count"),
            to_money(F.sum("mrr")).alias("mrr_lost"),
        )
        .select(
            F.coalesce("churn_reason", F.lit("Unknown")).alias("churn_reason"),
            F.col("churn_reason").isNull().alias("reason_missing"),
            "churned_count",
            "mrr_lost",
            percent("churned_count", churned_df.agg(F.count("*")).scalar(), 2).alias(
                "pct_of_total"
            ),
        )
        .orderBy(F.desc("churned_count"), "churn_reason", "reason_missing")
    )


def approximate_reach(
    spark: SparkSession,
    data_dir: Source = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return active snapshot counts and approximate distinct customers per tier, by month, by year and overall.

    Subscriptions with the same tier and active span share one HyperLogLog sketch, and each period merges the
    sketches whose spans overlap it. Customer keys are never shuffled.
    """
    mart = open_mart(spark, data_dir)
    spans = _join_dimension_attributes(
        rules.active_spans(mart.subscriptions(), policy), mart, DIM_PLANS, "tier"
    )
    sketches = spans.groupBy("tier", "first_month", "last_month").agg(
        F.count("*").alias("subscriptions"),
        F.hll_sketch_agg("customer_key", SKETCH_SIZE_LOG2).alias("customers"),
    )
    merge_exprs = (
        F.sum("subscriptions").alias("subscriptions"),
        F.hll_union_agg("customers").alias("customers"),
    )
    month_start_date = month_start("month")
    return (
        sketches.withColumn("month", explode_months())
        .groupBy("tier", "month")
        .agg(*merge_exprs)
        .withColumn(
            "period",
            F.explode(
                F.array(
                    year_month(month_start_date),
                    F.year(month_start_date).cast("string"),
                    F.lit("All"),
                )
            ),
        )
        .groupBy("period", "tier")
        .agg(*merge_exprs)
        .select(
            "period",
            "tier",
            F.col("subscriptions").alias("active_snapshots"),
            F.hll_sketch_estimate("customers").alias("approx_customers"),
        )
    )
