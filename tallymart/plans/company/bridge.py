"""Monthly recurring revenue (MRR) bridge: month-over-month changes by customer movement type."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import month_index, month_start, year_month
from tallymart.functions.numeric import to_money, to_money_or_zero, sum_if
from tallymart.operators.frames import explode_records, union_all
from tallymart.plans.company.mart import Source, open_mart

CUSTOMER_MOVEMENTS = ("new", "returned", "lost")
REVENUE_MOVEMENTS = ("new", "returned", "expansion", "contraction", "lost")


def mrr_bridge(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return monthly opening and closing customer counts and MRR, with the five movements that reconcile them.

    A subscription is active from its signup month through the month before it churns, and a customer is active while
    they have any active subscription. A change in customer status is classified as new, returned or lost; other MRR
    changes are expansion or contraction. Unlike the snapshot reports, this covers every subscription and month, and
    customer_churn_pct counts only customers lost in that month.
    """
    subscriptions = (
        open_mart(spark, data_dir)
        .subscriptions()
        .withColumns(
            {"start": month_index("signup_date"), "end": month_index("churn_date")}
        )
    )
    month_range = subscriptions.agg(
        F.sequence(F.min("start"), F.max(F.greatest("start", "end"))).alias("months")
    )
    movement = F.col("movement")
    monthly_movements = (
        union_all(
            [
                _customer_movements(subscriptions),
                month_range.select(F.explode("months").alias("month")),
            ]
        )
        .groupBy("month")
        .agg(
            *(
                F.count_if(movement == name).alias(f"{name}_customers")
                for name in CUSTOMER_MOVEMENTS
            ),
            *(
                to_money_or_zero(sum_if(movement == name, "change")).alias(
                    f"{name}_mrr"
                )
                for name in REVENUE_MOVEMENTS
            ),
            to_money_or_zero(F.sum("change")).alias("change"),
        )
    )
    net_customer_change = (
        F.col("new_customers") + F.col("returned_customers") - F.col("lost_customers")
    )
    # An unpartitioned window is safe here because there is only one row per month.
    closing_customers, closing_mrr = (
        F.sum(delta).over(Window.orderBy("month"))
        for delta in (net_customer_change, "change")
    )
    return monthly_movements.select(
        year_month(month_start("month")).alias("year_month"),
        (closing_customers - net_customer_change).alias("opening_customers"),
        *(f"{name}_customers" for name in CUSTOMER_MOVEMENTS),
        closing_customers.alias("closing_customers"),
        to_money(to_money(closing_mrr) - F.col("change")).alias("opening_mrr"),
        *(f"{name}_mrr" for name in REVENUE_MOVEMENTS),
        to_money(closing_mrr).alias("closing_mrr"),
    ).withColumn(
        "customer_churn_pct",
        F.try_divide(F.col("lost_customers") * 100, "opening_customers"),
    )


def _customer_movements(subscriptions: DataFrame) -> DataFrame:
    """Return the MRR `change` and `movement` type for each customer and month where a subscription starts or ends.

    Start and end events are aggregated before the shuffle, so a reseller with many subscriptions has at most one
    row per month.
    """
    start = F.col("start")
    end = F.col("end")
    mrr = F.col("mrr")
    events = explode_records(
        [
            {"month": start, "step": 1, "change": mrr},
            {"month": end, "step": -1, "change": -mrr},
        ]
    )
    changes = (
        subscriptions.where(end.isNull() | (end > start))
        .select("customer_key", events)
        .where(F.col("month").isNotNull())
        .groupBy("customer_key", "month")
        .agg(F.sum("step").alias("step"), F.sum("change").alias("change"))
    )
    return changes.select("month", "change", _classify_movement().alias("movement"))


def _classify_movement() -> Column:
    customer_window = Window.partitionBy("customer_key").orderBy("month")
    active_count = F.sum("step").over(customer_window)
    mrr_change = F.col("change")
    return (
        F.when(F.row_number().over(customer_window) == 1, "new")
        .when(active_count == F.col("step"), "returned")
        .when(active_count == 0, "lost")
        .when(mrr_change > 0, "expansion")
        .when(mrr_change < 0, "contraction")
    )
