"""Delivery performance, order revenue and inventory health reports.

An order is OTIF if it was delivered on time and in full. Undelivered orders count as failures in every delivery rate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan, year_month_of
from tallymart.functions.labels import bucket_by_lower_bound
from tallymart.functions.numeric import (
    to_money,
    to_money_or_zero,
    percent,
    rounded_ratio,
)
from tallymart.operators.grids import fill_grid
from tallymart.operators.stars import roll_up
from tallymart.plans.company.mart import Mart, Source, open_mart
from tallymart.plans.company.schema import (
    CALENDAR_SPAN,
    DIM_PRODUCTS,
    DIM_SUPPLIERS,
    DIM_WAREHOUSES,
)

# Minimum OTIF rate, in percent, for each status color.
OTIF_STATUS_THRESHOLDS = {90: "green", 80: "orange"}


def _flag_to_int(flag: Column | str) -> Column:
    return F.when(F.col(flag) if isinstance(flag, str) else flag, 1).otherwise(0)


def _delivery_totals(mart: Mart, by: list[str]) -> DataFrame:
    """Aggregate orders that have a matching product and supplier. `category` refers to the product category."""
    return roll_up(
        mart.orders(),
        [mart.dimension(DIM_PRODUCTS), mart.dimension(DIM_SUPPLIERS)],
        by,
        total_orders=F.lit(1),
        otif_count=_flag_to_int("is_otif"),
        on_time_count=_flag_to_int("is_on_time"),
        in_full_count=_flag_to_int("is_in_full"),
        revenue="net_revenue",
        profit="gross_profit",
    )


def otif_summary(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return delivery performance, revenue and profit per supplier and product category, lowest OTIF rate first."""
    return (
        _delivery_totals(
            open_mart(spark, data_dir), ["supplier_name", "country", "category"]
        )
        .select(
            "supplier_name",
            F.col("country").alias("supplier_country"),
            F.col("category").alias("product_category"),
            "total_orders",
            "otif_count",
            "on_time_count",
            "in_full_count",
            percent("otif_count", "total_orders", 2).alias("otif_rate_pct"),
            to_money("revenue").alias("total_revenue"),
            to_money("profit").alias("total_gp"),
        )
        .orderBy(
            "otif_rate_pct", "supplier_name", "supplier_country", "product_category"
        )
    )


def otif_by_supplier(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return each supplier's overall OTIF rate and status color. Suppliers with the same name are grouped together."""
    return (
        _delivery_totals(open_mart(spark, data_dir), ["supplier_name"])
        .select("supplier_name", "total_orders", "otif_count")
        .withColumn("otif_rate_pct", percent("otif_count", "total_orders", 1))
        .withColumn(
            "band",
            bucket_by_lower_bound("otif_rate_pct", OTIF_STATUS_THRESHOLDS, "red"),
        )
    )


def supply_chain_kpi(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return a single row of KPIs across all orders: revenue, margin, delivery rates and returns."""
    order_count = F.count("*")
    revenue = to_money(F.sum("net_revenue"))
    profit = to_money(F.sum("gross_profit"))
    orders = open_mart(spark, data_dir).orders()
    return orders.agg(
        order_count.alias("total_orders"),
        revenue.alias("total_revenue"),
        profit.alias("total_gp"),
        percent(profit, revenue, 1).alias("gp_margin_pct"),
        percent(F.count_if("is_otif"), order_count, 2).alias("otif_rate_pct"),
        percent(F.count_if("is_on_time"), order_count, 2).alias("on_time_pct"),
        to_money(F.sum("return_amount")).alias("total_returns"),
        percent(F.sum("return_qty"), F.sum("quantity"), 2).alias("return_rate_pct"),
    )


def _monthly_category_totals(mart: Mart, span: MonthSpan) -> DataFrame:
    orders = mart.orders().where(span.holds("order_date"))
    totals = roll_up(
        orders.withColumns(
            {"year": F.year("order_date"), "month_num": F.month("order_date")}
        ),
        [mart.dimension(DIM_PRODUCTS)],
        ["category", "year", "month_num"],
        revenue="net_revenue",
        profit="gross_profit",
    )
    return totals.select(
        "category",
        "year",
        "month_num",
        year_month_of("year", "month_num").alias("year_month"),
        to_money("revenue").alias("revenue"),
        to_money("profit").alias("gross_profit"),
    )


def revenue_by_category(
    spark: SparkSession, data_dir: Source = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return order revenue, gross profit and margin per product category and month within `span`."""
    monthly_totals = _monthly_category_totals(open_mart(spark, data_dir), span)
    totals_with_margin = monthly_totals.withColumn(
        "gp_pct", percent("gross_profit", "revenue", 1)
    )
    return totals_with_margin.orderBy("year_month", F.asc_nulls_last("category"))


def recent_category_revenue(
    spark: SparkSession,
    data_dir: Source = None,
    months: int = 12,
    span: MonthSpan = CALENDAR_SPAN,
) -> DataFrame:
    """Return revenue per category for the latest months in `span` that have orders, filling gaps with 0."""
    revenue = _monthly_category_totals(open_mart(spark, data_dir), span).select(
        "category", "year_month", "revenue"
    )
    return fill_grid(revenue, "category", "year_month", latest=months).withColumn(
        "revenue", to_money_or_zero("revenue")
    )


def inventory_health(spark: SparkSession, data_dir: Source = None) -> DataFrame:
    """Return the latest inventory value and alerts per product category and warehouse region, most stockouts first."""
    mart = open_mart(spark, data_dir)
    totals = roll_up(
        mart.latest_stock(),
        [mart.dimension(DIM_PRODUCTS), mart.dimension(DIM_WAREHOUSES)],
        ["category", "region"],
        sku_locations=F.lit(1),
        value="inventory_value",
        total_qty="quantity_on_hand",
        stockouts=_flag_to_int("stockout_flag"),
        below_reorder=_flag_to_int("is_below_reorder"),
        days="days_of_supply",
        counts_with_days=_flag_to_int(F.col("days_of_supply").isNotNull()),
    )
    return totals.select(
        "category",
        "region",
        "sku_locations",
        to_money("value").alias("total_inv_value"),
        "total_qty",
        "stockouts",
        "below_reorder",
        rounded_ratio(to_money("days"), "counts_with_days", 1).alias("avg_days_supply"),
        (F.col("stockouts") > 0).alias("has_stockouts"),
        (F.col("below_reorder") > 0).alias("has_below_reorder"),
    ).orderBy(F.desc("stockouts"), F.desc("total_inv_value"), "category", "region")
