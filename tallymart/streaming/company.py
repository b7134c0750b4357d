"""Streaming jobs for the company's sales orders and usage readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import month_index, month_start, year_month
from tallymart.functions.numeric import to_money, percent
from tallymart.operators.frames import explode_records, union_all
from tallymart.operators.key_ranges import filter_by_key_ranges
from tallymart.plans.company import rules
from tallymart.session import run_concurrently
from tallymart.sources.feeds import SAAS_SUBSCRIPTIONS, SAAS_USAGE, SALES_ORDERS
from tallymart.sources.storage import materialize, new_scratch_path, resolve_data_dir
from tallymart.streaming.batches import AVAILABLE_NOW, MicroBatch, Pace, run_stream
from tallymart.streaming.upserts import UpsertTable

ORDERS = UpsertTable(
    "orders",
    f"{SALES_ORDERS.columns}, net_revenue decimal(24,2), is_otif boolean",
    key=("so_key",),
)
SUPPLIER_MONTHS = UpsertTable(
    "supplier_otif",
    """supplier_key bigint, year_month string, total_orders bigint, otif_count bigint, otif_rate_pct double,
    total_revenue decimal(28,2)""",
    key=("supplier_key", "year_month"),
)
USAGE_RISK = UpsertTable(
    "usage_risk",
    """subscription_key bigint, customer_id string, mrr decimal(12,2), year_month string,
    feature_usage_score decimal(5,2), logins_last_30d int, support_tickets int, risk_level string""",
    key=("subscription_key",),
)

AGGREGATION_INPUT_COLUMNS = ("supplier_key", "order_date", "net_revenue", "is_otif")


def _get_orders_to_upsert(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return orders that are new or have a lower arrival_no than the stored version, which is attached as `displaced`."""
    existing_versions_df = existing_df.select(
        "so_key", F.struct("arrival_no", *AGGREGATION_INPUT_COLUMNS).alias("displaced")
    )
    return (
        rules.order_facts(incoming_df)
        .join(existing_versions_df, "so_key", "left")
        .where(
            F.col("displaced").isNull()
            | (F.col("arrival_no") < F.col("displaced.arrival_no"))
        )
        .select(*incoming_df.columns, "net_revenue", "is_otif", "displaced")
    )


def _apply_supplier_month_deltas(
    upserts_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return updated totals for affected supplier months, adding upserted orders and subtracting replaced versions."""
    signed_records = explode_records(
        [
            {"sign": 1, **{name: F.col(name) for name in AGGREGATION_INPUT_COLUMNS}},
            {
                "sign": -1,
                **{
                    name: F.col("displaced")[name] for name in AGGREGATION_INPUT_COLUMNS
                },
            },
        ]
    )
    sign = F.col("sign")
    deltas_df = (
        upserts_df.select(signed_records)
        .where(F.col("order_date").isNotNull())
        .select(
            "supplier_key",
            year_month("order_date").alias("year_month"),
            sign.alias("total_orders"),
            F.when(F.col("is_otif"), sign).otherwise(0).alias("otif_count"),
            to_money(sign * F.col("net_revenue")).alias("total_revenue"),
            F.lit(True).alias("is_changed"),
        )
    )
    return (
        union_all([deltas_df, existing_df])
        .groupBy("supplier_key", "year_month")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_orders", "otif_count", "total_revenue")
            ),
            F.max("is_changed").alias("is_changed"),
        )
        .where("is_changed")
        .withColumn("otif_rate_pct", percent("otif_count", "total_orders", 2))
    )


def _upsert_orders(batch: MicroBatch) -> None:
    upserts_df = materialize(
        _get_orders_to_upsert(batch.rows, ORDERS.read_before(batch, keys=batch.rows)),
        batch.scratch,
    )
    totals_df = _apply_supplier_month_deltas(
        upserts_df, SUPPLIER_MONTHS.read_before(batch)
    )
    run_concurrently(
        batch.spark,
        [
            partial(ORDERS.upsert, upserts_df, batch),
            partial(SUPPLIER_MONTHS.upsert, totals_df, batch),
        ],
    )


def track_otif(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate and store incoming orders, and incrementally update each supplier's monthly OTIF rate and revenue.

    Duplicates can arrive at any time, so deduplication uses the orders table rather than streaming state. The record
    with the lowest arrival_no is kept even if files are read out of order. Returns the monthly supplier totals.
    """
    location = target or new_scratch_path(spark, "order-stream")
    orders_df = SALES_ORDERS.stream(
        spark, resolve_data_dir(spark, data_dir), pace.max_bytes_per_batch
    )
    run_stream(orders_df, SUPPLIER_MONTHS.name, location, pace, _upsert_orders)
    # A supplier month whose orders have all been superseded remains in the table with a count of 0.
    return SUPPLIER_MONTHS.read(spark, location).where(F.col("total_orders") > 0)


def _with_risk_level(readings_df: DataFrame, subscriptions_df: DataFrame) -> DataFrame:
    """Join the current readings to active subscriptions and add the risk level."""
    return (
        readings_df.select("subscription_key", "reading.*")
        .join(subscriptions_df.where(F.col("churn_date").isNull()), "subscription_key")
        .withColumn("year_month", year_month(month_start(-F.col("staleness"))))
        .withColumn("risk_level", rules.usage_risk_level())
    )


def track_usage_risk(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the current usage and risk level of each active subscription, and return the table.

    The current reading has the lowest usage_key in the latest month, regardless of arrival order. It is the only
    streaming state kept per subscription. A subscription's active status is checked when its reading is processed.
    """
    source_dir = resolve_data_dir(spark, data_dir)
    location = target or new_scratch_path(spark, "usage-stream")

    def upsert_batch(batch: MicroBatch) -> None:
        updates_df = batch.computed()
        subscriptions_df = filter_by_key_ranges(
            SAAS_SUBSCRIPTIONS.read(batch.spark, source_dir),
            updates_df,
            "subscription_key",
        )
        USAGE_RISK.upsert(
            _with_risk_level(updates_df, subscriptions_df).hint("rebalance"), batch
        )

    readings_df = SAAS_USAGE.with_defaults(
        SAAS_USAGE.stream(spark, source_dir, pace.max_bytes_per_batch)
    )
    reading = F.struct(
        (-month_index("usage_date")).alias("staleness"),
        "usage_key",
        *rules.USAGE_COLUMNS,
    )
    latest_df = readings_df.groupBy("subscription_key").agg(
        F.min(reading).alias("reading")
    )
    run_stream(latest_df, USAGE_RISK.name, location, pace, upsert_batch)
    return USAGE_RISK.read(spark, location)
