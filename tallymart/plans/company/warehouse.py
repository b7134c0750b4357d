"""Load the company warehouse from its source feeds.

Every load is insert-or-ignore: it creates its table if needed, inserts rows with new keys and never updates
existing rows. Loads are therefore idempotent: a rerun after an interruption or with an overlapping batch inserts
only the missing rows. If `warehouse` is omitted, the load writes to a new directory under spark.checkpoint.dir.
"""

import logging
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallymart.functions.dates import MonthSpan, month_start
from tallymart.functions.numeric import or_zero
from tallymart.operators import constraints
from tallymart.operators.calendar import with_daily_count
from tallymart.operators.dedupe import deduplicate_on_unique_keys, exclude_existing_keys
from tallymart.operators.frames import create_literal_df, union_all
from tallymart.plans.company import rules, schema
from tallymart.plans.company.mart import open_mart
from tallymart.plans.company.rules import DEFAULT_SNAPSHOT_POLICY, SnapshotPolicy
from tallymart.session import run_concurrently
from tallymart.sources import feeds
from tallymart.sources.storage import (
    materialize,
    new_scratch_path,
    resolve_data_dir,
    scratch_folder,
)
from tallymart.sources.tables import PostProcessor, Table

log = logging.getLogger(__name__)

CUSTOMER_KEYS = ("customer_key", "customer_id")
DUPLICATE_BUSINESS_KEY = "repeated_code"

# The date or timestamp column compared with the load cutoff for each large feed.
CUTOFF_COLUMNS = {
    feeds.GL_ENTRIES: "posting_date",
    feeds.SALES_ORDERS: "received_at",
    feeds.INVENTORY_COUNTS: "snapshot_date",
}


def _read_feed(
    spark: SparkSession, data_dir: str | None, feed: feeds.Feed, before: date | None
) -> DataFrame:
    """Read a feed. If `before` is set, keep only rows earlier than the start of that day in UTC."""
    df = feed.read(spark, data_dir)
    cutoff_col = CUTOFF_COLUMNS[feed]
    if before is None:
        return df
    is_timestamp = isinstance(df.schema[cutoff_col].dataType, TimestampType)
    return df.where(
        F.col(cutoff_col)
        < (datetime.combine(before, time.min, UTC) if is_timestamp else before)
    )


def _insert_or_ignore(
    table: Table,
    rows: DataFrame,
    warehouse: str | None,
    source_df: DataFrame | None = None,
    post_process: PostProcessor | None = None,
) -> DataFrame:
    """Insert the rows with new keys and return the full table."""
    location = warehouse or new_scratch_path(rows.sparkSession, "warehouse")
    table.insert_or_ignore(rows, location, source_df, post_process)
    return table.read(rows.sparkSession, location)


def load_calendar(
    spark: SparkSession,
    warehouse: str | None = None,
    span: MonthSpan = schema.CALENDAR_SPAN,
) -> DataFrame:
    """Load dim_date with one row per day in `span`."""
    return _insert_or_ignore(
        schema.DIM_DATE, rules.build_date_dimension(spark, span), warehouse
    )


def _load_master_dimension(
    spark: SparkSession, data_dir: str | None, table: Table, warehouse: str | None
) -> DataFrame:
    """Load one of the seven dimensions in the master data export."""
    return _insert_or_ignore(
        table,
        rules.extract_master_dimension(feeds.MASTER_DATA.read(spark, data_dir), table),
        warehouse,
    )


def load_products(
    spark: SparkSession, data_dir: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load dim_products, including each product's gross margin as a percentage of its price."""
    return _load_master_dimension(spark, data_dir, schema.DIM_PRODUCTS, warehouse)


def load_customers(
    spark: SparkSession, data_dir: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load dim_customers from the subscription feed, keeping both customer_key and customer_id unique.

    Rows are deduplicated in arrival order; subscription_key identifies each customer's source subscription.
    """
    table = schema.DIM_CUSTOMERS
    location = warehouse or new_scratch_path(spark, "warehouse")
    source_df = feeds.SAAS_SUBSCRIPTIONS.read(spark, data_dir)
    if table.exists(spark, location):
        source_df = exclude_existing_keys(
            source_df, table.read(spark, location), CUSTOMER_KEYS
        )
    with scratch_folder(spark) as scratch_dir:
        table.append(
            deduplicate_on_unique_keys(
                source_df, CUSTOMER_KEYS, "subscription_key", scratch_dir
            ),
            location,
        )
    return table.read(spark, location)


def load_subscriptions(
    spark: SparkSession, data_dir: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load fact_subscriptions: one row per subscription, with its lifecycle dates and status."""
    facts = rules.subscription_facts(feeds.SAAS_SUBSCRIPTIONS.read(spark, data_dir))
    return _insert_or_ignore(schema.FACT_SUBSCRIPTIONS, facts, warehouse).drop(
        *schema.CUSTOMER_IDENTITY_COLUMNS
    )


def load_snapshots(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse: str | None = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Load fact_monthly_snapshot: one row per subscription and month, with its churn state, spend and usage.

    Late-arriving usage does not update existing snapshots, so end the policy's span at the last month with
    complete usage data.
    """
    table = schema.FACT_MONTHLY_SNAPSHOT
    subscriptions = feeds.SAAS_SUBSCRIPTIONS.read(spark, data_dir)
    usage = feeds.SAAS_USAGE.read(spark, data_dir)
    snapshot_months = rules.snapshot_months(subscriptions, policy)
    with scratch_folder(spark) as scratch_dir:
        table_exists = warehouse and table.exists(spark, warehouse)
        build_facts = (
            partial(_build_missing_snapshots, folder=scratch_dir)
            if table_exists
            else rules.snapshot_facts
        )
        return _insert_or_ignore(
            table,
            snapshot_months,
            warehouse,
            subscriptions,
            partial(build_facts, usage=usage),
        ).drop("snapshot_year")


def _build_missing_snapshots(
    missing: DataFrame, usage: DataFrame, folder: str
) -> DataFrame:
    """Build fact rows for the missing snapshot months, reading usage only for their overall date range."""
    missing = materialize(missing, folder)
    date_bounds = missing.agg(
        month_start(F.min("month")), F.last_day(month_start(F.max("month")))
    ).first()
    return rules.snapshot_facts(
        missing, usage.where(F.col("usage_date").between(*date_bounds))
    )


def load_ledger(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Load fact_gl_entries: one row per ledger line, partitioned by fiscal period."""
    source_df = _read_feed(spark, data_dir, feeds.GL_ENTRIES, before)
    return _insert_or_ignore(
        schema.FACT_GL_ENTRIES, rules.ledger_facts(source_df), warehouse, source_df
    )


def load_orders(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Load fact_sales_orders: the first version received of each order, with revenue, margin and delivery flags."""
    source_df = _read_feed(spark, data_dir, feeds.SALES_ORDERS, before)
    return _insert_or_ignore(
        schema.FACT_SALES_ORDERS, rules.order_facts(source_df), warehouse, source_df
    ).drop("order_year")


def load_inventory(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Load fact_inventory_snapshot: one row per inventory count, with its value, days of supply and alerts."""
    source_df = _read_feed(spark, data_dir, feeds.INVENTORY_COUNTS, before)
    return _insert_or_ignore(
        schema.FACT_INVENTORY_SNAPSHOT,
        rules.inventory_facts(source_df),
        warehouse,
        source_df,
    )


def load_warehouse(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse: str | None = None,
    reset: bool = False,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
    span: MonthSpan = schema.CALENDAR_SPAN,
    before: date | None = None,
    stored_only: bool = False,
) -> DataFrame:
    """Load all 14 tables, dimensions before facts, and return source, stored and ignored row counts per table.

    `reset` truncates the tables first, and `span` sets the date range of dim_date. If `before` is set, ledger lines
    posted, orders received and inventory counted on or after that date are left for a later run.

    Rows with orphaned foreign keys, missing values or duplicate business keys are still loaded to keep monetary totals
    complete; the violations are reported in the `load_findings` table and a logged warning. ignored_rows counts the
    source rows that this run did not insert. With `stored_only`, only stored row counts are computed and returned,
    which avoids an extra scan of the feeds and tables.
    """
    source_dir = resolve_data_dir(spark, data_dir)
    location = warehouse or new_scratch_path(spark, "warehouse")
    if reset:
        for tables in (schema.FACTS, schema.DIMENSIONS):
            run_concurrently(
                spark,
                (
                    partial(table.replace, table.empty(spark), location)
                    for table in tables
                ),
            )
    counts_before = {} if stored_only else _stored_row_counts(spark, location)

    run_concurrently(
        spark,
        [
            partial(load_customers, spark, source_dir, location),
            partial(load_calendar, spark, location, span),
            *(
                partial(_load_master_dimension, spark, source_dir, table, location)
                for table in schema.MASTER_DIMENSIONS
            ),
        ],
    )
    cutoff_loaders = (
        partial(loader, before=before)
        for loader in (load_ledger, load_orders, load_inventory)
    )
    fact_loaders = (
        partial(load_snapshots, policy=policy),
        load_subscriptions,
        *cutoff_loaders,
    )
    run_concurrently(
        spark, (partial(loader, spark, source_dir, location) for loader in fact_loaders)
    )

    checks = [
        partial(_record_findings, spark, location),
        partial(_stored_row_counts, spark, location),
    ]
    if stored_only:
        _, counts_after = run_concurrently(spark, checks)
        return create_literal_df(
            spark,
            (
                {"table_name": name, "row_count": counts_after[name]}
                for name in sorted(counts_after)
            ),
        )

    _, counts_after, source_counts = run_concurrently(
        spark,
        [*checks, partial(_source_row_counts, spark, source_dir, policy, span, before)],
    )
    load_stats = (
        {
            "table_name": name,
            "offered_rows": source_counts[name],
            "row_count": counts_after[name],
            "ignored_rows": source_counts[name]
            - (counts_after[name] - counts_before.get(name, 0)),
        }
        for name in sorted(counts_after)
    )
    return create_literal_df(spark, load_stats)


def validate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the stored rows that violate a declared constraint, per table, column and violation type.

    A business key that appears under multiple surrogate keys counts as one violation.
    """
    table_dfs = {table.name: table.read(spark, warehouse) for table in schema.TABLES}
    foreign_keys = [
        foreign_key for table in schema.FACTS for foreign_key in table.links
    ]
    orphan_findings = constraints.orphan_counts(table_dfs, foreign_keys).withColumns(
        {"finding": F.lit("unknown_reference"), "row_count": F.col("orphan_rows")}
    )
    null_findings = union_all(
        constraints.null_counts(
            table.name, table.incomplete(table_dfs[table.name]), table.required
        )
        for table in schema.TABLES
    ).withColumns({"finding": F.lit("missing_value"), "row_count": F.col("null_rows")})
    duplicate_findings = union_all(
        constraints.count_duplicate_values(
            table.name, table_dfs[table.name], business_key
        )
        for table, business_key in schema.BUSINESS_KEYS.items()
    ).withColumns(
        {
            "finding": F.lit(DUPLICATE_BUSINESS_KEY),
            "row_count": F.col("repeated_values"),
        }
    )
    return schema.LOAD_FINDINGS.conform(
        union_all([orphan_findings, null_findings, duplicate_findings])
    ).where(F.col("row_count") > 0)


def load_findings(
    spark: SparkSession, data_dir: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load the warehouse and return its findings: orphaned foreign keys, missing values and duplicate business keys."""
    location = warehouse or new_scratch_path(spark, "warehouse")
    load_warehouse(spark, data_dir, location)
    return schema.LOAD_FINDINGS.read(spark, location)


def calendar_with_orders(
    spark: SparkSession,
    data_dir: str | None = None,
    span: MonthSpan = schema.CALENDAR_SPAN,
) -> DataFrame:
    """Return the company's fiscal calendar with the number of orders placed each day."""
    orders = open_mart(spark, data_dir).orders()
    return with_daily_count(
        rules.build_date_dimension(spark, span),
        "full_date",
        span,
        orders,
        "order_date",
        "order_count",
    )


def _record_findings(spark: SparkSession, warehouse: str) -> None:
    schema.LOAD_FINDINGS.replace(validate(spark, warehouse), warehouse)
    if finding_count := schema.LOAD_FINDINGS.read(spark, warehouse).count():
        log.warning(
            "%d warehouse constraints are broken; see %s",
            finding_count,
            schema.LOAD_FINDINGS.path(warehouse),
        )


def _source_row_counts(
    spark: SparkSession,
    data_dir: str,
    policy: SnapshotPolicy,
    span: MonthSpan,
    before: date | None,
) -> dict[str, int]:
    """Return the source row count for each target table."""
    master_data = feeds.MASTER_DATA.read(spark, data_dir)
    subscriptions = feeds.SAAS_SUBSCRIPTIONS.read(spark, data_dir)
    source_dfs = {
        schema.DIM_DATE: rules.build_date_dimension(spark, span),
        schema.DIM_CUSTOMERS: subscriptions,
        **{
            table: rules.extract_master_dimension(master_data, table)
            for table in schema.MASTER_DIMENSIONS
        },
        schema.FACT_SUBSCRIPTIONS: subscriptions,
        schema.FACT_GL_ENTRIES: _read_feed(spark, data_dir, feeds.GL_ENTRIES, before),
        schema.FACT_SALES_ORDERS: _read_feed(
            spark, data_dir, feeds.SALES_ORDERS, before
        ),
        schema.FACT_INVENTORY_SNAPSHOT: _read_feed(
            spark, data_dir, feeds.INVENTORY_COUNTS, before
        ),
    }
    snapshot_count_df = rules.snapshot_spans(subscriptions, policy).agg(
        F.lit(schema.FACT_MONTHLY_SNAPSHOT.name).alias("table_name"),
        or_zero(F.sum(F.col("last_month") - F.col("first_month") + 1)).alias(
            "row_count"
        ),
    )
    counts_df = constraints.row_counts(
        {table.name: df for table, df in source_dfs.items()}
    )
    return dict(counts_df.unionByName(snapshot_count_df).collect())


def _stored_row_counts(spark: SparkSession, warehouse: str) -> dict[str, int]:
    """Return the row count of each existing table."""
    table_dfs = {
        table.name: table.read(spark, warehouse)
        for table in schema.TABLES
        if table.exists(spark, warehouse)
    }
    return dict(constraints.row_counts(table_dfs).collect()) if table_dfs else {}
