"""Recurring company refresh: incrementally load the warehouse, validate it and publish the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan
from tallymart.operators.frames import create_literal_df, union_all
from tallymart.plans.company.dashboard import publish_dashboard
from tallymart.plans.company.rules import DEFAULT_SNAPSHOT_POLICY, SnapshotPolicy
from tallymart.plans.company.schema import BUSINESS_KEYS, CALENDAR_SPAN, LOAD_FINDINGS
from tallymart.plans.company.warehouse import DUPLICATE_BUSINESS_KEY, load_warehouse
from tallymart.sources.storage import child, new_scratch_path

HISTORY_END = date(2026, 1, 1)


def refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    output: str,
    before: date | None = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
    span: MonthSpan = CALENDAR_SPAN,
) -> DataFrame:
    """Load new feed rows into a persistent warehouse and republish the dashboard document from its stored tables.

    Returns a post-run summary keyed by `kind` and `item`: row counts per table, duplicate business key counts per
    dimension, and the record count and control total per section. All findings are in the warehouse's `load_findings`.
    An interrupted run is safe to retry. `before` is a cutoff date that excludes later data, as in `load_warehouse`.
    """
    row_counts = load_warehouse(
        spark,
        data_dir,
        warehouse,
        policy=policy,
        span=span,
        before=before,
        stored_only=True,
    )
    findings = LOAD_FINDINGS.read(spark, warehouse).where(
        F.col("finding") == DUPLICATE_BUSINESS_KEY
    )
    duplicate_counts = {table.name: 0 for table in BUSINESS_KEYS} | dict(
        findings.select("table_name", "row_count").collect()
    )
    summaries = {
        "table": row_counts.select(
            F.col("table_name").alias("item"), F.col("row_count").alias("record_count")
        ),
        DUPLICATE_BUSINESS_KEY: create_literal_df(
            spark,
            (
                {"item": name, "record_count": count}
                for name, count in duplicate_counts.items()
            ),
        ),
        "section": publish_dashboard(
            spark, warehouse, output, policy, span
        ).withColumnRenamed("section", "item"),
    }
    return union_all(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in summaries.items()
    )


def backfill_and_refresh(
    spark: SparkSession,
    data_dir: str | None = None,
    warehouse: str | None = None,
    output: str | None = None,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Initialize a warehouse in two runs: backfill data before `history_end` for validation, then load the rest.

    Returns the `refresh` summary for each `run_no`. Omitted paths default to new locations under spark.checkpoint.dir.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    output = output or child(new_scratch_path(spark, "dashboard"), "dashboard.json")
    return union_all(
        refresh(spark, data_dir, warehouse, output, cutoff_date).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no, cutoff_date in enumerate((history_end, None), 1)
    )
