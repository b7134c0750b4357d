"""Load the member sheet into the star schema, then publish the dashboard report tables using only that schema."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallymart.functions.numeric import to_money
from tallymart.operators.frames import create_literal_df, explode_records, union_all
from tallymart.plans.gym import reports
from tallymart.plans.gym.members import read_enriched_members
from tallymart.plans.gym.star import load_star
from tallymart.session import run_concurrently
from tallymart.sources.storage import (
    child,
    materialize,
    new_scratch_path,
    replace_table,
    scratch_folder,
)

REPORTS = {
    "gym_churn_kpis": reports.churn_kpis,
    "gym_churn_trend": reports.churn_trend,
    "gym_churn_by_plan": reports.churn_by_plan,
    "gym_churn_by_location": reports.churn_by_location,
    "gym_churn_reasons": reports.churn_reasons,
    "gym_engagement_bands": reports.engagement_bands,
    "gym_at_risk_watchlist": reports.at_risk_watchlist,
    "gym_revenue_impact": reports.revenue_impact,
    "gym_cohort_retention": reports.cohort_retention,
    "gym_demographics": reports.demographics,
}
# Numeric identifier columns, excluded from control totals.
ID_COLUMNS = ("member_row",)


def publish_reports(
    spark: SparkSession,
    data_dir: str | None = None,
    star: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the star schema, compute the ten churn reports from it, and overwrite their tables in `output`.

    The fact-dimension join is materialized once and shared by all reports. Returns control totals for each column of
    each published report: row count, non-null count, distinct count and, for numeric columns, the sum. `star` and
    `output` default to new paths under spark.checkpoint.dir.
    """
    star, output = star or new_scratch_path(
        spark, "gym-star"
    ), output or new_scratch_path(spark, "gym-reports")
    load_star(spark, data_dir, star)
    with scratch_folder(spark) as scratch_dir:
        members = materialize(read_enriched_members(spark, star), scratch_dir)

        def publish_report(name: str) -> DataFrame:
            return _cells(
                name, replace_table(REPORTS[name](spark, members), child(output, name))
            )

        cells = union_all(
            run_concurrently(spark, (partial(publish_report, name) for name in REPORTS))
        )
    return cells.groupBy("report", "column_name").agg(
        F.count("is_cell").alias("record_count"),
        F.count("text").alias("value_count"),
        F.count_distinct("text").alias("distinct_count"),
        to_money(F.sum("amount")).alias("control_total"),
    )


def _cells(name: str, report: DataFrame) -> DataFrame:
    """Unpivot a report to one row per cell, adding a placeholder row per column so empty reports still appear."""
    numeric_cols = {
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    } - set(ID_COLUMNS)

    def to_amount(column: str, value: object) -> Column:
        return to_money(F.lit(value if column in numeric_cols else None))

    cells = explode_records(
        {
            "column_name": column,
            "text": F.col(column).cast("string"),
            "amount": to_amount(column, F.col(column)),
        }
        for column in report.columns
    )
    placeholders = (
        {"column_name": column, "amount": to_amount(column, 0)}
        for column in report.columns
    )
    dfs = [
        report.select(cells, F.lit(True).alias("is_cell")),
        create_literal_df(report.sparkSession, placeholders),
    ]
    return union_all(dfs).withColumn("report", F.lit(name))
