"""Ingest the gym's spreadsheet exports into its reporting model.

Each job reads a file delivery (see `sources.deliveries`) and overwrites its tables in the model. If `model` is
omitted, the job writes to a new directory under spark.checkpoint.dir.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan
from tallymart.functions.parsing import parse_cell, snake_case, strip_number_format
from tallymart.measures import evaluate
from tallymart.operators.calendar import days
from tallymart.plans.gym.measures import open_gym_model
from tallymart.plans.gym.members import (
    CALENDAR_SPAN,
    MEMBERS,
    enrich,
    with_calendar_columns,
)
from tallymart.plans.gym.schema import DIM_DATE
from tallymart.session import run_concurrently
from tallymart.sources.deliveries import FileLayout, check_lines, ingest, read_fields
from tallymart.sources.feeds import MEMBER_SHEET_COLUMNS
from tallymart.sources.storage import new_scratch_path, resolve_data_dir, scratch_folder
from tallymart.sources.tables import Table

MEMBER_SHEETS = FileLayout(
    "member_data", "\t", MEMBER_SHEET_COLUMNS, heading_lines=1, column_name=snake_case
)
SUMMARY_LAYOUT = FileLayout(
    "churn_summary",
    "\t",
    """plan_name string, total int, churned int, churn_rate_pct decimal(14,2), monthly_fee decimal(14,2),
    active_mrr decimal(14,2)""",
    heading_lines=1,
)
FORMATTED_NUMERIC_COLUMNS = ("churn_rate_pct", "monthly_fee", "active_mrr")

CHURN_SUMMARY = Table("churn_summary", f"file_name string, {SUMMARY_LAYOUT.columns}")

KPI_MEASURES = (
    "total_members",
    "active_members",
    "churned_members",
    "churn_rate_pct",
    "mrr",
    "high_risk_members",
    "mrr_at_risk",
)


def ingest_members(
    spark: SparkSession, delivery: str, model: str | None = None
) -> DataFrame:
    """Load the member_data* files into the enriched `members` table, mapping columns by each file's header.

    Rows without a member_id are dropped and malformed rows are quarantined. Returns the stored source columns.
    """
    validate_rows = partial(
        check_lines, layout=MEMBER_SHEETS, skip=F.col("member_id").isNull()
    )
    members = ingest(
        spark,
        delivery,
        MEMBER_SHEETS,
        MEMBERS,
        model,
        check=validate_rows,
        finish=enrich,
    )
    return members.select("file_name", *MEMBER_SHEETS.schema.names)


def ingest_summary(
    spark: SparkSession, delivery: str, model: str | None = None
) -> DataFrame:
    """Load the churn_summary* files, parsing formatted values such as '22.5%' and '$1,200' as numbers.

    The files are maintained manually, so an unparseable value becomes null and the rest of the row is kept.
    """
    location = model or new_scratch_path(spark, "model")
    with scratch_folder(spark) as scratch_dir:
        summary = (
            read_fields(
                spark, resolve_data_dir(spark, delivery), SUMMARY_LAYOUT, scratch_dir
            )
            .where(F.col("plan_name").isNotNull())
            .withColumns(
                {
                    name: strip_number_format(F.col(name))
                    for name in FORMATTED_NUMERIC_COLUMNS
                }
            )
            .withColumns(
                {
                    field.name: parse_cell(F.col(field.name), field.dataType)
                    for field in SUMMARY_LAYOUT.schema
                }
            )
        )
        CHURN_SUMMARY.replace(summary, location)
    return CHURN_SUMMARY.read(spark, location)


def refresh_model(
    spark: SparkSession,
    delivery: str,
    model: str | None = None,
    span: MonthSpan = CALENDAR_SPAN,
) -> DataFrame:
    """Run a full refresh of the model from a delivery and return the KPIs per membership plan.

    `span` sets the date range of dim_date. After the refresh, any gym report can be run against `model`.
    """
    location = model or new_scratch_path(spark, "gym-model")
    run_concurrently(
        spark,
        [
            partial(ingest_members, spark, delivery, location),
            partial(ingest_summary, spark, delivery, location),
            partial(
                DIM_DATE.replace, with_calendar_columns(days(spark, span)), location
            ),
        ],
    )
    return evaluate(
        open_gym_model(spark, location), KPI_MEASURES, by=["membership_plan"]
    )
