"""Ingest the bank's source files into its reporting model.

Each job reads a delivery (see `sources.deliveries`) and overwrites one model table, along with its quarantine
of rejected lines. If `model` is omitted, the job writes to a new directory under spark.checkpoint.dir.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan, year_month
from tallymart.measures import evaluate
from tallymart.operators.dedupe import first_per_key
from tallymart.plans.bank import schema
from tallymart.plans.bank.books import read_star
from tallymart.plans.bank.measures import build_bank_model
from tallymart.plans.bank.star import build_date_dimension
from tallymart.session import run_concurrently
from tallymart.sources.deliveries import FileLayout, check_lines, ingest
from tallymart.sources.storage import new_scratch_path
from tallymart.sources.tables import Table

ACTUAL_FILES = FileLayout(
    "actual_",
    ",",
    "posting_date date, branch_id string, account_id bigint, amount decimal(14,2)",
)
BUDGET_FILES = FileLayout(
    "budget_monthly",
    ",",
    "period string, year int, month int, branch_id string, account_id bigint, budget_amount decimal(14,2)",
    heading_lines=1,
    column_name=lambda header: header,
)
# The dimension sheets have a title row above the header.
ACCOUNT_SHEETS = FileLayout(
    "dim_account", "\t", schema.DIM_ACCOUNT.columns, heading_lines=2
)
BRANCH_SHEETS = FileLayout(
    "dim_branch", "\t", schema.DIM_BRANCH.columns, heading_lines=2
)

# The model's fact tables mirror the star schema's, but record each row's source file and keep rows with nulls.
MODEL_ACTUALS = Table(
    schema.FACT_ACTUAL.name,
    f"file_name string, {ACTUAL_FILES.columns}, year int, month int, year_month string",
    partition_by="year",
)
MODEL_BUDGET = Table(
    schema.FACT_BUDGET.name, f"file_name string, {BUDGET_FILES.columns}"
)

HEADLINE_MEASURES = (
    "total_actual",
    "revenue",
    "ebitda",
    "net_income",
    "revenue_budget",
    "ebitda_budget",
    "net_income_budget",
    "net_income_variance",
)


def check_actual_lines(cells: DataFrame) -> DataFrame:
    """Validate the lines of the actuals files, skipping header rows.

    These files may be concatenated, so a header can appear on any line. It is detected by its first field.
    """
    return check_lines(cells, ACTUAL_FILES, skip=F.col("posting_date") == "date")


def with_period(actuals: DataFrame) -> DataFrame:
    """Add period columns derived from the posting date, whose year may differ from the one in the file name."""
    posting_date = F.col("posting_date")
    return actuals.withColumns(
        {
            "year": F.year(posting_date),
            "month": F.month(posting_date),
            "year_month": year_month(posting_date),
        }
    )


def ingest_actuals(
    spark: SparkSession, delivery: str, model: str | None = None
) -> DataFrame:
    """Load the actual_* CSV files into the typed table fact_actual, and return its rows."""
    return ingest(
        spark,
        delivery,
        ACTUAL_FILES,
        MODEL_ACTUALS,
        model,
        check=check_actual_lines,
        finish=with_period,
    )


def ingest_budget(
    spark: SparkSession, delivery: str, model: str | None = None
) -> DataFrame:
    """Load the budget_monthly* CSV files into fact_budget, mapping columns by each file's header, and return its rows."""
    return ingest(spark, delivery, BUDGET_FILES, MODEL_BUDGET, model)


def _ingest_dimension(
    spark: SparkSession,
    delivery: str,
    sheets: FileLayout,
    table: Table,
    model: str | None,
) -> DataFrame:
    deduplicate = partial(
        first_per_key, keys=table.key, order_by=["file_name", "line_no"]
    )
    return ingest(spark, delivery, sheets, table, model, finish=deduplicate)


def ingest_accounts(
    spark: SparkSession, delivery: str, model: str | None = None
) -> DataFrame:
    """Load the chart of accounts from the dim_account* sheets, keeping the first valid row per account."""
    return _ingest_dimension(spark, delivery, ACCOUNT_SHEETS, schema.DIM_ACCOUNT, model)


def ingest_branches(
    spark: SparkSession, delivery: str, model: str | None = None
) -> DataFrame:
    """Load the branch dimension from the dim_branch* sheets, keeping the first valid row per branch."""
    return _ingest_dimension(spark, delivery, BRANCH_SHEETS, schema.DIM_BRANCH, model)


def refresh_model(
    spark: SparkSession,
    delivery: str,
    model: str | None = None,
    span: MonthSpan = schema.CALENDAR_SPAN,
) -> DataFrame:
    """Run a full refresh of the model from a delivery, and return its KPI measures by year and region.

    Rows with an unmatched branch get a null region, so totals still reconcile with the source files. `span` sets
    the range of dim_date. The refreshed `model` supports the bank's reports and statements, but not the planning
    jobs, because the sheets contain no planning drivers.
    """
    location = model or new_scratch_path(spark, "bank-model")
    jobs = (ingest_actuals, ingest_budget, ingest_accounts, ingest_branches)
    load_tasks = [partial(job, spark, delivery, location) for job in jobs]
    run_concurrently(
        spark,
        [
            *load_tasks,
            partial(
                schema.DIM_DATE.replace, build_date_dimension(spark, span), location
            ),
        ],
    )
    books = (
        read_star(spark, location).complete().with_unknown("branch_id", "account_id")
    )
    return evaluate(build_bank_model(books), HEADLINE_MEASURES, by=["year", "region"])
