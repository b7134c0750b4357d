"""Load the bank's star schema from its typed feeds and export its postings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions import dates
from tallymart.functions.conditions import any_of
from tallymart.functions.dates import MonthSpan
from tallymart.functions.numeric import to_money, to_money_or_zero
from tallymart.operators.calendar import days, with_daily_count
from tallymart.operators.frames import union_all
from tallymart.operators.joins import join_lookup
from tallymart.plans.bank import schema
from tallymart.plans.bank.books import Books, read_valid_books, read_books, read_feeds
from tallymart.plans.bank.schema import CALENDAR_SPAN, REPORT_YEAR
from tallymart.session import run_concurrently
from tallymart.sources.exports import read_csv, write_csv
from tallymart.sources.storage import (
    child,
    computed_once,
    new_scratch_path,
    resolve_data_dir,
)
from tallymart.sources.tables import Table

LOADED = "loaded"

QUARANTINE_ACTUALS = Table(
    "quarantine_actual_rows", f"{schema.FACT_ACTUAL.columns}, outcome string"
)
QUARANTINE_BUDGET = Table(
    "quarantine_budget_rows", f"{schema.FACT_BUDGET.columns}, outcome string"
)

EXPORT_COLUMNS = (
    "date date, branch_id string, account_id bigint, amount decimal(14,2), year int"
)


def build_date_dimension(
    spark: SparkSession, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Build the bank's date dimension. The fiscal year matches the calendar year."""
    date_key = F.col("date_key")
    quarter = F.concat(F.lit("Q"), F.quarter(date_key))
    fiscal_year = F.concat(F.lit("FY"), F.year(date_key))
    return days(spark, span, "date_key").select(
        date_key,
        F.year(date_key).alias("year"),
        quarter.alias("quarter"),
        F.month(date_key).alias("month"),
        F.date_format(date_key, "MMM").alias("month_name"),
        dates.year_month(date_key).alias("year_month"),
        dates.day_name(date_key).alias("day_of_week"),
        F.date_format(date_key, "E").alias("day_short"),
        dates.is_weekend(date_key).alias("is_weekend"),
        dates.is_month_end(date_key).alias("is_month_end"),
        fiscal_year.alias("fiscal_year"),
        F.concat_ws(" ", fiscal_year, quarter).alias("fiscal_quarter"),
        (F.year(date_key) == REPORT_YEAR).alias(f"is_ytd_{REPORT_YEAR}"),
    )


def calendar_with_postings(
    spark: SparkSession, data_dir: str | None = None, span: MonthSpan = CALENDAR_SPAN
) -> DataFrame:
    """Return the date dimension with the daily count of postings in `data_dir`, including invalid ones."""
    postings = read_books(spark, data_dir).actuals
    return with_daily_count(
        build_date_dimension(spark, span),
        "date_key",
        span,
        postings,
        "posting_date",
        "actual_rows",
    )


def _with_validation_outcome(
    rows: DataFrame, table: Table, books: Books, in_calendar: Column
) -> DataFrame:
    """Add an `outcome` column with the first constraint each row violates, or 'loaded' if the row is valid."""
    for dimension, join_key in (
        (books.branches, "branch_id"),
        (books.accounts, "account_id"),
    ):
        rows = join_lookup(
            rows,
            dimension.select(join_key, F.lit(True).alias(f"known_{join_key}")),
            [join_key],
        )
    missing_required_value = any_of(F.col(name).isNull() for name in table.required)
    outcome = (
        F.when(missing_required_value, "null_value")
        .when(~in_calendar, "unknown_date")
        .when(F.col("known_branch_id").isNull(), "unknown_branch")
        .when(F.col("known_account_id").isNull(), "unknown_account")
        .otherwise(LOADED)
    )
    return rows.withColumn("outcome", outcome)


def _write_fact_and_quarantine(
    rows: DataFrame, fact: Table, quarantine: Table, location: str
) -> None:
    with computed_once(rows.select(*quarantine.schema.names)) as validated_rows:
        fact.replace(validated_rows.where(F.col("outcome") == LOADED), location)
        quarantine.replace(validated_rows.where(F.col("outcome") != LOADED), location)


def load_star(
    spark: SparkSession,
    data_dir: str | None = None,
    star: str | None = None,
    span: MonthSpan = CALENDAR_SPAN,
) -> DataFrame:
    """Overwrite the five star schema tables from the feeds, enforcing the fact table constraints.

    Fact rows with a missing required value or an unknown date, branch or account are quarantined.
    Returns row counts and amounts by fact table and outcome, read back from the output; they reconcile to the feeds.
    If `star` is omitted, the tables are written to a new directory under spark.checkpoint.dir.
    """
    books = read_feeds(spark, resolve_data_dir(spark, data_dir))
    location = star or new_scratch_path(spark, "bank-star")
    actuals = _with_validation_outcome(
        books.actuals, schema.FACT_ACTUAL, books, span.holds("posting_date")
    )
    budget = _with_validation_outcome(
        books.budget, schema.FACT_BUDGET, books, F.lit(True)
    )
    run_concurrently(
        spark,
        [
            partial(
                _write_fact_and_quarantine,
                actuals,
                schema.FACT_ACTUAL,
                QUARANTINE_ACTUALS,
                location,
            ),
            partial(
                _write_fact_and_quarantine,
                budget,
                schema.FACT_BUDGET,
                QUARANTINE_BUDGET,
                location,
            ),
            partial(schema.DIM_ACCOUNT.replace, books.accounts, location),
            partial(schema.DIM_BRANCH.replace, books.branches, location),
            partial(
                schema.DIM_DATE.replace, build_date_dimension(spark, span), location
            ),
        ],
    )

    def summarize_outcomes(
        fact: Table, quarantine: Table, amount_column: str
    ) -> DataFrame:
        loaded_rows = fact.read(spark, location).withColumn("outcome", F.lit(LOADED))
        rows = loaded_rows.unionByName(quarantine.read(spark, location))
        return rows.groupBy(F.lit(fact.name).alias("table_name"), "outcome").agg(
            F.count("*").alias("row_count"),
            to_money_or_zero(F.sum(amount_column)).alias("total_amount"),
        )

    return union_all(
        [
            summarize_outcomes(schema.FACT_ACTUAL, QUARANTINE_ACTUALS, "amount"),
            summarize_outcomes(schema.FACT_BUDGET, QUARANTINE_BUDGET, "budget_amount"),
        ]
    )


def export_actuals(
    spark: SparkSession, data_dir: str | None = None, output: str | None = None
) -> DataFrame:
    """Export complete postings as CSV files to `<output>/actuals/year=<year>`, overwriting any previous export.

    Returns control totals per year, read back from the exported files. If `output` is omitted, the files are
    written to a new directory under spark.checkpoint.dir.
    """
    export_dir = child(output or new_scratch_path(spark, "bank-export"), "actuals")
    actuals = read_valid_books(spark, data_dir).actuals.withColumnRenamed(
        "posting_date", "date"
    )
    write_csv(
        actuals.select("date", "branch_id", "account_id", "amount", "year"),
        export_dir,
        partition_by=["year"],
    )
    return (
        read_csv(spark, export_dir, EXPORT_COLUMNS)
        .groupBy("year")
        .agg(
            F.count("*").alias("row_count"),
            to_money(F.sum("amount")).alias("total_amount"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("account_id").alias("account_count"),
        )
    )
