"""Streaming ingestion and budget tracking for bank postings."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan, year_month_of
from tallymart.functions.numeric import to_money_or_zero, or_zero, sum_if
from tallymart.plans.bank.books import Books, read_feeds
from tallymart.plans.bank.ingest import (
    ACTUAL_FILES,
    MODEL_ACTUALS,
    check_actual_lines,
    with_period,
)
from tallymart.plans.bank.schema import CALENDAR_SPAN
from tallymart.session import run_concurrently
from tallymart.sources import deliveries
from tallymart.sources.deliveries import ACCEPTED, REJECTED, SKIPPED
from tallymart.sources.feeds import BANK_ACTUALS
from tallymart.sources.storage import computed_once, new_scratch_path, resolve_data_dir
from tallymart.sources.tables import Table
from tallymart.streaming.batches import AVAILABLE_NOW, MicroBatch, Pace, run_stream
from tallymart.streaming.upserts import UpsertTable


def _partition_by_batch(table: Table) -> Table:
    """Return the table partitioned by batch ID, so a replayed batch idempotently overwrites its own rows."""
    return Table(
        table.name, f"{table.columns}, load_batch bigint", partition_by="load_batch"
    )


STREAMED_ACTUALS = _partition_by_batch(MODEL_ACTUALS)
STREAMED_QUARANTINE = _partition_by_batch(
    deliveries.get_quarantine_table(MODEL_ACTUALS)
)
FILE_LINE_COUNTS = _partition_by_batch(
    Table(
        "actual_file_tallies",
        """file_name string, accepted_lines bigint, rejected_lines bigint, skipped_lines bigint,
        total_amount decimal(28,2)""",
    )
)
BUDGET_TRACKING = UpsertTable(
    "budget_tracking",
    """branch_id string, year_month string, category string, postings bigint, actual_amount decimal(28,2),
    budget_amount decimal(28,2), variance decimal(28,2)""",
    key=("branch_id", "year_month", "category"),
)

OUTCOMES = (ACCEPTED, REJECTED, SKIPPED)
BUDGET_GRAIN = ["branch_id", "year", "month", "category"]


def _write_lines_batch(batch: MicroBatch) -> None:
    outcome = F.col("outcome")
    batch_id = F.lit(batch.id)
    with computed_once(batch.rows) as lines_df:
        file_stats_df = lines_df.groupBy("file_name").agg(
            *(F.count_if(outcome == name).alias(f"{name}_lines") for name in OUTCOMES),
            sum_if(outcome == ACCEPTED, "amount").alias("total_amount"),
        )
        dfs_by_table = {
            STREAMED_ACTUALS: with_period(deliveries.filter_accepted(lines_df)),
            STREAMED_QUARANTINE: deliveries.filter_rejected(lines_df),
            FILE_LINE_COUNTS: file_stats_df,
        }
        writes = (
            partial(
                table.replace_partitions,
                df.withColumn("load_batch", batch_id),
                batch.target,
            )
            for table, df in dfs_by_table.items()
        )
        run_concurrently(batch.spark, writes)


def ingest_files(
    spark: SparkSession,
    delivery: str | None = None,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append lines from actual_* files to fact_actual as the files arrive, and quarantine malformed lines.

    Returns the accepted, rejected and skipped line counts and the total accepted amount for each file ingested so far.
    """
    location = target or new_scratch_path(spark, "bank-file-stream")
    lines_df = deliveries.stream_lines(
        spark, resolve_data_dir(spark, delivery), ACTUAL_FILES, pace.max_bytes_per_batch
    )
    validated_df = check_actual_lines(
        deliveries.parse_fields_by_position(lines_df, ACTUAL_FILES)
    )
    run_stream(validated_df, "actual_files", location, pace, _write_lines_batch)
    return (
        FILE_LINE_COUNTS.read_or_empty(spark, location)
        .groupBy("file_name")
        .agg(
            *(F.sum(f"{name}_lines").alias(f"{name}_lines") for name in OUTCOMES),
            to_money_or_zero(F.sum("total_amount")).alias("total_amount"),
        )
    )


def _join_budget(totals_df: DataFrame, books: Books) -> DataFrame:
    """Join the running totals of known branches to their budget, aggregated only for the months in `totals_df`."""
    # Safe to broadcast: at most one row per month in the span.
    months_df = F.broadcast(totals_df.select("year", "month").distinct())
    budget_df = replace(
        books, budget=books.budget.join(months_df, ["year", "month"], "left_semi")
    ).budget_totals(*BUDGET_GRAIN)
    return (
        totals_df.join(books.branches, "branch_id", "left_semi")
        .join(
            budget_df.withColumnRenamed("budget", "budget_amount"), BUDGET_GRAIN, "left"
        )
        .withColumns(
            {
                "year_month": year_month_of(),
                "variance": F.col("actual_amount") - or_zero("budget_amount"),
            }
        )
        .hint("rebalance")
    )


def track_budget(
    spark: SparkSession,
    data_dir: str | None = None,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    span: MonthSpan = CALENDAR_SPAN,
) -> DataFrame:
    """Incrementally update actuals versus budget by branch, month and category, and return the table.

    The state store holds one running total per table row. Each micro-batch upserts only the rows affected by
    its postings, so a late-arriving posting updates the month it belongs to.
    """
    source_dir = resolve_data_dir(spark, data_dir)
    location = target or new_scratch_path(spark, "budget-tracking")

    def upsert_batch(batch: MicroBatch) -> None:
        updates_df = batch.computed()
        current_books = read_feeds(batch.spark, source_dir).complete().within(span)
        BUDGET_TRACKING.upsert(_join_budget(updates_df, current_books), batch)

    postings_df = with_period(
        BANK_ACTUALS.stream(spark, source_dir, pace.max_bytes_per_batch)
    )
    books = (
        replace(read_feeds(spark, source_dir), actuals=postings_df)
        .complete()
        .within(span)
    )
    totals_df = (
        books.actuals.join(
            books.accounts.select("account_id", "category"), "account_id"
        )
        .groupBy(*BUDGET_GRAIN)
        .agg(F.count("*").alias("postings"), F.sum("amount").alias("actual_amount"))
    )
    run_stream(totals_df, BUDGET_TRACKING.name, location, pace, upsert_batch)
    return BUDGET_TRACKING.read(spark, location)
