"""Generate daily and monthly calendar rows for a date range."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan
from tallymart.functions.numeric import or_zero


def days(spark: SparkSession, span: MonthSpan, output_col: str = "date") -> DataFrame:
    """Generate one row for each day in the span."""
    num_days = (span.last_day - span.first_day).days + 1
    date_expr = F.date_add(F.lit(span.first_day), F.col("id").cast("int"))
    return spark.range(num_days, numPartitions=1).select(date_expr.alias(output_col))


def generate_dates(spark: SparkSession, years: Iterable[int]) -> DataFrame:
    """Generate a `date` column with one row for each day of the given years."""
    years_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(sorted(years)).cast("array<int>")).alias("year")
    )
    year_start, year_end = (
        F.make_date("year", F.lit(month), F.lit(day))
        for month, day in ((1, 1), (12, 31))
    )
    return years_df.select(F.explode(F.sequence(year_start, year_end)).alias("date"))


def expand_by_month(df: DataFrame, span: MonthSpan) -> DataFrame:
    """Repeat each row for every month in the span, adding `year` and `month` columns."""
    month_index = F.col("_month_index")
    exploded_df = df.withColumn(
        "_month_index",
        F.explode(F.sequence(F.lit(span.first_index), F.lit(span.last_index))),
    )
    return exploded_df.withColumns(
        {"year": (month_index / 12).cast("int"), "month": month_index % 12 + 1}
    ).drop(month_index)


def expand_by_day(df: DataFrame, span: MonthSpan) -> DataFrame:
    """Repeat each row for every day in the span, adding `date`, `year` and `month` columns."""
    exploded_df = df.withColumn(
        "date", F.explode(F.sequence(F.lit(span.first_day), F.lit(span.last_day)))
    )
    return exploded_df.withColumns({"year": F.year("date"), "month": F.month("date")})


def with_daily_count(
    calendar_df: DataFrame,
    date_col: str,
    span: MonthSpan,
    events_df: DataFrame,
    event_date_col: str,
    output_col: str,
) -> DataFrame:
    """Add the daily event count to the span's calendar as `output_col`, using 0 for days without events."""
    counts_df = (
        events_df.where(span.holds(event_date_col))
        .groupBy(F.col(event_date_col).alias(date_col))
        .count()
    )
    # Safe to broadcast: there is at most one row per day in the span.
    joined_df = calendar_df.join(F.broadcast(counts_df), date_col, "left")
    return joined_df.select(*calendar_df.columns, or_zero("count").alias(output_col))
