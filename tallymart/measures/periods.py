"""Date attributes for grouping and filtering measures, and time shifts for period comparisons."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions import dates
from tallymart.operators.frames import explode_records

YEAR_GRAIN = ("year",)
MONTH_GRAIN = ("year", "month")
DAY_GRAIN = ("year", "month", "date")


class DateAttribute(NamedTuple):
    """The date columns an attribute requires from a fact, and the expression that derives it from them."""

    grain: tuple[str, ...]
    column: Callable[[], Column]


def quarter() -> Column:
    return F.ceil(F.col("month") / 3).cast("int")


def month_name() -> Column:
    """Return the full month name, or null for an invalid month number."""
    month = F.col("month")
    return F.when(
        month.between(1, 12),
        dates.month_name(F.make_date(F.lit(2000), month, F.lit(1))),
    )


DATE_ATTRIBUTES = {
    "year": DateAttribute(YEAR_GRAIN, lambda: F.col("year")),
    "quarter": DateAttribute(MONTH_GRAIN, quarter),
    "quarter_label": DateAttribute(
        MONTH_GRAIN, lambda: F.concat(F.lit("Q"), quarter(), F.lit(" "), "year")
    ),
    "month": DateAttribute(MONTH_GRAIN, lambda: F.col("month")),
    "month_name": DateAttribute(MONTH_GRAIN, month_name),
    "year_month": DateAttribute(MONTH_GRAIN, dates.year_month_of),
    "date": DateAttribute(DAY_GRAIN, lambda: F.col("date")),
    "day_of_week": DateAttribute(DAY_GRAIN, lambda: dates.day_name("date")),
    "week_num": DateAttribute(DAY_GRAIN, lambda: dates.sunday_week_of_year("date")),
    "is_weekend": DateAttribute(DAY_GRAIN, lambda: dates.is_weekend("date")),
    "is_month_end": DateAttribute(DAY_GRAIN, lambda: dates.is_month_end("date")),
}


class Shift(Enum):
    """The dates a measure is evaluated over, relative to the reporting period."""

    NONE = "the period itself"
    YEAR_TO_DATE = "1 January up to the period's last day"
    PRIOR_YEAR = (
        "the days that fall in the period a year later, 29 February on the 28th"
    )
    PRIOR_MONTH = "the whole month before the period's first day"
    TRAILING_3_MONTHS = "the three months up to the period's last day"


def required_grain(
    attributes: Iterable[DateAttribute], by_month: bool
) -> tuple[str, ...]:
    """Return the coarsest date grain that supports all attributes, and is monthly or finer if `by_month` is set."""
    return max(
        [
            *(attribute.grain for attribute in attributes),
            MONTH_GRAIN if by_month else (),
        ],
        key=len,
    )


def with_date_columns(df: DataFrame, date_col: str) -> DataFrame:
    """Add `date`, `year` and `month` columns derived from `date_col`."""
    return df.withColumns(
        {"date": F.col(date_col), "year": F.year(date_col), "month": F.month(date_col)}
    )


def build_period_mapping(
    calendar_df: DataFrame,
    period_exprs: Mapping[str, Column],
    shifts: Collection[Shift],
    grain: Sequence[str],
) -> DataFrame:
    """Map each source day or month to `_readers`, the (_shift, period) pairs whose shifted dates overlap it.

    `calendar_df` holds the report's dates with their date columns, and `period_exprs` the date attributes to group by.
    The result has at most one row per day of the calendar and its prior years, regardless of fact table size.
    """
    period_cols = (expr.alias(name) for name, expr in period_exprs.items())
    periods_df = calendar_df.groupBy(*period_cols).agg(
        F.collect_list("date").alias("_days")
    )
    shifted_df = periods_df.select(
        *period_exprs,
        explode_records(
            {"_shift": shift.name, "_read": _shifted_dates(shift)} for shift in shifts
        )
    )
    pairs_df = shifted_df.select(
        F.struct("_shift", *period_exprs).alias("_reader"),
        F.explode("_read").alias("_day"),
    )
    return (
        with_date_columns(pairs_df, "_day")
        .groupBy(*grain)
        .agg(F.collect_set("_reader").alias("_readers"))
    )


def _subtract_months(date_col: Column, months: int) -> Column:
    """Subtract months from a date, keeping month-end dates at month end."""
    shifted_date = F.add_months(date_col, -months)
    return F.when(dates.is_month_end(date_col), F.last_day(shifted_date)).otherwise(
        shifted_date
    )


def _shifted_dates(shift: Shift) -> Column:
    period_start = F.array_min("_days")
    period_end = F.array_max("_days")
    if shift is Shift.NONE:
        return F.col("_days")
    if shift is Shift.YEAR_TO_DATE:
        return F.sequence(F.trunc(period_end, "year"), period_end)
    if shift is Shift.PRIOR_YEAR:
        non_leap_days = F.filter(
            "_days", lambda day: (F.month(day) != 2) | (F.dayofmonth(day) != 29)
        )
        return F.flatten(
            F.transform(
                non_leap_days,
                lambda day: F.sequence(
                    F.add_months(day, -12), _subtract_months(day, 12)
                ),
            )
        )
    if shift is Shift.PRIOR_MONTH:
        prior_month_start = F.add_months(F.trunc(period_start, "month"), -1)
        return F.sequence(prior_month_start, F.last_day(prior_month_start))
    return F.sequence(F.date_add(_subtract_months(period_end, 3), 1), period_end)
