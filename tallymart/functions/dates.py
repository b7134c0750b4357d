"""Date keys, month arithmetic, period labels and fiscal years."""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.numeric import ColumnOrName, column

FISCAL_START_MONTH = 4


@dataclass(frozen=True)
class MonthSpan:
    """An inclusive range of calendar months from `first` to `last`, both in yyyy-MM format."""

    first: str
    last: str

    def __post_init__(self):
        if self.first_day > self.last_day:
            raise ValueError(
                f"The span {self.first} to {self.last} ends before it starts"
            )

    @classmethod
    def of_years(cls, first_year: int, last_year: int | None = None) -> "MonthSpan":
        return cls(f"{first_year:04d}-01", f"{last_year or first_year:04d}-12")

    @property
    def first_day(self) -> date:
        return date.fromisoformat(f"{self.first}-01")

    @property
    def last_day(self) -> date:
        start = date.fromisoformat(f"{self.last}-01")
        return start.replace(day=calendar.monthrange(start.year, start.month)[1])

    @property
    def first_index(self) -> int:
        return self.first_day.year * 12 + self.first_day.month - 1

    @property
    def last_index(self) -> int:
        return self.last_day.year * 12 + self.last_day.month - 1

    @property
    def months(self) -> int:
        return self.last_index - self.first_index + 1

    @property
    def years(self) -> range:
        return range(self.first_day.year, self.last_day.year + 1)

    def holds(self, date_col: ColumnOrName) -> Column:
        """Return whether a date is within the span, in a form that supports Parquet predicate pushdown."""
        return column(date_col).between(F.lit(self.first_day), F.lit(self.last_day))

    def holds_month(
        self, year: ColumnOrName = "year", month: ColumnOrName = "month"
    ) -> Column:
        """Return whether a year and month number form a valid month within the span."""
        index = column(year).cast("long") * 12 + column(month) - 1
        return column(month).between(1, 12) & index.between(
            self.first_index, self.last_index
        )


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    key = column(key)
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_index(date_col: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, for computing month differences."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given `month_index`."""
    index = column(index)
    return F.make_date((index / 12).cast("int"), index % 12 + 1, F.lit(1))


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.date_format(date_col, "yyyy-MM")


def year_month_of(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Format a year and month number as yyyy-MM, even if they do not form a valid date."""
    return F.concat(_zero_pad(year, 4), F.lit("-"), _zero_pad(month, 2))


def _zero_pad(number: ColumnOrName, width: int) -> Column:
    text = column(number).cast("string")
    return F.when(
        column(number).between(0, 10 ** (width - 1)), F.lpad(text, width, "0")
    ).otherwise(text)


def month_name(date_col: ColumnOrName) -> Column:
    """Return the full English name of a date's month."""
    return F.date_format(date_col, "MMMM")


def day_name(date_col: ColumnOrName) -> Column:
    """Return the full English name of a date's weekday."""
    return F.date_format(date_col, "EEEE")


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def is_month_end(date_col: ColumnOrName) -> Column:
    """Return whether a date is the last day of its month."""
    return F.last_day(date_col) == column(date_col)


def count_distinct_days_in_month(date_col: ColumnOrName) -> Column:
    """Count distinct dates per group with a bitmask to avoid a distinct shuffle. Groups must lie within one month."""
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth(date_col) - 1))
    )


def sunday_week_of_year(date_col: ColumnOrName) -> Column:
    """Return the week of the year, where weeks start on Sunday and week 1 contains 1 January."""
    jan_first_offset = F.dayofweek(F.trunc(date_col, "year")) - 1
    return F.ceil((F.dayofyear(date_col) + jan_first_offset) / 7).cast("int")


def _shift_to_fiscal_calendar(date_col: ColumnOrName) -> Column:
    """Shift a date forward so that the first month of the fiscal year maps to January."""
    return F.add_months(date_col, 13 - FISCAL_START_MONTH)


def fiscal_year(date_col: ColumnOrName) -> Column:
    """Return the fiscal year (April to March), named for the calendar year in which it ends."""
    return F.year(_shift_to_fiscal_calendar(date_col))


def fiscal_quarter(date_col: ColumnOrName) -> Column:
    """Return the fiscal quarter, where April to June is quarter 1."""
    return F.quarter(_shift_to_fiscal_calendar(date_col))


def fiscal_period(date_col: ColumnOrName) -> Column:
    """Return a fiscal quarter label that sorts chronologically, such as 'FY2025-Q1' for May 2024."""
    year = F.lpad(fiscal_year(date_col).cast("string"), 4, "0")
    return F.concat(
        F.lit("FY"), year, F.lit("-Q"), fiscal_quarter(date_col).cast("string")
    )
