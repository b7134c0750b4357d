"""Bucketing and display formatting for numeric values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.numeric import ColumnOrName, column

NULL_LABEL = "—"


def bucket_by_upper_bound(
    value: ColumnOrName, labels: Mapping[int, object], default: object
) -> Column:
    """Return the label of the smallest bound >= `value`, or `default` if there is none or the value is null."""
    buckets = [
        F.when(column(value) <= bound, F.lit(labels[bound])) for bound in sorted(labels)
    ]
    return F.coalesce(*buckets, F.lit(default))


def bucket_by_lower_bound(
    value: ColumnOrName, labels: Mapping[int, object], default: object
) -> Column:
    """Return the label of the largest bound <= `value`, or `default` if there is none or the value is null."""
    buckets = [
        F.when(column(value) >= bound, F.lit(labels[bound]))
        for bound in sorted(labels, reverse=True)
    ]
    return F.coalesce(*buckets, F.lit(default))


def _format_number(
    value: Column, digits: int, prefix: str, suffix: str, signed: bool
) -> Column:
    rounded = F.round(value, digits)
    sign = (
        F.when(rounded < 0, "-").when(rounded > 0, "+" if signed else "").otherwise("")
    )
    return F.concat(
        sign, F.lit(prefix), F.format_number(F.abs(rounded), digits), F.lit(suffix)
    )


def format_percent(percentage: ColumnOrName, signed: bool = False) -> Column:
    """Format a percentage to one decimal place, such as '7.0%'; `signed` prefixes positive values with '+'."""
    return _format_number(column(percentage), 1, "", "%", signed)


def format_millions(
    amount: ColumnOrName, digits: int = 1, signed: bool = False
) -> Column:
    """Format a decimal amount in millions of dollars, such as '$1,204.5M'."""
    return _format_number(column(amount) / 1_000_000, digits, "$", "M", signed)


def format_thousands(amount: ColumnOrName) -> Column:
    """Format a decimal amount in thousands of dollars, such as '$48.1K'."""
    return _format_number(column(amount) / 1_000, 1, "$", "K", False)


def format_number(value: ColumnOrName, digits: int = 0, unit: str = "") -> Column:
    """Format a number with thousands separators and an optional unit, such as '1,047' or '11.4 mo'."""
    return _format_number(column(value), digits, "", unit, False)
