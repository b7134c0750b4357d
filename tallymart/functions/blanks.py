"""Null-safe arithmetic for measures, where null means "no recorded activity" rather than "unknown"."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def plus(left: Column, right: Column) -> Column:
    """Return left + right, treating null as 0 unless both are null."""
    return F.coalesce(left + right, left, right)


def minus(left: Column, right: Column) -> Column:
    """Return left - right, treating null as 0 unless both are null."""
    return F.coalesce(left - right, left, -right)


def divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio: null if the numerator is null, otherwise 0 if the denominator is 0 or null."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    return F.when(numerator.isNotNull(), F.coalesce(ratio, F.lit(0.0)))


def share_pct(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, with the same null and zero handling as `divide`."""
    return divide(part * 100, whole)


def relative_change(current: Column, base: Column) -> Column:
    """Return the change from `base` to `current` as a fraction of abs(base)."""
    return divide(minus(current, base), F.abs(base))
