"""Monetary amounts, ratios and rounding.

Amounts use decimal types end to end, so totals do not depend on how the data is partitioned. Ratios are
rounded half away from zero from their exact value before being converted to doubles.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(28,2)"

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY_TYPE`, the decimal type used by all reports."""
    return column(amount).cast(MONEY_TYPE)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY_TYPE`, replacing null with 0."""
    return to_money(or_zero(amount))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows that match the condition; null if no rows match."""
    return F.sum(F.when(condition, column(value)))


def scaled_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return the ratio rounded to `digits` decimal places, as an integer scaled by 10 ** (digits + 1).

    Integer division keeps one guard digit, which alone determines the rounding, so no intermediate step can
    create or lose a tie. Both operands must be integers or decimals; a zero denominator returns null.
    """
    divisor = F.nullif(denominator, F.lit(0))
    return F.round(
        F.call_function(
            "div", column(numerator) * Decimal(10 ** (digits + 1)), divisor
        ),
        -1,
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Return numerator / denominator rounded to `digits` decimal places; null if the denominator is 0."""
    # Very large ratios would overflow a long, and as doubles have no fractional precision left to round.
    unrounded = F.try_divide(column(numerator).cast("double"), denominator)
    would_overflow = F.abs(unrounded) >= 10.0 ** (17 - digits)
    return F.when(would_overflow, unrounded).otherwise(
        scaled_ratio(numerator, denominator, digits) / 10.0 ** (digits + 1)
    )


def percent(part: ColumnOrName, whole: ColumnOrName, digits: int) -> Column:
    """Return 100 * part / whole rounded to `digits` decimal places; null if `whole` is 0."""
    return rounded_ratio(column(part) * Decimal(100), whole, digits)


def percent_change(current: ColumnOrName, base: ColumnOrName, digits: int) -> Column:
    """Return the change from `base` to `current` as a percentage of abs(base), preserving the sign of the change."""
    return percent(column(current) - column(base), F.abs(base), digits)


def to_millions(amount: ColumnOrName, digits: int) -> Column:
    """Convert an amount to millions, rounded to `digits` decimal places."""
    return rounded_ratio(amount, F.lit(1_000_000), digits)


def rounded_mean(value: ColumnOrName, digits: int) -> Column:
    """Aggregate an integer or decimal column to its exact mean, rounded to `digits` places and ignoring nulls."""
    return rounded_ratio(F.sum(value), F.count(value), digits)
