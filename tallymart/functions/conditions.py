"""Declarative filter conditions on column values."""

from collections.abc import Callable, Collection, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single value (None for null), a collection of allowed values, an integer range, or a column predicate.
Condition = object | Collection[object] | Callable[[Column], Column]


def matches_condition(value: Column, condition: Condition) -> Column:
    """Return whether the column value satisfies the condition."""
    if callable(condition):
        return condition(value)
    if isinstance(condition, range) and condition.step == 1:
        return value.between(condition.start, condition.stop - 1)
    allowed_values = (
        list(condition)
        if isinstance(condition, (list, tuple, set, frozenset, range))
        else [condition]
    )
    is_allowed = value.isin([item for item in allowed_values if item is not None])
    return is_allowed | value.isNull() if None in allowed_values else is_allowed


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with AND; true if there are none."""
    return reduce(and_, list(predicates) or [F.lit(True)])


def any_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with OR; false if there are none."""
    return reduce(or_, list(predicates) or [F.lit(False)])
