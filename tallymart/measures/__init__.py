"""Named business metrics that can be evaluated with any grouping and filters."""

from tallymart.measures.definitions import (
    Measure,
    count_rows,
    daily_average,
    distinct_count,
    formula,
    mean,
    selected_value,
    selected_year,
    total,
)
from tallymart.measures.evaluation import Model, evaluate
from tallymart.measures.periods import Shift

__all__ = [
    "Measure",
    "Model",
    "Shift",
    "count_rows",
    "daily_average",
    "distinct_count",
    "evaluate",
    "formula",
    "mean",
    "selected_value",
    "selected_year",
    "total",
]
