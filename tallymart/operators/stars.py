"""Star schema aggregation: sum a fact table by its dimension attributes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.numeric import ColumnOrName
from tallymart.operators.joins import fits_broadcast


@dataclass(frozen=True)
class Dimension:
    """A dimension table that is unique on the join key `key`.

    Unmatched fact rows are dropped, or kept with null attributes if `keep_unknown` is set.
    """

    rows: DataFrame
    key: str
    keep_unknown: bool = False


def roll_up(
    facts: DataFrame,
    dimensions: Sequence[Dimension],
    by: Sequence[str],
    **measures: ColumnOrName
) -> DataFrame:
    """Group the facts by the `by` columns and sum each named measure.

    Each `by` column is taken from the facts if present, otherwise from the first dimension that has it.

    Raw fact rows are never shuffled for a join. Small dimensions are broadcast. Before joining larger ones, the
    facts are pre-aggregated by foreign key, which reduces hot keys to a few rows and avoids join skew.
    """
    resolved_cols = set(facts.columns)
    deferred_joins = []
    for dimension in dimensions:
        attributes = [
            name
            for name in by
            if name in dimension.rows.columns and name not in resolved_cols
        ]
        resolved_cols.update(attributes)
        if dimension.keep_unknown and not attributes:
            continue
        lookup = dimension.rows.select(dimension.key, *attributes)
        join_type = "left" if dimension.keep_unknown else "inner"
        if fits_broadcast(lookup):
            facts = facts.join(F.broadcast(lookup), dimension.key, join_type)
        else:
            deferred_joins.append((lookup, dimension.key, join_type))

    agg_exprs = [F.sum(value).alias(name) for name, value in measures.items()]
    if not deferred_joins:
        return facts.groupBy(*by).agg(*agg_exprs)

    grain = dict.fromkeys(
        [
            *(key for _, key, _ in deferred_joins),
            *(name for name in by if name in facts.columns),
        ]
    )
    facts = facts.groupBy(*grain).agg(*agg_exprs)
    for lookup, key, join_type in deferred_joins:
        facts = facts.join(lookup, key, join_type)
    return facts.groupBy(*by).agg(*(F.sum(name).alias(name) for name in measures))
