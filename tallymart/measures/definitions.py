"""Building blocks for measures: aggregates over fact tables and formulas that combine them.

    revenue = total("actuals", "amount").where(category="Revenue")
    growth = formula(blanks.relative_change, revenue, revenue.shifted(Shift.PRIOR_YEAR))

All aggregates, including counts, return null when no rows match.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.conditions import Condition, all_of, matches_condition
from tallymart.measures.periods import Shift

# Built-in fact table available in every model, with one row per calendar day.
CALENDAR = "calendar"


def count_distinct_or_null(values: Column) -> Column:
    return F.nullif(F.count_distinct(values), F.lit(0))


class Measure(ABC):
    """A metric that can be evaluated for each group in a report."""

    @abstractmethod
    def aggregates(self) -> Iterator["Aggregate"]:
        """Yield the aggregates that this measure depends on."""

    @abstractmethod
    def map_aggregates(
        self, transform: Callable[["Aggregate"], "Aggregate"]
    ) -> "Measure":
        """Return this measure with `transform` applied to each aggregate."""

    @abstractmethod
    def build(self, resolve_aggregate: Callable[["Aggregate"], Column]) -> Column:
        """Build the measure's column expression, using `resolve_aggregate` to get each aggregate's column."""

    def sliced(self, by: Collection[str], filtered: Collection[str]) -> "Measure":
        """Resolve the measure for a report with the given grouping and filter columns."""
        return self

    def where(self, **overrides: Condition) -> "Measure":
        """Filter on non-date attributes. Each condition overrides the report's grouping and filters on its column."""
        overrides = {
            name: tuple(cond) if isinstance(cond, (list, set)) else cond
            for name, cond in overrides.items()
        }
        return self.map_aggregates(
            lambda agg: replace(
                agg, pins=tuple({**overrides, **dict(agg.pins)}.items())
            )
        )

    def ignoring(self, *columns: str) -> "Measure":
        """Ignore the report's grouping and filters on the given columns, which must be non-date attributes."""
        return self.map_aggregates(
            lambda agg: replace(agg, ignored=agg.ignored | set(columns))
        )

    def shifted(self, shift: Shift) -> "Measure":
        """Shift the measure's date range relative to the reporting period."""
        return self.map_aggregates(lambda agg: replace(agg, shift=shift))

    def dated_by(self, date_role: str) -> "Measure":
        """Use `date_role` as the date column for aggregates that do not already specify one."""
        return self.map_aggregates(lambda agg: replace(agg, role=agg.role or date_role))

    def column(self) -> Column:
        """Return an aggregate expression for `agg`, `rollup` or `cube` on a DataFrame with the fact columns.

        Only valid when no grouping column is overridden by `where`. `evaluate` does not have this restriction.
        """
        if not all(agg.is_plain for agg in self.aggregates()):
            raise ValueError(
                "This measure reads rows outside its own group; compute it with evaluate()"
            )
        return self.build(lambda agg: agg.function(agg.contribution({})))


@dataclass(frozen=True)
class Aggregate(Measure):
    """A measure that aggregates the SQL expression `value` over a fact table using `function`.

    If `fact` is itself a measure, its daily values are aggregated.
    """

    fact: "str | Measure"
    function: Callable[[Column], Column]
    value: str
    pins: tuple[tuple[str, Condition], ...] = ()
    ignored: frozenset[str] = frozenset()
    shift: Shift = Shift.NONE
    role: str | None = None

    def aggregates(self):
        yield self

    def map_aggregates(self, transform):
        return transform(self)

    def build(self, resolve_aggregate):
        return resolve_aggregate(self)

    @property
    def is_plain(self) -> bool:
        return (
            isinstance(self.fact, str)
            and self.fact != CALENDAR
            and self.shift is Shift.NONE
            and not self.ignored
        )

    def stored_facts(self) -> list[tuple[str, str]]:
        """Return the underlying (fact table, date role) pairs, resolving nested measures recursively."""
        if isinstance(self.fact, Measure):
            return [
                source
                for agg in self.fact.dated_by(self.role).aggregates()
                for source in agg.stored_facts()
            ]
        return [] if self.fact == CALENDAR else [(self.fact, self.role)]

    def disregards(self, column: str) -> bool:
        """Return whether this aggregate ignores grouping and filters on the given non-date column."""
        if isinstance(self.fact, Measure) and all(
            agg.disregards(column) for agg in self.fact.aggregates()
        ):
            return True
        return (
            self.fact == CALENDAR or column in self.ignored or column in dict(self.pins)
        )

    def applies(self, filters: Mapping[str, Condition]) -> Column:
        """Build the fact row predicate from the report's non-date filters and this aggregate's overrides."""
        active = {
            name: condition
            for name, condition in filters.items()
            if not self.disregards(name)
        }
        return all_of(
            matches_condition(F.col(name), condition)
            for name, condition in (*active.items(), *self.pins)
        )

    def contribution(self, filters: Mapping[str, Condition]) -> Column:
        """Return the value to aggregate for each fact row, or null if the row is filtered out."""
        return F.when(self.applies(filters), F.expr(self.value))


@dataclass(frozen=True)
class Formula(Measure):
    function: Callable[..., Column]
    inputs: tuple[Measure, ...]

    def aggregates(self):
        for measure in self.inputs:
            yield from measure.aggregates()

    def map_aggregates(self, transform):
        return Formula(
            self.function,
            tuple(measure.map_aggregates(transform) for measure in self.inputs),
        )

    def build(self, resolve_aggregate):
        return self.function(
            *(measure.build(resolve_aggregate) for measure in self.inputs)
        )

    def sliced(self, by, filtered):
        return Formula(
            self.function,
            tuple(measure.sliced(by, filtered) for measure in self.inputs),
        )


@dataclass(frozen=True)
class Selection(Formula):
    """A measure for the selected value of a report column.

    Resolves to the group's value if the report groups by the column, otherwise to `filtered` if it filters on the
    column, and to the base formula if it does neither.
    """

    selected: str
    filtered: Measure

    def sliced(self, by, filtered):
        if self.selected in by:
            return formula(lambda: F.col(self.selected))
        return (
            self.filtered if self.selected in filtered else super().sliced(by, filtered)
        )


def formula(function: Callable[..., Column], *inputs: Measure) -> Measure:
    """Create a derived measure by applying `function` to the columns of the input measures."""
    return Formula(function, inputs)


def total(fact: str | Measure, expr: str) -> Measure:
    """Sum a SQL expression over a fact table."""
    return Aggregate(fact, F.sum, expr)


def count_rows(fact: str | Measure) -> Measure:
    """Count fact rows. If `fact` is a measure, count the days on which it has a value."""
    return total(fact, "1")


def mean(fact: str | Measure, expr: str) -> Measure:
    """Average a SQL expression over a fact table, ignoring nulls."""
    return formula(
        lambda summed, count: summed.cast("double") / count,
        total(fact, expr),
        total(fact, f"nvl2({expr}, 1, NULL)"),
    )


def distinct_count(fact: str, expr: str) -> Measure:
    """Count the distinct non-null values of a SQL expression."""
    return Aggregate(fact, count_distinct_or_null, expr)


def daily_average(measure: Measure) -> Measure:
    """Average a measure's daily values, excluding days without a value."""
    return mean(measure, "value")


def selected_value(
    fact: str, column: str, unfiltered_label: str, fallback_label: str
) -> Measure:
    """Create a title measure showing a text slicer's selected value.

    Uses `fallback_label` if the filter matches multiple values or none, and `unfiltered_label` if there is no filter.
    """

    def get_single_value(
        min_value: Column, max_value: Column, null_count: Column
    ) -> Column:
        is_single = F.when(null_count.isNull(), min_value == max_value).otherwise(
            min_value.isNull()
        )
        return F.when(is_single, min_value).otherwise(fallback_label)

    bounds = Aggregate(fact, F.min, column), Aggregate(fact, F.max, column)
    filtered = formula(
        get_single_value, *bounds, total(fact, f"nvl2({column}, NULL, 1)")
    )
    return Selection(lambda: F.lit(unfiltered_label), (), column, filtered)


def selected_year() -> Measure:
    """Create a measure for the reporting period's year, which is null unless the period falls within a single year."""
    bounds = Aggregate(CALENDAR, F.min, "year(date)"), Aggregate(
        CALENDAR, F.max, "year(date)"
    )
    single_year = Formula(
        lambda min_year, max_year: F.when(min_year == max_year, min_year), bounds
    )
    return Selection(single_year.function, bounds, "year", single_year)
