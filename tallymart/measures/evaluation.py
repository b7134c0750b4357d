"""Evaluate measures for a set of grouping columns and filters.

Aggregates that use all grouping columns are computed as conditional aggregations in one groupBy over the union of
their facts. Those that ignore some grouping columns are aggregated at a coarser level and joined back. For time
shifts, facts are pre-aggregated by day or month, then mapped to the reporting periods that include them.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import MAXYEAR, MINYEAR
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallymart.functions.conditions import Condition, all_of, any_of, matches_condition
from tallymart.functions.dates import MonthSpan
from tallymart.functions.numeric import to_money
from tallymart.measures import periods
from tallymart.measures.definitions import (
    CALENDAR,
    Aggregate,
    Measure,
    count_distinct_or_null,
)
from tallymart.measures.periods import (
    DATE_ATTRIBUTES,
    DAY_GRAIN,
    MONTH_GRAIN,
    DateAttribute,
    Shift,
)
from tallymart.operators.calendar import days, generate_dates
from tallymart.operators.frames import union_all
from tallymart.operators.joins import join_null_safe


@dataclass(frozen=True)
class Model:
    """A semantic model: facts, the attributes they can be sliced by, and the measures defined on them.

    `read(fact, date_role, columns)` returns the fact's values with at least the requested attribute and date columns
    (year, month, date). The first of `date_roles` is the default. `monthly_facts` have no date column: a group of
    days includes the full value of each month it overlaps, exactly once.

    If set, `calendar` restricts all measures, including time-shifted ones, to its months. Otherwise no facts are
    excluded, and reporting periods are built from every day of each year that has facts.
    """

    spark: SparkSession
    measures: Mapping[str, Measure]
    attributes: Collection[str]
    date_roles: Sequence[str]
    calendar: MonthSpan | None
    read: Callable[[str, str, Sequence[str]], DataFrame]
    monthly_facts: Collection[str] = ()
    date_attributes: Mapping[str, DateAttribute] = field(
        default_factory=DATE_ATTRIBUTES.copy
    )


def evaluate(
    model: Model,
    measures: Iterable[str] | Mapping[str, str | Measure],
    by: Sequence[str] = (),
    filters: Mapping[str, Condition] | None = None,
    date_role: str | None = None,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the measures and return the `by` columns plus one column per measure.

    measures:  measure names from the model, or a mapping of output names to measure names or custom measures.
    by:        model attributes and date attributes to group by (see `periods.DATE_ATTRIBUTES`).
    filters:   per attribute, a value, a list of values or a predicate such as `lambda fee: fee > 50`.
    date_role: the date used to assign facts to periods, for measures that do not specify their own.
    groups:    the `by` values to report. Defaults to those for which at least one measure has rows.
    """
    filters = dict(filters or {})
    _validate_names(
        "attribute", [*by, *filters], [*model.attributes, *model.date_attributes]
    )
    _validate_names("date role", [date_role] if date_role else [], model.date_roles)
    requested = (
        dict(measures)
        if isinstance(measures, Mapping)
        else {name: name for name in measures}
    )
    _validate_names(
        "measure",
        [name for name in requested.values() if isinstance(name, str)],
        model.measures,
    )

    resolved = {}
    for name, measure in requested.items():
        measure = model.measures[measure] if isinstance(measure, str) else measure
        resolved[name] = measure.sliced(by, filters).dated_by(
            date_role or model.date_roles[0]
        )

    aggs = [agg for measure in resolved.values() for agg in measure.aggregates()]
    overridden = {name for agg in aggs for name in (*dict(agg.pins), *agg.ignored)}
    _validate_names("attribute to pin or ignore", sorted(overridden), model.attributes)

    evaluator = _ReportEvaluator(model, tuple(by), filters, aggs)
    measure_cols = (
        measure.build(lambda agg: F.col(evaluator.slots[agg])).alias(name)
        for name, measure in resolved.items()
    )
    result_df = evaluator.aggregate(groups).select(*by, *measure_cols)
    decimal_cols = [
        name
        for name in resolved
        if isinstance(result_df.schema[name].dataType, DecimalType)
    ]
    return result_df.withColumns({name: to_money(name) for name in decimal_cols})


def _validate_names(
    kind: str, names: Iterable[str], valid_names: Collection[str]
) -> None:
    if unknown := [name for name in names if name not in valid_names]:
        raise ValueError(
            f"Unknown {kind} {', '.join(unknown)}. Choose from: {', '.join(valid_names)}"
        )


def _group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


class _ReportEvaluator:
    """Computes the aggregates for one `evaluate` call. `slots` maps each aggregate to its output column name."""

    def __init__(
        self,
        model: Model,
        by: tuple[str, ...],
        filters: Mapping[str, Condition],
        aggs: list[Aggregate],
    ):
        self.model = model
        self.by = by
        self.dates = model.date_attributes
        self.period = {
            name: self.dates[name].column() for name in by if name in self.dates
        }
        self.filters = {
            name: condition
            for name, condition in filters.items()
            if name not in self.dates
        }
        self.date_filters = {
            name: condition for name, condition in filters.items() if name in self.dates
        }
        self.slots = {
            agg: f"_value{index}" for index, agg in enumerate(dict.fromkeys(aggs))
        }

    def aggregate(self, groups: DataFrame | None) -> DataFrame:
        """Return one row per group. Aggregates with the same grouping keys are computed together as one level."""
        aggs_by_level = _group_by(self.slots, self._keys_of)
        base_aggs = aggs_by_level.pop(self.by, [])
        if groups is None:
            base_aggs += self._presence(
                [agg for aggs in aggs_by_level.values() for agg in aggs],
                needed=not base_aggs,
            )
        result_df = self._totals(base_aggs, self.by, groups)
        for keys, aggs in aggs_by_level.items():
            totals_df = self._totals(aggs, keys)
            if keys:
                result_df = join_null_safe(result_df, totals_df, keys)
            else:
                grand_totals = totals_df.select(F.struct("*")).scalar()
                result_df = (
                    result_df.withColumn("_overall", grand_totals)
                    .select("*", "_overall.*")
                    .drop("_overall")
                )
        return result_df

    def _keys_of(self, agg: Aggregate) -> tuple[str, ...]:
        return tuple(
            name for name in self.by if name in self.dates or not agg.disregards(name)
        )

    def _presence(self, coarser_aggs: list[Aggregate], needed: bool) -> list[Aggregate]:
        """Register and return marker aggregates for the groups with fact rows, which coarser levels cannot identify.

        If no measure reads a fact, fall back to the groups of the model's first measure.
        """
        sources = dict.fromkeys(
            source for agg in coarser_aggs for source in agg.stored_facts()
        )
        if needed and not sources:
            first_measure = next(iter(self.model.measures.values())).dated_by(
                self.model.date_roles[0]
            )
            sources = next(first_measure.aggregates()).stored_facts()
        markers = [Aggregate(fact, F.max, "TRUE", role=role) for fact, role in sources]
        self.slots.update(
            {marker: f"_found{index}" for index, marker in enumerate(markers)}
        )
        return markers

    def _totals(
        self,
        aggs: list[Aggregate],
        keys: tuple[str, ...],
        groups: DataFrame | None = None,
    ) -> DataFrame:
        """Compute one level's aggregates. Explicit `groups` are unioned into the same shuffle to avoid a join."""
        aggs_by_source = _group_by(aggs, lambda agg: (agg.fact, agg.role))
        input_dfs = [
            self._contributions(fact, role, fact_aggs, keys)
            for (fact, role), fact_aggs in aggs_by_source.items()
        ]
        agg_exprs = [
            agg.function(F.col(self.slots[agg])).alias(self.slots[agg]) for agg in aggs
        ]
        if groups is None:
            return union_all(input_dfs).groupBy(*keys).agg(*agg_exprs)
        requested_df = groups.select(*keys, F.lit(True).alias("_listed"))
        totals_df = (
            union_all([*input_dfs, requested_df])
            .groupBy(*keys)
            .agg(*agg_exprs, F.max("_listed").alias("_listed"))
        )
        return totals_df.where("_listed")

    def _contributions(
        self, fact: str | Measure, role: str, aggs: list[Aggregate], keys: Sequence[str]
    ) -> DataFrame:
        """Return one fact's rows with the grouping keys and an input column for each aggregate."""
        shifts = [
            shift
            for shift in dict.fromkeys(agg.shift for agg in aggs)
            if shift is not Shift.NONE
        ]
        date_attributes = (
            self.dates[name] for name in (*self.period, *self.date_filters)
        )
        grain = periods.required_grain(
            date_attributes, by_month=bool(shifts or self.model.calendar)
        )
        if (
            grain == DAY_GRAIN
            and isinstance(fact, str)
            and fact in self.model.monthly_facts
        ):
            grain, shifts = MONTH_GRAIN, [Shift.NONE, *shifts]
        dimensions = [name for name in keys if name not in self.dates]
        # A nested measure's daily values are already filtered.
        filters = {} if isinstance(fact, Measure) else self.filters

        is_used = any_of(
            agg.applies(filters)
            for agg in {(agg.pins, agg.ignored): agg for agg in aggs}.values()
        )
        fact_df = self._read(fact, role, aggs, dimensions, grain).where(is_used)
        value_cols = [agg.contribution(filters).alias(self.slots[agg]) for agg in aggs]
        if shifts:
            return self._hand_to_readers(
                fact_df.select(*dimensions, *grain, *value_cols),
                aggs,
                shifts,
                dimensions,
                grain,
            )
        return fact_df.where(self._is_shown()).select(
            *dimensions, *self._own_period(), *value_cols
        )

    def _read(
        self,
        fact: str | Measure,
        role: str,
        aggs: list[Aggregate],
        dimensions: list[str],
        grain: tuple[str, ...],
    ) -> DataFrame:
        """Read the calendar, a measure's daily values or a model fact, with the required columns."""
        if fact == CALENDAR:
            return self._calendar
        if isinstance(fact, Measure):
            by = list(
                dict.fromkeys(
                    [
                        *dimensions,
                        *(name for agg in aggs for name, _ in agg.pins),
                        "date",
                    ]
                )
            )
            daily_df = evaluate(self.model, {"value": fact}, by, self.filters, role)
            return periods.with_date_columns(
                daily_df.where(F.col("value").isNotNull() & F.col("date").isNotNull()),
                "date",
            )
        # Request the same columns at every level so that Spark can reuse the fact's shuffle across levels.
        referenced_cols = [
            name
            for agg in self.slots
            if agg.fact == fact
            for name in (agg.value, *dict(agg.pins))
        ]
        attributes = [
            name
            for name in (*self.by, *self.filters, *referenced_cols)
            if name in self.model.attributes
        ]
        fact_df = self.model.read(fact, role, [*dict.fromkeys(attributes), *grain])
        return (
            fact_df.where(self.model.calendar.holds_month())
            if self.model.calendar
            else fact_df
        )

    def _hand_to_readers(
        self,
        df: DataFrame,
        aggs: list[Aggregate],
        shifts: list[Shift],
        dimensions: list[str],
        grain: tuple[str, ...],
    ) -> DataFrame:
        """Pre-aggregate by day or month, then fan out each row to its own period and those whose shifts include it.

        If `shifts` contains Shift.NONE, the unshifted periods are also looked up in the calendar.
        """
        agg_functions = {self.slots[agg]: agg.function for agg in aggs}
        distinct_cols = [
            name
            for name, function in agg_functions.items()
            if function is count_distinct_or_null
        ]
        agg_exprs = [
            function(name).alias(name)
            for name, function in agg_functions.items()
            if name not in distinct_cols
        ]
        preaggregated_df = df.groupBy(*dimensions, *grain, *distinct_cols).agg(
            F.count("*"), *agg_exprs
        )

        report_dates_df = self._calendar.where(self._is_shown())
        mapping_df = periods.build_period_mapping(
            report_dates_df, self.period, shifts, grain
        )
        target_periods = F.col("_readers")
        if Shift.NONE not in shifts:
            unshifted_period = F.when(
                self._is_shown(),
                F.struct(F.lit(Shift.NONE.name).alias("_shift"), *self._own_period()),
            )
            target_periods = F.coalesce(
                F.array_append(target_periods, unshifted_period),
                F.array(unshifted_period),
            )
        exploded_df = preaggregated_df.join(
            F.broadcast(mapping_df), list(grain), "left"
        ).withColumn("_reader", F.explode(target_periods))
        shift = F.col("_reader._shift")
        return exploded_df.where(shift.isNotNull()).select(
            *dimensions,
            *(F.col("_reader")[name].alias(name) for name in self.period),
            *(
                F.when(shift == agg.shift.name, F.col(self.slots[agg])).alias(
                    self.slots[agg]
                )
                for agg in aggs
            ),
        )

    @cached_property
    def _calendar(self) -> DataFrame:
        spark = self.model.spark
        span = self.model.calendar
        return periods.with_date_columns(
            (
                days(spark, span)
                if span
                else generate_dates(spark, self._years_with_facts())
            ),
            "date",
        )

    def _years_with_facts(self) -> list[int]:
        """Collect the distinct years of all model facts, under the default date role and any others the report uses."""
        model_measures = (
            measure.dated_by(self.model.date_roles[0])
            for measure in self.model.measures.values()
        )
        aggs = [
            *self.slots,
            *(agg for measure in model_measures for agg in measure.aggregates()),
        ]
        roles = {
            self.model.date_roles[0],
            *(role for agg in self.slots for _, role in agg.stored_facts()),
        }
        sources = sorted(
            {
                (fact, role)
                for agg in aggs
                for fact, role in agg.stored_facts()
                if role in roles
            }
        )
        years_df = union_all(
            self.model.read(fact, role, ["year"]).select("year")
            for fact, role in sources
        )
        return [
            row.year
            for row in years_df.where(F.col("year").between(MINYEAR, MAXYEAR))
            .distinct()
            .collect()
        ]

    def _own_period(self) -> list[Column]:
        return [expr.alias(name) for name, expr in self.period.items()]

    def _is_shown(self) -> Column:
        """Return a predicate for rows that pass the report's date filters."""
        return all_of(
            matches_condition(self.dates[name].column(), condition)
            for name, condition in self.date_filters.items()
        )
