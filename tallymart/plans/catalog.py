"""Single entry point for evaluating all 94 bank and gym measures, with results in long format."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.conditions import Condition
from tallymart.functions.dates import MonthSpan
from tallymart.measures import Model, Shift, count_rows, evaluate
from tallymart.measures.definitions import CALENDAR
from tallymart.operators.frames import explode_records, union_all
from tallymart.plans.bank import measures as bank
from tallymart.plans.bank.books import read_valid_books
from tallymart.plans.gym import measures as gym
from tallymart.plans.gym.members import read_enriched_members
from tallymart.session import run_concurrently
from tallymart.sources.storage import materialize, new_scratch_path

Filters = Mapping[str, Condition]

# Model name -> (measure definitions, model loader, default grouping columns).
MODELS = {
    "bank": (bank.MEASURES, bank.open_bank_model, ("region", "year_month")),
    "gym": (gym.MEASURES, gym.open_gym_model, ("membership_plan", "year_month")),
}
# Per model: the calendar columns used as dashboard slicers, and the revenue measure.
SLICERS = {
    "bank": (
        "fiscal_year",
        "fiscal_quarter",
        "month_name",
        "day_of_week",
        "is_weekend",
    ),
    "gym": ("quarter_label", "month_name"),
}
REVENUE_MEASURES = {"bank": "revenue", "gym": "total_revenue_collected"}


def evaluate_measures(
    spark: SparkSession,
    data_dir: str | None = None,
    measures: Sequence[str] | None = None,
    by: Sequence[str] | None = None,
    filters: Filters | None = None,
    date_role: str | None = None,
    calendar: MonthSpan | None = None,
) -> DataFrame:
    """Evaluate measures by name. Defaults to all measures, grouped by month and region or plan.

    Returns one row per model, group and measure. `slice` holds the grouping keys as a JSON object; numeric results
    go in `value` and strings in `text`. The other arguments match `measures.evaluate`, which returns a typed
    column per measure instead, and must be valid for every model involved. If `calendar` is given, every measure
    is restricted to its months; otherwise all dates are included.
    """
    model_by_measure = {
        name: model
        for model, (definitions, _, _) in MODELS.items()
        for name in definitions
    }
    if unknown_measures := [
        name for name in measures or () if name not in model_by_measure
    ]:
        raise ValueError(
            f"Unknown measure {', '.join(unknown_measures)}. Choose from: {', '.join(model_by_measure)}"
        )

    results = []
    for model, (_, open_model, default_group_cols) in MODELS.items():
        if measure_names := [
            name
            for name in measures or model_by_measure
            if model_by_measure[name] == model
        ]:
            group_cols = default_group_cols if by is None else by
            wide_df = evaluate(
                open_model(spark, data_dir, calendar),
                measure_names,
                group_cols,
                filters,
                date_role,
            )
            results.append(_unpivot_measures(wide_df, model, group_cols))
    return union_all(results)


def calendar_slices(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return actual, YTD, prior-month, prior-year and budget revenue for every calendar slicer value.

    A value such as 'Monday' selects the matching dates in all years with fact rows. YTD ends on the last selected
    date, the prior month precedes the first, and the budget covers every month with a selected date. The gym has
    no budget. Each fact table is scanned once and pre-aggregated to daily or monthly totals shared by all slicers.
    """
    books = read_valid_books(spark, data_dir).with_unknown("branch_id", "account_id")
    scratch_dir = new_scratch_path(spark, "slices")
    valid_budget = books.budget.where(F.col("month").between(1, 12))
    totals = (
        books.actuals.groupBy("account_id", "posting_date", "year", "month").agg(
            F.sum("amount").alias("amount")
        ),
        valid_budget.groupBy("account_id", "year", "month").agg(
            F.sum("budget_amount").alias("budget_amount")
        ),
        read_enriched_members(spark, data_dir)
        .groupBy("signup_date")
        .agg(F.sum("total_revenue").alias("total_revenue")),
    )
    actuals, budget, signups = run_concurrently(
        spark, (partial(materialize, df, scratch_dir) for df in totals)
    )
    models = {
        "bank": bank.build_bank_model(replace(books, actuals=actuals, budget=budget)),
        "gym": gym.build_gym_model(signups),
    }
    tasks = (
        partial(_evaluate_by_slicer, name, model, slicer)
        for name, model in models.items()
        for slicer in SLICERS[name]
    )
    return union_all(run_concurrently(spark, tasks))


def _evaluate_by_slicer(name: str, model: Model, slicer: str) -> DataFrame:
    revenue = model.measures[REVENUE_MEASURES[name]]
    measures = {
        "revenue": revenue,
        "revenue_ytd": revenue.shifted(Shift.YEAR_TO_DATE),
        "revenue_pm": revenue.shifted(Shift.PRIOR_MONTH),
        "revenue_py": revenue.shifted(Shift.PRIOR_YEAR),
    }
    if "revenue_budget" in model.measures:
        measures["revenue_budget"] = "revenue_budget"
    slices = evaluate(
        model, measures | {"days": count_rows(CALENDAR)}, by=[slicer]
    ).where(F.col("days") > 0)
    id_cols = (
        F.lit(name).alias("model"),
        F.lit(slicer).alias("slicer"),
        F.col(slicer).cast("string").alias("label"),
    )
    return slices.select(*id_cols, *measures)


def _unpivot_measures(wide_df: DataFrame, model: str, by: Sequence[str]) -> DataFrame:
    def build_measure_record(name: str, data_type: str) -> dict[str, object]:
        value, text = (
            (F.lit(None), F.col(name))
            if data_type == "string"
            else (F.col(name), F.lit(None))
        )
        return {
            "measure": name,
            "value": value.cast("double"),
            "text": text.cast("string"),
        }

    group_json = (
        F.to_json(F.struct(*by), {"ignoreNullFields": "false"}) if by else F.lit("{}")
    )
    measure_records = explode_records(
        build_measure_record(name, data_type)
        for name, data_type in wide_df.dtypes[len(by) :]
    )
    return wide_df.withColumn("slice", group_json).select(
        F.lit(model).alias("model"), "slice", measure_records
    )
