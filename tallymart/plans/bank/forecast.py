"""Revenue forecast fitted on historical postings: branch level x monthly seasonality x annual growth.

Seasonality and growth are pooled across branches, since each branch has only one or two observations per
calendar month. The level is the median of a branch's deseasonalized, detrended monthly revenue. Unlike in a
seasonal naive forecast, a closure of a few weeks or a late opening does not bias the next year downward.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan, year_month_of
from tallymart.functions.numeric import or_zero
from tallymart.operators.calendar import expand_by_month
from tallymart.operators.frames import explode_records
from tallymart.plans.bank.books import read_valid_books
from tallymart.plans.bank.schema import REPORT_YEAR, REVENUE
from tallymart.sources.storage import materialize, new_scratch_path, scratch_folder
from tallymart.sources.tables import Table

MAX_REVENUE_RATIO = 3.0

FORECAST = Table(
    "revenue_forecast",
    """branch_id string, year_month string, actual_revenue decimal(28,2), prior_year_revenue decimal(28,2),
    forecast_revenue double""",
)
FORECAST_ERRORS = Table(
    "revenue_forecast_errors",
    "method string, branch_months bigint, absolute_error double, error_pct double",
)


@dataclass(frozen=True)
class SeasonalTrend:
    """Parameters shared by all branches: twelve seasonal factors, starting in January, and an annual growth factor."""

    season: tuple[float, ...]
    growth: float

    def factor(self, forecast_year: int) -> Column:
        """Return the multiplier for a row's `year` and `month`, relative to an average month of the forecast year."""
        seasonal_factor = F.element_at(F.lit(list(self.season)), F.col("month"))
        return seasonal_factor * F.pow(
            F.lit(self.growth), F.col("year") - forecast_year
        )


def _clipped_ratio(base: Column) -> Column:
    """Return the ratio of monthly revenue to `base`, clipped so that outliers do not dominate the mean."""
    ratio = F.col("actual").cast("double") / base.cast("double")
    clipped = F.least(
        F.greatest(ratio, F.lit(1 / MAX_REVENUE_RATIO)), F.lit(MAX_REVENUE_RATIO)
    )
    return F.when((F.col("actual") > 0) & (base > 0), clipped)


def _moments(effect_col: str) -> Column:
    """Aggregate the count, sum and sum of squares. Decimals make the result independent of summation order."""
    value = F.col(effect_col).cast("decimal(9,8)")
    return F.array(
        *(
            or_zero(total).cast("double")
            for total in (F.count(value), F.sum(value), F.sum(value * value))
        )
    )


def _shrunk_means(moments: np.ndarray) -> np.ndarray:
    """Shrink each sample mean toward 0 to the extent that within-sample variance could explain it."""
    counts, sums, sum_squares = moments.T
    has_data = counts > 0
    degrees_of_freedom = np.maximum(counts - 1, 0).sum()
    if not degrees_of_freedom:
        return np.zeros(len(moments))
    means = sums / np.maximum(counts, 1)
    noise_var = (
        max((sum_squares - sums * means).sum(), 0)
        / degrees_of_freedom
        / np.maximum(counts, 1)
    )
    # With no true effect, the expected squared mean equals the noise variance. Only the excess beyond two
    # standard deviations above that counts as signal.
    signal_var = (means**2 - noise_var * (1 + 2 * math.sqrt(2 / has_data.sum())))[
        has_data
    ].mean()
    return (
        means * signal_var / (signal_var + noise_var)
        if signal_var > 0
        else np.zeros(len(moments))
    )


def fit_seasonal_trend(history: DataFrame) -> SeasonalTrend:
    """Estimate seasonality and growth from the `actual` revenue per branch, year and month.

    Seasonality compares each month with its branch's yearly average, and growth uses only months that a branch
    has in both years, so openings and closures bias neither. Sparse or noisy history yields factors close to 1.
    """
    current_year_window = (
        Window.partitionBy("branch_id").orderBy("year").rangeBetween(0, 0)
    )
    prior_year_window = (
        Window.partitionBy("branch_id").orderBy(_position()).rangeBetween(-12, -12)
    )
    effects = history.select(
        "month",
        (_clipped_ratio(F.avg("actual").over(current_year_window)) - 1).alias("season"),
        F.log(_clipped_ratio(F.max("actual").over(prior_year_window))).alias("growth"),
    )
    seasonal_moments = np.zeros((12, 3))
    growth_moments = np.zeros((12, 3))
    for month, *moments in (
        effects.groupBy("month").agg(_moments("season"), _moments("growth")).collect()
    ):
        seasonal_moments[month - 1], growth_moments[month - 1] = moments
    (log_growth,) = _shrunk_means(growth_moments.sum(axis=0, keepdims=True))
    return SeasonalTrend(
        tuple((1 + _shrunk_means(seasonal_moments)).tolist()), math.exp(log_growth)
    )


def _position() -> Column:
    return F.col("year") * 12 + F.col("month")


def forecast_year(monthly: DataFrame, year: int) -> DataFrame:
    """Forecast monthly revenue in `year` for each branch with history. That year's actuals are reported but not fitted."""
    is_history = F.col("year") < year
    seasonal_trend = fit_seasonal_trend(monthly.where(is_history))
    # A branch has at most twelve rows per year, which bounds the memory used by the median and the map.
    branch_levels = monthly.groupBy("branch_id").agg(
        F.median(
            F.when(is_history, F.col("actual") / seasonal_trend.factor(year))
        ).alias("level"),
        F.map_from_entries(F.collect_list(F.struct(_position(), "actual"))).alias(
            "posted"
        ),
    )
    return expand_by_month(
        branch_levels.where(F.col("level").isNotNull()), MonthSpan.of_years(year)
    ).select(
        "branch_id",
        year_month_of().alias("year_month"),
        F.try_element_at("posted", _position()).alias("actual_revenue"),
        F.try_element_at("posted", _position() - 12).alias("prior_year_revenue"),
        (F.col("level") * seasonal_trend.factor(year)).alias("forecast_revenue"),
    )


def compare_errors(forecast: DataFrame) -> DataFrame:
    """Compare forecast error with a prior-year baseline, over months with both actual and prior-year revenue."""
    actual = F.col("actual_revenue")
    methods = {"forecast": "forecast_revenue", "prior_year": "prior_year_revenue"}
    totals = forecast.dropna(subset=["actual_revenue", "prior_year_revenue"]).agg(
        F.count("*").alias("branch_months"),
        F.sum(F.abs(actual)).cast("double").alias("volume"),
        *(
            F.sum(F.abs(F.col(prediction_col) - actual)).cast("double").alias(method)
            for method, prediction_col in methods.items()
        ),
    )
    errors = totals.select(
        "branch_months",
        "volume",
        explode_records(
            {"method": name, "absolute_error": F.col(name)} for name in methods
        ),
    )
    return FORECAST_ERRORS.conform(
        errors.withColumn("error_pct", 100 * F.try_divide("absolute_error", "volume"))
    )


def forecast_revenue(
    spark: SparkSession,
    data_dir: str | None = None,
    output: str | None = None,
    year: int = REPORT_YEAR,
    history_years: int = 2,
) -> DataFrame:
    """Forecast each branch's monthly revenue for a year from the preceding years, and return the forecast.

    Writes the `revenue_forecast` and `revenue_forecast_errors` tables to `output`. If `output` is omitted,
    writes both to a new directory under spark.checkpoint.dir.
    """
    location = output or new_scratch_path(spark, "bank-forecast")
    books = (
        read_valid_books(spark, data_dir)
        .of_years(year - history_years, year)
        .of_categories(REVENUE)
    )
    with scratch_folder(spark) as scratch_dir:
        monthly = materialize(
            books.actual_totals("branch_id", "year", "month"), scratch_dir
        )
        FORECAST.replace(forecast_year(monthly, year), location)
    forecast = FORECAST.read(spark, location)
    FORECAST_ERRORS.replace(compare_errors(forecast), location)
    return forecast


def forecast_errors(
    spark: SparkSession,
    data_dir: str | None = None,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Run the forecast and return its error metrics alongside those of the prior-year baseline."""
    location = output or new_scratch_path(spark, "bank-forecast")
    forecast_revenue(spark, data_dir, location, year)
    return FORECAST_ERRORS.read(spark, location)
