"""Densify sparse data into complete grids for charts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_grid(
    df: DataFrame, series_col: str, axis_col: str, latest: int | None = None
) -> DataFrame:
    """Return a row for every combination of `series_col` and `axis_col`, filling missing values with nulls.

    `df` must have at most one row per combination; null is treated as a regular series or axis value.
    The axis must have low cardinality (e.g. months or tiers). There may be any number of series.
    If `latest` is set, only that many of the highest axis values are kept, but all series are retained.
    """
    value_cols = [name for name in df.columns if name not in (series_col, axis_col)]
    point = F.struct(
        F.struct(axis_col).alias("position"), F.struct(*value_cols).alias("values")
    )
    series_df = df.groupBy(series_col).agg(
        F.map_from_entries(F.collect_list(point)).alias("points")
    )

    # Derive the axis from the aggregated series so that Spark reuses the shuffle instead of computing the input twice.
    positions_df = series_df.select(
        F.explode_outer(F.map_keys("points")).alias("position")
    )
    positions_desc = F.sort_array(F.collect_set("position"), asc=False)
    axis_values = positions_df.agg(
        F.slice(positions_desc, 1, latest) if latest else positions_desc
    ).scalar()

    grid_df = series_df.withColumn("axis", axis_values).select(
        series_col, "points", F.explode("axis").alias("position")
    )
    filled_df = grid_df.select(
        series_col, "position", F.try_element_at("points", "position").alias("values")
    )
    return filled_df.select(series_col, "position.*", "values.*")
