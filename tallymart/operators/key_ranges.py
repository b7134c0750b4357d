"""Look up a batch's keys in a stored table without a full table scan or shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.conditions import any_of
from tallymart.operators.joins import MAX_BROADCAST_ROWS

BUCKET_BITS = 12
MAX_RANGES = 32


def filter_by_key_ranges(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return all stored rows whose integer key is in the batch. Large batches may also match rows with nearby keys.

    The batch's keys are reduced to a few range predicates, so Parquet statistics can skip row groups and pages. If keys
    increase over time, only the newest rows and those near each older key are read.
    """
    key_col = F.col(key)
    min_key, max_key, key_count = batch_df.agg(
        F.min(key_col), F.max(key_col), F.count(key_col)
    ).first()
    if not key_count:
        return stored_df.limit(0)
    bucket = F.shiftright(
        key_col, max((max_key - min_key).bit_length() - BUCKET_BITS, 0)
    )
    bucket_ranges = sorted(
        row[1:]
        for row in batch_df.groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    pruned_df = stored_df.where(
        any_of(
            key_col.between(*bounds) for bounds in _split_at_widest_gaps(bucket_ranges)
        )
    )
    if key_count > MAX_BROADCAST_ROWS:
        return pruned_df
    return pruned_df.join(F.broadcast(batch_df.select(key)), key, "left_semi").select(
        *stored_df.columns
    )


def _split_at_widest_gaps(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most MAX_RANGES covering ranges, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted(indices_by_gap[: MAX_RANGES - 1])
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip([0, *split_points], [*split_points, len(ranges)])
    ]
