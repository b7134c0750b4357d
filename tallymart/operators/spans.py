"""Monthly aggregations over rows that each cover a range of months.

A span is a row with `first_month` and `last_month`, both inclusive month indexes. Exploding every span
into its months before the shuffle would multiply the data volume, so spans are merged first and only the
merged rows are exploded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS_PER_BITMAP = 60


def explode_months() -> Column:
    """Return a generator expression that emits one row per month index in the span."""
    return F.explode(F.sequence("first_month", "last_month"))


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def count_distinct_per_month(
    spans: DataFrame, group_cols: Sequence[str], entity_col: str, origin: int, name: str
) -> DataFrame:
    """Return the exact distinct count of entities whose spans cover each month, per group and `month`.

    Each entity's months are encoded as bitmaps, with 60 months per long, starting at the month `origin`. No span
    may start before `origin`. A bitwise OR aggregation merges any number of overlapping spans per entity.
    """
    start = F.col("first_month") - origin
    end = F.col("last_month") - origin
    offset = F.col("word") * MONTHS_PER_BITMAP
    word_indexes = F.sequence(
        (start / MONTHS_PER_BITMAP).cast("int"), (end / MONTHS_PER_BITMAP).cast("int")
    )
    start_bit = F.greatest(start - offset, F.lit(0))
    end_bit = F.least(end - offset + 1, F.lit(MONTHS_PER_BITMAP))

    bitmap_counts = (
        spans.withColumn("word", F.explode(word_indexes))
        .groupBy(*group_cols, entity_col, "word")
        .agg(F.bit_or(_bit_mask(end_bit) - _bit_mask(start_bit)).alias("months"))
        .groupBy(*group_cols, "word", "months")
        .count()
    )
    return (
        bitmap_counts.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(MONTHS_PER_BITMAP - 1)))
        )
        .where(F.getbit("months", "bit") == 1)
        .groupBy(*group_cols, (origin + offset + F.col("bit")).alias("month"))
        .agg(F.sum("count").alias(name))
    )
