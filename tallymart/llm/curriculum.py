"""Mix data sources according to target weights that change during training.

A source's schedule lists its weights at evenly spaced points from the start of training to the end, with linear
interpolation in between. The area under the schedule determines the source's share of the mix. The normalised
cumulative area is the fraction of the source's words consumed by a given time, so inverting it gives each document's
position in training.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.runtime import pack_input_columns, unpack_input_columns, workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAN_COLUMNS = ("size", "source_size", "target", "positions")


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(column, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign training positions to each document (doc_id, source, text).

    `schedules` has one row (source, schedule array<double>) per source. A total of `budget` times the corpus size is
    split among the sources in proportion to the areas under their schedules. Each source is capped at `max_epochs`
    times its own size, and the excess is redistributed. `size` is the document size expression (default: word count).

    Adds the columns `size`, `source_size`, the source's `target`, and `positions`: one value between 0 and 1 for each
    time the document is sampled. Documents are sampled whole, in an order determined by the seed, so each source meets
    its target to within half a document, and the result does not depend on how the input is partitioned.

    A null source is treated as a regular source. A source with a missing or empty schedule is not sampled. Null and
    negative weights count as 0, and if a source has multiple schedules, the maximum is used. Null or empty texts have
    size 0. Duplicate rows and rows with null or duplicate ids are treated as separate documents. Empty input returns
    an empty result. Existing columns with the same name as an output column are overwritten.
    """
    spark = docs.sparkSession
    # Slices are contiguous ranges of a source's random order. They spread a large source across tasks to avoid skew.
    slice_bits = (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    doc_size = F.coalesce(
        (word_count() if size is None else size).cast("long"), F.lit(0)
    )
    sized = docs.select(
        pack_input_columns(), "doc_id", "source", doc_size.alias("size")
    )
    hashed = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    sliced = hashed.withColumn(
        "slice",
        F.struct("source", F.shiftright("draw", 64 - slice_bits).alias("number")),
    )

    with workspace(spark, "curriculum") as work:
        slices = work.save(
            sliced.groupBy("slice").agg(F.sum("size").alias("slice_size"))
        )
        sources = work.save(_compute_source_weights(slices, schedules))
        targets = sources.withColumn(
            "target", _allocate_budget(sources, budget, max_epochs)
        )
        source_window = Window.partitionBy("slice.source").orderBy("slice.number")
        offsets = slices.withColumn(
            "slice_start", F.sum("slice_size").over(source_window) - F.col("slice_size")
        )
        slice_plan = work.keep(
            offsets.join(
                targets, F.col("slice.source").eqNullSafe(F.col("source"))
            ).drop("source")
        )

    slice_window = (
        Window.partitionBy("slice")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        F.col("slice_start") + F.sum("size").over(slice_window) - F.col("size") / 2
    )
    with_midpoints = sliced.join(slice_plan, "slice").withColumn("middle", midpoint)
    epoch_offsets = F.array(
        *(F.col("middle") + epoch * F.col("source_size") for epoch in range(max_epochs))
    )
    sampled_offsets = F.filter(epoch_offsets, lambda offset: offset < F.col("target"))
    positions = F.transform(
        sampled_offsets,
        lambda offset: _schedule_time_at_share(offset / F.col("target")),
    )
    return unpack_input_columns(
        with_midpoints.withColumn("positions", positions), PLAN_COLUMNS
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per document sample, range-partitioned and sorted by `position`."""
    samples = plan.withColumn("position", F.explode("positions")).drop(*PLAN_COLUMNS)
    return samples.repartitionByRange("position", "doc_id").sortWithinPartitions(
        "position", "doc_id"
    )


def _compute_source_weights(slices: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, schedule `knots`, cumulative `areas` at each knot, and mean `weight`."""
    sizes = slices.groupBy(F.col("slice.source").alias("source")).agg(
        F.sum("slice_size").alias("source_size")
    )
    deduped_schedules = schedules.groupBy(F.col("source").alias("scheduled")).agg(
        F.max("schedule").alias("schedule")
    )
    weights = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    flat_schedule = F.array_repeat(F.coalesce(F.get(weights, 0), F.lit(0.0)), 2)
    knots = F.col("knots")
    n_segments = F.size("knots") - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), n_segments),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(acc, acc[i - 1] + (knots[i - 1] + knots[i]) / 2),
    )
    return (
        sizes.join(
            deduped_schedules, F.col("source").eqNullSafe(F.col("scheduled")), "left"
        )
        .select(
            "source",
            "source_size",
            F.when(F.size(weights) > 1, weights)
            .otherwise(flat_schedule)
            .alias("knots"),
        )
        .withColumn("areas", areas)
        .withColumn("weight", F.element_at("areas", -1) / n_segments)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute targets by raising the words per unit weight until the budget is spent or every source is capped."""
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = limit <= words_per_weight * weight
        total, allocated, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (budget * total - allocated) / uncapped_weight)
            <= words_per_weight
        ):
            return F.least(limit, words_per_weight * weight)
        words_per_weight = next_rate


def _schedule_time_at_share(share: Column) -> Column:
    """Return the training time (0 to 1) at which the given share of a source's target has been consumed."""
    knots, areas = F.col("knots"), F.col("areas")
    target_area = share * F.element_at(areas, -1)
    segment = F.greatest(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, F.lit(0)
    )
    remaining = target_area - areas[segment]
    start = knots[segment]
    slope = knots[segment + 1] - knots[segment]
    # Solve start * x + slope * x^2 / 2 = remaining, using the form of the root that is also valid for zero slope.
    offset = F.try_divide(
        2 * remaining,
        start + F.sqrt(F.greatest(start * start + 2 * slope * remaining, F.lit(0.0))),
    )
    return (segment + F.coalesce(offset, F.lit(0.0))) / (F.size(knots) - 1)
