"""Compute ranks and rank statistics from histograms.

Ranking over a global window runs in a single task. For a low-cardinality score, counting
the rows per value gives the same ranks, and only that histogram has to be sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.frames import explode_records


def with_rank(df: DataFrame, score_col: str, output_col: str) -> DataFrame:
    """Rank rows by a non-null, low-cardinality score. The highest score has rank 1, and ties share a rank."""
    # The unpartitioned window processes only one row per distinct score.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc(score_col)))
    ranks_df = (
        df.groupBy(score_col)
        .count()
        .select(score_col, (cumulative_count - F.col("count") + 1).alias(output_col))
    )
    return df.join(F.broadcast(ranks_df), score_col).select(*df.columns, output_col)


def roc_auc(df: DataFrame, label_col: str, score_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, class counts and mean score for each score column against a 0/1 label.

    AUC is the probability that a positive row scores higher than a negative one, with ties counting as half. It is
    null unless both classes are present.
    """
    scores_df = df.where(F.col(label_col).isNotNull()).select(
        label_col,
        explode_records(
            {"score": name, "value": F.col(name).cast("double")} for name in score_cols
        ),
    )
    histogram_df = scores_df.groupBy("score", "value").agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("score").orderBy("value"))
        - negatives / 2
    )
    return (
        histogram_df.withColumn("wins", positives * negatives_below)
        .groupBy("score")
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.try_divide(
                F.sum("wins"), F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("auc"),
            (
                F.sum(F.col("value") * (positives + negatives))
                / F.sum(positives + negatives)
            ).alias("mean_score"),
        )
    )
