"""Deduplicate rows by key, keeping the first occurrence."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.conditions import all_of
from tallymart.operators.chains import CLAIMS_PER_TASK, settle_chains
from tallymart.operators.frames import union_all
from tallymart.operators.joins import join_lookup
from tallymart.session import run_concurrently
from tallymart.sources.storage import materialize

# Join iterations continue while each leaves at most this fraction of candidates unresolved, keeping total work linear.
MAX_UNRESOLVED_FRACTION = 0.75


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. `order_by` must break all ties within a key.

    Spark applies the rank limit in each task before the shuffle (a partial WindowGroupLimit), so even a hot key
    with a third of all rows shuffles only one row per task. Columns that the caller does not use are also pruned.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_position", row_number)
        .where(F.col("_position") == 1)
        .drop("_position")
    )


def exclude_existing_keys(
    rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows that match `existing_df` on any of the unique `keys`."""
    for key in keys:
        rows = join_lookup(rows, existing_df.select(key), [key], "left_anti")
    return rows


def deduplicate_on_unique_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    folder: str,
    per_task: int = CLAIMS_PER_TASK,
) -> DataFrame:
    """Deduplicate rows as if inserting them one by one into a table with multiple unique keys, ignoring conflicts.

    A row is kept unless an earlier *kept* row shares one of its keys. Rejected rows block nothing, so conflicts can
    form dependency chains of any length. Only the first row of each key combination is a candidate, and most
    candidates share no key with another. Only the rest go through conflict resolution.

    `order_col` must be a unique integer column. Intermediate tables are written to `folder` and read by the result.
    """
    candidates_df = materialize(
        rows.groupBy(*keys).agg(F.min(order_col).alias(order_col)), folder
    )
    flagged_df = _flag_key_conflicts(candidates_df, keys, folder)
    conflicts_df = materialize(
        flagged_df.where("_contested").drop("_contested"), folder
    )
    accepted_df = union_all(
        [
            flagged_df.where(~F.col("_contested")),
            *_resolve_key_conflicts(conflicts_df, keys, order_col, folder, per_task),
        ]
    )
    return rows.join(accepted_df.select(order_col), order_col, "left_semi")


def _flag_key_conflicts(
    candidates_df: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Add a `_contested` flag for candidates that share a key value with another candidate."""

    def find_duplicate_values(key: str) -> DataFrame:
        key_flags_df = candidates_df.groupBy(key).agg(
            (F.count("*") > 1).alias(f"_shared_{key}")
        )
        return materialize(key_flags_df.where(f"_shared_{key}"), folder)

    flagged_df = candidates_df
    for key, duplicates_df in zip(
        keys,
        run_concurrently(
            candidates_df.sparkSession,
            (partial(find_duplicate_values, key) for key in keys),
        ),
    ):
        flagged_df = join_lookup(flagged_df, duplicates_df, [key])
    has_conflict = F.coalesce(*(f"_shared_{key}" for key in keys), F.lit(False))
    return flagged_df.select(*candidates_df.columns, has_conflict.alias("_contested"))


def _resolve_key_conflicts(
    candidates_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    folder: str,
    per_task: int,
) -> Iterator[DataFrame]:
    """Yield the candidates accepted in each iteration.

    A candidate is accepted if it is the earliest on all its keys, and those that conflict with it are dropped. Typical
    conflicts and hot keys resolve in a few iterations. Long chains converge slowly, so they fall back to an ordered scan.
    """
    count_before = candidates_df.count()
    while count_before:
        joined_df = candidates_df
        for key in keys:
            joined_df = join_lookup(
                joined_df,
                candidates_df.groupBy(key).agg(
                    F.min(order_col).alias(f"_earliest_{key}")
                ),
                [key],
            )
        is_earliest = all_of(
            F.coalesce(f"_earliest_{key}", order_col) == F.col(order_col)
            for key in keys
        )
        accepted_df = materialize(
            joined_df.where(is_earliest).select(*candidates_df.columns), folder
        )
        yield accepted_df
        candidates_df = materialize(
            exclude_existing_keys(candidates_df, accepted_df, keys), folder
        )
        if (
            count_after := candidates_df.count()
        ) > MAX_UNRESOLVED_FRACTION * count_before:
            yield settle_chains(candidates_df, keys, order_col, folder, per_task)
            return
        count_before = count_after
