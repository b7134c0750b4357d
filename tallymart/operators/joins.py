"""Join helpers with broadcast size checks and salting for skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if it would fill half a shuffle partition. This lower bound on the threshold limits the
# number of hot keys.
MIN_HOT_KEY_FRACTION = 0.0001
# Sketch counters per potential hot key. Keeps the count estimation error below a fifth of the threshold.
COUNTERS_PER_HOT_KEY = 20

# Compressed files can hold many more rows than their size suggests, so check the row count too unless they are small.
MAX_BROADCAST_ROWS = 500_000
SKIP_COUNT_MAX_BYTES = 1 << 18


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Whether that many copies of the rows stay within spark.sql.autoBroadcastJoinThreshold.

    The bound is the whole size of the files behind the rows, with no credit for filters or unused columns.
    Rows that do not come from files never fit, nor do more than MAX_BROADCAST_ROWS.
    """
    threshold = _get_sql_conf(df).autoBroadcastJoinThreshold()
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaf_nodes.apply(i).computeStats().sizeInBytes())
        for i in range(leaf_nodes.size())
    )
    if size_bytes * copies > threshold:
        return False
    return (
        size_bytes * copies <= SKIP_COUNT_MAX_BYTES
        or df.count() * copies <= MAX_BROADCAST_ROWS
    )


def find_hot_values(df: DataFrame, column: Column, min_fraction: float) -> list:
    """Find values that occur in roughly `min_fraction` of the rows or more, using a single-pass, fixed-size sketch."""
    k = math.ceil(1 / min_fraction)
    top_k = F.call_function(
        "approx_top_k", column, F.lit(k), F.lit(k * COUNTERS_PER_HOT_KEY)
    )
    value_counts, total_rows = df.agg(top_k, F.count("*")).first()
    return [
        value
        for value, count in value_counts
        if count > 1 and count >= min_fraction * total_rows
    ]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join with null keys matching each other, as in groupBy. Key columns are taken from the left side."""
    return _join(left, right, keys, how, nullable=keys)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join unaggregated rows to a lookup that has one row per key; `how` is left, inner, left_semi or left_anti.

    The lookup is broadcast if it is small enough. Otherwise hot keys are detected in one pass and salted: their rows
    are spread across all shuffle partitions and their lookup rows replicated to each, so no task gets a whole hot key.
    """
    nullable = keys if match_nulls else ()
    if fits_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, nullable)

    salted_df, replicated_df = _salt_hot_keys(
        df, lookup_df.withColumn("_found", F.lit(True)), keys
    )
    # Spark would push a semi- or anti-join below the salting, so express them as inner and outer joins.
    joined_df = _join(
        salted_df,
        replicated_df,
        [*keys, "_slot"],
        "left" if how in ("left", "left_anti") else "inner",
        nullable,
    )
    if how == "left_anti":
        joined_df = joined_df.where(F.col("_found").isNull())
    return (
        joined_df.select(*df.columns)
        if how in ("left_semi", "left_anti")
        else joined_df.drop("_slot", "_found")
    )


def _get_sql_conf(df: DataFrame):
    """Return the session's JVM SQLConf, which resolves units and fallback values."""
    return df.sparkSession._jsparkSession.sessionState().conf()


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Repartition both sides by the salt column `_slot`: a regular key uses one partition, a hot key all of them."""
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    num_partitions = _get_sql_conf(df).numShufflePartitions()
    is_hot = key_hash.isin(
        find_hot_values(df, key_hash, max(0.5 / num_partitions, MIN_HOT_KEY_FRACTION))
    )
    hash_partition = F.pmod(key_hash, F.lit(num_partitions)).cast("int")
    # Salting by input partition ID also spreads exact duplicates, and is deterministic across task retries.
    salted_df = df.withColumn(
        "_slot",
        F.when(is_hot, F.spark_partition_id() % num_partitions).otherwise(
            hash_partition
        ),
    )
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(num_partitions - 1))).otherwise(
        F.array(hash_partition)
    )
    replicated_df = lookup_df.withColumn("_slot", F.explode(salts))
    return salted_df.repartitionById(
        num_partitions, "_slot"
    ), replicated_df.repartitionById(num_partitions, "_slot")


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    nullable: Sequence[str],
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if key in nullable
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
