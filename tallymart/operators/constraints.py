"""Data quality checks for constraints that a database would enforce but Parquet does not."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.conditions import Condition, matches_condition
from tallymart.functions.numeric import or_zero, sum_if
from tallymart.operators.frames import create_literal_df, explode_records, union_all


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str

    @property
    def target(self) -> str:
        return f"{self.parent}.{self.parent_column}"


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def null_counts(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `total_rows` and `null_rows` for each of the given columns."""
    counts_df = df.selectExpr(
        "count(*) AS total_rows",
        *(f"count(*) - count(`{name}`) AS `{name}`" for name in columns),
    )
    unpivoted_df = counts_df.unpivot(
        "total_rows", list(columns), "column_name", "null_rows"
    )
    return unpivoted_df.select(
        F.lit(table_name).alias("table_name"), "column_name", "total_rows", "null_rows"
    )


def text_lengths(
    table_name: str, df: DataFrame, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return each column's character limit (`width`), maximum observed length (`longest`) and `overlong_rows` count."""
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(max_length).alias("width"),
            F.max(F.length(name)).alias("longest"),
            F.count_if(F.length(name) > max_length).alias("overlong_rows"),
        )
        for name, max_length in max_lengths.items()
    )
    return df.agg(F.array(*column_stats).alias("findings")).select(F.inline("findings"))


def find_duplicate_keys(table_name: str, df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated non-null key value with its `row_count` and number of distinct rows (`versions`).

    Exact duplicates are aggregated before versions are counted, so a hot key's rows are never collected in one task.
    """
    versions_df = (
        df.where(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    key_counts_df = versions_df.groupBy(key).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("versions")
    )
    return key_counts_df.where(F.col("row_count") > 1).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"),
        "row_count",
        "versions",
    )


def count_duplicate_values(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Return one row with `repeated_values`, the number of distinct non-null values that occur more than once."""
    counts_df = df.where(F.col(column).isNotNull()).groupBy(column).count()
    duplicate_count = F.count_if(F.col("count") > 1).alias("repeated_values")
    return counts_df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        duplicate_count,
    )


def find_invalid_values(
    table_name: str, df: DataFrame, rules: Mapping[str, Condition]
) -> DataFrame:
    """Return each non-null `bad_value` that fails its column's rule, with its `row_count`, in a single scan."""
    violations = explode_records(
        {
            "column_name": name,
            "bad_value": F.when(
                ~matches_condition(F.col(name), rule), F.col(name).cast("string")
            ),
        }
        for name, rule in rules.items()
    )
    return (
        df.select(F.lit(table_name).alias("table_name"), violations)
        .where(F.col("bad_value").isNotNull())
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def orphan_counts(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the non-null `checked_rows`, `orphan_rows` and distinct `orphan_values` for each foreign key.

    Each child table is scanned once and aggregated to its distinct key values before a single join to the parents,
    so a hot key contributes only one row to the join.
    """
    child_tables = dict.fromkeys(fk.table for fk in foreign_keys)
    child_keys_df = union_all(
        _value_counts(tables[name], [fk for fk in foreign_keys if fk.table == name])
        for name in child_tables
    )
    parents = {
        fk.target: (tables[fk.parent], F.col(fk.parent_column)) for fk in foreign_keys
    }
    parent_keys_df = union_all(
        df.select(F.lit(target).alias("target"), key.cast("string").alias("value"))
        for target, (df, key) in parents.items()
    )
    joined_df = child_keys_df.join(
        parent_keys_df.distinct().withColumn("is_known", F.lit(True)),
        ["target", "value"],
        "left",
    )
    zero_counts_df = create_literal_df(
        child_keys_df.sparkSession,
        (
            {
                "table_name": fk.table,
                "column_name": fk.column,
                "count": 0,
                "is_known": True,
            }
            for fk in foreign_keys
        ),
    )
    is_orphan = F.col("is_known").isNull()
    return (
        union_all([joined_df, zero_counts_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("checked_rows"),
            or_zero(sum_if(is_orphan, "count")).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )


def _value_counts(df: DataFrame, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count the rows per non-null value of each foreign key column in one table."""
    columns = [fk.column for fk in foreign_keys]
    counts_df = df.groupingSets([[name] for name in columns], *columns).count()
    values = explode_records(
        {
            "table_name": fk.table,
            "column_name": fk.column,
            "target": fk.target,
            "value": F.col(fk.column).cast("string"),
        }
        for fk in foreign_keys
    )
    return counts_df.select(values, "count").where(F.col("value").isNotNull())
