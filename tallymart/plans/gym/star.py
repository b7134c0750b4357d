"""Load the denormalised member feed into a star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import date_key
from tallymart.operators.constraints import orphan_counts
from tallymart.operators.dedupe import first_per_key
from tallymart.operators.joins import join_lookup
from tallymart.plans.gym.members import (
    enrich,
    status,
    with_calendar_columns,
    join_dimensions,
)
from tallymart.plans.gym.schema import DIM_DATE, FACT_SUBSCRIPTIONS, NATURAL_KEYS
from tallymart.sources.feeds import GYM_MEMBERS
from tallymart.sources.storage import new_scratch_path, resolve_data_dir
from tallymart.sources.tables import Table, replace_tables


def _build_dimension(
    members: DataFrame, table: Table, natural_key: Sequence[str]
) -> DataFrame:
    """Build a dimension by deduplicating members on the natural key.

    The surrogate key is the first source row number for each natural key, which is unique and deterministic
    without a global sort.
    """
    keyed = members.where(F.col(natural_key[0]).isNotNull()).select(
        "member_row", *table.schema.names[1:]
    )
    return first_per_key(keyed, natural_key, ["member_row"]).withColumnRenamed(
        "member_row", table.key[0]
    )


def _build_date_dimension(members: DataFrame) -> DataFrame:
    """Build a date dimension of full calendar years, spanning the earliest to the latest signup or churn date."""
    min_date = F.min(F.least("signup_date", "churn_date"))
    max_date = F.max(F.greatest("signup_date", "churn_date"))
    years = members.agg(
        F.sequence(F.year(min_date), F.year(max_date)).alias("years")
    ).select(F.explode("years").alias("year"))
    days = F.sequence(
        F.make_date("year", F.lit(1), F.lit(1)),
        F.make_date("year", F.lit(12), F.lit(31)),
    )
    return with_calendar_columns(years.select(F.explode(days).alias("date")))


def load_star(
    spark: SparkSession, data_dir: str | None = None, star: str | None = None
) -> DataFrame:
    """Overwrite the member, plan, location and date dimensions and the subscription facts (one per source row).

    Returns the stored facts joined to the member, plan and location dimensions. If `star` is omitted,
    the tables are written to a new directory under spark.checkpoint.dir.
    """
    star_path = star or new_scratch_path(spark, "gym-star")
    has_trainer = F.col("has_personal_trainer")
    members = enrich(
        GYM_MEMBERS.read(spark, resolve_data_dir(spark, data_dir))
    ).withColumns(
        {
            "subscription_key": F.col("member_row"),
            "plan_name": F.col("membership_plan"),
            "location_name": F.col("home_location"),
            "has_personal_trainer": F.when(
                has_trainer.isin("Yes", "No"), has_trainer == "Yes"
            ),
            "signup_date_key": date_key("signup_date"),
            "churn_date_key": date_key("churn_date"),
            "status": status(),
        }
    )
    dimensions = {
        table: _build_dimension(members, table, key)
        for table, key in NATURAL_KEYS.items()
    }
    replace_tables({**dimensions, DIM_DATE: _build_date_dimension(members)}, star_path)

    facts = members
    for table, natural_key in NATURAL_KEYS.items():
        key_lookup = table.read(spark, star_path).select(*table.key, *natural_key)
        facts = join_lookup(facts, key_lookup, natural_key, match_nulls=True)
    FACT_SUBSCRIPTIONS.replace(facts, star_path)

    validate_foreign_keys(spark, star_path)
    return read_subscriptions(spark, star_path)


def validate_foreign_keys(spark: SparkSession, star: str) -> None:
    """Raise ValueError if any non-null foreign key in the fact table is missing from its dimension."""
    tables = {
        table.name: table.read(spark, star)
        for table in (FACT_SUBSCRIPTIONS, DIM_DATE, *NATURAL_KEYS)
    }
    violations = (
        orphan_counts(tables, FACT_SUBSCRIPTIONS.links)
        .where(F.col("orphan_rows") > 0)
        .collect()
    )
    if violations:
        details = ", ".join(
            f"{row.orphan_rows} in {row.column_name}" for row in violations
        )
        raise ValueError(
            f"{FACT_SUBSCRIPTIONS.path(star)} has keys that do not resolve: {details}"
        )


def read_subscriptions(spark: SparkSession, star: str) -> DataFrame:
    """Read the subscription facts with their surrogate keys and the matching member ID, plan name and location name."""
    return join_dimensions(spark, star).select(
        "subscription_key",
        *(table.key[0] for table in NATURAL_KEYS),
        *(natural_key[0] for natural_key in NATURAL_KEYS.values()),
        "signup_date_key",
        "churn_date_key",
        "status",
        "monthly_fee",
        "total_revenue",
    )
