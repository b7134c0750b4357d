"""Score and rank former members for win-back outreach."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.labels import bucket_by_lower_bound
from tallymart.functions.numeric import or_zero
from tallymart.operators.dedupe import first_per_key
from tallymart.operators.ranking import with_rank
from tallymart.plans.gym.members import (
    CALENDAR_SPAN,
    is_active,
    is_churned,
    read_enriched_members,
)
from tallymart.sources.storage import (
    child,
    materialize,
    new_scratch_path,
    replace_table,
    scratch_folder,
)

AS_OF = CALENDAR_SPAN.last_day

# Maximum points per RFM component, and the threshold for zero points (recency) or full points (frequency, value).
RECENCY_POINTS, COLD_AFTER_DAYS = 40, 730
FREQUENCY_POINTS, REGULAR_VISITS = 30, 12
VALUE_POINTS, TOP_FEE = 30, 80
# Minimum score for each priority.
PRIORITIES = {70: "High", 50: "Medium"}

OUTPUT_COLUMNS = (
    "member_row",
    "member_id",
    "full_name",
    "home_location",
    "membership_plan",
    "churn_date",
    "churn_reason",
    "avg_monthly_visits",
    "monthly_fee",
    "total_revenue",
)


def _scaled_points(value: Column, upper_bound: int, max_points: int) -> Column:
    """Clamp `value` to [0, `upper_bound`] and scale it to [0, `max_points`], rounding down. Null scores 0."""
    clamped = F.least(F.greatest(or_zero(value), F.lit(0)), F.lit(upper_bound))
    return F.floor(clamped * max_points / upper_bound).cast("int")


def _get_former_members(members: DataFrame) -> DataFrame:
    """Return the latest churned row per member ID, excluding members with an active row as they have rejoined."""
    active_then_latest = [is_churned(), F.desc_nulls_last("churn_date"), "member_row"]
    deduplicated = first_per_key(
        members.where(is_churned() | is_active()), ["member_id"], active_then_latest
    )
    return deduplicated.where(is_churned()).select(*OUTPUT_COLUMNS)


def win_back_list(
    spark: SparkSession,
    data_dir: str | None = None,
    as_of: date = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Return each former member with a win-back score from 0 to 100, a priority and a rank. Ties share a rank.

    The score favours members who churned shortly before `as_of`, visited often and paid a high fee. The result
    overwrites `<output>/win_back_list`; `output` defaults to a new directory under spark.checkpoint.dir.
    """
    days_since_churn = F.datediff(F.lit(as_of), "churn_date")
    score_components = {
        "recency_points": _scaled_points(
            COLD_AFTER_DAYS - days_since_churn, COLD_AFTER_DAYS, RECENCY_POINTS
        ),
        "frequency_points": _scaled_points(
            F.col("avg_monthly_visits"), REGULAR_VISITS, FREQUENCY_POINTS
        ),
        "value_points": _scaled_points(F.col("monthly_fee"), TOP_FEE, VALUE_POINTS),
    }
    scored = (
        _get_former_members(read_enriched_members(spark, data_dir))
        .withColumns({"days_since_churn": days_since_churn, **score_components})
        .withColumn("win_back_score", sum(F.col(name) for name in score_components))
        .withColumn(
            "priority", bucket_by_lower_bound("win_back_score", PRIORITIES, "Low")
        )
    )
    with scratch_folder(spark) as scratch_dir:
        # Materialize first because ranking scans its input twice.
        ranked = with_rank(
            materialize(scored, scratch_dir), "win_back_score", "win_back_rank"
        )
        stored = replace_table(
            ranked,
            child(output or new_scratch_path(spark, "gym-win-back"), "win_back_list"),
        )
    return stored.orderBy("win_back_rank", "member_row")
