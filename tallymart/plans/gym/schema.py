"""Gym star schema: a subscription fact table with member, plan, location and date dimensions."""

from tallymart.sources.tables import Table

DIM_DATE = Table(
    "dim_date",
    """date_key int, full_date date, year int, quarter int, month_num int, month_name string, week_num int,
    day_of_week string, is_weekend boolean, year_month string, quarter_label string""",
    key=("date_key",),
)
DIM_MEMBERS = Table(
    "dim_members",
    """member_key bigint NOT NULL, member_id string NOT NULL, full_name string, age_group string, gender string,
    state string, home_location string, referral_source string, has_personal_trainer boolean,
    favourite_class string""",
    key=("member_key",),
)
DIM_PLANS = Table(
    "dim_plans",
    "plan_key bigint NOT NULL, plan_name string NOT NULL, monthly_fee decimal(6,2), service_type string",
    key=("plan_key",),
)
DIM_LOCATIONS = Table(
    "dim_locations",
    "location_key bigint NOT NULL, location_name string NOT NULL, state string",
    key=("location_key",),
)
# Name, age group and gender can differ across a member's source rows. dim_members stores the first row's values,
# while each fact row keeps its own.
FACT_SUBSCRIPTIONS = Table(
    "fact_subscriptions",
    """subscription_key bigint NOT NULL, member_key bigint NOT NULL, plan_key bigint, location_key bigint,
    signup_date_key int, churn_date_key int, tenure_months int, status string, churn_reason string,
    monthly_fee decimal(6,2), total_revenue decimal(18,2), satisfaction_score int, nps_score int,
    payment_failures int, avg_monthly_visits int, last_visit_days_ago int, full_name string, age_group string,
    gender string""",
    key=("subscription_key",),
    foreign_keys={
        "member_key": DIM_MEMBERS,
        "plan_key": DIM_PLANS,
        "location_key": DIM_LOCATIONS,
        "signup_date_key": DIM_DATE,
        "churn_date_key": DIM_DATE,
    },
)

# Natural key columns for each dimension. No dimension row is created when the first key column is null.
NATURAL_KEYS = {
    DIM_MEMBERS: ("member_id",),
    DIM_PLANS: ("plan_name", "monthly_fee", "service_type"),
    DIM_LOCATIONS: ("location_name", "state"),
}
