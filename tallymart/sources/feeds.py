"""Parquet feeds in the data directory and their schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.storage import child, exists, resolve_data_dir


@dataclass(frozen=True)
class Feed:
    """A source file or directory named `<name>.parquet`. `defaults` maps columns to fill values for nulls."""

    name: str
    columns: str
    defaults: Mapping[str, object] = field(default_factory=dict, compare=False)

    def path(self, data_dir: str) -> str:
        return child(data_dir, f"{self.name}.parquet")

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        return exists(spark, self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str | None) -> DataFrame:
        """Read the raw feed from `data_dir`, falling back to the configured data directory."""
        return spark.read.schema(self.columns).parquet(
            self.path(data_dir or resolve_data_dir(spark))
        )

    def stream(
        self, spark: SparkSession, data_dir: str, max_bytes_per_batch: int
    ) -> DataFrame:
        """Read the feed as a file stream, oldest files first."""
        # The file source requires a directory or a glob. Using a glob lets the path match a single file too.
        pattern = child(data_dir, f"{{{self.name}}}.parquet")
        reader = spark.readStream.schema(self.columns).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        return reader.parquet(pattern)

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Fill nulls with the feed's defaults, ignoring columns that are not in `df`."""
        defaults = {
            name: value for name, value in self.defaults.items() if name in df.columns
        }
        return df.fillna(defaults) if defaults else df


LANDING_LINES = Feed(
    "landing_lines", "file_name string, line_no bigint, line_text string"
)

BANK_ACTUALS = Feed(
    "bank_actuals",
    "posting_date date, branch_id string, account_id bigint, amount decimal(14,2), received_at timestamp",
)
BANK_BUDGET = Feed(
    "bank_budget",
    """budget_period string, budget_year int, budget_month int, branch_id string, account_id bigint,
    budget_amount decimal(14,2)""",
)
BANK_ACCOUNTS = Feed(
    "bank_accounts",
    """account_id bigint, account_code string, account_name string, category string, subcategory string,
    p_l_sign int, base_daily decimal(10,2), season_factors array<decimal(4,2)>""",
)
BANK_BRANCHES = Feed(
    "bank_branches",
    """branch_id string, branch_name string, region string, city string, branch_type string, opened_year int,
    perf_factor decimal(5,3)""",
)

MEMBER_SHEET_COLUMNS = """member_id string, full_name string, age_group string, gender string, state string,
    home_location string, signup_date date, membership_plan string, monthly_fee decimal(6,2),
    service_type string, tenure_months int, has_personal_trainer string, favourite_class string,
    referral_source string, avg_monthly_visits int, last_visit_days_ago int, satisfaction_score int,
    nps_score int, payment_failures int, is_churned string, churn_date date, churn_reason string"""

GYM_MEMBERS = Feed("gym_members", f"member_row bigint, {MEMBER_SHEET_COLUMNS}")

MASTER_DATA = Feed(
    "master_data",
    """dim_key bigint, dim_kind string, dim_id string, dim_name string, tier string, billing_cycle string,
    monthly_price decimal(10,2), industry string, employee_range string, account_type string,
    pl_category string, pl_line string, is_debit_normal boolean, display_order int, department string,
    division string, region string, country string, lead_time_days int, reliability_score decimal(5,2),
    category string, is_3pl boolean, sub_category string, brand string, unit_cost decimal(12,2),
    unit_price decimal(12,2)""",
    defaults={"is_3pl": False},
)
SAAS_SUBSCRIPTIONS = Feed(
    "saas_subscriptions",
    """subscription_key bigint, customer_key bigint, customer_id string, full_name string, email string,
    country string, region string, city string, signup_date date, age_group string, gender string,
    acquisition_channel string, plan_key bigint, segment_key bigint, mrr decimal(12,2), contract_months int,
    is_trial boolean, churn_date date, churn_reason string""",
    defaults={"is_trial": False},
)
SAAS_USAGE = Feed(
    "saas_usage",
    """usage_key bigint, subscription_key bigint, usage_date date, support_tickets int, logins_last_30d int,
    feature_usage_score decimal(5,2), received_at timestamp""",
    defaults={"support_tickets": 0, "logins_last_30d": 0},
)
GL_ENTRIES = Feed(
    "gl_entries",
    """gl_key bigint, account_key bigint, cost_center_key bigint, product_key bigint, posting_date date,
    journal_id string, description string, amount_usd decimal(18,2), scenario string""",
)
SALES_ORDERS = Feed(
    "sales_orders",
    """arrival_no bigint, so_key bigint, so_number string, product_key bigint, supplier_key bigint,
    warehouse_key bigint, cost_center_key bigint, order_date date, promised_date date, delivery_date date,
    quantity int, unit_price decimal(12,2), unit_cost decimal(12,2), discount_amount decimal(18,2),
    is_in_full boolean, return_qty int, received_at timestamp""",
    defaults={"discount_amount": 0, "return_qty": 0},
)
INVENTORY_COUNTS = Feed(
    "inventory_counts",
    """inv_key bigint, product_key bigint, warehouse_key bigint, supplier_key bigint, snapshot_date date,
    quantity_on_hand int, quantity_on_order int, quantity_reserved int, unit_cost decimal(12,2),
    reorder_point int, daily_demand int""",
    defaults={"quantity_on_order": 0},
)

FEEDS = (
    BANK_ACCOUNTS,
    BANK_ACTUALS,
    BANK_BRANCHES,
    BANK_BUDGET,
    GL_ENTRIES,
    GYM_MEMBERS,
    INVENTORY_COUNTS,
    LANDING_LINES,
    MASTER_DATA,
    SAAS_SUBSCRIPTIONS,
    SAAS_USAGE,
    SALES_ORDERS,
)
