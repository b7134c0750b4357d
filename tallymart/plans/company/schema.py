"""The 14 tables of the company warehouse: three star schemas sharing the date and other conformed dimensions."""

from tallymart.functions.dates import MonthSpan
from tallymart.sources.tables import Table

CALENDAR_SPAN = MonthSpan.of_years(2022, 2026)

DIM_DATE = Table(
    "dim_date",
    """date_key int NOT NULL, full_date date NOT NULL, year int NOT NULL, quarter int NOT NULL,
    month_num int NOT NULL, month_name string NOT NULL, week_num int NOT NULL, day_of_week string NOT NULL,
    is_weekend boolean NOT NULL, fiscal_year int NOT NULL, fiscal_quarter int NOT NULL,
    year_month string NOT NULL, month_start_key int NOT NULL""",
    key=("date_key",),
)
DIM_CUSTOMERS = Table(
    "dim_customers",
    """customer_key bigint NOT NULL, customer_id string NOT NULL, full_name string NOT NULL,
    email string NOT NULL, country string NOT NULL, region string NOT NULL, city string NOT NULL,
    signup_date date NOT NULL, age_group string NOT NULL, gender string NOT NULL,
    acquisition_channel string NOT NULL, subscription_key bigint NOT NULL""",
    key=("customer_key",),
)

# The dimensions below come from master data. Their first three columns are the primary key, business key and name.
DIM_PLANS = Table(
    "dim_plans",
    """plan_key bigint NOT NULL, plan_id string NOT NULL, plan_name string NOT NULL,
    billing_cycle string NOT NULL, monthly_price decimal(10,2) NOT NULL, tier string NOT NULL""",
    key=("plan_key",),
)
DIM_SEGMENTS = Table(
    "dim_segments",
    """segment_key bigint NOT NULL, segment_id string NOT NULL, segment_name string NOT NULL,
    industry string NOT NULL, employee_range string NOT NULL""",
    key=("segment_key",),
)
DIM_ACCOUNTS = Table(
    "dim_accounts",
    """account_key bigint NOT NULL, account_code string NOT NULL, account_name string NOT NULL,
    account_type string NOT NULL, pl_category string NOT NULL, pl_line string NOT NULL,
    is_debit_normal boolean NOT NULL, display_order int NOT NULL""",
    key=("account_key",),
)
DIM_COST_CENTERS = Table(
    "dim_cost_centers",
    """cost_center_key bigint NOT NULL, cost_center_id string NOT NULL, cost_center_name string NOT NULL,
    department string NOT NULL, division string NOT NULL, region string NOT NULL""",
    key=("cost_center_key",),
)
DIM_PRODUCTS = Table(
    "dim_products",
    """product_key bigint NOT NULL, product_id string NOT NULL, product_name string NOT NULL,
    category string NOT NULL, sub_category string NOT NULL, brand string NOT NULL,
    unit_cost decimal(12,2) NOT NULL, unit_price decimal(12,2) NOT NULL, gross_margin_pct double NOT NULL""",
    key=("product_key",),
)
DIM_SUPPLIERS = Table(
    "dim_suppliers",
    """supplier_key bigint NOT NULL, supplier_id string NOT NULL, supplier_name string NOT NULL,
    country string NOT NULL, region string NOT NULL, lead_time_days int NOT NULL,
    reliability_score decimal(5,2), category string NOT NULL""",
    key=("supplier_key",),
)
DIM_WAREHOUSES = Table(
    "dim_warehouses",
    """warehouse_key bigint NOT NULL, warehouse_id string NOT NULL, warehouse_name string NOT NULL,
    country string NOT NULL, region string NOT NULL, is_3pl boolean NOT NULL""",
    key=("warehouse_key",),
)

# Each subscription retains its source customer attributes, since the dim_customers load may have skipped them.
CUSTOMER_IDENTITY_COLUMNS = ("customer_id", "full_name", "country")
FACT_SUBSCRIPTIONS = Table(
    "fact_subscriptions",
    """subscription_key bigint NOT NULL, customer_key bigint NOT NULL, plan_key bigint NOT NULL,
    segment_key bigint NOT NULL, start_date_key int NOT NULL, end_date_key int, status string NOT NULL,
    churn_reason string, mrr decimal(12,2) NOT NULL, contract_months int NOT NULL, is_churned boolean NOT NULL,
    is_trial boolean NOT NULL, churn_date_key int, customer_id string, full_name string, country string""",
    key=("subscription_key",),
    foreign_keys={
        "customer_key": DIM_CUSTOMERS,
        "plan_key": DIM_PLANS,
        "segment_key": DIM_SEGMENTS,
        "start_date_key": DIM_DATE,
    },
)
FACT_MONTHLY_SNAPSHOT = Table(
    "fact_monthly_snapshot",
    """subscription_key bigint NOT NULL, customer_key bigint NOT NULL, plan_key bigint NOT NULL,
    segment_key bigint NOT NULL, snapshot_date_key int NOT NULL, cohort_date_key int NOT NULL,
    months_since_start int NOT NULL, status string NOT NULL, is_churned boolean NOT NULL,
    mrr decimal(12,2) NOT NULL, cumulative_spend decimal(14,2) NOT NULL, support_tickets int NOT NULL,
    logins_last_30d int NOT NULL, feature_usage_score decimal(5,2), snapshot_year int""",
    key=("subscription_key", "snapshot_date_key"),
    partition_by="snapshot_year",
    foreign_keys={
        "customer_key": DIM_CUSTOMERS,
        "plan_key": DIM_PLANS,
        "segment_key": DIM_SEGMENTS,
        "snapshot_date_key": DIM_DATE,
        "cohort_date_key": DIM_DATE,
    },
)
FACT_GL_ENTRIES = Table(
    "fact_gl_entries",
    """gl_key bigint NOT NULL, account_key bigint NOT NULL, cost_center_key bigint NOT NULL, product_key bigint,
    posting_date_key int NOT NULL, fiscal_period string NOT NULL, journal_id string NOT NULL, description string,
    amount_usd decimal(18,2) NOT NULL, scenario string NOT NULL""",
    key=("gl_key",),
    partition_by="fiscal_period",
    foreign_keys={
        "account_key": DIM_ACCOUNTS,
        "cost_center_key": DIM_COST_CENTERS,
        "product_key": DIM_PRODUCTS,
        "posting_date_key": DIM_DATE,
    },
)
FACT_SALES_ORDERS = Table(
    "fact_sales_orders",
    """so_key bigint NOT NULL, product_key bigint NOT NULL, supplier_key bigint, warehouse_key bigint NOT NULL,
    cost_center_key bigint NOT NULL, order_date_key int NOT NULL, promised_date_key int NOT NULL,
    delivery_date_key int, so_number string NOT NULL, quantity int NOT NULL, unit_price decimal(12,2) NOT NULL,
    unit_cost decimal(12,2) NOT NULL, net_revenue decimal(18,2) NOT NULL, cogs decimal(18,2) NOT NULL,
    gross_profit decimal(18,2) NOT NULL, discount_amount decimal(18,2) NOT NULL, is_otif boolean,
    is_on_time boolean, is_in_full boolean, return_qty int NOT NULL, return_amount decimal(18,2) NOT NULL,
    order_year int""",
    key=("so_key",),
    partition_by="order_year",
    foreign_keys={
        "product_key": DIM_PRODUCTS,
        "supplier_key": DIM_SUPPLIERS,
        "warehouse_key": DIM_WAREHOUSES,
        "cost_center_key": DIM_COST_CENTERS,
        "order_date_key": DIM_DATE,
        "promised_date_key": DIM_DATE,
        "delivery_date_key": DIM_DATE,
    },
)
FACT_INVENTORY_SNAPSHOT = Table(
    "fact_inventory_snapshot",
    """inv_key bigint NOT NULL, product_key bigint NOT NULL, warehouse_key bigint NOT NULL, supplier_key bigint,
    snapshot_date_key int NOT NULL, quantity_on_hand int NOT NULL, quantity_on_order int NOT NULL,
    quantity_available int NOT NULL, unit_cost decimal(12,2) NOT NULL, inventory_value decimal(18,2) NOT NULL,
    reorder_point int NOT NULL, is_below_reorder boolean NOT NULL, days_of_supply decimal(12,2),
    stockout_flag boolean NOT NULL""",
    key=("inv_key",),
    partition_by="snapshot_date_key",
    foreign_keys={
        "product_key": DIM_PRODUCTS,
        "warehouse_key": DIM_WAREHOUSES,
        "supplier_key": DIM_SUPPLIERS,
        "snapshot_date_key": DIM_DATE,
    },
)

MASTER_DIMENSIONS = (
    DIM_PLANS,
    DIM_SEGMENTS,
    DIM_ACCOUNTS,
    DIM_COST_CENTERS,
    DIM_PRODUCTS,
    DIM_SUPPLIERS,
    DIM_WAREHOUSES,
)
DIMENSIONS = (DIM_CUSTOMERS, DIM_DATE, *MASTER_DIMENSIONS)
FACTS = (
    FACT_MONTHLY_SNAPSHOT,
    FACT_SUBSCRIPTIONS,
    FACT_GL_ENTRIES,
    FACT_SALES_ORDERS,
    FACT_INVENTORY_SNAPSHOT,
)
TABLES = (*DIMENSIONS, *FACTS)

# Each dimension's business key column, which should be unique like its primary key.
BUSINESS_KEYS = {
    DIM_CUSTOMERS: "customer_id",
    DIM_PLANS: "plan_id",
    DIM_SEGMENTS: "segment_id",
    DIM_ACCOUNTS: "account_code",
    DIM_COST_CENTERS: "cost_center_id",
    DIM_PRODUCTS: "product_id",
    DIM_SUPPLIERS: "supplier_id",
    DIM_WAREHOUSES: "warehouse_id",
}

LOAD_FINDINGS = Table(
    "load_findings",
    "table_name string, column_name string, finding string, row_count bigint",
)
