"""The bank's star schema: two fact tables with account, branch and date dimensions. Costs are negative amounts."""

from tallymart.functions.dates import MonthSpan
from tallymart.sources.tables import Table

CALENDAR_SPAN = MonthSpan.of_years(2022, 2024)
REPORT_YEAR = 2024

# Account categories in income statement order, followed by the categories included in each subtotal.
REVENUE, PROVISION, OPEX, DEPRECIATION, TAX = CATEGORIES = (
    "Revenue",
    "Provision",
    "OpEx",
    "D&A",
    "Tax",
)
NET_REVENUE_CATEGORIES = (REVENUE, PROVISION)
EBITDA_CATEGORIES = (REVENUE, PROVISION, OPEX)
PRE_TAX_CATEGORIES = (REVENUE, PROVISION, OPEX, DEPRECIATION)

DIM_ACCOUNT = Table(
    "dim_account",
    """account_id bigint NOT NULL, account_code string NOT NULL, account_name string NOT NULL,
    category string NOT NULL, subcategory string NOT NULL, p_l_sign int NOT NULL""",
    key=("account_id",),
)
DIM_BRANCH = Table(
    "dim_branch",
    """branch_id string NOT NULL, branch_name string NOT NULL, region string NOT NULL, city string NOT NULL,
    branch_type string NOT NULL, opened_year int NOT NULL""",
    key=("branch_id",),
)
DIM_DATE = Table(
    "dim_date",
    f"""date_key date, year int, quarter string, month int, month_name string, year_month string,
    day_of_week string, day_short string, is_weekend boolean, is_month_end boolean, fiscal_year string,
    fiscal_quarter string, is_ytd_{REPORT_YEAR} boolean""",
    key=("date_key",),
)
FACT_ACTUAL = Table(
    "fact_actual",
    """posting_date date NOT NULL, branch_id string NOT NULL, account_id bigint NOT NULL,
    amount decimal(14,2) NOT NULL, year int""",
    partition_by="year",
)
FACT_BUDGET = Table(
    "fact_budget",
    """period string NOT NULL, year int NOT NULL, month int NOT NULL, branch_id string NOT NULL,
    account_id bigint NOT NULL, budget_amount decimal(14,2) NOT NULL""",
)
