"""Map each deterministic job to the reference SQL query for its expected result."""

from tallymart.plans import catalog
from tallymart.plans import sql as catalog_sql
from tallymart.plans.bank import dashboard as bank_dashboard
from tallymart.plans.bank import planning, statements
from tallymart.plans.bank import ingest as bank_ingest
from tallymart.plans.bank import reports as bank_reports
from tallymart.plans.bank import sql as bank_sql
from tallymart.plans.bank import star as bank_star
from tallymart.plans.company import dashboard as company_dashboard
from tallymart.plans.company import bridge, ledger, subscriptions, supply, warehouse
from tallymart.plans.company import sql as company_sql
from tallymart.plans.gym import members, scorecards, win_back
from tallymart.plans.gym import ingest as gym_ingest
from tallymart.plans.gym import reports as gym_reports
from tallymart.plans.gym import sql as gym_sql
from tallymart.plans.gym import star as gym_star
from tallymart.plans.quality import checks
from tallymart.plans.quality import sql as quality_sql
from tallymart.streaming import bank as bank_streams
from tallymart.streaming import company as company_streams
from tallymart.streaming import sql as stream_sql

# Read-only jobs that return a lazy DataFrame.
REPORTS = {
    warehouse.calendar_with_orders: company_sql.CALENDAR_WITH_ORDERS,
    subscriptions.monthly_churn_rate: company_sql.MONTHLY_CHURN_RATE,
    subscriptions.churn_rate_grid: company_sql.CHURN_RATE_GRID,
    subscriptions.cohort_retention: company_sql.COHORT_RETENTION,
    subscriptions.retention_curve: company_sql.RETENTION_CURVE,
    subscriptions.cohort_heatmap: company_sql.COHORT_HEATMAP,
    subscriptions.mrr_summary: company_sql.MRR_SUMMARY,
    subscriptions.at_risk_customers: company_sql.AT_RISK_CUSTOMERS,
    subscriptions.mrr_by_segment: company_sql.MRR_BY_SEGMENT,
    subscriptions.mrr_segment_grid: company_sql.MRR_SEGMENT_GRID,
    bridge.mrr_bridge: company_sql.MRR_BRIDGE,
    subscriptions.churn_by_reason: company_sql.CHURN_BY_REASON,
    ledger.pl_summary: company_sql.PL_SUMMARY,
    ledger.latest_period_flags: company_sql.LATEST_PERIOD_FLAGS,
    ledger.revenue_trend: company_sql.REVENUE_TREND,
    ledger.revenue_vs_budget: company_sql.REVENUE_VS_BUDGET,
    ledger.finance_kpi: company_sql.FINANCE_KPI,
    ledger.opex_by_department: company_sql.OPEX_BY_DEPARTMENT,
    ledger.department_vs_budget: company_sql.DEPARTMENT_VS_BUDGET,
    supply.otif_summary: company_sql.OTIF_SUMMARY,
    supply.otif_by_supplier: company_sql.OTIF_BY_SUPPLIER,
    supply.supply_chain_kpi: company_sql.SUPPLY_CHAIN_KPI,
    supply.revenue_by_category: company_sql.REVENUE_BY_CATEGORY,
    supply.recent_category_revenue: company_sql.RECENT_CATEGORY_REVENUE,
    supply.inventory_health: company_sql.INVENTORY_HEALTH,
    company_dashboard.kpi_status: company_sql.KPI_STATUS,
    bank_star.calendar_with_postings: bank_sql.CALENDAR_WITH_POSTINGS,
    planning.daily_plan_grid: bank_sql.DAILY_PLAN_GRID,
    bank_reports.annual_summary: bank_sql.ANNUAL_SUMMARY,
    bank_reports.annual_summary_daily_join: bank_sql.ANNUAL_SUMMARY_DAILY_JOIN,
    bank_reports.budget_reconciliation: bank_sql.BUDGET_RECONCILIATION,
    bank_reports.monthly_revenue: bank_sql.MONTHLY_REVENUE,
    bank_reports.rolling_revenue: bank_sql.ROLLING_REVENUE,
    bank_reports.waterfall: bank_sql.WATERFALL,
    bank_reports.top_variance_accounts: bank_sql.TOP_VARIANCE_ACCOUNTS,
    bank_reports.regional_pl: bank_sql.REGIONAL_PL,
    bank_reports.opex_breakdown: bank_sql.OPEX_BREAKDOWN,
    bank_reports.net_income_by_branch_type: bank_sql.NET_INCOME_BY_BRANCH_TYPE,
    bank_reports.cost_to_income: bank_sql.COST_TO_INCOME,
    bank_reports.yoy_growth: bank_sql.YOY_GROWTH,
    statements.income_statement: bank_sql.INCOME_STATEMENT,
    statements.budget_variance: bank_sql.BUDGET_VARIANCE,
    statements.variance_status: bank_sql.VARIANCE_STATUS,
    statements.time_comparisons: bank_sql.TIME_COMPARISONS,
    statements.rolling_daily_revenue: bank_sql.ROLLING_DAILY_REVENUE,
    statements.branch_vs_region: bank_sql.BRANCH_VS_REGION,
    statements.account_drilldown: bank_sql.ACCOUNT_DRILLDOWN,
    statements.regional_scorecard: bank_sql.REGIONAL_SCORECARD,
    statements.measure_cube: bank_sql.MEASURE_CUBE,
    bank_dashboard.monthly_statement_wide: bank_sql.MONTHLY_STATEMENT_WIDE,
    bank_dashboard.regional_statement_wide: bank_sql.REGIONAL_STATEMENT_WIDE,
    members.member_attributes: gym_sql.MEMBER_ATTRIBUTES,
    members.calendar_with_movements: gym_sql.CALENDAR_WITH_MOVEMENTS,
    gym_reports.churn_kpis: gym_sql.CHURN_KPIS,
    gym_reports.churn_trend: gym_sql.CHURN_TREND,
    gym_reports.churn_by_plan: gym_sql.CHURN_BY_PLAN,
    gym_reports.churn_by_location: gym_sql.CHURN_BY_LOCATION,
    gym_reports.churn_reasons: gym_sql.CHURN_REASONS,
    gym_reports.engagement_bands: gym_sql.ENGAGEMENT_BANDS,
    gym_reports.churn_drivers: gym_sql.CHURN_DRIVERS,
    gym_reports.at_risk_watchlist: gym_sql.AT_RISK_WATCHLIST,
    gym_reports.revenue_impact: gym_sql.REVENUE_IMPACT,
    gym_reports.cohort_retention: gym_sql.COHORT_RETENTION,
    gym_reports.cohort_heatmap: gym_sql.COHORT_HEATMAP,
    gym_reports.demographics: gym_sql.DEMOGRAPHICS,
    gym_reports.member_profile: gym_sql.MEMBER_PROFILE,
    gym_reports.mrr_trend: gym_sql.MRR_TREND,
    scorecards.revenue_by_plan: gym_sql.REVENUE_BY_PLAN,
    scorecards.engagement_by_club: gym_sql.ENGAGEMENT_BY_CLUB,
    scorecards.risk_by_club: gym_sql.RISK_BY_CLUB,
    scorecards.signup_month_trends: gym_sql.SIGNUP_MONTH_TRENDS,
    scorecards.monthly_churn_rate: gym_sql.MONTHLY_CHURN_RATE,
    scorecards.slicer_cards: gym_sql.SLICER_CARDS,
    checks.table_row_counts: quality_sql.TABLE_ROW_COUNTS,
    checks.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    checks.orphans: quality_sql.ORPHANED_KEYS,
    checks.missing_values: quality_sql.MISSING_VALUES,
    checks.disallowed_values: quality_sql.DISALLOWED_VALUES,
    checks.overlong_text: quality_sql.OVERLONG_TEXT,
}

# Jobs that write tables or files before returning a result.
WRITERS = {
    warehouse.load_warehouse: company_sql.WAREHOUSE_ROW_COUNTS,
    warehouse.load_customers: company_sql.CUSTOMERS,
    warehouse.load_subscriptions: company_sql.SUBSCRIPTION_FACTS,
    warehouse.load_snapshots: company_sql.SNAPSHOT_FACTS,
    warehouse.load_ledger: company_sql.LEDGER_FACTS,
    warehouse.load_orders: company_sql.ORDER_FACTS,
    warehouse.load_inventory: company_sql.INVENTORY_FACTS,
    warehouse.load_products: company_sql.PRODUCTS,
    company_dashboard.publish_dashboard: company_sql.DASHBOARD_CONTROL_TOTALS,
    bank_ingest.ingest_actuals: bank_sql.INGESTED_ACTUALS,
    bank_ingest.ingest_budget: bank_sql.INGESTED_BUDGET,
    bank_ingest.ingest_accounts: bank_sql.INGESTED_ACCOUNTS,
    bank_ingest.ingest_branches: bank_sql.INGESTED_BRANCHES,
    bank_ingest.refresh_model: bank_sql.MODEL_HEADLINES,
    bank_star.load_star: bank_sql.STAR_OUTCOMES,
    bank_star.export_actuals: bank_sql.EXPORTED_YEARS,
    planning.export_budget: bank_sql.MONTHLY_BUDGET,
    bank_dashboard.publish_extract: bank_sql.DASHBOARD_EXTRACT,
    gym_ingest.ingest_members: gym_sql.INGESTED_MEMBERS,
    gym_ingest.ingest_summary: gym_sql.INGESTED_SUMMARY,
    gym_ingest.refresh_model: gym_sql.MODEL_KPIS,
    gym_star.load_star: gym_sql.STAR_SUBSCRIPTIONS,
    win_back.win_back_list: gym_sql.WIN_BACK_LIST,
    catalog.calendar_slices: catalog_sql.CALENDAR_SLICES,
    bank_streams.ingest_files: stream_sql.FILE_TALLIES,
    bank_streams.track_budget: stream_sql.BUDGET_TRACKING,
    company_streams.track_otif: stream_sql.SUPPLIER_MONTHS,
    company_streams.track_usage_risk: stream_sql.USAGE_RISK,
}

REFERENCE_QUERIES = {**WRITERS, **REPORTS}


def name_of(job) -> str:
    return ".".join([*job.__module__.split(".")[-2:], job.__name__])


def get_module_reports(*modules) -> list:
    module_names = {module.__name__ for module in modules}
    return [report for report in REPORTS if report.__module__ in module_names]
