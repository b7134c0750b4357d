"""DuckDB reference queries for testing the company jobs, written as directly as possible over the source feeds."""

from tallymart.functions.sql import (
    count_if,
    date_key,
    days,
    mean,
    to_money,
    percent,
    rounded_ratio,
    sum_if,
)


def _join_master_data(dim_kind: str, alias: str) -> str:
    return f"JOIN master_data {alias} ON {alias}.dim_kind = '{dim_kind}' AND {alias}.dim_key = {dim_kind}_key"


_SNAPSHOTS = """snapshots AS (
    SELECT *, coalesce(month >= date_trunc('month', churn_date), false) AS gone, strftime(month, '%Y-%m') AS year_month
    FROM (
        SELECT *, CAST(cohort + to_months(age) AS DATE) AS month
        FROM (SELECT *, CAST(date_trunc('month', signup_date) AS DATE) AS cohort,
                     CAST(unnest(range(24)) AS INTEGER) AS age
              FROM saas_subscriptions))
    WHERE month BETWEEN DATE '2022-01-01' AND DATE '2026-06-01')"""

_USAGE_READINGS = """readings AS (
    SELECT DISTINCT ON (subscription_key, month)
        subscription_key, CAST(date_trunc('month', usage_date) AS DATE) AS month,
        support_tickets AS tickets, logins_last_30d AS logins, feature_usage_score AS score
    FROM saas_usage ORDER BY usage_key)"""

_CURRENT_SNAPSHOTS = f"""{_SNAPSHOTS},
current AS (SELECT * FROM snapshots WHERE NOT gone QUALIFY month = max(month) OVER ())"""

_LEDGER = """ledger AS (
    SELECT DISTINCT *, printf('FY%d-Q%d', year(posting_date) + CAST(month(posting_date) > 3 AS INTEGER),
                              (quarter(posting_date) + 2) % 4 + 1) AS fiscal_period
    FROM gl_entries)"""

DEDUPLICATED_ORDERS = """first_arrivals AS (
    SELECT *, quantity * CAST(unit_price AS DECIMAL(24,2)) - coalesce(discount_amount, 0) AS earned,
           earned - quantity * CAST(unit_cost AS DECIMAL(24,2)) AS profit,
           delivery_date <= promised_date AS on_time, on_time AND is_in_full AS otif
    FROM sales_orders QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY so_key))"""

_STOCK = f"""stock AS (
    SELECT DISTINCT *, quantity_on_hand * CAST(unit_cost AS DECIMAL(24,2)) AS worth,
        CASE WHEN daily_demand IS NOT NULL
             THEN CAST({rounded_ratio("quantity_on_hand", "greatest(daily_demand, 1)", 2)} AS DECIMAL(12,2)) END AS cover
    FROM inventory_counts)"""

# Loads

CUSTOMERS = """
WITH RECURSIVE pairs AS (
    SELECT customer_key, customer_id, min(subscription_key) AS subscription_key,
           count(*) OVER (PARTITION BY customer_key) + count(*) OVER (PARTITION BY customer_id) > 2 AS contested
    FROM saas_subscriptions GROUP BY customer_key, customer_id),
queue AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY subscription_key) AS turn FROM pairs WHERE contested),
inserts(turn, held_keys, held_ids, stored) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[]), CAST([] AS VARCHAR[]), CAST(NULL AS BIGINT)
    UNION ALL
    SELECT turn, if(is_free, list_append(held_keys, customer_key), held_keys),
           if(is_free, list_append(held_ids, customer_id), held_ids), if(is_free, subscription_key, NULL)
    FROM (SELECT queue.*, held_keys, held_ids,
                 NOT (list_contains(held_keys, customer_key) OR list_contains(held_ids, customer_id)) AS is_free
          FROM inserts JOIN queue ON queue.turn = inserts.turn + 1))
SELECT customer_key, customer_id, full_name, email, country, region, city, signup_date, age_group, gender,
       acquisition_channel, subscription_key
FROM saas_subscriptions
WHERE subscription_key IN (SELECT stored FROM inserts UNION ALL SELECT subscription_key FROM pairs WHERE NOT contested)
"""

PRODUCTS = f"""
SELECT dim_key AS product_key, dim_id AS product_id, dim_name AS product_name, category, sub_category, brand,
       unit_cost, unit_price, {percent("unit_price - unit_cost", "unit_price", 2)} AS gross_margin_pct
FROM master_data WHERE dim_kind = 'product'
"""

SUBSCRIPTION_FACTS = f"""
SELECT subscription_key, customer_key, plan_key, segment_key, {date_key("signup_date")} AS start_date_key,
       if(churn_date IS NULL, NULL, {date_key("signup_date + 30 * contract_months")}) AS end_date_key,
       if(churn_date IS NULL, 'Active', 'Churned') AS status,
       if(churn_date IS NULL, NULL, churn_reason) AS churn_reason, mrr, contract_months,
       churn_date IS NOT NULL AS is_churned, is_trial IS TRUE AS is_trial, {date_key("churn_date")} AS churn_date_key
FROM saas_subscriptions
"""

SNAPSHOT_FACTS = f"""
WITH {_SNAPSHOTS}, {_USAGE_READINGS}
SELECT subscription_key, customer_key, plan_key, segment_key, {date_key("month")} AS snapshot_date_key,
       {date_key("cohort")} AS cohort_date_key, age AS months_since_start, if(gone, 'Churned', 'Active') AS status,
       gone AS is_churned, mrr,
       CAST(sum(mrr) OVER (PARTITION BY subscription_key ORDER BY month) AS DECIMAL(14,2)) AS cumulative_spend,
       coalesce(tickets, 0) AS support_tickets, if(gone, 0, coalesce(logins, 0)) AS logins_last_30d,
       score AS feature_usage_score
FROM snapshots LEFT JOIN readings USING (subscription_key, month)
"""

LEDGER_FACTS = f"""
WITH {_LEDGER}
SELECT gl_key, account_key, cost_center_key, product_key, {date_key("posting_date")} AS posting_date_key,
       fiscal_period, journal_id, description, amount_usd, scenario
FROM ledger
"""

ORDER_FACTS = f"""
WITH {DEDUPLICATED_ORDERS}
SELECT so_key, product_key, supplier_key, warehouse_key, cost_center_key, {date_key("order_date")} AS order_date_key,
       {date_key("promised_date")} AS promised_date_key, {date_key("delivery_date")} AS delivery_date_key,
       so_number, quantity, unit_price, unit_cost, CAST(earned AS DECIMAL(18,2)) AS net_revenue,
       CAST(earned - profit AS DECIMAL(18,2)) AS cogs, CAST(profit AS DECIMAL(18,2)) AS gross_profit,
       coalesce(discount_amount, 0) AS discount_amount, otif AS is_otif, on_time AS is_on_time, is_in_full,
       coalesce(return_qty, 0) AS return_qty,
       CAST(coalesce(return_qty, 0) * unit_price AS DECIMAL(18,2)) AS return_amount
FROM first_arrivals
"""

INVENTORY_FACTS = f"""
WITH {_STOCK}
SELECT inv_key, product_key, warehouse_key, supplier_key, {date_key("snapshot_date")} AS snapshot_date_key,
       quantity_on_hand, coalesce(quantity_on_order, 0) AS quantity_on_order,
       greatest(quantity_on_hand::BIGINT - coalesce(quantity_reserved, 0), 0)::INT AS quantity_available, unit_cost,
       CAST(worth AS DECIMAL(18,2)) AS inventory_value, reorder_point,
       quantity_on_hand < reorder_point AS is_below_reorder, cover AS days_of_supply,
       quantity_on_hand = 0 AS stockout_flag
FROM stock
"""

_MASTER_KINDS = [
    "plan",
    "segment",
    "account",
    "cost_center",
    "product",
    "supplier",
    "warehouse",
]

WAREHOUSE_ROW_COUNTS = f"""
WITH {_SNAPSHOTS},
sizes(table_name, offered_rows, row_count) AS (
    SELECT 'dim_date', count(*), count(*) FROM {days("2022-01-01", "2026-12-31")}
    UNION ALL SELECT 'dim_' || kind || 's', count(dim_key), count(dim_key)
              FROM unnest({_MASTER_KINDS}) AS kinds(kind) LEFT JOIN master_data ON dim_kind = kind GROUP BY kind
    UNION ALL SELECT 'dim_customers', count(*), (SELECT count(*) FROM ({CUSTOMERS})) FROM saas_subscriptions
    UNION ALL SELECT 'fact_subscriptions', count(*), count(*) FROM saas_subscriptions
    UNION ALL SELECT 'fact_monthly_snapshot', count(*), count(*) FROM snapshots
    UNION ALL SELECT 'fact_gl_entries', count(*), count(DISTINCT gl_key) FROM gl_entries
    UNION ALL SELECT 'fact_sales_orders', count(*), count(DISTINCT so_key) FROM sales_orders
    UNION ALL SELECT 'fact_inventory_snapshot', count(*), count(DISTINCT inv_key) FROM inventory_counts)
SELECT *, offered_rows - row_count AS ignored_rows FROM sizes
"""

CALENDAR_WITH_ORDERS = f"""
WITH {DEDUPLICATED_ORDERS}
SELECT {date_key("day")} AS date_key, day AS full_date, year(day)::INT AS year, quarter(day)::INT AS quarter,
       month(day)::INT AS month_num, monthname(day) AS month_name, weekofyear(day)::INT AS week_num,
       dayname(day) AS day_of_week, isodow(day) > 5 AS is_weekend,
       (year(day) + (month(day) > 3)::INT)::INT AS fiscal_year, ((quarter(day) + 2) % 4 + 1)::INT AS fiscal_quarter,
       strftime(day, '%Y-%m') AS year_month, strftime(day, '%Y%m01')::INT AS month_start_key,
       (SELECT count(*) FROM first_arrivals WHERE order_date = day) AS order_count
FROM {days("2022-01-01", "2026-12-31")}
"""

# Subscriptions

_CHURN_RATE = percent(count_if("gone"), "count(DISTINCT customer_key)", 2)

MONTHLY_CHURN_RATE = f"""
WITH {_SNAPSHOTS}
SELECT year(month)::INT AS year, month(month)::INT AS month_num, monthname(month) AS month_name, year_month, tier,
       count(DISTINCT customer_key) AS total_customers, {count_if("gone")} AS churned_customers,
       {_CHURN_RATE} AS churn_rate_pct, {to_money("sum(mrr)")} AS total_mrr
FROM snapshots {_join_master_data("plan", "p")} GROUP BY month, year_month, tier
"""

CHURN_RATE_GRID = f"""
WITH {_SNAPSHOTS},
tiered AS (SELECT * FROM snapshots {_join_master_data("plan", "p")}),
rates AS (SELECT year_month, tier, {_CHURN_RATE} AS rate FROM tiered GROUP BY year_month, tier),
months AS (SELECT year_month, {_CHURN_RATE} AS all_tiers_pct FROM tiered GROUP BY year_month)
SELECT year_month, tier,
       (SELECT rate FROM rates r WHERE r.year_month = m.year_month AND r.tier IS NOT DISTINCT FROM t.tier)
           AS churn_rate_pct,
       all_tiers_pct
FROM months m, (SELECT DISTINCT tier FROM rates) t
"""

COHORT_RETENTION = f"""
WITH {_SNAPSHOTS},
staying AS (SELECT cohort, age, count(DISTINCT customer_key) AS n FROM snapshots WHERE NOT gone GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_label, later.age AS months_since_start, later.n AS active_customers,
       outset.n AS cohort_total, {percent("later.n", "outset.n", 1)} AS retention_pct
FROM staying later JOIN staying outset USING (cohort) WHERE outset.age = 0 AND later.age <= 12
"""

RETENTION_CURVE = f"""
SELECT months_since_start, count(*) AS cohorts, avg(retention_pct) AS avg_retention_pct
FROM ({COHORT_RETENTION}) GROUP BY ALL
"""

COHORT_HEATMAP = f"""
SELECT cohort_label,
       {", ".join(f"max(retention_pct) FILTER (WHERE months_since_start = {n}) AS m{n}" for n in range(13))}
FROM ({COHORT_RETENTION}) GROUP BY ALL ORDER BY cohort_label DESC LIMIT 12
"""

MRR_SUMMARY = f"""
WITH {_CURRENT_SNAPSHOTS}, {_USAGE_READINGS}
SELECT count(DISTINCT customer_key) AS active_customers, {to_money("sum(mrr)")} AS total_mrr,
       {to_money("12 * sum(mrr)")} AS total_arr, {mean("score", 1)} AS avg_engagement,
       {mean("age", 1)} AS avg_tenure_months
FROM current LEFT JOIN readings USING (subscription_key, month)
"""


def usage_risk_level(score: str, tickets: str, logins: str) -> str:
    return f"""CASE WHEN {score} IS NULL OR {score} >= 60 THEN 'Low'
        WHEN {score} < 20 AND {tickets} > 3 THEN 'Critical'
        WHEN {score} < 40 AND coalesce({logins}, 0) < 5 THEN 'High' ELSE 'Medium' END"""


AT_RISK_CUSTOMERS = f"""
WITH {_CURRENT_SNAPSHOTS}, {_USAGE_READINGS}
SELECT subscription_key, customer_id, full_name, p.dim_name AS plan_name, s.dim_name AS segment_name, c.country, mrr,
       {rounded_ratio("score", "1", 1)} AS usage_score, coalesce(logins, 0) AS logins_last_30d,
       coalesce(tickets, 0) AS support_tickets, {usage_risk_level("score", "tickets", "logins")} AS risk_level
FROM current c LEFT JOIN readings USING (subscription_key, month) {_join_master_data("plan", "p")} {_join_master_data("segment", "s")}
ORDER BY score NULLS LAST, mrr DESC, subscription_key LIMIT 20
"""

MRR_BY_SEGMENT = f"""
WITH {_CURRENT_SNAPSHOTS}
SELECT s.dim_name AS segment_name, p.tier, count(DISTINCT customer_key) AS customers, {to_money("sum(mrr)")} AS total_mrr
FROM current {_join_master_data("plan", "p")} {_join_master_data("segment", "s")} GROUP BY ALL
"""

MRR_SEGMENT_GRID = f"""
WITH known AS ({MRR_BY_SEGMENT})
SELECT segment_name, t.tier,
       {to_money(f"coalesce({sum_if('known.tier IS NOT DISTINCT FROM t.tier', 'total_mrr')}, 0)")} AS total_mrr
FROM known, (SELECT DISTINCT tier FROM known) t GROUP BY segment_name, t.tier
"""

CHURN_BY_REASON = f"""
WITH reasons AS (
    SELECT churn_reason AS given, count(*) AS n, sum(mrr) AS lost, sum(count(*)) OVER () AS everyone
    FROM saas_subscriptions WHERE churn_date IS NOT NULL GROUP BY churn_reason)
SELECT coalesce(given, 'Unknown') AS churn_reason, given IS NULL AS reason_missing, n AS churned_count,
       {to_money("lost")} AS mrr_lost, {percent("n", "everyone", 2)} AS pct_of_total
FROM reasons
"""

EXACT_REACH = f"""
WITH {_SNAPSHOTS}
SELECT period, tier, count(*) AS active_snapshots, count(DISTINCT customer_key) AS customers
FROM (SELECT unnest([year_month, year_month[:4], 'All']) AS period, tier, customer_key
      FROM snapshots {_join_master_data("plan", "p")} WHERE NOT gone)
GROUP BY ALL
"""

# Ledger

_ACTUAL = sum_if("scenario = 'Actual'", "amount_usd")
_BUDGET = sum_if("scenario = 'Budget'", "amount_usd")
_REVENUE_LINES = (
    f"ledger {_join_master_data('account', 'a')} WHERE a.account_type = 'Revenue'"
)
_OPEX_LINES = f"ledger {_join_master_data('account', 'a')} {_join_master_data('cost_center', 'c')} WHERE a.account_type = 'OpEx'"

PL_SUMMARY = f"""
WITH {_LEDGER},
booked AS (SELECT * FROM ledger {_join_master_data("account", "a")}),
shown AS (
    SELECT pl_category, pl_line, account_type, is_debit_normal, display_order, fiscal_period,
           if(is_debit_normal IS FALSE, 1, -1) AS side, sum(amount_usd) AS spent
    FROM booked WHERE scenario = 'Actual' GROUP BY ALL),
compared AS (
    SELECT * EXCLUDE (side, spent, allowed), {to_money("side * spent")} AS actual_signed,
           {to_money("side * allowed")} AS budget_signed
    FROM shown LEFT JOIN (SELECT pl_line, fiscal_period, {_BUDGET} AS allowed FROM booked GROUP BY ALL)
    USING (pl_line, fiscal_period))
SELECT *, {to_money("actual_signed - coalesce(budget_signed, 0)")} AS variance,
       {percent("actual_signed - budget_signed", "abs(budget_signed)", 2)} AS variance_pct
FROM compared
"""

LATEST_PERIOD_FLAGS = f"""
SELECT fiscal_period, * EXCLUDE (fiscal_period, variance_pct),
       if(variance >= 0, 'Favorable', 'Unfavorable') AS flag_signed,
       if(variance * if(account_type = 'Revenue', 1, -1) >= 0, 'Favorable', 'Unfavorable') AS flag_as_displayed
FROM ({PL_SUMMARY}) QUALIFY fiscal_period = max(fiscal_period) OVER ()
"""

REVENUE_TREND = f"""
WITH {_LEDGER}
SELECT fiscal_period, scenario, {to_money("sum(amount_usd)")} AS revenue FROM {_REVENUE_LINES} GROUP BY ALL
"""

REVENUE_VS_BUDGET = f"""
WITH {_LEDGER}
SELECT fiscal_period, {to_money(_ACTUAL)} AS actual_revenue, {to_money(f"coalesce({_BUDGET}, 0)")} AS budget_revenue
FROM {_REVENUE_LINES} GROUP BY ALL HAVING bool_or(scenario = 'Actual') ORDER BY fiscal_period DESC LIMIT 8
"""

FINANCE_KPI = f"""
WITH {_LEDGER},
closing AS (SELECT * FROM ledger WHERE scenario = 'Actual' QUALIFY fiscal_period = max(fiscal_period) OVER ()),
sums AS (
    SELECT max(fiscal_period) AS fiscal_period, {sum_if("account_type = 'Revenue'", "amount_usd")} AS income,
           {sum_if("account_type = 'COGS'", "amount_usd")} AS goods,
           {sum_if("account_type = 'OpEx'", "amount_usd")} AS running
    FROM closing LEFT {_join_master_data("account", "a")})
SELECT fiscal_period, {to_money("income")} AS revenue, {to_money("goods")} AS cogs,
       {to_money("income - goods")} AS gross_profit, {percent("income - goods", "income", 1)} AS gp_margin_pct,
       {to_money("income - goods - running")} AS ebitda,
       {percent("income - goods - running", "income", 1)} AS ebitda_margin_pct
FROM sums
"""

OPEX_BY_DEPARTMENT = f"""
WITH {_LEDGER}
SELECT c.department, fiscal_period, scenario, {to_money("sum(amount_usd)")} AS amount FROM {_OPEX_LINES} GROUP BY ALL
"""

DEPARTMENT_VS_BUDGET = f"""
WITH {_LEDGER},
recent AS (
    SELECT c.department, scenario,
           if(dense_rank() OVER (ORDER BY fiscal_period DESC) <= 4, amount_usd, NULL) AS amount_usd
    FROM {_OPEX_LINES})
SELECT department, {to_money(f"coalesce({_ACTUAL}, 0)")} AS actual_amount,
       {to_money(f"coalesce({_BUDGET}, 0)")} AS budget_amount
FROM recent GROUP BY ALL
"""

# Supply chain

_ENRICHED_ORDERS = f"first_arrivals {_join_master_data('supplier', 's')} {_join_master_data('product', 'p')}"

OTIF_SUMMARY = f"""
WITH {DEDUPLICATED_ORDERS}
SELECT s.dim_name AS supplier_name, s.country AS supplier_country, p.category AS product_category,
       count(*) AS total_orders, {count_if("otif")} AS otif_count, {count_if("on_time")} AS on_time_count,
       {count_if("is_in_full")} AS in_full_count, {percent(count_if("otif"), "count(*)", 2)} AS otif_rate_pct,
       {to_money("sum(earned)")} AS total_revenue, {to_money("sum(profit)")} AS total_gp
FROM {_ENRICHED_ORDERS} GROUP BY ALL
"""

OTIF_BY_SUPPLIER = f"""
WITH {DEDUPLICATED_ORDERS}
SELECT *, CASE WHEN otif_rate_pct < 80 THEN 'red' WHEN otif_rate_pct < 90 THEN 'orange' ELSE 'green' END AS band
FROM (SELECT s.dim_name AS supplier_name, count(*) AS total_orders, {count_if("otif")} AS otif_count,
             {percent(count_if("otif"), "count(*)", 1)} AS otif_rate_pct
      FROM {_ENRICHED_ORDERS} GROUP BY ALL)
"""

SUPPLY_CHAIN_KPI = f"""
WITH {DEDUPLICATED_ORDERS}
SELECT count(*) AS total_orders, {to_money("sum(earned)")} AS total_revenue, {to_money("sum(profit)")} AS total_gp,
       {percent("sum(profit)", "sum(earned)", 1)} AS gp_margin_pct,
       {percent(count_if("otif"), "count(*)", 2)} AS otif_rate_pct,
       {percent(count_if("on_time"), "count(*)", 2)} AS on_time_pct,
       {to_money("sum(coalesce(return_qty, 0) * unit_price)")} AS total_returns,
       {percent("sum(coalesce(return_qty, 0))", "sum(quantity)", 2)} AS return_rate_pct
FROM first_arrivals
"""

REVENUE_BY_CATEGORY = f"""
WITH {DEDUPLICATED_ORDERS}
SELECT category, year(order_date)::INT AS year, month(order_date)::INT AS month_num,
       strftime(order_date, '%Y-%m') AS year_month, {to_money("sum(earned)")} AS revenue,
       {to_money("sum(profit)")} AS gross_profit, {percent("sum(profit)", "sum(earned)", 1)} AS gp_pct
FROM first_arrivals {_join_master_data("product", "p")} WHERE year(order_date) BETWEEN 2022 AND 2026 GROUP BY ALL
"""

RECENT_CATEGORY_REVENUE = f"""
WITH sold AS ({REVENUE_BY_CATEGORY}),
recent AS (SELECT DISTINCT year_month FROM sold ORDER BY year_month DESC LIMIT 12)
SELECT category, recent.year_month,
       {to_money(f"coalesce({sum_if('sold.year_month = recent.year_month', 'revenue')}, 0)")} AS revenue
FROM sold, recent GROUP BY category, recent.year_month
"""

INVENTORY_HEALTH = f"""
WITH {_STOCK}
SELECT p.category, w.region, count(*) AS sku_locations, {to_money("sum(worth)")} AS total_inv_value,
       sum(quantity_on_hand)::BIGINT AS total_qty, {count_if("quantity_on_hand = 0")} AS stockouts,
       {count_if("quantity_on_hand < reorder_point")} AS below_reorder, {mean("cover", 1)} AS avg_days_supply,
       bool_or(quantity_on_hand = 0) AS has_stockouts, bool_or(quantity_on_hand < reorder_point) AS has_below_reorder
FROM stock {_join_master_data("product", "p")} {_join_master_data("warehouse", "w")}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_counts) GROUP BY ALL
"""

# Dashboard

KPI_STATUS = f"""
WITH churn AS ({MONTHLY_CHURN_RATE}), finance AS ({FINANCE_KPI}), supply AS ({SUPPLY_CHAIN_KPI}),
figures(kpi, kpi_value, threshold, above, level, below) AS (
    SELECT 'latest_churn_rate',
           (SELECT churn_rate_pct FROM churn ORDER BY year_month DESC, tier DESC NULLS FIRST LIMIT 1),
           15, 'red', 'green', 'green'
    UNION ALL SELECT 'ledger_gp_margin', gp_margin_pct, 40, 'green', 'orange', 'orange' FROM finance
    UNION ALL SELECT 'ledger_ebitda_margin', ebitda_margin_pct, 15, 'green', 'orange', 'orange' FROM finance
    UNION ALL SELECT 'order_gp_margin', gp_margin_pct, 40, 'green', 'orange', 'orange' FROM supply
    UNION ALL SELECT 'otif_rate', otif_rate_pct, 90, 'green', 'red', 'red' FROM supply
    UNION ALL SELECT 'return_rate', return_rate_pct, 2, 'red', 'red', 'green' FROM supply)
SELECT kpi, kpi_value, [below, level, above][sign(coalesce(kpi_value, 0) - threshold) + 2] AS status FROM figures
"""

_SECTIONS = {
    "churn_monthly": (MONTHLY_CHURN_RATE, "total_mrr"),
    "churn_cohort": (COHORT_RETENTION, "active_customers"),
    "churn_mrr": (MRR_SUMMARY, "total_mrr"),
    "churn_reasons": (CHURN_BY_REASON, "mrr_lost"),
    "at_risk": (AT_RISK_CUSTOMERS, "mrr"),
    "mrr_by_segment": (MRR_BY_SEGMENT, "total_mrr"),
    "pl_summary": (PL_SUMMARY, "actual_signed"),
    "revenue_trend": (REVENUE_TREND, "revenue"),
    "finance_kpi": (FINANCE_KPI, "revenue"),
    "variance_dept": (OPEX_BY_DEPARTMENT, "amount"),
    "otif": (OTIF_SUMMARY, "total_revenue"),
    "inventory": (INVENTORY_HEALTH, "total_inv_value"),
    "sc_kpi": (SUPPLY_CHAIN_KPI, "total_revenue"),
    "revenue_category": (REVENUE_BY_CATEGORY, "revenue"),
}

DASHBOARD_CONTROL_TOTALS = "\nUNION ALL\n".join(
    f"""SELECT '{section}' AS section, count(*) AS record_count, {to_money(f"coalesce(sum({control_col}), 0)")} AS control_total
    FROM ({query})"""
    for section, (query, control_col) in _SECTIONS.items()
)

_BRIDGE_MOVEMENTS = {
    "new": "before IS NULL AND month = first_month",
    "returned": "before IS NULL AND now IS NOT NULL AND month > first_month",
    "expansion": "now > before",
    "contraction": "now < before",
    "lost": "before IS NOT NULL AND now IS NULL",
}
_BRIDGE_CUSTOMERS = ", ".join(
    f"{count_if(_BRIDGE_MOVEMENTS[movement])} AS {movement}_customers"
    for movement in ("new", "returned", "lost")
)
_BRIDGE_REVENUE = ", ".join(
    to_money(
        f"coalesce({sum_if(condition, 'coalesce(now, 0) - coalesce(before, 0)')}, 0)"
    )
    + f" AS {movement}_mrr"
    for movement, condition in _BRIDGE_MOVEMENTS.items()
)

MRR_BRIDGE = f"""
WITH lives AS (
    SELECT customer_key, mrr, date_trunc('month', signup_date) AS came, date_trunc('month', churn_date) AS went
    FROM saas_subscriptions),
months AS (SELECT unnest(generate_series(min(came), max(greatest(came, went)), INTERVAL 1 MONTH)) AS month FROM lives),
states AS (
    SELECT customer_key, month, {sum_if("came <= month AND coalesce(month < went, true)", "mrr")} AS now
    FROM lives, months GROUP BY ALL),
steps AS (
    SELECT *, lag(now) OVER (PARTITION BY customer_key ORDER BY month) AS before,
           min(if(now IS NULL, NULL, month)) OVER (PARTITION BY customer_key) AS first_month
    FROM states)
SELECT strftime(month, '%Y-%m') AS year_month, count(before) AS opening_customers, {_BRIDGE_CUSTOMERS},
       count(now) AS closing_customers, {to_money("coalesce(sum(before), 0)")} AS opening_mrr, {_BRIDGE_REVENUE},
       {to_money("coalesce(sum(now), 0)")} AS closing_mrr,
       CAST(100 * lost_customers AS DOUBLE) / nullif(opening_customers, 0) AS customer_churn_pct
FROM steps GROUP BY month
"""
