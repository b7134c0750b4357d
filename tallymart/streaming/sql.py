"""DuckDB reference queries for the expected contents of each streaming table after its full feed is processed."""

from tallymart.functions.sql import count_if, to_money, percent
from tallymart.plans.bank.sql import ACTUAL_LINES, ENTRIES
from tallymart.plans.company.sql import DEDUPLICATED_ORDERS, usage_risk_level

FILE_TALLIES = f"""
WITH {ACTUAL_LINES}
SELECT file_name, {count_if("outcome = 'accepted'")} AS accepted_lines,
       {count_if("outcome = 'rejected'")} AS rejected_lines, {count_if("outcome = 'skipped'")} AS skipped_lines,
       {to_money("coalesce(sum(amount) FILTER (WHERE outcome = 'accepted'), 0)")} AS total_amount
FROM actual_lines GROUP BY file_name
"""

BUDGET_TRACKING = f"""
WITH {ENTRIES}
SELECT branch_id, year_month, category, count(amount) AS postings, {to_money("sum(amount)")} AS actual_amount,
       {to_money("sum(planned)")} AS budget_amount, {to_money("sum(amount) - coalesce(sum(planned), 0)")} AS variance
FROM usable GROUP BY ALL HAVING count(amount) > 0
"""

SUPPLIER_MONTHS = f"""
WITH {DEDUPLICATED_ORDERS}
SELECT supplier_key, strftime(order_date, '%Y-%m') AS year_month, count(*) AS total_orders,
       {count_if("otif")} AS otif_count, {percent(count_if("otif"), "count(*)", 2)} AS otif_rate_pct,
       {to_money("sum(earned)")} AS total_revenue
FROM first_arrivals GROUP BY ALL
"""

USAGE_RISK = f"""
SELECT DISTINCT ON (subscription_key)
       subscription_key, customer_id, mrr, strftime(usage_date, '%Y-%m') AS year_month, feature_usage_score,
       coalesce(logins_last_30d, 0) AS logins_last_30d, coalesce(support_tickets, 0) AS support_tickets,
       {usage_risk_level("feature_usage_score", "support_tickets", "logins_last_30d")} AS risk_level
FROM saas_usage JOIN saas_subscriptions USING (subscription_key)
WHERE churn_date IS NULL ORDER BY year_month DESC, usage_key
"""
