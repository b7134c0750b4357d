"""DuckDB SQL reference query for the calendar slices, written against the feeds to give expected test results."""

from tallymart.functions.sql import to_money


def _revenue(condition: str) -> str:
    return to_money(
        f"(SELECT sum(revenue) FROM facts f WHERE f.model = p.model AND {condition})"
    )


CALENDAR_SLICES = f"""
WITH postings AS (SELECT * FROM bank_actuals WHERE COLUMNS(*) IS NOT NULL),
lines AS (SELECT * FROM bank_budget WHERE COLUMNS(*) IS NOT NULL AND budget_month BETWEEN 1 AND 12),
facts AS (
    SELECT model, day, sum(revenue) AS revenue, sum(budget) AS budget
    FROM (SELECT 'bank' AS model, posting_date AS day, if(category = 'Revenue', amount, NULL) AS revenue
          FROM postings LEFT JOIN bank_accounts USING (account_id)
          UNION ALL BY NAME
          SELECT 'bank' AS model, make_date(budget_year, budget_month, 1) AS day,
                 if(category = 'Revenue', budget_amount, NULL) AS budget
          FROM lines LEFT JOIN bank_accounts USING (account_id)
          UNION ALL BY NAME
          SELECT 'gym' AS model, signup_date AS day, monthly_fee * tenure_months AS revenue
          FROM gym_members WHERE member_id <> '' AND signup_date IS NOT NULL)
    GROUP BY ALL),
calendar AS (
    SELECT model, CAST(unnest(range(start, start + INTERVAL 1 YEAR, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT model, date_trunc('year', day) AS start FROM facts)),
labelled AS (
    UNPIVOT (SELECT model, day, 'FY' || year(day) AS fiscal_year, fiscal_year || ' Q' || quarter(day) AS fiscal_quarter,
                    strftime(day, '%b') AS month_name, dayname(day) AS day_of_week,
                    CAST(isodow(day) > 5 AS VARCHAR) AS is_weekend
             FROM calendar WHERE model = 'bank'
             UNION ALL BY NAME
             SELECT model, day, 'Q' || quarter(day) || ' ' || year(day) AS quarter_label, monthname(day) AS month_name
             FROM calendar WHERE model = 'gym')
    ON COLUMNS(* EXCLUDE (model, day)) INTO NAME slicer VALUE label),
periods AS (
    SELECT model, slicer, label, list(day) AS days, list(DISTINCT last_day(day)) AS month_ends,
           min(day) AS first_day, max(day) AS final_day
    FROM labelled GROUP BY ALL)
SELECT model, slicer, label, {_revenue("list_contains(days, day)")} AS revenue,
       {_revenue("year(day) = year(final_day) AND day <= final_day")} AS revenue_ytd,
       {_revenue("last_day(day) + 1 = date_trunc('month', first_day)")} AS revenue_pm,
       {_revenue("list_contains(days, CAST(day + INTERVAL 1 YEAR AS DATE))")} AS revenue_py,
       {to_money("(SELECT sum(budget) FROM facts f WHERE f.model = p.model AND list_contains(month_ends, last_day(day)))")}
           AS revenue_budget
FROM periods p
"""
