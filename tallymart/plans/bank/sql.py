"""Straightforward DuckDB SQL implementations of the bank's jobs over the feeds, used as references in tests."""

from tallymart.functions.sql import (
    cells,
    date_cell,
    days,
    parse_decimal_cell,
    safe_divide,
    integer_cell,
    to_millions,
    null_safe_subtract,
    to_money,
    percent,
    rounded_ratio,
    sum_if,
)

_CATEGORIES = ["Revenue", "Provision", "OpEx", "D&A", "Tax"]
_DAYS = days("2022-01-01", "2024-12-31")
_MONTHS = days("2022-01-01", "2024-12-01", "MONTH")


def _sum_categories(categories: list[str], amount: str = "amount") -> str:
    return sum_if(f"list_contains({categories}, category)", amount)


_REVENUE = _sum_categories(["Revenue"])
_OPEX = _sum_categories(["OpEx"])
_EBITDA = _sum_categories(_CATEGORIES[:3])
_NET_INCOME = _sum_categories(_CATEGORIES)

# One row per complete posting (amount) or budget line (planned). `usable` filters to known branches and accounts.
ENTRIES = """entries AS (
    SELECT *, printf('%04d-%02d', year, month) AS year_month
    FROM (SELECT posting_date, year(posting_date)::INT AS year, month(posting_date)::INT AS month, branch_id,
                 account_id, amount
          FROM bank_actuals WHERE COLUMNS(*) IS NOT NULL
          UNION ALL BY NAME
          SELECT budget_period, budget_year AS year, budget_month AS month, branch_id, account_id,
                 budget_amount AS planned
          FROM bank_budget WHERE COLUMNS(*) IS NOT NULL)
    LEFT JOIN bank_accounts USING (account_id) LEFT JOIN bank_branches USING (branch_id)),
usable AS (SELECT * FROM entries WHERE year BETWEEN 2022 AND 2024 AND category IS NOT NULL AND region IS NOT NULL),
posted AS (SELECT * FROM usable WHERE amount IS NOT NULL)"""

_MATCHED = f"""{ENTRIES},
matched AS (
    SELECT * FROM usable WINDOW cell AS (PARTITION BY branch_id, account_id, year, month)
    QUALIFY count(amount) OVER cell > 0 AND count(planned) OVER cell > 0)"""

_VARIANCE_PCT = percent("sum(amount) - sum(planned)", "abs(sum(planned))", 1)


def _budget_variance_columns(scale: int) -> str:
    return f"""{to_millions("sum(amount)", scale)} AS actual_mm, {to_millions("sum(planned)", scale)} AS budget_mm,
        {to_millions("sum(amount) - sum(planned)", scale)} AS variance_mm"""


def _relative_change(current: str, base: str) -> str:
    return safe_divide(null_safe_subtract(current, base), f"abs({base})")


# Landing file ingestion

ACTUAL_LINES = f"""actual_lines AS (
    SELECT file_name, {date_cell("c[1]")} AS posting_date, c[2] AS branch_id,
           {integer_cell("c[3]", "BIGINT")} AS account_id, {parse_decimal_cell("c[4]", 14)} AS amount,
           CASE WHEN list_count(c[:4]) = 0 OR c[1] = 'date' THEN 'skipped'
                WHEN (c[1] IS NULL, c[3] IS NULL, c[4] IS NULL)
                     = (posting_date IS NULL, account_id IS NULL, amount IS NULL) THEN 'accepted'
                ELSE 'rejected' END AS outcome
    FROM (SELECT file_name, {cells(",")} AS c FROM landing_lines WHERE starts_with(file_name, 'actual_')))"""

INGESTED_ACTUALS = f"""
WITH {ACTUAL_LINES}
SELECT * EXCLUDE (outcome), year(posting_date)::INT AS year, month(posting_date)::INT AS month,
       strftime(posting_date, '%Y-%m') AS year_month
FROM actual_lines WHERE outcome = 'accepted'
"""

_BUDGET_HEADERS = [
    "period",
    "year",
    "month",
    "branch_id",
    "account_id",
    "budget_amount",
]

INGESTED_BUDGET = f"""
WITH split AS (SELECT *, {cells(",")} AS parts FROM landing_lines WHERE starts_with(file_name, 'budget_monthly')),
ordered AS (
    SELECT file_name, [body.parts[list_position(head.parts, name)] FOR name IN {_BUDGET_HEADERS}] AS c
    FROM split body JOIN split head USING (file_name)
    WHERE head.line_no = 1 AND body.line_no > 1 AND len(head.parts) = 6
      AND list_has_all(head.parts, {_BUDGET_HEADERS}))
SELECT file_name, c[1] AS period, {integer_cell("c[2]")} AS year, {integer_cell("c[3]")} AS month, c[4] AS branch_id,
       {integer_cell("c[5]", "BIGINT")} AS account_id, {parse_decimal_cell("c[6]", 14)} AS budget_amount
FROM ordered
WHERE list_count(c) > 0 AND list_count([c[2], c[3], c[5], c[6]]) = list_count([year, month, account_id, budget_amount])
"""


def _dimension_sheet_query(prefix: str, key: str, columns: str) -> str:
    return f"""
SELECT DISTINCT ON ({key}) * EXCLUDE (file_name, line_no)
FROM (SELECT file_name, line_no, {columns}
      FROM (SELECT *, {cells(chr(9))} AS c FROM landing_lines WHERE starts_with(file_name, '{prefix}') AND line_no > 2))
WHERE COLUMNS(*) IS NOT NULL ORDER BY file_name, line_no
"""


INGESTED_ACCOUNTS = _dimension_sheet_query(
    "dim_account",
    "account_id",
    f"""{integer_cell("c[1]", "BIGINT")} AS account_id, c[2] AS account_code, c[3] AS account_name, c[4] AS category,
    c[5] AS subcategory, {integer_cell("c[6]")} AS p_l_sign""",
)

INGESTED_BRANCHES = _dimension_sheet_query(
    "dim_branch",
    "branch_id",
    f"""c[1] AS branch_id, c[2] AS branch_name, c[3] AS region, c[4] AS city, c[5] AS branch_type,
    {integer_cell("c[6]")} AS opened_year""",
)

MODEL_HEADLINES = f"""
SELECT year, region, {to_money("sum(amount)")} AS total_actual, {to_money(_REVENUE)} AS revenue, {to_money(_EBITDA)} AS ebitda,
       {to_money(_NET_INCOME)} AS net_income, {to_money(_sum_categories(["Revenue"], "budget_amount"))} AS revenue_budget,
       {to_money(_sum_categories(_CATEGORIES[:3], "budget_amount"))} AS ebitda_budget,
       {to_money("sum(budget_amount)")} AS net_income_budget,
       {to_money(null_safe_subtract(_NET_INCOME, "sum(budget_amount)"))} AS net_income_variance
FROM (SELECT * FROM ({INGESTED_ACTUALS}) WHERE COLUMNS(*) IS NOT NULL
      UNION ALL BY NAME SELECT * FROM ({INGESTED_BUDGET}) WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN ({INGESTED_ACCOUNTS}) USING (account_id) LEFT JOIN ({INGESTED_BRANCHES}) USING (branch_id)
GROUP BY year, region
"""

# Star schema and exports

CALENDAR_WITH_POSTINGS = f"""
SELECT day AS date_key, year(day)::INT AS year, printf('Q%d', quarter(day)) AS quarter, month(day)::INT AS month,
       strftime(day, '%b') AS month_name, strftime(day, '%Y-%m') AS year_month, dayname(day) AS day_of_week,
       strftime(day, '%a') AS day_short, isodow(day) > 5 AS is_weekend, dayofmonth(day + 1) = 1 AS is_month_end,
       strftime(day, 'FY%Y') AS fiscal_year, printf('FY%d Q%d', year(day), quarter(day)) AS fiscal_quarter,
       year(day) = 2024 AS is_ytd_2024, (SELECT count(*) FROM bank_actuals WHERE posting_date = day) AS actual_rows
FROM {_DAYS}
"""

STAR_OUTCOMES = f"""
WITH offered AS (
    SELECT 'fact_actual' AS table_name, branch_id, account_id, amount, posting_date IS NULL AS undated,
           year(posting_date) NOT BETWEEN 2022 AND 2024 AS off_calendar
    FROM bank_actuals
    UNION ALL
    SELECT 'fact_budget', branch_id, account_id, budget_amount,
           budget_period IS NULL OR budget_year IS NULL OR budget_month IS NULL, false
    FROM bank_budget)
SELECT table_name,
       CASE WHEN undated OR branch_id IS NULL OR account_id IS NULL OR amount IS NULL THEN 'null_value'
            WHEN off_calendar THEN 'unknown_date' WHEN region IS NULL THEN 'unknown_branch'
            WHEN category IS NULL THEN 'unknown_account' ELSE 'loaded' END AS outcome,
       count(*) AS row_count, {to_money("coalesce(sum(amount), 0)")} AS total_amount
FROM offered LEFT JOIN bank_accounts USING (account_id) LEFT JOIN bank_branches USING (branch_id) GROUP BY ALL
"""

EXPORTED_YEARS = f"""
WITH {ENTRIES}
SELECT year, count(*) AS row_count, {to_money("sum(amount)")} AS total_amount, min(posting_date) AS first_date,
       max(posting_date) AS last_date, count(DISTINCT account_id) AS account_count
FROM entries WHERE amount IS NOT NULL GROUP BY year
"""

# Reports

ANNUAL_SUMMARY = f"""
WITH {_MATCHED} SELECT year, category, {_budget_variance_columns(2)}, {_VARIANCE_PCT} AS variance_pct FROM matched GROUP BY ALL
"""

ANNUAL_SUMMARY_DAILY_JOIN = f"""
WITH {ENTRIES}
SELECT year, category, {_budget_variance_columns(2)}, {_VARIANCE_PCT} AS variance_pct
FROM (SELECT * EXCLUDE (planned) FROM posted)
JOIN (SELECT branch_id, account_id, year, month, planned FROM usable WHERE planned IS NOT NULL)
USING (branch_id, account_id, year, month) GROUP BY ALL
"""

BUDGET_RECONCILIATION = f"""
WITH {ENTRIES},
cell AS (
    SELECT year, category, count(amount) AS postings, count(planned) AS budgets,
           coalesce(sum(amount), 0) AS spent, coalesce(sum(planned), 0) AS allowed
    FROM usable GROUP BY year, month, branch_id, account_id, category)
SELECT year, category, if(budgets = 0, 'actual_only', if(postings = 0, 'budget_only', 'both')) AS coverage,
       count(*) AS cells, {to_money("sum(spent)")} AS actual_amount, {to_money("sum(allowed)")} AS budget_amount,
       {to_money("sum(spent * budgets)")} AS daily_join_actual, {to_money("sum(allowed * postings)")} AS daily_join_budget
FROM cell GROUP BY ALL
"""

MONTHLY_REVENUE = f"""
WITH {_MATCHED}
SELECT * RENAME (actual_mm AS actual_revenue_mm, budget_mm AS budget_revenue_mm)
FROM (SELECT year_month, year, month, {_budget_variance_columns(2)} FROM matched WHERE category = 'Revenue' GROUP BY ALL)
"""

ROLLING_REVENUE = f"""
WITH {_MATCHED},
months AS (
    SELECT year_month, coalesce({_REVENUE}, 0) AS earned, coalesce({_sum_categories(["Revenue"], "planned")}, 0) AS expected
    FROM matched GROUP BY ALL)
SELECT year_month, {to_millions("earned", 2)} AS actual_rev_mm, {to_millions("expected", 2)} AS budget_rev_mm,
       {rounded_ratio("sum(earned) OVER recent", "1000000 * count(*) OVER recent", 2)} AS rolling_3m_avg_mm,
       {percent("earned - expected", "abs(expected)", 1)} AS monthly_var_pct
FROM months WINDOW recent AS (ORDER BY year_month ROWS 2 PRECEDING)
"""

WATERFALL = f"""
WITH {ENTRIES}, this_year AS (SELECT * FROM posted WHERE year = 2024)
SELECT category, false AS is_subtotal, {to_millions("sum(amount)", 1)} AS actual_mm,
       list_position({_CATEGORIES}, category)::DOUBLE AS sort_order
FROM this_year GROUP BY category
UNION ALL SELECT 'Net Revenue', true, {to_millions(_sum_categories(_CATEGORIES[:2]), 1)}, 1.5 FROM this_year
UNION ALL SELECT 'EBITDA', true, {to_millions(_EBITDA, 1)}, 3.5 FROM this_year
UNION ALL SELECT 'Pre-Tax Income', true, {to_millions(_sum_categories(_CATEGORIES[:4]), 1)}, 4.5 FROM this_year
"""

TOP_VARIANCE_ACCOUNTS = f"""
WITH {_MATCHED}
SELECT account_id, account_code, account_name, category, subcategory, {_budget_variance_columns(3)},
       {_VARIANCE_PCT} AS variance_pct
FROM matched WHERE year = 2024 GROUP BY ALL ORDER BY abs(sum(amount) - sum(planned)) DESC, account_id LIMIT 15
"""

REGIONAL_PL = f"""
WITH {_MATCHED} SELECT region, category, {_budget_variance_columns(2)} FROM matched WHERE year = 2024 GROUP BY ALL
"""

OPEX_BREAKDOWN = f"""
WITH {_MATCHED}, whole AS (SELECT abs({_OPEX}) AS cost FROM posted WHERE year = 2024)
SELECT subcategory, {_budget_variance_columns(2)}, {_VARIANCE_PCT} AS variance_pct,
       {percent("abs(sum(amount))", "SELECT cost FROM whole", 1)} AS pct_of_total_opex
FROM matched WHERE year = 2024 AND category = 'OpEx' GROUP BY subcategory
"""

NET_INCOME_BY_BRANCH_TYPE = f"""
WITH {ENTRIES}
SELECT region, branch_type, count(DISTINCT branch_id) AS branch_count,
       {to_millions("sum(amount)", 2)} AS total_net_income_mm,
       {rounded_ratio("sum(amount)", "1000000 * count(DISTINCT branch_id)", 3)} AS ni_per_branch_mm
FROM posted WHERE year = 2024 GROUP BY ALL
"""

COST_TO_INCOME = f"""
WITH {ENTRIES}
SELECT region, {to_millions(_REVENUE, 1)} AS revenue_mm, {to_millions(f"abs({_OPEX})", 1)} AS opex_mm,
       {percent(f"abs({_OPEX})", _REVENUE, 1)} AS cost_to_income_ratio_pct
FROM posted WHERE year = 2024 GROUP BY region HAVING {_REVENUE} + {_OPEX} IS NOT NULL
"""

YOY_GROWTH = f"""
WITH {ENTRIES}, yearly AS (SELECT year, category, sum(amount) AS total FROM posted GROUP BY ALL)
SELECT year, category, {to_millions("total", 1)} AS current_mm, {to_millions("earlier", 1)} AS prior_mm,
       {percent("total - earlier", "abs(earlier)", 1)} AS yoy_growth_pct
FROM yearly LEFT JOIN (SELECT year + 1 AS year, category, total AS earlier FROM yearly) USING (year, category)
WHERE year > 2022
"""

# Financial statements

INCOME_STATEMENT = f"""
WITH {ENTRIES}
SELECT branch_id, year_month, {to_money("sum(amount)")} AS total_actual, {to_money(_REVENUE)} AS revenue,
       {to_money(_sum_categories(["Provision"]))} AS provision, {to_money(_sum_categories(_CATEGORIES[:2]))} AS net_revenue, {to_money(_OPEX)} AS opex,
       {to_money(_EBITDA)} AS ebitda, {to_money(_sum_categories(["D&A"]))} AS da, {to_money(_sum_categories(_CATEGORIES[:4]))} AS pre_tax_income,
       {to_money(_sum_categories(["Tax"]))} AS tax, {to_money(_NET_INCOME)} AS net_income
FROM entries WHERE amount IS NOT NULL GROUP BY ALL
"""


def _variance_columns(
    measure: str, actual: str, budget: str, by_size: bool = False
) -> str:
    ratio = (
        _relative_change(f"abs({actual})", f"abs({budget})")
        if by_size
        else _relative_change(actual, budget)
    )
    variance = to_money(null_safe_subtract(actual, budget))
    return f"{to_money(budget)} AS {measure}_budget, {variance} AS {measure}_variance, {ratio} AS {measure}_ratio"


BUDGET_VARIANCE = f"""
WITH {ENTRIES}
SELECT region, year, month, {_variance_columns("revenue", _REVENUE, _sum_categories(["Revenue"], "planned"))},
       {_variance_columns("opex", _OPEX, _sum_categories(["OpEx"], "planned"), by_size=True)},
       {_variance_columns("ebitda", _EBITDA, _sum_categories(_CATEGORIES[:3], "planned"))},
       {_variance_columns("net_income", _NET_INCOME, "sum(planned)")}
FROM entries GROUP BY ALL
"""

VARIANCE_STATUS = f"""
WITH {ENTRIES},
sums AS (
    SELECT branch_id, year, month, coalesce({_REVENUE}, 0) AS earned, abs(coalesce({_OPEX}, 0)) AS spent,
           coalesce({_sum_categories(["Revenue"], "planned")}, 0) AS expected,
           abs(coalesce({_sum_categories(["OpEx"], "planned")}, 0)) AS allowed
    FROM entries GROUP BY ALL),
sides AS (
    SELECT *, if(expected <> 0 AND 50 * abs(earned - expected) > abs(expected), sign(earned - expected), 0) AS ahead,
           if(allowed <> 0 AND 50 * abs(spent - allowed) > allowed, sign(spent - allowed), 0) AS overspent
    FROM sums)
SELECT branch_id, year, month, ['▼ Unfavorable', '● On Target', '▲ Favorable'][ahead + 2] AS revenue_status,
       ahead::INT AS revenue_color, ['▲ Under Budget', '● On Target', '▼ Over Budget'][overspent + 2] AS opex_status
FROM sides
"""

TIME_COMPARISONS = f"""
WITH {ENTRIES},
totals AS (SELECT branch_id, year_month, {_REVENUE} AS earned, {_NET_INCOME} AS kept FROM posted GROUP BY ALL),
series AS (
    SELECT *, sum(earned) OVER (PARTITION BY branch_id, year(day) ORDER BY day) AS so_far,
           lag(earned, 12) OVER branch AS earned_12, lag(earned) OVER branch AS earned_1,
           lag(kept, 12) OVER branch AS kept_12
    FROM (SELECT branch_id, day, strftime(day, '%Y-%m') AS year_month FROM bank_branches, {_MONTHS})
    LEFT JOIN totals USING (branch_id, year_month) WINDOW branch AS (PARTITION BY branch_id ORDER BY day))
SELECT branch_id, year_month, {to_money("earned")} AS revenue, {to_money("so_far")} AS revenue_ytd,
       {to_money("earned_12")} AS revenue_py, {to_money(null_safe_subtract("earned", "earned_12"))} AS revenue_yoy,
       {_relative_change("earned", "earned_12")} AS revenue_yoy_ratio, {to_money("earned_1")} AS revenue_pm,
       {_relative_change("earned", "earned_1")} AS revenue_mom_ratio, {to_money("kept")} AS net_income,
       {to_money("kept_12")} AS net_income_py, {_relative_change("kept", "kept_12")} AS net_income_yoy_ratio
FROM series
"""

ROLLING_DAILY_REVENUE = f"""
WITH {ENTRIES},
daily AS (
    SELECT branch_id AS earner, posting_date, sum(amount) AS earned FROM posted WHERE category = 'Revenue' GROUP BY ALL)
SELECT branch_id, strftime(day, '%Y-%m') AS year_month, count(earned) AS revenue_days, avg(earned) AS avg_daily_revenue
FROM (SELECT branch_id, day FROM bank_branches, {_MONTHS})
LEFT JOIN daily ON earner = branch_id AND posting_date BETWEEN day - INTERVAL 2 MONTH AND last_day(day) GROUP BY ALL
"""

BRANCH_VS_REGION = f"""
WITH {ENTRIES}
SELECT *
FROM (SELECT branch_id, year, region, {to_money(_REVENUE)} AS revenue, {to_money(_NET_INCOME)} AS net_income
      FROM posted GROUP BY ALL)
JOIN (SELECT year, region, {to_money(_REVENUE)} AS region_revenue, count(DISTINCT branch_id) AS region_branch_count,
             {safe_divide(_REVENUE, "count(DISTINCT branch_id)")} AS revenue_per_branch,
             {safe_divide(_NET_INCOME, "count(DISTINCT branch_id)")} AS net_income_per_branch
      FROM posted GROUP BY ALL)
USING (year, region)
"""

_CATEGORY_BUDGET = sum_if("category = heading", "planned")

ACCOUNT_DRILLDOWN = f"""
WITH {ENTRIES},
outline AS (
    SELECT unnest([2022, 2023, 2024]) AS shown_year, *
    FROM (SELECT category AS heading, subcategory AS line FROM bank_accounts
          UNION SELECT category, NULL FROM bank_accounts))
SELECT shown_year AS year, heading AS category, line AS subcategory,
       {to_money(sum_if("category = heading", "amount"))} AS total_actual, {to_money(_CATEGORY_BUDGET)} AS total_budget,
       {to_money(_REVENUE)} AS revenue, {to_money(_OPEX)} AS opex, {to_money(_NET_INCOME)} AS net_income,
       {to_money(null_safe_subtract(_NET_INCOME, _CATEGORY_BUDGET))} AS net_income_variance
FROM outline LEFT JOIN entries ON entries.year = shown_year AND coalesce(entries.subcategory = line, true)
GROUP BY shown_year, heading, line
"""


def _sum_subcategory(category: str, subcategory: str) -> str:
    return to_money(
        sum_if(f"category = '{category}' AND subcategory = '{subcategory}'", "amount")
    )


REGIONAL_SCORECARD = f"""
WITH {ENTRIES}
SELECT region, year_label, {to_money(_REVENUE)} AS revenue, {safe_divide(f"abs({_OPEX})", _REVENUE)} AS cost_to_income,
       {safe_divide(_EBITDA, _REVENUE)} AS ebitda_margin, {safe_divide(_NET_INCOME, _REVENUE)} AS net_income_margin,
       {_sum_subcategory("Revenue", "Net Interest")} AS net_interest_income, {_sum_subcategory("Revenue", "Fee & Commission")} AS fee_income,
       {_sum_subcategory("Revenue", "Trading")} AS trading_revenue, {_sum_subcategory("OpEx", "Personnel")} AS personnel_cost,
       {_sum_subcategory("OpEx", "Technology")} AS technology_cost
FROM (SELECT *, unnest(['FY' || year, 'All Years']) AS year_label
      FROM entries WHERE amount IS NOT NULL AND year BETWEEN 2022 AND 2024)
GROUP BY ALL
"""

MEASURE_CUBE = f"""
WITH {ENTRIES}
SELECT period, region, branch_type, {to_money(_REVENUE)} AS revenue,
       {to_money(_sum_categories(["Revenue"], "planned"))} AS revenue_budget, {to_money(_EBITDA)} AS ebitda,
       {to_money(_NET_INCOME)} AS net_income, count(DISTINCT branch_id) FILTER (WHERE amount IS NOT NULL) AS branch_count
FROM (SELECT *, unnest([year_month, year::VARCHAR, 'All']) AS period FROM usable WHERE month BETWEEN 1 AND 12)
GROUP BY period, CUBE (region, branch_type)
"""

# Budgeting and planning

_DRIVERS = """drivers AS (
    SELECT *, CASE category WHEN 'Provision' THEN [1, 1.15, 1.15 * 1.08] WHEN 'OpEx' THEN [1, 1.10, 1.10 * 1.12]
                            WHEN 'D&A' THEN [1, 1.08, 1.08 * 1.10] WHEN 'Tax' THEN [1, 1.06, 1.06 * 1.08]
                            ELSE [1, 1.07, 1.07 * 1.09] END AS growth
    FROM bank_accounts)"""
_DAILY_PLAN = """base_daily::DECIMAL(20,2) * p_l_sign * growth[year(day) - 2021]
    * coalesce(season_factors[month(day)], 1)"""

MONTHLY_BUDGET = f"""
WITH {_DRIVERS}
SELECT strftime(day, '%Y-%m') AS period, year(day)::INT AS year, month(day)::INT AS month, branch_id, account_id,
       round({_DAILY_PLAN} * 22, 2)::DECIMAL(14,2) AS budget_amount
FROM bank_branches, drivers, {_MONTHS}
"""

DAILY_PLAN_GRID = f"""
WITH {ENTRIES}, {_DRIVERS},
plan AS (
    SELECT day AS plan_date, region, category,
           sum({_DAILY_PLAN} * perf_factor * [1, 1, 1, 1, 1, 0.6, 0.3][isodow(day)])::DOUBLE AS planned_amount
    FROM bank_branches, drivers, {_DAYS} GROUP BY ALL)
SELECT plan.*, {to_money("coalesce(total, 0)")} AS actual_amount
FROM plan LEFT JOIN (SELECT posting_date AS plan_date, region, category, sum(amount) AS total FROM posted GROUP BY ALL)
USING (plan_date, region, category)
"""

# Dashboard


def _round_half_even(amount: str) -> str:
    value = f"coalesce({amount}, 0)"
    return f"if(abs({value}) % 2 = 0.5, trunc({value}), round({value}))::BIGINT"


def _category_columns(prefix: str, amount: str) -> str:
    return ", ".join(
        f'{_round_half_even(_sum_categories([name], amount))} AS "{prefix}{name}"'
        for name in _CATEGORIES
    )


_DASHBOARD_ENTRIES = f"""{ENTRIES},
shown AS (SELECT * FROM entries WHERE category IS NOT NULL AND (region IS NOT NULL OR amount IS NULL))"""

MONTHLY_STATEMENT_WIDE = f"""
WITH {_DASHBOARD_ENTRIES}
SELECT coalesce(budget_period, year_month) AS period, {_category_columns("a_", "amount")},
       {_category_columns("b_", "planned")}
FROM shown GROUP BY ALL HAVING count(amount) > 0
"""

REGIONAL_STATEMENT_WIDE = f"""
WITH {ENTRIES}
SELECT region, {_category_columns("a_", "amount")}
FROM (SELECT DISTINCT region FROM bank_branches) LEFT JOIN (SELECT * FROM posted WHERE year = 2024) USING (region)
GROUP BY ALL
"""


def _year_summary(years: list[int], amount: str, aliases: list[str]) -> str:
    truncated_totals = [
        f"trunc(coalesce({_sum_categories([name], amount)}, 0))::BIGINT"
        for name in _CATEGORIES
    ]
    return f"""
    SELECT year::VARCHAR AS year, {", ".join(f'{expr} AS "{alias}"' for expr, alias in zip(truncated_totals, aliases))},
           {" + ".join(truncated_totals)} AS ni, {" + ".join(truncated_totals[:3])} AS ebitda
    FROM unnest({years}) AS years(year) LEFT JOIN shown USING (year) GROUP BY ALL"""


_OPEX_BY_SUBCATEGORY = f"""
SELECT subcategory, {_round_half_even("sum(amount)")} AS amount FROM posted WHERE year = 2024 AND category = 'OpEx' GROUP BY ALL
"""

DASHBOARD_EXTRACT = f"WITH {_DASHBOARD_ENTRIES}" + "\nUNION ALL".join(
    f"""
    SELECT '{section}' AS section, {label_column} AS label, measure, figure AS amount
    FROM ({query}) UNPIVOT (figure FOR measure IN (COLUMNS(* EXCLUDE ({label_column}))))"""
    for section, label_column, query in [
        ("monthly", "period", MONTHLY_STATEMENT_WIDE),
        ("regional", "region", REGIONAL_STATEMENT_WIDE),
        ("opex_breakdown", "subcategory", _OPEX_BY_SUBCATEGORY),
        (
            "year_summary",
            "year",
            _year_summary(
                [2022, 2023, 2024], "amount", ["rev", "prov", "opex", "da", "tax"]
            ),
        ),
        ("budget_2024", "year", _year_summary([2024], "planned", _CATEGORIES)),
    ]
)

FORECAST_BASELINES = f"""
WITH {ENTRIES}, earned AS (SELECT * FROM posted WHERE category = 'Revenue')
SELECT branch_id, printf('2024-%02d', month) AS year_month, {to_money(sum_if("year = 2024", "amount"))} AS actual_revenue,
       {to_money(sum_if("year = 2023", "amount"))} AS prior_year_revenue
FROM (SELECT DISTINCT branch_id, unnest(range(1, 13)) AS month FROM earned WHERE year < 2024)
LEFT JOIN earned USING (branch_id, month) GROUP BY ALL
"""
