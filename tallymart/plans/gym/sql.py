"""DuckDB SQL reference queries for the gym jobs, written directly against the feeds to give expected test results."""

from tallymart.functions.sql import (
    cells,
    count_if,
    date_cell,
    date_key,
    days,
    parse_decimal_cell,
    safe_divide,
    integer_cell,
    mean,
    null_safe_subtract,
    to_money,
    percent,
    sum_if,
)


def _members_cte(source: str) -> str:
    return f"""members AS (
    SELECT *, is_churned = 'Yes' AS gone, is_churned = 'No' AS here, monthly_fee * tenure_months AS paid,
           [last_visit_days_ago > 30, satisfaction_score <= 2, nps_score < 0, payment_failures > 1,
            avg_monthly_visits <= 2] AS signs,
           list_sum([if(signs[n], [2, 3, 2, 2, 1][n], 0) FOR n IN range(1, 6)])::INT AS risk,
           ['Low Risk', 'Medium Risk', 'High Risk', 'High Risk'][risk // 3 + 1] AS tier,
           CASE WHEN tenure_months > 24 THEN '24+ months' WHEN tenure_months > 12 THEN '13–24 months'
                WHEN tenure_months > 6 THEN '7–12 months' WHEN tenure_months > 3 THEN '4–6 months'
                WHEN tenure_months IS NOT NULL THEN '0–3 months' END AS bucket
    FROM {source} WHERE length(member_id) > 0)"""


def _count_or_null(condition: str) -> str:
    return f"nullif({count_if(condition)}, 0)"


def _pct(numerator: str, denominator: str) -> str:
    return f"100 * {safe_divide(numerator, denominator)}"


_MEMBERS_CTE = _members_cte("gym_members")
_DAYS = days("2023-10-01", "2025-04-30")
_MONTHS = days("2023-10-01", "2025-04-01", "MONTH")

_MEMBER_COUNTS = f"count(*) AS total_members, {count_if('gone')} AS churned"
_CHURN_RATE = percent(count_if("gone"), "count(*)", 1)
_MRR = sum_if("here", "monthly_fee")
_MRR_LOST = sum_if("gone", "monthly_fee")
_MRR_OR_ZERO = to_money(f"coalesce({_MRR}, 0)")
_ACTIVE = _count_or_null("here")
_CHURNED = _count_or_null("gone")
_HIGH_RISK = "here AND risk >= 6"

# Landing file ingestion

_MEMBER_FIELD_PARSERS = {
    **dict.fromkeys(
        ["member_id", "full_name", "age_group", "gender", "state", "home_location"], str
    ),
    "signup_date": date_cell,
    "membership_plan": str,
    "monthly_fee": lambda text: parse_decimal_cell(text, 6),
    "service_type": str,
    "tenure_months": integer_cell,
    **dict.fromkeys(
        ["has_personal_trainer", "favourite_class", "referral_source"], str
    ),
    **dict.fromkeys(
        ["avg_monthly_visits", "last_visit_days_ago", "satisfaction_score"],
        integer_cell,
    ),
    **dict.fromkeys(["nps_score", "payment_failures"], integer_cell),
    "is_churned": str,
    "churn_date": date_cell,
    "churn_reason": str,
}

INGESTED_MEMBERS = f"""
WITH split AS (SELECT *, {cells(chr(9))} AS parts FROM landing_lines WHERE starts_with(file_name, 'member_data')),
heads AS (SELECT file_name, [replace(lower(part), ' ', '_') FOR part IN parts] AS names FROM split WHERE line_no = 1),
ordered AS (
    SELECT file_name, [parts[list_position(names, name)] FOR name IN {list(_MEMBER_FIELD_PARSERS)}] AS c
    FROM split JOIN heads USING (file_name)
    WHERE line_no > 1 AND len(names) = 22 AND list_has_all(names, {list(_MEMBER_FIELD_PARSERS)}))
SELECT file_name, {", ".join(f"{parse(f'c[{n}]')} AS {name}" for n, (name, parse) in enumerate(_MEMBER_FIELD_PARSERS.items(), 1))}
FROM ordered
WHERE c[1] IS NOT NULL AND list_count(c) = list_count([{", ".join(f"{name}::VARCHAR" for name in _MEMBER_FIELD_PARSERS)}])
"""

INGESTED_SUMMARY = f"""
SELECT file_name, c[1] AS plan_name, {integer_cell("c[2]")} AS total, {integer_cell("c[3]")} AS churned,
       {parse_decimal_cell("bare[4]", 14)} AS churn_rate_pct, {parse_decimal_cell("bare[5]", 14)} AS monthly_fee,
       {parse_decimal_cell("bare[6]", 14)} AS active_mrr
FROM (SELECT *, [regexp_replace(part, '[$%,]', '', 'g') FOR part IN c] AS bare
      FROM (SELECT *, {cells(chr(9))} AS c FROM landing_lines WHERE starts_with(file_name, 'churn_summary')))
WHERE line_no > 1 AND c[1] IS NOT NULL
"""

MODEL_KPIS = f"""
WITH {_members_cte(f"({INGESTED_MEMBERS})")}
SELECT membership_plan, count(*) AS total_members, {_ACTIVE} AS active_members, {_CHURNED} AS churned_members,
       {_pct(_CHURNED, "count(*)")} AS churn_rate_pct, {to_money(_MRR)} AS mrr,
       {_count_or_null(_HIGH_RISK)} AS high_risk_members, {to_money(sum_if(_HIGH_RISK, "monthly_fee"))} AS mrr_at_risk
FROM members GROUP BY ALL
"""

# Members

MEMBER_ATTRIBUTES = f"""
WITH {_MEMBERS_CTE}
SELECT member_row, member_id, gone IS TRUE AS is_churned_bool, bucket AS tenure_bucket, risk AS risk_score,
       tier AS risk_tier, paid::DECIMAL(18,2) AS total_revenue, year(signup_date)::INT AS signup_year,
       month(signup_date)::INT AS signup_month, strftime(signup_date, '%Y-%m') AS signup_year_month
FROM members
"""

STAR_SUBSCRIPTIONS = f"""
WITH {_MEMBERS_CTE}
SELECT member_row AS subscription_key, min(member_row) OVER (PARTITION BY member_id) AS member_key,
       if(membership_plan IS NULL, NULL, min(member_row) OVER (PARTITION BY membership_plan, monthly_fee, service_type))
           AS plan_key,
       if(home_location IS NULL, NULL, min(member_row) OVER (PARTITION BY home_location, state)) AS location_key,
       member_id, membership_plan AS plan_name, home_location AS location_name,
       {date_key("signup_date")} AS signup_date_key, {date_key("churn_date")} AS churn_date_key,
       CASE WHEN gone THEN 'Churned' WHEN here THEN 'Active' END AS status, monthly_fee,
       paid::DECIMAL(18,2) AS total_revenue
FROM members
"""

CALENDAR_WITH_MOVEMENTS = f"""
WITH {_MEMBERS_CTE}
SELECT {date_key("day")} AS date_key, day AS full_date, year(day)::INT AS year, quarter(day)::INT AS quarter,
       month(day)::INT AS month_num, monthname(day) AS month_name,
       strftime(day, '%U')::INT + (isodow(date_trunc('year', day)) < 7)::INT AS week_num, dayname(day) AS day_of_week,
       isodow(day) > 5 AS is_weekend, strftime(day, '%Y-%m') AS year_month,
       printf('Q%d %d', quarter(day), year(day)) AS quarter_label,
       (SELECT count(*) FROM members WHERE signup_date = day) AS signups,
       (SELECT count(*) FROM members WHERE gone AND churn_date = day) AS churns
FROM {_DAYS}
"""

# Reports

CHURN_KPIS = f"""
WITH {_MEMBERS_CTE}
SELECT count(*) AS total_members, {count_if("here")} AS active_members, {count_if("gone")} AS churned_members,
       {_CHURN_RATE} AS churn_rate_pct, {_MRR_OR_ZERO} AS monthly_recurring_revenue,
       {mean("tenure_months", 1)} AS avg_tenure_months, {mean("satisfaction_score", 2)} AS avg_satisfaction_score,
       {mean("nps_score", 1)} AS avg_nps_score
FROM members
"""

CHURN_TREND = f"""
WITH {_MEMBERS_CTE},
leavers AS (SELECT churn_date AS day, count(*) AS n FROM members WHERE gone AND churn_date IS NOT NULL GROUP BY ALL)
SELECT day AS churn_date, strftime(day, '%Y-%m') AS period, year(day)::INT AS year, month(day)::INT AS month_num,
       monthname(day) AS month_name, n AS churned_count, count(signup_date) AS signed_up,
       {percent("n", "count(signup_date)", 2)} AS churn_rate_pct
FROM leavers LEFT JOIN members ON signup_date <= day GROUP BY day, n
"""

CHURN_BY_PLAN = f"""
WITH {_MEMBERS_CTE}
SELECT membership_plan AS plan_name, monthly_fee, service_type, {_MEMBER_COUNTS}, {count_if("here")} AS active,
       {_CHURN_RATE} AS churn_rate_pct, {_MRR_OR_ZERO} AS active_mrr, {mean("tenure_months", 1)} AS avg_tenure_months,
       {mean("satisfaction_score", 2)} AS avg_satisfaction
FROM members WHERE membership_plan IS NOT NULL GROUP BY ALL
"""

CHURN_BY_LOCATION = f"""
WITH {_MEMBERS_CTE}
SELECT home_location AS location_name, state, {_MEMBER_COUNTS}, {_CHURN_RATE} AS churn_rate_pct,
       {mean("avg_monthly_visits", 1)} AS avg_monthly_visits, {mean("satisfaction_score", 2)} AS avg_satisfaction,
       {_MRR_OR_ZERO} AS location_mrr
FROM members WHERE home_location IS NOT NULL GROUP BY ALL
"""

CHURN_REASONS = f"""
WITH {_MEMBERS_CTE}
SELECT churn_reason, count(*) AS churned_count, {percent("count(*)", "max(leavers)", 1)} AS pct_of_total_churn,
       {mean("tenure_months", 1)} AS avg_tenure_at_churn, {mean("satisfaction_score", 2)} AS avg_satisfaction,
       {mean("monthly_fee", 2)} AS avg_fee, {to_money("sum(monthly_fee)")} AS revenue_lost_monthly
FROM (SELECT *, count(*) OVER () AS leavers FROM members WHERE gone) WHERE churn_reason IS NOT NULL GROUP BY ALL
"""

ENGAGEMENT_BANDS = f"""
WITH {_MEMBERS_CTE}
SELECT CASE WHEN coalesce(avg_monthly_visits, 13) > 12 THEN '13+ visits' WHEN avg_monthly_visits > 8 THEN '9–12 visits'
            WHEN avg_monthly_visits > 4 THEN '5–8 visits' WHEN avg_monthly_visits <> 0 THEN '1–4 visits'
            ELSE '0 visits' END AS visit_frequency_band,
       {_MEMBER_COUNTS}, {_CHURN_RATE} AS churn_rate_pct, {mean("satisfaction_score", 2)} AS avg_satisfaction
FROM members GROUP BY ALL
"""

CHURN_DRIVERS = f"""
WITH {_MEMBERS_CTE}
SELECT driver, band, {_MEMBER_COUNTS}, {_pct(count_if("gone"), "count(*)")} AS churn_rate_pct
FROM (SELECT 'tenure' AS driver, bucket AS band, gone FROM members
      UNION ALL SELECT 'satisfaction', satisfaction_score::VARCHAR, gone FROM members)
GROUP BY ALL
"""

AT_RISK_WATCHLIST = f"""
WITH {_MEMBERS_CTE}
SELECT member_row, member_id, full_name, home_location, membership_plan AS plan_name, monthly_fee, tenure_months,
       avg_monthly_visits, last_visit_days_ago, satisfaction_score, nps_score, payment_failures, risk AS risk_score
FROM members WHERE here AND membership_plan IS NOT NULL AND list_bool_or(signs[:4])
ORDER BY risk DESC, monthly_fee DESC NULLS LAST, member_row LIMIT 200
"""

REVENUE_IMPACT = f"""
WITH {_MEMBERS_CTE}
SELECT year(churn_date)::INT AS year, month(churn_date)::INT AS month, monthname(churn_date) AS month_name,
       count(*) AS members_churned, {to_money("sum(monthly_fee)")} AS mrr_lost, {to_money("sum(paid)")} AS ltv_lost,
       {mean("tenure_months", 1)} AS avg_tenure_lost
FROM members WHERE gone AND churn_date IS NOT NULL GROUP BY ALL
"""

_RETAINED = count_if("here OR tenure_months >= min_months")

COHORT_RETENTION = f"""
WITH {_MEMBERS_CTE}
SELECT strftime(signup_date, '%Y-%m') AS signup_cohort, min_months || ' mo' AS tenure_band, min_months,
       count(*) AS members_in_cohort, {_RETAINED} AS retained, {percent(_RETAINED, "count(*)", 1)} AS retention_pct
FROM (SELECT *, unnest([0, 3, 6, 12, 18, 24]) AS min_months FROM members WHERE signup_date IS NOT NULL) GROUP BY ALL
"""

COHORT_HEATMAP = f"""
SELECT signup_cohort, members_in_cohort,
       {", ".join(f"max(retention_pct) FILTER (WHERE min_months = {n}) AS m{n}" for n in (0, 3, 6, 12, 18, 24))}
FROM ({COHORT_RETENTION}) GROUP BY ALL
"""

DEMOGRAPHICS = f"""
WITH {_MEMBERS_CTE}
SELECT age_group, gender, {_MEMBER_COUNTS}, {_CHURN_RATE} AS churn_rate_pct,
       {mean("avg_monthly_visits", 1)} AS avg_visits, {mean("nps_score", 1)} AS avg_nps
FROM members GROUP BY ALL
"""

MEMBER_PROFILE = f"""
WITH {_MEMBERS_CTE}
SELECT if(gone, 'Churned', 'Active') AS status, tier AS risk_tier, count(*) AS members,
       {mean("tenure_months", 2)} AS avg_tenure_months, {mean("avg_monthly_visits", 2)} AS avg_visits,
       {mean("last_visit_days_ago", 2)} AS avg_days_since_visit, {mean("satisfaction_score", 2)} AS avg_satisfaction,
       {mean("payment_failures", 2)} AS avg_payment_failures, {mean("monthly_fee", 2)} AS avg_fee,
       {percent("count(*)", "max(peers)", 1)} AS pct_of_status
FROM (SELECT *, count(*) OVER (PARTITION BY gone) AS peers FROM members WHERE here OR gone) GROUP BY ALL
"""

MRR_TREND = f"""
WITH {_MEMBERS_CTE},
stays AS (
    SELECT membership_plan, monthly_fee, signup_date IS NOT NULL AND (here OR churn_date >= signup_date) AS dated,
           if(dated, strftime(signup_date, '%Y-%m'), '') AS came,
           if(gone, if(dated, strftime(churn_date, '%Y-%m'), ''), NULL) AS went
    FROM members WHERE here OR gone),
months AS (SELECT DISTINCT membership_plan AS plan, unnest([came, went]) AS period FROM stays)
SELECT membership_plan, nullif(period, '') AS year_month,
       {to_money(f"coalesce({sum_if('came = period', 'monthly_fee')}, 0)")} AS mrr_won,
       {to_money(f"coalesce({sum_if('went = period', 'monthly_fee')}, 0)")} AS mrr_lost,
       {to_money(f"coalesce({sum_if('went IS NULL OR went > period', 'monthly_fee')}, 0)")} AS closing_mrr
FROM months JOIN stays ON plan IS NOT DISTINCT FROM membership_plan AND came <= period GROUP BY ALL
"""

# Scorecards

REVENUE_BY_PLAN = f"""
WITH {_MEMBERS_CTE}
SELECT membership_plan, count(*) AS total_members, {_ACTIVE} AS active_members, {_CHURNED} AS churned_members,
       {_pct(_CHURNED, "count(*)")} AS churn_rate_pct, {to_money(_MRR)} AS mrr, {to_money(_MRR_LOST)} AS mrr_lost,
       {to_money(f"12 * {_MRR}")} AS arr, {to_money(f"12 * {_MRR_LOST}")} AS revenue_lost_annualised,
       {safe_divide(_MRR, _ACTIVE)} AS arpu, {safe_divide("arpu", "churn_rate_pct / 100")} AS ltv,
       {to_money("sum(paid)")} AS total_revenue_collected
FROM members GROUP BY membership_plan
"""

ENGAGEMENT_BY_CLUB = f"""
WITH {_MEMBERS_CTE}
SELECT home_location, avg(tenure_months) AS avg_tenure, avg(tenure_months) FILTER (WHERE here) AS avg_tenure_active,
       avg(tenure_months) FILTER (WHERE gone) AS avg_tenure_churned, avg(avg_monthly_visits) AS avg_visits,
       avg(last_visit_days_ago) AS avg_days_since_visit, 5 * avg_visits AS engagement_score,
       avg(satisfaction_score) AS avg_satisfaction, avg(nps_score) AS avg_nps,
       {_count_or_null("nps_score > 8")} AS promoters, {_count_or_null("nps_score IN (7, 8)")} AS passives,
       {_count_or_null("nps_score < 7 OR nps_score IS NULL")} AS detractors,
       {_pct(null_safe_subtract("promoters", "detractors"), "count(*)")} AS net_promoter_score
FROM members GROUP BY home_location
"""

RISK_BY_CLUB = f"""
WITH {_MEMBERS_CTE}
SELECT home_location, {_count_or_null(_HIGH_RISK)} AS high_risk_members,
       {_count_or_null("here AND risk BETWEEN 3 AND 5")} AS medium_risk_members,
       {to_money(sum_if(_HIGH_RISK, "monthly_fee"))} AS mrr_at_risk, {_pct("high_risk_members", _ACTIVE)} AS at_risk_pct,
       avg(payment_failures) AS avg_payment_failures,
       {_count_or_null("payment_failures > 0")} AS members_with_payment_issues,
       {_pct("members_with_payment_issues", "count(*)")} AS payment_failure_rate_pct
FROM members GROUP BY home_location
"""

SIGNUP_MONTH_TRENDS = f"""
WITH {_MEMBERS_CTE},
cohorts AS (
    SELECT day, nullif(count(member_row), 0) AS size, {_ACTIVE} AS staying, {_CHURNED} AS lost, {_MRR} AS fees,
           avg(satisfaction_score) AS mood, sum(paid) AS paid
    FROM {_MONTHS} LEFT JOIN members ON date_trunc('month', signup_date) = day GROUP BY day)
SELECT strftime(day, '%Y-%m') AS year_month, size AS cohort_size, staying AS cohort_retained,
       {_pct("staying", "size")} AS retention_pct, lost AS churned,
       {null_safe_subtract("lost", "lag(lost) OVER months")} AS churn_mom_change,
       {_pct(null_safe_subtract("lost", "lag(lost) OVER months"), "lag(lost) OVER months")} AS churn_mom_pct,
       {to_money("fees")} AS mrr, {to_money(null_safe_subtract("fees", "lag(fees) OVER months"))} AS mrr_mom_change,
       {null_safe_subtract("mood", "lag(mood) OVER months")} AS satisfaction_change,
       (sum(lost) OVER this_year)::BIGINT AS ytd_churned, {to_money("sum(paid) OVER this_year")} AS ytd_revenue
FROM cohorts WINDOW months AS (ORDER BY day), this_year AS (PARTITION BY year(day) ORDER BY day)
"""

MONTHLY_CHURN_RATE = f"""
WITH {_MEMBERS_CTE},
daily AS (
    SELECT date_trunc('month', day) AS start, (SELECT count(*) FROM members WHERE gone AND churn_date = day) AS lost,
           (SELECT count(*) FROM members WHERE here AND signup_date = day) AS won
    FROM {_DAYS}),
monthly AS (SELECT start, sum(lost)::BIGINT AS churned, sum(won)::BIGINT AS active_signups FROM daily GROUP BY ALL)
SELECT strftime(start, '%Y-%m') AS year_month, churned, active_signups,
       {_pct("nullif(churned, 0)", "churned + active_signups")} AS churn_rate_pct,
       (SELECT avg({_pct("nullif(lost, 0)", "lost + won")}) FROM daily
        WHERE daily.start BETWEEN monthly.start - INTERVAL 2 MONTH AND monthly.start) AS churn_rate_3m_avg_pct,
       churned - lag(churned, 1, 0) OVER (ORDER BY start) AS churn_mom_change,
       (sum(churned) OVER (PARTITION BY year(start) ORDER BY start))::BIGINT AS ytd_churned
FROM monthly
"""

SLICER_CARDS = f"""
WITH {_MEMBERS_CTE},
settings(by_plan, by_location) AS (VALUES (false, false), (false, true), (true, false), (true, true)),
selections AS (
    SELECT *, if(by_plan, membership_plan, 'All Plans') AS selected_plan,
           if(by_location, home_location, 'All Locations') AS selected_location
    FROM members, settings)
SELECT by_plan, by_location, selected_plan, selected_location,
       concat(selected_plan, '  |  ', selected_location) AS subtitle, count(*) AS total_members,
       {count_if("here")} AS active_members, {_MRR_OR_ZERO} AS mrr, printf('%.1f%%', {_CHURN_RATE}) AS churn_rate_label
FROM selections GROUP BY ALL
"""

WIN_BACK_LIST = f"""
WITH {_MEMBERS_CTE},
former AS (
    SELECT DISTINCT ON (member_id) member_row, member_id, full_name, home_location, membership_plan, churn_date,
           churn_reason, avg_monthly_visits, monthly_fee, paid::DECIMAL(18,2) AS total_revenue,
           (DATE '2025-04-30' - churn_date)::INT AS days_since_churn
    FROM members WHERE gone AND member_id NOT IN (SELECT member_id FROM members WHERE here)
    ORDER BY churn_date DESC NULLS LAST, member_row)
SELECT *, least(greatest(730 - days_since_churn, 0), 730) * 40 // 730 AS recency_points,
       least(greatest(avg_monthly_visits, 0), 12) * 30 // 12 AS frequency_points,
       least(greatest((monthly_fee * 100)::INT, 0), 8000) * 30 // 8000 AS value_points,
       recency_points + frequency_points + value_points AS win_back_score,
       if(win_back_score < 50, 'Low', if(win_back_score < 70, 'Medium', 'High')) AS priority,
       rank() OVER (ORDER BY win_back_score DESC) AS win_back_rank
FROM former
"""
