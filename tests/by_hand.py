"""Brute-force reference implementation of all 94 measures, refiltering the raw rows for each measure and group."""

import calendar
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from tests.feedfiles import read_feed_rows

DATE_PARTS = {
    "year": lambda day: day.year,
    "quarter": lambda day: (day.month + 2) // 3,
    "month": lambda day: day.month,
    "year_month": lambda day: f"{day.year}-{day.month:02d}",
    "date": lambda day: day,
    "is_weekend": lambda day: day.weekday() > 4,
}
PNL_CATEGORIES = ["Revenue", "Provision", "OpEx", "D&A", "Tax"]


def days_between(start: date, end: date) -> list[date]:
    return [start + timedelta(n) for n in range((end - start).days + 1)]


def expand_to_full_years(days: list[date | None]) -> list[date]:
    years = sorted({day.year for day in days if day})
    return [
        day
        for year in years
        for day in days_between(date(year, 1, 1), date(year, 12, 31))
    ]


def subtract_months(day: date, months: int, keep_month_end: bool = True) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    days_in_month = calendar.monthrange(year, month + 1)[1]
    is_month_end = (day + timedelta(1)).day == 1
    return date(
        year,
        month + 1,
        (
            days_in_month
            if keep_month_end and is_month_end
            else min(day.day, days_in_month)
        ),
    )


@dataclass(frozen=True)
class View:
    """Fact rows under the filter context of one report cell. `allowed` maps each filtered column to its values."""

    facts: dict[str, list[dict]]
    calendar: list[date]
    role: str
    allowed: dict[str, list] = field(default_factory=dict)
    days: frozenset[date] | None = None

    def shows(self, day: date | None) -> bool:
        if self.days is not None:
            return day in self.days
        return all(
            (day and DATE_PARTS[name](day)) in self.allowed[name]
            for name in self.allowed.keys() & DATE_PARTS
        )

    def rows(self, fact: str) -> list[dict]:
        filters = [
            (name, values)
            for name, values in self.allowed.items()
            if name not in DATE_PARTS
        ]
        matching = (
            row
            for row in self.facts[fact]
            if all(row.get(name) in values for name, values in filters)
        )
        if fact == "budget":
            months = {(day.year, day.month) for day in self.period()}
            return [
                row
                for row in matching
                if (row["budget_year"], row["budget_month"]) in months
            ]
        return [row for row in matching if self.shows(row[self.role])]

    def pin(self, **filters) -> "View":
        return replace(self, allowed={**self.allowed, **filters})

    def free(self, *columns: str) -> "View":
        return replace(
            self,
            allowed={
                name: values
                for name, values in self.allowed.items()
                if name not in columns
            },
        )

    def by(self, role: str) -> "View":
        return replace(self, role=role)

    def period(self) -> list[date]:
        return [day for day in self.calendar if self.shows(day)]

    def _moved(self, transform_period) -> "View":
        period = self.period()
        return replace(self, days=frozenset(transform_period(period) if period else ()))

    def ytd(self) -> "View":
        return self._moved(
            lambda days: days_between(date(days[-1].year, 1, 1), days[-1])
        )

    def prior_year(self) -> "View":
        def get_prior_year_days(days):
            candidates = days_between(days[0] - timedelta(366), days[-1])
            current_days = set(days)
            return [
                day
                for day in candidates
                if subtract_months(day, -12, keep_month_end=False) in current_days
            ]

        return self._moved(get_prior_year_days)

    def prior_month(self) -> "View":
        def get_prior_month_days(days):
            end = days[0].replace(day=1) - timedelta(1)
            return days_between(end.replace(day=1), end)

        return self._moved(get_prior_month_days)

    def recent_days(self) -> list["View"]:
        window = self._moved(
            lambda days: days_between(
                subtract_months(days[-1], 3) + timedelta(1), days[-1]
            )
        )
        return [replace(self, days=frozenset([day])) for day in window.days]


def sum_or_none(values):
    non_null = [Fraction(value) for value in values if value is not None]
    return sum(non_null) if non_null else None


def mean_or_none(values):
    non_null = [value for value in values if value is not None]
    return sum_or_none(non_null) / len(non_null) if non_null else None


def null_safe_subtract(left, right):
    return sum_or_none([left, right and -right])


def over(numerator, denominator, scale=1):
    return (
        None
        if numerator is None
        else scale * Fraction(numerator) / denominator if denominator else 0
    )


def size(value):
    return value and abs(value)


def relative_change(current, before):
    return over(null_safe_subtract(current, before), size(before))


def verdict(ratio, above, below, within):
    return (
        above
        if (ratio or 0) > Fraction(1, 50)
        else below if (ratio or 0) < Fraction(-1, 50) else within
    )


def bank_view(data_dir: str) -> View:
    accounts = {
        row["account_id"]: row for row in read_feed_rows(data_dir, "bank_accounts")
    }
    branches = {
        row["branch_id"]: row for row in read_feed_rows(data_dir, "bank_branches")
    }
    facts = {
        fact: [
            {
                **accounts.get(row["account_id"], {}),
                **branches.get(row["branch_id"], {}),
                **row,
            }
            for row in read_feed_rows(data_dir, f"bank_{fact}")
            if None not in row.values()
        ]
        for fact in ("actuals", "budget")
    }
    for line in facts["budget"]:
        line.update(
            amount=line["budget_amount"],
            posting_date=date(line["budget_year"], line["budget_month"], 1),
        )
    return View(
        facts,
        expand_to_full_years(
            [row["posting_date"] for rows in facts.values() for row in rows]
        ),
        "posting_date",
    )


def bank_measures(view: View) -> dict:
    def sum_amounts(ctx: View, categories=None, fact="actuals"):
        return sum_or_none(
            row["amount"]
            for row in (ctx.pin(category=categories) if categories else ctx).rows(fact)
        )

    lines = {
        "revenue": PNL_CATEGORIES[:1],
        "provision": PNL_CATEGORIES[1:2],
        "opex": PNL_CATEGORIES[2:3],
        "da": PNL_CATEGORIES[3:4],
        "tax": PNL_CATEGORIES[4:],
    }
    lines |= {
        "net_revenue": PNL_CATEGORIES[:2],
        "ebitda": PNL_CATEGORIES[:3],
        "pre_tax_income": PNL_CATEGORIES[:4],
        "net_income": PNL_CATEGORIES,
    }
    m = {name: sum_amounts(view, categories) for name, categories in lines.items()}
    m |= {
        "total_actual": sum_amounts(view),
        "total_budget": sum_amounts(view, fact="budget"),
    }
    for line in ("revenue", "opex", "ebitda", "net_income"):
        budget = m[f"{line}_budget"] = sum_amounts(
            view, None if line == "net_income" else lines[line], "budget"
        )
        m |= {
            f"{line}_variance": null_safe_subtract(m[line], budget),
            f"{line}_ratio": relative_change(m[line], budget),
        }
    m["opex_ratio"] = relative_change(size(m["opex"]), size(m["opex_budget"]))
    m["branch_count"] = len({row["branch_id"] for row in view.rows("actuals")}) or None
    for line in ("revenue", "net_income"):
        prior = m[f"{line}_py"] = sum_amounts(view.prior_year(), lines[line])
        m |= {
            f"{line}_yoy_ratio": relative_change(m[line], prior),
            f"{line}_per_branch": over(m[line], m["branch_count"]),
        }
    for name, line, subcategory in [
        ("net_interest_income", "revenue", "Net Interest"),
        ("fee_income", "revenue", "Fee & Commission"),
        ("trading_revenue", "revenue", "Trading"),
        ("personnel_cost", "opex", "Personnel"),
        ("technology_cost", "opex", "Technology"),
    ]:
        m[name] = sum_amounts(view.pin(subcategory=[subcategory]), lines[line])
    years = {day.year for day in view.period()}
    prior_month_revenue = sum_amounts(view.prior_month(), ["Revenue"])
    return m | {
        "revenue_ytd": sum_amounts(view.ytd(), ["Revenue"]),
        "revenue_yoy": null_safe_subtract(m["revenue"], m["revenue_py"]),
        "revenue_pm": prior_month_revenue,
        "revenue_mom_ratio": relative_change(m["revenue"], prior_month_revenue),
        "avg_daily_revenue": mean_or_none(
            sum_amounts(day, ["Revenue"]) for day in view.recent_days()
        ),
        "cost_to_income": over(size(m["opex"]), m["revenue"]),
        "ebitda_margin": over(m["ebitda"], m["revenue"]),
        "net_income_margin": over(m["net_income"], m["revenue"]),
        "region_revenue": sum_amounts(
            view.free("branch_id", "branch_name", "city", "branch_type"), ["Revenue"]
        ),
        "year_label": f"FY{years.pop()}" if len(years) == 1 else "All Years",
        "revenue_status": verdict(
            m["revenue_ratio"], "▲ Favorable", "▼ Unfavorable", "● On Target"
        ),
        "opex_status": verdict(
            m["opex_ratio"], "▼ Over Budget", "▲ Under Budget", "● On Target"
        ),
        "revenue_color": verdict(m["revenue_ratio"], 1, -1, 0),
    }


def gym_view(data_dir: str) -> View:
    members = [
        row for row in read_feed_rows(data_dir, "gym_members") if row["member_id"]
    ]
    rules = [
        ("last_visit_days_ago", lambda n: n > 30, 2),
        ("satisfaction_score", lambda n: n <= 2, 3),
        ("nps_score", lambda n: n < 0, 2),
        ("payment_failures", lambda n: n > 1, 2),
        ("avg_monthly_visits", lambda n: n <= 2, 1),
    ]
    for row in members:
        risk_score = sum(
            points
            for name, predicate, points in rules
            if row[name] is not None and predicate(row[name])
        )
        row["risk_tier"] = (
            "High Risk"
            if risk_score > 5
            else "Medium Risk" if risk_score > 2 else "Low Risk"
        )
        fee = row["monthly_fee"]
        tenure = row["tenure_months"]
        row["paid"] = None if None in (fee, tenure) else fee * tenure
    days = [row[role] for row in members for role in ("signup_date", "churn_date")]
    return View({"members": members}, expand_to_full_years(days), "signup_date")


def gym_measures(view: View) -> dict:
    def get_values(ctx: View, column: str) -> list:
        return [row[column] for row in ctx.rows("members")]

    def count_members(ctx: View, column: str = "member_id", predicate=None):
        return (
            sum(
                map(predicate, get_values(ctx.free(column), column))
                if predicate
                else [len(ctx.rows("members"))]
            )
            or None
        )

    def compute_churn_rate(ctx: View):
        churn_count = count_members(ctx.pin(is_churned=["Yes"]).by("churn_date"))
        return churn_count and over(
            churn_count,
            sum_or_none([churn_count, count_members(ctx.pin(is_churned=["No"]))]),
            100,
        )

    def get_slicer_label(column: str, plural: str):
        selected = view.allowed.get(column)
        values = set(
            selected if selected and len(selected) == 1 else get_values(view, column)
        )
        return (
            f"All {plural}"
            if selected is None
            else values.pop() if len(values) == 1 else f"Multiple {plural}"
        )

    active_view = view.pin(is_churned=["No"])
    churned_view = view.pin(is_churned=["Yes"])
    high_risk_view = active_view.pin(risk_tier=["High Risk"])
    total = count_members(view)
    active = count_members(active_view)
    churned = count_members(churned_view)
    prior_churned = count_members(churned_view.prior_month())
    mrr = sum_or_none(get_values(active_view, "monthly_fee"))
    mrr_lost = sum_or_none(get_values(churned_view, "monthly_fee"))
    promoters = count_members(view, "nps_score", lambda score: (score or 0) >= 9)
    detractors = count_members(view, "nps_score", lambda score: (score or 0) <= 6)
    with_payment_issues = count_members(
        view, "payment_failures", lambda failures: (failures or 0) > 0
    )
    signups = count_members(view.by("signup_date"))
    retained = count_members(active_view.by("signup_date"))
    plan = get_slicer_label("membership_plan", "Plans")
    location = get_slicer_label("home_location", "Locations")
    churn_rate = total and (Decimal(100 * (churned or 0)) / total).quantize(
        Decimal("0.1"), ROUND_HALF_UP
    )
    means = {
        name: mean_or_none(get_values(ctx, column))
        for name, ctx, column in [
            ("avg_tenure", view, "tenure_months"),
            ("avg_tenure_active", active_view, "tenure_months"),
            ("avg_tenure_churned", churned_view, "tenure_months"),
            ("avg_visits", view, "avg_monthly_visits"),
            ("avg_days_since_visit", view, "last_visit_days_ago"),
            ("avg_satisfaction", view, "satisfaction_score"),
            ("avg_nps", view, "nps_score"),
            ("avg_payment_failures", view, "payment_failures"),
        ]
    }
    prior_satisfaction = mean_or_none(
        get_values(view.prior_month(), "satisfaction_score")
    )
    return means | {
        "total_members": total,
        "active_members": active,
        "churned_members": churned,
        "new_members": signups,
        "churn_rate_pct": over(churned, total, 100),
        "churn_rate_label": total and f"{churn_rate:,}%",
        "monthly_churn_rate_pct": compute_churn_rate(view),
        "churn_rate_3m_avg_pct": mean_or_none(
            map(compute_churn_rate, view.recent_days())
        ),
        "mrr": mrr,
        "mrr_lost": mrr_lost,
        "arr": mrr and 12 * mrr,
        "arpu": over(mrr, active),
        "ltv": over(over(mrr, active), over(churned, total)),
        "total_revenue_collected": sum_or_none(get_values(view, "paid")),
        "revenue_lost_annualised": mrr_lost and 12 * mrr_lost,
        "engagement_score": over(means["avg_visits"], 20, 100),
        "promoters": promoters,
        "passives": count_members(view.pin(nps_score=[7, 8])),
        "detractors": detractors,
        "net_promoter_score": over(
            null_safe_subtract(promoters, detractors), total, 100
        ),
        "satisfaction_change": null_safe_subtract(
            means["avg_satisfaction"], prior_satisfaction
        ),
        "high_risk_members": count_members(high_risk_view),
        "medium_risk_members": count_members(
            active_view.pin(risk_tier=["Medium Risk"])
        ),
        "mrr_at_risk": sum_or_none(get_values(high_risk_view, "monthly_fee")),
        "at_risk_pct": over(count_members(high_risk_view), active, 100),
        "cohort_size": signups,
        "cohort_retained": retained,
        "retention_pct": over(retained, signups, 100),
        "churn_mom_change": null_safe_subtract(churned, prior_churned),
        "churn_mom_pct": over(
            null_safe_subtract(churned, prior_churned), prior_churned, 100
        ),
        "mrr_mom_change": null_safe_subtract(
            mrr, sum_or_none(get_values(active_view.prior_month(), "monthly_fee"))
        ),
        "ytd_churned": count_members(churned_view.ytd()),
        "ytd_revenue": sum_or_none(get_values(view.ytd(), "paid")),
        "members_with_payment_issues": with_payment_issues,
        "payment_failure_rate_pct": over(with_payment_issues, total, 100),
        "selected_plan": plan,
        "selected_location": location,
        "subtitle": f"{plan or ''}  |  {location or ''}",
    }
