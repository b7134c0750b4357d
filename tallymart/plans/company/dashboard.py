"""Company dashboard: JSON export, KPI cards and KPI status indicators."""

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan
from tallymart.functions.labels import (
    NULL_LABEL,
    format_millions,
    format_number,
    format_percent,
    format_thousands,
)
from tallymart.functions.numeric import MONEY_TYPE, to_money, or_zero
from tallymart.operators.frames import create_literal_df, explode_records, union_all
from tallymart.plans.company import ledger, subscriptions, supply
from tallymart.plans.company.mart import open_mart
from tallymart.plans.company.rules import DEFAULT_SNAPSHOT_POLICY, SnapshotPolicy
from tallymart.plans.company.schema import CALENDAR_SPAN
from tallymart.session import run_concurrently
from tallymart.sources.documents import read_records, write_document
from tallymart.sources.storage import child, new_scratch_path, scratch_folder


class Section(NamedTuple):
    """A report in the dashboard document. `options` names the `publish_dashboard` arguments passed to it."""

    name: str
    report: Callable[..., DataFrame]
    control_column: str
    options: tuple[str, ...] = ()


SECTIONS = (
    Section(
        "churn_monthly", subscriptions.monthly_churn_rate, "total_mrr", ("policy",)
    ),
    Section(
        "churn_cohort", subscriptions.cohort_retention, "active_customers", ("policy",)
    ),
    Section("churn_mrr", subscriptions.mrr_summary, "total_mrr", ("policy",)),
    Section("churn_reasons", subscriptions.churn_by_reason, "mrr_lost"),
    Section("at_risk", subscriptions.at_risk_customers, "mrr", ("policy",)),
    Section("mrr_by_segment", subscriptions.mrr_by_segment, "total_mrr", ("policy",)),
    Section("pl_summary", ledger.pl_summary, "actual_signed"),
    Section("revenue_trend", ledger.revenue_trend, "revenue"),
    Section("finance_kpi", ledger.finance_kpi, "revenue"),
    Section("variance_dept", ledger.opex_by_department, "amount"),
    Section("otif", supply.otif_summary, "total_revenue"),
    Section("inventory", supply.inventory_health, "total_inv_value"),
    Section("sc_kpi", supply.supply_chain_kpi, "total_revenue"),
    Section("revenue_category", supply.revenue_by_category, "revenue", ("span",)),
)


def publish_dashboard(
    spark: SparkSession,
    data_dir: str | None = None,
    output: str | None = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
    span: MonthSpan = CALENDAR_SPAN,
) -> DataFrame:
    """Run the 14 reports concurrently and write them to a single JSON document, overwriting any existing one.

    `policy` sets the month range for the subscription reports, and `span` sets it for revenue by category. Returns
    each section's record_count and control_total, read back from the document for reconciliation with the source.
    If `output` is omitted, the document is written to a new directory under spark.checkpoint.dir.
    """
    mart = open_mart(spark, data_dir)
    options = {"policy": policy, "span": span}
    path = output or child(new_scratch_path(spark, "dashboard"), "dashboard.json")
    with scratch_folder(spark) as scratch_dir:
        shared_mart = mart.for_many_reports(scratch_dir)

        def build_section(section: Section) -> tuple[str, DataFrame]:
            return section.name, section.report(
                spark, shared_mart, **{name: options[name] for name in section.options}
            )

        sections = dict(
            run_concurrently(
                spark, (partial(build_section, section) for section in SECTIONS)
            )
        )
        generated_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        write_document(spark, path, sections, fields={"generated_at": generated_at})
    return control_totals(spark, path)


def control_totals(spark: SparkSession, path: str) -> DataFrame:
    """Read a published document and return each section's current record count and control column sum."""

    def parse_control_value(section: Section) -> Column:
        parsed = F.from_json(
            "record", f"{section.control_column} {MONEY_TYPE}", {"mode": "FAILFAST"}
        )
        return F.when(F.col("section") == section.name, parsed[section.control_column])

    with scratch_folder(spark) as scratch_dir:
        records_by_section = read_records(spark, path, scratch_dir).groupBy("section")
        section_stats = records_by_section.agg(
            F.count("*"),
            or_zero(F.sum(F.coalesce(*map(parse_control_value, SECTIONS)))),
        ).collect()
    totals = {section.name: (0, 0) for section in SECTIONS} | {
        name: (count, total) for name, count, total in section_stats
    }
    return create_literal_df(
        spark,
        (
            {
                "section": name,
                "record_count": count,
                "control_total": to_money(F.lit(total)),
            }
            for name, (count, total) in totals.items()
        ),
    )


def _latest_churn(
    spark: SparkSession, data_dir: str | None, policy: SnapshotPolicy
) -> DataFrame:
    """Return a single row with the monthly report's final churn rate: the last tier in the latest month."""
    sort_key = F.struct("year_month", F.col("tier").isNull(), "tier")
    report = subscriptions.monthly_churn_rate(spark, data_dir, policy)
    return report.agg(
        F.max(F.struct(sort_key, "churn_rate_pct"))["churn_rate_pct"].alias(
            "churn_rate_pct"
        )
    )


def _kpi_status_record(
    kpi: str,
    value_col: str,
    meets_target: Callable[[Column], Column],
    pass_status: str,
    fail_status: str,
) -> dict[str, object]:
    """Build a KPI status record, treating a null value as 0 when checking the target."""
    return {
        "kpi": kpi,
        "kpi_value": F.col(value_col),
        "status": F.when(meets_target(or_zero(value_col)), pass_status).otherwise(
            fail_status
        ),
    }


def kpi_status(
    spark: SparkSession,
    data_dir: str | None = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return the value and status color of the six percentage KPIs that have a target."""
    churn_kpis = [
        _kpi_status_record(
            "latest_churn_rate", "churn_rate_pct", lambda pct: pct <= 15, "green", "red"
        )
    ]
    finance_kpis = [
        _kpi_status_record(
            "ledger_gp_margin", "gp_margin_pct", lambda pct: pct > 40, "green", "orange"
        ),
        _kpi_status_record(
            "ledger_ebitda_margin",
            "ebitda_margin_pct",
            lambda pct: pct > 15,
            "green",
            "orange",
        ),
    ]
    order_kpis = [
        _kpi_status_record(
            "order_gp_margin", "gp_margin_pct", lambda pct: pct > 40, "green", "orange"
        ),
        _kpi_status_record(
            "otif_rate", "otif_rate_pct", lambda pct: pct > 90, "green", "red"
        ),
        _kpi_status_record(
            "return_rate", "return_rate_pct", lambda pct: pct < 2, "green", "red"
        ),
    ]
    return union_all(
        [
            _latest_churn(spark, data_dir, policy).select(explode_records(churn_kpis)),
            ledger.finance_kpi(spark, data_dir).select(explode_records(finance_kpis)),
            supply.supply_chain_kpi(spark, data_dir).select(
                explode_records(order_kpis)
            ),
        ]
    )


def _build_cards(
    page: str, metrics_df: DataFrame, texts: dict[str, Column]
) -> DataFrame:
    return metrics_df.select(
        explode_records(
            {"page": page, "card": card, "text": F.coalesce(text, F.lit(NULL_LABEL))}
            for card, text in texts.items()
        )
    )


def kpi_cards(
    spark: SparkSession,
    data_dir: str | None = None,
    policy: SnapshotPolicy = DEFAULT_SNAPSHOT_POLICY,
) -> DataFrame:
    """Return the formatted KPI card text for the churn, finance and supply pages. Nulls are shown as a dash."""
    mrr_cards = {
        "active_customers": format_number("active_customers"),
        "total_mrr": format_thousands("total_mrr"),
        "total_arr": format_millions("total_arr", 2),
        "avg_engagement": format_percent("avg_engagement"),
        "avg_tenure": format_number("avg_tenure_months", 1, " mo"),
    }
    churn_cards = {"latest_churn_rate": format_percent("churn_rate_pct")}
    finance_cards = {
        **{
            name: format_millions(name, 2)
            for name in ("revenue", "gross_profit", "ebitda")
        },
        **{
            name: format_percent(f"{name}_pct")
            for name in ("gp_margin", "ebitda_margin")
        },
    }
    order_cards = {
        "total_orders": format_number("total_orders"),
        "total_revenue": format_millions("total_revenue", 2),
        **{
            name: format_percent(f"{name}_pct")
            for name in ("gp_margin", "otif_rate", "on_time", "return_rate")
        },
    }
    return union_all(
        [
            _build_cards(
                "churn", subscriptions.mrr_summary(spark, data_dir, policy), mrr_cards
            ),
            _build_cards("churn", _latest_churn(spark, data_dir, policy), churn_cards),
            _build_cards("finance", ledger.finance_kpi(spark, data_dir), finance_cards),
            _build_cards(
                "supply", supply.supply_chain_kpi(spark, data_dir), order_cards
            ),
        ]
    )
