"""Bank dashboard outputs: a pre-aggregated JSON extract in whole currency units, and KPI cards."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import MonthSpan, year_month_of
from tallymart.functions.labels import NULL_LABEL, format_millions, format_percent
from tallymart.functions.numeric import or_zero, sum_if
from tallymart.measures import evaluate
from tallymart.operators.frames import explode_records, union_all
from tallymart.plans.bank.books import Books, read_valid_books
from tallymart.plans.bank.measures import open_bank_model
from tallymart.plans.bank.schema import (
    CALENDAR_SPAN,
    CATEGORIES,
    EBITDA_CATEGORIES,
    OPEX,
    REPORT_YEAR,
)
from tallymart.sources.documents import read_document, write_document
from tallymart.sources.storage import (
    child,
    materialize,
    new_scratch_path,
    scratch_folder,
)

# Maps each category to its field name in the year summary.
SUMMARY_FIELDS = dict(zip(CATEGORIES, ("rev", "prov", "opex", "da", "tax")))


def _category_totals(books: Books) -> DataFrame:
    """Aggregate the facts for all sections of the extract. Budget rows with an unmatched branch are included."""
    actuals = books.actual_totals("year", "month", "region", "category", "subcategory")
    budget = books.with_unknown("branch_id").budget_totals("period", "year", "category")
    return union_all(
        [actuals.withColumn("period", year_month_of()).drop("month"), budget]
    )


def _round_to_long(amount: Column) -> Column:
    return F.bround(or_zero(amount)).cast("long")


def _category_sum_columns(side: str, prefix: str) -> list[Column]:
    return [
        _round_to_long(sum_if(F.col("category") == name, side)).alias(prefix + name)
        for name in CATEGORIES
    ]


def _monthly_statement(totals: DataFrame) -> DataFrame:
    monthly_totals = totals.groupBy("period").agg(
        *_category_sum_columns("actual", "a_"),
        *_category_sum_columns("budget", "b_"),
        F.count("actual").alias("posted"),
    )
    return monthly_totals.where(F.col("posted") > 0).drop("posted").orderBy("period")


def _regional_statement(totals: DataFrame, branches: DataFrame, year: int) -> DataFrame:
    actuals = totals.where((F.col("year") == year) & F.col("actual").isNotNull())
    regional_totals = (
        union_all([actuals, branches.select("region")])
        .groupBy("region")
        .agg(*_category_sum_columns("actual", "a_"))
    )
    return regional_totals.orderBy("region")


def _opex_breakdown(totals: DataFrame, year: int) -> DataFrame:
    opex_actuals = totals.where(
        (F.col("year") == year)
        & (F.col("category") == OPEX)
        & F.col("actual").isNotNull()
    )
    return (
        opex_actuals.groupBy("subcategory")
        .agg(_round_to_long(F.sum("actual")).alias("amount"))
        .orderBy("amount", "subcategory")
    )


def _summary_columns(side: str, year: int, fields: Mapping[str, str]) -> list[Column]:
    """Build aggregate expressions for a year's category totals, net income and EBITDA.

    Category totals are truncated to whole units before subtotaling so that the displayed values add up.
    """
    year_filter = F.col("year") == year
    amounts = {
        name: or_zero(sum_if(year_filter & (F.col("category") == name), side)).cast(
            "long"
        )
        for name in CATEGORIES
    }
    return [
        *(amount.alias(fields[name]) for name, amount in amounts.items()),
        sum(amounts.values()).alias("ni"),
        sum(amounts[name] for name in EBITDA_CATEGORIES).alias("ebitda"),
    ]


def monthly_statement_wide(
    spark: SparkSession, data_dir: str | None = None
) -> DataFrame:
    """Return one row per month with postings, with actuals (a_) and budget (b_) pivoted by category."""
    return _monthly_statement(_category_totals(read_valid_books(spark, data_dir)))


def regional_statement_wide(
    spark: SparkSession, data_dir: str | None = None, year: int = REPORT_YEAR
) -> DataFrame:
    """Return one row per region in the branch dimension, with the year's actuals pivoted by category."""
    books = read_valid_books(spark, data_dir).of_years(year)
    return _regional_statement(
        books.actual_totals("year", "region", "category"), books.branches, year
    )


def publish_extract(
    spark: SparkSession,
    data_dir: str | None = None,
    output: str | None = None,
    year: int = REPORT_YEAR,
    span: MonthSpan = CALENDAR_SPAN,
) -> DataFrame:
    """Write the dashboard's five sections as one JSON document, overwriting any existing one.

    The facts are scanned once. Returns all values read back from the document, by section, label and
    measure. If `output` is omitted, writes to a new directory under spark.checkpoint.dir.
    """
    books = read_valid_books(spark, data_dir)
    path = output or child(new_scratch_path(spark, "bank-dashboard"), "dashboard.json")
    with scratch_folder(spark) as scratch_dir:
        totals = materialize(_category_totals(books), scratch_dir)
        summaries = (
            F.struct(*_summary_columns("actual", summary_year, SUMMARY_FIELDS)).alias(
                str(summary_year)
            )
            for summary_year in span.years
        )
        array_sections = {
            "monthly": _monthly_statement(totals),
            "regional": _regional_statement(totals, books.branches, year),
            "opex_breakdown": _opex_breakdown(totals, year),
        }
        object_sections = {
            "year_summary": totals.agg(*summaries),
            f"budget_{year}": totals.agg(
                *_summary_columns("budget", year, {name: name for name in CATEGORIES})
            ),
        }
        write_document(
            spark,
            path,
            {**array_sections, **object_sections},
            single=object_sections.keys(),
        )
    return read_extract(spark, path, year)


def read_extract(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    """Read a published extract and flatten it into rows of section, label, measure and amount."""
    record_type = "map<string, string>"
    label_fields = {
        "monthly": "period",
        "regional": "region",
        "opex_breakdown": "subcategory",
    }
    array_fields_ddl = ", ".join(
        f"{name} array<{record_type}>" for name in label_fields
    )
    schema = f"{array_fields_ddl}, year_summary map<string, {record_type}>, budget_{year} {record_type}"
    records_by_section = {
        **{name: _index_by_label(name, field) for name, field in label_fields.items()},
        "year_summary": F.col("year_summary"),
        f"budget_{year}": F.create_map(F.lit(str(year)), f"budget_{year}"),
    }
    return (
        read_document(spark, path, schema)
        .select(
            explode_records(
                {"section": name, "records": records}
                for name, records in records_by_section.items()
            )
        )
        .select("section", F.explode("records").alias("label", "record"))
        .select("section", "label", F.explode("record").alias("measure", "amount"))
        .where(~F.col("measure").isin(*label_fields.values()))
        .withColumn("amount", F.col("amount").cast("long"))
    )


def _index_by_label(records: str, label_field: str) -> Column:
    return F.map_from_arrays(
        F.transform(records, lambda record: record[label_field]), records
    )


def _if_budgeted(kpi: str, text: Column) -> Column:
    return F.when(F.col(f"{kpi}_budget").isNotNull(), text)


def kpi_cards(spark: SparkSession, data_dir: str | None = None) -> DataFrame:
    """Return formatted KPI cards for each year, comparing revenue, EBITDA and net income with budget.

    Missing values are shown as a dash, as are both variances for a KPI with no budget.
    """
    kpis = ("revenue", "ebitda", "net_income")
    measures = [
        "year_label",
        *(
            kpi + suffix
            for kpi in kpis
            for suffix in ("", "_budget", "_variance", "_ratio")
        ),
    ]
    cards = evaluate(open_bank_model(spark, data_dir), measures, by=["year"]).select(
        "year_label",
        explode_records(
            {
                "card": kpi,
                "actual": format_millions(kpi),
                "budget": format_millions(f"{kpi}_budget"),
                "variance": _if_budgeted(
                    kpi, format_millions(f"{kpi}_variance", signed=True)
                ),
                "variance_pct": _if_budgeted(
                    kpi, format_percent(F.col(f"{kpi}_ratio") * 100, signed=True)
                ),
            }
            for kpi in kpis
        ),
    )
    return cards.fillna(NULL_LABEL)
