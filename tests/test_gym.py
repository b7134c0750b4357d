from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymart.plans.gym import (
    churn_model,
    ingest,
    members,
    publishing,
    reports,
    scorecards,
    sql,
    star,
    win_back,
)
from tallymart.plans.gym.schema import DIM_DATE, DIM_PLANS, NATURAL_KEYS
from tallymart.sources.deliveries import get_quarantine_table
from tests.cases import REFERENCE_QUERIES
from tests.compare import assert_tables_equal, collect_sorted_rows, run_sql
from tests.feedfiles import read_landing_files, read_feed_rows, write_feeds, write_files


def write_members_feed(folder, *overrides: dict) -> str:
    defaults = {
        "membership_plan": "Basic",
        "is_churned": "No",
        "signup_date": "2024-01-15",
        "monthly_fee": 20,
    }
    rows = [
        {"member_row": n, "member_id": f"M{n}", **defaults, **override}
        for n, override in enumerate(overrides)
    ]
    return write_feeds(folder, gym_members=rows)


def test_low_visits_raise_risk_score_but_do_not_qualify_for_watchlist(spark, tmp_path):
    low_visits = {"avg_monthly_visits": 2}
    low_nps = {"nps_score": -1}
    feeds_dir = write_members_feed(
        tmp_path, low_visits, low_nps, low_visits | low_nps, {}
    )
    assert collect_sorted_rows(
        reports.at_risk_watchlist(spark, feeds_dir), "member_id", "risk_score"
    ) == [("M1", 2), ("M2", 3)]
    assert collect_sorted_rows(
        reports.at_risk_watchlist(spark, feeds_dir, top=1), "member_id"
    ) == [("M2",)]


def test_short_tenure_active_member_is_retained_at_every_milestone(spark, tmp_path):
    feeds_dir = write_members_feed(
        tmp_path, {"tenure_months": 2}, {"tenure_months": 6, "is_churned": "Yes"}
    )
    assert collect_sorted_rows(reports.cohort_heatmap(spark, feeds_dir)) == [
        ("2024-01", 2, 100.0, 100.0, 100.0, 50.0, 50.0, 50.0)
    ]


def test_null_nps_score_counts_as_detractor(spark, tmp_path):
    engagement_df = scorecards.engagement_by_club(
        spark, write_members_feed(tmp_path, {"nps_score": None}, {"nps_score": 8})
    )
    assert collect_sorted_rows(
        engagement_df, "promoters", "passives", "detractors", "net_promoter_score"
    ) == [(None, 1, 1, -50.0)]


def test_win_back_list_ranks_recent_frequent_visitors_first_and_excludes_rejoined_members(
    spark, tmp_path
):
    churned = {"is_churned": "Yes", "churn_date": "2025-04-30"}
    feeds_dir = write_members_feed(
        tmp_path,
        churned | {"churn_date": "2022-01-01", "monthly_fee": None},
        churned | {"avg_monthly_visits": 15, "monthly_fee": 85},
        churned | {"member_id": "back"},
        {"member_id": "back"},
    )
    result_df = win_back.win_back_list(spark, feeds_dir).select(
        "member_id", "win_back_score", "priority", "win_back_rank"
    )
    assert list(map(tuple, result_df.collect())) == [
        ("M1", 100, "High", 1),
        ("M0", 0, "Low", 2),
    ]


def test_win_back_list_overwrites_existing_output(spark, tmp_path):
    for name in ("first", "second"):
        feeds_dir = write_members_feed(
            tmp_path / name, {"member_id": name, "is_churned": "Yes"}
        )
        win_back.win_back_list(spark, feeds_dir, output=str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "win_back_list")), "member_id"
    ) == [("second",)]


def test_mrr_trend_puts_undated_members_in_opening_balance_and_reconciles_to_active_mrr(
    spark, tmp_path
):
    churned = {"is_churned": "Yes", "monthly_fee": 7}
    invalid_date_rows = [
        {"signup_date": None, "monthly_fee": 100},
        churned,
        churned | {"churn_date": "2023-01-01"},
    ]
    feeds_dir = write_members_feed(
        tmp_path,
        {},
        churned | {"churn_date": "2024-03-01"},
        {"is_churned": None},
        *invalid_date_rows,
    )
    expected = [
        ("Basic", None, 114, 14, 100),
        ("Basic", "2024-01", 27, 0, 127),
        ("Basic", "2024-03", 0, 7, 120),
    ]
    assert collect_sorted_rows(reports.mrr_trend(spark, feeds_dir)) == expected
    assert reports.churn_kpis(spark, feeds_dir).first().monthly_recurring_revenue == 120


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_reports_published_from_star_schema_match_feed_reports(
    spark, request, tmp_path, data
):
    feeds_dir = request.getfixturevalue(data)
    star_dir = str(tmp_path / "star")
    output_dir = str(tmp_path / "reports")
    old_feeds_dir = write_members_feed(
        tmp_path / "old", {"is_churned": "Yes", "churn_reason": "?"}
    )
    publishing.publish_reports(spark, old_feeds_dir, star_dir, output_dir)
    control_totals_df = publishing.publish_reports(
        spark, feeds_dir, star_dir, output_dir
    )
    expected = []
    for name, report in publishing.REPORTS.items():
        reference_table = run_sql(REFERENCE_QUERIES[report], feeds_dir)
        assert_tables_equal(spark.read.parquet(f"{output_dir}/{name}"), reference_table)
        for column in reference_table.schema:
            values = reference_table[column.name].drop_null().to_pylist()
            has_total = column.name != "member_row" and not str(column.type).startswith(
                ("string", "date")
            )
            total = sum(Decimal(str(value)) for value in values) if has_total else None
            expected.append(
                (
                    name,
                    column.name,
                    reference_table.num_rows,
                    len(values),
                    len(set(values)),
                    total,
                )
            )
    assert collect_sorted_rows(control_totals_df) == sorted(expected)
    assert_tables_equal(
        reports.demographics(spark, star_dir), run_sql(sql.DEMOGRAPHICS, feeds_dir)
    )


def test_refresh_from_landing_directory_overwrites_existing_model(
    spark, awkward, sample, tmp_path
):
    model_dir = str(tmp_path / "model")
    ingest.refresh_model(spark, sample, model_dir)
    kpis_df = ingest.refresh_model(
        spark,
        write_files(tmp_path / "delivery", read_landing_files(awkward)),
        model_dir,
    )

    expected = run_sql(sql.INGESTED_MEMBERS, awkward)
    assert_tables_equal(kpis_df, run_sql(sql.MODEL_KPIS, awkward))
    assert_tables_equal(
        members.MEMBERS.read(spark, model_dir).select(*expected.column_names), expected
    )
    assert_tables_equal(
        ingest.CHURN_SUMMARY.read(spark, model_dir),
        run_sql(sql.INGESTED_SUMMARY, awkward),
    )
    assert DIM_DATE.read(spark, model_dir).count() == 578
    assert (
        reports.churn_kpis(spark, model_dir).first().total_members == expected.num_rows
    )
    rejected_df = (
        get_quarantine_table(members.MEMBERS)
        .read(spark, model_dir)
        .where("reason = 'wrong header'")
    )
    assert set(collect_sorted_rows(rejected_df, "file_name")) == {
        ("member_data_short.tsv",)
    }


def test_star_has_unique_keys_and_detects_orphaned_foreign_keys(
    spark, awkward, tmp_path
):
    star_dir = str(tmp_path / "star")
    star.load_star(
        spark,
        write_members_feed(tmp_path / "old", {"signup_date": "1999-01-01"}),
        star_dir,
    )
    assert_tables_equal(
        star.load_star(spark, awkward, star_dir),
        run_sql(sql.STAR_SUBSCRIPTIONS, awkward),
    )
    for table in (*NATURAL_KEYS, DIM_DATE):
        keys = collect_sorted_rows(table.read(spark, star_dir), *table.key)
        assert len(keys) == len(set(keys))

    DIM_PLANS.replace(DIM_PLANS.empty(spark), star_dir)
    with pytest.raises(ValueError, match="in plan_key"):
        star.validate_foreign_keys(spark, star_dir)


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_held_out_probabilities_outperform_rule_score_and_are_calibrated(
    spark, request, data
):
    metrics = {
        row.score: row
        for row in churn_model.evaluate_scores(
            spark, request.getfixturevalue(data)
        ).collect()
    }
    model_metrics = metrics["churn_probability"]
    rule_metrics = metrics["rule_score"]
    assert model_metrics.auc > rule_metrics.auc + 0.02
    assert model_metrics.mean_score == pytest.approx(
        model_metrics.positives / (model_metrics.positives + model_metrics.negatives),
        abs=0.01,
    )


def test_churn_probability_has_no_target_leakage(spark, awkward, tmp_path):
    rows = read_feed_rows(awkward, "gym_members")
    flipped_labels = {"Yes": "No", "No": "Yes"}
    modified_rows = [
        row
        | {"tenure_months": None, "churn_date": None, "churn_reason": None}
        | (
            {"is_churned": flipped_labels.get(row["is_churned"])}
            if row["member_id"] == " "
            else {}
        )
        for row in rows
    ]
    original_df = churn_model.score_members(spark, awkward)
    modified_df = churn_model.score_members(
        spark, write_feeds(tmp_path, gym_members=modified_rows)
    )

    columns = ("member_row", "churn_probability")
    is_flipped_member = F.col("member_id") == " "
    assert (
        collect_sorted_rows(original_df.where(is_flipped_member), *columns)
        == collect_sorted_rows(modified_df.where(is_flipped_member), *columns)
        != []
    )
    assert collect_sorted_rows(original_df, *columns) != collect_sorted_rows(
        modified_df, *columns
    )
    assert all(0 < row.churn_probability < 1 for row in original_df.collect())
    expected = run_sql(
        f"SELECT member_row, risk_score AS rule_score FROM ({sql.MEMBER_ATTRIBUTES})",
        awkward,
    )
    assert_tables_equal(original_df.select("member_row", "rule_score"), expected)


@pytest.mark.parametrize(
    "outcome, low, high", [(None, 0.5, 0.5), ("No", 0.0, 0.05), ("Yes", 0.95, 1.0)]
)
def test_model_handles_single_class_or_unlabeled_data(
    spark, tmp_path, outcome, low, high
):
    scores = churn_model.score_members(
        spark, write_members_feed(tmp_path, *[{"is_churned": outcome}] * 30)
    ).collect()
    assert len(scores) == 30
    assert all(low <= row.churn_probability <= high for row in scores)
