from tallymart.plans.quality import checks
from tests.compare import collect_sorted_rows
from tests.feedfiles import write_feeds


def test_duplicate_keys_counts_distinct_row_versions(spark, tmp_path):
    rows = [(1, 5), (1, 5), (2, 5), (2, None), (2, None), (3, 5)]
    orders = [
        {"arrival_no": n, "so_key": key, "return_qty": return_qty}
        for n, (key, return_qty) in enumerate(rows)
    ]
    members = [
        {"member_row": n, "member_id": member_id}
        for n, member_id in enumerate(["", "", None, None])
    ]
    assert collect_sorted_rows(
        checks.duplicate_keys(
            spark, write_feeds(tmp_path, sales_orders=orders, gym_members=members)
        )
    ) == [
        ("gym_members", "member_id", "", 2, 1),
        ("sales_orders", "so_key", "1", 2, 1),
        ("sales_orders", "so_key", "2", 3, 2),
    ]


def test_orphans_flags_keys_from_wrong_dimension_and_ignores_nulls(spark, tmp_path):
    master_data = [
        {"dim_key": 1, "dim_kind": "supplier"},
        {"dim_key": 2, "dim_kind": "product"},
    ]
    orders = [{"supplier_key": key} for key in (1, 2, 2, 9, None)]
    report_df = checks.orphans(
        spark, write_feeds(tmp_path, master_data=master_data, sales_orders=orders)
    )
    assert collect_sorted_rows(report_df.where("checked_rows > 0")) == [
        ("sales_orders", "supplier_key", 4, 3, 2)
    ]


def test_missing_values_allows_nulls_only_in_columns_with_defaults(spark, tmp_path):
    members = [{"member_id": None}, {"member_id": ""}]
    data_dir = write_feeds(
        tmp_path, gym_members=members, saas_subscriptions=[{"is_trial": None}]
    )
    assert collect_sorted_rows(
        checks.missing_values(spark, data_dir).where("total_rows > 0")
    ) == [
        ("gym_members", "member_id", False, 2, 1, False),
        ("saas_subscriptions", "is_trial", True, 1, 1, True),
    ]


def test_overlong_text_counts_characters_not_bytes(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path, gym_members=[{"state": "ÄÖÜßé"}, {"state": "ABCDEF"}]
    )
    assert collect_sorted_rows(checks.overlong_text(spark, data_dir).dropna()) == [
        ("gym_members", "state", 5, 6, 1)
    ]
