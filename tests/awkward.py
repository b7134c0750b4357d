"""Generate small random feeds covering the edge cases that the feeds' data contracts allow.

All data is synthetic test data, including the deliberately malformed lines. Values are drawn from short
lists, so ties, zero totals, duplicates and gaps are all common.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.feedfiles import RECEIVED_AT, landing_lines, write_feeds

# The last two labels sort differently by code point and by UTF-16 code unit.
LABELS = [
    "North",
    "north",
    "North ",
    "",
    "Süd",
    'say "hi", twice',
    "All",
    "確認",
    "😀",
    "￮",
]
AMOUNTS = [
    0,
    0.5,
    1.5,
    -2.5,
    0.01,
    3,
    3.06,
    100,
    102,
    98,
    -100,
    -102,
    5000,
    145_000,
    -145_000,
    250_000,
    999_999_999.99,
]
BRANCHES = ["B1", "B2", "B3", "B4", "b1 ", "", 'a,"b"\nc']
CATEGORIES = [
    "Revenue",
    "Revenue",
    "Revenue",
    "Provision",
    "OpEx",
    "OpEx",
    "OpEx",
    "D&A",
    "Tax",
    "EBITDA",
    "revenue",
]
SUBCATEGORIES = [
    "Net Interest",
    "Fee & Commission",
    "Trading",
    "Personnel",
    "Technology",
    "",
    "amount",
]
MASTER_KINDS = [
    "plan",
    "segment",
    "account",
    "cost_center",
    "product",
    "supplier",
    "warehouse",
    "Plan",
]
MEMBER_HEADERS = (
    "Member ID,Full Name,Age Group,Gender,State,Home Location,Signup Date,Membership Plan,Monthly Fee,Service Type,"
    "Tenure Months,Has Personal Trainer,Favourite Class,Referral Source,Avg Monthly Visits,Last Visit Days Ago,"
    "Satisfaction Score,NPS Score,Payment Failures,Is Churned,Churn Date,Churn Reason"
).split(",")
MALFORMED_FIELDS = [
    *(
        "",
        "  ",
        "n/a",
        "1e3",
        "+5",
        "-",
        "1.",
        ".5",
        "1.234",
        "٣",
        "1234567890",
        "1234567890123",
        "5\xa0",
        "5\u2028",
    ),
    *(
        "2023-02-29",
        "2024-2-3",
        "0000-01-01",
        "2024-01-01T00",
        '"7"',
        "007",
        "-0",
        "date",
    ),
]


class RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def maybe(self, value, null_probability: float = 0.12):
        return None if self.random() < null_probability else value

    def day(self, start_date: str, end_date: str) -> date:
        start = date.fromisoformat(start_date)
        return start + timedelta(
            self.randint(0, (date.fromisoformat(end_date) - start).days)
        )

    def key(self, kind: str) -> int:
        """Return a master data key, usually of `kind` but occasionally of another kind or orphaned."""
        valid_key = MASTER_KINDS.index(kind) * 100 + self.randrange(8)
        return valid_key if self.random() < 0.85 else self.pick(1, 701, 999)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def with_nulls(self, row: dict, null_probability: float = 0.12) -> dict:
        return {
            name: self.maybe(value, null_probability) for name, value in row.items()
        }


def _generate_bank_feeds(rng: RandomDataGenerator, size: int) -> dict[str, list[dict]]:
    months = [
        (2021, 12),
        (2022, 1),
        (2022, 12),
        (2023, 1),
        (2023, 2),
        (2024, 1),
        (2024, 2),
        (2024, 4),
        (2025, 1),
    ]

    def make_keys() -> dict:
        return {
            "branch_id": rng.pick(*BRANCHES, "B1", "X"),
            "account_id": rng.randrange(len(CATEGORIES) + 1),
        }

    def make_posting() -> dict:
        day = date(*rng.choice(months), 1) + timedelta(rng.pick(0, 1, 27, 28))
        row = {**make_keys(), "posting_date": day, "amount": rng.choice(AMOUNTS)}
        return {**rng.with_nulls(row, 0.03), "received_at": RECEIVED_AT}

    def make_budget_line() -> dict:
        year, month = rng.pick(*months, (2024, 13), (2023, 0))
        period = rng.pick(*[f"{year}-{month:02d}"] * 9, "2024-02", "soon")
        row = {"budget_period": period, "budget_year": year, "budget_month": month}
        return rng.with_nulls(
            {**row, **make_keys(), "budget_amount": rng.choice(AMOUNTS)}, 0.02
        )

    accounts = [
        {
            "account_id": account_id,
            "account_code": rng.choice(LABELS),
            "account_name": rng.choice(LABELS),
            "category": category,
            "subcategory": rng.choice(SUBCATEGORIES),
            "p_l_sign": rng.pick(1, -1, 0, 2),
            "base_daily": rng.pick(0, 0.25, 12.5, 99_999_999.99),
            "season_factors": [
                rng.maybe(rng.pick(0.01, 1.05, 0.95))
                for _ in range(rng.pick(0, 5, 12, 13))
            ],
        }
        for account_id, category in enumerate(CATEGORIES)
    ]
    branches = [
        {
            **{
                name: rng.choice(LABELS)
                for name in ("branch_name", "region", "city", "branch_type")
            },
            "branch_id": branch_id,
            "opened_year": 2000,
            "perf_factor": rng.pick(0, 0.875, 2.5),
        }
        for branch_id in [*BRANCHES, "Silent"]
    ]
    return {
        "bank_accounts": accounts,
        "bank_branches": branches,
        "bank_actuals": rng.with_copies([make_posting() for _ in range(4 * size)]),
        "bank_budget": rng.with_copies([make_budget_line() for _ in range(3 * size)]),
    }


def _generate_members(rng: RandomDataGenerator, size: int) -> list[dict]:
    def make_member() -> dict:
        text_columns = (
            "full_name",
            "age_group",
            "gender",
            "state",
            "home_location",
            "service_type",
            "churn_reason",
        )
        return {
            **{
                name: rng.choice(LABELS)
                for name in (*text_columns, "favourite_class", "referral_source")
            },
            "member_id": rng.pick("", " ", *[f"M{rng.randrange(size)}"] * 10),
            "signup_date": rng.pick(
                rng.day("2023-07-01", "2025-06-30"), date(2024, 2, 29)
            ),
            "churn_date": rng.pick(
                rng.day("2023-01-01", "2025-06-30"), date(2024, 2, 29)
            ),
            "membership_plan": rng.pick("Basic", "Premium", "basic", "", "All Plans"),
            "monthly_fee": rng.pick(0, 0.01, 24.99, -5, 9999.99),
            "tenure_months": rng.pick(-1, 0, 3, 4, 6, 7, 12, 13, 18, 24, 25),
            "has_personal_trainer": rng.pick("Yes", "No", "Y"),
            "avg_monthly_visits": rng.pick(
                -1, 0, 1, 2, 3, 4, 5, 8, 9, 12, 13, 2_000_000_000
            ),
            "last_visit_days_ago": rng.pick(0, 30, 31),
            "satisfaction_score": rng.pick(0, 1, 2, 3, 5, 9),
            "nps_score": rng.pick(-101, -1, 0, 6, 7, 8, 9, 100, 140),
            "payment_failures": rng.pick(0, 1, 2),
            "is_churned": rng.pick("Yes", "Yes", "No", "No", "No", "yes", "No "),
        }

    return [
        {"member_row": row, **rng.with_nulls(make_member())}
        for row in rng.sample(range(-9, 9 * size), size)
    ]


def _generate_master_data(rng: RandomDataGenerator) -> list[dict]:
    def make_attributes() -> dict:
        text_columns = (
            "tier",
            "pl_category",
            "department",
            "region",
            "country",
            "category",
            "brand",
            "industry",
        )
        return {
            **{name: rng.choice(LABELS) for name in text_columns},
            "account_type": rng.pick("Revenue", "COGS", "OpEx", "OpEx", "Other"),
            "pl_line": rng.pick("Sales", "Rent", "Rent "),
            "is_debit_normal": rng.pick(True, False),
            "display_order": rng.randrange(3),
            "unit_cost": rng.pick(0, 1, 7.99),
            "unit_price": rng.pick(0, 0.01, 8, -8),
        }

    return [
        {
            **rng.with_nulls(make_attributes(), 0.2),
            "dim_key": kind_index * 100 + offset,
            "dim_kind": kind,
            "dim_id": f"ID{rng.randrange(200)}",
            "dim_name": rng.choice(LABELS),
        }
        for kind_index, kind in enumerate(MASTER_KINDS)
        for offset in range(8)
    ]


def _generate_saas_feeds(rng: RandomDataGenerator, size: int) -> dict[str, list[dict]]:
    last_signup = rng.pick("2023-03-31", "2026-09-30")
    text_columns = (
        "full_name",
        "email",
        "country",
        "region",
        "city",
        "age_group",
        "gender",
        "acquisition_channel",
    )
    subscriptions = []
    for key in rng.sample(range(-9, 9 * size), size):
        signup = rng.day("2019-11-01", last_signup)
        subscriptions.append(
            {
                **{name: rng.choice(LABELS) for name in text_columns},
                "subscription_key": key,
                "customer_key": rng.pick(
                    0, rng.randrange(size // 2 + 1), rng.randrange(size // 2 + 1)
                ),
                "customer_id": rng.pick("K", "K", "k")
                + str(rng.randrange(size // 3 + 1)),
                "signup_date": signup,
                "plan_key": rng.key("plan"),
                "segment_key": rng.key("segment"),
                "mrr": rng.pick(0, 9.99, 100, -5),
                "contract_months": rng.pick(-1, 0, 1, 12),
                "is_trial": rng.pick(True, False, None),
                "churn_date": rng.maybe(
                    signup + timedelta(rng.pick(-60, 0, 20, 200, 400, 900)), 0.5
                ),
                "churn_reason": rng.pick(None, "Unknown", "Price", "price ", ""),
            }
        )

    def make_usage_record(key: int) -> dict:
        subscription = rng.choice(subscriptions)
        offset_date = subscription["signup_date"] + timedelta(
            rng.pick(-40, 0, 3, 690, 700, 800)
        )
        score = rng.pick(0, 19.95, 19.99, 20, 39.99, 40, 59.95, 60)
        metrics = {
            "support_tickets": rng.pick(3, 4),
            "logins_last_30d": rng.pick(4, 5),
            "feature_usage_score": score,
        }
        return {
            **rng.with_nulls(metrics, 0.2),
            "usage_key": key,
            "subscription_key": rng.pick(
                *[subscription["subscription_key"]] * 9, 10**12
            ),
            "usage_date": rng.pick(offset_date, rng.day("2026-06-01", "2026-06-30")),
            "received_at": RECEIVED_AT,
        }

    usage = [
        make_usage_record(key) for key in rng.sample(range(-99, 9 * size), 4 * size)
    ]
    return {"saas_subscriptions": subscriptions, "saas_usage": usage}


def _generate_erp_feeds(rng: RandomDataGenerator, size: int) -> dict[str, list[dict]]:
    def make_gl_entry(key: int) -> dict:
        return {
            "gl_key": key,
            "account_key": rng.key("account"),
            "cost_center_key": rng.key("cost_center"),
            "product_key": rng.maybe(rng.key("product")),
            "posting_date": rng.pick(
                rng.day("2022-01-01", "2025-06-30"), date(2025, 3, 31), date(2025, 4, 1)
            ),
            "journal_id": rng.choice(LABELS),
            "description": rng.maybe(rng.choice(LABELS)),
            "amount_usd": rng.choice(AMOUNTS),
            "scenario": rng.pick("Actual", "Actual", "Budget", "Budget", "actual", ""),
        }

    def make_order(arrival_no: int) -> dict:
        order_date = rng.day("2021-10-01", "2027-02-28")
        nullable_fields = {
            "supplier_key": rng.key("supplier"),
            "delivery_date": order_date + timedelta(rng.pick(1, 4, 5, 5, 6)),
            "discount_amount": rng.pick(0, 0.01, 8),
            "is_in_full": rng.pick(True, True, True, False),
            "return_qty": rng.pick(0, 1),
        }
        return {
            **rng.with_nulls(nullable_fields),
            **{
                f"{kind}_key": rng.key(kind)
                for kind in ("product", "warehouse", "cost_center")
            },
            "arrival_no": arrival_no,
            "so_key": rng.randrange(size),
            "so_number": rng.choice(LABELS),
            "order_date": order_date,
            "promised_date": rng.pick(
                *[order_date + timedelta(5)] * 9, date(2099, 12, 31)
            ),
            "quantity": rng.pick(0, 1, -1, 8, 2_000_000_000),
            "unit_price": rng.pick(0, 1, 8.01),
            "unit_cost": rng.pick(0, 0.5, 9),
            "received_at": RECEIVED_AT,
        }

    def make_inventory_count(key: int) -> dict:
        nullable_fields = {
            "supplier_key": rng.key("supplier"),
            "quantity_on_order": 3,
            "quantity_reserved": rng.pick(0, 5, 2_000_000_000),
            "daily_demand": rng.pick(-3, 0, 1, 8, 200),
        }
        return {
            **rng.with_nulls(nullable_fields, 0.2),
            "inv_key": key,
            "product_key": rng.key("product"),
            "warehouse_key": rng.key("warehouse"),
            "snapshot_date": rng.pick("2025-01-01", "2026-06-01", "2026-06-15"),
            "quantity_on_hand": rng.pick(-2_000_000_000, -29, -1, 0, 1, 5, 29),
            "unit_cost": rng.pick(0, 1.25),
            "reorder_point": rng.pick(0, 5),
        }

    return {
        "gl_entries": rng.with_copies([make_gl_entry(key) for key in range(size)]),
        "sales_orders": [
            make_order(arrival_no)
            for arrival_no in rng.sample(range(-9, 9 * size), 2 * size)
        ],
        "inventory_counts": rng.with_copies(
            [make_inventory_count(key) for key in range(size)]
        ),
    }


def _generate_landing_files(
    rng: RandomDataGenerator, size: int
) -> dict[str, list[str]]:
    def make_line(separator: str, fields: list, error_rate: float = 0.4) -> str:
        fields = [rng.pick("{}", "{}", " {} ").format(field) for field in fields]
        if rng.random() < error_rate:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        bad_rows = [
            fields[:-1],
            [*fields, "surplus", "x"],
            [""] * len(fields),
            [],
            [""] * len(fields) + ["surplus"],
        ]
        return separator.join(rng.choice(bad_rows) if rng.random() < 0.15 else fields)

    def make_with_header(separator: str, columns: list[str], make_row) -> list[str]:
        column_order = rng.sample(range(len(columns)), len(columns))
        header = separator.join(f" {columns[n]}" for n in column_order)
        rows = (make_row() for _ in range(size // 3))
        return [
            header,
            *(make_line(separator, [row[n] for n in column_order]) for row in rows),
            header,
        ]

    def make_keys_and_amount() -> list:
        return [rng.pick("N1", "N2", "n1", "N9"), rng.randrange(8), rng.choice(AMOUNTS)]

    def make_budget_row() -> list:
        return [
            "2024-01",
            rng.pick(2023, 2024),
            rng.pick(1, 13),
            *make_keys_and_amount(),
        ]

    def make_member_row() -> list:
        row = _generate_members(rng, 1)[0] | {"avg_monthly_visits": rng.pick(2, 3)}
        values = (row[header.lower().replace(" ", "_")] for header in MEMBER_HEADERS)
        return ["" if value is None else value for value in values]

    def make_actuals() -> list[str]:
        rows = [
            make_line(
                ",", [rng.day("2022-12-01", "2024-03-01"), *make_keys_and_amount()]
            )
            for _ in range(size)
        ]
        return [
            "date,branch_id,account_id,amount",
            *rows,
            " date ,x",
            "Date,branch_id,account_id,amount",
        ]

    def make_tsv(make_row) -> list[str]:
        return [make_line("\t", make_row(), 0.3) for _ in range(12)]

    def make_account_row() -> list:
        return [
            rng.pick("", "0") + str(rng.randrange(7)),
            "GL",
            rng.choice(LABELS),
            rng.choice(CATEGORIES),
            "S",
            1,
        ]

    def make_branch_row() -> list:
        return [
            rng.pick("N1", "N2", "n1"),
            "Name",
            rng.choice(LABELS),
            "City",
            "Type",
            rng.randrange(1990, 2020),
        ]

    def make_summary_row() -> list:
        return [
            rng.pick("Basic", "Total"),
            rng.pick(12, "1,200"),
            3,
            "22.5%",
            "$21.50",
            rng.pick("-$11,395", "$"),
        ]

    budget_columns = [
        "period",
        "year",
        "month",
        "branch_id",
        "account_id",
        "budget_amount",
    ]
    return {
        **{
            name: make_actuals()
            for name in (
                "actual_2024.csv",
                "actual_ a+b%é.csv",
                "Actual_1.csv",
                "actualX.csv",
            )
        },
        "actual_empty.csv": ["date,branch_id,account_id,amount"],
        **{
            f"budget_monthly_{n}.csv": make_with_header(
                ",", budget_columns, make_budget_row
            )
            for n in range(2)
        },
        "budget_monthly_case.csv": make_with_header(
            ",", ["Period", *budget_columns[1:]], make_budget_row
        ),
        "budget_monthly_twice.csv": make_with_header(
            ",", ["year", *budget_columns[1:]], make_budget_row
        ),
        "budget_monthly_wide.csv": [
            ",".join([*budget_columns, ""]),
            "2024-01,2024,1,N1,1,5",
        ],
        **{
            f"dim_account_{name}.tsv": make_tsv(make_account_row)
            for name in ("b", "B", "10", "9")
        },
        **{f"dim_branch_{name}.tsv": make_tsv(make_branch_row) for name in ("😀", "￮")},
        **{
            f"member_data_{n}.tsv": make_with_header(
                "\t", MEMBER_HEADERS, make_member_row
            )
            for n in range(2)
        },
        "member_data_short.tsv": make_with_header(
            "\t", MEMBER_HEADERS[:-1], make_member_row
        ),
        "churn_summary.tsv": make_tsv(make_summary_row),
    }


def write_edge_case_feeds(folder: Path, seed: int, size: int) -> str:
    """Write the feeds and return their location. Variable-size feeds get about `size` rows or a small multiple."""
    rng = RandomDataGenerator(seed)
    return write_feeds(
        folder,
        **_generate_bank_feeds(rng, size),
        **_generate_saas_feeds(rng, size),
        **_generate_erp_feeds(rng, size),
        gym_members=_generate_members(rng, size),
        master_data=_generate_master_data(rng),
        landing_lines=landing_lines(_generate_landing_files(rng, size)),
    )
