import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType

from tallymart.functions import blanks, dates, labels, numeric, parsing
from tallymart.functions.conditions import matches_condition
from tallymart.functions.dates import MonthSpan


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on rows with a given schema, preserving row order."""

    def evaluate(expression, schema: str, rows: list) -> list:
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in spark.createDataFrame(tuples, schema)
            .select(expression)
            .collect()
        ]

    return evaluate


def round_half_away_from_zero(value: Fraction, digits: int) -> float:
    units = int(abs(value) * 10**digits + Fraction(1, 2))
    return (units if value > 0 else -units) / 10**digits


def test_ratio_rounds_exact_value_half_away_from_zero(apply):
    rng = random.Random(7)
    pairs = [
        (145, 1000),
        (285, 1000),
        (-145, 1000),
        (145, -1000),
        (144_999_999_999_999, 10**15),
    ]
    pairs += [
        (rng.randint(-2000, 2000), rng.choice([-8, 3, 7, 40, 200, 1000]))
        for _ in range(500)
    ]
    actual = apply(numeric.rounded_ratio("a", "b", 2), "a long, b long", pairs)
    assert actual[:5] == [0.15, 0.29, -0.15, -0.15, 0.14]
    assert actual == [round_half_away_from_zero(Fraction(a, b), 2) for a, b in pairs]


def test_ratio_preserves_precision_for_large_totals(apply):
    denominator = Decimal(10**24)
    rows = [
        (Decimal("5" + "0" * 20), denominator),
        (Decimal("4" + "9" * 20 + ".99"), denominator),
    ]
    assert apply(
        numeric.percent("a", "b", 1), "a decimal(28,2), b decimal(28,2)", rows
    ) == [0.1, 0.0]


def test_ratios_do_not_overflow(apply):
    assert apply(
        numeric.percent("a", "b", 2), "a long, b long", [(2**62, 2**62)]
    ) == [100.0]
    large_ratio_rows = [(Decimal(10**20), Decimal("0.01"))]
    assert apply(
        numeric.percent("a", "b", 2),
        "a decimal(28,2), b decimal(28,2)",
        large_ratio_rows,
    ) == [pytest.approx(1e24)]


def test_ratio_is_null_for_zero_denominator_or_null_operand(apply):
    assert (
        apply(
            numeric.percent("a", "b", 1),
            "a long, b long",
            [(1, 0), (1, None), (None, 1)],
        )
        == [None] * 3
    )


def test_percent_change_keeps_sign_of_difference_for_negative_base(apply):
    assert apply(
        numeric.percent_change("a", "b", 1),
        "a long, b long",
        [(-110, -100), (-90, -100)],
    ) == [-10.0, 10.0]


@pytest.mark.parametrize(
    "function, expected",
    [
        (blanks.plus, [8, 6, 2, None, 6]),
        (blanks.minus, [4, 6, -2, None, 6]),
        (blanks.divide, [3.0, 0.0, None, None, 0.0]),
        (blanks.relative_change, [2.0, 0.0, -1.0, None, 0.0]),
    ],
)
def test_arithmetic_handles_null_and_zero_operands(apply, function, expected):
    rows = [(6, 2), (6, None), (None, 2), (None, None), (6, 0)]
    assert apply(function(F.col("a"), F.col("b")), "a long, b long", rows) == expected


def test_fiscal_years_start_in_april(apply):
    days = [
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
        None,
    ]
    expected = ["FY2024-Q4", "FY2025-Q1", "FY2025-Q3", "FY2025-Q4", None]
    assert apply(dates.fiscal_period("d"), "d date", days) == expected


def test_week_of_year_increments_on_each_sunday_after_january_first(apply):
    days = [date(2021, 12, 20) + timedelta(n) for n in range(1500)]

    def get_expected_week(day: date) -> int:
        days_after_new_year = (
            day - timedelta(offset) for offset in range(day.timetuple().tm_yday - 1)
        )
        return 1 + sum(d.weekday() == 6 for d in days_after_new_year)

    assert apply(dates.sunday_week_of_year("d"), "d date", days) == [
        get_expected_week(day) for day in days
    ]


def test_date_keys_and_month_indexes_round_trip(apply):
    days = [
        date(1, 1, 1),
        date(2024, 2, 29),
        date(2024, 12, 31),
        date(9999, 12, 31),
        None,
    ]
    assert apply(dates.date_from_key(dates.date_key("d")), "d date", days) == days
    assert apply(dates.month_start(dates.month_index("d")), "d date", days) == [
        d and d.replace(day=1) for d in days
    ]


def test_month_labels_keep_invalid_months_distinct(apply):
    rows = [(2024, 3), (2024, 10), (999, 0), (2024, 123), (2024, -1), (None, 1)]
    expected = ["2024-03", "2024-10", "0999-00", "2024-123", "2024--1", None]
    assert apply(dates.year_month_of(), "year int, month int", rows) == expected


def test_month_span():
    span = MonthSpan("2023-10", "2024-02")
    assert (span.last_day, span.months, list(span.years)) == (
        date(2024, 2, 29),
        5,
        [2023, 2024],
    )
    with pytest.raises(ValueError, match="ends before it starts"):
        MonthSpan("2024-02", "2024-01")


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    "data_type, good, malformed",
    [
        (
            IntegerType(),
            {"007": 7, "-999999999": -999_999_999},
            ["+1", "1.0", "1234567890", "٣", "1\n", "", "-"],
        ),
        (
            DecimalType(6, 2),
            {"-9999.9": Decimal("-9999.90")},
            ["1.234", "12345", "1.", ".5", "1e3", "NaN"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-3", "2024-01-01 00", "0000-01-01"],
        ),
    ],
)
def test_parse_cell_casts_valid_values_and_returns_null_for_malformed(
    apply, data_type, good, malformed
):
    actual = apply(
        parsing.parse_cell(F.col("text"), data_type), "text string", [*good, *malformed]
    )
    assert actual == [*good.values(), *[None] * len(malformed)]


def test_labels_format_amounts_and_percentages(apply):
    amounts = [Decimal("1204450000"), Decimal("-50000"), Decimal("-49999"), None]
    expected = ["+$1,204.5M", "-$0.1M", "$0.0M", None]
    assert (
        apply(labels.format_millions("a", signed=True), "a decimal(28,2)", amounts)
        == expected
    )
    assert apply(
        labels.format_thousands("a"), "a decimal(28,2)", [Decimal("48050")]
    ) == ["$48.1K"]
    assert apply(labels.format_percent("a"), "a double", [7.0, 22.25, -0.04]) == [
        "7.0%",
        "22.3%",
        "0.0%",
    ]


@pytest.mark.parametrize(
    "condition, expected",
    [
        (2, [2]),
        ([1, 3], [1, 3]),
        (range(2, 4), [2, 3]),
        (None, [None]),
        ([1, None], [1, None]),
        ([], []),
    ],
)
def test_matches_condition_filters_rows(spark, condition, expected):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "n int")
    assert [
        row.n for row in df.where(matches_condition(F.col("n"), condition)).collect()
    ] == expected
