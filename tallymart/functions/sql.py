"""SQL fragments for the DuckDB reference queries that tests compare job results against."""


def to_money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(28,2))"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Build SQL for a ratio computed in integer cents and rounded half away from zero; null if the denominator is 0."""
    dividend = f"CAST(({numerator}) * CAST(100 AS DECIMAL(19,0)) AS HUGEINT)"
    divisor = (
        f"nullif(CAST(({denominator}) * CAST(100 AS DECIMAL(19,0)) AS HUGEINT), 0)"
    )
    scaled_quotient = (
        f"(abs({dividend}) * {2 * 10**digits} + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"(CAST(sign({dividend}) * sign({divisor}) * ({scaled_quotient}) AS DOUBLE) / {10**digits})"


def percent(part: str, whole: str, digits: int) -> str:
    return rounded_ratio(f"100 * ({part})", whole, digits)


def to_millions(amount: str, digits: int) -> str:
    return rounded_ratio(amount, "1000000", digits)


def mean(value: str, digits: int) -> str:
    return rounded_ratio(f"sum({value})", f"count({value})", digits)


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def sum_if(condition: str, value: str) -> str:
    return f"sum({value}) FILTER (WHERE {condition})"


def null_safe_subtract(left: str, right: str) -> str:
    """Build SQL for left - right, treating null as 0 unless both are null."""
    return f"CASE WHEN coalesce({left}, {right}) IS NOT NULL THEN coalesce({left}, 0) - coalesce({right}, 0) END"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio: null if the numerator is null, otherwise 0 if the denominator is 0 or null."""
    return (
        f"CASE WHEN ({numerator}) IS NULL THEN NULL WHEN coalesce({denominator}, 0) = 0 THEN 0 "
        f"ELSE CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE) END"
    )


def date_key(date_expr: str) -> str:
    return f"CAST(strftime({date_expr}, '%Y%m%d') AS INTEGER)"


def days(start_date: str, end_date: str, step: str = "DAY") -> str:
    """Build a date spine subquery with a `day` column and one row per step from `start_date` through `end_date`."""
    series = (
        f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 {step})"
    )
    return f"(SELECT CAST(moment AS DATE) AS day FROM {series} AS series(moment))"


def cells(separator: str) -> str:
    """Build SQL that splits `line_text` into trimmed cells, replacing empty ones with null."""
    return f"[nullif(trim(cell, ' '), '') FOR cell IN string_split(line_text, chr({ord(separator)}))]"


def integer_cell(text: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,9}}') THEN TRY_CAST({text} AS {sql_type}) END"


def parse_decimal_cell(text: str, precision: int) -> str:
    pattern = f"-?[0-9]{{1,{precision - 2}}}([.][0-9][0-9]?)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DECIMAL({precision},2)) END"


def date_cell(text: str) -> str:
    is_iso_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} >= '0001'"
    return f"CASE WHEN {is_iso_format} THEN TRY_CAST({text} AS DATE) END"
