"""Strict parsing of text cells into typed values.

Spark's casts are too lenient for accounting data: they round off a third decimal and accept '1e3' or '2024-3'.
A cell is cast only if it fully matches the pattern for its type. Anything else becomes null.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

INTEGER_PATTERN = "-?[0-9]{1,9}"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _get_type_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DateType):
        return DATE_PATTERN
    if isinstance(data_type, (IntegerType, LongType)):
        return INTEGER_PATTERN
    if isinstance(data_type, DecimalType):
        return rf"-?[0-9]{{1,{data_type.precision - data_type.scale}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
    raise TypeError(f"Text cells cannot be read as {data_type.simpleString()}")


def parse_cell(text: Column, data_type: DataType) -> Column:
    """Parse a cell as `data_type`, returning null if it is malformed."""
    if isinstance(data_type, StringType):
        return text
    return F.when(
        text.rlike(rf"\A{_get_type_pattern(data_type)}\z"), text.try_cast(data_type)
    )


def strip_number_format(text: Column) -> Column:
    """Remove dollar signs, percent signs and thousands separators from a spreadsheet-formatted number."""
    return F.translate(text, "$%,", "")


def snake_case(heading: Column) -> Column:
    """Convert a spreadsheet header to a snake_case column name, such as 'NPS Score' to 'nps_score'."""
    return F.translate(
        heading, string.ascii_uppercase + " ", string.ascii_lowercase + "_"
    )
