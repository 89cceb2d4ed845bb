"""Strict parsing of trimmed strings into the column types of a reading; invalid input returns null.

A plain cast is too permissive: it accepts ``1.5f`` and ``Infinity`` as numbers and ``2022-03`` as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, substring_index, try_to_timestamp, when

from gustline.functions.times import utc_time

# Placeholders that upstream sources use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"^{DATE_PATTERN}(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?)?\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_PLAIN_NUMBER_PATTERN = r"^[+-]?\d++(?:\.\d*+)?\z"


def is_missing(text: Column) -> Column:
    return text.isNull() | text.isin(*MISSING_TOKENS)


def to_time(text: Column, time_format: str | None = None) -> Column:
    """Parse a timezone-naive timestamp using a Spark ``time_format``, or by default an ISO date with optional time."""
    if time_format:
        return utc_time(
            try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))
        )
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def to_number(text: Column) -> Column:
    """Parse a double from ASCII digits, with optional sign, decimal point and exponent."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_id(text: Column) -> Column:
    """Parse a bigint, truncating any fractional part and preserving full 64-bit precision."""
    magnitude = F.abs(to_number(text))
    return (
        when(
            text.rlike(_PLAIN_NUMBER_PATTERN),
            substring_index(text, ".", 1).try_cast("bigint"),
        )
        .when(magnitude < 1, lit(0).cast("bigint"))
        .when(magnitude < 1e19, text.try_cast("decimal(38, 19)").try_cast("bigint"))
    )
