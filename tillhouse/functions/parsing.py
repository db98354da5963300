"""Conversions that return null on invalid input, so that one bad value cannot fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import FIELDS

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_MONTH_FIRST_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"
_INTEGER_PATTERN = r"\A([+-]?\d+)(?:\.0*)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_MIN_BIGINT = -(2**63)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy H:mm`` as ``TIMESTAMP_NTZ``.

    Parsing ignores the session time zone, so timestamps in a daylight-saving gap are preserved.
    """
    year_first = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_TIMESTAMP_PATTERN),
        F.regexp_replace(text, _MONTH_FIRST_TIMESTAMP_PATTERN, "$3-$1-$2 $4:00"),
    )
    return year_first.try_cast("TIMESTAMP_NTZ")


def normalize_timestamp(text: Column, formats: Sequence[str]) -> Column:
    """Reformat timestamps matching one of the Spark ``formats`` for ``parse_timestamp``.

    Strings that match none of the formats are returned unchanged.
    """
    epoch = F.lit("1970-01-01").cast("TIMESTAMP_NTZ")
    candidates = []
    for pattern in formats:
        # Parse as UTC so the result is independent of the session time zone.
        instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
        candidates.append(
            (epoch + F.make_dt_interval(secs=F.unix_seconds(instant))).cast("STRING")
        )
    return F.coalesce(*candidates, text)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts ``7.0`` because spreadsheets export IDs that way."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("BIGINT")


def parse_decimal_number(text: Column) -> Column:
    """Parse a finite double, using ``.`` as the decimal separator."""
    number = text.try_cast("DOUBLE")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def is_finite(number: Column) -> Column:
    """Return false for +/-infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def to_cents(price: Column) -> Column:
    """Cast a price to its stored type, rounding half away from zero. Returns null on overflow."""
    return price.try_cast(FIELDS["unit_price"].stored_type)


def magnitude(quantity: Column) -> Column:
    """Return the absolute value of a quantity.

    The minimum BIGINT would overflow, so it is left unchanged for the range check to reject.
    """
    return F.when(quantity == _MIN_BIGINT, quantity).otherwise(F.abs(quantity))
