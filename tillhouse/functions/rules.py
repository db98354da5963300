"""Validation rules for corrupt lines and for values that violate the store schema."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_timestamp
from tillhouse.schema import FIELDS


def is_corrupt() -> Column:
    """Return true for a line with a null description and a price of exactly 0. Never null."""
    return F.col("description").isNull() & F.col("unit_price").eqNullSafe(0.0)


def cast_to_stored_type(name: str, value: Column, data_type: str) -> Column:
    """Cast ``value`` from ``data_type`` to the stored type of column ``name``, or null on failure.

    Nulls in text columns become ``''``. Text is never truncated: see ``type_violation_reason``.
    """
    field = FIELDS[name]
    if field.is_text:
        return F.coalesce(value, F.lit(""))
    if name == "invoice_date" and data_type == "string":
        return parse_timestamp(value)
    return value.try_cast(field.stored_type)


def type_violation_reason(name: str, value: Column, data_type: str) -> Column:
    """Validate ``value`` against the type of column ``name``.

    Returns ``too_long``, ``unreadable`` or ``out_of_range``, or null if there is no violation.
    """
    field = FIELDS[name]
    if field.max_length:
        return F.when(F.length(value) > field.max_length, "too_long")
    reason = "unreadable" if data_type == "string" else "out_of_range"
    return F.when(
        value.isNotNull() & cast_to_stored_type(name, value, data_type).isNull(), reason
    )


def null_violation_reason(name: str, value: Column) -> Column:
    """Return the reason ``"null"`` if a required value is missing. Text columns are exempt."""
    return F.when(value.isNull() & F.lit(not FIELDS[name].is_text), "null")


def value_violation_reason(name: str, value: Column, data_type: str) -> Column:
    """Return the reason ``value`` is invalid for column ``name``, or null if it is valid."""
    return F.coalesce(
        null_violation_reason(name, value),
        type_violation_reason(name, value, data_type),
    )


def build_violations_array(reasons: Mapping[str, Column]) -> Column:
    """Build an array of ``(column_name, reason)`` structs, omitting null reasons."""

    def to_violation_array(name: str, reason: Column) -> Column:
        violation = F.struct(F.lit(name).alias("column_name"), reason.alias("reason"))
        return F.when(reason.isNull(), F.array()).otherwise(F.array(violation))

    return F.concat(
        *[to_violation_array(name, reason) for name, reason in reasons.items()]
    )


def is_valid_row() -> Column:
    """Return true for a row whose ``faults`` array is empty."""
    return F.size("faults") == 0
