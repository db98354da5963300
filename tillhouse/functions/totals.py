"""Aggregate expressions. Sums return 0 instead of null for empty or all-null input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "DECIMAL(38,2)"


def total(value: Column | str) -> Column:
    """Sum ``value``, defaulting to 0."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match ``condition``."""
    return total(F.when(condition, value))


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate the row count and column values into an order-independent hex checksum."""
    row_hash = F.xxhash64(*columns, *[F.col(name).isNull() for name in columns])
    return F.hex(F.xxhash64(F.count("*"), F.sum(row_hash.cast("DECIMAL(28,0)")))).alias(
        "checksum"
    )
