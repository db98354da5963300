"""Clean and validate raw invoice lines, separating loadable lines from invalid ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import magnitude, parse_timestamp
from tillhouse.functions.rules import (
    cast_to_stored_type,
    build_violations_array,
    is_corrupt,
    is_valid_row,
    value_violation_reason,
)
from tillhouse.schema import DATA_COLUMNS, ORDER, TEXT_COLUMNS, UNPARSEABLE_COLUMN


def drop_corrupt(lines: DataFrame) -> DataFrame:
    """Remove lines that have both no description and a price of exactly 0."""
    return lines.filter(~is_corrupt())


def group_duplicates(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each distinct line with its first position, ``copies`` count and ``extra_aggs``."""
    return lines.groupBy(*_dedup_columns(lines)).agg(
        F.min(ORDER).alias(ORDER), F.count("*").alias("copies"), *extra_aggs
    )


def drop_copies(lines: DataFrame) -> DataFrame:
    """Deduplicate lines on all data columns, keeping the first. Nulls compare as equal."""
    return group_duplicates(lines).select(ORDER, *_dedup_columns(lines))


def parse_dates(lines: DataFrame) -> DataFrame:
    """Parse ``invoice_date`` as a timestamp and flag parse failures in ``date_unreadable``."""
    parsed = parse_timestamp(F.col("invoice_date"))
    parse_failed = F.col("invoice_date").isNotNull() & parsed.isNull()
    return lines.withColumns({"invoice_date": parsed, "date_unreadable": parse_failed})


def drop_signs(lines: DataFrame) -> DataFrame:
    """Take the absolute value of ``quantity``, so that a return counts as a purchase."""
    return lines.withColumn("quantity", magnitude(F.col("quantity")))


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace null text with ``''`` to match stored values. Null and empty codes become one key."""
    return df.fillna("", [name for name in TEXT_COLUMNS if name in df.columns])


def clean(lines: DataFrame) -> DataFrame:
    """Apply all cleaning steps.

    Deduplication runs before values are converted, so lines that differ only in quantity sign or
    date format are both kept.
    """
    return (
        drop_corrupt(lines)
        .transform(drop_copies)
        .transform(parse_dates)
        .transform(drop_signs)
    )


def is_unparseable(lines: DataFrame, name: str) -> Column:
    """Check whether a column is null only because its exported text is not a valid number."""
    if (
        UNPARSEABLE_COLUMN in lines.columns
        and name in lines.schema[UNPARSEABLE_COLUMN].dataType.names
    ):
        return F.col(UNPARSEABLE_COLUMN)[name].isNotNull()
    return F.lit(False)


def with_validation_errors(
    df: DataFrame, columns: Sequence[str], **overrides: Column
) -> DataFrame:
    """Add ``faults``, the ``(column_name, reason)`` of each value that the store would reject.

    ``overrides`` maps a column name to an expression to validate in place of that column.
    """
    dtypes = dict(df.dtypes)
    reasons = {
        name: F.when(is_unparseable(df, name), "unreadable").otherwise(
            value_violation_reason(name, overrides.get(name, F.col(name)), dtypes[name])
        )
        for name in columns
    }
    return df.withColumn("faults", build_violations_array(reasons))


def with_line_validation_errors(lines: DataFrame) -> DataFrame:
    """Apply ``with_validation_errors`` to raw lines, leaving their values unchanged.

    ``quantity`` is validated as an absolute value, because it is stored without its sign.
    """
    return with_validation_errors(
        lines, DATA_COLUMNS, quantity=magnitude(F.col("quantity"))
    )


def cast_to_store_types(df: DataFrame) -> DataFrame:
    """Cast every data column of ``df`` to its stored type. Null text becomes ``''``."""
    return df.withColumns(
        {
            name: cast_to_stored_type(name, F.col(name), data_type)
            for name, data_type in df.dtypes
            if name in DATA_COLUMNS
        }
    )


def conform_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines without ``faults``, with absolute quantities and stored types."""
    return cast_to_store_types(
        drop_signs(validated.filter(is_valid_row()).drop("faults"))
    )


def faulty_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original values."""
    return validated.filter(~is_valid_row())


def get_loadable_lines(lines: DataFrame) -> DataFrame:
    """Validate raw lines and apply ``conform_valid_lines``, without a shuffle.

    Duplicates are kept. They cannot affect a table, because a duplicate is never the first line
    for its key.
    """
    return conform_valid_lines(with_line_validation_errors(drop_corrupt(lines)))


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated raw lines to quarantine, with their ``faults``.

    Only the invalid lines are shuffled.
    """
    return with_line_validation_errors(
        drop_copies(faulty_rows(with_line_validation_errors(drop_corrupt(lines))))
    )


def _dedup_columns(lines: DataFrame) -> list[str]:
    """Return the columns used to identify duplicate lines."""
    return [
        name for name in (*DATA_COLUMNS, UNPARSEABLE_COLUMN) if name in lines.columns
    ]
