"""Normalise flat invoice lines into the four tables, and denormalise them again."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import first_per_key, union_all
from tillhouse.operators.invoices import InvoiceRuns
from tillhouse.schema import (
    CUSTOMER,
    DATA_COLUMNS,
    DETAILS,
    FIELDS,
    INVOICE,
    KEY_COLUMNS,
    ORDER,
    PRODUCT,
    TABLES,
    VALUE_COLUMNS,
    Table,
    Tables,
)


def derive_table(lines: DataFrame, table: Table, per: Sequence[str] = ()) -> DataFrame:
    """Build a table from the first line for each key. Values are not summed."""
    return first_per_key(lines, [*per, *table.key], table.values, ORDER)


def split(
    lines: DataFrame, per: Sequence[str] = (), runs: InvoiceRuns | None = None
) -> Tables:
    """Derive all four tables, separately for each value of the ``per`` columns.

    If ``runs`` is given, the detail rows of each invoice are kept together.
    """
    tables = {table: derive_table(lines, table, per) for table in TABLES}
    if runs:
        tables[DETAILS] = runs.grouped(lines, lambda df: derive_table(df, DETAILS, per))
    return tables


def flatten(tables: Tables) -> DataFrame:
    """Return one invoice line per detail row with a matching invoice, customer and product."""
    return (
        tables[DETAILS]
        .join(tables[INVOICE].join(tables[CUSTOMER], "customer_id"), "invoice_no")
        .join(tables[PRODUCT], "stock_code")
        .select(*DATA_COLUMNS)
    )


def row_key(table: Table) -> Column:
    """Build a string key that is unique across tables, or null if any key column is null."""
    key_parts = [F.col(name).cast("STRING") for name in table.key]
    # Append the length of the first part so that two-column keys are unambiguous.
    return F.concat(*key_parts, F.lit(f":{table.name}:"), F.length(key_parts[0]))


def union_with_table_name(tables: Tables) -> DataFrame:
    """Union DataFrames that share a schema, adding a leading ``table_name`` column."""
    return union_all(
        df.select(F.lit(table.name).alias("table_name"), "*")
        for table, df in tables.items()
    )


def stack_tables(
    tables: Tables, columns: Sequence[str] = KEY_COLUMNS + VALUE_COLUMNS
) -> DataFrame:
    """Union tables with different schemas, filling missing ``columns`` with nulls."""

    def align_schema(df: DataFrame) -> DataFrame:
        missing = [name for name in columns if name not in df.columns]
        null_columns = {
            name: F.lit(None).cast(FIELDS[name].stored_type) for name in missing
        }
        return df.withColumns(null_columns).select(*columns)

    return union_with_table_name(
        {table: align_schema(df) for table, df in tables.items()}
    )


def unstack(stacked: DataFrame) -> Tables:
    """Split the output of ``stack_tables`` by table, selecting each table's available columns."""
    return {
        table: stacked.filter(F.col("table_name") == table.name).select(
            *[name for name in table.columns if name in stacked.columns]
        )
        for table in TABLES
    }
