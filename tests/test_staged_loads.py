import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from tests.support import assert_same_rows, connect, create_df, rows
from tillhouse.plans.loads import guarded_load
from tillhouse.schema import CUSTOMER, DETAILS, FIELDS, INVOICE, PRODUCT, TABLES

NOON = datetime(2023, 1, 1, 12)
SCHEMAS = {
    CUSTOMER: "customer_id BIGINT, country STRING",
    INVOICE: "invoice_no STRING, customer_id BIGINT, invoice_date TIMESTAMP_NTZ",
    PRODUCT: "stock_code STRING, unit_price DOUBLE, description STRING",
    DETAILS: "invoice_no STRING, stock_code STRING, quantity BIGINT",
}


def staged(spark, **records):
    """Build staging tables from ``(day of January, *values)`` records keyed by table name."""
    return {
        table: create_df(
            spark,
            f"row_id BIGINT, load_day DATE, {schema}",
            [
                (row_id, date(2023, 1, day), *values)
                for row_id, (day, *values) in enumerate(records.get(table.name, []))
            ],
        )
        for table, schema in SCHEMAS.items()
    }


def is_valid_value(name, value) -> bool:
    if value is None:
        return False
    if name == "quantity":
        return -(2**31) <= value < 2**31
    if name == "unit_price":
        return math.isfinite(value) and abs(Decimal(repr(value))) < Decimal(
            "99999999.995"
        )
    return not FIELDS[name].max_length or len(value) <= FIELDS[name].max_length


def reference_guarded_load(data_dir):
    def read_rows(name, table):
        records = (
            connection.sql(f"FROM {name}_{table.name}").to_arrow_table().to_pylist()
        )
        text_columns = [column for column in table.columns if FIELDS[column].is_text]
        return [
            row | {column: row[column] or "" for column in text_columns}
            for row in records
        ]

    def get_key(row, table):
        return tuple(row[column] for column in table.key)

    with connect(data_dir) as connection:
        staged_rows = {table: read_rows("staged", table) for table in TABLES}
        existing_keys = {
            table: {get_key(row, table) for row in read_rows("db", table)}
            for table in TABLES
        }

    def is_valid_row(row, table, key_counts):
        return (
            all(is_valid_value(column, row[column]) for column in table.columns)
            and key_counts[table][get_key(row, table)] == 1
            and get_key(row, table) not in existing_keys[table]
            and all(
                get_key(row, p) in existing_keys[p] or get_key(row, p) in key_counts[p]
                for p in table.parents
            )
        )

    for day in sorted(
        {row["load_day"] for table_rows in staged_rows.values() for row in table_rows}
    ):
        batch = {
            t: [row for row in staged_rows[t] if row["load_day"] == day] for t in TABLES
        }
        key_counts = {t: Counter(get_key(row, t) for row in batch[t]) for t in TABLES}
        invalid_counts = {
            t: sum(not is_valid_row(row, t, key_counts) for row in batch[t])
            for t in TABLES
        }
        accepted = not any(invalid_counts.values())
        for t in TABLES:
            n_before = len(existing_keys[t])
            existing_keys[t].update(key_counts[t] if accepted else [])
            yield day, t.name, len(batch[t]), invalid_counts[
                t
            ], accepted, n_before, len(existing_keys[t])


def test_guarded_load_matches_row_by_row_reference(spark, data_dir):
    assert_same_rows(
        guarded_load(spark, data_dir).collect(), reference_guarded_load(data_dir)
    )
