"""Cascading deletes: remove rows together with the rows that depend on them.

Every non-null ``customer_id``, ``invoice_no`` or ``stock_code`` in a request is a key to delete.
Deletes cascade from a customer to their invoices, and from an invoice or product to its detail
rows. Parents left without children are kept. Unknown keys and duplicate requests have no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import (
    semi_join,
    prepare_for_skew_join,
    with_match_flag,
)
from tillhouse.schema import INVOICE, KEY_COLUMNS, Tables


def find_keys_to_delete(tables: Tables, requests: DataFrame) -> Tables:
    """Return the keys of the rows that ``requests`` would delete from ``tables``."""
    flagged = _flag_deleted_rows(tables, requests)
    return {
        table: df.filter("doomed").select(*table.key) for table, df in flagged.items()
    }


def apply_cascade_deletes(tables: Tables, requests: DataFrame) -> Tables:
    """Return the rows of ``tables`` that remain after applying the delete ``requests``."""
    return {
        table: df.filter(~F.col("doomed")).select(tables[table].columns)
        for table, df in _flag_deleted_rows(tables, requests).items()
    }


def _flag_deleted_rows(tables: Tables, requests: DataFrame) -> Tables:
    """Cascade customer deletes to invoices, then flag rows where any key column matches."""
    delete_keys = {column: requests.select(column).dropna() for column in KEY_COLUMNS}
    customer_invoices = semi_join(
        tables[INVOICE], delete_keys["customer_id"], ["customer_id"]
    )
    delete_keys["invoice_no"] = delete_keys["invoice_no"].union(
        customer_invoices.select("invoice_no")
    )

    flagged = {}
    for table, df in tables.items():
        should_delete = F.lit(False)
        for column in table.key:
            keys = prepare_for_skew_join(delete_keys[column].distinct())
            df = with_match_flag(df, keys, [column], f"{column}_named")
            should_delete |= F.col(f"{column}_named")
        flagged[table] = df.withColumn("doomed", should_delete)
    return flagged
