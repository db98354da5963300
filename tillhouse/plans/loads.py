"""Queries that set up, load, modify and export a store. Each query runs on an isolated store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import etl
from tillhouse.jobs.backfill import backfill, list_export_months
from tillhouse.jobs.csv_loads import export_store
from tillhouse.jobs.deletion import delete_requested
from tillhouse.jobs.loading import LoadRefused, apply_staged_loads, upsert_staged
from tillhouse.operators.normalise import stack_tables
from tillhouse.plans.sql_parts import (
    UNIT_PRICE_EXPR,
    DATA_COLUMN_LIST,
    INVOICE_TIMESTAMP_EXPR,
    NON_CORRUPT_LINES_CTE,
    LOADABLE_LINES_CTES,
    STACKED_COLUMNS,
    REMAINING_ROWS_CTES,
    QUANTITY_EXPR,
    first_row_ctes,
    render_per_table,
    stack_tables_sql,
)
from tillhouse.schema import CUSTOMER, KEY_COLUMNS, PRODUCT, VALUE_COLUMNS
from tillhouse.session import new_scratch_path, create_small_dataframe
from tillhouse.sources.csv_exports import read_flat_lines
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.store import Store, count_rows

_NEW_ROWS_CTES = (
    f"{NON_CORRUPT_LINES_CTE}, {LOADABLE_LINES_CTES}, {first_row_ctes('ready')}"
)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four typed tables, populate them from the snapshot and describe their schemas."""
    return Store.scratch(spark, DataFolder(spark, data_dir).stored_tables()).describe()


_COLUMN_METADATA = """(VALUES
    ('customer', 'customer_id', 1, 'BIGINT', NULL, true, NULL),
    ('customer', 'country', 2, 'STRING', 50, false, NULL),
    ('invoice', 'invoice_no', 1, 'STRING', 7, true, NULL),
    ('invoice', 'customer_id', 2, 'BIGINT', NULL, false, 'customer'),
    ('invoice', 'invoice_date', 3, 'TIMESTAMP_NTZ', NULL, false, NULL),
    ('product', 'stock_code', 1, 'STRING', 50, true, NULL),
    ('product', 'unit_price', 2, 'DECIMAL(10,2)', NULL, false, NULL),
    ('product', 'description', 3, 'STRING', NULL, false, NULL),
    ('invoice_details', 'invoice_no', 1, 'STRING', 7, true, 'invoice'),
    ('invoice_details', 'stock_code', 2, 'STRING', 50, true, 'product'),
    ('invoice_details', 'quantity', 3, 'INT', NULL, false, NULL)
) AS described(table_name, column_name, position, data_type, max_length, in_key, parent_table)"""
_STORED_COUNTS = render_per_table(
    "SELECT '{name}' AS table_name, count(*) AS table_rows FROM db_{name}"
)
CREATE_TABLES_SQL = (
    f"FROM {_COLUMN_METADATA} JOIN ({_STORED_COUNTS}) USING (table_name)"
)


def setup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the missing tables to a store with only customers and products, and describe its schema."""
    data = DataFolder(spark, data_dir)
    store = Store.scratch(
        spark, {table: data.stored(table) for table in (CUSTOMER, PRODUCT)}
    )
    store.setup()
    return store.describe()


SETUP_STORE_SQL = f"""
SELECT * REPLACE (if(table_name IN ('customer', 'product'), table_rows, 0) AS table_rows)
FROM ({CREATE_TABLES_SQL})"""


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the store's snapshot, tagged with its table name."""
    return stack_tables(DataFolder(spark, data_dir).stored_tables())


TABLE_SCAN_SQL = stack_tables_sql("db")


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-append the rows derived from the loadable raw lines, and count each table's rows."""
    batch = etl.loadable_tables(DataFolder(spark, data_dir).raw_lines())
    return count_rows(Store.scratch(spark, batch).tables())


TABLE_LOAD_SQL = f"WITH {_NEW_ROWS_CTES} " + render_per_table(
    "SELECT '{name}' AS table_name, count(*) AS table_rows FROM new_{name}"
)


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines into an empty store, quarantining invalid lines, and return its rows."""
    store = Store.scratch(spark)
    etl.load_lines(store, DataFolder(spark, data_dir).raw_lines())
    return stack_tables(store.tables())


ETL_END_TO_END_SQL = f"WITH {_NEW_ROWS_CTES} {stack_tables_sql('new')}"


def etl_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a strict, atomic append of the raw lines, and report the outcome per table."""
    data = DataFolder(spark, data_dir)
    store = Store.scratch(spark, data.stored_tables())
    try:
        committed, reports = True, etl.load_lines_strictly(store, data.raw_lines())
    except LoadRefused as error:
        committed, reports = False, error.reports
    return create_small_dataframe(
        spark,
        [
            vars(report) | {"batch_rows": report.offered_rows, "committed": committed}
            for report in reports
        ],
        "table_name STRING, batch_rows BIGINT, null_rows BIGINT, unfit_rows BIGINT,"
        " clashing_rows BIGINT, committed BOOLEAN, rows_after BIGINT",
    )


_KEY_CONFLICTS = render_per_table("""
SELECT '{name}' AS table_name, (SELECT count(*) FROM new_{name}) AS batch_rows,
    (SELECT count(*) FROM new_{name})
        - (SELECT count(*) FROM new_{name} WHERE COLUMNS(*) IS NOT NULL) AS null_rows,
    (SELECT count(*) FROM unfit WHERE unfit.table_name = '{name}') AS unfit_rows,
    (SELECT count(*) FROM new_{name} SEMI JOIN db_{name} USING ({key})) AS clashing_rows,
    (SELECT count(*) FROM db_{name}) AS rows_before""")
ETL_ALL_OR_NOTHING_SQL = f"""
WITH {NON_CORRUPT_LINES_CTE},
filled AS (
    SELECT * REPLACE (
        coalesce(invoice_no, '') AS invoice_no, coalesce(stock_code, '') AS stock_code,
        coalesce(description, '') AS description, coalesce(country, '') AS country)
    FROM kept),
{first_row_ctes("filled")},
unfit AS (
    FROM ({stack_tables_sql("new")})
    WHERE length(invoice_no) > 7 OR length(stock_code) > 50 OR length(country) > 50
        OR (quantity IS NOT NULL AND {QUANTITY_EXPR} IS NULL)
        OR (unit_price IS NOT NULL AND {UNIT_PRICE_EXPR} IS NULL)
        OR (invoice_date IS NOT NULL AND ({INVOICE_TIMESTAMP_EXPR}) IS NULL))
SELECT * EXCLUDE rows_before, sum(null_rows + unfit_rows + clashing_rows) OVER () = 0 AS committed,
    rows_before + if(committed, batch_rows, 0) AS rows_after
FROM ({_KEY_CONFLICTS})"""


def guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each day's staged load atomically, in date order, and report each outcome."""
    data = DataFolder(spark, data_dir)
    return apply_staged_loads(
        Store.scratch(spark, data.stored_tables()), data.staged_tables()
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw lines into the store, and return the inserted rows."""
    data = DataFolder(spark, data_dir)
    return stack_tables(
        etl.merge_lines(Store.scratch(spark, data.stored_tables()), data.raw_lines())
    )


_INSERTED_ROWS_CTES = render_per_table(
    "added_{name} AS (FROM new_{name} ANTI JOIN db_{name} USING ({key}))", ","
)
INCREMENTAL_LOAD_SQL = (
    f"WITH {_NEW_ROWS_CTES}, {_INSERTED_ROWS_CTES} {stack_tables_sql('added')}"
)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw lines into the store, and check that each table grew by its batch row count."""
    data = DataFolder(spark, data_dir)
    store = Store.scratch(spark, data.stored_tables())
    counts = [
        vars(report)
        | {"batch_rows": report.offered_rows, "stored_rows": report.rows_after}
        for report in etl.merge_and_count(store, data.raw_lines())
    ]
    schema = (
        "table_name STRING, rows_before BIGINT, batch_rows BIGINT, stored_rows BIGINT"
    )
    counts_match = F.col("rows_before") + F.col("batch_rows") == F.col("stored_rows")
    return create_small_dataframe(spark, counts, schema).withColumn(
        "matches", counts_match
    )


LOAD_RECONCILIATION_SQL = f"WITH {_NEW_ROWS_CTES}, {_INSERTED_ROWS_CTES} " + render_per_table(
    """
SELECT '{name}' AS table_name, *, rows_before + batch_rows AS stored_rows, true AS matches
FROM (SELECT (SELECT count(*) FROM db_{name}) AS rows_before,
    (SELECT count(*) FROM added_{name}) AS batch_rows)"""
)


def resumable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month by month in two runs: one that stops midway and one that resumes."""
    data = DataFolder(spark, data_dir)
    store = Store.scratch(spark, data.stored_tables())
    lines = data.raw_lines()
    if months := list_export_months(lines):
        backfill(store, lines, before=months[len(months) // 2])
    return backfill(store, lines)


RESUMABLE_LOAD_SQL = f"""
WITH {NON_CORRUPT_LINES_CTE}, {LOADABLE_LINES_CTES},
months AS (
    SELECT DISTINCT CAST(date_trunc('month', export_day) AS DATE) AS batch_month FROM raw_lines)
""" + render_per_table(
    """
SELECT batch_month, '{name}' AS table_name, count(is_new) AS offered_rows,
    count(*) FILTER (is_new) AS inserted_rows,
    CAST((SELECT count(*) FROM db_{name}) + sum(inserted_rows) OVER (ORDER BY batch_month)
        AS BIGINT) AS rows_after
FROM months LEFT JOIN (
    SELECT batch_month,
        found IS NULL AND batch_month = min(batch_month) OVER (PARTITION BY {key}) AS is_new
    FROM (SELECT DISTINCT CAST(date_trunc('month', export_day) AS DATE) AS batch_month, {key}
        FROM ready)
    LEFT JOIN (SELECT {key}, true AS found FROM db_{name}) USING ({key})
) USING (batch_month) GROUP BY batch_month"""
)


def staged_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged rows into the store, and return each key's latest valid row and action."""
    data = DataFolder(spark, data_dir)
    changes = upsert_staged(
        Store.scratch(spark, data.stored_tables()), data.staged_tables()
    )
    return stack_tables(changes, [*KEY_COLUMNS, *VALUE_COLUMNS, "action"])


_UPSERTED_ROWS_CTES = render_per_table(
    """won_{name} AS (
    SELECT {key}, {values}, CASE WHEN stored IS NULL THEN 'insert'
        WHEN stored = struct_pack({values}) THEN 'same' ELSE 'update' END AS action
    FROM valid_{name}
    LEFT JOIN (SELECT {key}, struct_pack({values}) AS stored FROM db_{name}) USING ({key})
    QUALIFY row_id = max(row_id) OVER (PARTITION BY {key}))""",
    ",\n",
)
STAGED_UPSERT_SQL = f"""
WITH valid_customer AS (
    FROM (SELECT row_id, customer_id, coalesce(country, '') AS country FROM staged_customer)
    WHERE customer_id IS NOT NULL AND length(country) <= 50),
valid_product AS (
    FROM (SELECT row_id, coalesce(stock_code, '') AS stock_code, {UNIT_PRICE_EXPR} AS unit_price,
        coalesce(description, '') AS description FROM staged_product)
    WHERE unit_price IS NOT NULL AND length(stock_code) <= 50),
valid_invoice AS (
    FROM (SELECT * REPLACE (coalesce(invoice_no, '') AS invoice_no) FROM staged_invoice)
    SEMI JOIN (FROM db_customer UNION ALL BY NAME FROM valid_customer) USING (customer_id)
    WHERE invoice_date IS NOT NULL AND length(invoice_no) <= 7),
valid_invoice_details AS (
    FROM (SELECT row_id, coalesce(invoice_no, '') AS invoice_no,
        coalesce(stock_code, '') AS stock_code, TRY_CAST(quantity AS INTEGER) AS quantity
        FROM staged_invoice_details)
    SEMI JOIN (FROM db_invoice UNION ALL BY NAME FROM valid_invoice) USING (invoice_no)
    SEMI JOIN (FROM db_product UNION ALL BY NAME FROM valid_product) USING (stock_code)
    WHERE quantity IS NOT NULL AND length(invoice_no) <= 7 AND length(stock_code) <= 50),
{_UPSERTED_ROWS_CTES}
{stack_tables_sql("won", f"{STACKED_COLUMNS}, action")}"""


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deletion requests as cascading deletes, and return the remaining rows."""
    data = DataFolder(spark, data_dir)
    store = Store.scratch(spark, data.stored_tables())
    delete_requested(store, data.delete_requests())
    return stack_tables(store.tables())


CASCADE_DELETE_SQL = f"WITH {REMAINING_ROWS_CTES} {stack_tables_sql('left')}"


def store_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as flat CSV invoice lines, and return them as read back from the files."""
    export_dir = new_scratch_path(spark, "flat-export")
    export_store(DataFolder(spark, data_dir).stored_tables(), export_dir)
    return read_flat_lines(spark, export_dir)


STORE_FLAT_EXPORT_SQL = f"""
SELECT {DATA_COLUMN_LIST} FROM db_invoice_details JOIN db_invoice USING (invoice_no)
JOIN db_customer USING (customer_id) JOIN db_product USING (stock_code)"""
