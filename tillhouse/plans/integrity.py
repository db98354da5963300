"""Read-only validation of staged loads and raw exports against the store."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.etl import loadable_tables
from tillhouse.operators import integrity
from tillhouse.plans.sql_parts import (
    UNIT_PRICE_EXPR,
    NON_CORRUPT_LINES_CTE,
    LOADABLE_LINES_CTES,
    first_row_ctes,
    render_per_table,
    stack_tables_sql,
)
from tillhouse.schema import TABLES, TEXT_COLUMNS
from tillhouse.sources.data_folder import DataFolder


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that are too long or out of range for their column type."""
    return integrity.type_violations(DataFolder(spark, data_dir).staged_tables())


TYPE_VIOLATIONS_SQL = f"""
WITH rules AS (
    SELECT table_name, row_id, load_day,
        CASE WHEN length(invoice_no) > 7 THEN 'too_long' END AS invoice_no,
        CASE WHEN length(stock_code) > 50 THEN 'too_long' END AS stock_code,
        CASE WHEN length(country) > 50 THEN 'too_long' END AS country,
        CASE WHEN quantity NOT BETWEEN -2147483648 AND 2147483647
            THEN 'out_of_range' END AS quantity,
        CASE WHEN unit_price IS NOT NULL AND {UNIT_PRICE_EXPR} IS NULL THEN 'out_of_range' END AS unit_price
    FROM ({stack_tables_sql("staged", "*")}))
SELECT table_name, row_id, column_name, load_day, rule
FROM (UNPIVOT rules ON invoice_no, stock_code, country, quantity, unit_price
    INTO NAME column_name VALUE rule)"""


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null values in staged rows and flag those that block their load."""
    return integrity.null_violations(DataFolder(spark, data_dir).staged_tables())


NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table.name}' AS table_name, row_id, '{column}' AS column_name, load_day,
        {column not in TEXT_COLUMNS} AS blocks_load
    FROM staged_{table.name} WHERE {column} IS NULL"""
    for table in TABLES
    for column in table.columns
)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that are duplicated within a staged load or already exist in the store."""
    data = DataFolder(spark, data_dir)
    return integrity.primary_key_violations(data.staged_tables(), data.stored_tables())


_KEY_COUNTS = render_per_table("""
SELECT load_day, '{name}' AS table_name, {key}, count(*) AS n_rows,
    bool_or(found IS NOT NULL) AS is_stored
FROM (FROM (SELECT load_day, {key} FROM staged_{name}) WHERE COLUMNS(*) IS NOT NULL)
LEFT JOIN (SELECT {key}, true AS found FROM db_{name}) USING ({key}) GROUP BY ALL""")
PRIMARY_KEY_VIOLATIONS_SQL = f"""
SELECT load_day, table_name, customer_id, invoice_no, stock_code, n_rows, is_stored
FROM ({_KEY_COUNTS}) WHERE n_rows > 1 OR is_stored"""


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged foreign keys that reference a missing customer, invoice or product."""
    data = DataFolder(spark, data_dir)
    return integrity.foreign_key_violations(data.staged_tables(), data.stored_tables())


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT load_day, '{table.name}' AS table_name, '{column}' AS column_name,
        CAST({column} AS VARCHAR) AS missing_key, count(*) AS n_rows
    FROM staged_{table.name} ANTI JOIN db_{parent.name} USING ({column})
    ANTI JOIN staged_{parent.name} USING (load_day, {column})
    WHERE {column} IS NOT NULL GROUP BY ALL"""
    for table in TABLES
    for parent in table.parents
    for column in parent.key
)


def export_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff exports against the store: count new, unchanged, changed and store-only keys per table."""
    data = DataFolder(spark, data_dir)
    return integrity.compare(loadable_tables(data.raw_lines()), data.stored_tables())


_DIFFERENCES = render_per_table(
    """
SELECT '{name}' AS table_name,
    (SELECT count(*) FROM new_{name} ANTI JOIN db_{name} USING ({key})) AS new_rows,
    (SELECT count(*) FROM (FROM new_{name} INTERSECT FROM db_{name})) AS same_rows,
    (SELECT count(*) FROM (FROM new_{name} EXCEPT FROM db_{name})
        SEMI JOIN db_{name} USING ({key})) AS changed_rows,
    (SELECT count(*) FROM db_{name} ANTI JOIN new_{name} USING ({key})) AS store_only_rows"""
)
EXPORT_STORE_DIFF_SQL = f"WITH {NON_CORRUPT_LINES_CTE}, {LOADABLE_LINES_CTES}, {first_row_ctes('ready')} {_DIFFERENCES}"
