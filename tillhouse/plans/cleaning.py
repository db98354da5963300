"""Queries for each raw-line cleaning step, the full pipeline and the four derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import to_cents
from tillhouse.jobs.etl import QUARANTINED_LINES, triage
from tillhouse.operators import cleaning
from tillhouse.operators.normalise import derive_table
from tillhouse.plans.sql_parts import (
    UNIT_PRICE_EXPR,
    DISTINCT_LINES_CTES,
    INVOICE_TIMESTAMP_EXPR,
    NON_CORRUPT_LINES_CTE,
    QUANTITY_EXPR,
    first_row_ctes,
)
from tillhouse.schema import CUSTOMER, DETAILS, INVOICE, ORDER, PRODUCT
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.warehouse import Warehouse


def drop_corrupt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines that have both a missing description and a price of 0."""
    return cleaning.drop_corrupt(DataFolder(spark, data_dir).raw_lines())


DROP_CORRUPT_SQL = f"WITH {NON_CORRUPT_LINES_CTE} FROM kept"


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate non-corrupt lines, keeping the first occurrence with its values as exported."""
    return cleaning.drop_copies(drop_corrupt(spark, data_dir))


DEDUP_ROWS_SQL = f"WITH {DISTINCT_LINES_CTES} FROM distinct_lines"


def cast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates of the raw lines as timestamps, flagging those that cannot be parsed."""
    return cleaning.parse_dates(DataFolder(spark, data_dir).raw_lines())


_DATE_UNREADABLE = f"invoice_date IS NOT NULL AND ({INVOICE_TIMESTAMP_EXPR}) IS NULL AS date_unreadable"
CAST_TYPES_SQL = f"""
SELECT * REPLACE ({INVOICE_TIMESTAMP_EXPR} AS invoice_date), {_DATE_UNREADABLE} FROM raw_lines"""


def abs_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace raw quantities with their absolute values, so returns become positive."""
    return cleaning.drop_signs(DataFolder(spark, data_dir).raw_lines())


ABS_QUANTITY_SQL = "SELECT * REPLACE (abs(quantity) AS quantity) FROM raw_lines"


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop corrupt and duplicate raw lines, parse dates and take absolute quantities."""
    return cleaning.clean(DataFolder(spark, data_dir).raw_lines())


CLEAN_LINES_SQL = f"""
WITH {DISTINCT_LINES_CTES}
SELECT * REPLACE (abs(quantity) AS quantity, {INVOICE_TIMESTAMP_EXPR} AS invoice_date), {_DATE_UNREADABLE}
FROM distinct_lines"""


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return one row per validation error."""
    warehouse = Warehouse.scratch(spark)
    triage(warehouse, DataFolder(spark, data_dir).raw_lines())
    return warehouse.read(QUARANTINED_LINES).select(ORDER, F.inline("faults"))


QUARANTINE_LINES_SQL = f"""
WITH {DISTINCT_LINES_CTES},
reasons AS (
    SELECT src_order,
        CASE WHEN length(invoice_no) > 7 THEN 'too_long' END AS invoice_no,
        CASE WHEN length(stock_code) > 50 THEN 'too_long' END AS stock_code,
        CASE WHEN length(country) > 50 THEN 'too_long' END AS country,
        CASE WHEN customer_id IS NULL THEN 'null' END AS customer_id,
        CASE WHEN quantity IS NULL THEN 'null'
            WHEN {QUANTITY_EXPR} IS NULL THEN 'out_of_range' END AS quantity,
        CASE WHEN unit_price IS NULL THEN 'null'
            WHEN {UNIT_PRICE_EXPR} IS NULL THEN 'out_of_range' END AS unit_price,
        CASE WHEN invoice_date IS NULL THEN 'null'
            WHEN ({INVOICE_TIMESTAMP_EXPR}) IS NULL THEN 'unreadable' END AS invoice_date
    FROM distinct_lines)
FROM (UNPIVOT reasons ON COLUMNS(* EXCLUDE src_order) INTO NAME column_name VALUE reason)"""


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one row per customer from the raw lines, keeping the first country seen."""
    return derive_table(drop_corrupt(spark, data_dir), CUSTOMER)


CUSTOMER_TABLE_SQL = (
    f"WITH {NON_CORRUPT_LINES_CTE}, {first_row_ctes('kept')} FROM new_customer"
)


def invoice_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one row per invoice, with the customer and date of its first raw line."""
    invoices = derive_table(drop_corrupt(spark, data_dir), INVOICE)
    return cleaning.parse_dates(invoices).select(*INVOICE.columns)


INVOICE_TABLE_SQL = f"""
WITH {NON_CORRUPT_LINES_CTE}, {first_row_ctes("kept")}
SELECT * REPLACE ({INVOICE_TIMESTAMP_EXPR} AS invoice_date) FROM new_invoice"""


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one row per product, with the rounded price and description of its first raw line."""
    products = derive_table(drop_corrupt(spark, data_dir), PRODUCT)
    return products.withColumn("unit_price", to_cents(F.col("unit_price")))


PRODUCT_TABLE_SQL = f"""
WITH {NON_CORRUPT_LINES_CTE}, {first_row_ctes("kept")} SELECT * REPLACE ({UNIT_PRICE_EXPR} AS unit_price) FROM new_product"""


def invoice_details_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one row per invoice and product, keeping the first quantity seen, not the sum."""
    return cleaning.drop_signs(derive_table(drop_corrupt(spark, data_dir), DETAILS))


INVOICE_DETAILS_TABLE_SQL = f"""
WITH {NON_CORRUPT_LINES_CTE}, {first_row_ctes("kept")}
SELECT * REPLACE (abs(quantity) AS quantity) FROM new_invoice_details"""
