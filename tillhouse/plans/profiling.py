"""Exact profiling of the raw lines: nulls, duplicates, conflicting values and data lost on load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.rules import is_corrupt
from tillhouse.operators import profiling
from tillhouse.operators.cleaning import group_duplicates
from tillhouse.plans.sql_parts import (
    UNIT_PRICE_EXPR,
    DATA_COLUMN_LIST,
    DISTINCT_LINES_CTES,
    IS_CORRUPT,
    NON_CORRUPT_LINES_CTE,
    QUANTITY_EXPR,
)
from tillhouse.schema import DATA_COLUMNS, TABLES
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.warehouse import Warehouse


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per data column, before any cleaning."""
    return profiling.null_profile(DataFolder(spark, data_dir).raw_lines())


NULL_PROFILE_SQL = """
WITH lines AS (SELECT * REPLACE (nullif(unit_price, 'NaN') AS unit_price) FROM raw_lines)
""" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
        count(*) AS total_rows FROM lines""" for name in DATA_COLUMNS
)


def cleaning_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the corrupt, duplicate and remaining line counts for the cleaning steps."""
    return profiling.compute_cleaning_counts(
        group_duplicates(DataFolder(spark, data_dir).raw_lines())
    )


CLEANING_COUNTS_SQL = f"""
WITH {DISTINCT_LINES_CTES}
SELECT raw_rows, raw_rows - rows_after_corrupt AS corrupt_rows, rows_after_corrupt,
    rows_after_corrupt - clean_rows AS duplicate_rows, clean_rows
FROM (SELECT (SELECT count(*) FROM raw_lines) AS raw_rows,
    (SELECT count(*) FROM kept) AS rows_after_corrupt,
    (SELECT count(*) FROM distinct_lines) AS clean_rows)"""


def corrupt_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupt lines by scanning two columns, without shuffling the lines."""
    lines = DataFolder(spark, data_dir).raw_lines()
    return lines.agg(F.count_if(is_corrupt()).alias("corrupt_rows"))


CORRUPT_COUNT_SQL = f"SELECT count(*) AS corrupt_rows FROM raw_lines WHERE {IS_CORRUPT}"


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-corrupt lines that deduplication removes."""
    return cleaning_counts(spark, data_dir).select("duplicate_rows")


DUPLICATE_COUNT_SQL = f"SELECT duplicate_rows FROM ({CLEANING_COUNTS_SQL})"


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and data column counts for the raw lines and after each cleaning step."""
    row_counts = cleaning_counts(spark, data_dir).select(
        F.col("raw_rows").alias("raw"),
        F.col("rows_after_corrupt").alias("without_corrupt"),
        F.col("clean_rows").alias("without_copies"),
    )
    stages = row_counts.unpivot([], row_counts.columns, "stage", "n_rows")
    return stages.withColumn("n_columns", F.lit(len(DATA_COLUMNS)))


STAGE_COUNTS_SQL = f"""
WITH {DISTINCT_LINES_CTES}
SELECT 'raw' AS stage, count(*) AS n_rows, 8 AS n_columns FROM raw_lines
UNION ALL SELECT 'without_corrupt', count(*), 8 FROM kept
UNION ALL SELECT 'without_copies', count(*), 8 FROM distinct_lines"""


def duplicate_line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group of duplicate lines with its duplicate count and first and last export day."""
    return profiling.find_duplicate_lines(DataFolder(spark, data_dir).raw_lines())


DUPLICATE_LINE_GROUPS_SQL = f"""
WITH {NON_CORRUPT_LINES_CTE}
SELECT min(src_order) AS kept_src_order, count(*) - 1 AS surplus_copies,
    min(export_day) AS first_export_day, max(export_day) AS last_export_day
FROM kept GROUP BY {DATA_COLUMN_LIST} HAVING count(*) > 1"""


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting attribute values, where keeping the first line discards the rest."""
    return profiling.attribute_conflicts(DataFolder(spark, data_dir).raw_lines())


_CONFLICTS = "\nUNION ALL BY NAME\n".join(
    f"""SELECT '{table.name}' AS table_name, {key}, '{column}' AS column_name,
        count(DISTINCT [{column}]) AS n_values, count(*) AS n_lines,
        count(*) FILTER ({column} IS DISTINCT FROM first_seen) AS overruled_lines
    FROM (SELECT *, first({column}) OVER (PARTITION BY {key} ORDER BY src_order) AS first_seen
        FROM kept WHERE {" AND ".join(f"{key_column} IS NOT NULL" for key_column in table.key)})
    GROUP BY {key}"""
    for table in TABLES
    for key in [", ".join(table.key)]
    for column in table.values
)
ATTRIBUTE_CONFLICTS_SQL = f"""
WITH {NON_CORRUPT_LINES_CTE}
SELECT table_name, customer_id, invoice_no, stock_code, column_name, n_values, n_lines,
    overruled_lines
FROM ({_CONFLICTS}) WHERE n_values > 1"""


def normalisation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's units and value before and after normalisation into the four tables."""
    return profiling.normalisation_loss(DataFolder(spark, data_dir).raw_lines())


NORMALISATION_LOSS_SQL = f"""
WITH {DISTINCT_LINES_CTES},
usable AS (
    SELECT src_order, invoice_no, stock_code, {QUANTITY_EXPR} AS units, {UNIT_PRICE_EXPR} AS price
    FROM distinct_lines
    WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND units + price IS NOT NULL),
marked AS (
    SELECT *, src_order = min(src_order) OVER (PARTITION BY invoice_no, stock_code) AS is_first
    FROM usable)
SELECT stock_code, CAST(sum(units) AS BIGINT) AS line_units,
    CAST(sum(units) FILTER (is_first) AS BIGINT) AS stored_units,
    sum(units * CAST(price AS DECIMAL(28,2))) AS line_value,
    stored_units * CAST(arg_min(price, src_order) AS DECIMAL(38,2)) AS stored_value
FROM marked GROUP BY stock_code"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each product's price history (SCD Type 2), as the product table keeps only one price."""
    history = profiling.build_price_history(DataFolder(spark, data_dir).raw_lines())
    return Warehouse.scratch(spark).replace("product_price_history", history)


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH daily AS (
    SELECT stock_code, export_day, arg_min({UNIT_PRICE_EXPR}, src_order) AS price
    FROM raw_lines WHERE stock_code IS NOT NULL AND {UNIT_PRICE_EXPR} > 0 GROUP BY ALL),
changes AS (
    FROM daily
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY stock_code ORDER BY export_day))
SELECT stock_code, CAST(row_number() OVER by_day AS INTEGER) AS version, price AS unit_price,
    export_day AS valid_from, lead(export_day) OVER by_day AS valid_to
FROM changes WINDOW by_day AS (PARTITION BY stock_code ORDER BY export_day)"""


def returned_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fully returned customer-item pairs, which count as purchases once quantity signs are dropped."""
    return profiling.returned_purchases(DataFolder(spark, data_dir).raw_lines())


RETURNED_PURCHASES_SQL = f"""
WITH {DISTINCT_LINES_CTES}
SELECT customer_id, stock_code, CAST(sum(greatest(quantity, 0)) AS BIGINT) AS bought_units,
    CAST(sum(greatest(-quantity, 0)) AS BIGINT) AS returned_units
FROM distinct_lines WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL
GROUP BY ALL HAVING returned_units > 0 AND returned_units >= bought_units"""
