"""Approximate profiling of the raw lines, for sizing a load and detecting outliers and skew."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sketches
from tillhouse.schema import KEY_COLUMNS
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.warehouse import Warehouse, new_load_id

BUYER_SKETCHES = "buyer_sketches"


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return sketches.estimate_distinct_counts(DataFolder(spark, data_dir).raw_lines())


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 1st and 99th percentiles of quantity and price per country."""
    return sketches.estimate_quantiles(
        DataFolder(spark, data_dir).raw_lines(), (1, 25, 50, 75, 99)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, invoices, products and countries that occur in at least 0.5% of lines."""
    lines = DataFolder(spark, data_dir).raw_lines()
    return sketches.find_heavy_hitters(lines, [*KEY_COLUMNS, "country"], share=0.005)


def approx_item_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's buyers per quarter and overall from stored, appendable sketches."""
    warehouse = Warehouse.scratch(spark)
    lines = DataFolder(spark, data_dir).raw_lines()
    warehouse.append({BUYER_SKETCHES: sketches.buyer_sketches(lines)}, new_load_id())
    return sketches.estimate_buyers(warehouse.read(BUYER_SKETCHES))
