"""Single-pass approximate aggregations over raw lines, using fixed-size mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_finite
from tillhouse.operators.cleaning import drop_corrupt
from tillhouse.schema import DATA_COLUMNS

HLL_PRECISION = 14
"""2 ** 14 registers: at most 16 kB per sketch, with a standard error below 1%."""

QUANTILE_ACCURACY = 2_000
"""The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY."""

MAX_TRACKED_KEYS = 10_000
"""Counters per column for heavy-hitter detection; the count error is under 0.03% of all lines."""


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each data column."""
    column_stats = []
    for name in DATA_COLUMNS:
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, HLL_PRECISION))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("non_null_rows"),
                estimate.alias("approx_distinct"),
            )
        )
    return lines.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def estimate_quantiles(lines: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of signed quantity and unit price for each country."""
    values = lines.unpivot(
        "country", ["quantity", "unit_price"], "column_name", "value"
    )
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        values.filter(is_finite(F.col("value")))
        .groupBy("country", "column_name")
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .select("*", F.posexplode("quantiles").alias("index", "approx_value"))
        .withColumn("percent", F.lit(list(percentiles))[F.col("index")])
        .select("country", "column_name", "percent", "n_values", "approx_value")
    )


def find_heavy_hitters(
    lines: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find the values of ``columns`` that occur in at least a fraction ``share`` of all lines.

    Values below half that frequency are never returned. The threshold lies midway between the two
    bounds, with a margin on each side larger than the maximum count error.
    """
    threshold = 0.75 * share
    top_k = int(2 / share) + 1
    max_tracked = max(MAX_TRACKED_KEYS, 16 * top_k)
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k",
                F.col(name).cast("STRING"),
                F.lit(top_k),
                F.lit(max_tracked),
            ).alias("leaders"),
        )
        for name in columns
    ]
    return (
        lines.agg(F.count("*").alias("n_lines"), F.array(*summaries).alias("summaries"))
        .select("n_lines", F.inline("summaries"))
        .select(
            "n_lines",
            "column_name",
            F.inline("leaders").alias("key_value", "approx_lines"),
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_lines") >= threshold * F.col("n_lines"))
        )
        .drop("n_lines")
    )


def buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build a line count and an HLL sketch of distinct buyers per product and export quarter."""
    quarter = F.concat(F.year("export_day"), F.lit("-Q"), F.quarter("export_day"))
    return (
        drop_corrupt(lines)
        .dropna(subset=["customer_id", "stock_code"])
        .groupBy("stock_code", quarter.alias("period"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("customer_id", HLL_PRECISION).alias("buyers"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Merge ``buyer_sketches`` across exports into quarterly and overall (``all``) estimates."""
    return (
        sketches.withColumn("period", F.explode(F.array("period", F.lit("all"))))
        .groupBy("stock_code", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )
