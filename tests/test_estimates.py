"""Check that each estimate is within its tolerance of the exact value."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import connect, rows
from tillhouse.operators import sketches
from tillhouse.plans import estimates
from tillhouse.plans.sql_parts import NON_CORRUPT_LINES_CTE
from tillhouse.schema import DATA_COLUMNS, KEY_COLUMNS
from tillhouse.sources.data_folder import DataFolder


@pytest.fixture
def exact(data_dir):
    with connect(data_dir) as connection:
        yield lambda query: connection.sql(query).fetchall()


def test_approx_distinct_counts(spark, data_dir, exact):
    profile = estimates.approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(DATA_COLUMNS)
    for name, non_null, estimate in profile:
        [(n_values, n_distinct)] = exact(
            f"SELECT count({name}), count(DISTINCT {name}) FROM raw_lines"
        )
        assert non_null == n_values and abs(estimate - n_distinct) <= max(
            2, 0.05 * n_distinct
        )


def test_approx_quantiles(spark, data_dir, exact):
    values = {
        (country, name): sorted_values
        for name in ("quantity", "unit_price")
        for country, sorted_values in exact(
            f"SELECT country, list({name} ORDER BY {name}) FROM raw_lines"
            f" WHERE isfinite({name}) GROUP BY country"
        )
    }
    actual = estimates.approx_value_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * len(values)
    for country, name, percent, n_values, value in actual:
        sorted_values = values[country, name]
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        tolerance = 0.005 * n_values + 1
        assert n_values == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= percent / 100 * n_values <= max_rank + tolerance


def test_approx_heavy_hitters(spark, data_dir, exact):
    [(n_lines,)] = exact("SELECT count(*) FROM raw_lines")
    counts = {
        (name, value): count
        for name in (*KEY_COLUMNS, "country")
        for value, count in exact(
            f"SELECT CAST({name} AS VARCHAR), count({name}) FROM raw_lines GROUP BY ALL"
        )
    }
    actual = {
        row[:2]: row[2] for row in rows(estimates.approx_heavy_keys(spark, data_dir))
    }
    assert {key for key, count in counts.items() if count >= 0.005 * n_lines} <= set(
        actual
    )
    for key, estimate in actual.items():
        assert (
            counts[key] >= 0.0025 * n_lines
            and abs(estimate - counts[key]) <= 0.001 * n_lines
        )


def test_heavy_hitters_with_far_more_keys_than_counters(spark):
    position = F.col("id") % 1000
    key = F.when(position < 5, -1).when(position < 7, -2).otherwise(F.col("id"))
    lines = spark.range(400_000).select(key.alias("key"))
    [(_, value, estimate)] = sketches.find_heavy_hitters(
        lines, ["key"], 0.005
    ).collect()
    assert value == "-1" and abs(estimate - 2000) <= 400


def test_approx_buyers_per_item(spark, data_dir, exact):
    counts = exact(
        f"""WITH {NON_CORRUPT_LINES_CTE}
        SELECT stock_code, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([year(export_day) || '-Q' || quarter(export_day), 'all']) AS period
            FROM kept WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL) GROUP BY ALL"""
    )
    actual = {
        row[:3]: row[3] for row in rows(estimates.approx_item_buyers(spark, data_dir))
    }
    assert len(actual) == len(counts)
    assert all(abs(actual[row[:3]] - row[3]) <= max(1, 0.05 * row[3]) for row in counts)


def test_merged_sketches_match_single_pass(spark, awkward_dir):
    lines = DataFolder(spark, awkward_dir).raw_lines()
    is_early = F.col("src_order") < 5000
    partials = [
        sketches.buyer_sketches(lines.filter(condition))
        for condition in (is_early, ~is_early)
    ]
    expected = sketches.estimate_buyers(sketches.buyer_sketches(lines))
    assert rows(sketches.estimate_buyers(partials[0].union(partials[1]))) == rows(
        expected
    )
