"""Check the physical plan properties that the jobs rely on to scale."""

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan
from tillhouse.operators.grouping import skew_join, top_per_key
from tillhouse.plans.cleaning import customer_table
from tillhouse.plans.profiling import corrupt_count


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 90_000, numPartitions=8).withColumn("key", key)


def test_skew_join_splits_hot_key_when_joined_to_its_aggregate(hot_rows, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    joined = skew_join(hot_rows, hot_rows.groupBy("key").count(), ["key"])
    regrouped = joined.groupBy("key").agg(F.max(F.col("id") + F.col("count")))
    regrouped.collect()
    assert "skew=true" in physical_plan(regrouped)


def test_top_per_key_applies_limit_before_shuffle(hot_rows):
    assert "row_number(), 5, Partial" in physical_plan(
        top_per_key(hot_rows, ["key"], ["id"], 5)
    )


def test_customer_deduplication_uses_partial_aggregation(spark, sample_dir):
    plan = physical_plan(customer_table(spark, sample_dir))
    assert (
        "partial_min_by" in plan
        and "Window" not in plan
        and plan.count("Exchange") == 1
    )


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(corrupt_count(spark, sample_dir))
    assert "ReadSchema: struct<description:string,unit_price:double>" in plan
