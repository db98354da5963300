from pyspark.sql import functions as F

from tests.support import create_df, rows
from tillhouse.operators import grouping


def test_first_and_last_per_key_use_one_row_including_nulls(spark):
    records = [
        (None, 2, "late", 1),
        (None, 1, None, 7),
        ("", 9, "x", None),
        ("", 10, "y", 3),
    ]
    df = create_df(
        spark, "key STRING, place INT, a STRING, b INT", records
    ).repartition(4)
    first = grouping.first_per_key(df, ["key"], ["a", "b"], "place")
    last = grouping.last_per_key(df, ["key"], ["a", "b"], "place")
    assert set(rows(first)) == {(None, None, 7), ("", "x", None)}
    assert set(rows(last)) == {(None, "late", 1), ("", "y", 3)}


def test_top_per_key_ranks_correctly_with_large_limit(spark):
    numbers = spark.range(5000).withColumn("key", F.col("id") >= 4000)
    ranked = grouping.top_per_key(numbers, ["key"], [F.desc("id")], 1200)
    expected = {(4000 - n, False, n) for n in range(1, 1201)}
    assert set(rows(ranked)) == expected | {(5000 - n, True, n) for n in range(1, 1001)}


def test_positions_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbers = spark.range(1000).withColumn("key", F.col("id") >= 900).repartition(5)
    overall = grouping.with_position(numbers, [F.desc("id")], "place")
    assert all(row.place == 1000 - row.id for row in overall.collect())
    per_key = grouping.with_position_per_key(numbers, ["key"], ["id"], "place")
    assert sorted(rows(per_key, "id", "place")) == [
        (n, n % 900 + 1) for n in range(1000)
    ]


def test_explode_range_is_complete_across_chunks(spark):
    upper_bounds = create_df(
        spark, "last BIGINT", [(0,), (1,), (2 * grouping.RANGE_CHUNK_SIZE + 1,)]
    )
    numbers = grouping.explode_range(upper_bounds, "last", "n").groupBy("last")
    counts = numbers.agg(F.count("n"), F.count_distinct("n"), F.max("n"))
    assert rows(counts) == [(1, 1, 1, 1), (2 * grouping.RANGE_CHUNK_SIZE + 1,) * 4]


def test_grid_join_matches_inner_join(spark):
    left = spark.range(200).select(
        F.least(F.col("id") % 9, F.lit(3)).alias("key"), "id"
    )
    right = spark.range(2, 60).select(
        F.floor(F.log2("id")).alias("key"), F.col("id").alias("tag")
    )
    joined = grouping.grid_join(left, right, ["key"], tile_size=3)
    assert rows(joined, "key", "id", "tag") == rows(left.join(right, "key"))
