"""Check how many rows the jobs shuffle and materialize when no table can be broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    ownership,
    physical_plan,
    raw_lines,
    shuffled_rows,
    stored_frames,
)
from tests.test_products import build_ownership_and_model, random_baskets
from tillhouse.functions.scores import cosine
from tillhouse.learning import cold_items, factors
from tillhouse.operators import graph, neighbors, requests, sets


@pytest.fixture(autouse=True)
def plans_of_large_tables(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )


def test_update_neighbors_does_not_shuffle_pairs(spark):
    owned, model = build_ownership_and_model(spark, random_baskets(30, 100, 500), 2)
    updated = neighbors.update_neighbors(
        model, owned, owned.filter("customer_id < 10"), 2
    )
    assert shuffled_rows(updated) < 30_000


def test_profiles_are_not_shuffled_with_each_pair(spark, monkeypatch):
    monkeypatch.setattr(cold_items, "fit_logistic", lambda *args, **kwargs: None)
    description = F.format_string("a%d b%d", F.col("id") % 19, F.col("id") % 23).alias(
        "description"
    )
    code = F.col("id").cast("STRING").alias("stock_code")
    price = F.lit(2.0).alias("unit_price")
    product = spark.range(400).select(code, description, price)
    profiles = cold_items.product_profiles(product, product)
    with stored_frames() as materialized:
        cold_items.train(
            profiles, product.withColumn("neighbor_code", F.reverse("stock_code")), 5
        )
    assert shuffled_rows(materialized[-1]) < 2.5 * materialized[-1].count()


def test_multi_hop_shuffles_only_recommendations_after_aggregation(spark):
    owned, model = build_ownership_and_model(spark, random_baskets(300, 3, 40), 5)
    with stored_frames() as materialized:
        recommendations = graph.recommend_multi_hop(
            owned, model, hops=2, decay=0.5, top_n=5
        )
    assert (
        shuffled_rows(recommendations)
        < owned.join(materialized[-1], "stock_code").count() + 5000
    )


def test_nearest_sets_does_not_materialize_candidate_pairs(spark):
    sets_df = ownership(spark, random_baskets(300, 6, 100)).toDF("id", "element")
    with stored_frames() as materialized:
        sets.nearest_sets(sets_df, 2, quality=0.5)
    assert max(df.count() for df in materialized) < 2 * 1800


def test_prefix_filter_prunes_large_sets_sharing_one_element(spark):
    sets_df = ownership(spark, random_baskets(500, 20, 1000)).toDF("id", "element")
    assert (
        sets._prefix_filter_candidates(
            sets_df.withColumn("size", F.lit(20)), cosine, 0.5
        ).count()
        < 100
    )


def test_finds_similar_sets_sharing_only_frequent_elements(spark, monkeypatch):
    monkeypatch.setattr(sets, "TILE_SIZE", 8)
    rare_baskets = random_baskets(40, 5, 30)
    baskets = {
        n: {*items[: n % 6], *"AB"[: n % 3]} for n, items in rare_baskets.items()
    }
    actual = sets.find_similar_sets(
        ownership(spark, baskets).toDF("id", "element"), cosine, 0.5
    )
    assert sorted((row.id, row.other) for row in actual.collect()) == [
        (a, b)
        for a, items_a in baskets.items()
        for b, items_b in baskets.items()
        if a < b and 4 * len(items_a & items_b) ** 2 >= len(items_a) * len(items_b) > 0
    ]


def test_weighted_neighbors_do_not_shuffle_pairs(spark):
    purchases = ownership(spark, random_baskets(30, 100, 500))
    purchases = purchases.withColumn(
        "quantity", F.pmod(F.hash(*purchases.columns), F.lit(9)) + 1
    )
    assert (
        shuffled_rows(neighbors.compute_quantity_weighted_neighbors(purchases, 2))
        < 30_000
    )


def test_requests_shuffle_each_candidate_once(spark):
    owned, model = build_ownership_and_model(spark, random_baskets(100, 10, 200), 20)
    requests_df = (
        spark.range(100)
        .select("id", "id", F.lit(20))
        .toDF("request_id", *requests.REQUEST_PARAM_COLUMNS)
    )
    recommendations = requests.offers_for_requests(
        requests_df, owned, lambda items, depth: model
    )
    assert shuffled_rows(recommendations) < 1.7 * 20 * 1000


def test_factors_are_shuffled_once_per_purchase(spark):
    owned = ownership(spark, random_baskets(100, 10, 5000))
    fixed_factors = spark.range(100).select("id", F.array(F.col("id") / 4, F.lit(1.0)))
    with stored_frames() as materialized:
        factors.solve_least_squares(
            owned, fixed_factors.toDF("customer_id", "factors"), "stock_code"
        )
    assert physical_plan(materialized[-1]).count("partial_collect_list") == 1


def test_rare_item_pairs_are_partitioned_by_low_item(spark):
    plan = physical_plan(
        neighbors.compute_item_similarity(ownership(spark, {1: "AB", 2: "ABC"}))
    )
    assert re.search(r"hashpartitioning\(low_item#\d+, \d+\)", plan)
