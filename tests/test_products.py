"""Pair counts and scores are aggregated within partitions; only the top results are shuffled."""

import random

from tests.support import (
    assert_same_rows,
    brute_force_neighbors,
    ownership,
    raw_lines,
    shuffled_rows,
)
from tillhouse.operators import products, recommend
from tillhouse.operators.neighbors import item_neighbors
from tillhouse.session import materialize


def random_baskets(n_baskets: int, size: int, n_items: int) -> dict[int, list[str]]:
    rng = random.Random(0)
    return {
        n: [f"i{item}" for item in rng.sample(range(n_items), size)]
        for n in range(n_baskets)
    }


def test_item_neighbors_does_not_shuffle_pairs(spark):
    """The 4,000 purchases generate 198,000 item pairs."""
    baskets = random_baskets(40, 100, 900)
    model = item_neighbors(ownership(spark, baskets), 3)
    assert shuffled_rows(model) < 40_000
    assert_same_rows(model.collect(), brute_force_neighbors(baskets, 3))


def test_splitting_skewed_item_preserves_neighbors(spark, monkeypatch):
    monkeypatch.setattr(products, "TASK_CELLS", 200)
    baskets = {n: [*items, "bag"] for n, items in random_baskets(60, 5, 80).items()}
    model = item_neighbors(ownership(spark, baskets), 3)
    assert_same_rows(model.collect(), brute_force_neighbors(baskets, 3))


def build_ownership_and_model(spark, baskets: dict, k: int):
    schema = "stock_code STRING, rank INT, neighbor_code STRING, similarity DOUBLE"
    model = spark.createDataFrame(brute_force_neighbors(baskets, k), schema)
    return ownership(spark, baskets), materialize(model, "model")


def test_evaluation_shuffles_each_candidate_once(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    owned, model = build_ownership_and_model(spark, random_baskets(100, 10, 400), 20)
    report = recommend.evaluate_list_sizes(
        owned, model, raw_lines(spark, {}), (5, 10, 20)
    )
    n_candidates = 20 * owned.count()
    n_recommendations = 100 * (5 + 10 + 20)
    assert (
        shuffled_rows(report)
        < n_candidates + n_recommendations + model.count() + 3 * owned.count()
    )


def test_splitting_skewed_customer_preserves_scores(spark, monkeypatch):
    baskets = random_baskets(30, 4, 60) | {-1: [f"i{item}" for item in range(40)]}
    owned, model = build_ownership_and_model(spark, baskets, 5)
    expected = recommend.score_candidates(owned, model).collect()
    monkeypatch.setattr(recommend, "OWNED_PER_TASK", 10)
    assert_same_rows(recommend.score_candidates(owned, model).collect(), expected)
