"""Evaluate trained models on held-out purchases or against the full matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect,
    create_df,
    ownership,
    rows,
)
from tillhouse.jobs.serving import materialize_ownership
from tillhouse.learning import factors, segments
from tillhouse.plans.sql_parts import OWNED_CTE


def build_interaction_matrix(baskets: dict) -> pd.DataFrame:
    pairs = [(customer, item) for customer, items in baskets.items() for item in items]
    return pd.Series(1.0, pd.MultiIndex.from_tuples(pairs)).unstack(fill_value=0.0)


def cosine_similarities(matrix: pd.DataFrame) -> pd.DataFrame:
    normalized = matrix / np.sqrt(matrix.sum())
    return normalized.T @ normalized * (1 - np.eye(matrix.shape[1]))


def test_block_pruning_preserves_recommendations(spark):
    rng = np.random.default_rng(0)
    customer_factors = rng.normal(size=(30, 3)) * (np.arange(30) > 0)[:, None]
    item_factors = rng.normal(size=(60, 3)) * rng.lognormal(size=(60, 1))
    codes = [f"i{n:02d}" for n in range(60)]
    baskets = {
        n: rng.choice(codes, 2 * n + 2, replace=False).tolist() for n in range(30)
    }
    model = factors.FactorModel(
        create_df(
            spark,
            "customer_id BIGINT, factors ARRAY<DOUBLE>",
            enumerate(customer_factors.tolist()),
        ),
        create_df(
            spark,
            "stock_code STRING, factors ARRAY<DOUBLE>",
            zip(codes, item_factors.tolist()),
        ),
    )
    expected = []
    for customer, scores in enumerate(customer_factors @ item_factors.T):
        unowned = sorted(
            (-s, c) for c, s in zip(codes, scores) if c not in baskets[customer]
        )
        expected += [
            (customer, n, code, -s) for n, (s, code) in enumerate(unowned[:3], 1)
        ]
    actual = factors.recommend(model, ownership(spark, baskets), 3, block_size=7)
    assert_same_rows(actual.collect(), expected)


def test_large_customers_and_items_are_trained_in_shards(spark):
    baskets = {n: "ABCD" if n % 2 else "WXYZ" for n in range(2, 40)} | {
        0: "WXY",
        1: "ABC",
    }
    owned = ownership(spark, baskets)
    model = factors.train(owned, rank=2, rows_per_shard=3)
    actual = factors.recommend(model, owned, 1).where(F.col("customer_id") < 2)
    assert rows(actual, "customer_id", "stock_code") == [(0, "Z"), (1, "D")]


@pytest.mark.parametrize("rows_per_shard", [4, 1000])
def test_solved_factors_match_least_squares_solution(spark, rows_per_shard):
    customer_factors = np.random.default_rng(0).normal(size=(40, 3))
    fixed_factors = create_df(
        spark,
        "customer_id BIGINT, factors ARRAY<DOUBLE>",
        enumerate(customer_factors.tolist()),
    )
    owned = ownership(spark, {n: "AB"[: 1 + (n < 2)] for n in range(30)})
    actual = dict(
        factors.solve_least_squares(
            owned, fixed_factors, "stock_code", rows_per_shard
        ).collect()
    )
    for item, n_owners in (("A", 30), ("B", 2)):
        is_owner = np.arange(40) < n_owners
        weighted = customer_factors.T * (1 + factors.CONFIDENCE * is_owner)
        penalty = factors.REGULARIZATION * n_owners * np.eye(3)
        expected = np.linalg.solve(
            weighted @ customer_factors + penalty, weighted @ is_owner
        )
        assert actual[item] == pytest.approx(expected)


@pytest.mark.parametrize("n_tastes", [2, 5])
def test_segments_are_empty_only_with_too_few_distinct_baskets(spark, n_tastes):
    owned = ownership(spark, {n: [f"i{n % n_tastes}"] for n in range(3 * n_tastes)})
    sizes = segments.fit_segments(owned, 5).members.groupBy("segment").count()
    assert rows(sizes, "count") == [(3,)] * n_tastes


def test_fit_segments_warns_when_not_converged(spark, monkeypatch, caplog):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    segments.fit_segments(
        ownership(spark, {n: [f"i{n % 5}", f"j{n % 7}"] for n in range(70)}), 3
    )
    assert "have not converged" in caplog.text
