import random

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, ownership, physical_plan, rows
from tillhouse.jobs import serving
from tillhouse.jobs.model import EXTENDED_NEIGHBORS, NeighborModel
from tillhouse.operators import requests
from tillhouse.operators.neighbors import item_neighbors, pad_neighbors
from tillhouse.operators.recommend import fill_with_popular, recommend
from tillhouse.schema import DETAILS, INVOICE, PRODUCT

BASKETS = {1: "AB", 2: "ABC", 3: "AC", 4: "BD", 5: "A", 6: "EF"}


@pytest.fixture(scope="module")
def tables(spark):
    """Build store tables from ``BASKETS``, with customer 5 buying item A twice."""
    invoices = {
        f"I{customer}": (customer, items) for customer, items in BASKETS.items()
    }
    invoices["again"] = (5, "A")
    details = [
        (invoice, item) for invoice, (_, items) in invoices.items() for item in items
    ]
    buyers = [(invoice, customer) for invoice, (customer, _) in invoices.items()]
    return {
        INVOICE: create_df(spark, "invoice_no STRING, customer_id BIGINT", buyers),
        DETAILS: create_df(spark, "invoice_no STRING, stock_code STRING", details),
        PRODUCT: create_df(
            spark, "stock_code STRING, description STRING", [("A", "Mug")]
        ),
    }


def test_recommendations_match_hand_computed_values(warehouse, tables):
    recommendations = serving.recommend_for_all(warehouse, tables, top_n=2)
    assert [(*row[:4], round(row[4], 6)) for row in rows(recommendations)] == [
        (1, 1, "C", None, 0.707107),
        (1, 2, "D", None, 0.57735),
        (2, 1, "D", None, 0.57735),
        (3, 1, "B", None, 0.985599),
        (4, 1, "A", "Mug", 0.57735),
        (5, 1, "C", None, 0.707107),
        (5, 2, "B", None, 0.57735),
    ]


def test_rerun_overwrites_saved_recommendations(warehouse, tables):
    serving.recommend_for_all(warehouse, tables, top_n=2)
    serving.recommend_for_all(warehouse, tables, top_n=1)
    saved = warehouse.read(serving.RECOMMENDATIONS)
    assert rows(saved, "customer_id", "stock_code") == [(1, "C"), (4, "A"), (5, "C")]


def test_single_customer_result_includes_purchases_and_recommendations(tables):
    actual = serving.recommend_for_customer(tables, 4, top_n=2)
    assert rows(actual, "kind", "stock_code", "description", "rank") == [
        ("purchased", "B", None, None),
        ("purchased", "D", None, None),
        ("recommended", "A", "Mug", 1),
    ]


@pytest.mark.parametrize("depth", [1, 3])
def test_recommendations_are_independent_of_saved_model_depth(
    spark, warehouse, tables, depth
):
    model = NeighborModel(warehouse)
    model.build(ownership(spark, BASKETS), depth)
    expected = rows(serving.recommend_for_all(warehouse, tables, 2))
    assert rows(serving.recommend_for_all(warehouse, tables, 2, model)) == expected


def test_zero_top_n_returns_no_recommendations(tables):
    assert rows(serving.recommend_for_customer(tables, 5, top_n=0), "kind") == [
        ("purchased",)
    ]


def test_invalid_arguments_raise(tables):
    with pytest.raises(serving.UnknownCustomerError):
        serving.recommend_for_customer(tables, 99)
    with pytest.raises(ValueError, match="negative"):
        serving.recommend_for_customer(tables, 1, top_n=-1)


def test_padded_recommendations_match_dense_matrix_reference(spark):
    rng, top_n = random.Random(3), 4
    baskets = {
        n: rng.sample("ABCDEFGHIJKLMNOPQRSTUVWXYZ", rng.randint(1, 4))
        for n in range(20)
    }
    items = sorted({item for basket in baskets.values() for item in basket})
    matrix = np.array(
        [[item in basket for item in items] for basket in baskets.values()], float
    )
    normalized = matrix / np.linalg.norm(matrix, axis=0)
    similarity = np.rint(normalized.T @ normalized * 1e12).astype(int)
    np.fill_diagonal(similarity, -1)
    is_neighbor = np.argsort(np.argsort(-similarity, kind="stable")) < top_n

    expected = []
    for customer, owned in zip(baskets, matrix):
        scores = owned @ (similarity * is_neighbor)
        candidates = np.flatnonzero((owned @ is_neighbor > 0) & (owned == 0))
        top_items = sorted(candidates, key=lambda item: -scores[item])[:top_n]
        expected += [
            (customer, n, items[i], scores[i] / 1e12)
            for n, i in enumerate(top_items, 1)
        ]

    owned = ownership(spark, baskets)
    model = pad_neighbors(item_neighbors(owned, top_n), owned, top_n)
    assert any(score == 0 for *_, score in expected)
    assert_same_rows(recommend(owned, model, top_n).collect(), expected)


def test_popular_items_fill_short_lists_until_exhausted(spark):
    owned = ownership(spark, {1: "AB", 2: "ABC", 3: "D"})
    customers = create_df(spark, "customer_id BIGINT", [(1,), (2,), (9,)])
    filled = fill_with_popular(
        recommend(owned, item_neighbors(owned, 3), 3), customers, owned, 3
    )
    assert rows(filled, "customer_id", "rank", "stock_code", "source") == [
        (1, 1, "C", "similar"),
        (1, 2, "D", "popular"),
        (2, 1, "D", "popular"),
        (9, 1, "A", "popular"),
        (9, 2, "B", "popular"),
        (9, 3, "C", "popular"),
    ]


def asking(spark, *records):
    return create_df(spark, "request_id BIGINT, customer_id BIGINT, top_n INT", records)


def test_neighbors_beyond_saved_depth_are_exact_and_cached(spark, warehouse):
    model = NeighborModel(warehouse)
    requests_df = asking(spark, (1, 4, 1), (2, 4, 3), (3, 5, 2))
    model.build(ownership(spark, BASKETS), 1)
    for _ in range(2):
        recommendations = requests.offers_for_requests(
            requests_df, model.ownership(), model.lists_of
        )
        responses = requests.to_array_responses(recommendations)
        assert rows(responses) == [
            (1, True, ["A"]),
            (2, True, ["A", "C"]),
            (3, True, ["C", "B"]),
        ]
    assert warehouse.last_load_no(EXTENDED_NEIGHBORS) == 1

    model.add_purchases(ownership(spark, {4: "E"}))
    assert warehouse.read(EXTENDED_NEIGHBORS).isEmpty()


def test_large_top_n_preserves_limit_pushdown_for_other_requests(spark):
    requests_df = asking(spark, (1, 4, 2), (2, 5, 1_000_000))
    recommendations = requests.offers_for_requests(
        requests_df, ownership(spark, BASKETS)
    )
    assert "row_number(), 2, Partial" in physical_plan(recommendations)
    assert rows(requests.to_array_responses(recommendations)) == [
        (1, True, ["A"]),
        (2, True, ["C", "B"]),
    ]
