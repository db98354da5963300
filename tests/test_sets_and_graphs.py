import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, read_baskets, create_df, ownership, rows
from tillhouse.functions.scores import cosine, jaccard
from tillhouse.operators import sets
from tillhouse.operators.baskets import frequent_sets
from tillhouse.operators.graph import connected_components
from tillhouse.plans.baskets import similar_customers
from tillhouse.session import materialize

REFERENCE_SIMILARITIES = {
    cosine: lambda a, b: len(a & b) / math.sqrt(len(a) * len(b)),
    jaccard: lambda a, b: len(a & b) / len(a | b),
}


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(2)
    return {n: set(rng.sample("ABCDEFGHIJ", rng.randint(1, 10))) for n in range(70)}


@pytest.mark.parametrize(
    ("measure", "threshold"), [(jaccard, 0.8), (jaccard, 0.3), (cosine, 0.5)]
)
def test_prefix_filtering_finds_all_similar_pairs(spark, baskets, measure, threshold):
    scored = [
        (a, b, REFERENCE_SIMILARITIES[measure](baskets[a], baskets[b]))
        for a, b in combinations(baskets, 2)
    ]
    actual = sets.find_similar_sets(
        ownership(spark, baskets).toDF("id", "element"), measure, threshold
    )
    assert_same_rows(
        actual.collect(), [pair for pair in scored if pair[2] >= threshold]
    )


def test_large_sets_are_compared_without_arrays(spark, baskets):
    pairs = [(a, b) for a, b in combinations(range(25), 2) if baskets[a] & baskets[b]]
    actual = sets.with_similarity(
        create_df(spark, "id BIGINT, other BIGINT", pairs),
        ownership(spark, baskets).toDF("id", "element"),
        jaccard,
        largest_array=4,
    )
    expected = [
        (a, b, REFERENCE_SIMILARITIES[jaccard](baskets[a], baskets[b]))
        for a, b in pairs
    ]
    assert_same_rows(actual.collect(), expected)


def test_similar_customers_approximate_exact_top_k(spark, data_dir):
    owned = read_baskets(data_dir)
    similarity = REFERENCE_SIMILARITIES[cosine]
    scores = {}
    for customer, rank, other, score in sorted(
        similar_customers(spark, data_dir).collect()
    ):
        assert other != customer and score > 0
        assert score == pytest.approx(similarity(owned[customer], owned[other]))
        scores.setdefault(customer, []).append(score)
        assert rank == len(scores[customer]) <= 5 and score <= scores[customer][0]
    exact_total = sum(
        sum(
            sorted(
                similarity(items, owned[other]) for other in owned if other != customer
            )[-5:]
        )
        for customer, items in owned.items()
    )
    assert sum(map(sum, scores.values())) >= 0.95 * exact_total


def generate_skewed_sets(spark, n_sets: int, size: int):
    """Return random sets drawn from 300 elements, as a DataFrame and an indicator matrix."""
    membership = (
        np.random.default_rng(0).random((n_sets, 300)).argsort().argsort() < size
    )
    sets_df = create_df(
        spark, "id BIGINT, element BIGINT", np.argwhere(membership).tolist()
    )
    return materialize(sets_df.repartition(8), "sets"), membership.astype(np.float32)


def test_nearest_sets_approximate_exact_top_k_with_frequent_elements(spark):
    sets_df, matrix = generate_skewed_sets(spark, 20_000, 10)
    exact_total = np.sort(matrix[:1000] @ matrix.T)[:, -6:-1].sum() / 10
    actual = sets.nearest_sets(sets_df, 5).filter(F.col("id") < 1000)
    assert actual.agg(F.sum("similarity")).first()[0] >= 0.9 * exact_total


def test_small_sets_of_frequent_elements_yield_few_candidates(spark):
    sets_df, _ = generate_skewed_sets(spark, 20_000, 6)
    candidates = sets._prefix_filter_candidates(
        sets_df.withColumn("size", F.lit(6)), jaccard, 0.8
    )
    assert candidates.count() < 100_000


def test_long_random_chain_forms_one_connected_component(spark):
    chain = random.Random(0).sample(range(10, 310), 300)
    pairs = [*zip(chain, chain[1:]), (1, 2), (2, 3), (1, 3)]
    edges = create_df(
        spark, "node INT, root INT", [(max(pair), min(pair)) for pair in pairs]
    )
    roots = dict(connected_components(edges).collect())
    assert roots == {2: 1, 3: 1} | dict.fromkeys(range(11, 310), 10)


def test_frequent_itemsets_respect_max_size(spark):
    """The 24 items have 16 million frequent subsets, but few are within the size limit."""
    details = [
        (str(invoice), f"i{item:02d}") for invoice in range(3) for item in range(24)
    ]
    itemsets = frequent_sets(
        create_df(spark, "invoice_no STRING, stock_code STRING", details), 3, 4
    )
    counts = rows(itemsets.groupBy("n_items", "n_invoices").count())
    assert counts == [(size, 3, math.comb(24, size)) for size in (2, 3, 4)]
