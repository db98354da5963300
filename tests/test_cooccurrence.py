"""Compare tiled and pruned pair counts with brute force, using small tiles to force tiling."""

import math
import random
from collections import Counter
from itertools import groupby, permutations, product

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, ownership, rows
from tillhouse.operators import cooccurrence
from tillhouse.operators.cooccurrence import (
    WORD_BITS,
    top_k_pairs,
    count_cooccurring_pairs,
    weighted_top_k_pairs,
)
from tillhouse.operators.neighbors import item_neighbors
from tillhouse.operators.tiles import generate_tiled_pairs

TILE_SIZE = 6
COLUMNS = ("item", "other", "common", "item_total", "other_total")


def random_baskets(n_wide: int, seed: int) -> dict[int, list[str]]:
    rng = random.Random(seed)
    items = [f"i{n:03d}" for n in range(150)]
    sizes = [
        rng.randint(TILE_SIZE + 1, 60 if n_wide < 9 else 14) for _ in range(n_wide)
    ]
    sizes += [rng.randint(1, TILE_SIZE) for _ in range(60)]
    return {basket: rng.sample(items, size) for basket, size in enumerate(sizes)}


def brute_force_pairs(baskets: dict) -> list[tuple]:
    item_counts = Counter(item for items in baskets.values() for item in items)
    pair_counts = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    return [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
    ]


def top_k_neighbors(
    pairs: list[tuple], k: int, by_cosine: bool
) -> dict[str, list[tuple]]:
    def sort_key(pair):
        _, other, common, _, other_total = pair
        return -(common**2 / other_total if by_cosine else common), other

    neighbors_by_item = {}
    for pair in sorted(pairs, key=sort_key):
        neighbors_by_item.setdefault(pair[0], []).append(pair)
    return {item: neighbors[:k] for item, neighbors in neighbors_by_item.items()}


def test_tiling_counts_each_pair_once(spark):
    baskets = random_baskets(n_wide=5, seed=0)
    entries_df = ownership(spark, baskets).toDF("basket", "item")
    actual = rows(count_cooccurring_pairs(entries_df, tile_size=TILE_SIZE), *COLUMNS)
    assert sorted(actual) == sorted(brute_force_pairs(baskets))


@pytest.mark.parametrize("by_cosine", [True, False])
@pytest.mark.parametrize("n_wide", [0, 1, 4, 20, WORD_BITS, 100])
def test_pruning_preserves_top_k_neighbors(spark, n_wide, by_cosine):
    baskets = random_baskets(n_wide, seed=n_wide)
    k = 2
    entries_df = ownership(spark, baskets).toDF("basket", "item")
    actual = rows(top_k_pairs(entries_df, k, by_cosine, tile_size=TILE_SIZE), *COLUMNS)
    all_pairs = brute_force_pairs(baskets)
    assert len(set(actual)) == len(actual) and set(actual) < set(all_pairs)
    assert top_k_neighbors(actual, k, by_cosine) == top_k_neighbors(
        all_pairs, k, by_cosine
    )


def test_wide_baskets_beyond_bitmask_capacity_are_counted(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "MASK_WORDS", 1)
    baskets = random_baskets(WORD_BITS + 20, seed=1)
    entries_df = ownership(spark, baskets).toDF("basket", "item")
    actual = rows(top_k_pairs(entries_df, 2, True, tile_size=TILE_SIZE), *COLUMNS)
    assert top_k_neighbors(actual, 2, True) == top_k_neighbors(
        brute_force_pairs(baskets), 2, True
    )


def test_pruning_bounds_pair_count_for_irregular_wide_baskets(spark):
    rng, k = random.Random(1), 2
    baskets = {basket: map(str, rng.sample(range(300), 150)) for basket in range(20)}
    entries_df = ownership(spark, baskets).toDF("basket", "item")
    assert top_k_pairs(entries_df, k, True, tile_size=50).count() <= 2 * k * 300

    weighted_df = entries_df.withColumn(
        "weight", F.pmod(F.hash("basket", "item"), F.lit(5)) + 1.0
    )
    assert weighted_top_k_pairs(weighted_df, k, 9, tile_size=50).count() <= 2 * k * 300


def test_only_pairs_with_a_flagged_member_are_generated(spark):
    member = F.struct("id", F.col("id").isin(3, 7).alias("wanted")).alias("member")
    members_df = spark.range(10).select(F.lit(1).alias("basket"), member)
    pairs_df = generate_tiled_pairs(members_df, None, flag="wanted")
    expected = [
        (a, b) for a, b in permutations(range(10), 2) if a < b and {a, b} & {3, 7}
    ]
    assert sorted(rows(pairs_df, "low.id", "high.id")) == expected


@pytest.mark.parametrize("n_wide", [0, 3, WORD_BITS + 20])
def test_item_subset_neighbors_match_full_computation(spark, n_wide):
    baskets = random_baskets(n_wide, seed=7)
    target_items = [f"i{n:03d}" for n in range(0, 150, 11)]
    entries_df = ownership(spark, baskets).toDF("basket", "item")
    target_items_df = create_df(spark, "item STRING", zip(target_items))
    actual = rows(
        top_k_pairs(entries_df, 3, True, target_items_df, tile_size=TILE_SIZE), *COLUMNS
    )
    expected = [pair for pair in brute_force_pairs(baskets) if pair[0] in target_items]
    assert top_k_neighbors(actual, 3, True) == top_k_neighbors(expected, 3, True)


@pytest.mark.parametrize("decimals", [9, 2])
@pytest.mark.parametrize("n_wide", [1, 4, WORD_BITS + 5])
def test_weighted_pruning_preserves_top_k_neighbors(spark, n_wide, decimals):
    rng, k = random.Random(n_wide), 2
    weights = {
        (basket, item): rng.choice([1.0, 1.0, 2.0, 3.0, 12.0])
        for basket, items in random_baskets(n_wide, seed=n_wide).items()
        for item in items
    }
    dot_products = Counter()
    for ((basket, a), x), ((other_basket, b), y) in product(weights.items(), repeat=2):
        if basket == other_basket:
            dot_products[a, b] += x * y
    all_pairs = [
        (a, b, dot, dot_products[a, a], dot_products[b, b])
        for (a, b), dot in dot_products.items()
        if a != b
    ]

    def get_nearest_neighbors(pairs):
        ranked = sorted(
            (a, -round(c / math.sqrt(m * n), decimals), b) for a, b, c, m, n in pairs
        )
        return {
            item: list(group)[:k] for item, group in groupby(ranked, lambda row: row[0])
        }

    records = [(*key, weight) for key, weight in weights.items()]
    entries_df = create_df(spark, "basket INT, item STRING, weight DOUBLE", records)
    actual = rows(weighted_top_k_pairs(entries_df, k, decimals, TILE_SIZE), *COLUMNS)
    assert set(actual) <= set(all_pairs) and get_nearest_neighbors(
        actual
    ) == get_nearest_neighbors(all_pairs)


def test_customer_with_all_items_does_not_cause_pair_explosion(spark):
    """Customer -1 has 100,000 items, or ten billion pairs, far too many to enumerate here."""
    stock_code = F.format_string("%06d", "id").alias("stock_code")
    items_df = spark.range(100_000)
    wide_basket_df = items_df.select(
        F.lit(-1).cast("BIGINT").alias("customer_id"), stock_code
    )
    two_item_baskets_df = items_df.select(F.floor(F.col("id") / 2), stock_code)
    model = item_neighbors(wide_basket_df.union(two_item_baskets_df), 2).collect()
    assert len(model) == 200_000
    assert sorted(tuple(row) for row in model if row.stock_code == "054321") == [
        ("054321", 1, "054320", 1.0),
        ("054321", 2, "000000", 0.5),
    ]
