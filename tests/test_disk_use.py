"""Shuffle and storage volume of the model and recommendations, and correctness of optimizations."""

import re

import pytest
from pyspark.sql import functions as F

from tests import test_cooccurrence as tiled
from tests.support import (
    assert_same_rows,
    create_df,
    brute_force_neighbors,
    ownership,
    physical_plan,
    raw_lines,
    rows,
    shuffled_rows,
    stored_frames,
)
from tests.test_products import build_ownership_and_model, random_baskets
from tillhouse.jobs import serving
from tillhouse.jobs.model import NeighborModel
from tillhouse.operators import cooccurrence, graph, neighbors, products, recommend
from tillhouse.operators.cleaning import group_duplicates
from tillhouse.operators.grouping import find_new_rows
from tillhouse.operators.purchases import CUSTOMER_ITEM_KEY, get_line_ownership
from tillhouse.schema import DETAILS, INVOICE
from tillhouse.session import materialize


@pytest.fixture(autouse=True)
def plans_of_large_tables(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )


def count_shuffled_rows(job) -> int:
    """Count the rows shuffled for the DataFrames that ``job`` materializes or returns."""
    with stored_frames() as materialized:
        result = job()
    return sum(map(shuffled_rows, [*materialized, result]))


def test_popular_item_cells_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(products, "TASK_CELLS", 5000)
    rare_baskets = random_baskets(600, 10, 300)
    baskets = {n: [*items, *"ABC"[: 1 + n % 3]] for n, items in rare_baskets.items()}
    model = neighbors.item_neighbors(ownership(spark, baskets), 3)
    assert not re.search(r"hashpartitioning\(row#\w+, column#", physical_plan(model))
    assert_same_rows(model.collect(), brute_force_neighbors(baskets, 3))


@pytest.mark.parametrize(
    ("n_wide", "every", "by_cosine"), [(0, 2, True), (0, 1, False), (3, 2, True)]
)
def test_mirroring_preserves_top_k_neighbors(
    spark, monkeypatch, n_wide, every, by_cosine
):
    monkeypatch.setattr(cooccurrence, "MIRROR_CELLS", 1)
    baskets = tiled.random_baskets(n_wide, 7)
    targets = [f"i{n:03d}" for n in range(0, 150, every)]
    entries = ownership(spark, baskets).toDF("basket", "item")
    targets_df = create_df(spark, "item STRING", zip(targets))
    actual = cooccurrence.top_k_pairs(
        entries, 2, by_cosine, targets_df, tiled.TILE_SIZE
    )
    expected = [pair for pair in tiled.brute_force_pairs(baskets) if pair[0] in targets]
    assert tiled.top_k_neighbors(
        rows(actual, *tiled.COLUMNS), 2, by_cosine
    ) == tiled.top_k_neighbors(expected, 2, by_cosine)


def test_single_large_basket_needs_no_masks(spark):
    baskets = random_baskets(60, 80, 700) | {-1: [f"i{item}" for item in range(600)]}
    with stored_frames() as materialized:
        model = neighbors.item_neighbors(ownership(spark, baskets), 2)
    assert materialized[0].filter(F.size("mask") > 0).isEmpty()
    assert_same_rows(model.collect(), brute_force_neighbors(baskets, 2))


def test_refreshing_most_neighbors_shuffles_no_more_purchases_than_full_build(spark):
    owned, model = build_ownership_and_model(spark, random_baskets(300, 20, 100), 2)
    baseline = count_shuffled_rows(lambda: neighbors.item_neighbors(owned, 2))
    assert (
        count_shuffled_rows(lambda: neighbors.item_neighbors(owned, 2, only=model))
        < baseline + 1000
    )


def test_find_new_rows_shuffles_incoming_purchases_once(spark):
    lines = materialize(
        raw_lines(spark, *[{"customer_id": n} for n in range(1000)]), "lines"
    )
    existing = materialize(ownership(spark, {1: "A"}), "known")
    new_rows = find_new_rows(get_line_ownership(lines), existing, CUSTOMER_ITEM_KEY)
    assert shuffled_rows(new_rows) < 1100 and new_rows.count() == 999


def test_forget_flags_deleted_purchases_in_one_pass(spark, warehouse):
    baskets = random_baskets(200, 30, 100)
    model = NeighborModel(warehouse)
    owned = materialize(ownership(spark, baskets), "owned")
    model.build(owned, 2)
    sales = owned.withColumn("invoice_no", F.col("customer_id").cast("STRING"))
    invoice = materialize(
        sales.select("invoice_no", "customer_id").distinct(), "invoice"
    )
    tables = {INVOICE: invoice, DETAILS: sales.select("invoice_no", "stock_code")}
    schema = "customer_id BIGINT, invoice_no STRING, stock_code STRING"
    deletions = create_df(spark, schema, [(0, "1", "i0")])
    # Bypass the job's scratch scope so its temporary tables remain for the count to reread.
    with stored_frames() as materialized:
        n_shuffled = count_shuffled_rows(
            lambda: NeighborModel.forget.__wrapped__(model, tables, deletions)
        )
    assert n_shuffled < 9 * 6000 and "Join" not in physical_plan(materialized[-1])
    remaining = {n: set(items) - {"i0"} for n, items in baskets.items() if n > 1}
    assert_same_rows(model.neighbors().collect(), brute_force_neighbors(remaining, 2))
    assert rows(model.ownership()) == rows(ownership(spark, remaining))


def test_weight_encoding_is_lossless_and_uses_one_byte_for_small_integers(spark):
    weights = [1.0, 12.0, 127.0, 128.0, 0.1, 2.0**52 - 1, 2.0**52, 1e300]
    links = spark.range(1).select(
        F.col("id").alias("row"),
        products.encode_indices(F.sequence("id", F.lit(len(weights) - 1))).alias(
            "columns"
        ),
        products.encode_values(F.lit(weights)).alias("values"),
        F.lit(1.0).alias("factor"),
        F.lit(len(weights)).alias("size"),
    )
    assert len(links.first()["values"]) == 1 + 1 + 1 + 2 + 9 + 8 + 9 + 9
    cells = products.compute_product_cells(
        links, links, lambda rows, columns, values: columns
    )
    assert sorted(rows(cells, "column", "value")) == list(enumerate(weights))


def test_one_customer_is_served_without_shuffling_all_purchases(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "24k"})
    baskets = random_baskets(2000, 15, 1000) | {-1: ["i1", "i2"]}
    owned = materialize(ownership(spark, baskets), "owned")
    product = create_df(spark, "stock_code STRING, description STRING", [])
    assert (
        count_shuffled_rows(
            lambda: serving.recommend_from_ownership(owned, product, -1)
        )
        < 15_000
    )


def test_long_neighbor_lists_are_ranked_without_extra_shuffle(spark):
    baskets = random_baskets(20, 40, 400)
    model = neighbors.item_neighbors(ownership(spark, baskets), 30)
    expected = brute_force_neighbors(baskets, 30)
    assert shuffled_rows(model) < 3 * len(expected)
    assert_same_rows(model.collect(), expected)


def test_neighbors_by_country_bounds_map_task_size(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "SENDER_CELLS", 1000)
    baskets = random_baskets(90, 10, 50)
    customer_rows = [(n, "AB"[n % 2]) for n in baskets]
    customer = create_df(spark, "customer_id BIGINT, country STRING", customer_rows)
    model = neighbors.neighbors_by_country(ownership(spark, baskets), customer, 2)
    assert "RoundRobinPartitioning(9)" in physical_plan(model)
    by_country = {
        country: {n: baskets[n] for n, c in customer_rows if c == country}
        for country in "AB"
    }
    expected = [
        (country, *row)
        for country in by_country
        for row in brute_force_neighbors(by_country[country], 2)
    ]
    assert_same_rows(model.collect(), expected)


def test_reasons_shuffle_few_unrecommended_candidates(spark):
    owned, model = build_ownership_and_model(spark, random_baskets(100, 10, 200), 20)
    recommendations = materialize(recommend.recommend(owned, model), "offers")
    explanations = recommend.reasons(recommendations, owned, model)
    assert shuffled_rows(explanations) < 12_000
    expected = recommend.nominations(owned, model.drop("rank")).join(
        recommendations, list(CUSTOMER_ITEM_KEY)
    )
    assert rows(explanations) == rows(expected, *explanations.columns)


def test_exclude_owned_splits_only_skewed_customers_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(recommend, "OWNED_PER_TASK", 10)
    baskets = random_baskets(20, 4, 90) | {-1: [f"i{item}" for item in range(50)]}
    owned, model = build_ownership_and_model(spark, baskets, 60)
    candidates = recommend.nominations(owned, model)
    unowned = recommend.exclude_owned(candidates, owned)
    assert rows(unowned) == rows(
        candidates.join(owned, list(CUSTOMER_ITEM_KEY), "left_anti")
    )
    customer_ids = [
        n
        for n, _ in set(unowned.select("customer_id", F.spark_partition_id()).collect())
    ]
    assert {n for n in customer_ids if customer_ids.count(n) > 1} == {-1}


def test_popular_item_fallback_does_not_shuffle_unrelated_purchases(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "24k"})
    baskets = {n: [*items, "bag"] for n, items in random_baskets(1000, 20, 100).items()}
    owned = materialize(ownership(spark, baskets), "owned")
    customers = create_df(spark, "customer_id BIGINT", [(1,), (-1,)])
    assert (
        count_shuffled_rows(
            lambda: recommend.recommend_popular_items(customers, owned, owned, 1)
        )
        < 5000
    )
    recommendations = dict(
        rows(
            recommend.recommend_popular_items(customers, owned, owned, 1),
            *CUSTOMER_ITEM_KEY,
        )
    )
    assert recommendations[-1] == "bag" and recommendations[1] not in baskets[1]


def test_only_short_neighbor_lists_are_padded(spark):
    owned, model = build_ownership_and_model(
        spark, random_baskets(200, 10, 300) | {-1: ["lone"]}, 5
    )
    padded = neighbors.pad_neighbors(model, owned, 5)
    assert shuffled_rows(padded) < 1.5 * model.count()
    assert rows(padded.filter("stock_code <> 'lone'")) == rows(model)
    assert rows(padded.filter("stock_code = 'lone'"), "similarity") == [(0.0,)] * 5


def test_scoring_shuffles_one_row_per_purchase_not_per_candidate(spark):
    owned, model = build_ownership_and_model(spark, random_baskets(100, 10, 200), 20)
    assert shuffled_rows(recommend.score_candidates(owned, model)) < 3 * 1000


def test_scores_are_independent_of_chunking_and_partitioning(spark, monkeypatch):
    owned, model = build_ownership_and_model(spark, random_baskets(30, 6, 40), 7)
    edge_cases = [
        (None, "i1"),
        (None, "i2"),
        (1, None),
        (2, "unlisted"),
        (50, "i1"),
        (50, "i1"),
    ]
    owned = owned.union(
        create_df(spark, "customer_id BIGINT, stock_code STRING", edge_cases)
    )
    monkeypatch.setattr(recommend, "NEIGHBORS_PER_ROW", 3)
    expected = rows(recommend.score_candidates(owned, model))
    monkeypatch.setattr(recommend, "OWNED_PER_TASK", 6)
    assert expected == rows(recommend.score_candidates(owned, model))


def test_centrality_iterations_in_one_plan_reuse_edge_shuffle(spark):
    owned, model = build_ownership_and_model(spark, random_baskets(100, 20, 100), 60)
    items = owned.select("stock_code").distinct()
    with stored_frames() as materialized:
        scores = graph.centrality(items, model, graph.STEPS_PER_PLAN, 0.85)
    assert shuffled_rows(materialized[-1]) < 1.5 * model.count()
    assert scores.agg(F.sum("centrality")).first()[0] == pytest.approx(1, abs=1e-12)


def test_large_matrix_row_is_aggregated_across_batches_before_shuffle(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "1000"})
    monkeypatch.setattr(products, "TASK_CELLS", 50_000)
    row = F.col("id") % 2
    columns = products.encode_indices(F.sequence(row, F.lit(99))).alias("columns")
    links = spark.range(0, 2000, numPartitions=2).select(row.alias("row"), columns)
    sizes = links.select("row", F.lit(100).alias("size"))
    cells = products.compute_product_cells(links, sizes, products.full_above_diagonal)
    assert shuffled_rows(cells) <= 2 * 2 * 100
    assert sorted(rows(cells)) == [
        (n, m, 1000.0) for n in (0, 1) for m in range(n + 1, 100)
    ]
