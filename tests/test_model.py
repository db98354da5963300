import random

import pytest

from tests.support import (
    assert_same_rows,
    crash_before_changing,
    create_df,
    brute_force_neighbors,
    ownership,
    rows,
)
from tillhouse.jobs.model import NEIGHBORS, OWNERSHIP, NeighborModel
from tillhouse.operators.neighbors import stale_items
from tillhouse.schema import DETAILS, INVOICE

DEPTH = 2
NEW_PURCHASES = {0: ["i50"], 3: ["new"], 99: ["i10", "i30"]}


@pytest.fixture
def baskets():
    rng = random.Random(5)
    return {n: [f"i{n + d:02d}" for d in rng.sample(range(6), 3)] for n in range(60)}


@pytest.fixture
def model(spark, warehouse, baskets):
    model = NeighborModel(warehouse)
    model.build(ownership(spark, baskets), DEPTH)
    return model


def with_new_purchases(baskets):
    return {
        n: [*baskets.get(n, []), *NEW_PURCHASES.get(n, [])]
        for n in {*baskets, *NEW_PURCHASES}
    }


def test_incremental_update_matches_full_rebuild(spark, model, baskets):
    all_purchases = ownership(spark, with_new_purchases(baskets))
    assert (
        stale_items(
            model.neighbors(), all_purchases, ownership(spark, NEW_PURCHASES)
        ).count()
        < 30
    )

    updated = model.add_purchases(ownership(spark, NEW_PURCHASES))
    assert_same_rows(
        updated.collect(), brute_force_neighbors(with_new_purchases(baskets), DEPTH)
    )
    assert model.add_purchases(all_purchases).inputFiles() == updated.inputFiles()
    assert rows(model.ownership()) == rows(all_purchases)


@pytest.mark.parametrize("table", [NEIGHBORS, OWNERSHIP])
def test_interrupted_update_can_be_retried(spark, model, baskets, table):
    with crash_before_changing(table):
        model.add_purchases(ownership(spark, NEW_PURCHASES))
    updated = model.add_purchases(ownership(spark, NEW_PURCHASES))
    assert_same_rows(
        updated.collect(), brute_force_neighbors(with_new_purchases(baskets), DEPTH)
    )


def test_forget_deletes_purchases_from_both_tables(spark, warehouse):
    model = NeighborModel(warehouse)
    # Customer 3's purchases came from a model refresh, so they are not in the store tables.
    model.build(ownership(spark, {1: "ABC", 2: "AD", 3: "XYZ"}), DEPTH)
    invoices = [("x", 1), ("y", 1), ("z", 2)]
    details = [("x", "A"), ("x", "B"), ("y", "A"), ("y", "C"), ("z", "A"), ("z", "D")]
    tables = {
        INVOICE: create_df(spark, "invoice_no STRING, customer_id BIGINT", invoices),
        DETAILS: create_df(spark, "invoice_no STRING, stock_code STRING", details),
    }
    schema = "customer_id BIGINT, invoice_no STRING, stock_code STRING"
    files_before = model.neighbors().inputFiles()
    assert (
        model.forget(tables, create_df(spark, schema, [(99, None, None)])).inputFiles()
        == files_before
    )

    model.forget(tables, create_df(spark, schema, [(2, "y", "Z")]))
    assert rows(model.neighbors()) == sorted(
        brute_force_neighbors({1: "AB", 3: "XY"}, DEPTH)
    )
    assert rows(model.ownership()) == [(1, "A"), (1, "B"), (3, "X"), (3, "Y")]
    assert model.depth() == DEPTH
