"""Tests for the built-in queries against hand-computed results on small synthetic inputs."""

import math
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import DEFAULT_LINE, assert_same_rows, rows
from tests.test_staged_loads import SCHEMAS as STAGED_SCHEMAS
from tillhouse.plans import all_queries
from tillhouse.schema import FIELDS, TABLES
from tillhouse.sources.data_folder import RAW_LINES_SCHEMA, REC_REQUESTS_SCHEMA

SCHEMAS = {"raw_lines": RAW_LINES_SCHEMA, "rec_requests": REC_REQUESTS_SCHEMA}
for table in TABLES:
    SCHEMAS[f"db_{table.name}"] = ", ".join(
        f"{c} {FIELDS[c].stored_type}" for c in table.columns
    )
    SCHEMAS[f"staged_{table.name}"] = (
        f"row_id BIGINT, load_day DATE, {STAGED_SCHEMAS[table]}"
    )

DAY_1, DAY_2, DAY_3, DAY_4, DAY_5 = (date(2023, 1, day) for day in range(1, 6))
JAN = datetime(2023, 1, 5)
FEB = datetime(2023, 2, 5)
SQRT_HALF = 0.707106781187
CORRUPT_LINE = {"description": None, "unit_price": 0.0}


def lines(*overrides: dict) -> dict:
    return {
        "raw_lines": [
            (n, *(DEFAULT_LINE | override).values())
            for n, override in enumerate(overrides, 1)
        ]
    }


# Customer 1 owns A and B, customer 2 owns A, customer 3 owns C, and customer 4 has no items.
STORE = {
    "db_customer": [(1, "X"), (2, "X"), (3, "Y"), (4, "Y")],
    "db_invoice": [
        ("a", 1, JAN),
        ("b", 1, FEB),
        ("c", 2, JAN),
        ("d", 3, JAN),
        ("e", 4, JAN),
    ],
    "db_product": [("A", 1, "Mug"), ("B", Decimal("2.5"), "Plate"), ("C", 10, "Vase")],
    "db_invoice_details": list(zip("abbcd", "AABAC", [1, 2, 4, 3, 5])),
}
STAGED = {
    "staged_customer": [
        (0, DAY_1, 1, "x" * 51),
        (1, DAY_1, 7, None),
        (2, DAY_1, 7, " " * 50),
        (3, DAY_1, None, ""),
    ],
    "staged_invoice": [(0, DAY_1, "TOOLONG8", 7, None), (1, DAY_2, "n", 7, JAN)],
    "staged_product": [
        (0, DAY_1, "N", 99999999.995, None),
        (1, DAY_1, "M", 99999999.994, ""),
        (2, DAY_1, "a", math.nan, ""),
    ],
    "staged_invoice_details": [
        (0, DAY_1, "a", "A", 2**31),
        (1, DAY_1, "n", "N", -(2**31)),
        (2, DAY_1, "n", None, None),
    ],
}
STORED_LINE = {
    "quantity": -1,
    "unit_price": 1.0,
    "country": "X",
    "invoice_date": "1/5/2023 0:00",
}
OVERLAPPING_LINES = lines(
    STORED_LINE | {"invoice_no": "a"},
    {"invoice_no": "z", "stock_code": "B", "customer_id": 2},
)

# Query name -> (tables that extend or override ``STORE``, expected rows).
CASES = {
    "type_violations": (
        STAGED,
        [
            ("customer", 0, "country", DAY_1, "too_long"),
            ("invoice", 0, "invoice_no", DAY_1, "too_long"),
            ("product", 0, "unit_price", DAY_1, "out_of_range"),
            ("product", 2, "unit_price", DAY_1, "out_of_range"),
            ("invoice_details", 0, "quantity", DAY_1, "out_of_range"),
        ],
    ),
    "null_violations": (
        STAGED,
        [
            ("customer", 1, "country", DAY_1, False),
            ("customer", 3, "customer_id", DAY_1, True),
            ("invoice", 0, "invoice_date", DAY_1, True),
            ("product", 0, "description", DAY_1, False),
            ("invoice_details", 2, "stock_code", DAY_1, False),
            ("invoice_details", 2, "quantity", DAY_1, True),
        ],
    ),
    "primary_key_violations": (
        STAGED,
        [
            (DAY_1, "customer", 1, None, None, 1, True),
            (DAY_1, "customer", 7, None, None, 2, False),
            (DAY_1, "invoice_details", None, "a", "A", 1, True),
        ],
    ),
    "foreign_key_violations": (
        STAGED,
        [
            (DAY_2, "invoice", "customer_id", "7", 1),
            (DAY_1, "invoice_details", "invoice_no", "n", 2),
        ],
    ),
    "load_reconciliation": (
        OVERLAPPING_LINES,
        [
            ("customer", 4, 0, 4, True),
            ("invoice", 5, 1, 6, True),
            ("product", 3, 0, 3, True),
            ("invoice_details", 5, 1, 6, True),
        ],
    ),
    "export_store_diff": (
        OVERLAPPING_LINES,
        [
            ("customer", 0, 1, 1, 2),
            ("invoice", 1, 1, 0, 4),
            ("product", 0, 1, 1, 1),
            ("invoice_details", 1, 1, 0, 4),
        ],
    ),
    "attribute_conflicts": (
        lines(
            {},
            *[{"country": None}] * 2,
            {"customer_id": None, "quantity": -2},
            CORRUPT_LINE,
        ),
        [
            ("customer", 1, None, None, "country", 2, 3, 2),
            ("invoice", None, "100001", None, "customer_id", 2, 4, 1),
            ("invoice_details", None, "100001", "A", "quantity", 2, 4, 1),
        ],
    ),
    "normalisation_loss": (
        lines(
            {},
            {},
            {"quantity": -3, "unit_price": 3.0},
            {"invoice_no": "2", "quantity": 1, "unit_price": 9.995},
        ),
        [("A", 2 + 3 + 1, 2 + 1, 5 + 9 + 10, Decimal("7.5"))],
    ),
    "product_price_history": (
        lines(
            {"export_day": DAY_5},
            {"export_day": DAY_1},
            {"export_day": DAY_1, "unit_price": 9.0},
            {"export_day": DAY_2},
            {"export_day": DAY_3, "unit_price": 9.995},
            {"export_day": DAY_4, "unit_price": 0.004},
        ),
        [
            ("A", 1, Decimal("2.5"), DAY_1, DAY_3),
            ("A", 2, 10, DAY_3, DAY_5),
            ("A", 3, Decimal("2.5"), DAY_5, None),
        ],
    ),
    "returned_purchases": (
        lines(
            *(
                {"stock_code": c, "quantity": n}
                for c, n in zip("AAABBC", [2, 2, -2, 3, -1, -1])
            )
        ),
        [(1, "A", 2, 2), (1, "C", 0, 1)],
    ),
    "duplicate_line_groups": (
        lines(
            {"export_day": DAY_4},
            {"export_day": DAY_2},
            {"quantity": -2},
            CORRUPT_LINE,
            CORRUPT_LINE,
        ),
        [(1, 1, DAY_2, DAY_4)],
    ),
    "unknown_customers": (
        {
            "rec_requests": [
                (n, JAN, c, 0) for n, c in [*enumerate([1, 4, 4, 9, None]), (1, 4)]
            ]
        },
        [(4, 2, True), (9, 1, False), (None, 1, False)],
    ),
    "user_item_matrix_wide": (
        {},
        [(1, 1, 1, *[0] * 8), (2, 1, *[0] * 9), (3, 0, 0, 1, *[0] * 7)],
    ),
    "revenue_by_country_month": (
        {},
        [
            ("month", "X", DAY_1, 4, 4, 2, 2),
            ("month", "X", date(2023, 2, 1), 12, 6, 1, 1),
            ("month", "Y", DAY_1, 50, 5, 1, 1),
            ("country", "X", None, 16, 10, 3, 2),
            ("country", "Y", None, 50, 5, 1, 1),
            ("all", None, None, 66, 15, 4, 3),
        ],
    ),
    "best_sellers_by_country": (
        {},
        [("X", 1, "A", "Mug", 2), ("X", 2, "B", "Plate", 1), ("Y", 1, "C", "Vase", 1)],
    ),
    "customer_purchase_summary": (
        {},
        [
            (1, 2, JAN, FEB, 2, 7, 13),
            (2, 1, JAN, JAN, 1, 3, 3),
            (3, 1, JAN, JAN, 1, 5, 50),
            (4, 1, JAN, JAN, 0, 0, 0),
        ],
    ),
    # B is recommended to customer 2, who buys it, and A to customer 3, who only returns it.
    "holdout_evaluation": (
        {"db_invoice_details": list(zip("bbcd", "ABAB", [1] * 4))}
        | lines(
            {"customer_id": 2, "stock_code": "B"}, {"customer_id": 3, "quantity": -1}
        ),
        [(top_n, 2, 1, 2, 1, 0.5) for top_n in (1, 3, 5, 10, 20)],
    ),
    "multi_hop_recommendations": ({}, [(2, 1, "B", 1 / 2 + 1 / 8)]),
    "neighbors_by_country": (
        {"db_invoice_details": [*STORE["db_invoice_details"], ("d", "A", 1)]},
        [
            ("X", "A", 1, "B", SQRT_HALF),
            ("X", "B", 1, "A", SQRT_HALF),
            ("Y", "A", 1, "C", 1.0),
            ("Y", "C", 1, "A", 1.0),
        ],
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query: str, tables: dict):
        for name, records in (STORE | tables).items():
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            arrow_table = pa.Table.from_pylist(
                [dict(zip(schema.names, r)) for r in records], schema
            )
            pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
        return all_queries()[query](spark, str(tmp_path))

    return run_query


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_rows(run, query):
    tables, expected = CASES[query]
    assert_same_rows(run(query, tables).collect(), expected)


def test_isolated_item_receives_only_uniform_share_of_centrality(run):
    """Item C's score converges to the fixed point of c = 0.15 / 3 + 0.85 * c / 3."""
    centrality = dict(run("item_centrality", {}).collect())
    assert centrality == pytest.approx({"A": 20 / 43, "B": 20 / 43, "C": 3 / 43})


def test_recent_history_uses_only_latest_50_items(run):
    """Customer 1's history drops OLD (by date) and P50 (by code), so only customer 2 links them."""
    details = [("b", f"P{n:02d}", 1) for n in range(51)]
    details += [("a", "OLD", 1), ("c", "OLD", 1), ("c", "P50", 1)]
    model = run("recent_history_neighbors", {"db_invoice_details": details})
    assert rows(model.where("stock_code IN ('OLD', 'P50')")) == [
        ("OLD", 1, "P50", 1.0),
        ("P50", 1, "OLD", 1.0),
    ]
    assert model.count() == 2 + 50 * 5
