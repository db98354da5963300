"""Serve recommendations from stored purchases for one customer, all customers, or a request batch.

``top_n`` is both the number of offers and the number of neighbors per item. Given a ``saved``
model, a job uses its purchases and neighbors instead of computing them from the source tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.model import NeighborModel
from tillhouse.operators.grouping import prepare_for_skew_join
from tillhouse.operators.neighbors import DEFAULT_TOP_N, item_neighbors
from tillhouse.operators.purchases import (
    CUSTOMER_ITEM_KEY,
    get_stored_ownership,
    with_descriptions,
)
from tillhouse.operators.recommend import recommend
from tillhouse.operators.requests import (
    to_ranked_responses,
    deduplicate_requests,
    offers_for_requests,
)
from tillhouse.schema import DETAILS, INVOICE, PRODUCT, Tables
from tillhouse.session import materialize, scratch_scope
from tillhouse.sources.database import Database
from tillhouse.sources.warehouse import Warehouse

RECOMMENDATIONS = "recommendations"
REQUEST_RESULTS = "request_answers"


class UnknownCustomerError(ValueError):
    """Raised when a customer has no stored purchases to base recommendations on."""


def materialize_ownership(tables: Tables) -> DataFrame:
    """Materialize the customer-item pairs in ``tables`` for reuse by downstream steps."""
    return materialize(
        get_stored_ownership(tables[INVOICE], tables[DETAILS]), "ownership"
    )


def recommend_for_customer(
    tables: Tables,
    customer_id: int,
    top_n: int = DEFAULT_TOP_N,
    saved: NeighborModel | None = None,
) -> DataFrame:
    """Return a customer's ``purchased`` and up to ``top_n`` ``recommended`` items with descriptions.

    Without a saved model, only the neighbors of this customer's items are computed.
    """
    ownership = saved.ownership() if saved else materialize_ownership(tables)
    return recommend_from_ownership(
        ownership, tables[PRODUCT], customer_id, top_n, saved
    )


def recommend_from_database(
    database: Database, customer_id: int, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Like ``recommend_for_customer``, but read purchases and products from a relational database."""
    ownership = materialize(
        database.interactions().select(*CUSTOMER_ITEM_KEY).distinct(), "ownership"
    )
    return recommend_from_ownership(
        ownership, database.descriptions(), customer_id, top_n
    )


def recommend_from_ownership(
    ownership: DataFrame,
    product: DataFrame,
    customer_id: int,
    top_n: int = DEFAULT_TOP_N,
    saved: NeighborModel | None = None,
) -> DataFrame:
    """Like ``recommend_for_customer``, but use a stored or materialized ``ownership``."""
    _validate_top_n(top_n)
    customer_items = ownership.filter(F.col("customer_id") == customer_id)
    if customer_items.isEmpty():
        raise UnknownCustomerError(f"customer {customer_id} has no stored purchases")
    offers = recommend(
        customer_items,
        _get_neighbors(ownership, top_n, saved, only=customer_items),
        top_n,
    )
    combined = customer_items.withColumn("kind", F.lit("purchased")).unionByName(
        offers.withColumn("kind", F.lit("recommended")), allowMissingColumns=True
    )
    return with_descriptions(combined, product).select(
        "customer_id", "kind", "stock_code", "description", "rank", "score"
    )


@scratch_scope()
def recommend_for_all(
    warehouse: Warehouse,
    tables: Tables,
    top_n: int = DEFAULT_TOP_N,
    saved: NeighborModel | None = None,
) -> DataFrame:
    """Overwrite and return ``recommendations``: every customer's offers with item descriptions."""
    _validate_top_n(top_n)
    ownership = saved.ownership() if saved else materialize_ownership(tables)
    offers = recommend(ownership, _get_neighbors(ownership, top_n, saved), top_n)
    enriched_offers = with_descriptions(offers, tables[PRODUCT])
    columns = ["customer_id", "rank", "stock_code", "description", "score"]
    return warehouse.replace(RECOMMENDATIONS, enriched_offers.select(*columns))


@scratch_scope()
def answer_requests(
    warehouse: Warehouse, tables: Tables, requests: DataFrame
) -> DataFrame:
    """Overwrite the ``request_answers`` table with the responses to ``requests`` and return it.

    A request that cannot be served gets an error status and does not affect the others.
    """
    offers = offers_for_requests(
        deduplicate_requests(requests), materialize_ownership(tables)
    )
    return warehouse.replace(REQUEST_RESULTS, to_ranked_responses(offers))


def _get_neighbors(
    ownership: DataFrame,
    k: int,
    saved: NeighborModel | None,
    only: DataFrame | None = None,
) -> DataFrame:
    if saved and k <= saved.depth():
        return saved.neighbors().filter(F.col("rank") <= k)
    neighbors = item_neighbors(ownership, k, only)
    return (
        materialize(neighbors, "neighbors")
        if only is None
        else prepare_for_skew_join(neighbors)
    )


def _validate_top_n(top_n: int) -> None:
    if top_n < 0:
        raise ValueError(f"top_n must not be negative, but is {top_n}")
