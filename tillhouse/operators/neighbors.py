"""Item-to-item cosine similarity and the nearest-neighbor model built from it.

A model has the columns ``(stock_code, rank, neighbor_code, similarity)``. Ties are broken by
ascending code, and an item is never its own neighbor. ``ownership`` is read more than once, so pass
a stored or materialized table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.scores import SIMILARITY_DECIMALS, cosine, round_half_up
from tillhouse.operators.cooccurrence import (
    top_k_pairs,
    count_cooccurring_pairs,
    weighted_top_k_pairs,
)
from tillhouse.operators.grouping import semi_join, top_per_key
from tillhouse.operators.purchases import CUSTOMER_ITEM_KEY
from tillhouse.session import materialize

DEFAULT_TOP_N = 5
WEIGHTED_DECIMALS = 9


def compute_item_similarity(ownership: DataFrame) -> DataFrame:
    """Return the non-zero, off-diagonal entries of the item-item cosine similarity matrix."""
    return count_cooccurring_pairs(_to_basket_entries(ownership)).select(
        F.col("item").alias("stock_code"),
        F.col("other").alias("neighbor_code"),
        F.col("common").alias("common_owners"),
        _pair_cosine().alias("similarity"),
    )


def item_neighbors(
    ownership: DataFrame, k: int = DEFAULT_TOP_N, only: DataFrame | None = None
) -> DataFrame:
    """Return each item's ``k`` most similar items among those with a common owner.

    ``only`` limits the computation to the items in its ``stock_code`` column. Their neighbors are
    the same as in the full model.
    """
    if only is not None:
        only = only.select(F.col("stock_code").alias("item")).distinct()
    return _pairs_to_neighbors(
        top_k_pairs(_to_basket_entries(ownership), k, prefer_rare=True, only=only)
    )


def neighbors_by_country(
    ownership: DataFrame, customers: DataFrame, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Build a separate model for each country in a single job.

    Items are keyed by ``(country, stock_code)``, so a dominant country does not become a hot key.
    """
    country_ownership = ownership.join(customers, "customer_id").select(
        "customer_id", F.struct("country", "stock_code").alias("stock_code")
    )
    return item_neighbors(
        materialize(country_ownership, "ownership-by-country"), k
    ).select(
        "stock_code.country",
        "stock_code.stock_code",
        "rank",
        F.col("neighbor_code.stock_code").alias("neighbor_code"),
        "similarity",
    )


def compute_quantity_weighted_neighbors(
    purchases: DataFrame, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute cosine neighbors from each customer's total quantity instead of binary ownership."""
    weights = purchases.groupBy(*CUSTOMER_ITEM_KEY).agg(
        F.sum("quantity").cast("DOUBLE").alias("weight")
    )
    entries = materialize(
        _to_basket_entries(weights.filter(F.col("weight") > 0)), "weights"
    )
    pairs = weighted_top_k_pairs(entries, k, WEIGHTED_DECIMALS)
    return _pairs_to_neighbors(pairs, WEIGHTED_DECIMALS)


def recent_ownership(purchases: DataFrame, n_items: int) -> DataFrame:
    """Return each customer's ``n_items`` most recently purchased items."""
    latest = purchases.groupBy(*CUSTOMER_ITEM_KEY).agg(
        F.max("invoice_date").alias("latest")
    )
    order_by = [F.desc("latest"), "stock_code"]
    return top_per_key(latest, ["customer_id"], order_by, n_items).select(
        *CUSTOMER_ITEM_KEY
    )


def pad_neighbors(
    model: DataFrame, ownership: DataFrame, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Pad neighbor lists to ``k`` with unrelated items at similarity 0, matching a dense matrix.

    A list shorter than ``k`` already contains every related item, and ties at zero are broken by
    code, so the ``k + 1`` smallest codes are enough to pad any list.
    """
    items = ownership.select("stock_code").distinct()
    padding_codes = [row.stock_code for row in items.orderBy("stock_code").take(k + 1)]
    complete = model.filter((F.col("rank") == k) & (F.col("similarity") > 0))
    incomplete = items.join(complete, "stock_code", "left_anti")
    padding = incomplete.select(
        "stock_code",
        F.explode(F.lit(padding_codes).cast("ARRAY<STRING>")).alias("neighbor_code"),
        F.lit(0.0).alias("similarity"),
    ).filter(F.col("stock_code") != F.col("neighbor_code"))
    merged = (
        padding.unionByName(model.drop("rank"))
        .repartition("stock_code")
        .groupBy("stock_code", "neighbor_code")
        .agg(F.max("similarity").alias("similarity"))
    )
    return _rank_neighbors(merged, k)


def stale_items(
    model: DataFrame, ownership: DataFrame, new_pairs: DataFrame
) -> DataFrame:
    """Return items whose neighbors may have changed now that ``ownership`` includes ``new_pairs``.

    Similarity can increase only between two items owned by a customer with a new item. It can
    decrease only when an item gains an owner, which affects only the lists containing that item.
    """
    may_increase = semi_join(ownership, new_pairs, ["customer_id"])
    items_with_new_owners = new_pairs.select(F.col("stock_code").alias("neighbor_code"))
    may_decrease = semi_join(model, items_with_new_owners, ["neighbor_code"])
    return (
        may_increase.select("stock_code")
        .union(may_decrease.select("stock_code"))
        .distinct()
    )


def update_neighbors(
    model: DataFrame, ownership: DataFrame, new_pairs: DataFrame, k: int
) -> DataFrame:
    """Update ``model`` to match ``ownership``, recomputing only lists ``new_pairs`` may affect."""
    stale = materialize(stale_items(model, ownership, new_pairs), "stale-items")
    unchanged = model.join(stale, "stock_code", "left_anti")
    return unchanged.unionByName(item_neighbors(ownership, k, only=stale))


def find_rank_changes(old_model: DataFrame, new_model: DataFrame) -> DataFrame:
    """Return pairs whose rank differs between two models. A null rank means the pair is absent."""
    old = old_model.select(
        "stock_code", "neighbor_code", F.col("rank").alias("old_rank")
    )
    new = new_model.withColumnsRenamed(
        {"rank": "new_rank", "similarity": "new_similarity"}
    )
    joined = old.join(new, ["stock_code", "neighbor_code"], "full")
    return joined.filter(~F.col("old_rank").eqNullSafe(F.col("new_rank")))


def _to_basket_entries(ownership: DataFrame) -> DataFrame:
    return ownership.withColumnsRenamed({"customer_id": "basket", "stock_code": "item"})


def _pair_cosine() -> Column:
    return cosine(F.col("common"), F.col("item_total"), F.col("other_total"))


def _pairs_to_neighbors(
    pairs: DataFrame, decimals: int = SIMILARITY_DECIMALS
) -> DataFrame:
    return pairs.select(
        F.col("item").alias("stock_code"),
        "rank",
        F.col("other").alias("neighbor_code"),
        round_half_up(_pair_cosine(), decimals).alias("similarity"),
    )


def _rank_neighbors(scored: DataFrame, k: int) -> DataFrame:
    ranked = top_per_key(
        scored, ["stock_code"], [F.desc("similarity"), "neighbor_code"], k
    )
    return ranked.select("stock_code", "rank", "neighbor_code", "similarity")
