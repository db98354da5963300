"""Item-based collaborative filtering: generate ranked offers from a neighbor model.

The neighbors of each owned item become candidates. An unowned candidate's score is the sum of its
similarities to the items that generated it. Neighbor lists are truncated before owned items are
removed, so a customer can get fewer offers than requested. Ties go to the smaller stock code.

``ownership`` and ``model`` should be stored or materialized tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.scores import exact_sum
from tillhouse.operators.grouping import (
    explode_range,
    hash_bucket,
    skew_join,
    top_per_key,
    with_position,
)
from tillhouse.operators.neighbors import DEFAULT_TOP_N
from tillhouse.operators.purchases import (
    CUSTOMER_ITEM_KEY,
    count_items_per_customer,
    count_owners_per_item,
    with_later_purchase,
)
from tillhouse.session import materialize, get_shuffle_partitions

OWNED_PER_TASK = 40_000
"""Approximate maximum number of owned items whose candidates are aggregated in one task."""

NEIGHBORS_PER_ROW = 256
"""Maximum number of neighbors shuffled with a purchase in a single array."""


def nominations(ownership: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row per ``owned_code`` and candidate ``stock_code``, with the model's columns."""
    owned = ownership.withColumnRenamed("stock_code", "owned_code")
    neighbors = model.withColumnRenamed("stock_code", "owned_code")
    neighbors = neighbors.withColumnRenamed("neighbor_code", "stock_code")
    return owned.join(neighbors, "owned_code")


def exclude_owned(candidates: DataFrame, ownership: DataFrame) -> DataFrame:
    """Drop candidates that the customer has already bought.

    Rows are shuffled by customer rather than by pair, preserving runs that compress well.
    """
    partitioned, salt_cols = _CustomerPartitioning(ownership).gather(
        _union_with_owned(candidates, ownership, ["customer_id"])
    )
    owned_count = F.count("owned").over(
        Window.partitionBy(*CUSTOMER_ITEM_KEY, *salt_cols)
    )
    value_cols = [name for name in candidates.columns if name not in CUSTOMER_ITEM_KEY]
    return (
        partitioned.withColumn("owned", owned_count)
        .filter(F.col("owned") == 0)
        .select(*CUSTOMER_ITEM_KEY, *value_cols)
    )


def aggregate_unowned_candidates(
    candidates: DataFrame,
    ownership: DataFrame,
    *agg_exprs: Column,
    per: Sequence[str] = ("customer_id",),
    parts: int | None = None,
) -> DataFrame:
    """Aggregate the candidate rows of each unowned item into ``(*per, stock_code, *agg_exprs)``.

    A single shuffle co-locates each customer's candidates and purchases. Owned-item filtering,
    aggregation and top-N pruning then run before any further shuffle. Customers too large for one
    task are salted by ``stock_code``. If neighbor list length is unbounded, pass ``parts`` to split
    every customer into that many salt buckets.
    """
    partitioned, salt_cols = _CustomerPartitioning(ownership).gather(
        _union_with_owned(candidates, ownership, per), parts
    )
    return _aggregate_and_drop_owned(
        partitioned, [*per, "stock_code", *salt_cols], agg_exprs
    ).drop(*salt_cols)


def score_candidates(ownership: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(customer_id, stock_code, nominations, score)`` for every unowned candidate.

    Each purchase is shuffled with its neighbors as an array, which is exploded only after the
    shuffle. If any customer needs salting, candidates are shuffled as individual rows instead.
    """
    agg_exprs = F.count("*").alias("nominations"), exact_sum(F.col("similarity")).alias(
        "score"
    )
    partitioning = _CustomerPartitioning(ownership)
    if partitioning.is_divided:
        return aggregate_unowned_candidates(
            nominations(ownership, model), ownership, *agg_exprs
        )
    return _aggregate_and_drop_owned(
        _partition_candidates_by_customer(ownership, model, partitioning.tasks),
        CUSTOMER_ITEM_KEY,
        agg_exprs,
    )


def select_top_offers(
    scores: DataFrame, top_n: int, per: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return ``(*per, rank, stock_code, score)`` for the ``top_n`` highest scores per group."""
    ranked = top_per_key(scores, per, [F.desc("score"), "stock_code"], top_n)
    return ranked.select(*per, "rank", "stock_code", "score")


def recommend(
    ownership: DataFrame, model: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return up to ``top_n`` offers per customer as ``(customer_id, rank, stock_code, score)``."""
    return select_top_offers(score_candidates(ownership, model), top_n)


def reasons(offers: DataFrame, ownership: DataFrame, model: DataFrame) -> DataFrame:
    """Return the owned items that contribute to each offer. Their similarities sum to its score.

    Each purchase is joined to a 64-bit Bloom filter of its customer's offers, with two hashes per
    offer. Candidates that fail the filter cannot be offers and are dropped before the shuffle.
    """
    offers = materialize(offers.select(*CUSTOMER_ITEM_KEY, "rank"), "offers")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("BIGINT"),
            hash_bucket([*CUSTOMER_ITEM_KEY, F.lit(seed)], 64),
        )
        for seed in range(2)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filters = offers.groupBy("customer_id").agg(F.bit_or(bitmask).alias("word"))
    owned_with_filters = skew_join(ownership, bloom_filters, ["customer_id"], "inner")
    contributions = nominations(owned_with_filters, model.drop("rank"))
    explanations = contributions.filter(
        F.col("word").bitwiseAND(bitmask) == bitmask
    ).join(offers, list(CUSTOMER_ITEM_KEY))
    return explanations.select(*CUSTOMER_ITEM_KEY, "owned_code", "rank", "similarity")


def select_item_audiences(scores: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` highest-scoring customers for each item."""
    ranked = top_per_key(scores, ["stock_code"], [F.desc("score"), "customer_id"], size)
    return ranked.select("stock_code", "rank", "customer_id", "score")


def compute_exposure(
    offers: DataFrame, ownership: DataFrame, product: DataFrame
) -> DataFrame:
    """Count the owners, offers and first-ranked offers for each product."""
    offer_counts = offers.groupBy("stock_code").agg(
        F.count("*").alias("n_recommended"),
        F.count_if(F.col("rank") == 1).alias("n_first"),
    )
    return (
        product.select("stock_code")
        .join(count_owners_per_item(ownership), "stock_code", "left")
        .join(offer_counts, "stock_code", "left")
        .fillna(0)
    )


def recommend_popular_items(
    target_customers: DataFrame, exclusions: DataFrame, ownership: DataFrame, top_n: int
) -> DataFrame:
    """Recommend the ``top_n`` most owned items not in ``exclusions`` to each target customer.

    A customer with m exclusions only needs the m + ``top_n`` most owned items, so the work is
    linear in the exclusions. Other customers' exclusions are dropped first, without a shuffle if
    few target customers have any. Returns ``(customer_id, rank, stock_code)``.
    """
    popularity_order = [F.desc("n_owners"), "stock_code"]
    popularity_ranks = with_position(
        count_owners_per_item(ownership), popularity_order, "position"
    ).drop("n_owners")
    depths = target_customers.join(
        count_items_per_customer(exclusions), "customer_id", "left"
    ).select("customer_id", (F.coalesce("n_items", F.lit(0)) + top_n).alias("depth"))
    depths = materialize(depths, "depths")
    customers_with_exclusions = materialize(
        depths.filter(F.col("depth") > top_n).select("customer_id"), "limited"
    )
    exclusions = materialize(
        exclusions.join(customers_with_exclusions, "customer_id", "left_semi"),
        "excluded",
    )
    candidates = explode_range(depths, "depth", "position").join(
        popularity_ranks, "position"
    )
    ranked = top_per_key(
        exclude_owned(candidates, exclusions), ["customer_id"], ["position"], top_n
    )
    return ranked.select("customer_id", "rank", "stock_code")


def fill_with_popular(
    offers: DataFrame,
    customer: DataFrame,
    ownership: DataFrame,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Pad each customer's ``similar`` offers to ``top_n`` with ``popular`` fallback items."""
    offers = materialize(offers.join(customer, "customer_id", "left_semi"), "offers")
    offer_counts = count_items_per_customer(offers).withColumnRenamed(
        "n_items", "given"
    )
    customers_with_counts = (
        customer.select("customer_id")
        .join(offer_counts, "customer_id", "left")
        .fillna({"given": 0})
    )
    fallback_customers = customers_with_counts.filter(F.col("given") < top_n)
    exclusions = ownership.select(*CUSTOMER_ITEM_KEY).union(
        offers.select(*CUSTOMER_ITEM_KEY)
    )
    fallback_offers = (
        recommend_popular_items(fallback_customers, exclusions, ownership, top_n)
        .join(fallback_customers, "customer_id")
        .withColumn("rank", (F.col("rank") + F.col("given")).cast("INT"))
        .filter(F.col("rank") <= top_n)
        .withColumn("source", F.lit("popular"))
    )
    similar_offers = offers.withColumn("source", F.lit("similar"))
    all_offers = similar_offers.unionByName(fallback_offers, allowMissingColumns=True)
    return all_offers.select("customer_id", "rank", "stock_code", "source", "score")


def evaluate_list_sizes(
    ownership: DataFrame, model: DataFrame, later_lines: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Count the offers bought in ``later_lines`` for each ``top_n`` in ``sizes``.

    ``model`` must have neighbors up to the largest size. All sizes are scored in a single pass.
    """
    score_exprs = [
        F.struct(
            F.lit(size).alias("top_n"),
            exact_sum(F.when(F.col("rank") <= size, F.col("similarity"))).alias(
                "score"
            ),
        )
        for size in sizes
    ]
    scores = (
        aggregate_unowned_candidates(
            nominations(ownership, model),
            ownership,
            F.array(*score_exprs).alias("scores"),
        )
        .select(*CUSTOMER_ITEM_KEY, F.inline("scores"))
        .filter(F.col("score").isNotNull())
    )
    offers = select_top_offers(scores, max(sizes), per=["customer_id", "top_n"])
    per_customer = (
        with_later_purchase(offers.filter(F.col("rank") <= F.col("top_n")), later_lines)
        .groupBy("top_n", "customer_id")
        .agg(F.count("*").alias("offers"), F.count_if("bought_later").alias("hits"))
    )
    totals = per_customer.groupBy("top_n").agg(
        F.sum("offers").alias("n_recommended"),
        F.sum("hits").alias("n_hits"),
        F.count("*").alias("n_customers"),
        F.count_if(F.col("hits") > 0).alias("n_customers_hit"),
    )
    all_sizes = model.sparkSession.range(1).select(
        F.explode(F.lit(list(sizes))).alias("top_n")
    )
    return (
        all_sizes.join(totals, "top_n", "left")
        .fillna(0)
        .withColumn("hit_share", F.try_divide("n_hits", "n_recommended"))
    )


class _CustomerPartitioning:
    """Partitions customers across ``tasks``; ``is_divided`` is true if any needs salting."""

    def __init__(self, ownership: DataFrame):
        self._sizes = count_items_per_customer(ownership)
        n_owned, max_items = self._sizes.agg(F.sum("n_items"), F.max("n_items")).first()
        self.tasks = max(
            get_shuffle_partitions(ownership.sparkSession),
            (n_owned or 0) // OWNED_PER_TASK,
        )
        self.is_divided = (max_items or 0) > OWNED_PER_TASK

    def gather(
        self, df: DataFrame, parts: int | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Repartition to co-locate each customer-item pair; also return the salt column names."""
        salt_cols = []
        if self.is_divided:
            n_buckets = F.ceil(F.col("n_items") / OWNED_PER_TASK).alias("shares")
            skewed_customers = self._sizes.select("customer_id", n_buckets).filter(
                F.col("shares") > 1
            )
            df = df.join(
                materialize(skewed_customers, "large-customers"), "customer_id", "left"
            )
            salt = hash_bucket(["stock_code"], F.coalesce("shares", F.lit(1)))
            df = df.withColumn("share", salt).drop("shares")
            salt_cols.append("share")
        if parts:
            df = df.withColumn("part", hash_bucket(CUSTOMER_ITEM_KEY, parts))
            salt_cols.append("part")
        return df.repartition(self.tasks, "customer_id", *salt_cols), salt_cols


def _union_with_owned(
    candidates: DataFrame, ownership: DataFrame, per: Sequence[str]
) -> DataFrame:
    """Union candidates with purchases. ``owned`` is non-null only on the purchase rows."""
    owned = ownership.select(*per, "stock_code", F.lit(True).alias("owned")).dropna(
        subset=CUSTOMER_ITEM_KEY
    )
    return candidates.unionByName(owned, allowMissingColumns=True)


def _partition_candidates_by_customer(
    ownership: DataFrame, model: DataFrame, n_partitions: int
) -> DataFrame:
    """Return candidates and purchases as in ``_union_with_owned``, partitioned by customer."""
    chunks = model.groupBy("stock_code", F.ceil(F.col("rank") / NEIGHBORS_PER_ROW))
    neighbor_lists = chunks.agg(
        F.collect_list(F.struct("neighbor_code", "similarity")).alias("list")
    )
    neighbor_lists = neighbor_lists.select(
        "stock_code", "list.neighbor_code", "list.similarity"
    )
    owned_with_neighbors = ownership.select(*CUSTOMER_ITEM_KEY).join(
        neighbor_lists, "stock_code", "left"
    )
    codes = F.concat(F.array("stock_code"), F.coalesce("neighbor_code", F.array()))
    exploded = owned_with_neighbors.repartition(n_partitions, "customer_id").select(
        "customer_id", "similarity", F.posexplode(codes).alias("place", "stock_code")
    )
    position = F.col("place")
    has_keys = F.isnotnull("customer_id") & F.isnotnull("stock_code")
    return exploded.filter((position > 0) | has_keys).withColumns(
        {
            "similarity": F.get("similarity", position - 1),
            "owned": F.when(position == 0, True),
        }
    )


def _aggregate_and_drop_owned(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(*agg_exprs, F.count("owned").alias("owned"))
    return aggregated.filter(F.col("owned") == 0).drop("owned")
