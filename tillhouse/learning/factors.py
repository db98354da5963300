"""Recommendations from customer and item factors, learned by implicit-feedback ALS."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.operators.grouping import (
    hash_bucket,
    skew_join,
    top_per_key,
    with_position,
)
from tillhouse.operators.recommend import select_top_offers
from tillhouse.operators.sets import equal_sets
from tillhouse.session import run_in_parallel, materialize, get_shuffle_partitions
from tillhouse.sources.warehouse import Warehouse

CUSTOMER_FACTORS = "customer_factors"
ITEM_FACTORS = "item_factors"

CONFIDENCE, REGULARIZATION = 10.0, 0.1

ROWS_PER_SHARD = 50_000
"""Approximate maximum number of purchases of one customer or item processed in a single task."""

BLOCK_SIZE = 1024
"""Items per block, and the approximate maximum number of customers scored against one per call."""


@dataclass(frozen=True)
class FactorModel:
    """``(customer_id, factors)`` and ``(stock_code, factors)`` tables, scored by dot product."""

    customers: DataFrame
    items: DataFrame

    def save(self, warehouse: Warehouse) -> "FactorModel":
        """Overwrite both factor tables and return the model reloaded from them."""
        tables = {CUSTOMER_FACTORS: self.customers, ITEM_FACTORS: self.items}
        run_in_parallel(
            warehouse.spark, lambda name: warehouse.replace(name, tables[name]), tables
        )
        return self.load(warehouse)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "FactorModel":
        return cls(warehouse.read(CUSTOMER_FACTORS), warehouse.read(ITEM_FACTORS))


def train(
    ownership: DataFrame,
    rank: int = 24,
    iterations: int = 6,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> FactorModel:
    """Fit factors to a non-empty, stored or materialized ``ownership``.

    MLlib processes all purchases of a key in one task, so hot keys are sharded and its output is
    used only for initialization. The final least-squares steps then solve for every item's and
    customer's factors from all of its purchases, regardless of their number.
    """
    spark = ownership.sparkSession
    keys = ["customer_id", "stock_code"]
    shards = run_in_parallel(
        spark, lambda key: _assign_shard_ids(ownership, key, rows_per_shard), keys
    )

    ratings = ownership.withColumn("rating", F.lit(1.0))
    for key in keys:
        ratings = ratings.join(shards[key].where(F.col("shard") == 0), key, "left")
        # Shard customers and items independently, or the shards would form disconnected components.
        index = F.col("id") + hash_bucket([F.lit(key), *keys], F.col("shards"))
        ratings = ratings.withColumn(f"{key}_index", index).drop(
            "id", "shard", "shards"
        )
    als = ALS(
        rank=rank, maxIter=iterations - 1, implicitPrefs=True, alpha=CONFIDENCE, seed=0
    )
    als.setRegParam(REGULARIZATION).setUserCol("customer_id_index").setItemCol(
        "stock_code_index"
    )
    als_model = als.setNumBlocks(spark.sparkContext.defaultParallelism).fit(ratings)

    mean_factors = F.array(
        *[F.avg(F.col("features")[index]) for index in range(rank)]
    ).alias("factors")
    initial_factors = (
        als_model.userFactors.join(shards["customer_id"], "id")
        .groupBy("customer_id")
        .agg(mean_factors)
    )
    items = solve_least_squares(
        ownership, materialize(initial_factors, "factors"), "stock_code", rows_per_shard
    )
    return FactorModel(
        solve_least_squares(ownership, items, "customer_id", rows_per_shard), items
    )


def solve_least_squares(
    ownership: DataFrame,
    fixed_factors: DataFrame,
    key: str,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Solve for the factors of each ``key``, given the other side's stored ``fixed_factors``.

    The solution depends only on the Gram matrix of the key's purchases. Each shard is QR-reduced to
    a small triangular matrix with the same Gram matrix, so sharding does not affect the result.
    """
    other_key = fixed_factors.columns[0]

    def compute_partial_grams(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for matrix in (np.stack(batch["factors"].to_numpy()) for batch in batches):
            yield pd.DataFrame(enumerate((matrix.T @ matrix).ravel()))

    gram_entries = (
        fixed_factors.mapInPandas(compute_partial_grams, "cell INT, product DOUBLE")
        .groupBy("cell")
        .sum("product")
    )
    global_gram = np.array([value for _, value in sorted(gram_entries.collect())])
    rank = math.isqrt(len(global_gram))

    def reduce_shard(purchases: np.ndarray) -> np.ndarray:
        matrix = np.insert(purchases.reshape(-1, rank), rank, 1, axis=1)
        return (np.linalg.qr(matrix, "r") if len(matrix) > rank else matrix).ravel()

    def solve(reduced: np.ndarray) -> np.ndarray:
        gram = (matrix := reduced.reshape(-1, rank + 1)).T @ matrix
        penalty = REGULARIZATION * gram[rank, rank] * np.eye(rank)
        normal_matrix = (
            global_gram.reshape(rank, rank) + CONFIDENCE * gram[:rank, :rank] + penalty
        )
        # Round to single precision so that keys with identical purchases get identical factors.
        return np.linalg.solve(
            normal_matrix, (1 + CONFIDENCE) * gram[rank, :rank]
        ).astype(np.float32)

    def aggregate_factors(func: Callable, element_type: str) -> Column:
        array_udf = F.pandas_udf(
            lambda arrays: arrays.map(func), f"ARRAY<{element_type}>"
        )
        return (
            array_udf(F.flatten(F.collect_list("factors")))
            .cast("ARRAY<DOUBLE>")
            .alias("factors")
        )

    shard_counts = ownership.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_shard).alias("shards")
    )
    hot_keys = materialize(shard_counts.where(F.col("shards") > 1), "large-keys")
    n_partitions = max(
        get_shuffle_partitions(ownership.sparkSession),
        ownership.count() // ROWS_PER_SHARD,
    )
    unsharded = (
        ownership.join(hot_keys, key, "left_anti")
        .join(_downcast_factors(fixed_factors), other_key)
        .drop(other_key)
    )
    unsharded = _upcast_factors(unsharded.repartition(n_partitions, key)).groupBy(key)
    solved = unsharded.agg(
        aggregate_factors(lambda purchases: solve(reduce_shard(purchases)), "FLOAT")
    )
    if not hot_keys.isEmpty():
        sharded = ownership.join(hot_keys, key).join(fixed_factors, other_key)
        shards = sharded.groupBy(key, hash_bucket([other_key], F.col("shards")))
        reduced = shards.agg(aggregate_factors(reduce_shard, "DOUBLE")).groupBy(key)
        solved = solved.union(reduced.agg(aggregate_factors(solve, "FLOAT")))
    return materialize(solved, "factors")


def recommend(
    model: FactorModel, ownership: DataFrame, top_n: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each customer's exact ``top_n`` unowned items by score, without scoring every pair.

    Items are split into blocks by descending factor norm (Teflioudi et al., SIGMOD 2015). The first
    block sets a cutoff score for each customer. A score is bounded by the product of the two norms,
    so blocks whose norms are too small to reach the cutoff are pruned.
    """
    norm = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda acc, x: acc + x * x))
    items_with_norm = _prune_duplicate_items(model.items, ownership, top_n).withColumn(
        "length", norm
    )
    items = with_position(items_with_norm, [F.desc("length"), "stock_code"], "position")
    items = materialize(
        items.withColumn("block", F.ceil(F.col("position") / block_size).cast("INT")),
        "blocks",
    )
    customers = model.customers.withColumn("length", norm)

    def score_blocks(customer_blocks: DataFrame) -> DataFrame:
        return _top_n_per_block(customer_blocks, items, ownership, top_n, block_size)

    initial_offers = materialize(
        score_blocks(customers.withColumn("block", F.lit(1))), "first-block"
    )
    cutoffs = initial_offers.groupBy("customer_id").agg(
        F.when(F.count("*") == top_n, F.min("score")).alias("to_beat")
    )
    remaining_offers = score_blocks(
        _find_remaining_candidate_blocks(
            skew_join(customers, cutoffs, ["customer_id"]), items
        )
    )
    return select_top_offers(initial_offers.unionByName(remaining_offers), top_n)


def _downcast_factors(df: DataFrame) -> DataFrame:
    """Move ``factors`` to a single-precision column where the cast is lossless, halving their size."""
    float_factors = F.col("factors").cast("ARRAY<FLOAT>")
    is_lossless = float_factors.cast("ARRAY<DOUBLE>") == F.col("factors")
    return df.withColumns(
        {
            "single": F.when(is_lossless, float_factors),
            "factors": F.when(~is_lossless, F.col("factors")),
        }
    )


def _upcast_factors(df: DataFrame) -> DataFrame:
    """Restore double-precision ``factors`` after ``_downcast_factors``."""
    factors = F.coalesce("factors", F.col("single").cast("ARRAY<DOUBLE>"))
    return df.withColumn("factors", factors).drop("single")


def _assign_shard_ids(ownership: DataFrame, key: str, rows_per_shard: int) -> DataFrame:
    """Return ``(key, shard, shards, id)``, with consecutive integer ids for each key's shards."""
    n_shards = F.ceil(F.count("*") / rows_per_shard).cast("INT").alias("shards")
    sharded = ownership.groupBy(key).agg(n_shards)
    sharded = sharded.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    numbered = with_position(sharded, [key, "shard"], "id")
    return materialize(numbered.withColumn("id", F.col("id").cast("INT")), "ids")


def _prune_duplicate_items(
    items: DataFrame, ownership: DataFrame, top_n: int
) -> DataFrame:
    """Keep the first ``top_n`` codes with identical owners and factors; the rest cannot be offered."""
    owner_groups = equal_sets(
        ownership.select("stock_code", "customer_id").toDF("id", "element")
    )
    items_with_group = items.join(
        owner_groups.withColumnRenamed("id", "stock_code"), "stock_code"
    )
    candidates = top_per_key(
        items_with_group, ["first_id", "factors"], ["stock_code"], top_n
    )
    return materialize(candidates.select(items.columns), "item-factors")


def _find_remaining_candidate_blocks(
    customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return a row per customer and ``block`` after the first that could contain a better item.

    Norms are bucketed on a log scale with eight buckets per power of two, so the lookup table of
    each bucket's last block has a bounded size regardless of the number of items.
    """

    def bucketize_norm(norm: Column) -> Column:
        return F.floor(8 * F.log2(F.greatest(norm, F.lit(2.0**-64)))).cast("INT")

    bucket_ends = dict(
        items.groupBy(bucketize_norm(F.col("length"))).agg(F.max("block")).collect()
    )
    buckets_desc = range(max(bucket_ends), min(bucket_ends) - 1, -1)
    last_blocks = list(
        accumulate((bucket_ends.get(bucket, 1) for bucket in buckets_desc), max)
    )
    cutoff_bucket = bucketize_norm(
        F.try_divide(F.col("to_beat") * (1 - 1e-9), "length")
    )
    last_block = F.get(
        F.lit(last_blocks),
        max(bucket_ends) - F.greatest(cutoff_bucket, F.lit(min(bucket_ends))),
    )
    pending_customers = customers.withColumn("last_block", last_block).where(
        F.col("last_block") > 1
    )
    return pending_customers.withColumn(
        "block", F.explode(F.sequence(F.lit(2), "last_block"))
    )


def _top_n_per_block(
    customer_blocks: DataFrame,
    items: DataFrame,
    ownership: DataFrame,
    top_n: int,
    block_size: int,
) -> DataFrame:
    """Return the ``top_n`` highest-scoring unowned items for each customer-block pair.

    A block's customers are hashed into buckets (the ``party`` column). The block's items are
    replicated to each bucket, which is scored with a single matrix multiplication.
    """
    customer_blocks = materialize(
        customer_blocks.select("customer_id", "block", "factors"), "visits"
    )
    bucket_counts = customer_blocks.groupBy("block").agg(
        F.ceil(F.count("*") / block_size).alias("parties")
    )
    owned = (
        ownership.join(items.select("stock_code", "block", "position"), "stock_code")
        .groupBy("customer_id", "block")
        .agg(F.collect_list("position").alias("owned"))
    )
    customers = skew_join(
        customer_blocks.join(owned, ["customer_id", "block"], "left"),
        bucket_counts,
        ["block"],
    )
    customers = customers.withColumn(
        "party", hash_bucket(["customer_id"], F.col("parties"))
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("parties").cast("INT") - 1))
    n_partitions = get_shuffle_partitions(customer_blocks.sparkSession)
    candidate_items = skew_join(items, bucket_counts, ["block"], "inner").repartition(
        n_partitions, "position"
    )
    replicated_items = candidate_items.withColumn("party", all_buckets)

    def select_top_n(
        customers_pdf: pd.DataFrame, items_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        items_pdf = items_pdf.sort_values("stock_code")
        scores = (
            np.stack(customers_pdf["factors"])
            @ np.stack(items_pdf["factors"].to_numpy()).T
        )
        owned_positions = customers_pdf["owned"].explode().dropna()
        scores[
            owned_positions.index,
            pd.Index(items_pdf["position"]).get_indexer(owned_positions),
        ] = -np.inf
        offers_by_rank = []
        for _ in range(min(top_n, len(items_pdf))):
            best_indices = customers_pdf.index, scores.argmax(axis=1)
            codes = items_pdf["stock_code"].to_numpy()[best_indices[1]]
            offers_by_rank.append(
                customers_pdf[["customer_id"]].assign(
                    stock_code=codes, score=scores[best_indices]
                )
            )
            scores[best_indices] = -np.inf
        offers = pd.concat(offers_by_rank)
        return offers[offers["score"] > -np.inf]

    def group_by_bucket(df: DataFrame) -> GroupedData:
        # Both sides share lineage, so assign new column ids to avoid ambiguous references.
        aliased = df.toDF(*df.columns)
        return aliased.repartition(n_partitions, "block", "party").groupBy(
            "block", "party"
        )

    cogrouped = group_by_bucket(customers).cogroup(group_by_bucket(replicated_items))
    return cogrouped.applyInPandas(
        select_top_n, "customer_id BIGINT, stock_code STRING, score DOUBLE"
    )
