"""Item embeddings by iterative random projection (based on FastRP, Chen et al., CIKM 2019).

Each item starts as a random low-dimensional vector. Each step averages item vectors per customer,
then sets each item to the normalized sum of its customers' vectors, so items with similar buyers
get similar embeddings. The steps are joins and sums with map-side partial aggregation, so hot keys
do not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import skew_join
from tillhouse.session import materialize


def item_vectors(ownership: DataFrame, n_dims: int = 16, steps: int = 2) -> DataFrame:
    """Return ``(stock_code, n_owners, vector)`` with unit vectors. ``steps`` must be at least 1."""
    dim_cols = [f"x{index}" for index in range(n_dims)]
    initial_values = {
        dim: F.xxhash64("stock_code", F.lit(dim)) / 2.0**63 for dim in dim_cols
    }
    owned_vectors = ownership.withColumns(initial_values)
    for _ in range(steps):
        customer_vectors = owned_vectors.groupBy("customer_id").agg(
            *[F.avg(dim).alias(dim) for dim in dim_cols]
        )
        item_sums = (
            skew_join(ownership, customer_vectors, ["customer_id"])
            .groupBy("stock_code")
            .agg(
                F.count("*").alias("n_owners"),
                *[F.sum(dim).alias(dim) for dim in dim_cols],
            )
            .withColumn("length", _length(dim_cols))
        )
        normalized = {dim: F.col(dim) / F.col("length") for dim in dim_cols}
        items = materialize(item_sums.withColumns(normalized), "item-vectors")
        owned_vectors = ownership.join(items, "stock_code", "left")
    return items.select("stock_code", "n_owners", F.array(*dim_cols).alias("vector"))


def _length(dim_cols: list[str]) -> Column:
    return F.sqrt(sum(F.col(dim) * F.col(dim) for dim in dim_cols))
