"""Customer segmentation: k-means over the L2-normalized rows of the customer-item matrix.

A centroid has a weight for every item, so centroids stay in a DataFrame and are never collected.
Both steps of Lloyd's algorithm are then a join and a sum. The sums are exact, which keeps customers
with identical item sets in the same segment.
"""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.scores import exact_sum
from tillhouse.functions.totals import sum_if
from tillhouse.operators.grouping import hash_bucket
from tillhouse.session import materialize

MAX_ITERATIONS = 50
_WEIGHT_UNIT = 2.0**-24

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segments:
    """``members``: ``(customer_id, n_items, segment)``. ``means``: ``(stock_code, weights)``."""

    members: DataFrame
    means: DataFrame


def fit_segments(ownership: DataFrame, k: int, tolerance: float = 0.04) -> Segments:
    """Run k-means until the fraction of customers that would be reassigned is within ``tolerance``.

    If it does not converge in ``MAX_ITERATIONS``, log a warning and return the latest segments.
    """
    fingerprint = F.bit_xor(F.xxhash64("stock_code")).alias("fingerprint")
    customers = ownership.groupBy("customer_id").agg(
        F.count("*").alias("n_items"), fingerprint
    )
    assignments = materialize(
        customers.withColumn("segment", hash_bucket(["fingerprint"], k)), "segments"
    )
    sizes = _sizes(assignments)
    for _ in range(MAX_ITERATIONS):
        members = assignments.select(*customers.columns, "segment")
        centroids = materialize(
            _compute_centroids(ownership, members, sizes, k), "segment-means"
        )
        previous = members.withColumnRenamed("segment", "before")
        assignments = materialize(
            previous.join(assign(ownership, centroids), "customer_id"), "segments"
        )

        transitions = assignments.groupBy("before", "segment").count().collect()
        n_reassigned = sum(n for source, target, n in transitions if source != target)
        can_split = (
            len(sizes) < k and not _filter_off_centroid_members(assignments).isEmpty()
        )
        if n_reassigned <= tolerance * sum(sizes.values()) and not can_split:
            break
        sizes = Counter()
        for _, target, n in transitions:
            sizes[target] += n
        if len(sizes) < k:
            assignments = _reseed_empty_segment(
                assignments, min(set(range(k)) - set(sizes))
            )
            sizes = _sizes(assignments)
    else:
        log.warning(
            "segments have not converged: %d customers would still move", n_reassigned
        )
    return Segments(members.select("customer_id", "n_items", "segment"), centroids)


def assign(ownership: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each ``customer_id`` with its nearest ``segment`` and squared centroid ``distance``."""
    weights = centroids.select(F.posexplode("weights").alias("segment", "weight"))
    squared_norms = (
        weights.groupBy("segment").agg(F.sum(F.col("weight") ** 2)).collect()
    )
    candidates = []
    for segment, squared_norm in squared_norms:
        if squared_norm > 0:
            weight = F.coalesce(F.col("weights")[segment], F.lit(0.0))
            distance = 1 + squared_norm - 2 * exact_sum(weight) / F.sqrt(F.count("*"))
            candidates.append(
                F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
            )
    nearest = F.array_min(
        F.array(*candidates).cast("ARRAY<STRUCT<distance: DOUBLE, segment: INT>>")
    )
    return (
        ownership.join(centroids, "stock_code", "left")
        .groupBy("customer_id")
        .agg(nearest.alias("nearest"))
        .select("customer_id", "nearest.segment", "nearest.distance")
    )


def _sizes(members: DataFrame) -> dict[int, int]:
    return dict(members.groupBy("segment").count().collect())


def _compute_centroids(
    ownership: DataFrame, members: DataFrame, sizes: dict[int, int], k: int
) -> DataFrame:
    quantized_weight = F.floor(1 / F.sqrt("n_items") / _WEIGHT_UNIT + 0.5)
    weights = [
        sum_if(F.col("segment") == segment, quantized_weight)
        * (_WEIGHT_UNIT / sizes.get(segment, 1))
        for segment in range(k)
    ]
    member_items = ownership.join(members, "customer_id", "left")
    return member_items.groupBy("stock_code").agg(F.array(*weights).alias("weights"))


def _filter_off_centroid_members(members: DataFrame) -> DataFrame:
    return members.filter(F.col("distance") > 1e-6)


def _reseed_empty_segment(members: DataFrame, empty_segment: int) -> DataFrame:
    """Reseed an empty segment with the customers whose item set is farthest from its centroid."""
    farthest = (
        _filter_off_centroid_members(members)
        .orderBy(F.desc("distance"), "fingerprint")
        .take(1)
    )
    is_farthest = F.col("fingerprint").isin([row.fingerprint for row in farthest])
    segment = F.when(is_farthest, empty_segment).otherwise(F.col("segment"))
    return members.withColumn("segment", segment)
