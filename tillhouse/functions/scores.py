"""Similarity calculations that are deterministic regardless of partitioning.

Floating-point sums depend on the order of their terms, and a last-bit difference can change which
of two tied products ranks in the top N. Similarities therefore use fixed-point precision and are
summed as integers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SIMILARITY_DECIMALS = 12


def cosine(dot: Column, left_total: Column, right_total: Column) -> Column:
    """Compute the cosine similarity of two vectors from their dot product and squared norms."""
    return dot / F.sqrt(left_total.cast("DOUBLE") * right_total)


def jaccard(common: Column, left_size: Column, right_size: Column) -> Column:
    """Compute the Jaccard similarity of two sets: intersection size divided by union size."""
    return common / (left_size + right_size - common)


def _to_fixed_point(value: Column, decimals: int) -> Column:
    return F.floor(value * 10.0**decimals + 0.5)


def round_half_up(value: Column, decimals: int = SIMILARITY_DECIMALS) -> Column:
    """Round a non-negative double to ``decimals`` decimal places, with ties rounded up."""
    return _to_fixed_point(value, decimals) / 10.0**decimals


def exact_sum(similarity: Column) -> Column:
    """Sum similarities as fixed-point integers to avoid accumulating floating-point error."""
    return (
        F.sum(_to_fixed_point(similarity, SIMILARITY_DECIMALS))
        / 10.0**SIMILARITY_DECIMALS
    )
