"""Compute corpus-wide token offsets with a two-pass prefix sum."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import create_small_dataframe


def with_global_start(df: DataFrame) -> DataFrame:
    """Convert ``start`` from a partition-local token offset to a global one.

    On input, ``start`` is the sum of ``n_tokens`` over the preceding rows of the same ``part``.
    ``part`` identifies the task that wrote the row, so only one value per task is collected and
    broadcast. ``df`` must be materialized, as recomputing it could partition the rows differently.
    """
    totals = dict(sorted(df.groupBy("part").agg(F.sum("n_tokens")).collect()))
    offsets = zip(totals, accumulate(totals.values(), initial=0))
    records = [{"part": part, "part_start": start} for part, start in offsets]
    part_starts = create_small_dataframe(
        df.sparkSession, records, "part BIGINT, part_start BIGINT"
    )
    return (
        df.join(F.broadcast(part_starts), "part")
        .withColumn("start", F.col("part_start") + F.col("start"))
        .drop("part", "part_start")
    )
