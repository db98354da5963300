"""Skew-tolerant helpers for per-key aggregation, joins and ranking."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize, get_shuffle_partitions

RANGE_CHUNK_SIZE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Column | str,
) -> DataFrame:
    """Return one row per key, with ``value_cols`` from the row with the smallest ``order_by``.

    All values, including nulls, come from that row, and null keys form their own group. Using an
    aggregate rather than a window lets Spark reduce hot keys before the shuffle.
    """
    first = F.min_by(F.struct(*value_cols), order_by).alias("first")
    return df.groupBy(*keys).agg(first).select(*keys, "first.*")


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_by: Column | str,
) -> DataFrame:
    """Like ``first_per_key``, but use the row with the largest ``order_by``."""
    last = F.max_by(F.struct(*value_cols), order_by).alias("last")
    return df.groupBy(*keys).agg(last).select(*keys, "last.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order_by``, with a 1-based ``rank`` column.

    Spark pushes small limits below the shuffle, so a hot key's rows never all reach one task. Above
    Spark's threshold, this function does the same by first taking the top ``k`` per salted key.
    """

    def select_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = select_top_k(
            df, *keys, hash_bucket(df.columns, get_shuffle_partitions(spark))
        )
    return select_top_k(df, *keys)


def hash_bucket(columns: Sequence[Column | str], n_buckets: Column | int) -> Column:
    """Hash ``columns`` to a bucket in ``[0, n_buckets)`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("INT")


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance a DataFrame just grouped or joined by a key, ahead of a skewed join on that key.

    Adaptive query execution splits skewed partitions only if both sides of the join come directly
    from a shuffle, which is not the case for a side that is already partitioned by the join key.
    """
    return df.hint("rebalance")


def skew_join(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``aggregated``, which was just grouped by ``keys``."""
    return df.join(prepare_for_skew_join(aggregated), list(keys), how)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``, tolerating skew on either side."""
    return skew_join(df, other.select(*keys).distinct(), keys, "left_semi")


def filter_to_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``existing``, which must be unique by key, to the keys present in ``batch``.

    Joining a batch to this result instead of the full table lets Spark broadcast the batch's keys
    when there are few of them, so a small batch does not shuffle a large table.
    """
    return existing.join(batch.select(*keys).distinct(), list(keys), "left_semi")


def find_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``existing``. Both must be unique by key."""
    matched = existing.join(batch.select(*keys), list(keys), "left_semi")
    return batch.join(matched.select(*keys), list(keys), "left_anti")


def with_match_flag(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking keys found in ``other``, which must be unique by key."""
    flagged_keys = other.select(*keys, F.lit(True).alias(flag_col))
    return df.join(flagged_keys, list(keys), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Each side is read twice.

    Each key's rows are hashed into tiles of about ``tile_size``, and each pair of tiles is joined
    as a separate grid cell. A row is replicated once per tile on the other side; most keys have
    only one tile.
    """
    sides = {"left": left, "right": right}
    tagged = union_all(
        df.select(*keys, F.lit(s).alias("side")) for s, df in sides.items()
    )
    counts = [
        F.ceil(F.count_if(F.col("side") == s) / tile_size).alias(f"{s}_tiles")
        for s in sides
    ]
    grids = (
        tagged.groupBy(*keys)
        .agg(*counts)
        .filter(F.greatest("left_tiles", "right_tiles") > 1)
    )
    join_keys = [*keys, "left_tile", "right_tile"]

    def salt_side(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        n_tiles, n_other_tiles = (
            F.coalesce(f"{s}_tiles", F.lit(1)).cast("INT") for s in (side, other_side)
        )
        salted = skew_join(df, grids, keys).filter(n_other_tiles > 0)
        salted = salted.select(
            *df.columns,
            hash_bucket(df.columns, n_tiles).alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), n_other_tiles - 1)).alias(
                f"{other_side}_tile"
            ),
        )
        # Cells have small inputs but large outputs, so set the partition count explicitly.
        return salted.repartition(get_shuffle_partitions(df.sparkSession), *join_keys)

    joined = salt_side("left", "right").join(
        salt_side("right", "left").hint("merge"), join_keys
    )
    return joined.drop("left_tile", "right_tile")


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number, collecting only per-partition counts to the driver."""
    ordered = _sort_into_blocks(df, order_by)
    blocks = ordered.groupBy("block").agg(F.count("*"), F.max("serial")).collect()
    offsets = [0] * (max((row.block for row in blocks), default=0) + 1)
    position = 0
    for block, n_rows, last_serial in sorted(blocks):
        position += n_rows
        offsets[block] = position - last_serial
    offset = F.lit(offsets)[F.col("block")]
    return ordered.select(*df.columns, (F.col("serial") + offset).alias(output_col))


def with_position_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each non-null key's rows from 1. Unlike ``row_number``, a key may span partitions."""
    ordered = _sort_into_blocks(df, [*keys, *order_by])
    numbered = skew_join(
        ordered, compute_block_offsets(ordered, keys), [*keys, "block"]
    )
    return numbered.select(
        *df.columns, (F.col("serial") + F.col("offset")).alias(output_col)
    )


def compute_block_offsets(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute each ``block``'s ``offset`` from its consecutive ``serial`` values to row numbers.

    Row numbers start at 1 for each key and continue across its blocks. ``extra_aggs`` are
    additional per-block aggregates. The running total processes only one row per block.
    """
    blocks = df.groupBy(*keys, "block").agg(
        F.count("*").alias("n_rows"), F.max("serial").alias("last_serial"), *extra_aggs
    )
    last_position = F.sum("n_rows").over(Window.partitionBy(*keys).orderBy("block"))
    offsets = blocks.withColumn("offset", last_position - F.col("last_serial"))
    return offsets.drop("n_rows", "last_serial")


def explode_range(df: DataFrame, end_col: str, output_col: str) -> DataFrame:
    """Explode each row over ``output_col`` = 1 to ``end_col``; long ranges span multiple tasks."""
    starts = F.sequence(
        F.lit(1).cast("BIGINT"), F.col(end_col), F.lit(RANGE_CHUNK_SIZE)
    )
    chunks = df.filter(F.col(end_col) >= 1).withColumn("start", F.explode(starts))
    chunks = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    stop = F.least(F.col("start") + (RANGE_CHUNK_SIZE - 1), F.col(end_col))
    return chunks.select(
        *df.columns, F.explode(F.sequence("start", stop)).alias(output_col)
    )


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into range partitions (``block``), with consecutive ``serial`` values within each."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {
        "block": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(id_cols), "ordered")
