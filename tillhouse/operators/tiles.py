"""Tiled pair generation: basket members are paired in bounded-size cells, for any basket size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import hash_bucket, skew_join
from tillhouse.session import get_shuffle_partitions

TILE_SIZE = 512

_PAIR_COLUMNS = ("low", "high", "low_position", "high_position")


def oversized_baskets(members: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return ``(basket, size)`` for baskets with more than ``tile_size`` members."""
    sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    return sizes.filter(F.col("size") > tile_size)


def generate_tiled_pairs(
    members: DataFrame,
    oversized: DataFrame | None,
    tile_size: int = TILE_SIZE,
    flag: str | None = None,
) -> DataFrame:
    """Generate each unordered pair of ``member`` values once per ``basket``.

    Baskets in ``oversized`` are hashed into tiles, and each pair of tiles forms a cell that can run
    as a separate task. Pass None if no basket is oversized. ``flag`` names a boolean field of the
    members; if given, only pairs with at least one flagged member are generated.

    Returns ``low < high``, with their zero-based positions among the sorted members of their cell.
    """
    if oversized is None:
        cell_key = ["basket"]
        belongs_to_cell = F.lit(True)
        cell_members = members.select("basket", F.struct("member").alias("slot"))
    else:
        cell_key = ["basket", "row", "column"]
        belongs_to_cell = (F.col("row") == F.col("column")) | (
            F.col("a.tile") != F.col("b.tile")
        )
        cell_members = _replicate_to_cells(members, oversized, tile_size)
    # Cells are small but explode into many pairs, so set the partition count explicitly.
    cells = (
        cell_members.repartition(
            get_shuffle_partitions(members.sparkSession), *cell_key
        )
        .groupBy(*cell_key)
        .agg(F.sort_array(F.collect_list("slot")).alias("slots"))
    )
    slots = F.col("slots")
    i = F.col("i")
    j = F.col("j")
    left_members = cells.select("*", F.posexplode(slots).alias("i", "a"))
    output_columns = [F.col("a.member"), F.col("b.member"), i, j]
    if flag:
        flagged = left_members.filter(output_columns[0][flag])
        pairs = flagged.select("*", F.posexplode(slots).alias("j", "b"))
        pairs = pairs.filter((i < j) | ~output_columns[1][flag])
        swapped_columns = [output_columns[1], output_columns[0], j, i]
        output_columns = [
            F.when(i < j, column).otherwise(swapped)
            for column, swapped in zip(output_columns, swapped_columns)
        ]
    else:
        right_members = F.posexplode(F.slice(slots, i + 2, F.size(slots))).alias(
            "gap", "b"
        )
        pairs = left_members.select("*", right_members).withColumn(
            "j", i + 1 + F.col("gap")
        )
    return pairs.filter(belongs_to_cell).select(output_columns).toDF(*_PAIR_COLUMNS)


def split_into_tiles(
    members: DataFrame, oversized: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Split each basket into one or more bounded-size arrays, returning ``(basket, members)``."""
    tile = hash_bucket(["member"], _tile_count(tile_size))
    tiles = skew_join(members, oversized, ["basket"]).groupBy("basket", tile)
    return tiles.agg(F.collect_list("member").alias("members")).select(
        "basket", "members"
    )


def _tile_count(tile_size: int) -> Column:
    return F.coalesce(F.ceil(F.col("size") / tile_size), F.lit(1)).cast("INT")


def _replicate_to_cells(
    members: DataFrame, oversized: DataFrame, tile_size: int
) -> DataFrame:
    """Replicate each member to every ``(row, column)`` cell that includes its tile."""
    n_tiles = _tile_count(tile_size)
    replicated = skew_join(members, oversized, ["basket"]).select(
        "basket",
        F.struct("member", hash_bucket(["member"], n_tiles).alias("tile")).alias(
            "slot"
        ),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other_tile"),
    )
    return replicated.select(
        "basket",
        F.least("slot.tile", "other_tile").alias("row"),
        F.greatest("slot.tile", "other_tile").alias("column"),
        "slot",
    )
