"""Finding equal and similar sets without comparing all those that share an element.

``sets`` are distinct rows of ``(id, element)``: a customer's items, an item's owners or the words
of a description. They are read several times, so pass a stored or materialized table. A set of any
size is safe: it becomes an array only if it is known to be small.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.scores import cosine
from tillhouse.functions.totals import total, sum_if
from tillhouse.operators.grouping import (
    grid_join,
    hash_bucket,
    skew_join,
    semi_join,
    top_per_key,
    with_position,
    with_position_per_key,
)
from tillhouse.operators.products import (
    compute_product_cells,
    nearest_neighbors_per_group,
    full_above_diagonal,
    encode_indices,
)
from tillhouse.operators.tiles import (
    TILE_SIZE,
    split_into_tiles,
    oversized_baskets,
    generate_tiled_pairs,
)
from tillhouse.session import materialize, get_shuffle_partitions

SimilarityMeasure = Callable[[Column, Column, Column], Column]
"""A similarity from the number of common elements and the two sizes, such as Jaccard or cosine."""

LARGEST_ARRAY = 512
FIRST_BUCKET_SIZE = 12
MIN_HASHES = 8
PROBED_SETS = 256
PAIRED_PREFIX = 8

_CELL = ("element", "bucket", "part")


def equal_sets(sets: DataFrame) -> DataFrame:
    """``(id, size, first_id)``, where ``first_id`` is the smallest id with the same elements.

    Sets are compared by their size and the XOR of 120 bits of each element's SHA-256 digest. That
    needs no order and no array, and two different sets agree with a chance of 2 ** -120.
    """
    digest = F.sha2(F.col("element").cast("STRING"), 256)
    halves = {
        name: F.bit_xor(
            F.conv(F.substring(digest, start, 15), 16, 10).cast("BIGINT")
        ).alias(name)
        for name, start in (("front", 1), ("back", 16))
    }
    prints = materialize(
        sets.groupBy("id").agg(_set_size(), *halves.values()), "fingerprints"
    )
    firsts = prints.groupBy("size", *halves).agg(F.min("id").alias("first_id"))
    return skew_join(prints, firsts, ["size", *halves]).select("id", "size", "first_id")


def find_similar_sets(
    sets: DataFrame, measure: SimilarityMeasure, threshold: float
) -> DataFrame:
    """``(id, other, similarity)``, ``id < other``, for all pairs at or above a positive threshold.

    Equal sets are searched for once, and only expanded to their ids in the result.
    """
    classes = materialize(equal_sets(sets), "equal-sets")
    firsts = classes.filter(F.col("id") == F.col("first_id")).select("id", "size")
    candidates = _prefix_filter_candidates(sets.join(firsts, "id"), measure, threshold)
    close = with_similarity(candidates, sets, measure).filter(
        F.col("similarity") >= threshold
    )

    twins = classes.select(
        F.col("first_id").alias("basket"), F.col("id").alias("member")
    )
    oversized = oversized_baskets(twins)
    tiles = materialize(split_into_tiles(twins, oversized), "twins")
    expanded = (
        close.join(tiles.toDF("id", "ids"), "id")
        .join(tiles.toDF("other", "others"), "other")
        .repartition(
            get_shuffle_partitions(sets.sparkSession),
            F.col("ids")[0],
            F.col("others")[0],
        )
        .withColumn("id", F.explode("ids"))
        .withColumn("other", F.explode("others"))
        .select(*_canonical_pair(), "similarity")
    )
    return expanded.union(
        generate_tiled_pairs(twins, oversized).select("low", "high", F.lit(1.0))
    )


def nearest_sets(sets: DataFrame, k: int, quality: float = 0.92) -> DataFrame:
    """``(id, rank, other, similarity)``: nearly each set's ``k`` closest by cosine.

    The similarities are exact, and the search covers the ``likely_pairs`` only. It is repeated
    with ever larger buckets until it is good enough, however much data there is. That is measured
    on ``PROBED_SETS`` sets chosen by hash, whose true best are computed: the similarities found for
    them must add up to a share ``quality`` of the true ones.
    """
    sizes = materialize(sets.groupBy("id").agg(_set_size()), "set-sizes")
    probes = materialize(sizes.orderBy(F.xxhash64("id")).limit(PROBED_SETS), "probes")

    def best(scored: DataFrame) -> DataFrame:
        return top_per_key(scored, ["id"], [F.desc("similarity"), "other"], k)

    def probed_sum(ranked: DataFrame) -> float:
        return (
            ranked.join(probes, "id", "left_semi").agg(total("similarity")).first()[0]
        )

    probed = materialize(sets.join(probes, "id"), "probed-elements")
    others = skew_join(sets, sizes, ["id"]).withColumnsRenamed(
        {"id": "other", "size": "other_size"}
    )
    met = others.join(probed, "element").filter(F.col("id") != F.col("other"))
    exact = cosine(F.count("*"), F.max("size"), F.max("other_size")).alias("similarity")
    goal = (
        quality * probed_sum(best(met.groupBy("id", "other").agg(exact))) * (1 - 1e-9)
    )

    arrays = _encode_sets(sets, sizes)
    # A pair may be found many times, and all its copies get the same rank.
    rank = F.dense_rank().over(
        Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    )
    found = None
    for attempt in count():
        scored = _top_k_per_bucket(
            _assign_buckets(sets, sets, attempt)[0], sets, arrays, k
        )
        if found is not None:
            scored = scored.unionByName(found.drop("rank"))
        ranked = scored.withColumn("rank", rank).filter(F.col("rank") <= k)
        found = materialize(ranked.distinct(), "nearest-sets")
        if probed_sum(found) >= goal:
            return found.select("id", "rank", "other", "similarity")


def generate_candidate_pairs(
    sets: DataFrame,
    targets: DataFrame,
    k: int,
    attempt: int = 0,
    about: DataFrame | None = None,
) -> DataFrame:
    """``(id, other)``, with repeats: for each of ``sets``, ``targets`` that are likely to be close.

    The holders of an element are dealt into buckets by a min-hash of their whole set, so those that
    share more elements tend to meet. Buckets hold about ``FIRST_BUCKET_SIZE`` targets, and twice as
    many with each further ``attempt``. A set also meets the smallest holders of each of its
    elements, which are its best matches among those that share just that one. The number of pairs
    is linear in the input, however popular an element is.

    ``about``, a row per id with one more column, adds that column for both sets, as ``a`` and
    ``b``. It is shuffled once per element, and not once per pair.
    """

    def side(rows: DataFrame, name: str, value: str, *keys: str) -> DataFrame:
        named = rows.select(*keys, F.col("id").alias(name))
        return (
            named
            if about is None
            else named.join(about.toDF(name, value), name, "left")
        )

    asking, held = _assign_buckets(sets, targets, attempt)
    mates = side(asking, "id", "a", *_CELL).join(
        side(held, "other", "b", *_CELL), list(_CELL)
    )
    smallest = side(_smallest_sets_per_element(held, k), "other", "b", "element")
    pairs = skew_join(side(sets, "id", "a", "element"), smallest, ["element"], "inner")
    return (
        pairs.drop(*_CELL)
        .unionByName(mates.drop(*_CELL))
        .filter(F.col("id") != F.col("other"))
    )


def with_similarity(
    pairs: DataFrame,
    sets: DataFrame,
    measure: SimilarityMeasure,
    largest_array: int = LARGEST_ARRAY,
) -> DataFrame:
    """The exact ``similarity`` of distinct ``(id, other)`` pairs that share an element.

    Two small sets are intersected as arrays of 64-bit hashes. Where a set is large, the elements of
    the smaller one are looked up in it by a join.
    """
    sizes = materialize(sets.groupBy("id").agg(_set_size()), "set-sizes")
    pairs = materialize(pairs, "candidate-pairs")
    sized = pairs.join(sizes, "id", "left").join(
        sizes.toDF("other", "other_size"), "other", "left"
    )
    are_small = F.greatest("size", "other_size") <= largest_array
    pair = ["id", "other", "size", "other_size"]

    arrays = (
        sets.join(sizes.filter(F.col("size") > largest_array), "id", "left_anti")
        .groupBy("id")
        .agg(F.collect_list(F.xxhash64("element")).alias("mine"))
    )
    small = sized.filter(are_small).repartition(
        get_shuffle_partitions(sets.sparkSession), "id", "other"
    )
    small = skew_join(
        skew_join(small, arrays, ["id"]), arrays.toDF("other", "theirs"), ["other"]
    )
    small = small.select(
        *pair, F.size(F.array_intersect("mine", "theirs")).alias("common")
    )

    id_is_smaller = F.col("size") <= F.col("other_size")
    roles = {
        "smaller": F.when(id_is_smaller, F.col("id")).otherwise(F.col("other")),
        "larger": F.when(id_is_smaller, F.col("other")).otherwise(F.col("id")),
    }
    large = (
        sized.filter(~are_small)
        .withColumns(roles)
        .join(sets.withColumnRenamed("id", "smaller"), "smaller")
        .join(
            sets.withColumnRenamed("id", "larger"), ["larger", "element"], "left_semi"
        )
        .groupBy(*pair)
        .agg(F.count("*").alias("common"))
    )
    similarity = measure(F.col("common"), F.col("size"), F.col("other_size"))
    return small.unionByName(large).select(
        "id", "other", similarity.alias("similarity")
    )


def _assign_buckets(
    sets: DataFrame, targets: DataFrame, attempt: int
) -> tuple[DataFrame, DataFrame]:
    """Both tables with each set's ``size``, and the cell in which each row meets the targets."""
    n_buckets = F.ceil(F.count("*") / (FIRST_BUCKET_SIZE << attempt))
    hashes = [
        F.min(F.xxhash64("element", F.lit(attempt), F.lit(n)))
        for n in range(MIN_HASHES)
    ]
    spread = targets.groupBy("element").agg(n_buckets.alias("buckets"))
    bucket = ["element", "bucket"]

    def bucketed(rows: DataFrame) -> DataFrame:
        signatures = rows.groupBy("id").agg(
            _set_size(), F.array(*hashes).alias("hashes")
        )
        min_hash = F.col("hashes")[hash_bucket(["element"], MIN_HASHES)].alias(
            "min_hash"
        )
        signed = skew_join(rows, signatures, ["id"]).select(
            "id", "size", "element", min_hash
        )
        own = hash_bucket(["element", "min_hash"], F.col("buckets")).alias("bucket")
        dealt = skew_join(signed, spread, ["element"], "inner").select(
            "id", "size", "element", own
        )
        return materialize(dealt, "buckets")

    held = bucketed(targets)
    asking = held if sets is targets else bucketed(sets)
    overfull = (
        held.groupBy(*bucket).agg(n_buckets.alias("parts")).filter(F.col("parts") > 2)
    )
    overfull = materialize(overfull, "overfull-buckets")
    part = hash_bucket(["id", "element"], F.coalesce("parts", F.lit(1))).alias("part")
    return tuple(
        rows.join(overfull, bucket, "left").select(*bucket, part, "id", "size")
        for rows in (asking, held)
    )


def _smallest_sets_per_element(held: DataFrame, k: int) -> DataFrame:
    return top_per_key(
        held.select("element", "id", "size"), ["element"], ["size", "id"], k + 1
    )


def _encode_sets(sets: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(id, columns)``: each small set as a list, in which a number stands for an element."""
    elements = with_position(sets.select("element").distinct(), ["element"], "number")
    large = materialize(sizes.filter(F.col("size") > LARGEST_ARRAY), "large-sets")
    numbered = sets.join(large, "id", "left_anti").join(elements, "element", "left")
    numbers = F.sort_array(F.collect_list(F.coalesce("number", F.lit(0))))
    lists = (
        numbered.repartition("id")
        .groupBy("id")
        .agg(encode_indices(numbers).alias("columns"))
    )
    return materialize(lists, "packed-sets")


def _top_k_per_bucket(
    held: DataFrame, sets: DataFrame, arrays: DataFrame, k: int
) -> DataFrame:
    """``(id, other, similarity)``: each set's ``k`` closest in each cell, and its large mates.

    The smallest holders of an element join all its cells. A small set is shuffled once to each of
    its cells and compared there, however many sets it meets.
    """
    cells = held.select(*_CELL).distinct()
    guests = skew_join(
        cells, _smallest_sets_per_element(held, k), ["element"], "inner"
    ).drop("rank")
    seats = materialize(held.unionByName(guests).dropna(subset=["id"]), "seats")
    is_large = F.col("size") > LARGEST_ARRAY
    n_numbers, n_large = seats.agg(
        sum_if(~is_large, F.col("size")), F.count_if(is_large)
    ).first()
    seated = seats.select(F.xxhash64(*_CELL).alias("group"), "id")
    scored = nearest_neighbors_per_group(
        skew_join(seated, arrays, ["id"], "inner"), n_numbers, k
    )
    if not n_large:
        return scored
    large = materialize(
        seats.filter(is_large).select(*_CELL, F.col("id").alias("other")), "seats"
    )
    pairs = seats.join(large, list(_CELL)).filter(F.col("id") != F.col("other"))
    both_ways = F.array(
        F.struct("id", "other"),
        F.struct(F.col("other").alias("id"), F.col("id").alias("other")),
    )
    with_large = with_similarity(
        pairs.select(*_canonical_pair()).distinct(), sets, cosine
    )
    return scored.union(with_large.select(F.inline(both_ways), "similarity"))


def _count_filter_candidates(
    placed: DataFrame, measure: SimilarityMeasure, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """The ids whose larger partners can be told from rare elements alone, and those candidates.

    A set looks beyond its prefix, at half of the elements that remain. A partner must then hold
    several of them instead of one (Wang et al., SIGMOD 2012), which few sets do by chance.
    """
    size = F.col("size")
    left = F.col("size") - F.col("position") + 1
    asks = measure(F.least(2 * left, size), size, size) >= threshold
    is_needed = measure(left - 1, size, size) < threshold
    rare = placed.filter(F.col("holders") <= TILE_SIZE)
    counts = F.count_if(asks).alias("n_asked"), F.count_if(asks & is_needed).alias(
        "needed"
    )
    ids = with_position(
        rare.groupBy("id", "size").agg(*counts), ["size", "id"], "number"
    )
    one_is_enough = measure(F.lit(1), size, size) >= threshold
    is_counted = F.col("needed") > F.when(one_is_enough, 0).otherwise(1)

    needed = F.when(asks & is_counted, F.col("needed")).alias("needed")
    members = rare.drop("size").join(ids, "id")
    members = members.select(
        "element", F.struct(F.col("number").alias("row"), needed).alias("one")
    )
    holders = members.repartition(
        get_shuffle_partitions(placed.sparkSession), "element"
    ).groupBy("element")
    holders = holders.agg(F.sort_array(F.collect_list("one")).alias("all"))
    lists = holders.select(
        "all", encode_indices(F.col("all.row")).alias("columns"), F.size("all")
    )
    lists = materialize(lists.toDF("all", "columns", "size"), "holder-lists")
    links = lists.select(F.inline("all"), "columns", "size").dropna()
    shares = links.select("row", "columns", (1 / F.col("needed")).alias("factor"))
    cells = compute_product_cells(shares, links, full_above_diagonal)

    others = ids.select("number", "id", "size").toDF("column", "other", "other_size")
    named = cells.join(ids.withColumnRenamed("number", "row"), "row").join(
        others, "column"
    )
    at_most = F.round(F.col("value") * F.col("needed")) + size - F.col("n_asked")
    may_reach = measure(at_most, size, F.col("other_size")) >= threshold
    return ids.filter(is_counted).select("id"), named.filter(may_reach).select(
        "id", "other"
    )


def _prefix_filter_candidates(
    sized: DataFrame, measure: SimilarityMeasure, threshold: float
) -> DataFrame:
    """All pairs that can reach the threshold, by prefix filtering (Xiao et al., WWW 2008).

    With elements ordered rarest first, two sets have no more in common than either has left at
    their first common element. So a set need only be found by its first, rare elements. Where
    those are few and a match needs two common elements, it is found by each two of them, which far
    fewer sets share. Keys that many sets share all the same are joined in tiles. Such keys are made
    only for the sets that ``_counted_candidates`` leaves.
    """
    holders = sized.groupBy("element").agg(F.count("*").alias("holders"))
    counted = skew_join(sized, holders, ["element"])
    placed = with_position_per_key(counted, ["id"], ["holders", "element"], "position")
    placed = materialize(placed, "positions")
    settled, candidates = _count_filter_candidates(placed, measure, threshold)
    size = F.col("size")
    left = F.col("size") - F.col("position") + 1

    def reaches(common: Column, partner_size: Column) -> Column:
        return measure(common, size, partner_size) >= threshold

    beyond_prefix = F.greatest(size - PAIRED_PREFIX + 1, F.lit(1))
    is_short = (size <= PAIRED_PREFIX) | ~reaches(beyond_prefix, beyond_prefix)
    in_twos = is_short & ~reaches(F.lit(1), F.lit(1))
    # Two sets have at most one more in common than they have left at their second common element.
    with_first = F.least(left + 1, size)
    prefixes = placed.filter(reaches(with_first, with_first))
    asking = materialize(prefixes.join(settled, "id", "left_anti"), "prefixes")
    if asking.isEmpty():
        return candidates
    hashed = (
        rows.withColumn("hash", F.xxhash64("element")) for rows in (prefixes, asking)
    )
    offered = materialize(semi_join(*hashed, ["hash"]).drop("hash"), "prefixes")

    def keyed(rows: DataFrame, name: str, singly: Column, doubly: Column) -> DataFrame:
        entry = F.struct(
            "position", F.xxhash64("element").alias("hash"), with_first.alias("left")
        )
        twos = (
            rows.filter(doubly)
            .groupBy("size", "id")
            .agg(F.collect_list(entry).alias("prefix"))
            .withColumn("first", F.explode("prefix"))
            .withColumn("second", F.explode("prefix"))
            .filter(F.col("first.position") < F.col("second.position"))
            .select(
                F.xxhash64("first.hash", "second.hash"), "size", "id", "second.left"
            )
        )
        ones = rows.filter(singly).select(F.xxhash64("element"), "size", "id", left)
        keys = ones.union(twos).toDF("key", "size", "id", "left")
        return keys.select("key", F.struct("size", "id", "left").alias(name))

    smaller = keyed(
        asking, "a", reaches(left, size), is_short & reaches(with_first, size)
    )
    larger = keyed(offered, "b", reaches(left, left) & ~in_twos, in_twos)
    at_best = measure(F.least("a.left", "b.left"), F.col("a.size"), F.col("b.size"))
    return (
        grid_join(smaller, larger, ["key"], TILE_SIZE)
        .filter((F.col("a") < F.col("b")) & (at_best >= threshold))
        .select(F.col("a.id").alias("id"), F.col("b.id").alias("other"))
        .distinct()
        .union(candidates)
    )


def _set_size() -> Column:
    return F.count("*").alias("size")


def _canonical_pair() -> list[Column]:
    return [
        F.least("id", "other").alias("id"),
        F.greatest("id", "other").alias("other"),
    ]
