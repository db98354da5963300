"""Item co-occurrence counts, computed as the product of a sparse matrix and its transpose.

The input is always ``entries``: distinct, non-null ``(basket, item)`` rows. It is read several
times, so it should be a stored or materialized table. A basket is any group of items, such as a
customer's purchase history or a single invoice.

The output is ``(item, other, common, item_total, other_total)``: for each ordered pair of distinct
items, the number of baskets containing both and the number containing each. All counts are exact.

Top-k queries avoid shuffling pairs to count them. Each item receives its baskets as lists of item
indices, and the aggregating task emits only the partners that could be in its top k. Hot items have
too many baskets for this, so their lists contain only other hot items. Their remaining counts are
mirrored from their partners' tasks, which already compute them.

These queries also avoid expanding the largest ("wide") baskets into pairs. Each wide basket becomes
one bit in a per-item bitmask, and intersecting two masks gives the wide baskets a pair shares.
Items with the same mask are interchangeable within those baskets, so only the top few ("leaders")
are used as candidate partners. A customer who owns the whole catalogue therefore adds a few pairs
per item rather than a quadratic number of pairs.

If wide baskets overlap so irregularly that most items are leaders, the comparisons are quadratic.
To limit the cost, they are distributed in tiles, each item skips baskets that cannot improve on its
current k-th best partner, and each task emits only its top k per item.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.scores import SIMILARITY_DECIMALS, cosine, round_half_up
from tillhouse.operators.grouping import (
    grid_join,
    skew_join,
    semi_join,
    top_per_key,
    with_match_flag,
    with_position,
)
from tillhouse.operators.products import (
    NO_ROW,
    TASK_CELLS,
    compute_product_cells,
    top_k_cosine_selector,
    encode_indices,
    encode_values,
    estimate_task_count,
)
from tillhouse.operators.tiles import (
    TILE_SIZE,
    split_into_tiles,
    oversized_baskets,
    generate_tiled_pairs,
)
from tillhouse.session import materialize, get_shuffle_partitions

WORD_BITS = 63
MASK_WORDS = 16
"""Maximum words per bitmask. Baskets that do not fit in the mask fall back to tiled expansion."""

GRADES_PER_DOUBLING = 256
"""Log-scale bucket resolution. An item's index approximates its total, so totals are not sent."""

LONGEST_LIST = 4096
"""Maximum size of a basket that is sent as a single list despite exceeding ``TILE_SIZE``."""

MIRROR_CELLS = 50
"""An item is mirrored if it has this many cells for each cell the tasks would emit for it."""

SENDER_CELLS = 40_000_000
"""Approximate limit on cells written per map task, so that it can sort them without spilling."""

Transform = Callable[[DataFrame], DataFrame]

_TOTALS = ("item_total", "other_total")
_UNWANTED, _WANTED, _MIRRORED = range(3)


def count_cooccurring_pairs(
    entries: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count every pair of items that shares a basket. Use only when all pairs are needed.

    Most pairs occur once, so they are partitioned by their less frequent item without partial
    aggregation, in runs that compress well. Only pairs of two hot items are pre-aggregated.
    """
    totals = materialize(
        entries.groupBy("item").agg(F.count("*").alias("total")), "totals"
    )
    members = entries.join(totals, "item", "left").withColumn(
        "member", F.struct("total", "item")
    )
    sizes = entries.groupBy("basket").count()
    size = F.col("count")
    n_cells, max_size = sizes.agg(F.sum(size * size), F.max(size)).first()
    oversized = (
        oversized_baskets(entries, tile_size) if (max_size or 0) > tile_size else None
    )
    if oversized is not None:
        oversized = materialize(oversized, "oversized-baskets")
    n_tasks = max(
        get_shuffle_partitions(entries.sparkSession), (n_cells or 0) // TASK_CELLS
    )
    hot_threshold = TASK_CELLS // tile_size

    def build_pairs(df: DataFrame) -> DataFrame:
        return generate_tiled_pairs(df, oversized, tile_size).select(*_pair_key())

    def count_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(*pairs.columns).agg(F.count("*").alias("common"))

    rare = build_pairs(members).filter(
        F.coalesce("low_total", F.lit(0)) <= hot_threshold
    )
    frequent = build_pairs(members.filter(F.col("total") > hot_threshold))
    return _to_ordered_pairs(
        count_pairs(rare.repartition(n_tasks, "low_item")).union(count_pairs(frequent))
    )


def top_k_pairs(
    entries: DataFrame,
    k: int,
    prefer_rare: bool,
    only: DataFrame | None = None,
    tile_size: int | None = None,
) -> DataFrame:
    """Return the top ``k`` pairs for each item, with a ``rank`` column.

    Partners are ranked by cosine similarity (rounded with ``round_half_up``) if ``prefer_rare``,
    otherwise by ``common``. Ties are broken by ascending ``other``.

    ``only``, a DataFrame of distinct ``item`` values, limits the result to those items' partners.
    Counts still cover all baskets. By default, ``tile_size`` is chosen from the basket sizes.
    """
    wide = _WideBaskets(entries, tile_size)
    totals = F.count("*").alias("total"), F.count("bit").alias("wide_total")
    items = wide.marked.groupBy("item").agg(*totals, wide.mask, wide.n_narrow)
    if only is None:
        items = items.withColumn("wanted", F.lit(True))
    else:
        items = with_match_flag(items, only, ["item"], "wanted")
    order_by = ["total", "item"] if prefer_rare else ["item", "total"]
    items = wide.numbered(items, F.col("total") if prefer_rare else F.lit(1), k)
    items = items.withColumn("member", F.struct(*order_by, "mask", "wanted", "number"))

    def select_leaders(df: DataFrame) -> DataFrame:
        return top_per_key(df, ["mask"], order_by, k + 1)

    def score(common: Column, other_total: Column) -> Column:
        if prefer_rare:
            return round_half_up(cosine(common, F.col("member.total"), other_total))
        return common

    shared = wide.n_shared("member", "leader")
    remaining = F.col("left")
    search = partial(
        _top_k_wide_basket_partners,
        score(shared, F.col("leader.total")),
        score(remaining, remaining),
        k,
    )
    narrow = wide.narrow_cells(items, k, 10.0**-SIMILARITY_DECIMALS)
    pairs = wide.completed(narrow, items, select_leaders, search, wide.n_shared)
    pairs = pairs.withColumn("common", F.col("common").cast("BIGINT"))
    return _top_k_per_row(
        pairs, round_half_up(_cosine()) if prefer_rare else F.col("common"), k
    )


def weighted_top_k_pairs(
    entries: DataFrame, k: int, decimals: int, tile_size: int | None = None
) -> DataFrame:
    """Return each item's top ``k`` pairs by cosine over a positive ``weight``, with a ``rank``.

    Here ``common`` is the dot product and the totals are squared norms. Partners are ranked by
    cosine similarity rounded to ``decimals`` places, with ties broken by ascending ``other``.
    """
    wide = _WideBaskets(entries, tile_size)
    weight = F.col("weight")
    bit_weights = F.collect_list(
        F.when(F.col("bit").isNotNull(), F.struct("bit", weight))
    )
    items = wide.marked.groupBy("item").agg(
        F.sum(weight * weight).alias("total"),
        F.sum(F.when(F.col("bit").isNotNull(), weight * weight).otherwise(0.0)).alias(
            "wide_total"
        ),
        wide.mask,
        wide.n_narrow,
        F.map_from_entries(bit_weights).alias("wide"),
        F.lit(True).alias("wanted"),
    )
    dense_weights = F.transform(
        F.array_repeat(F.lit(0.0), wide.count),
        lambda zero, bit: F.coalesce(F.try_element_at("wide", bit), zero),
    )
    items = wide.numbered(items, F.col("total"), k)
    items = items.withColumn("wide", F.when(F.col("wide_total") > 0, dense_weights))
    member = F.struct("item", "total", "mask", "wide", "wanted", "number")
    items = items.withColumn("member", member)

    def wide_dot_product(member_col: str, other: str) -> Column:
        dot_product = _dot_product(F.col(f"{member_col}.wide"), F.col(f"{other}.wide"))
        return F.when(wide.n_shared(member_col, other) > 0, dot_product).otherwise(0.0)

    resolution = 10.0**-decimals
    total = F.col("member.total")
    score = round_half_up(
        cosine(wide_dot_product("member", "leader"), total, F.col("leader.total")),
        decimals,
    )
    # The cosine over a subset of baskets is bounded by the fraction of the member's norm in them.
    remaining = F.slice("member.wide", F.col("bit") + 1, wide.count)
    search = partial(
        _top_k_wide_basket_partners,
        score,
        F.sqrt(_dot_product(remaining, remaining) / total) + resolution,
        k,
    )
    select_leaders = partial(_prune_proportional_items, n=k + 1, resolution=resolution)
    narrow = wide.narrow_cells(items, k, resolution)
    pairs = wide.completed(narrow, items, select_leaders, search, wide_dot_product)
    return _top_k_per_row(pairs, round_half_up(_cosine(), decimals), k)


class _WideBaskets:
    """Bitmask encoding of the ``count`` largest baskets that exceed the tile size.

    ``marked`` adds each entry's ``bit`` index, which is null for all other ("narrow") baskets.
    ``mask`` aggregates those bits into an array of words, and ``n_narrow`` counts narrow baskets.
    """

    def __init__(self, entries: DataFrame, tile_size: int | None):
        histogram = _basket_size_histogram(entries)
        tile_size = tile_size or _choose_tile_size(histogram)
        oversized = oversized_baskets(entries, tile_size)
        max_bits = MASK_WORDS * WORD_BITS
        largest = []
        if any(bucket.longest > tile_size for bucket in histogram):
            largest = oversized.orderBy(F.desc("size"), "basket").take(max_bits + 1)
        baskets, sizes = (
            [row[name] for row in largest[:max_bits]] for name in ("basket", "size")
        )
        self._n_entries = sum(bucket.n_entries for bucket in histogram) - sum(sizes)
        self._n_cells = sum(bucket.n_cells for bucket in histogram) - sum(
            size**2 for size in sizes
        )
        self._list_length = max(self._n_cells, 1) / max(self._n_entries, 1)
        self._still_oversized = oversized if len(largest) > max_bits else None
        self._tile_size = tile_size
        self.count = len(baskets)
        self._first_bits = range(0, len(baskets), WORD_BITS)

        bit_index = F.lit(None)
        if baskets:
            position = F.array_position(F.lit(baskets), F.col("basket"))
            bit_index = F.when(F.col("basket").isin(baskets), position - 1)
        self.marked = entries.withColumn("bit", bit_index.cast("INT"))
        words = [F.bit_or(_bit_in_word(first_bit)) for first_bit in self._first_bits]
        self.mask = F.array(*words).cast("ARRAY<BIGINT>").alias("mask")
        self.n_narrow = F.count_if(F.col("bit").isNull()).alias("n_narrow")

    def numbered(self, items: DataFrame, squares: Column, k: int) -> DataFrame:
        """Materialize items with an index, ``number``, ordered by ``grade`` (bucketed ``squares``).

        Items that are not ``wanted`` sort first, and mirrored items sort last.
        """
        max_cells = min(
            MIRROR_CELLS * k * estimate_task_count(items, self._n_cells), TASK_CELLS
        )
        is_frequent = F.col("n_narrow") > max_cells / self._list_length
        role = (
            F.when(~F.col("wanted"), _UNWANTED)
            .when(is_frequent, _MIRRORED)
            .otherwise(_WANTED)
        )
        bucket = F.struct(
            role.alias("role"),
            F.floor(F.log2("wide_total")).alias("wide"),
            F.floor(GRADES_PER_DOUBLING * F.log2(squares)).alias("squares"),
        )
        bucketed = items.dropna(subset=["item"]).withColumns(
            {"grade": bucket, "squares": squares}
        )
        order_by = ["grade.role", "grade.wide", "grade.squares", "item"]
        return with_position(bucketed, order_by, "number")

    def n_shared(self, member_col: str, other: str) -> Column:
        """Count the wide baskets that contain both members."""
        return sum(map(F.bit_count, self._shared_words(member_col, other)), F.lit(0))

    def narrow_cells(self, items: DataFrame, k: int, resolution: float) -> DataFrame:
        """Compute the narrow-basket ``value`` for each ``(row, column)`` pair of item indices.

        Rows are limited to ``wanted`` items. A cell is pruned if it cannot reach the top ``k`` of
        its row even with the contribution of the wide baskets.
        """
        bounds = (
            F.min("number"),
            F.min("squares"),
            F.max("squares"),
            F.max("wide_total"),
        )
        buckets = (
            items.groupBy("grade")
            .agg(F.sum("n_narrow").alias("n_entries"), *bounds)
            .collect()
        )
        first_wanted, first_mirrored = (
            min((row[2] for row in buckets if row.grade.role >= role), default=NO_ROW)
            for role in (_WANTED, _MIRRORED)
        )
        entries = self.marked.filter(F.col("bit").isNull()).drop("bit")
        n_wanted = sum(row.n_entries for row in buckets if row.grade.role >= _WANTED)
        # Filtering to the wanted items' baskets is only worthwhile if it drops most entries.
        if 2 * n_wanted * self._list_length < self._n_entries:
            entries = _filter_baskets_containing(entries, items.filter("wanted"))
        tiles = self._basket_lists(entries, items)

        def build_links(df: DataFrame, **list_cols: Column) -> DataFrame:
            partner_lists = _build_partner_lists(
                df, first_wanted, first_mirrored
            ).withColumns(list_cols)
            links = partner_lists.select(F.inline("asking"), *list_cols)
            return links.withColumnsRenamed({"number": "row", "weight": "factor"})

        list_cols = {"columns": encode_indices(F.col("listed.number"))}
        if "weight" in entries.columns:
            list_cols["values"] = encode_values(F.col("listed.weight"))
        # Each list is replicated per member, so partition by output size rather than input size.
        n_map_tasks = max(
            get_shuffle_partitions(items.sparkSession), self._n_cells // SENDER_CELLS
        )
        links = build_links(tiles.repartition(n_map_tasks), **list_cols)
        loads = build_links(tiles, size=F.size("listed"))
        bucket_bounds = np.array(
            sorted(row[2:] for row in buckets), np.float64
        ).reshape(-1, 4)
        selector = top_k_cosine_selector(bucket_bounds, k, resolution)
        return compute_product_cells(
            links, loads, selector, first_wanted, first_mirrored
        )

    def completed(
        self,
        cells: DataFrame,
        items: DataFrame,
        select_leaders: Transform,
        search: Callable[[DataFrame, Transform], DataFrame],
        wide_contribution: Callable[[str, str], Column],
    ) -> DataFrame:
        """Merge ``narrow_cells`` with the item-leader pairs and add the wide-basket contribution.

        ``items`` provides each item's ``mask`` and ``member`` struct, and ``wide_contribution``
        computes the contribution for two members. A leader whose narrow cell was pruned is
        undercounted, but would not have reached the top k anyway.
        """
        common, extra_cols = F.col("value"), []
        if self.count:
            cells = cells.union(
                self._leader_cells(items, select_leaders, search)
            ).repartition("column")
            cells = cells.groupBy("row", "column").agg(F.sum("value").alias("value"))
            common += F.coalesce(wide_contribution("ours", "theirs"), F.lit(0))
            extra_cols = [F.when(F.col("wide_total") > 0, F.col("member"))]
        for join_key, item_col, member_col in (
            ("column", "other", "theirs"),
            ("row", "item", "ours"),
        ):
            lookup = items.select("number", "item", "total", *extra_cols)
            lookup = lookup.toDF(
                *[join_key, item_col, f"{item_col}_total", member_col][
                    : len(lookup.columns)
                ]
            )
            cells = cells.join(lookup.hint("shuffle_hash"), join_key)
        return cells.select("row", common.alias("common"), "item", "other", *_TOTALS)

    def _basket_lists(self, entries: DataFrame, items: DataFrame) -> DataFrame:
        """Collect each basket into ``members``: a sorted ``number`` array and optional ``weight``s.

        If baskets are tiled, each tile is paired with every tile of its basket as ``partners``.
        """
        fields = ["number", "weight"] if "weight" in entries.columns else ["number"]
        members = entries.join(
            items.select("item", "number").hint("shuffle_hash"), "item"
        )
        members = members.select("basket", F.struct(*fields).alias("member"))
        if self._still_oversized is None:
            tiles = members.repartition(
                get_shuffle_partitions(entries.sparkSession), "basket"
            )
            tiles = tiles.groupBy("basket").agg(
                F.collect_list("member").alias("members")
            )
            tiles = tiles.drop("basket")
        else:
            tiles = split_into_tiles(members, self._still_oversized, self._tile_size)
        arrays = F.struct(*[F.col("members")[name].alias(name) for name in fields])
        tiles = tiles.withColumn("members", F.sort_array("members")).withColumn(
            "members", arrays
        )
        tiles = materialize(tiles, "basket-lists")
        if self._still_oversized is None:
            return tiles
        tiles = tiles.withColumn("basket", F.struct("basket"))
        return grid_join(
            tiles, tiles.withColumnRenamed("members", "partners"), ["basket"], 4
        )

    def _leader_cells(
        self,
        items: DataFrame,
        select_leaders: Transform,
        search: Callable[[DataFrame, Transform], DataFrame],
    ) -> DataFrame:
        """Return zero-valued cells pairing each wanted item in a wide basket with its top leaders.

        ``search`` takes a DataFrame and a function that joins its rows to each new ``leader``. The
        DataFrame has a row per wide basket and ``member``, where ``left`` counts the member's
        remaining wide baskets, including the current one.
        """
        items = materialize(items.filter(F.col("wide_total") > 0), "wide-items")
        members = self.marked.join(items.select("item", "member"), "item")
        leader_items = select_leaders(items)
        wide_members = with_match_flag(
            members.dropna(subset=["bit"]), leader_items, ["item"], "leads"
        )
        wide_members = materialize(
            wide_members.select("bit", "member", "leads"), "wide-members"
        )
        leaders = wide_members.filter("leads").select(
            "bit", F.col("member").alias("leader")
        )
        queries = wide_members.filter("member.wanted")
        queries = queries.select("bit", "member", self._n_left().alias("left"))

        def join_leaders(df: DataFrame) -> DataFrame:
            is_new = (
                F.col("member.item") != F.col("leader.item")
            ) & self._is_first_shared_bit()
            return grid_join(df, leaders, ["bit"], self._tile_size).filter(is_new)

        return search(queries, join_leaders).select(
            "member.number", "leader.number", F.lit(0.0)
        )

    def _shared_words(self, member_col: str, other: str) -> list[Column]:
        mask = F.col(f"{member_col}.mask")
        other_mask = F.col(f"{other}.mask")
        return [mask[i].bitwiseAND(other_mask[i]) for i in range(len(self._first_bits))]

    def _n_left(self) -> Column:
        shifts = [
            F.greatest(F.col("bit") - first_bit, F.lit(0))
            for first_bit in self._first_bits
        ]
        return sum(
            F.bit_count(
                F.call_function("shiftright", word, F.least(n, F.lit(WORD_BITS)))
            )
            for word, n in zip(self._shared_words("member", "member"), shifts)
        )

    def _is_first_shared_bit(self) -> Column:
        """Match only the first wide basket a member and leader share, to deduplicate pairs."""
        words = zip(self._first_bits, self._shared_words("member", "leader"))
        return F.coalesce(
            *[
                F.when(word != 0, word.bitwiseAND(-word) == _bit_in_word(first_bit))
                for first_bit, word in words
            ]
        )


def _basket_size_histogram(entries: DataFrame) -> list[Row]:
    """Return ``(longest, n_entries, n_cells)`` per power-of-two basket size bucket, ascending."""
    size = F.col("count")
    buckets = (
        entries.groupBy("basket")
        .count()
        .groupBy(F.length(F.bin(size - 1)).alias("bits"))
    )
    sums = F.sum(size).alias("n_entries"), F.sum(size * size).alias("n_cells")
    return sorted(
        buckets.agg(F.max(size).alias("longest"), *sums).drop("bits").collect()
    )


def _choose_tile_size(histogram: Sequence[Row]) -> int:
    """Grow the tile size from ``TILE_SIZE`` while the added baskets at most double the cell count.

    A list cell is much cheaper than a mask comparison, so masks are reserved for the baskets that
    would dominate the work.
    """
    budget = 2 * sum(
        bucket.n_cells for bucket in histogram if bucket.longest <= TILE_SIZE
    )
    cumulative_cells = accumulate(bucket.n_cells for bucket in histogram)
    candidates = [
        bucket.longest
        for bucket, n_cells in zip(histogram, cumulative_cells)
        if n_cells <= budget
    ]
    return max(size for size in (TILE_SIZE, *candidates) if size <= LONGEST_LIST)


def _filter_baskets_containing(entries: DataFrame, items: DataFrame) -> DataFrame:
    """Filter ``entries`` to baskets that contain at least one of ``items``.

    Both key sets are materialized, so Spark can broadcast small ones instead of shuffling entries.
    """
    items = materialize(items.select("item"), "wanted-items")
    baskets = entries.join(items, "item", "left_semi").select("basket").distinct()
    return entries.join(materialize(baskets, "wanted-baskets"), "basket", "left_semi")


def _build_partner_lists(
    tiles: DataFrame, first_wanted: int, first_mirrored: int
) -> DataFrame:
    """Return groups of basket members (``asking``) with their candidate partners (``listed``).

    Members that are mirrored or not wanted are paired only with mirrored partners.
    """

    def zip_fields(struct_col: str) -> Column:
        fields = tiles.schema[struct_col].dataType.names
        return F.arrays_zip(
            *[F.col(struct_col)[field].alias(field) for field in fields]
        )

    def needs_all_partners(member: Column) -> Column:
        return member["number"].between(first_wanted, first_mirrored - 1)

    def build_group(asking: Column, candidates: Column) -> Column:
        return F.struct(asking.alias("asking"), candidates.alias("listed"))

    members = zip_fields("members")
    partners = zip_fields("partners") if "partners" in tiles.columns else members
    mirrored = F.filter(partners, lambda partner: partner["number"] >= first_mirrored)
    full_group = build_group(F.filter(members, needs_all_partners), partners)
    mirrored_group = build_group(
        F.filter(members, lambda member: ~needs_all_partners(member)), mirrored
    )
    partner_lists = tiles.select(F.inline(F.array(full_group, mirrored_group)))
    return partner_lists.filter((F.size("asking") > 0) & (F.size("listed") > 0))


def _cosine() -> Column:
    return cosine(F.col("common"), *map(F.col, _TOTALS))


def _top_k_per_row(pairs: DataFrame, merit: Column, k: int) -> DataFrame:
    return top_per_key(pairs, ["row"], [merit.desc(), "other"], k).drop("row")


def _top_k_wide_basket_partners(
    merit: Column, at_most: Column, k: int, asking: DataFrame, meet: Transform
) -> DataFrame:
    """Return each member's top ``k`` leaders by the ``merit`` score, using only wide baskets.

    A member's first basket sets a score threshold. A leader first seen in a later basket can share
    only the remaining (``left``) baskets, so ``at_most`` is an upper bound on its score. Baskets
    whose bound is below the threshold are skipped.
    """

    def score_candidates(df: DataFrame) -> DataFrame:
        return meet(df).select("member.item", "member", "leader", merit.alias("merit"))

    def select_top_k(scored: DataFrame) -> DataFrame:
        return top_per_key(scored, ["item"], [F.desc("merit"), "leader.item"], k)

    n_wide = F.aggregate(
        "member.mask", F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    remaining = F.col("left")
    initial_top_k = materialize(
        select_top_k(score_candidates(asking.filter(remaining == n_wide))),
        "first-leaders",
    )
    thresholds = initial_top_k.filter(F.col("rank") == k).select("item", "merit")
    later_baskets = (
        asking.filter(remaining < n_wide)
        .select("*", "member.item")
        .join(thresholds, "item", "left")
    )
    eligible = later_baskets.filter(F.coalesce(at_most >= F.col("merit"), F.lit(True)))
    return select_top_k(
        initial_top_k.drop("rank").union(
            score_candidates(eligible.select(asking.columns))
        )
    )


def _prune_proportional_items(items: DataFrame, n: int, resolution: float) -> DataFrame:
    """Keep the top ``n`` items in each group with proportional wide-basket weights.

    Items are ranked by how much of their norm lies in the wide baskets. Those just below the cutoff
    are also kept if their rounded cosine could tie for some partner.
    """
    max_weight = F.array_max("wide")
    norm = F.sqrt("total")
    (min_normalised_weight,) = items.agg(
        F.min(F.array_min(F.array_remove("wide", 0.0)) / norm)
    ).first()
    normalised = items.withColumns(
        {
            "direction": F.transform("wide", lambda weight: weight / max_weight),
            "strength": max_weight / norm,
        }
    )
    candidates = top_per_key(normalised, ["direction", "strength"], ["item"], n)
    leaders = top_per_key(candidates, ["direction"], [F.desc("strength"), "item"], n)
    cutoffs = leaders.groupBy("direction").agg(F.min("strength").alias("cutoff"))
    within_tolerance = (
        F.col("strength") >= F.col("cutoff") - 2 * resolution / min_normalised_weight
    )
    return skew_join(candidates, cutoffs, ["direction"]).filter(within_tolerance)


def _dot_product(vector: Column, other: Column) -> Column:
    products = F.zip_with(vector, other, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _bit_in_word(first_bit: int) -> Column:
    """Return the value of ``bit`` in the mask word starting at ``first_bit``, or 0 if outside."""
    offset = F.col("bit") - first_bit
    value = F.call_function("shiftleft", F.lit(1).cast("BIGINT"), offset)
    return F.when(offset.between(0, WORD_BITS - 1), value).otherwise(0)


def _pair_key() -> Sequence[Column]:
    fields = ("item", "total")
    return [
        F.col(f"{side}.{f}").alias(f"{side}_{f}")
        for side in ("low", "high")
        for f in fields
    ]


def _to_ordered_pairs(pair_counts: DataFrame) -> DataFrame:
    """Expand each unordered pair into one row per direction."""

    def build_pair(source: str, target: str) -> Column:
        return F.struct(
            F.col(f"{source}_item").alias("item"),
            F.col(f"{target}_item").alias("other"),
            F.col(f"{source}_total").alias("item_total"),
            F.col(f"{target}_total").alias("other_total"),
        )

    directions = F.array(build_pair("low", "high"), build_pair("high", "low"))
    return pair_counts.select("common", F.inline(directions))
