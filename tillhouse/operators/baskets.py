"""Market basket analysis. ``details`` must have at most one row per invoice and item."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import top_k_pairs, count_cooccurring_pairs
from tillhouse.operators.grouping import grid_join, skew_join, top_per_key, union_all
from tillhouse.operators.tiles import TILE_SIZE
from tillhouse.session import materialize


def count_baskets(details: DataFrame) -> int:
    return details.select("invoice_no").distinct().count()


def compute_bought_together(details: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` items most often bought with each item, with confidence and lift."""
    pairs = top_k_pairs(_to_basket_entries(details), k, prefer_rare=False)
    confidence = F.col("common") / F.col("item_total")
    return top_per_key(pairs, ["item"], [F.desc("common"), "other"], k).select(
        F.col("item").alias("stock_code"),
        "rank",
        F.col("other").alias("other_code"),
        F.col("common").alias("n_invoices"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_total") / count_baskets(details))).alias("lift"),
    )


def frequent_sets(details: DataFrame, min_support: int, max_size: int) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` that appear on at least ``min_support`` invoices.

    Returns ``(items, n_items, n_invoices)``. Uses level-wise Apriori search (Agrawal and Srikant,
    VLDB 1994), since FP-growth cannot limit itemset size and would enumerate every subset of a
    large repeated order. An itemset of three or more items is counted only if all its subsets are
    frequent, and only on the invoices that contain its rarer items, so the subsets of an invoice
    are never enumerated.
    """

    def count_frequent(df: DataFrame, key: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.count("*").alias("n_invoices"))
        return counts.filter(F.col("n_invoices") >= min_support)

    entries = _to_basket_entries(details)
    entries = skew_join(entries, count_frequent(entries, "item"), ["item"], "left_semi")
    entries = materialize(entries, "frequent-entries")
    pairs = count_cooccurring_pairs(entries).filter(
        (F.col("common") >= min_support)
        & (F.struct("item_total", "item") < F.struct("other_total", "other"))
    )
    level = pairs.select(F.array("item", "other"), "common").toDF("items", "n_invoices")
    levels = [materialize(level, "frequent-sets")]

    occurrences = entries.select("basket", F.array("item").alias("items"))
    occurrences = _extend_item_sets(occurrences, levels[0], entries)
    for size in range(3, max_size + 1):
        occurrences = materialize(
            _extend_item_sets(
                occurrences, _generate_candidates(levels[-1], size), entries
            ),
            "holders",
        )
        levels.append(count_frequent(occurrences, "items"))
    return union_all(levels).select(
        F.sort_array("items").alias("items"),
        F.size("items").alias("n_items"),
        "n_invoices",
    )


def _to_basket_entries(details: DataFrame) -> DataFrame:
    return details.select(
        F.col("invoice_no").alias("basket"), F.col("stock_code").alias("item")
    )


def _generate_candidates(previous_level: DataFrame, size: int) -> DataFrame:
    """Build itemsets of ``size``, rarest item first, with every subset in ``previous_level``."""
    previous_level = previous_level.select("items")
    by_suffix = previous_level.withColumn("middle", F.slice("items", 2, size - 2))
    by_prefix = previous_level.select(
        F.slice("items", 1, size - 2).alias("middle"),
        F.element_at("items", -1).alias("last"),
    )
    candidates = grid_join(by_suffix, by_prefix, ["middle"], TILE_SIZE)
    candidates = candidates.withColumn("items", F.array_append("items", F.col("last")))
    for index in range(1, size - 1):
        candidates = candidates.withColumn(
            "subset", F.array_remove("items", F.col("items")[index])
        )
        candidates = candidates.join(
            previous_level.toDF("subset"), "subset", "left_semi"
        )
    return candidates.select("items")


def _extend_item_sets(
    occurrences: DataFrame, candidates: DataFrame, entries: DataFrame
) -> DataFrame:
    """Extend prefix ``occurrences`` by one item to get ``(basket, items)`` for ``candidates``."""
    extensions = candidates.select(
        F.slice("items", 1, F.size("items") - 1).alias("start"),
        F.element_at("items", -1).alias("item"),
        "items",
    )
    prefix_matches = skew_join(
        occurrences.withColumnRenamed("items", "start"), extensions, ["start"], "inner"
    )
    return prefix_matches.join(entries, ["basket", "item"], "left_semi").select(
        "basket", "items"
    )
