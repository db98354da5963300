"""Graph algorithms on the neighbor model, with a directed edge from each item to its neighbors."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.scores import round_half_up
from tillhouse.operators.grouping import skew_join, top_per_key, union_all
from tillhouse.operators.recommend import nominations, aggregate_unowned_candidates
from tillhouse.session import materialize

STEPS_PER_PLAN = 5
WALK_RANK_DECIMALS = 9


def assign_item_families(items: DataFrame, model: DataFrame) -> DataFrame:
    """Group ``items`` into connected components of mutual neighbors, labeled by smallest code."""
    endpoints = ["stock_code", "neighbor_code"]
    edge_counts = model.groupBy(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).count()
    roots = connected_components(edge_counts.filter(F.col("count") == 2).drop("count"))
    labeled = items.join(
        roots.withColumnRenamed("node", "stock_code"), "stock_code", "left"
    ).select("stock_code", F.coalesce("root", "stock_code").alias("family_code"))
    sizes = labeled.groupBy("family_code").agg(F.count("*").alias("family_size"))
    return skew_join(labeled, sizes, ["family_code"]).select(
        "stock_code", "family_code", "family_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to its component's smallest node, given edges with ``node > root``.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014), which shorten
    paths by a constant factor per iteration and never increase the edge count.
    """
    edges = materialize(edges, "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def centrality(
    items: DataFrame, model: DataFrame, n_iterations: int, damping: float
) -> DataFrame:
    """Compute similarity-weighted PageRank for distinct ``items`` over ``n_iterations``.

    An item without neighbors shares no owner with any other, so it has no incoming edges. All such
    items have the same score, so their evenly redistributed mass is known without a scan.
    """
    n_items = items.count()
    connected = model.select("stock_code").distinct()
    n_isolated = n_items - connected.count()
    # Spark infers this filter for all but a plan's last iteration. Applying it to all of them lets
    # them reuse one shuffle.
    edges = materialize(_normalise_edge_weights(model), "shares").filter(
        F.col("neighbor_code").isNotNull()
    )

    base_score = 1 / max(n_items, 1)
    scores = connected.withColumn("centrality", F.lit(base_score))
    for iteration in range(1, n_iterations + 1):
        contributions = F.sum(
            F.coalesce("centrality", F.lit(base_score)) * F.col("share")
        )
        base_score = (1 - damping + damping * n_isolated * base_score) / max(n_items, 1)
        scores = (
            edges.join(scores.hint("shuffle_hash"), "stock_code", "left")
            .groupBy(F.col("neighbor_code").alias("stock_code"))
            .agg((base_score + damping * contributions).alias("centrality"))
        )
        if iteration % STEPS_PER_PLAN == 0:
            scores = materialize(scores, "centrality")
    return items.join(scores, "stock_code", "left").fillna({"centrality": base_score})


def recommend_multi_hop(
    ownership: DataFrame, model: DataFrame, hops: int, decay: float, top_n: int
) -> DataFrame:
    """Recommend items by propagating weight from each customer's items for up to ``hops`` hops.

    At each hop, an item distributes ``decay`` times its weight in proportion to similarity. This is
    linear, so the walk is computed once per item and then summed over each customer's items.
    """
    edges = materialize(
        _normalise_edge_weights(model).withColumn("share", F.col("share") * decay),
        "shares",
    )
    next_edges = edges.toDF("neighbor_code", "next_code", "next_share")
    weights_by_hop = [edges]
    for _ in range(hops - 1):
        weights_by_hop.append(
            weights_by_hop[-1]
            .join(next_edges, "neighbor_code")
            .groupBy("stock_code", F.col("next_code").alias("neighbor_code"))
            .agg(F.sum(F.col("share") * F.col("next_share")).alias("share"))
        )
    paths = union_all(weights_by_hop).groupBy("stock_code", "neighbor_code")
    total_weights = paths.agg(F.sum("share").alias("weight"))
    candidates = nominations(ownership, materialize(total_weights, "reach"))
    scores = aggregate_unowned_candidates(
        candidates, ownership, F.sum("weight").alias("score")
    )
    order_by = [round_half_up(F.col("score"), WALK_RANK_DECIMALS).desc(), "stock_code"]
    ranked = top_per_key(scores, ["customer_id"], order_by, top_n)
    return ranked.select("customer_id", "rank", "stock_code", "score")


def _normalise_edge_weights(model: DataFrame) -> DataFrame:
    """Normalise each item's similarities to sum to 1. Assumes neighbor lists are short."""
    total = F.sum("similarity").over(Window.partitionBy("stock_code"))
    return model.select(
        "stock_code", "neighbor_code", (F.col("similarity") / total).alias("share")
    )


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with its own smallest neighbor, if that is smaller."""
    joined = skew_join(
        edges, _lowest(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = skew_join(edges, _lowest(edges), ["node"])
    return joined.select(node.alias("node"), F.col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("n"), F.max("has_root").alias("has_root")
    )
    return degrees.filter((F.col("has_root") == 1) & (F.col("n") > 1)).isEmpty()
