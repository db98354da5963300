"""Predict neighbors for cold-start (unsold) products from their descriptions and prices.

A logistic regression is trained on sold products to predict purchase-based neighbors from text and
price similarity. It then ranks the sold products for each unsold one.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.learning.logistic import fit_logistic, with_probability
from tillhouse.operators.grouping import (
    grid_join,
    skew_join,
    top_per_key,
    with_match_flag,
    with_position,
    with_position_per_key,
)
from tillhouse.operators.sets import generate_candidate_pairs
from tillhouse.operators.tiles import TILE_SIZE
from tillhouse.session import materialize, get_shuffle_partitions

FEATURES = ("text_similarity", "price_similarity")
LINK = ("stock_code", "neighbor_code")
GRADES = 8


def product_profiles(product: DataFrame, ownership: DataFrame) -> DataFrame:
    """Return each product's ``sold`` flag, ``log_price`` and TF-IDF map of hashed ``terms``.

    The terms are all words in the description plus a price band, so a product without a
    description can still share a term with others.
    """
    log_price = F.log1p(F.greatest(F.col("unit_price").cast("DOUBLE"), F.lit(0.0)))
    words = F.regexp_extract_all(F.lower("description"), F.lit(r"([\p{L}\p{M}\p{N}]+)"))
    price_band = F.concat(F.lit("price band "), F.floor(2 * log_price))
    terms = product.select(
        "stock_code",
        log_price.alias("log_price"),
        F.explode(F.array_distinct(F.array_append(words, price_band))).alias("term"),
    ).withColumn("term", F.xxhash64("term"))
    idf = terms.groupBy("term").agg(
        F.log1p(product.count() / F.count("*")).alias("weight")
    )
    weights = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("term", "weight")))
    )
    weighted_terms = skew_join(terms, idf, ["term"])
    profiles = weighted_terms.groupBy("stock_code", "log_price").agg(
        weights.alias("terms")
    )
    squared_norm = F.aggregate(
        F.map_values("terms"), F.lit(0.0), lambda acc, w: acc + w * w
    )
    sold = ownership.select("stock_code").distinct()
    flagged = with_match_flag(profiles, sold, ["stock_code"], "sold")
    return materialize(
        flagged.withColumn("length", F.sqrt(squared_norm)), "product-profiles"
    )


def train(profiles: DataFrame, model: DataFrame, k: int) -> PipelineModel | None:
    """Fit a classifier for whether similar sold products are neighbors in the purchase ``model``."""
    sold = profiles.filter("sold")
    pairs = _deduplicate_pairs(_find_text_candidates(sold, sold, k, profiles))
    labeled_pairs = with_match_flag(
        pairs, model.hint("shuffle_hash"), LINK, "are_neighbors"
    )
    examples = materialize(labeled_pairs.drop(*LINK), "examples")
    return fit_logistic(examples, FEATURES, "are_neighbors", monotone=True)


def predict_cold_item_neighbors(
    profiles: DataFrame, classifier: PipelineModel | None, k: int
) -> DataFrame:
    """Return the exact top ``k`` sold products for each unsold product, ranked by the classifier.

    Text matches and the products nearest in price form an initial top ``k``. A product with no
    shared term cannot outrank the price candidates, and the k-th score is a cutoff that determines
    which terms a better candidate must share.
    """
    unsold = profiles.filter(~F.col("sold"))
    sold = profiles.filter("sold")
    # Among products with identical terms and price, only the first k stock codes can make the top k.
    profile_key = ["log_price", F.map_keys("terms")]
    sold = materialize(
        top_per_key(sold, profile_key, ["stock_code"], k).drop("rank"), "sold-profiles"
    )

    def select_top_k(pairs: DataFrame) -> DataFrame:
        scored = with_probability(classifier, _deduplicate_pairs(pairs))
        order = [F.desc(name) for name in ("probability", *FEATURES)] + [
            "neighbor_code"
        ]
        ranked = top_per_key(scored, ["stock_code"], order, k)
        return ranked.select(
            "stock_code", "rank", "neighbor_code", "probability", *FEATURES
        )

    price_candidates = with_features(_find_price_candidates(unsold, sold, k), profiles)
    initial_top_k = select_top_k(
        _find_text_candidates(unsold, sold, k, profiles).union(price_candidates)
    )
    initial_top_k = materialize(initial_top_k, "first-lists")
    cutoffs = unsold.join(initial_top_k.filter(F.col("rank") == k), "stock_code")
    weights = (
        classifier.stages[-1].coefficients.toArray().tolist() if classifier else []
    )
    extra_candidates = _find_candidates_above_cutoff(
        cutoffs, sold, *(weights if any(weights) else (1.0, 0.0))
    )
    return select_top_k(extra_candidates.union(initial_top_k.select(*LINK, *FEATURES)))


def with_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each product pair with its ``FEATURES``."""
    for join_key, side in zip(LINK, "ab"):
        pairs = pairs.join(
            _profiles_by_stock_code(profiles).toDF(join_key, side), join_key, "left"
        )
    return _compute_pair_features(pairs)


def _profile_struct(*fields: Column | str) -> Column:
    terms = F.map_keys("terms").alias("terms")
    weights = F.map_values("terms").alias("weights")
    return F.struct(terms, weights, "length", "log_price", *fields)


def _profiles_by_stock_code(profiles: DataFrame) -> DataFrame:
    return profiles.select("stock_code", _profile_struct())


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return one row of ``FEATURES`` per pair, even if it matched on several shared terms."""
    grouped = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), *LINK
    ).groupBy(*LINK)
    return grouped.agg(*[F.max(name).alias(name) for name in FEATURES])


def _compute_pair_features(pairs: DataFrame) -> DataFrame:
    """Compute each pair's ``FEATURES`` from its profile columns ``a`` and ``b``."""
    return pairs.select(*LINK, _text_similarity(), _price_similarity()).toDF(
        *LINK, *FEATURES
    )


def _text_similarity() -> Column:
    def add_squared_weight(acc: Column, term: Column) -> Column:
        return (
            acc
            + F.col("b.weights")[F.array_position("b.terms", term).cast("INT") - 1] ** 2
        )

    dot_product = F.aggregate(
        F.array_intersect("a.terms", "b.terms"), F.lit(0.0), add_squared_weight
    )
    return dot_product / (F.col("a.length") * F.col("b.length"))


def _price_similarity() -> Column:
    return F.exp(-F.abs(F.col("a.log_price") - F.col("b.log_price")))


def _find_text_candidates(
    queries: DataFrame, sold: DataFrame, k: int, profiles: DataFrame
) -> DataFrame:
    """Pair each query product with some sold products sharing rare terms, and add ``FEATURES``."""

    def to_term_sets(df: DataFrame) -> DataFrame:
        return df.select("stock_code", F.explode(F.map_keys("terms"))).toDF(
            "id", "element"
        )

    pairs = generate_candidate_pairs(
        to_term_sets(queries),
        to_term_sets(sold),
        k,
        about=_profiles_by_stock_code(profiles),
    )
    return _compute_pair_features(
        pairs.withColumnsRenamed(dict(zip(("id", "other"), LINK)))
    )


def _find_price_candidates(unsold: DataFrame, sold: DataFrame, k: int) -> DataFrame:
    """Pair unsold products with the first ``k`` sold codes at each of the ``k`` nearest prices per side."""
    price_key = ["log_price", "sold"]
    prices = with_position(
        unsold.select(*price_key).union(sold.select(*price_key)).distinct(),
        price_key,
        "place",
    )
    prices = with_position_per_key(prices, ["sold"], ["log_price"], "own_place")
    n_cheaper = F.col("place") - F.col("own_place")
    nearby_position = F.explode(F.sequence(n_cheaper - k + 1, n_cheaper + k))
    queries = skew_join(unsold, prices, price_key).select(
        "stock_code", nearby_position.alias("own_place")
    )
    top_per_price = top_per_key(sold, price_key, ["stock_code"], k).join(
        prices, price_key
    )
    candidates = top_per_price.select(
        "own_place", F.col("stock_code").alias("neighbor_code")
    )
    return skew_join(queries, candidates, ["own_place"], "inner").select(*LINK)


def _find_candidates_above_cutoff(
    cutoffs: DataFrame, sold: DataFrame, text_weight: float, price_weight: float
) -> DataFrame:
    """Return pairs with a shared term whose ``FEATURES`` score at least as high as in ``cutoffs``.

    Uses prefix filtering: with terms ordered rarest first, text similarity is bounded by the
    product of the two normalized suffix norms at the first shared term. These norms are bucketed
    into grades, and a term is joined only on grades that can reach the cutoff. Pairs are scored in
    the join stage, so those below the cutoff are never shuffled.
    """

    def build_term_index(products: DataFrame, side: str, *fields: Column) -> DataFrame:
        terms_by_weight = F.sort_array(
            F.arrays_zip(F.map_values("terms"), F.map_keys("terms"))
        )
        ordered = products.withColumn("ordered", terms_by_weight)
        terms = ordered.select(
            "*", F.posexplode("ordered").alias("n_commoner", "entry")
        )
        remaining_terms = F.slice("ordered", 1, F.col("n_commoner") + 1)
        squared_norm = F.aggregate(
            remaining_terms, F.lit(0.0), lambda acc, entry: acc + entry["0"] ** 2
        )
        suffix_norm = F.least(F.sqrt(squared_norm) / F.col("length"), F.lit(1.0)).alias(
            "left"
        )
        profile = _profile_struct("stock_code", suffix_norm, *fields).alias(side)
        return materialize(
            terms.select(F.col("entry")["1"].alias("term"), profile), "terms"
        )

    def score(text_similarity: Column, price_similarity: Column) -> Column:
        return text_similarity * text_weight + price_similarity * price_weight

    queries = build_term_index(
        cutoffs, "a", (score(*map(F.col, FEATURES)) - 1e-9).alias("goal")
    )
    queries = queries.withColumn(
        "grade", F.explode(F.sequence(F.lit(1), F.lit(GRADES)))
    )
    upper_bound = score(F.col("a.left") * F.col("grade") / GRADES, F.lit(1.0))
    candidates = build_term_index(sold, "b").withColumn(
        "grade", F.ceil(F.col("b.left") * GRADES).cast("INT")
    )
    pairs = grid_join(
        queries.filter(upper_bound >= F.col("a.goal")),
        candidates,
        ["term", "grade"],
        TILE_SIZE,
    )
    may_meet_cutoff = score(
        F.col("a.left") * F.col("b.left"), _price_similarity()
    ) >= F.col("a.goal")
    meets_cutoff = score(_text_similarity(), _price_similarity()) >= F.col("a.goal")
    # Keep the exact score out of the join condition, where it would prevent codegen for the join.
    matches = (
        pairs.filter(may_meet_cutoff)
        .withColumn("wins", F.explode_outer(F.array(meets_cutoff)))
        .filter("wins")
    )
    codes = F.col("a.stock_code"), F.col("b.stock_code")
    return _compute_pair_features(matches.withColumns(dict(zip(LINK, codes))))
