"""Batch processing of recommendation requests, each with its own customer and ``top_n``.

A request's ``top_n`` sets both the number of neighbors per item and the number of offers. Requests
with identical parameters are computed once. They are bucketed by ``top_n``, and each bucket has its
own limit and neighbor lists, so a very large request does not affect other buckets' query plans.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.scores import exact_sum
from tillhouse.operators.grouping import (
    skew_join,
    filter_to_batch_keys,
    prepare_for_skew_join,
    union_all,
    with_match_flag,
)
from tillhouse.operators.neighbors import DEFAULT_TOP_N, item_neighbors
from tillhouse.operators.recommend import (
    select_top_offers,
    nominations,
    aggregate_unowned_candidates,
)
from tillhouse.session import materialize

REQUEST_PARAM_COLUMNS = ("customer_id", "top_n")

TOP_N_BUCKET_LIMITS = (30, 1000, 30_000, 2**31 - 1)

NeighborListSource = Callable[[DataFrame, int], DataFrame]
"""Takes rows with a ``stock_code`` and a depth; returns those items' neighbors up to that depth."""


def get_bucket_limit(top_n: int) -> int:
    """Return the upper limit of the bucket that contains ``top_n``."""
    return min(limit for limit in TOP_N_BUCKET_LIMITS if limit >= top_n)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one ``(request_id, customer_id, top_n)`` per request, defaulting a null ``top_n``."""
    with_defaults = requests.select("request_id", *REQUEST_PARAM_COLUMNS).fillna(
        {"top_n": DEFAULT_TOP_N}
    )
    return with_defaults.dropDuplicates(["request_id"])


def unknown_customers(
    requests: DataFrame, buyers: DataFrame, customer: DataFrame
) -> DataFrame:
    """Return requested customers missing from ``buyers``. Null customer IDs form a single row."""
    request_counts = (
        deduplicate_requests(requests)
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_requests"))
    )
    unmatched = request_counts.join(buyers, "customer_id", "left_anti")
    return with_match_flag(unmatched, customer, ["customer_id"], "is_stored")


def offers_for_requests(
    requests: DataFrame,
    ownership: DataFrame,
    neighbor_source: NeighborListSource | None = None,
) -> DataFrame:
    """Add ``known`` and offers to ``deduplicate_requests`` output; ``rank`` is null if no offers.

    Without ``neighbor_source``, neighbors are computed only for the requested customers' items.
    """
    request_params = (
        requests.filter(F.col("top_n") > 0).select(*REQUEST_PARAM_COLUMNS).distinct()
    )
    requested_ownership = materialize(
        skew_join(ownership, request_params, ["customer_id"], "inner"), "asked"
    )
    bucket_limit = F.coalesce(
        *[F.when(F.col("top_n") <= limit, limit) for limit in TOP_N_BUCKET_LIMITS]
    )
    within_top_n = F.col("rank") <= F.col("top_n")

    def compute_bucket_offers(limit: int, max_top_n: int) -> DataFrame:
        owned = requested_ownership.filter(bucket_limit == limit)
        if neighbor_source:
            model = neighbor_source(owned, max_top_n).filter(F.col("rank") <= max_top_n)
        else:
            model = materialize(
                item_neighbors(ownership, max_top_n, only=owned), "neighbors"
            )
        candidates = nominations(owned, model).filter(within_top_n)
        score = exact_sum(F.col("similarity")).alias("score")
        n_salt_buckets = -(-max_top_n // TOP_N_BUCKET_LIMITS[0])
        scores = aggregate_unowned_candidates(
            candidates, owned, score, per=REQUEST_PARAM_COLUMNS, parts=n_salt_buckets
        )
        return select_top_offers(scores, max_top_n, per=REQUEST_PARAM_COLUMNS).filter(
            within_top_n
        )

    buckets = requested_ownership.groupBy(bucket_limit).agg(
        F.max("top_n")
    ).collect() or [(TOP_N_BUCKET_LIMITS[0], 1)]
    offers = union_all(compute_bucket_offers(*bucket) for bucket in buckets)
    known_customers = filter_to_batch_keys(
        ownership.select("customer_id").distinct(), requests, ["customer_id"]
    )
    flagged_requests = with_match_flag(
        requests, prepare_for_skew_join(known_customers), ["customer_id"], "known"
    )
    return skew_join(flagged_requests, offers, REQUEST_PARAM_COLUMNS)


def to_ranked_responses(offers: DataFrame) -> DataFrame:
    """Return one row per offer. Requests with no offers get a rank 0 row whose status says why."""
    status = (
        F.when(F.col("top_n") < 0, "invalid")
        .when(~F.col("known"), "unknown")
        .when(F.col("rank").isNull(), "empty")
        .otherwise("ok")
    )
    rank = F.coalesce("rank", F.lit(0))
    return offers.select(
        "request_id", rank.alias("rank"), status.alias("status"), "stock_code", "score"
    )


def to_array_responses(offers: DataFrame) -> DataFrame:
    """Return one row per request with an ``items`` array of up to ``top_n`` codes in rank order."""
    offer = F.when(F.col("rank").isNotNull(), F.struct("rank", "stock_code"))
    items = F.sort_array(F.collect_list(offer))["stock_code"]
    return offers.groupBy("request_id", "known").agg(items.alias("items"))
