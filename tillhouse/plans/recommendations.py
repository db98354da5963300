"""Neighbor-based recommendation queries: individual stages, end-to-end pipelines and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs import serving
from tillhouse.jobs.etl import load_lines
from tillhouse.operators import recommend
from tillhouse.operators.grouping import semi_join, filter_to_batch_keys
from tillhouse.operators.neighbors import DEFAULT_TOP_N, item_neighbors, pad_neighbors
from tillhouse.operators.purchases import CUSTOMER_ITEM_KEY, with_descriptions
from tillhouse.plans.sql_parts import (
    LATER_PURCHASES_CTE,
    ALL_OWNERS,
    NON_CORRUPT_LINES_CTE,
    OFFERS_CTES,
    OWNED_CTE,
    LOADABLE_LINES_CTES,
    REQUEST_OFFERS_CTES,
    first_row_ctes,
    offers,
    ranked_neighbors_sql,
)
from tillhouse.schema import CUSTOMER, PRODUCT
from tillhouse.session import materialize
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse

EVALUATED_SIZES = (1, 3, 5, 10, 20)


def build_ownership_and_model(
    data: DataFolder, k: int = DEFAULT_TOP_N
) -> tuple[DataFrame, DataFrame]:
    """Materialize the snapshot's customer-item ownership and each item's ``k`` nearest neighbors."""
    ownership = serving.materialize_ownership(data.stored_tables())
    return ownership, materialize(item_neighbors(ownership, k), "neighbors")


def neighbor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates from the neighbors of each customer's items, including those already owned."""
    candidates = recommend.nominations(
        *build_ownership_and_model(DataFolder(spark, data_dir))
    )
    return candidates.select(*CUSTOMER_ITEM_KEY, "owned_code", "similarity")


NEIGHBOR_CANDIDATES_SQL = f"""
WITH {OFFERS_CTES} SELECT customer_id, stock_code, owned_code, similarity FROM nominated"""


def unowned_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``neighbor_candidates``, excluding items that the customer already owns."""
    ownership, model = build_ownership_and_model(DataFolder(spark, data_dir))
    candidates = recommend.exclude_owned(
        recommend.nominations(ownership, model), ownership
    )
    return candidates.select(*CUSTOMER_ITEM_KEY, "owned_code", "similarity")


UNOWNED_CANDIDATES_SQL = f"""
{NEIGHBOR_CANDIDATES_SQL} ANTI JOIN owned USING (customer_id, stock_code)"""


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's candidate products, before top-N selection."""
    return recommend.score_candidates(
        *build_ownership_and_model(DataFolder(spark, data_dir))
    )


CANDIDATE_SCORES_SQL = f"WITH {OFFERS_CTES} SELECT * EXCLUDE top_n FROM scores"


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-scoring products for each customer."""
    return recommend.recommend(*build_ownership_and_model(DataFolder(spark, data_dir)))


TOP_RECOMMENDATIONS_SQL = (
    f"WITH {OFFERS_CTES} SELECT customer_id, rank, stock_code, score FROM offers"
)


def describe_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting customer's top five recommendations with product descriptions."""
    data = DataFolder(spark, data_dir)
    ownership, model = build_ownership_and_model(data)
    requester_ownership = semi_join(ownership, data.rec_requests(), ["customer_id"])
    recommendations = with_descriptions(
        recommend.recommend(requester_ownership, model), data.stored(PRODUCT)
    )
    return recommendations.select(
        "customer_id", "rank", "stock_code", "description", "score"
    )


_DESCRIBED_OFFERS = (
    "SELECT customer_id, rank, stock_code, description, score FROM offers"
)
DESCRIBE_RECOMMENDATIONS_SQL = f"""
WITH {OFFERS_CTES} {_DESCRIBED_OFFERS} LEFT JOIN db_product USING (stock_code)
SEMI JOIN rec_requests USING (customer_id)"""


def recommend_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every customer's top five recommendations with product descriptions."""
    tables = DataFolder(spark, data_dir).stored_tables()
    return serving.recommend_for_all(Warehouse.scratch(spark), tables)


RECOMMEND_ALL_CUSTOMERS_SQL = f"""
WITH {OFFERS_CTES} {_DESCRIBED_OFFERS} LEFT JOIN db_product USING (stock_code)"""


def recommend_for_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases and top five recommendations for the first requester with purchase history."""
    data = DataFolder(spark, data_dir)
    tables = data.stored_tables()
    first_requests = (
        data.rec_requests()
        .groupBy("customer_id")
        .agg(F.min("request_id").alias("first"))
    )
    ownership = serving.materialize_ownership(tables)
    eligible_requests = filter_to_batch_keys(first_requests, ownership, ["customer_id"])
    (customer_id,) = eligible_requests.agg(F.min_by("customer_id", "first")).first()
    if customer_id is None:
        return spark.createDataFrame(
            [],
            "customer_id BIGINT, kind STRING, stock_code STRING, description STRING, rank INT,"
            " score DOUBLE",
        )
    return serving.recommend_from_ownership(ownership, tables[PRODUCT], customer_id)


RECOMMEND_FOR_CUSTOMER_SQL = f"""
WITH {OFFERS_CTES}
SELECT customer_id, kind, stock_code, description, rank, score
FROM (SELECT *, 'purchased' AS kind FROM owned
    UNION ALL BY NAME SELECT *, 'recommended' AS kind FROM offers)
LEFT JOIN db_product USING (stock_code)
WHERE customer_id = (
    SELECT arg_min(customer_id, request_id)
    FROM rec_requests SEMI JOIN owned USING (customer_id))"""


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the recommendations for each request, or a status explaining why there are none."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return serving.answer_requests(warehouse, data.stored_tables(), data.rec_requests())


ANSWER_REQUESTS_SQL = f"""
WITH {REQUEST_OFFERS_CTES}
SELECT request_id, coalesce(offers.rank, 0) AS rank,
    CASE WHEN top_n < 0 THEN 'invalid' WHEN NOT known THEN 'unknown'
        WHEN offers.rank IS NULL THEN 'empty' ELSE 'ok' END AS status,
    stock_code, score
FROM requests LEFT JOIN offers USING (customer_id, top_n)"""


def raw_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines into an empty store and generate recommendations if the load succeeds."""
    store = Store.scratch(spark)
    load_lines(store, DataFolder(spark, data_dir).raw_lines())
    return serving.recommend_for_all(store.warehouse, store.tables())


RAW_TO_RECOMMENDATIONS_SQL = f"""
WITH {NON_CORRUPT_LINES_CTE}, {LOADABLE_LINES_CTES}, {first_row_ctes("ready")},
owned AS (
    SELECT DISTINCT customer_id, stock_code
    FROM new_invoice JOIN new_invoice_details USING (invoice_no)),
{offers(ALL_OWNERS)}
{_DESCRIBED_OFFERS} JOIN new_product USING (stock_code)"""


def recommend_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items per customer as a dense similarity matrix would, including zero scores."""
    ownership, model = build_ownership_and_model(DataFolder(spark, data_dir))
    return recommend.recommend(ownership, pad_neighbors(model, ownership))


_DENSE_NEIGHBORS = f"""
SELECT stock_code, neighbor_code, coalesce(sparse.similarity, 0) AS similarity,
    row_number() OVER (PARTITION BY stock_code ORDER BY sparse.rank, neighbor_code) AS rank
FROM (SELECT stock_code, unnest(list(stock_code) OVER ()) AS neighbor_code
    FROM (SELECT DISTINCT stock_code FROM owned))
LEFT JOIN ({ranked_neighbors_sql()}) AS sparse USING (stock_code, neighbor_code)
WHERE stock_code <> neighbor_code"""
RECOMMEND_PADDED_SQL = f"""
WITH {OWNED_CTE}, {offers(ALL_OWNERS, _DENSE_NEIGHBORS)}
SELECT customer_id, rank, stock_code, score FROM offers"""


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchases behind each recommendation and their contributions to its score."""
    ownership, model = build_ownership_and_model(DataFolder(spark, data_dir))
    return recommend.reasons(recommend.recommend(ownership, model), ownership, model)


RECOMMENDATION_REASONS_SQL = f"""
WITH {OFFERS_CTES}
SELECT customer_id, stock_code, owned_code, rank, similarity
FROM offers JOIN nominated USING (customer_id, stock_code)"""


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items per stored customer, filling short or missing lists with best sellers."""
    data = DataFolder(spark, data_dir)
    ownership, model = build_ownership_and_model(data)
    recommendations = recommend.recommend(ownership, model)
    return recommend.fill_with_popular(
        recommendations, data.stored(CUSTOMER), ownership
    )


RECOMMEND_WITH_FALLBACK_SQL = f"""
WITH {OFFERS_CTES},
owners AS (SELECT stock_code, count(*) AS n_owners FROM owned GROUP BY ALL),
choices AS (
    SELECT customer_id, unnest((SELECT list(stock_code) FROM owners)) AS stock_code
    FROM db_customer)
FROM (
    SELECT customer_id, CAST(row_number() OVER (
            PARTITION BY customer_id ORDER BY offers.rank, n_owners DESC, stock_code) AS INTEGER)
            AS rank,
        stock_code, if(score IS NULL, 'popular', 'similar') AS source, score
    FROM choices ANTI JOIN owned USING (customer_id, stock_code) JOIN owners USING (stock_code)
    LEFT JOIN offers USING (customer_id, stock_code))
WHERE rank <= 5"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogue coverage as the recommendation count and owner count of each product."""
    data = DataFolder(spark, data_dir)
    ownership, model = build_ownership_and_model(data)
    recommendations = recommend.recommend(ownership, model)
    return recommend.compute_exposure(recommendations, ownership, data.stored(PRODUCT))


RECOMMENDATION_EXPOSURE_SQL = f"""
WITH {OFFERS_CTES}
SELECT stock_code, (SELECT count(*) FROM owned WHERE stock_code = p.stock_code) AS n_owners,
    count(rank) AS n_recommended, count(*) FILTER (rank = 1) AS n_first
FROM db_product AS p LEFT JOIN offers USING (stock_code) GROUP BY p.stock_code"""


def item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten customers with the highest candidate scores for each product."""
    return recommend.select_item_audiences(candidate_scores(spark, data_dir), 10)


ITEM_AUDIENCE_SQL = f"""
WITH {OFFERS_CTES}
SELECT stock_code, CAST(row_number() OVER (
        PARTITION BY stock_code ORDER BY score DESC, customer_id) AS INTEGER) AS rank,
    customer_id, score
FROM scores QUALIFY rank <= 10"""


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recommendations against purchases in later exports for several ``top_n`` values."""
    data = DataFolder(spark, data_dir)
    ownership, model = build_ownership_and_model(data, max(EVALUATED_SIZES))
    return recommend.evaluate_list_sizes(
        ownership, model, data.raw_lines(), EVALUATED_SIZES
    )


_SIZES = f"unnest({list(EVALUATED_SIZES)}) AS top_n"
HOLDOUT_EVALUATION_SQL = f"""
WITH {OWNED_CTE}, {LATER_PURCHASES_CTE}, {offers(f"SELECT DISTINCT customer_id, {_SIZES} FROM owned")}
SELECT top_n, count(rank) AS n_recommended, count(hit) AS n_hits,
    count(DISTINCT customer_id) AS n_customers,
    count(DISTINCT customer_id) FILTER (hit) AS n_customers_hit,
    n_hits / nullif(n_recommended, 0) AS hit_share
FROM (SELECT {_SIZES}) LEFT JOIN offers USING (top_n)
LEFT JOIN (SELECT *, true AS hit FROM later) USING (customer_id, stock_code) GROUP BY top_n"""
