"""Market basket analysis and customer and item similarity queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.scores import cosine, jaccard
from tillhouse.jobs.serving import materialize_ownership
from tillhouse.operators import baskets, sets
from tillhouse.operators.grouping import skew_join
from tillhouse.operators.purchases import count_items_per_customer, get_stored_ownership
from tillhouse.plans.sql_parts import OWNED_CTE
from tillhouse.schema import DETAILS, INVOICE
from tillhouse.session import materialize
from tillhouse.sources.data_folder import DataFolder

_ITEMS_OF_CUSTOMERS = {"customer_id": "id", "stock_code": "element"}
_OWNERS_OF_ITEMS = {"stock_code": "id", "customer_id": "element"}


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often invoiced with each product, with confidence and lift."""
    return baskets.compute_bought_together(
        DataFolder(spark, data_dir).stored(DETAILS), 5
    )


BOUGHT_TOGETHER_SQL = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM db_invoice_details),
pairs AS (
    SELECT a.stock_code, b.stock_code AS other_code, a.n, b.n AS other_n, count(*) AS n_invoices
    FROM counted AS a JOIN counted AS b USING (invoice_no)
    WHERE a.stock_code <> b.stock_code GROUP BY ALL)
SELECT stock_code, CAST(row_number() OVER (
        PARTITION BY stock_code ORDER BY n_invoices DESC, other_code) AS INTEGER) AS rank,
    other_code, n_invoices, n_invoices / n AS confidence,
    confidence / (other_n / (SELECT count(DISTINCT invoice_no) FROM db_invoice_details)) AS lift
FROM pairs QUALIFY rank <= 5"""


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four products on at least 10 invoices and 0.05% of all invoices."""
    details = DataFolder(spark, data_dir).stored(DETAILS)
    min_support = max(10, -(-baskets.count_baskets(details) // 2000))
    return baskets.frequent_sets(details, min_support, max_size=4)


_ITEM_SET_LEVEL_CTES = ",\n".join(
    f"""level_{size + 1} AS (
    SELECT invoice_no, list_append(smaller.items, stock_code) AS items
    FROM level_{size} AS smaller JOIN db_invoice_details USING (invoice_no)
    WHERE stock_code > smaller.items[-1]
    QUALIFY count(*) OVER (PARTITION BY smaller.items, stock_code) >= (FROM support))"""
    for size in (1, 2, 3)
)
FREQUENT_ITEM_SETS_SQL = f"""
WITH support AS (SELECT greatest(10, count(DISTINCT invoice_no) / 2000) FROM db_invoice_details),
level_1 AS (SELECT invoice_no, [stock_code] AS items FROM db_invoice_details), {_ITEM_SET_LEVEL_CTES}
SELECT items, CAST(len(items) AS INTEGER) AS n_items, count(*) AS n_invoices
FROM (FROM level_2 UNION ALL FROM level_3 UNION ALL FROM level_4) GROUP BY items"""


def duplicate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who purchased the same set of items as a customer with a smaller id."""
    data_folder = DataFolder(spark, data_dir)
    ownership = get_stored_ownership(
        data_folder.stored(INVOICE), data_folder.stored(DETAILS)
    )
    set_groups = sets.equal_sets(ownership.withColumnsRenamed(_ITEMS_OF_CUSTOMERS))
    duplicates = set_groups.filter(F.col("id") != F.col("first_id")).select(
        "id", "first_id", "size"
    )
    return duplicates.toDF("customer_id", "first_customer_id", "n_items")


DUPLICATE_BASKETS_SQL = f"""
WITH {OWNED_CTE}
SELECT customer_id, min(customer_id) OVER (PARTITION BY items) AS first_customer_id,
    len(items) AS n_items
FROM (SELECT customer_id, list(stock_code ORDER BY stock_code) AS items FROM owned GROUP BY ALL)
QUALIFY customer_id > first_customer_id"""


def near_duplicate_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all customer pairs with at least five items each and Jaccard similarity >= 0.8."""
    ownership = materialize_ownership(DataFolder(spark, data_dir).stored_tables())
    eligible_customers = count_items_per_customer(ownership).filter(
        F.col("n_items") >= 5
    )
    eligible_ownership = materialize(
        skew_join(ownership, eligible_customers, ["customer_id"], "left_semi"),
        "ownership",
    )
    pairs = sets.find_similar_sets(
        eligible_ownership.withColumnsRenamed(_ITEMS_OF_CUSTOMERS), jaccard, 0.8
    )
    return pairs.toDF("customer_id", "other_customer_id", "overlap")


NEAR_DUPLICATE_BASKETS_SQL = f"""
WITH {OWNED_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS n FROM owned QUALIFY n >= 5)
SELECT a.customer_id, b.customer_id AS other_customer_id,
    count(*) / (any_value(a.n) + any_value(b.n) - count(*)) AS overlap
FROM sized AS a JOIN sized AS b USING (stock_code)
WHERE a.customer_id < b.customer_id GROUP BY ALL HAVING overlap >= 0.8"""


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five approximate nearest neighbors, with exact cosine similarity."""
    ownership = materialize_ownership(DataFolder(spark, data_dir).stored_tables())
    neighbors = sets.nearest_sets(ownership.withColumnsRenamed(_ITEMS_OF_CUSTOMERS), 5)
    return neighbors.toDF("customer_id", "rank", "other_customer_id", "similarity")


def approx_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with cosine similarity >= 0.5 without counting every co-purchased pair.

    Prefix filtering looks up each item only by its buyers with the fewest items, which skips the
    large baskets that produce most pairs. The filter has no false negatives, so the result is in
    fact complete and exact.
    """
    ownership = materialize_ownership(DataFolder(spark, data_dir).stored_tables())
    pairs = sets.find_similar_sets(
        ownership.withColumnsRenamed(_OWNERS_OF_ITEMS), cosine, 0.5
    )
    return pairs.toDF("stock_code", "neighbor_code", "approx_similarity")


APPROX_ITEM_SIMILARITY_SQL = f"""
WITH {OWNED_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM owned)
SELECT a.stock_code, b.stock_code AS neighbor_code,
    count(*) / sqrt(any_value(a.n) * any_value(b.n)) AS approx_similarity
FROM sized AS a JOIN sized AS b USING (customer_id)
WHERE a.stock_code < b.stock_code GROUP BY ALL HAVING approx_similarity >= 0.5"""
