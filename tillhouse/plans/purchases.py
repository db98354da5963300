"""Customer-item interactions for the recommender, and purchase history of requesting customers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.serving import materialize_ownership
from tillhouse.operators import purchases, requests
from tillhouse.operators.grouping import semi_join
from tillhouse.plans.sql_parts import OWNED_CTE
from tillhouse.schema import CUSTOMER, DETAILS, INVOICE, PRODUCT
from tillhouse.sources.data_folder import DataFolder


def purchase_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored invoice lines with ``purchased`` set to 1, regardless of quantity."""
    return purchases.with_purchase_flag(DataFolder(spark, data_dir).stored(DETAILS))


PURCHASE_FLAG_SQL = "SELECT *, 1 AS purchased FROM db_invoice_details"


def interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, item and quantity of every stored invoice line."""
    data = DataFolder(spark, data_dir)
    return purchases.interactions(data.stored(INVOICE), data.stored(DETAILS))


INTERACTIONS_SQL = """
SELECT customer_id, stock_code, quantity, 1 AS purchased
FROM db_invoice JOIN db_invoice_details USING (invoice_no)"""


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the binary user-item matrix in sparse form, where a missing row means 0."""
    data = DataFolder(spark, data_dir)
    ownership = purchases.get_stored_ownership(
        data.stored(INVOICE), data.stored(DETAILS)
    )
    return purchases.with_purchase_flag(ownership)


USER_ITEM_MATRIX_SQL = f"WITH {OWNED_CTE} SELECT *, 1 AS purchased FROM owned"


def user_item_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled user-item matrix with columns for the ten items with the most buyers."""
    return purchases.build_wide_matrix(
        materialize_ownership(DataFolder(spark, data_dir).stored_tables()), 10
    )


USER_ITEM_MATRIX_WIDE_SQL = f"""
WITH {OWNED_CTE},
chart AS (
    SELECT stock_code, row_number() OVER (ORDER BY count(*) DESC, stock_code) AS place
    FROM owned GROUP BY stock_code)
SELECT customer_id, {", ".join(f"max(if(place = {n}, 1, 0)) AS item_{n}" for n in range(1, 11))}
FROM owned JOIN chart USING (stock_code) GROUP BY customer_id"""


def purchased_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items purchased by each customer who requested recommendations."""
    data = DataFolder(spark, data_dir)
    requester_invoices = semi_join(
        data.stored(INVOICE), data.rec_requests(), ["customer_id"]
    )
    return purchases.get_stored_ownership(requester_invoices, data.stored(DETAILS))


PURCHASED_ITEMS_SQL = (
    f"WITH {OWNED_CTE} FROM owned SEMI JOIN rec_requests USING (customer_id)"
)


def describe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``purchased_items`` joined with product descriptions."""
    product = DataFolder(spark, data_dir).stored(PRODUCT)
    return purchases.with_descriptions(purchased_items(spark, data_dir), product)


DESCRIBE_PURCHASES_SQL = f"""
SELECT customer_id, stock_code, description
FROM ({PURCHASED_ITEMS_SQL}) LEFT JOIN db_product USING (stock_code)"""


def unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who requested recommendations but have no purchase history."""
    data = DataFolder(spark, data_dir)
    buyers = purchases.buyers(data.stored(INVOICE), data.stored(DETAILS))
    return requests.unknown_customers(
        data.rec_requests(), buyers, data.stored(CUSTOMER)
    )


UNKNOWN_CUSTOMERS_SQL = f"""
WITH {OWNED_CTE}
SELECT customer_id, count(DISTINCT request_id) AS n_requests,
    coalesce(customer_id IN (SELECT customer_id FROM db_customer), false) AS is_stored
FROM rec_requests ANTI JOIN owned USING (customer_id) GROUP BY customer_id"""
