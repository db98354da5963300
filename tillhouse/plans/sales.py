"""Sales reports over the store's snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import sales
from tillhouse.plans.sql_parts import OWNED_CTE
from tillhouse.sources.data_folder import DataFolder


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by country and month, with country subtotals and a grand total."""
    return sales.revenue_by_country_month(DataFolder(spark, data_dir).stored_tables())


REVENUE_BY_COUNTRY_MONTH_SQL = """
SELECT ['month', 'country', NULL, 'all'][grouping(country, invoice_month) + 1] AS level,
    country, invoice_month,
    coalesce(sum(quantity * CAST(unit_price AS DECIMAL(28,2))), 0) AS revenue,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT invoice_no) AS n_invoices,
    count(DISTINCT customer_id) AS n_customers
FROM db_invoice_details
JOIN (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month FROM db_invoice)
    USING (invoice_no)
JOIN db_customer USING (customer_id) JOIN db_product USING (stock_code)
GROUP BY ROLLUP (country, invoice_month)"""


def best_sellers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the most buyers in each country."""
    return sales.best_sellers_by_country(
        DataFolder(spark, data_dir).stored_tables(), 10
    )


BEST_SELLERS_BY_COUNTRY_SQL = f"""
WITH {OWNED_CTE},
owners AS (
    SELECT country, stock_code, count(*) AS n_owners
    FROM owned JOIN db_customer USING (customer_id) GROUP BY ALL)
SELECT country, CAST(row_number() OVER (
        PARTITION BY country ORDER BY n_owners DESC, stock_code) AS INTEGER) AS rank,
    stock_code, description, n_owners
FROM owners LEFT JOIN db_product USING (stock_code) QUALIFY rank <= 10"""


def customer_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each stored customer's invoices, first and last invoice date, items, units and spend."""
    return sales.summarise_customers(DataFolder(spark, data_dir).stored_tables())


CUSTOMER_PURCHASE_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT invoice_no) AS n_invoices,
    min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date,
    count(DISTINCT stock_code) AS n_items, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    coalesce(sum(quantity * CAST(unit_price AS DECIMAL(28,2))), 0) AS spend
FROM db_customer LEFT JOIN db_invoice USING (customer_id)
LEFT JOIN db_invoice_details USING (invoice_no) LEFT JOIN db_product USING (stock_code)
GROUP BY customer_id"""
