"""Queries for item similarity and the nearest-neighbor model, including variants and updates."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.model import NeighborModel
from tillhouse.jobs.serving import materialize_ownership
from tillhouse.operators import neighbors
from tillhouse.operators.purchases import (
    get_line_ownership,
    get_purchases,
    get_stored_ownership,
)
from tillhouse.plans.sql_parts import (
    LINE_OWNERSHIP,
    OWNED_CTE,
    REMAINING_ROWS_CTES,
    ranked_neighbors_sql,
)
from tillhouse.schema import CUSTOMER, DETAILS, INVOICE
from tillhouse.session import materialize
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.warehouse import Warehouse

MAX_RECENT_ITEMS = 50

_TOP_FIVE_NEIGHBORS = f"FROM ({ranked_neighbors_sql()}) WHERE rank <= 5"


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every ordered pair of items that share a buyer."""
    return neighbors.compute_item_similarity(
        materialize_ownership(DataFolder(spark, data_dir).stored_tables())
    )


ITEM_SIMILARITY_SQL = f"""
WITH {OWNED_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS n FROM owned)
SELECT a.stock_code, b.stock_code AS neighbor_code, count(*) AS common_owners,
    count(*) / sqrt(any_value(a.n) * any_value(b.n)) AS similarity
FROM counted AS a JOIN counted AS b USING (customer_id)
WHERE a.stock_code <> b.stock_code GROUP BY ALL"""


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the model of each item's five nearest neighbors."""
    data = DataFolder(spark, data_dir)
    ownership = get_stored_ownership(data.stored(INVOICE), data.stored(DETAILS))
    return NeighborModel(Warehouse.scratch(spark)).build(ownership)


ITEM_NEIGHBORS_SQL = f"WITH {OWNED_CTE} {_TOP_FIVE_NEIGHBORS}"


def neighbor_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model, update it with purchases from the raw lines, and return the rank changes."""
    data = DataFolder(spark, data_dir)
    model = NeighborModel(Warehouse.scratch(spark))
    old_neighbors = model.build(
        get_stored_ownership(data.stored(INVOICE), data.stored(DETAILS))
    )
    return neighbors.find_rank_changes(
        old_neighbors, model.add_purchases(get_line_ownership(data.raw_lines()))
    )


NEIGHBOR_REFRESH_SQL = f"""
WITH {OWNED_CTE}, now_owned AS (FROM owned UNION {LINE_OWNERSHIP})
SELECT stock_code, neighbor_code, a.rank AS old_rank, b.rank AS new_rank,
    b.similarity AS new_similarity
FROM ({_TOP_FIVE_NEIGHBORS}) AS a
FULL JOIN (FROM ({ranked_neighbors_sql("now_owned")}) WHERE rank <= 5) AS b
    USING (stock_code, neighbor_code)
WHERE a.rank IS DISTINCT FROM b.rank"""


def neighbors_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the model, then replace it with one that excludes the deleted rows."""
    data = DataFolder(spark, data_dir)
    model = NeighborModel(Warehouse.scratch(spark))
    model.build(get_stored_ownership(data.stored(INVOICE), data.stored(DETAILS)))
    return model.forget(data.stored_tables(), data.delete_requests())


NEIGHBORS_AFTER_DELETES_SQL = f"""
WITH {REMAINING_ROWS_CTES},
owned AS (
    SELECT DISTINCT customer_id, stock_code
    FROM left_invoice JOIN left_invoice_details USING (invoice_no))
{_TOP_FIVE_NEIGHBORS}"""


def neighbors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's five nearest neighbors separately for each customer country."""
    data = DataFolder(spark, data_dir)
    ownership = get_stored_ownership(data.stored(INVOICE), data.stored(DETAILS))
    return neighbors.neighbors_by_country(ownership, data.stored(CUSTOMER))


NEIGHBORS_BY_COUNTRY_SQL = f"""
WITH {OWNED_CTE}, located AS (FROM owned JOIN db_customer USING (customer_id))
FROM ({ranked_neighbors_sql("located", per="country,")}) WHERE rank <= 5"""


def quantity_weighted_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's five nearest neighbors by quantity-weighted cosine similarity."""
    data = DataFolder(spark, data_dir)
    purchases = get_purchases(data.stored(INVOICE), data.stored(DETAILS))
    return neighbors.compute_quantity_weighted_neighbors(purchases)


QUANTITY_WEIGHTED_NEIGHBORS_SQL = """
WITH weights AS (
    SELECT customer_id, stock_code, sum(quantity) AS w
    FROM db_invoice JOIN db_invoice_details USING (invoice_no) GROUP BY ALL HAVING w > 0),
sized AS (SELECT *, CAST(sum(w * w) OVER (PARTITION BY stock_code) AS DOUBLE) AS n FROM weights),
pairs AS (
    SELECT a.stock_code, b.stock_code AS neighbor_code,
        round(sum(a.w * b.w) / sqrt(any_value(a.n) * any_value(b.n)), 9) AS similarity
    FROM sized AS a JOIN sized AS b USING (customer_id)
    WHERE a.stock_code <> b.stock_code GROUP BY ALL)
SELECT stock_code, CAST(row_number() OVER (
        PARTITION BY stock_code ORDER BY similarity DESC, neighbor_code) AS INTEGER) AS rank,
    neighbor_code, similarity
FROM pairs QUALIFY rank <= 5"""


def recent_history_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model from each customer's 50 latest items to limit bias from resellers and old sales."""
    data = DataFolder(spark, data_dir)
    purchases = get_purchases(data.stored(INVOICE), data.stored(DETAILS))
    recent_ownership = materialize(
        neighbors.recent_ownership(purchases, MAX_RECENT_ITEMS), "recent-ownership"
    )
    return neighbors.item_neighbors(recent_ownership)


RECENT_HISTORY_NEIGHBORS_SQL = f"""
WITH owned AS (
    SELECT customer_id, stock_code FROM db_invoice JOIN db_invoice_details USING (invoice_no)
    GROUP BY customer_id, stock_code
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY max(invoice_date) DESC, stock_code) <= {MAX_RECENT_ITEMS})
{_TOP_FIVE_NEIGHBORS}"""
