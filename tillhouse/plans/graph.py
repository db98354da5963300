"""Item neighbor graph queries: connected components, PageRank and multi-hop recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import graph
from tillhouse.operators.neighbors import DEFAULT_TOP_N
from tillhouse.plans.recommendations import build_ownership_and_model
from tillhouse.plans.sql_parts import OWNED_CTE, ranked_neighbors_sql
from tillhouse.sources.data_folder import DataFolder

CENTRALITY_ITERATIONS = 20

_GRAPH_CTES = f"""{OWNED_CTE},
items AS (SELECT DISTINCT stock_code FROM owned),
edges AS (
    SELECT stock_code, neighbor_code,
        similarity / sum(similarity) OVER (PARTITION BY stock_code) AS share
    FROM ({ranked_neighbors_sql()}) WHERE rank <= 5)"""


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sold product a family: its connected component in the mutual-neighbor graph."""
    ownership, model = build_ownership_and_model(DataFolder(spark, data_dir))
    return graph.assign_item_families(ownership.select("stock_code").distinct(), model)


ITEM_FAMILIES_SQL = f"""
WITH RECURSIVE {_GRAPH_CTES},
links AS (
    SELECT stock_code, neighbor_code FROM edges
    INTERSECT SELECT neighbor_code, stock_code FROM edges),
reached(origin, stock_code) AS (
    SELECT stock_code, stock_code FROM items
    UNION SELECT origin, neighbor_code FROM reached JOIN links USING (stock_code))
SELECT origin AS stock_code, min(reached.stock_code) AS family_code, count(*) AS family_size
FROM reached GROUP BY origin"""


def item_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sold product's weighted PageRank in the neighbor graph. The scores sum to 1."""
    ownership, model = build_ownership_and_model(DataFolder(spark, data_dir))
    items = ownership.select("stock_code").distinct()
    return graph.centrality(items, model, CENTRALITY_ITERATIONS, damping=0.85)


_CENTRALITY_ITERATION_CTES = ",\n".join(f"""step_{step + 1} AS MATERIALIZED (
    SELECT stock_code, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(centrality), 0)
        FROM step_{step} ANTI JOIN edges USING (stock_code)) / n) AS centrality
    FROM step_0 LEFT JOIN (
        SELECT neighbor_code AS stock_code, sum(centrality * share) AS received
        FROM step_{step} JOIN edges USING (stock_code) GROUP BY neighbor_code
    ) USING (stock_code))""" for step in range(CENTRALITY_ITERATIONS))
ITEM_CENTRALITY_SQL = f"""
WITH {_GRAPH_CTES},
step_0 AS (SELECT stock_code, count(*) OVER () AS n, 1 / n AS centrality FROM items),
{_CENTRALITY_ITERATION_CTES}
SELECT stock_code, centrality FROM step_{CENTRALITY_ITERATIONS}"""


def multi_hop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five items within three hops, to cover customers who own all direct neighbors."""
    ownership, model = build_ownership_and_model(DataFolder(spark, data_dir))
    return graph.recommend_multi_hop(
        ownership, model, hops=3, decay=0.5, top_n=DEFAULT_TOP_N
    )


_HOP_CTES = ",\n".join(
    f"""hop_{hop + 1} AS (
    SELECT customer_id, neighbor_code AS stock_code, sum(weight * share / 2) AS weight
    FROM hop_{hop} JOIN edges USING (stock_code) GROUP BY customer_id, neighbor_code)"""
    for hop in range(3)
)
MULTI_HOP_RECOMMENDATIONS_SQL = f"""
WITH {_GRAPH_CTES}, hop_0 AS (SELECT *, 1 AS weight FROM owned), {_HOP_CTES}
SELECT customer_id, CAST(row_number() OVER (
        PARTITION BY customer_id ORDER BY round(sum(weight), 9) DESC, stock_code) AS INTEGER)
        AS rank,
    stock_code, sum(weight) AS score
FROM (FROM hop_1 UNION ALL FROM hop_2 UNION ALL FROM hop_3)
ANTI JOIN owned USING (customer_id, stock_code)
GROUP BY customer_id, stock_code QUALIFY rank <= 5"""
