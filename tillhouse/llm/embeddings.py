"""Find near-duplicate vectors with collision-counting LSH (Huang et al., VLDB 2015).

Unit vectors are sorted along many random projections. A vector collides with those inside a window
centered on it. Similar vectors collide on most projections and dissimilar ones on few, so only
pairs that reach a minimum collision count are verified by cosine similarity. That minimum is the
highest count that a pair exactly at the threshold still reaches with the target probability.

A window covers a fixed fraction of all vectors, so counting over a whole label would be quadratic.
Random hyperplane hashing therefore partitions each label into cells (LSH buckets) of bounded size,
using as many independent hash tables as the recall requires. Collisions are counted within cells.

Hyperplanes cannot split a dense cluster of near-duplicates. However, vectors within half the
threshold angle of a common center form a clique, so their link counts follow from its size. Clique
members are compared only with the vectors in their cells that are outside the clique.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.clusters import (
    find_component_roots,
    search_pairs_in_cells,
    label_local_components,
)
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.operators.grouping import skew_join, top_per_key
from tillhouse.session import materialize

# Centers are estimated from a small sample of each of the largest cells. They are only an
# optimization: any pair that does not share a clique still goes through the LSH search.
MAX_CENTRES, VECTORS_PER_CENTRE = 128, 32

_CELL_SEED, _COUNTING_SEED = 1, 2
_NO_CLIQUE = -1
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class LshSearch:
    """LSH search for vector pairs with a cosine similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability at least ``recall``, and more similar
    pairs with higher probability. ``window`` is the half-width of the collision window, as a
    multiple of the Euclidean distance at the threshold.
    """

    threshold: float = 0.98
    recall: float = 0.999999
    n_projections: int = 24
    window: float = 1.5
    cell_rows: int = 1024

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")

    @property
    def min_collisions(self) -> int:
        """The collision threshold: the binomial quantile at half the false-negative budget."""
        n = self.n_projections
        p = math.erf(self.window / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= (1 - self.recall) / 2 for prob in cdf)

    def n_cuttings(self, n_bits: int) -> int:
        """Return the hash table count that meets the other half of the false-negative budget."""
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** n_bits
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if n_bits else 1

    def with_cells(self, batches: Batches) -> Batches:
        """Add ``codes``: the vector's cell in each hash table."""
        for batch in batches:
            hash_params = np.column_stack([batch["dimensions"], batch["n_signs"]])
            for dimensions, n_bits in np.unique(hash_params, axis=0).tolist():
                rows = batch.filter((hash_params == (dimensions, n_bits)).all(axis=1))
                n_tables = self.n_cuttings(n_bits)
                signs = (
                    _unit_vectors(rows)
                    @ _lines(_CELL_SEED, dimensions, n_tables * n_bits)
                    > 0
                )
                codes = signs.reshape(len(rows), n_tables, n_bits) @ (
                    1 << np.arange(n_bits)
                )
                yield rows.append_column(
                    "codes", pa.array(list(codes), pa.list_(pa.int64()))
                )

    def with_cliques(self, centers: dict[int, np.ndarray], batches: Batches) -> Batches:
        """Add ``clique``: the index of the group's first center within half the threshold angle."""
        min_cosine = math.cos(math.acos(self.threshold) / 2) + _ROUNDING_MARGIN
        for batch in batches:
            groups = batch["group"].to_numpy()
            cliques = np.full(len(batch), _NO_CLIQUE, np.int32)
            for group in centers.keys() & set(groups.tolist()):
                is_near = (
                    _unit_vectors(batch.filter(groups == group)) @ centers[group].T
                    >= min_cosine
                )
                first_match = is_near.argmax(axis=1)
                cliques[groups == group] = np.where(
                    is_near.any(axis=1), first_match, _NO_CLIQUE
                )
            yield batch.append_column("clique", pa.array(cliques))

    def links_in_tile(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Return each linked ``node`` with its link count and component ``root`` in this tile."""
        left_idx = right_idx = np.empty(0, np.int64)
        if len(left) and len(right):
            left_vectors = _unit_vectors(left)
            right_vectors = _unit_vectors(right)
            candidates = (
                self._collisions(left_vectors, right_vectors) >= self.min_collisions
            )
            # Count a pair only in the first hash table where it shares a cell.
            left_codes = _to_matrix(left, "codes")
            right_codes = _to_matrix(right, "codes")
            for prev_table in range(left["cell"][0]["cutting"].as_py()):
                candidates &= (
                    left_codes[:, prev_table, None] != right_codes[:, prev_table]
                )
            left_cliques = left["clique"].to_numpy()
            right_cliques = right["clique"].to_numpy()
            candidates &= (left_cliques[:, None] != right_cliques) | (
                right_cliques == _NO_CLIQUE
            )
            if right is left:
                candidates = np.triu(candidates, 1)
            left_idx, right_idx = self._verified(
                candidates, left_vectors, right_vectors
            )

        def get_endpoint_values(column: str) -> list[np.ndarray]:
            return [
                left[column].to_numpy()[left_idx],
                right[column].to_numpy()[right_idx],
            ]

        nodes, endpoints = np.unique(
            np.concatenate(get_endpoint_values("node")), return_inverse=True
        )
        n_links = np.bincount(
            endpoints, np.concatenate(get_endpoint_values("copies")[::-1])
        ).astype(np.int64)
        roots = nodes[label_local_components(len(nodes), *np.split(endpoints, 2))]
        return pa.table({"node": nodes, "root": roots, "n_links": n_links})

    def _collisions(self, queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """For each pair, count the projections on which the target falls in the query's window."""
        directions = _lines(_COUNTING_SEED, queries.shape[1], self.n_projections)
        radius = self.window * math.sqrt(2 - 2 * self.threshold)
        rank_type = np.min_scalar_type(len(targets))
        counts = np.zeros(
            (len(queries), len(targets)), np.min_scalar_type(self.n_projections)
        )
        for centers, values in zip((queries @ directions).T, (targets @ directions).T):
            order = np.argsort(values)
            rank = np.empty(len(values), rank_type)
            rank[order] = np.arange(len(values))
            start, stop = np.searchsorted(
                values[order], [centers - radius, centers + radius]
            )
            # Ranks are unsigned, so those before the window wrap around and fail the range check.
            offsets = rank - start.astype(rank_type)[:, None]
            counts += (offsets < (stop - start).astype(rank_type)[:, None]).view(
                np.uint8
            )
        return counts

    def _verified(
        self,
        candidates: np.ndarray,
        left_vectors: np.ndarray,
        right_vectors: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = (np.flatnonzero(candidates.any(axis=axis)) for axis in (1, 0))
        is_near = left_vectors[rows] @ right_vectors[columns].T >= self.threshold
        left_idx, right_idx = np.nonzero(candidates[rows][:, columns] & is_near)
        return rows[left_idx], columns[right_idx]


def near_duplicate_vectors(
    embeddings: DataFrame, search: LshSearch = LshSearch()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Two rows are linked if they have the same non-null ``label``, the same ``embedding`` length, and
    a double-precision cosine similarity of at least the threshold. Null, empty and zero vectors,
    and those with a null or non-finite element, have no links. Each connected component is
    identified by its smallest id, and the rows with that id are kept. Duplicate rows link to each
    other like any identical vectors.
    """
    vector_key = ["label", "embedding"]
    distinct = materialize(_deduplicate_valid_vectors(embeddings), "vectors")
    n_bits = F.ceil(F.log2(F.ceil(F.count("*") / search.cell_rows))).alias("n_signs")
    groups = distinct.groupBy("label", "dimensions").agg(
        n_bits, F.min("node").alias("group")
    )
    members = skew_join(distinct, groups, ["label", "dimensions"]).drop(
        "label", "vec_id"
    )
    schema = f"{members.schema.toNullable().toDDL()}, codes ARRAY<BIGINT>"
    hashed = materialize(
        map_batches(members, search.with_cells, schema), "vector-cells"
    )
    clustered = _with_cliques(hashed, search)
    links = _find_non_clique_links(clustered, search).unionByName(
        _clique_links(clustered)
    )
    links = materialize(links, "vector-links")

    node_roots = (
        distinct.select("node", "vec_id")
        .join(
            find_component_roots(links.filter(F.col("node") != F.col("root"))),
            "node",
            "left",
        )
        .withColumn("root", F.coalesce("root", "node"))
    )
    component_ids = node_roots.groupBy("root").agg(
        F.min("vec_id").alias("component_id")
    )
    results = (
        distinct.select("node", "copies", *vector_key)
        .join(skew_join(node_roots.drop("vec_id"), component_ids, ["root"]), "node")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
    )
    component_id = F.coalesce("component_id", "vec_id")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    return skew_join(
        embeddings.select("vec_id", *vector_key), results, vector_key
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _deduplicate_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Deduplicate valid vectors per label, recording ``copies`` and the minimum ``vec_id``."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        embeddings.filter(F.col("label").isNotNull() & is_finite & is_nonzero)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumns(
            {"dimensions": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
    )


def _with_cliques(hashed: DataFrame, search: LshSearch) -> DataFrame:
    if not (centers := _find_dense_centers(hashed, 2 * search.cell_rows)):
        return hashed.withColumn("clique", F.lit(_NO_CLIQUE))
    schema = f"{hashed.schema.toNullable().toDDL()}, clique INT"
    return materialize(
        map_batches(hashed, partial(search.with_cliques, centers), schema), "cliques"
    )


def _find_dense_centers(hashed: DataFrame, min_rows: int) -> dict[int, np.ndarray]:
    """Map each ``group`` to the median directions of its oversized cells, largest cell first.

    Only the first hash table is considered.
    """
    cell_key = ["group", "code"]
    members = hashed.select("group", F.col("codes")[0].alias("code"), "embedding")
    oversized = members.groupBy(*cell_key).count().filter(F.col("count") > min_rows)
    largest = F.broadcast(
        oversized.orderBy(F.desc("count"), *cell_key).limit(MAX_CENTRES)
    )
    by_hash = [F.xxhash64("embedding")]
    sampled = top_per_key(
        members.join(largest, cell_key), cell_key, by_hash, VECTORS_PER_CENTRE
    )
    cell_samples = sampled.groupBy(-F.col("count"), *cell_key).agg(
        F.collect_list("embedding")
    )

    medians = defaultdict(list)
    for _, group, _, vectors in sorted(cell_samples.collect()):
        if (median := np.median(_l2_normalize(vectors), axis=0)).any():
            medians[group].append(median)
    return {
        group: _l2_normalize(group_medians) for group, group_medians in medians.items()
    }


def _clique_links(clustered: DataFrame) -> DataFrame:
    """Return the links within cliques, in the same schema as ``links_in_tile``."""
    members = clustered.filter(F.col("clique") != _NO_CLIQUE)
    clique_key = ["group", "clique"]
    aggregates = [F.min("node").alias("root"), F.sum("copies").alias("n_rows")]
    joined = skew_join(
        members, members.groupBy(*clique_key).agg(*aggregates), clique_key
    )
    return joined.select(
        "node", "root", (F.col("n_rows") - F.col("copies")).alias("n_links")
    )


def _find_non_clique_links(clustered: DataFrame, search: LshSearch) -> DataFrame:
    """Find links not within a clique, skipping the self-join of each cell's largest clique."""
    cell_members = clustered.select("*", F.posexplode("codes").alias("cutting", "code"))
    cell = F.struct("group", "cutting", "code").alias("cell")
    cell_members = cell_members.select(
        "node", "copies", "embedding", "codes", "clique", cell
    )
    largest = F.mode("clique", deterministic=True).alias("largest")
    cliques = (
        cell_members.filter(F.col("clique") != _NO_CLIQUE).groupBy("cell").agg(largest)
    )
    return search_pairs_in_cells(
        skew_join(cell_members, cliques, ["cell"]),
        "node",
        search.cell_rows,
        search.links_in_tile,
        "node BIGINT, root BIGINT, n_links BIGINT",
        settled=F.col("clique").eqNullSafe(F.col("largest")),
    )


@lru_cache(maxsize=64)
def _lines(seed: int, dimensions: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count))


def _to_matrix(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy().reshape(len(rows), -1)


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _l2_normalize(_to_matrix(rows, "embedding"))


def _l2_normalize(rows: np.ndarray | list) -> np.ndarray:
    vectors = np.array(rows, np.float64)
    # Rescale first so that squaring neither overflows nor underflows.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
