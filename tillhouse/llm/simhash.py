"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and pivot-based filtering.

A distance table holds the Hamming distances from each distinct fingerprint to many reference
fingerprints (pivots). By the triangle inequality, the largest difference between two rows of the
table is a lower bound on the distance between their fingerprints. This bound prunes most pairs, and
the remaining candidates are verified exactly. There are no false negatives.

The table also provides the blocking keys that co-locate rows in a task. Pivots are grouped into
families, each differing from the base pivot only within its own subset of bits. If two fingerprints
agree on that subset, they have equal relative distances to the family's pivots (the distance to the
pivot minus the distance to the base pivot). Near duplicates differ in at most ``max_distance``
subsets, so rows are hashed into cells by their relative distances, once for each combination of
families to exclude.
"""

import math
import random
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.clusters import (
    find_component_roots,
    search_pairs_in_cells,
    spanning_edges,
)
from tillhouse.llm.corpus import document_key, to_utf8_bytes
from tillhouse.llm.sieve import split_by_bloom_filter
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.texts import (
    Texts,
    Words,
    build_translation_table,
    offsets_to_parent_indices,
)
from tillhouse.operators.grouping import skew_join
from tillhouse.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
PIVOTS_PER_FAMILY = 10
CELL_ROWS = 512

_WHITE_SPACE = build_translation_table(b" \t\n\v\f\r")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_PIVOTS_FOR_ALL_PAIRS = 8
# Approximate upper bound on the entropy, in bits, of the distances to one pivot family.
_FAMILY_BITS = 18


def near_duplicate_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and component size.

    Fingerprints within Hamming distance ``max_distance`` are connected. Each connected component
    is identified by its smallest id, or null if all its ids are null. Texts without words have
    fingerprint 0 and are matched like any other. ``kept`` flags the ``document_key`` that
    represents the component. ``cell_rows`` affects only partitioning, not the result.
    """
    fingerprint_fn = partial(fingerprints, shingle_words=shingle_words)
    fingerprint = make_text_udf(documents.sparkSession, fingerprint_fn, "BIGINT")(
        to_utf8_bytes()
    )
    hashed_df = documents.select(
        document_key().alias("key"), fingerprint.alias("fingerprint")
    )
    hashed_df = materialize(hashed_df, "fingerprints")

    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    aggs = [F.min(sort_key).alias("first"), F.count("*").alias("class_size")]
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(*aggs), "distinct-fingerprints"
    )
    roots = find_component_roots(
        _find_near_duplicate_edges(
            distinct_df.select("fingerprint"), max_distance, cell_rows
        )
    )
    members_df = distinct_df.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    components = members_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("class_size").alias("class_size")
    )
    labeled_df = skew_join(
        members_df.select("fingerprint", "root"), components, ["root"]
    )
    return hashed_df.join(labeled_df, "fingerprint").select(
        "key.doc_id",
        "fingerprint",
        F.col("first.key.doc_id").alias("component_id"),
        "class_size",
        (F.col("key") == F.col("first.key")).alias("kept"),
        F.col("key").alias("document_key"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one full row per component: a single copy of the row with the smallest id."""
    components = near_duplicate_components(documents, shingle_words, max_distance)
    duplicates = components.groupBy("document_key", "kept").count()
    duplicates = materialize(
        duplicates.filter(~F.col("kept") | (F.col("count") > 1)), "copies"
    )
    keyed_df = documents.select(
        document_key().alias("document_key"), F.struct("*").alias("row")
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        keyed_df, duplicates, "document_key"
    )
    deduped_df = unmatched_df.unionByName(
        candidates_df.join(duplicates, "document_key", "left_anti")
    )
    if not (repeated_keys := duplicates.filter("kept")).isEmpty():
        representatives = candidates_df.dropDuplicates(["document_key"]).join(
            repeated_keys, "document_key", "left_semi"
        )
        deduped_df = deduped_df.unionByName(representatives)
    return deduped_df.select("row.*")


def fingerprints(texts: Texts, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = Words.of(texts, _WHITE_SPACE)
    text_idx, starts = offsets_to_parent_indices(words.firsts), np.arange(
        words.firsts[-1]
    )
    stops = np.minimum(starts + shingle_words, words.firsts[text_idx + 1])
    is_shingle_start = (stops - starts == shingle_words) | (
        starts == words.firsts[text_idx]
    )
    shingles = words.joined(starts[is_shingle_start], stops[is_shingle_start])
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )

    text_idx = text_idx[is_shingle_start]
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=texts.size * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = (
        2 * np.hstack(bit_counts) > np.bincount(text_idx, minlength=texts.size)[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8")[:, 0]
    )


def _find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return fingerprint edges with the same connected components as the near-duplicate graph."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    n_cells = distinct_df.count() // cell_rows + 1
    n_families = _min_families(n_cells, max_distance)
    distances_sql = ", ".join(
        f"bit_count(fingerprint ^ {pivot}L)" for pivot in _generate_pivots(n_families)
    )
    distances_df = distinct_df.withColumn(
        "distances", F.expr(f"array({distances_sql})").cast("ARRAY<TINYINT>")
    )

    family_subsets = combinations(range(n_families), n_families - max_distance)
    cell_ids = [
        subset_idx * n_cells
        + F.pmod(_hash_relative_distances(families, n_families), F.lit(n_cells))
        for subset_idx, families in enumerate(family_subsets)
    ]
    members_df = distances_df.withColumn("cell", F.explode(F.array(*cell_ids)))
    search_fn = partial(_search_tile, max_distance=max_distance)
    edges = search_pairs_in_cells(
        members_df, "fingerprint", 2 * cell_rows, search_fn, "node BIGINT, root BIGINT"
    )
    return materialize(edges, "fingerprint-edges")


def _min_families(n_cells: int, max_distance: int) -> int:
    """Return the fewest families that give a blocking key several times more values than cells."""
    required_bits = math.log2(n_cells) + 2
    for n_matching in range(1, 64 - max_distance):
        if (
            n_matching * min(64 // (n_matching + max_distance) - 1, _FAMILY_BITS)
            >= required_bits
        ):
            return n_matching + max_distance
    return max_distance + 1


def _generate_pivots(n_families: int) -> list[int]:
    """Return the base pivot, then the families' pivots interleaved, as signed 64-bit integers."""
    rng = random.Random(HASH_SEED)
    base_pivot = rng.getrandbits(64)
    masks = [
        sum(1 << bit for bit in range(family, 64, n_families))
        for family in range(n_families)
    ]
    pivots = [
        base_pivot ^ (rng.getrandbits(64) & mask) for mask in masks * PIVOTS_PER_FAMILY
    ]
    return np.array([base_pivot, *pivots], np.uint64).view(np.int64).tolist()


def _hash_relative_distances(families: tuple[int, ...], n_families: int) -> Column:
    """Hash the distances to the pivots of ``families``, minus the distance to the base pivot."""
    pivot_numbers = range(PIVOTS_PER_FAMILY)
    indices = [
        1 + number * n_families + family
        for family in families
        for number in pivot_numbers
    ]
    return F.expr(
        f"xxhash64({', '.join(f'distances[{i}] - distances[0]' for i in indices)})"
    )


def _search_tile(left: pa.Table, right: pa.Table, max_distance: int) -> pa.Table:
    if not (len(left) and len(right)):
        return pa.table(spanning_edges(*np.empty((2, 0), np.int64)))
    left_dists, right_dists = (
        side["distances"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(side), -1)
        .T.copy()
        for side in (left, right)
    )
    lower_bound = np.zeros((len(left), len(right)), np.int8)
    for pivot in range(_PIVOTS_FOR_ALL_PAIRS):
        np.maximum(
            lower_bound,
            np.abs(left_dists[pivot][:, None] - right_dists[pivot]),
            out=lower_bound,
        )
    i, j = np.divmod(np.flatnonzero(lower_bound <= max_distance), len(right))
    if right is left:
        i, j = i[i < j], j[i < j]
    is_candidate = (
        np.abs(left_dists[:, i] - right_dists[:, j]).max(axis=0) <= max_distance
    )

    a = left["fingerprint"].to_numpy()[i[is_candidate]]
    b = right["fingerprint"].to_numpy()[j[is_candidate]]
    is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
    return pa.table(spanning_edges(a[is_match], b[is_match]))
