"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    bag,
    brute_force_components,
    documents,
    create_partitioned_df,
    generate_text,
)
from tillhouse.llm import clusters
from tillhouse.llm.simhash import drop_near_duplicates, near_duplicate_components


def mutate_text(text: str, seed: int) -> str:
    words = text.split()
    words[random.Random(seed).randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    *((i, mutate_text(generate_text(i % 3, 250), i)) for i in range(240)),
    *((300 + i, generate_text(300 + i, 40)) for i in range(100)),
    *((500 + i, generate_text(7, 60).replace("ka", "KA", i % 2)) for i in range(150)),
]


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def prints() -> list[int]:
    return [fingerprint(text) for _, text in CORPUS]


@pytest.mark.parametrize(
    "max_distance, cell_rows", [(2, 512), (2, 4), (0, 512), (5, 16)]
)
def test_components_match_brute_force(spark, prints, max_distance, cell_rows):
    components = brute_force_components(
        prints, lambda a, b: (a ^ b).bit_count() <= max_distance
    )
    doc_ids = [doc_id for doc_id, _ in CORPUS]
    component_ids = [
        min({doc_ids[n] for n in members} - {None}, default=None)
        for members in components
    ]

    result_df = near_duplicate_components(
        documents(spark, CORPUS), 3, max_distance, cell_rows
    )
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.class_size)
        for row in result_df.collect()
    ) == Counter(zip(doc_ids, prints, component_ids, map(len, components)))


def test_deduplication_keeps_one_full_row_per_component(spark, prints):
    components = brute_force_components(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    expected = {
        min((CORPUS[n] for n in members), key=lambda row: (row[0] is None, row[0] or 0))
        for members in components
    }
    corpus_df = documents(spark, CORPUS)
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    assert bag(deduped_df, "doc_id", "text") == Counter(expected)


def test_path_graph_spanning_multiple_tasks_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(clusters, "EDGES_PER_TASK", 50)
    nodes = random.Random(1).sample(range(-100, 100), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    roots_df = clusters.find_component_roots(
        create_partitioned_df(spark, edges, "node BIGINT, root BIGINT")
    )
    assert bag(roots_df, "node", "root") == Counter(
        (node, -100) for node in range(-99, 100)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
