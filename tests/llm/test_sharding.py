"""Test virtual slot assignment and the versioned slot-to-shard map."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, generate_text
from tests.support import physical_plan
from tillhouse.llm.sharding import SlotMapStore, assign, with_positions, write_shards

DISTINCT_DOCUMENTS = [(i, generate_text(i, 5 + i % 40)) for i in range(2000)]
DUPLICATE_DOCUMENTS = [(5000 + i, text) for i, text in DISTINCT_DOCUMENTS[:100]]
HOT_KEY_DOCUMENTS = [(9000 + i, generate_text(-1, 25)) for i in range(1000)]


def bytes_by_shard(assigned_df) -> list[int]:
    return [
        size for _, size in sorted(assigned_df.groupBy("shard").sum("size").collect())
    ]


def test_shards_are_balanced_despite_hot_key(spark, tmp_path):
    corpus_df = documents(
        spark, DISTINCT_DOCUMENTS + DUPLICATE_DOCUMENTS + HOT_KEY_DOCUMENTS
    )
    assigned_df = assign(
        corpus_df, SlotMapStore(spark, tmp_path / "map").create(corpus_df, 10)
    )
    sizes = bytes_by_shard(assigned_df)
    assert len(sizes) == 10 and max(sizes) < 1.01 * min(sizes)
    shard_by_id = dict(assigned_df.select("document.doc_id", "shard").collect())
    assert all(
        shard_by_id[doc_id] == shard_by_id[doc_id - 5000]
        for doc_id, _ in DUPLICATE_DOCUMENTS
    )


@pytest.mark.parametrize("row", [(7, generate_text(-1, 25)), (None, None)])
def test_heavily_duplicated_row_is_distributed_across_shards(spark, tmp_path, row):
    records = DISTINCT_DOCUMENTS + [row] * 1000
    corpus_df = documents(spark, records).withColumn(
        "tags", F.create_map(F.lit("id"), "doc_id")
    )
    assigned_df = assign(
        corpus_df, SlotMapStore(spark, tmp_path / "map").create(corpus_df, 10)
    )
    assert bag(assigned_df, "document.doc_id", "document.text") == Counter(records)
    sizes = bytes_by_shard(assigned_df)
    assert (
        max(sizes) < 1.01 * min(sizes)
        and max(bag(assigned_df, "virtual_slot").values()) < 10
    )
    assert "Python" not in physical_plan(assigned_df)


def test_rebalance_distributes_new_hot_keys(spark, tmp_path):
    store = SlotMapStore(spark, tmp_path / "map")
    store.create(documents(spark, DISTINCT_DOCUMENTS), 10)
    skewed_df = documents(
        spark, DISTINCT_DOCUMENTS + HOT_KEY_DOCUMENTS + DISTINCT_DOCUMENTS[:1] * 500
    )
    assert store.rebalance(skewed_df) == (new_map := store.load())
    sizes = bytes_by_shard(assign(skewed_df, new_map))
    assert max(sizes) < 1.02 * sum(sizes) / 10


@pytest.mark.parametrize("n_shards, most_moved", [(10, 0), (11, 0.11), (9, 0.11)])
def test_rebalance_limits_data_movement_and_retains_old_version(
    spark, tmp_path, n_shards, most_moved
):
    corpus_df = documents(spark, DISTINCT_DOCUMENTS)
    store = SlotMapStore(spark, tmp_path / "map")
    old_map = store.create(corpus_df, 10)
    new_map = store.rebalance(corpus_df, n_shards)
    assert (store.load(1), store.load(), new_map.version) == (old_map, new_map, 2)

    sizes = bytes_by_shard(assign(corpus_df, new_map))
    assert len(sizes) == n_shards and max(sizes) < 1.02 * sum(sizes) / n_shards
    old_assignments = assign(corpus_df, old_map).collect()
    moved_bytes = sum(
        row.size
        for row in old_assignments
        if new_map.shards[row.virtual_slot] != row.shard
    )
    assert moved_bytes <= most_moved * sum(sizes)


def test_edge_case_rows_get_sizes_and_contiguous_positions_without_python_udfs(
    spark, tmp_path
):
    records = EDGE_CASE_DOCUMENTS + DISTINCT_DOCUMENTS[:200]
    corpus_df = documents(spark, records)
    slot_map = SlotMapStore(spark, tmp_path / "map").create(corpus_df, 4, n_slots=64)
    positioned_df = with_positions(assign(corpus_df, slot_map), "document.doc_id")
    assert bag(positioned_df, "document.doc_id", "size") == Counter(
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in records
    )
    positions_by_shard = defaultdict(list)
    for shard, position in sorted(positioned_df.select("shard", "position").collect()):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert "Python" not in physical_plan(positioned_df)

    write_shards(corpus_df, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ["document", "shard"]
    assert bag(written_df, *columns) == bag(positioned_df, *columns)


def test_slot_map_from_empty_corpus_uses_all_shards(spark, tmp_path):
    slot_map = SlotMapStore(spark, tmp_path / "map").create(
        documents(spark, []), 4, n_slots=64
    )
    assert Counter(slot_map.shards) == dict.fromkeys(range(4), 16)
    assert assign(documents(spark, []), slot_map).isEmpty()
