"""Shard documents into nearly equal byte sizes using thousands of fixed virtual slots.

Each document is hashed by text into a virtual slot, so identical texts are co-located. A persisted,
versioned map assigns each slot to a shard. Rebalancing writes a new version that reassigns few
slots. A document keeps its slot unless that slot outgrows a shard. All document processing uses
native Spark SQL expressions.
"""

import heapq
import json
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import doc_id, to_utf8_bytes
from tillhouse.operators.grouping import explode_range, hash_bucket

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD = 16
TOLERANCE = 0.01

_MAP_SCHEMA = "virtual_slot INT, shard INT, n_shards INT, by_id BOOLEAN, by_copy BOOLEAN, bytes BIGINT"


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping. ``shards`` is indexed by virtual slot.

    ``by_id`` lists skewed slots that have exceeded one shard's share of bytes or rows. Their
    documents are salted by id and rehashed across all slots. A slot that is still oversized holds
    a heavily duplicated row. It is listed in ``by_copy``, and its rows are salted by copy number.
    """

    version: int
    n_shards: int
    shards: list[int | None]
    by_id: list[int]
    by_copy: list[int]


class SlotMapStore:
    """Stores immutable slot map versions as Parquet tables in a shared directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def create(
        self, documents: DataFrame, n_shards: int, n_slots: int = VIRTUAL_SLOTS
    ) -> SlotMap:
        """Build a slot map from the document sizes and save it as version 1."""
        return self._save_next(
            SlotMap(0, n_shards, [None] * n_slots, [], []), documents
        )

    def rebalance(self, documents: DataFrame, n_shards: int | None = None) -> SlotMap:
        """Save the next version, rebalanced for the current documents or a new shard count."""
        old_map = self.load()
        return self._save_next(
            replace(old_map, n_shards=n_shards or old_map.n_shards), documents
        )

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, defaulting to the latest."""
        versions_df = self.spark.read.schema(f"{_MAP_SCHEMA}, version INT").parquet(
            self.folder
        )
        version = version or versions_df.agg(F.max("version")).first()[0]
        slots = sorted(versions_df.filter(F.col("version") == version).collect())
        if not slots:
            raise ValueError(f"{self.folder} has no version {version}")
        by_id = [slot.virtual_slot for slot in slots if slot.by_id]
        by_copy = [slot.virtual_slot for slot in slots if slot.by_copy]
        return SlotMap(
            version, slots[0].n_shards, [slot.shard for slot in slots], by_id, by_copy
        )

    def _save_next(self, old_map: SlotMap, documents: DataFrame) -> SlotMap:
        if not 1 <= old_map.n_shards <= len(old_map.shards):
            raise ValueError("n_shards must be between 1 and the number of slots")
        new_map = replace(old_map, version=old_map.version + 1, by_id=[], by_copy=[])
        sizes, skewed_slots = _compute_slot_stats(documents, new_map)
        if by_id := sorted({*old_map.by_id, *skewed_slots}):
            sizes, skewed_slots = _compute_slot_stats(
                documents, new_map := replace(new_map, by_id=by_id)
            )
        if by_copy := sorted({*old_map.by_copy, *skewed_slots}):
            sizes, _ = _compute_slot_stats(
                documents, new_map := replace(new_map, by_copy=by_copy)
            )
        return self._save(
            replace(
                new_map,
                shards=_rebalance_slots(sizes, new_map.n_shards, old_map.shards),
            ),
            sizes,
        )

    def _save(self, slot_map: SlotMap, sizes: list[int]) -> SlotMap:
        slot = F.col("id").cast("INT")
        self.spark.range(len(sizes), numPartitions=1).select(
            slot.alias("virtual_slot"),
            _array_literal(slot_map.shards, "INT")[slot].alias("shard"),
            F.lit(slot_map.n_shards).alias("n_shards"),
            slot.isin(slot_map.by_id).alias("by_id"),
            slot.isin(slot_map.by_copy).alias("by_copy"),
            _array_literal(sizes, "BIGINT")[slot].alias("bytes"),
        ).write.parquet(f"{self.folder}/version={slot_map.version}")
        return slot_map


def assign(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return each row as a ``document`` struct with its ``size``, ``virtual_slot`` and ``shard``.

    ``size`` is the text length in bytes (0 for null) plus ``RECORD_OVERHEAD``. Identical texts go
    to the same shard unless their slot is too large for one shard.
    """
    shard = _array_literal(slot_map.shards, "INT")[F.col("virtual_slot")]
    return _assign_slots(documents, slot_map).withColumn("shard", shard)


def with_positions(assigned_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a zero-based ``position`` within each shard, ordered by virtual slot, then ``order_by``.

    Row numbering is partitioned by slot rather than by shard. The broadcast offsets table has one
    row per slot.
    """
    slot_counts = assigned_df.groupBy("shard", "virtual_slot").count()
    running_total = F.sum("count").over(
        Window.partitionBy("shard").orderBy("virtual_slot")
    )
    offsets = slot_counts.select(
        "virtual_slot", (running_total - F.col("count")).alias("position")
    )
    index_in_slot = (
        F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order_by)) - 1
    )
    joined_df = assigned_df.join(F.broadcast(offsets), "virtual_slot")
    return joined_df.withColumn("position", F.col("position") + index_in_slot)


def write_shards(documents: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write the output of ``assign`` to a new directory as Parquet, partitioned by shard."""
    sharded_df = assign(documents, slot_map).repartitionByRange("shard", "virtual_slot")
    sharded_df.sortWithinPartitions("shard", "virtual_slot").write.parquet(
        folder, partitionBy="shard"
    )


def _assign_slots(documents: DataFrame, slot_map: SlotMap) -> DataFrame:
    n_slots = len(slot_map.shards)
    text_slot = hash_bucket([to_utf8_bytes()], n_slots)
    id_slot = hash_bucket([to_utf8_bytes(), doc_id()], n_slots)
    slotted_df = documents.select(
        F.struct("*").alias("document"),
        (F.length(to_utf8_bytes()).cast("BIGINT") + RECORD_OVERHEAD).alias("size"),
        F.when(text_slot.isin(slot_map.by_id), id_slot)
        .otherwise(text_slot)
        .alias("virtual_slot"),
    )
    if not slot_map.by_copy:
        return slotted_df
    is_skewed = F.col("virtual_slot").isin(slot_map.by_copy)
    copy_counts = slotted_df.filter(is_skewed).groupBy(slotted_df.columns).count()
    copy_slot = hash_bucket([F.to_json("document"), "copy"], n_slots).alias(
        "virtual_slot"
    )
    salted_df = explode_range(copy_counts, "count", "copy").select(
        "document", "size", copy_slot
    )
    return slotted_df.filter(~is_skewed).unionByName(salted_df)


def _array_literal(values: list[int], element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"ARRAY<{element_type}>")


def _compute_slot_stats(
    documents: DataFrame, slot_map: SlotMap
) -> tuple[list[int], list[int]]:
    """Return bytes per slot, and the multi-row slots exceeding a shard's share of bytes or rows."""
    sizes, counts = [0] * len(slot_map.shards), {}
    by_slot = _assign_slots(documents, slot_map).groupBy("virtual_slot")
    for slot, size, count in by_slot.agg(F.sum("size"), F.count("*")).collect():
        sizes[slot], counts[slot] = size, count
    max_bytes = sum(sizes) / slot_map.n_shards
    max_rows = sum(counts.values()) / slot_map.n_shards
    return sizes, [
        slot
        for slot, count in counts.items()
        if count > 1 and (sizes[slot] > max_bytes or count > max_rows)
    ]


def _rebalance_slots(
    sizes: list[int], n_shards: int, old_shards: list[int | None]
) -> list[int]:
    """Keep slots that fit their shard; move the rest, largest first, to the least-loaded shard."""
    capacity = sum(sizes) / n_shards * (1 + TOLERANCE)
    shards = list(old_shards)
    loads = [0] * n_shards
    unassigned_slots = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        shard, size = old_shards[slot], sizes[slot]
        shard_exists = shard is not None and shard < n_shards
        if shard_exists and (
            loads[shard] + size <= capacity or 0 in (loads[shard], size)
        ):
            loads[shard] += size
        elif size:
            unassigned_slots.append(slot)
        else:
            shards[slot] = slot % n_shards
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned_slots:
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], shards[slot]))
    return shards
