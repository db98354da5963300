"""Sparse matrix products that retain only a few cells per row.

Each output row is the sum of the sparse vectors linked to it. Spark shuffles those vectors as
encoded lists, at about two bytes per column, to the row's task. Cells are aggregated and pruned
within that task, so the many discarded cells are never written to disk.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.operators.grouping import hash_bucket
from tillhouse.session import get_shuffle_partitions

BLOCK_CELLS = 250_000
"""Approximate number of cells aggregated per block."""

TASK_CELLS = 2_000_000
"""Approximate number of cells per task. Spark aggregates larger rows across multiple tasks."""

NO_ROW = 2**62
"""Sentinel greater than any row index."""

Cells = tuple[np.ndarray, np.ndarray, np.ndarray]

CellSelector = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
"""Takes cell rows, columns and values, sorted by row and column; returns the indices to keep."""

_DENSE_COLUMNS = 512
_PORTION_BYTES = 1_500_000
# Smallest bit pattern of a positive normal double, interpreted as an integer.
_LEAST_BITS = 2**52
_CELLS = "row BIGINT, column BIGINT, value DOUBLE"

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_indices(columns: Column) -> Column:
    """Delta-encode an ascending array of non-negative integers as base-128 varints."""
    return F.arrow_udf(_encode_index_lists, "BINARY")(columns)


def encode_values(values: Column) -> Column:
    """Losslessly encode an array of positive doubles. Small whole numbers take one byte."""
    return F.arrow_udf(_encode_value_lists, "BINARY")(values)


def estimate_task_count(rows: DataFrame, n_cells: int) -> int:
    """Estimate the number of tasks needed for ``rows`` that expand into ``n_cells`` cells."""
    return max(get_shuffle_partitions(rows.sparkSession), n_cells // TASK_CELLS)


def compute_product_cells(
    links: DataFrame,
    link_sizes: DataFrame,
    selector: CellSelector,
    first_output_row: int = 0,
    first_mirrored_row: int = NO_ROW,
) -> DataFrame:
    """Sum each row's vectors and return the ``(row, column, value)`` cells ``selector`` keeps.

    ``links`` has a ``row`` and ``columns`` encoded by ``encode_indices``. Each index contributes 1,
    multiplied by the link's ``factor`` and then by its entry in ``values`` (from ``encode_values``)
    if those columns exist. ``link_sizes`` has the ``row`` and ``size`` of each link.

    ``selector`` only receives final sums, but very large rows are passed to it in chunks.

    In a symmetric product, rows from ``first_mirrored_row`` onward link only to each other's
    columns. Their remaining cells are transposed from earlier rows, which are computed for that
    purpose even if they precede ``first_output_row``, the first row returned.
    """
    row_sizes = link_sizes.groupBy("row").agg(F.sum("size").alias("size"))
    large_row_id = F.when(F.col("size") > TASK_CELLS, F.col("row"))
    n_cells, large_rows = row_sizes.agg(
        F.sum("size"), F.collect_list(large_row_id)
    ).first()

    def apply_selector(cells: Cells, indices: np.ndarray) -> Cells:
        if len(indices):
            indices = indices[selector(*(array[indices] for array in cells))]
        return tuple(array[indices] for array in cells)

    def prune_blocks(blocks: Iterable[Cells]) -> Iterator[pa.RecordBatch]:
        mirrored = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for rows, columns, values in blocks:
            yield _to_record_batch(
                *apply_selector(
                    (rows, columns, values), np.flatnonzero(rows >= first_output_row)
                )
            )
            mirror_mask = (rows < first_mirrored_row) & (columns >= first_mirrored_row)
            transposed = columns[mirror_mask], rows[mirror_mask], values[mirror_mask]
            merged = tuple(map(np.concatenate, zip(mirrored, transposed)))
            mirrored = apply_selector(merged, np.lexsort((merged[1], merged[0])))
        yield _to_record_batch(*mirrored)

    def aggregate_and_prune(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return prune_blocks(map(_sums, _iter_row_blocks(batches)))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(*_sums(chunk)) for chunk in _iter_chunks(batches))

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return prune_blocks(
            [array.to_numpy() for array in batch.columns] for batch in batches
        )

    in_large_row = F.col("row").isin(large_rows)
    by_row = links.filter(~in_large_row).repartition(
        estimate_task_count(links, n_cells or 0), "row"
    )
    cells = by_row.mapInArrow(aggregate_and_prune, _CELLS)
    if not large_rows:
        return cells
    large_row_cells = (
        links.filter(in_large_row)
        .mapInArrow(compute_partial_sums, _CELLS)
        .repartition(estimate_task_count(links, n_cells), "row", "column")
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .sortWithinPartitions("row", "column")
    )
    return cells.union(large_row_cells.mapInArrow(prune_batches, _CELLS))


def nearest_neighbors_per_group(members: DataFrame, n_cells: int, k: int) -> DataFrame:
    """Return ``(id, other, similarity)`` for each member's top ``k`` cosine neighbors per group.

    ``members`` has a ``group``, an ``id`` and a set of ``columns`` encoded by ``encode_indices``,
    with ``n_cells`` indices in total. Groups must be small. Ties go to the smaller id.
    """

    def find_neighbors(table: pa.Table) -> pa.Table:
        table = table.group_by(["group", "id", "columns"], use_threads=False).aggregate(
            []
        )
        table = table.sort_by([("group", "ascending"), ("id", "ascending")])
        columns, sizes = _decode_index_lists(table["columns"])
        offsets = np.append(0, np.cumsum(sizes))
        results = []
        _, starts = np.unique(table["group"].to_numpy(), return_index=True)
        for start, stop in pairwise([*starts, len(table)]):
            set_sizes = sizes[start:stop]
            intersections = _intersection_sizes(
                columns[offsets[start] : offsets[stop]], set_sizes
            )
            cosines = intersections / np.sqrt(set_sizes[:, None] * set_sizes)
            np.fill_diagonal(cosines, -1)
            top_k = np.argsort(-cosines, kind="stable")[:, : min(k, len(set_sizes) - 1)]
            src = np.arange(len(set_sizes)).repeat(top_k.shape[1])
            dst = top_k.ravel()
            results.append((start + src, start + dst, cosines[src, dst]))
        src, dst, similarity = map(np.concatenate, zip(*results))
        ids = table["id"]
        return pa.table(
            {"id": ids.take(src), "other": ids.take(dst), "similarity": similarity}
        )

    id_type = members.schema["id"].dataType.simpleString()
    blocks = _group_by_block(members, "group", n_cells)
    return blocks.applyInArrow(
        find_neighbors, f"id {id_type}, other {id_type}, similarity DOUBLE"
    )


def top_k_cosine_selector(
    norm_buckets: np.ndarray, k: int, resolution: float
) -> CellSelector:
    """Build a selector for off-diagonal cells that could be in a row's top ``k`` by cosine.

    Rows and columns index the same vectors, and each value is a partial dot product.
    ``norm_buckets`` has one entry per contiguous index range: its first index, its minimum and
    maximum squared norm, and the largest part of the squared norm omitted from the values. Cosines
    within ``resolution`` may tie; within a bucket, ties go to the smaller index.
    """
    bucket_starts, (min_norm, max_norm, residual_norm) = norm_buckets[:, 0], np.sqrt(
        norm_buckets[:, 1:].T
    )

    def select_cells(
        rows: np.ndarray, columns: np.ndarray, dots: np.ndarray
    ) -> np.ndarray:
        starts, sizes = _find_runs(rows)
        row_bucket = np.repeat(
            np.searchsorted(bucket_starts, rows[starts], "right") - 1, sizes
        )
        col_bucket = np.searchsorted(bucket_starts, columns, "right") - 1
        max_error = residual_norm[row_bucket] * residual_norm[col_bucket]
        off_diagonal = rows != columns
        lower_bound = (
            dots * off_diagonal / (max_norm[row_bucket] * max_norm[col_bucket])
        )
        upper_bound = (dots + max_error) / (min_norm[row_bucket] * min_norm[col_bucket])
        candidates = np.flatnonzero(
            off_diagonal
            & (upper_bound + resolution >= _top_k_thresholds(rows, lower_bound, k))
        )

        candidates = candidates[
            np.lexsort((dots[candidates], col_bucket[candidates], rows[candidates]))
        ]
        starts, sizes = _find_runs(
            rows[candidates], col_bucket[candidates], dots[candidates]
        )
        is_exact_tie = (max_error[candidates] == 0) & (min_norm == max_norm)[
            col_bucket[candidates]
        ]
        return candidates[
            ~is_exact_tie | (np.arange(len(candidates)) - np.repeat(starts, sizes) < k)
        ]

    return select_cells


def full_above_diagonal(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Select the cells above the diagonal whose summed value reaches 1, within tolerance."""
    return np.flatnonzero((rows < columns) & (values >= 1 - 1e-6))


def _group_by_block(rows: DataFrame, key: str, n_cells: int) -> GroupedData:
    n_tasks = estimate_task_count(rows, n_cells)
    block = hash_bucket([key], max(n_tasks, n_cells // BLOCK_CELLS))
    return (
        rows.withColumn("block", block).repartition(n_tasks, "block").groupBy("block")
    )


def _iter_row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split a partition's links by row into blocks of about ``BLOCK_CELLS`` cells."""
    if non_empty_batches := list(filter(len, batches)):
        links = pa.Table.from_batches(non_empty_batches)
        block_ids = links["row"].to_numpy() % (
            1 + links["columns"].nbytes // (2 * BLOCK_CELLS)
        )
        for block_id in np.unique(block_ids):
            yield links.filter(block_ids == block_id)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield links in chunks of about ``_PORTION_BYTES`` of indices, regardless of list length."""
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        step = max(1, len(batch) * BLOCK_CELLS // batch["columns"].nbytes)
        for start in range(0, len(batch), step):
            buffer.append(batch.slice(start, step))
            n_bytes += buffer[-1]["columns"].nbytes
            if n_bytes >= _PORTION_BYTES:
                yield pa.Table.from_batches(buffer)
                buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _intersection_sizes(columns: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes for the index lists concatenated in ``columns``."""
    col_ids = np.unique(columns, return_inverse=True)[1]
    list_ids = np.arange(len(sizes)).repeat(sizes)
    intersections = np.zeros((len(sizes), len(sizes)))
    for start in range(0, col_ids.max() + 1, _DENSE_COLUMNS):
        in_block = (col_ids >= start) & (col_ids < start + _DENSE_COLUMNS)
        dense = np.zeros((len(sizes), _DENSE_COLUMNS), np.float32)
        dense[list_ids[in_block], col_ids[in_block] - start] = 1
        intersections += dense @ dense.T
    return intersections


def _top_k_thresholds(rows: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Return, per cell, just under its row's ``k``-th largest non-negative value, or 0 if none."""
    starts, sizes = _find_runs(rows)
    # Non-negative floats sort like their bit patterns, so one integer sort orders every row.
    keys = np.repeat(np.arange(len(starts)) << 32, sizes) | values.astype(
        np.float32
    ).view(np.int32)
    kth = (
        np.sort(keys)[starts + np.clip(sizes - k, 0, sizes - 1)]
        .astype(np.int32)
        .view(np.float32)
    )
    return np.repeat(kth.astype(np.float64) * (sizes >= k) * (1 - 1e-6), sizes)


def _find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of equal non-negative keys."""
    starts = np.flatnonzero(
        np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)
    )
    return starts, np.diff(starts, append=len(keys[0]))


def _to_record_batch(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({"row": rows, "column": columns, "value": values})


def _sums(links: pa.Table) -> Cells:
    columns, sizes = _decode_index_lists(links["columns"])
    rows, row_indices = np.unique(links["row"].to_numpy(), return_inverse=True)
    column_bits = int(columns.max()).bit_length()
    keys = np.repeat(row_indices << column_bits, sizes) | columns
    if "factor" in links.column_names:
        weights = np.repeat(links["factor"].to_numpy(), sizes)
        if "values" in links.column_names:
            weights = weights * _decode_value_lists(links["values"])
        keys, cell_indices = np.unique(keys, return_inverse=True)
        sums = np.bincount(cell_indices, weights)
    else:
        keys, sums = np.unique(keys, return_counts=True)
    return (
        rows[keys >> column_bits],
        keys & ((1 << column_bits) - 1),
        sums.astype(np.float64),
    )


def _encode_index_lists(lists: pa.Array) -> pa.Array:
    indices = lists.flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    deltas = np.diff(indices, prepend=0)
    deltas[starts] = indices[starts]
    return _encode_varints(deltas, starts)


def _encode_value_lists(lists: pa.Array) -> pa.Array:
    values = lists.flatten().to_numpy().astype(np.float64)
    sizes = lists.value_lengths().to_numpy()
    truncated = np.minimum(values, _LEAST_BITS - 1).astype(np.int64)
    integers = np.where(truncated == values, truncated, values.view(np.int64))
    return _encode_varints(integers, np.cumsum(sizes) - sizes)


def _encode_varints(integers: np.ndarray, starts: np.ndarray) -> pa.Array:
    widths = 1 + np.searchsorted(128 ** np.arange(1, 9), integers, "right")
    ends = np.cumsum(widths)
    byte_positions = np.repeat(ends, widths) - 1 - np.arange(widths.sum())
    data = (np.repeat(integers, widths) >> 7 * byte_positions) & 127 | (
        byte_positions > 0
    ) << 7
    offsets = np.append((ends - widths)[starts], len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.astype(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _decode_index_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``encode_indices`` output into a flat index array and the length of each list."""
    deltas, offsets = _decode_varints(lists)
    prefix_sums = np.append(0, np.cumsum(deltas))
    sizes = np.diff(offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], sizes), sizes


def _decode_value_lists(lists: pa.ChunkedArray) -> np.ndarray:
    integers, _ = _decode_varints(lists)
    return np.where(integers < _LEAST_BITS, integers, integers.view(np.float64))


def _decode_varints(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varint lists into a flat integer array and the list offsets within it."""
    lists = lists.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = lists.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(lists) + 1, 8 * lists.offset)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    end_indices = np.flatnonzero(data < 128)
    integers = data[end_indices].astype(np.int64)
    widths = np.diff(end_indices, prepend=-1)
    for byte_position in range(1, widths.max()):
        pending = np.flatnonzero(widths > byte_position)
        integers[pending] |= (data[end_indices[pending] - byte_position] & 127).astype(
            np.int64
        ) << 7 * byte_position
    return integers, np.searchsorted(end_indices, offsets - offsets[0])
