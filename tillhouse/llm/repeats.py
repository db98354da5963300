"""Exact substring deduplication: remove all long repeated passages using sharded suffix arrays.

A window is ``min_bytes`` consecutive bytes of a text. Its anchor (minimizer) is the minimum hash of
its fixed-length substrings. Equal windows have equal anchors, which lets Spark partition the work:

1. Windows whose anchor occurs only once are unique. Their text is never shuffled.
2. The rest are assigned to the bin of their anchor's first occurrence, so the windows of a copied
   passage are colocated and shuffled as one passage. Identical passages are deduplicated.
3. Bins are hash-partitioned into shards. Each shard's suffixes are sorted in external memory, and
   adjacent suffixes with a long enough common prefix are repeats. Anchors only determine the
   partitioning; matches are based on the actual bytes.
4. A hot anchor, one too frequent for a single bin, is split: its passages are reprocessed with
   longer, more selective anchors, until the anchor covers the whole window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.totals import total
from tillhouse.llm.corpus import digest, doc_id, to_utf8_bytes
from tillhouse.llm.induced_sort import sort_by_position, descending_suffixes
from tillhouse.llm.sieve import split_by_bloom_filter, bloom_filter_join
from tillhouse.llm.spill import Scratch
from tillhouse.llm.tasks import Batches, map_batches, make_text_udf, qualified
from tillhouse.llm.texts import (
    SLICE_BYTES,
    SpanHashes,
    Texts,
    build_struct_lists,
    iter_text_slices,
)
from tillhouse.operators.grouping import union_all
from tillhouse.session import materialize, new_scratch_path

MIN_BYTES = 400
BIN_WINDOWS = 4096

_POSITION_MASK = np.uint64((1 << 24) - 1)
_SEPARATOR = 1


@dataclass(frozen=True)
class ResourceLimits:
    """Partitioning and memory limits. None of them affects the result."""

    shard_bytes: int = 8 << 20
    queue_bytes: int = 24 << 20
    anchor_occurrences: int = 4096


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    limits: ResourceLimits = ResourceLimits(),
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` bytes from each document.

    Each row has ``doc_id``, ``n_bytes``, the removed byte ranges ``spans``, and the bytes ``kept``.

    A byte is removed if it is in a ``min_bytes`` substring that also starts at another position, in
    the same row or any other. All occurrences are removed, so duplicate rows become empty unless
    they are shorter than ``min_bytes``. ``kept`` is binary because a span may split a character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = documents.select(
        doc_id(), digest(to_utf8_bytes()).alias("key"), to_utf8_bytes().alias("data")
    )
    anchor_lengths = sorted(
        {min_bytes - min_bytes // divisor for divisor in (2, 12)} | {min_bytes}
    )
    weighted_df = texts.withColumn("copies", F.lit(1))
    starts_df = _find_repeated_starts(weighted_df, min_bytes, anchor_lengths, limits)
    byte_ranges_df = _merge_ranges(
        starts_df.withColumn("stop", F.col("stop") + (min_bytes - 1)), ["key"]
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    spans_df = materialize(byte_ranges_df.groupBy("key").agg(spans), "removed")

    candidates_df, unmatched_df = split_by_bloom_filter(texts, spans_df, "key")
    deduped_df = candidates_df.join(spans_df, "key", "left").withColumn(
        "kept", _remove_spans("data", "spans")
    )
    return deduped_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        "doc_id",
        F.length("data").cast("BIGINT").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("kept", "data").alias("kept"),
    )


def _find_repeated_starts(
    texts: DataFrame, min_bytes: int, anchor_lengths: list[int], limits: ResourceLimits
) -> DataFrame:
    """Return the ranges (``key``, ``start``, ``stop``) where repeated windows start in ``texts``.

    Each row of ``texts`` has bytes ``data``, their digest ``key``, and a count of ``copies``.
    """
    passages_df = materialize(
        _extract_candidate_passages(texts, min_bytes, anchor_lengths, limits),
        "passages",
    )
    # Cap the count at two, since further copies do not affect the result.
    copies = F.least(F.sum("copies"), F.lit(2)).alias("copies")
    distinct_df = passages_df.groupBy(
        F.col("passage").alias("key"), "bin", "crowded", "data"
    ).agg(copies)
    distinct_df = materialize(distinct_df, "distinct-passages")
    hot_anchor_df = distinct_df.filter("crowded")
    binned_df = distinct_df.filter(~F.col("crowded"))
    # A duplicated passage is repeated in full, so it is sorted only to find matches in others.
    unresolved_bins_df = binned_df.filter(F.col("copies") == 1).select("bin").distinct()

    full_range = [
        F.lit(0).alias("start"),
        (F.length("data") - min_bytes + 1).alias("stop"),
    ]
    repeat_dfs = [
        distinct_df.filter(F.col("copies") > 1).select("key", *full_range),
        _find_repeats_in_bins(binned_df, unresolved_bins_df, min_bytes, limits),
    ]
    if not hot_anchor_df.isEmpty():
        repeat_dfs.append(
            _find_repeated_starts(hot_anchor_df, min_bytes, anchor_lengths[1:], limits)
        )
    passage_ranges_df = materialize(
        union_all(repeat_dfs).withColumnRenamed("key", "passage"), "repeated-starts"
    )
    joined_df = (
        passages_df.select("key", "passage", "offset")
        .distinct()
        .join(passage_ranges_df, "passage")
    )
    bounds = [(F.col("offset") + F.col(name)).alias(name) for name in ("start", "stop")]
    return joined_df.select("key", *bounds)


def _extract_candidate_passages(
    texts: DataFrame, min_bytes: int, anchor_lengths: list[int], limits: ResourceLimits
) -> DataFrame:
    """Extract the passages whose windows have a recurring anchor, and assign each a ``bin``.

    Every such window starts in exactly one passage, which prevents self-matches.
    """
    find_anchors = partial(
        _find_anchor_ranges, min_bytes=min_bytes, anchor_bytes=anchor_lengths[0]
    )
    result_type = "ARRAY<STRUCT<anchor BIGINT, start INT, stop INT, occurrences INT>>"
    anchor_ranges = make_text_udf(texts.sparkSession, find_anchors, result_type)(
        F.col("data")
    )
    texts = texts.select("key", "copies", "data").filter(F.length("data") >= min_bytes)
    text_anchors_df = materialize(
        texts.select("key", "copies", anchor_ranges.alias("found")), "anchors"
    )
    anchor_ranges_df = text_anchors_df.select("key", "copies", F.inline("found"))

    source_bin = F.shiftleft(F.xxhash64("key"), 20) + F.floor(
        F.col("start") / BIN_WINDOWS
    )
    occurrences = F.sum(F.col("occurrences") * F.col("copies")).alias("n")
    anchor_counts_df = anchor_ranges_df.groupBy("anchor").agg(
        occurrences, F.min(source_bin).alias("bin")
    )
    is_hot_anchor = (F.col("n") > limits.anchor_occurrences) & F.lit(
        len(anchor_lengths) > 1
    )
    recurring_df = anchor_counts_df.filter(F.col("n") > 1).select(
        "anchor",
        F.when(is_hot_anchor, F.col("anchor")).otherwise(F.col("bin")).alias("bin"),
        is_hot_anchor.alias("crowded"),
    )
    binned_df = bloom_filter_join(
        anchor_ranges_df, materialize(recurring_df, "recurring"), "anchor", "inner"
    )
    merged_df = _merge_ranges(binned_df, ["key", "bin", "crowded"])
    range_list = F.collect_list(F.struct("bin", "crowded", "start", "stop")).alias(
        "ranges"
    )
    candidate_ranges_df = materialize(
        merged_df.groupBy("key").agg(range_list), "wanted"
    )

    offsets = F.sequence("start", F.col("stop") - 1, F.lit(2 * BIN_WINDOWS))
    n_windows = F.least(F.col("stop") - F.col("offset"), F.lit(2 * BIN_WINDOWS))
    return (
        bloom_filter_join(texts, candidate_ranges_df, "key", "inner")
        .select("key", "copies", "data", F.inline("ranges"))
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "data",
            F.substring("data", F.col("offset") + 1, n_windows + (min_bytes - 1)),
        )
        .withColumn("passage", digest(F.col("data")))
        .drop("start", "stop")
    )


def _merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ranges per key. Each key has ranges from at most one text."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(
        F.coalesce(F.col("start") > prev_max_stop, F.lit(True)), F.col("start")
    )
    flagged_df = (
        ranges.select(*keys, "start", "stop").distinct().withColumn("opens", run_start)
    )
    runs_df = flagged_df.withColumn("start", F.max("opens").over(window_spec))
    return runs_df.groupBy(*keys, "start").agg(F.max("stop").alias("stop"))


def _find_anchor_ranges(texts: Texts, min_bytes: int, anchor_bytes: int) -> pa.Array:
    """Return each text's ranges of window starts sharing an anchor, with its occurrence count."""
    results = [np.empty((5, 0), np.int64)]
    for slice_start in range(0, len(texts.data) - min_bytes + 1, SLICE_BYTES):
        data = texts.data[slice_start : slice_start + SLICE_BYTES + min_bytes - 1]
        hashes = SpanHashes(data)(
            slice(len(data) - anchor_bytes + 1), slice(anchor_bytes, None)
        )
        indexed_hashes = hashes & ~_POSITION_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(indexed_hashes, min_bytes - anchor_bytes + 1)

        offsets = texts.offsets - slice_start
        text_bounds = np.append(offsets, offsets - min_bytes + 1).clip(
            0, len(minimizers)
        )
        splits = np.union1d(
            np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, text_bounds
        )
        text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
        in_bounds = splits[:-1] + min_bytes <= offsets[text_idx + 1]
        text_idx = text_idx[in_bounds]
        start = splits[:-1][in_bounds]
        stop = splits[1:][in_bounds]
        anchor = hashes[minimizers[start] & _POSITION_MASK].view(np.int64)

        run_starts = np.flatnonzero(
            np.diff(anchor, prepend=0) | np.diff(text_idx, prepend=-1)
        )
        counts = np.diff(run_starts, append=len(text_idx))
        base_offsets = offsets[text_idx[run_starts]]
        bounds = [
            start[run_starts] - base_offsets,
            stop[run_starts + counts - 1] - base_offsets,
        ]
        results.append(
            np.stack([text_idx[run_starts], anchor[run_starts], *bounds, counts])
        )
    text_idx, anchor, *field_values = np.hstack(results)
    fields = dict(zip(("start", "stop", "occurrences"), np.int32(field_values)))
    return build_struct_lists(text_idx, texts.size, anchor=anchor, **fields)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_repeats_in_bins(
    passages: DataFrame, bins: DataFrame, min_bytes: int, limits: ResourceLimits
) -> DataFrame:
    """Return the ranges where repeated windows start among the passages in ``bins``."""
    spark = passages.sparkSession
    scratch_dir = qualified(spark, new_scratch_path(spark, "suffix-queues"))

    def search_partition(batches: Batches) -> Batches:
        with Scratch(scratch_dir, limits.queue_bytes) as scratch:
            yield from _find_repeats_in_shard(batches, min_bytes, scratch)

    (n_bytes,) = passages.agg(total(F.length("data"))).first()
    n_shards = max(
        n_bytes // limits.shard_bytes + 1, spark.sparkContext.defaultParallelism
    )
    passages, bins = (df.repartition(n_shards, "bin") for df in (passages, bins))
    sharded_df = passages.join(bins.hint("shuffle_hash"), "bin", "left_semi").select(
        "key", "data"
    )
    return map_batches(sharded_df, search_partition, "key BINARY, start INT, stop INT")


def _find_repeats_in_shard(
    batches: Batches, min_bytes: int, scratch: Scratch
) -> Batches:
    keys, sizes = [], [np.zeros(1, np.int64)]

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in batches:
            keys.extend(batch["key"].to_pylist())
            for _, (data, offsets) in iter_text_slices(batch["data"]):
                sizes.append(np.diff(offsets) + 1)
                yield np.insert(
                    data + np.int16(_SEPARATOR + 1), offsets[1:], _SEPARATOR
                )
        yield np.zeros(1)

    def iter_repeat_positions() -> Iterator[np.ndarray]:
        prev_position = 0
        for positions, lcp_lengths in descending_suffixes(text, min_bytes, scratch):
            has_long_prefix = lcp_lengths >= min_bytes
            is_repeat = np.append(has_long_prefix, False) | np.append(
                False, has_long_prefix
            )
            yield np.append(prev_position, positions)[is_repeat, None]
            prev_position = positions[-1]

    text = scratch.array(iter_symbols(), np.dtype(np.int16))
    offsets = np.cumsum(np.concatenate(sizes))
    for rows in sort_by_position(iter_repeat_positions(), len(text), 1, scratch):
        passage_idx = np.searchsorted(offsets, rows[:, 0], "right") - 1
        in_bounds = rows[:, 0] + min_bytes < offsets[passage_idx + 1]
        positions, passage_idx = rows[in_bounds, 0], passage_idx[in_bounds]
        is_run_start, is_run_end = (
            np.diff(positions, prepend=-2) > 1,
            np.diff(positions, append=len(text)) > 1,
        )
        base_offsets = offsets[passage_idx[is_run_start]]
        columns = {
            "key": pa.array(
                [keys[idx] for idx in passage_idx[is_run_start]], pa.binary()
            ),
            "start": np.int32(positions[is_run_start] - base_offsets),
            "stop": np.int32(positions[is_run_end] - base_offsets + 1),
        }
        yield pa.record_batch(columns)


def _remove_spans(data_col: str, spans_col: str) -> Column:
    """Remove the sorted spans from a binary column, returning null where the spans are null."""

    def remove_ranges(text: pa.Scalar, ranges: list[dict]) -> bytes:
        text, bounds = text.as_py(), [
            0,
            *(pos for span in ranges for pos in span.values()),
            None,
        ]
        return b"".join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )

    @F.arrow_udf("BINARY")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans.to_pylist())
        return pa.array(
            [ranges and remove_ranges(text, ranges) for text, ranges in pairs],
            pa.binary(),
        )

    return remove_spans_udf(data_col, spans_col)
