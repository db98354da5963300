"""Detect benchmark contamination with a prefix-filtered similarity join (Xiao et al., WWW 2008).

A probe is a window of a benchmark item, represented as a set of (shingle, offset) pairs. A document
window of the same size matches the probe if their overlap meets the containment threshold. Any
match must include one of the probe's rarest shingles (its prefix), so only prefixes are joined.
Length and positional filters prune the candidates, and the rest are verified word by word.

The corpus is scanned once and its text is not shuffled: a bounded-size hash table prefilters the
join input to shingles that have enough other benchmark shingles nearby.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import document_key, lower_ascii, to_utf8_bytes
from tillhouse.llm.sieve import bloom_filter_join
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.texts import (
    SpanHashes,
    Texts,
    Words,
    build_translation_table,
    build_struct_lists,
    top_bits,
)
from tillhouse.operators.grouping import skew_join
from tillhouse.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
MAX_TABLE_BITS = 24

# Words are runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = build_translation_table(
    [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
)
_SCAN_TYPE = (
    "STRUCT<n_words BIGINT, sightings ARRAY<STRUCT<"
    "shingle BINARY, position BIGINT, n_before BIGINT, n_after BIGINT, context BINARY>>>"
)


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return ``n_words``, the matching ``windows``, ``n_hit`` and ``item_ids`` for each document.

    ``benchmark`` has columns ``item_id`` and ``text``. Each sliding window of ``window_words``
    words in an item is a probe; a shorter item yields one probe, and an item without words yields
    none. Matching is case-insensitive for A-Z only. A ``min_containment`` of 1 requires an exact
    word sequence; lower values allow word substitutions. ``n_hit`` counts the words covered by any
    of the ``windows``. ``item_ids`` is deduplicated, and items with a null id count towards
    ``n_hit`` but are not listed.
    """
    scanned, matches = _find_probe_matches(
        documents, benchmark, window_words, min_containment
    )
    matches_by_doc = matches.groupBy("document_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    joined = skew_join(
        scanned.select("document_key", "n_words"), matches_by_doc, ["document_key"]
    )
    windows, item_ids = (
        F.coalesce(name, F.array()) for name in ("windows", "item_ids")
    )
    hit_positions = F.flatten(
        F.transform(windows, lambda hit: F.sequence(hit.start, hit.stop - 1))
    )
    return joined.select(
        "document_key.doc_id",
        "n_words",
        F.size(F.array_distinct(hit_positions)).cast("BIGINT").alias("n_hit"),
        windows.alias("windows"),
        item_ids.alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the documents in which ``detect_contamination`` finds a match, keeping all columns."""
    _, matches = _find_probe_matches(
        documents, benchmark, window_words, min_containment
    )
    contaminated = materialize(
        matches.select("document_key").distinct(), "contaminated"
    )
    keyed = documents.select(
        document_key().alias("document_key"), F.struct("*").alias("row")
    )
    return bloom_filter_join(keyed, contaminated, "document_key", "left_anti").select(
        "row.*"
    )


def _find_probe_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_containment: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents with their word counts, and all probe-to-window matches."""
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be positive, and min_containment above 0 and at most 1"
        )
    probe_shingles = materialize(
        _build_probe_shingles(benchmark, window_words, min_containment), "probes"
    )
    scanned = materialize(
        _scan_documents(documents, probe_shingles, window_words), "sightings"
    )
    occurrences = scanned.select("document_key", "n_words", F.inline("sightings"))

    offset = F.col("offset")
    min_overlap = F.col("needed")
    n_probe_words = F.size("probe")
    start = F.col("position") - offset
    length_filter = (F.col("n_words") >= n_probe_words) & (
        F.col("n_before") + 1 + F.col("n_after") >= min_overlap
    )
    max_overlap = (
        F.least(offset, "n_before") + 1 + F.least(F.col("size") - 1 - offset, "n_after")
    )
    position_filter = (
        (start >= 0)
        & (start + n_probe_words <= F.col("n_words"))
        & (max_overlap >= min_overlap)
    )
    candidates = occurrences.join(
        _select_probe_prefixes(probe_shingles, occurrences), "shingle"
    )

    context = F.split(F.col("context").cast("STRING"), " ")
    context_offset = F.least("position", F.lit(window_words - 1)) - offset
    window = F.slice(
        context, F.greatest(context_offset, F.lit(0)).cast("INT") + 1, n_probe_words
    )
    word_matches = F.zip_with(
        window, "probe", lambda doc_word, probe_word: doc_word == probe_word
    )
    overlap = F.filter(
        _sliding_windows(word_matches, SHINGLE_WORDS), lambda flags: F.array_min(flags)
    )
    matches = candidates.filter(length_filter & position_filter).filter(
        F.size(overlap) >= min_overlap
    )
    return scanned, matches.select(
        "document_key",
        "item_id",
        start.alias("start"),
        (start + n_probe_words).alias("stop"),
    )


def _sliding_windows(values: Column, length: int) -> Column:
    """Return the sliding windows of a non-empty array, or one window if shorter than ``length``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(values) - length + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.slice(values, start, length))


def _build_probe_shingles(
    benchmark: DataFrame, window_words: int, min_containment: float
) -> DataFrame:
    """Return one row per ``shingle`` of each ``probe``.

    ``size`` is the probe's shingle count, and ``needed`` is the minimum overlap for a match.
    """
    words = F.regexp_extract_all(lower_ascii("text"), F.lit(WORD_PATTERN), 0)
    probes = (
        benchmark.select("item_id", words.alias("words"))
        .filter(F.size("words") > 0)
        .select(
            "item_id",
            F.explode(_sliding_windows(F.col("words"), window_words)).alias("probe"),
        )
        .distinct()
        .withColumn("shingles", _sliding_windows(F.col("probe"), SHINGLE_WORDS))
    )
    encoded = F.transform(
        "shingles", lambda shingle: F.array_join(shingle, " ").cast("BINARY")
    )
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("shingles") * min_containment, 9)), F.lit(1)
    )
    return probes.select(
        "item_id",
        "probe",
        F.size("shingles").alias("size"),
        min_overlap.alias("needed"),
        F.posexplode(encoded).alias("offset", "shingle"),
    )


def _select_probe_prefixes(
    probe_shingles: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Select each probe's ``size - needed + 1`` rarest shingles, omitting any with no occurrences."""
    counts = occurrences.groupBy("shingle").count()
    rarest_first = Window.partitionBy("item_id", "probe").orderBy(
        "count", "shingle", "offset"
    )
    ranked = skew_join(probe_shingles, counts, ["shingle"]).withColumn(
        "rank", F.rank().over(rarest_first)
    )
    in_prefix = F.col("rank") <= F.col("size") - F.col("needed") + 1
    return ranked.filter(in_prefix & F.col("count").isNotNull()).select(
        probe_shingles.columns
    )


def _scan_documents(
    documents: DataFrame, probe_shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return each document's ``n_words`` and candidate shingle occurrences (``sightings``)."""
    spark = documents.sparkSession
    n_shingles, lengths = probe_shingles.agg(
        F.count("*"), F.collect_set(F.least(F.size("probe"), F.lit(SHINGLE_WORDS)))
    ).first()
    bits = min((32 * n_shingles + 1).bit_length(), MAX_TABLE_BITS)

    def hash_to_slots(shingles: Texts) -> pa.Array:
        hashes = SpanHashes(shingles.data)(shingles.offsets[:-1], shingles.offsets[1:])
        return pa.array(top_bits(hashes, bits), pa.int32())

    hashed = probe_shingles.withColumn(
        "slot", make_text_udf(spark, hash_to_slots, "INT")(F.col("shingle"))
    )
    min_overlap = F.least(F.min("needed"), F.lit(127)).cast("TINYINT").alias("needed")
    occupied_slots = hashed.groupBy("slot").agg(min_overlap).toArrow()
    min_overlap_by_slot = np.zeros(1 << bits, np.int8)
    min_overlap_by_slot[occupied_slots["slot"].to_numpy()] = occupied_slots[
        "needed"
    ].to_numpy()
    table = spark.sparkContext.broadcast(min_overlap_by_slot)

    def find_occurrences(texts: Texts) -> pa.Array:
        return _find_candidate_shingles(
            texts, table.value, lengths or [SHINGLE_WORDS], window_words
        )

    scan = make_text_udf(spark, find_occurrences, _SCAN_TYPE)(to_utf8_bytes())
    keyed = documents.select(document_key().alias("document_key"), scan.alias("scan"))
    return keyed.select("document_key", "scan.*")


def _find_candidate_shingles(
    texts: Texts,
    min_overlap_by_slot: np.ndarray,
    lengths: Sequence[int],
    window_words: int,
) -> pa.Array:
    """Find shingles that hit the hash table and have enough nearby hits to match some probe.

    ``n_before`` and ``n_after`` are upper bounds on the number of neighboring benchmark shingles.
    ``context`` holds the words of every window that contains the shingle.
    """
    words = Words.of(texts, _SEPARATORS)
    hashes = SpanHashes(words.data)
    bits = len(min_overlap_by_slot).bit_length() - 1
    candidates = []
    for length in lengths:
        slots = top_bits(
            hashes(words.starts[:-length], words.starts[length:] - 1), bits
        )
        min_overlap = min_overlap_by_slot[slots]
        hits = np.flatnonzero(min_overlap)
        radius = window_words - length
        n_before = np.arange(len(hits)) - np.searchsorted(hits, hits - radius)
        n_after = (
            np.searchsorted(hits, hits + radius, "right") - np.arange(len(hits)) - 1
        )
        columns = np.stack([hits, hits + length, n_before, n_after])
        candidates.append(columns[:, n_before + 1 + n_after >= min_overlap[hits]])
    candidates = np.hstack(candidates)
    start, stop, n_before, n_after = candidates[:, np.argsort(candidates[0])]

    text_idx = np.searchsorted(words.firsts, start, "right") - 1
    context_start = np.maximum(start - (window_words - 1), words.firsts[text_idx])
    context_stop = np.minimum(start + window_words, words.firsts[text_idx + 1])
    occurrences = build_struct_lists(
        text_idx,
        texts.size,
        shingle=pa.array(
            words.joined(start, np.minimum(stop, context_stop)), pa.binary()
        ),
        position=start - words.firsts[text_idx],
        n_before=n_before,
        n_after=n_after,
        context=pa.array(words.joined(context_start, context_stop), pa.binary()),
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.firsts), occurrences], ["n_words", "sightings"]
    )
