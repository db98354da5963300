"""Predefined queries over a corpus directory, each taking ``(spark, data_dir)``.

Each query applies one operator to a whole table and reports large outputs as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    is_held_out,
    read_table,
    read_training_labels,
    to_utf8_bytes,
)
from tillhouse.llm.decontamination import detect_contamination
from tillhouse.llm.embeddings import near_duplicate_vectors
from tillhouse.llm.packing import pack_documents, with_checksums
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.secret_scan import PATTERNS, TAGGED, fit_tagger, secret_spans
from tillhouse.llm.sharding import SlotMapStore, assign, with_positions
from tillhouse.llm.simhash import near_duplicate_components
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from tillhouse.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_templates,
    classify_urls,
    label_pages,
)
from tillhouse.session import new_scratch_path

FILE_END_ID = 0
SEQUENCE_END_ID = 1
N_SHARDS = 40
URL_RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
]


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, FILE_END_ID)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap a benchmark passage and summarize matched items."""
    contamination_df = detect_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("ARRAY<STRING>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("BIGINT").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS serial, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM split WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, serial, n,
           [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)] AS runs
    FROM split, lengths
    WHERE NOT is_item OR n = least(len(words), 10)
), windows AS MATERIALIZED (
    SELECT is_item, id, serial, n, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
    FROM runs
), hits AS (
    SELECT d.serial, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.n)) AS word
    FROM windows d JOIN windows i ON d.run = i.run AND i.is_item AND NOT d.is_item
), found AS (
    SELECT serial, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY serial
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.serial IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (serial)
WHERE NOT is_item
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the regex matches."""
    documents = read_table(spark, data_dir, "documents")
    spans_df = documents.select(
        "doc_id", secret_spans(spark, fit_tagger(documents)).alias("spans")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("BIGINT").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(filter_spans(*PATTERNS, TAGGED)).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the ``held_out`` labels."""
    documents = read_table(spark, data_dir, "documents")
    score = toxicity_score(
        spark, fit_toxicity(documents, read_training_labels(spark, data_dir))
    )
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("INT"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    segments_df = pack_documents(
        read_table(spark, data_dir, "documents"), SEQUENCE_END_ID
    )
    return with_checksums(segments_df).drop("ids")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a position (``slot``) within that shard.

    Shards are balanced by byte size, so a document's assignment after adding a shard
    (``grown_shard``) is not known in advance.
    """
    documents = read_table(spark, data_dir, "documents")
    store = SlotMapStore(spark, new_scratch_path(spark, "slot-map"))
    slot_map = store.load(store.create(documents, N_SHARDS).version)
    assigned_df = assign(documents, slot_map).select(
        "document.doc_id",
        "size",
        F.crc32(to_utf8_bytes("document.text")).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return with_positions(assigned_df, "doc_id", "text_crc32", "size").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("INT").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of near duplicates with the same label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by ``URL_RULES``, falling back to other pages with its template."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, fit_templates(label_pages(pages, URL_RULES)))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated passages and hash the remaining bytes."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("BIGINT").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components_df = near_duplicate_components(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )
