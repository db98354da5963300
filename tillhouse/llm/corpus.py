"""Corpus table readers and column expressions shared by all text operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import apply_runtime_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return apply_runtime_defaults(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{name}.parquet"
    )


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to BIGINT."""
    return F.col("doc_id").cast("BIGINT").alias("doc_id")


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("BINARY"), F.lit(b""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct(doc_id(), F.xxhash64(to_utf8_bytes()).alias("text_hash"))


def digest(data: Column) -> Column:
    """Return a 128-bit hash to shuffle in place of ``data``."""
    return F.unhex(F.substring(F.sha2(data, 256), 1, 32))


def is_held_out() -> Column:
    """Flag the 20% holdout split, whose labels no model may train on. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("STRING")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def sample_by_hash(df: DataFrame, columns: list[str], size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest hash of ``columns``.

    Rows are prefiltered by a hash threshold; otherwise every task would emit ``size`` rows.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*columns), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(row_hash < fraction * 2.0**63).orderBy(row_hash).limit(size)


def with_text(documents: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars``, if present, for changed rows."""
    combined = documents.select(F.struct("*").alias("old"), text.alias("new"))
    old_row, new_text = F.col("old"), F.col("new")
    n_chars = F.when(
        new_text.eqNullSafe(old_row["text"]), old_row["n_chars"]
    ).otherwise(F.length(new_text))
    updates = {"text": new_text, "n_chars": n_chars}
    return combined.select(
        [updates.get(name, old_row[name]).alias(name) for name in documents.columns]
    )
