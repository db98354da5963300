"""Pack documents into fixed-length training sequences by concatenating and chunking their tokens."""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import doc_id, to_utf8_bytes
from tillhouse.llm.offsets import with_global_start
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.llm.texts import Texts
from tillhouse.llm.tokenizer import ID, make_document_encoder
from tillhouse.session import materialize

SEQUENCE_LENGTH = 2048


def pack_documents(
    documents: DataFrame,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per segment.

    A segment's ``ids`` hold ``length`` of its document's ``doc_tokens`` tokens, beginning at
    ``start``, and are placed at ``offset`` in sequence ``sequence_id``. Only the last sequence can
    be short. Documents stay in read order and are not shuffled. An empty or null text encodes to
    just ``end_id``, and duplicate rows are each packed separately.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    encoded_df = with_global_start(
        materialize(_encode_documents(documents, end_id, tokenizer_file), "tokens")
    )
    doc_start = F.col("start")
    doc_end = F.col("start") + F.col("n_tokens")
    first_seq, last_seq = (
        F.call_function("div", pos, F.lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    seq_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, seq_start)
    length = F.least(doc_end, seq_start + sequence_length) - segment_start
    byte_range = (
        ((segment_start - doc_start) * ID.itemsize + 1).cast("INT"),
        (length * ID.itemsize).cast("INT"),
    )
    return encoded_df.withColumn(
        "sequence_id", F.explode(F.sequence(first_seq, last_seq))
    ).select(
        "doc_id",
        (segment_start - doc_start).alias("start"),
        length.alias("length"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (segment_start - seq_start).alias("offset"),
        F.substring("ids", *byte_range).alias("ids"),
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum so that readers can verify each segment's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Aggregate the segments from ``pack_documents`` into one row per sequence.

    Each row has the sequence's ``n_tokens``, ``ids`` and document ``boundaries``. A short sequence
    is padded to ``sequence_length``, unless its length is a power of two.
    """
    boundary = F.struct("offset", "doc_id", "start", "length").alias("boundary")
    sequences_df = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias("pieces"),
    )
    pad_length = F.when(
        F.bit_count("n_tokens") > 1, sequence_length - F.col("n_tokens")
    ).otherwise(0)
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID).tobytes().hex()), pad_length.cast("INT"))
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.concat(ids, padding).alias("ids"),
        F.col("pieces.boundary").alias("boundaries"),
    )


def _encode_documents(
    documents: DataFrame, end_id: int, tokenizer_file: str | None
) -> DataFrame:
    """Return each document's token ids and their ``start`` offset within partition ``part``."""
    encode = make_document_encoder(documents.sparkSession, tokenizer_file, end_id)

    def encode_partition(batches: Batches) -> Batches:
        start = 0
        for doc_ids, ids, offsets in encode(batches):
            columns = {
                "doc_id": doc_ids,
                "part": np.full(len(doc_ids), TaskContext.get().partitionId()),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": Texts(ids.view(np.uint8), offsets * ID.itemsize).to_arrow(),
            }
            yield pa.record_batch(columns)
            start += len(ids)

    schema = "doc_id BIGINT, part BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    return map_batches(
        documents.select(doc_id(), to_utf8_bytes().alias("data")),
        encode_partition,
        schema,
    )
