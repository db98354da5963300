"""Read and write a corpus as binary files of compressed token ids, sorted by ``doc_id``.

    file     = blocks | block index | document index | footer
    manifest = a Parquet table with each file's name and the corpus offset of its first token

The block index stores each block's byte offset, so any range of ids can be read without decoding
the rest. Each task attempt writes to unique file names, and only files listed in the manifest
belong to the corpus, so failed or retried tasks cannot corrupt the output.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import doc_id, to_utf8_bytes
from tillhouse.llm.offsets import with_global_start
from tillhouse.llm.pfor import IDS_PER_BLOCK, decode_blocks, encode_blocks
from tillhouse.llm.tasks import Batches, map_batches, resolve_filesystem, qualified
from tillhouse.llm.texts import Texts, split_by_budget
from tillhouse.llm.tokenizer import ID, make_document_encoder
from tillhouse.session import materialize, scratch_scope, get_shuffle_partitions

MAGIC = b"PFORIDS1"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
FOOTER = np.dtype([("n_blocks", "<i8"), ("n_documents", "<i8"), ("magic", "S8")])
DECODE_BATCH_IDS = 1 << 19

_MANIFEST_SCHEMA = "file STRING, start BIGINT, n_tokens BIGINT, n_documents BIGINT"


@scratch_scope()
def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    percentile: float = 90,
    ids_per_file: int = 1 << 27,
) -> None:
    """Tokenize each document, append ``end_id`` and write the ids to a new shared directory.

    Null document ids sort last. Rows with the same id are all written, ordered by text hash.
    Documents never span files, and each file is closed shortly after reaching ``ids_per_file``.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = documents.sparkSession
    folder = qualified(spark, folder)
    encode = make_document_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Batches) -> Batches:
        encoded_batches, start = encode(batches), 0
        for first_batch in encoded_batches:
            writer = TokenWriter(folder, percentile)
            writer.add(*first_batch)
            while writer.n_tokens < ids_per_file and (
                next_batch := next(encoded_batches, None)
            ):
                writer.add(*next_batch)
            position = {"part": TaskContext.get().partitionId(), "start": start}
            yield pa.RecordBatch.from_pylist([position | writer.close()])
            start += writer.n_tokens

    # The order of identical rows does not matter, so break ties by source partition. This lets a
    # heavily duplicated row be split across several tasks.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("data"), F.col("origin")]
    texts = documents.select(
        doc_id(), to_utf8_bytes().alias("data"), F.spark_partition_id().alias("origin")
    )
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = (
        "part BIGINT, start BIGINT, file STRING, n_tokens BIGINT, n_documents BIGINT"
    )
    manifest_df = materialize(
        map_batches(sorted_df, write_partition, schema), "token-files"
    )
    with_global_start(manifest_df).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset (``start``), ``n_tokens`` and ``ids``."""
    folder = qualified(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with TokenReader(f"{folder}/{entry['file']}") as reader:
                yield from reader.documents(entry["start"])

    manifest_df = read_manifest(spark, folder).repartition(
        get_shuffle_partitions(spark), "file"
    )
    return map_batches(
        manifest_df,
        read_partition,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest listing the files of the corpus in ``folder``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


class TokenWriter:
    """Writes a new token file, buffering only its indexes and one partial block in memory."""

    def __init__(self, folder: str, percentile: float):
        filesystem, path = resolve_filesystem(folder)
        filesystem.create_dir(path)
        self.name = f"tokens-{uuid.uuid4().hex}.pfor"
        self.n_tokens = 0
        self._file = filesystem.open_output_stream(f"{path}/{self.name}")
        self._percentile = percentile
        self._waiting = np.empty(0, ID)
        self._block_sizes = [np.zeros(1, np.int64)]
        self._documents = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        entries = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
        entries["doc_id"] = doc_ids.fill_null(0)
        entries["has_id"] = doc_ids.is_valid()
        entries["n_tokens"] = np.diff(offsets)
        self._documents.append(entries)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        full_blocks, self._waiting = np.split(
            ids, [len(ids) // IDS_PER_BLOCK * IDS_PER_BLOCK]
        )
        self._write_blocks(full_blocks)

    def close(self) -> dict:
        """Finalize the file and return its manifest entry."""
        self._write_blocks(
            np.pad(self._waiting, (0, -len(self._waiting) % IDS_PER_BLOCK), "edge")
        )
        block_index = np.cumsum(np.concatenate(self._block_sizes), dtype="<i8")
        document_index = np.concatenate(self._documents)
        footer = np.array((len(block_index) - 1, len(document_index), MAGIC), FOOTER)
        for section in (block_index, document_index, footer):
            self._file.write(section.tobytes())
        self._file.close()
        return {
            "file": self.name,
            "n_tokens": self.n_tokens,
            "n_documents": len(document_index),
        }

    def _write_blocks(self, ids: np.ndarray) -> None:
        if len(ids):
            data, sizes = encode_blocks(ids, self._percentile)
            self._file.write(data)
            self._block_sizes.append(sizes)


class TokenReader:
    """Provides random access to the token ids in one file."""

    def __init__(self, uri: str):
        filesystem, path = resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        end = self._file.size() - FOOTER.itemsize
        n_blocks, n_documents, magic = self._read(end, 1, FOOTER)[0].item()
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        end -= n_documents * DOCUMENT_DTYPE.itemsize
        self._documents = self._read(end, n_documents, DOCUMENT_DTYPE)
        self._block_starts = self._read(
            end - 8 * (n_blocks + 1), n_blocks + 1, np.dtype("<i8")
        )
        self._offsets = np.append(
            0, np.cumsum(self._documents["n_tokens"], dtype=np.int64)
        )

    def __enter__(self) -> "TokenReader":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return a non-empty range of token ids, reading only the blocks that contain it."""
        if not 0 <= start < stop <= self._offsets[-1]:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        bounds = self._block_starts[
            start // IDS_PER_BLOCK : (stop - 1) // IDS_PER_BLOCK + 2
        ]
        data = self._read(bounds[0], bounds[-1] - bounds[0], np.dtype("u1"))
        return decode_blocks(data, bounds[:-1] - bounds[0])[start % IDS_PER_BLOCK :][
            : stop - start
        ]

    def documents(self, file_start: int) -> Iterator[pa.RecordBatch]:
        """Yield ``read_token_files`` batches for a file at corpus offset ``file_start``."""
        for row_slice in split_by_budget(self._offsets, DECODE_BATCH_IDS):
            entries = self._documents[row_slice]
            offsets = self._offsets[row_slice.start : row_slice.stop + 1]
            ids = (
                self.ids(offsets[0], offsets[-1]).astype(ID, copy=False).view(np.uint8)
            )
            columns = {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": Texts(ids, (offsets - offsets[0]) * ID.itemsize).to_arrow(),
            }
            yield pa.record_batch(columns)

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * dtype.itemsize, offset), dtype)
