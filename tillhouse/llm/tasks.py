"""Helpers for running NumPy code and accessing shared storage from Spark tasks."""

import io
import os
import re
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.texts import SLICE_BYTES, Texts, iter_text_slices
from tillhouse.session import (
    resolve_hadoop_path,
    new_scratch_path,
    apply_runtime_defaults,
)

# Spark's default batch size assumes narrow rows, and a worker holds several copies of each batch.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"

Batches = Iterator[pa.RecordBatch]

_WORKER_CACHE: dict[tuple, object] = {}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure a session for this package's tasks without overriding user settings."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    if not (archives := _shipped_archives(spark.sparkContext)):
        archives.append(_ship_library(spark))
    return apply_runtime_defaults(spark)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the session and apply ``func`` with ``mapInArrow``."""
    prepare_session(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[Texts], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``func`` to a non-null binary column in slices of whole texts."""
    prepare_session(spark)

    @F.arrow_udf(return_type)
    def text_udf(column: pa.Array) -> pa.Array:
        _clear_worker_cache()
        return pa.concat_arrays(
            [func(texts) for _, texts in iter_text_slices(column, slice_bytes)]
        )

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    return text_udf.asNondeterministic()


def get_cached_in_worker[T](factory: Callable[[str], T], definition: str) -> T:
    """Return ``factory(definition)``, cached across a worker's tasks.

    The cache is cleared when the worker runs a UDF created by ``make_text_udf``.
    """
    if (key := (factory, definition)) not in _WORKER_CACHE:
        _clear_worker_cache()
        _WORKER_CACHE[key] = factory(definition)
    return _WORKER_CACHE[key]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a shared storage URI. Mounted files are memory-mapped."""
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(parts.path)
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def qualified(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme Spark resolves for it, so tasks open the same location."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _clear_worker_cache() -> None:
    if _WORKER_CACHE:
        _WORKER_CACHE.clear()
        _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def _shipped_archives(context: SparkContext) -> list[str]:
    return []


def _ship_library(spark: SparkSession) -> str:
    """Distribute the library source to the executors so it does not have to be installed there."""
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    uri = qualified(spark, f"{new_scratch_path(spark, 'library')}.zip")
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(os.path.dirname(path))
    with filesystem.open_output_stream(path) as file:
        file.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    return uri
