"""Session configuration, shared scratch storage and concurrent execution of Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

K = TypeVar("K")
V = TypeVar("V")

STARTUP_DEFAULTS = {
    "spark.app.name": "tillhouse",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches and iterations repeat the same plans; these settings let them reuse generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keys compress very well, so a table's size on disk underestimates its broadcast size.
    "spark.sql.sources.fileCompressionFactor": "6",
    # Streaming state grows with the number of distinct keys, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_WRITTEN_IN_SCOPE: ContextVar[list | None] = ContextVar(
    "written_in_scope", default=None
)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` take precedence."""
    return apply_runtime_defaults(
        SparkSession.builder.config(
            map=STARTUP_DEFAULTS | (settings or {})
        ).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``RUNTIME_DEFAULTS`` to a session without overriding values that are already set."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path that every executor can reach, under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tillhouse-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``(FileSystem, Path)`` pair for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the scratch tables that ``materialize`` wrote within this scope.

    Jobs whose results are stored elsewhere use this as a decorator.
    """
    scratch_paths = []
    token = _WRITTEN_IN_SCOPE.set(scratch_paths)
    try:
        yield
    finally:
        _WRITTEN_IN_SCOPE.reset(token)
        for spark, path in scratch_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(
    df: DataFrame,
    label: str,
    spark: SparkSession | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike caching, this survives executor loss and truncates the lineage. The planner also knows
    the table's actual size and broadcasts it only if it is small. The table is read with ``spark``
    if given, otherwise with the session of ``df``.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, partitionBy=partition_by)
    if (scratch_paths := _WRITTEN_IN_SCOPE.get()) is not None:
        scratch_paths.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


def materialize_all(dfs: Mapping[K, DataFrame], label: str) -> dict[K, DataFrame]:
    """Run ``materialize`` on several DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return run_in_parallel(spark, lambda key: materialize(dfs[key], label), dfs)


def create_small_dataframe(
    spark: SparkSession, records: list[dict], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)


def run_in_parallel(
    spark: SparkSession, action: Callable[[K], V], items: Iterable[K]
) -> dict[K, V]:
    """Run ``action`` on each item as concurrent Spark jobs and return results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
