"""Streaming ingestion of CSV exports from a folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.csv_exports import (
    RECORDS_SCHEMA,
    Dialect,
    Exports,
    warn_of_hidden_files,
    stream_exports,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import Run, start

ARRIVED_FILES = "arrived_files"
ARRIVED_LINES = "arrived_lines"
MALFORMED_LINES = "malformed_lines"

_SCHEMAS = {
    ARRIVED_LINES: RECORDS_SCHEMA,
    MALFORMED_LINES: "file_name STRING, record_no BIGINT, line_text STRING",
    ARRIVED_FILES: "file_name STRING",
}


def ingest_exports(
    folder: str, warehouse: Warehouse, run: Run, dialect: Dialect = Dialect(), **options
) -> StreamingQuery:
    """Append each new file's parsed records to ``arrived_lines``, exactly once.

    Malformed lines are written to ``malformed_lines`` with their raw text, and file names to
    ``arrived_files``. Files must be added atomically and contain one record per line. ``options``
    are passed to Spark's file source.
    """
    if dialect.multi_line:
        raise ValueError("a stream of exports must have one record per line")
    for table, schema in _SCHEMAS.items():
        warehouse.declare(table, schema)

    def append_batch(text_df: DataFrame, load_id: str) -> None:
        warn_of_hidden_files(warehouse.spark, folder)
        exports = Exports(text_df, dialect, warehouse.spark)
        records = exports.records()
        is_malformed = F.col("status") == "malformed"
        tables = {
            ARRIVED_LINES: records.filter(~is_malformed),
            MALFORMED_LINES: records.filter(is_malformed).select(
                "file_name", "record_no", "line_text"
            ),
            ARRIVED_FILES: exports.files(),
        }
        warehouse.complete(tables, load_id)

    return start(stream_exports(warehouse.spark, folder, **options), append_batch, run)


def summarize_files(warehouse: Warehouse) -> DataFrame:
    """Return per-file record counts (total, malformed, anonymous), invoice count and net units."""
    is_anonymous = (
        F.col("customer_id").isNull() & F.col("unreadable.customer_id").isNull()
    )
    by_file = warehouse.read(ARRIVED_LINES).groupBy("file_name")
    parsed_stats = by_file.agg(
        F.count("*").alias("n_typed"),
        F.count_if(is_anonymous).alias("n_anonymous"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        F.sum(F.col("quantity").cast("DECIMAL(20,0)")).alias("net_units"),
    )
    malformed_counts = warehouse.read(MALFORMED_LINES).groupBy("file_name").count()
    counts = (
        warehouse.read(ARRIVED_FILES)
        .join(parsed_stats, "file_name", "left")
        .join(malformed_counts, "file_name", "left")
        .fillna(0)
    )
    return counts.select(
        "file_name",
        (F.col("n_typed") + F.col("count")).alias("n_records"),
        F.col("count").alias("n_malformed"),
        "n_anonymous",
        "n_invoices",
        F.col("net_units").try_cast("BIGINT"),
    )
