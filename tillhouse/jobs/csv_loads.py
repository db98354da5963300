"""Load folders of CSV exports, and export the store back to CSV."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_timestamp
from tillhouse.jobs.etl import (
    load_database,
    load_lines,
    load_lines_strictly,
    merge_lines,
)
from tillhouse.jobs.loading import TableReport
from tillhouse.operators.cleaning import (
    cast_to_store_types,
    drop_corrupt,
    drop_signs,
    fill_null_strings,
    with_validation_errors,
)
from tillhouse.operators.grouping import union_all
from tillhouse.operators.normalise import flatten, split
from tillhouse.schema import (
    DATA_COLUMNS,
    ORDER,
    TABLES,
    UNPARSEABLE_COLUMN,
    Table,
    Tables,
)
from tillhouse.session import (
    run_in_parallel,
    materialize,
    materialize_all,
    scratch_scope,
)
from tillhouse.sources.csv_exports import Dialect, Exports, write_flat_lines
from tillhouse.sources.database import Database
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import Warehouse, new_load_id

EXPORT_RECORDS = "export_records"
UNREADABLE_RECORDS = "unreadable_records"
QUARANTINED_RECORDS = "quarantined_records"

log = logging.getLogger(__name__)


@scratch_scope()
def ingest_exports(
    warehouse: Warehouse,
    folder: str,
    load_id: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Append the parsed records from a folder's files to ``export_records`` and return them."""
    load_id = load_id or new_load_id()
    records_df = Exports.read(warehouse.spark, folder, dialect).records()
    warehouse.append({EXPORT_RECORDS: records_df}, load_id)
    return warehouse.read_load(EXPORT_RECORDS, load_id)


@scratch_scope()
def load_exports(
    store: Store,
    folder: str,
    load_id: str | None = None,
    dialect: Dialect = Dialect(),
    order: DataFrame | None = None,
) -> list[TableReport]:
    """Run ``load_lines`` on all files in a folder as a single load, ordered by file name.

    Records that are malformed or contain an unparseable number go to ``unreadable_records`` with
    their raw text. Invalid lines go to ``quarantined_records`` with their validation errors. For
    interleaved files, ``order`` maps each ``file_name`` and ``record_no`` to a ``src_order``;
    unmatched records sort last.
    """
    load_id = load_id or new_load_id()
    lines_df = _read_well_formed_lines(store.warehouse, folder, load_id, dialect, order)
    return load_lines(store, lines_df, load_id, quarantine=QUARANTINED_RECORDS)


@scratch_scope()
def merge_exports(
    store: Store, folder: str, load_id: str | None = None, dialect: Dialect = Dialect()
) -> Tables:
    """Load exports like ``load_exports``, but use ``merge_lines`` to skip existing keys."""
    load_id = load_id or new_load_id()
    lines_df = _read_well_formed_lines(store.warehouse, folder, load_id, dialect)
    return merge_lines(store, lines_df, load_id, quarantine=QUARANTINED_RECORDS)


@scratch_scope()
def load_exports_to_database(
    database: Database, warehouse: Warehouse, folder: str, dialect: Dialect = Dialect()
) -> dict[str, int]:
    """Load exports like ``load_exports``, but into a relational database via ``load_database``."""
    lines_df = _read_well_formed_lines(warehouse, folder, new_load_id(), dialect)
    return load_database(database, warehouse, lines_df, quarantine=QUARANTINED_RECORDS)


@scratch_scope()
def load_exports_strictly(
    store: Store, folder: str, load_id: str | None = None, dialect: Dialect = Dialect()
) -> list[TableReport]:
    """Run ``load_lines_strictly`` on all files in a folder as a single load.

    Raises ``ValueError`` before loading on a missing column, malformed line or unparseable date.
    """
    exports = Exports.read(store.spark, folder, dialect)
    if example := exports.incomplete_files().first():
        raise ValueError(f"{example.file_name}: the header lacks a column")
    records_df = materialize(exports.records(), "records")
    if example := _find_unparseable_lines(records_df).first():
        raise ValueError(
            f"{example.file_name}, record {example.record_no}: {example.reason}"
        )
    return load_lines_strictly(store, _records_to_lines(records_df), load_id)


@scratch_scope()
def load_each_export_strictly(
    spark: SparkSession, folder: str, output: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Normalize each file into its own four tables, rejecting files that fail validation.

    All files are validated in one job. The tables of an accepted file are written to
    ``<output>/<table>/file_name=<file>``. The report, written to ``<output>/report`` and returned,
    contains each file's row counts and any rejection ``reasons``.
    """
    exports = Exports.read(spark, folder, dialect)
    records_df = materialize(exports.records(), "records")
    numbered_df = _drop_malformed(records_df).withColumnRenamed("record_no", ORDER)
    lines_df = fill_null_strings(drop_signs(drop_corrupt(numbered_df)))
    tables = materialize_all(split(lines_df, per=["file_name"]), "batch")

    rejections_df = _get_rejection_reasons(records_df, tables)
    status_df = exports.files().join(rejections_df, "file_name", "left")
    status_df = materialize(
        status_df.withColumn("loaded", F.col("reasons").isNull()), "verdicts"
    )

    def write_accepted_rows(table: Table) -> DataFrame:
        accepted_df = cast_to_store_types(
            tables[table].join(status_df.filter("loaded"), "file_name", "left_semi")
        )
        path = f"{output}/{table.name}"
        accepted_df.write.partitionBy("file_name").parquet(path)
        stored_df = spark.read.schema(accepted_df.schema).parquet(path)
        return stored_df.groupBy("file_name").agg(
            F.count("*").alias(f"{table.name}_rows")
        )

    report_df = status_df
    for counts_df in run_in_parallel(spark, write_accepted_rows, TABLES).values():
        report_df = report_df.join(counts_df, "file_name", "left")
    report_df.fillna(0).write.parquet(f"{output}/report")
    return spark.read.schema(report_df.schema).parquet(f"{output}/report")


def export_store(tables: Tables, folder: str) -> None:
    """Write the four tables to a new folder as denormalized CSV readable by ``read_flat_lines``."""
    write_flat_lines(flatten(tables), folder)


def _read_well_formed_lines(
    warehouse: Warehouse,
    folder: str,
    load_id: str,
    dialect: Dialect,
    order: DataFrame | None = None,
) -> DataFrame:
    exports = Exports.read(warehouse.spark, folder, dialect)
    if example := exports.incomplete_files().first():
        log.warning("some headers lack a column, such as that of %s", example.file_name)
    records_df = materialize(exports.records(), "records")
    warehouse.append(
        {UNREADABLE_RECORDS: records_df.filter(F.col("status") != "ok")}, load_id
    )
    return _records_to_lines(records_df, order)


def _drop_malformed(records_df: DataFrame) -> DataFrame:
    return records_df.filter(F.col("status") != "malformed")


def _records_to_lines(
    records_df: DataFrame, order: DataFrame | None = None
) -> DataFrame:
    record_key = ["file_name", "record_no"]
    explicit_order = F.lit(None)
    if order is not None:
        records_df = records_df.join(
            order.select(*record_key, ORDER), record_key, "left"
        )
        explicit_order = F.col(ORDER)
    order_fields = [
        explicit_order.isNull().alias("unlisted"),
        explicit_order.cast("BIGINT").alias("listed_as"),
    ]
    sort_key = F.struct(*order_fields, *record_key).alias(ORDER)
    return _drop_malformed(records_df).select(
        sort_key, *DATA_COLUMNS, UNPARSEABLE_COLUMN
    )


def _find_unparseable_lines(records_df: DataFrame) -> DataFrame:
    """Return unparseable lines, which fail a strict load even if deduplication would drop them."""
    date = F.col("invoice_date")
    reason = F.when(F.col("status") == "malformed", "malformed line").when(
        date.isNotNull() & parse_timestamp(date).isNull(), "invoice_date unreadable"
    )
    return (
        drop_corrupt(records_df)
        .select("file_name", "record_no", reason.alias("reason"))
        .dropna()
    )


def _get_rejection_reasons(records_df: DataFrame, tables: Tables) -> DataFrame:
    """Collect the distinct reasons for each rejected file. There are at most a few per column."""
    reason_dfs = [_find_unparseable_lines(records_df).drop("record_no")]
    for table, df in tables.items():
        violations_df = with_validation_errors(df, table.columns).select(
            "file_name", F.inline("faults")
        )
        reason = F.concat_ws(" ", "column_name", "reason")
        reason_dfs.append(violations_df.select("file_name", reason.alias("reason")))
    reasons = F.sort_array(F.collect_set("reason"))
    return union_all(reason_dfs).groupBy("file_name").agg(reasons.alias("reasons"))
