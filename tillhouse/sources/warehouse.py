"""A catalog namespace of copy-on-write Parquet tables.

Every write goes to a new folder, which a catalog statement then publishes as part of the table.
A failed job therefore leaves the table unchanged, running queries can still read their files, and
no file is ever overwritten or deleted.

Incrementally loaded tables are partitioned by load, and within a load by a hash of their key.
Loads are idempotent, and updates and deletes rewrite only the affected partitions. A multi-table
change writes all its files before publishing anything, then publishes to the tables one at a
time, in order.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.totals import checksum
from tillhouse.operators.grouping import hash_bucket
from tillhouse.session import (
    resolve_hadoop_path,
    run_in_parallel,
    new_scratch_path,
    apply_runtime_defaults,
)

LOAD_ID, LOAD_NO, BUCKET = PARTITION = ("load_id", "load_no", "key_bucket")
LAST_LOAD_NO = "last_load_no"
"""The table property that stores the latest load number, so reads need not list partitions."""

BUCKETED_BY = "bucketed_by"
"""The table property that names the bucketing column. If unset, each load is one partition."""

BUCKETS_SETTING = "spark.tillhouse.buckets"
DEFAULT_BUCKETS = "16"

log = logging.getLogger(__name__)


class LoadIdConflictError(ValueError):
    """Raised when a table already has a load with the same ID but different rows."""


def new_load_id() -> str:
    """Generate a unique load ID."""
    return f"load-{uuid.uuid4().hex}"


class Warehouse:
    """The namespace ``name``, created if missing at ``location`` or the default location."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = apply_runtime_defaults(spark)
        self.name = _validate_name(name, r"\w+")
        location_clause = (
            f"LOCATION {_sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` {location_clause}")
        db_metadata = dict(spark.sql(f"DESCRIBE DATABASE `{name}`").collect())
        self.location = unquote(db_metadata["Location"]).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
        )

    def qualified(self, table: str) -> str:
        """Return the quoted, namespace-qualified table name."""
        return "`{}`.`{}`".format(self.name, _validate_name(table, r"\w+"))

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the table's current rows, without the partition columns."""
        return self.read_with_loads(table).drop(*PARTITION)

    def read_with_loads(self, table: str) -> DataFrame:
        """Read the table's current rows, including the ``PARTITION`` columns if it has them."""
        df = self.spark.table(self.qualified(table))
        if LOAD_ID not in df.columns:
            return df
        # The filter excludes later loads and gives the planner the table's actual size.
        return df.filter(F.col(LOAD_NO) <= self.last_load_no(table))

    def read_load(self, table: str, load_id: str) -> DataFrame:
        """Read the rows of a single load."""
        df = self.spark.table(self.qualified(table))
        return df.filter(F.col(LOAD_ID) == load_id).drop(*PARTITION)

    def has_load(self, table: str, load_id: str) -> bool:
        """Check whether the table exists and this load has been published to it."""
        partition_spec = f"{self.qualified(table)} PARTITION ({LOAD_ID} = {_sql_string_literal(load_id)})"
        return self.has(table) and bool(
            self.spark.sql(f"SHOW PARTITIONS {partition_spec}").collect()
        )

    def last_load_no(self, table: str) -> int:
        """Return the table's latest load number, or 0 before the first load."""
        return int(self.properties(table).get(LAST_LOAD_NO, 0))

    def declare(
        self, table: str, schema: str, properties: dict[str, str] | None = None
    ) -> None:
        """Create a table partitioned by load if it does not exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({schema}) USING PARQUET"
            f" PARTITIONED BY ({LOAD_ID} STRING, {LOAD_NO} INT, {BUCKET} INT)"
            f" {_tblproperties_clause(properties or {})}"
        )

    def properties(self, table: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        )

    def set_properties(self, table: str, properties: Mapping[str, str]) -> None:
        self._alter(table, f"SET {_tblproperties_clause(properties)}")

    def append(self, batch: Mapping[str, DataFrame], load_id: str) -> None:
        """Append a load to several tables, skipping any that already have it with identical rows.

        If a table has different rows under this ID, even as a result of later updates or deletes,
        nothing is published and ``LoadIdConflictError`` is raised.
        """
        _validate_name(load_id, r"[\w.-]+")

        def stage_load(table: str) -> dict[int, str]:
            df = batch[table]
            if not self.has(table):
                self.declare(table, df.schema.toNullable().toDDL())
            self._check_columns(table, df)
            if not self.has_load(table, load_id):
                return self._write_load(table, df)
            existing_df = self.read_load(table, load_id)
            checksum_expr = checksum(df.columns)
            if df.agg(checksum_expr).first() != existing_df.agg(checksum_expr).first():
                raise LoadIdConflictError(
                    f"table {table} has other rows as load {load_id}"
                )
            log.info("%s has load %s already", table, load_id)
            return {}

        for table, folders in run_in_parallel(self.spark, stage_load, batch).items():
            if folders:
                self._add_load(table, load_id, folders)

    def complete(self, batch: Mapping[str, DataFrame], load_id: str) -> None:
        """Append only to tables missing the load. The ID must always refer to the same input."""
        pending = {
            table: batch[table] for table in batch if not self.has_load(table, load_id)
        }
        self.append(pending, load_id)

    def update(
        self, table: str, updates_df: DataFrame, key_columns: Sequence[str]
    ) -> None:
        """Update existing rows from ``updates_df``, which must have at most one row per key."""
        existing_df = self.read_with_loads(table)
        value_columns = [name for name in updates_df.columns if name not in key_columns]
        changes_df = updates_df.select(
            *key_columns, F.struct(*value_columns).alias("new")
        )
        update_exprs = {
            name: F.coalesce("new", F.struct(*value_columns))[name]
            for name in value_columns
        }
        merged_df = (
            existing_df.join(changes_df, list(key_columns), "left")
            .withColumns(update_exprs)
            .drop("new")
        )
        affected_partitions = _find_partitions_with_keys(
            existing_df, updates_df.select(*key_columns)
        )
        self._publish(
            lambda table: self._rewrite(table, merged_df, affected_partitions), [table]
        )

    def delete(self, keys: Mapping[str, DataFrame]) -> None:
        """Delete the rows of each table that match its DataFrame of distinct ``keys``."""

        def stage_delete(table: str) -> list[str]:
            existing_df = self.read_with_loads(table)
            remaining_df = existing_df.join(
                keys[table], keys[table].columns, "left_anti"
            )
            return self._rewrite(
                table,
                remaining_df,
                _find_partitions_with_keys(existing_df, keys[table]),
            )

        self._publish(stage_delete, keys)

    def delete_flagged(self, table: str, df: DataFrame, flag_column: str) -> None:
        """Delete the rows where ``flag_column`` is true, without a join.

        ``df`` must be the full result of ``read_with_loads`` with the flag column added.
        """
        affected_partitions = sorted(
            df.filter(F.col(flag_column)).select(*PARTITION).distinct().collect()
        )
        remaining_df = df.filter(~F.col(flag_column)).drop(flag_column)
        self._publish(
            lambda table: self._rewrite(table, remaining_df, affected_partitions),
            [table],
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return them. ``df`` may read the table."""
        self._check_columns(table, df)
        df.write.parquet(folder := self.new_folder(table))
        location = _sql_string_literal(folder)
        if self.has(table):
            self._alter(table, f"SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {self.qualified(table)} ({df.schema.toNullable().toDDL()})"
                f" USING PARQUET LOCATION {location}"
            )
        return self.read(table)

    def superseded_files(self, table: str) -> set[str]:
        """Return unreferenced files in the table's folder. Purge them only while no job runs."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        all_files = reader.load(f"{self.location}/{table}").inputFiles()
        return set(all_files) - set(
            self.spark.table(self.qualified(table)).inputFiles()
        )

    def new_folder(self, name: str) -> str:
        """Return a unique path for the next version of a table or model."""
        return f"{self.location}/{name}/{uuid.uuid4().hex}"

    def _check_columns(self, table: str, df: DataFrame) -> None:
        if self.has(table):
            expected = dict(
                self.spark.table(self.qualified(table)).drop(*PARTITION).dtypes
            )
            if dict(df.dtypes) != expected:
                raise ValueError(
                    f"table {table} holds {expected}, not {dict(df.dtypes)}"
                )

    def _write_load(self, table: str, df: DataFrame) -> dict[int, str]:
        """Write a new load and return a mapping from bucket number to folder."""
        folder, buckets = self.new_folder(table), []
        if bucket_column := self.properties(table).get(BUCKETED_BY):
            n_buckets = int(self.spark.conf.get(BUCKETS_SETTING, DEFAULT_BUCKETS))
            bucketed_df = df.withColumn(BUCKET, hash_bucket([bucket_column], n_buckets))
            bucketed_df.hint("rebalance", BUCKET).write.parquet(
                folder, partitionBy=BUCKET
            )
            fs, path = resolve_hadoop_path(self.spark, folder)
            names = [status.getPath().getName() for status in fs.listStatus(path)]
            buckets = [
                int(name.split("=")[1]) for name in names if name.startswith(BUCKET)
            ]
        else:
            df.write.parquet(f"{folder}/{BUCKET}=0")
        return {bucket: f"{folder}/{BUCKET}={bucket}" for bucket in buckets or [0]}

    def _add_load(self, table: str, load_id: str, folders: Mapping[int, str]) -> None:
        """Register a load's partitions in the catalog.

        The load number is reserved first, so a crash in between only leaves a gap in the sequence.
        """
        load_no = self.last_load_no(table) + 1
        self.set_properties(table, {LAST_LOAD_NO: str(load_no)})
        partition_clauses = [
            f"{_partition_clause(load_id, load_no, bucket)} {self._located(folder)}"
            for bucket, folder in folders.items()
        ]
        self._alter(table, f"ADD {' '.join(partition_clauses)}")

    def _rewrite(self, table: str, df: DataFrame, partitions: list[Row]) -> list[str]:
        """Write the given partitions of ``df`` and return ALTER TABLE clauses that publish them."""
        if not partitions:
            return []
        folder = self.new_folder(table)
        partition_keys = ["/".join(map(str, partition)) for partition in partitions]
        affected_df = df.filter(F.concat_ws("/", *PARTITION).isin(partition_keys)).hint(
            "rebalance", *PARTITION
        )
        affected_df.write.parquet(folder, partitionBy=list(PARTITION))
        return [
            f"{_partition_clause(*partition)} SET "
            + self._located(
                "/".join([folder, *(f"{name}={partition[name]}" for name in PARTITION)])
            )
            for partition in partitions
        ]

    def _located(self, folder: str) -> str:
        """Return a LOCATION clause for ``folder``, creating the folder if it is missing.

        An emptied partition points to an empty folder so that its load stays registered.
        """
        fs, path = resolve_hadoop_path(self.spark, folder)
        if not fs.exists(path):
            fs.mkdirs(path)
        return f"LOCATION {_sql_string_literal(folder)}"

    def _publish(
        self, stage: Callable[[str], list[str]], tables: Iterable[str]
    ) -> None:
        """Write all tables' files concurrently, then apply the catalog changes in table order."""
        for table, clauses in run_in_parallel(self.spark, stage, tables).items():
            for clause in clauses:
                self._alter(table, clause)

    def _alter(self, table: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} {clause}")


def _find_partitions_with_keys(existing_df: DataFrame, keys_df: DataFrame) -> list[Row]:
    partitions_df = (
        existing_df.join(keys_df, keys_df.columns, "left_semi")
        .select(*PARTITION)
        .distinct()
    )
    return sorted(partitions_df.collect())


def _tblproperties_clause(properties: Mapping[str, str]) -> str:
    pairs = [
        f"{_sql_string_literal(key)} = {_sql_string_literal(value)}"
        for key, value in properties.items()
    ]
    return f"TBLPROPERTIES ({', '.join(pairs)})" if pairs else ""


def _partition_clause(load_id: str, load_no: int, bucket: int) -> str:
    values = f"{LOAD_ID} = {_sql_string_literal(load_id)}, {LOAD_NO} = {load_no}, {BUCKET} = {bucket}"
    return f"PARTITION ({values})"


def _validate_name(name: str, pattern: str) -> str:
    if not re.fullmatch(pattern, name, re.ASCII):
        raise ValueError(f"the name {name!r} does not match {pattern}")
    return name


def _sql_string_literal(text: str) -> str:
    return "'{}'".format(str(text).replace("\\", "\\\\").replace("'", "\\'"))
