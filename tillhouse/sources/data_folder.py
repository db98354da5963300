"""Read input tables from a folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import FIELDS, ORDER, RAW_DATA_SCHEMA, TABLES, Table, Tables
from tillhouse.session import apply_runtime_defaults

RAW_LINES_SCHEMA = f"{ORDER} BIGINT, export_day DATE, {RAW_DATA_SCHEMA}"
_BASE_REQUEST_SCHEMA = (
    "request_id BIGINT, requested_at TIMESTAMP_NTZ, customer_id BIGINT"
)
REC_REQUESTS_SCHEMA = f"{_BASE_REQUEST_SCHEMA}, top_n INT"
DELETE_REQUESTS_SCHEMA = f"{_BASE_REQUEST_SCHEMA}, invoice_no STRING, stock_code STRING"

_STAGED_TYPES = {name: field.raw_type for name, field in FIELDS.items()} | {
    "invoice_date": "TIMESTAMP_NTZ"
}


class DataFolder:
    """Reads the input tables with explicit schemas to avoid schema inference jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = apply_runtime_defaults(spark)
        self.path = str(path).rstrip("/")

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")

    def raw_lines(self) -> DataFrame:
        """Read the exported invoice lines, before any cleaning."""
        return self.read("raw_lines", RAW_LINES_SCHEMA)

    def stored(self, table: Table) -> DataFrame:
        """Read one table from the store snapshot."""
        schema = ", ".join(
            f"{name} {FIELDS[name].stored_type}" for name in table.columns
        )
        return self.read(f"db_{table.name}", schema)

    def stored_tables(self) -> Tables:
        """Read all four tables from the store snapshot."""
        return {table: self.stored(table) for table in TABLES}

    def staged_tables(self) -> Tables:
        """Read the unvalidated staging tables. Each row has a ``row_id`` and a ``load_day``."""
        staged = {}
        for table in TABLES:
            column_defs = ", ".join(
                f"{name} {_STAGED_TYPES[name]}" for name in table.columns
            )
            schema = f"row_id BIGINT, load_day DATE, {column_defs}"
            staged[table] = self.read(f"staged_{table.name}", schema)
        return staged

    def rec_requests(self) -> DataFrame:
        """Read recommendation requests. Rows with the same ``request_id`` are duplicates."""
        return self.read("rec_requests", REC_REQUESTS_SCHEMA)

    def delete_requests(self) -> DataFrame:
        """Read delete requests. Each non-null key identifies a stored row to delete."""
        return self.read("delete_requests", DELETE_REQUESTS_SCHEMA)
