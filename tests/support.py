"""Helpers for building small inputs and for comparing results with SQL."""

import datetime
import io
import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillhouse.plans.sql_parts import STORED_OWNERSHIP
from tillhouse.schema import ORDER
from tillhouse.session import create_small_dataframe
from tillhouse.sources.data_folder import RAW_LINES_SCHEMA
from tillhouse.sources.warehouse import Warehouse

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}

# A valid synthetic invoice line that provides default values for tests.
DEFAULT_LINE = {
    "export_day": datetime.date(2021, 1, 4),
    "invoice_no": "100001",
    "stock_code": "A",
    "description": "Mug",
    "quantity": 2,
    "invoice_date": "2021-01-04 09:00:00",
    "unit_price": 2.5,
    "customer_id": 1,
    "country": "France",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_records(frame.select(*columns or frame.columns).collect())


def sort_records(records) -> list[tuple]:
    """Sort records by non-float values first, so floating-point error does not reorder them."""

    def sort_key(record):
        non_floats = [repr(value) for value in record if not isinstance(value, float)]
        floats = [value for value in record if isinstance(value, float)]
        return non_floats, [
            (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
        ]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a relative tolerance of 1e-12 for floats."""
    actual = sort_records(actual)
    expected = sort_records(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of ``sql`` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert frame.dtypes == list(zip(expected.columns, types))
        assert_same_rows(frame.collect(), expected.fetchall())


def create_df(spark: SparkSession, schema: str, records) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples."""
    columns = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, [dict(zip(columns, record)) for record in records], schema
    )


def raw_lines(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw line per dict, in order, applying its overrides to ``DEFAULT_LINE``."""
    lines = [
        {ORDER: order} | DEFAULT_LINE | override
        for order, override in enumerate(overrides, start=1)
    ]
    return create_small_dataframe(spark, lines, RAW_LINES_SCHEMA)


def ownership(spark: SparkSession, baskets: dict) -> DataFrame:
    """Create a ``(customer_id, stock_code)`` DataFrame from a dict of items by customer."""
    pairs = [(customer, item) for customer, items in baskets.items() for item in items]
    return create_df(spark, "customer_id BIGINT, stock_code STRING", pairs)


def read_baskets(data_dir: str) -> dict[int, set[str]]:
    """Read each customer's items from the store tables in ``data_dir``."""
    with connect(data_dir) as connection:
        query = f"SELECT customer_id, list(stock_code) FROM ({STORED_OWNERSHIP}) GROUP BY ALL"
        return {
            customer: set(items) for customer, items in connection.sql(query).fetchall()
        }


def brute_force_neighbors(baskets: dict, k: int) -> list[tuple]:
    """Compute each item's top-k neighbors by cosine similarity, comparing all item pairs."""
    owners_by_item = defaultdict(set)
    for customer, items in baskets.items():
        for item in items:
            owners_by_item[item].add(customer)
    model = []
    for item, owners in owners_by_item.items():
        neighbors = sorted(
            (
                -round(
                    len(owners & other_owners)
                    / math.sqrt(len(owners) * len(other_owners)),
                    12,
                ),
                other,
            )
            for other, other_owners in owners_by_item.items()
            if other != item and owners & other_owners
        )
        model += [
            (item, rank, other, -neg_score)
            for rank, (neg_score, other) in enumerate(neighbors[:k], 1)
        ]
    return model


def physical_plan(frame: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        frame.explain()
    return stdout.getvalue()


@contextmanager
def only_scalable_plans() -> Iterator[list[DataFrame]]:
    """Assert that plans contain no cross joins, nested loop joins or row-wise Python UDFs.

    Checks DataFrames written inside the block or appended to the yielded list.
    """
    frames = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, frame: DataFrame) -> None:
        frames.append(frame)
        original_init(writer, frame)

    with mock.patch.object(DataFrameWriter, "__init__", recording_init):
        yield frames
    for plan in map(physical_plan, frames):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        ), plan


def shuffled_rows(frame: DataFrame) -> int:
    """Execute a DataFrame and return the total shuffle records written by its final plan."""

    def count_shuffle_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        children = node.children()
        return node_records + sum(
            count_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    frame.collect()
    return count_shuffle_records(frame._jdf.queryExecution().executedPlan())


@contextmanager
def stored_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written inside the block."""
    frames = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, frame: DataFrame) -> None:
        frames.append(frame)
        original_init(writer, frame)

    with mock.patch.object(DataFrameWriter, "__init__", recording_init):
        yield frames


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def crash_before_changing(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` changes to ``table``, fail the next, and assert that the block raises."""
    original_alter = Warehouse._alter
    change_counter = itertools.count()

    def failing_alter(warehouse: Warehouse, name: str, change: str) -> None:
        if name == table and next(change_counter) >= after:
            raise InjectedFailure(f"crash before {name}")
        original_alter(warehouse, name, change)

    with mock.patch.object(Warehouse, "_alter", failing_alter):
        with pytest.raises(Exception, match=f"crash before {table}"):
            yield


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
