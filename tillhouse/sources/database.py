"""JDBC access to the four tables in a relational database.

Spark tasks cannot share a transaction. They bulk-load unconstrained staging tables in parallel,
and a single database transaction then inserts the rows into the target tables, parents first.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.purchases import with_purchase_flag
from tillhouse.schema import FIELDS, INVOICE, KEY_COLUMNS, TABLES, Table, Tables
from tillhouse.session import run_in_parallel

JDBC_URL_CONF_KEY = "spark.tillhouse.jdbc.url"
"""The Spark config key from which commands and queries read the JDBC URL."""

_PURCHASES_SUBQUERY = """(
    SELECT invoice.customer_id, invoice.invoice_date, line.stock_code, line.quantity
    FROM invoice JOIN invoice_details line ON {same_invoice}) purchases"""


class Database:
    """An existing PostgreSQL or Apache Derby database whose JDBC driver is on Spark's classpath.

    ``properties``, such as ``user`` and ``password``, are passed to every connection.
    ``connections`` limits the number of parallel connections used to read or write each table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self._is_derby = url.startswith("jdbc:derby:")

    def setup(self) -> None:
        """Create any missing tables, with primary keys and cascading foreign keys."""
        with self.transaction() as stmt:
            for table in TABLES:
                if self._exists(stmt, table.name):
                    continue
                constraints = [f"PRIMARY KEY ({self._listed(table.key)})"] + [
                    f"FOREIGN KEY ({self._listed(parent.key)})"
                    f" REFERENCES {parent.name} ON DELETE CASCADE"
                    for parent in table.parents
                ]
                stmt.execute(self._create(table.name, table, constraints))
                if table is INVOICE:
                    stmt.execute(
                        "CREATE INDEX invoice_by_date ON invoice (invoice_date)"
                    )

    def load(self, batch: Tables) -> dict[str, int]:
        """Atomically append conformed rows to all four tables, rolling back if any row is rejected.

        Returns the number of rows inserted per table.
        """
        staging_names = {
            table: f"staging_{table.name}_{uuid.uuid4().hex[:12]}" for table in TABLES
        }
        with self.transaction() as stmt:
            for table, name in staging_names.items():
                stmt.execute(self._create(name, table))
        try:
            run_in_parallel(
                self.spark,
                lambda table: self._stage(batch, table, staging_names[table]),
                TABLES,
            )
            with self.transaction() as stmt:
                # DISTINCT removes duplicates written by task retries after executor loss.
                return {
                    table.name: stmt.executeLargeUpdate(
                        f"INSERT INTO {table.name} ({self._listed(table.columns)})"
                        f" SELECT DISTINCT {self._listed(table.columns)} FROM {name}"
                    )
                    for table, name in staging_names.items()
                }
        finally:
            with self.transaction() as stmt:
                for name in staging_names.values():
                    stmt.execute(f"DROP TABLE {name}")

    def interactions(self) -> DataFrame:
        """Read the recommender's input, pushing down the join and partitioning by invoice date."""
        join_condition = " AND ".join(
            f"invoice.{c} = line.{c}" for c in self._columns(INVOICE.key)
        )
        bounds_query = "(SELECT MIN(invoice_date) AS low, MAX(invoice_date) AS high FROM invoice) span"
        bounds_df = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.properties
        )
        min_date, max_date = bounds_df.selectExpr("string(low)", "string(high)").first()
        reader = self.spark.read.option("fetchsize", 10_000)
        if min_date is not None:
            reader = reader.options(
                lowerBound=min_date, upperBound=max_date, numPartitions=self.connections
            )
            reader = reader.option("partitionColumn", "invoice_date")
        purchases_query = _PURCHASES_SUBQUERY.format(same_invoice=join_condition)
        df = reader.jdbc(self.url, purchases_query, properties=self.properties)
        columns = ("customer_id", "stock_code", "quantity")
        return with_purchase_flag(
            df.select(*[F.col(c).alias(c, metadata={}) for c in columns])
        )

    def descriptions(self) -> DataFrame:
        """Read each product's ``stock_code`` and ``description``."""
        reader = self.spark.read.option("fetchsize", 10_000)
        df = reader.jdbc(self.url, "product", properties=self.properties)
        return df.select(
            *[F.col(c).alias(c, metadata={}) for c in ("stock_code", "description")]
        )

    @contextmanager
    def transaction(self) -> Iterator:
        """Yield a JDBC statement in a transaction; commit on success and roll back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _stage(self, batch: Tables, table: Table, staging_name: str) -> None:
        df = batch[table].select(*table.columns)
        length_columns = self._columns(table.columns)[len(table.columns) :]
        df = df.withColumns(
            {c: F.length(c.removesuffix("_length")) for c in length_columns}
        )
        writer = df.repartition(self.connections, *table.key).write.option(
            "batchsize", 10_000
        )
        writer.jdbc(self.url, staging_name, "append", self.properties)

    def _columns(self, names: Sequence[str]) -> list[str]:
        """Return ``names`` plus, on Derby, a length column for each string key.

        Derby ignores trailing spaces in comparisons, so the length must be part of the key.
        """
        string_keys = [
            name for name in names if name in KEY_COLUMNS and FIELDS[name].is_text
        ]
        return [*names, *(f"{key}_length" for key in string_keys if self._is_derby)]

    def _listed(self, names: Sequence[str]) -> str:
        return ", ".join(self._columns(names))

    def _type(self, name: str) -> str:
        if name not in FIELDS:
            return "INT"
        field = FIELDS[name]
        if field.is_text and self._is_derby:
            # Derby measures length in UTF-16 code units and cannot compare unbounded text types.
            return f"VARCHAR({2 * field.max_length if field.max_length else 32_672})"
        return {"STRING": "TEXT", "TIMESTAMP_NTZ": "TIMESTAMP"}.get(
            field.declared_type, field.declared_type
        )

    def _create(self, name: str, table: Table, constraints: Sequence[str] = ()) -> str:
        column_defs = [
            f"{c} {self._type(c)} NOT NULL" for c in self._columns(table.columns)
        ]
        return f"CREATE TABLE {name} ({', '.join([*column_defs, *constraints])})"

    @staticmethod
    def _exists(stmt, name: str) -> bool:
        connection = stmt.getConnection()
        metadata = connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        with closing(
            metadata.getTables(None, connection.getSchema(), stored_name, None)
        ) as result_set:
            return result_set.next()
