"""Schema definitions for invoice lines and the four normalized tables that store them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

ORDER = "src_order"
"""The ordering column for raw lines. "First" always means the row with the smallest value."""

UNPARSEABLE_COLUMN = "unreadable"
"""The struct column in CSV records that holds the raw text of numbers that failed to parse."""


@dataclass(frozen=True)
class Field:
    """A data column's CSV header, raw type, stored type and maximum stored length."""

    header: str
    raw_type: str
    stored_type: str
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return self.stored_type == "STRING"

    @property
    def declared_type(self) -> str:
        """The type as written in ``CREATE TABLE``."""
        return f"VARCHAR({self.max_length})" if self.max_length else self.stored_type


FIELDS = {
    "invoice_no": Field("InvoiceNo", "STRING", "STRING", 7),
    "stock_code": Field("StockCode", "STRING", "STRING", 50),
    "description": Field("Description", "STRING", "STRING"),
    "quantity": Field("Quantity", "BIGINT", "INT"),
    "invoice_date": Field("InvoiceDate", "STRING", "TIMESTAMP_NTZ"),
    "unit_price": Field("UnitPrice", "DOUBLE", "DECIMAL(10,2)"),
    "customer_id": Field("CustomerID", "BIGINT", "BIGINT"),
    "country": Field("Country", "STRING", "STRING", 50),
}
DATA_COLUMNS = tuple(FIELDS)
RAW_DATA_SCHEMA = ", ".join(
    f"{name} {field.raw_type}" for name, field in FIELDS.items()
)
TEXT_COLUMNS = tuple(name for name, field in FIELDS.items() if field.is_text)
KEY_COLUMNS = ("customer_id", "invoice_no", "stock_code")
VALUE_COLUMNS = ("country", "invoice_date", "unit_price", "description", "quantity")


@dataclass(frozen=True)
class Table:
    """A stored table. Its foreign key columns have the same names as its parents' primary keys."""

    name: str
    key: tuple[str, ...]
    values: tuple[str, ...]
    parents: tuple["Table", ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key + self.values


CUSTOMER = Table("customer", ("customer_id",), ("country",))
INVOICE = Table(
    "invoice", ("invoice_no",), ("customer_id", "invoice_date"), (CUSTOMER,)
)
PRODUCT = Table("product", ("stock_code",), ("unit_price", "description"))
DETAILS = Table(
    "invoice_details", ("invoice_no", "stock_code"), ("quantity",), (INVOICE, PRODUCT)
)

TABLES = (CUSTOMER, INVOICE, PRODUCT, DETAILS)
"""All tables in dependency order, parents first."""

Tables = dict[Table, DataFrame]
"""One DataFrame per table: either the contents of a store or a batch to load into it."""
