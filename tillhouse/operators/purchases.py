"""Customer-item interactions derived from purchases.

``ownership`` holds distinct ``(customer_id, stock_code)`` pairs. It is the sparse customer-item
matrix used as input by every recommender, and it ignores quantities, returns and repeat purchases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.rules import is_corrupt
from tillhouse.operators.grouping import with_match_flag

CUSTOMER_ITEM_KEY = ("customer_id", "stock_code")


def get_purchases(invoice: DataFrame, details: DataFrame) -> DataFrame:
    """Join each stored invoice line to its invoice to add the customer and date."""
    return details.join(invoice, "invoice_no")


def with_purchase_flag(df: DataFrame) -> DataFrame:
    """Add ``purchased``, the value of a non-zero cell in the customer-item matrix."""
    return df.withColumn("purchased", F.lit(1))


def interactions(invoice: DataFrame, details: DataFrame) -> DataFrame:
    """Return ``(customer_id, stock_code, quantity, purchased)`` for each stored invoice line."""
    return with_purchase_flag(
        get_purchases(invoice, details).select(*CUSTOMER_ITEM_KEY, "quantity")
    )


def get_stored_ownership(invoice: DataFrame, details: DataFrame) -> DataFrame:
    """Return the distinct customer-item pairs from stored invoices."""
    return get_purchases(invoice, details).select(*CUSTOMER_ITEM_KEY).distinct()


def buyers(invoice: DataFrame, details: DataFrame) -> DataFrame:
    """Return each distinct ``customer_id`` that has at least one non-empty invoice."""
    non_empty_invoices = invoice.join(
        details.select("invoice_no").distinct(), "invoice_no", "left_semi"
    )
    return non_empty_invoices.select("customer_id").distinct()


def select_non_null_pairs(df: DataFrame) -> DataFrame:
    """Select the customer-item pairs in which neither key is null.

    The filter matches the one Spark adds for a join on these keys, so joins of any type read the
    same plan and reuse its shuffle.
    """
    return df.select(*CUSTOMER_ITEM_KEY).filter(
        F.isnotnull("customer_id") & F.isnotnull("stock_code")
    )


def get_line_purchases(lines: DataFrame) -> DataFrame:
    """Return the non-null customer-item pairs from raw lines, excluding corrupt lines."""
    return select_non_null_pairs(lines.filter(~is_corrupt()))


def get_line_ownership(lines: DataFrame) -> DataFrame:
    """Return the distinct customer-item pairs from raw lines."""
    return get_line_purchases(lines).distinct()


def count_owners_per_item(ownership: DataFrame) -> DataFrame:
    """Return ``(stock_code, n_owners)`` for each item."""
    return ownership.groupBy("stock_code").agg(F.count("*").alias("n_owners"))


def count_items_per_customer(ownership: DataFrame) -> DataFrame:
    """Return ``(customer_id, n_items)`` for each customer."""
    return ownership.groupBy("customer_id").agg(F.count("*").alias("n_items"))


def build_wide_matrix(ownership: DataFrame, n_columns: int) -> DataFrame:
    """Pivot to a zero-filled matrix with a column ``item_<n>`` for the n-th most owned item."""
    top_items = (
        count_owners_per_item(ownership)
        .orderBy(F.desc("n_owners"), "stock_code")
        .take(n_columns)
    )
    codes = [row.stock_code for row in top_items] + [None] * (
        n_columns - len(top_items)
    )
    item_columns = [
        F.max(F.when(F.col("stock_code") == code, 1).otherwise(0)).alias(
            f"item_{position}"
        )
        for position, code in enumerate(codes, start=1)
    ]
    return ownership.groupBy("customer_id").agg(*item_columns)


def get_later_purchases(later_lines: DataFrame) -> DataFrame:
    """Return the distinct customer-item pairs from lines with a positive quantity."""
    return (
        later_lines.filter(F.col("quantity") > 0).select(*CUSTOMER_ITEM_KEY).distinct()
    )


def with_later_purchase(offers: DataFrame, later_lines: DataFrame) -> DataFrame:
    """Add ``bought_later``: whether the customer bought the offered item in ``later_lines``."""
    return with_match_flag(
        offers, get_later_purchases(later_lines), CUSTOMER_ITEM_KEY, "bought_later"
    )


def with_descriptions(df: DataFrame, product: DataFrame) -> DataFrame:
    """Add each ``stock_code``'s description, or null if the product is missing."""
    enriched = df.join(
        product.select("stock_code", "description"), "stock_code", "left"
    )
    return enriched.select(*df.columns, "description")
