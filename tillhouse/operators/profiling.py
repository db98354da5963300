"""Profile the data quality of raw lines and the data lost in cleaning and normalisation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.parsing import magnitude, to_cents
from tillhouse.functions.rules import is_corrupt
from tillhouse.functions.totals import MONEY, total, sum_if
from tillhouse.operators.cleaning import (
    drop_copies,
    drop_corrupt,
    group_duplicates,
    is_unparseable,
)
from tillhouse.operators.grouping import first_per_key, union_all
from tillhouse.operators.normalise import stack_tables
from tillhouse.schema import DATA_COLUMNS, KEY_COLUMNS, ORDER, TABLES, Table


def null_profile(lines: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Count missing values per data column, including NaN prices but not unparseable numbers.

    ``weight_col`` names a column holding the number of lines each row represents.
    """
    n_lines = F.col(weight_col) if weight_col else F.lit(1)
    missing = {
        name: F.col(name).isNull() & ~is_unparseable(lines, name)
        for name in DATA_COLUMNS
    }
    missing["unit_price"] |= F.isnan("unit_price")
    counts = lines.agg(
        total(n_lines).alias("total_rows"),
        *[
            sum_if(is_missing, n_lines).alias(name)
            for name, is_missing in missing.items()
        ],
    )
    profile = counts.unpivot(
        "total_rows", list(DATA_COLUMNS), "column_name", "null_rows"
    )
    return profile.select("column_name", "null_rows", "total_rows")


def compute_cleaning_counts(duplicate_groups: DataFrame) -> DataFrame:
    """Summarise ``group_duplicates`` output as one row of dropped and remaining counts per step."""
    copies = F.col("copies")
    return duplicate_groups.agg(
        total(copies).alias("raw_rows"),
        sum_if(is_corrupt(), copies).alias("corrupt_rows"),
        sum_if(~is_corrupt(), copies).alias("rows_after_corrupt"),
        sum_if(~is_corrupt(), copies - 1).alias("duplicate_rows"),
        F.count_if(~is_corrupt()).alias("clean_rows"),
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Report each duplicated line's retained copy, number of extra copies and export day range."""
    duplicate_groups = group_duplicates(
        drop_corrupt(lines),
        F.min("export_day").alias("first_export_day"),
        F.max("export_day").alias("last_export_day"),
    )
    return duplicate_groups.filter(F.col("copies") > 1).select(
        F.col(ORDER).alias("kept_src_order"),
        (F.col("copies") - 1).alias("surplus_copies"),
        "first_export_day",
        "last_export_day",
    )


def attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Find keys with conflicting values and count the lines that differ from the first value."""
    valid_lines = drop_corrupt(lines)

    def find_conflicts(table: Table, column: str) -> DataFrame:
        per_value = (
            valid_lines.dropna(subset=table.key)
            .groupBy(*table.key, column)
            .agg(F.count("*").alias("lines"), F.min(ORDER).alias(ORDER))
        )
        per_key = per_value.groupBy(*table.key).agg(
            F.count("*").alias("n_values"),
            F.sum("lines").alias("n_lines"),
            (F.sum("lines") - F.min_by("lines", ORDER)).alias("overruled_lines"),
        )
        return per_key.filter(F.col("n_values") > 1).withColumn(
            "column_name", F.lit(column)
        )

    return stack_tables(
        {
            table: union_all(find_conflicts(table, column) for column in table.values)
            for table in TABLES
        },
        [*KEY_COLUMNS, "column_name", "n_values", "n_lines", "overruled_lines"],
    )


def normalisation_loss(lines: DataFrame) -> DataFrame:
    """Compare each product's units and value before and after normalisation.

    The normalised tables keep one quantity per invoice and product, and one price per product.
    """
    clean_lines = (
        drop_copies(drop_corrupt(lines))
        .select(
            ORDER,
            "invoice_no",
            "stock_code",
            magnitude(F.col("quantity")).try_cast("INT").alias("quantity"),
            to_cents(F.col("unit_price")).alias("unit_price"),
        )
        .dropna()
    )
    per_invoice = clean_lines.groupBy("stock_code", "invoice_no").agg(
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("value"),
        F.min_by("quantity", ORDER).alias("first_quantity"),
        F.min_by("unit_price", ORDER).alias("first_price"),
        F.min(ORDER).alias(ORDER),
    )
    stored_units = F.sum("first_quantity")
    return per_invoice.groupBy("stock_code").agg(
        F.sum("units").alias("line_units"),
        stored_units.alias("stored_units"),
        F.sum("value").cast(MONEY).alias("line_value"),
        (stored_units * F.min_by("first_price", ORDER))
        .cast(MONEY)
        .alias("stored_value"),
    )


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from each product's first priced line of each day.

    The windows process one row per product and day, regardless of how many lines a product has.
    """
    priced_lines = lines.withColumn("unit_price", to_cents(F.col("unit_price"))).filter(
        F.col("stock_code").isNotNull() & (F.col("unit_price") > 0)
    )
    daily_prices = first_per_key(
        priced_lines, ["stock_code", "export_day"], ["unit_price"], ORDER
    )
    window = Window.partitionBy("stock_code").orderBy("export_day")
    is_unchanged = F.col("unit_price").eqNullSafe(F.lag("unit_price").over(window))
    price_changes = daily_prices.withColumn("unchanged", is_unchanged).filter(
        ~F.col("unchanged")
    )
    return price_changes.select(
        "stock_code",
        F.row_number().over(window).alias("version"),
        "unit_price",
        F.col("export_day").alias("valid_from"),
        F.lead("export_day").over(window).alias("valid_to"),
    )


def returned_purchases(lines: DataFrame) -> DataFrame:
    """Find customer-product pairs whose returned quantity equals or exceeds the quantity bought."""
    quantity = F.col("quantity").cast("DECIMAL(20,0)")
    totals = (
        drop_copies(
            drop_corrupt(lines).dropna(subset=["customer_id", "stock_code", "quantity"])
        )
        .groupBy("customer_id", "stock_code")
        .agg(
            sum_if(quantity > 0, quantity).alias("bought"),
            sum_if(quantity < 0, -quantity).alias("returned"),
        )
    )
    return totals.filter(
        (F.col("returned") > 0) & (F.col("returned") >= F.col("bought"))
    ).select(
        "customer_id",
        "stock_code",
        F.col("bought").try_cast("BIGINT").alias("bought_units"),
        F.col("returned").try_cast("BIGINT").alias("returned_units"),
    )
