"""Sales reports. Reports over the stored tables count returns as stored, as positive quantities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import magnitude, parse_timestamp, to_cents
from tillhouse.functions.totals import MONEY
from tillhouse.operators.grouping import top_per_key
from tillhouse.operators.purchases import (
    CUSTOMER_ITEM_KEY,
    get_purchases,
    get_stored_ownership,
    with_descriptions,
)
from tillhouse.schema import CUSTOMER, DETAILS, INVOICE, PRODUCT, Tables

DAY_KEY = ("invoice_day", "country")


def compute_daily_totals(lines: DataFrame) -> DataFrame:
    """Aggregate raw lines with a valid date, quantity and price by invoice day and country."""
    quantity = F.col("quantity")
    units = magnitude(quantity).try_cast("INT")
    sales = lines.select(
        parse_timestamp(F.col("invoice_date")).cast("DATE").alias("invoice_day"),
        "country",
        F.lit(1).alias("n_lines"),
        units.alias("units"),
        F.when(quantity < 0, units).otherwise(0).alias("returned_units"),
        (quantity * to_cents(F.col("unit_price"))).alias("net_value"),
    )
    return merge_daily_totals(
        sales.dropna(subset=["invoice_day", "units", "net_value"])
    )


def merge_daily_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge the ``compute_daily_totals`` results of several batches of lines."""
    counts = [
        F.sum(name).alias(name) for name in ("n_lines", "units", "returned_units")
    ]
    return partial_totals.groupBy(*DAY_KEY).agg(
        *counts, F.sum("net_value").cast(MONEY).alias("net_value")
    )


def revenue_by_country_month(tables: Tables) -> DataFrame:
    """Roll up revenue by country and month. ``level`` is ``month``, ``country`` or ``all``.

    Lines are pre-aggregated by invoice and then by customer and month, so the distinct count
    processes only one row per month even for a high-volume customer.
    """
    invoice_totals = (
        tables[DETAILS]
        .join(tables[PRODUCT].select("stock_code", "unit_price"), "stock_code")
        .groupBy("invoice_no")
        .agg(
            F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
            F.sum("quantity").alias("units"),
        )
    )
    sums = [
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("units").alias("units"),
    ]
    month = F.trunc(F.col("invoice_date").cast("DATE"), "month").alias("invoice_month")
    customer_month_totals = (
        invoice_totals.join(tables[INVOICE], "invoice_no")
        .groupBy("customer_id", month)
        .agg(*sums, F.count("*").alias("n_invoices"))
    )
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("invoice_month") == 1, "country")
        .otherwise("month")
    )
    # Add a row of zeros with a null country so the grand total exists even without any sales.
    zeros = dict.fromkeys(["revenue", "units", "n_invoices"], F.lit(0))
    zero_row = customer_month_totals.sparkSession.range(1).withColumns(zeros).drop("id")
    report = (
        customer_month_totals.join(tables[CUSTOMER], "customer_id")
        .unionByName(zero_row, allowMissingColumns=True)
        .rollup("country", "invoice_month")
        .agg(
            *sums,
            F.sum("n_invoices").alias("n_invoices"),
            F.count_distinct("customer_id").alias("n_customers"),
            level.alias("level"),
        )
        .filter(F.col("country").isNotNull() | (F.col("level") == "all"))
    )
    return report.select("level", *report.columns[:-1])


def best_sellers_by_country(tables: Tables, top_n: int) -> DataFrame:
    """Return the ``top_n`` items in each country, ranked by number of distinct buyers."""
    owner_counts = (
        get_stored_ownership(tables[INVOICE], tables[DETAILS])
        .join(tables[CUSTOMER], "customer_id")
        .groupBy("country", "stock_code")
        .agg(F.count("*").alias("n_owners"))
    )
    top_items = top_per_key(
        owner_counts, ["country"], [F.desc("n_owners"), "stock_code"], top_n
    )
    enriched = with_descriptions(top_items, tables[PRODUCT])
    return enriched.select("country", "rank", "stock_code", "description", "n_owners")


def summarise_customers(tables: Tables) -> DataFrame:
    """Compute purchase recency, frequency, item counts and spend for each stored customer."""
    invoice_stats = (
        tables[INVOICE]
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_invoices"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
        )
    )
    purchase_stats = (
        get_purchases(tables[INVOICE], tables[DETAILS])
        .groupBy(*CUSTOMER_ITEM_KEY)
        .agg(F.sum("quantity").alias("units"))
        .join(tables[PRODUCT].select("stock_code", "unit_price"), "stock_code", "left")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_items"),
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("unit_price")).cast(MONEY).alias("spend"),
        )
    )
    return (
        tables[CUSTOMER]
        .select("customer_id")
        .join(invoice_stats, "customer_id", "left")
        .join(purchase_stats, "customer_id", "left")
        .fillna(0)
    )
