from datetime import datetime

from pyspark.sql import functions as F

from tests.support import raw_lines, rows
from tillhouse.operators import cleaning, profiling


def test_line_is_corrupt_only_with_null_description_and_zero_price(spark):
    prices = [0.0, -0.0, None, 0.004]
    lines_df = raw_lines(
        spark,
        *[{"description": None, "unit_price": price} for price in prices],
        {"description": "", "unit_price": 0.0},
    )
    assert rows(cleaning.drop_corrupt(lines_df), "src_order") == [(3,), (4,), (5,)]


def test_deduplicates_before_converting_values(spark):
    lines_df = raw_lines(
        spark, {}, {}, {"quantity": -2}, {"invoice_date": "1/4/2021 9:00"}
    )
    cleaned = rows(cleaning.clean(lines_df), "src_order", "quantity", "invoice_date")
    assert cleaned == [(order, 2, datetime(2021, 1, 4, 9)) for order in (1, 3, 4)]


def test_deduplication_treats_nulls_as_equal(spark):
    null_fields = {"customer_id": None, "country": None}
    lines_df = raw_lines(
        spark, null_fields, null_fields, null_fields, null_fields | {"country": ""}
    )
    assert rows(
        profiling.compute_cleaning_counts(cleaning.group_duplicates(lines_df))
    ) == [(4, 0, 4, 2, 2)]


def test_reports_all_validation_errors_per_line(spark):
    invalid_line = {
        "invoice_no": "12345678",
        "quantity": -(2**63),
        "invoice_date": "soon",
    }
    invalid_line["unit_price"] = None
    validated_df = cleaning.with_line_validation_errors(
        raw_lines(spark, invalid_line, {"country": None})
    )
    assert rows(validated_df.select("src_order", F.inline("faults"))) == [
        (1, "invoice_date", "unreadable"),
        (1, "invoice_no", "too_long"),
        (1, "quantity", "out_of_range"),
        (1, "unit_price", "null"),
    ]
    assert rows(cleaning.conform_valid_lines(validated_df), "src_order", "country") == [
        (2, "")
    ]


def test_profile_counts_are_zero_for_empty_input(spark):
    empty_df = raw_lines(spark)
    assert rows(
        profiling.compute_cleaning_counts(cleaning.group_duplicates(empty_df))
    ) == [(0, 0, 0, 0, 0)]
    assert (
        rows(profiling.null_profile(empty_df), "null_rows", "total_rows")
        == [(0, 0)] * 8
    )
