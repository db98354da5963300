import math
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions import parsing
from tillhouse.functions.scores import exact_sum


def converted(spark, function, data_type, cases):
    df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    return dict(
        zip(cases, (row[0] for row in df.select(function(F.col("value"))).collect()))
    )


def test_parse_timestamp_accepts_only_supported_formats(spark):
    cases = {
        "2021-01-02 08:26:09": datetime(2021, 1, 2, 8, 26, 9),
        "1/2/2021 8:26": datetime(2021, 1, 2, 8, 26),
        "02/29/2024 23:59": datetime(2024, 2, 29, 23, 59),
        "3/12/2023 2:30": datetime(2023, 3, 12, 2, 30),
        "2/29/2023 1:00": None,
        "31/12/2023 9:05": None,
        "2023-06-01 24:00:00": None,
        "2023-06-01 10:00:60": None,
        "2023-06-01T10:00:00": None,
        "2023-06-01 10:00:00\n": None,
        "0000-01-01 00:00:00": None,
        "2023-06-01": None,
        "": None,
        None: None,
    }
    assert converted(spark, parsing.parse_timestamp, "STRING", cases) == cases


def test_parse_whole_number(spark):
    cases = {"7": 7, "7.0": 7, "-007.00": -7, "+3": 3, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "1.5", "two", "1e3", " 7", "", None])
    assert converted(spark, parsing.parse_whole_number, "STRING", cases) == cases


def test_parse_decimal_number(spark):
    cases = {"2.55": 2.55, "-.5": -0.5, "3": 3.0, "1e-3": 0.001}
    cases |= dict.fromkeys(["3,75", "inf", "nan", "1e999", "1d", "0x10", None])
    assert converted(spark, parsing.parse_decimal_number, "STRING", cases) == cases


def test_to_cents_rounds_half_away_from_zero(spark):
    cases = {9.995: Decimal("10.00"), -1.005: Decimal("-1.01"), 0.004: Decimal("0.00")}
    cases |= {99999999.994: Decimal("99999999.99"), 99999999.995: None, math.inf: None}
    assert converted(spark, parsing.to_cents, "DOUBLE", cases) == cases


def test_magnitude_does_not_overflow_on_min_bigint(spark):
    cases = {-5: 5, 0: 0, -(2**63): -(2**63), None: None}
    assert converted(spark, parsing.magnitude, "BIGINT", cases) == cases


def test_exact_sum_is_order_independent(spark):
    terms = [
        ("up", 0.1),
        ("up", 0.2),
        ("up", 0.3),
        ("down", 0.3),
        ("down", 0.2),
        ("down", 0.1),
    ]
    sums = (
        create_df(spark, "way STRING, x DOUBLE", terms)
        .groupBy("way")
        .agg(exact_sum(F.col("x")))
    )
    assert dict(sums.collect()) == {"up": 0.6, "down": 0.6}
