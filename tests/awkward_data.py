"""Generate a small, fully synthetic dataset of edge cases for the tests."""

import csv
import datetime as dt
import io
import math
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schema import FIELDS, TABLES

CODES = [f"P{n:02d}" for n in range(40)] + ["p01", "P01 ", "007", "7", ""]
CODES += ["é", "e\u0301", "🎁", "ｚ"]
CUSTOMERS = [-3, 0, 2**40, *range(1, 60)]
COUNTRY_VALUES = ["Aland"] * 5 + ["ALAND", "Borea", "", "🎁" * 50]
TEXTS = [
    "Mug",
    "",
    " ",
    "NA",
    "null",
    '12" a,b|c',
    "back\\",
    '\\"',
    "two\nlines",
    "a\r\nb",
    "#茶 ",
]
EDGE_CASE_VALUES = {
    "invoice_no": [None, "", "TOOLONG8", "🎁" * 7],
    "stock_code": [None, "x" * 51, "x" * 50],
    "description": [None],
    "quantity": [None, 0, -(2**31), 2**31, 2**31 - 1, 2**45],
    "invoice_date": [
        None,
        "soon",
        "",
        "2023-02-30 10:00:00",
        "2023-1-5 10:00:00",
        "2023-01-05",
        "2023-01-05 10:00:00 ",
        "13/1/2023 9:05",
        "2023-03-12 02:30:00",
    ],
    "unit_price": [
        None,
        0.0,
        -0.0,
        0.004,
        -2.675,
        99999999.994,
        99999999.995,
        math.nan,
        math.inf,
    ],
    "customer_id": [None],
    "country": [None, "y" * 51],
}

_RAW_TYPES = {"STRING": pa.string(), "BIGINT": pa.int64(), "DOUBLE": pa.float64()}
_COLUMN_TYPES = {name: _RAW_TYPES[field.raw_type] for name, field in FIELDS.items()}
_TIMESTAMP_TYPES = {"invoice_date": pa.timestamp("us")}
_STORED_TYPES = _TIMESTAMP_TYPES | {
    "quantity": pa.int32(),
    "unit_price": pa.decimal128(10, 2),
}


def write_edge_case_data(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)

    def write_parquet(
        name: str, records: list[dict], **type_overrides: pa.DataType
    ) -> None:
        columns = {
            column: pa.array(
                [record[column] for record in records],
                (_COLUMN_TYPES | type_overrides).get(column),
            )
            for column in records[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")

    write_parquet("raw_lines", _generate_raw_lines(rng))
    write_parquet("csv_lines", _generate_csv_lines(rng))
    for name, records in _generate_store_tables(rng).items():
        write_parquet(f"db_{name}", records, **_STORED_TYPES)
    for name, records in _generate_staged_tables(rng).items():
        write_parquet(f"staged_{name}", records, **_TIMESTAMP_TYPES)

    rec_choices = {
        "customer_id": [None, 999, *CUSTOMERS],
        "top_n": [None, -1, 0, 1, 2, 7, 25, 2**31 - 1],
    }
    write_parquet(
        "rec_requests", _generate_requests(rng, 60, rec_choices), top_n=pa.int32()
    )
    delete_choices = {
        "customer_id": [None] * 6 + [999, 58, 4, 5],
        "invoice_no": [None] * 6 + ["nope", "S1", "S2", "S155"],
        "stock_code": [None] * 6 + ["nope", "P00", "P01 ", ""],
    }
    write_parquet("delete_requests", _generate_requests(rng, 25, delete_choices))


def _line(rng: random.Random, edge_case_rate: float) -> dict:
    invoice = rng.randrange(100, 260)
    day = invoice % 27 + 1
    line = {
        "invoice_no": f"S{invoice}",
        "stock_code": rng.choice(CODES),
        "description": rng.choice(TEXTS),
        "quantity": rng.choice([1, 2, 5, -2]),
        "invoice_date": rng.choice(
            [f"2023-01-{day:02d} 09:05:00", f"1/{day}/2023 9:05"]
        ),
        "unit_price": rng.choice([2.5, 2.5, 9.995, 1.005, 0.0]),
        "customer_id": 1 if invoice % 3 == 0 else invoice % 70,
        "country": rng.choice(COUNTRY_VALUES),
    }
    overrides = {
        name: rng.choice(EDGE_CASE_VALUES[name])
        for name in line
        if rng.random() < edge_case_rate
    }
    return line | overrides


def _generate_raw_lines(rng: random.Random) -> list[dict]:
    lines = [_line(rng, 0.07) for _ in range(700)]
    lines += rng.choices(lines, k=80)
    export_days = [
        dt.date(2022, 12, 31),
        dt.date(2023, 1, 10),
        dt.date(2023, 1, 31),
        dt.date(2023, 4, 1),
    ]
    src_orders = rng.sample(range(-50, 10_000), len(lines))
    return [
        {"src_order": src_order, "export_day": rng.choice(export_days), **line}
        for src_order, line in zip(src_orders, lines)
    ]


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    def to_csv_line(values) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return " ".join(buffer.getvalue().splitlines())

    files = {}
    for name, n_lines, edge_case_rate in [
        ("b 1+1%.csv", 60, 0.1),
        ("a.csv", 40, 0),
        ("c.csv", 0, 0),
    ]:
        columns = rng.sample(list(FIELDS), len(FIELDS))
        lines = [_line(rng, edge_case_rate) for _ in range(n_lines)]
        files[name] = [
            to_csv_line(["Till", *(FIELDS[column].header for column in columns)])
        ]
        files[name] += [
            to_csv_line([4, *(line[column] for column in columns)]) for line in lines
        ]
    files["b 1+1%.csv"][5:5] = [
        "",
        '4,"open',
        '4,"a"b',
        "4,short",
        "1," * 9,
        '"NA",' * 8 + "7.0",
    ]
    ordered_lines = [(name, line) for name, lines in files.items() for line in lines]
    return [
        {"src_order": src_order, "file_name": name, "line_text": line}
        for src_order, (name, line) in enumerate(ordered_lines)
    ]


def _generate_store_tables(rng: random.Random) -> dict[str, list[dict]]:
    """Generate store tables with orphaned rows at every level.

    The data also includes a high-volume customer, recurring product bundles and an item that is
    never bought with another.
    """
    customer_ids = [1 if n % 3 == 0 else rng.choice(CUSTOMERS[:45]) for n in range(130)]
    customer_ids += [*range(44, 60), 70, 71, 72, 73]
    baskets = [rng.sample(CODES[:-1], rng.randrange(6)) for _ in range(130)]
    baskets += [CODES[:6] + rng.sample(CODES[6:9], rng.randrange(2)) for _ in range(16)]
    baskets += [["alone"], ["twin1", "twin2"], [], CODES[-3:]] + [CODES[2:5]] * 8
    start = dt.datetime(2022, 3, 13, 2, 30, 0, 123456)
    quantities = [0, 2, 5, 2**31 - 1]
    return {
        "customer": [
            {"customer_id": c, "country": rng.choice(COUNTRY_VALUES)}
            for c in CUSTOMERS[:-3]
        ],
        "invoice": [
            {
                "invoice_no": f"S{n}",
                "customer_id": c,
                "invoice_date": start + dt.timedelta(n % 50),
            }
            for n, c in enumerate(customer_ids)
        ],
        "product": [
            {
                "stock_code": code,
                "unit_price": Decimal(
                    rng.choice(["2.50", "0.00", "-1.10", "99999999.99"])
                ),
                "description": TEXTS[n % len(TEXTS)],
            }
            for n, code in enumerate([*CODES[1:], "unsold"])
        ],
        "invoice_details": [
            {
                "invoice_no": f"S{n}",
                "stock_code": code,
                "quantity": rng.choice(quantities),
            }
            for n, basket in enumerate(baskets)
            for code in basket
        ],
    }


def _generate_staged_tables(rng: random.Random) -> dict[str, list[dict]]:
    staged = {}
    for table in TABLES:
        staged[table.name] = []
        for row_id in range(90):
            line = _line(rng, 0.12)
            line["invoice_date"] = rng.choice([dt.datetime(2023, 1, 2), None])
            load_metadata = {
                "row_id": row_id,
                "load_day": dt.date(2023, 1, rng.choice([1, 2])),
            }
            staged[table.name].append(
                load_metadata | {column: line[column] for column in table.columns}
            )
    return staged


def _generate_requests(
    rng: random.Random, count: int, choices: dict[str, list]
) -> list[dict]:
    requests = [
        {"request_id": n, "requested_at": dt.datetime(2023, 1, 1 + n % 28)}
        | {name: rng.choice(values) for name, values in choices.items()}
        for n in range(count)
    ]
    return requests + rng.choices(requests, k=10)
