from datetime import datetime
from itertools import product

import pytest

from tests.support import raw_lines, rows
from tillhouse.jobs import csv_loads
from tillhouse.operators.cleaning import cast_to_store_types
from tillhouse.schema import DATA_COLUMNS, TEXT_COLUMNS
from tillhouse.sources.csv_exports import Dialect, read_flat_lines, write_flat_lines

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# All export lines in this module, including the malformed ones, are synthetic test data.
SALE = "100001,A,Mug,2,2021-01-04 09:00:00,2.50,1,France"
EXPORT = [
    SALE,
    SALE,
    "100001,A,Mug,-2,2021-01-04 09:00:00,2.50,1,France",
    "100001,B,Plate,1,2021-01-04 09:01:00,4.00,1,France",
    "100001,B,Plate,7,2021-01-04 09:01:00,4.00,1,France",
    "100002,X,,5,2021-01-05 10:00:00,0,2,Spain",
    "100003,A,Large mug,3,2021-01-06 11:00:00,3.00,2,Italy",
    "100003,C,Sample,1,2021-01-06 11:00:00,0,2,Italy",
    "C100004,D,Vase,-4,2021-01-07 12:00:00,9.995,1,Belgium",
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write(path, *lines, header=HEADER, end="\n"):
    path.write_bytes(end.join([header, *lines, ""]).encode())


def test_parses_fields_quotes_and_null_markers(warehouse, inbox):
    write(
        inbox / "day.csv",
        '7.0,x,"a, ""b"" \\",007',
        "",
        '"NA",x, N/A ,NULL',
        "guest",
        "  ",
        "1,x,y,z,surplus",
        '1,x,"open,z',
        '1,x,"a"b,z',
        header='\ufeffCustomerID,Till,"Description",StockCode',
        end="\r\n",
    )
    records_df = csv_loads.ingest_exports(warehouse, inbox)
    columns = (
        "record_no",
        "customer_id",
        "description",
        "stock_code",
        "status",
        "line_text",
    )
    assert rows(records_df, *columns) == [
        (1, 7, 'a, "b" \\', "007", "ok", None),
        (2, None, " N/A ", None, "ok", None),
        (3, None, None, None, "bad_number", "guest"),
        (4, None, None, None, "malformed", "1,x,y,z,surplus"),
        (5, None, None, None, "malformed", '1,x,"open,z'),
        (6, None, None, None, "malformed", '1,x,"a"b,z'),
    ]


def test_file_splits_preserve_record_order_and_per_file_headers(
    warehouse, inbox, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write(
        inbox / "a.csv",
        *(f"{n},0\n" for n in range(1, 901)),
        header="Quantity,CustomerID",
    )
    write(
        inbox / "b.csv",
        *(f"0,{n}" for n in range(1, 401)),
        header="CustomerID,Quantity",
    )
    records = csv_loads.ingest_exports(warehouse, inbox).collect()
    assert len(records) == 1300 and all(
        row.record_no == row.quantity for row in records
    )


def test_reads_all_columns_of_wide_multiline_file(warehouse, inbox):
    header = "".join(f"Extra{n}," for n in range(92)) + HEADER
    line = '"a\nb"' + "," * 92 + SALE
    write(inbox / "wide.csv", line, f"{line},surplus", header=header)
    records_df = csv_loads.ingest_exports(
        warehouse, inbox, dialect=Dialect(multi_line=True)
    )
    assert rows(records_df, "country", "status") == [
        ("France", "ok"),
        (None, "malformed"),
    ]


def test_hidden_file_is_skipped_and_logged(warehouse, inbox, caplog):
    for name in ("a.csv", "_b.csv"):
        write(inbox / name, SALE)
    assert rows(csv_loads.ingest_exports(warehouse, inbox), "file_name") == [("a.csv",)]
    assert "_b.csv is hidden" in caplog.text


def test_flat_export_round_trips_special_characters(spark, tmp_path):
    special_chars = '",\\\r\n #\t\0\ufeffa'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    lines_df = cast_to_store_types(
        raw_lines(spark, *[dict.fromkeys(TEXT_COLUMNS, text) for text in texts])
    )
    write_flat_lines(lines_df, tmp_path / "flat")
    assert rows(read_flat_lines(spark, tmp_path / "flat")) == rows(
        lines_df, *DATA_COLUMNS
    )


def test_rejected_file_produces_no_output(spark, inbox, tmp_path):
    write(inbox / "good.csv", SALE, SALE.replace("2.50", "ask"))
    write(inbox / "bad.csv", SALE.replace("100001", "12345678"), '"')
    write(inbox / "empty.csv")
    report_df = csv_loads.load_each_export_strictly(spark, inbox, str(tmp_path / "out"))
    assert rows(report_df, "file_name", "loaded", "product_rows", "reasons") == [
        ("bad.csv", False, 0, ["invoice_no too_long", "malformed line"]),
        ("empty.csv", True, 0, None),
        ("good.csv", True, 1, None),
    ]
    assert {path.name for path in tmp_path.glob("out/*/file_name=*")} == {
        "file_name=good.csv"
    }
