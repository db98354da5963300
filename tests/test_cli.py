import uuid

import pytest

from tests.support import create_df, raw_lines, rows
from tests.test_csv import EXPORT, write
from tillhouse.cli import main
from tillhouse.sources.data_folder import DELETE_REQUESTS_SCHEMA
from tillhouse.streaming.folders import STREAM_JOBS


class CliRunner:
    """Runs CLI commands against an isolated store."""

    def __init__(self, spark, location):
        self.spark = spark
        self.name = f"shop_{uuid.uuid4().hex}"
        self.location = location

    def run(self, *args) -> int:
        return main(
            ["--store", self.name, "--location", *map(str, (self.location, *args))]
        )

    def rows(self, table, *columns):
        return rows(self.spark.table(f"{self.name}.{table}"), *columns)


@pytest.fixture
def shop(spark, tmp_path):
    write(tmp_path / "day.csv", *EXPORT)
    return CliRunner(spark, tmp_path / "shop")


def test_load_and_recommend_end_to_end(shop, tmp_path, capsys):
    assert shop.run("load", tmp_path / "day.csv") == 0
    assert shop.run("load", "--mode", "strict", tmp_path / "day.csv") == 1
    assert shop.run("recommend", "--customer-id", 2, "--top-n", 2) == 0
    first_row = capsys.readouterr().out.splitlines()[3]
    assert "recommended" in first_row and "Plate" in first_row
    assert shop.run("recommend", "--customer-id", 99) == 1


def test_delete_propagates_to_saved_model(spark, shop, tmp_path):
    delete_requests_df = create_df(
        spark, DELETE_REQUESTS_SCHEMA, [(1, None, 1, None, None)]
    )
    delete_requests_df.write.parquet(str(tmp_path / "erasure"))
    assert shop.run("load", "--mode", "merge", tmp_path / "day.csv") == 0
    assert shop.run("build-model") == 0
    assert shop.run("delete", tmp_path / "erasure") == 0
    assert shop.rows("item_neighbors", "stock_code", "neighbor_code") == [
        ("A", "C"),
        ("C", "A"),
    ]


def test_superseded_lists_files_containing_deleted_rows(spark, shop, tmp_path, capsys):
    delete_requests_df = create_df(
        spark, DELETE_REQUESTS_SCHEMA, [(1, None, 1, None, None)]
    )
    delete_requests_df.write.parquet(str(tmp_path / "erasure"))
    assert (
        shop.run("load", tmp_path / "day.csv")
        == shop.run("delete", tmp_path / "erasure")
        == 0
    )
    assert shop.run("superseded", "customer") == 0
    assert rows(
        spark.read.parquet(*capsys.readouterr().out.split()), "customer_id"
    ) == [(1,)]
    assert shop.run("superseded", "unknown") == 1


def test_load_supports_date_format_quote_and_null_marker_options(shop, tmp_path):
    # Synthetic lines. The second timestamp falls in a DST gap in the session time zone.
    bare_quote_line = '1,R,12" RULER,1,2021-01-04,1.5,7,Peru'
    literal_na_line = "2,S,NA,1,2021-03-14T02:30,2,7,Peru"
    write(tmp_path / "odd.csv", bare_quote_line, literal_na_line)
    assert shop.run("load", tmp_path / "odd.csv") == 0 and not shop.rows("product")

    date_args = ["--date-format", "yyyy-MM-dd", "--date-format", "yyyy-MM-dd'T'HH:mm"]
    assert (
        shop.run(
            "load",
            tmp_path / "odd.csv",
            "--lenient-quotes",
            "--null-marker=",
            *date_args,
        )
        == 0
    )
    assert sorted(shop.rows("product", "description")) == [('12" RULER',), ("NA",)]
    timestamps = [str(ts) for (ts,) in shop.rows("invoice", "invoice_date")]
    assert timestamps == ["2021-01-04 00:00:00", "2021-03-14 02:30:00"]


def test_stream_jobs_start_and_process_available_data(spark, shop, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    assert shop.run("setup") == shop.run("build-model") == 0
    for job in STREAM_JOBS:
        assert shop.run("stream", job, inbox, "--checkpoint", tmp_path / job) == 0

    raw_lines(spark, {}, {}).write.mode("append").parquet(str(inbox))
    assert (
        shop.run(
            "stream", "clean-lines", inbox, "--checkpoint", tmp_path / "clean-lines"
        )
        == 0
    )
    assert shop.rows("clean_lines", "description") == [("Mug",)]


def test_query_writes_full_result(spark, sample_dir, tmp_path):
    assert (
        main(["query", "null_profile", sample_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8
