from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import crash_before_changing, create_df, physical_plan, rows
from tillhouse.session import (
    materialize,
    materialize_all,
    new_scratch_path,
    scratch_scope,
)
from tillhouse.sources.warehouse import LoadIdConflictError, Warehouse


def notes(spark, *records):
    return create_df(spark, "id INT, note STRING", records)


def test_append_is_idempotent_per_load_id(spark, warehouse):
    for load_id in ("monday", "monday", "tuesday"):
        warehouse.append({"notes": notes(spark, (1, load_id))}, load_id)
    assert rows(warehouse.read("notes")) == [(1, "monday"), (1, "tuesday")]
    assert rows(warehouse.read_load("notes", "tuesday")) == [(1, "tuesday")]


def test_append_rejects_different_rows_for_existing_load_id(spark, warehouse):
    warehouse.append({"notes": notes(spark, (1, None))}, "monday")
    for records in ([(2, None)], [(1, "")], [(1, None)] * 2, []):
        with pytest.raises(LoadIdConflictError):
            warehouse.append(
                {"more": notes(spark), "notes": notes(spark, *records)}, "monday"
            )
    assert rows(warehouse.read("notes")) == [(1, None)] and not warehouse.has_load(
        "more", "monday"
    )


def test_failed_write_commits_no_tables(spark, warehouse):
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("INT").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.append(
            {"first": notes(spark, (1, "a")), "second": failing_df}, "load"
        )
    assert not any(warehouse.has_load(table, "load") for table in ("first", "second"))


def test_append_matches_columns_by_name_and_validates_schema(spark, warehouse):
    warehouse.append({"notes": notes(spark, (1, "a"))}, "1")
    warehouse.append({"notes": notes(spark, (2, "b")).select("note", "id")}, "2")
    assert rows(warehouse.read("notes")) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError, match="table notes holds"):
        warehouse.append({"notes": spark.range(1)}, "3")


def test_update_and_delete_rewrite_only_affected_loads(spark, warehouse):
    for number in (1, 2, 3):
        warehouse.append(
            {"notes": notes(spark, (number, "old"), (-number, "old"))}, str(number)
        )
    untouched_files = warehouse.read_load("notes", "1").inputFiles()
    warehouse.update("notes", notes(spark, (2, None), (9, "absent")), ["id"])
    warehouse.delete({"notes": notes(spark, (3, ""), (-3, "")).select("id")})
    assert dict(rows(warehouse.read("notes"))) == {
        -2: "old",
        -1: "old",
        1: "old",
        2: None,
    }
    assert warehouse.read_load("notes", "1").inputFiles() == untouched_files
    superseded_df = spark.read.parquet(*warehouse.superseded_files("notes"))
    assert sorted(row.id for row in superseded_df.collect()) == [-3, -2, 2, 3]

    with pytest.raises(LoadIdConflictError):
        warehouse.append({"notes": notes(spark, (3, "old"), (-3, "old"))}, "3")
    assert warehouse.read_load("notes", "3").isEmpty()


def test_reader_keeps_snapshot_after_replace(spark, warehouse):
    snapshot_df = warehouse.replace("notes", notes(spark, (1, "a")))
    warehouse.replace("notes", snapshot_df.withColumn("note", F.upper("note")))
    assert rows(snapshot_df) == [(1, "a")]
    assert rows(spark.sql(f"SELECT * FROM {warehouse.name}.notes")) == [(1, "A")]


def test_snapshot_excludes_later_loads_without_listing_load_ids_in_plan(
    spark, warehouse
):
    warehouse.append({"notes": notes(spark, (1, "a"))}, "monday")
    snapshot_df = warehouse.read("notes")
    warehouse.append({"notes": notes(spark, (2, "b"))}, "friday")
    assert rows(snapshot_df) == [(1, "a")] and "monday" not in physical_plan(
        snapshot_df
    )


def test_load_can_be_retried_after_crash_between_numbering_and_commit(spark, warehouse):
    with crash_before_changing("notes", after=1):
        warehouse.append({"notes": notes(spark, (1, "a"))}, "monday")
    assert warehouse.read("notes").isEmpty()
    warehouse.append({"notes": notes(spark, (1, "a"))}, "monday")
    assert rows(warehouse.read("notes")) == [(1, "a")]


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    location = tmp_path / "the shop's data"
    warehouse = Warehouse(spark, "odd_location", str(location))
    warehouse.append({"grown": notes(spark, (1, "a"), (2, "b"))}, "load")
    warehouse.delete({"grown": notes(spark, (2, "b"))})
    assert rows(warehouse.replace("whole", warehouse.read("grown"))) == [(1, "a")]
    assert list(tmp_path.iterdir()) == [location]


def test_rejects_sql_injection_in_namespace_and_load_id(spark, warehouse):
    with pytest.raises(ValueError):
        Warehouse(spark, "a` LOCATION 'b")
    with pytest.raises(ValueError):
        warehouse.append({"notes": notes(spark)}, "x') --")


def test_scratch_scope_cleans_up_only_its_own_intermediate_tables(spark, warehouse):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(notes(spark, (1, "a")), "earlier")
    with scratch_scope():
        (scoped_df,) = materialize_all({"copy": outer_df}, "inside").values()
        stored_df = warehouse.replace("notes", scoped_df)
    assert [exists(df) for df in (outer_df, scoped_df, stored_df)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "rows").startswith("hdfs:///shared/tillhouse-")

    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "rows")
