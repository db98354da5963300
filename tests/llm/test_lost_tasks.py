"""Test that queries that write files or assign row numbers are idempotent under task retries."""

import os
from collections import Counter

import pytest
from pyspark import TaskContext

from tillhouse.llm import queries


@pytest.mark.parametrize(
    "query",
    [
        queries.token_files,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.embedding_classes,
        queries.simhash_classes,
    ],
)
def test_result_is_unchanged_after_task_retry(
    spark, data_root, tmp_path, monkeypatch, query
):
    sf_dir = str(data_root / "sf0.001")
    crash_marker = tmp_path / "died"
    baseline_df = query(spark, sf_dir)
    expected = Counter(baseline_df.collect())
    original_map_in_arrow = type(baseline_df).mapInArrow

    def map_in_arrow_with_crash(df, func, schema):
        def process_then_crash(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                crash_marker.touch()
                os._exit(1)

        return original_map_in_arrow(df, process_then_crash, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", map_in_arrow_with_crash)
    assert Counter(query(spark, sf_dir).collect()) == expected
    assert crash_marker.exists()
