"""Tests for caching across tasks in a reused Python worker."""

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import documents
from tillhouse.llm.corpus import to_utf8_bytes
from tillhouse.llm.tasks import get_cached_in_worker, make_text_udf


def test_worker_cache_keeps_only_latest_entry():
    first = get_cached_in_worker(list, "one")
    assert get_cached_in_worker(list, "one") is first
    assert get_cached_in_worker(list, "two") == list("two")
    assert get_cached_in_worker(list, "one") is not first


def test_text_udf_starts_with_empty_worker_cache(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})

    def count_uses(texts):
        (uses := get_cached_in_worker(list, "")).append(None)
        return pa.array([len(uses)] * texts.size)

    docs_df = documents(spark, [(1, "a"), (2, "b"), (3, "c")]).coalesce(1)
    uses_df = docs_df.select(
        make_text_udf(spark, count_uses, "BIGINT")(to_utf8_bytes()).alias("uses")
    )
    assert uses_df.agg(F.max("uses")).first()[0] == 1
