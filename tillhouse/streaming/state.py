"""Stateful stream deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    reduces them before the shuffle. The current timestamp is fixed per micro-batch, so a row is new
    if its minimum and maximum batch timestamps are equal.
    There is no watermark, so duplicates are dropped no matter how late they arrive.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    distinct_rows = timestamped.groupBy(*stream.columns).agg(is_new.alias("is_new"))
    return distinct_rows.filter("is_new").drop("is_new")
