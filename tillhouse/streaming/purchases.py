"""Streaming jobs that detect first purchases and update the model from raw invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.model import NeighborModel
from tillhouse.operators.grouping import find_new_rows, with_match_flag
from tillhouse.operators.purchases import (
    CUSTOMER_ITEM_KEY,
    select_non_null_pairs,
    get_line_purchases,
)
from tillhouse.session import materialize_all
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.sinks import Run, for_each_batch
from tillhouse.streaming.state import deduplicate_stream

FIRST_PURCHASES = "first_purchases"


def first_purchases(
    lines: DataFrame, ownership: DataFrame, warehouse: Warehouse, run: Run
) -> StreamingQuery:
    """Append each purchased customer-item pair not in ``ownership`` to ``first_purchases`` once.

    ``new_customer`` and ``new_item`` flag customers and items with no rows in ``ownership``.
    """
    known_keys = materialize_all(
        {key: ownership.select(key).distinct() for key in CUSTOMER_ITEM_KEY}, "known"
    )

    def append_batch(pairs: DataFrame, load_id: str) -> None:
        new_pairs = find_new_rows(pairs, ownership, CUSTOMER_ITEM_KEY)
        for key, flag in zip(CUSTOMER_ITEM_KEY, ("new_customer", "new_item")):
            new_pairs = with_match_flag(
                new_pairs, known_keys[key], [key], flag
            ).withColumn(flag, ~F.col(flag))
        new_pairs = new_pairs.select(*CUSTOMER_ITEM_KEY, "new_customer", "new_item")
        warehouse.complete({FIRST_PURCHASES: new_pairs}, load_id)

    return for_each_batch(
        deduplicate_stream(get_line_purchases(lines)), append_batch, run
    )


def item_neighbors(lines: DataFrame, model: NeighborModel, run: Run) -> StreamingQuery:
    """Add each micro-batch's purchases to the saved model, building it first if it does not exist.

    The model tracks the pairs it has already counted, so the stream can be stateless.
    """

    def update_model(pairs: DataFrame, load_id: str) -> None:
        model.add_purchases(select_non_null_pairs(pairs).distinct())

    return for_each_batch(get_line_purchases(lines), update_model, run)
