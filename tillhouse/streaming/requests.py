"""Streaming jobs for recommendation and deletion requests."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.deletion import delete_requested
from tillhouse.jobs.model import NeighborModel
from tillhouse.operators.requests import (
    to_array_responses,
    deduplicate_requests,
    offers_for_requests,
)
from tillhouse.sources.store import Store
from tillhouse.streaming.sinks import Run, for_each_batch
from tillhouse.streaming.state import deduplicate_stream

STREAMED_ANSWERS = "streamed_answers"


def answer_requests(
    requests: DataFrame, model: NeighborModel, run: Run
) -> StreamingQuery:
    """Append one response per ``request_id`` to ``streamed_answers``, even with late duplicates.

    Each micro-batch uses the latest saved model. A ``top_n`` greater than the model's depth still
    gets exact results, from longer neighbor lists that are computed once and reused.
    """

    def answer_batch(new_requests: DataFrame, load_id: str) -> None:
        unique_requests = deduplicate_requests(new_requests)
        offers = offers_for_requests(unique_requests, model.ownership(), model.lists_of)
        model.warehouse.complete(
            {STREAMED_ANSWERS: to_array_responses(offers)}, load_id
        )

    return for_each_batch(deduplicate_stream(requests), answer_batch, run)


def apply_deletions(requests: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Run ``delete_requested`` on each micro-batch, updating the store and the saved model."""
    return for_each_batch(
        requests, lambda batch, load_id: delete_requested(store, batch, load_id), run
    )
