"""Run streaming jobs by name, using a folder as the file source."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.model import NeighborModel
from tillhouse.jobs.serving import materialize_ownership
from tillhouse.sources.data_folder import (
    DELETE_REQUESTS_SCHEMA,
    RAW_LINES_SCHEMA,
    REC_REQUESTS_SCHEMA,
)
from tillhouse.sources.store import Store
from tillhouse.streaming import exports, lines, purchases, requests
from tillhouse.streaming.sinks import Run, await_all

STREAM_JOBS = (
    "ingest-exports",
    "clean-lines",
    "load-store",
    "export-quality",
    "daily-sales",
    "first-purchases",
    "item-neighbors",
    "answer-requests",
    "apply-deletions",
)


def run_on_folder(job: str, store: Store, folder: str, run: Run) -> None:
    """Run one of ``STREAM_JOBS`` until it terminates. Exports are CSV; other inputs are Parquet."""
    store.setup()
    await_all(_start_job(job, store, folder, run))


def _start_job(
    job: str, store: Store, folder: str, run: Run
) -> StreamingQuery | list[StreamingQuery]:
    def read_stream(schema: str = RAW_LINES_SCHEMA) -> DataFrame:
        return store.spark.readStream.schema(schema).parquet(folder)

    warehouse = store.warehouse
    model = NeighborModel(store.warehouse)
    match job:
        case "ingest-exports":
            return exports.ingest_exports(folder, warehouse, run)
        case "clean-lines":
            return lines.clean_lines(read_stream(), warehouse, run)
        case "load-store":
            return lines.load_store(read_stream(), store, run)
        case "export-quality":
            return lines.export_quality(read_stream(), warehouse, run)
        case "daily-sales":
            return lines.daily_sales(read_stream(), warehouse, run)
        case "first-purchases":
            ownership = materialize_ownership(store.tables())
            return purchases.first_purchases(read_stream(), ownership, warehouse, run)
        case "item-neighbors":
            return purchases.item_neighbors(read_stream(), model, run)
        case "answer-requests":
            return requests.answer_requests(
                read_stream(REC_REQUESTS_SCHEMA), model, run
            )
        case "apply-deletions":
            return requests.apply_deletions(
                read_stream(DELETE_REQUESTS_SCHEMA), store, run
            )
    raise ValueError(f"there is no streaming job {job!r}")
