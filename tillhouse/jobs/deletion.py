"""Apply deletion requests to the store."""

import logging

from pyspark.sql import DataFrame

from tillhouse.jobs.model import NeighborModel
from tillhouse.operators.cascade import find_keys_to_delete
from tillhouse.operators.normalise import stack_tables, unstack
from tillhouse.schema import KEY_COLUMNS, TABLES
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import new_load_id

DELETION_REQUESTS = "deletion_requests"
DELETION_LOG_TABLE = "deletion_record"

log = logging.getLogger(__name__)


def delete_requested(
    store: Store, requests_df: DataFrame, load_id: str | None = None
) -> dict[str, int]:
    """Cascade-delete the requested rows and return the deleted row count per table.

    The keys are logged to ``deletion_record`` before any table is modified, and the delete reads
    from that log. Rerunning with the same ``load_id`` therefore completes a partially applied
    cascade. The purchases are also removed from the saved neighbor model, if one exists.
    """
    load_id = load_id or new_load_id()
    delete_keys_df = stack_tables(
        find_keys_to_delete(store.tables(), requests_df), KEY_COLUMNS
    )
    store.warehouse.append(
        {DELETION_REQUESTS: requests_df.select(*KEY_COLUMNS)}, load_id
    )
    store.warehouse.complete({DELETION_LOG_TABLE: delete_keys_df}, load_id)
    # Update the model first, because it needs the invoice lines that are about to be deleted.
    if (model := NeighborModel(store.warehouse)).exists():
        model.forget(store.tables(), requests_df)
    log_df = store.warehouse.read_load(DELETION_LOG_TABLE, load_id)
    store.delete(unstack(log_df))

    counts = dict(log_df.groupBy("table_name").count().collect())
    deleted_counts = {table.name: counts.get(table.name, 0) for table in TABLES}
    log.info("removed rows: %s", deleted_counts)
    return deleted_counts
