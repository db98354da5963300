"""Backfill historical exports into the store in resumable monthly batches."""

import datetime
import logging
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.totals import checksum
from tillhouse.jobs.etl import QUARANTINED_LINES
from tillhouse.operators.cleaning import (
    drop_corrupt,
    faulty_rows,
    conform_valid_lines,
    with_line_validation_errors,
)
from tillhouse.operators.grouping import first_per_key
from tillhouse.operators.normalise import union_with_table_name
from tillhouse.schema import DATA_COLUMNS, ORDER, TABLES, Table, Tables
from tillhouse.session import (
    run_in_parallel,
    materialize,
    scratch_scope,
    create_small_dataframe,
)
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import LOAD_ID

LOAD_LOG_TABLE = "load_record"
MONTH_COLUMN = "batch_month"

_LOAD_LOG_SCHEMA = f"{MONTH_COLUMN} DATE, table_name STRING, offered_rows BIGINT, inserted_rows BIGINT, rows_after BIGINT"

log = logging.getLogger(__name__)


def list_export_months(lines: DataFrame) -> list[datetime.date]:
    """Return the first day of each month that has an export, in ascending order."""
    months = lines.select(F.trunc("export_day", "month")).distinct().collect()
    return sorted(month for (month,) in months)


@scratch_scope()
def backfill(
    store: Store, lines: DataFrame, before: datetime.date | None = None
) -> DataFrame:
    """Insert new keys month by month, optionally only for months earlier than ``before``.

    Returns the ``load_record`` table, where each month is logged once all its tables are written.
    A restart skips logged months and writes only the missing tables of a partially loaded month.
    If a logged month's input has changed, it is loaded as an additional batch that quarantines
    only new invalid lines.
    """
    store.setup()
    store.warehouse.declare(LOAD_LOG_TABLE, _LOAD_LOG_SCHEMA)
    checksums_df = lines.groupBy(F.trunc("export_day", "month")).agg(
        checksum([ORDER, *DATA_COLUMNS])
    )
    load_ids = {
        month: f"backfill-{month}-{digest}" for month, digest in checksums_df.collect()
    }
    pending = {
        month: load_id
        for month, load_id in sorted(load_ids.items())
        if (before is None or month < before)
        and not store.warehouse.has_load(LOAD_LOG_TABLE, load_id)
    }
    if pending:
        _load_months(store, lines, pending)
    return store.warehouse.read(LOAD_LOG_TABLE)


def _load_months(
    store: Store, lines: DataFrame, load_ids: dict[datetime.date, str]
) -> None:
    """Load the pending months in order.

    Each new key is assigned to its earliest month, so existing keys are looked up only once.
    """
    months = list(load_ids)
    pending_ids = list(load_ids.values())
    monthly_df = lines.filter(F.col("export_day") >= months[0]).select(
        F.trunc("export_day", "month").alias(MONTH_COLUMN), ORDER, *DATA_COLUMNS
    )
    validated_df = with_line_validation_errors(
        drop_corrupt(monthly_df.filter(F.col(MONTH_COLUMN).isin(months)))
    )
    validated_df = materialize(validated_df, "judged-lines", partition_by=MONTH_COLUMN)
    valid_df = conform_valid_lines(validated_df)
    stored = store.tables(without_loads=pending_ids)

    def find_new_rows(table: Table) -> DataFrame:
        deduped_df = first_per_key(
            valid_df,
            table.key,
            [*table.values, MONTH_COLUMN],
            F.struct(MONTH_COLUMN, ORDER),
        )
        new_df = deduped_df.join(stored[table], list(table.key), "left_anti").hint(
            "rebalance", MONTH_COLUMN
        )
        return materialize(new_df, "new-rows", partition_by=MONTH_COLUMN)

    new_rows = run_in_parallel(store.spark, find_new_rows, TABLES)
    keys = {
        table: valid_df.select(MONTH_COLUMN, *table.key).distinct() for table in TABLES
    }
    input_counts = _count_by_month(keys)
    inserted_counts = _count_by_month(new_rows)
    totals = Counter(store.row_counts(without_loads=pending_ids))
    log_by_month = store.warehouse.read_with_loads(LOAD_LOG_TABLE).groupBy(MONTH_COLUMN)
    logged_ids = dict(log_by_month.agg(F.collect_set(LOAD_ID)).collect())

    for month, load_id in load_ids.items():
        in_month = F.col(MONTH_COLUMN) == month
        invalid_df = faulty_rows(validated_df.filter(in_month)).drop(MONTH_COLUMN)
        quarantined_dfs = [
            store.warehouse.read_load(QUARANTINED_LINES, previous_id).select(
                invalid_df.columns
            )
            for previous_id in logged_ids.get(month, [])
        ]
        store.append(
            {table: df.filter(in_month) for table, df in new_rows.items()},
            load_id,
            alongside={
                QUARANTINED_LINES: reduce(
                    DataFrame.exceptAll, quarantined_dfs, invalid_df
                )
            },
        )
        totals.update(
            {table.name: inserted_counts[month, table.name] for table in TABLES}
        )
        log_entries = [
            {
                MONTH_COLUMN: month,
                "table_name": name,
                "offered_rows": input_counts[month, name],
                "inserted_rows": inserted_counts[month, name],
                "rows_after": rows_after,
            }
            for name, rows_after in totals.items()
        ]
        log_df = create_small_dataframe(store.spark, log_entries, _LOAD_LOG_SCHEMA)
        store.warehouse.append({LOAD_LOG_TABLE: log_df}, load_id)
        log.info("finished %s", load_id)


def _count_by_month(tables: Tables) -> Counter:
    counts_df = union_with_table_name(
        {table: df.groupBy(MONTH_COLUMN).count() for table, df in tables.items()}
    )
    return Counter(
        {(month, name): n_rows for name, month, n_rows in counts_df.collect()}
    )
