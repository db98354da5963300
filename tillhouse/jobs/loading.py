"""Load rows that are already normalized into the four store tables."""

import datetime
import hashlib
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.rules import build_violations_array, is_valid_row
from tillhouse.functions.totals import checksum
from tillhouse.operators.cleaning import (
    cast_to_store_types,
    faulty_rows,
    with_validation_errors,
)
from tillhouse.operators.grouping import (
    last_per_key,
    filter_to_batch_keys,
    prepare_for_skew_join,
    with_match_flag,
)
from tillhouse.operators.integrity import audit, judged_rows, stored_keys, with_actions
from tillhouse.operators.normalise import union_with_table_name
from tillhouse.schema import TABLES, Table, Tables
from tillhouse.session import (
    run_in_parallel,
    materialize,
    scratch_scope,
    create_small_dataframe,
)
from tillhouse.sources.store import Store
from tillhouse.sources.warehouse import new_load_id

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableReport:
    """Row and violation counts for one table in a load.

    A row can violate several rules but is counted only once in ``faulty_rows``.
    """

    table_name: str
    rows_before: int
    rows_after: int
    offered_rows: int = 0
    null_rows: int = 0
    unfit_rows: int = 0
    orphan_rows: int = 0
    repeated_rows: int = 0
    clashing_rows: int = 0
    faulty_rows: int = 0


class LoadRefused(Exception):
    """A load failed validation and nothing was written. ``reports`` holds the per-table counts."""

    def __init__(self, reports: list[TableReport]):
        super().__init__(
            f"load refused: {[report for report in reports if report.faulty_rows]}"
        )
        self.reports = reports


@scratch_scope()
def append_checked(
    store: Store, batch: Tables, load_id: str | None = None
) -> list[TableReport]:
    """Validate and append a whole batch, or raise ``LoadRefused`` and append nothing.

    Type, null, primary key and foreign key constraints are checked on all four tables before any
    is written. Rerunning with the same ``load_id`` completes an interrupted load.
    """
    load_id = load_id or new_load_id()
    stored = store.tables(without_loads=[load_id])
    validated_df = judged_rows(batch)
    audit_results = audit(validated_df, stored_keys(stored, validated_df)).collect()
    return append_if_valid(
        store, batch, load_id, audit_results, store.row_counts([load_id])
    )


def append_if_valid(
    store: Store,
    batch: Tables,
    load_id: str,
    audit_results: Sequence[Row],
    rows_before: dict[str, int],
    later_load_ids: Sequence[str] = (),
) -> list[TableReport]:
    """Append a batch, or raise ``LoadRefused`` if ``audit_results`` reports invalid rows.

    ``audit_results`` holds counts in the format returned by ``audit``. In either case, row counts
    are reconciled afterwards, excluding ``later_load_ids``. A warning is logged if a table did not
    grow by the number of rows written to it.
    """
    audit_by_table = {row.table_name: row.asDict() for row in audit_results}
    is_valid_batch = not any(
        counts.get("faulty_rows") for counts in audit_by_table.values()
    )
    if is_valid_batch:
        store.append(
            {table: cast_to_store_types(df) for table, df in batch.items()}, load_id
        )
    reports = [
        replace(
            TableReport(name, rows_before[name], rows_after),
            **audit_by_table.get(name, {}),
        )
        for name, rows_after in store.row_counts(later_load_ids).items()
    ]
    for report in reports:
        _reconcile_row_counts(report, sent=report.offered_rows if is_valid_batch else 0)
    if not is_valid_batch:
        raise LoadRefused(reports)
    return reports


@scratch_scope()
def apply_staged_loads(store: Store, staged: Tables) -> DataFrame:
    """Append each ``load_day`` in order, like ``append_checked``, and return a per-table report.

    A rejected load does not block later loads, which see only the previously accepted ones.
    Existing keys are looked up once for all loads. Reruns are idempotent: they return the same
    report and complete an interrupted run. Changed rows for an already loaded day form a new load.
    """
    validated_df = materialize(
        judged_rows(staged, "load_day"), "judged-rows", partition_by="load_day"
    )
    load_ids = _staged_load_ids(staged)
    stored = store.tables(without_loads=list(load_ids.values()))
    existing_keys_df = materialize(stored_keys(stored, validated_df), "stored-keys")
    row_counts = store.row_counts(list(load_ids.values()))

    accepted_days, report_rows = [], []
    for day, load_id in load_ids.items():
        day_filter = F.col("load_day") == day
        batch = {table: df.filter(day_filter) for table, df in staged.items()}
        added_keys_df = validated_df.filter(
            F.col("load_day").isin(accepted_days)
        ).select("key")
        audit_results = audit(
            validated_df.filter(day_filter), existing_keys_df.union(added_keys_df)
        ).collect()
        later_load_ids = [
            other_id for other_day, other_id in load_ids.items() if other_day > day
        ]
        try:
            reports = append_if_valid(
                store, batch, load_id, audit_results, row_counts, later_load_ids
            )
            accepted_days.append(day)
        except LoadRefused as error:
            log.warning("%s: %s", day, error)
            reports = error.reports
        row_counts = {report.table_name: report.rows_after for report in reports}
        accepted = day in accepted_days
        report_rows += [
            {"load_day": day, "accepted": accepted, **vars(report)}
            for report in reports
        ]
    return create_small_dataframe(
        store.spark,
        report_rows,
        "load_day DATE, table_name STRING, offered_rows BIGINT, faulty_rows BIGINT,"
        " accepted BOOLEAN, rows_before BIGINT, rows_after BIGINT",
    )


def upsert_staged(store: Store, staged: Tables, load_id: str | None = None) -> Tables:
    """Upsert staged rows, keeping the valid row with the highest ``row_id`` for each key.

    Invalid rows are written to ``rejected_<table>`` with their validation errors. Returns the
    deduplicated valid rows, each with its ``action``.
    """
    load_id = load_id or new_load_id()
    stored = store.tables(without_loads=[load_id])

    validated, valid_rows = {}, {}
    for table in TABLES:
        df = with_validation_errors(staged[table], table.columns)
        for parent in table.parents:
            df = _flag_missing_parents(df, parent, stored[parent], valid_rows[parent])
        validated[table] = materialize(df, f"judged-{table.name}")
        valid_rows[table] = cast_to_store_types(validated[table].filter(is_valid_row()))

    def compute_changes(table: Table) -> DataFrame:
        latest_df = last_per_key(valid_rows[table], table.key, table.values, "row_id")
        return materialize(
            with_actions(latest_df, stored[table], table), f"winners-{table.name}"
        )

    changes = run_in_parallel(store.spark, compute_changes, TABLES)
    rejected = {
        f"rejected_{table.name}": faulty_rows(validated[table]) for table in TABLES
    }
    store.warehouse.append(rejected, load_id)
    store.upsert(changes, load_id)
    return changes


def _flag_missing_parents(
    child_df: DataFrame, parent: Table, stored_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Add a violation to ``faults`` where a foreign key has no stored or valid staged parent."""
    (column,) = parent.key
    child_keys_df = cast_to_store_types(child_df.select(column))
    known_keys_df = filter_to_batch_keys(
        stored_df.select(column), child_keys_df, [column]
    ).union(staged_df.select(column))
    keyed_df = child_df.withColumn("parent_key", F.col(column)).fillna(
        "", ["parent_key"]
    )
    parent_keys_df = prepare_for_skew_join(known_keys_df.toDF("parent_key").distinct())
    flagged_df = with_match_flag(keyed_df, parent_keys_df, ["parent_key"], "found")
    reason = F.when(F.col("parent_key").isNotNull() & ~F.col("found"), "missing_parent")
    violations = F.concat("faults", build_violations_array({column: reason}))
    return flagged_df.withColumn("faults", violations).select(child_df.columns)


def _staged_load_ids(staged: Tables) -> dict[datetime.date, str]:
    """Return a deterministic, content-based load ID for each day, in date order."""
    daily_checksums = {
        t: df.groupBy("load_day").agg(checksum(t.columns)) for t, df in staged.items()
    }
    digests = defaultdict(hashlib.sha256)
    for table_name, day, table_checksum in sorted(
        union_with_table_name(daily_checksums).collect()
    ):
        digests[day].update(f"{table_name} {table_checksum}".encode())
    return {
        day: f"staged-{day}-{digests[day].hexdigest()[:16]}" for day in sorted(digests)
    }


def _reconcile_row_counts(report: TableReport, sent: int) -> None:
    if (rows_added := report.rows_after - report.rows_before) == sent:
        log.info("%s: added %d rows", report.table_name, rows_added)
    else:
        log.warning("%s grew by %d rows, not %d", report.table_name, rows_added, sent)
