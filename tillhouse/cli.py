"""Load retail invoice lines into a store and recommend products from it."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import csv_loads, etl, serving, training
from tillhouse.jobs.backfill import backfill
from tillhouse.jobs.deletion import delete_requested
from tillhouse.jobs.loading import LoadRefused, apply_staged_loads, upsert_staged
from tillhouse.jobs.model import NeighborModel
from tillhouse.operators.neighbors import DEFAULT_TOP_N
from tillhouse.operators.normalise import stack_tables
from tillhouse.operators.purchases import get_line_ownership, get_stored_ownership
from tillhouse.plans import all_queries
from tillhouse.schema import DETAILS, INVOICE
from tillhouse.session import build_session
from tillhouse.sources.csv_exports import NULL_MARKERS, Dialect
from tillhouse.sources.data_folder import DataFolder
from tillhouse.sources.database import JDBC_URL_CONF_KEY, Database
from tillhouse.sources.store import Store, count_rows
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.folders import STREAM_JOBS, run_on_folder
from tillhouse.streaming.sinks import Run

Arguments = argparse.Namespace

_CSV_LOADERS = {
    "append": csv_loads.load_exports,
    "strict": csv_loads.load_exports_strictly,
    "merge": csv_loads.merge_exports,
}
_TRAINERS = {
    "factors": training.train_factors,
    "item-vectors": training.train_item_vectors,
    "segments": training.train_segments,
    "cold-items": training.train_cold_items,
}

log = logging.getLogger("tillhouse")


def setup(store: Store, args: Arguments) -> DataFrame:
    """Create any missing store tables and show the schema."""
    store.setup()
    return store.describe().orderBy("table_name", "position")


def load(store: Store, args: Arguments) -> None:
    """Clean a CSV export, or a folder of exports, and load it into the store."""
    _CSV_LOADERS[args.mode](store, args.path, args.load_id, _dialect(args))


def load_database(store: Store, args: Arguments) -> None:
    """Clean CSV exports and load them into a relational database in one transaction."""
    csv_loads.load_exports_to_database(
        _get_database(store), store.warehouse, args.path, _dialect(args)
    )


def merge(store: Store, args: Arguments) -> DataFrame:
    """Merge a Parquet table of raw lines into the store, inserting only new keys."""
    inserted = etl.merge_lines(store, store.spark.read.parquet(args.path), args.load_id)
    return count_rows(inserted, "inserted_rows")


def load_history(store: Store, args: Arguments) -> DataFrame:
    """Backfill by month from a Parquet table of raw lines, resuming where the last run stopped."""
    return backfill(store, store.spark.read.parquet(args.path)).orderBy(
        "batch_month", "table_name"
    )


def load_staged(store: Store, args: Arguments) -> DataFrame:
    """Apply the staged loads in a data folder, accepting or rejecting each as a whole."""
    store.setup()
    return apply_staged_loads(store, DataFolder(store.spark, args.path).staged_tables())


def upsert(store: Store, args: Arguments) -> DataFrame:
    """Upsert a data folder's staged rows into the store, keeping the latest valid row per key."""
    store.setup()
    changes = upsert_staged(
        store, DataFolder(store.spark, args.path).staged_tables(), args.load_id
    )
    return stack_tables(changes, ["action"]).groupBy("table_name", "action").count()


def delete(store: Store, args: Arguments) -> None:
    """Apply a Parquet table of deletion requests to the store and to the saved model."""
    delete_requested(store, store.spark.read.parquet(args.path), args.load_id)


def superseded(store: Store, args: Arguments) -> None:
    """List the files that a table no longer uses. Deleted rows remain in them until purged."""
    if not store.warehouse.has(args.table):
        raise ValueError(f"there is no table {args.table}")
    for path in sorted(store.warehouse.superseded_files(args.table)):
        print(path)


def export(store: Store, args: Arguments) -> None:
    """Write the store to a new folder as flat CSV invoice lines."""
    csv_loads.export_store(store.tables(), args.path)


def build_model(store: Store, args: Arguments) -> None:
    """Compute and save each item's nearest neighbors."""
    tables = store.tables()
    ownership_df = get_stored_ownership(tables[INVOICE], tables[DETAILS])
    NeighborModel(store.warehouse).build(ownership_df, args.top_n)


def refresh_model(store: Store, args: Arguments) -> None:
    """Update the saved neighbor model with purchases from a Parquet table of raw lines."""
    purchases_df = get_line_ownership(store.spark.read.parquet(args.path))
    NeighborModel(store.warehouse).add_purchases(purchases_df)


def train(store: Store, args: Arguments) -> None:
    """Train a model on the store, and save it with its results."""
    _TRAINERS[args.model](store.warehouse, store.tables())


def train_reranker(store: Store, args: Arguments) -> None:
    """Train a purchase-probability reranker on a Parquet table of later raw lines."""
    training.train_reranker(
        store.warehouse, store.tables(), store.spark.read.parquet(args.path)
    )


def recommend(store: Store, args: Arguments) -> DataFrame:
    """Show one customer's recommended products and purchase history."""
    if args.from_database:
        df = serving.recommend_from_database(
            _get_database(store), args.customer_id, args.top_n
        )
    else:
        model = NeighborModel(store.warehouse) if args.saved_model else None
        df = serving.recommend_for_customer(
            store.tables(), args.customer_id, args.top_n, model
        )
    return df.orderBy(df["rank"].asc_nulls_last(), "stock_code")


def recommend_all(store: Store, args: Arguments) -> None:
    """Save recommendations for every customer."""
    model = NeighborModel(store.warehouse) if args.saved_model else None
    serving.recommend_for_all(store.warehouse, store.tables(), args.top_n, model)


def answer(store: Store, args: Arguments) -> None:
    """Process a Parquet table of recommendation requests and save the responses."""
    serving.answer_requests(
        store.warehouse, store.tables(), store.spark.read.parquet(args.path)
    )


def stream(store: Store, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in a folder."""
    run_on_folder(args.job, store, args.path, Run(args.checkpoint, args.interval))


def _dialect(args: Arguments) -> Dialect:
    null_markers = args.null_marker or NULL_MARKERS
    return Dialect(
        args.multi_line, args.lenient_quotes, null_markers, args.date_format or ()
    )


def _get_database(store: Store) -> Database:
    return Database(store.spark, store.spark.conf.get(JDBC_URL_CONF_KEY))


_OPTIONS = {
    "path": {},
    "table": {},
    "model": {"choices": _TRAINERS},
    "job": {"choices": STREAM_JOBS},
    "--load-id": {"help": "repeat the id of an interrupted run to complete it"},
    "--mode": {
        "choices": _CSV_LOADERS,
        "default": "append",
        "help": "append quarantines bad lines, strict refuses them, merge also skips stored keys",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "quoted fields may hold line breaks",
    },
    "--lenient-quotes": {
        "action": "store_true",
        "help": "a quote inside a field is plain text",
    },
    "--null-marker": {
        "action": "append",
        "help": "a missing value; replaces the usual spellings",
    },
    "--date-format": {
        "action": "append",
        "help": 'a further spelling, such as "yyyy-MM-dd"',
    },
    "--checkpoint": {
        "required": True,
        "help": "the folder in which the job keeps its progress",
    },
    "--interval": {
        "help": 'such as "10 minutes"; without it the job stops once it has caught up'
    },
    "--customer-id": {"type": int, "required": True},
    "--top-n": {"type": int, "default": DEFAULT_TOP_N},
    "--saved-model": {
        "action": "store_true",
        "help": "serve from the result of build-model",
    },
    "--from-database": {
        "action": "store_true",
        "help": "serve from the result of load-database",
    },
}
_DIALECT_OPTIONS = [
    "--multi-line",
    "--lenient-quotes",
    "--null-marker",
    "--date-format",
]
_STORE_COMMANDS: dict[Callable, list[str]] = {
    setup: [],
    load: ["path", "--mode", "--load-id", *_DIALECT_OPTIONS],
    load_database: ["path", *_DIALECT_OPTIONS],
    merge: ["path", "--load-id"],
    load_history: ["path"],
    load_staged: ["path"],
    upsert: ["path", "--load-id"],
    delete: ["path", "--load-id"],
    superseded: ["table"],
    export: ["path"],
    build_model: ["--top-n"],
    refresh_model: ["path"],
    train: ["model"],
    train_reranker: ["path"],
    recommend: ["--customer-id", "--top-n", "--saved-model", "--from-database"],
    recommend_all: ["--top-n", "--saved-model"],
    answer: ["path"],
    stream: ["job", "path", "--checkpoint", "--interval"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--store", default="retail", help="the catalog namespace (default: retail)"
    )
    parser.add_argument("--location", help="where a new namespace keeps its files")
    parser.add_argument("--show", type=int, default=100, help="the most rows to print")
    commands = parser.add_subparsers(required=True, metavar="command")
    for command, options in _STORE_COMMANDS.items():
        subparser = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    query = commands.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query.set_defaults(command=None)
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 for a rejected load or an invalid request."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        {"spark.sql.catalogImplementation": "hive" if args.command else "in-memory"}
    )
    try:
        result_df = _run_command(spark, args)
    except (LoadRefused, ValueError) as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(args.show, truncate=80)
    return 0


def _run_command(spark: SparkSession, args: Arguments) -> DataFrame | None:
    if args.command:
        return args.command(Store(Warehouse(spark, args.store, args.location)), args)
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output is None:
        return result_df
    result_df.write.parquet(args.output)
    return None
