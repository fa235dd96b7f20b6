"""CLI: ``python -m shelfmart <command>``. Exits with status 1 if a quality gate fails."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators.crawl import CRAWL_ORDER
from shelfmart.operators.rows import get_default_run_date
from shelfmart.operators.trail import FACT_TRAIL
from shelfmart.plans import collection, daily_run, loading, lookup, metrics_table, views
from shelfmart.plans.corrections import correct_facts
from shelfmart.plans.repair import repair_warehouse
from shelfmart.plans.run_log import GatesFailed
from shelfmart.plans.salvage import TornArchive, salvage_archive
from shelfmart.plans.warehouse import Warehouse
from shelfmart.queries.catalogue import QUERIES
from shelfmart.schemas import DIM_CATEGORY, FACT_STAGING, WAREHOUSE_TABLES
from shelfmart.session import build_session
from shelfmart.sources.store import TableStore
from shelfmart.sources.tables import has_table, read_observations, read_table
from shelfmart.streaming import items, monitors, pages
from shelfmart.streaming.corrections import FactCorrections

logger = logging.getLogger(__name__)

STREAM_JOBS = {
    "warehouse": items.WarehouseIngest,
    "corrections": FactCorrections,
    "overview": items.CategoryOverview,
    "price-moves": items.PriceMoves,
    "shortlist": items.LiveShortlist,
    "page-log": pages.PageLog,
    "pages": pages.PageExtraction,
    "priced-items": pages.PricedItems,
    "progress": pages.CollectionProgress,
    "quality": monitors.QualityMonitor,
    "fetches": monitors.FetchMonitor,
}

STORED_TABLES = {
    table.name: table
    for table in (
        *WAREHOUSE_TABLES,
        *metrics_table.METRICS_TABLES,
        FACT_TRAIL,
        pages.ARCHIVED_PAGES,
        collection.COLLECTED_ITEMS,
        collection.FETCH_LIST,
        collection.CORRECTIONS,
        items.OVERVIEW,
        items.SHORTLIST,
        monitors.HOURLY_QUALITY,
        monitors.FETCH_SESSIONS,
    )
}

# Streaming tables stored as logs, mapped to the jobs that resolve each log into its result.
LOGGED_TABLES = {
    "price_alerts": items.PriceMoves,
    "page_records": pages.PageExtraction,
    "priced_items": pages.PricedItems,
    "collection_progress": pages.CollectionProgress,
}


def init(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse, either empty or seeded from the tables in the input folder."""
    input_tables = [
        t for t in WAREHOUSE_TABLES if args.input and has_table(spark, args.input, t)
    ]
    if args.input and not input_tables:
        raise FileNotFoundError(f"there is no warehouse table in {args.input}")
    warehouse = Warehouse.set_up(spark, args.warehouse)
    if input_tables:
        warehouse.adopt(args.input, input_tables)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job on collected items: load, validate, log and export."""
    observations_df = read_observations(spark, args.input)
    collector = partial(daily_run.observations_of, observations_df)
    _run_daily(
        spark, args, collector, args.date or get_default_run_date(observations_df)
    )


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Run the daily job on archived pages: collect, load, validate, log and export."""
    source = _read_crawl(spark, args, TableStore(spark, args.warehouse))
    collector = partial(source.batch_of, strict=args.strict)
    _run_daily(spark, args, collector, args.date or get_default_run_date(source.pages))


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load, validate and log every date after the last stored one, and optionally export each."""
    warehouse = Warehouse.set_up(spark, args.warehouse)
    observations_df = read_observations(spark, args.input)
    results = daily_run.catch_up(warehouse, observations_df, export_dir=args.export_dir)
    if failure_messages := [
        result.complaint for result in results if result.failed_gates
    ]:
        raise GatesFailed("\n".join(failure_messages))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load items for any dates into a new or existing warehouse, rebuilding product history."""
    batch = loading.Batch(read_observations(spark, args.input))
    print(
        loading.load_history(
            Warehouse.set_up(spark, args.warehouse), batch, args.verify
        )
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build a warehouse from every date in the gzip archive, e.g. after a parser fix."""
    warehouse = Warehouse.set_up(spark, args.warehouse)
    archived_pages = collection.read_archived_pages(
        args.archive, warehouse, strict=args.strict
    )
    source = collection.Crawl.read(spark, args.input, archived_pages)
    print(collection.rebuild_warehouse(source, warehouse, args.strict))


def salvage(spark: SparkSession, args: Namespace) -> None:
    """Copy intact pages from a corrupt gzip archive to a new one, and quarantine the rest."""
    print(salvage_archive(spark, args.archive, args.output, args.strict, args.rescue))


def repair(spark: SparkSession, args: Namespace) -> None:
    """Relink facts with dangling foreign keys and rebuild product history in date order."""
    print(
        f"{len(repair_warehouse(Warehouse.open(spark, args.warehouse)))} dates mended"
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small folders, patches and imported tables to speed up reads and lookups."""
    warehouse = Warehouse.open(spark, args.warehouse)
    for table in STORED_TABLES.values():
        warehouse.compact(table)


def restate(spark: SparkSession, args: Namespace) -> None:
    """Merge staged fact rows into the fact table."""
    staged_df = read_table(spark, args.input, FACT_STAGING)
    loading.restate_facts(Warehouse.open(spark, args.warehouse), staged_df)


def correct(spark: SparkSession, args: Namespace) -> None:
    """Apply staged facts as row-level corrections, and record the previous values in fact_trail."""
    staged_df = read_table(spark, args.input, FACT_STAGING)
    correct_facts(Warehouse.open(spark, args.warehouse), staged_df)


def product(spark: SparkSession, args: Namespace) -> None:
    """Look up a SKU's facts and current version, or its correction audit trail with --trail."""
    lookup_fn = lookup.sku_trail if args.trail else lookup.sku_facts
    _write_or_show(
        lookup_fn(Warehouse.open(spark, args.warehouse), args.sku), args.output
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Look up the prices, averages, discounts and ranks of one SKU or one title."""
    if (args.sku is None) == (args.title is None):
        raise SystemExit("give either --sku or --title")
    warehouse = Warehouse.open(spark, args.warehouse)
    _write_or_show(
        lookup.get_product_history(warehouse, args.title, args.sku), args.output
    )


def store_metrics(spark: SparkSession, args: Namespace) -> None:
    """Materialise the wide metrics table in the warehouse. Every later load refreshes it."""
    metrics_table.build_metrics(Warehouse.open(spark, args.warehouse))


def gates(spark: SparkSession, args: Namespace) -> None:
    """Run the six quality gates on a stored date."""
    warehouse = Warehouse.open(spark, args.warehouse)
    run_date = args.date or max(warehouse.fact_dates(), default=date.today())
    gate_results = daily_run.stored_gates(warehouse, run_date).collect()
    for gate in gate_results:
        print(f"{'pass' if gate.passed else 'FAIL'}  {gate.name}: {gate.detail}")
    if failed_gates := [gate.name for gate in gate_results if not gate.passed]:
        raise GatesFailed(f"failed gates: {', '.join(failed_gates)}")


def export(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's CSV files and print their paths."""
    exports = views.export_warehouse(
        Warehouse.open(spark, args.warehouse), args.export_dir
    )
    print(*(path for paths in exports.values() for path in paths), sep="\n")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the warehouse's tables and metric views."""
    views.register_warehouse(Warehouse.open(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of tables."""
    _write_or_show(QUERIES[args.name](spark, args.input), args.output)


def collect(spark: SparkSession, args: Namespace) -> None:
    """Replay archived pages into loadable items."""
    store = TableStore(spark, args.output)
    df = collection.collect_items(
        _read_crawl(spark, args, store), store, args.date, args.strict
    )
    print(f"{df.count()} items")


def fetch_list(spark: SparkSession, args: Namespace) -> None:
    """Write the URLs that an interrupted collection still has to fetch."""
    store = TableStore(spark, args.output)
    pending_df = collection.write_fetch_list(
        _read_crawl(spark, args, store), store, args.date
    )
    print(f"{pending_df.count()} URLs to fetch")


def corrections(spark: SparkSession, args: Namespace) -> None:
    """Replay dates that are already loaded, and write the items that would change a fact."""
    warehouse = Warehouse.open(spark, args.warehouse)
    store = TableStore(spark, args.output)
    source = _read_crawl(spark, args, store)
    source = source.on([args.date]) if args.date else source
    corrections_df = collection.write_corrections(source, warehouse.star().facts, store)
    print(f"{corrections_df.count()} corrections")
    if args.apply:
        loading.load_history(warehouse, loading.Batch(corrections_df, CRAWL_ORDER))


def read(spark: SparkSession, args: Namespace) -> None:
    """Print the published rows of a job's output table, or copy them to plain Parquet."""
    store = TableStore.open(spark, args.folder)
    if job_cls := LOGGED_TABLES.get(args.table):
        _write_or_show(job_cls(spark, store.root).result(), args.output)
    else:
        _write_or_show(store.read(STORED_TABLES[args.table]), args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files land in the input folder."""
    job_factory = STREAM_JOBS[args.job]
    if args.archive:
        if not issubclass(job_factory, pages.PageJob):
            raise SystemExit(f"the {args.job} stream does not read the gzip archive")
        job_factory = partial(job_factory, archive_root=args.archive)
    if job_factory is monitors.QualityMonitor:
        if not args.warehouse:
            raise SystemExit(
                "the quality monitor needs --warehouse for the known categories"
            )
        categories_df = Warehouse.open(spark, args.warehouse).read(DIM_CATEGORY)
        job_factory = partial(job_factory, categories=categories_df)
    job_factory(spark, args.output).start(
        args.input, args.interval, args.max_files
    ).awaitTermination()


def unused(spark: SparkSession, args: Namespace) -> None:
    """List folders left by superseded or abandoned writes. Run only when no load is in progress."""
    print(*Warehouse.open(spark, args.warehouse).unused_folders(), sep="\n")


_ARGUMENTS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "job": {"choices": list(STREAM_JOBS)},
    "table": {
        "choices": [*STORED_TABLES, *LOGGED_TABLES],
        "metavar": "table",
        "help": "one of %(choices)s",
    },
    "folder": {"help": "a warehouse, or the output folder of a job"},
    "statement": {"help": "a Spark SQL query"},
    "--warehouse": {"help": "the warehouse folder"},
    "--input": {
        "help": "a folder with one <table>.parquet, or for a stream <table>/, per table"
    },
    "--output": {"help": "the folder to write to; a query is printed without it"},
    "--export-dir": {"help": "the folder of the dashboard's CSV sets"},
    "--archive": {
        "help": "read pages from this gzip archive instead of the page_archive table"
    },
    "--date": {"type": date.fromisoformat, "help": "a collection date, as YYYY-MM-DD"},
    "--strict": {
        "action": "store_true",
        "help": "fail on torn bytes, bad lines or bad pages",
    },
    "--rescue": {
        "action": "store_true",
        "help": "also keep the whole lines of cut-off members",
    },
    "--sku": {"help": "a product code"},
    "--title": {"help": "a product title, spelled exactly"},
    "--trail": {
        "action": "store_true",
        "help": "show the corrections instead of the facts",
    },
    "--verify": {
        "action": "store_true",
        "help": "publish only if every constraint holds",
    },
    "--apply": {
        "action": "store_true",
        "help": "also load the corrections into the warehouse",
    },
    "--interval": {"help": "keep running with a batch this often, such as '5 minutes'"},
    "--max-files": {"type": int, "help": "the most Parquet files per input and batch"},
}

# Maps each command to its (required, optional) arguments.
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], tuple[str, str]] = {
    init: ("--warehouse", "--input"),
    run: ("--warehouse --input --export-dir", "--date"),
    run_archive: ("--warehouse --input --export-dir", "--date --archive --strict"),
    catch_up: ("--warehouse --input", "--export-dir"),
    backfill: ("--warehouse --input", "--verify"),
    rebuild: ("--warehouse --archive --input", "--strict"),
    salvage: ("--archive --output", "--strict --rescue"),
    repair: ("--warehouse", ""),
    compact: ("--warehouse", ""),
    restate: ("--warehouse --input", ""),
    correct: ("--warehouse --input", ""),
    product: ("--warehouse --sku", "--trail --output"),
    history: ("--warehouse", "--sku --title --output"),
    store_metrics: ("--warehouse", ""),
    gates: ("--warehouse", "--date"),
    export: ("--warehouse --export-dir", ""),
    sql: ("statement --warehouse", "--output"),
    query: ("name --input", "--output"),
    collect: ("--input --output", "--date --archive --strict"),
    fetch_list: ("--input --output", "--date --archive --strict"),
    corrections: ("--warehouse --input --output", "--date --archive --strict --apply"),
    read: ("folder table", "--output"),
    stream: ("job --input --output", "--archive --warehouse --interval --max-files"),
    unused: ("--warehouse", ""),
}

_REPORTED_ERRORS = (
    GatesFailed,
    loading.IntegrityError,
    collection.UnparsablePage,
    TornArchive,
    FileNotFoundError,
    FileExistsError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfmart").setLevel(logging.INFO)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except _REPORTED_ERRORS as error:
        logger.error("%s", error)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmart", description="Retail price analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, (required, optional) in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for argument in required.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = True
        for argument in optional.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _read_crawl(
    spark: SparkSession, args: Namespace, store: TableStore
) -> collection.Crawl:
    archived_pages = None
    if args.archive:
        archived_pages = collection.read_archived_pages(
            args.archive, store, args.date, args.strict
        )
    return collection.Crawl.read(spark, args.input, archived_pages)


def _run_daily(
    spark: SparkSession, args: Namespace, collector: daily_run.Collector, run_date: date
) -> None:
    warehouse = Warehouse.set_up(spark, args.warehouse)
    daily_run.run_daily(
        warehouse, collector, run_date, args.export_dir
    ).raise_for_gates()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
