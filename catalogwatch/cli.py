"""The command line: ``python -m catalogwatch <command> --data <tables> --out <store>``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from importlib import import_module
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from catalogwatch.errors import Refused
from catalogwatch.history import bucketed, catalog, upkeep
from catalogwatch.history.backfill import backfill_summaries
from catalogwatch.history.legacy import import_legacy_files
from catalogwatch.history.repair import repair_history
from catalogwatch.history.sync import sync_folder
from catalogwatch.jobs import alerts, browser, offset, planning, raw, search
from catalogwatch.jobs.backlog import RunOptions
from catalogwatch.jobs.folder import compare_history_folder
from catalogwatch.operators.diff import NULL_KEY_POLICIES, RULES
from catalogwatch.session import build_session
from catalogwatch.sources.page_dumps import ingest_dumps, ingest_html
from catalogwatch.sources.published import Table
from catalogwatch.sources.rebucketing import rebucket
from catalogwatch.sources.store import Store
from catalogwatch.sources.tables import CrawlTables
from catalogwatch.streaming import fetches, prices, products
from catalogwatch.streaming.arrivals import read_table_stream

QUERY_PACKAGES = "jobs extraction plans operators history analytics matching learning streaming".split()

# Functions of (tables, store, options...). Each of their options is a flag of the command.
JOBS = {
    "offset": offset.run_offset_catalog,
    "all-categories": offset.run_all_categories,
    "category-group": offset.run_category_group,
    "brand-alerts": offset.run_brand_alerts,
    "search": search.run_search_catalog,
    "raw": raw.run_raw_listings,
    "jsonfirst": browser.run_jsonfirst_catalog,
    "dom": browser.run_dom_catalog,
    "replay-alerts": alerts.replay_alerts,
    "discover": planning.discover_links,
    "collect-urls": planning.collect_urls,
    "register-urls": planning.register_urls,
    "resume": planning.plan_resumption,
    "validate": upkeep.validate_history,
    "publish": upkeep.publish_history,
    "export": upkeep.export_history,
    "export-files": upkeep.export_run_files,
    "repair": repair_history,
    "compare-new": upkeep.compare_new_snapshots,
    "update-catalog": upkeep.update_catalog,
    "update-versions": upkeep.update_versions,
    "backfill": backfill_summaries,
}

# Functions of (folder, store).
IMPORTS = {
    "ingest-dumps": ingest_dumps,
    "ingest-html": ingest_html,
    "import-legacy": import_legacy_files,
    "compare-folder": compare_history_folder,
    "sync-folder": sync_folder,
}

# Functions of (streams..., static tables..., store), with the tables that they take as streams and as they are.
STREAMS = {
    "catalog-runs": (
        products.catalog_runs,
        ["page_fetches"],
        ["listings", "crawl_runs", "snapshot_rows"],
    ),
    "page-extraction": (products.page_extraction, ["page_fetches"], []),
    "tile-dedup": (products.first_appearances, ["browser_tiles"], []),
    "fetch-health": (fetches.fetch_health, ["page_fetches"], ["listings"]),
    "outages": (fetches.outage_sessions, ["page_fetches"], []),
    "page-tiles": (fetches.page_tile_counts, ["page_fetches", "browser_tiles"], []),
    "price-changes": (prices.price_changes, ["snapshot_rows"], []),
    "watchlist-alerts": (prices.watchlist_alerts, ["snapshot_rows"], ["watchlists"]),
    "latest-prices": (prices.latest_prices, ["snapshot_rows"], ["listings"]),
}

BUCKETED_TABLES = {
    table.name: table
    for module in (bucketed, catalog, fetches, prices)
    for table in vars(module).values()
    if isinstance(table, Table) and table.bucket_by
}

OPTIONS = {
    "category": dict(help="only the listings of this category"),
    "categories": dict(nargs="+", help="only the listings of these categories"),
    "group": dict(nargs="+", help="the categories that make up the group"),
    "prefixes": dict(nargs="+", help="only these listings"),
    "presets": dict(nargs="+", help="only the listings of these categories"),
    "urls": dict(nargs="+", help="only the listings at these addresses"),
    "gender": dict(help="mujer, hombre or both"),
    "extra_urls": dict(nargs="+", help="also the listings at these addresses"),
    "site": dict(help="the host whose presets and search are meant"),
    "url_file": dict(help="a text file with one address per line"),
    "url": dict(nargs="+", help="addresses to crawl"),
    "preset": dict(nargs="+", help="categories of the site to crawl"),
    "search": dict(nargs="+", help="terms to search the site for"),
    "batch_id": dict(type=int, help="only the runs of this launch"),
    "big_discount": dict(type=float, help="the least discount that counts as big"),
    "threshold": dict(
        type=float,
        help="the least big discount, and the threshold of watchlists without one",
    ),
    "highlight": dict(type=float, help="the least discount to highlight"),
    "percent": dict(type=int, help="the percentage to look for in price texts"),
    "patience": dict(
        type=int, help="stop after this many pages in succession without a new product"
    ),
    "first_page": dict(
        type=int, help="the first offset or page number, in place of the listings' own"
    ),
    "page_size": dict(type=int, help="the page size, in place of the listings' own"),
    "page_step": dict(
        type=int, help="the step between offsets, in place of the listings' own"
    ),
    "max_pages": dict(type=int, help="read at most this many pages of a run"),
    "rebuild": dict(
        action="store_true",
        help="also redo published runs, as when more of their pages have come",
    ),
    "skip_empty_previous": dict(
        action="store_true", help="compare with the last snapshot that has rows"
    ),
    "history": dict(
        help="a store of publish or sync-folder, whose snapshots are meant instead of the stored ones"
    ),
    "rule": dict(choices=RULES, help="what counts as a change"),
    "null_keys": dict(
        choices=NULL_KEY_POLICIES,
        help="what a comparison does with rows that have no key",
    ),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made query by name; each is a function of a session and a folder of crawl tables."""
    modules = [
        import_module(f"catalogwatch.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _get_job_option_names(job: Callable) -> tuple[list[str], list[str]]:
    """The names of a job's own options, and of those that it takes as :class:`RunOptions`."""
    names = list(inspect.signature(job).parameters)[2:]
    shared = (
        [option.name for option in fields(RunOptions)] if "options" in names else []
    )
    return [name for name in names if name != "options"], shared


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="catalogwatch", description="Catalogue snapshots and price analytics."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="how many files a new or rebucketed table is dealt into",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(
        name: str, summary: str, data: str = "the folder of <table>.parquet inputs"
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        command.add_argument("--data", required=True, help=data)
        command.add_argument(
            "--out", required=name != "query", help="the folder to publish to"
        )
        return command

    for name, job in JOBS.items():
        command = add(name, _get_docstring_summary(job))
        command.add_argument(
            "--registry", help="a store of register-urls, whose listings count as well"
        )
        for option in chain(*_get_job_option_names(job)):
            command.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    for name, job in IMPORTS.items():
        add(name, _get_docstring_summary(job), data="the folder of files to load")

    stream = add(
        "stream",
        "Run a streaming job over the files that arrive in the <table>.parquet folders.",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    stream.add_argument(
        "--max-files", type=int, help="at most this many new files per batch"
    )
    stream.add_argument(
        "--max-delay",
        help="give up on rows later than this, such as '3 days', to bound the state",
    )

    query = add(
        "query", "Show a ready-made query, or write it as Parquet to a new folder."
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    commands.add_parser("queries", help="List the ready-made queries.")
    for chore in (Store.finish_promotion, Store.superseded, rebucket):
        command = commands.add_parser(
            chore.__name__.replace("_", "-"), help=_get_docstring_summary(chore)
        )
        command.add_argument("--out", required=True, help="the store")
    commands.choices["rebucket"].add_argument("table", choices=BUCKETED_TABLES)
    return parser


def _run_job(
    job: Callable, tables: CrawlTables, store: Store, given: dict
) -> DataFrame:
    own, shared = (
        {name: given[name] for name in names if given[name] is not None}
        for names in _get_job_option_names(job)
    )
    if shared:
        own["options"] = RunOptions(**shared)
    if given["registry"]:
        tables = planning.with_registered_listings(
            tables, Store(tables.spark, given["registry"])
        )
    return job(tables, store, **own)


def _build_stream_writer(
    tables: CrawlTables, store: Store, args: argparse.Namespace
) -> DataStreamWriter:
    job, streamed, static = STREAMS[args.name]
    options = {"max_delay": args.max_delay} if args.max_delay else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise Refused(f"{args.name} counts every row, however late")
    streams = [
        read_table_stream(tables.spark, tables.path(table), table, args.max_files)
        for table in streamed
    ]
    return job(*streams, *map(tables.read, static), store, **options)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store(spark, args.out, args.buckets) if args.out else None
    if args.command in JOBS:
        _run_job(
            JOBS[args.command], CrawlTables(spark, args.data), store, vars(args)
        ).show()
    elif args.command in IMPORTS:
        IMPORTS[args.command](args.data, store).show()
    elif args.command == "stream":
        writer = _build_stream_writer(CrawlTables(spark, args.data), store, args)
        trigger = (
            {"processingTime": args.every} if args.every else {"availableNow": True}
        )
        writer.trigger(**trigger).start().awaitTermination()
    elif args.command == "finish-promotion":
        store.finish_promotion()
    elif args.command == "superseded":
        print(*store.superseded(), sep="\n")
    elif args.command == "rebucket":
        print(
            f"{args.table} has {rebucket(store, BUCKETED_TABLES[args.table], args.buckets)} buckets"
        )
    elif args.out:
        discover_queries()[args.name](spark, args.data).write.parquet(args.out)
    else:
        discover_queries()[args.name](spark, args.data).show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or 2 if the request was refused."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in discover_queries().items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("catalogwatch").setLevel(logging.INFO)
    try:
        _run_command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except Refused as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return 2
    return 0
