"""CLI with one subcommand per job, for use by a scheduler. A failed job exits with status 1."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.catalog import discover_queries
from innledger.errors import JobError
from innledger.plans.bronze import compact_bronze
from innledger.plans.gold import build_gold
from innledger.plans.incremental import update_financial_fact
from innledger.plans.latest import build_latest
from innledger.plans.listings import parse_listings
from innledger.plans.loads import load_housing_run, load_tax_files, load_tax_run
from innledger.plans.mirror import mirror_all_quarters, mirror_quarter
from innledger.plans.monthly import backfill_history
from innledger.plans.publish import ROLES, publish, create_role_session
from innledger.plans.refresh import refresh
from innledger.plans.silver import build_silver
from innledger.plans.snapshots import TRACKED_INPUTS
from innledger.plans.versioned import build_versioned
from innledger.session import get_session
from innledger.sources.folders import Folder
from innledger.sources.register_files import read_download_folder
from innledger.sources.tax_extracts import LOAD_MODES
from innledger.sources.warehouse import Warehouse, read_input
from innledger.streaming.arrivals import follow_arrivals
from innledger.streaming.mirror import follow_tax_mirror
from innledger.streaming.register import (
    follow_accommodation_states,
    follow_regional_capacity,
)
from innledger.streaming.runner import read_stream
from innledger.streaming.turnover import follow_company_figures, follow_turnover_per_bed

log = logging.getLogger("innledger")

# Stream name -> (function that starts the stream, bronze source tables).
_STREAMS = {
    "tax_mirror": (follow_tax_mirror, ["tax_raw"]),
    "regional_capacity": (follow_regional_capacity, ["housing_raw"]),
    "accommodation_states": (follow_accommodation_states, ["housing_raw"]),
    "company_figures": (follow_company_figures, ["tax_raw"]),
    "turnover_per_bed": (follow_turnover_per_bed, ["housing_raw", "tax_raw"]),
    "arrivals": (follow_arrivals, ["housing_raw", "tax_raw"]),
}

_OPTIONS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "--data": {"required": True, "help": "folder of <table>.parquet inputs"},
    "--run-at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO time of the run, UTC by default",
    },
    "--raw-files": {
        "action": "store_true",
        "help": "--data holds the downloaded files themselves",
    },
    "--which": {
        "choices": LOAD_MODES,
        "help": "load mode, by default each page's own, or 'both' for files",
    },
    "--quarter": {
        "type": date.fromisoformat,
        "help": "first day of the quarter to copy, by default all",
    },
    "--force": {
        "action": "store_true",
        "help": "rebuild even if the inputs have not changed",
    },
    "stream": {"choices": sorted(_STREAMS)},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; by default stop once caught up"
    },
    "query": {"help": "name of the query, see the command 'queries'"},
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its first rows"
    },
    "--role": {"required": True, "choices": sorted(ROLES)},
    "statement": {"help": "Spark SQL over the role's tables and views"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except JobError as error:
        log.error(error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="innledger", description="Accommodation and tax warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *options: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("adopt", _import_tables, "warehouse", "--data")
    add_command(
        "load-housing", _load_housing, "warehouse", "--data", "--run-at", "--raw-files"
    )
    add_command(
        "load-tax",
        _load_tax,
        "warehouse",
        "--data",
        "--run-at",
        "--which",
        "--raw-files",
    )
    add_command("mirror", _sync_mirror, "warehouse", "--quarter")
    add_command("silver", _build_silver, "warehouse", "--force")
    add_command("gold", _build_gold, "warehouse", "--run-at", "--force")
    add_command("publish", _publish, "warehouse")
    add_command("versioned", _build_versioned_star, "warehouse")
    add_command("refresh", _refresh, "warehouse", "--data", "--run-at")
    add_command("latest", _materialize_latest, "warehouse")
    add_command("update-fact", _update_fact, "warehouse")
    add_command("backfill", _backfill, "warehouse")
    add_command("compact", _compact, "warehouse")
    add_command("unused", _list_unused_folders, "warehouse")
    add_command("stream", _run_stream, "warehouse", "stream", "--data", "--every")
    add_command("sql", _run_sql, "warehouse", "statement", "--role", "--output")
    add_command("query", _run_query, "query", "--data", "--output")
    add_command("queries", _list_queries)
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or get_session()


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_or_create_session(), args.warehouse)


def _import_tables(args: argparse.Namespace) -> None:
    """Copy existing bronze, mirror and history tables into the warehouse."""
    warehouse = _open_warehouse(args)
    folder = Folder(_get_or_create_session(), args.data)
    warehouse.adopt(
        args.data,
        *(name for name in warehouse.base_tables if folder.holds(f"{name}.parquet")),
    )


def _load_housing(args: argparse.Namespace) -> None:
    """Load one batch of register files into its monthly partition and print the row count."""
    if args.raw_files:
        files = read_download_folder(_get_or_create_session(), args.data, args.run_at)
    else:
        files = read_input(_get_or_create_session(), args.data, "housing_files")
    print(load_housing_run(_open_warehouse(args), files, args.run_at))


def _load_tax(args: argparse.Namespace) -> None:
    """Load one batch of tax pages or CSV files into its quarterly partition and print the row count."""
    if args.raw_files:
        print(
            load_tax_files(
                _open_warehouse(args), [args.data], args.run_at, args.which or "both"
            )
        )
    else:
        read = partial(read_input, _get_or_create_session(), args.data)
        print(
            load_tax_run(
                _open_warehouse(args),
                read("tax_pages"),
                read("tax_files"),
                args.run_at,
                args.which,
            )
        )


def _sync_mirror(args: argparse.Namespace) -> None:
    """Append new tax rows to the mirror and print how many were added."""
    warehouse = _open_warehouse(args)
    print(
        mirror_quarter(warehouse, args.quarter)
        if args.quarter
        else mirror_all_quarters(warehouse)
    )


def _build_silver(args: argparse.Namespace) -> None:
    """Rebuild the staging tables from bronze."""
    build_silver(_open_warehouse(args), args.force)


def _build_gold(args: argparse.Namespace) -> None:
    """Update the SCD history tables, then rebuild and test the star schema."""
    build_gold(_open_warehouse(args), args.run_at, force=args.force)


def _publish(args: argparse.Namespace) -> None:
    """Write the masked company table and register the tables and views in the catalog."""
    publish(_open_warehouse(args))


def _build_versioned_star(args: argparse.Namespace) -> None:
    """Rebuild the versioned star schema from gold, with facts referencing dimension versions."""
    build_versioned(_open_warehouse(args))


def _refresh(args: argparse.Namespace) -> None:
    """Load all pending batches, rebuild the downstream layers and publish gold."""
    refresh(_open_warehouse(args), args.data, args.run_at)


def _materialize_latest(args: argparse.Namespace) -> None:
    """Materialize the latest-load tables so that reports do not have to parse bronze."""
    build_latest(_open_warehouse(args))


def _update_fact(args: argparse.Namespace) -> None:
    """Incrementally update the financial fact table from new tax loads and show the change counts."""
    update_financial_fact(_open_warehouse(args)).groupBy("action").count().show()


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild accommodation history from all monthly loads."""
    warehouse = _open_warehouse(args)
    backfill_history(
        warehouse, parse_listings(warehouse.housing_raw.read(), *TRACKED_INPUTS)
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact bronze, deduplicating by month and content hash."""
    compact_bronze(_open_warehouse(args))


def _list_unused_folders(args: argparse.Namespace) -> None:
    """Print the data folders not referenced by any recent version or release, without deleting them."""
    for folder in _open_warehouse(args).unused_folders():
        print(folder)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming query that updates a table as bronze files arrive."""
    start_stream, tables = _STREAMS[args.stream]
    streams = [
        read_stream(_get_or_create_session(), args.data, table) for table in tables
    ]
    start_stream(_open_warehouse(args), *streams, args.every).awaitTermination()


def _run_sql(args: argparse.Namespace) -> None:
    """Run SQL against the tables and views that a role can read."""
    _write_or_show(
        create_role_session(_open_warehouse(args), args.role).sql(args.statement),
        args.output,
    )


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query against an input folder or a warehouse."""
    queries = discover_queries()
    if args.query not in queries:
        raise SystemExit(
            f"there is no query named {args.query!r}; the command 'queries' lists them"
        )
    _write_or_show(
        queries[args.query](_get_or_create_session(), args.data), args.output
    )


def _list_queries(_args: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
