"""Load, transform, check and export daily filling-station prices."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from forecourt.catalog import LANDING_REPORTS, REPORTS
from forecourt.functions.dates import in_date_range
from forecourt.models.staging import stage_all
from forecourt.periods import DayRange, as_date
from forecourt.plans import (
    build,
    housekeeping,
    load,
    marts,
    repairs,
    sampling,
    sql_access,
)
from forecourt.plans.publishing import publish_plain_marts
from forecourt.quality.checks import run_checks
from forecourt.schemas import LOOKUP_LISTS
from forecourt.session import start_session
from forecourt.sources import exports, inputs, landed
from forecourt.streaming import documents, rows
from forecourt.streaming.feeds import Feed
from forecourt.warehouse import Warehouse

Command = Callable[[Warehouse, Namespace], int | None]

STREAMS: dict[str, Callable[[Feed, Warehouse], None]] = {
    "load": documents.load_landed_documents,
    "ingest": documents.ingest_snapshots,
    "price-fact": documents.maintain_price_fact,
    "stations": documents.maintain_stations,
    "price-runs": documents.maintain_price_runs,
    "feed-health": documents.monitor_feed,
    "region-prices": rows.maintain_region_prices,
    "alerts": rows.maintain_price_alerts,
    "sessions": rows.maintain_reporting_sessions,
}

_ARGUMENTS = {
    "data_dir": {"help": "a folder of <table>.parquet files, or another warehouse"},
    "landing": {"help": "the folder in which the source's answers have landed"},
    "--json-files": {
        "action": "store_true",
        "help": "answers are .json files, not Parquet",
    },
    "list_name": {"choices": list(LOOKUP_LISTS)},
    "--start": {"type": as_date, "help": "the first day, as 2025-03-24"},
    "--end": {"type": as_date, "help": "the last day; today if not given"},
    "--batch-days": {"type": int, "default": load.BATCH_DAYS},
    "--full-refresh": {
        "action": "store_true",
        "help": "rebuild from the whole history",
    },
    "build_id": {"help": "repeat it to resume a stopped build"},
    "table": {"help": "a raw table, a mart or one of their views"},
    "sql_file": {"help": "a file with one query over the tables and views"},
    "--fields": {
        "nargs": "+",
        "default": (),
        "help": "the columns to export; all if not given",
    },
    "--where": {"help": "a SQL condition on the rows"},
    "--all-history": {
        "action": "store_true",
        "help": "allow reads without a bound on the date",
    },
    "--landing": {
        "help": "where a report finds the source's answers, as Parquet or .json files"
    },
    "header": {"help": "the JSON header that the source has begun to send"},
    "column": {"help": "the name of the new measure"},
    "--single-file": {
        "action": "store_true",
        "help": "write one file; for small results only",
    },
    "target": {"help": "the warehouse to write the sample to"},
    "--share": {"type": float, "default": 0.1},
    "--seed": {"type": int, "default": 1},
    "job": {"choices": list(STREAMS)},
    "--interval": {
        "help": "how often to look for files, like '5 minutes'; else until caught up"
    },
    "--max-files": {
        "type": int,
        "default": Feed.max_files_per_batch,
        "help": "files per batch",
    },
    "query": {
        "choices": sorted(REPORTS),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    warehouse = Warehouse(start_session(), args.warehouse, args.raw_folder)
    return args.run(warehouse, args) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--warehouse", "-w", required=True, help="the folder of the stored tables"
    )
    parser.add_argument(
        "--raw-folder", help="read the raw tables in place from this data folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


def _read_landed_documents(warehouse: Warehouse, args: Namespace) -> DataFrame:
    reader = landed.read_snapshot_files if args.json_files else inputs.read_snapshots
    return reader(warehouse.spark, args.landing)


def _get_date_window(args: Namespace) -> DayRange | None:
    """Return the requested date range, or None (full history) if neither bound is given."""
    return (
        DayRange.of(args.start or date.min, args.end)
        if args.start or args.end
        else None
    )


@_register_command("import", "data_dir")
def _import(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the four raw tables with those in a data folder."""
    housekeeping.import_raw_prices(warehouse, args.data_dir)
    housekeeping.import_lookups(warehouse, args.data_dir)


@_register_command("load", "landing", "--json-files", "--start", "--end")
def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Append landed snapshots to the raw prices table. The date range defaults to today."""
    load.load_prices(
        warehouse, _read_landed_documents(warehouse, args), args.start, args.end
    )


@_register_command("load-checked", "landing", "--json-files", "--start", "--end")
def _load_checked(warehouse: Warehouse, args: Namespace) -> None:
    """Like load, but quarantine invalid documents and records."""
    in_range = in_date_range("date", DayRange.of(args.start, args.end))
    load.load_with_quarantine(
        warehouse, _read_landed_documents(warehouse, args).filter(in_range)
    )


@_register_command(
    "backfill", "landing", "--json-files", "--start", "--end", "--batch-days"
)
def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill a date range in batches, skipping completed dates."""
    start = args.start or marts.HISTORY_START
    landed_df = _read_landed_documents(warehouse, args)
    load.backfill_prices(
        warehouse, landed_df, start, args.end, batch_days=args.batch_days
    )


@_register_command("repair", "landing", "--json-files", "--start", "--end")
def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Load dates missing from the raw prices table and print the status of each."""
    start = args.start or marts.HISTORY_START
    landed_df = _read_landed_documents(warehouse, args)
    for row in sorted(
        repairs.repair_missing_days(warehouse, landed_df, start, args.end).collect()
    ):
        print(row.date, row.status)


@_register_command(
    "adopt-measure", "header", "column", "landing", "--json-files", "--start", "--end"
)
def _adopt_measure(warehouse: Warehouse, args: Namespace) -> None:
    """Add a column for a new price header to the raw and fact tables, then load a date range."""
    landed_df = _read_landed_documents(warehouse, args)
    repairs.add_measure(
        warehouse, landed_df, args.header, args.column, args.start, args.end
    )


@_register_command("reload-lookup", "list_name", "landing", "--json-files")
def _reload_lookup(warehouse: Warehouse, args: Namespace) -> int:
    """Reload a geography lookup from its latest valid payload. Exit with 1 if there is none."""
    reader = (
        landed.read_lookup_files if args.json_files else inputs.read_lookup_payloads
    )
    payloads = reader(warehouse.spark, args.landing)
    return 0 if load.reload_lookup(warehouse, payloads, args.list_name) else 1


@_register_command("build", "build_id")
def _build(warehouse: Warehouse, args: Namespace) -> None:
    """Build all models from the full history, run the checks, and show the model sizes."""
    build.build_models(warehouse, args.build_id).models.show(truncate=False)


@_register_command("daily", "landing", "--json-files", "--start", "--end")
def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Load landed snapshots, refresh the affected months of both marts, and export the prices."""
    print(
        build.run_daily(
            warehouse, _read_landed_documents(warehouse, args), args.start, args.end
        )
    )


@_register_command("refresh-prices", "--start", "--end", "--full-refresh")
def _refresh_prices(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the price fact table for months whose first day is between start and end."""
    marts.refresh_prices(
        warehouse, args.start, args.end, full_refresh=args.full_refresh
    )


@_register_command("refresh-stations", "--start", "--end", "--full-refresh")
def _refresh_stations(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert stations for months whose first day is between start and end."""
    marts.refresh_stations(
        warehouse, args.start, args.end, full_refresh=args.full_refresh
    )


@_register_command("replay-stations")
def _replay_stations(warehouse: Warehouse, _: Namespace) -> None:
    """Upsert stations month by month, resuming from the first incomplete month."""
    marts.replay_stations(warehouse)


@_register_command("replace-days", "landing", "--json-files", "--start", "--end")
def _replace_days(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a date range of the price fact table from refetched documents."""
    refetched = landed.decode_prices(
        _read_landed_documents(warehouse, args), warehouse.added_measures()
    )
    marts.replace_price_days(warehouse, refetched, DayRange.of(args.start, args.end))


@_register_command("build-intervals", "--start", "--end")
def _build_intervals(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the timestamped fact table for dates not marked as complete."""
    marts.backfill_timestamped_prices(
        warehouse, args.start or marts.HISTORY_START, args.end
    )


@_register_command("restate-interval", "--start", "--end")
def _restate_interval(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild a date range of the timestamped fact table."""
    marts.restate_timestamped_prices(warehouse, DayRange.of(args.start, args.end))


@_register_command("refresh-runs")
def _refresh_runs(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild the runs of unchanged prices from the full history."""
    marts.refresh_price_runs(warehouse)


@_register_command("extend-runs", "landing", "--json-files", "--start", "--end")
def _extend_runs(warehouse: Warehouse, args: Namespace) -> None:
    """Merge landed snapshots into the stored price runs. The date range defaults to today."""
    in_range = in_date_range("date", DayRange.of(args.start, args.end))
    new_prices = landed.decode_prices(
        _read_landed_documents(warehouse, args).filter(in_range)
    )
    marts.extend_price_runs(warehouse, new_prices)


@_register_command("check", "--start", "--end")
def _check(warehouse: Warehouse, args: Namespace) -> int:
    """Run data quality checks on a range of months (default: all). Exit with 1 if any fail."""
    window = _get_date_window(args)
    raw_df = warehouse.raw_prices.scan(window, full=window is None)
    return 0 if run_checks(stage_all(raw_df, warehouse.read_lookups())).passed else 1


@_register_command(
    "export-table", "table", "--fields", "--where", "--all-history", "--single-file"
)
def _export_table(warehouse: Warehouse, args: Namespace) -> None:
    """Export a table or view to Parquet and print the path. Filter by date with --where."""
    options = {"all_history": args.all_history, "single_file": args.single_file}
    print(
        sql_access.export_selection(
            warehouse, args.table, args.fields, args.where, **options
        )
    )


@_register_command("export-query", "sql_file", "--all-history", "--single-file")
def _export_query(warehouse: Warehouse, args: Namespace) -> None:
    """Export the result of a SQL file to Parquet and print the path. Filter by date in the SQL."""
    options = {"all_history": args.all_history, "single_file": args.single_file}
    print(sql_access.export_sql(warehouse, args.sql_file, **options))


@_register_command("publish")
def _publish(warehouse: Warehouse, _: Namespace) -> None:
    """Refresh the plain Parquet copies of both marts and print their paths."""
    paths = publish_plain_marts(warehouse)
    print(paths.prices, paths.stations, sep="\n")


@_register_command("report", "query", "--landing", "--single-file")
def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a named report on the raw tables, export it to Parquet, and print the path."""
    options = {"landing_dir": args.landing} if args.query in LANDING_REPORTS else {}
    result = REPORTS[args.query](warehouse.spark, warehouse.raw_folder, **options)
    folder = warehouse.export_folder
    print(exports.export_rows(result, folder, args.query, single_file=args.single_file))


@_register_command(
    "stream", "job", "landing", "--json-files", "--interval", "--max-files"
)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job on files arriving in a landing folder."""
    checkpoint = f"{warehouse.root}/_checkpoints/{args.job}"
    options = args.max_files, args.interval, args.json_files
    STREAMS[args.job](
        Feed(warehouse.spark, args.landing, checkpoint, *options), warehouse
    )


@_register_command("compact", "--start", "--end")
def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact raw prices and drop exact duplicates for a range of months (default: all)."""
    housekeeping.compact_raw_prices(warehouse, _get_date_window(args))


@_register_command("refresh-sketches", "--start", "--end")
def _refresh_sketches(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the distinct-count sketches for a range of months (default: all)."""
    housekeeping.refresh_distinct_sketches(warehouse, _get_date_window(args))


@_register_command("sample", "target", "--share", "--seed")
def _sample(warehouse: Warehouse, args: Namespace) -> None:
    """Create a development warehouse from a sample of stations, stratified by province."""
    target = Warehouse(warehouse.spark, args.target)
    raw_df = warehouse.raw_prices.scan(full=True)
    sampling.write_station_sample(raw_df, target.raw_prices, args.share, args.seed)
    housekeeping.import_lookups(target, warehouse.raw_folder)


@_register_command("unused-folders")
def _list_unused_folders(warehouse: Warehouse, _: Namespace) -> None:
    """List superseded folders, which are safe to delete when no job is running."""
    for folder in warehouse.unused_folders():
        print(folder)
