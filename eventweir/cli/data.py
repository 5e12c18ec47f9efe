"""Commands for initializing a warehouse and importing, curating and backfilling data."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from eventweir.cli.common import (
    AddCommand,
    Arguments,
    open_warehouse,
    report_result,
    utc_time,
)
from eventweir.functions.times import utc_now
from eventweir.operators.rules import MAX_INVALID_FRACTION
from eventweir.plans.archive_import import import_archives
from eventweir.plans.backfill import DEFAULT_COMMITS, DEFAULT_WINDOW_ROWS, backfill
from eventweir.plans.curation import curate, scheduled_run_id
from eventweir.plans.run_records import SUCCESS
from eventweir.sources.warehouse import Snapshot, Warehouse, open_tables
from eventweir.tables import EXPORTED_TABLES


def add_commands(add_command: AddCommand) -> None:
    add_command("init", _init).add_argument(
        "tables", nargs="?", help="a folder with one <table>.parquet per table"
    )

    parser = add_command("curate", _curate)
    parser.add_argument("--run-id", help="default: made from the upper bound")
    parser.add_argument("--upper-bound", type=utc_time, help="default: now")
    parser.add_argument(
        "--max-invalid-fraction", type=float, default=MAX_INVALID_FRACTION
    )

    parser = add_command("backfill", _backfill)
    parser.add_argument("--end", type=utc_time, help="default: now")
    parser.add_argument("--window-rows", type=int, default=DEFAULT_WINDOW_ROWS)
    parser.add_argument(
        "--windows-per-commit",
        type=int,
        help=f"default: enough for {DEFAULT_COMMITS} commits",
    )

    parser = add_command("import", _import)
    parser.add_argument("archives", help="a folder of .csv and .csv.gz files")
    parser.add_argument(
        "--max-rows",
        type=int,
        help="only try this many readings, in tables of their own",
    )

    add_command("unlisted", _list_unreferenced_segments)


def _init(spark: SparkSession, arguments: Arguments) -> int:
    """Initialize a warehouse, optionally registering existing tables without copying them."""
    source = (
        open_tables(spark, arguments.tables).existing()
        if arguments.tables
        else Snapshot(spark)
    )
    for table in EXPORTED_TABLES:
        source.verify(table)
    warehouse = Warehouse(spark, arguments.folder).adopt(source, EXPORTED_TABLES)
    registered_tables = [
        table.name for table in EXPORTED_TABLES if source.segments(table)
    ]
    return report_result({"warehouse": warehouse.root, "adopted": registered_tables})


def _curate(spark: SparkSession, arguments: Arguments) -> int:
    """Incrementally curate the records ingested since the last watermarks."""
    upper_bound = arguments.upper_bound or utc_now()
    run_record = curate(
        open_warehouse(spark, arguments),
        arguments.run_id or scheduled_run_id(upper_bound),
        upper_bound,
        max_invalid_fraction=arguments.max_invalid_fraction,
    )
    return report_result(run_record, accepted=run_record["status"] == SUCCESS)


def _backfill(spark: SparkSession, arguments: Arguments) -> int:
    """Backfill the online store from curated readings, resuming where the previous backfill ended."""
    warehouse = open_warehouse(spark, arguments)
    end = arguments.end or utc_now()
    spans = backfill(
        warehouse, end, arguments.window_rows, arguments.windows_per_commit
    )
    return report_result([asdict(span) for span in spans])


def _import(spark: SparkSession, arguments: Arguments) -> int:
    """Import a directory of CSV archives."""
    result = import_archives(
        open_warehouse(spark, arguments), arguments.archives, arguments.max_rows
    )
    return report_result(
        {"readings": result.readings.count, "bad_lines": result.bad_lines.count}
    )


def _list_unreferenced_segments(spark: SparkSession, arguments: Arguments) -> int:
    """List segment directories that are no longer referenced by any table."""
    return report_result(open_warehouse(spark, arguments).unlisted_segments())
