"""Ingest CSV batches against a data contract and maintain the resulting tables."""

import argparse
import json
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from feedgate.contracts import ContractError
from feedgate.operators import contract_audit
from feedgate.operators.batches import batch_states
from feedgate.operators.quarantine import QUARANTINE_SCHEMA, count_by_rule
from feedgate.plans.compaction import compact
from feedgate.plans.export import export_rejects
from feedgate.plans.ingest import BatchFailed, Ingestion, ingest
from feedgate.plans.load import LoadOptions, SchemaDrift
from feedgate.plans.migration import migrate
from feedgate.plans.replay import replay_quarantine
from feedgate.plans.withdrawal import withdraw
from feedgate.runtime import session_builder
from feedgate.sources.contract_file import read_contracts, read_entries
from feedgate.sources.files import Files
from feedgate.sources.landing import Landing
from feedgate.sources.tables import StoredNames
from feedgate.sources.warehouse import QUARANTINE, ConcurrentWrite, Warehouse

# A command handler returns the process exit code.
_Command = Callable[[SparkSession, argparse.Namespace], int]

_ARGUMENT_HELP = {
    "contract_file": "the JSON contract of all feeds",
    "revised_file": "the JSON contract that the table is to follow",
    "latest_by": "the column whose greatest value tells which row of a key stays",
    "export_folder": "a folder that does not exist yet",
    "cutoff": "the highest batch key to take, compared as text",
    "input_folder": "the landing folder, with batches as FEED/process_date=KEY",
    "output_folder": "the warehouse",
    "feeds": "feed names, separated by commas",
    "feed": "a feed name",
    "batch": "a batch key",
    "table": f"a feed name, or '{QUARANTINE}'",
}
_NAMES_HELP = f"the names in an inherited folder, as OWN=STORED,... for {', '.join(asdict(StoredNames()))}"


def _stored_names(pairs: str) -> StoredNames:
    return StoredNames(**dict(pair.split("=") for pair in pairs.split(",")))


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(Files(spark), args.output_folder, names=args.names)


def _print_rows(df: DataFrame) -> int:
    """Print the rows as sorted JSON lines, fetching one partition at a time, and return the row count."""
    count = 0
    for count, row in enumerate(df.orderBy(*df.columns).toLocalIterator(), start=1):
        print(json.dumps(row.asDict()))
    return count


def _ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Ingest pending batches for the given feeds and print one report line per batch."""
    options = LoadOptions(
        restamp=not args.keep_months,
        joined_keys=args.joined_keys,
        skip_corrupt_files=args.skip_corrupt_files,
        wide_zones=args.wide_zones,
    )
    reports = ingest(
        spark,
        args.contract_file,
        args.cutoff,
        args.input_folder,
        args.output_folder,
        args.feeds,
        names=args.names,
        options=options,
        batches_per_commit=args.batches_per_commit,
        bytes_per_commit=args.bytes_per_commit,
        parallel_feeds=args.parallel_feeds,
        stop_on_error=not args.keep_going,
    )
    for report in reports:
        print(json.dumps(asdict(report)))
    return 1 if any(report.outcome == "failed" for report in reports) else 0


def _status(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the state and file counts of every batch."""
    landing = Landing(Files(spark), args.input_folder)
    _print_rows(batch_states(landing.marker_listing(), landing.file_listing()))
    return 0


def _release(spark: SparkSession, args: argparse.Namespace) -> int:
    """Requeue a feed's failed batches and print their keys."""
    for batch in Landing(Files(spark), args.input_folder).release_failed(
        args.feed, args.cutoff
    ):
        print(batch)
    return 0


def _replay(spark: SparkSession, args: argparse.Namespace) -> int:
    """Repair a feed's quarantined rows and load those that are now valid and not already in the table."""
    warehouse = _create_warehouse(spark, args)
    contract = read_contracts(warehouse.files, args.contract_file)[args.feed]
    recovered_df = replay_quarantine(
        warehouse,
        warehouse.read(QUARANTINE, QUARANTINE_SCHEMA),
        contract,
        int(time.time()),
    )
    print(json.dumps({"feed": args.feed, "recovered_rows": recovered_df.count()}))
    return 0


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> int:
    """Remove a loaded batch from an insert-only feed's table and from the quarantine."""
    warehouse = _create_warehouse(spark, args)
    withdraw(
        warehouse,
        read_contracts(warehouse.files, args.contract_file)[args.feed],
        args.batch,
        int(time.time()),
    )
    return 0


def _compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compact a table's small files."""
    compact(_create_warehouse(spark, args), args.table)
    return 0


def _rejects(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count quarantined rows by feed, month, rule and column."""
    _print_rows(
        count_by_rule(
            _create_warehouse(spark, args).read(QUARANTINE, QUARANTINE_SCHEMA)
        )
    )
    return 0


def _migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Migrate a feed's table to a revised contract and quarantine rows that no longer pass validation."""
    warehouse = _create_warehouse(spark, args)
    old, new = (
        read_contracts(warehouse.files, path)[args.feed]
        for path in (args.contract_file, args.revised_file)
    )
    migrate(warehouse, old, new, args.latest_by, int(time.time()))
    return 0


def _export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Export rejected rows that producers can correct to CSV, along with their rejection reasons."""
    warehouse = _create_warehouse(spark, args)
    contracts = read_contracts(warehouse.files, args.contract_file)
    quarantine_df = warehouse.read(QUARANTINE, QUARANTINE_SCHEMA)
    _print_rows(
        export_rejects(warehouse.files, quarantine_df, contracts, args.export_folder)
        .groupBy("feed")
        .count()
    )
    return 0


def _retired(spark: SparkSession, args: argparse.Namespace) -> int:
    """List directories of superseded files that are past the retention period and can be deleted."""
    for folder in _create_warehouse(spark, args).retired_folders(
        before=int(time.time() - args.days * 86_400) + 1
    ):
        print(folder)
    return 0


def _lint(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print violations in the contract file and exit non-zero if there are any."""
    violations_df = contract_audit.find_violations(
        read_entries(spark, args.contract_file), contract_audit.LOADABLE_TYPES
    )
    violation_count = _print_rows(violations_df)
    errors = read_contracts(Files(spark), args.contract_file).errors()
    for feed, error in errors.items():
        print(json.dumps({"feed": feed, "fault": "unusable", "error": error}))
    return 1 if violation_count or errors else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: _Command, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        if "output_folder" in arguments:
            subparser.add_argument(
                "--names", type=_stored_names, default=StoredNames(), help=_NAMES_HELP
            )
        return subparser

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "contract_file",
        "cutoff",
        "input_folder",
        "output_folder",
        "feeds",
    )
    ingest_parser.add_argument(
        "--keep-months",
        action="store_true",
        help="leave untouched rows of an upsert in their month",
    )
    ingest_parser.add_argument(
        "--joined-keys", action="store_true", help="compare keys as '@'-joined text"
    )
    ingest_parser.add_argument(
        "--skip-corrupt-files", action="store_true", help="pass over unreadable files"
    )
    ingest_parser.add_argument(
        "--wide-zones",
        action="store_true",
        help="accept spelled-out and European zone names",
    )
    ingest_parser.add_argument(
        "--keep-going", action="store_true", help="go on after a batch has failed"
    )
    ingest_parser.add_argument(
        "--batches-per-commit",
        type=int,
        default=Ingestion.batches_per_commit,
        metavar="N",
    )
    ingest_parser.add_argument(
        "--bytes-per-commit", type=int, default=Ingestion.bytes_per_commit, metavar="N"
    )
    ingest_parser.add_argument(
        "--parallel-feeds", type=int, default=Ingestion.parallel_feeds, metavar="N"
    )
    add_command("status", _status, "input_folder")
    add_command("release", _release, "input_folder", "feed", "cutoff")
    add_command("replay", _replay, "contract_file", "output_folder", "feed")
    add_command(
        "withdraw", _withdraw, "contract_file", "output_folder", "feed", "batch"
    )
    add_command("compact", _compact, "output_folder", "table")
    add_command("rejects", _rejects, "output_folder")
    add_command("export", _export, "contract_file", "output_folder", "export_folder")
    add_command(
        "migrate",
        _migrate,
        "contract_file",
        "revised_file",
        "output_folder",
        "feed",
        "latest_by",
    )
    add_command("retired", _retired, "output_folder").add_argument(
        "--days", type=float, default=7, help="the least age"
    )
    add_command("lint", _lint, "contract_file")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active SparkSession, creating one with the library's config if needed."""
    args = _build_parser().parse_args(argv)
    try:
        return args.run(
            SparkSession.getActiveSession() or session_builder().getOrCreate(), args
        )
    except (
        BatchFailed,
        ConcurrentWrite,
        ContractError,
        FileExistsError,
        SchemaDrift,
    ) as error:
        print(error, file=sys.stderr)
        return 1
