"""The command line: ``python -m forgemart --warehouse FOLDER COMMAND``.

Results are printed as one JSON object per row, or written as Parquet with ``--output``. The exit
status is 0 on success, and 1 if a file was damaged or missing, a refresh or a statement failed, or
a check found a fault.
"""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from forgemart.catalog import ANALYSES, MODELS, STREAMS
from forgemart.jobs import cycle, load, refresh, replay, upkeep
from forgemart.jobs.console import DEFAULT_TIMEOUT_SECONDS, SqlConsole, StatementError
from forgemart.operators import manifest, quality, reports
from forgemart.operators.constraints import count_table_violations
from forgemart.operators.facts import StarFacts
from forgemart.schemas import MANIFEST, RAW_EVENTS
from forgemart.session import build_session
from forgemart.sources.views import warehouse_tables
from forgemart.sources.warehouse import Warehouse
from forgemart.streaming.ingest import watch_landing_folder
from forgemart.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("forgemart").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(arguments.master), arguments.warehouse)
    try:
        result = arguments.command(warehouse, arguments)
    except (StatementError, refresh.StarSchemaError) as problem:
        log.error("%s", problem)
        return 1
    if not isinstance(result, DataFrame):
        return result or 0
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        for row in result.toLocalIterator():
            _print_json(row.asDict(recursive=True))
    return 0


def _bootstrap(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Load the first files into an empty warehouse and publish the star schema."""
    return refresh.bootstrap(warehouse, arguments.landing, arguments.files)


def _seed(warehouse: Warehouse, arguments: Arguments) -> int:
    """Load a list of files."""
    return _get_exit_code(
        load.load_files(warehouse, arguments.landing, arguments.files)
    )


def _load(warehouse: Warehouse, arguments: Arguments) -> int:
    """Load the hourly files of a date window that aren't loaded yet."""
    job = load.reload_window if arguments.force else load.load_window
    return _get_exit_code(
        job(warehouse, arguments.landing, arguments.start, arguments.end)
    )


def _run(warehouse: Warehouse, arguments: Arguments) -> int:
    """Load what a date window still lacks, then bring the star schema up to date."""
    report = cycle.run_cycle(
        warehouse, arguments.landing, arguments.start, arguments.end
    )
    _print_json(report.counts() | asdict(report))
    return 0 if report.succeeded else 1


def _replay(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Store the rejected lines that were delivered again, and count rejections by outcome."""
    deliveries = warehouse.spark.read.parquet(arguments.deliveries)
    replay.replay_repairs(warehouse, deliveries)
    return (
        replay.build_rejection_report(warehouse.snapshot(), deliveries)
        .groupBy("outcome")
        .count()
    )


def _compact(warehouse: Warehouse, arguments: Arguments) -> None:
    """Merge the small files of the raw table."""
    upkeep.compact(warehouse, RAW_EVENTS, arguments.target_mb << 20)


def _unused(warehouse: Warehouse, arguments: Arguments) -> None:
    """List the replaced and abandoned data files that can be deleted."""
    for path in upkeep.list_unused_files(
        warehouse, timedelta(hours=arguments.retain_hours)
    ):
        _print_json({"path": path})


def _watch(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load files as they land."""
    watch_landing_folder(
        warehouse, arguments.landing, arguments.every
    ).awaitTermination()


def _stream(warehouse: Warehouse, arguments: Arguments) -> None:
    """Keep a table current from the Parquet files that appear in a folder."""
    table, start_job = STREAMS[arguments.name]
    feed = read_parquet_stream(warehouse.spark, arguments.feed, table)
    start_job(warehouse, feed, arguments.every).awaitTermination()


def _inspect(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Tell the sound files of a landing folder from the damaged ones, without loading any."""
    return load.inspect_landing_folder(warehouse.spark, arguments.landing)


def _pending(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """List the files of a date window that still have to be loaded."""
    return manifest.pending_files(
        warehouse.read(MANIFEST), arguments.start, arguments.end
    )


def _rebuild(warehouse: Warehouse, arguments: Arguments) -> None:
    """Build the star schema anew from the raw table."""
    refresh.rebuild_star(warehouse, strict=not arguments.lenient)


def _refresh(warehouse: Warehouse, arguments: Arguments) -> None:
    """Add the newly loaded events to the star schema."""
    refresh.refresh_star(warehouse, strict=not arguments.lenient)


def _verify(warehouse: Warehouse, _: Arguments) -> int:
    """Check the loaded data, the star schema and the rules of all seven tables."""
    snapshot = warehouse.snapshot()
    events = snapshot.read(RAW_EVENTS)
    _print_json(quality.verify_load(events, snapshot.read(MANIFEST)).first().asDict())
    _print_json(
        quality.star_quality(events, StarFacts.published(snapshot)).first().asDict()
    )
    broken = (
        count_table_violations(warehouse_tables(warehouse))
        .filter("violations > 0")
        .collect()
    )
    for rule in broken:
        _print_json(rule.asDict())
    return 1 if broken else 0


def _top_repos(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """List the busiest repositories in a range of hours, or of all time."""
    hours = arguments.start or datetime.min, arguments.end or datetime.max
    return reports.top_repos_by_event_count(_read_facts(warehouse), *hours, arguments.n)


def _running_total(warehouse: Warehouse, _: Arguments) -> DataFrame:
    """Show how the events of the 20 busiest repositories add up hour by hour."""
    return reports.repo_hourly_running_total(_read_facts(warehouse))


def _tiers(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Count users per contribution tier on one day, or over all time."""
    if arguments.day:
        return reports.user_contribution_tiers(_read_facts(warehouse), arguments.day)
    return reports.user_tiers(_read_facts(warehouse))


def _merge_rates(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Rank organisations by the share of closed pull requests that they merged."""
    return reports.pr_merge_rate_by_org(_read_facts(warehouse), arguments.min_closed)


def _analyse(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Run one of the analyses of the raw events."""
    return ANALYSES[arguments.name](warehouse.read(RAW_EVENTS))


def _predict(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Fit a model on the events before a time, and apply it from then on."""
    return MODELS[arguments.name](warehouse.read(RAW_EVENTS), arguments.cutoff)


def _sql(warehouse: Warehouse, arguments: Arguments) -> DataFrame:
    """Run a read-only statement over the seven tables."""
    return SqlConsole.over(warehouse).run(arguments.statement, arguments.timeout)


def _read_facts(warehouse: Warehouse) -> StarFacts:
    return StarFacts.published(warehouse.snapshot())


def _get_exit_code(report: load.LoadReport) -> int:
    for file in report.files:
        _print_json(file._asdict())
    return 1 if report.count(load.FAILED) or report.count(load.MISSING) else 0


def _print_json(record: dict) -> None:
    print(json.dumps(record, default=str, ensure_ascii=False))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgemart", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--output", help="a new folder for a report, instead of printing it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run, landing: bool = False) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(command=run)
        if landing:
            options.add_argument(
                "landing", help="the folder in which the hourly files land"
            )
        return options

    for options in (command(_bootstrap, landing=True), command(_seed, landing=True)):
        options.add_argument(
            "files", nargs="*", default=load.SEED_FILES, help="file names"
        )

    loading = command(_load, landing=True)
    loading.add_argument(
        "--force", action="store_true", help="read completed files again"
    )
    for options in (loading, command(_run, landing=True), command(_pending)):
        options.add_argument(
            "--start", type=date.fromisoformat, default=load.DEFAULT_START
        )
        options.add_argument("--end", type=date.fromisoformat, default=load.DEFAULT_END)

    streaming = command(_stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("feed", help="the folder in which the Parquet files appear")
    for options in (command(_watch, landing=True), streaming):
        options.add_argument(
            "--every", help="such as '1 hour'; without it, catch up and stop"
        )
    command(_inspect, landing=True)

    for options in (command(_rebuild), command(_refresh)):
        options.add_argument(
            "--lenient",
            action="store_true",
            help="store unreadable merged values as null",
        )
    command(_verify)

    command(_replay).add_argument(
        "deliveries", help="Parquet: delivery_id, line_id, line_text"
    )
    command(_compact).add_argument(
        "--target-mb", type=int, default=upkeep.TARGET_FILE_BYTES >> 20
    )
    retention = upkeep.RETENTION / timedelta(hours=1)
    command(_unused).add_argument("--retain-hours", type=float, default=retention)

    options = command(_top_repos)
    options.add_argument("--start", type=datetime.fromisoformat)
    options.add_argument("--end", type=datetime.fromisoformat)
    options.add_argument("-n", type=int, default=reports.DEFAULT_TOP_N)
    command(_running_total)
    command(_tiers).add_argument("--day", type=date.fromisoformat)
    command(_merge_rates).add_argument(
        "--min-closed", type=int, default=reports.DEFAULT_MIN_CLOSED
    )

    command(_analyse).add_argument("name", choices=ANALYSES)
    options = command(_predict)
    options.add_argument("name", choices=MODELS)
    options.add_argument("cutoff", type=datetime.fromisoformat)

    options = command(_sql)
    options.add_argument("statement")
    options.add_argument(
        "--timeout", type=float, default=DEFAULT_TIMEOUT_SECONDS, help="seconds"
    )
    return parser
