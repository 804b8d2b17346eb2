"""Command-line interface for running layers, checking status, writing reports and streaming."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from shelfmill.catalog import REPORTS, STREAMS
from shelfmill.layers.bronze import run_bronze
from shelfmill.layers.changes import publish_changes
from shelfmill.layers.gold import WEB_CATALOG, publish_web_catalog, run_gold
from shelfmill.layers.jobs import JobFailed
from shelfmill.layers.run import (
    load_silver,
    get_output_folders,
    recount,
    run_layers,
    read_output_manifests,
)
from shelfmill.plans.extracts import ALL_EXTRACTS, EXTRACTS
from shelfmill.plans.spec import TableSpec
from shelfmill.plans.tables import FACTS, DERIVED_TABLES, TABLES
from shelfmill.session import start_session
from shelfmill.settings import Settings, load_settings
from shelfmill.sources.csv_files import write_csv
from shelfmill.sources.editions import list_superseded_versions
from shelfmill.sources.receipts import IncompleteOutput
from shelfmill.sources.scratch import clear_scratch
from shelfmill.streaming.queries import ingest_bronze_stream

_LOG_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"

log = logging.getLogger(__name__)


class CommandFailed(RuntimeError):
    """An expected command failure, reported without a stack trace."""


def _run(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Run all layers in order."""
    run_layers(spark, settings, options.run_id)


def _bronze(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Ingest the raw sources as CSV."""
    if not settings.own_bronze_dir:
        raise CommandFailed("the settings name no bronze folder that may be written")
    run_bronze(
        spark,
        settings.source_dir,
        settings.bronze_dir,
        _select_tables(settings, options.only),
    )


def _silver(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Cleanse the tables and write them as Parquet."""
    derived_specs = [
        spec for spec in DERIVED_TABLES.values() if spec.name in (options.only or ())
    ]
    load_silver(spark, settings, _select_tables(settings, options.only) + derived_specs)


def _gold(spark: SparkSession, settings: Settings, options: argparse.Namespace) -> None:
    """Publish the joined extracts."""
    names = options.only or [extract.name for extract in ALL_EXTRACTS]
    extracts = [extract for name, extract in EXTRACTS.items() if name in names]
    run_gold(spark, settings.silver_dir, settings.gold_dir, extracts)
    if WEB_CATALOG in names:
        publish_web_catalog(spark, settings.silver_dir, settings.gold_dir)


def _changes(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Publish the rows inserted into and deleted from an extract since an earlier version."""
    current_dir = f"{settings.gold_dir}/{options.name}"
    old_dir = options.earlier or max(
        list_superseded_versions(spark, current_dir), default=None
    )
    if not old_dir:
        raise CommandFailed(f"{options.name} has no earlier edition")
    output_dir = options.output or f"{current_dir}_changes"
    counts = publish_changes(spark, old_dir, options.later or current_dir, output_dir)
    print(f"{counts.inserted} inserted, {counts.deleted} deleted")


def _status(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Show which outputs are complete, with their row counts."""
    manifests = {(m.layer, m.name): m for m in read_output_manifests(spark, settings)}
    mismatches = []
    for layer, name in get_output_folders(settings):
        status = "not written"
        if manifest := manifests.get((layer, name)):
            status = f"{manifest.rows_in} in, {manifest.rows_out} out, run {manifest.attempt.run_id}"
            if (
                options.recount
                and recount(spark, settings, manifest) != manifest.rows_out
            ):
                mismatches.append(f"{layer} {name}")
        print(f"{layer:8}{name:24}{status}")
    if mismatches:
        raise CommandFailed(
            f"these outputs differ from their receipts: {', '.join(mismatches)}"
        )


def _report(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Compute a report or model, and write it to a new folder or show its first rows."""
    report = REPORTS[options.name]
    layer_dirs = {"silver_dir": settings.silver_dir, "gold_dir": settings.gold_dir}
    accepted_params = (
        () if options.from_sources else inspect.signature(report).parameters
    )
    layer_kwargs = {
        name: folder for name, folder in layer_dirs.items() if name in accepted_params
    }
    report_df = report(spark, settings.source_dir, **layer_kwargs)
    if not options.output:
        report_df.show(truncate=False)
    elif options.format == "csv":
        write_csv(report_df, options.output)
    else:
        report_df.write.parquet(options.output)


def _stream(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Incrementally update a table from new source files."""
    STREAMS[options.name](spark, settings.source_dir, options.folder, options.every)


def _follow(
    spark: SparkSession, settings: Settings, options: argparse.Namespace
) -> None:
    """Cleanse the CSV files of a fact table as they land in a folder."""
    (spec,) = _select_tables(settings, [options.name])
    if not spec.works_row_by_row:
        raise CommandFailed("a stream can have neither a mean fill nor a file limit")
    ingest_bronze_stream(spark, options.inbox, spec, options.folder, options.every)


def _select_tables(settings: Settings, names: Sequence[str] | None) -> list[TableSpec]:
    return [spec for spec in settings.tables if not names or spec.name in names]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfmill", description=__doc__)
    parser.add_argument(
        "--settings", required=True, help="the TOML file that names the folders"
    )
    parser.add_argument(
        "--log-dir", type=Path, help="also log to a new file in this local folder"
    )
    levels = ["DEBUG", "INFO", "WARNING", "ERROR"]
    parser.add_argument("--log-level", choices=levels, default="INFO")

    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for action in (
        _run,
        _bronze,
        _silver,
        _gold,
        _changes,
        _status,
        _report,
        _stream,
        _follow,
    ):
        commands[action] = subparsers.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__
        )
        commands[action].set_defaults(action=action)

    name_kwargs = {"metavar": "NAME", "help": "%(choices)s"}
    commands[_run].add_argument(
        "--run-id", help="give the same id again to resume a failed run"
    )
    commands[_bronze].add_argument("--only", nargs="+", choices=TABLES, **name_kwargs)
    silver_tables = [*TABLES, *(spec.name for spec in DERIVED_TABLES.values())]
    commands[_silver].add_argument(
        "--only", nargs="+", choices=silver_tables, **name_kwargs
    )
    commands[_gold].add_argument(
        "--only", nargs="+", choices=[*EXTRACTS, WEB_CATALOG], **name_kwargs
    )
    commands[_changes].add_argument(
        "name", choices=[*EXTRACTS, WEB_CATALOG], **name_kwargs
    )
    commands[_changes].add_argument(
        "--earlier", help="a folder; by default the last one replaced"
    )
    commands[_changes].add_argument(
        "--later", help="a folder; by default the present edition"
    )
    commands[_changes].add_argument(
        "--output", help="by default NAME_changes in the gold folder"
    )
    commands[_status].add_argument(
        "--recount", action="store_true", help="read each output back"
    )
    commands[_report].add_argument("name", choices=REPORTS, **name_kwargs)
    commands[_report].add_argument("--output", help="a folder that does not exist yet")
    commands[_report].add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    commands[_report].add_argument(
        "--from-sources",
        action="store_true",
        help="cleanse on the fly instead of reading Silver",
    )
    commands[_stream].add_argument("name", choices=STREAMS, **name_kwargs)
    commands[_follow].add_argument(
        "name", choices=[fact.name for fact in FACTS], **name_kwargs
    )
    commands[_follow].add_argument(
        "--inbox", required=True, help="where the files land"
    )
    for command in (commands[_stream], commands[_follow]):
        command.add_argument(
            "--folder", required=True, help="holds the table and its checkpoint"
        )
        command.add_argument("--every", help="keep running, such as every '5 minutes'")
    return parser


def _configure_logging(level: str, log_dir: Path | None) -> None:
    logging.basicConfig(format=_LOG_FORMAT)
    package_log = logging.getLogger("shelfmill")
    package_log.setLevel(level)
    if log_dir:
        log_dir.mkdir(parents=True, exist_ok=True)
        handler = logging.FileHandler(
            log_dir / f"shelfmill-{datetime.now(UTC):%Y%m%dT%H%M%S}.log"
        )
        handler.setFormatter(logging.Formatter(_LOG_FORMAT))
        package_log.addHandler(handler)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 0 only if every step succeeded."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        settings = load_settings(options.settings)
    except (OSError, ValueError) as error:
        parser.error(f"cannot use the settings in {options.settings}: {error}")
    _configure_logging(options.log_level, options.log_dir)
    spark = start_session(settings=settings.spark)
    try:
        options.action(spark, settings, options)
    except (CommandFailed, IncompleteOutput) as command_error:
        log.error("%s", command_error)
        return 1
    except JobFailed:
        log.exception("stopped")
        return 1
    finally:
        clear_scratch(spark)
    return 0
