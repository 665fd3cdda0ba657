"""The command line: one command per layer, one for the whole run, and any ready-made job by name."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.bronze.compaction import TARGET_FILE_BYTES, compact
from cartilha.bronze.ingest import changes_since_previous_load, ingest
from cartilha.domain import LANDED_EVENTS, LITERACY_CUTOFF
from cartilha.gold.build import build_gold
from cartilha.jobs import discover_jobs
from cartilha.monitoring.costs import list_superseded_folders
from cartilha.plans.managed import build_managed
from cartilha.plans.medallion import run_medallion
from cartilha.plans.run_log import RUN_LOG, run_history
from cartilha.session import build_session
from cartilha.silver.build import build_silver, list_event_tables
from cartilha.sources.files import generate_timestamped_name
from cartilha.sources.lake import LAYERS, Lake
from cartilha.sources.landing import Landing
from cartilha.sources.managed import ManagedNamespace
from cartilha.sources.manifest import (
    CSV_MANIFEST,
    DEFAULT_MANIFEST,
    Source,
    load_manifest,
)
from cartilha.streaming.archive import archive_landed
from cartilha.streaming.ingest import (
    BATCH_LOG,
    ingest_landing,
    summarize_trigger_overhead,
)
from cartilha.workspace import LakeWorkspace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)
    arguments.command(arguments)


def _run(arguments: Arguments) -> None:
    """Run everything from the sources and the landed files to Gold."""
    lake = _open_lake(arguments)
    landing = _landing(arguments)
    files = landing.stream(lake.spark) if landing else None
    run_id = run_medallion(
        lake,
        arguments.sources,
        files,
        _get_manifest(arguments),
        arguments.run_id,
        arguments.cutoff,
    )
    _write_or_show(
        run_history(lake.ops[RUN_LOG].read()).filter(F.col("run_id") == run_id),
        arguments,
    )


def _history(arguments: Arguments) -> None:
    """Show the stages of the latest runs, with failures and changes in volume."""
    _write_or_show(run_history(_open_lake(arguments).ops[RUN_LOG].read()), arguments)


def _bronze(arguments: Arguments) -> None:
    """Load the batch sources into Bronze."""
    _write_or_show(
        ingest(
            _get_manifest(arguments), arguments.sources, _open_lake(arguments).bronze
        ),
        arguments,
    )


def _events(arguments: Arguments) -> None:
    """Append the newly landed event files to Bronze."""
    lake = _open_lake(arguments)
    table = lake.bronze[LANDED_EVENTS]
    checkpoint = lake.checkpoint(LANDED_EVENTS)
    options = {
        "batch_log": lake.ops[BATCH_LOG],
        "schema": arguments.fields and StructType.fromDDL(arguments.fields),
    }
    ingest_landing(
        _landing(arguments), checkpoint, table, arguments.continuous, **options
    )


def _triggers(arguments: Arguments) -> None:
    """Show the runs of the event ingest, with the time spent on finding files and recording progress."""
    _write_or_show(
        summarize_trigger_overhead(_open_lake(arguments).ops[BATCH_LOG].read()).orderBy(
            F.desc("started_at")
        ),
        arguments,
    )


def _archive(arguments: Arguments) -> None:
    """Copy old, ingested event files into an archive table, and list those that may now leave the landing folder."""
    lake = _open_lake(arguments)
    before = datetime.now(UTC) - timedelta(days=arguments.older_than_days)
    checkpoint = lake.checkpoint(LANDED_EVENTS)
    archive = lake.bronze["landing_archive"]
    _write_or_show(
        archive_landed(
            _landing(arguments),
            checkpoint,
            archive,
            before,
            generate_timestamped_name(),
        ),
        arguments,
    )


def _managed(arguments: Arguments) -> None:
    """Write Bronze and Silver as ordinary managed tables of the session's catalog, instead of into a lake."""
    spark = _get_session(arguments)
    names = (arguments.bronze, arguments.silver)
    bronze, silver = (
        ManagedNamespace(spark, name, arguments.table_format) for name in names
    )
    _write_or_show(
        build_managed(
            _get_manifest(arguments),
            arguments.sources,
            bronze,
            silver,
            arguments.cutoff,
        ),
        arguments,
    )


def _silver(arguments: Arguments) -> None:
    """Rebuild the Silver tables from Bronze and check them."""
    lake = _open_lake(arguments)
    event_tables = [] if arguments.history_only else list_event_tables(lake.bronze)
    _write_or_show(
        build_silver(lake.bronze, lake.silver, event_tables, arguments.cutoff).tables,
        arguments,
    )


def _gold(arguments: Arguments) -> None:
    """Rebuild the indicator, its evolution and the target comparison from Silver."""
    lake = _open_lake(arguments)
    build_gold(lake.silver, lake.gold, LakeWorkspace(lake).directory())


def _changes(arguments: Arguments) -> None:
    """List the rows that differ between the last two loads of a Bronze table."""
    _write_or_show(
        changes_since_previous_load(_open_lake(arguments).bronze[arguments.table]),
        arguments,
    )


def _compact(arguments: Arguments) -> None:
    """Fold a table's small files and merged changes into few large files. Stop its stream first."""
    compact(
        _open_lake(arguments).layers[arguments.layer][arguments.table],
        arguments.by,
        arguments.file_mb * 1024**2,
    )


def _superseded(arguments: Arguments) -> None:
    """List the folders of earlier table versions, which may be expired."""
    _write_or_show(list_superseded_folders(_open_lake(arguments)), arguments)


def _jobs(_: Arguments) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:34} {job.__doc__.splitlines()[0]}")


def _job(arguments: Arguments) -> None:
    """Run a ready-made job on a lake, or straight on a folder of source tables."""
    job = discover_jobs()[arguments.name]
    if arguments.lake and "folder" in signature(job).parameters:
        raise SystemExit(
            f"{arguments.name} builds a lake of its own; give it --sources instead of --lake."
        )
    landing = _landing(arguments)
    corrections = arguments.corrections
    data = arguments.sources or LakeWorkspace(
        _open_lake(arguments), landing, arguments.continuous, corrections
    )
    options = {name: _parse_json_or_text(value) for name, value in arguments.set}
    _write_or_show(job(_get_session(arguments), data, **options), arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="cartilha",
        description="Data jobs for a yearly school literacy assessment.",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Arguments], None], needs_lake: bool = True
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(command=action)
        if needs_lake:
            added.add_argument("--lake", required=True, help="root folder of the lake")
        _add_common_options(added)
        return added

    run = command(_run)
    bronze = command(_bronze)
    silver = command(_silver)
    compaction = command(_compact)
    events = command(_events)
    archive = command(_archive)
    managed = command(_managed, needs_lake=False)
    for layer in ("bronze", "silver"):
        managed.add_argument(
            f"--{layer}",
            default=layer,
            metavar="[CATALOG.]SCHEMA",
            help=f"home of {layer.title()}",
        )
    managed.add_argument(
        "--table-format",
        default="parquet",
        help="any format that the session can write",
    )
    for loading in (run, bronze, managed):
        loading.add_argument(
            "--sources", required=True, help="folder of the source tables"
        )
        listing = loading.add_mutually_exclusive_group()
        listing.add_argument(
            "--manifest",
            help="JSON file that lists the sources, instead of the usual eight",
        )
        listing.add_argument(
            "--csv",
            action="store_true",
            help="the usual sources are CSV downloads, not Parquet",
        )
    for flagging in (run, silver, managed):
        flagging.add_argument(
            "--cutoff",
            type=float,
            default=LITERACY_CUTOFF,
            help="lowest literate score",
        )
    run.add_argument(
        "--run-id", help="id of a stopped run, to skip the stages that it finished"
    )
    _add_landing_options(run, required=False, may_run_on=False)
    _add_landing_options(events, required=True, may_run_on=True)
    events.add_argument(
        "--fields",
        metavar="DDL",
        help="all fields of an event, to add some to the declared ones",
    )
    _add_landing_options(archive, required=True, may_run_on=False)
    archive.add_argument("--older-than-days", type=float, default=7, metavar="DAYS")
    command(_triggers)
    silver.add_argument(
        "--history-only",
        action="store_true",
        help="leave the streamed measurements out",
    )
    command(_gold)
    command(_history)
    command(_changes).add_argument("table", help="name of the Bronze table")
    compaction.add_argument(
        "table", nargs="?", default=LANDED_EVENTS, help="name of the table"
    )
    compaction.add_argument("--layer", default="bronze", choices=LAYERS)
    compaction.add_argument("--by", help="column to partition by, instead of the year")
    compaction.add_argument(
        "--file-mb",
        type=int,
        default=TARGET_FILE_BYTES // 1024**2,
        help="size of the new files",
    )
    command(_superseded)
    command(_jobs, needs_lake=False)

    job = command(_job, needs_lake=False)
    job.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="NAME",
        help="a name from 'cartilha jobs'",
    )
    job.add_argument(
        "--set",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job's parameter",
    )
    data = job.add_mutually_exclusive_group(required=True)
    data.add_argument("--lake", help="root folder of the lake")
    data.add_argument("--sources", help="folder of the source tables")
    _add_landing_options(job, required=False, may_run_on=True)
    job.add_argument(
        "--corrections", help="folder in which corrected event files arrive, bundled"
    )
    return parser


def _add_common_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("session and output")
    group.add_argument("--master", help="Spark master, unless spark-submit names it")
    group.add_argument(
        "--conf",
        type=_pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    group.add_argument(
        "--prefix", default="", help="text before the names of the lake's namespaces"
    )
    group.add_argument(
        "--format",
        default="parquet",
        choices=("parquet", "orc"),
        help="format of the files written",
    )
    group.add_argument(
        "--output",
        help="new folder for the whole result, instead of printing its first rows",
    )
    group.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to print"
    )


def _add_landing_options(
    parser: ArgumentParser, required: bool, may_run_on: bool
) -> None:
    group = parser.add_argument_group("landed events")
    group.add_argument(
        "--landing", required=required, help="folder in which the event files land"
    )
    group.add_argument(
        "--bundled",
        action="store_true",
        help="they land as Parquet files with a row per event file",
    )
    group.add_argument("--max-files-per-batch", type=int, metavar="FILES")
    if may_run_on:
        group.add_argument(
            "--continuous",
            action="store_true",
            help="run on, looking for files every 10 seconds",
        )


def _pair(text: str) -> tuple[str, str]:
    name, has_value, value = text.partition("=")
    if not has_value:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_json_or_text(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _get_session(arguments: Arguments) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        arguments.master, dict(arguments.conf)
    )


def _open_lake(arguments: Arguments) -> Lake:
    return Lake(
        _get_session(arguments), arguments.lake, arguments.prefix, arguments.format
    )


def _landing(arguments: Arguments) -> Landing | None:
    return (
        Landing(arguments.landing, arguments.bundled, arguments.max_files_per_batch)
        if arguments.landing
        else None
    )


def _get_manifest(arguments: Arguments) -> Sequence[Source]:
    if arguments.manifest:
        return load_manifest(_get_session(arguments), arguments.manifest)
    return CSV_MANIFEST if arguments.csv else DEFAULT_MANIFEST


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.save(arguments.output, arguments.format)
    else:
        result.show(arguments.show, truncate=False)
