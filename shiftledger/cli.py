"""Command-line interface: ``python -m shiftledger <command>``."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from typing import get_args

from pyspark.sql import SparkSession

from shiftledger.catalog import JOBS, PACKAGES
from shiftledger.functions.dates import Period
from shiftledger.plans.exports.period import EXPORT_PREFIX, export_files
from shiftledger.plans.exports.sync import sync_files
from shiftledger.plans.feeds.damage import split_by_encoding_validity
from shiftledger.plans.imports.from_files import (
    FeedFileError,
    archive_delivery,
    import_delivery,
)
from shiftledger.plans.upkeep.masking import write_masked_copy
from shiftledger.schemas import STORED_TABLES, Feed
from shiftledger.session import build_session
from shiftledger.sources.bucketed import save_bucketed
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.text_writer import superseded_folders
from shiftledger.sources.warehouse import Warehouse

_ARGUMENT_PARSERS = {
    bool: json.loads,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: Period.from_text,
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return 0
    if options.command == "run":
        try:
            options.set = [
                _parse_job_argument(JOBS[options.job], setting)
                for setting in options.set
            ]
        except ValueError as exc:
            parser.error(str(exc))
    try:
        options.action(build_session(options.master), options)
    except FeedFileError as exc:
        print(f"delivery refused, nothing was loaded: {exc}", file=sys.stderr)
        return 1
    return 0


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a warehouse from four existing Parquet tables."""
    warehouse = Warehouse(
        spark, options.warehouse, shards=options.shards, buckets=options.buckets
    )
    Dataset(spark, options.data).seed(warehouse, *STORED_TABLES, adopt=options.adopt)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the four stored tables' latest commit as plain Parquet, partitioned by month."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in STORED_TABLES:
        warehouse.publish(table, options.output)


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load an employee file and an attendance file into a warehouse."""
    entry = import_delivery(
        spark,
        options.warehouse,
        options.folder,
        options.employees,
        options.attendances,
        load_shifts=options.load_shifts,
    )
    print(json.dumps(entry.asDict(), default=str))


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive the raw lines of both feed files in a warehouse for inspection before loading."""
    files = (options.employees, options.attendances)
    delivery_id = archive_delivery(spark, options.warehouse, options.folder, *files)
    print(json.dumps({"delivery_id": delivery_id}))


def _sift(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split the given files into valid and invalid UTF-8 lines."""
    invalid_df = split_by_encoding_validity(
        spark, options.folder, options.files, options.output
    ).damaged
    counts = dict(invalid_df.groupBy("file_name").count().collect())
    print(json.dumps({name: counts.get(name, 0) for name in options.files}))


def _mask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the tables and the archive for a test environment, with keys and names masked."""
    secret = options.secret_file.read_text("utf-8").rstrip("\n")
    write_masked_copy(spark, options.data, options.output, secret)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export all employees and the attendance for a date range as two timestamped files."""
    dates = (options.date_from, options.date_to)
    _print_paths(
        export_files(
            spark, options.warehouse, *dates, options.folder, **_export_options(options)
        )
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import both feed files, export a date range, and report each table's row count."""
    result = sync_files(
        spark,
        options.warehouse,
        options.folder,
        options.employees,
        options.attendances,
        Period(options.date_from, options.date_to),
        options.load_shifts,
        **_export_options(options),
    )
    print(json.dumps(result.entry.asDict(), default=str))
    _print_paths(result.paths)
    print(json.dumps(result.row_counts))


def _export_options(options: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(options, name) for name in ("prefix", "reimportable", "in_parts")
    }


def _print_paths(paths: dict[Feed, str]) -> None:
    print(json.dumps({feed.name: path for feed, path in paths.items()}))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a registered job on a directory of tables."""
    job = JOBS[options.job]
    job_kwargs = dict(options.set)
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    if accepts_output_dir:
        job_kwargs["output_dir"] = options.output
    result_df = job(spark, options.data, **job_kwargs)
    if options.output and not accepts_output_dir:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=60)


def _parse_job_argument(job: Callable, setting: str) -> tuple[str, object]:
    """Parse ``name=value`` using the job's type annotation for that parameter."""
    name, _, raw_value = setting.partition("=")
    annotation = inspect.get_annotations(job).get(name)
    for arg_type in get_args(annotation) or [annotation]:
        if arg_type in _ARGUMENT_PARSERS:
            return name, _ARGUMENT_PARSERS[arg_type](raw_value)
    raise ValueError(f"{job.__name__} has no setting {name!r}")


def _bucket(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the stored tables into a catalog database, bucketed for shuffle-free joins."""
    print(
        save_bucketed(Dataset(spark, options.data), options.database, options.buckets)
    )


def _obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the warehouse directories that the latest commit no longer references."""
    for folder in Warehouse(spark, options.warehouse).obsolete_folders():
        print(folder)


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the monthly exports in a directory that have been superseded by a later export."""
    for folder in superseded_folders(spark, options.folder):
        print(folder)


def _list_jobs() -> None:
    for package in PACKAGES:
        print(package.__doc__)
        for name in package.__all__:
            print(f"  {name:32}{inspect.getdoc(JOBS[name]).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shiftledger")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' offers.")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    init = add_command("init", _init)
    load = add_command("import", _import)
    export = add_command("export", _export)
    sync = add_command("sync", _sync)
    archive = add_command("archive", _archive)
    run = add_command("run", _run)
    bucket = add_command("bucket", _bucket)
    obsolete = add_command("obsolete", _obsolete)
    superseded = add_command("superseded", _superseded)
    publish = add_command("publish", _publish)
    sift = add_command("sift", _sift)
    mask = add_command("mask", _mask)

    init.add_argument(
        "--adopt", action="store_true", help="read the tables in place, do not copy"
    )
    init.add_argument(
        "--shards", type=int, default=1, help="start with so many parts to a month"
    )
    init.add_argument(
        "--buckets", type=int, help="keep daily tables bucketed for joins"
    )
    sift.add_argument("files", nargs="+", help="the names of the files to check")
    mask.add_argument(
        "--secret-file", required=True, type=Path, help="a file with the secret"
    )
    for cmd in (publish, sift, mask):
        cmd.add_argument(
            "--output", required=True, help="the folder for the new tables"
        )
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "--output", help="the folder for what the job writes, or else for its result"
    )
    run.add_argument("--show", type=int, default=20, help="how many rows to print")
    run.add_argument(
        "--set", action="append", default=[], help="a job's argument, as name=value"
    )
    bucket.add_argument("--database", required=True)
    bucket.add_argument(
        "--buckets", type=int, required=True, help="aim for 1 GB of days each"
    )
    for cmd in (init, run, bucket, mask):
        cmd.add_argument(
            "--data", required=True, help="a folder, warehouse or catalog:<database>"
        )
    for cmd in (init, load, export, sync, archive, obsolete, publish):
        cmd.add_argument(
            "--warehouse", required=True, help="the folder of the stored tables"
        )
    for cmd in (load, export, sync, archive, sift, superseded):
        cmd.add_argument(
            "--folder", required=True, help="the folder for exchanging files"
        )
    for cmd in (load, sync, archive):
        cmd.add_argument("--employees", required=True, help="the employee file's name")
        cmd.add_argument(
            "--attendances", required=True, help="the attendance file's name"
        )
    for cmd in (load, sync):
        cmd.add_argument(
            "--load-shifts", action="store_true", help="load schedules and timecards"
        )
    for cmd in (export, sync):
        cmd.add_argument(
            "--from", dest="date_from", required=True, type=date.fromisoformat
        )
        cmd.add_argument("--to", dest="date_to", required=True, type=date.fromisoformat)
        cmd.add_argument(
            "--prefix", default=EXPORT_PREFIX, help="what the file names start with"
        )
        cmd.add_argument(
            "--reimportable", action="store_true", help="write what the import reads"
        )
        cmd.add_argument(
            "--in-parts", action="store_true", help="write folders of smaller files"
        )
    return parser
