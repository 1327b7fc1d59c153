"""Reconcile ERP invoices with marketplace ledgers."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from acerto.catalog import jobs, get_job_options, parse_options
from acerto.errors import ReconciliationError
from acerto.marketplaces import MARKETPLACE_NAMES
from acerto.plans.intake.loading import unpack_snapshot
from acerto.plans.snapshots.jobs import backfill, reconcile_snapshot
from acerto.plans.snapshots.runner import REPORTS
from acerto.session import build_session
from acerto.sinks.datasets import FILE_FORMATS, write_dataset
from acerto.sinks.results import ResultStore
from acerto.sources.archive import open_archive
from acerto.streaming.intake import start_tree_intake

_SUMMARY_ROWS = 1000
_MAX_DISPLAY_CHARS = 100

_log = logging.getLogger("acerto")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except ReconciliationError as error:
        _log.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    archive = argparse.ArgumentParser(add_help=False)
    archive.add_argument("root", help="the archive of delivered files")

    snapshot = argparse.ArgumentParser(add_help=False, parents=[archive])
    snapshot.add_argument("marketplace", type=str.lower, choices=MARKETPLACE_NAMES)
    snapshot.add_argument(
        "--snapshot", help="the snapshot's folder name (default: the greatest)"
    )
    snapshot.add_argument(
        "--lenient", action="store_true", help="skip faulty ERP lines and files"
    )

    published = argparse.ArgumentParser(add_help=False)
    published.add_argument(
        "root", help="the root of the results, by default the archive itself"
    )

    file_format = argparse.ArgumentParser(add_help=False)
    file_format.add_argument("--format", choices=FILE_FORMATS, default="parquet")

    results = argparse.ArgumentParser(add_help=False, parents=[file_format])
    results.add_argument(
        "--results", help="the root of the results (default: the archive)"
    )
    results.add_argument(
        "--combined", action="store_true", help="do not split by verdict"
    )

    parser = argparse.ArgumentParser(prog="acerto", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        added = commands.add_parser(name, help=command.__doc__, parents=parents)
        added.set_defaults(command=command)
        return added

    add(_reconcile, snapshot, results)
    add(_backfill, archive, results)
    add(_unpack, snapshot).add_argument(
        "data_dir", help="a new folder for the row tables"
    )
    intake = add(_intake, archive)
    intake.add_argument(
        "folder", help="where the stream keeps its checkpoint and its tables"
    )
    intake.add_argument(
        "--interval", help="keep running, with a batch every `5 minutes`, say"
    )
    add(_report, published).add_argument("name", choices=REPORTS)
    add(_outputs, published).add_argument("name", nargs="?", help="the output to show")
    add(_superseded, published)
    add(_jobs)
    run = add(_run, file_format)
    run.add_argument(
        "job", choices=jobs(), metavar="job", help="a name listed by `acerto jobs`"
    )
    run.add_argument("input", help="the data folder or archive that the job reads")
    run.add_argument("--output-dir", help="where the job keeps what it writes")
    run.add_argument(
        "--save", help="a new folder for the returned rows (default: show the first)"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of its parameters",
    )
    return parser


def _reconcile(arguments: argparse.Namespace) -> None:
    """Reconcile one snapshot and replace its results."""
    spark = build_session()
    rows = reconcile_snapshot(
        spark,
        arguments.root,
        arguments.marketplace,
        arguments.snapshot,
        arguments.lenient,
        _create_result_store(spark, arguments),
    )
    counts = rows.groupBy("month_name", "is_match").count()
    counts.sort(*counts.columns).show(_SUMMARY_ROWS)


def _backfill(arguments: argparse.Namespace) -> None:
    """Reconcile every snapshot that has no results yet."""
    spark = build_session()
    outputs = backfill(
        open_archive(spark, arguments.root), _create_result_store(spark, arguments)
    )
    outputs.sort(*outputs.columns).show(_SUMMARY_ROWS)


def _unpack(arguments: argparse.Namespace) -> None:
    """Turn one snapshot's files into the row tables that the other jobs read."""
    unpack_snapshot(
        build_session(),
        arguments.root,
        arguments.data_dir,
        arguments.marketplace,
        arguments.snapshot,
        arguments.lenient,
    )


def _intake(arguments: argparse.Namespace) -> None:
    """Load the files that are new in a tree of folders into raw tables."""
    spark = build_session()
    intake = start_tree_intake(
        spark, arguments.root, arguments.folder, arguments.interval
    )
    intake.awaitTermination()


def _report(arguments: argparse.Namespace) -> None:
    """Show a report of the latest run."""
    report = ResultStore(build_session(), arguments.root).report(arguments.name)
    report.sort(*report.columns).show(_SUMMARY_ROWS, truncate=_MAX_DISPLAY_CHARS)


def _outputs(arguments: argparse.Namespace) -> None:
    """List the current outputs by name with their places, or show one."""
    store = ResultStore(build_session(), arguments.root)
    if arguments.name:
        store.open(arguments.name).show(_SUMMARY_ROWS, truncate=_MAX_DISPLAY_CHARS)
    else:
        outputs = store.catalog().select("output_name", "row_count", "location")
        outputs.sort("output_name").show(_SUMMARY_ROWS, truncate=False)


def _superseded(arguments: argparse.Namespace) -> None:
    """List the result folders that later runs have replaced."""
    spark = build_session()
    store = ResultStore(spark, arguments.root)
    for snapshot in open_archive(spark, arguments.root).snapshots():
        for path in store.versions(snapshot).superseded():
            print(path)


def _jobs(_arguments: argparse.Namespace) -> None:
    """List the jobs that can be run by name, with their parameters."""
    for name, job in sorted(jobs().items()):
        options = "".join(f" [{option}]" for option in get_job_options(job))
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}{options}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a job by name."""
    job = jobs()[arguments.job]
    texts = dict(setting.partition("=")[::2] for setting in arguments.set)
    if arguments.output_dir:
        texts["output_dir"] = arguments.output_dir
    options = parse_options(job, texts)
    rows = job(build_session(), arguments.input, **options)
    if arguments.save:
        write_dataset(rows, arguments.save, file_format=arguments.format)
    else:
        rows.show()


def _create_result_store(
    spark: SparkSession, arguments: argparse.Namespace
) -> ResultStore:
    root = arguments.results or arguments.root
    return ResultStore(
        spark, root, arguments.format, split_by_verdict=not arguments.combined
    )
