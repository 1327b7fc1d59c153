"""The steps of a run: read, validate, reconcile, publish and report."""

import logging
from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession

from acerto.concurrency import run_concurrently
from acerto.errors import ReconciliationError
from acerto.operators.frames import create_literal_df
from acerto.operators.validation import describe_blocking_errors
from acerto.plans.snapshots.loaded import LoadedSnapshots
from acerto.sinks.datasets import write_dataset
from acerto.sinks.results import ResultStore
from acerto.sources.archive import Archive, Snapshot
from acerto.workspace import scratch_space

DONE = "done"
FAILED = "failed"

# Reports written by a run; `unreadable_values` and `entry_types` only if the input has any.
REPORTS = (
    "outcomes",
    "faulty_files",
    "long_lines",
    "unreadable_values",
    "channel_totals",
    "repeated_erp_keys",
    "entry_types",
)

_COUNT_COLUMNS = ("row_count", "equal_rows")

_log = logging.getLogger(__name__)


class Request(NamedTuple):
    """A snapshot to process; lenient mode skips invalid ERP lines and files instead of failing."""

    snapshot: Snapshot
    lenient: bool


class Outcome(NamedTuple):
    """The result of a request. `error` is set if valid input could not be reconciled or written."""

    status: str
    reason: str | None = None
    row_count: int | None = None
    equal_rows: int | None = None
    error: Exception | None = None


def run_snapshots(
    archive: Archive, store: ResultStore, requests: Sequence[Request]
) -> dict[Request, Outcome]:
    """Process the requests and write the run's reports alongside the results.

    All files are read in one pass and validated before anything is published. Each snapshot is
    reconciled once, even if it is requested multiple times. A failed request leaves its snapshot's
    previous results in place and does not affect other requests.
    """
    if not requests:
        return {}
    spark = store.spark
    with scratch_space(
        spark, "run"
    ) as scratch, store.runs().publishing() as report_dir:
        loaded = LoadedSnapshots(
            archive, {request.snapshot for request in requests}, scratch
        )
        validation_errors = {
            request: describe_blocking_errors(
                loaded.checks.get(request.snapshot), request.lenient
            )
            for request in requests
        }
        valid_snapshots = sorted(
            {request.snapshot for request in requests if not validation_errors[request]}
        )
        publish_outcomes = _publish_and_report(
            loaded, valid_snapshots, store, report_dir
        )
        outcomes = {
            request: (
                Outcome(FAILED, reason)
                if reason
                else publish_outcomes[request.snapshot]
            )
            for request, reason in validation_errors.items()
        }
        write_dataset(
            outcomes_to_dataframe(spark, outcomes).coalesce(1), f"{report_dir}/outcomes"
        )
    for request, outcome in outcomes.items():
        _log_outcome(
            request.snapshot, outcome, loaded.checks.get(request.snapshot), report_dir
        )
    return outcomes


def outcomes_to_dataframe(
    spark: SparkSession, outcomes: dict[Request, Outcome]
) -> DataFrame:
    """Convert the outcomes to a DataFrame with one row per snapshot and mode."""
    return create_literal_df(
        spark,
        [
            (
                *snapshot,
                lenient,
                outcome.status,
                outcome.reason,
                outcome.row_count,
                outcome.equal_rows,
            )
            for (snapshot, lenient), outcome in outcomes.items()
        ],
        "marketplace string, report_date string, lenient boolean, status string, reason string, "
        "row_count bigint, equal_rows bigint",
    )


def _publish_and_report(
    loaded: LoadedSnapshots,
    snapshots: Collection[Snapshot],
    store: ResultStore,
    report_dir: str,
) -> dict[Snapshot, Outcome]:
    publish_tasks = [
        partial(_publish, loaded, store, snapshot) for snapshot in snapshots
    ]
    report_tasks = [
        partial(write_dataset, report_df, f"{report_dir}/{name}")
        for name, report_df in loaded.reports(snapshots).items()
    ]
    return dict(
        zip(snapshots, run_concurrently(store.spark, [*publish_tasks, *report_tasks]))
    )


def _publish(
    loaded: LoadedSnapshots, store: ResultStore, snapshot: Snapshot
) -> Outcome:
    try:
        store.replace(snapshot, loaded.reconciled(snapshot))
    except (ReconciliationError, PySparkException, Py4JJavaError) as error:
        return Outcome(FAILED, str(error).strip().partition("\n")[0], error=error)
    catalog_entries = store.catalog([snapshot]).collect()
    row_count, equal_rows = (
        sum(row[name] for row in catalog_entries) for name in _COUNT_COLUMNS
    )
    return Outcome(DONE, row_count=row_count, equal_rows=equal_rows)


def _log_outcome(
    snapshot: Snapshot, outcome: Outcome, validation: Row | None, report_dir: str
) -> None:
    if outcome.status == FAILED:
        _log.error(
            "%s was not reconciled (%s); see %s", snapshot, outcome.reason, report_dir
        )
        return
    if validation.erp_bad_files:
        _log.warning(
            "%s: skipped all or part of %d ERP files; see %s",
            snapshot,
            validation.erp_bad_files,
            report_dir,
        )
    _log.info(
        "%s: %d of %d rows match; see %s",
        snapshot,
        outcome.equal_rows,
        outcome.row_count,
        report_dir,
    )
