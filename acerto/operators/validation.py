"""Validate a snapshot's files to determine whether it can be reconciled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from acerto.functions.caching import built_once
from acerto.functions.labels import choose
from acerto.functions.money import or_zero
from acerto.marketplaces import MARKETPLACES
from acerto.operators.conversion import unreadable_count
from acerto.sources import csv_files
from acerto.sources.archive import ERP_FOLDER, LEDGER_FOLDER, SNAPSHOT
from acerto.sources.layouts import ERP_LINES, LAYOUTS, Layout


def check_snapshots(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count each snapshot's validation errors and set its `runs_lenient` and `runs_strict` flags.

    Lenient mode tolerates only malformed ERP lines and files. A malformed ledger, a required column
    missing from every file, or an unparseable value would give wrong match results in either mode.
    """
    is_bad_file = (
        csv_files.is_in_table(csv_files.FILES_TABLE) & csv_files.is_faulty_file()
    )
    parse_errors = choose(
        "table", {layout.table: unreadable_count(layout) for layout in layouts}
    )
    file_path = F.concat_ws("/", "folder", "file_name")
    counts = records.groupBy(*SNAPSHOT).agg(
        F.count_if(is_bad_file & (F.col("folder") == ERP_FOLDER)).alias(
            "erp_bad_files"
        ),
        F.count_if(is_bad_file & (F.col("folder") == LEDGER_FOLDER)).alias(
            "feed_bad_files"
        ),
        or_zero(F.sum(parse_errors)).alias("unreadable"),
        F.min(F.when(F.col("error").isNotNull(), file_path)).alias("first_unopenable"),
        _missing_header_sets(ERP_FOLDER).alias("erp_gaps"),
        _missing_header_sets(LEDGER_FOLDER).alias("feed_gaps"),
    )
    ledger_headers = {
        market.name: _required_headers(market.layout) for market in MARKETPLACES
    }
    missing = F.concat(
        F.aggregate("erp_gaps", _required_headers(ERP_LINES), F.array_intersect),
        F.aggregate(
            "feed_gaps", choose("marketplace", ledger_headers), F.array_intersect
        ),
    )
    runs_lenient = (
        F.col("feed_bad_files") + F.size("missing_headers") + F.col("unreadable") == 0
    )
    return counts.withColumn("missing_headers", missing).select(
        *SNAPSHOT,
        "erp_bad_files",
        "feed_bad_files",
        F.size("missing_headers").cast("long").alias("missing_columns"),
        "unreadable",
        runs_lenient.alias("runs_lenient"),
        (runs_lenient & (F.col("erp_bad_files") == 0)).alias("runs_strict"),
        "missing_headers",
        "first_unopenable",
    )


def describe_blocking_errors(result: Row | None, lenient: bool) -> str:
    """Describe why a snapshot cannot run in the given mode, or return an empty string if it can."""
    if result is None:
        return "it has no files"
    errors = {
        "faulty ERP files": 0 if lenient else result.erp_bad_files,
        "faulty ledger files": result.feed_bad_files,
        "missing columns": ", ".join(result.missing_headers),
        "unreadable values": result.unreadable,
    }
    if any(errors.values()):
        errors["cannot open"] = result.first_unopenable
    return "; ".join(f"{error}: {detail}" for error, detail in errors.items() if detail)


def _missing_header_sets(folder: str) -> Column:
    """Collect the distinct sets of headers missing from a folder's files.

    The result stays small because each set is a subset of the few required headers.
    """
    return F.collect_set(F.when(F.col("folder") == folder, F.col("missing_headers")))


@built_once
def _required_headers(layout: Layout) -> Column:
    return F.lit([field.header for field in layout.fields if field.required])
