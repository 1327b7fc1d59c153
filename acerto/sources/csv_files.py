"""Read delivered CSV files into raw rows, resolving columns from each file's own header.

Spark's CSV reader matches columns by position across files, which silently swaps values when an
export reorders its columns, and it cannot report the file and line number of a malformed line.
Here one scan decodes, splits and validates files of all dialects, using only built-in expressions.

The scan produces *records*, each tagged with its target `table`. Partitioning the output by that
column produces the raw tables and the error reports in a single write.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acerto.functions.caching import built_once
from acerto.functions.delimited import split_fields, without_null_word
from acerto.functions.labels import first_matching_label
from acerto.operators.frames import union_by_name
from acerto.sources import headers, lines
from acerto.sources.archive import ERP_FOLDER, SNAPSHOT, is_input_file
from acerto.sources.headers import Layouts
from acerto.sources.large_files import BOM_BYTES, LargeFiles
from acerto.sources.layouts import LAYOUTS, Layout
from acerto.sources.lines import FILE_COLUMNS, IGNORED, LINE_COUNTS, LONG_LINES, OK

# Folder archive files above this size are never loaded fully into memory.
LARGE_FILE_SETTING = "acerto.files.largeFileBytes"
LARGE_FILE_BYTES = 64 * 1024 * 1024

# Target tables for records other than accepted lines, which go to their layout's table.
FILES_TABLE = "files"
LONG_LINES_TABLE = "long_lines"
REJECTED_LINES_TABLE = "rejected_lines"
TABLES = (
    FILES_TABLE,
    LONG_LINES_TABLE,
    REJECTED_LINES_TABLE,
    *[layout.table for layout in LAYOUTS],
)

_FILE_METADATA_COLUMNS = (
    "layout status error long_lines separator header_fields header_line_no".split()
)


def describe_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its `layout`, `status`, `header` and line counts."""
    small_files, large_files = _separate_by_size(files)
    metadata_dfs = [
        lines.describe_in_memory(small_files),
        *([large_files.described] if large_files else []),
    ]
    columns = [*FILE_COLUMNS, "layout", "status", *LINE_COUNTS, "header"]
    return union_by_name(df.select(*columns) for df in metadata_dfs)


def read_lines(
    files: DataFrame, lookups: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return every `line` with its `line_no` and file metadata, with at least one row per file.

    `lookups` are additional columns computed once per file from its metadata.
    """
    small_files, large_files = _separate_by_size(files)
    lookups = dict(lookups or {})
    passthrough_columns = [*FILE_COLUMNS, *_FILE_METADATA_COLUMNS, *lookups]

    def add_metadata(df: DataFrame) -> DataFrame:
        return lines.describe_in_memory(df).withColumns(lookups)

    line_dfs = (
        [large_files.split_lines(lookups, passthrough_columns)] if large_files else []
    )
    # Files stored in a table can be any size, so repartition multi-block files across tasks.
    if (
        not _is_splittable(files)
        and not small_files.filter(lines.has_several_blocks()).isEmpty()
    ):
        multi_block_files = add_metadata(small_files.filter(lines.has_several_blocks()))
        line_dfs.append(
            lines.split_and_repartition_lines(multi_block_files, passthrough_columns)
        )
        small_files = small_files.filter(~lines.has_several_blocks())
    return union_by_name(
        [lines.split_lines(add_metadata(small_files), passthrough_columns), *line_dfs]
    )


def read_records(files: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return one record per data line, plus one per file so that empty files are included.

    Every record has its `table` and its file's columns and `status`. A file record has the
    `long_lines` count, the `missing_headers` and any `error` from opening the file. A line record
    has its `line_no` and, as strings, every column declared in `layouts`. If the line has too many
    fields, it also has the `line_text` and the `header_fields` and `line_fields` counts.
    """
    # Resolve headers once per file, so that lines carry only the column positions.
    all_lines = read_lines(files, _build_header_lookups(layouts))
    # A file's first line is never data, so its row is reused as the file record.
    is_data = (F.col("line_no") > F.col("header_line_no")) & (F.col("line") != "")
    return (
        all_lines.filter(is_data | (F.col("line_no") == 1))
        .withColumns(
            {name: F.when(is_data, F.col(name)) for name in ("line", "line_no")}
        )
        .withColumn("fields", split_fields(F.col("line"), F.col("separator")))
        .select(
            *_record_columns(),
            *map(_declared_field, headers.declared_positions(layouts)),
        )
    )


def is_in_table(table: str) -> Column:
    """Return whether a record belongs to the given table."""
    return F.col("table") == table


@built_once
def is_accepted_line() -> Column:
    """Return whether a record is a line that a lenient run accepts."""
    return F.col("table").isin(*[layout.table for layout in LAYOUTS])


@built_once
def is_faulty_file() -> Column:
    """Return whether a record comes from an input file with some or all rows rejected."""
    return ~F.col("status").isin(OK, IGNORED)


@built_once
def is_rejected_file() -> Column:
    """Return whether a record comes from an input file that is rejected entirely.

    In an ERP file only the long lines are dropped, whereas one long line rejects a whole ledger.
    """
    return is_faulty_file() & (
        (F.col("folder") != ERP_FOLDER) | (F.col("status") != LONG_LINES)
    )


def select_accepted_rows(records: DataFrame, layout: Layout) -> DataFrame:
    """Return a layout's accepted lines with its row table columns and their snapshot."""
    return records.filter(is_in_table(layout.table)).select(
        "file_id",
        *SNAPSHOT,
        *layout.columns,
        F.col("file_name").alias("source_file"),
        F.col("modified_at").alias("received_at"),
        *(["other_columns"] if layout.keeps_other_columns else []),
    )


def faulty_files(records: DataFrame) -> DataFrame:
    """Return partly or fully rejected input files, flagging the latter as `rejected`."""
    return records.filter(is_in_table(FILES_TABLE) & is_faulty_file()).select(
        *FILE_COLUMNS,
        "status",
        "long_lines",
        "error",
        is_rejected_file().alias("rejected"),
    )


def long_lines(records: DataFrame) -> DataFrame:
    """Return the lines that have too many fields, with their file and line number."""
    # Filtering on status lets Spark skip valid files without parsing their lines.
    return records.filter(
        (F.col("status") == LONG_LINES) & is_in_table(LONG_LINES_TABLE)
    ).select(*FILE_COLUMNS, "line_no", "header_fields", "line_fields", "line_text")


def get_large_file_threshold(spark: SparkSession) -> int:
    """Return the size in bytes above which a folder archive file is read in splits."""
    return max(
        int(spark.conf.get(LARGE_FILE_SETTING, str(LARGE_FILE_BYTES))), BOM_BYTES
    )


def _is_splittable(files: DataFrame) -> bool:
    return "uri" in files.columns


def _separate_by_size(files: DataFrame) -> tuple[DataFrame, LargeFiles | None]:
    """Return the files to read in memory and the large files to read in splits, if any."""
    if not _is_splittable(files):
        return files.withColumn("error", F.lit(None).cast("string")), None
    is_large = F.col("size_bytes") > get_large_file_threshold(files.sparkSession)
    large_inputs = files.filter(is_large & is_input_file())
    skipped_files = files.filter(is_large & ~is_input_file()).drop("content")
    in_memory_files = union_by_name([files.filter(~is_large), skipped_files])
    return in_memory_files, None if large_inputs.isEmpty() else LargeFiles(large_inputs)


@built_once
def _build_header_lookups(layouts: Layouts) -> dict[str, Column]:
    positions = headers.declared_positions(layouts)
    return {
        **{f"place_of_{name}": position for name, position in positions.items()},
        "other_places": headers.other_positions(layouts),
        "missing_headers": headers.missing_headers(layouts),
    }


@built_once
def _record_columns() -> list[Column]:
    """Return the record columns that do not depend on the layouts being read."""
    is_file = F.col("line_no").isNull()
    line_fields = F.size("fields")
    is_long = line_fields > F.col("header_fields")
    audit_table = first_matching_label(
        {
            FILES_TABLE: is_file,
            LONG_LINES_TABLE: is_long,
            REJECTED_LINES_TABLE: is_rejected_file(),
        }
    )
    extra_fields = F.transform(
        "other_places", lambda entry: F.struct(entry.header, _field_at(entry.place))
    )
    return [
        F.coalesce(audit_table, "layout").alias("table"),
        *map(F.col, (*FILE_COLUMNS, "status", "error", "line_no")),
        *[
            F.when(is_file, F.col(name)).alias(name)
            for name in ("long_lines", "missing_headers")
        ],
        F.when(is_long, F.col("header_fields")).alias("header_fields"),
        F.when(is_long, line_fields).alias("line_fields"),
        F.when(is_long, F.col("line")).alias("line_text"),
        F.map_from_entries(extra_fields).alias("other_columns"),
    ]


@built_once
def _declared_field(name: str) -> Column:
    return _field_at(F.col(f"place_of_{name}")).alias(name)


def _field_at(place: Column) -> Column:
    return without_null_word(F.get("fields", place))
