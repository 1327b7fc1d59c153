"""Decode delivered files into numbered lines and run file-level validation.

A file's metadata consists of the `FILE_COLUMNS`, its `layout` and `separator`, its `status`, its
`header` with `header_fields` and `header_line_no`, and the `LINE_COUNTS`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.caching import built_once
from acerto.functions.delimited import count_fields, split_fields
from acerto.functions.forms import strip_white_space
from acerto.functions.labels import first_matching_label
from acerto.functions.money import or_zero
from acerto.operators.frames import prevent_filter_pushdown
from acerto.sources import headers
from acerto.sources.archive import SNAPSHOT
from acerto.sources.layouts import LATIN_1

# File read statuses, from worst to best.
IGNORED = "ignored"
UNOPENABLE = "unopenable"
BAD_ENCODING = "bad_encoding"
NO_HEADER = "no_header"
LONG_LINES = "long_lines"
OK = "ok"

FILE_COLUMNS = ("file_id", *SNAPSHOT, "folder", "file_name", "modified_at")
LINE_COUNTS = ("data_lines", "short_lines", "long_lines")

LINES_PER_BLOCK = 5000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def describe_in_memory(files: DataFrame) -> DataFrame:
    """Derive each file's metadata and `lines` array from its `content`, without a shuffle."""
    for columns in _description_steps():
        files = files.withColumns(columns)
    return prevent_filter_pushdown(files, "status")


def split_lines(
    described_files: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode `describe_in_memory` output into `line` and `line_no` rows, at least one per file."""
    exploded_lines = described_files.select(
        *passthrough_columns, F.posexplode_outer("lines").alias("place", "line")
    )
    return exploded_lines.select(
        *passthrough_columns,
        "line",
        (or_zero("place").cast("long") + 1).alias("line_no")
    )


def has_several_blocks() -> Column:
    """Return whether a file's `content` spans multiple blocks in `split_and_repartition_lines`."""
    without_newlines = F.replace(F.col("content").cast("string"), F.lit("\n"))
    return (
        F.octet_length("content") - F.octet_length(without_newlines) >= LINES_PER_BLOCK
    )


def split_and_repartition_lines(
    described_files: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode lines like `split_lines`, repartitioning by block to handle files of any size."""
    lines = F.coalesce("lines", F.array(F.lit("")))
    block_starts = F.sequence(F.lit(1), F.size(lines), F.lit(LINES_PER_BLOCK))
    blocks = F.transform(
        block_starts, lambda start: F.slice(lines, start, LINES_PER_BLOCK)
    )
    line_no = F.col("block_no").cast("long") * LINES_PER_BLOCK + F.col("place") + 1
    return (
        described_files.select(
            *passthrough_columns, F.posexplode(blocks).alias("block_no", "block")
        )
        .repartition("file_id", "block_no")
        .select(
            *passthrough_columns,
            "block_no",
            F.posexplode_outer("block").alias("place", "line")
        )
        .select(*passthrough_columns, "line", line_no.alias("line_no"))
    )


def decoded(content: Column) -> Column:
    """Decode bytes using the layout's encoding, returning null if they are invalid."""
    as_utf_8 = content.cast("string")
    return F.when(headers.encoding() == LATIN_1, F.decode(content, LATIN_1)).when(
        F.col("layout").isNotNull() & F.is_valid_utf8(as_utf_8), as_utf_8
    )


@built_once
def conclusions() -> dict[str, Column]:
    """Derive `header` and `status` from `error`, `header_line`, the counts and `is_garbled`."""
    status_conditions = {
        IGNORED: F.col("layout").isNull(),
        UNOPENABLE: F.col("error").isNotNull(),
        BAD_ENCODING: F.col("is_garbled"),
        NO_HEADER: F.col("header_fields").isNull(),
        LONG_LINES: F.col("long_lines") > 0,
    }
    column_names = split_fields(F.col("header_line"), F.col("separator"))
    return {
        "header": F.transform(column_names, strip_white_space),
        "status": first_matching_label(status_conditions, OK),
    }


@built_once
def _description_steps() -> list[dict[str, Column]]:
    text = decoded(F.col("content"))
    without_bom = F.when(
        F.col("text").startswith(_BYTE_ORDER_MARK), F.substr("text", F.lit(2))
    )
    normalized_text = F.replace(
        without_bom.otherwise(F.col("text")), F.lit("\r\n"), F.lit("\n")
    )
    non_empty_lines = F.col("filled_lines")
    field_counts = F.col("widths")
    header_line = F.get(non_empty_lines, 0)
    header_fields = F.get(field_counts, 0)
    return [
        {"layout": headers.layout_of_file()},
        {"separator": headers.separator(), "text": text},
        {"lines": F.split(normalized_text, "\n")},
        {"filled_lines": F.array_remove("lines", "")},
        {
            "widths": F.transform(
                non_empty_lines, lambda line: count_fields(line, F.col("separator"))
            )
        },
        {
            "is_garbled": field_counts.isNull(),
            "header_line": header_line,
            "header_fields": header_fields,
            "header_line_no": F.array_position("lines", header_line),
            "data_lines": F.when(
                header_fields.isNotNull(), F.size(field_counts) - 1
            ).cast("long"),
            # Sorted by field count, the header follows the short (asc) or long (desc) lines.
            "short_lines": F.array_position(F.sort_array(field_counts), header_fields)
            - 1,
            "long_lines": F.array_position(
                F.sort_array(field_counts, asc=False), header_fields
            )
            - 1,
        },
        conclusions(),
    ]
