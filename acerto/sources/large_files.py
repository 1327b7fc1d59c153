"""Read files too large to fit in memory as parallel input splits.

A task sees one split of a file and knows neither the header nor the number of preceding lines. Both
are derived from aggregates with a few rows per split, which are joined back to the lines. Only the
aggregates are materialized, so Spark knows their size and broadcasts them if they are small.
Otherwise the split is the join key, which limits skew to one task's input per key.

Spark's text reader strips a byte order mark (BOM) and does not report whether the last line ends in
a newline. Both are inferred by comparing the file size with the total size of its lines and then
corrected, so the lines are identical to those from reading the file in memory.
"""

import codecs
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acerto.functions.delimited import count_fields
from acerto.functions.money import or_zero
from acerto.sources import headers
from acerto.sources.layouts import LATIN_1
from acerto.sources.lines import FILE_COLUMNS, LINE_COUNTS, conclusions, decoded
from acerto.sources.listings import load_listed_files, with_fixed_splits
from acerto.workspace import staged

BOM_BYTES = len(codecs.BOM_UTF8)

_SPLIT_KEY = ["uri", "split"]


class LargeFiles:
    """Split-based reader for folder archive input files, each of which must be larger than a BOM.

    Attributes:
        described: Per-file metadata, equivalent to that from `lines.describe_in_memory`.
    """

    def __init__(self, files: DataFrame) -> None:
        layout = headers.layout_of_file().alias("layout")
        files = files.select(*FILE_COLUMNS, "uri", "size_bytes", "error", layout)
        files = staged(
            files.withColumn("separator", headers.separator()), "large-files"
        )
        self._raw = with_fixed_splits(_read_raw_lines(files))
        self._splits = staged(_compute_split_stats(self._raw, files), "splits")
        files_with_stats = files.join(
            _compute_file_stats(self._lines(files)), "uri", "left"
        )
        self.described = staged(
            files_with_stats.withColumns(conclusions()), "described-files"
        )

    def split_lines(
        self, lookups: Mapping[str, Column], passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Add `lookups` to the file metadata, then split into lines like `lines.split_lines`."""
        lines = self._lines(self.described.withColumns(dict(lookups)))
        return lines.select(*passthrough_columns, "line", "line_no")

    def _lines(self, files: DataFrame) -> DataFrame:
        """Return each `line` with its `line_no` and its file's columns."""
        splits = staged(self._splits.join(files, "uri"), "split-details")
        line_no = F.col("place") + F.col("shift")
        text = decoded(F.col("value"))
        needs_bom = (
            (line_no == 1) & F.col("is_marked") & (headers.encoding() == LATIN_1)
        )
        text = F.concat(
            F.when(needs_bom, codecs.BOM_UTF8.decode(LATIN_1)).otherwise(""), text
        )
        is_terminated = line_no <= F.col("ended_lines")
        line = F.when(is_terminated, F.regexp_replace(text, r"\r\z", "")).otherwise(
            text
        )
        return self._raw.join(splits, _SPLIT_KEY).withColumns(
            {"line": line, "line_no": line_no}
        )


def find_partially_read_files(files: DataFrame) -> DataFrame:
    """Return the `uri` of each file that cannot be read completely because of an error."""
    raw_lines = _read_raw_lines(files, ignoreCorruptFiles=True, ignoreMissingFiles=True)
    files_with_stats = files.join(
        raw_lines.groupBy("uri").agg(_line_bytes().alias("bytes")), "uri", "left"
    )
    unread_bytes = F.col("size_bytes") - or_zero("bytes")
    is_fully_read = F.when(F.col("bytes").isNull(), unread_bytes == 0).otherwise(
        unread_bytes <= BOM_BYTES
    )
    return files_with_stats.filter(~is_fully_read).select("uri")


def _read_raw_lines(files: DataFrame, **options: bool) -> DataFrame:
    """Read each line's `value`, its `split` and an ID (`place`) sequential within the split."""
    reader = files.sparkSession.read.format("text").options(lineSep="\n", **options)
    return load_listed_files(reader, files).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary"),
    )


def _line_bytes() -> Column:
    return F.sum(F.octet_length("value") + 1)


def _compute_split_stats(raw_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each split's line number offset and its file's BOM flag and terminated line count."""
    file_window = Window.partitionBy("uri")
    preceding_window = file_window.orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A BOM leaves three bytes uncounted, and an unterminated last line is overcounted by one.
    size_diff = F.col("size_bytes") - F.sum("bytes").over(file_window)
    splits = raw_lines.groupBy(*_SPLIT_KEY).agg(
        F.count("*").alias("lines"),
        F.min("place").alias("place"),
        _line_bytes().alias("bytes"),
    )
    return splits.join(files, "uri").select(
        *_SPLIT_KEY,
        (or_zero(F.sum("lines").over(preceding_window)) - F.col("place") + 1).alias(
            "shift"
        ),
        (size_diff > 0).alias("is_marked"),
        (F.sum("lines").over(file_window) - F.pmod(-size_diff, F.lit(BOM_BYTES))).alias(
            "ended_lines"
        ),
    )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Compute each file's header and line counts (null if it is undecodable or has no header)."""
    line = F.col("line")
    field_count = F.col("width")
    header = F.col("header")
    file_window = Window.partitionBy("uri")
    field_count_histogram = (
        lines.withColumn(
            "width", F.when(line != "", count_fields(line, F.col("separator")))
        )
        .groupBy("uri", "width", line.isNull().alias("is_garbled"))
        .agg(
            F.count("*").alias("frequency"),
            F.min(
                F.when(field_count.isNotNull(), F.struct("line_no", line, field_count))
            ).alias("header"),
        )
        .withColumn("is_garbled", F.max("is_garbled").over(file_window))
        .withColumn(
            "header", F.when(~F.col("is_garbled"), F.min(header).over(file_window))
        )
    )

    def count_lines_where(condition: Column) -> Column:
        return F.when(
            header.isNotNull(), or_zero(F.sum(F.when(condition, F.col("frequency"))))
        )

    line_counts = field_count_histogram.groupBy("uri", "is_garbled", "header").agg(
        (count_lines_where(field_count.isNotNull()) - 1).alias("data_lines"),
        count_lines_where(field_count < header.width).alias("short_lines"),
        count_lines_where(field_count > header.width).alias("long_lines"),
    )
    return line_counts.select(
        "uri",
        "is_garbled",
        header.line.alias("header_line"),
        header.width.alias("header_fields"),
        header.line_no.alias("header_line_no"),
        *LINE_COUNTS,
    )
