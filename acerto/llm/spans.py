"""Helpers for text spans, stored as arrays of half-open [`start`, `end`) intervals."""

from typing import AnyStr

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.llm.execution import with_columns_computed_once


def with_merged_spans(df: DataFrame, spans: str, output_col: str) -> DataFrame:
    """Add a column of sorted spans in which overlapping and adjacent spans are merged.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    """
    df = with_columns_computed_once(
        df, starts=F.sort_array(f"{spans}.start"), ends=F.sort_array(f"{spans}.end")
    )
    merged_starts = F.filter(
        "starts", lambda start, i: F.nvl(F.get("ends", i - 1) < start, F.lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.nvl(end < F.get("starts", i + 1), F.lit(True))
    )
    merged_spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return with_columns_computed_once(df, **{output_col: merged_spans}).drop(
        "starts", "ends"
    )


def total_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def without_spans(text: AnyStr | None, spans: list[dict] | None) -> AnyStr | None:
    """Remove sorted spans from a string or bytes value. Return None if there are no spans."""
    if not spans:
        return None
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return text[:0].join(text[start:end] for start, end in zip(starts, ends))
