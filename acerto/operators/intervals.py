"""Find overlaps between two sets of intervals without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acerto.operators.frames import union_by_name
from acerto.operators.ordered import with_running_aggregates

_BOUNDS = ("start", "stop")


def join_overlapping_intervals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join overlapping intervals, returning their non-boundary columns and the `overlap` length.

    Both inputs need `start` and `stop` columns, and intervals within an input must not overlap.
    Every overlap begins at an interval start, so a sweep line over the sorted starts only needs to
    track the latest interval on each side. An interval may overlap any number on the other side.
    """

    def get_payload_cols(df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in _BOUNDS]

    def build_start_events(df: DataFrame, name: str) -> DataFrame:
        interval = F.struct(*_BOUNDS, *get_payload_cols(df)).alias(name)
        return df.filter(F.col("start") < F.col("stop")).select("start", interval)

    sweep_df = with_running_aggregates(
        union_by_name(
            [
                build_start_events(left, "left_start"),
                build_start_events(right, "right_start"),
            ]
        ),
        order=["start", F.col("left_start").isNull()],
        maxima={"left": "left_start", "right": "right_start"},
    )
    overlap_length = F.least("left.stop", "right.stop") - F.col("start")
    both_have_started = F.col("left").isNotNull() & F.col("right").isNotNull()
    return sweep_df.filter(both_have_started & (overlap_length > 0)).select(
        *[f"left.{name}" for name in get_payload_cols(left)],
        *[f"right.{name}" for name in get_payload_cols(right)],
        overlap_length.alias("overlap"),
    )
