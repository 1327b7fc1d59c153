"""Parse raw string columns into typed columns and report missing or unparseable values."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.functions.caching import built_once
from acerto.functions.labels import first_matching_label
from acerto.functions.money import MONEY, or_zero
from acerto.operators.frames import prevent_filter_pushdown
from acerto.sources.layouts import Field, Layout


@built_once
def typed_value(field: Field) -> Column:
    """Parse a field. Missing or unparseable values become its default, or null if it has none."""
    value = field.form(F.col(field.name))
    return value if field.default is None else F.coalesce(value, F.lit(field.default))


def parse_rows(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Replace the layout's columns with parsed values, preserving all rows and other columns."""
    input_cols = set(raw_df.columns)
    fields = [
        field for field in layout.fields if field.required or field.name in input_cols
    ]
    return raw_df.withColumns({field.name: typed_value(field) for field in fields})


@built_once
def is_complete(layout: Layout) -> Column:
    """Return whether all columns essential to reconciling a parsed row are non-null."""
    checks = (F.col(name).isNotNull() for name in layout.essential)
    return reduce(operator.and_, checks, F.lit(True))


def parse_complete_rows(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse raw rows and drop those with a null in any essential column."""
    parsed_cols = [
        field.name for field in layout.checked_fields if field.name in layout.essential
    ]
    return prevent_filter_pushdown(parse_rows(raw_df, layout), *parsed_cols).filter(
        is_complete(layout)
    )


def first_missing_column(layout: Layout) -> Column:
    """Return the name of a parsed row's first null essential column, or null if there is none."""
    return first_matching_label(
        {name: F.col(name).isNull() for name in layout.essential}
    )


@built_once
def row_amount(layout: Layout) -> Column:
    """Sum the amount columns of a parsed row, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, layout.amounts)).cast(MONEY)


@built_once
def unreadable_count(layout: Layout) -> Column:
    """Count the unparseable fields in a raw row."""
    flags = (_is_unparseable(field).cast("int") for field in layout.checked_fields)
    return reduce(operator.add, flags)


def find_unparseable_values(
    raw_df: DataFrame, layout: Layout, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Count the occurrences of each unparseable value by source file and column."""
    fields = layout.checked_fields
    invalid_df = raw_df.filter(reduce(operator.or_, map(_is_unparseable, fields)))
    parse_errors = invalid_df.select(
        *scope,
        F.lit(layout.table).alias("table_name"),
        "source_file",
        *[
            F.when(_is_unparseable(field), F.col(field.name)).alias(field.name)
            for field in fields
        ],
    )
    id_cols = [*scope, "table_name", "source_file"]
    return (
        parse_errors.unpivot(id_cols, None, "column_name", "value_text")
        .filter(F.col("value_text").isNotNull())
        .groupBy(*id_cols, "column_name", "value_text")
        .agg(F.count("*").alias("occurrences"))
    )


@built_once
def _is_unparseable(field: Field) -> Column:
    text = F.col(field.name)
    return text.isNotNull() & field.form(text).isNull()
