"""Resolve a file's dialect and column positions from its archive path and header.

These expressions reference a file's `layout` (the table name for its export type) and its `header`
(the array of its trimmed column names).
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from acerto.functions.caching import built_once
from acerto.functions.labels import choose
from acerto.marketplaces import MARKETPLACES
from acerto.sources.archive import ERP_FOLDER, is_input_file
from acerto.sources.layouts import ERP_LINES, LAYOUTS, Field, Layout

Layouts = tuple[Layout, ...]


@built_once
def layout_of_file() -> Column:
    """Return the `layout` of an archive file, or null if it is not an input file."""
    ledger_table = choose(
        "marketplace", {market.name: market.layout.table for market in MARKETPLACES}
    )
    layout_table = F.when(F.col("folder") == ERP_FOLDER, ERP_LINES.table).otherwise(
        ledger_table
    )
    return F.when(is_input_file(), layout_table)


@built_once
def encoding() -> Column:
    """Return the file's character encoding."""
    return _by_layout(lambda layout: layout.encoding, LAYOUTS)


@built_once
def separator() -> Column:
    """Return the file's field delimiter."""
    return _by_layout(lambda layout: layout.separator, LAYOUTS)


@built_once
def missing_headers(layouts: Layouts = LAYOUTS) -> Column:
    """Return the required headers missing from the file, or null if it has no header row."""

    def find_missing(layout: Layout) -> Column:
        required_fields = [field for field in layout.fields if field.required]
        return F.array(
            *[
                F.when(_field_position(field) < 0, field.header)
                for field in required_fields
            ]
        )

    return F.when(
        F.col("header").isNotNull(), F.array_compact(_by_layout(find_missing, layouts))
    )


@built_once
def unknown_headers(layouts: Layouts = LAYOUTS) -> Column:
    """Return the file's distinct headers that its layout does not declare."""
    declared_headers = _by_layout(
        lambda layout: F.lit([field.header for field in layout.fields]), layouts
    )
    return F.array_except("header", declared_headers)


@built_once
def declared_positions(layouts: Layouts) -> dict[str, Column]:
    """Map each declared column to its 0-based position in the file, or -1 or null if absent."""
    positions: dict[str, dict[str, Column]] = {}
    for layout in layouts:
        for field in layout.fields:
            positions.setdefault(field.name, {})[layout.table] = _field_position(field)
    return {name: choose("layout", by_layout) for name, by_layout in positions.items()}


@built_once
def other_positions(layouts: Layouts) -> Column:
    """Return each undeclared `header` and its index (`place`), or null if the layout drops them."""
    keeps_other_columns = _by_layout(lambda layout: layout.keeps_other_columns, layouts)
    names = F.when(keeps_other_columns, unknown_headers(layouts))

    def add_position(name: Column) -> Column:
        return F.struct(
            name.alias("header"), (F.array_position("header", name) - 1).alias("place")
        )

    return F.transform(names, add_position)


def _by_layout(get_value: Callable[[Layout], Any], layouts: Layouts) -> Column:
    return choose("layout", {layout.table: get_value(layout) for layout in layouts})


@built_once
def _field_position(field: Field) -> Column:
    if field.occurrence == 1:
        return (F.array_position("header", field.header) - 1).cast("int")
    positions = F.transform(
        "header", lambda name, index: F.when(name == field.header, index)
    )
    return F.coalesce(
        F.get(F.array_compact(positions), field.occurrence - 1), F.lit(-1)
    )
