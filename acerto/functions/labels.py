"""Labels used to partition results, and helpers for building CASE WHEN expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from acerto.functions.caching import built_once

# Portuguese month names, January to December, and the label for rows without a date.
MONTH_NAMES = (
    "JANEIRO",
    "FEVEREIRO",
    "MARÇO",
    "ABRIL",
    "MAIO",
    "JUNHO",
    "JULHO",
    "AGOSTO",
    "SETEMBRO",
    "OUTUBRO",
    "NOVEMBRO",
    "DEZEMBRO",
)
NO_MONTH = "ERRO"

# Match status labels: EQUAL for rows whose amounts match, DIFFERENT for all others.
EQUAL = "IGUAL"
DIFFERENT = "DIFERENTE"


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, falling back to `otherwise`."""
    return _case_when(
        (condition, label) for label, condition in conditions.items()
    ).otherwise(otherwise)


def choose(key_col: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Map each value of `key_col` to its column or literal in `mapping`, or null if unmapped."""
    key_col = F.col(key_col) if isinstance(key_col, str) else key_col
    return _case_when((key_col == key, value) for key, value in mapping.items())


@built_once
def month_name(day: str) -> Column:
    """Return the Portuguese month name for a date column, ignoring the year."""
    return choose(F.month(day), dict(enumerate(MONTH_NAMES, start=1))).otherwise(
        NO_MONTH
    )


@built_once
def month_folder(day: str) -> Column:
    """Return the month as a directory name that sorts in calendar order, e.g. `03-MARCO`.

    The name is ASCII because a JVM without a UTF-8 locale cannot create non-ASCII local paths.
    """
    months = enumerate(MONTH_NAMES, start=1)
    folders = {
        number: f"{number:02d}-{name.replace('Ç', 'C')}" for number, name in months
    }
    return choose(F.month(day), folders).otherwise(NO_MONTH)


def verdict(is_match: Column) -> Column:
    """Convert a match flag to its match status label."""
    return F.when(is_match, EQUAL).otherwise(DIFFERENT)


def _case_when(branches: Iterable[tuple[Column, Any]]) -> Column:
    first, *rest = branches
    expression = F.when(*first)
    for condition, value in rest:
        expression = expression.when(condition, value)
    return expression
