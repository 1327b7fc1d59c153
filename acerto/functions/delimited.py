"""Split delimited lines into fields.

`from_csv` requires a fixed column order and does not expose a line's field count. Column order
varies between export files, and the field count is used to validate each line, so lines are split
into arrays instead. The separator is a column, so a single scan can handle all dialects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that represent null in exports.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_INSIDE_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'
_SEPARATOR_THEN_FIELD = rf'<sep>((?:"{_INSIDE_QUOTES}"?)?+[^<sep>]*+)'


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line into unquoted fields. An unclosed quote extends to the end of the line."""
    unquoted_fields = F.transform(_split_raw_fields(line, separator), _unquote)
    return F.when(line.contains('"'), unquoted_fields).otherwise(
        F.split(line, separator)
    )


def count_fields(line: Column, separator: Column) -> Column:
    """Count the fields `split_fields` would return, skipping the split for lines without quotes."""
    separator_count = F.octet_length(line) - F.octet_length(F.replace(line, separator))
    quote_aware_count = F.size(_split_raw_fields(line, separator))
    return F.when(line.contains('"'), quote_aware_count).otherwise(separator_count + 1)


def has_quoted_field(line: Column, separator: Column) -> Column:
    """Return whether any field in the line starts with a quote."""
    return line.startswith('"') | line.contains(F.concat(separator, F.lit('"')))


def ends_inside_quotes(line: Column, separator: Column) -> Column:
    """Return whether the line's last field has an unclosed opening quote."""
    last_field = F.element_at(_split_raw_fields(line, separator), -1)
    return line.contains('"') & last_field.rlike(rf'\A"{_INSIDE_QUOTES}\z')


def without_null_word(field: Column) -> Column:
    """Replace values listed in `NULL_MARKERS` with null."""
    return F.when(~field.isin(*NULL_MARKERS), field)


def _split_raw_fields(line: Column, separator: Column) -> Column:
    pattern = F.replace(F.lit(_SEPARATOR_THEN_FIELD), F.lit("<sep>"), separator)
    return F.regexp_extract_all(F.concat(separator, line), pattern, 1)


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    after_closing_quote = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(
        field.startswith('"'), F.concat(content, after_closing_quote)
    ).otherwise(field)
