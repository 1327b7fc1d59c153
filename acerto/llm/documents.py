"""Schema conventions and helpers shared by all document operators.

A document DataFrame has `doc_id`, `text` and any number of extra columns. All columns are nullable,
and duplicate IDs and rows are allowed. Rows with the same ID and text are the same document.
Operators that add columns preserve the input columns, overwriting any with a result column's name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.llm.execution import with_columns_computed_once


def alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text` by position to avoid name collisions."""
    return docs.toDF(*_get_internal_column_names(docs))


def restore_columns(
    rows: DataFrame, original_df: DataFrame, **results: Column
) -> DataFrame:
    """Undo `alias_extra_columns`, selecting the columns of `original_df` followed by `results`."""
    columns = [
        F.col(internal_name).alias(name)
        for internal_name, name in zip(
            _get_internal_column_names(original_df), original_df.columns
        )
        if name.lower() not in results
    ]
    return rows.select(
        *columns, *[result.alias(name) for name, result in results.items()]
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Hash the ID and text into a 16-byte join key that handles null and duplicate IDs."""
    hash_input = F.concat_ws("\x00", F.col("doc_id").cast("string"), F.lit(""), "text")
    return F.unhex(F.substring(F.sha2(hash_input, 256), 1, 32))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Apply `alias_extra_columns` and add the `doc_key` column."""
    return with_columns_computed_once(alias_extra_columns(docs), doc_key=document_key())


def _get_internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name.lower() in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
