"""Deduplicate lines or paragraphs across a corpus, keeping the first occurrence.

Each unit is normalised (lowercased, whitespace collapsed) and hashed to a 128-bit digest. The first
occurrence of each digest is kept, ordered by document rank and then by offset. Only digests and
offsets are shuffled. Very frequent lines do not cause data skew: the first occurrence is found with
partial aggregation, and the others are spread across partitions when they are joined to it.

Sentences within a line or paragraph are also treated as units, to catch duplicate passages
embedded in the middle of a line. Short sentences are grouped with the next long sentence.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.llm.documents import (
    document_key,
    with_document_key,
    restore_columns,
    text_or_empty,
)
from acerto.llm.execution import (
    make_batched_udf,
    shuffles_released,
    with_columns_computed_once,
)
from acerto.llm.spans import without_spans
from acerto.operators.joins import lookup_join
from acerto.workspace import scratch_space, staged

MIN_WORDS = 1
SENTENCE_WORDS = 8

# A unit includes its trailing line breaks, so that removing it leaves no empty line.
_UNITS = {
    "line": re.compile(r"[^\n]+\n?"),
    "paragraph": re.compile(r"(?s).+?(?:\n(?:[ \t\r]*\n)+|\Z)"),
}
_SENTENCE_END = re.compile(r"[.!?](?:[ \t]+|(?=[\r\n]))")
_UNITS_TYPE = "array<struct<start: int, end: int, digest: binary>>"


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = MIN_WORDS,
    sentence_words: int | None = SENTENCE_WORDS,
    rank_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Deduplicate units within and across documents, keeping the first occurrence of each.

    Rows with the same ID and text count as one document and get the same result. Null text stays null.

    Args:
        docs: The documents to deduplicate.
        unit: `line`, or `paragraph` for blocks separated by blank lines.
        min_words: Units with fewer words are always kept. By default, only blank units are exempt.
        sentence_words: Minimum word count of a long sentence. None disables sentence deduplication.
        rank_by: Sort keys that order the documents. Nulls sort last; the document hash breaks ties.

    Returns:
        The documents with `kept_text` and `removed_units` columns. Each removed unit has `start`
        and `end` code point offsets into the original text, plus the `first_doc_id` and
        `first_start` of the retained occurrence.
    """
    if unit not in _UNITS or min_words < 1:
        raise ValueError(
            f"a unit is one of {', '.join(_UNITS)}, and has at least one word"
        )
    text = F.make_valid_utf8(text_or_empty())
    spark = docs.sparkSession
    extract_udf = make_batched_udf(
        partial(_extract_units, _UNITS[unit], min_words, sentence_words), _UNITS_TYPE
    )
    rank_cols = [F.col(col) if isinstance(col, str) else col for col in rank_by]
    rank = [expr for col in rank_cols for expr in (col.isNull(), col)]
    rank = F.struct(
        *[expr.alias(f"by_{i}") for i, expr in enumerate([F.lit(0), *rank])]
    )
    ranked_docs = docs.select("doc_id", "text", rank.alias("rank"))
    ranked_docs = with_columns_computed_once(
        ranked_docs, doc_key=document_key(), units=extract_udf(text)
    )
    units = ranked_docs.select("rank", "doc_key", "doc_id", F.inline("units"))
    with scratch_space(spark, "line-dedup") as scratch, shuffles_released(spark):
        units = scratch.staged(units, "units")
        first_occurrences = units.groupBy("digest").agg(
            F.min(F.struct("rank", "doc_key", "start", "doc_id")).alias("first"),
            F.count("*").alias("occurrences"),
        )
        first_occurrences = scratch.staged(
            first_occurrences.filter("occurrences > 1"), "firsts"
        )
        duplicates = staged(
            _find_duplicate_units(units, first_occurrences), "repeated-units"
        )
    affected_text = F.when(F.col("removed").isNotNull(), text)
    return restore_columns(
        with_document_key(docs).join(duplicates, "doc_key", "left"),
        docs,
        kept_text=F.coalesce(
            make_batched_udf(without_spans, "string")(affected_text, "removed"), "text"
        ),
        removed_units=F.coalesce("removed", F.array()),
    )


def _find_duplicate_units(units: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    removed_unit = F.struct(
        "start",
        "end",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
    )
    duplicates = (
        lookup_join(
            units.drop("rank", "doc_id"), first_occurrences, "digest", "occurrences"
        )
        .filter("doc_key <> first.doc_key OR start <> first.start")
        .groupBy("doc_key")
        .agg(F.collect_set(removed_unit).alias("removed"))
    )
    drop_nested_udf = make_batched_udf(
        _drop_nested_units, duplicates.schema["removed"].dataType.simpleString()
    )
    return duplicates.withColumn("removed", drop_nested_udf("removed"))


def _drop_nested_units(removed: list[dict]) -> list[dict]:
    """Sort removed units by offset, dropping sentences nested in a removed line or paragraph."""
    outermost: list[dict] = []
    for unit in sorted(removed, key=lambda unit: (unit["start"], -unit["end"])):
        if not outermost or unit["start"] >= outermost[-1]["end"]:
            outermost.append(unit)
    return outermost


def _extract_units(
    pattern: re.Pattern, min_words: int, sentence_words: int | None, text: str
) -> list[tuple[int, int, bytes]]:
    units = []
    for unit in pattern.finditer(text):
        if len(words := unit[0].lower().split()) >= min_words:
            sentences = _split_sentences(unit, sentence_words) if sentence_words else []
            units += [
                (*unit.span(), words),
                *(sentence for sentence in sentences if sentence[2] != words),
            ]
    return [(start, end, _digest(words)) for start, end, words in units]


def _digest(words: list[str]) -> bytes:
    return hashlib.sha256(" ".join(words).encode()).digest()[:16]


def _split_sentences(
    unit: re.Match, sentence_words: int
) -> Iterator[tuple[int, int, list[str]]]:
    """Split a unit after each long sentence, so boundaries do not depend on a passage's position."""
    text = unit.string
    content_end = unit.start() + len(unit[0].rstrip("\r\n"))
    boundaries = [
        match.end() for match in _SENTENCE_END.finditer(text, unit.start(), content_end)
    ]
    chunk_start, chunk_words = unit.start(), []
    for start, end in zip([chunk_start, *boundaries], [*boundaries, content_end]):
        chunk_words += (words := text[start:end].lower().split())
        if len(words) >= sentence_words:
            yield chunk_start, end, chunk_words
            chunk_start, chunk_words = end, []
