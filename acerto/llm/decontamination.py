"""Detect benchmark contamination in training documents and remove the passages or documents.

The benchmark's word n-grams are broadcast as a hash table. Each document n-gram probes it locally,
and each hash match is verified word for word, so only true matches are shuffled. Only built-in
functions are used.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Null text has
no words. A benchmark item shorter than the n-gram size yields one shorter n-gram, and an item
without words yields none. Items with a null ID still match but are omitted from `item_ids`.
Duplicate items count once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.llm.documents import (
    document_key,
    with_document_key,
    restore_columns,
    text_or_empty,
)
from acerto.llm.execution import with_columns_computed_once
from acerto.llm.spans import total_length, with_merged_spans
from acerto.llm.words import ascii_lower, index_range, extract_words
from acerto.operators.frames import union_by_name
from acerto.operators.joins import BROADCAST_BYTES
from acerto.workspace import scratch_space, staged

WINDOW_WORDS = 10

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Estimated broadcast overhead per row and per array element.
_ROW_BYTES, _VALUE_BYTES = 96, 32


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row of `docs` with the word spans that match benchmark n-grams.

    Args:
        docs: Documents to check. Duplicate rows are each annotated.
        benchmark: Benchmark items with `item_id` and `text` columns.
        window_words: N-gram size in words.
        broadcast_bytes: Size limit per broadcast. A larger benchmark is hash-partitioned into
            shards, and the documents are scanned once per shard.

    Returns:
        The documents with `n_words`, `n_hit` (number of words covered by matching n-grams),
        `hit_spans` (merged spans as zero-based word offsets), `item_ids` (sorted) and
        `contaminated`.
    """
    annotated_df = _with_contamination_hits(
        docs, benchmark, window_words, broadcast_bytes
    )
    return restore_columns(
        annotated_df,
        docs,
        n_words=F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long"),
        n_hit=F.coalesce("n_hit", F.lit(0)).cast("long"),
        hit_spans=F.coalesce("hit_spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.col("n_hit").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram."""
    annotated_df = _with_contamination_hits(
        docs, benchmark, window_words, broadcast_bytes
    )
    return restore_columns(annotated_df.filter(F.col("n_hit").isNull()), docs)


def cut_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove contaminated spans from `text`, preserving all rows and the remaining text."""
    df = _with_contamination_hits(docs, benchmark, window_words, broadcast_bytes)
    text, spans = F.col("text"), F.col("hit_spans")
    sep_word_pairs = F.zip_with(
        F.split(text, _WORD),
        extract_words(text, _WORD),
        lambda sep, word: F.array(sep, word),
    )
    df = with_columns_computed_once(
        df, pieces=F.when(spans.isNotNull(), F.flatten(sep_word_pairs))
    )
    # Separators and words alternate, so word n is at index 2n + 1 of `pieces`.
    starts = F.array_prepend(F.transform(spans, lambda span: 2 * span["end"]), 0)
    ends = F.array_append(
        F.transform(spans, lambda span: 2 * span["start"] + 1), F.size("pieces")
    )
    slices = F.zip_with(
        starts, ends, lambda start, end: F.slice("pieces", start + 1, end - start)
    )
    clean_text = F.when(spans.isNull(), text).otherwise(
        F.array_join(F.flatten(slices), "")
    )
    return restore_columns(df.withColumn("text", clean_text), docs)


def _with_contamination_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Add `doc_key`, then join `n_hit`, `hit_spans` and `item_ids` (null for clean documents)."""
    if window_words < 1:
        raise ValueError("a window has at least one word")
    with scratch_space(docs.sparkSession, "benchmark") as scratch:
        ngrams_df = scratch.staged(
            _build_benchmark_windows(benchmark, window_words), "windows"
        )
        num_elements = F.size("window") + F.size("item_ids")
        ngram_bytes = (
            F.octet_length(F.concat_ws("", "window")) + _VALUE_BYTES * num_elements
        )
        total_bytes, lengths = ngrams_df.agg(
            F.sum(ngram_bytes + _ROW_BYTES), F.collect_set(F.size("window"))
        ).first()
        num_shards = math.ceil((total_bytes or 1) / broadcast_bytes)
        shard_id = F.pmod(F.hash("window"), F.lit(num_shards))
        doc_ngrams_df = _build_document_windows(docs, sorted(lengths))
        matches_df = union_by_name(
            _find_matching_windows(doc_ngrams_df, ngrams_df.filter(shard_id == n))
            for n in range(num_shards)
        )
        hits_df = staged(_aggregate_hits_by_document(matches_df), "benchmark-hits")
    hit_bytes = _VALUE_BYTES * (F.size("hit_spans") + F.size("item_ids")) + _ROW_BYTES
    can_broadcast = (hits_df.agg(F.sum(hit_bytes)).first()[0] or 0) <= broadcast_bytes
    return with_document_key(docs).join(
        F.broadcast(hits_df) if can_broadcast else hits_df, "doc_key", "left"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items_df = with_columns_computed_once(
        benchmark.select("item_id", "text"), words=_normalised_words()
    )
    length = F.least(F.size("words"), F.lit(window_words))
    return (
        _explode_window_starts(
            items_df.withColumn("length", length).filter(F.col("length") > 0)
        )
        .groupBy(_slice_window().alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _build_document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    df = with_columns_computed_once(
        docs.select("doc_id", "text"), doc_key=document_key(), words=_normalised_words()
    )
    return _explode_window_starts(
        df.withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
    )


def _find_matching_windows(
    doc_ngrams_df: DataFrame, benchmark_ngrams_df: DataFrame
) -> DataFrame:
    """Join document and benchmark n-grams on hash, then compare words to rule out collisions."""
    lookup_df = benchmark_ngrams_df.groupBy(F.xxhash64("window").alias("hash")).agg(
        F.collect_list(F.struct("window", "item_ids")).alias("entries")
    )
    return (
        doc_ngrams_df.join(
            F.broadcast(lookup_df), F.xxhash64(_slice_window()) == F.col("hash")
        )
        .select("doc_key", "start", _slice_window().alias("seen"), F.inline("entries"))
        .filter(F.col("seen") == F.col("window"))
        .select(
            "doc_key",
            "start",
            (F.col("start") + F.size("window")).alias("end"),
            "item_ids",
        )
    )


def _aggregate_hits_by_document(matches_df: DataFrame) -> DataFrame:
    doc_hits_df = matches_df.groupBy("doc_key").agg(
        F.collect_set(F.struct("start", "end")).alias("hits"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
            "item_ids"
        ),
    )
    return with_merged_spans(doc_hits_df, "hits", "hit_spans").select(
        "doc_key",
        total_length(F.col("hit_spans")).alias("n_hit"),
        "hit_spans",
        "item_ids",
    )


def _normalised_words() -> Column:
    return extract_words(ascii_lower(text_or_empty()), _WORD)


def _explode_window_starts(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "start", F.explode(index_range(F.size("words") - F.col("length") + 1))
    )


def _slice_window() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("length"))
