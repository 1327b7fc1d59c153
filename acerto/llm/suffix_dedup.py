"""Remove every span of text covered by long byte strings that occur more than once.

This is the exact-substring deduplication of Lee et al., "Deduplicating Training Data Makes Language
Models Better" (2022), with suffix arrays of bounded size. A *window* is a `min_bytes`-byte
substring of a document. It is a duplicate if the same bytes start at any other position.

1. Prefilter. Equal windows have the same anchor, so text whose anchors are unique needs no suffix
   array. The rest is split into passages, which are sharded so that similar ones are colocated.
2. Within shards. A suffix array and its LCP array identify the duplicate windows in each shard.
3. Across shards. A window that is unique in its shard is routed to another shard that indexes its
   hash, and is looked up in that suffix array by binary search. This avoids comparing all pairs
   of shards.

The result is exact: hashes are used only for routing, and byte comparison confirms every duplicate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acerto.llm.documents import with_document_key, restore_columns, text_or_empty
from acerto.llm.execution import make_batched_udf, shuffles_released
from acerto.llm.spans import total_length, with_merged_spans, without_spans
from acerto.llm.suffix_array import (
    build_lcp_array,
    contains_windows,
    build_suffix_array,
    compute_window_anchors,
    window_hashes,
)
from acerto.operators.joins import lookup_join
from acerto.operators.ordered import with_running_aggregates
from acerto.workspace import ScratchFolder, checkpoint_eagerly, scratch_space, staged

MIN_BYTES = 200
SHARD_BYTES = 2**19

# A passage's window count is capped at the shard size divided by this, which keeps shards bounded.
_PASSAGES_PER_SHARD = 8

# Long documents are prefiltered in chunks of this many windows.
_SCREENED_WINDOWS = 2**16

# A run of windows is the half-open range [`start`, `end`) of their start positions.
_RUN_SCHEMA = "doc_key binary, start long, end long"
_PASSAGES_TYPE = "array<struct<start: long, end: long, anchors: array<long>>>"
_LOOKUP_SCHEMA = "shard long, doc_key binary, start long, bytes binary"
_REPEATS_FIELD = "repeats array<struct<doc_key: binary, start: long, end: long>>"
_SEARCH_RESULT_SCHEMA = f"{_REPEATS_FIELD}, missed array<struct<hash: long>>"
_SHARD_SCHEMA = f"""
    shard long,
    passages array<struct<doc_key: binary, start: long, bytes: binary>>,
    {_REPEATS_FIELD},
    listed array<struct<place: int, hash: long, alone: boolean>>
"""


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove all bytes covered by a duplicate window, from every occurrence including the first.

    Texts are encoded as UTF-8, with null treated as empty. Matching windows may overlap or be in
    the same document, but a window never spans two documents. Duplicates are detected on the
    original input. All windows of a duplicated row count as duplicates.

    Args:
        docs: The input documents.
        min_bytes: The window length in bytes.
        shard_bytes: Bytes of text per suffix array. A task needs about 100 times this much
            memory. Does not affect the result.

    Returns:
        The documents with `n_bytes`, `n_removed`, `removed_spans` (merged byte ranges) and
        `kept_bytes`, which is binary because a span boundary can split a multibyte character.
    """
    if min_bytes < 1 or shard_bytes < _PASSAGES_PER_SHARD:
        raise ValueError("windows and shards cannot be empty")
    keyed_docs = with_document_key(docs).withColumn(
        "bytes", text_or_empty().cast("binary")
    )
    texts = keyed_docs.select("doc_key", "bytes")
    spark = docs.sparkSession
    with scratch_space(spark, "suffix-dedup") as scratch, shuffles_released(spark):
        with scratch_space(spark, "suffix-screen") as prefilter_scratch:
            passages = _find_candidate_passages(
                texts, min_bytes, shard_bytes, prefilter_scratch
            )
            passages = scratch.staged(passages, "passages")
        with scratch_space(spark, "suffix-shards") as index_scratch:
            shards = scratch.staged(
                _build_shard_indexes(texts, passages, min_bytes, index_scratch),
                "shards",
            )
        within_shard_runs = shards.select(F.inline("repeats"))
        cross_shard_runs = _find_cross_shard_duplicates(
            shards, min_bytes, shard_bytes, scratch
        )
        removed_spans = staged(
            _merge_runs_into_spans(
                within_shard_runs.unionByName(cross_shard_runs), min_bytes
            ),
            "repeated-spans",
        )
    spans = F.coalesce("spans", F.array())
    affected_text = F.when(F.col("spans").isNotNull(), F.col("bytes"))
    return restore_columns(
        keyed_docs.join(removed_spans, "doc_key", "left"),
        docs,
        n_bytes=F.length("bytes").cast("long"),
        n_removed=total_length(spans),
        removed_spans=spans,
        kept_bytes=F.coalesce(
            make_batched_udf(without_spans, "binary")(affected_text, "spans"), "bytes"
        ),
    )


def _find_candidate_passages(
    texts: DataFrame, width: int, shard_bytes: int, scratch: ScratchFolder
) -> DataFrame:
    """Return the runs of windows with duplicate anchors, with their `anchors` and `shard`."""
    anchor_runs = texts.mapInArrow(
        partial(_generate_anchor_runs, width=width), f"{_RUN_SCHEMA}, anchor long"
    )
    runs_by_doc = (
        _keep_shared_anchors(anchor_runs, scratch, "runs")
        .groupBy("doc_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "anchor"))).alias(
                "runs"
            ),
            F.count("*").alias("occurrences"),
        )
    )
    merge_runs_udf = make_batched_udf(
        partial(_merge_adjacent_runs, most=shard_bytes // _PASSAGES_PER_SHARD),
        _PASSAGES_TYPE,
    )
    # Two copies are enough to detect a duplicated row, however many times it occurs.
    copies = F.when(F.col("occurrences") > F.size("runs"), F.lit([1, 2])).otherwise(
        F.lit([1])
    )
    passages = runs_by_doc.withColumn("copy", F.explode(copies)).select(
        "doc_key",
        "copy",
        F.inline(merge_runs_udf("runs.start", "runs.end", "runs.anchor")),
    )
    sized_passages = passages.withColumns(
        {
            "least_anchor": F.array_min("anchors"),
            "size": F.col("end") - F.col("start") + width,
        }
    )
    sort_cols = ["least_anchor", "doc_key", "start", "copy"]
    running_totals = with_running_aggregates(
        scratch.staged(sized_passages, "passages"), sort_cols, sums={"filled": "size"}
    )
    shard = F.expr(f"filled DIV {shard_bytes}")
    return running_totals.select(
        "doc_key", "start", "size", "anchors", shard.alias("shard")
    )


def _build_shard_indexes(
    texts: DataFrame, passages: DataFrame, width: int, scratch: ScratchFolder
) -> DataFrame:
    """Index each shard with `_index_shard`, returning one row per shard."""
    anchors = passages.select("shard", F.explode("anchors").alias("anchor")).distinct()
    shared_anchors = _keep_shared_anchors(anchors, scratch, "shard-anchors")
    passages_by_doc = passages.groupBy("doc_key").agg(
        F.collect_list(F.struct("shard", "start", "size")).alias("wanted")
    )
    extract_udf = make_batched_udf(
        _extract_passages, "array<struct<shard: long, start: long, bytes: binary>>"
    )
    passage_texts = texts.dropDuplicates(["doc_key"]).join(passages_by_doc, "doc_key")
    passage_texts = scratch.staged(
        passage_texts.select("doc_key", F.inline(extract_udf("bytes", "wanted"))),
        "text",
    )
    schema = StructType.fromDDL(_SHARD_SCHEMA)
    build_index = partial(_index_shard, width=width, schema=to_arrow_schema(schema))
    shards = passage_texts.groupBy("shard").cogroup(shared_anchors.groupBy("shard"))
    return shards.applyInArrow(
        lambda passage_rows, anchor_rows: build_index(passage_rows, anchor_rows), schema
    )


def _find_cross_shard_duplicates(
    shards: DataFrame, width: int, shard_bytes: int, scratch: ScratchFolder
) -> DataFrame:
    """Find runs of windows that are unique in their shard but occur in another's suffix array."""
    indexed_windows = shards.select("shard", F.inline("listed"))
    hash_routes = indexed_windows.groupBy("hash").agg(
        F.min("shard").alias("first"),
        F.max("shard").alias("last"),
        F.count_if("alone").alias("askers"),
    )
    hash_routes = scratch.staged(
        hash_routes.where("askers > 0 AND first < last"), "homes"
    )
    target_shard = F.when(F.col("shard") == F.col("first"), F.col("last")).otherwise(
        F.col("first")
    )

    def run_lookups(requests: DataFrame, name: str) -> DataFrame:
        lookups = scratch.staged(
            _build_shard_lookups(shards, requests, width), f"{name}-lookups"
        )
        return scratch.staged(
            _run_shard_lookups(shards, lookups, width, shard_bytes), f"{name}-answers"
        )

    unique_windows = indexed_windows.where("alone").drop("alone")
    requests = lookup_join(unique_windows, hash_routes, "hash", "askers").withColumn(
        "target", target_shard
    )
    results = run_lookups(requests, "first")
    # A lookup misses only on a hash collision. Retry against all other shards that index the hash.
    collisions = results.select(F.inline("missed"))
    if not collisions.isEmpty():
        targets = indexed_windows.join(collisions, "hash", "left_semi").selectExpr(
            "hash", "shard AS target"
        )
        requests = unique_windows.join(targets.distinct(), "hash").where(
            "shard <> target"
        )
        results = results.unionByName(run_lookups(requests, "second"))
    return results.select(F.inline("repeats"))


def _build_shard_lookups(
    shards: DataFrame, requests: DataFrame, width: int
) -> DataFrame:
    """Extract the window text at each requested `shard` and `place`, keyed by `target` shard."""
    requests_by_shard = requests.groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("target", "place"))).alias("requests")
    )
    sources = shards.select("shard", "passages").join(requests_by_shard, "shard")
    return sources.mapInArrow(partial(_lookups, width=width), _LOOKUP_SCHEMA)


def _run_shard_lookups(
    shards: DataFrame, lookups: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Run each shard's lookups, replicating hot shards across tasks to limit skew."""
    replica_count = F.ceil(F.sum(F.length("bytes")) / shard_bytes).alias("copies")
    replicas_by_shard = checkpoint_eagerly(lookups.groupBy("shard").agg(replica_count))
    targets = shards.join(replicas_by_shard, "shard").selectExpr(
        "shard AS target",
        "passages AS own",
        "listed.place AS sorted",
        "explode(sequence(0, copies - 1)) AS target_copy",
    )
    salt = F.pmod(F.xxhash64("doc_key", "start"), F.col("copies"))
    lookups = lookups.join(replicas_by_shard, "shard").withColumn("copy", salt)
    schema = StructType.fromDDL(_SEARCH_RESULT_SCHEMA)
    search = partial(_search_shard, width=width, schema=to_arrow_schema(schema))
    grouped = targets.groupBy("target", "target_copy").cogroup(
        lookups.groupBy("shard", "copy")
    )
    return grouped.applyInArrow(lambda shard, queries: search(shard, queries), schema)


def _merge_runs_into_spans(runs: DataFrame, width: int) -> DataFrame:
    byte_span = F.struct("start", (F.col("end") + width - 1).alias("end"))
    spans_by_doc = runs.groupBy("doc_key").agg(
        F.collect_set(byte_span).alias("covered")
    )
    return with_merged_spans(spans_by_doc, "covered", "spans").select(
        "doc_key", "spans"
    )


def _keep_shared_anchors(
    rows: DataFrame, scratch: ScratchFolder, name: str
) -> DataFrame:
    """Keep the rows whose `anchor` occurs more than once."""
    rows = scratch.staged(rows, name)
    shared_anchors = scratch.staged(
        rows.groupBy("anchor").count().where("count > 1"), f"{name}-repeated"
    )
    return lookup_join(rows, shared_anchors, "anchor", "count").drop("count")


class _Passages:
    """Rows of `doc_key`, `start` and `bytes`, concatenated into a single text buffer."""

    def __init__(self, rows: pa.Table) -> None:
        chunks = rows["bytes"].to_pylist()
        sizes = np.array([len(chunk) + 1 for chunk in chunks], np.int64)
        self._rows, self._ends = rows, np.cumsum(sizes)
        self._shifts = rows["start"].to_numpy() - (self._ends - sizes)
        self.text = np.frombuffer(b"\0".join([*chunks, b""]), np.uint8)
        self.room = np.repeat(self._ends - 1, sizes) - np.arange(len(self.text))

    @classmethod
    def of(cls, passages: pa.ListScalar) -> "_Passages":
        """Build the buffer from a stored shard's passages."""
        return cls(pa.Table.from_struct_array(passages.values))

    def in_documents(self, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
        """Convert runs of buffer positions to runs of document positions."""
        row_idx = np.searchsorted(self._ends, starts, side="right")
        keys = self._rows["doc_key"].take(row_idx)
        offsets = self._shifts[row_idx]
        return pa.table(
            {"doc_key": keys, "start": starts + offsets, "end": ends + offsets}
        )

    def marked_runs(self, mask: np.ndarray) -> pa.Table:
        """Return the runs of true values in `mask`, converted to document positions."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        return self.in_documents(boundaries[::2], boundaries[1::2])


def _generate_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split each document's windows into runs that share the same anchor occurrence."""
    for batch in batches:
        runs = [np.empty((4, 0), np.int64)]
        for row_idx, value in enumerate(batch["bytes"]):
            text = np.frombuffer(value.as_buffer(), np.uint8)
            for offset in range(0, len(text) - width + 1, _SCREENED_WINDOWS):
                anchors, is_run_start = compute_window_anchors(
                    text[offset:][: _SCREENED_WINDOWS + width - 1], width
                )
                boundaries = offset + np.append(
                    np.flatnonzero(is_run_start), len(is_run_start)
                )
                runs.append(
                    np.broadcast_arrays(
                        row_idx, boundaries[:-1], boundaries[1:], anchors[is_run_start]
                    )
                )
        rows, *values = np.concatenate(runs, axis=1)
        column_names = ["doc_key", "start", "end", "anchor"]
        yield pa.record_batch([batch["doc_key"].take(rows), *values], column_names)


def _merge_adjacent_runs(
    starts: list[int], ends: list[int], anchors: list[int], most: int
) -> list[dict]:
    """Merge a document's adjacent runs into passages of up to roughly `most` windows."""
    passages: list[dict] = []
    for start, end, anchor in zip(starts, ends, anchors):
        if (
            not passages
            or passages[-1]["end"] < start
            or start - passages[-1]["start"] >= most
        ):
            passages.append({"start": start, "anchors": []})
        passages[-1]["end"] = end
        passages[-1]["anchors"].append(anchor)
    return passages


def _extract_passages(text: bytes, wanted: list[dict]) -> list[tuple]:
    locations = [
        (passage["shard"], passage["start"], passage["size"]) for passage in wanted
    ]
    return [
        (shard, start, text[start : start + size - 1])
        for shard, start, size in locations
    ]


def _index_shard(
    rows: pa.Table, shared: pa.Table, width: int, schema: pa.Schema
) -> pa.Table:
    """Build a shard's suffix array, and record its duplicates (`repeats`) and index (`listed`).

    The index holds the distinct windows whose anchor also occurs in another shard, in suffix order.
    """
    passages = _Passages(rows)
    text, remaining = passages.text, passages.room
    suffix_array = build_suffix_array(text, remaining)
    equals_previous = build_lcp_array(text, remaining, suffix_array, width) == width
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffix_array] = equals_previous | np.append(equals_previous[1:], False)
    distinct_positions = suffix_array[
        ~equals_previous & (remaining[suffix_array] >= width)
    ]
    anchors, is_run_start = compute_window_anchors(text, width)
    is_shared = np.isin(anchors[is_run_start], shared["anchor"].to_numpy())[
        np.cumsum(is_run_start) - 1
    ]
    positions = distinct_positions[is_shared[distinct_positions]]
    hashes = window_hashes(text, width)[positions]
    tables = [
        rows.select(["doc_key", "start", "bytes"]),
        passages.marked_runs(is_duplicate),
        pa.table(
            {"place": positions, "hash": hashes, "alone": ~is_duplicate[positions]}
        ),
    ]
    return pa.table(
        [rows["shard"][:1], *map(_to_singleton_list_array, tables)], schema.names
    ).cast(schema)


def _to_singleton_list_array(table: pa.Table) -> pa.ListArray:
    columns = [column.combine_chunks() for column in table.columns]
    structs = pa.StructArray.from_arrays(columns, table.column_names)
    return pa.ListArray.from_arrays([0, len(table)], structs)


def _lookups(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Yield the requested windows by target shard, merging consecutive ones into a single chunk."""
    for batch in batches:
        for stored_passages, requests in zip(batch["passages"], batch["requests"]):
            passages = _Passages.of(stored_passages)
            targets, positions = (
                field.to_numpy() for field in requests.values.flatten()
            )
            is_run_start = np.append(
                True, (np.diff(targets) != 0) | (np.diff(positions) != 1)
            )
            starts, ends = (
                positions[is_run_start],
                positions[np.roll(is_run_start, -1)] + 1,
            )
            chunks = [
                passages.text[start : end + width - 1].tobytes()
                for start, end in zip(starts, ends)
            ]
            runs = passages.in_documents(starts, ends)
            columns = [
                targets[is_run_start],
                runs["doc_key"],
                runs["start"],
                pa.array(chunks),
            ]
            yield from pa.table(
                columns, ["shard", "doc_key", "start", "bytes"]
            ).to_batches()


def _search_shard(
    shard: pa.Table, lookups: pa.Table, width: int, schema: pa.Schema
) -> pa.Table:
    """Search a shard's suffix array, returning matched runs and the hashes of unmatched windows."""
    queries = _Passages(lookups)
    is_window = queries.room >= width
    is_found = np.zeros(len(queries.text), bool)
    text = _Passages.of(shard["own"][0]).text
    suffix_array = shard["sorted"][0].values.to_numpy()
    is_found[is_window] = contains_windows(
        text, suffix_array, queries.text, np.flatnonzero(is_window), width
    )
    unmatched_hashes = window_hashes(queries.text, width)[
        np.flatnonzero(is_window & ~is_found)
    ]
    tables = [queries.marked_runs(is_found), pa.table({"hash": unmatched_hashes})]
    return pa.table(list(map(_to_singleton_list_array, tables)), schema.names).cast(
        schema
    )
