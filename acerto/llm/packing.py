"""Batch documents for training, minimizing padding for a given number of length buckets.

Each document is tokenized, terminated with an end-of-text token and split into sequences that fit
the model. Dynamic programming over the sequence length histogram chooses the padded length of each
bucket. Within a bucket, sequences are shuffled with a seed and batched up to a token budget.

No tokens are dropped. Null or empty text produces a sequence containing only the end-of-text token,
and duplicate rows are packed once per occurrence.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.llm.documents import with_document_key, text_or_empty
from acerto.llm.execution import make_batched_udf
from acerto.llm.vocabulary import END_OF_TEXT, Vocabulary
from acerto.operators.ordered import with_row_number
from acerto.workspace import scratch_space


@dataclass(frozen=True)
class BatchShape:
    """Size limits for training batches.

    Attributes:
        max_length: Maximum tokens per sequence. Also bounds the size of the length histogram.
        buckets: Maximum number of distinct padded lengths.
        token_budget: Maximum tokens per batch, including padding.
    """

    max_length: int = 2048
    buckets: int = 16
    token_budget: int = 65_536

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "there must be a bucket, and a sequence must fit the token budget"
            )


def find_optimal_boundaries(
    histogram: Mapping[int, int], max_buckets: int
) -> list[int]:
    """Return the ascending bucket boundaries that minimize the total padded token count.

    Ties favor lower boundaries, compared from largest to smallest.

    Args:
        histogram: Number of sequences of each length.
        max_buckets: Maximum number of boundaries.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # costs[n] is the minimum padded token count for the n shortest lengths with the buckets so far.
    costs = cum_counts * np.array([0, *lengths])
    split_table = []
    for _ in range(min(max_buckets, len(lengths)) - 1):
        costs, splits = _compute_next_dp_row(costs, cum_counts, lengths)
        split_table.append(splits)
    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = split_table.pop()[end] if split_table else 0
    return boundaries[::-1]


def plan_batches(
    docs: DataFrame,
    vocabulary: Vocabulary,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
) -> DataFrame:
    """Assign each sequence to a batch and slot. Only the last batch of a bucket can be partial.

    Returns:
        One row per sequence with `doc_id`, `doc_key`, `token_start` (offset in the document),
        `n_tokens`, `padded_length`, `batch_id` (0-based, contiguous) and `slot` (0-based).
    """
    count_tokens_udf = make_batched_udf(
        lambda text: len(vocabulary.encode(text)) + 1, "int"
    )
    counts_df = with_document_key(docs).withColumn(
        "total", count_tokens_udf(F.make_valid_utf8(text_or_empty()))
    )
    offsets = F.sequence(F.lit(0), F.col("total") - 1, F.lit(shape.max_length))
    sequences = counts_df.withColumn("token_start", F.explode(offsets)).select(
        "doc_id",
        "doc_key",
        "token_start",
        F.least(F.col("total") - F.col("token_start"), F.lit(shape.max_length)).alias(
            "n_tokens"
        ),
        # Once materialized, this id distinguishes duplicate rows so they can be spread over tasks.
        F.monotonically_increasing_id().alias("copy"),
    )
    with scratch_space(docs.sparkSession, "packing") as scratch:
        sequences = scratch.staged(sequences, "sequences")
        histogram = dict(sequences.groupBy("n_tokens").count().collect())
        bucketed_df = sequences.withColumn(
            "bucket", _assign_bucket(F.col("n_tokens"), histogram, shape)
        )
        sort_hash = F.xxhash64(F.lit(seed), "doc_key", "token_start")
        ranked_df = with_row_number(
            bucketed_df, [F.col("bucket.length"), sort_hash, "copy"], "rank"
        )
    index_in_bucket = F.col("rank") - 1 - F.col("bucket.sequences_before")
    return ranked_df.select(
        "doc_id",
        "doc_key",
        "token_start",
        "n_tokens",
        F.col("bucket.length").cast("int").alias("padded_length"),
        (
            F.col("bucket.batches_before")
            + F.floor(index_in_bucket / F.col("bucket.slots"))
        ).alias("batch_id"),
        (index_in_bucket % F.col("bucket.slots")).cast("int").alias("slot"),
    )


def fill_batches(docs: DataFrame, plan: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build padded batches from the `plan_batches` output for the same documents and vocabulary.

    Returns:
        `batch_id`, `input_ids` (one array per slot, padded with end-of-text) and `lengths`.
    """
    eot_id = vocabulary.reserved_id(END_OF_TEXT)
    encode_udf = make_batched_udf(
        lambda text: [*vocabulary.encode(text), eot_id], "array<int>"
    )
    texts = (
        with_document_key(docs).select("doc_key", "text").dropDuplicates(["doc_key"])
    )
    tokens = texts.select(
        "doc_key", encode_udf(F.make_valid_utf8(text_or_empty())).alias("ids")
    )
    # Split documents before the join to avoid copying a long document once per sequence.
    max_length = plan.agg(F.max("n_tokens")).first()[0] or 1
    sequences = F.transform(
        F.sequence(F.lit(0), F.size("ids") - 1, F.lit(max_length)),
        lambda start: F.struct(
            start.alias("token_start"),
            F.slice("ids", start + 1, max_length).alias("ids"),
        ),
    )
    padding = F.array_repeat(F.lit(eot_id), F.col("padded_length") - F.col("n_tokens"))
    slot = F.struct("slot", "n_tokens", F.concat("ids", padding).alias("ids"))
    return (
        plan.join(
            tokens.select("doc_key", F.inline(sequences)), ["doc_key", "token_start"]
        )
        .groupBy("batch_id")
        .agg(F.sort_array(F.collect_list(slot)).alias("slots"))
        .selectExpr("batch_id", "slots.ids AS input_ids", "slots.n_tokens AS lengths")
    )


def _compute_next_dp_row(
    prev_costs: np.ndarray, cum_counts: np.ndarray, lengths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the next DP row's costs and split points (the number of lengths below the top bucket).

    Uses divide-and-conquer optimization, as the optimal split never decreases as lengths are added.
    """
    best_costs = np.zeros_like(prev_costs)
    splits = np.zeros_like(prev_costs)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        first, last, min_split, max_split = stack.pop()
        if first <= last:
            mid = (first + last) // 2
            candidates = slice(min_split, min(max_split, mid - 1) + 1)
            costs = (
                prev_costs[candidates]
                + (cum_counts[mid] - cum_counts[candidates]) * lengths[mid - 1]
            )
            best_costs[mid], splits[mid] = costs.min(), min_split + costs.argmin()
            stack += [
                (first, mid - 1, min_split, splits[mid]),
                (mid + 1, last, splits[mid], max_split),
            ]
    return best_costs, splits


def _assign_bucket(
    n_tokens: Column, histogram: Mapping[int, int], shape: BatchShape
) -> Column:
    """Return a sequence's bucket: padded `length`, `slots` per batch, sequence and batch offsets."""
    bucket_cases = []
    sequences_before = 0
    batches_before = 0
    for length in find_optimal_boundaries(histogram, shape.buckets) or [
        shape.max_length
    ]:
        batch_size = shape.token_budget // length
        fields = {
            "length": length,
            "slots": batch_size,
            "sequences_before": sequences_before,
            "batches_before": batches_before,
        }
        bucket = F.struct(
            *[F.lit(value).cast("long").alias(name) for name, value in fields.items()]
        )
        bucket_cases.append(F.when(n_tokens <= length, bucket))
        cum_count = sum(
            count for seq_length, count in histogram.items() if seq_length <= length
        )
        batches_before += math.ceil((cum_count - sequences_before) / batch_size)
        sequences_before = cum_count
    return F.coalesce(*bucket_cases)
