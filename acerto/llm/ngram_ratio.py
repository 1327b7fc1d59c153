"""Score text by its likelihood ratio between trusted documents and the raw corpus.

Both are modeled as multinomials over hashed unigrams and bigrams, following Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). Counts cover every document, and
the model stores one value per hash bucket regardless of corpus size. Only built-in functions are
used, and scoring requires no shuffle.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.llm.documents import text_or_empty
from acerto.llm.execution import with_columns_computed_once
from acerto.llm.words import doubled, hash_words, extract_words
from acerto.workspace import scratch_space

BUCKETS = 2**17
SMOOTHING = 10.0

# Broadcast threshold for trusted ids. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class RatioModel:
    """Per-bucket log ratio of the probability in trusted text to the probability in raw text."""

    log_ratios: tuple[float, ...]

    def log_ratio(self, ngrams: Column) -> Column:
        """Compute a text's log-likelihood ratio from its n-gram hashes."""
        # Spark constant-folds this into one array literal, shipped to the executors with the plan.
        lookup_table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        buckets = len(self.log_ratios)
        return F.aggregate(
            ngrams,
            F.lit(0.0),
            lambda acc, ngram: acc + lookup_table[_bucket(ngram, buckets)],
        )


def with_ngrams(df: DataFrame) -> DataFrame:
    """Tokenize `text` into `words` and add hashed `unigrams` and `bigrams` columns."""
    df = with_columns_computed_once(df, words=extract_words(text_or_empty()))
    df = with_columns_computed_once(df, unigrams=hash_words(F.col("words")))
    return with_columns_computed_once(df, bigrams=doubled(F.col("unigrams"), 1))


def all_ngrams() -> Column:
    """Concatenate the unigram and bigram hashes added by `with_ngrams`."""
    return F.concat("unigrams", "bigrams")


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the `doc_id` of each label that has good `quality` and is not marked `toxic`."""
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def fit_ratio_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = BUCKETS,
    smoothing: float = SMOOTHING,
    broadcast_ids: int = MAX_BROADCAST_IDS,
) -> RatioModel:
    """Fit the model by counting n-grams in the corpus and its trusted subset in a single pass.

    Args:
        docs: The raw corpus. Duplicate rows are all counted; null text has no n-grams.
        trusted_ids: The `doc_id` of each target document. Null, duplicate and unknown ids are
            ignored. With no trusted text, every ratio is 1 and all documents get the same score.
        buckets: Number of hash buckets in each multinomial.
        smoothing: Pseudocount added to each target bucket. The raw corpus pseudocount is scaled in
            proportion to its size, so low-count buckets have a ratio near 1.
        broadcast_ids: Maximum number of trusted ids to broadcast.
    """
    if buckets < 1 or smoothing <= 0:
        raise ValueError("buckets and smoothing must be positive")
    with scratch_space(docs.sparkSession, "ratio-model") as scratch:
        ids = scratch.staged(
            trusted_ids.selectExpr("doc_id", "true AS trusted").distinct(), "ids"
        )
        ids = F.broadcast(ids) if ids.count() <= broadcast_ids else ids
        counts = (
            with_ngrams(docs.select("doc_id", "text").join(ids, "doc_id", "left"))
            .select("trusted", all_ngrams().alias("ngrams"))
            .select("trusted", F.explode("ngrams").alias("ngram"))
            .groupBy(_bucket(F.col("ngram"), buckets).alias("bucket"))
            .agg(F.count("trusted").alias("target"), F.count("*").alias("raw"))
            .collect()
        )
    log_ratios = [0.0] * buckets
    target_fraction = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    for bucket, target_count, raw_count in counts:
        ratio = (target_count + smoothing) / (raw_count * target_fraction + smoothing)
        log_ratios[bucket] = round(math.log(ratio), 4)
    return RatioModel(tuple(log_ratios))


def _bucket(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets))
