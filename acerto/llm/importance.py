"""Select documents by importance resampling to match the distribution of trusted text.

A document's importance weight is its likelihood ratio under hashed n-gram models of the target and
raw corpora. The Gumbel top-k trick (add Gumbel noise to the log weights and take the k largest)
samples k documents without replacement, in proportion to their weights (Xie et al., 2023).

The noise is a hash of the seed and the document, so sampling is deterministic across task retries
and reruns. Rows with the same id and text are sampled as one document. Null or empty text has
weight 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.llm.documents import with_document_key, restore_columns
from acerto.llm.ngram_ratio import RatioModel, all_ngrams, with_ngrams
from acerto.operators.ordered import with_row_number
from acerto.workspace import scratch_space

_UNIFORM_BITS = 52


def draw_documents(
    docs: DataFrame, model: RatioModel, share: float, seed: int = 0
) -> DataFrame:
    """Rank documents by log weight plus Gumbel noise and flag the top `share` as selected.

    Ranking is distributed, so it scales to any sample size. Ties are broken by ascending `doc_id`.

    Returns:
        One row per distinct document with `doc_id`, `doc_key`, `log_weight`, `priority` (log weight
        plus noise), `draw` (1-based rank) and `selected`.
    """
    if not 0 <= share <= 1:
        raise ValueError("the share to select lies between 0 and 1")
    weights = with_ngrams(with_document_key(docs)).select(
        "doc_id", "doc_key", model.log_ratio(all_ngrams()).alias("log_weight")
    )
    priority = F.col("log_weight") + _gumbel_noise(F.col("doc_key"), seed)
    with scratch_space(docs.sparkSession, "importance") as scratch:
        priorities = scratch.staged(
            weights.distinct().withColumn("priority", priority), "priorities"
        )
        order_by = [F.desc("priority"), F.asc_nulls_last("doc_id"), "doc_key"]
        sample_size = round(share * priorities.count())
        return with_row_number(priorities, order_by, "draw").withColumn(
            "selected", F.col("draw") <= sample_size
        )


def resample(
    docs: DataFrame, model: RatioModel, share: float, seed: int = 0
) -> DataFrame:
    """Filter `docs` to the documents selected by `draw_documents`."""
    selected_keys = (
        draw_documents(docs, model, share, seed).filter("selected").select("doc_key")
    )
    return restore_columns(
        with_document_key(docs).join(selected_keys, "doc_key", "left_semi"), docs
    )


def compute_good_label_fraction(labels: DataFrame) -> float:
    """Return the fraction of good `quality` labels, an estimate of how much data to keep.

    Null labels are ignored. Returns 1 if there are no labels.
    """
    fraction = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    return 1.0 if fraction is None else fraction


def _gumbel_noise(key: Column, seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _UNIFORM_BITS)
    return -F.log(-F.log((bits + 0.5) / 2.0**_UNIFORM_BITS))
