"""Filter documents using fixed quality rules and similarity to trusted text.

A document must pass two base rules, on length and repetition, and its log-likelihood ratio per
n-gram must meet a fixed threshold. Every step is row-wise and uses built-in functions, so for a
given model the result depends only on the document's text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acerto.llm.documents import alias_extra_columns, restore_columns, text_or_empty
from acerto.llm.execution import with_columns_computed_once
from acerto.llm.ngram_ratio import RatioModel, all_ngrams, with_ngrams
from acerto.llm.words import WHITESPACE_DELIMITED_WORD, doubled

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 8
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words in repeated 8-word windows.
        min_score: Minimum log-likelihood ratio per n-gram, in nats. Text that is equally likely
            under the target and corpus models scores about 0.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.1


def judge_quality(
    docs: DataFrame, model: RatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a pass/fail flag for every row, including duplicates.

    Words are split on ASCII whitespace. Null or empty text has zero counts and a score of 0.
    Thresholds are inclusive.

    Returns:
        The documents with `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
        duplicate an earlier line), `n_repeat_words` (words in 8-word windows that occur more than
        once), `base_failed`, `score` and `kept`.
    """
    text = text_or_empty()
    df = _with_repeated_windows(with_ngrams(alias_extra_columns(docs)))
    df = with_columns_computed_once(
        df,
        lines=F.filter(
            F.split(text, "\n"), lambda x: x.rlike(WHITESPACE_DELIMITED_WORD)
        ),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeated")),
    }
    ngram_count = F.greatest(F.size("unigrams") + F.size("bigrams"), F.lit(1))
    df = with_columns_computed_once(
        df,
        **{name: count.cast("long") for name, count in counts.items()},
        score=model.log_ratio(all_ngrams()) / ngram_count,
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    return restore_columns(
        df,
        docs,
        **{name: F.col(name) for name in counts},
        base_failed=base_failed,
        kept=~base_failed & (F.col("score") >= rules.min_score),
        score=F.col("score"),
    )


def keep_quality(
    docs: DataFrame, model: RatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter `docs` to the rows that pass `judge_quality`."""
    return restore_columns(
        judge_quality(alias_extra_columns(docs), model, rules).filter("kept"), docs
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add `repeated`, the sorted start positions of 8-word windows that occur more than once.

    Sorting the window hashes finds candidates cheaply, and only those are compared as text.
    """

    def pack_hash_and_position(window_hash: Column, position: Column) -> Column:
        return F.shiftleft(window_hash, _POSITION_BITS).bitwiseOR(position)

    def to_text_window(candidate: Column) -> Column:
        position = candidate.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        words = [F.col("words")[position + offset] for offset in range(_WINDOW_WORDS)]
        return F.struct(
            F.concat_ws(" ", *words).alias("window"), position.alias("place")
        )

    df = with_columns_computed_once(df, fourgrams=doubled(F.col("bigrams"), 2))
    df = with_columns_computed_once(df, windows=doubled(F.col("fourgrams"), 4))
    has_duplicates = F.size(F.array_distinct("windows")) < F.size("windows")
    sorted_hashes = F.when(
        has_duplicates, F.sort_array(F.transform("windows", pack_hash_and_position))
    )
    df = with_columns_computed_once(df, by_hash=sorted_hashes.otherwise(F.array()))
    candidates = _keep_adjacent_duplicates(
        F.col("by_hash"), lambda x: F.shiftright(x, _POSITION_BITS)
    )
    df = with_columns_computed_once(
        df, by_text=F.sort_array(F.transform(candidates, to_text_window))
    )
    duplicates = _keep_adjacent_duplicates(F.col("by_text"), lambda x: x["window"])
    return with_columns_computed_once(df, repeated=F.sort_array(duplicates["place"]))


def _keep_adjacent_duplicates(sorted_array: Column, key) -> Column:
    """Filter a sorted array to elements with the same `key` as an adjacent element."""

    def matches_neighbor(element: Column, index: Column) -> Column:
        prev_element = F.get(sorted_array, index - 1)
        next_element = F.get(sorted_array, index + 1)
        return (key(element) == key(prev_element)) | (key(element) == key(next_element))

    return F.filter(sorted_array, matches_neighbor)


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by windows starting at the sorted `positions`."""
    word_counts = F.transform(
        positions,
        lambda start, i: F.least(F.get(positions, i + 1) - start, F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
