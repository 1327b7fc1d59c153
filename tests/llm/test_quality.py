"""Tests for the n-gram model, quality rules and importance resampling."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from acerto.llm.importance import draw_documents, compute_good_label_fraction, resample
from acerto.llm.ngram_ratio import RatioModel, fit_ratio_model, get_trusted_ids
from acerto.llm.quality_rules import QualityRules, judge_quality, keep_quality
from acerto.llm.queries import read_table
from tests.llm.support import (
    collect_in_id_order,
    make_docs,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
NEUTRAL_MODEL = RatioModel((0.0,))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_reference_stats(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + n
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for n in range(8)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(doc_words) < 20 or 100 * len(repeated_positions) > 30 * len(doc_words),
    )


def ngrams(text):
    return [*words(text), *zip(words(text), words(text)[1:])]


@pytest.fixture(scope="module")
def held_out(spark, larger_sample_dir):
    """Return sample documents, a model fitted on odd-ID labels, and the non-toxic even-ID labels."""
    docs = read_table(spark, larger_sample_dir, "documents")
    labels = read_table(spark, larger_sample_dir, "labels")
    model = fit_ratio_model(docs, get_trusted_ids(labels.filter("doc_id % 2 = 1")))
    return docs, model, labels.filter("doc_id % 2 = 0 AND toxic = 0")


def compute_rate_by_quality(predictions_df, labels, column):
    by_quality = predictions_df.join(labels, "doc_id").groupBy("quality")
    return dict(by_quality.agg(F.avg(F.col(column).cast("int"))).collect())


def test_statistics_match_reference_implementation(spark):
    fragments = ["a", "b", "#|", "é", " ", " ", " ", "\n", "\r\n", "\t"]
    noisy_texts = [
        "".join(random.Random(n).choices(fragments, k=10 * n)) for n in range(40)
    ]
    repetitive_texts = [
        " ".join(random.Random(n).choices("ab", k=n)) for n in range(5, 80, 3)
    ]
    texts = [
        *noisy_texts,
        *repetitive_texts,
        "w " * 30_000,
        f"{generate_text(1, 12)} x {generate_text(1, 9)}",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    stats_df = judge_quality(table(spark, rows), NEUTRAL_MODEL).drop("kept", "score")
    assert to_multiset(stats_df.collect()) == to_multiset(
        (*row, *compute_reference_stats(row[1])) for row in rows
    )


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_score_is_mean_smoothed_ngram_log_ratio(spark, broadcast_ids):
    texts = ["a b c a b", "a b d", "x y x y x", "a x", "", None]
    docs = make_docs(spark, texts)
    trusted_ids_df = table(spark, [(0,), (1,), (1,), (None,), (77,)], "doc_id long")
    model = fit_ratio_model(
        docs, trusted_ids_df, 10_007, smoothing=0.5, broadcast_ids=broadcast_ids
    )
    raw_counts, target_counts = (
        Counter(g for text in corpus for g in ngrams(text))
        for corpus in (texts, texts[:2])
    )
    target_fraction = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((target_counts[g] + 0.5) / (raw_counts[g] * target_fraction + 0.5))
            for g in ngrams(text)
        )
        / max(len(ngrams(text)), 1)
        for text in texts
    ]
    assert collect_in_id_order(judge_quality(docs, model), "score") == pytest.approx(
        expected, abs=1e-3
    )


def test_keeps_document_exactly_at_threshold(spark):
    def make_repetitive_text(n_repeated, n_unique):
        passage = [f"r{n}" for n in range(n_repeated)]
        return " ".join([*passage, *[f"w{n}" for n in range(n_unique)], *passage])

    docs = make_docs(
        spark,
        [
            make_repetitive_text(*counts)
            for counts in [(0, 20), (0, 19), (9, 42), (9, 41)]
        ],
    )
    model = RatioModel((-0.25,))
    assert collect_in_id_order(
        keep_quality(docs, model, QualityRules(min_score=-0.25)), "doc_id"
    ) == [0, 2]
    assert keep_quality(docs, model, QualityRules(min_score=-0.24)).isEmpty()


def test_only_base_rules_apply_without_trusted_documents(spark):
    docs = make_docs(spark, [generate_text(1, 50), "too short"])
    labels = table(spark, [(0, None, 0), (0, 1, 1), (1, 0, None)], LABEL_SCHEMA)
    model = fit_ratio_model(docs, get_trusted_ids(labels), buckets=64)
    assert set(model.log_ratios) == {0.0}
    assert collect_in_id_order(judge_quality(docs, model), "kept") == [True, False]


def test_rules_separate_held_out_documents_by_quality(held_out):
    docs, model, labels = held_out
    retention_rates = compute_rate_by_quality(
        judge_quality(docs, model), labels, "kept"
    )
    assert retention_rates[1] > 0.9 and retention_rates[0] < 0.1


def test_resampling_prefers_high_quality_held_out_documents(held_out):
    docs, model, labels = held_out
    selection_rates = compute_rate_by_quality(
        draw_documents(docs, model, 0.85), labels, "selected"
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.3


def test_documents_are_sampled_in_proportion_to_weight(spark):
    docs = make_docs(spark, ["", "word"] * 10_000)
    sampled_rows = resample(docs, RatioModel((math.log(3),)), share=0.05).collect()
    assert len(sampled_rows) == 1000
    assert sum(row.text == "word" for row in sampled_rows) == pytest.approx(745, abs=45)


def test_sampling_depends_on_seed_but_not_partitioning(spark, many_partitions):
    docs = table(spark, [*enumerate(["same text"] * 50), *make_edge_case_rows()])
    baseline, repartitioned, reseeded = (
        draw_documents(df, NEUTRAL_MODEL, 0.5, seed).orderBy("draw").collect()
        for df, seed in [(docs, 1), (docs.repartition(5), 1), (docs, 2)]
    )
    assert baseline == repartitioned != reseeded
    assert [row.draw for row in baseline] == list(range(1, 63))
    assert [row.selected for row in baseline] == [True] * 31 + [False] * 31
    assert [row.priority for row in baseline] == sorted(
        (row.priority for row in baseline), reverse=True
    )


def test_good_label_fraction_ignores_null_labels(spark):
    assert (
        compute_good_label_fraction(
            table(spark, [(1, 1, 0), (2, 0, 0), (3, None, 0)], LABEL_SCHEMA)
        )
        == 0.5
    )
    assert compute_good_label_fraction(table(spark, [], LABEL_SCHEMA)) == 1
