"""Tests for bucket boundaries against exhaustive search, and for lossless batch packing."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acerto.llm.packing import (
    BatchShape,
    fill_batches,
    find_optimal_boundaries,
    plan_batches,
)
from acerto.llm.vocabulary import END_OF_TEXT
from tests.llm.support import make_edge_case_rows, generate_text, table
from tests.support import to_multiset

SHAPE = BatchShape(max_length=256, buckets=5, token_budget=1000)
ROWS = [(n, generate_text(n, n * n % 170)) for n in range(120)] + make_edge_case_rows()


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def build_expected_sequences(text, vocabulary):
    ids = [*vocabulary.encode(text or ""), vocabulary.reserved_id(END_OF_TEXT)]
    return {
        start: ids[start : start + SHAPE.max_length]
        for start in range(0, len(ids), SHAPE.max_length)
    }


@pytest.fixture(scope="module")
def plan(spark, vocabulary):
    return plan_batches(table(spark, ROWS), vocabulary, SHAPE)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**10), min_size=1, max_size=11
    ),
    st.integers(1, 6),
)
def test_boundaries_minimize_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = [
        (*subset, max_length)
        for count in range(buckets)
        for subset in combinations(shorter_lengths, count)
    ]
    boundaries = find_optimal_boundaries(histogram, buckets)
    assert tuple(boundaries) in candidates
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_plan_covers_every_token_exactly_once(plan, vocabulary):
    expected = [
        (doc_id, start, len(ids))
        for doc_id, text in ROWS
        for start, ids in build_expected_sequences(text, vocabulary).items()
    ]
    assert to_multiset(
        plan.select("doc_id", "token_start", "n_tokens").collect()
    ) == to_multiset(expected)


def test_batches_fill_token_budget_within_optimal_buckets(plan):
    rows, batches = plan.collect(), defaultdict(list)
    boundaries = find_optimal_boundaries(
        Counter(row.n_tokens for row in rows), SHAPE.buckets
    )
    for row in rows:
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) * length <= SHAPE.token_budget
        assert (
            len(slots) == SHAPE.token_budget // length
            or (batch_id + 1, length) not in batches
        )


def test_plan_is_independent_of_partitioning(spark, plan, vocabulary, many_partitions):
    repartitioned_plan = plan_batches(
        table(spark, ROWS[::-1]).repartition(5), vocabulary, SHAPE
    )
    assert to_multiset(repartitioned_plan.drop("doc_key").collect()) == to_multiset(
        plan.drop("doc_key").collect()
    )


def test_filled_batches_contain_exactly_the_input_tokens(spark, plan, vocabulary):
    batches = fill_batches(table(spark, ROWS), plan, vocabulary).collect()
    assert all(len({len(ids) for ids in batch.input_ids}) == 1 for batch in batches)
    actual = [
        ids[:n] for batch in batches for ids, n in zip(batch.input_ids, batch.lengths)
    ]
    expected = [
        ids
        for _, text in ROWS
        for ids in build_expected_sequences(text, vocabulary).values()
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("run", ["y", " ", "7"])
def test_encoding_round_trips_long_character_run(vocabulary, run):
    text = f"before{run * 1_100_000}after"
    assert vocabulary.decode(vocabulary.encode(text)) == text


def test_rejects_max_length_above_token_budget():
    with pytest.raises(ValueError, match="budget"):
        BatchShape(max_length=100, token_budget=99)
