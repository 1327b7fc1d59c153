"""Tests for suffix arrays against naive sorting, and deduplication against brute-force window counts."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acerto.llm import suffix_dedup
from acerto.llm.suffix_array import (
    build_lcp_array,
    contains_windows,
    build_suffix_array,
    compute_window_anchors,
)
from acerto.llm.suffix_dedup import remove_repeats
from tests.llm.support import (
    to_contiguous_ranges,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset

passage_strategy = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"a" * 70]), max_size=25
)
passage_strategy = passage_strategy.map(b"".join)
fast_settings = settings(deadline=None, database=None, derandomize=True)


def build_text_and_suffixes(passages):
    suffixes = [passage[i:] for passage in passages for i in range(len(passage) + 1)]
    text = np.frombuffer(b"\0".join([*passages, b""]), np.uint8)
    return text, np.array([len(suffix) for suffix in suffixes]), suffixes


def deduplicate_substrings_brute_force(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for row, text in zip(rows, texts):
        duplicate_starts = {
            i
            for i in range(len(text) - width + 1)
            if window_counts[text[i : i + width]] > 1
        }
        removed_offsets = {
            i
            for start, end in to_contiguous_ranges(duplicate_starts)
            for i in range(start, end + width - 1)
        }
        kept_bytes = bytes(
            byte for i, byte in enumerate(text) if i not in removed_offsets
        )
        yield *row, len(text), len(removed_offsets), to_contiguous_ranges(
            removed_offsets
        ), kept_bytes


def removed(spark, rows, **options):
    result = remove_repeats(table(spark, rows), **options).collect()
    return to_multiset(
        (*row[:4], tuple(map(tuple, row[4])), bytes(row[5])) for row in result
    )


@fast_settings
@given(st.lists(passage_strategy, min_size=1, max_size=4), st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_naive_construction(passages, max_lcp):
    text, suffix_lengths, suffixes = build_text_and_suffixes(passages)
    suffix_array = build_suffix_array(text, suffix_lengths)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    adjacent_pairs = zip([b"", *sorted(suffixes)], sorted(suffixes))
    expected = [min(len(commonprefix(pair)), max_lcp) for pair in adjacent_pairs]
    assert (
        build_lcp_array(text, suffix_lengths, suffix_array, max_lcp).tolist()
        == expected
    )


@fast_settings
@given(passage_strategy, passage_strategy, st.integers(1, 6))
def test_binary_search_matches_substring_search(corpus, query, width):
    corpus += b"\0\xffa\0\0\0"
    text, suffix_lengths, _ = build_text_and_suffixes([corpus])
    suffix_array = build_suffix_array(text, suffix_lengths)
    offsets = np.arange(len(query) - width + 1)
    is_present = contains_windows(
        text,
        suffix_array[suffix_lengths[suffix_array] >= width],
        build_text_and_suffixes([query])[0],
        offsets,
        width,
    )
    assert is_present.tolist() == [query[i : i + width] in corpus for i in offsets]


@fast_settings
@given(passage_strategy, st.integers(1, 40))
def test_duplicate_windows_share_anchor_but_not_run(text, width):
    anchors, is_run_start = compute_window_anchors(np.frombuffer(text, np.uint8), width)
    windows = [text[i : i + width] for i in range(len(text) - width + 1)]
    assert len(set(zip(windows, anchors, strict=True))) == len(set(windows))
    assert len(set(zip(windows, np.cumsum(is_run_start)))) == len(windows)


@pytest.mark.parametrize("shard_bytes", [700, 2**19])
def test_removed_bytes_match_brute_force(spark, shard_bytes):
    shared_text = generate_text(1, 120)
    ascii_text = generate_text(2, 100).encode("ascii", "replace").decode()
    texts = [
        *[
            f"{generate_text(10 + n, 50)} {shared_text[n * 9 :]} {generate_text(30 + n, 50)}"
            for n in range(12)
        ],
        *[
            f"<{ascii_text[:200]}>",
            f"[{ascii_text[:200]}]",
            f"<{ascii_text[300:499]}>",
            f"[{ascii_text[300:499]}]",
        ],
        *[f"é{generate_text(3, 60)}é", f"©{generate_text(3, 60)}è"],
        *[
            "a" * 200,
            "b" * 201,
            "cd" * 101,
            f"{generate_text(4, 70)} and {generate_text(4, 70)}",
        ],
        *[
            generate_text(5, 80)[:150],
            generate_text(5, 80)[150:300],
            generate_text(5, 80)[:300],
        ],
    ]
    rows = [
        *enumerate(texts),
        *[(50, generate_text(6, 90))] * 5,
        *make_edge_case_rows(),
    ]
    assert removed(spark, rows, shard_bytes=shard_bytes) == to_multiset(
        deduplicate_substrings_brute_force(rows, 200)
    )


def test_finds_duplicates_across_shards(spark, many_partitions):
    rows = [(n, "".join(random.Random(n).choices("abc", k=3 * n))) for n in range(70)]
    assert removed(spark, rows, min_bytes=10, shard_bytes=200) == to_multiset(
        deduplicate_substrings_brute_force(rows, 10)
    )


def test_hash_collisions_do_not_cause_false_duplicates(spark, monkeypatch):
    original_window_hashes = suffix_dedup.window_hashes
    monkeypatch.setattr(
        suffix_dedup, "window_hashes", lambda *args: original_window_hashes(*args) >> 54
    )
    rows = [(n, "".join(random.Random(n).choices("abc", k=3 * n))) for n in range(50)]
    assert removed(spark, rows, min_bytes=9, shard_bytes=300) == to_multiset(
        deduplicate_substrings_brute_force(rows, 9)
    )
