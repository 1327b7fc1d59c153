"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from acerto.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups
from tests.llm.support import make_edge_case_rows, generate_text, table
from tests.support import to_multiset


def compute_reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_brute_force(rows, radius):
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    groups = []
    for fp in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((fp ^ other_fp).bit_count() <= radius for other_fp in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fp}.union(*matching_groups)
        ]
    for group in groups:
        members = [
            (doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints) if fp in group
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, component_id) for member in members)


def make_near_duplicate_chain(seed, n_copies):
    """Yield near-duplicate texts, each differing from the previous one by a single word."""
    words = generate_text(seed, 900).split()
    rng = random.Random(seed)
    for i in range(n_copies):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


@pytest.mark.parametrize(
    "text", ["", "One", "one  TWO", "a b c d", "É a\x0bb\x1cc d e", "a " * 9]
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert fingerprint(text.encode()) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize(("radius", "tile_rows"), [(2, 8192), (2, 4), (3, 16), (0, 64)])
def test_groups_match_brute_force_clustering(spark, radius, tile_rows):
    texts = [
        text for seed in range(4) for text in make_near_duplicate_chain(seed, 45)
    ] + [generate_text(9, 50)] * 30
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    rows = [*zip(ids, texts), (None, texts[0]), *make_edge_case_rows()]
    groups = near_duplicate_groups(
        table(spark, rows), radius=radius, tile_rows=tile_rows
    ).collect()
    actual = to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == to_multiset(cluster_brute_force(rows, radius))


def test_keeps_exactly_one_row_per_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    expected = [(1, text_a, "a"), (1, text_b, "a"), (None, text_c, "a"), (5, None, "a")]
    duplicates = [
        (1, text_a, "b"),
        (2, f" {text_a}\n", "a"),
        (None, text_a, "a"),
        (None, text_c, "a"),
        (6, "", "a"),
    ]
    docs = table(
        spark, duplicates + expected, "doc_id long, text string, source string"
    )
    assert to_multiset(drop_near_duplicates(docs).collect()) == to_multiset(expected)
