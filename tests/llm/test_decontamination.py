"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from acerto.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import (
    collect_in_id_order,
    to_contiguous_ranges,
    make_docs,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = (
    "What is the capital of the country that lies north of Spain and west of Italy?"
)


def words(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_contamination(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        size = min(len(item_words), 10)
        item_ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(doc_words) - size + 1):
            if tuple(doc_words[i : i + size]) in item_ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        to_contiguous_ranges(hit_positions),
        tuple(sorted(matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 9000])
def test_hits_match_brute_force_regardless_of_broadcast_size(spark, broadcast_bytes):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (10, f"Answer briefly. {QUESTION}"),
        (2, "Éclair au café"),
        (3, "zyzzyva"),
        (4, None),
        (5, "?!"),
        (None, generate_text(5, 12)),
        (6, " ".join(generate_text(909, 40_000).split()[-30:])),
    ]
    rows = [
        (
            0,
            f"{generate_text(0, 30)} {QUESTION.upper()} {generate_text(1, 30)}\n{QUESTION.replace(' ', ', ')}",
        ),
        (1, " ".join(QUESTION.split()[:9])),
        (2, "éclair au café, ÉCLAIR AU CAFé zyzzyva"),
        (3, f"zyzzyvas {generate_text(5, 12)}"),
        (None, "Zyzzyva zyzzyva"),
        (4, QUESTION),
        (4, QUESTION),
        (4, "another text under the same id"),
        *make_edge_case_rows(),
    ]
    marked_df = mark_contamination(
        table(spark, rows),
        table(spark, items, ITEMS_SCHEMA),
        broadcast_bytes=broadcast_bytes,
    )
    actual = [
        (
            *row[:4],
            tuple(map(tuple, row.hit_spans)),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in marked_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, text, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_cut_contamination_preserves_surrounding_text(spark):
    texts = [
        f"Quiz: {QUESTION} France, I think.\n{QUESTION}",
        QUESTION[:-1],
        "Clean,  TEXT!",
        None,
    ]
    cleaned_df = cut_contamination(
        make_docs(spark, texts), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    )
    assert collect_in_id_order(cleaned_df, "text") == [
        "Quiz: ? France, I think.\n?",
        "",
        "Clean,  TEXT!",
        None,
    ]


def test_only_contaminated_rows_are_dropped(spark):
    rows = [
        (1, QUESTION),
        (1, "clean"),
        (None, QUESTION),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    cleaned_df = drop_contaminated(
        table(spark, rows), table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    )
    assert to_multiset(cleaned_df.collect()) == to_multiset(
        row for row in rows if row[1] != QUESTION
    )


def test_empty_benchmark_flags_no_documents(spark):
    marked_df = mark_contamination(
        make_docs(spark, [QUESTION]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_in_id_order(marked_df, "contaminated") == [False]
