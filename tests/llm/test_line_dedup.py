"""Tests for line and paragraph deduplication against a sequential reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from acerto.llm.line_dedup import remove_repeated_units
from tests.llm.support import (
    collect_in_id_order,
    make_docs,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import to_multiset


def deduplicate_lines_sequentially(texts):
    seen = {}
    for doc_id, text in enumerate(texts):
        kept_text, removed_units, start = "", [], 0
        for line in text.splitlines(keepends=True):
            words = tuple(line.lower().split())
            first_occurrence = seen.setdefault(words, (doc_id, start))
            if not words or first_occurrence == (doc_id, start):
                kept_text += line
            else:
                removed_units.append((start, start + len(line), *first_occurrence))
            start += len(line)
        yield doc_id, text, kept_text, tuple(removed_units)


def test_matches_sequential_deduplication(spark, many_partitions):
    rng = random.Random(1)
    lines = [generate_text(n, n % 7) for n in range(150)] + ["😀 on every page"] * 50
    formatters = [
        str,
        str,
        str.upper,
        " {}\t".format,
        lambda line: line.replace(" ", "  "),
    ]
    texts = [
        rng.choice(["\n", "\r\n"]).join(
            rng.choice(formatters)(line) for line in rng.choices(lines, k=n % 12)
        )
        for n in range(80)
    ]
    result = remove_repeated_units(make_docs(spark, texts).repartition(5)).collect()
    assert to_multiset(
        (*row[:3], tuple(map(tuple, row[3]))) for row in result
    ) == to_multiset(deduplicate_lines_sequentially(texts))


@pytest.mark.parametrize(("unit", "end"), [("line", "\n"), ("paragraph", "\n\n")])
def test_deduplicates_units_of_one_or_two_words(spark, unit, end):
    # Synthetic boilerplate.
    short_units = [
        "Read more",
        "https://example.com/terms",
        "版权所有，不得转载。",
        "}",
    ]
    page = "".join(text + end for text in short_units)
    docs = make_docs(spark, [page + page, f"{page.upper()}Mine"])
    assert collect_in_id_order(remove_repeated_units(docs, unit), "kept_text") == [
        page,
        "Mine",
    ]


def test_removes_inline_duplicate_starting_at_first_complete_sentence(spark):
    opening = f"{generate_text(1, 9)}. "
    rest = f"Yes. {generate_text(2, 30)}! {generate_text(3, 25)}. "
    first, second = (
        f"{generate_text(n, 5)} {opening}{rest}{generate_text(n + 1, 9)}. Yes.\n"
        for n in (4, 6)
    )
    docs = make_docs(spark, [first, second, second])
    _, partial_duplicate, exact_duplicate = (
        remove_repeated_units(docs).sort("doc_id").collect()
    )
    assert partial_duplicate.kept_text == second.replace(rest, "")
    assert partial_duplicate.removed_units[0][2:] == (0, first.index(rest))
    assert exact_duplicate.removed_units == [(0, len(second), 1, 0)]
    line_level_df = remove_repeated_units(docs, sentence_words=None)
    assert collect_in_id_order(line_level_df, "kept_text") == [first, second, ""]


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    texts = [
        "one two\nthree four\n\nand so on",
        "my own words\n \n\nOne two three\nfour\n\nend",
    ]
    result_df = remove_repeated_units(make_docs(spark, texts), unit="paragraph")
    assert collect_in_id_order(result_df, "kept_text") == [
        texts[0],
        "my own words\n \n\nend",
    ]


def test_top_ranked_document_keeps_duplicate_line(spark):
    rows = [
        (1, "a shared line", None),
        (2, "a shared line", 0.2),
        (3, "a shared line", 0.9),
    ]
    docs = table(spark, rows, "doc_id long, text string, rank double")
    ranked_df = remove_repeated_units(docs, rank_by=[-F.col("rank")])
    assert collect_in_id_order(ranked_df, "kept_text") == ["", "", "a shared line"]
    tied_df = remove_repeated_units(docs, rank_by=[])
    assert sorted(collect_in_id_order(tied_df, "kept_text")) == [
        "",
        "",
        "a shared line",
    ]


def test_edge_case_rows_are_unchanged(spark):
    result_df = remove_repeated_units(table(spark, make_edge_case_rows())).select(
        "doc_id", "kept_text"
    )
    assert to_multiset(result_df.collect()) == to_multiset(make_edge_case_rows())


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="paragraph"):
        remove_repeated_units(table(spark, []), unit="page")
