"""Tests for PII detection and redaction. All addresses and numbers are fictitious."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acerto.llm.personal_data import (
    find_personal_data,
    personal_spans,
    redact_personal_data,
)
from acerto.llm.transducers import deobfuscate
from tests.llm.support import collect_in_id_order, make_docs, make_edge_case_rows, table
from tests.support import to_multiset

CARD_NUMBER = "4111 1111 1111 1111"
PII_FRAGMENTS = [
    *"@.-+ _(a0é",
    "b.c",
    "x@y.z",
    "10.0.",
    "255",
    "256",
    "+1 555",
    "123456",
    CARD_NUMBER,
    " dot ",
]
OBFUSCATIONS = [
    " at ",
    "[at]",
    " (dot) ",
    "one",
    "two ",
    "plus ",
    "\u200b",
    "İ",
    "４",
    "о",
]
text_strategy = st.lists(
    st.sampled_from(PII_FRAGMENTS + OBFUSCATIONS), max_size=14
).map("".join)
thorough_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=1500
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card_number(digits):
    doubled = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return (
        13 <= len(digits) <= 19
        and sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: is_card_number(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}


@thorough_settings
@given(text_strategy)
def test_unobfuscated_spans_are_leftmost_valid_matches(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [span[:3] for span in personal_spans(text) if not span.disguised] == expected


@thorough_settings
@given(text_strategy)
def test_deobfuscation_source_offsets_are_monotonic(text):
    deobfuscated = deobfuscate(text)
    offsets = [
        offset
        for i in range(len(deobfuscated.text))
        for offset in deobfuscated.source_span(i, i + 1)
    ]
    assert [0, *offsets, len(text)] == sorted([0, *offsets, len(text)])


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "Jane DOT Doe AT example DOT co DOT uk"),
        ("email", "jane.78 at mail3.example dot com"),
        ("email", "jane(at)example.org"),
        ("email", "jane @ example . org"),
        ("email", "jаne@exаmple.cоm"),
        ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "ja\u200bne@exam\u200bple.com"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "４１１１ ١١١١ 1111 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("phone", "+vier neun 30 fünf fünf fünf null eins zwei drei"),
    ],
)
def test_obfuscated_identifier_maps_to_source_span(kind, disguised):
    text = f"İ\u200b😀 one [at] time: {disguised}, or two."
    obfuscated_spans = [span for span in personal_spans(text) if span.disguised]
    assert [(span.kind, text[span.start : span.end]) for span in obfuscated_spans] == [
        (kind, disguised)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. Then at one point in time we looked at example.com together.",
        "One, two, three: version 1.2.3 came out at 10.30 on 2020-01-02.",
        "The card 4111 1111 1111 1112 is mistyped, and 10.0.0.256 is no address.",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert personal_spans(text) == []


def test_indefinite_article_after_number_is_not_parsed_as_digit():
    assert personal_spans("+33 1 99 00 12 34 un matin") == [("phone", 0, 17, False)]


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "a@", "+1", " ", "one ", "at ", "[", "a@b.cd "]
)
def test_runs_in_linear_time_on_pathological_input(piece):
    start_time = time.process_time()
    personal_spans(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_redaction_replaces_every_span_once(spark):
    texts = [
        f"😀 Write to jane [at] example [dot] com, or pay with {CARD_NUMBER}.",
        "jоe@192.0.2.1.example.com is at +1 (202) 555-0143",
        f"192.0.2.1 {CARD_NUMBER}",
    ]
    assert collect_in_id_order(
        redact_personal_data(make_docs(spark, texts)), "text"
    ) == [
        "😀 Write to [EMAIL], or pay with [CARD].",
        "[EMAIL] is at [PHONE]",
        "[IP] [CARD]",
    ]


def test_edge_case_rows_are_unchanged(spark):
    docs = table(spark, make_edge_case_rows())
    assert to_multiset(redact_personal_data(docs).collect()) == to_multiset(
        (*row, False) for row in make_edge_case_rows()
    )
    assert not any(row.personal_data for row in find_personal_data(docs).collect())
