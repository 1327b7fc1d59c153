"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Detectors run on both the original text and a deobfuscated copy, and matches in the copy are mapped
back to source offsets. Each row is processed independently, with no shuffle and in time linear in
its length, so duplicate rows are preserved. Null text has no matches.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acerto.llm.documents import alias_extra_columns, restore_columns, text_or_empty
from acerto.llm.execution import make_batched_udf
from acerto.llm.transducers import deobfuscate

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_TOP_LEVEL_DOMAIN = re.compile(r"[a-z]{2,}")
# Anchoring at a number's first digit finds the same addresses without rescanning long numbers.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match: its type, code point offsets (end exclusive) and whether it was obfuscated."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `personal_data` column with the spans that `personal_spans` finds in `text`."""
    spans = make_batched_udf(personal_spans, _SPANS_TYPE)(
        F.make_valid_utf8(text_or_empty())
    )
    return restore_columns(alias_extra_columns(docs), docs, personal_data=spans)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII match in `text` with a placeholder for its type, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder. Matches exposed by redacting an adjacent span
    are also replaced. All rows are returned, with `redacted` flagging those that changed. Null text
    stays null.
    """
    redacted_text = make_batched_udf(_redact_text, "string")(
        F.make_valid_utf8(text_or_empty())
    )
    df = alias_extra_columns(docs).withColumn("cleaned", redacted_text)
    df = df.withColumn("text", F.coalesce("cleaned", "text"))
    return restore_columns(df, docs, redacted=F.col("cleaned").isNotNull())


def personal_spans(text: str) -> list[Span]:
    """Return the PII spans in `text`, sorted by type (in `PII_TYPES` order) and then by offset.

    Direct matches of each type are leftmost and non-overlapping. An obfuscated match is included
    unless a direct match of the same type already covers it.
    """
    deobfuscated, spans = deobfuscate(text), []
    for pii_type, detect in _DETECTORS.items():
        direct_spans = list(detect(text))
        mapped_spans = [
            deobfuscated.source_span(start, end)
            for start, end in detect(deobfuscated.text)
            if pii_type != "email" or _has_valid_tld(deobfuscated.text[start:end])
        ]
        matches = [Span(pii_type, *span, False) for span in direct_spans]
        matches += [
            Span(pii_type, *span, True)
            for span in mapped_spans
            if not _covers(direct_spans, *span)
        ]
        spans += sorted(matches)
    return spans


def _redact_text(text: str) -> str | None:
    redacted_text = None
    while spans := personal_spans(text):
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        redacted_text = text = "".join([*parts, text[cursor:]])
    return redacted_text


def _covers(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    index = bisect_right(spans, start, key=lambda span: span[0])
    return index > 0 and end <= spans[index - 1][1]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching the domain first to avoid quadratic time on long words."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(cursor, text.rfind("@", cursor, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _has_valid_tld(address: str) -> bool:
    return bool(_TOP_LEVEL_DOMAIN.fullmatch(address.rpartition(".")[2]))


def _is_ip(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(candidate: str) -> bool:
    digits = [int(digit) for digit in reversed(candidate) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(candidate: str) -> bool:
    return 9 <= sum(map(str.isdigit, candidate)) <= 15


def _make_detector(pattern: re.Pattern, is_valid: Callable[[str], bool]) -> Callable:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


_DETECTORS = {
    "email": _find_emails,
    "ip": _make_detector(_IP, _is_ip),
    "card": _make_detector(_CARD, _is_card),
    "phone": _make_detector(_PHONE, _is_phone),
}
PII_TYPES = tuple(_DETECTORS)
