"""Reverse common obfuscations of identifiers while tracking each character's source offset."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable

# Cyrillic and Greek letters, and punctuation, that look like ASCII characters.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "КκΚ",
    "m": "МΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "ТΤ",
    "v": "ν",
    "x": "хХΧ",
    "y": "уУΥ",
    "z": "Ζ",
    "-": "‐‑‒–—−",
    ".": "。｡",
}

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# Spelled-out forms of "@" and "." in the same languages.
AT_NAMES = "at|arobase|arroba"
DOT_NAMES = "dot|punkt|point|punto"

_DIGITS = {
    name: str(n) for names in DIGIT_NAMES for n, name in enumerate(names.split())
}
_DIGIT_NAME = rf"(?:{'|'.join(_DIGITS)})\b"
_LONE_ARTICLE = rf"un\b(?![ -]{_DIGIT_NAME})" + "".join(
    f"(?<!{x}[ -]un)" for x in _DIGITS
)

_NON_LATIN = re.compile("[^\x00-\x7f\xc0-\u024f]")


class NormalisedText:
    """Lowercased text with homoglyphs folded to ASCII, which transducers can rewrite further."""

    def __init__(self, source: str) -> None:
        folded = (
            source.translate(_ASCII_FOLDING_MAP)
            if _NON_LATIN.search(source)
            else source
        )
        # The dotted capital I is the only letter that gets longer when lowercased.
        self.text = folded.replace("İ", "i").lower()
        self._passes: list[list[tuple[int, int, int, int]]] = []

    def rewrite(
        self, pattern: re.Pattern, replacement: str | Callable[[str], str]
    ) -> None:
        """Replace each match and record its span before and after the edit."""
        edits, offset = [], 0

        def replace(match: re.Match) -> str:
            nonlocal offset
            new_text = replacement(match[1]) if callable(replacement) else replacement
            start = match.start() + offset
            edits.append((start, start + len(new_text), *match.span()))
            offset += len(new_text) - len(match[0])
            return new_text

        self.text = pattern.sub(replace, self.text)
        if edits:
            self._passes.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the non-empty span `text[start:end]` back to its span in the source text."""
        for edits in reversed(self._passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map the character at `position` back to its span before one pass of edits."""
    n_preceding = bisect_right(edits, position, key=lambda edit: edit[0])
    _, end, old_start, old_end = edits[n_preceding - 1] if n_preceding else (0, 0, 0, 0)
    if position < end:
        return old_start, old_end
    return old_end + position - end, old_end + position - end + 1


class _AsciiFoldingMap(dict):
    """Maps a character to its single-character ASCII equivalent, or to itself if it has none."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        folded = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        self[code] = folded if len(folded) == 1 and folded.isascii() else character
        return self[code]


_ASCII_FOLDING_MAP = _AsciiFoldingMap(
    {
        ord(glyph): ascii_char
        for ascii_char, glyphs in HOMOGLYPHS.items()
        for glyph in glyphs
    }
)


def _build_bracketed_pattern(alternatives: str) -> str:
    return rf" ?[\[({{<] ?(?:{alternatives}) ?[\])}}>] ?"


_OBFUSCATED_DOT = rf"{_build_bracketed_pattern(DOT_NAMES + '|[.]')}| dot | \. |(?<=\d) (?:{DOT_NAMES}) (?=\d)"

# (prefilter, pattern, replacement), applied in order. A pass runs only if its prefilter matches.
# A bare "at" is a common word, so it is replaced only before a domain whose dot is also obfuscated.
_TRANSDUCERS = [
    (re.compile(prefilter), re.compile(pattern), replacement)
    for prefilter, pattern, replacement in (
        ("", "[\u00ad\u200b-\u200f\u2060\ufeff]+", ""),
        (
            "",
            rf"\b(?!{_LONE_ARTICLE})({_DIGIT_NAME})(?:[ -](?={_DIGIT_NAME}))?",
            _DIGITS.get,
        ),
        ("plus", r"\bplus ?(?=\d)", "+"),
        ("", rf" at (?=[a-z0-9.-]*[a-z0-9](?:{_OBFUSCATED_DOT})[a-z])", "@"),
        (r"[\[({<@]", rf"{_build_bracketed_pattern(AT_NAMES + '|@')}| @ ", "@"),
        (r"[\[({<\d]| dot | \. ", _OBFUSCATED_DOT, "."),
    )
]


def deobfuscate(source: str) -> NormalisedText:
    """Fold homoglyphs, strip invisible characters, and restore spelled-out digits, "@" and "."."""
    normalised = NormalisedText(source)
    for prefilter, pattern, replacement in _TRANSDUCERS:
        if prefilter.search(normalised.text):
            normalised.rewrite(pattern, replacement)
    return normalised
