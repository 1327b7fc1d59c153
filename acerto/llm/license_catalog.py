"""Sentence patterns from common license notices, and the rules that map them to licenses.

Patterns match normalized sentences: lowercased, with "licence" rewritten as "license" and
punctuation collapsed to a single space, except for dots in version numbers. All patterns are Java
regular expressions.
"""

from typing import NamedTuple

# Prefilter keywords. Every known sentence contains one, so text without any is skipped. A space
# matches any separator. Version numbers, alternatives and a bare "or later" are excluded because
# they only qualify a license sentence: "Needs Python 3 or later" must not affect the prior license.
CUES = (
    "licen",
    "copyright",
    "rights",
    "redistribut",
    "permission",
    "warrant",
    "domain",
    "commons",
    "endorse",
    "released",
    "distributed",
    "available",
    "published",
    "governed",
    "subject",
    "modify",
    "gpl",
    "any later",
    "your option",
    "cc by",
    "cc0",
)

# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

_GRANTED = r"(?:licensed|released|distributed|available|published|modify it)"
_UNDER = (
    rf"(?:{_GRANTED} under|governed by|subject to|license(?: identifier)?)"
    r"(?: the terms of)?(?: the| an?)?"
)
_ALTERNATIVE = r"(?<=>) (?:or|and)(?: the)?"
_GNU = {
    "AGPL": r"(?:gnu )?(?:affero general public license|agpl)",
    "LGPL": r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "GPL": r"(?:gnu )?(?:general public license|gpl)",
}
_NAMES = {
    **_GNU,
    "APACHE": r"apache(?: software)?",
    "MIT": r"mit|expat",
    "ISC": r"isc",
    "BSD_3": r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "BSD_2": r"bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD": r"bsd(?: style)?",
    "MPL": r"mozilla public|mpl",
    "EPL": r"eclipse public|epl",
    "BOOST": r"boost software|bsl 1\.0",
    "UNLICENSE": r"unlicense",
}
_NAME_END = r"(?: license)?(?:\b|(?=v?\d))"
_TITLE_END = r"(?: license|(?<=license))(?= version| v ?\d| copyright|(?: mit)? ?$)"
_VERSION = (
    "VERSION_$1",
    r"(?<=>)(?:[a-z ]{0,80}? version | ?v? ?)(\d(?:\.[1-9])?)(?:\.0)?\b",
)
_ATTRIBUTION = r"(?:cc by|creative commons (?:attribution|by))"
_CC_TERMS = {
    "NC": r"(?:nc|non ?commercial)",
    "SA": r"(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv(?:ative)?s)",
}
_CC_VARIANTS = (("NC", "SA"), ("NC", "ND"), ("NC",), ("SA",), ("ND",), ())

# (identifier, pattern) pairs, applied in order. Each match is replaced with its identifier in
# angle brackets, which later patterns can reference.
SENTENCE_PATTERNS = (
    ("NOT", rf"\b(?:not|no longer|never) (?={_GRANTED} under|in the public domain)"),
    (
        "MIT_GRANT",
        r"permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT_NOTICE",
        r"the above copyright notice and this permission notice shall be included",
    ),
    (
        "ISC_GRANT",
        r"permission to use copy modify and (?:or )?distribute this software for any",
    ),
    (
        "BSD_GRANT",
        r"redistribution and use in source and binary forms with or without modif",
    ),
    (
        "BSD_SOURCE",
        r"redistributions of source code must retain the (?:above )?copyright",
    ),
    (
        "BSD_BINARY",
        r"redistributions in binary form must reproduce the (?:above )?copyright",
    ),
    (
        "BSD_ENDORSE",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "UNLICENSE",
        r"this is free and unencumbered software released into the public domain",
    ),
    (
        "APACHE_COMPLY",
        r"you may not use this file except in compliance with the license",
    ),
    ("APACHE_OBTAIN", r"you may obtain a copy of the license at"),
    (
        "GNU_COPY",
        rf"you should have received a copy of the (?:{'|'.join(_GNU.values())})",
    ),
    ("NO_WARRANTY", r"without (?:any )?warrant(?:y|ies)|disclaims all warranties"),
    ("CC0", rf"(?:{_UNDER} )?\b(?:cc0|creative commons zero)\b"),
    *(
        (
            "_".join(["CC_BY", *terms]),
            rf"(?:{_UNDER} )?\b"
            + " ".join([_ATTRIBUTION, *map(_CC_TERMS.get, terms)])
            + r"\b",
        )
        for terms in _CC_VARIANTS
    ),
    *(
        (
            name,
            rf"\b{_UNDER} (?:{pattern}){_NAME_END}|^ ?(?:the )?(?:{pattern}){_TITLE_END}",
        )
        for name, pattern in _NAMES.items()
    ),
    _VERSION,
    ("OR_LATER", r"\bor (?:at your option )?(?:any )?later\b"),
    *(
        (name, rf"{_ALTERNATIVE} (?:{pattern}){_NAME_END}")
        for name, pattern in _NAMES.items()
    ),
    _VERSION,
    (
        "PUBLIC_DOMAIN",
        r"(?:(?:released|placed|dedicated) )?\b(?:in|into|to) the public domain",
    ),
    ("RESERVED", r"all rights reserved"),
    ("COPYRIGHT", r"copyright (?:c )?\d{4}"),
    ("OTHER_TERMS", r"\blicensed under\b|\bspdx license identifier\b"),
)


class LicenseRule(NamedTuple):
    """Maps consecutive identifiers to a license, consuming them so later rules cannot match them."""

    sequence: str
    license: str | None
    category: str = "none"


def _build_gnu_rules(
    family: str, versions: tuple[str, ...], category: str
) -> list[LicenseRule]:
    rules = []
    for version in versions:
        sequence = f"<{family}><VERSION_{version}>"
        spdx_id = f"{family}-{float(version)}"
        rules.append(
            LicenseRule(f"{sequence}<OR_LATER>", f"{spdx_id}-or-later", category)
        )
        rules.append(LicenseRule(sequence, spdx_id, category))
    return [*rules, LicenseRule(f"<{family}>", family, category)]


def _build_creative_commons_rules(terms: tuple[str, ...]) -> list[LicenseRule]:
    category = (
        "restricted"
        if {"NC", "ND"} & {*terms}
        else "copyleft" if terms else "permissive"
    )
    sequence = f"<{'_'.join(['CC_BY', *terms])}>"
    spdx_id = "-".join(["CC-BY", *terms])
    rules = [
        LicenseRule(f"{sequence}<VERSION_{n}>", f"{spdx_id}-{n}.0", category)
        for n in (3, 4)
    ]
    return [*rules, LicenseRule(sequence, spdx_id, category)]


# Rules are applied in order, most specific first. Licenses use SPDX identifiers where available.
RULES = (
    LicenseRule(r"<NOT><\w+>", None),
    # Ignore "all rights reserved" in a copyright line when license terms follow, as they often do.
    LicenseRule(r"<COPYRIGHT><RESERVED>(?=<(?!COPYRIGHT|RESERVED|NO_WARRANTY))", None),
    LicenseRule(
        "<BSD_GRANT><BSD_SOURCE><BSD_BINARY><BSD_ENDORSE>|<BSD_3>",
        "BSD-3-Clause",
        "permissive",
    ),
    LicenseRule(
        "<BSD_GRANT><BSD_SOURCE><BSD_BINARY>|<BSD_2>", "BSD-2-Clause", "permissive"
    ),
    LicenseRule("<BSD>", "BSD", "permissive"),
    LicenseRule("<MIT_GRANT><MIT_NOTICE>|<MIT>", "MIT", "permissive"),
    LicenseRule("<MIT_GRANT><NO_WARRANTY>", "MIT-0", "permissive"),
    LicenseRule("<ISC_GRANT><NO_WARRANTY>|<ISC>", "ISC", "permissive"),
    LicenseRule(
        "<APACHE><VERSION_2>|<APACHE_COMPLY><APACHE_OBTAIN>", "Apache-2.0", "permissive"
    ),
    LicenseRule("<APACHE>", "Apache", "permissive"),
    LicenseRule("<BOOST>", "BSL-1.0", "permissive"),
    *_build_gnu_rules("AGPL", ("3",), "copyleft"),
    *_build_gnu_rules("LGPL", ("2", "2.1", "3"), "weak_copyleft"),
    *_build_gnu_rules("GPL", ("2", "3"), "copyleft"),
    LicenseRule("<MPL><VERSION_2>", "MPL-2.0", "weak_copyleft"),
    LicenseRule("<MPL>", "MPL", "weak_copyleft"),
    LicenseRule("<EPL><VERSION_2>", "EPL-2.0", "weak_copyleft"),
    LicenseRule("<EPL>", "EPL", "weak_copyleft"),
    *(rule for terms in _CC_VARIANTS for rule in _build_creative_commons_rules(terms)),
    LicenseRule("<CC0>", "CC0-1.0", "public_domain"),
    LicenseRule("<UNLICENSE>", "Unlicense", "public_domain"),
    LicenseRule("<PUBLIC_DOMAIN>", "Public-Domain", "public_domain"),
    LicenseRule("<RESERVED>", "All-Rights-Reserved", "proprietary"),
    LicenseRule(
        "<OTHER_TERMS>|<MIT_GRANT>|<ISC_GRANT>|<BSD_GRANT>", "Unknown", "unknown"
    ),
)
