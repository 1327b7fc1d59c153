"""Tests for license detection. The notices below are test data with fictitious copyright holders."""

import pytest

from acerto.llm.license_catalog import SENTENCE_PATTERNS
from acerto.llm.licenses import keep_licensed, scan_licenses
from tests.llm.support import (
    collect_in_id_order,
    make_docs,
    make_edge_case_rows,
    generate_text,
    table,
)

BSD_GRANT = """/* Copyright (c) 2019 Example, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ * 2. Redistributions in binary form must reproduce the above
 *    copyright notice, this list of conditions and the following disclaimer.
"""
BSD_ENDORSE = """ * 3. Neither the name of Example nor the names of its contributors may be used
 *    to endorse or promote products derived from this software.
"""
GNU = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.
#
# You should have received a copy of the GNU General Public License.
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.
"""

CASES = [
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_ENDORSE, ["BSD-3-Clause"], "permissive"),
    (BSD_GRANT + BSD_SOURCE + BSD_BINARY, ["BSD-2-Clause"], "permissive"),
    (BSD_GRANT + BSD_BINARY + BSD_SOURCE, ["Unknown"], "unknown"),
    (GNU.format("", 3), ["GPL-3.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak_copyleft"),
    (GNU.format("Affero ", 3), ["AGPL-3.0-or-later"], "copyleft"),
    (MIT, ["MIT"], "permissive"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("# The MIT License (MIT)\n\nSome text", ["MIT"], "permissive"),
    ("The MIT License is shorter than most.", [], "none"),
    ("Released under the GPLv2", ["GPL-2.0"], "copyleft"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!", ["MIT"], "permissive"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    ("CC\nBY-NC 4.0", ["CC-BY-NC-4.0"], "restricted"),
    ("CC\xa0BY-NC 4.0", ["CC-BY-NC-4.0"], "restricted"),
    ("You may modify it under the terms of the GNU GPL.", ["GPL"], "copyleft"),
    (
        "License: GPLv2\n\nor (at your option) any later version",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("Released under the GPLv2. Needs Python 3 or later.", ["GPL-2.0"], "copyleft"),
    (
        "a Creative Commons Attribution-ShareAlike 3.0 License",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("Subject to the Mozilla Public License, v. 2.0.", ["MPL-2.0"], "weak_copyleft"),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "SPDX-License-Identifier: GPL-2.0-or-later OR MIT",
        ["GPL-2.0-or-later", "MIT"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
    (
        "This text is dedicated to the public domain.",
        ["Public-Domain"],
        "public_domain",
    ),
    (
        "Copyright 2020 Example. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "Copyright 2020 Example. All rights reserved.\nLicense: MIT",
        ["MIT"],
        "permissive",
    ),
    (
        "License: MIT\nAll rights reserved.",
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    ("Licensed under the Example Company terms.", ["Unknown"], "unknown"),
    ("This file is not licensed under the MIT License.", [], "none"),
    (
        "MIT researchers discuss the GPL, driving licences and Apache helicopters.",
        [],
        "none",
    ),
    (
        f"{generate_text(1, 40_000)}\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]

GRANTS = [
    *(
        f"{verb} under"
        for verb in "licensed released distributed available published".split()
    ),
    *("modify it under", "governed by", "subject to", "licence"),
]
LICENSE_NAMES = [
    *"agpl lgpl gpl apache mit isc bsd mpl epl".split(),
    "new bsd",
    "2 clause bsd",
    "bsl 1.0",
]
LICENSE_PHRASES = [
    *(f"{grant} {name}" for grant in GRANTS for name in LICENSE_NAMES),
    *(f"modify it under mit or {name} 2 or later" for name in LICENSE_NAMES),
    *(
        f"{family} {terms}"
        for family in ("cc by", "creative commons attribution")
        for terms in ("nc sa", "nc nd", "nc", "sa", "nd", "")
    ),
    *("cc0", "creative commons zero", "in the public domain", "not modify it under"),
    *(
        "or any later",
        "or at your option later",
        "licensed under",
        "spdx license identifier",
    ),
    *(
        "without warranty",
        "disclaims all warranties",
        "all rights reserved",
        "copyright 2020",
    ),
    "permission is hereby granted free of charge to any person obtaining a copy",
    "the above copyright notice and this permission notice shall be included",
    "permission to use copy modify and distribute this software for any",
    "redistribution and use in source and binary forms with or without modification",
    "redistributions of source code must retain the copyright",
    "redistributions in binary form must reproduce the copyright",
    "be used to endorse or promote products derived from this software",
    "this is free and unencumbered software released into the public domain",
    "you may not use this file except in compliance with the license",
    "you may obtain a copy of the license at",
    "you should have received a copy of the gpl",
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = make_docs(spark, [text for text, _, _ in CASES])
    return scan_licenses(docs).orderBy("doc_id").collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    assert (scanned[number].licenses, scanned[number].license_category) == CASES[
        number
    ][1:]


def test_sentences_are_listed_in_document_order(scanned):
    expected = ["COPYRIGHT", "RESERVED", "BSD_GRANT", "BSD_BINARY", "BSD_SOURCE"]
    assert scanned[2].license_sentences == expected


def test_cue_prefilter_accepts_every_phrase_regardless_of_separator(spark, monkeypatch):
    separators = [" ", "\n", "\xa0", "_", "\u2011", "\r\n * "]
    texts = [
        phrase.replace(" ", separator)
        for phrase in LICENSE_PHRASES
        for separator in separators
    ]
    docs = make_docs(spark, texts)
    sentence_ids = collect_in_id_order(scan_licenses(docs), "license_sentences")
    monkeypatch.setattr("acerto.llm.licenses.CUES", ("",))
    assert sentence_ids == collect_in_id_order(scan_licenses(docs), "license_sentences")
    assert all(sentence_ids)
    assert set().union(*sentence_ids) == {
        identifier.replace("$1", "2") for identifier, _ in SENTENCE_PATTERNS
    }


def test_edge_case_rows_have_no_license(spark):
    rows = scan_licenses(table(spark, make_edge_case_rows())).collect()
    assert [row[2:] for row in rows] == [([], [], "none")] * len(make_edge_case_rows())


def test_filters_rows_by_most_restrictive_license(spark):
    docs = make_docs(spark, [MIT, MIT + GNU.format("", 3), None])
    assert collect_in_id_order(keep_licensed(docs), "doc_id") == [0, 2]
    with pytest.raises(ValueError, match="free"):
        keep_licensed(docs, ["free"])
