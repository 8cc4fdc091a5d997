"""The sentences here are synthetic or quote public licence notices. None is a training example."""

from collections import Counter

import pytest

from tests.llm.corpus import documents, edge_case_rows, generate_text
from tillhouse.llm.licences import scan_licences, train_licence_model

HELD_OUT = {
    "This library is made available under the MIT licence; enjoy.": "MIT",
    "// SPDX-License-Identifier: MIT": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file.': "Apache",
    "# This is free software: you can redistribute it and/or modify it under the terms of the GNU\n"
    "# General Public License as published by the Free Software Foundation.": "GPL",
    "Our code comes under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL",
    "Published under the BSD 3-Clause License by its makers.": "BSD",
    "Covered under the Mozilla Public License since last year.": "MPL",
    "Photo shared under CC BY 4.0.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0; more terms apply.": "CC-BY-SA",
    "Course notes, provided under CC BY-NC 4.0.": "CC-BY-NC",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "© 2019 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "The data set has been dedicated to the public domain.": "public-domain",
    "She studied at MIT and holds a driving license.": "unknown",
    "The Apache people live in the southwest.": "unknown",
    "All seats are reserved, and you have no rights to them.": "unknown",
    "Licensed under the Frobnicator Shared Source Terms.": "unknown",
    "Der Zug fährt mit der Lizenz unter der Brücke.": "unknown",
}


def corpus():
    texts = [
        f"{generate_text(n, 30)}.\n{sentence}\n{generate_text(-n, 9)}."
        for n, sentence in enumerate(HELD_OUT)
    ]
    texts.append(
        f"{generate_text('a', 5000)} released under the MIT License {generate_text('b', 5000)}"
    )
    texts.append(
        "Code is released under the ISC License.\r\n\r\nImages: all rights reserved."
    )
    return [(n, text, "s") for n, text in enumerate(texts)] + [
        (n, generate_text(n, 40), "s") for n in range(100, 300)
    ]


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(spark, corpus() + edge_case_rows())
    model = train_licence_model(docs.filter("doc_id IS NULL OR doc_id >= 100"))
    return scan_licences(docs, model).collect()


def test_classifies_held_out_sentences_by_licence_family(scanned):
    rows_by_id = {row.doc_id: row for row in scanned}
    assert {
        sentence: rows_by_id[n].licence for n, sentence in enumerate(HELD_OUT)
    } == HELD_OUT
    assert [notice.paragraph for notice in rows_by_id[0].notices] == [1]


def test_detected_licences_have_high_mean_probability(scanned):
    probabilities = [row.probability for row in scanned if row.licence != "unknown"]
    assert sum(probabilities) / len(probabilities) > 0.85


def test_detects_notices_in_long_paragraphs_and_multi_licence_documents(scanned):
    families_by_id = {row.doc_id: row.families for row in scanned}
    assert (families_by_id[len(HELD_OUT)], families_by_id[len(HELD_OUT) + 1]) == (
        "MIT",
        "ISC,proprietary",
    )


def test_rows_without_notices_have_unknown_licence(scanned):
    assert Counter(row.doc_id for row in scanned) == Counter(
        row[0] for row in corpus() + edge_case_rows()
    )
    other_rows = [row for row in scanned if row.doc_id not in range(100)]
    assert all(
        (row.licence, row.probability, row.families, row.notices)
        == ("unknown", None, "", [])
        for row in other_rows
    )
