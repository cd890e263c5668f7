"""Test licence detection on wordings and contexts that the classifier was not trained on."""

import pytest
from pyspark.sql import functions as F

from skyvet.llm.licences import fit_licence_model, scan_licences
from tests.llm.made_up import EDGE_CASE_ROWS, documents, make_prose

# Synthetic (expected family, text) pairs covering both licence notices and incidental mentions.
CASES = [
    (
        "Apache",
        "Everything here is licensed under the Apache License, Version 2.0, unless noted.",
    ),
    ("MIT", "THIS LIBRARY IS RELEASED UNDER THE MIT LICENSE."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software and\n"
        "associated documentation files, to deal in the Software\nwithout restriction.",
    ),
    (
        "GPL",
        "The tool is distributed under the terms of the GNU General Public License, version 3 or later.",
    ),
    ("LGPL", "Our code is available under the GNU Lesser General Public License."),
    ("BSD", "// SPDX-License-Identifier: BSD-3-Clause\n"),
    ("CC-BY", "Photos licensed under CC BY 4.0."),
    ("CC-BY-NC", "Photos licensed under CC BY-NC 4.0."),
    ("proprietary", "© 2024 Example Ltd. All Rights Reserved."),
    ("unknown", "The pilot renewed the license under the terms of the new law."),
    ("unknown", "Released under the Frobnitz License."),
    ("unknown", "This is not licensed under the MIT License."),
    ("unknown", "All seats are reserved, and the general public has rights."),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, f"{make_prose(doc_id, 60)}\n{text}\n{make_prose(-doc_id, 30)}")
        for doc_id, (_, text) in enumerate(CASES)
    ]
    rows += [
        (
            100,
            f"All rights reserved.\n{make_prose(1, 200_000)}\nReleased under the MIT License.",
        )
    ]
    rows += [
        *((doc_id, make_prose(doc_id, 50)) for doc_id in range(200, 300)),
        *EDGE_CASE_ROWS,
    ]
    return documents(spark, rows).withColumns(
        {"licence": F.lit(1), "notices": F.lit("clash")}
    )


@pytest.fixture(scope="module")
def scanned(docs):
    return scan_licences(docs, fit_licence_model(docs)).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licence_family(scanned, number):
    (row,) = [row for row in scanned if row.doc_id == number]
    family, text = CASES[number]
    assert row.licence == family
    if family != "unknown":
        (notice,) = row.notices
        assert row.text.split("\n")[notice.line - 1] == text.split("\n")[0]
        assert notice.confirmed and row.unknown_probability < 0.5 < notice.probability


def test_detects_notices_at_both_ends_of_long_document(scanned):
    assert [row.licences for row in scanned if row.doc_id == 100] == [
        ["MIT", "proprietary"]
    ]


def test_plain_and_edge_case_documents_have_unknown_licence(scanned):
    unlicensed_rows = [row for row in scanned if row.doc_id not in range(101)]
    assert len(unlicensed_rows) == 100 + len(EDGE_CASE_ROWS)
    assert all(
        row.licence == "unknown" and not row.notices and row.unknown_probability > 0.9
        for row in unlicensed_rows
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert scan_licences(empty_df, fit_licence_model(empty_df)).collect() == []
