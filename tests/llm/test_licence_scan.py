"""Tests for licence notice detection."""

from collections import Counter

import pytest

from riskloom.llm.licence_scan import fit_licence_model, scan_licences
from tests.helpers import final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, generate_text

# Synthetic notices, none of which matches a template verbatim.
LICENCE_NOTICES = {
    "This code is available under the MIT licence, see the file.": "MIT",
    "Copyright 2031 Example Ltd. Licensed under the Apache License, Version 2.0": "Apache",
    "// released under the BSD 3-clause license": "BSD",
    "The tool is distributed under the GNU General Public License version 2 only.": "GPL",
    "You can redistribute it under the terms of the GNU Lesser General Public License": "LGPL",
    "Our server is released under the GNU Affero General Public License.": "AGPL",
    "Photos are published under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Photos are published under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "Photos are published under CC BY 4.0 unless noted.": "CC-BY",
    "(c) 2030 Nobody in Particular. ALL RIGHTS RESERVED.": "Proprietary",
    "This recording is dedicated to the public domain by its maker.": "Public domain",
}
# Synthetic negative examples that must not be detected as notices.
NON_LICENCE_TEXTS = [
    "He went to MIT and later got a pilot's license.",
    "The Apache helicopter is shown to the general public in version 2.",
    "Their rights were limited, and the table was reserved.",
    "It is one of the things that you may not do.",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(i, 30)} of the {generate_text(-i, 9)}\n{generate_text(500 + i, 8)}"
        for i in range(300)
    ]
    return fit_licence_model(
        make_corpus(spark, [*texts, None, "", "Licensed under the MIT License."])
    )


def test_classifies_reworded_notices_without_false_positives(spark, model):
    rows = sorted(
        scan_licences(
            make_corpus(spark, [*LICENCE_NOTICES, *NON_LICENCE_TEXTS]), model
        ).collect()
    )
    assert [row.licences for row in rows] == [
        [family] for family in LICENCE_NOTICES.values()
    ] + [[]] * 4
    for (finding,) in (row.findings for row in rows[: len(LICENCE_NOTICES)]):
        assert (
            finding.unknown < 0.1 and 0.5 < finding.probability <= 1 - finding.unknown
        )


def test_classifies_each_paragraph_and_requires_template_confirmation(spark, model):
    text = f"{generate_text(1, 40)}\nAll rights reserved.\n{generate_text(2, 3000)} Licensed under the MIT License."
    row = scan_licences(
        make_corpus(spark, [text + "\nGNU GPL SPDX GPL v3 identifier"]), model
    ).first()
    assert row.licences == ["MIT", "Proprietary"]
    assert [
        (finding.paragraph, finding.family, finding.confirmed)
        for finding in row.findings
    ] == [
        (1, "Proprietary", True),
        (2, "MIT", True),
        (3, "GPL", False),
    ]


def test_hard_wrapped_notice(spark, model):
    text = (
        "Redistribution and use in source and binary\nforms, with or without modification,\n"
        "are permitted provided that the\nfollowing conditions are met:\n\nOther text."
    )
    row = scan_licences(
        make_corpus(spark, [text]), model, paragraph_break=r"\n\s*\n"
    ).first()
    assert [(finding.family, finding.similarity) for finding in row.findings] == [
        ("BSD", 1.0)
    ]


def test_scans_edge_case_rows_without_python_udfs_or_shuffle(odd, model):
    scanned_df = scan_licences(odd, model)
    actual = Counter((row.doc_id, len(row.findings)) for row in scanned_df.collect())
    assert actual == Counter((row[0], 0) for row in EDGE_CASE_ROWS)
    assert not any(
        node in final_plan(scanned_df) for node in ("Python", "Arrow", "Exchange")
    )


def test_fits_usable_model_on_empty_corpus(spark, nothing):
    model = fit_licence_model(nothing)
    assert scan_licences(nothing, model).collect() == []
    assert scan_licences(
        make_corpus(spark, list(LICENCE_NOTICES)[:1]), model
    ).first().licences == ["MIT"]
