"""Tests for license detection. The notices below are test data and do not license anything."""

import pytest

from starmart.llm import jobs
from starmart.llm.licenses import LicenseModel, scan_licenses
from tests.llm.corpus import DOCS_SCHEMA, generate_text, with_conflicting_columns

# None of these notices appear in the model's training data.
HELD_OUT_LICENSE_CASES = {
    "Copyright 2020 Made Up Ltd. All Rights Reserved": ["proprietary"],
    "All rights reserved. This code is released under the MIT license, see the file.": [
        "MIT"
    ],
    'Licensed under the Apache License,\n * Version 2.0 (the "License"); you may not': [
        "Apache"
    ],
    "The photo is available under the CC BY-SA 3.0 terms.": ["CC-BY-SA"],
    "Text licensed under CC-BY-NC 2.5.\nCode released under the BSD license.": [
        "BSD",
        "CC-BY-NC",
    ],
    "It is distributed under the terms of the GNU Lesser General Public License v2.1.": [
        "LGPL"
    ],
    "# SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
    "The bar is licensed under the local act, and the general public has rights.": [],
    "She went to MIT and holds a fishing license.": [],
    "Released under the Frobnicator License.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n)}.\nThe rest of it is in the work.") for n in range(80)
    ]
    rows += [(n, "Released under the MIT License.") for n in range(80, 120)]
    return LicenseModel.fit(spark.createDataFrame(rows, DOCS_SCHEMA))


def test_classifies_held_out_notices_without_false_positives(frame, model):
    docs = with_conflicting_columns(
        frame(DOCS_SCHEMA, *enumerate(HELD_OUT_LICENSE_CASES))
    )
    actual = [row.licenses for row in scan_licenses(docs, model).collect()]
    assert (
        dict(zip(HELD_OUT_LICENSE_CASES, actual, strict=True)) == HELD_OUT_LICENSE_CASES
    )


def test_finding_offsets_locate_notice_at_end_of_long_text(frame, model):
    notice = "Licensed under CC BY 4.0."
    text = f"{generate_text(1, 100_000)}\r\n\r\n  {notice} \n"
    (finding,) = scan_licenses(frame(DOCS_SCHEMA, (1, text)), model).first().findings
    assert text[finding.start : finding.end] == finding.notice == notice
    assert (finding.family, finding.similarity, finding.confirmed) == ("CC-BY", 1, True)
    assert 0.8 < finding.probability <= 1


def test_empty_texts_and_tables_have_no_findings(frame):
    model = LicenseModel.fit(frame(DOCS_SCHEMA))
    docs = frame(DOCS_SCHEMA, (None, None), (1, ""), (1, ""), (2, "\n\n"))
    assert scan_licenses(docs, model).collect() == [
        (n, [], []) for n in (None, 1, 1, 2)
    ]
    assert scan_licenses(frame(DOCS_SCHEMA), model).collect() == []


def test_matches_keyword_search_on_sample_data(spark, larger_archive):
    keywords = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public",
        "MIT": "MIT License",
        "proprietary": "rights reserved",
    }
    docs = jobs.read_table(spark, larger_archive, "documents").collect()
    expected = {
        doc.doc_id: [family for family in keywords if keywords[family] in doc.text]
        for doc in docs
    }
    licenses_df = jobs.license_findings(spark, larger_archive).select(
        "doc_id", "licenses"
    )
    assert dict(licenses_df.collect()) == expected and any(expected.values())
