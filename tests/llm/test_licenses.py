from __future__ import annotations

import re

import pytest

from riskloom.llm.jobs import license_findings
from riskloom.llm.licenses import fit_license_model, scan_licenses
from tests.llm.support import ZipfTextGenerator, collect_by_id, documents

# Synthetic positive and negative examples. None copies a license template verbatim.
LICENSE_STATEMENTS = {
    "This library is distributed under the terms of the MIT licence; see COPYING.": "MIT",
    "Our code is LICENSED UNDER THE APACHE LICENSE,\nVERSION 2.0, unless noted.": "Apache",
    "The tool is released under the GNU General Public License v2 or later.": "GPL",
    "These bindings are available under the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License, version 3.": "AGPL",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "Photos are licensed under CC BY-NC 4.0 by their makers.": "CC-BY-NC",
    "The data set is released under CC BY 4.0.": "CC-BY",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "© 2031 Example Ltd. All Rights Reserved.": "proprietary",
}
NON_LICENSE_TEXTS = [
    "He left MIT under a cloud.",
    "All tables are reserved tonight.",
    "Apache attack helicopters were distributed to the general staff.",
    "You need a license to fish in public waters.",
    "The terms of the treaty were released to the press.",
]


@pytest.fixture(scope="module")
def model(spark):
    generator = ZipfTextGenerator(1)
    return fit_license_model(
        documents(
            spark, {n: f"The {generator.text(n % 40)} of a {n}." for n in range(600)}
        )
    )


def test_classifies_held_out_statements_without_false_positives(spark, model):
    generator = ZipfTextGenerator(2)
    texts = [
        f"{generator.text(30)}.\n{text}\n\n{generator.text(30)}"
        for text in [*LICENSE_STATEMENTS, *NON_LICENSE_TEXTS]
    ]
    actual = (
        scan_licenses(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in actual] == [
        [family] for family in LICENSE_STATEMENTS.values()
    ] + [[]] * len(NON_LICENSE_TEXTS)
    confirmed = [
        finding for row in actual for finding in row.findings if finding.confirmed
    ]
    assert all(
        finding.paragraph_no == 1 and 0.5 < finding.probability <= 1
        for finding in confirmed
    )


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    (row,) = scan_licenses(
        documents(spark, {1: "Mozilla Public License?"}), model
    ).collect()
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MPL", False)
    ] and not row.licenses


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model):
    scanned_df = scan_licenses(spark.range(9).selectExpr("string(id) AS text"), model)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    mixed_text = (
        "All rights reserved.\nReleased under the MIT License.\nAll rights reserved."
    )
    rows = [
        (1, None),
        (2, ""),
        (None, mixed_text),
        (3, mixed_text),
        (3, mixed_text),
        (4, f"{ZipfTextGenerator(3).text(100_000)} {mixed_text}"),
    ]
    docs_df = documents(spark, rows, clashing=True)
    actual = scan_licenses(docs_df, fit_license_model(docs_df)).collect()
    assert len(actual) == len(rows) and {row.words for row in actual} == {"extra"}
    assert all(
        row.licenses == (["MIT", "proprietary"] if row.text else []) for row in actual
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert scan_licenses(empty_df, fit_license_model(empty_df)).count() == 0


def test_sample_corpus_licenses_match_keyword_search(spark, medium):
    keywords = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "gnu gen",
        "MIT": "mit license",
        "proprietary": "reserved",
    }
    actual = collect_by_id(license_findings(spark, medium.path))
    for row in medium.rows("documents"):
        assert actual[row["doc_id"]].licenses == [
            family
            for family, keyword in keywords.items()
            if keyword in row["text"].lower()
        ]
