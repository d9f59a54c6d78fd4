from farelake.llm import licenses
from farelake.llm.license_rules import LicenseRule
from tests.llm.corpus import make_documents, prose

EXPECTED_LABELS = {
    "Released under the MIT License.": ["mit"],
    "Apache License, Version 2.0": ["apache-2"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "This work is not in the public domain.": [],
    "acc by ncx": [],
    prose(0): [],
}


def test_labels_common_license_notices(spark):
    assert {
        row.text: row.labels
        for row in licenses.scan_licenses(
            make_documents(spark, EXPECTED_LABELS)
        ).collect()
    } == EXPECTED_LABELS


def test_reports_every_occurrence_of_base_phrase(spark):
    (row,) = licenses.scan_licenses(
        make_documents(spark, ["é😀, " + "CC-BY-NC " * 500])
    ).collect()
    assert (row.n_words, [detection.start for detection in row.base_detections]) == (
        1501,
        list(range(1, 1501, 3)),
    )


def test_resolves_overlaps_by_containment_then_priority(spark):
    rules = [
        LicenseRule("inner", "b", "b", 90),
        LicenseRule("outer", "b", "a b c", 10),
        LicenseRule("rival", "d", "c d", 50),
    ]
    expected = {
        "b": ["inner"],
        "a b c": ["outer"],
        "a b c d": ["rival"],
        "a b c c d": ["outer", "rival"],
    }
    rows = licenses.scan_licenses(make_documents(spark, expected), rules).collect()
    assert {row.text: row.labels for row in rows} == expected
