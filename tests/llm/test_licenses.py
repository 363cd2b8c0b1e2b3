"""Test license classification and confirmation on known notices, unknown licenses and prose."""

import random

import pytest

from marketgraph.llm import jobs, license_notices, licenses
from tests.llm import corpora

STORED_NOTICES = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "GNU General Public License": "GPL",
    "MIT License": "MIT",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(license_notices.generate_training_examples(spark))


def scan_licenses(model, text: str) -> list[tuple[str, bool]]:
    return [(notice[2], notice[5]) for notice in model.scan([text])[0]]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Copyright 2026 Nobody. RELEASED UNDER THE MIT LICENSE", [("MIT", True)]),
        ("# Licensed under the Apache\r\n# License, Version 2.0.", [("Apache", True)]),
        ("Distributed under the GNU Lesser General Public License.", [("LGPL", True)]),
        ("Photos are licensed under CC BY-SA 4.0.", [("CC-BY-SA", True)]),
        (
            "All rights reserved.\nLicensed under CC BY 4.0.",
            [("proprietary", True), ("CC-BY", True)],
        ),
        ("See the GNU Affero General Public License for details.", [("AGPL", False)]),
        ("Licensed under the Eclipse Public License, version 2.", [("unknown", False)]),
        ("Released under the Artistic License.", [("unknown", False)]),
        ("Sie fuhr mit dem Rad. The public has rights.", []),
        ("The new version was released in the spring.", []),
    ],
)
def test_classifies_license_notices(model, text, expected):
    assert scan_licenses(model, text) == expected


def test_held_out_predictions_are_accurate_and_calibrated(spark, model):
    held_out = license_notices.generate_training_examples(
        spark, per_class=60, seed=1
    ).collect()
    results = model.scan([row.text for row in held_out])
    families = [notices[0][2] if notices else "none" for notices in results]
    accuracy = sum(
        family == row.family for family, row in zip(families, held_out)
    ) / len(results)
    probs = [notices[0][3] for notices in results if notices]
    assert accuracy > 0.98 and sum(probs) / len(probs) == pytest.approx(
        accuracy, abs=0.03
    )


def test_locates_notice_at_end_of_long_text(spark, model):
    notice = "Released under the MIT License"
    text = f"😀 {corpora.generate_text(random.Random(0), 150_000)}.\n{notice}."
    rows = [*corpora.make_edge_case_rows(), (99, text)]
    actual = licenses.scan(corpora.make_documents_df(spark, rows), model).collect()
    assert len(actual) == len(rows)
    assert [row.text[n.start : n.end] for row in actual for n in row.notices] == [
        notice
    ]


def test_empty_tables(spark, model):
    untrained = licenses.train(
        spark.createDataFrame([(None, "MIT")], "text string, family string")
    )
    assert scan_licenses(untrained, "Released under the MIT License.") == []
    assert licenses.scan(corpora.make_documents_df(spark, []), model).collect() == []


def test_job_detects_all_notices_without_false_positives(spark):
    texts = corpora.load_stored_texts(spark)
    actual = jobs.license_findings(spark, corpora.get_stored_tables_dir()).collect()
    assert len(actual) == len(texts)
    for row in actual:
        text = " ".join(texts[row.doc_id].split())
        assert row.licenses == ",".join(
            f for phrase, f in STORED_NOTICES.items() if phrase in text
        )
        assert row.n_notices == row.n_confirmed
