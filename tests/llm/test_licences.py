"""Tests for the licence classifier on synthetic, held-out notices."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearthgrid.llm.licences import fit_licence_model, scan_licences
from hearthgrid.llm.queries import licence_families, read_table
from tests.llm.support import collect_by_id, documents, make_texts_df, prose

HELD_OUT = {
    "Our tools come to you under the MIT licence, so feel free to fork them.": "MIT",
    "We license this file to you under the Apache License, Version 2.0 (the License).": "Apache",
    "This program is covered by the GNU General Public License v2 or later.": "GPL",
    "The library may be used according to the GNU Lesser General Public License.": "LGPL",
    "Server code: GNU Affero General Public License, either version 3 or later.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "The package uses the BSD 3-Clause License.": "BSD",
    " * Redistribution and use in source and binary forms, with or without": "BSD",
    "Published with an ISC license.": "ISC",
    "Photo by a reader, CC BY-SA 3.0, via the archive": "CC-BY-SA",
    "An open access article under the CC BY license.": "CC-BY",
    "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike licence.": "CC-BY-NC",
    "Image: CC BY-ND 2.0": "CC-BY-ND",
    "The data are made available under CC0.": "public-domain",
    "© 2031 Example Press Ltd. ALL RIGHTS RESERVED": "proprietary",
    f"{prose(1, 150)} Released under the MIT License. {prose(2, 150)}": "MIT",
    "They lost their fishing license and appealed to the general assembly.": None,
    "Researchers at MIT released a new version of their robot.": None,
    "Wir fahren mit dem Zug und mit dem Rad.": None,
    "The Apache helicopter flew under the bridge.": None,
    "All tables are reserved tonight.": None,
    "This work is licensed under the Frobnitz Community License, version 2.": None,
    prose(3, 400): None,
}
KNOWN_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, folder):
    return fit_licence_model(read_table(spark, folder, "documents"))


def confirmed(row):
    return [
        (notice.paragraph, notice.family) for notice in row.notices if notice.confirmed
    ]


def test_classifies_held_out_notices_without_false_positives(spark, model):
    rows = collect_by_id(scan_licences(make_texts_df(spark, HELD_OUT), model))
    predictions = {
        text: dict(confirmed(rows[i])).get(0) for i, text in enumerate(HELD_OUT)
    }
    errors = {
        text: family for text, family in predictions.items() if family != HELD_OUT[text]
    }
    assert len(errors) <= 0.1 * len(HELD_OUT) and not any(errors.values()), errors


def test_scans_all_paragraphs_without_python_udfs_or_shuffles(spark, model):
    long_text = "\n".join(
        ["All rights reserved.", *(prose(i, 9) for i in range(3000)), "", "MIT License"]
    )
    docs = documents(spark, [(1, long_text), (1, long_text), (None, None), (3, "")])
    scanned = scan_licences(docs.withColumn("notices", F.lit(1)), model)
    expected = [(0, "proprietary"), (3002, "MIT")]
    assert sorted(map(confirmed, scanned.collect())) == [[], [], expected, expected]
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_detects_each_family_once_in_wrapped_and_multi_licence_notices(spark, model):
    cases = {
        "Released under the MIT\nLicense.": ["MIT"],
        "Released under the MIT License\nby the authors": ["MIT"],
        "Licensed under the GNU Lesser\nGeneral Public License.": ["LGPL"],
        "Licensed under the MIT License or the Apache License, Version 2.0.": [
            "Apache",
            "MIT",
        ],
        "Licensed under CC BY-SA 4.0.": ["CC-BY-SA"],
        "Licensed under the Apache License.\nMit dem Zug.": ["Apache"],
    }
    rows = collect_by_id(scan_licences(make_texts_df(spark, cases), model))
    for i, families in enumerate(cases.values()):
        assert sorted(confirmed(rows[i])) == [(0, family) for family in families]


def test_fits_usable_model_on_empty_corpus(spark):
    model = fit_licence_model(documents(spark, []))
    assert scan_licences(documents(spark, []), model).isEmpty()
    rows = collect_by_id(scan_licences(make_texts_df(spark, KNOWN_NOTICES), model))
    assert [confirmed(rows[i]) for i in range(5)] == [
        [(0, family)] for family in KNOWN_NOTICES.values()
    ]


def test_query_returns_exact_licence_families_per_document(spark, folder):
    rows = collect_by_id(licence_families(spark, folder))
    for doc in pq.read_table(f"{folder}/documents.parquet").to_pylist():
        families = sorted(
            family for line, family in KNOWN_NOTICES.items() if line in doc["text"]
        )
        assert rows[doc["doc_id"]].families == ",".join(families)
        assert rows[doc["doc_id"]].licence in (families or ["unknown"])
