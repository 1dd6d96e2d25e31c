"""Tests for licence detection on notices not seen in training. All texts and names are synthetic."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.building import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from wayclock.llm import licences, queries

NOTICES = [
    (
        "MIT",
        "This project is licensed under the MIT License - see the LICENSE file for details.",
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and more",
    ),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.',
    ),
    (
        "GPL",
        "This program is distributed under the terms of the GNU General Public License v2 or later.",
    ),
    (
        "LGPL",
        "The library is released under the GNU Lesser General Public License, version 2.1.",
    ),
    ("AGPL", "# SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("BSD", "Code released under the BSD 3-Clause license."),
    ("CC-BY", "Photos: licensed under CC BY 4.0, by J. Doe."),
    ("CC-BY-NC", "LICENSED UNDER CC BY-NC 4.0"),
    ("CC-BY-NC-SA", "Our notes are licensed under CC BY-NC-SA 4.0."),
    (
        "CC-BY-SA",
        "Text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    ("Proprietary", "Copyright 2031 Example Ltd. All Rights Reserved."),
    ("unknown", "She renewed her fishing license and reserved all of the tables."),
    ("unknown", "The MIT campus is open to the general public."),
    ("unknown", "Licensed under the Frobnicator Community Terms, revision 9."),
]


@pytest.fixture(scope="module")
def model(spark) -> licences.LicenceModel:
    return licences.fit_licence_classifier(
        make_documents_df(spark, [(n, generate_text(30, n)) for n in range(300)])
    )


def test_classifies_unseen_notices_without_false_positives(spark, model):
    rows = [
        (n, f"{generate_text(200, n)}.\n{notice}\n\n{generate_text(50, n)}")
        for n, (_, notice) in enumerate(NOTICES)
    ]
    scanned_df = licences.scan_licences(make_documents_df(spark, rows), model)
    assert collect_sorted_tuples(scanned_df, "doc_id", "licence") == [
        (n, family) for n, (family, _) in enumerate(NOTICES)
    ]


def test_licence_grant_at_end_of_long_text_overrides_all_rights_reserved(spark, model):
    text = f"All rights reserved.\n{generate_text(40_000, 0)} Released under the MIT License. {generate_text(10, 1)}"
    row = licences.scan_licences(make_documents_df(spark, [(1, text)]), model).first()
    assert (row.licence, row.families, row.n_paragraphs) == (
        "MIT",
        ["MIT", "Proprietary"],
        2,
    )
    assert [(finding.paragraph, finding.match) for finding in row.findings] == [
        (0, 1.0),
        (1, 1.0),
    ]


def test_model_is_sparse_and_confident_on_plain_text(model):
    assert np.mean(model.weights == 0) > 0.5
    assert model.probabilities(pa.array([generate_text(20, 999), ""]))[:, 0].min() > 0.9


def test_detects_all_corpus_licences_without_false_positives(spark, medium_dataset):
    family_patterns = {
        "MIT": "MIT L",
        "Apache": "Apache",
        "GPL": "GNU",
        "CC-BY-NC": "BY-NC",
        "Proprietary": "rights reserved",
    }
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    family
                    for family, pattern in family_patterns.items()
                    if re.search(pattern, text)
                )
            ),
        )
        for doc_id, text in read_table_rows(
            medium_dataset, "documents", "doc_id", "text"
        )
    ]
    assert (
        collect_sorted_tuples(
            queries.document_licences(spark, medium_dataset), "doc_id", "families"
        )
        == expected
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_detects_no_licence_in_edge_case_rows_or_empty_input(spark, rows):
    docs = make_documents_df(spark, rows)
    scanned_df = licences.scan_licences(
        docs, licences.fit_licence_classifier(docs, examples_per_family=30)
    )
    assert collect_sorted_tuples(scanned_df, "licence", "families") == [
        ("unknown", [])
    ] * len(rows)
