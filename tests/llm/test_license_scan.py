"""Test license templates on fixed cases and base phrases against reference SQL.

All copyright holders named here are fictional.
"""

from __future__ import annotations

import pytest

from tallychain.llm import queries
from tallychain.llm.crosscheck import LICENSE_PHRASES_SQL
from tallychain.llm.license_scan import build_license_report
from tallychain.llm.license_templates import NOTICES, compile_template, tokenize_words
from tests.llm.support import make_documents, query_documents, generate_text
from tests.support import assert_same_rows, get_physical_plan

TEMPLATE = (
    "<<beginOptional>> Copyright <<beginOptional>> (c) <<endOptional>> "
    "<<var;name=holder;words=1-2>> <<endOptional>> "
    "You may copy this <<var;name=kind;match=work|source code>> freely."
)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("YOU may\n * copy this work, freely", [(0, 6)]),
        ("so you may copy this source code freely", [(1, 8)]),
        ("Copyright (C) Ada Example: you may copy this work freely", [(0, 10)]),
        ("Copyright Ada B. Example: you may copy this work freely", [(4, 10)]),
        ("you you may copy this work freely " * 2, [(1, 7), (8, 14)]),
        ("you may not copy this work freely", []),
        ("you may copy this source freely", []),
        ("you may copy this work", []),
    ],
)
def test_template_matches_required_optional_and_variable_text(text, spans):
    assert (
        list(compile_template(TEMPLATE).matches(tokenize_words(text.encode()))) == spans
    )


@pytest.mark.parametrize(
    "template",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<other>>",
        "<<var;name=x;words=1-2>>",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        compile_template(template)


@pytest.mark.parametrize(
    ("label", "text"),
    [
        ("cc-by", "a Creative Commons Attribution 4.0 International License"),
        ("cc-by-sa", "Creative Commons Attribution-ShareAlike 3.0 Licence"),
        (
            "gpl-2",
            "GNU General Public License as published by the Free Software Foundation; "
            "either version 2 of the License",
        ),
        ("lgpl", "the GNU Lesser General Public License, version 3"),
        ("mpl-2", "the terms of the Mozilla Public\n# License, v. 2.0."),
        (
            "mit",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            'this software and associated documentation files (the "Software"), to deal in the '
            "Software without restriction, including",
        ),
    ],
)
def test_known_notices_match_only_their_own_license(label, text):
    words = tokenize_words(text.encode())
    assert [
        name
        for name, template in NOTICES
        if any(compile_template(template).matches(words))
    ] == [label]


def test_license_report_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "CC_BY-NC cc by nc; GNU General Public License version 3"),
        (4, "under the MİT license, éunder the mit license"),
        (5, generate_text(5, 99_996) + " Under the MIT License"),
        (None, "cc by nc"),
        (None, "cc by nc"),
    ]
    report_df = build_license_report(make_documents(spark, rows))
    assert "Exchange" not in get_physical_plan(report_df)
    assert_same_rows(
        report_df.collect(),
        [
            (1, 0, 0, None, None, "", "", 0.0),
            (2, 0, 0, None, None, "", "", 0.0),
            (3, 12, 2, 0, 3, "cc-by-nc", "cc-by-nc,gpl-3", 1.0),
            (4, 8, 0, None, None, "", "", 0.0),
            (5, 100_000, 1, 99_996, 99_996, "mit", "mit", 0.00004),
            *[(None, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0)] * 2,
        ],
    )
    assert build_license_report(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample):
    columns, expected = query_documents(sample, LICENSE_PHRASES_SQL)
    actual_df = queries.license_notices(spark, str(sample))
    assert_same_rows(actual_df.select(columns).collect(), expected)
