import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.licenses import scan_licenses
from shelfrank.sources.tables import read_table
from tests.llm.support import documents, with_clashing_columns
from tests.support import get_executed_plan, rows

BSD_HEADER = """/* Copyright (c) 2019 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. Neither the name of the holder nor its contributors may be used to endorse\n * or promote products "
BSD_ENDORSEMENT_CLAUSE += "derived from this software without permission.\n"
BSD_DISCLAIMER = ' * THIS SOFTWARE IS PROVIDED BY THE HOLDER "AS IS" WITHOUT WARRANTY. IN NO EVENT SHALL IT BE LIABLE.\n */'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies."""
GPL_NOTICE = """You can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""

CASES = [
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        "BSD-3-Clause",
        "permissive",
    ),
    (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        "BSD-2-Clause",
        "permissive",
    ),
    (
        BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        "LicenseRef-Unknown",
        "unknown",
    ),
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + "\n"
        + BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE,
        "BSD-2-Clause BSD-3-Clause",
        "permissive",
    ),
    (MIT, "MIT", "permissive"),
    (GPL_NOTICE, "GPL-2.0-or-later", "copyleft"),
    (MIT + "\n\n" + GPL_NOTICE, "GPL-2.0-or-later MIT", "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0-only",
        "copyleft",
    ),
    (
        "Distributed under the GNU Lesser General Public Licence v2.1+.",
        "LGPL-2.1-or-later",
        "copyleft",
    ),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MPL-2.0",
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}",
        "Apache-2.0 MIT",
        "permissive",
    ),
    (
        "no full stop here\nLICENSED UNDER THE APACHE LICENSE, VERSION 2.0.",
        "Apache-2.0",
        "permissive",
    ),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", "restricted"),
    (
        "Text is available under a Creative Commons Attribution-ShareAlike 3.0 licence.",
        "CC-BY-SA-3.0",
        "copyleft",
    ),
    (
        "Released under the MIT License. Released under the MIT License.",
        "MIT",
        "permissive",
    ),
    (
        "© 2020 Someone. Tous droits réservés.",
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
    ),
    ("This map is in the public domain.", "LicenseRef-Public-Domain", "public_domain"),
    ("Licensed under the Frobnicator Public License.", "LicenseRef-Unknown", "unknown"),
    ("This part is not licensed under the MIT License.", "", "none"),
    ("She studied at MIT and lost her driving licence.", "", "none"),
    (
        "filler " * 300_000 + "end.\nReleased under the MIT License.",
        "MIT",
        "permissive",
    ),
    ("license " * 50_000, "", "none"),
    ("", "", "none"),
    (None, "", "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    return rows(
        scan_licenses(
            with_clashing_columns(documents(spark, [text for text, _, _ in CASES]))
        )
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_by_sentence_matching(scanned, case):
    _, expected_licenses, expected_use = CASES[case]
    assert scanned[case][1:3] == (tuple(expected_licenses.split()), expected_use)


def test_matched_sentences_are_returned_in_order(scanned):
    clauses = (
        "BsdPreamble",
        "BsdSource",
        "BsdBinary",
        "BsdEndorsement",
        "AsIs",
        "NoLiability",
    )
    assert scanned[0][3] == ("AllRights", *clauses)


def test_handles_empty_input_and_null_or_duplicate_ids(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
    docs_df = documents(spark, [(1, MIT), (1, MIT), (None, GPL_NOTICE)])
    assert rows(scan_licenses(docs_df), "doc_id", "use") == [
        (None, "copyleft"),
        (1, "permissive"),
        (1, "permissive"),
    ]


def test_license_scan_query_finds_all_notices_without_python_udfs_or_shuffle(
    spark, data_dir
):
    result_df = queries.license_scan(spark, data_dir)
    with_notice_df = read_table(spark, data_dir, "documents").filter(
        F.col("text").rlike("(?i)sed under|rights reserved")
    )
    assert (
        rows(result_df.filter("licenses != ''"), "doc_id")
        == rows(with_notice_df, "doc_id")
        != []
    )
    assert result_df.filter("use = 'unknown'").isEmpty()
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
