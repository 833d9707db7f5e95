"""Tests for licence detection. The notices are abridged from the public licence texts."""

import re

from tallyhouse.llm import plans
from tallyhouse.llm.licence_rules import (
    FALLBACK_RULE,
    FAMILIES,
    RULES,
    SENTENCE_PATTERNS,
)
from tallyhouse.llm.licences import RESULT_COLUMNS, scan_licences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BSD_GRANT = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 * Redistribution and use in source and binary
 * forms, with or without modification, are permitted provided that:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
NOTICES = {
    BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_GRANT
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE: [],
    "# This program is free software: you can redistribute it and/or modify\n"
    "# it under the terms of the GNU General Public License as published by\n"
    "# the Free Software Foundation, either version 3 of the License, or\n"
    "# (at your option) any later version.": ["GPL-3.0-or-later"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of it.\n\n"
    "The above copyright notice and this permission notice shall be included in all.": [
        "MIT"
    ],
    "Released under the GPLv2.": ["GPL-2.0"],
    "SPDX-License-Identifier: LGPL-2.1-or-later\nint main() {}": ["LGPL-2.1-or-later"],
    "This is subject to the terms of the Mozilla Public License, v. 2.0. If not.": [
        "MPL-2.0"
    ],
    "LICENCED UNDER CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "Released under the MIT License.\nLicensed under CC BY 4.0.": ["MIT", "CC-BY-4.0"],
    "This is not licensed under the MIT License.": [],
    "Er kam mit dem Zug. She studied at MIT. The film was released under mitigating terms.": [],
}


def test_rules_reference_only_known_sentence_patterns_and_families():
    for _, family, sequence in (*RULES, FALLBACK_RULE):
        assert family in FAMILIES and set(re.split("[ |]", sequence)) <= set(
            SENTENCE_PATTERNS
        )


def test_detects_licences_by_matching_sentences_in_order(spark):
    scanned = scan_licences(documents(spark, enumerate(NOTICES)))
    assert dict(collect_sorted_rows(scanned, "text", "licences")) == NOTICES


def test_handles_edge_case_rows(spark):
    long_text = (
        generate_random_text(1, 200_000)
        + "\nLicensed under CC BY-NC. Released under the MIT License."
    )
    rows = [
        (-1, long_text),
        (-2, "Ask us for a license."),
        (None, "All rights reserved"),
    ] * 2
    docs = add_conflicting_columns(
        documents(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)]), *RESULT_COLUMNS
    )
    assert collect_sorted_rows(scan_licences(docs), "doc_id", *RESULT_COLUMNS) == [
        *[(None, ["All-Rights-Reserved"], "restricted", ["AllRightsReserved"])] * 2,
        *[(-2, [], "unknown", ["Unknown"])] * 2,
        *[
            (
                -1,
                ["MIT", "CC-BY-NC"],
                "restricted",
                ["CcBy", "CcNonCommercial", "MitNamed"],
            )
        ]
        * 2,
        *[(doc_id, [], "none", []) for doc_id in range(len(EDGE_CASE_TEXTS))],
    ]
    assert scan_licences(documents(spark, [])).collect() == []


def test_query_detects_all_licences_without_false_positives(spark, large_dir):
    licence_by_phrase = {
        "GNU General Public License, version 3": "GPL-3.0",
        "Apache License, Version 2.0": "Apache-2.0",
        "MIT License": "MIT",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    expected = [
        (
            doc_id,
            [
                licence
                for phrase, licence in licence_by_phrase.items()
                if phrase in text
            ],
        )
        for doc_id, text in read_document_texts(large_dir)
    ]
    result = plans.document_licences(spark, large_dir)
    assert collect_sorted_rows(result, "doc_id", "licences") == sorted(expected)
    assert not re.search("Python|Pandas|InArrow|Exchange", get_physical_plan(result))
