import re

from loadwright.llm import queries
from loadwright.llm.licenses import scan_licenses
from loadwright.llm.tables import read_corpus_table
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_document, prose

BSD = [
    "Copyright (c) 2020 Example Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted"
    " provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright\n *    notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Its name may not be used to endorse or promote products derived from this software without permission.",
]
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "All-Rights-Reserved",
}
CASES = [
    ("\n * ".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n * ".join(BSD[:4]), ["BSD-2-Clause"], "permissive"),
    ("\n\n".join(BSD[3:0:-1]), ["Unknown"], "unknown"),
    (
        "PERMISSION IS HEREBY GRANTED, free of charge, to any person obtaining a copy.\n\n"
        "The above copyright notice and this permission notice shall be\nincluded in all copies.",
        ["MIT"],
        "permissive",
    ),
    (
        "# You can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
        "# License; either version 2.1 of the License, or (at your option) any later version.",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "This file is subject to the terms of the Mozilla Public Licence, v. 2.0. Fine.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "x = 1\n// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "Available under GPLv2. Pictures are licensed under CC BY-SA.",
        ["GPL-2.0-only", "CC-BY-SA"],
        "copyleft",
    ),
    ("Dual licensed under MIT or Apache 2.0", ["MIT", "Apache-2.0"], "permissive"),
    ("Licensed under the Example Community Terms.", ["Unknown"], "unknown"),
    ("A driving license, version 2, was published at MIT.", [], None),
    ("This is not released under MIT terms.", [], None),
    (prose(1, 30_000) + "\nReleased under the MIT License." * 3, ["MIT"], "permissive"),
]


def test_identifies_licenses_by_ordered_sentence_matches(documents):
    docs = documents(
        *(make_document(doc_id, text) for doc_id, (text, *_) in enumerate(CASES))
    )
    actual = scan_licenses(docs).select("doc_id", "licenses", "license_use")
    assert_same_rows(actual, [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)])


def test_handles_edge_case_documents_and_empty_input(documents):
    actual = scan_licenses(documents(*EDGE_CASE_DOCUMENTS)).select(
        "doc_id", "licenses", "license_use", "fields"
    )
    assert_same_rows(
        actual, [(doc_id, [], None, "theirs") for doc_id, *_ in EDGE_CASE_DOCUMENTS]
    )
    assert scan_licenses(documents()).isEmpty()


def test_query_finds_every_notice_without_python_udfs(spark, medium_dir, capsys):
    findings = queries.license_findings(spark, medium_dir)
    expected = [
        (doc.doc_id, [name for notice, name in NOTICES.items() if notice in doc.text])
        for doc in read_corpus_table(spark, medium_dir, "documents").collect()
    ]
    actual = dict(findings.select("doc_id", "licenses").collect())
    assert all(actual[doc_id] == names for doc_id, names in expected if names)
    assert sum(map(bool, actual.values())) <= 1.1 * sum(
        bool(names) for _, names in expected
    )
    findings.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
