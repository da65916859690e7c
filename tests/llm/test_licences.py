"""Tests for licence detection. Notices are abridged from public licence texts, with fictional copyright holders."""

from playmart.llm.licences import scan_licences
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    generate_prose,
    uses_python_udf,
)

BSD = [
    " * Copyright (c) 2020 Example Ltd. All rights reserved.\n *\n",
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided"
    " that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. The name may not be used to endorse or promote products derived from this software without permission.\n",
    ' * THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.',
]
CASES = [
    ("".join(BSD), ["BSD-3-Clause"]),
    ("".join(BSD[:4] + BSD[5:]), ["BSD-2-Clause"]),
    ("".join([BSD[1], BSD[3], BSD[2]]), []),
    (
        "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software.\n\nThe above"
        " copyright notice and this permission notice shall be included in all copies.",
        ["MIT"],
    ),
    (
        "# You can redistribute it under the terms of the GNU Lesser General Public\n# License as published by the Free"
        " Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        ["LGPL-2.1-or-later"],
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
    ),
    (
        f"{generate_prose(1, 60_000)}\nLicensed under the Apache Licence, Version 2.0.",
        ["Apache-2.0"],
    ),
    (
        "Licensed under CC BY-NC 4.0." + " Released under the MIT License." * 2,
        ["CC-BY-NC-4.0", "MIT"],
    ),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 3.0", ["CC-BY-NC-SA-3.0"]),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"]),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
    ),
    ("© 2020 Example Ltd. ALL RIGHTS RESERVED.", ["LicenseRef-All-Rights-Reserved"]),
    ("This file is not licensed under the MIT License.", []),
    ("A student at MIT lost a driving licence.", []),
]


def test_detects_licence_notices_without_false_positives(spark):
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)]
    result_df = scan_licences(make_documents_df(spark, rows + make_edge_case_rows()))
    actual = result_df.collect()
    expected = [(doc_id, licences) for doc_id, (_, licences) in enumerate(CASES)] + [
        (doc_id, []) for doc_id, _ in make_edge_case_rows()
    ]
    assert sort_rows(row[:2] for row in actual) == sort_rows(expected)
    by_id = {row.doc_id: row[2:] for row in actual}
    assert by_id[2] == (["bsd_permission", "bsd_binary", "bsd_source"], 3)
    assert by_id[len(CASES) - 1] == (["unknown"], 1)
    assert by_id[1000] == ([], 0)
    assert not uses_python_udf(result_df)


def test_supports_custom_sentences_and_rules(spark):
    documents = make_documents_df(
        spark, [(1, "Staff may read this. Staff may not share it.")]
    )
    sentences = [("read", "staff may read"), ("no_sharing", "may not share")]
    result_df = scan_licences(
        documents,
        sentences,
        [("Internal", "read no_sharing"), ("Open", "read")],
        ["staff"],
    )
    assert result_df.first().licences == ["Internal"]
