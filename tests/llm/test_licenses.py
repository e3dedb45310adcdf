"""License scan: plain names against a search in Python, and signatures on sentences made up for the test."""

import re

import pytest

from homeledger.llm import licenses


def test_plain_names_equal_a_search(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = ["MIT\n\nLicense mit-license, MIT LICENSES", None, "", "the Apache License" * 3, "général public license general public\tlicense", "mit license " * 5000]
    docs = docs.union(spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(odd)], docs.schema))
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    places = 0
    for doc, text in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
        expected = [(i, label) for i in range(len(words)) for name, label in licenses.PLAIN_NAMES.items() if words[i : i + len(name.split())] == name.split()]
        assert got[doc].n_words == len(words)
        assert [(h.start, h.plain_name) for h in got[doc].hits if h.plain_name] == expected
        places += len(expected)
    assert places > 5010


@pytest.mark.parametrize("text,expected", [
    ("Licensed under the Apache License, Version 2.0.", [("apache-2.0", "notice")]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", [("gpl-2.0-or-later", "tag")]),
    ("under the GNU General Public License, version 3 or any later version", [("gpl-3.0-or-later", "name")]),
    ("Licensed under CC BY-NC 4.0.", [("cc-by-nc-4.0", "notice")]),
    ("see https://creativecommons.org/licenses/by-sa/3.0/", [("cc-by-sa-3.0", "link")]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", [("mit", "text")]),
    ("GNU Lesser General Public License and MIT License", [("lgpl", "name"), ("mit", "name")]),
    ("a driving license is a permission of the general public", []),
])
def test_signatures(spark, text, expected):
    row = licenses.scan_licenses(spark.createDataFrame([(1, text, 2)], "doc_id long, text string, hits int")).first()
    assert [(h.label, h.kind) for h in row.hits if not h.contained] == expected


def test_rules_begin_with_a_word_and_fit_the_window(spark):
    rules = licenses.signature_rules()
    assert len(rules) > 300
    for label, kind, pattern in rules:
        assert re.match(r"[a-z0-9]+(?= |$|\(\?: )", pattern) and "," not in label and kind in licenses.CONFIDENCE
        assert len(pattern.split()) <= licenses.SPAN
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
