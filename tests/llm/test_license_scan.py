"""Licence phrases and signatures, against a search word by word."""

import re
import time
from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st

from veredas.llm import license_scan as scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def places_by_words(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return len(words), [
        (i, label)
        for i in range(len(words))
        for phrase, label in scan.PHRASES.items()
        if words[i : i + len(phrase.split())] == phrase.split()
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["under", "THE", "mit", "License", "apache", "version", "2", "cc", "CC", "by", "nc", "é", "x", "\n", "İ", "—"]), max_size=60), st.sampled_from([" ", "-", ".\n", "\x00"]))
def test_phrases_are_found_at_their_words(words, gap):
    text = gap.join(words)
    got = scan.scan_text(text)
    assert (got["n_words"], [(p["word"], p["label"]) for p in got["phrases"]]) == places_by_words(text)


def labels(text):
    return [(d["label"], d["statement"], d["word"]) for d in scan.scan_text(text)["detections"]]


def test_signatures():
    assert len(scan.signature_rules()) > 200
    assert labels("This work is licensed under the GNU General Public License, version 3.") == [("gpl-3", "grant", 3)]
    assert labels("Licensed under CC BY-NC 4.0.") == [("cc-by-nc", "grant", 0)]
    assert labels("the GNU Lesser General Public License version 3") == [("lgpl-3", "name", 1)]
    assert labels("// SPDX-License-Identifier: MIT\nSee the Mozilla Public License 2.0") == [("mit", "tag", 0), ("mpl-2", "pointer", 4)]
    assert labels("a driving license, and cc of a mail by nobody") == []


def test_spans_inside_others_are_dropped():
    low, high = (next(r for r in scan.signature_rules() if r.priority == p) for p in (1, 3))
    assert uncovered_spans([(0, 9, low), (2, 5, high), (3, 4, low), (0, 9, low), (9, 12, low)]) == [(0, 9), (2, 5), (9, 12)]


def uncovered_spans(found):
    return [x[:2] for x in scan.uncovered(found)]


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "x"), (1, "", "x"), (None, "Released under the MIT License. " * 20000, None)], "doc_id long, text string, licenses string"
    )
    began = time.time()
    got = [(r["doc_id"], r["licenses"]["n_words"], len(r["licenses"]["phrases"])) for r in scan.scan_licenses(docs).collect()]
    assert sorted(got, key=str) == [(1, 0, 0), (1, 0, 0), (None, 100000, 20000)] and time.time() - began < 60
    assert scan.scan_licenses(docs.limit(0)).count() == 0


def test_identifiers_and_names_need_no_other_word():
    assert labels("SPDX-License-Identifier: GPL-2.0-only") == [("gpl-2", "tag", 0)]
    assert labels("License: MPL-2.0") == [("mpl-2", "field", 0)]
    assert labels("released under the EPL 2.0 license") == [("epl-2", "grant", 0)]
    assert labels("Creative Commons Attribution 4.0 International License") == [("cc-by", "name", 0)]
    assert labels("BSD 3-Clause") == [("bsd-3", "name", 0)]


@settings(max_examples=1000, deadline=None)
@given(st.data())
def test_every_match_holds_the_keyword_of_its_rule(data):
    rule = data.draw(st.sampled_from(scan.signature_rules()))
    form = rule.pattern.pattern.removeprefix(b"(?<= )").removesuffix(b"(?= )")
    match = b" " + data.draw(st.from_regex(form, fullmatch=True)) + b" "
    assert rule.pattern.search(match) and rule.keyword.strip() and rule.keyword in match


def test_keywords_change_no_detection(monkeypatch):
    rules = scan.signature_rules()
    texts = [f"x {short} license, {name}; license {short}" for short, *names in scan.LICENSES.values() for name in names]
    texts = [re.sub(r"\(([^()|]*)[^()]*\)\??|\[(.)[^]]*\][?*]?|\?", r"\1\2", t) for t in texts]
    found = [scan.scan_text(t) for t in texts]
    monkeypatch.setattr(scan, "signature_rules", lambda: [replace(rule, keyword=b"") for rule in rules])
    monkeypatch.setattr(scan, "keywords", lambda: {b""})
    assert found == [scan.scan_text(t) for t in texts] and all(f["detections"] for f in found)


def test_texts_and_headers_without_a_name():
    assert labels("Redistribution and use in source and binary forms, with or without modification") == [("bsd", "text", 0)]
    assert labels("Permission is hereby granted, free of charge, to any person") == [("mit", "text", 0)]
    assert labels("Neither the name of the Example Company nor the names of its contributors\n# may be used to endorse or promote products") == [("bsd-3", "text", 0)]
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software") == [("ofl-1", "text", 0)]
    header = "under the terms of the GNU General Public License as published by\n// the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    assert labels(header) == [("gpl-3", "text", 2)]
