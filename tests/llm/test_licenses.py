import random
import re

from riverbed.llm.licenses import PHRASES, scan_licenses, signature_rules
from tests.llm.rows import documents, empty, odd_rows


def brute_force(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def scanned(spark, texts):
    return {r.doc_id: r for r in scan_licenses(documents(spark, list(enumerate(texts)))).collect()}


def test_phrases_match_brute_force(spark):
    rnd = random.Random(7)
    parts = ["MIT", "mit", "License", "license", "licensed", "Apache", "general", "public", "GENERAL", " ", " ", "\n", "-", ", ", "é", " ", "_", "0"]
    texts = [*["".join(rnd.choice(parts) for _ in range(rnd.randrange(40))) for _ in range(800)], *[text for _, text in odd_rows()]]
    for doc_id, row in scanned(spark, texts).items():
        assert (row.n_words, sorted(map(tuple, row.phrases))) == brute_force(texts[doc_id]), texts[doc_id][:200]


def test_rules_name_version_and_wording(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0 (the \"License\")": {"apache-2.0"},
        "SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3"},
        "Permission is hereby granted, free of charge,\n# to any person obtaining a copy": {"mit"},
        "GNU Lesser General Public License v2.1": {"lgpl-2.1"},
        "a license to drive": set(),
    }
    for doc_id, row in scanned(spark, list(cases)).items():
        assert {d.label for d in row.found} == list(cases.values())[doc_id]


def example(rnd, pattern):
    """A text that ``pattern`` matches, its options chosen at random."""
    pattern = pattern.removeprefix("(?<= )").removesuffix("(?= )").replace("[sc]", "s").replace("[0234]", "3")
    while "(?:" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: rnd.choice([*m[1].split("|"), *[""] * len(m[2])]), pattern, count=1)
    return re.sub(r".\?", lambda m: rnd.choice((m[0][0], "")), pattern)


def test_every_rule_finds_its_own_examples(spark):
    rnd = random.Random(3)
    texts = [example(rnd, rule[3]) for rule in signature_rules() for _ in range(6)]
    texts += ["This code is released under Apache 2.0.", "It is available under the MIT terms."]
    found = scanned(spark, texts)
    assert [texts[i] for i, row in sorted(found.items()) if not row.found] == []
    assert {d.label for d in found[len(texts) - 2].found} == {"apache-2.0"}


def test_no_documents(spark):
    assert scan_licenses(empty(spark)).count() == 0
