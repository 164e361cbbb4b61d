"""License detections on small texts made up for the test."""

from __future__ import annotations

import random
import re

from remarklens.llm.license_rules import RULES
from remarklens.llm.license_scan import PHRASES, outermost, parse_rules, scan_licenses


def places(row, column) -> list[tuple]:
    return [tuple(p) for p in row[column]]


def test_longer_signatures_of_earlier_rules_win(documents):
    rows = {
        1: "Licensed under the Apache License, Version 2.0 (the 'License').",
        2: "SPDX-License-Identifier: GPL-2.0-or-later",
        3: "This is free software under the GNU General Public\nLicense. Also see the MIT license!",
        4: "Text by A. Person, CC-BY-SA 4.0; photo CC BY",
        5: "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        6: "submit licenses; permit license, emit license; accby",
        7: None,
        8: "",
    }
    frame = documents([*rows.items(), (8, "")]).withColumnRenamed("key", "licenses")
    result = scan_licenses(frame)
    assert sorted(result.columns) == sorted([*frame.columns, "n_words", "mentions"])
    found = {r["doc_id"]: r for r in result.collect()}
    assert places(found[1], "licenses") == [("apache-2.0", 3, 5)] and places(found[1], "mentions") == [("apache", 3, 2)]
    assert places(found[2], "licenses") == [("gpl-2.0-or-later", 3, 5)] and found[2]["n_words"] == 8
    assert places(found[3], "licenses") == [("gpl", 6, 4), ("mit", 13, 2)] == places(found[3], "mentions")
    assert places(found[4], "licenses") == [("cc-by-sa-4.0", 4, 5), ("cc-by", 10, 2)]
    assert places(found[4], "mentions") == [("cc-by", 4, 2), ("cc-by", 10, 2)]
    assert places(found[5], "licenses") == [("mit", 0, 20)]
    for i in (6, 7, 8):
        assert found[i]["licenses"] == [] == found[i]["mentions"]
    assert found[7]["n_words"] == found[8]["n_words"] == 0
    assert scan_licenses(documents([])).count() == 0


def test_every_place_of_a_phrase_is_found(documents):
    """Against a search word by word, in texts dense with the words of the phrases, one of them very long."""
    rng = random.Random(2)
    vocabulary = sorted({w for p in PHRASES for w in p.split()} | {"Ünder", "v2", "2"})
    texts = {i: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(40000 if i == 0 else 80)) for i in range(40)}
    for row in scan_licenses(documents([(i, t.upper() if i % 2 else t) for i, t in texts.items()])).collect():
        words = re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", row["text"].lower())
        expected = [
            (label, i, phrase.count(" ") + 1)
            for i in range(len(words)) for phrase, label in PHRASES.items() if words[i : i + phrase.count(" ") + 1] == phrase.split()
        ]
        assert places(row, "mentions") == expected and row["n_words"] == len(words)


def test_detections_inside_others_are_dropped():
    rng = random.Random(3)
    found = list({(rng.randrange(9), "x", rng.randrange(30), rng.randrange(1, 9)) for _ in range(60)})
    inside = lambda a, b: b[0] < a[0] and b[2] <= a[2] and a[2] + a[3] <= b[2] + b[3]
    assert set(outermost(found, 40)) == {a for a in found if not any(inside(a, b) for b in found)}


def test_rules_begin_with_a_plain_word():
    rules = parse_rules(RULES)
    assert len(rules) > 200 and all(re.fullmatch(r"[a-z0-9]+", rule.split(" ")[0]) for _, rule in rules)
