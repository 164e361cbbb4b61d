"""Phrases are counted by hand; languages are held out."""

from __future__ import annotations

import numpy as np

from remarklens.llm.language_id import Parser, identify_languages, suffix_automaton


def accepts(moves, symbols) -> bool:
    state = 0
    for s in symbols:
        if s not in moves[state]:
            return False
        state = moves[state][s]
    return True


def test_automaton_accepts_exactly_the_substrings():
    text = [1, 2, 1, 2, 2, 3, 1, 2, 1, 1]
    moves = suffix_automaton(text)
    parts = {tuple(text[i:j]) for i in range(len(text)) for j in range(i, len(text) + 1)}
    tried = {(a, b, c) for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3)} | parts
    assert {t for t in tried if accepts(moves, t)} == {t for t in tried if t in parts}


def test_phrases_by_hand():
    parser = Parser(("the cat sat",))
    blocks = np.zeros((12, 3), np.uint32)
    for i, text in enumerate(["the cat", "cat the sat", "xxat"]):
        blocks[: len(text), i] = [ord(c) for c in text]
    # 'the cat' | 'cat ', 'the ', 'sat' | x, x, 'at'
    assert parser.phrases(blocks).tolist() == [1, 3, 3]


def corpus(made_up):
    """Two made-up languages with endings of their own."""
    ends = {"aa": ["ung", "heit", "chen"], "bb": ["ción", "ado", "mente"]}
    rows = []
    for i in range(120):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join(w + ends[lang][j % 3] for j, w in enumerate(made_up(40, i))), lang))
    return rows


def test_held_out_texts(made_up, spark):
    rows = corpus(made_up)
    schema = "doc_id long, text string, lang string"
    learned, asked = spark.createDataFrame(rows[:60], schema), spark.createDataFrame([(i, t, None) for i, t, _ in rows[60:]], schema)
    found = {r["doc_id"]: r for r in identify_languages(asked, learned).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[60:])
    assert all(0 < r["score"] <= 1 for r in found.values())


def test_odd_rows(made_up, spark):
    rows = corpus(made_up)
    schema = "doc_id long, text string, lang string, lang_pred string, score int"
    odd = [(500, None, "aa"), (501, "", None), (502, "12 34 ...", "bb"), (503, "日本語", None), (504, rows[0][1] * 300, None), (504, rows[0][1] * 300, None)]
    frame = spark.createDataFrame([(*r, "old", 7) for r in rows + odd], schema)
    found = identify_languages(frame, frame, keep=frame.columns)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score", "bits_per_char"]
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert found.count() == len(rows + odd)
    assert [(by_id[i]["lang_pred"], by_id[i]["score"]) for i in (500, 501, 502)] == [("und", 0.0)] * 3
    assert by_id[504]["lang_pred"] == "aa" and by_id[503]["lang_pred"] in ("aa", "bb")
    unlabelled = identify_languages(frame, frame.limit(0))
    assert {r["lang_pred"] for r in unlabelled.collect()} == {"und"}
    assert identify_languages(frame.limit(0), frame).count() == 0
