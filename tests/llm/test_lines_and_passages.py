"""Repeated lines and passages, with results worked out by hand."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from remarklens.llm.components import connected_groups
from remarklens.llm.repeated_passages import cut_repeated_passages


def texts(frame) -> dict:
    return {r["doc_id"]: r["text"] for r in frame.collect()}


def _edits(a: str, b: str) -> int:
    """The edit distance by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_groups_of_a_graph(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    star = [(100, i) for i in range(101, 130)]
    rows = chain + star + [(7, 7), (200, 201), (201, 200), (None, 3), (3, None)]
    found = {r["node"]: r["group"] for r in connected_groups(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture
def passage(made_up) -> str:
    return " ".join(made_up(45, 9)).capitalize() + "."


def test_passages_stay_where_they_occur_first(passage, documents):
    short = "\n".join(passage.split(" ", 20)[i] for i in (0, 1))
    rows = [
        (3, f"Intro three\n{passage}\nEnd three"),
        (1, f"Intro one\n{passage.upper()}\nEnd one"),
        (2, f"{passage}"),
        (4, f"Short\n{short}"),
        (5, f"Short again\n{short}"),
        (6, None),
        (7, f"ü{'é' * 5}\n{passage}\n\n{passage}"),
    ]
    frame = documents(rows)
    cut = cut_repeated_passages(frame)
    assert cut.columns == [*frame.columns, "removed"]
    assert texts(cut) == dict(rows) | {3: "Intro three\nEnd three", 2: "", 7: "üééééé\n"}
    places = {r["doc_id"]: [tuple(p) for p in r["removed"]] for r in cut.collect()}
    assert places[3] == [(12, 13 + len(passage), 1)] and places[1] == [] and places[6] == []
    assert cut_repeated_passages(documents([])).count() == 0


def test_several_short_lines_are_one_passage(made_up, documents):
    lines = [" ".join(made_up(9, 20 + i)) for i in range(5)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["Own words", *lines, "and the end"])), (3, "\n".join(lines[:4])), (3, "\n".join(lines[:4]))]
    found = texts(cut_repeated_passages(documents(rows)))
    assert found == {1: rows[0][1], 2: "Own words\nand the end", 3: rows[2][1]}  # four lines have 36 words, too few


def test_passages_inside_lines_are_cut_to_the_word(made_up, documents):
    """Passages of 30 to 90 words stand in the middle of lines; those of 40 and more go, wherever they come again."""
    rows, expected = [], {}
    for i in range(60):
        n = 30 + i
        copied = " ".join(made_up(n, 100 + i))
        for k in range(3):
            head, tail = " ".join(made_up(5 + k, 9000 + 3 * i + k)), " ".join(made_up(7 + i % 5, 12000 + 3 * i + k))
            again = copied.replace(" ", ",\n", 15 if k == 2 else 0)
            rows.append((3 * i + k, f"{head} {again}; {tail}"))
            expected[3 * i + k] = f"{head} {tail}" if k and n >= 40 else rows[-1][1]
    rows.append((500, " ".join(made_up(70, 100 + 59)[:3]) + " " + "x " * 60000))
    cut = cut_repeated_passages(documents(rows)).collect()
    found = {r["doc_id"]: r["text"] for r in cut}
    wrong = [i for i, text in expected.items() if found[i] != text]
    assert all(found[i] == rows[i][1] for i in wrong) and len(wrong) <= 3  # a passage without a whole unit stays
    for row in cut[:180]:
        original, kept, done = rows[row["doc_id"]][1], "", 0
        for begin, end, kept_id in row["removed"]:
            assert kept_id == row["doc_id"] // 3 * 3
            kept, done = kept + original[done:begin], end
        assert kept + original[done:] == row["text"]
