"""Cuts are held against regular expressions, outputs against an exact round trip."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from remarklens.llm.fill_in_middle import fill_in_middle, restored

UNIT = {"line": r"[^\n]*\n|[^\n]+", "word": r"[^ \t-\r]*[ \t\v\f\r]*\n|[^ \t-\r]*[ \t\v\f\r]+|[^ \t-\r]+", "character": r"(?s)."}
TEXTS = {
    1: "one\ntwo\nthree",
    2: None,
    3: "",
    4: "\n\n\n",
    5: "ends with a line feed\n",
    6: "größer 日本語\nzwei\r\n still two 😀\n",
    7: "has a <M> in it\nalready",
    8: "almost <S\n> <\nP>",
    9: "word " * 40000 + "\nlast",
}


@pytest.mark.parametrize("unit", UNIT)
def test_parts_are_whole_units(documents, unit):
    frame = documents([*TEXTS.items(), *((i, f"a b\nc {i}\n\nd") for i in range(20, 60)), (1, TEXTS[1])]).withColumnRenamed("key", "form")
    found = fill_in_middle(frame, unit=unit).withColumn("again", restored(F.col("output"), F.col("form")))
    assert set(frame.columns) <= set(found.columns) and len(set(found.columns)) == len(found.columns)
    rows = found.collect()
    assert len(rows) == len(TEXTS) + 41
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = row["text"] or ""
        units = re.findall(UNIT[unit], text)
        numbers = [int(hashlib.sha256(f"7:{row['doc_id']}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
        first, second = sorted(n % (len(units) + 1) for n in numbers[:2])
        prefix, middle, suffix = "".join(units[:first]), "".join(units[first:second]), "".join(units[second:])
        if not text or "<M>" in text:
            expected = ("plain", None, None, text)
        elif numbers[3] % 100 < 50:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == (len(units), *expected)
        assert row["again"] == text


def test_shares_markers_and_empty_tables(documents):
    frame = documents([(i, f"a\nb {i}\nc") for i in range(400)])
    marks = ("[pre]", "(suf", "mid$")
    found = fill_in_middle(frame, percent=60, suffix_first_percent=0, markers=marks, seed=1)
    counts = {r["form"]: r["count"] for r in found.groupBy("form").count().collect()}
    assert set(counts) == {"plain", "psm"} and 200 < counts["psm"] < 280
    assert found.filter(restored(F.col("output"), F.col("form"), marks) != F.col("text")).count() == 0
    assert fill_in_middle(documents([])).count() == 0
