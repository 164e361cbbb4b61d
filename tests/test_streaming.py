"""Streaming preparation and running counts survive a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from remarklens.operators import phrases as Ph
from remarklens.operators import prepare as P
from remarklens.operators import tokens as T
from remarklens.operators import weights as Wt
from remarklens.streaming import remarks as S
from tests.conftest import F1_ROWS, F1_SCHEMA, activity_frame

# Extra made-up rows: a repeated row, a reused id and a remark that cleans to nothing.
EXTRA_ROWS = [
    ("acct11", "Call", "Good price again", "Open", "East", "Sales", "rep_a", "Out"),
    ("acct11", "Call", "Good price again", "Open", "East", "Sales", "rep_a", "Out"),
    ("acct12", "Call", "3/7", "Open", "East", "Sales", "rep_b", "Out"),
]


def _write_parts(spark, folder: str, parts):
    for i, rows in enumerate(parts):
        activity_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/part{i}")


def _arrive(src: str, dst: str, name: str):
    os.makedirs(dst, exist_ok=True)
    for f in os.listdir(f"{src}/{name}"):
        if f.endswith(".parquet"):
            os.link(f"{src}/{name}/{f}", f"{dst}/{name}-{f}")


def _run(spark, scratch, start):
    staged, source = f"{scratch}/staged", f"{scratch}/source"
    _write_parts(spark, staged, [F1_ROWS[:5], F1_ROWS[5:], EXTRA_ROWS])
    for names in (["part0"], ["part1", "part2"]):
        for name in names:
            _arrive(staged, source, name)
        query = start(S.read_activity_stream(spark, source, max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/chk")
        query.awaitTermination()
    return f"{scratch}/out"


def _batch(spark):
    return P.prepare_remarks(activity_frame(spark, F1_ROWS).unionByName(activity_frame(spark, EXTRA_ROWS)))


def test_prepared_remarks_stream(spark, scratch):
    out = _run(spark, scratch, S.start_prepared_remarks)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("author", "text", "len").collect())
    want = sorted(tuple(r) for r in _batch(spark).select("author", "text", "len").collect())
    assert got == want and len(got) == 8


def test_running_term_counts(spark, scratch):
    def start(stream, out, chk):
        return S.start_running_counts(stream, "terms", out, chk)

    out = _run(spark, scratch, start)
    got = sorted(tuple(r) for r in S.read_running_counts(spark, out, "terms").collect())
    want = sorted(tuple(r) for r in Wt.term_counts(T.tokenize(_batch(spark))).collect())
    assert got == want


def test_running_author_counts_over_snapshots(spark, scratch):
    """With a snapshot every second batch, a restart between two snapshots counts nothing twice."""

    def start(stream, out, chk):
        return S.start_running_counts(stream, "authors", out, chk, snapshot_batches=2)

    out = _run(spark, scratch, start)
    assert sorted(os.listdir(f"{out}/snapshots"))[-1] == "upto=2"
    assert {r["author"]: r["n"] for r in S.read_running_counts(spark, out, "authors").collect()} == {"rep_a": 5, "rep_b": 2, "rep_ab": 1}


def test_running_bigram_counts(spark, scratch, f1_stop):
    def start(stream, out, chk):
        return S.start_running_counts(stream, "bigrams", out, chk, stop_lexicon=f1_stop)

    out = _run(spark, scratch, start)
    got = sorted(tuple(r) for r in S.read_running_counts(spark, out, "bigrams").collect())
    want = sorted(tuple(r) for r in Ph.bigram_counts(_batch(spark), f1_stop).collect())
    assert got == want
    assert ("good", "price", 4) in got


def test_weekly_counts_take_late_rows_until_state_expires(spark, scratch):
    """Rows made up for the test; the query is stopped and started again after each export."""

    def row(at, text="Good price", author="rep_a"):
        return (1, "acct", "Call", text, "Open", "North", "Sales", author, "Out", at, at)

    def utc(*day):
        return dt.datetime(*day, tzinfo=dt.timezone.utc)

    sunday, monday = utc(2024, 3, 3, 23, 59), utc(2024, 3, 4)
    exports = [
        [row(sunday), row(monday), row(monday), row(monday, "12")],
        [row(utc(2024, 4, 20)), row(sunday, author="rep_b"), row(sunday)],
        [row(utc(2024, 8, 1)), row(monday)],
        # By now the weeks of March are closed.
        [row(monday), row(utc(2024, 7, 29))],
    ]
    for rows in exports:
        spark.createDataFrame(rows, F1_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        S.start_running_counts(S.read_activity_stream(spark, f"{scratch}/source"), "weeks", f"{scratch}/out", f"{scratch}/chk").awaitTermination()
    found = {(str(r["week"]), r["author"]): r["n"] for r in S.read_running_counts(spark, f"{scratch}/out", "weeks").collect()}
    expected = {("2024-02-26", "rep_a"): 2, ("2024-02-26", "rep_b"): 1, ("2024-03-04", "rep_a"): 3, ("2024-04-15", "rep_a"): 1, ("2024-07-29", "rep_a"): 2}
    assert found == expected
