"""Passages that repeat across documents, kept where they occur first and cut elsewhere.

Texts are cut into units of about eight words at places that two neighbouring
words decide, so equal passages have the same units wherever they stand in a line
or text. The words of a unit, without regard to case, punctuation and spacing, are
hashed, and equal digests are grouped over all documents. The occurrence with the
lowest document id and place stays. Repeated units in a row are a passage, which
then grows word by word to where it ends. Passages of MIN_WORDS words or more are
cut; shorter repetitions are left alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from remarklens.llm.text_columns import with_text_columns
from remarklens.llm.words import Words, mix, sequence_digests, slices, words
from remarklens.session import let_workers_import
from remarklens.sources.tables import discard, staged

MIN_WORDS = 40
UNIT_WORDS = 8
# Four short rows for each run, so some 50 MB.
BROADCAST_RUNS = 250_000
_WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7F]+")
_UNIT = "unit int, first_word int, n_words int, digest long, marks binary"


def _units(batches):
    """The units of each text, in order, with two bytes of every word's hash as ``marks``."""
    for batch in batches:
        for start, texts in slices(batch.column(2)):
            found = words(texts)
            hashes, text = found.hashes, found.text_of_word()
            if not len(hashes):
                continue
            opens = mix(hashes ^ mix(np.roll(hashes, 1))) % np.uint64(UNIT_WORDS) == 0
            opens[found.first[:-1][np.diff(found.first) > 0]] = True
            at = np.flatnonzero(opens)
            bounds = np.append(at, len(hashes))
            of_text = text[at]
            digests = sequence_digests(Words(hashes, bounds))[0].view(np.int64)
            marks = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(hashes.astype(np.uint16))])
            rows = pa.array(start + of_text)
            columns = [np.arange(len(at)) - np.searchsorted(of_text, of_text), at - found.first[of_text], np.diff(bounds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(c, pa.int32()) for c in columns), pa.array(digests), marks],
                names=["id", "version", "unit", "first_word", "n_words", "digest", "marks"],
            )


def _common(a: bytes | None, b: bytes | None, step: int) -> int:
    """How many marks agree from the first (step 1) or last (step -1) on."""
    a, b = (np.frombuffer(x or b"", np.uint16)[::step] for x in (a, b))
    n = min(len(a), len(b))
    return int(np.argmin(np.append(a[:n] == b[:n], False)))


def _grown(batches):
    """How many words the passage goes on before its first and after its last unit."""
    for batch in batches:
        before, kept_before, after, kept_after = (c.to_pylist() for c in batch.columns[-4:])
        left = [_common(a, b, -1) for a, b in zip(before, kept_before)]
        right = [_common(a, b, 1) for a, b in zip(after, kept_after)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-4], pa.array(left, pa.int32()), pa.array(right, pa.int32())], names=[*batch.schema.names[:-4], "left", "right"])


def _passages(units: DataFrame, kind: str, min_words: int) -> DataFrame:
    """``(id, version, first_word, end_word, kept_id)`` of passages of ``min_words`` that stand earlier as well."""
    document, place = ["id", "version"], F.struct("id", "version", "unit")
    first = units.groupBy("digest").agg(F.min(place).alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    repeated = units.drop("marks").join(first, "digest").filter(place != F.col("kept")).dropDuplicates([*document, "unit"])
    run = F.col("unit") - F.row_number().over(Window.partitionBy(*document).orderBy("unit"))
    runs = (
        repeated.withColumn("run", run)
        .groupBy(*document, "run")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max(F.col("first_word") + F.col("n_words")).alias("end_word"),
            F.min("unit").alias("from"),
            F.max("unit").alias("to"),
            F.min_by("kept", "unit").alias("kept_from"),
            F.max_by("kept", "unit").alias("kept_to"),
        )
    )
    # What a passage has beyond its whole units is rarely more than a few words.
    enough = runs.filter(F.col("end_word") - F.col("first_word") >= min_words // 4)
    runs = staged(enough.drop("run").withColumn("run", F.monotonically_increasing_id()), "runs")
    # The units on both sides of a passage, here and where it is kept.
    sides = [("id", "version", F.col("from") - 1), ("kept_from.id", "kept_from.version", F.col("kept_from.unit") - 1)]
    sides += [("id", "version", F.col("to") + 1), ("kept_to.id", "kept_to.version", F.col("kept_to.unit") + 1)]
    wanted = [F.struct(F.lit(i).alias("side"), F.col(a).alias("id"), F.col(b).alias("version"), c.alias("unit")) for i, (a, b, c) in enumerate(sides)]
    asked = runs.select("run", F.explode(F.array(*wanted)).alias("w")).select("run", "w.*").alias("a")
    same = F.col("a.id").eqNullSafe(F.col("u.id")) & (F.col("a.version") == F.col("u.version")) & (F.col("a.unit") == F.col("u.unit"))
    if runs.count() <= BROADCAST_RUNS:
        asked = F.broadcast(asked)
    found = asked.join(units.select("id", "version", "unit", "marks").alias("u"), same).groupBy("run")
    marks = found.agg(*[F.max(F.when(F.col("side") == i, F.col("marks"))).alias(f"m{i}") for i in range(4)])
    rows = runs.join(marks, "run", "left").select("id", "version", "first_word", "end_word", F.col("kept_from.id").alias("kept_id"), *[f"m{i}" for i in range(4)])
    grown = rows.mapInArrow(_grown, f"id {kind}, version int, first_word int, end_word int, kept_id {kind}, left int, right int")
    bounds = (F.col("first_word") - F.col("left")).alias("first_word"), (F.col("end_word") + F.col("right")).alias("end_word")
    return grown.select("id", "version", *bounds, "kept_id").filter(F.col("end_word") - F.col("first_word") >= min_words)


def _line_end(text: str, begins: list[int], first_word: int, end_word: int) -> int:
    """``end_word``, or the first word of its line if just a few words of the line belong to the passage, but not its end."""
    last = begins[end_word - 1]
    line = text.rfind("\n", begins[first_word], last) + 1
    if not line or end_word == len(begins) - 1 or "\n" in text[last : begins[end_word]]:
        return end_word
    at = bisect_left(begins, line)
    return at if end_word - at < UNIT_WORDS else end_word


def _cut(id_type: pa.DataType):
    entry = pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("kept_id", id_type)])

    def work(texts: pa.Array, passages: pa.Array) -> list[pa.Array]:
        left, removed = texts.to_pylist(), []
        for i, own in enumerate(passages.to_pylist()):
            text, parts, done, end_word = left[i], [], 0, 0
            cuts = []
            if own:
                begins = [m.start() for m in _WORD.finditer(text)] + [len(text)]
                for passage in own:
                    first_word = max(passage["first_word"], end_word)
                    end_word = _line_end(text, begins, first_word, passage["end_word"])
                    begin, end = begins[first_word], begins[end_word]
                    parts.append(text[done:begin])
                    cuts.append({"begin": begin, "end": end, "kept_id": passage["kept_id"]})
                    done = end
                left[i] = "".join([*parts, text[done:]])
            removed.append(cuts)
        return [pa.array(left, pa.string()), pa.array(removed, pa.list_(entry))]

    return work


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the repeated passages, and with ``removed``, an array of what was cut from each text.

    An entry of ``removed`` has the characters ``begin`` to ``end`` (exclusive,
    from 0) of the original text, from the first word of the passage to the next word
    behind it, and ``kept_id``, the document that keeps its beginning. All rows and
    columns stay; a text that is nothing but copies becomes empty, and a null text
    stays null. Rows that are repeated in full count as one document. A column named
    ``removed`` is replaced.

    A passage that ends within the first few words of a line leaves them to it. One is
    found if it holds a whole unit, as nearly all of ``min_words`` do; one of 50
    words lacks it in about 1% of cases.
    """
    let_workers_import(docs.sparkSession)
    version = F.hash(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), version.alias("version"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    units = staged(rows.mapInArrow(_units, f"id {kind}, version int, {_UNIT}"), "units")
    long = _passages(units, kind, min_words)
    listed = F.array_sort(F.collect_list(F.struct("first_word", "end_word", "kept_id"))).alias("passages")
    passages = staged(long.groupBy("id", "version").agg(listed), "passages")
    discard(units)
    # A few numbers for each document; with more of them the texts are shuffled instead.
    cuts = F.broadcast(passages) if passages.count() <= BROADCAST_RUNS else passages
    text = F.col(f"docs.`{text_col}`")
    same = F.col(f"docs.`{id_col}`").eqNullSafe(F.col("cut.id")) & (F.hash(F.coalesce(text, F.lit(""))) == F.col("cut.version"))
    others = [c for c in docs.columns if c.lower() != "removed"]
    joined = docs.alias("docs").join(cuts.alias("cut"), same, "left").select(*[F.col(f"docs.`{c}`") for c in others], F.col("cut.passages").alias("removed"))
    id_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    fields = f"`{text_col}` string, removed array<struct<begin:int,end:int,kept_id:{kind}>>"
    return with_text_columns(joined, text_col, fields, _cut(id_type), F.col("removed").alias("_passages")).select(*[f"`{c}`" for c in others], "removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the passages cut that an earlier document has already, and where they stood."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeated_passages(docs)
