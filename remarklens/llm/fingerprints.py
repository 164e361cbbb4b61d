"""64-bit fingerprints of documents: similar texts differ in few bits.

Every pair of neighbouring words is hashed, and each occurrence votes on all 64
bits: for the bits that are set in its hash and against the others. The sign of
the vote is the bit of the fingerprint. Tables of permuted blocks then find all
fingerprints within a chosen number of differing bits.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from remarklens.llm.words import mix, slices, words
from remarklens.session import let_workers_import
from remarklens.sources.tables import staged

BITS = 64


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; 0 for a text without words."""
    out = np.zeros(len(texts), dtype=np.uint64)
    for start, part in slices(texts):
        found = words(part)
        before = np.roll(found.hashes, 1)
        first = found.first[:-1]
        filled = np.diff(found.first) > 0
        before[first[filled]] = 0  # the first word of a text pairs with nothing
        terms = mix(found.hashes + np.uint64(3) * before)
        if not filled.any():
            continue
        bits = np.unpackbits(terms.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, first[filled], axis=0, dtype=np.int32)
        signs = votes * 2 > np.diff(found.first)[filled][:, None]
        out[start + np.flatnonzero(filled)] = np.packbits(signs, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def _likeness(a: np.ndarray, b: np.ndarray) -> pa.Array:
    return pa.array(1 - np.bitwise_count(a ^ b) / BITS)


FIELDS = "n_chars long, edited_sha256 string, fingerprint long, edited_fingerprint long, near_edited double, near_next double"


def _compare(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprints of texts, and how they change when the next text's head replaces their last third."""
    cuts = [len(t) // 3 for t in texts]
    edited = [t[: len(t) - k] + n[:k] for t, n, k in zip(texts, following, cuts)]
    own, other, after = (fingerprints(pa.array(t, pa.string())) for t in (texts, edited, following))
    digests = [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(t) for t in texts], pa.int64()), pa.array(digests), pa.array(own.view(np.int64)), pa.array(other.view(np.int64)), _likeness(own, other), _likeness(own, after)],
        names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and compare it with an edited version and with the next text.

    The next text is the one with the next lower id; after the lowest comes the
    highest. The edited version ends in the head of the next text instead of its
    own last third. Returns ``id_col``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``,
    the last two as the share of equal bits. Null texts count as empty, with
    fingerprint 0; rows of equal id follow each other in order of their text; a
    single row is its own next.

    Texts are dealt by id ranges, so that neighbours meet in one task. Only the
    first and last text of each range are looked at again, once per range.
    """
    let_workers_import(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(F.desc("id")).sortWithinPartitions(F.desc("id"), "text").withColumn("range", F.spark_partition_id())

    def run(batches):
        held = None  # the last row so far, which still lacks its next text
        for batch in batches:
            for start, texts in slices(batch.column(1), 4 << 20):
                strings = texts.to_pylist()
                ids = batch.column(0).slice(start, len(strings))
                range_ = batch.column(2)[start].as_py()
                if held is None:
                    yield _edge(ids[:1], strings[:1], range_, "first")
                else:
                    ids, strings = pa.concat_arrays([held[0], ids]), held[1] + strings
                if len(strings) > 1:
                    done = _compare(ids[:-1], strings[:-1], strings[1:])
                    yield _padded(done)
                held = ids[-1:], strings[-1:], range_
        if held is not None:
            yield _edge(*held, "last")

    kind = docs.schema[id_col].dataType.simpleString()
    done = staged(ordered.mapInArrow(run, f"id {kind}, {FIELDS}, range int, edge string, text string"), "fingerprints")
    edges = done.filter("edge IS NOT NULL").select("id", "range", "edge", "text")
    # One row per range: the range whose first text follows this range's last text.
    by_range = Window.orderBy("range")
    ranges = edges.filter("edge = 'first'").select("range")
    follow = ranges.withColumn("next", F.coalesce(F.lead("range").over(by_range), F.first("range").over(by_range)))
    first = edges.filter("edge = 'first'").select(F.col("range").alias("next"), F.col("text").alias("following"))
    last = edges.filter("edge = 'last'").join(follow, "range").join(first, "next").select("id", "text", "following")

    def finish(batches):
        for batch in batches:
            yield _compare(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist())

    inner = done.filter("edge IS NULL").drop("range", "edge", "text")
    return inner.unionByName(last.mapInArrow(finish, f"id {kind}, {FIELDS}")).withColumnRenamed("id", id_col)


def _padded(batch: pa.RecordBatch) -> pa.RecordBatch:
    n = batch.num_rows
    columns = [*batch.columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "range", "edge", "text"])


def _edge(ids: pa.Array, texts: list[str], range_: int, edge: str) -> pa.RecordBatch:
    kinds = {"n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.int64(), "edited_fingerprint": pa.int64(), "near_edited": pa.float64(), "near_next": pa.float64()}
    columns = [ids, *(pa.nulls(1, k) for k in kinds.values()), pa.array([range_], pa.int32()), pa.array([edge]), pa.array(texts, pa.string())]
    return pa.RecordBatch.from_arrays(columns, names=["id", *kinds, "range", "edge", "text"])


def count_within(queries: DataFrame, stored: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """For each distinct ``fingerprint`` of ``queries``, ``n_within``: the rows of ``stored`` that differ in at most ``radius`` bits.

    Two such fingerprints agree in at least ``blocks - radius`` of their blocks.
    So there is one table for each choice of that many blocks, keyed by their
    bits, and a pair is compared in the first table where it meets. Rows of equal
    fingerprints are counted before the tables are built. Null fingerprints
    match nothing.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    tables = [signed(sum(chosen)) for chosen in combinations(masks, blocks - radius)]

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in tables])
        return rows.select(F.col("fingerprint").alias(name), *[c for c in rows.columns if c != "fingerprint"], F.posexplode(keys).alias("table", "key"))

    counted = stored.filter("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.count("*").alias("n"))
    asked = queries.filter("fingerprint IS NOT NULL").select("fingerprint").distinct()
    differ = F.col("asked").bitwiseXOR(F.col("found"))
    earlier = F.lit(False)
    for i, mask in enumerate(tables[:-1]):
        earlier = earlier | ((F.col("table") > i) & (differ.bitwiseAND(F.lit(mask)) == 0))
    a, b = keyed(asked, "asked"), keyed(counted, "found")
    pairs = a.join(b, ["table", "key"]).filter((F.bit_count(differ) <= radius) & ~earlier)
    return pairs.groupBy(F.col("asked").alias("fingerprint")).agg(F.sum("n").alias("n_within"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, how they react to edits, and the near copies of every twentieth document.

    ``n_within`` counts the documents, itself included, whose fingerprint
    differs in at most 3 bits; it is null for documents not searched for.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = staged(edit_sensitivity(docs), "document-fingerprints")
    asked = found.filter("doc_id % 20 = 0")
    near = asked.select("doc_id", "fingerprint").join(count_within(asked, found), "fingerprint").select("doc_id", "n_within")
    hexed = [F.lpad(F.lower(F.hex(c)), 16, "0").alias(c) for c in ("fingerprint", "edited_fingerprint")]
    return found.join(near, "doc_id", "left").select("doc_id", "n_chars", "edited_sha256", *hexed, "near_edited", "near_next", "n_within")
