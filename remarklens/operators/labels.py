"""Suggesting a label for remarks that have none, from the words of those that have one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarklens.operators.tokens import tokenize
from remarklens.sources.tables import staged

TIE_DECIMALS = 6


def suggest_labels(remarks: DataFrame, label: str) -> DataFrame:
    """``(activity_id, logged_at, label, confidence)`` for every row whose ``label`` is ''.

    A multinomial naive Bayes classifier with one added to each word count. Words
    that no labelled remark has are ignored, repeated words count each time, and
    scores equal to six decimals go to the first label in byte order. Without
    labelled remarks label and confidence are NULL.

    ``remarks`` is read several times; pass a stored table. The labels (a few
    names, however many remarks there are) become columns: each word brings its
    logarithm for every label, and the sums are taken before anything is compared.
    """
    known, unknown = remarks.where(F.col(label) != ""), remarks.where(F.col(label) == "")
    names = known.groupBy(label).agg(F.count(F.lit(1)).alias("n")).orderBy(label).collect()
    if not names:
        nothing = [F.lit(None).cast("string").alias(label), F.lit(None).cast("double").alias("confidence")]
        return unknown.select("activity_id", "logged_at", *nothing)
    total = sum(r["n"] for r in names)
    counts = staged(tokenize(known, keep=(label,)).groupBy(label, "word").agg(F.count(F.lit(1)).alias("n")), "label-words")
    sizes = {r[label]: r["n"] for r in counts.groupBy(label).agg(F.sum("n").alias("n")).collect()}
    vocabulary = counts.select("word").distinct().count()
    by_word = counts.groupBy("word").agg(
        *[
            F.ln((F.coalesce(F.sum(F.when(F.col(label) == r[label], F.col("n"))), F.lit(0)) + 1) / F.lit(float(sizes.get(r[label], 0) + vocabulary))).alias(f"s{i}")
            for i, r in enumerate(names)
        ]
    )
    asked = staged(unknown.select("activity_id", "logged_at", "text", F.monotonically_increasing_id().alias("row")), "unlabelled")
    sums = tokenize(asked, keep=("row",)).join(by_word, "word").groupBy("row").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(names))])
    scores = F.array(*[F.ln(F.lit(r["n"] / total)) + F.coalesce(F.col(f"s{i}"), F.lit(0.0)) for i, r in enumerate(names)])
    scored = asked.join(sums, "row", "left").withColumn("scores", scores)
    rounded = F.transform("scores", lambda s: F.round(s, TIE_DECIMALS))
    best = F.array_position(rounded, F.array_max(rounded)).cast("int")
    highest = F.array_max("scores")
    shares = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - highest))
    chosen = F.element_at(F.array(*[F.lit(r[label]) for r in names]), best)
    return scored.select("activity_id", "logged_at", chosen.alias(label), (F.exp(F.element_at("scores", best) - highest) / shares).alias("confidence"))
