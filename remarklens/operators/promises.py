"""Promises to pay: which of them were kept, and what was written when they were made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remarklens.functions.text import ngram_array, ngram_words, token_array
from remarklens.operators.phrases import with_phrase
from remarklens.operators.prepare import clean_text, drop_incomplete
from remarklens.operators.tokens import remove_stop_ngrams

PROMISE, PAID = "Promise to Pay", "Paid"
_TIMES = ("activity_at", "logged_at")


def _day() -> Column:
    return F.floor(F.unix_seconds(F.col("activity_at").cast("timestamp")) / 86400)


def payment_answers(activities: DataFrame) -> DataFrame:
    """``(AccountName, activity_at, logged_at, kept)``: whether a promise made at that time was followed by a payment.

    The next promise or payment of the account decides; of several at the same time, one
    payment is enough. Times that nothing follows are left out. Incomplete
    activities count. An account's activities are ordered day by day, so that a very
    busy account is spread over many tasks.
    """
    turns = activities.where(F.col("ActivityOutcome").isin(PROMISE, PAID) & F.col("AccountName").isNotNull())
    paid = F.max(F.col("ActivityOutcome") == PAID).alias("paid")
    places = turns.groupBy("AccountName", _day().alias("day"), *_TIMES).agg(paid)
    days = places.groupBy("AccountName", "day").agg(F.min_by("paid", F.struct(*_TIMES)).alias("first"))
    next_day = F.lead("first").over(Window.partitionBy("AccountName").orderBy("day"))
    same_day = F.lead("paid").over(Window.partitionBy("AccountName", "day").orderBy(*_TIMES))
    found = places.withColumn("same_day", same_day).join(days.select("AccountName", "day", next_day.alias("next_day")), ["AccountName", "day"])
    return found.select("AccountName", *_TIMES, F.coalesce("same_day", "next_day").alias("kept")).where("kept IS NOT NULL")


def kept_promise_phrases(activities: DataFrame, stop_lexicon: DataFrame) -> DataFrame:
    """``(phrase, promises, kept, kept_share)`` for every two-word phrase in remarks on promises to pay.

    A promise counts once for each of its phrases; repeated rows count each time.
    Promises without an answer (see :func:`payment_answers`) are left out.
    """
    promises = clean_text(drop_incomplete(activities).where(F.col("ActivityOutcome") == PROMISE), "ActivityDescription")
    answered = promises.select("AccountName", *_TIMES, "ActivityDescription").join(payment_answers(activities), ["AccountName", *_TIMES])
    pairs = answered.select("kept", token_array("ActivityDescription").alias("tokens")).select("kept", F.explode(F.array_distinct(ngram_array("tokens", 2))).alias("pair"))
    content = remove_stop_ngrams(pairs.select("kept", *ngram_words("pair", 2)), stop_lexicon, 2)
    counts = content.groupBy("word1", "word2").agg(F.count("*").alias("promises"), F.count_if("kept").alias("kept"))
    return with_phrase(counts, 2).withColumn("kept_share", F.col("kept") / F.col("promises"))
