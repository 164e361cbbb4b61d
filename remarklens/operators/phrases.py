"""Phrases: counts of adjacent word pairs and triples without stop words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remarklens.operators.ranking import top_k, top_k_per_group
from remarklens.operators.tokens import ngrams, remove_stop_ngrams, remove_stop_words, tokenize
from remarklens.sources.lexicons import bounded_broadcast, stop_set
from remarklens.sources.tables import discard, staged

SLOTS = 1 << 16


def content_ngrams(remarks: DataFrame, stop_lexicon: DataFrame, n: int, keep=("activity_id", "logged_at")) -> DataFrame:
    """Runs of ``n`` adjacent tokens in which no word is a stop word."""
    return remove_stop_ngrams(ngrams(remarks, n, keep), stop_lexicon, n)


def ngram_counts(remarks: DataFrame, stop_lexicon: DataFrame, n: int, group_cols=()) -> DataFrame:
    """``(*group_cols, word1..wordN, n)`` over n-grams without stop words.

    The stop filter runs before the aggregation, so the partial aggregate and
    the shuffle carry only content n-grams.
    """
    words = [f"word{i}" for i in range(1, n + 1)]
    grams = content_ngrams(remarks, stop_lexicon, n, keep=tuple(group_cols))
    return grams.groupBy(*group_cols, *words).agg(F.count(F.lit(1)).alias("n"))


def bigram_counts(remarks: DataFrame, stop_lexicon: DataFrame) -> DataFrame:
    """``(word1, word2, n)``: ordered adjacent pairs with no stop word."""
    return ngram_counts(remarks, stop_lexicon, 2)


def with_phrase(counts: DataFrame, n: int) -> DataFrame:
    """Replace ``word1..wordN`` by ``phrase``, the words joined by single spaces."""
    words = [f"word{i}" for i in range(1, n + 1)]
    rest = [c for c in counts.columns if c not in words]
    return counts.select(F.concat_ws(" ", *words).alias("phrase"), *rest)


def top_phrases_from_counts(counts: DataFrame, n: int, k: int) -> DataFrame:
    """``(phrase, n, display_order)``: the ``k`` highest n-gram counts, ties by phrase."""
    out = top_k(with_phrase(counts, n), "n", ["phrase"], k, order_col="display_order")
    return out.withColumn("display_order", F.col("display_order").cast("int"))


def top_phrases(remarks: DataFrame, stop_lexicon: DataFrame, n: int, k: int) -> DataFrame:
    """``(phrase, n, display_order)``: the ``k`` most frequent n-word phrases."""
    return top_phrases_from_counts(ngram_counts(remarks, stop_lexicon, n), n, k)


def top_bigrams(remarks: DataFrame, stop_lexicon: DataFrame, k: int = 30) -> DataFrame:
    return top_phrases(remarks, stop_lexicon, 2, k)


def top_trigrams(remarks: DataFrame, stop_lexicon: DataFrame, k: int = 25) -> DataFrame:
    return top_phrases(remarks, stop_lexicon, 3, k)


def phrases_by_group(remarks: DataFrame, stop_lexicon: DataFrame, group_col: str, k: int = 30, n: int = 2) -> DataFrame:
    """``(group_col, phrase, n, rank)``: per group, the ``k`` most frequent phrases.

    The per-group cut is a row-number filter, which Spark applies partially
    in each partition before the rows move to their group's task.
    """
    counts = with_phrase(ngram_counts(remarks, stop_lexicon, n, (group_col,)), n)
    out = top_k_per_group(counts, [group_col], "n", ["phrase"], k)
    return out.select(group_col, "phrase", "n", F.col("rank").cast("int").alias("rank"))


def distinctive_phrases(counts: DataFrame, group_cols, k: int = 30) -> DataFrame:
    """``(*group_cols, phrase, n, strength, rank)``: per group, the phrases that set it apart from all others.

    ``strength`` is the log-likelihood ratio of the phrase being more frequent in
    the group than elsewhere; phrases that are not don't qualify. Strengths equal
    to six decimals tie and go by phrase. ``counts (*group_cols, phrase, n)`` is
    read several times; pass a stored table.
    """
    everything = counts.select(F.sum("n")).scalar()
    in_group = counts.groupBy(*group_cols).agg(F.sum("n").alias("group_n"))
    in_all = counts.groupBy("phrase").agg(F.sum("n").alias("phrase_n"))
    joined = counts.join(in_group, list(group_cols)).join(in_all, "phrase").withColumn("all_n", everything)
    # As doubles, since the product of two large counts is beyond a bigint.
    expected = F.col("group_n").cast("double") * F.col("phrase_n") / F.col("all_n")
    elsewhere = F.col("phrase_n") - F.col("n")
    expected_elsewhere = (F.col("all_n") - F.col("group_n")).cast("double") * F.col("phrase_n") / F.col("all_n")
    other = F.when(elsewhere > 0, elsewhere * F.ln(elsewhere / expected_elsewhere)).otherwise(0.0)
    strong = joined.where(F.col("n") > expected).withColumn("strength", 2 * (F.col("n") * F.ln(F.col("n") / expected) + other))
    out = top_k_per_group(strong.withColumn("_key", F.round("strength", 6)), group_cols, "_key", ["phrase"], k)
    return out.select(*group_cols, "phrase", "n", "strength", F.col("rank").cast("int").alias("rank"))


def frequent_phrases(remarks: DataFrame, stop_lexicon: DataFrame, above: int = 75) -> DataFrame:
    """``(phrase, n_words, n)``: phrases of two and more words that occur more than ``above`` times, none of them a stop word.

    A phrase that always stands inside the same longer one is left out, so each
    frequent wording comes once, at its full length.

    Phrases grow by one word at a time. The places of a phrase of k + 1 words are
    places where frequent ones of k words follow each other, so each round reads only
    what is still frequent and stores less than the one before. There are as many
    rounds as the longest phrase has words.
    """
    numbered = remarks.select(F.monotonically_increasing_id().alias("remark"), "text")
    words = remove_stop_words(tokenize(numbered, keep=("remark",)), stop_lexicon)
    places = staged(words.select("remark", "position", F.col("word").alias("phrase"), F.col("word").alias("last")), "phrase-places")
    following = Window.partitionBy("remark").orderBy("position")
    levels: list[DataFrame] = []
    while True:
        counts = staged(places.groupBy("phrase").agg(F.count("*").alias("n")).where(F.col("n") > above), "phrase-counts")
        levels.append(counts)
        if counts.isEmpty():
            break
        after = F.lead(F.struct("position", "last")).over(following).alias("after")
        frequent = places.join(counts, "phrase", "left_semi").select("remark", "position", "phrase", after)
        longer = frequent.where(F.col("after.position") == F.col("position") + 1)
        before, places = places, staged(
            longer.select("remark", "position", F.concat_ws(" ", "phrase", "after.last").alias("phrase"), F.col("after.last").alias("last")), "phrase-places"
        )
        discard(before)
    discard(places)
    whole = []
    for n_words, (counts, longer) in enumerate(zip(levels[1:], levels[2:]), 2):
        parts = F.explode(F.array(F.regexp_replace("phrase", " [^ ]+$", ""), F.regexp_replace("phrase", "^[^ ]+ ", "")))
        left = counts.join(longer.select(parts.alias("phrase"), "n"), ["phrase", "n"], "left_anti")
        whole.append(left.select("phrase", F.lit(n_words).alias("n_words"), "n"))
    return reduce(DataFrame.unionAll, whole) if whole else levels[0].select("phrase", F.lit(1).alias("n_words"), "n").limit(0)


def phrase_templates(remarks: DataFrame, stop_lexicon: DataFrame, group_col: str, k: int = 30) -> DataFrame:
    """``(group_col, template, n, n_words, rank)``: per group, the ``k`` most frequent runs of four words with a gap, like 'will pay by *'.

    The gap takes the place of the second, third or fourth word. ``n_words`` is the
    number of different words found there; a template in which one word fills more
    than half of the gaps doesn't count, nor does one of stop words only.

    Almost no template is frequent enough, so they aren't all counted by name. They are
    dealt into SLOTS by hash, and a slot's occurrences bound those of its templates. The
    templates of each group's fullest slots are counted first; then those of every slot
    that has at least as many occurrences as the ``k``-th of them. The remarks are read
    three times for it.
    """
    grams = ngrams(remarks, 4, (group_col,))
    others = {2: (1, 3, 4), 3: (1, 2, 4), 4: (1, 2, 3)}
    ways = [
        F.struct(F.lit(gap).alias("at"), *[F.col(f"word{i}").alias(name) for i, name in zip(rest, "abc")], F.col(f"word{gap}").alias("filling"))
        for gap, rest in others.items()
    ]
    slot = F.pmod(F.xxhash64("way.at", "way.a", "way.b", "way.c"), F.lit(SLOTS)).cast("int").alias("slot")
    dealt = grams.select(group_col, F.explode(F.array(*ways)).alias("way")).select(F.col(group_col).alias("group"), "way.*", slot)
    slots = staged(dealt.groupBy("group", "slot").agg(F.count("*").alias("most")), "template-slots")
    fullest = top_k_per_group(slots, ["group"], "most", ["slot"], 4 * k).select("group", "slot")
    least = top_k_per_group(_varied_templates(dealt, fullest, stop_lexicon), ["group"], "n", ["template"], k).where(F.col("rank") == k)
    bounds = staged(least.select(F.col("group").alias("of"), F.col("n").alias("least")), "template-bounds")
    enough = slots.join(bounds, F.col("group").eqNullSafe(F.col("of")), "left").where("least IS NULL OR most >= least")
    out = top_k_per_group(_varied_templates(dealt, staged(enough.select("group", "slot"), "full-slots"), stop_lexicon), ["group"], "n", ["template"], k)
    return out.select(F.col("group").alias(group_col), "template", "n", "n_words", F.col("rank").cast("int").alias("rank"))


def _varied_templates(dealt: DataFrame, slots: DataFrame, stop_lexicon: DataFrame) -> DataFrame:
    """``(group, template, n, n_words)`` of the templates in ``slots (group, slot)`` that count."""
    wanted = bounded_broadcast(slots.select(F.col("group").alias("of"), F.col("slot").alias("in_slot")))
    held = dealt.join(wanted, (F.col("slot") == F.col("in_slot")) & F.col("group").eqNullSafe(F.col("of")), "left_semi")
    key = ["group", "at", "a", "b", "c"]
    fillings = held.groupBy(*key, "filling").agg(F.count("*").alias("n"))
    templates = fillings.groupBy(*key).agg(F.sum("n").alias("n"), F.count("*").alias("n_words"), F.max("n").alias("most")).where("most <= n - most")
    stop = stop_set(stop_lexicon)
    for name in "abc":
        marked = bounded_broadcast(stop.select(F.col("word").alias(name), F.lit(1).alias(f"stop_{name}")))
        templates = templates.join(marked, name, "left")
    content = templates.where("stop_a IS NULL OR stop_b IS NULL OR stop_c IS NULL")
    gap = F.lit("*")
    text = F.when(F.col("at") == 2, F.concat_ws(" ", "a", gap, "b", "c")).when(F.col("at") == 3, F.concat_ws(" ", "a", "b", gap, "c")).otherwise(F.concat_ws(" ", "a", "b", "c", gap))
    return content.select("group", text.alias("template"), "n", "n_words")


def likely_next_words(remarks: DataFrame, group_col: str, k: int = 3) -> DataFrame:
    """``(group_col, word, rank, next_word, p)``: the ``k`` words most likely to follow each word in remarks of a group.

    The group's own counts are smoothed by those of all remarks, the more so the more
    different words follow in the group. A word that never follows in the group can
    only be among the first ``k`` if it is among the first ``k`` of all remarks, so
    nothing else is compared. Probabilities equal to 12 decimals tie and go by word.
    """
    pairs = ngrams(remarks, 2, (group_col,)).groupBy(group_col, "word1", "word2").agg(F.count("*").alias("n"))
    own = staged(pairs, "word-pairs")
    every = staged(own.groupBy("word1", "word2").agg(F.sum("n").alias("all_n")), "all-word-pairs")
    totals = every.groupBy("word1").agg(F.sum("all_n").alias("all_total"))
    in_group = own.groupBy(group_col, "word1").agg(F.sum("n").alias("total"), F.count("*").alias("followers"))
    first = top_k_per_group(every, ["word1"], "all_n", ["word2"], k).select("word1", "word2")
    elsewhere = in_group.select(group_col, "word1").join(first, "word1").select(group_col, "word1", "word2", F.lit(0).cast("long").alias("n"))
    candidates = own.unionByName(elsewhere).groupBy(group_col, "word1", "word2").agg(F.max("n").alias("n"))
    joined = candidates.join(every, ["word1", "word2"]).join(totals, "word1").join(in_group, [group_col, "word1"])
    p = (F.col("n") + F.col("followers") * F.col("all_n") / F.col("all_total")) / (F.col("total") + F.col("followers"))
    ranked = top_k_per_group(joined.select(group_col, "word1", "word2", p.alias("p"), F.round(p, 12).alias("_key")), [group_col, "word1"], "_key", ["word2"], k)
    return ranked.select(group_col, F.col("word1").alias("word"), F.col("rank").cast("int").alias("rank"), F.col("word2").alias("next_word"), "p")
