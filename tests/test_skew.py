"""Jobs on a skewed table agree with plain-Python computations.

One author writes 40% of the remarks and one word opens every remark, the
shapes that put a third of all rows behind a single grouping or join key.
Automatic broadcasts are switched off and AQE's skew split is forced low, so
the shuffled join and aggregation paths are the ones exercised.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from statistics import median

import pytest

from remarklens.operators import authors as A
from remarklens.operators import cooccurrence as C
from remarklens.operators import matrix as M
from remarklens.operators import prepare as P
from remarklens.operators import tokens as T
from remarklens.operators import weights as Wt

from tests.conftest import activity_frame

VOCABULARY = [
    "client", "price", "call", "the", "and", "payment", "late", "good", "bad",
    "visit", "demo", "follow", "up", "contract", "renewal", "Proposal", "a",
]

FORCED_SHUFFLE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
}


def skewed_rows(n: int = 3000, seed: int = 7):
    """Made-up activities: author 'hot' writes 40%, 'deal' opens every remark.

    Also holds exact repeats, incomplete rows and remarks with no letters.
    """
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        author = "hot" if rng.random() < 0.4 else f"rep_{rng.randrange(40):02d}"
        words = [rng.choice(VOCABULARY) for _ in range(rng.randrange(0, 15))]
        text = "Deal, " + " ".join(words) + rng.choice([".", "!", " 42", ""])
        outcome = None if rng.random() < 0.03 else "Open"
        rows.append((f"acct{i % 97}", "Call", text, outcome, "North", "Sales", author, "Out"))
        if rng.random() < 0.05:
            rows.append(rows[-1])
    rows += [("acct0", "Call", "12 34", "Open", "North", "Sales", "digits_only", "Out")] * 3
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    saved = {k: spark.conf.get(k, None) for k in FORCED_SHUFFLE}
    for k, v in FORCED_SHUFFLE.items():
        spark.conf.set(k, v)
    remarks = P.prepare_remarks(activity_frame(spark, skewed_rows()).repartition(16))
    local = [(r["author"], r["text"], r["len"]) for r in remarks.collect()]
    yield remarks, local
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def words_of(text: str) -> list[str]:
    return re.findall("[a-z]+", text.lower())


def test_the_table_is_skewed(skewed):
    _, local = skewed
    per_author = Counter(a for a, _, _ in local)
    assert per_author["hot"] > len(local) / 3
    assert all(words_of(t)[:1] == ["deal"] for _, t, _ in local if words_of(t))


def test_counts_and_exact_medians(skewed):
    remarks, local = skewed
    lengths = defaultdict(list)
    for author, _, length in local:
        lengths[author].append(length)
    got = {r["author"]: (r["n"], r["median_len"]) for r in A.author_activity_report(remarks, k=1000).collect()}
    assert got == {a: (len(v), float(median(v))) for a, v in lengths.items()}


def test_tf_idf_per_author(skewed):
    remarks, local = skewed
    counts = defaultdict(Counter)
    for author, text, _ in local:
        counts[author].update(words_of(text))
    counts = {a: c for a, c in counts.items() if c}
    doc_freq = Counter(w for c in counts.values() for w in c)
    expected = {}
    for author, c in counts.items():
        total = sum(c.values())
        for word, n in c.items():
            expected[(author, word)] = n / total * math.log(len(counts) / doc_freq[word])
    weights = Wt.tf_idf(Wt.with_totals(Wt.term_counts(T.tokenize(remarks))))
    got = {(r["author"], r["word"]): r["tf_idf"] for r in weights.collect()}
    assert set(got) == set(expected)
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, abs=1e-12), key


def test_window_pair_counts(skewed):
    remarks, local = skewed
    pairs = Counter()
    for _, text, _ in local:
        words = words_of(text)
        for start in range(len(words) - 7):
            window = set(words[start:start + 8])
            pairs.update((a, b) for a in window for b in window)
    total = sum(pairs.values())
    got = C.cooccurrence_probabilities(T.context_windows(remarks, 8, keep=())).collect()
    assert {(r["word1"], r["word2"]): r["n"] for r in got} == dict(pairs)
    for r in got:
        assert r["p"] == pytest.approx(pairs[(r["word1"], r["word2"])] / total, rel=1e-12)


def test_cosine_of_all_authors(skewed, spark):
    remarks, local = skewed
    weights = Wt.tf_idf(Wt.with_totals(Wt.term_counts(T.tokenize(remarks))))
    cells = weights.selectExpr("author AS row_key", "word AS col_key", "tf_idf AS value")
    keys = weights.select("author").distinct()
    got = {(r["author1"], r["author2"]): r["cosine"] for r in M.cosine_similarity_all(cells, keys).collect()}
    vectors = defaultdict(dict)
    for r in cells.collect():
        vectors[r["row_key"]][r["col_key"]] = r["value"]
    names = sorted(vectors)
    assert len(got) == len(names) * (len(names) - 1) // 2
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            na = math.sqrt(sum(v * v for v in vectors[a].values()))
            nb = math.sqrt(sum(v * v for v in vectors[b].values()))
            dot = sum(v * vectors[b].get(w, 0.0) for w, v in vectors[a].items())
            want = None if na * nb == 0 else dot / (na * nb)
            assert got[(a, b)] == (None if want is None else pytest.approx(want, abs=1e-9)), (a, b)
