"""Ranked search against plain scoring of every pair, on texts made up for the test."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from souk.llm import ranked_search
from souk.llm.ranked_search import rank_documents


def terms_of(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def plain(queries, docs, k=10):
    counts = {key: Counter(terms_of(text)) for key, text in docs}
    filled = [c for c in counts.values() if c]
    total = sum(sum(c.values()) for c in filled)
    found = {}
    for item, text in queries:
        scores = []
        for key, c in counts.items():
            m = 25 + 75 * sum(c.values()) * len(filled) // max(1, total)
            score = 0
            for term in terms_of(text):
                if c[term]:
                    df = sum(1 for x in filled if x[term])
                    w = math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * df + 1)))
                    score += w * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
            if score > 0:
                scores.append((-score, key))
        found[item] = [(i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:k])]
    return found


def test_ranks_equal_plain_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 16)  # many buckets from few rows
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(5000)] + ["É", "é", "ÄB", "7"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 30, 200]))) for _ in range(400)]
    texts += [texts[5]] * 30 + [None, "", "w1 " * 5000, "-W1.w2_w3"]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 20])))) for i in range(40)]
    queries += [(40, None), (41, "nowhere"), (42, texts[5] + " w1 w1")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("other")).repartition(6)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = plain(queries, docs)
    for most in (1 << 20, 300):
        got = {item: [] for item, _ in queries}
        for r in rank_documents(asked, frame, block_bytes=most).orderBy("item_id", "rank").collect():
            got[r.item_id].append((r.rank, r.doc_id, r.score))
        assert got == want


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (1, "a c"), (5, "d"), (6, "e")], "doc_id long, text string")
    asked = spark.createDataFrame([(None, "b"), (1, "b"), (1, "b")], "item_id long, text string")
    rows = sorted((r.item_id or 0, r.rank, r.doc_id) for r in rank_documents(asked, docs).collect())
    assert rows == sorted([(item, rank, 2) for item in (0, 1, 1) for rank in (1, 2)])
    assert rank_documents(asked, docs.limit(0)).count() == 0
    assert rank_documents(asked.limit(0), docs).count() == 0
