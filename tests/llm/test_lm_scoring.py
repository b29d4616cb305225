"""Scores against the model's definition in plain Python, and its probabilities against 1."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np

from souk.llm.lm_scoring import document_log_probabilities, score, train


def test_scores_follow_the_definition_wherever_they_are_computed(spark):
    texts = ["a b a b c", "a b c", "A  b\td", "c a b", "e", "", "a " * 40]
    lines = [[None, *t.lower().split(), None] for t in texts]
    seen = Counter(w for line in lines for w in line[1:])
    pairs = {p: n for p, n in Counter(p for line in lines for p in zip(line, line[1:])).items() if n > 1}
    size = sum(seen.values()) + len(seen) + 1

    def chance(history, word):
        follow = {w: (n - 0.75) / seen[h] for (h, w), n in pairs.items() if h == history}
        left = (1 - sum(follow.values())) / (1 - sum((seen[w] + 1) / size for w in follow))
        return follow.get(word, left * (seen[word] + 1) / size)

    for history in [*seen, "unseen"]:
        assert math.isclose(sum(chance(history, w) for w in [*seen, "unseen"]), 1)

    docs = spark.createDataFrame([*enumerate(texts), (7, "x a b x")], "doc_id long, text string")
    lines.append([None, "x", "a", "b", "x", None])
    expected = [sum(math.log10(chance(h, w)) for h, w in zip(line, line[1:])) for line in lines]
    for shares in [(0.0, 0.0), (0.1, 0.1), (2.0, 2.0), (2.0, 0.0)]:  # all, some or none of the model in the tasks
        model, weights, _ = train(docs.where("doc_id < 7").select("text"), *shares)
        got = {r.doc_id: r.score for r in score(docs, model, weights).collect()}
        assert np.allclose([got[i] for i in range(8)], expected)


def test_base_scores_equal_plain_counts_and_context_helps(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for k, t in texts.items()}
    out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    seen = Counter(w for k, ws in tokens.items() if not out[k] for w in ws)
    total = sum(seen.values())
    got = document_log_probabilities(spark, source).collect()
    assert len(got) == len(texts)
    for r in got:
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[r.doc_id], len(words), sum(w in seen for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words), rel_tol=1e-9)
    assert sum(r.score for r in got if r.held_out) > sum(r.base_score for r in got if r.held_out)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 2.0), (None, "a a", 3.0), (None, "a a", 3.0), (2, "b", 4.0)], "doc_id long, text string, score double")
    model, counts, total = train(docs.select("text"))
    rows = score(docs, model, counts).collect()
    assert total == 10 and sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 3), (0, 3), (1, 1), (2, 1), (2, 2)]
    model, counts, total = train(docs.limit(0).select("text"))
    assert total == 0 and score(docs, model, counts).count() == 5


def test_tasks_hold_the_most_frequent_arcs_however_rare(spark):
    texts = ["a b"] * 5 + ["c d"] * 4 + ["e f"] * 2 + [f"w{i}" for i in range(500)]
    model, weights, _ = train(spark.createDataFrame([(t,) for t in texts], "text string"), pair_share=1 / 6)
    held = weights.where("not is_word").orderBy("n", ascending=False).limit(6)
    assert sorted(model.arcs) == sorted(np.uint64(r.key & (2**64 - 1)) for r in held.collect())
