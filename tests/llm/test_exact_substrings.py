"""Repeated strings against a count of every 200-byte string, on texts made up for the test."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from souk.llm.exact_substrings import LENGTH, count_strings, remove_repeats
from souk.llm.suffix_sort import sort_suffixes


def _expected(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + LENGTH] for t in raw for i in range(len(t) - LENGTH + 1))
    out = []
    for t in raw:
        spans = []
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i : i + LENGTH]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + LENGTH
                else:
                    spans.append([i, i + LENGTH])
        out.append((len(t), tuple(map(tuple, spans))))
    return out


def _got(docs, **options):
    return [(r.n_bytes, tuple((s.start, s.end) for s in r.spans)) for r in remove_repeats(docs, **options).orderBy("doc_id").collect()]


def test_suffix_order_equals_plain_sort():
    rng = random.Random(6)
    strings = [bytes(rng.choices(b"ab", k=rng.randrange(0, 12))) + b"long common part" * rng.randrange(0, 9) + bytes(rng.choices(b"\0ab", k=rng.randrange(0, 4))) for _ in range(3000)]
    groups = np.array([rng.randrange(5) for _ in strings])
    ends = np.cumsum([len(s) for s in strings])
    starts = np.r_[0, ends[:-1]]
    order, shared = sort_suffixes(np.frombuffer(b"".join(strings), np.uint8), starts, ends, groups)
    assert [(groups[i], strings[i]) for i in order] == sorted(zip(groups, strings))
    for k, (a, b) in enumerate(zip(order, order[1:]), 1):
        same = len(os.path.commonprefix([strings[a], strings[b]])) if groups[a] == groups[b] else 0
        assert shared[k] == same


@pytest.mark.parametrize("group_contexts", [20_000, 3])
def test_spans_equal_plain_count(spark, group_contexts):
    rng = random.Random(7)
    noise = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [noise(n) for n in (150, 199, 200, 201, 260, 500, 900)]
    texts = [None, "", "é" * 700, "ab" * 300, noise(199), "x" * 200, "x" * 200]
    for _ in range(150):
        texts.append(noise(rng.randrange(0, 300)) + rng.choice(passages) + noise(rng.randrange(0, 90)) + rng.choice(passages)[rng.randrange(50) :])
    texts += texts[20:25]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _got(docs, group_contexts=group_contexts) == _expected(texts)


def test_stored_documents_and_odd_rows(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    assert _got(docs) == _expected(texts)
    repeated = spark.createDataFrame([(None, "z" * 100 + "y" * 150, 1), (None, "z" * 100 + "y" * 150, 2)], "doc_id long, text string, kept int")
    assert [r.kept for r in remove_repeats(repeated).collect()] == [b"", b""]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_strings_of_a_large_piece_are_counted_one_by_one(spark):
    rng = random.Random(8)
    noise = lambda n: bytes(rng.choices(range(256), k=n))
    line, ahead = noise(60), noise(150)
    texts = [noise(140) + line + noise(100) for _ in range(300)] + [noise(20) + ahead + line + noise(50) for _ in range(3)]
    contexts = spark.createDataFrame([(1, i, 1, bytearray(t)) for i, t in enumerate(texts)], "piece long, context long, copies long, bytes binary")
    rows = count_strings(contexts.repartition(8)).collect()
    # The common line is shorter than a string, so only the three with more in common repeat.
    assert sorted((r.context, r.first, r.last) for r in rows) == [(i, 20, 30) for i in range(300, 303)]
