"""Near-duplicate groups against all pairs of full shingle sets, on texts made up for the test."""

import os
import random
import re

import pytest

from souk.llm.components import connected_components
from souk.llm.near_duplicates import keep_one_of_each, near_duplicates


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(edges, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _expected(docs, percent):
    sets = {k: _set(t) for k, t in docs}
    keys = [k for k in sets if sets[k]]
    near = lambda a, b: 100 * len(a & b) >= percent * len(a | b)
    return _components([(x, y) for i, x in enumerate(keys) for y in keys[:i] if near(sets[x], sets[y])], sets), sets


def test_components_equal_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2000 + i) for i in range(200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == _components(edges, {n for e in edges for n in e})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block_docs", [2048, 7])
def test_groups_equal_all_pairs(spark, block_docs):
    rng = random.Random(5)
    docs = [(1, None), (2, ""), (3, " \n "), (4, "two words"), (5, "Two\twords"), (6, "a b c d e"), (7, "A b c d e"), (8, "Á b c d e"), (9, "á b c d e")]
    for base in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(30, 250))]
        for _ in range(rng.choice([1, 2, 3, 25])):
            copy = list(words)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            docs.append((100 + len(docs), " ".join(copy)))
    rng.shuffle(docs)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), block_docs=block_docs).collect()
    expected, sets = _expected(docs, 85)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_groups_of_stored_documents_equal_all_pairs(spark):
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet"
    docs = spark.read.parquet(source)
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == _expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 85)[0]


def test_odd_rows(spark):
    text = "made up for this test " * 5
    docs = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, text, 3), (6, text, 4), (7, None, 5)], "doc_id long, text string, component_id int")
    kept = keep_one_of_each(docs).collect()
    assert sorted(r.component_id for r in kept) == [1, 2, 3, 5]
    assert near_duplicates(docs.limit(0)).count() == 0
