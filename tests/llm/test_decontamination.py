"""Benchmark search against a plain edit-distance scan, on texts made up for the test."""

import random

import numpy as np

from souk.llm.decontamination import MAX_EDITS, benchmark_leaks, drop_leaks, edit_distance_within, find_leaks

WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "e", "in", "or", "ust")]


def _edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        kind = rng.random()
        if kind < 0.34:
            words[at] = "edited"
        elif kind < 0.67:
            words.insert(at, "added")
        else:
            del words[at]
    return words


def _plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_distance_equals_plain_scan():
    rng = random.Random(1)
    for _ in range(200):
        item = [rng.randrange(4) for _ in range(rng.randrange(1, 9))]
        text = [rng.randrange(4) for _ in range(rng.randrange(0, 12))]
        edits, begin, end = edit_distance_within(np.array(item, np.uint64), np.array(text, np.uint64))
        assert edits == _plain_distance(item, text)
        assert begin <= end and _plain_distance(item, text[begin:end]) == edits


def test_finds_edited_items_and_nothing_else(spark):
    rng = random.Random(2)
    items = [rng.choices(WORDS, k=rng.randrange(14, 60)) for _ in range(40)]
    docs, planted = [], set()
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randrange(0, 200))
        if i % 3 == 0:
            item = rng.randrange(40)
            edits = rng.randrange(0, int(MAX_EDITS * len(items[item])) + 1)
            at = rng.randrange(len(words) + 1)
            words[at:at] = _edited(items[item], edits, rng)
            planted.add((i, item))
        docs.append((i, " ".join(words).upper() if i % 5 == 0 else " \n".join(words)))
    docs += [(9000, None), (9001, ""), (9002, " \t ")]
    bench = [(i, " ".join(x)) for i, x in enumerate(items)] + [(98, None), (99, "too short")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert got <= planted or all(r.n_edits <= MAX_EDITS * len(items[r.item_id]) for r in found)
    assert len(planted - got) <= 0.02 * len(planted)


def test_recall_against_every_pair(spark):
    rng = random.Random(3)
    items = [rng.choices(WORDS, k=rng.randrange(8, 40)) for _ in range(30)]
    docs = []
    for i in range(150):
        words = rng.choices(WORDS, k=40)
        for item in rng.sample(items, i % 3):  # up to a fifth of each item edited, or somewhat more
            words += _edited(item, rng.randrange(0, len(item) // 4 + 1), rng) + rng.choices(WORDS, k=5)
        docs.append(words)
    code = {w: np.uint64(i) for i, w in enumerate([*WORDS, "edited", "added"])}
    coded = lambda words: np.array([code[w] for w in words], np.uint64)
    least = {(d, i): edit_distance_within(coded(item), coded(doc))[0] for d, doc in enumerate(docs) for i, item in enumerate(items)}
    expected = {pair for pair, edits in least.items() if edits <= int(MAX_EDITS * len(items[pair[1]]))}
    frame = lambda texts, key: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], f"{key} long, text string")
    got = {(r.doc_id, r.item_id): r.n_edits for r in find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert set(got) <= expected and len(got) >= 0.95 * len(expected) > 90
    assert all(least[pair] <= edits for pair, edits in got.items())


def test_repeated_rows_clashing_columns_and_a_very_long_text(spark, tmp_path):
    rng = random.Random(4)
    item, filler = rng.choices(WORDS, k=20), rng.choices(WORDS, k=300_000)
    long_text = " ".join([*filler, *item[:9], "edited", *item[10:], *filler[:500]])
    rows = [(1, "x", long_text, 0), (2, "y", " ".join(item), 1), (2, "y", " ".join(item), 1), (None, "z", "clean words", 2), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, item_id string, text string, n_edits int")
    bench = spark.createDataFrame([(7, " ".join(item), "x")], "item_id long, text string, doc_id string")
    found = sorted(map(tuple, find_leaks(docs, bench).collect()))
    assert found == [(1, 7, 1, 300_000, 300_020), (2, 7, 0, 0, 20), (2, 7, 0, 0, 20)]
    kept = drop_leaks(docs, bench)
    assert kept.columns == docs.columns and sorted(r.item_id or "" for r in kept.collect()) == ["", "z"]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(map(tuple, benchmark_leaks(spark, str(tmp_path)).collect())) == found


def test_empty_tables(spark):
    docs, bench = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, bench).count() == 0
    assert find_leaks(spark.createDataFrame([(1, "a b c d e f g h i j")], docs.schema), bench).count() == 0


def test_short_items_match_exactly(spark):
    docs = ["so Who wrote it? who wrote it? yes", "who wrote it", "who wrote", None, "", "now who wrote it?"]
    items = ["who wrote it?", "Who wrote IT?", "", None, "yes", "who never wrote"]
    frame = lambda texts, key: spark.createDataFrame(list(enumerate(texts)), f"{key} long, text string")
    rows = find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 0, 1, 4), (0, 1, 0, 1, 4), (0, 4, 0, 7, 8), (5, 0, 0, 1, 4), (5, 1, 0, 1, 4)]
