"""Places of personal data against Python's own matching. All of the data is made up for the test."""

import os
import random
import re

from souk.llm.personal_data import PATTERNS, blank_out, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _keep(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and _luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def _expected(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if _keep(k, m[0])] for k, p in PLAIN.items()}


def _got(row):
    return {k: [(s.start, s.end) for s in row[k]] for k in PATTERNS}


def test_places_equal_plain_matching(spark):
    rng = random.Random(10)
    parts = ["a.b@c.de", "é", "@", ".", "-", " ", "+", "1", "4111 1111 1111 1111", "192.168.0.1", "0255.1.1.1", "256.1.1.1", "+49 (30) 1234-567", "_x", "12", "😀", "c.d_e@f.g"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(0, 25))) for _ in range(1500)]
    texts += [None, "", "7" * 60_000, "a" * 60_000, "1 " * 30_000, "a@b" + ".c" * 30_000]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert _got(r) == _expected(texts[r.doc_id])


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in find_personal_data(docs).collect():
        assert _got(r) == _expected(texts[r.doc_id])


def test_words_that_reveal_an_entity_are_blanked_out(spark):
    filler = [(i, f"the text number {i} of the test to read", "x") for i in range(5000)]
    telling = [(9000 + i, f"the Zanzibert writes from zan@made.up to the test {i}", "x") for i in range(4)]
    odd = [(None, "call +49 30 1234567 now", "x"), (None, None, "x"), (9000, telling[0][1], "x")]
    docs = spark.createDataFrame(filler + telling + odd, "doc_id long, text string, email string")
    got = blank_out(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    changed = sorted(r.text for r in got.join(docs, "text", "left_anti").where("text is not null").collect())
    assert changed[0] == "call <phone> now" and len(changed) == 6
    assert changed[1].startswith("the <term> <term> <term> <email> to the test")
    assert blank_out(docs.limit(0)).count() == 0


def _blanked(spark, texts):
    rows = blank_out(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    return [r.text for r in rows]


def test_revealing_words_are_blanked_out_where_the_entity_is_absent(spark):
    far = "and so on " * 12
    texts = [f"Zanzibert {far} zan@made.up and so on {i}" for i in range(4)]
    texts += ["and ZANZIBERT so on", "so on Zanzibert", r"and so on odd\E.* so", *[f"and so on {i}" for i in range(9)]]
    texts += [rf"odd\E.* {far} +49 30 1234567 and so on {i}" for i in range(3)]
    got = _blanked(spark, texts)
    assert got[:4] == [f"<term> {far} <email> and so on {i}" for i in range(4)]
    assert got[4:7] == ["and <term> so on", "so on <term>", "and so on <term> so"]
    assert got[7:16] == texts[7:16]


def test_neither_copies_nor_size_decide_what_reveals_an_entity(spark):
    telling = [f"Zanzibert at zan@made.up at {i}" for i in range(3)]
    for copies, others in ((1, 5), (300, 5), (1, 3000)):
        got = _blanked(spark, telling * copies + [f"at {i}" for i in range(others)])
        assert got[:3] == [f"<term> at <email> at {i}" for i in range(3)]
    # Copies of a text without the entity are one text as well.
    assert _blanked(spark, telling + ["Zanzibert at"] * 50 + [f"at {i}" for i in range(9)])[3] == "<term> at"
