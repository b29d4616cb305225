"""Shards, quality rules and BPE against plain Python, on texts made up for the test."""

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souk.llm.bpe import decode_ids, encode_texts, load, vocabulary
from souk.llm.quality_rules import RULES, ablation, keep_good, quality_ledger
from souk.llm.sharding import shard_documents

ODD = [(None, None), (None, "x"), (1, ""), (1, "é 1"), (1, "é 1"), (2, " \n\t")]


def test_shards_are_even_gapless_and_stable(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(0).alias("shard"))
    rows = shard_documents(docs.unionByName(spark.createDataFrame([(*r, 0) for r in ODD], "doc_id long, text string, shard int"))).collect()
    assert len(rows) == 6000 + len(ODD)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) < 1.4 * 250
    assert 0.02 < sum(r.grown_shard == 24 for r in rows) / len(rows) < 0.06
    assert shard_documents(docs.limit(0)).count() == 0


def test_rules_equal_plain_counts(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices(["a", "b", "é", " ", " ", "\n", "\r", "#", "7"], k=rng.randrange(0, 400))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_ledger(docs).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        again = {j for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), text.count("#"))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
    odd = spark.createDataFrame([*ODD, (3, "ten words that are all different make a good text here")], docs.schema).withColumn("n_words", F.lit(1))
    assert [r.doc_id for r in keep_good(odd).collect()] == [3]
    failed = {r.rule: r.n_failed for r in ablation(quality_ledger(odd)).collect()}
    assert set(failed) == set(RULES) and failed["few_words"] == len(ODD)


def test_encoding_equals_the_tokenizer_and_decodes(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rng, ranked = random.Random(12), vocabulary()
    parts = ["a", "aaaa", " ", "\n", "'s", "'", "é", "日本", "😀", "<|endoftext|>", "22", "the", "!!"]
    texts = ["".join(rng.choices(parts[: rng.randrange(2, 14)], k=rng.randrange(0, 200))) for _ in range(400)]
    whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    for text in texts:
        size = rng.randrange(3, 40)
        assert load(ranked).join_all([load(ranked).encode(text[i : i + size]) for i in range(0, len(text) or 1, size)]) == whole(text)
    docs = spark.createDataFrame([*enumerate(texts), *[(None, texts[-1] * 3)] * 2, (None, None)], "doc_id long, text string")
    rows = decode_ids(encode_texts(docs, ranked, piece_chars=50), ranked).collect()
    assert sorted(r.text for r in rows) == sorted([*texts, texts[-1] * 3, texts[-1] * 3, ""])
    assert all(r.ids == whole(r.text) for r in rows)
