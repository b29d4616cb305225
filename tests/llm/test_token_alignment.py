"""Token alignment against a plain loop over all ends, on texts made up for the test."""

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from souk.llm import token_alignment
from souk.llm.token_alignment import align_tokens, shared_ends, vocabulary_file

FOLDER = Path(os.environ["TOKENIZER_DIR"])


def test_shared_ends_are_the_common_values():
    rng = np.random.default_rng(3)
    for n in [1, 2, 3, 5, 50, 400] * 30:
        last = n * int(rng.integers(1, 6)) + 1
        a, b = (np.unique(np.r_[rng.integers(1, last, int(rng.integers(0, n + 1))), last]) for _ in "ab")
        assert a[shared_ends(a, b)].tolist() == np.intersect1d(a, b).tolist()


def plain(texts):
    """Ends of both tokenizers met one by one; every link of every group listed."""
    byte_bpe = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    byte_bpe.no_truncation()
    byte_bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    # The byte that each character of a byte-level vocabulary stands for.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}

    def spelled(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = [(i, bytes(byte_of[c] for c in byte_bpe.id_to_token(i))) for i in byte_bpe.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, spelled(i)) for i in pieces.encode(text or "")]
        groups = []
        if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            ends = [{n for n in np.cumsum([len(t) for _, t in side])} for side in (a, b)]
            for side, tokens in enumerate((a, b)):
                at = group = 0
                for i, token in tokens:
                    if side == 0 and group == len(groups):
                        groups.append(([], []))
                    groups[group][side].append(i)
                    at += len(token)
                    group += at in ends[0] & ends[1]
        found.append(groups)
    return found


def test_groups_and_counts_equal_a_plain_loop(spark):
    rng = random.Random(7)
    parts = ["the", " ", "  ", "\n", "é", "日本", "😀", "<|endoftext|>", "<s>", "22", "ation", "▁", "\x00", "a" * 9, "Über"]
    texts = ["".join(rng.choices(parts[: rng.randrange(2, 16)], k=rng.randrange(0, 120))) for _ in range(250)]
    texts += [None, "", texts[3], "=" * 3000 + " " * 3001 + "=-" * 1000]
    groups = plain(texts)
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    docs_with = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in docs_with.items():
        best[x] = max(best.get(x, 0), n)

    ranked, model = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_a", F.lit("other")).repartition(5)
    rows = {r.doc_id: r for r in align_tokens(docs, ranked, model).collect()}
    assert len(rows) == len(texts)
    for i, (g, found) in enumerate(zip(groups, links)):
        r = rows[i]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g))
        assert r.n_links == sum(found.values())
        assert r.n_best == sum(n for pair, n in found.items() if docs_with[pair] == best[pair[0]])
        assert r.count_sum == sum(n * docs_with[pair] for pair, n in found.items())


def test_repeated_rows_stay_and_no_rows_give_none(spark):
    ranked, model = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    rows = align_tokens(docs, ranked, model, digest=True).collect()
    assert sorted((r.doc_id or 0, r.count_sum, len(r.groups)) for r in rows) == [(0, 4, 64), (0, 4, 64), (1, 0, 0)]
    assert align_tokens(docs.limit(0), ranked, model).count() == 0


def test_no_stored_row_holds_more_than_one_document(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(token_alignment, "stored", lambda df, label: kept.append(df) or df)
    ranked, model = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("words of"), "id").alias("text"))
    align_tokens(docs, ranked, model)
    assert kept[0].count() == 300
