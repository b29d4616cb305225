"""Byte-level BPE encoding and decoding, long texts in pieces encoded in parallel.

A long text is cut into pieces that tasks encode independently. Neighbouring pieces are
then joined pairwise, as a tree: the text around a join is encoded again in a growing
window until the window reproduces the tokens of both sides, so the joined tokens are
those of the whole text. Short texts are encoded whole.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_CHARS = 16_384
OVERLAP = 4
SLICE_CHARS = 1 << 21

# How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Special tokens of the vocabulary; where a text spells one out, it becomes that one token.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def vocabulary(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """The ranked tokens of a vocabulary file; ``folder`` defaults to TOKENIZER_DIR.

    The file is read once and travels with the tasks (a vocabulary has a fixed size), so
    executors need no copy of it.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


class Codec:
    """Encodes whole texts, and joins the tokens of neighbouring pieces."""

    def __init__(self, ranked: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranked.splitlines())}
        self._encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self._inner = {rank for token, rank in ranks.items() if token[0] & 0xC0 == 0x80}  # begin within a character

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all")

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of the text that ``left`` and ``right`` spell one after the other.

        The window around the join doubles until its first and last tokens are those that
        the two sides already have there, or until it covers a side whole.
        """
        reach = 4 * OVERLAP
        while left and right:
            i, j = max(0, len(left) - reach), min(len(right), reach)
            while i and left[i] in self._inner:
                i -= 1
            while j < len(right) and right[j] in self._inner:
                j += 1
            window = self.encode(self.decode(left[i:] + right[:j]))
            if (i == 0 or window[:OVERLAP] == left[i : i + OVERLAP]) and (j == len(right) or window[-OVERLAP:] == right[j - OVERLAP : j]):
                return left[:i] + window + right[j:]
            reach *= 2
        return left or right

    def join_all(self, pieces: list[list[int]]) -> list[int]:
        """Tokens of the concatenated pieces, joined pairwise as a tree."""
        while len(pieces) > 1:
            pieces = [self.join(*pair) if len(pair) == 2 else pair[0] for pair in (pieces[i : i + 2] for i in range(0, len(pieces), 2))]
        return pieces[0]


@lru_cache(maxsize=2)
def load(ranked: bytes) -> Codec:
    return Codec(ranked)


def _row_slices(lengths: list[int]) -> Iterator[slice]:
    start = size = 0
    for i, n in enumerate(lengths):
        if size and size + n > SLICE_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += n
    yield slice(start, len(lengths))


def encode_texts(docs: DataFrame, ranked: bytes, key: str = "doc_id", text: str = "text", piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every whole text: ``key``, ids (array<int>).

    A NULL or empty text has no tokens. Repeated rows and keys each give their row; other
    columns of ``docs`` are not carried, so their names cannot clash.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the last column, text, by its ids."""
        codec = load(ranked)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).to_pylist()
            for rows in _row_slices([len(t) for t in texts]):
                found = [codec.encode(t) for t in texts[rows]]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))
                others = batch.slice(rows.start, rows.stop - rows.start).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, pa.ListArray.from_arrays(ends, flat)], [*batch.schema.names[:-1], "ids"])

    def tree(group: pd.DataFrame) -> pd.DataFrame:
        pieces = [ids.tolist() for ids in group.sort_values("part")["ids"]]
        return group[["key", "copies"]].head(1).assign(ids=[load(ranked).join_all(pieces)])

    short = rows.where(F.length("text") <= piece_chars).mapInArrow(encode, f"key {key_type}, ids array<int>")
    # A repeated long row is encoded once and repeated at the end.
    cuts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece_chars).cast("int"))
    long = (
        rows.where(F.length("text") > piece_chars)
        .groupBy("key", F.sha2("text", 256).alias("digest"))
        .agg(F.count("*").alias("copies"), F.any_value("text").alias("text"))
        .select("key", "digest", "copies", "text", F.explode(cuts).alias("part"))
        .select("key", "digest", "copies", "part", F.expr(f"substring(text, part * {piece_chars} + 1, {piece_chars})").alias("text"))
        .repartition("key", "part")
        .mapInArrow(encode, f"key {key_type}, digest string, copies bigint, part int, ids array<int>")
        .groupBy("key", "digest")
        .applyInPandas(tree, f"key {key_type}, copies bigint, ids array<int>")
        .select("key", "ids", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    )
    return short.unionByName(long.select("key", "ids")).select(F.col("key").alias(key), "ids")


def decode_ids(encoded: DataFrame, ranked: bytes, ids: str = "ids", name: str = "text") -> DataFrame:
    """Append ``name``, the text that each row's token ids stand for, special tokens included.

    NULL ids decode to the empty text.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(ranked)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids))
            sizes = [n or 0 for n in lists.value_lengths().to_pylist()]
            flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *sizes])
            for rows in _row_slices(sizes):
                texts = [codec.decode(flat[ends[i] : ends[i + 1]].tolist()) for i in range(rows.start, rows.stop)]
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*batch.schema.names, name])

    return encoded.mapInArrow(decode, f"{fields}, `{name}` string")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length and digests of every document's tokens, and of the text decoded from them."""
    ranked = vocabulary()
    encoded = encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), ranked)
    digest = lambda value: F.sha2(value.cast("binary"), 256)
    return decode_ids(encoded, ranked).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("text")).alias("decoded_sha256"),
    )
