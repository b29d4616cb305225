"""Alignment of two tokenizers' tokens on the same texts, with corpus-wide link counts.

Both tokenizers cut the same bytes. Where both end a token, the text can be cut into groups
that align on their own. The shared ends are found by divide and conquer: bisect both lists
of ends for a common one near the middle of an interval, then go on in both halves; an
interval without one is a leaf, a group. All intervals of one depth are halved together.

Tokens of one group are linked, each of one side with each of the other. How many documents
hold a pair of ids linked is counted over the corpus: texts are aligned in blocks of bounded
size, each block lists its distinct pairs once, and only these lists are shuffled and joined.
A block is stored as one row for each document, so no row outgrows its document.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.bpe import SPLIT_PATTERN
from souk.llm.components import stored
from souk.llm.tokens import raw_texts, slices

BLOCK_BYTES = 8 << 20  # text whose distinct pairs are listed together
SLICE_BYTES = 1 << 20  # text aligned at once
WIDE = 4096  # links from which a group is counted by distinct ids, not link by link
ID_BITS = 16  # both vocabularies have fewer ids than 1 << ID_BITS


class Vocabulary:
    """Encodes texts and knows the bytes that each id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        if len(tokens) > 1 << ID_BITS:
            raise ValueError(f"vocabulary of {len(tokens)} ids; at most {1 << ID_BITS} fit")
        self._encode = encode
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(t) for t in tokens], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of each text's ids."""
        ids = self._encode(texts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self._sizes[ids])

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of ``ids``."""
        sizes, ends = self._sizes[ids], self.ends(ids)
        return self._data[np.repeat(self._starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def byte_vocabulary(ranked: bytes) -> Vocabulary:
    """A byte-level BPE vocabulary of ranked tokens; a space goes before each text."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranked.splitlines())}
    encoding = tiktoken.Encoding("byte-bpe-plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], tokens)


@lru_cache(maxsize=2)
def piece_vocabulary(model: bytes) -> Vocabulary:
    """A sentencepiece vocabulary with byte fallback; its encoder adds the space itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def spelled(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return Vocabulary(lambda texts: pieces.encode(texts, num_threads=1), [spelled(i) for i in range(pieces.get_piece_size())])


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the values that ``b`` holds too, ascending.

    Both ascend strictly and end with the same value.
    """
    if not len(a):
        return np.zeros(0, np.int64)
    low, high = np.array([-1]), np.array([len(a) - 1])  # shared ends on both sides of an interval
    cuts = [high]
    while len(low):
        middle = (low + high) // 2
        cut = np.where(middle > low, middle, high)
        # From the middle, each list in turn jumps to its next end at or after the other's.
        moving = np.flatnonzero(cut < high)
        while len(moving):
            met = b[np.searchsorted(b, a[cut[moving]])]
            off = met != a[cut[moving]]
            moving = moving[off]
            cut[moving] = np.searchsorted(a, met[off])
        # Those that came to the interval's end search the first half, backwards.
        moving = np.flatnonzero(cut == high)
        cut[moving] = middle[moving] - 1
        moving = moving[cut[moving] > low[moving]]
        while len(moving):
            at = np.searchsorted(b, a[cut[moving]], "right") - 1
            met = np.where(at < 0, -1, b[at])
            off = met != a[cut[moving]]
            moving = moving[off]
            cut[moving] = np.searchsorted(a, met[off], "right") - 1
            moving = moving[cut[moving] > low[moving]]
        found = cut > low
        low, cut, high = low[found], cut[found], high[found]
        cuts.append(cut)
        low, high = np.r_[low, cut], np.r_[cut, high]
        wide = high - low > 1
        low, high = low[wide], high[wide]
    return np.sort(np.concatenate(cuts))


_DIGITS = np.zeros((1 << ID_BITS, 5), np.uint8)
for _column in range(5):
    _power = 10 ** (4 - _column)
    _ids = np.arange(1 << ID_BITS)
    _DIGITS[:, _column] = np.where((_ids >= _power) | (_power == 1), _ids // _power % 10 + ord("0"), 0)


class Alignment:
    """The groups of some texts: ``a`` and ``b`` are all ids in a row, ``a_cuts`` and ``b_cuts``
    each group's first id and the end, ``firsts`` each text's first group and the end."""

    def __init__(self, texts: list[str], left: Vocabulary, right: Vocabulary):
        (a, a_sizes), (b, b_sizes) = left.encode(texts), right.encode(texts)
        a, b, a_sizes, b_sizes = self._same_bytes(texts, (left, a, a_sizes), (right, b, b_sizes))
        a_ends, b_ends = left.ends(a), right.ends(b)
        cuts = shared_ends(a_ends, b_ends)
        self.a, self.b, self.a_sizes, self.b_sizes = a, b, a_sizes, b_sizes
        self.a_cuts = np.r_[0, cuts + 1]
        self.b_cuts = np.r_[0, np.searchsorted(b_ends, a_ends[cuts]) + 1]
        self.firsts = np.searchsorted(self.a_cuts, np.r_[0, np.cumsum(a_sizes)])

    @staticmethod
    def _same_bytes(texts: list[str], *sides: tuple[Vocabulary, np.ndarray, np.ndarray]) -> tuple[np.ndarray, ...]:
        """Ids and sizes of both sides, without those of texts that a side spells differently."""
        plain = [(" " + t).encode() if t else b"" for t in texts]
        whole, keep = np.frombuffer(b"".join(plain), np.uint8), np.array([bool(t) for t in texts])
        for vocabulary, ids, sizes in sides:
            spelled = vocabulary.spell(ids)
            if keep.all() and np.array_equal(spelled, whole):
                continue
            byte_ends, ends = np.r_[0, vocabulary.ends(ids)], np.r_[0, np.cumsum(sizes)]
            for i, text in enumerate(plain):
                keep[i] &= spelled[byte_ends[ends[i]] : byte_ends[ends[i + 1]]].tobytes() == text
        kept = [ids[np.repeat(keep, sizes)] for _, ids, sizes in sides]
        return (*kept, *[np.where(keep, sizes, 0) for _, _, sizes in sides])

    def group_texts(self) -> list[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        na, nb = np.diff(self.a_cuts), np.diff(self.b_cuts)
        signs = np.full((len(self.a) + len(self.b), 6), ord(","), np.uint8)
        # Within the row of all ids, a group's ids of one side follow those of the other.
        for ids, sizes, before in ((self.a, na, self.b_cuts[:-1]), (self.b, nb, self.a_cuts[1:])):
            signs[np.arange(len(ids)) + np.repeat(before, sizes), :5] = _DIGITS[ids]
        signs[self.a_cuts[1:] + self.b_cuts[:-1] - 1, 5] = ord("|")
        signs[self.a_cuts[1:] + self.b_cuts[1:] - 1, 5] = ord(";")
        ends = np.cumsum(self.a_sizes + self.b_sizes)
        signs[ends[self.a_sizes > 0] - 1, 5] = 0
        used = signs != 0
        bounds = np.r_[0, np.cumsum(used.sum(axis=1))][np.r_[0, ends]]
        data = signs[used].tobytes()
        return [data[bounds[i] : bounds[i + 1]] for i in range(len(bounds) - 1)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every text's distinct linked pairs: text, pair (id of a << ID_BITS | id of b), times."""
        na, nb = np.diff(self.a_cuts), np.diff(self.b_cuts)
        texts = np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))
        narrow = np.flatnonzero(na * nb <= WIDE)
        sizes = (na * nb)[narrow]
        group = np.repeat(narrow, sizes)
        k = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        a, b = self.a[self.a_cuts[group] + k // nb[group]], self.b[self.b_cuts[group] + k % nb[group]]
        codes, times = np.unique((texts[group] << 2 * ID_BITS) | (a << ID_BITS) | b, return_counts=True)
        more, more_times = [codes], [times]
        for g in np.flatnonzero(na * nb > WIDE):
            a, a_times = np.unique(self.a[self.a_cuts[g] : self.a_cuts[g + 1]], return_counts=True)
            b, b_times = np.unique(self.b[self.b_cuts[g] : self.b_cuts[g + 1]], return_counts=True)
            more.append(((texts[g] << 2 * ID_BITS) | (a[:, None] << ID_BITS) | b).ravel())
            more_times.append((a_times[:, None] * b_times).ravel())
        if len(more) > 1:
            codes, at = np.unique(np.concatenate(more), return_inverse=True)
            times = np.zeros(len(codes), np.int64)
            np.add.at(times, at, np.concatenate(more_times))
        return codes >> 2 * ID_BITS, codes & ((1 << 2 * ID_BITS) - 1), times

    def sums(self) -> dict[str, np.ndarray]:
        links = np.r_[0, np.cumsum(np.diff(self.a_cuts) * np.diff(self.b_cuts))]
        return {"n_a": self.a_sizes, "n_b": self.b_sizes, "n_groups": np.diff(self.firsts), "n_links": np.diff(links[self.firsts])}


# pairs: those that no earlier document of the block holds, and how many of the block hold them;
# link_pairs: places among all pairs of the block, ascending.
_ALIGNED = (
    "block bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "pairs array<bigint>, held array<int>, link_pairs array<int>, link_times array<int>"
)
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _lists(rows: np.ndarray, n: int, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A column of ``n`` lists: the ``values`` of each row, whose numbers ``rows`` ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def _aligned_blocks(ranked: bytes, model: bytes, digest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = byte_vocabulary(ranked), piece_vocabulary(model)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            offsets = raw_texts(batch.column("text"))[1]
            for first, last in slices(offsets, BLOCK_BYTES):
                sums, groups, found = {name: [] for name in _COUNTS}, [], []
                for start, end in slices(offsets[first : last + 1], SLICE_BYTES):
                    texts = batch.column("text").slice(first + start, end - start).fill_null("").to_pylist()
                    part = Alignment(texts, left, right)
                    for name, values in part.sums().items():
                        sums[name].append(values)
                    written = part.group_texts()
                    groups += [hashlib.sha256(t).hexdigest() if t and digest else t.decode() for t in written]
                    texts_of, pairs, times = part.links()
                    found.append((texts_of + start, pairs, times))
                texts_of, pairs, times = map(np.concatenate, zip(*found))
                distinct, seen, at, held = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                order, n = np.argsort(seen), last - first
                seen_in = texts_of[seen[order]]
                columns = [
                    batch.column("key").slice(first, n),
                    pa.array(np.full(n, block), pa.int64()),
                    *[pa.array(np.concatenate(sums[name]), pa.int64()) for name in _COUNTS],
                    pa.array(groups, pa.string()),
                    _lists(seen_in, n, distinct[order], pa.int64()),
                    _lists(seen_in, n, held[order], pa.int32()),
                    _lists(texts_of, n, at, pa.int32()),
                    _lists(texts_of, n, times, pa.int32()),
                ]
                names = ["key", *[field.split()[0] for field in _ALIGNED.split(", ")]]
                yield pa.RecordBatch.from_arrays(columns, names)
                block += 1

    return align


def _weighed(names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def weigh(blocks: pa.Table, counts: pa.Table) -> pa.Table:
        """One row for each document of a block, its links weighed by their corpus-wide counts."""
        links = lambda name: blocks.column(name).combine_chunks().flatten().to_numpy()
        order = np.argsort(counts.column("pair").to_numpy())  # as the block lists its pairs
        docs = counts.column("docs").to_numpy()[order]
        best = counts.column("best").to_numpy(zero_copy_only=False)[order]
        at, times = links("link_pairs"), links("link_times").astype(np.int64)
        ends = np.r_[0, np.cumsum(pc.list_value_length(blocks.column("link_pairs")).to_numpy())]
        total = lambda values: pa.array(np.diff(np.r_[0, np.cumsum(values)][ends]), pa.int64())
        own = [blocks.column(name) for name in ("key", *_COUNTS)]
        return pa.Table.from_arrays([*own, total(times * best[at]), total(times * docs[at]), blocks.column("groups")], names)

    return weigh


def align_tokens(docs: DataFrame, ranked: bytes, model: bytes, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Groups and links between two tokenizers' tokens, for every row of ``docs``.

    ``ranked`` is a file of ranked byte-level BPE tokens, ``model`` a sentencepiece model. Returns
    ``key``, n_a, n_b, n_groups, n_links, n_best (links whose pair is held by as many documents
    as any pair of the same left id), count_sum (documents that hold the pair, summed over the
    links) and groups, the ids as ``a1,a2|b1;a3|b2,b3`` or, with ``digest``, their SHA-256.

    A text that is NULL or empty, or whose tokens don't spell it, has zeros and no groups.
    Repeated rows and keys all stay, and each counts as a document; other columns of ``docs``
    are not carried, so their names cannot clash.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    blocks = stored(rows.mapInArrow(_aligned_blocks(ranked, model, digest), f"key {kind}, {_ALIGNED}"), "aligned")

    listed = blocks.select("block", F.explode(F.arrays_zip("pairs", "held")).alias("p")).select("block", F.col("p.pairs").alias("pair"), F.col("p.held").alias("held"))
    left_id = F.shiftright("pair", ID_BITS).alias("left_id")
    counts = listed.groupBy("pair").agg(F.sum("held").alias("docs"))
    most = counts.groupBy(left_id).agg(F.max("docs").alias("most"))
    # One row for each id of the left vocabulary at most.
    weighed = counts.select("*", left_id).join(F.broadcast(most), "left_id").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))
    wanted = listed.select(F.col("block").alias("for_block"), "pair").join(weighed, "pair")

    names = [key, *_COUNTS, "n_best", "count_sum", "groups"]
    sums = ", ".join(f"{name} bigint" for name in names[1:-1])
    return blocks.groupBy("block").cogroup(wanted.groupBy("for_block")).applyInArrow(_weighed(names), f"`{key}` {kind}, {sums}, groups string")


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, read once; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How byte-level and sentencepiece tokens of every document align."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    ranked, model = vocabulary_file("byte_bpe_50k.tiktoken"), vocabulary_file("piece_bpe_32k.model")
    return align_tokens(docs, ranked, model, digest=True).withColumnRenamed("groups", "groups_sha256")
