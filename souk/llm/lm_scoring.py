"""Log-probabilities of texts under a backoff language model learnt from the corpus.

The model is a weighted automaton. Its states are the words as histories, and the root. A
state has an arc for each word that followed it at least twice, weighted by a discounted
estimate, and a failure arc to the root, where any word follows with its smoothed share of
the corpus. Reading a text left to right, each word takes the arc of the current state, or
pays for the failure arc first.

States and arcs grow with the corpus, so the automaton is a table. States above a fixed share
of all tokens, and a fixed number of the most frequent arcs, travel to the tasks, which read
the texts with them. What a task can't weigh itself is summed up per text and joined to the table. A bitmap
of fixed size spares most pairs that have no arc this way; the more arcs, the fewer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.components import stored
from souk.llm.tokens import Words, raw_texts, slices

WORD_SHARE = 1e-6  # at most 1,000,000 states travel to the tasks
PAIR_SHARE = 1e-6  # the 1,000,000 most frequent arcs
KNOWN_BITS = 28  # a bitmap of 32 MB tells most pairs without an arc
MIN_PAIRS = 2  # a pair seen once tells little about the next text
DISCOUNT = 0.75
END = np.uint64(0x656E64)
_COUNTED_AT_ONCE = 1 << 21


def token_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every document's words, each document closed by END, and where each begins."""
    words, rows = Words(data, offsets), len(offsets) - 1
    tokens = np.full(len(words.hashes) + rows, END)
    tokens[np.arange(len(words.hashes)) + words.docs] = words.hashes
    return tokens, words.firsts + np.arange(rows + 1)


def histories(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a document's first token follows an END."""
    return np.r_[END, tokens[:-1]]


def arc_keys(tokens: np.ndarray) -> np.ndarray:
    """The key of the arc that each token would take: its history with the token's bits, rotated
    by one. ``_arc_key`` is the same for columns."""
    return histories(tokens) ^ ((tokens << np.uint64(1)) | (tokens >> np.uint64(63)))


def _arc_key() -> Column:
    return F.col("history").bitwiseXOR(F.shiftleft("token", 1).bitwiseOR(F.shiftrightunsigned("token", 63)))


def _counted(batches: Iterator[pa.RecordBatch], pairs: bool) -> Iterator[pa.RecordBatch]:
    """How often each token occurs, or each history with its token; few rows per text are shuffled."""

    def sums(parts: list[np.ndarray]) -> pa.RecordBatch:
        tokens = np.concatenate(parts)
        if not pairs:
            values, n = np.unique(tokens, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["token", "n"])
        before = histories(tokens)
        order = np.lexsort((tokens, before))  # rows that share a history compress well side by side
        before, tokens = before[order], tokens[order]
        first = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (tokens[1:] != tokens[:-1])])
        return pa.RecordBatch.from_arrays([*(pa.array(t[first].view(np.int64)) for t in (before, tokens)), pa.array(np.diff(np.r_[first, len(tokens)]))], ["history", "token", "n"])

    parts: list[np.ndarray] = []
    for batch in batches:
        data, offsets = raw_texts(batch.column("text"))
        for i, j in slices(offsets):
            parts.append(token_rows(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])[0])
            if sum(map(len, parts)) > _COUNTED_AT_ONCE:
                yield sums(parts)
                parts = []
    if parts:
        yield sums(parts)


@dataclass
class Automaton:
    """The part of the automaton that every task holds.

    ``words`` (sorted) have their log10 ``shares``, without ``norm``, and ``failures``. A text
    that takes one of ``arcs`` (sorted keys) gains so much over failure and share. ``known``
    has a bit for the first KNOWN_BITS of each arc's key.
    """

    words: np.ndarray
    shares: np.ndarray
    failures: np.ndarray
    arcs: np.ndarray
    gains: np.ndarray
    known: np.ndarray
    norm: float

    def read(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each token: whether its word is held, whether its arc is held or does not exist, its
        log10 share, and its log10 probability after the token before it. What is not held
        counts 0 in them."""
        keys = arc_keys(tokens)
        word, arc, before = _find(self.words, tokens), _find(self.arcs, keys), _find(self.words, histories(tokens))
        share, place = np.r_[self.shares, 0.0][word] - self.norm, keys >> np.uint64(64 - KNOWN_BITS)
        none = (self.known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 0
        return word >= 0, (arc >= 0) | none, share, share + np.r_[self.failures, 0.0][before] + np.r_[self.gains, 0.0][arc]


def _find(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in ``values`` (sorted), or -1."""
    at = np.searchsorted(values, wanted)
    return np.where(np.r_[values, np.uint64(0)][at] == wanted, np.where(at < len(values), at, -1), -1)


def weigh(counts: DataFrame, pairs: DataFrame, total: int, distinct: int) -> DataFrame:
    """All states and arcs (key, n, is_word, weight) from the counts of tokens and pairs.

    A word weighs its log10 share, without the norm, and its failure; an arc what it gains over
    them. So the probabilities after every history sum to 1.
    """
    own = counts.select(F.col("token").alias("history"), F.col("n").alias("seen"))
    chance, share = (F.col("n") - DISCOUNT) / F.col("seen"), (F.col("following") + 1) / (total + distinct + 1)
    arcs = pairs.join(own, "history").join(counts.withColumnRenamed("n", "following"), "token")
    arcs = stored(arcs.select("history", "token", "n", chance.alias("chance"), share.alias("share")), "arcs")
    left = lambda c: F.greatest(1 - F.sum(c), F.lit(1e-12))
    failures = arcs.groupBy("history").agg(F.log10(left("chance") / left("share")).alias("failure"))
    gain = F.log10("chance") - F.log10("share") - F.col("failure")
    failure = F.coalesce("failure", F.lit(0.0))
    words = counts.join(failures.withColumnRenamed("history", "token"), "token", "left")
    return words.select(F.col("token").alias("key"), "n", F.lit(True).alias("is_word"), (F.log10(F.col("n") + 1) + failure).alias("weight")).unionByName(
        arcs.join(failures, "history").select(_arc_key().alias("key"), "n", F.lit(False).alias("is_word"), gain.alias("weight"))
    )


def known_keys(keys: DataFrame) -> np.ndarray:
    """A bitmap of the first KNOWN_BITS of every ``key``, put together in parts of 4 KB."""
    place = F.shiftrightunsigned("key", 64 - KNOWN_BITS) + 1
    placed = keys.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).repartition("part")
    bits = np.zeros(1 << (KNOWN_BITS - 3), np.uint8)
    for row in placed.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        bits[(row.part - 1) * len(row.bits) : row.part * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def least_count(arcs: DataFrame, share: float) -> float:
    """The smallest ``n`` that at most 1 / ``share`` arcs reach; few counts differ, so they are added up in one task."""
    reach = F.sum("arcs").over(Window.orderBy(F.desc("n")))
    found = arcs.groupBy("n").agg(F.count("*").alias("arcs")).select("n", reach.alias("reach")).where(F.col("reach") * share <= 1)
    least = found.agg(F.min("n")).first()[0]
    return np.inf if least is None else least


def train(texts: DataFrame, word_share: float = WORD_SHARE, pair_share: float = PAIR_SHARE) -> tuple[Automaton, DataFrame, int]:
    """The part of the automaton that tasks hold, all of it as a table, and the number of tokens.

    ``texts`` has one column, text; all of it is counted. Tasks hold the words that make up
    ``word_share`` of all tokens or more, and the 1 / ``pair_share`` most frequent arcs. The
    shares decide only where the work is done, not the scores.
    """
    counts = texts.mapInArrow(lambda b: _counted(b, False), "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    counts = stored(counts, "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pairs = texts.mapInArrow(lambda b: _counted(b, True), "history bigint, token bigint, n bigint").groupBy("history", "token").agg(F.sum("n").alias("n"))
    weights = stored(weigh(counts, pairs.where(F.col("n") >= MIN_PAIRS), total, distinct), "automaton")

    def often(is_word: bool, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        held = weights.where((F.col("is_word") == is_word) & (F.col("n") >= least)).select("key", "n", "weight").toArrow()
        keys = held["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return keys[order], np.log10(held["n"].to_numpy()[order] + 1.0), held["weight"].to_numpy()[order]

    (words, shares, weight), (arcs, _, gains) = often(True, total * word_share), often(False, least_count(weights.where("not is_word"), pair_share))
    return Automaton(words, shares, weight - shares, arcs, gains, known_keys(weights.where("not is_word")), float(np.log10(total + distinct + 1))), weights, total


def score(docs: DataFrame, model: Automaton, weights: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_tokens, n_known (tokens seen in training), base_score (log10 probability by
    single tokens) and score (by the automaton) of every row of ``docs``.

    Case of A-Z is ignored. A NULL or empty text is one END. Repeated rows and keys keep their
    own rows; other columns are not carried.
    """
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    sums = ["rows", "n_tokens", "n_known", "base_score", "score"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each document, and one for each word and arc that the task doesn't hold."""
        for batch in batches:
            data, offsets = raw_texts(batch.column("text"))
            for i, j in slices(offsets):
                tokens, firsts = token_rows(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                word, arc, share, chance = model.read(tokens)
                docs = np.repeat(np.arange(j - i), np.diff(firsts))
                # Every token is also the history of one other, so a word's weight holds its failure.
                asked, owner = np.r_[tokens[~word], arc_keys(tokens)[~arc]], np.r_[docs[~word], docs[~arc]]
                order = np.lexsort((asked, owner))
                asked, owner = asked[order], owner[order]
                first = np.flatnonzero(np.r_[True, (asked[1:] != asked[:-1]) | (owner[1:] != owner[:-1])][: len(asked)])
                prints, own = np.asarray(batch.column("print"))[i:j], np.r_[np.arange(j - i), owner[first]]
                known, base, total = (np.add.reduceat(values, firsts[:-1], dtype=float) for values in (word, share, chance))
                columns = [np.ones(j - i, np.int64), np.diff(firsts), known.astype(np.int64), base, total]
                whole = pa.StructArray.from_arrays([pa.array(c) for c in columns], sums)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc").take(pa.array(own + i)), pa.array(prints[own]),
                    pa.array(np.r_[prints, asked[first].view(np.int64)]),  # sums join nothing, wherever they go
                    pa.array(np.r_[np.zeros(j - i, np.int64), np.diff(np.r_[first, len(asked)])]),
                    pa.concat_arrays([whole, pa.nulls(len(first), whole.type)]),
                ], ["doc", "print", "key", "n", "sums"])

    found = rows.mapInArrow(read, f"doc {kind}, print bigint, key bigint, n bigint, sums struct<rows bigint, n_tokens bigint, n_known bigint, base_score double, score double>")
    seen = found.join(weights.withColumnRenamed("n", "seen"), "key", "left")
    words = F.when(F.col("is_word"), F.col("n"))
    each = lambda whole, part: (F.sum(f"sums.{whole}") + F.coalesce(F.sum(part), F.lit(0))) / F.sum("sums.rows")  # equal rows have equal sums
    summed = seen.groupBy("doc", "print").agg(
        F.sum("sums.rows").cast("int").alias("rows"),
        (F.sum("sums.n_tokens") / F.sum("sums.rows")).cast("bigint").alias("n_tokens"),
        each("n_known", words).cast("bigint").alias("n_known"),
        each("base_score", words * F.log10(F.col("seen") + 1)).alias("base_score"),
        each("score", F.col("n") * F.col("weight")).alias("score"),
    )
    return summed.select(F.col("doc").alias(key), "n_tokens", "n_known", "base_score", "score", F.explode(F.sequence(F.lit(1), "rows"))).drop("col")


def _held_out(folds: int = 7, fold: int = 2) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def document_log_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document, the model learnt from six sevenths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model, weights, total = train(docs.where(~_held_out()).select("text"))
    return score(docs, model, weights).select(
        "doc_id", _held_out().alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
