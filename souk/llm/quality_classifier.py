"""Text quality scores from gradient-boosted trees over document statistics.

Statistics are computed for many documents at once. Trees are grown on histograms of
binned values and flattened into arrays: node i's children are 2i + 1 and 2i + 2, so one
numpy step moves every document one level down.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.tokens import Words, raw_texts, slices

TRAINING_ROWS = 20_000
TREES = 80
DEPTH = 4
BINS = 64
RATE = 0.15
SHRINK = 1.0
THRESHOLD = 0.3

FEATURES = (
    "bytes", "words", "word length", "longest word", "spaces", "capitals", "digits", "punctuation", "symbols",
    "other scripts", "words per line", "distinct words", "most frequent word", "repeated pairs", "repeated fives", "stops",
)


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256)
    table[list(characters.encode())] = 1
    return table


_CLASSES = [
    _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    _table("0123456789"),
    _table(".,;:!?'\"()-"),
    _table("#*$%&|<>{}[]\\^~=+_@/"),
    (np.arange(256) >= 0x80).astype(float),
]


def _repeats(hashes: np.ndarray, docs: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per document: hashes that occurred before in it, and the most frequent one's count."""
    order = np.lexsort((hashes, docs))
    h, d = hashes[order], docs[order]
    first = np.ones(len(h), bool)
    first[1:] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
    runs = np.diff(np.append(np.flatnonzero(first), len(h)))
    most = np.zeros(rows)
    np.maximum.at(most, d[first], runs)
    return np.bincount(d[~first], minlength=rows), most


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The FEATURES of each document, one row each; all 0 for an empty text."""
    rows, size = len(offsets) - 1, np.diff(offsets)
    words = Words(data, offsets)
    sums = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values)])[offsets])
    n, chars = np.maximum(words.counts, 1), np.maximum(size, 1)
    lengths = words.ends - words.starts
    longest = np.zeros(rows)
    np.maximum.at(longest, words.docs, lengths)
    in_words = np.bincount(words.docs, lengths, minlength=rows)
    classes = [sums(c[data]) / chars for c in _CLASSES]
    again, most = _repeats(words.hashes, words.docs, rows)
    pairs, fives = (_repeats(h, words.docs[at], rows)[0] for h, at in (words.shingles(2), words.shingles(5)))
    lines = sums(data == 0x0A) + 1
    stops = np.bincount(words.docs[data[words.ends - 1] == 0x2E], minlength=rows)
    columns = [
        np.log1p(size), np.log1p(words.counts), in_words / n, longest, (size - in_words) / chars, *classes,
        words.counts / lines, (words.counts - again) / n, most / n, pairs / n, fives / n, stops / n,
    ]
    return np.stack(columns, axis=1)


def _all_statistics(column: pa.Array) -> np.ndarray:
    data, offsets = raw_texts(column)
    found = [statistics(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]) for i, j in slices(offsets)]
    return np.concatenate(found) if found else np.zeros((0, len(FEATURES)))


@dataclass
class Trees:
    """Trees as arrays of shape (trees, nodes): the feature and threshold of each inner node,
    and the value of each leaf. ``start`` is the score before the first tree."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < len(feature):  # all rows are on the same level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaves[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH, bins: int = BINS, rate: float = RATE) -> Trees:
    """Boost ``trees`` trees of ``depth`` levels on the log loss.

    Without labels of both kinds there is nothing to learn: every score is then the smoothed
    share of label 1 (0.5 for no rows at all).
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        return Trees(start, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)], axis=1)
    total, built = np.full(len(y), start), []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        feature, threshold, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        cut_bin = np.full(inner, bins)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            for f in range(x.shape[1]):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, w, count * bins).reshape(count, bins).cumsum(axis=1) for w in (slope, bend))
                value = lambda a, b: a * a / (b + SHRINK)
                gain = value(g, h) + value(g[:, -1:] - g, h[:, -1:] - h) - value(g[:, -1:], h[:, -1:])
                gain[:, len(cuts[f]) :] = 0
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(count), at] > best)
                best[better] = gain[better, at[better]]
                feature[first + better], cut_bin[first + better] = f, at[better]
                threshold[first + better] = [cuts[f][k] for k in at[better]]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > cut_bin[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + SHRINK)
        total += leaves[leaf]
        built.append((feature, threshold, leaves))
    return Trees(start, *map(np.array, zip(*built)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", most_rows: int = TRAINING_ROWS) -> Trees:
    """Fit on the statistics of labelled documents: on all of them, or if there are more than
    ``most_rows``, on as many, drawn by a hash of the key.

    Rows with a NULL key, label or no document are not used. Only ``text`` is read from
    ``docs``. Bounded by ``most_rows``, the drawn labels are sent to the documents and their
    statistics to the caller.
    """
    drawn = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("key"), "key", "label")
        .limit(most_rows)
    )
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(drawn), "key").select("text", "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _all_statistics(batch.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "x"])

    rows = labelled.mapInArrow(measure, "label double, x array<double>").toPandas()
    # A fixed order, so that the model doesn't depend on which task ended first.
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    order = np.lexsort((rows["label"], *x.T))
    return fit(x[order], rows["label"].to_numpy()[order])


def score(docs: DataFrame, model: Trees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and score (0 to 1, higher: label 1 likelier) of every row of ``docs``.

    NULL and empty texts have statistics of 0 and are scored as such. Other columns are not
    carried, so their names cannot clash.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(model.scores(_all_statistics(batch.column("text"))))], [key, "score"])

    return rows.mapInArrow(apply, f"`{key}` {rows.schema['key'].dataType.simpleString()}, score double")


def _held_out(key: str = "doc_id", folds: int = 5) -> Column:
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == 0


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score(docs, train(docs, labels.where(~_held_out())))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
