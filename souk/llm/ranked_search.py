"""Ranked lexical search: the best documents of every query text, by term impacts.

A document is a sparse vector of term impacts, a query one of term weights; the score is
their inner product. As in LEMP, documents are ordered by the length of their vectors and cut
into buckets. A query skips a bucket, and all later ones, once its own length times the
bucket's cannot reach its threshold (Cauchy-Schwarz); inside a bucket the exact part of the
query's heaviest coordinates, plus the same bound on the rest, drops most documents. What is
left is scored exactly, in integers.

The longest vectors are searched first. Their best scores are every task's first thresholds
for all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.components import stored
from souk.llm.tokens import Windows, raw_texts, slices

QUERY_BYTES = 4 << 20  # query text searched for in one pass over the documents
BUCKET = 1024  # documents of about equal length that are bounded together
LONGEST = 0.02  # share of documents searched first, for the thresholds
BATCH_TERMS = 4 << 20  # impacts held at once by a task
HEAVY = 0.7  # share of a query's squared length in its exactly scored coordinates

_IN_TERM = np.ones(256, bool)
_IN_TERM[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False


def terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of some text each, with the hash and row of every term in them.

    A term is a run of digits, ASCII letters (case folded) and non-ASCII characters.
    """
    data, offsets = raw_texts(column)
    for first, last in slices(offsets):
        ends = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        # A separator at every end keeps terms from crossing rows.
        inside = np.zeros(len(part) + last - first, bool)
        rows = np.repeat(np.arange(last - first), np.diff(ends))
        inside[np.arange(len(part)) + rows] = _IN_TERM[part]
        turns = np.flatnonzero(np.diff(np.r_[False, inside, False].view(np.int8)))
        starts, stops = turns[::2], turns[1::2]
        row = np.searchsorted(ends[1:] + np.arange(last - first), starts, "right")
        yield first, last, Windows(part, fold_case=True).hashes(starts - row, stops - row), row


class Queries:
    """Weighted term vectors of a block of query texts.

    ``vocabulary`` has the hashes of all their terms, ascending. Query i has the terms
    ``at[ends[i]:ends[i+1]]``, ``times`` occurrences of each.
    """

    def __init__(self, texts: list[str | None]):
        hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, found, row in terms(pa.array(texts, pa.string())):
            hashes.append(found)
            rows.append(row + first)
        self.vocabulary, at = np.unique(np.concatenate(hashes), return_inverse=True)
        n = max(1, len(self.vocabulary))
        codes, self.times = np.unique(np.concatenate(rows) * n + at, return_counts=True)
        self.at, self.ends = codes % n, np.searchsorted(codes // n, np.arange(len(texts) + 1))

    def weigh(self, weights: np.ndarray) -> None:
        self.weights = self.times * weights[self.at]

    def __len__(self) -> int:
        return len(self.ends) - 1


def _count_terms(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row: all its terms, and how often each term of the vocabulary occurs."""
        n = max(1, len(vocabulary))
        for batch in batches:
            for first, last, hashes, rows in terms(batch.column("text")):
                at = np.minimum(np.searchsorted(vocabulary, hashes), n - 1)
                known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                codes, times = np.unique(rows[known] * n + at[known], return_counts=True)
                ends = pa.array(np.searchsorted(codes // n, np.arange(last - first + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (codes % n, times)]
                sizes = pa.array(np.bincount(rows, minlength=last - first))
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(first, last - first), sizes, *lists], ["key", "n_terms", "at", "times"])

    return count


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows of the task hold each vocabulary term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(batch.column("at").flatten().to_numpy(), minlength=len(total))
        found[: len(total)] += total
        total = found
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "docs"])


class Documents:
    """Impact vectors, longest first: document i has ``at`` and ``impacts`` from ``ends[i]``."""

    def __init__(self, rows: pa.Table, all_docs: int, all_terms: int):
        column = lambda name: rows.column(name).combine_chunks()
        sizes = column("n_terms").to_numpy()
        counts = column("at").value_lengths().to_numpy().astype(np.int64)
        at, times = (column(name).flatten().to_numpy().astype(np.int64) for name in ("at", "times"))
        damping = 100 - 75 + (75 * sizes * all_docs) // max(1, all_terms)
        impacts = (1_000_000_000 * times) // (1000 * times + 8 * np.repeat(damping, counts))
        starts = np.cumsum(counts) - counts
        squares = np.r_[0.0, np.cumsum(impacts.astype(float) ** 2)]
        length = np.sqrt(squares[starts + counts] - squares[starts])
        order = np.argsort(-length, kind="stable")
        self.keys, self.lengths = column("key").to_numpy()[order], length[order]
        counts = counts[order]
        self.ends = np.r_[0, np.cumsum(counts)]
        take = np.repeat(starts[order] - self.ends[:-1], counts) + np.arange(self.ends[-1])
        self.at, self.impacts = at[take], impacts[take]


class Bucket:
    """Neighbouring documents of the order, their impacts listed by term."""

    def __init__(self, docs: Documents, first: int, last: int):
        here = slice(docs.ends[first], docs.ends[last])
        rows = np.repeat(np.arange(last - first), np.diff(docs.ends[first : last + 1]))
        order = np.argsort(docs.at[here], kind="stable")
        self.at, self.rows, self.impacts = docs.at[here][order], rows[order], docs.impacts[here][order]
        self.keys, self.lengths = docs.keys[first:last], docs.lengths[first:last]

    def _meet(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all impacts of the terms ``at``, and for each which term it has."""
        starts, stops = np.searchsorted(self.at, at), np.searchsorted(self.at, at, "right")
        sizes = stops - starts
        which = np.repeat(np.arange(len(at)), sizes)
        return np.arange(len(which)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes), which

    def candidates(self, at: np.ndarray, weights: np.ndarray, threshold: float) -> np.ndarray:
        """Documents that may reach ``threshold``: their exact score on the query's heaviest
        coordinates plus a Cauchy-Schwarz bound on all others."""
        order = np.argsort(-weights)
        squares = np.cumsum(weights[order].astype(float) ** 2)
        heavy = order[: np.searchsorted(squares, HEAVY * squares[-1]) + 1]
        where, which = self._meet(at[heavy])
        rows, impacts = self.rows[where], self.impacts[where].astype(float)
        exact = np.bincount(rows, impacts * weights[heavy][which], len(self.keys))
        left = np.maximum(self.lengths**2 - np.bincount(rows, impacts**2, len(self.keys)), 0)
        rest = np.sqrt(max(squares[-1] - squares[len(heavy) - 1], 0) * left)
        return np.flatnonzero((exact + rest) * (1 + 1e-9) + 1 >= threshold)

    def score(self, at: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Exact scores of ``rows``."""
        place = np.full(len(self.keys), -1)
        place[rows] = np.arange(len(rows))
        where, which = self._meet(at)
        to = place[self.rows[where]]
        scores = np.zeros(len(rows), np.int64)
        np.add.at(scores, to[to >= 0], (self.impacts[where] * weights[which])[to >= 0])
        return scores


def _search(queries: Queries, floors: np.ndarray, all_docs: int, all_terms: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    lengths = np.array([np.sqrt((queries.weights[a:b].astype(float) ** 2).sum()) for a, b in zip(queries.ends, queries.ends[1:])])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's ``k`` best documents of each query that reach the query's floor."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        thresholds = floors.astype(np.int64)

        def visit(docs: Documents) -> None:
            for first in range(0, len(docs.keys), BUCKET):
                open_ = np.flatnonzero(lengths * docs.lengths[first] * (1 + 1e-9) + 1 >= thresholds)
                if not len(open_):
                    return
                bucket = Bucket(docs, first, min(first + BUCKET, len(docs.keys)))
                for q in open_:
                    at, weights = (x[queries.ends[q] : queries.ends[q + 1]] for x in (queries.at, queries.weights))
                    if not len(at):
                        continue
                    rows = bucket.candidates(at, weights, thresholds[q])
                    scores = bucket.score(at, weights, rows)
                    good = scores >= thresholds[q]
                    scores, keys = np.r_[best[q][0], scores[good]], np.r_[best[q][1], bucket.keys[rows[good]]]
                    top = np.lexsort((keys, -scores))[:k]
                    best[q] = scores[top], keys[top]
                    if len(top) == k:
                        thresholds[q] = max(thresholds[q], scores[top[-1]])

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += len(batch.column("at").flatten())
            if size > BATCH_TERMS:
                visit(Documents(pa.Table.from_batches(held), all_docs, all_terms))
                held, size = [], 0
        if held:
            visit(Documents(pa.Table.from_batches(held), all_docs, all_terms))
        found = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in best])
        columns = [found, *[np.concatenate([b[i] for b in best]) if best else np.zeros(0, np.int64) for i in (1, 0)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "key", "score"])

    return search


def _search_block(texts: list[str | None], rows: DataFrame, k: int) -> DataFrame:
    """Query (its position in ``texts``), key, score and rank of the ``k`` best rows of each."""
    spark = rows.sparkSession
    queries = Queries(texts)
    vectors = stored(rows.mapInArrow(_count_terms(queries.vocabulary), "key bigint, n_terms bigint, at array<int>, times array<int>"), "term-counts")
    filled, all_terms = vectors.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # One row for each term of the queries at most, and their texts are bounded.
    held = vectors.select("at").mapInArrow(_holders, "term int, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))
    weights = np.full(len(queries.vocabulary), 0, np.int64)
    for term, weight in held.select("term", F.floor(1000 * F.log((2 * F.lit(filled) + 2) / (2 * F.col("docs") + 1)))).collect():
        weights[term] = weight
    queries.weigh(weights)

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("key"))

    def best(part: DataFrame, floors: np.ndarray) -> DataFrame:
        found = part.mapInArrow(_search(queries, floors, filled, all_terms, k), "query bigint, key bigint, score bigint")
        return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)

    # Vectors of many query terms tend to be the longest, so their number stands for the length.
    (cut,) = vectors.agg(F.percentile_approx(F.size("at"), 1 - LONGEST)).first()
    is_long = F.size("at") > F.lit(cut or 0)
    holds = vectors.where((F.size("at") > 0) & F.col("key").isNotNull())
    parts = max(1, int(filled * LONGEST) // (4 * BUCKET))
    first = stored(best(holds.where(is_long).coalesce(parts), np.ones(len(queries), np.int64)), "longest")
    floors = np.ones(len(queries), np.int64)
    for query, score in first.where(F.col("rank") == k).select("query", "score").collect():
        floors[query] = score
    both = first.drop("rank").unionByName(best(holds.where(~is_long), floors).drop("rank"))
    return both.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def rank_documents(queries: DataFrame, docs: DataFrame, k: int = 10, query_key: str = "item_id", key: str = "doc_id", text: str = "text", block_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best rows of ``docs`` for each row of ``queries``; both have ``text``.

    Returns ``query_key``, rank (from 1), ``key`` and score; equal scores rank by ascending key,
    and only scores above 0 count. The score follows BM25 in integers. ``docs`` keys are bigint.
    A NULL or empty text has no terms: such queries return nothing, such rows are never
    returned, and rows with a NULL key only count in the statistics. Repeated queries are each
    answered, repeated rows each ranked. Other columns are not carried.

    Queries are a stated set: they are read to the driver in blocks of ``block_bytes``, and each
    block is one pass over ``docs``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).alias("id"), F.col(text).alias("text"))
    kind = asked.schema["id"].dataType.simpleString()
    found = [spark.createDataFrame([], f"`{query_key}` {kind}, rank int, `{key}` bigint, score bigint")]
    for ids, texts in _blocks(asked, block_bytes):
        names = spark.createDataFrame([*enumerate(ids)], f"query bigint, id {kind}")
        best = _search_block(texts, rows, k).join(F.broadcast(names), "query")
        found.append(best.select(F.col("id").alias(query_key), "rank", F.col("key").alias(key), "score"))
    return reduce(DataFrame.unionByName, found)


def _blocks(asked: DataFrame, most: int) -> Iterator[tuple[list, list[str | None]]]:
    ids, texts, size = [], [], 0
    for row in asked.toLocalIterator():
        length = len((row.text or "").encode())
        if ids and size + length > most:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(row.id)
        texts.append(row.text)
        size += length
    if ids:
        yield ids, texts


def benchmark_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{source_dir}/benchmark.parquet"), spark.read.parquet(f"{source_dir}/documents.parquet"))
