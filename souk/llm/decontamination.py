"""Find benchmark items copied into documents, exactly or with small edits.

Items and documents are compared as words. A window begins at every word of both, and walks
through its text by the CGK random walk: windows that differ by few edits fall back into
step, so a small edit distance becomes a small Hamming distance between what they write.
Each repeat samples a few steps of that walk and looks the document's windows up in the
buckets of the items' windows. A hit tells where in the document the item would begin; an
item-sized stretch with hits for a fair share of the item's windows is then verified by
exact edit distance. Items of a few words are only looked up as they stand, since edits
would turn them into ordinary text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.tokens import Words, mix, raw_texts, slices

MAX_EDITS = 0.2
MIN_WORDS = 8  # shorter items must match exactly
STEPS = 8  # of the walk, from which each repeat samples
SAMPLED = 4
REPEATS = 8
HIT_SHARE = 0.04  # of the windows that edits leave, over all repeats; a tenth and more is usual
BLOCK_BYTES = 4 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def sampled_steps(repeat: int) -> np.ndarray:
    """Which steps of the walk this repeat compares."""
    return np.sort(np.argsort(mix(np.arange(1, STEPS + 1, dtype=np.uint64) + np.uint64((repeat + 1) << 32)))[:SAMPLED])


def sampled_windows(words: np.ndarray, ends: np.ndarray, repeat: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket and first word of the windows that begin at each of ``words``.

    In each step a window writes its current word, and a coin drawn from that word and the
    step tells whether it moves on to the next; its bucket is made of the sampled steps.
    ``ends`` tells where each word's text ends. Windows that run past it are left out, as are
    those that moved on by under two words: one or two words tell no text from another.
    """
    begins, padded = np.arange(len(words)), np.r_[words, np.zeros(STEPS, np.uint64)]
    coins = mix(padded ^ mix(np.full(1, repeat + 1, np.uint64))).astype(np.uint8)
    at, bucket, sampled = begins.copy(), np.zeros(len(words), np.uint64), sampled_steps(repeat)
    for step in range(sampled[-1] + 1):
        if step in sampled:
            bucket = (bucket ^ padded.take(at)) * _SPREAD
        if step < sampled[-1]:
            at += (coins.take(at) >> np.uint8(step)) & np.uint8(1)
    whole = np.flatnonzero((at < ends) & (at >= begins + 2))
    return bucket[whole], whole


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The least edits that turn ``item`` into some stretch of ``text``, and that stretch."""
    columns = np.arange(len(text) + 1)
    cost, begin = np.zeros(len(text) + 1, np.int64), columns.copy()
    for i, word in enumerate(item, 1):
        step = cost[:-1] + (text != word)
        skip = cost[1:] + 1
        best = np.concatenate([[i], np.minimum(step, skip)])
        source = np.concatenate([[0], np.where(step <= skip, begin[:-1], begin[1:])])
        # Insertions run along the row: best[j] = min over k <= j of best[k] + j - k.
        from_column = np.maximum.accumulate(np.where(best - columns == np.minimum.accumulate(best - columns), columns, 0))
        cost, begin = best[from_column] + columns - from_column, source[from_column]
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end


class Items:
    """The benchmark's words, and its windows in the buckets of each repeat."""

    def __init__(self, ids: list[int], texts: list[str], max_edits: float, repeats: int):
        data, offsets = raw_texts(pa.array(texts, pa.string()))
        found = Words(data, offsets)
        keep = np.flatnonzero(found.counts >= MIN_WORDS)
        self.ids, self.firsts, self.lengths = [ids[i] for i in keep], found.firsts[keep], found.counts[keep]
        self.words, self.edits = found.hashes, np.floor(self.lengths * max_edits).astype(int)
        self.least_hits = np.maximum(2, np.ceil(HIT_SHARE * repeats * (self.lengths - self.edits)).astype(int))
        rows = np.full(len(texts), -1)
        rows[keep] = np.arange(len(keep))
        self.buckets = []  # for each repeat: sorted buckets, their items and places in them, and a filter
        for repeat in range(repeats):
            bucket, at = sampled_windows(found.hashes, found.firsts[found.docs + 1], repeat)
            item = rows[found.docs[at]]
            order = np.argsort(bucket, kind="stable")
            order = order[item[order] >= 0]
            bucket, item, at = bucket[order], item[order], at[order]
            filled = np.zeros(1 << _FILTER_BITS, bool)
            filled[bucket >> np.uint64(64 - _FILTER_BITS)] = True
            self.buckets.append((bucket, item, at - self.firsts[item], filled))
        self.short = []  # number of words, sorted hashes and their items
        for n in range(1, MIN_WORDS):
            rows = np.flatnonzero(found.counts == n)
            if len(rows):
                hashes, starts = found.shingles(n)
                own = hashes[np.searchsorted(starts, found.firsts[rows])]
                order = np.argsort(own, kind="stable")
                self.short.append((n, own[order], len(self.ids) + order))
                self.ids += [ids[i] for i in rows]

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, document and the word where the item would begin, for each pair of windows in one bucket."""
        ends, found = words.firsts[words.docs + 1], [np.zeros((3, 0), int)]
        for repeat, (buckets, items, places, filled) in enumerate(self.buckets):
            bucket, at = sampled_windows(words.hashes, ends, repeat)
            maybe = np.flatnonzero(filled.take((bucket >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)))
            bucket, at = bucket[maybe], at[maybe]
            low = np.searchsorted(buckets, bucket, "left")
            counts = np.searchsorted(buckets, bucket, "right") - low
            entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at = np.repeat(at, counts)
            found.append(np.stack([items[entry], words.docs[at], at - places[entry]]))
        return tuple(np.concatenate(found, axis=1))


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text", max_edits: float = MAX_EDITS, repeats: int = REPEATS) -> DataFrame:
    """Each document and benchmark item that it contains, with the best match.

    Returns ``key``, ``item_key``, n_edits, first_word and end_word (the stretch of the
    document, in words from 0). Case of A-Z is ignored. Items of under ``MIN_WORDS`` words
    match only as whole sequences of equal words, at their first place; NULL and empty texts
    match nothing. Repeated rows of ``docs`` repeat their result. Other columns are not carried.

    The benchmark is a query set: it travels to the tasks in blocks of ``BLOCK_BYTES`` of
    text, and the documents are read once for each block, without a shuffle.
    """
    items = benchmark.select(F.col(item_key).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type, item_type = rows.schema["key"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        index = Items(part["item"].tolist(), part["text"].tolist(), max_edits, repeats)
        leaks = rows.mapInArrow(_searcher(index, [key, item_key, "n_edits", "first_word", "end_word"]), f"`{key}` {key_type}, `{item_key}` {item_type}, n_edits int, first_word bigint, end_word bigint")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def _searcher(index: Items, names: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw_texts(batch.column("text"))
            keys, out = batch.column("key"), []
            for i, j in slices(offsets):
                words = Words(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                out += [(i + row, *rest) for row, *rest in _matches(index, words)]
            if out:
                rows, items, *numbers = zip(*out)
                columns = [keys.take(pa.array(rows)), pa.array([index.ids[x] for x in items])]
                kinds = (pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, numbers, kinds)], names=names)

    return search


def _stretches(index: Items, items: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Item, document, and the first and last word where the item may begin, wherever enough hits agree.

    Edits move the place that a hit tells by one word each, so the hits of one match differ by
    no more than the allowed edits. Places that follow each other that closely make one stretch.
    """
    if not len(starts):
        return
    span = starts.max() - starts.min() + index.edits.max() + 1
    place = (docs * len(index.ids) + items) * span + starts - starts.min()
    order = np.argsort(place, kind="stable")
    place, items, docs, starts = place[order], items[order], docs[order], starts[order]
    first, end = np.arange(len(place)), np.searchsorted(place, place + index.edits[items], "right")
    full = end - first >= index.least_hits[items]
    inside = np.zeros(len(place) + 1, int)
    np.add.at(inside, first[full], 1)
    np.add.at(inside, end[full], -1)
    kept = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
    if len(kept):
        begins = np.flatnonzero(np.r_[True, np.diff(place[kept]) > index.edits[items[kept[1:]]]])
        for a, b in zip(kept[begins], kept[np.r_[begins[1:], len(kept)] - 1]):
            yield int(items[a]), int(docs[a]), int(starts[a]), int(starts[b])


def _matches(index: Items, words: Words) -> list[tuple[int, int, int, int, int]]:
    """(document row, item row, edits, first word, end word) of every verified match."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for item, doc, low, high in _stretches(index, *index.hits(words)):
        length, allowed, first = index.lengths[item], index.edits[item], words.firsts[doc]
        begin, end = max(first, low - 2 * allowed), min(words.firsts[doc + 1], high + length + 2 * allowed)
        own, text = index.words[index.firsts[item] : index.firsts[item] + length], words.hashes[begin:end]
        if np.isin(own, text).sum() < length - allowed:  # each word not there costs an edit
            continue
        edits, a, b = edit_distance_within(own, text)
        match = (edits, int(begin + a - first), int(begin + b - first))
        if edits <= allowed and match < best.get((doc, item), (length,)):
            best[doc, item] = match
    for n, own, ids in index.short:
        hashes, at = words.shingles(n)
        low, high = np.searchsorted(own, hashes, "left"), np.searchsorted(own, hashes, "right")
        held = np.flatnonzero(high > low)
        _, once = np.unique(np.stack([words.docs[at[held]], low[held]]), axis=1, return_index=True)
        for k in held[once]:
            doc = words.docs[at[k]]
            first = int(at[k] - words.firsts[doc])
            best.update({(doc, item): (0, first, first + n) for item in ids[low[k] : high[k]]})
    return [(int(doc), int(item), *match) for (doc, item), match in sorted(best.items())]


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that contain no benchmark item.

    Rows are judged by their key: rows with a NULL key always stay.
    """
    return docs.join(find_leaks(docs, benchmark, key, text).select(key).distinct(), key, "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents that contain benchmark items."""
    return find_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
