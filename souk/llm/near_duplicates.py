"""Groups of near-duplicate documents by the overlap of their five-word shingles.

Each distinct shingle set gets minima under many universal hash functions. Sets that agree
on a band of minima are candidates, and chains of candidates form coarse groups. Within a
group, pairs whose signatures agree enough are confirmed on their full sets, and the
confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import connected_components, stored
from souk.llm.groups import whole_groups
from souk.llm.tokens import Words, mix, raw_texts, slices

SHINGLE = 5
BANDS, BAND_ROWS = 32, 8  # misses a pair at 0.85 once in 26,000, at 0.8 once in 360
MARGIN = 0.11  # five standard deviations of a signature's estimate at 0.85
BLOCK_DOCS = 2048

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(5001, BANDS * BAND_ROWS + 5001, dtype=np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document, in order, and where each document's begin.

    A document of fewer than ``n`` words has its whole sequence as one shingle.
    """
    words = Words(data, offsets)
    hashes, at = words.shingles(n)
    docs = words.docs[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    whole = [mix(np.sum(words.hashes[a : a + k] * _FACTORS[:k], keepdims=True) + np.uint64(k))[0] for a, k in zip(words.firsts[short], words.counts[short])]
    hashes, docs = np.concatenate([hashes, np.array(whole, np.uint64)]), np.concatenate([docs, short])
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    return hashes[first], np.searchsorted(docs[first], np.arange(len(offsets)))


def signatures(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Minima of each non-empty set under every hash function, one row each."""
    starts = firsts[:-1][np.diff(firsts) > 0]
    out = np.empty((len(starts), len(_FACTORS)), np.uint32)
    for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        if len(starts):
            out[:, k] = np.minimum.reduceat(hashes * factor + offset, starts) >> np.uint64(32)
    return out


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text) -> (key, n_shingles, set_a, set_b, bands); equal sets have equal set_a, set_b."""
    names = ["key", "n_shingles", "set_a", "set_b", "bands"]
    for batch in batches:
        data, offsets = raw_texts(batch.column("text"))
        for i, j in slices(offsets):
            hashes, firsts = shingle_sets(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            sizes = np.diff(firsts)
            full = sizes > 0
            minima = signatures(hashes, firsts).astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
            keys = np.zeros((len(minima), BANDS), np.uint64)
            for r in range(BAND_ROWS):
                keys = mix(keys ^ minima[:, :, r]) + np.uint64(r)
            bands = np.zeros((j - i, BANDS), np.int64)
            bands[full] = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            prints = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(h)])[firsts]).view(np.int64) for h in (hashes, mix(hashes))]
            lists = pa.ListArray.from_arrays(np.arange(j - i + 1, dtype=np.int32) * BANDS, bands.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("key").slice(i, j - i), pa.array(sizes), *map(pa.array, prints), lists], names)


def links_within(ids: list, hashes: np.ndarray, firsts: np.ndarray, percent: int) -> list[tuple]:
    """Pairs that connect all documents of a group whose sets overlap by ``percent`` or more.

    A pair is skipped once other links connect it. Signatures rule out pairs far below the
    threshold; the rest are compared on their full sets.
    """
    sizes, minima, root, links = np.diff(firsts), signatures(hashes, firsts), np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        small, large = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
        rest = rest[(100 * small >= percent * large) & (root[rest] != root[i])]
        alike = (minima[rest] == minima[i]).mean(axis=1)
        near = alike >= percent / 100 - MARGIN
        for j in rest[near][np.argsort(-alike[near], kind="stable")]:
            if root[i] != root[j]:
                both = np.concatenate([hashes[firsts[i] : firsts[i + 1]], hashes[firsts[j] : firsts[j + 1]]])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * common >= percent * (len(both) - common):
                    links.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
    return links


def _confirmed(percent: int):
    """(group, key, text) in group order -> (a, b), the links within each group."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "group"):
            found = []
            for a, b in zip(bounds, bounds[1:]):
                part = table.slice(int(a), int(b - a))
                found += links_within(part.column("key").to_pylist(), *shingle_sets(*raw_texts(part.column("text"))), percent)
            if found:
                kind = table.schema.field("key").type
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x in zip(*found)], ["a", "b"])

    return confirm


def near_duplicates(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text", block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``key``, n_shingles and component_id of every row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent`` of their union;
    component_id is the smallest key that a document reaches over links, itself included.
    Case of A-Z is ignored. NULL, empty and blank texts have no shingles and link to nothing.
    Rows that share a key count as one document; a row with a NULL key has a NULL component.
    Other columns are not carried, so their names cannot clash.

    Equal sets are represented by their smallest key, so any number of copies costs one
    comparison. Groups of over ``block_docs`` sets are compared in pairs of blocks.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    sets = stored(rows.mapInArrow(_banded, f"key {kind}, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"), "sets")
    full = sets.where("n_shingles > 0 and key is not null")
    copies = full.groupBy("set_a", "set_b").agg(F.min("key").alias("first"), F.any_value("bands").alias("bands"))
    banded = copies.select("first", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("first").alias("hub"), F.max("first").alias("other")).where("hub != other")
    coarse = stored(connected_components(banded.join(buckets, "band").where("first != hub").select("first", "hub").distinct()), "coarse")

    blocks = coarse.groupBy("component").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("blocks")).where("blocks > 0")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = coarse.join(blocks, "component").select("node", "component", own.alias("own"), other.alias("other"))
    group = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    members = placed.select(F.col("node").alias("key"), group.alias("group"))
    compared = rows.join(members, "key").select("group", "key", "text").repartition("group").sortWithinPartitions("group", "key")
    links = compared.mapInArrow(_confirmed(percent), f"a {kind}, b {kind}")
    linked = connected_components(links)

    reached = copies.select("set_a", "set_b", "first").join(linked, F.col("first") == F.col("node"), "left")
    reached = reached.select("set_a", "set_b", F.coalesce("component", "first").alias("component_id"))
    in_sets = full.join(reached, ["set_a", "set_b"]).select("key", "n_shingles", "component_id")
    alone = sets.where("n_shingles = 0 or key is null").select("key", "n_shingles", F.col("key").alias("component_id"))
    return in_sets.unionByName(alone).select(F.col("key").alias(key), "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose key is the smallest of its group.

    Rows with a NULL key belong to no group and stay.
    """
    found = near_duplicates(docs, percent, key, text)
    dropped = found.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(dropped, key, "left_anti").select(docs.columns)


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group stays."""
    found = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
