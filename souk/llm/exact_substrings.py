"""Remove every byte that lies in a string of 200 bytes found more than once in the corpus.

Sorting every suffix of the corpus would shuffle it hundreds of times over. Each
200-byte string is instead filed under one of its own 40-byte pieces, the one with the
smallest hash. Equal strings choose the same piece, and about one byte in eighty begins
one. Pieces that occur once are done with. For the others, the suffixes that begin at the
piece are sorted, and strings are equal where both the sorted suffixes and the bytes
before the piece agree. Where a piece has too many different surroundings for one task, its
strings are counted one by one instead, by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm.components import stored
from souk.llm.groups import whole_groups
from souk.llm.suffix_sort import sort_suffixes
from souk.llm.tokens import Windows, mix, raw_texts, slices

LENGTH = 200
PIECE = 40
GROUP_CONTEXTS = 20_000
_CHUNK = 1 << 23
_PLACE = np.uint64((1 << 24) - 1)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def file_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring 200-byte strings filed under the same piece: the first string's
    start, the number of strings, the piece's distance from that start, the piece's hash and
    the hash of all bytes that the run covers."""
    count = len(data) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    windows = Windows(data)
    pieces = windows.every(PIECE)
    chosen = smallest((pieces & ~_PLACE) | np.arange(len(pieces), dtype=np.uint64), LENGTH - PIECE + 1) & _PLACE
    crossing = np.zeros(len(data) + 1, np.int64)
    np.add.at(crossing, np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]), 1)
    np.add.at(crossing, offsets[1:], -1)
    at = np.flatnonzero(np.cumsum(crossing)[:count] == 0)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    own = chosen[at].astype(np.int64)
    first = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)])
    starts, counts = at[first], np.diff(np.r_[first, len(at)])
    lead = own[first] - starts
    covered = windows.hashes(starts, starts + counts - 1 + LENGTH)
    return starts, counts, lead, pieces[own[first]], mix(covered + (lead.astype(np.uint64) << np.uint64(8)) + counts.astype(np.uint64))


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, print, text) -> (key, print, piece, context, place), place being start, count, lead."""
    for batch in batches:
        data, offsets = raw_texts(batch.column("text"))
        for i, j in slices(offsets):
            for low in range(int(offsets[i]), max(int(offsets[i]) + 1, int(offsets[j]) - LENGTH + 1), _CHUNK):
                high = min(int(offsets[j]), low + _CHUNK + LENGTH - 1)
                bounds = np.clip(offsets[i : j + 1], low, high) - low
                starts, counts, lead, piece, context = file_strings(data[low:high], bounds)
                rows = np.searchsorted(offsets, starts + low, "right") - 1
                place = ((starts + low - offsets[rows]) << 16) | (counts << 8) | lead
                taken = pa.array(rows)
                columns = [batch.column("key").take(taken), batch.column("print").take(taken), piece.view(np.int64), context.view(np.int64), place]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["key", "print", "piece", "context", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, wanted) -> the bytes of each wanted context."""
    for batch in batches:
        data, offsets = raw_texts(batch.column("text"))
        wanted = batch.column("wanted")
        sizes, flat = wanted.value_lengths().to_numpy(zero_copy_only=False), wanted.flatten()
        place = flat.field("place").to_numpy()
        starts = np.repeat(offsets[:-1], sizes) + (place >> 16)
        ends = starts + ((place >> 8) & 255) - 1 + LENGTH
        raw = memoryview(data)  # only the wanted ranges are copied
        names = ["piece", "context", "place", "copies"]
        for a in range(0, len(place), 20_000):
            part = flat.slice(a, 20_000)
            texts = pa.array([bytes(raw[x:y]) for x, y in zip(starts[a : a + 20_000], ends[a : a + 20_000])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(part.field(n) for n in names), texts], [*names, "bytes"])


def hashes_before(data: np.ndarray, begins: np.ndarray, lead: np.ndarray) -> np.ndarray:
    """For each context, the hash of the last 0, 1, 2, ... bytes before its piece.

    Contexts are taken some at a time, since hashing needs many times their bytes."""
    found = np.zeros((len(lead), int(lead.max()) + 1), np.uint64)
    for low in range(0, len(lead), 2_000):
        part = slice(low, low + 2_000)
        high = min(low + 2_000, len(lead))
        windows, piece = Windows(data[begins[low] : begins[high]]), begins[low:high] - begins[low] + lead[part]
        for distance in range(found.shape[1]):
            rows = np.flatnonzero(lead[part] >= distance)
            found[rows + low, distance] = windows.hashes(piece[rows] - distance, piece[rows])
    return found


def repeated_strings(texts: list[bytes], place: np.ndarray, copies: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated strings within contexts: the context's row, first and last string.

    Contexts of one group hold the same piece. A string is named by its distance to the piece
    and compared only with strings at the same distance.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    begins = np.cumsum([0, *map(len, texts)])
    count, lead = (place >> 8) & 255, place & 255
    piece = begins[:-1] + lead
    order, shared = sort_suffixes(data, piece, begins[1:], groups)
    before_piece, repeated = hashes_before(data, begins, lead), np.zeros((len(texts), 256), bool)
    farthest, nearest, copies, place_in = lead[order], (lead - count + 1)[order], copies[order], lead[order]
    for distance in range(int(nearest.min()), int(farthest.max()) + 1):
        rows = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        if not len(rows):
            continue
        alike = np.cumsum(shared < LENGTH - distance)[rows].astype(np.uint64)
        before = mix(before_piece[order[rows], distance] + alike)
        by = np.argsort(before)
        same = before[by][1:] == before[by][:-1]
        found = copies[rows] > 1
        found[by[1:][same]] = found[by[:-1][same]] = True
        repeated[order[rows[found]], place_in[rows[found]] - distance] = True
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, first = np.nonzero(edges == 1)
    return rows, first, np.nonzero(edges == -1)[1] - 1


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, "piece"):
        groups = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        columns = {n: table.column(n).to_numpy() for n in ("place", "copies", "piece", "context")}
        rows, first, last = repeated_strings(table.column("bytes").to_pylist(), columns["place"], columns["copies"], groups)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (columns["piece"][rows], columns["context"][rows], first, last)], ["piece", "context", "first", "last"])


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each context's 200-byte strings, by number and hash."""
    for batch in batches:
        for low in range(0, batch.num_rows, 2_000):
            part = batch.slice(low, 2_000)
            texts = part.column("bytes").to_pylist()
            data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
            counts = np.diff(offsets) - LENGTH + 1
            rows = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = offsets[rows] + at
            strings = Windows(data).hashes(starts, starts + LENGTH).view(np.int64)
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays([*(part.column(n).take(taken) for n in ("piece", "context", "copies")), pa.array(at), pa.array(strings)], ["piece", "context", "copies", "at", "string"])


def count_strings(cut: DataFrame) -> DataFrame:
    """Runs of repeated strings within contexts, each string counted on its own."""
    strings = cut.mapInArrow(_strings, "piece bigint, context bigint, copies bigint, at bigint, string bigint")
    repeated = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    found = strings.join(repeated, "string", "left_semi").groupBy("piece", "context").agg(F.collect_set("at").alias("at"))
    edges = lambda step: F.array_sort(F.filter("at", lambda i: ~F.array_contains("at", i + step)))
    return found.select("piece", "context", F.inline(F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, text, found) -> (key, n_bytes, spans, kept)"""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        data, offsets = raw_texts(batch.column("text"))
        found = batch.column("found")
        flat, sizes = found.flatten(), found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        starts, ends = flat.field("start").to_numpy(), flat.field("end").to_numpy()
        ranges, raw = np.r_[0, np.cumsum(sizes)], memoryview(data)
        for i, j in slices(offsets, 1 << 23):
            spans, kept = [], []
            for row in range(i, j):
                a, b = ranges[row], ranges[row + 1]
                own, text, at, parts = [], raw[offsets[row] : offsets[row + 1]], 0, []
                for start, end in sorted(zip(starts[a:b].tolist(), ends[a:b].tolist())):
                    if own and start <= own[-1][1]:
                        own[-1] = (own[-1][0], max(end, own[-1][1]))
                    else:
                        own.append((start, end))
                for start, end in own:
                    parts.append(text[at:start])
                    at = end
                spans.append(own)
                kept.append(b"".join([*parts, text[at:]]))
            columns = [batch.column("key").slice(i, j - i), pa.array(np.diff(offsets[i : j + 1])), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", group_contexts: int = GROUP_CONTEXTS) -> DataFrame:
    """What is left of every text without the strings of 200 bytes that the corpus repeats.

    Returns ``key``, n_bytes, spans (the removed byte ranges: start, end) and kept (the other
    bytes, joined; a cut may fall within a character, so this is binary). Strings count as
    they stand in the input, overlapping ones included, and never cross documents. A NULL text
    is empty. Repeated rows repeat each other's text. Other columns are not carried.

    Contexts equal in all bytes are compared once, so copies cost no more than one. A piece
    with over ``group_contexts`` occurrences never meets in one task: its strings are
    counted by their hashes.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("print", F.xxhash64("text"))
    kind = rows.schema["key"].dataType.simpleString()
    filed = rows.select("key", "print", "text").mapInArrow(_filed, f"key {kind}, print bigint, piece bigint, context bigint, place bigint")
    often = filed.groupBy("piece").agg(F.count("*").alias("n")).where("n > 1").select("piece")
    shared = stored(filed.join(often, "piece"), "pieces")
    sizes = shared.groupBy("piece").agg(F.count("*").alias("n")).where(F.col("n") > group_contexts)
    large = stored(sizes.select("piece"), "large-pieces")

    def cut(filed: DataFrame) -> DataFrame:
        contexts = filed.groupBy("piece", "context").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("key", "print", "place")])
        wanted = contexts.groupBy("key", "print").agg(F.collect_list(F.struct("piece", "context", "place", "copies")).alias("wanted"))
        return _joined(rows, wanted, "inner").select("text", "wanted").mapInArrow(_cut, "piece bigint, context bigint, place bigint, copies bigint, bytes binary")

    grouped = cut(shared.join(large, "piece", "left_anti")).repartition("piece").sortWithinPartitions("piece")
    found = grouped.mapInArrow(_compared, "piece bigint, context bigint, first bigint, last bigint").unionByName(count_strings(cut(shared.join(large, "piece", "left_semi"))))
    start = F.shiftright("place", 16)
    spans = shared.join(found, ["piece", "context"]).select("key", "print", F.struct((start + F.col("first")).alias("start"), (start + F.col("last") + LENGTH).alias("end")).alias("span"))
    by_text = spans.groupBy("key", "print").agg(F.collect_set("span").alias("found"))
    result = _joined(rows, by_text, "left").select("key", "text", "found")
    return result.mapInArrow(_removed, f"key {kind}, n_bytes bigint, spans array<struct<start bigint, end bigint>>, kept binary").withColumnRenamed("key", key)


def _joined(rows: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on the key, NULL included, and the text's fingerprint, as keys may repeat."""
    same: Column = F.col("key").eqNullSafe(F.col("_key")) & (F.col("print") == F.col("_print"))
    return rows.join(other.withColumnsRenamed({"key": "_key", "print": "_print"}), same, how)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of every document, what repeated strings take from it, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
