"""CSV records of large files, read by many tasks although quoted fields may hold line breaks.

Spark splits a text file at any line, which may lie inside a quoted field. Whether it does
follows from the quotes before it: an odd number leaves a field open. So the quotes of each
block are counted first; every task then knows the state at its start and cuts its own lines
into records. A record that crosses blocks leaves a piece in each, and these few are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PLACE = "path string, block bigint"


def _cut(header: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Records of the task's blocks. ``opens`` marks a piece that begins a record and
        ``closes`` one that ends it; whole records have both."""
        place, held, begun, is_open, count = None, [], True, False, 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [[]] * 6
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["path", "block", "at", "record", "opens", "closes"])

        def finish() -> list[tuple]:
            return [(*place, count, "\n".join(held), begun, False)] if held else []

        for batch in batches:
            paths, blocks, starts_open = (batch.column(n) for n in ("path", "block", "starts_open"))
            odd = np.asarray(pc.count_substring(batch.column("value"), '"')) % 2 == 1
            edges = np.flatnonzero(np.r_[True, np.asarray(pc.or_(pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(blocks[1:], blocks[:-1])))]) if len(batch) else []
            for first, last in zip(edges, [*edges[1:], len(batch)]):
                rows, here = [], (paths[first].as_py(), blocks[first].as_py())
                if here != place:
                    rows += finish() if place else []
                    place, held, count = here, [], 0
                    is_open = starts_open[first].as_py()
                    begun = not is_open
                for line, turns in zip(batch.column("value").slice(first, last - first).to_pylist(), odd[first:last]):
                    held.append(line)
                    is_open ^= bool(turns)
                    if not is_open:
                        rows.append((*place, count, "\n".join(held).removesuffix("\r"), begun, True))
                        held, begun, count = [], True, count + 1
                if rows and here[1] == 0 and rows[0][:3] == (*here, 0) and rows[0][4] and rows[0][5]:
                    if rows[0][3].replace('"', "") != header:
                        raise ValueError(f"{here[0]} has the header {rows[0][3]!r}, expected {header!r}")
                    del rows[0]
                yield batch_of([r for r in rows if r[3] or not (r[4] and r[5])])
        if place:
            yield batch_of(finish())

    return cut


def read_records(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The records of all CSV files in ``folder`` as text, without headers and empty lines.

    Every file must begin with a header that names ``columns`` in order. Returns record.
    """
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")]
    lines = spark.read.option("lineSep", "\n").text(folder).select("value", *place)
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    # One row for each block of a file.
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    states = lines.groupBy("path", "block").agg(quotes.alias("quotes")).select(
        "path", "block", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("starts_open")
    )
    located = lines.join(F.broadcast(states), ["path", "block"]).select("path", "block", "value", "starts_open")
    cut = located.mapInArrow(_cut(",".join(columns)), f"{_PLACE}, at bigint, record string, opens boolean, closes boolean")

    # A record over several blocks: the piece that opens it and all up to the one that closes it.
    pieces = cut.where("not (opens and closes)")
    order = Window.partitionBy("path").orderBy("block", "at")
    joined = (
        pieces.withColumn("n", F.count_if("opens").over(order))
        .groupBy("path", "n")
        .agg(F.array_sort(F.collect_list(F.struct("block", "at", "record"))).alias("p"))
        .select(F.array_join(F.transform("p", lambda p: p["record"]), "\n").alias("record"))
    )
    return cut.where("opens and closes").select("record").unionByName(joined)
