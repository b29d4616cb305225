"""Arrow batches of sorted rows, regrouped so that no group is cut in two."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, equal values of ``column`` in a row, with each group's first row
    and the end. Holds a batch and the group that goes on in the next one."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.asarray(batch.column(column))
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        goes_on = bool(rest) and rest[-1].column(column)[-1].as_py() == values[0]
        if len(starts) == 1 and goes_on:
            rest.append(batch)
            continue
        last = int(starts[-1])
        done = pa.Table.from_batches([*rest, batch.slice(0, last)])
        rest = [batch.slice(last)]
        if done.num_rows:
            yield done, _bounds(done, column)
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, _bounds(table, column)


def _bounds(table: pa.Table, column: str) -> np.ndarray:
    values = np.asarray(table.column(column))
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1], True])
