"""Arrow batches of bounded size for functions that run in Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def bounded(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` holds about ``limit`` bytes, or one larger row."""
    for batch in batches:
        values = batch.column(column)
        if pa.types.is_list(values.type):
            sizes = pc.multiply(pc.list_value_length(values), 4)
        else:
            sizes = pc.binary_length(values)
        filled = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        edges = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(filled)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)
