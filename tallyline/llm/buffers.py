"""Text columns as one byte buffer, for work on all texts of an Arrow batch at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all values one after the other, and the ``n + 1`` edges between them. A null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[edges[0]:edges[-1]], edges - edges[0]


def unflat(data: np.ndarray, edges: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The reverse of :func:`flat`: a column of type ``kind`` (string or binary)."""
    large = pa.large_string() if kind == pa.string() else pa.large_binary()
    parts = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(large, len(edges) - 1, parts).cast(kind)


def slices(edges: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes; a longer text has a range of its own."""
    a = 0
    while a < len(edges) - 1:
        b = max(a + 1, int(np.searchsorted(edges, edges[a] + limit, side="right")) - 1)
        yield a, b
        a = b
