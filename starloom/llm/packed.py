"""Rows that tasks exchange as compressed blocks of columns, one block for each receiving task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Columns of a table of blocks; ``part`` is the partition that a block goes to.
PACKED = "part int, columns array<binary>"


def pack(parts: np.ndarray, columns: list[np.ndarray], texts: list[bytes] | None = None) -> pa.RecordBatch:
    """One row per part with its values, as compressed bytes of their differences, and its texts in one piece."""
    order = np.argsort(parts, kind="stable")
    starts = np.flatnonzero(np.diff(parts[order], prepend=-1))
    rows = []
    for a, b in zip(starts, np.append(starts[1:], len(order))):
        packed = []
        for values in columns:
            steps = np.diff(values[order[a:b]].view(np.int64), prepend=0)
            packed.append(pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True))
        if texts is not None:
            joined = b"".join([texts[i] for i in order[a:b].tolist()])
            packed += [np.int64(len(joined)).tobytes(), pa.compress(joined, "zstd", asbytes=True)]
        rows.append([np.int64(b - a).tobytes(), *packed])
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[order[starts]].astype(np.int32)), pa.array(rows, pa.list_(pa.binary()))], names=["part", "columns"]
    )


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list[np.ndarray], bytes]]:
    """The ``width`` columns of each block, and its texts in one piece."""
    for batch in batches:
        for size, *packed in batch.column("columns").to_pylist():
            n, columns = int(np.frombuffer(size, np.int64)[0]), []
            for data in packed[:width]:
                planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
                columns.append(np.cumsum(np.ascontiguousarray(planes.T).view(np.int64).ravel()))
            texts = b""
            if len(packed) > width:
                texts = pa.decompress(packed[width + 1], int(np.frombuffer(packed[width], np.int64)[0]), "zstd", asbytes=True)
            yield columns, texts


def unpack(batches: Iterator[pa.RecordBatch], width: int) -> list[np.ndarray]:
    """The values of all rows that a task gets."""
    found = [[np.zeros(0, np.int64)] * width, *(columns for columns, _ in blocks(batches, width))]
    return [np.concatenate(column) for column in zip(*found)]
