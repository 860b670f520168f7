"""Work on chunks of texts: packed arrays, and counts of keys over all chunks.

A chunk is a few megabytes of neighbouring documents, handled as arrays in one task.
Counting keys across the corpus then takes one row per chunk and slice of the key space,
instead of one row per word or position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

CHUNK_BYTES = 16 << 20
_CODEC = pa.Codec("zstd", 1)
_TEXT_CODEC = pa.Codec("zstd", 9)  # for what is compressed once and moved several times


def pack(values: np.ndarray) -> bytes:
    """An array of integers as compressed bytes, those of equal weight together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    codec = _TEXT_CODEC if values.itemsize == 1 else _CODEC
    return len(planes).to_bytes(8, "little") + codec.compress(planes, asbytes=True)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    planes = _CODEC.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).reshape(-1).view(dtype)


def chunks_of(batches: Iterator[pa.RecordBatch], size: int = CHUNK_BYTES) -> Iterator[tuple[int, list[dict]]]:
    """Rows with a ``text`` in bytes, gathered to chunks of about ``size`` bytes with a number each."""
    number, rows, filled = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for row in batch.to_pylist():
            row["text"] = row["text"] or b""
            rows.append(row)
            filled += len(row["text"]) + 16
            if filled >= size:
                yield number, rows
                number, rows, filled = number + 1, [], 0
    if rows:
        yield number, rows


def mixed(keys: np.ndarray) -> np.ndarray:
    """Keys with well spread high bits."""
    keys = keys * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def sliced(keys: np.ndarray, slices: int) -> Iterator[tuple[int, slice]]:
    """Where each of ``slices`` equal ranges of the key space lies in ascending ``keys``."""
    edges = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield number, slice(a, b)


KEY_COUNTS = "kind int, slice int, chunk long, keys binary, counts binary"
COUNT_SCHEMA = pa.schema(
    [("kind", pa.int32()), ("slice", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]
)
KEY_TOTALS = "kind int, slice int, chunk long, totals binary, n_keys long, n_total long"


def key_count_rows(kind: int, chunk: int, keys: np.ndarray, counts: np.ndarray, slices: int) -> list[dict]:
    """Rows of ``KEY_COUNTS`` for ascending ``keys`` of one chunk."""
    return [
        {"kind": kind, "slice": i, "chunk": chunk, "keys": pack(keys[s]), "counts": pack(counts[s].astype(np.uint32))}
        for i, s in sliced(keys, slices)
    ]


def key_totals(counts: DataFrame) -> DataFrame:
    """Totals over all chunks, returned to every chunk in the order of the keys it sent.

    ``n_keys`` and ``n_total`` hold the number of keys with a count and the sum of all
    counts of a slice, once per slice.
    """

    def add(table: pa.Table) -> pa.Table:
        sent = [unpack(k, np.uint64) for k in table["keys"].to_pylist()]
        numbers = np.concatenate([unpack(c, np.uint32) for c in table["counts"].to_pylist()])
        _, place = np.unique(np.concatenate(sent), return_inverse=True)
        sums = np.bincount(place, numbers).astype(np.uint64)
        back = np.split(sums[place], np.cumsum([len(s) for s in sent])[:-1])
        first = np.arange(len(sent)) == 0
        return pa.table(
            {
                "kind": table["kind"],
                "slice": table["slice"],
                "chunk": table["chunk"],
                "totals": pa.array([pack(b) for b in back], pa.binary()),
                "n_keys": pa.array(np.where(first, np.count_nonzero(sums), 0), pa.int64()),
                "n_total": pa.array(np.where(first, int(sums.sum()), 0), pa.int64()),
            }
        )

    return counts.groupBy("kind", "slice").applyInArrow(add, KEY_TOTALS)


def totals_of(table: pa.Table, kind: int) -> np.ndarray:
    """The totals of one chunk, in the order of its keys."""
    rows = sorted((r for r in table.to_pylist() if r["kind"] == kind), key=lambda r: r["slice"])
    return np.concatenate([unpack(r["totals"], np.uint64) for r in rows]) if rows else np.zeros(0, np.uint64)
