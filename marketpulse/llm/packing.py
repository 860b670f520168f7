"""Packing documents into training sequences along a space-filling curve.

A document's hashed byte n-grams are projected to a few dimensions and placed on a Hilbert
curve. Documents are range-partitioned and sorted by their place on the curve, so similar
ones are neighbours, and packed in that order.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BUCKETS = 512
DIMENSIONS = 3
ORDER = 12  # bits per dimension
END_OF_DOCUMENT = 0
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer JSON file, whose ids rise with the merge order."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file writes each byte as a printable character: itself if printable, else one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    as_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str, text: str) -> list[int]:
    """Ids of ``text`` by the tokenizer file ``path``."""
    try:
        return load_tokenizer(path).encode(text, allowed_special="all")
    except ValueError:  # its pattern gives up on a million white-space characters in a row
        return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer ``points`` (n, dimensions) below ``2 ** bits``.

    Undoes, from the highest bit down, the reflections and exchanges of axes by which each
    cell of the curve differs from its parent, then reads the bits of all axes in turn.
    """
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        high, below = 1 << level, (1 << level) - 1
        for axis in range(dims):
            flip = (x[axis] & high) != 0
            exchange = np.where(flip, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(flip, below, exchange)
            x[axis] ^= exchange
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    parity = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= parity
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            place = (place << 1) | ((x[axis] >> level) & 1)
    return place


def curve_place(text: Column, seed: int = 11) -> Column:
    """Hilbert key of a text's hashed vector; null and empty texts share one place."""
    directions = np.random.default_rng(seed).normal(size=(BUCKETS, DIMENSIONS))

    @F.pandas_udf("long")
    def place(texts: pd.Series) -> pd.Series:
        vectors = np.zeros((len(texts), BUCKETS), np.float32)
        for row, t in zip(vectors, texts):
            if t and len(t) >= 4:
                grams = np.ndarray(len(t) - 3, np.uint32, t, 0, (1,))  # every four neighbouring bytes
                counts = np.bincount((grams * np.uint32(2_654_435_761)) >> np.uint32(23), minlength=BUCKETS)
                row[:] = np.sqrt(counts)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        points = (np.clip((vectors @ directions + 3) / 6, 0, 1) * (2**ORDER - 1)).astype(np.int64)
        return pd.Series(hilbert_index(points, ORDER))

    return place(text.cast("binary"))


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def packed_pieces(documents: DataFrame, tokenizer: str, sequence_length: int = 1024) -> DataFrame:
    """Pieces of all documents in sequences of at most ``sequence_length`` tokens.

    A document's tokens are its text's ids and one closing id 0; a null or empty text is
    that id alone. Every token lies in exactly one piece. ``start`` counts the document's
    tokens before the piece, ``offset`` those before it in its sequence, and ``ids`` holds
    the piece's ids as little-endian 32-bit integers.

    Sequences are cut from the stream of neighbouring documents. What remains at the end of
    a partition is cut into powers of two, the lengths that need no padding. Rows without
    an id and repeated rows are packed like others.
    """
    if sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    ordered = (
        documents.select("doc_id", "text", curve_place(F.col("text")).alias("place"))
        .withColumn("tie", F.xxhash64("doc_id", "text"))
        .repartitionByRange("place", "tie")
        .sortWithinPartitions("place", "tie")
        .select("doc_id", "text")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []  # pieces of the sequence that is being filled
        filled = 0
        done: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.array([*token_ids(tokenizer, text or ""), END_OF_DOCUMENT], "<u4")
                start = 0
                while start < len(ids):
                    piece = ids[start : start + sequence_length - filled]
                    rows.append((doc_id, start, len(ids), filled, piece))
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == sequence_length:
                        done += [(sequence, *row) for row in rows]
                        sequence, rows, filled = sequence + 1, [], 0
                if len(done) > 4_096:
                    yield as_batch(done)
                    done = []
        yield as_batch(done + list(split_rest(rows, filled, sequence)))

    return ordered.mapInArrow(pack, PIECES)


def split_rest(rows: list[tuple], filled: int, sequence: int) -> Iterator[tuple]:
    """Cut the last, partly filled sequence at powers of two."""
    edges = [0]
    for bit in reversed(range(filled.bit_length())):
        if filled >> bit & 1:
            edges.append(edges[-1] + (1 << bit))
    for number, (low, high) in enumerate(zip(edges, edges[1:])):
        for doc_id, start, total, offset, ids in rows:
            a, b = max(low, offset), min(high, offset + len(ids))
            if a < b:
                yield sequence + number, doc_id, start + a - offset, total, a - low, ids[a - offset : b - offset]


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    sequence, doc_id, start, total, offset, ids = zip(*rows) if rows else ([],) * 6
    long = lambda values: pa.array(values, pa.int64())
    return pa.RecordBatch.from_arrays(
        [long(doc_id), long(start), long([len(i) for i in ids]), long(total), long(sequence), long(offset), pa.array([i.tobytes() for i in ids], pa.binary())],
        ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
    )
