"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has one bit per position that is set in more than half of the text's shingle
hashes. Fingerprints that differ in few bits are linked, and linked documents form groups.

Two fingerprints within ``distance`` bits agree on at least two of ``distance + 2`` blocks
of bits, so every pair meets in a shard that is keyed by a pair of equal blocks. Each shard
holds a BK-tree, whose children hang at their exact Hamming distance from the parent; a
search follows only the edges that the triangle inequality allows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.components import connected_components
from marketpulse.llm.storage import saved, with_version

HASH_SEED = 42
BITS = 64


def text_fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of the word shingles of a UTF-8 text; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, shingle) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return simhash(text.cast("binary"))


def block_masks(distance: int) -> list[int]:
    """One mask per pair of blocks, as signed 64-bit integers."""
    edges = [round(i * BITS / (distance + 2)) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


class BKTree:
    """Integers by Hamming distance; every child hangs at its distance from its parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            apart = (node[0] ^ value).bit_count()
            if apart not in node[1]:
                node[1][apart] = (value, {})
                return
            node = node[1][apart]

    def within(self, value: int, distance: int) -> Iterator[int]:
        stack = [self.root] if self.root else []
        while stack:
            at, children = stack.pop()
            apart = (at ^ value).bit_count()
            if apart <= distance:
                yield at
            stack += [c for d, c in children.items() if apart - distance <= d <= apart + distance]


def shard_links(members: list[int], probes: list[int], distance: int) -> Iterator[tuple[int, int]]:
    """Links between fingerprints within ``distance`` of each other.

    ``probes`` are linked to ``members``; without probes, members are linked among
    themselves. Links between fingerprints that are already joined are found but not repeated.
    """
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = root.get(up, up)
            x = up
        return x

    tree = BKTree()
    for value, is_member in [*((m, True) for m in members), *((p, False) for p in probes)]:
        for near in () if is_member and probes else tree.within(value, distance):
            a, b = find(value), find(near)
            if a != b:
                root[max(a, b)] = min(a, b)
                yield value, near
        if is_member:
            tree.add(value)


def fingerprint_links(fingerprints: DataFrame, distance: int = 4, tree_size: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all values of distinct ``fingerprints.fingerprint`` within ``distance`` bits.

    A shard of more than ``tree_size`` values is split into blocks of about that size. Each
    block is searched within itself and every two blocks meet in a group of their own, so no
    task holds more than two blocks of a shard at once.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("m")) for i, m in enumerate(block_masks(distance))])
    keyed = fingerprints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.xxhash64("mask.i", F.col("fingerprint").bitwiseAND(F.col("mask.m"))).alias("shard")
    )
    large = keyed.groupBy("shard").count().where(F.col("count") > tree_size)
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / tree_size)
    own = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    pair = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    placed = (
        keyed.join(large, "shard", "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("shard", "fingerprint", "blocks", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select("shard", pair.alias("tree"), "fingerprint", (F.col("own") <= F.col("other")).alias("member"))
        .repartition("shard", "tree")
        .sortWithinPartitions("shard", "tree")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None
        for batch in _with_end(batches):
            rows = left if batch is None else pa.Table.from_batches([batch]) if left is None else pa.concat_tables([left, pa.Table.from_batches([batch])])
            if rows is None or not rows.num_rows:
                continue
            shard, tree = rows["shard"].to_numpy(), rows["tree"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], (shard[1:] != shard[:-1]) | (tree[1:] != tree[:-1])]))
            ends = np.append(starts[1:], len(shard))
            if batch is not None:  # the last shard may go on in the next batch
                left, starts, ends = rows.slice(starts[-1]), starts[:-1], ends[:-1]
            value, member = rows["fingerprint"].to_numpy().view(np.uint64), rows["member"].to_numpy()
            found: list[tuple[int, int]] = []
            for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                found += shard_links(value[a:b][member[a:b]].tolist(), value[a:b][~member[a:b]].tolist(), distance)
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return placed.mapInArrow(links, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def grouped_documents(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, version, fingerprint, component, component_id`` of every document.

    ``version`` is a hash of the text. ``component`` names the group by one of its
    fingerprints and ``component_id`` by its smallest id.
    """
    marked = saved(
        documents.select("doc_id", F.xxhash64("text").alias("version"), fingerprint(F.col("text"), shingle).alias("fingerprint")),
        "fingerprints",
    )
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(classes, distance))
    joined = classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(joined.join(named, "component").drop("first_id"), "fingerprint").select(
        "doc_id", "version", "fingerprint", "component", "component_id"
    )


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint (long), component_id``.

    ``component_id`` is the smallest id in the group that linked fingerprints form. Null
    and empty texts have fingerprint 0 and are linked like any other. Rows keep their
    number; a row without an id belongs to a group but never names it.
    """
    return grouped_documents(documents, shingle, distance).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``documents`` for each group: that with the smallest id, rows without an id last.

    Null and empty texts are one group, and rows that agree in id and text count as one. The
    row keeps all its columns.
    """
    groups = grouped_documents(documents, shingle, distance)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "version")).alias("first"))
    kept = first.select(F.struct("first.doc_id", "first.version").alias("row"))
    return with_version(documents).join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
