"""Removal of text that an earlier document already has, byte for byte.

A string of ``length`` bytes is repeated if it also starts in a document with a smaller
id. Three passes find all of them:

1. Each string is represented by the smallest hash of the shorter strings inside it.
   Neighbouring strings mostly share it and form one stretch, and equal strings always do.
   Counting these keys over the corpus leaves the stretches that can hold repeated strings.
2. Those stretches meet by key. Where very many strings have the same key, as around a
   passage that many documents quote between words of their own, they meet one by one
   instead, dealt out by key and a hash of the whole string. The suffixes of what has met are
   sorted in two stages: only suffixes smaller than their successors are compared, the
   others follow from the order of their successors in one scan over the buckets of first
   bytes. Neighbours with a common prefix of ``length`` bytes are equal strings.
3. Every chunk of documents gets its repeated positions back and drops the covered bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.chunks import COUNT_SCHEMA, KEY_COUNTS, chunks_of, key_count_rows, key_totals, mixed, pack, sliced, totals_of, unpack
from marketpulse.llm.storage import saved

KEY_BITS = np.uint64((1 << 64) - (1 << 16))  # 48 bits: keys only select, so that a rare collision does no harm
INNER = 20  # length of the hashed strings inside a string
BLOCK_BYTES = 1 << 20
KEYS_PER_SLICE = 2_000_000
STRINGS_PER_SLICE = 400_000
STRINGS_PER_KEY = 50_000  # strings of a more common key are dealt out one by one
NO_ID = np.iinfo(np.int64).max  # orders documents without an id after all others

TEXTS = "chunk long, doc_ids array<long>, sizes array<int>, text binary"
STRETCHES = "slice long, chunk long, starts binary, counts binary, ids binary, text binary, runs binary, settled_starts binary, settled_counts binary"
FOUND = "chunk long, starts binary, counts binary"
REMOVED = "doc_id long, n_bytes long, starts array<int>, ends array<int>, kept binary"

_FACTOR = 0x9E3779B97F4A7C15


def _powers(factor: int) -> np.ndarray:
    powers = np.full(2 * BLOCK_BYTES, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_FACTOR), _powers(pow(_FACTOR, -1, 1 << 64))


def inner_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of every ``INNER`` bytes of ``text``, from running sums of a polynomial."""
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _POWERS[: len(text)], out=sums[1:])
    return mixed((sums[INNER:] - sums[:-INNER]) * _INVERSES[: len(text) - INNER + 1])


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def stretches(text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``keys, starts, counts, docs`` of all stretches of strings with the same key in a chunk.

    The text is hashed in overlapping blocks, so that memory does not depend on its length.
    """
    ends = np.cumsum(sizes)
    parts = []
    for low in range(0, max(len(text) - length + 1, 0), BLOCK_BYTES):
        block = text[low : low + BLOCK_BYTES + length - 1]
        keys = smallest_ahead(inner_hashes(block), length - INNER + 1)
        at = np.arange(low, low + len(keys))
        doc = np.searchsorted(ends, at, side="right")
        inside = at + length <= ends[doc]
        keys, at, doc = keys[inside], at[inside], doc[inside]
        new = np.ones(len(at), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        parts.append((keys[first], at[first], np.diff(np.append(first, len(at))), doc[first]))
    if not parts:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    keys, *places = (np.concatenate(p) for p in zip(*parts))
    return mixed(keys) & KEY_BITS, *places


def without_copies(text: np.ndarray, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Which stretches have no copy in a document of the same chunk with a smaller id.

    A stretch may be kept although it has one: it is then compared with those of other chunks.
    """
    sums = np.zeros(len(text) + 1, np.uint64)
    for low in range(0, len(text), BLOCK_BYTES):
        block = text[low : low + BLOCK_BYTES].astype(np.uint64) + np.uint64(1)
        sums[low + 1 : low + len(block) + 1] = block * _POWERS[: len(block)]
    # Blocks start their powers anew, so only stretches within one block can be compared.
    np.cumsum(sums, out=sums)
    ends = starts + counts + length - 1
    whole = (starts // BLOCK_BYTES) == ((ends - 1) // BLOCK_BYTES)
    content = mixed((sums[ends] - sums[starts]) * _INVERSES[starts % BLOCK_BYTES]) ^ mixed(keys + counts.astype(np.uint64))
    content = np.where(whole, content, mixed(np.arange(len(keys), dtype=np.uint64)) ^ keys)
    order = np.lexsort((ids, content))
    new = np.ones(len(order), bool)
    new[1:] = (content[order][1:] != content[order][:-1]) | (counts[order][1:] != counts[order][:-1])
    # Equal hashes only propose copies; their bytes decide.
    twins = np.flatnonzero(~new)
    one, other = order[twins - 1], order[twins]
    sizes = counts[other] + length - 1
    before = np.cumsum(sizes) - sizes
    for part in np.split(np.arange(len(twins)), np.flatnonzero(np.diff(before // BLOCK_BYTES)) + 1):
        if len(part):
            same = gathered(text, starts[one[part]], sizes[part]) == gathered(text, starts[other[part]], sizes[part])
            new[twins[part]] = ~np.logical_and.reduceat(same, before[part] - before[part[0]])
    smallest = ids[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    kept = np.empty(len(order), bool)
    kept[order] = ids[order] <= smallest
    return kept


def prefix_words(text: np.ndarray, at: np.ndarray, length: int) -> list[np.ndarray]:
    """The first ``length`` bytes at every position as big-endian integers of eight bytes."""
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)])
    every = np.ndarray(len(padded) - 7, np.dtype(">u8"), padded.data, 0, (1,))
    words = [every[at + i].astype(np.uint64) for i in range(0, length, 8)]
    if length % 8:
        words[-1] &= np.uint64((1 << 64) - (1 << (64 - 8 * (length % 8))))
    return words


def suffix_order(text: np.ndarray, ends: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Positions ``wanted``, ordered by the text from there to the next of ``ends``.

    Texts that agree in ``length`` bytes may come in any order, but next to each other.
    """
    size = len(text)
    is_end = np.zeros(size + 1, bool)
    is_end[ends] = True
    # A suffix is larger than its successor if its first byte is, or if the text ends; equal
    # bytes leave it to the next pair that differs.
    following = np.append(text[1:], 0).astype(np.int16)
    step = np.sign(following - text)
    step[is_end[1:]] = -1
    places = np.where(step != 0, np.arange(size), size)
    decided = np.minimum.accumulate(places[::-1])[::-1]
    larger = step[decided] < 0

    needed = np.zeros(size + 1, bool)
    frontier = wanted
    while len(frontier):  # whoever follows from a successor needs it in the order
        needed[frontier] = True
        follow = frontier[larger[frontier] & ~is_end[frontier + 1]] + 1
        frontier = follow[~needed[follow]]
    induced = np.zeros(size + 1, bool)
    induced[:size] = needed[:size] & larger

    direct = np.flatnonzero(needed[:size] & ~larger)
    left = np.minimum(ends[np.searchsorted(ends, direct, side="right")] - direct, length)
    words = prefix_words(text, direct, length)
    for i in range(len(words)):  # bytes beyond the end of a stretch do not count
        known = np.clip(left - 8 * i, 0, 8).astype(np.uint64) * np.uint64(8)
        words[i] = np.where(known > 0, words[i] >> (np.uint64(64) - np.maximum(known, np.uint64(1))) << (np.uint64(64) - np.maximum(known, np.uint64(1))), np.uint64(0))
    direct = direct[np.lexsort((left, *reversed(words)))]
    bounds = np.searchsorted(text[direct], np.arange(257))

    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(order: np.ndarray) -> None:
        """Put those that precede ``order`` and are larger into the buckets of their first byte."""
        before = order - 1
        before = before[(before >= 0) & induced[before]]
        first = text[before]
        by_byte = np.argsort(first, kind="stable")
        before, first = before[by_byte], first[by_byte]
        values, cuts = np.unique(first, return_index=True)
        for value, part in zip(values.tolist(), np.split(before, cuts[1:])):
            buckets[value].append(part)

    induce(ends)
    done = []
    for byte in range(256):
        taken = 0
        while taken < len(buckets[byte]):  # runs of the same byte add to their own bucket
            part = buckets[byte][taken]
            taken += 1
            done.append(part)
            induce(part[~is_end[part]])
        part = direct[bounds[byte] : bounds[byte + 1]]
        done.append(part)
        induce(part[~is_end[part]])
    order = np.concatenate(done)
    chosen = np.zeros(size + 1, bool)
    chosen[wanted] = True
    return order[chosen[order]]


def repeated_strings(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Which strings of all stretches also start in a document with a smaller id.

    ``starts`` says where the stretches lie in ``text``, one behind the other.
    """
    first = np.repeat(starts - np.cumsum(np.append(0, counts[:-1])), counts)
    strings = first + np.arange(counts.sum())
    owner = np.repeat(ids, counts)
    order = suffix_order(text, starts + counts + length - 1, strings, length)
    number = np.zeros(len(text) + 1, np.int64)
    number[strings] = np.arange(len(strings))
    new = np.zeros(len(order), bool)
    new[0] = True
    for word in prefix_words(text, order, length):
        new[1:] |= word[1:] != word[:-1]
    ranked = number[order]
    heads = np.flatnonzero(new)
    smallest = np.minimum.reduceat(owner[ranked], heads)
    found = np.zeros(len(strings), bool)
    found[ranked] = owner[ranked] > np.repeat(smallest, np.diff(np.append(heads, len(order))))
    return found


def ranges(flags: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of neighbouring flagged ``positions``."""
    at = np.sort(positions[flags])
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1] + 1])) if len(at) else np.zeros(0, np.int64)
    return at[new], np.diff(np.append(new, len(at)))


def gathered(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return text[np.repeat(starts - np.cumsum(np.append(0, sizes[:-1])), sizes) + np.arange(sizes.sum())]


def row_ids(row: dict) -> np.ndarray:
    return np.array([NO_ID if i is None else i for i in row["doc_ids"]], np.int64)


def single_strings(
    text: np.ndarray, keys: np.ndarray, parts: np.ndarray, starts: np.ndarray, counts: np.ndarray, ids: np.ndarray, length: int
) -> tuple[list[dict], np.ndarray]:
    """The strings of stretches one by one, those of each key dealt out to ``parts`` slices.

    Equal strings always get the same slice. Each is sent once, with the smallest id that has
    it here and ``runs`` runs of neighbouring places. Also returns the places of the same
    strings in documents with larger ids, which are settled.
    """
    if not len(starts):
        return [], starts
    at = np.repeat(starts - np.cumsum(np.append(0, counts[:-1])), counts) + np.arange(counts.sum())
    owner, content = np.repeat(ids, counts), np.repeat(keys, counts)
    for low in range(0, len(at), BLOCK_BYTES):
        block = slice(low, low + BLOCK_BYTES)
        for word in prefix_words(text, at[block], length):
            content[block] = mixed(content[block] ^ word)
    part = content % np.repeat(parts.astype(np.uint64), counts)
    # Negative numbers, as those of the other slices count from 0.
    number = -1 - (mixed(np.repeat(keys, counts) + part) >> np.uint64(1)).astype(np.int64)

    order = np.lexsort((at, owner, content, number))
    at, owner, content, number = at[order], owner[order], content[order], number[order]
    new = np.ones(len(at), bool)
    new[1:] = (content[1:] != content[:-1]) | (number[1:] != number[:-1])
    for low in range(1, len(at), BLOCK_BYTES):  # strings with equal hashes are compared
        for word in prefix_words(text, at[low - 1 : low + BLOCK_BYTES], length):
            new[low : low + BLOCK_BYTES] |= word[1:] != word[:-1]
    first = owner == owner[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
    settled = at[~first]
    at, owner, number, new = at[first], owner[first], number[first], new[first]

    heads = np.flatnonzero(new)
    new[1:] |= at[1:] != at[:-1] + 1
    run_heads = np.flatnonzero(new)
    run_starts, run_counts = at[run_heads], np.diff(np.append(run_heads, len(at)))
    run_bounds = np.append(np.searchsorted(run_heads, heads), len(run_heads))
    slices, cuts = np.unique(number[heads], return_index=True)
    rows = []
    for name, a, b in zip(slices.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(heads)]):
        runs = slice(run_bounds[a], run_bounds[b])
        rows.append({
            "slice": name, "starts": pack(run_starts[runs]), "counts": pack(run_counts[runs]), "ids": pack(owner[heads[a:b]]),
            "text": pack(gathered(text, at[heads[a:b]], np.full(b - a, length))), "runs": pack(np.diff(run_bounds[a : b + 1])),
        })
    return rows, settled


def without_repeated_text(documents: DataFrame, length: int = 50, strings_per_key: int = STRINGS_PER_KEY) -> DataFrame:
    """Every text of ``documents (doc_id, text)`` without the bytes that earlier documents have.

    Returns ``doc_id, n_bytes, starts, ends, kept``: the size of the text in UTF-8, the
    removed runs of bytes and the bytes left. Null texts are empty. Documents without an id
    come after all others; rows with equal ids take nothing from each other. Strings are
    judged on the input, not on what is left of it. Keys of more than ``strings_per_key``
    strings are split, so that no task gets all documents that share a passage.
    """
    if length <= INNER:
        raise ValueError(f"length must be more than {INNER}")

    def as_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, rows in chunks_of(batches, 8 << 20):
            text = np.frombuffer(b"".join(r["text"] for r in rows), np.uint8)
            yield pa.RecordBatch.from_pylist(
                [{"chunk": chunk, "doc_ids": [r["doc_id"] for r in rows], "sizes": [len(r["text"]) for r in rows], "text": pack(text)}],
                pa.schema([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("text", pa.binary())]),
            )

    chunks = saved(documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(as_chunks, TEXTS), "texts")
    size = chunks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    key_slices = size // (8 * KEYS_PER_SLICE) + 1
    text_slices = size // (8 * STRINGS_PER_SLICE) + 1  # most strings occur once and never get there

    def local(row: dict) -> tuple[np.ndarray, ...]:
        """Stretches of a chunk, which of them are not settled here, and for each distinct key
        the number of strings in those and whether several documents have it."""
        text, sizes = unpack(row["text"], np.uint8), np.array(row["sizes"], np.int64)
        keys, starts, counts, docs = stretches(text, sizes, length)
        ids = row_ids(row)[docs]
        distinct, first, place, copies = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        again = copies[place] > 1
        open_ = ~again
        open_[again] = without_copies(text, keys[again], starts[again], counts[again], ids[again], length)
        strings = np.bincount(place[open_], counts[open_], len(distinct)).astype(np.int64)
        last = np.zeros(len(distinct), np.int64)
        np.maximum.at(last, place, docs)
        return text, keys, starts, counts, ids, open_, place, distinct, strings, last > docs[first]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                *_, distinct, strings, _ = local(row)
                yield pa.RecordBatch.from_pylist(key_count_rows(0, row["chunk"], distinct, strings, key_slices), COUNT_SCHEMA)

    shared = key_totals(chunks.mapInArrow(counted, KEY_COUNTS))

    def sent(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        for row in left.to_pylist():
            text, keys, starts, counts, ids, open_, place, _, strings, in_several = local(row)
            totals = totals_of(right, 0).astype(np.int64)
            # Other documents have a key if several do here, or if other chunks add to its total.
            common = (in_several | (totals > strings))[place] & open_
            split = common & (totals > strings_per_key)[place]
            parts = totals[place[split]] // strings_per_key + 1
            own, places = single_strings(text, keys[split], parts, starts[split], counts[split], ids[split], length)
            order = np.flatnonzero(common & ~split)
            order = order[np.argsort(keys[order], kind="stable")]
            for number, part in sliced(keys[order], text_slices):
                s, c = starts[order[part]], counts[order[part]]
                own.append({
                    "slice": number, "starts": pack(s), "counts": pack(c), "ids": pack(ids[order[part]]),
                    "text": pack(gathered(text, s, c + length - 1)),
                })
            if own:  # what is settled in the chunk itself travels with its first open strings
                begin, run = ranges(np.ones(len(places), bool), places)
                own[0]["settled_starts"] = pack(np.concatenate([starts[~open_], begin]))
                own[0]["settled_counts"] = pack(np.concatenate([counts[~open_], run]))
            rows += [{"chunk": row["chunk"], **r} for r in own]
        binaries = ("starts", "counts", "ids", "text", "runs", "settled_starts", "settled_counts")
        schema = pa.schema([("slice", pa.int64()), ("chunk", pa.int64()), *((n, pa.binary()) for n in binaries)])
        return pa.Table.from_pylist(rows, schema)

    met = chunks.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(sent, STRETCHES)

    def judged(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        starts, counts = ([unpack(r[n], np.int64) for r in rows] for n in ("starts", "counts"))
        text = np.concatenate([unpack(r["text"], np.uint8) for r in rows])
        runs = [None if r["runs"] is None else unpack(r["runs"], np.int64) for r in rows]
        strings = [c if n is None else np.ones(len(n), np.int64) for c, n in zip(counts, runs)]
        ids, all_counts = np.concatenate([unpack(r["ids"], np.int64) for r in rows]), np.concatenate(strings)
        sizes = all_counts + length - 1
        found = repeated_strings(text, np.cumsum(sizes) - sizes, all_counts, ids, length)
        out, low = [], 0
        for row, s, c, n, sent_strings in zip(rows, starts, counts, runs, strings):
            high = low + sent_strings.sum()
            if n is None:
                at = np.repeat(s - np.cumsum(np.append(0, c[:-1])), c) + np.arange(c.sum())
                begin, run = ranges(found[low:high], at)
            else:
                again = np.repeat(found[low:high], n)
                begin, run = s[again], c[again]
            out.append({"chunk": row["chunk"], "starts": pack(begin), "counts": pack(run)})
            low = high
            if row["settled_starts"] is not None:
                out.append({"chunk": row["chunk"], "starts": row["settled_starts"], "counts": row["settled_counts"]})
        return pa.Table.from_pylist(out, pa.schema([("chunk", pa.int64()), ("starts", pa.binary()), ("counts", pa.binary())]))

    found = met.groupBy("slice").applyInArrow(judged, FOUND)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for row in left.to_pylist():
            text = unpack(row["text"], np.uint8)
            change = np.zeros(len(text) + 1, np.int32)
            for r in right.to_pylist():
                starts, counts = unpack(r["starts"], np.int64), unpack(r["counts"], np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + counts + length - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            low = 0
            for doc_id, size in zip(row["doc_ids"], row["sizes"]):
                own = gone[low : low + size]
                edges = np.flatnonzero(np.diff(np.concatenate([[0], own.astype(np.int8), [0]])))
                kept = text[low : low + size][~own].tobytes()
                out.append({"doc_id": doc_id, "n_bytes": size, "starts": edges[::2].tolist(), "ends": edges[1::2].tolist(), "kept": kept})
                low += size
        ints = pa.list_(pa.int32())
        return pa.Table.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("starts", ints), ("ends", ints), ("kept", pa.binary())]))

    return chunks.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(cut, REMOVED)
