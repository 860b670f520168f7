"""Ranked word search with Block-Max MaxScore over an inverted index in shards.

Every shard holds the posting lists of some documents in compressed blocks, each with the
word counts and document lengths that can score best in it. A query adds up its lists from
the highest possible score down. Once the lists left could not lift a new document into the
best ones, they only add to documents already found, and a block is decompressed only if its
best possible score can still lift one of these. The shards' best documents are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marketpulse.llm.decontaminate import SEPARATORS, UPPER, words
from marketpulse.llm.storage import saved

SHARD_BYTES = 16 << 20
SHARD_DOCUMENTS = 1 << 14
BLOCK = 64
QUERY_BYTES = 16 << 20
TO_WORDS = bytes.maketrans((UPPER + SEPARATORS).encode(), (UPPER.lower() + " " * len(SEPARATORS)).encode())

LISTS = ["firsts", "ends", "level_block", "level_count", "level_length"]


def index_schema(doc_id: T.DataType) -> T.StructType:
    """A row without a term lists its shard's documents; every other row is a posting list."""
    ints = T.ArrayType(T.IntegerType())
    return T.StructType(
        [
            T.StructField("shard", T.LongType()),
            T.StructField("term", T.StringType()),
            T.StructField("found", T.LongType()),  # documents with the term, or with any
            T.StructField("total", T.LongType()),  # words of the shard
            T.StructField("ids", T.ArrayType(doc_id)),
            T.StructField("lengths", T.ArrayType(T.LongType())),
            T.StructField("data", T.BinaryType()),
            *[T.StructField(name, ints) for name in LISTS],
        ]
    )


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values below 2**35 as bytes of seven bits, the last one marked, and where each value ends."""
    sizes = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for k in range(5):
        has = sizes > k
        out[ends[has] - sizes[has] + k] = (values[has] >> 7 * k) & 127
    out[ends - 1] |= 128
    return out, ends


def from_varints(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data & 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def posting_lists(ids: pa.Array, texts: list[str | None], shard: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The index rows of one shard."""
    plain = pa.array([(t or "").encode().translate(TO_WORDS).decode() for t in texts], pa.large_string())
    tokens = pc.ascii_split_whitespace(plain)
    flat = tokens.flatten()
    documents = np.repeat(np.arange(len(texts)), pc.list_value_length(tokens).to_numpy(zero_copy_only=False))
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)  # white space at either end leaves an empty token
    encoded = flat.filter(pa.array(real)).dictionary_encode()
    documents = documents[real]
    lengths = np.bincount(documents, minlength=len(texts))

    def rows(**columns) -> pa.RecordBatch:
        size = len(columns["found"])
        columns["shard"] = pa.array(np.full(size, shard))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)).cast(f.type) for f in schema], schema=schema)

    yield rows(
        found=pa.array([int((lengths > 0).sum())]),
        total=pa.array([len(documents)]),
        ids=pa.ListArray.from_arrays([0, len(ids)], ids),
        lengths=pa.array([lengths]),
    )
    if not len(documents):
        return
    keys = encoded.indices.to_numpy().astype(np.int64) * len(texts) + documents
    keys, counts = np.unique(keys, return_counts=True)
    terms, docs = np.divmod(keys, len(texts))
    list_starts = np.flatnonzero(np.diff(terms, prepend=-1))
    list_sizes = np.diff(list_starts, append=len(terms))
    is_first = (np.arange(len(terms)) - np.repeat(list_starts, list_sizes)) % BLOCK == 0
    block_starts = np.flatnonzero(is_first)
    blocks = np.cumsum(is_first) - 1
    gaps = np.where(is_first, 0, np.diff(docs, prepend=0))
    data, ends = to_varints(np.column_stack([gaps, counts]).ravel())
    ends = ends[1::2]  # of each posting
    data_starts = np.concatenate([[0], ends[list_starts[1:] - 1]])

    # For each count in a block the shortest document that has it.
    order = np.lexsort([lengths[docs], counts, blocks])
    level_starts = np.flatnonzero(np.diff(blocks[order] * (1 << 32) + counts[order], prepend=-1))
    levels = order[level_starts]

    def nested(values: np.ndarray, of_list: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(of_list, np.arange(len(list_starts) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))

    of_block = np.searchsorted(list_starts, block_starts, side="right") - 1
    of_level = np.searchsorted(list_starts, levels, side="right") - 1
    last = np.append(block_starts[1:], len(terms)) - 1
    first_block = np.searchsorted(of_block, np.arange(len(list_starts)))
    offsets = np.append(data_starts, len(data)).astype(np.int64)
    yield rows(
        term=encoded.dictionary.take(pa.array(terms[list_starts])),
        found=pa.array(list_sizes),
        data=pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(list_starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
        firsts=nested(docs[block_starts], of_block),
        ends=nested(ends[last] - data_starts[of_block], of_block),
        level_block=nested(blocks[levels] - first_block[of_level], of_level),
        level_count=nested(counts[levels], of_level),
        level_length=nested(lengths[docs[levels]], of_level),
    )


def build_index(documents: DataFrame) -> DataFrame:
    """The inverted index of all words of ``documents (doc_id, text)``, written to the shared folder.

    A null text has no words. Every row is a document of its own.
    """
    schema = index_schema(documents.schema["doc_id"].dataType)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])
        shard = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= SHARD_BYTES or len(texts) >= SHARD_DOCUMENTS:
                    yield from posting_lists(pa.array(ids, arrow.field("ids").type.value_type), texts, shard, arrow)
                    ids, texts, size, shard = [], [], 0, shard + 1
        if texts:
            yield from posting_lists(pa.array(ids, arrow.field("ids").type.value_type), texts, shard, arrow)

    return saved(documents.select("doc_id", "text").mapInArrow(index, schema), "word_index")


@dataclass
class Postings:
    """A posting list whose blocks are decompressed when they are first needed."""

    weight: int
    firsts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray  # best possible score of each block
    docs: np.ndarray
    scores: np.ndarray
    is_open: np.ndarray = field(init=False)

    def __post_init__(self):
        self.is_open = np.zeros(len(self.firsts), dtype=bool)
        self.best = int(self.bounds.max())

    def add_to(self, totals: np.ndarray, chosen: np.ndarray, divisors: np.ndarray) -> None:
        """Add the scores of the ``chosen`` blocks to their documents' ``totals``."""
        for b in np.flatnonzero(chosen & ~self.is_open):
            gaps, counts = from_varints(self.data[self.ends[b - 1] if b else 0 : self.ends[b]]).reshape(-1, 2).T
            part = slice(b * BLOCK, b * BLOCK + len(gaps))
            self.docs[part] = docs = self.firsts[b] + np.cumsum(gaps)
            self.scores[part] = self.weight * word_score(counts, divisors[docs])
            self.is_open[b] = True
        if chosen.all():
            totals[self.docs] += self.scores
        else:
            part = np.repeat(chosen, BLOCK)[: len(self.docs)]
            totals[self.docs[part]] += self.scores[part]


def word_score(count: np.ndarray, divisor: np.ndarray) -> np.ndarray:
    """Score of a word by its count, to be multiplied by its weight; grows ever more slowly."""
    return 1_000_000_000 * count // (1000 * count + 20 * divisor)


def length_divisors(lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """50 plus 50 times each length relative to the mean, rounded down."""
    return np.array([50 + 50 * int(n) * documents // total for n in lengths], dtype=np.int64)


def best_documents(lists: list[Postings], divisors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` best documents of a shard, equal scores by id."""
    lists = sorted(lists, key=lambda p: -p.best)
    left = np.append(np.cumsum([p.best for p in lists][::-1])[::-1], 0)  # best possible score from each list on
    totals = np.zeros(len(divisors), dtype=np.int64)
    threshold, at = 1, 0

    def kth(scores: np.ndarray) -> int:
        return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) > k else 0

    while at < len(lists) and left[at] >= threshold:
        lists[at].add_to(totals, np.ones(len(lists[at].firsts), dtype=bool), divisors)
        at += 1
        threshold = max(threshold, kth(totals))
    found = np.flatnonzero(totals)
    for i in range(at, len(lists)):
        block = np.searchsorted(lists[i].firsts, found, side="right") - 1
        bound = np.where(block >= 0, lists[i].bounds[block], 0)
        is_possible = totals[found] + bound + left[i + 1] >= threshold
        found, block = found[is_possible], block[is_possible]
        chosen = np.zeros(len(lists[i].firsts), dtype=bool)
        chosen[block[block >= 0]] = True
        lists[i].add_to(totals, chosen, divisors)
        threshold = max(threshold, kth(totals[found]))
    found = found[totals[found] >= threshold]
    order = np.lexsort([ids[found], -totals[found]])[:k]
    return found[order], totals[found[order]]


def search_block(index: DataFrame, queries: list[tuple], k: int, item_type: T.DataType) -> DataFrame:
    """``query, item_id, doc_id, score``: the best documents of every shard for queries ``(query, item_id, terms)``."""
    spark = index.sparkSession
    documents, total = index.where("term is null").agg(F.sum("found"), F.sum("total")).first()
    terms = spark.createDataFrame([(t,) for t in sorted({t for q in queries for t in q[2]})], "term string")
    lists = index.join(F.broadcast(terms), "term", "left_semi")
    found = lists.groupBy("term").agg(F.sum("found")).collect()
    weights = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for t, df in found}
    doc_type = index.schema["ids"].dataType.elementType
    result = T.StructType(
        [
            T.StructField("query", T.LongType()),
            T.StructField("item_id", item_type),
            T.StructField("doc_id", doc_type),
            T.StructField("score", T.LongType()),
        ]
    )
    names = [(f.name, to_arrow_type(f.dataType)) for f in result]

    def search(shard: pa.Table) -> pa.Table:
        head = shard.filter(pc.is_null(shard["term"]))
        lists = shard.filter(pc.is_valid(shard["term"]))
        divisors = length_divisors(np.array(head["lengths"][0].as_py(), dtype=np.int64), documents, total)
        ids = head["ids"].combine_chunks()[0].values
        order = pc.rank(ids, null_placement="at_start", tiebreaker="first").to_numpy(zero_copy_only=False)
        postings = {}
        for i in range(lists.num_rows):
            row = {c: lists[c][i] for c in ("term", "found", "data", *LISTS)}
            ints = {c: row[c].values.to_numpy() for c in LISTS}
            weight, size = weights[row["term"].as_py()], row["found"].as_py()
            level = weight * word_score(ints["level_count"].astype(np.int64), length_divisors(ints["level_length"], documents, total))
            starts = np.flatnonzero(np.diff(ints["level_block"], prepend=-1))
            postings[row["term"].as_py()] = Postings(
                weight, ints["firsts"], ints["ends"], np.frombuffer(row["data"].as_buffer(), dtype=np.uint8),
                np.maximum.reduceat(level, starts), np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64),
            )
        out = {name: [] for name, _ in names}
        for query, item_id, query_terms in queries:
            places, scores = best_documents([postings[t] for t in query_terms if t in postings], divisors, order, k)
            out["query"] += [query] * len(places)
            out["item_id"] += [item_id] * len(places)
            out["doc_id"] += ids.take(pa.array(places)).to_pylist()
            out["score"] += scores.tolist()
        return pa.table({name: pa.array(out[name], kind) for name, kind in names})

    relevant = lists.select(index.columns).unionByName(index.where("term is null"))
    return relevant.groupBy("shard").applyInArrow(search, result)


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item's text best.

    A document's score adds up, for each distinct word of the item, the word's rarity times a
    share that grows with its count and shrinks with the document's length. Documents without
    a common word are never returned; equal scores are ranked by ascending ``doc_id``. Items
    with a null text or no words have no rows; items equal in id and text count once, and
    items that share only their id are ranked apart. Items are searched in blocks of bounded
    size, documents never leave their shard.
    """
    index = build_index(documents)
    queries = items.select("item_id", F.array_sort(F.array_distinct(words(F.col("text")))).alias("terms")).where(F.size("terms") > 0)
    queries = saved(queries.distinct().withColumn("query", F.xxhash64("item_id", "terms")), "queries")
    size = queries.agg(F.sum(F.length(F.array_join("terms", " ")) + 64)).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    best = []
    for b in range(blocks):
        block = queries.where(F.pmod("query", F.lit(blocks)) == b).select("query", "item_id", "terms").collect()
        best.append(saved(search_block(index, [tuple(q) for q in block], k, items.schema["item_id"].dataType), "best_of_shards"))
    merged = best[0]
    for more in best[1:]:
        merged = merged.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
