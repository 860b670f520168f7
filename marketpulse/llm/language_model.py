"""Bigram language model with deleted interpolation.

The probability of a word is a mixture of its share after the previous word, its share in
the corpus and a uniform share. The mixture depends on how often the previous word was
seen: each bucket of context frequencies has its own weights. They are learned by
expectation-maximisation on held-out counts, where every occurrence is judged by the
counts of all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.chunks import COUNT_SCHEMA, KEY_COUNTS, chunks_of, key_count_rows, key_totals, mixed, pack, totals_of, unpack
from marketpulse.llm.storage import saved

WORDS, PAIRS = 0, 1  # kinds of keys
END = 0  # number of the token that ends a text; it also stands before the first word
BUCKETS = 40  # by the binary logarithm of the context's count
STEPS_PER_BIT = 4  # precision of the probabilities that the weights are learned from
LEVELS = 256
KEYS_PER_SLICE = 2_000_000

TOKENS = "chunk long, doc_ids array<long>, learns array<boolean>, sizes array<int>, tokens binary, vocabulary binary"
SCORES = "doc_id long, learns boolean, n_tokens long, n_known long, base_score double, score double"


class Numbers(dict):
    """Gives every new word the next number."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, rows in chunks_of(batches):
        numbers = Numbers({b" ": END})  # no word has a space
        texts = [np.fromiter(map(numbers.__getitem__, r["text"].lower().split()), np.uint32) for r in rows]
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "chunk": chunk,
                    "doc_ids": [r["doc_id"] for r in rows],
                    "learns": [bool(r["learns"]) for r in rows],
                    "sizes": [len(t) + 1 for t in texts],
                    "tokens": pack(np.concatenate([x for t in texts for x in (t, np.array([END], np.uint32))])),
                    "vocabulary": pack(np.array([xxhash.xxh64_intdigest(w, 1) for w in numbers], np.uint64)),
                }
            ],
            pa.schema(
                [
                    ("chunk", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())),
                    ("learns", pa.list_(pa.bool_())),
                    ("sizes", pa.list_(pa.int32())),
                    ("tokens", pa.binary()),
                    ("vocabulary", pa.binary()),
                ]
            ),
        )


def decoded(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a chunk: its tokens, those before them, hashed words, hashed pairs, and which tokens count."""
    tokens, vocabulary = unpack(row["tokens"], np.uint32), unpack(row["vocabulary"], np.uint64)
    before = np.concatenate([[END], tokens[:-1]])
    hashes = mixed(vocabulary)
    pairs = mixed(hashes[before] * np.uint64(3) + (hashes[tokens] ^ np.uint64(0x5555555555555555)))
    return tokens, before, hashes, pairs, np.repeat(np.array(row["learns"], bool), row["sizes"])


def joined_counts(row: dict, totals: pa.Table) -> tuple[np.ndarray, ...]:
    """Per token of a chunk: counts of the token, of its context and of both, and whether it was learned from."""
    tokens, before, hashes, pairs, learns = decoded(row)
    of_word = np.empty(len(hashes))
    of_word[np.argsort(hashes, kind="stable")] = totals_of(totals, WORDS)
    _, place = np.unique(pairs, return_inverse=True)
    return of_word[tokens], of_word[before], totals_of(totals, PAIRS)[place].astype(float), learns


def bucket_of(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)


def learned_weights(cells: pd.DataFrame, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights (bucket, [pair, word, uniform]) that make held-out tokens likeliest.

    ``cells`` counts tokens by ``bucket`` and probabilities ``pair`` and ``word``.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    parts = np.stack([cells["pair"], cells["word"], np.full(len(cells), uniform)], axis=1)
    bucket, n = cells["bucket"].to_numpy(), cells["n"].to_numpy(float)
    for _ in range(rounds):
        share = weights[bucket] * parts
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, i], BUCKETS) for i in range(3)], axis=1) + 1e-3
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def language_model_scores(documents: DataFrame) -> DataFrame:
    """Score every row of ``documents (doc_id, text, learns)`` by a model of those that learn.

    Words are lower-cased (A-Z) and split at ASCII white space; each text ends with an end
    token. Returns ``doc_id, learns, n_tokens, n_known, train_tokens, base_score, score``:
    the tokens, those seen in training, the size of the training text, the log10
    probability by add-one word counts and that by the model. Null texts are empty. Rows
    keep their number, repeated ones included. Nothing to learn from leaves the uniform
    share of one unknown word.
    """
    texts = documents.select("doc_id", F.coalesce("learns", F.lit(False)).alias("learns"), F.col("text").cast("binary").alias("text"))
    chunks = saved(texts.mapInArrow(tokenized, TOKENS), "tokens")
    size = chunks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    slices = size // KEYS_PER_SLICE + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens, _, hashes, pairs, learns = decoded(row)
                order = np.argsort(hashes, kind="stable")
                words = np.bincount(tokens[learns], minlength=len(hashes))
                keys, place = np.unique(pairs, return_inverse=True)
                rows = key_count_rows(WORDS, row["chunk"], hashes[order], words[order], slices)
                rows += key_count_rows(PAIRS, row["chunk"], keys, np.bincount(place[learns], minlength=len(keys)), slices)
                yield pa.RecordBatch.from_pylist(rows, COUNT_SCHEMA)

    totals = saved(key_totals(chunks.mapInArrow(counted, KEY_COUNTS)), "token_totals")
    known = totals.where(F.col("kind") == WORDS).agg(F.sum("n_keys"), F.sum("n_total")).first()
    vocabulary, n = known[0] or 0, known[1] or 0
    uniform = 1 / (vocabulary + 1)

    def held_out(left: pa.Table, right: pa.Table) -> pa.Table:
        cells = []
        for row in left.to_pylist():
            word, context, pair, learns = (x for x in joined_counts(row, right))
            word, context, pair = word[learns] - 1, context[learns] - 1, pair[learns] - 1
            coarse = lambda p: np.where(p > 0, np.minimum(np.round(-np.log2(np.maximum(p, 1e-30)) * STEPS_PER_BIT) + 1, LEVELS - 1), 0)
            code = (bucket_of(context) * LEVELS + coarse(pair / np.maximum(context, 1))) * LEVELS + coarse(word / max(n - 1, 1))
            cells.append(np.unique(code.astype(np.int64), return_counts=True))
        return pa.table({"cell": np.concatenate([c[0] for c in cells]), "n": np.concatenate([c[1] for c in cells])})

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = []
        for row in left.to_pylist():
            word, context, pair, _ = joined_counts(row, right)
            share = weights[bucket_of(context)]
            likely = share[:, 0] * pair / np.maximum(context, 1) + share[:, 1] * word / max(n, 1) + share[:, 2] * uniform
            base = np.log10((word + 1) / (n + vocabulary + 1))
            starts = np.cumsum([0, *row["sizes"][:-1]])
            sums = (np.add.reduceat(x, starts) for x in ((word > 0).astype(np.int64), base, np.log10(likely)))
            parts.append([pa.array(row["doc_ids"], pa.int64()), pa.array(row["learns"]), pa.array(row["sizes"], pa.int64()), *map(pa.array, sums)])
        names = [c.split()[0] for c in SCORES.split(", ")]
        return pa.concat_tables([pa.Table.from_arrays(p, names) for p in parts])

    both = lambda: chunks.groupBy("chunk").cogroup(totals.groupBy("chunk"))
    cells = both().applyInArrow(held_out, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    level = lambda code: np.where(code > 0, 2.0 ** (-(code - 1.0) / STEPS_PER_BIT), 0.0)
    code = cells["cell"].to_numpy(np.int64)
    weights = learned_weights(
        pd.DataFrame({"bucket": code // LEVELS**2, "pair": level(code // LEVELS % LEVELS), "word": level(code % LEVELS), "n": cells["n"]}),
        uniform,
    )
    # A context that was never seen has no pairs to go by.
    weights[0] = [0.0, *(weights[0, 1:] / weights[0, 1:].sum())] if n else [0.0, 0.0, 1.0]
    return both().applyInArrow(scored, SCORES).withColumn("train_tokens", F.lit(n).cast("long"))
