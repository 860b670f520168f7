"""Ranked search, embedding whitening and document fingerprints against brute force, on small made-up rows."""

import hashlib
import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from marketpulse.llm import ranked_search
from marketpulse.llm.fingerprints import edited_fingerprints, text_fingerprints
from marketpulse.llm.ranked_search import from_varints, ranked_documents, to_varints
from marketpulse.llm.whitening import largest_roots, polynomial_modulo, roots_above, whitened_embeddings
from tests.plans import plan_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
ODD_TEXTS = [None, "", " \n\t", "-- !!", "one", "One ONE one", "Déjà vu İ 漢字 déjà", "x" * 5000, "the end. " * 900]


def prose(seed, n, vocabulary=300):
    """Made-up words, frequent ones more often; the same for the same seed."""
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in np.minimum(rng.zipf(1.3, n), vocabulary))


def word_counts(text):
    return Counter(w.translate(LOWER) for w in WORD.findall(text or ""))


def best_by_brute_force(documents, items, k):
    counts = [(i, word_counts(t)) for i, t in documents]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    result = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                for w in word_counts(text)
                if w in c
            )
            if score > 0:
                scores.append((-score, doc_id))
        result += [(item_id, rank + 1, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scores)[:k])]
    return sorted(result)


@pytest.mark.parametrize("shard_documents", [7, 1 << 14])
def test_ranked_documents_match_brute_force(spark, monkeypatch, shard_documents):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard_documents)
    documents = list(enumerate([*ODD_TEXTS, *[prose(i, 5 + 3 * i) for i in range(300)], *["w1 w2 same"] * 20]))
    items = [(1, "w1 w2 w300 w17 w17"), (2, "the END"), (3, None), (4, "nowhere"), (5, prose(7, 60)), (6, "w3"), (7, "déjà 漢字")]
    frame = spark.createDataFrame([(t, i, "x") for i, t in documents], "text string, doc_id long, term string").repartition(3)
    found = ranked_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(tuple(r) for r in found.collect()) == best_by_brute_force(documents, items, 10)


def test_blocks_that_cannot_matter_stay_compressed(spark, monkeypatch):
    opened = []
    add_to = ranked_search.Postings.add_to

    def counting(postings, totals, chosen, divisors):
        add_to(postings, totals, chosen, divisors)
        opened.append((int(postings.is_open.sum()), len(postings.is_open)))

    # One rare word that ten documents have often, and a common one that all have.
    texts = [("rare " * 5 if i < 10 else "") + "common other" for i in range(2000)]
    schema = ranked_search.pa.schema(
        [(f.name, ranked_search.to_arrow_type(f.dataType)) for f in ranked_search.index_schema(ranked_search.T.LongType())]
    )
    monkeypatch.setattr(ranked_search.Postings, "add_to", counting)
    ids = ranked_search.pa.array(range(len(texts)))
    head, lists = ranked_search.posting_lists(ids, texts, 0, schema)
    lengths = np.array(head["lengths"][0].as_py())
    divisors = ranked_search.length_divisors(lengths, len(texts), int(lengths.sum()))
    postings = []
    for i, weight in [(lists["term"].to_pylist().index("rare"), 5000), (lists["term"].to_pylist().index("common"), 1)]:
        ints = {c: lists[c][i].values.to_numpy() for c in ranked_search.LISTS}
        size = lists["found"][i].as_py()
        bounds = np.full(len(ints["firsts"]), weight * 1000_000)
        data = np.frombuffer(lists["data"][i].as_buffer(), dtype=np.uint8)
        postings.append(ranked_search.Postings(weight, ints["firsts"], ints["ends"], data, bounds, np.zeros(size, int), np.zeros(size, int)))
    places, _ = ranked_search.best_documents(postings, divisors, np.arange(len(texts)), 5)
    assert set(places) <= set(range(10))
    assert opened[-1] == (1, 32)


def test_varints_round_trip():
    values = np.array([0, 1, 127, 128, 300, 16383, 16384, 2**31, 0])
    data, ends = to_varints(values)
    assert from_varints(data).tolist() == values.tolist()
    assert ends[-1] == len(data)


def test_search_of_empty_tables_is_empty(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_documents(documents, items).count() == 0
    assert ranked_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_polynomial_of_a_known_matrix():
    matrix = np.array([[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 5, 0], [0, 0, 0, 0]], dtype=object)
    p = 2**31 - 1  # (x - 1)(x - 3)(x - 5)x
    assert polynomial_modulo(matrix, p) == [1, p - 9, 23, p - 15, 0]
    assert [roots_above([1, -9, 23, -15, 0], a) for a in (-1, 0, 1, 4, 5)] == [4, 3, 2, 1, 0]
    assert [round(r / 2**128, 9) for r in largest_roots([1, -9, 23, -15, 0], 3)] == [5, 3, 1]


def whitened(spark, vectors, **options):
    rows = [(i, v, 0.5) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double").repartition(2)
    return whitened_embeddings(frame, **options).orderBy("vec_id", "component").toPandas()


def test_whitened_embeddings_match_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    rows = [v.tolist() for v in vectors] + [vectors[0].tolist()] * 50
    unusable = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0]]
    found = whitened(spark, rows + unusable, components=5)
    x = np.floor(np.array(rows, dtype=float) * 64).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    assert found["vec_id"].nunique() == len(rows) and set(found["n"]) == {n}
    assert found["deviation"].to_numpy()[::5].tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - sums / n) @ axes[:, :-6:-1] / np.sqrt(values[:-6:-1])
    actual = found["whitened"].to_numpy().reshape(-1, 5)
    assert np.allclose(actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found["explained"][:5], values[:-6:-1] / values.sum(), rtol=1e-12)
    assert found["identity_error"].max() < 1e-12


def test_whitening_of_equal_variances_and_of_no_variance(spark):
    crosses = [[float(s * (i == j)) for j in range(20)] for i in range(20) for s in (1, -1)]
    found = whitened(spark, crosses)  # all 20 eigenvalues are equal
    assert len(found) == 40 * 16 and found["identity_error"].max() < 1e-12
    assert len(whitened(spark, [[0.5, 1.0]] * 3)) == 0
    assert len(whitened(spark, [])) == 0
    line = whitened(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]])
    assert set(line["component"]) == {1} and set(line["explained"]) == {1.0}


def test_edited_texts_follow_the_order_of_ids(spark):
    texts = {i * 7 % 101: t for i, t in enumerate([*ODD_TEXTS, *[prose(i, 3 * i) for i in range(60)]])}
    rows = [(i, t, "a") for i, t in texts.items()] + [(list(texts)[20], texts[list(texts)[20]], "a")]  # one row twice
    documents = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    found = {r["doc_id"]: r for r in edited_fingerprints(documents).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for i, doc_id in enumerate(ids):
        text, following = texts[doc_id] or "", texts[ids[(i + 1) % len(ids)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert found[doc_id]["n_chars"] == len(text)
        assert found[doc_id]["edited"] == hashlib.sha256(edited.encode()).hexdigest()
        if word_counts(text) == word_counts(edited):
            assert found[doc_id]["near_edited"] == 1


def test_fingerprints_estimate_the_generalised_jaccard_similarity(spark):
    # Every pair has words of its own, so that the errors are independent.
    texts = [(prose(i % 160, 100) + " " + prose(1000 + i, 3 * (i % 30))).replace("w", f"w{i % 160}x") for i in range(320)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = dict(tuple(r) for r in text_fingerprints(frame).collect())
    errors = []
    for a in range(160):
        left, right = word_counts(texts[a]), word_counts(texts[a + 160])
        exact = Fraction(sum((left & right).values()), sum((left | right).values()))
        same = sum(prints[a][i : i + 4] == prints[a + 160][i : i + 4] for i in range(0, len(prints[a]), 4))
        errors.append(same / (len(prints[a]) / 4) - float(exact))
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.1


def test_fingerprints_depend_on_word_counts_only(spark):
    texts = [*ODD_TEXTS, prose(1, 500)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, " - ".join(sorted(word_counts(t).elements(), reverse=True))) for i, t in enumerate(texts)]
    prints = dict(tuple(r) for r in text_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    with_words = [i for i, t in enumerate(texts) if word_counts(t)]
    assert sorted(prints) == with_words + [100 + i for i in with_words]
    assert all(prints[i] == prints[100 + i] for i in with_words)


def test_fingerprints_count_the_words_of_a_text_in_its_own_row(spark):
    plan = plan_text(text_fingerprints(spark.createDataFrame([(1, "a b a")], "doc_id long, text string")))
    grouped = [line for line in plan.splitlines() if line.startswith("Keys")]
    assert grouped and all("doc_id" in line and "term" not in line for line in grouped)


def test_fingerprints_of_an_empty_table_and_of_one_document(spark):
    documents = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    assert edited_fingerprints(documents.limit(0)).count() == 0
    (only,) = edited_fingerprints(documents).collect()
    assert only["near_next"] == 1
    no_id = spark.createDataFrame([(None, "a b"), (None, None), (3, "a b")], "doc_id long, text string")
    assert edited_fingerprints(no_id).count() == 3
