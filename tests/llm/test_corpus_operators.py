"""Corpus operators against brute force, on small made-up rows that include odd ones."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marketpulse.llm import repeated_text
from marketpulse.llm.chunks import unpack
from marketpulse.llm.decontaminate import benchmark_hits, without_contaminated
from marketpulse.llm.language_model import language_model_scores
from marketpulse.llm.line_dedup import without_repeated_lines
from marketpulse.llm.quality import fit_quality_model, quality_score
from marketpulse.llm.quality_rules import judged_documents
from marketpulse.llm.repeated_text import STRINGS_PER_KEY, single_strings, stretches, suffix_order, without_repeated_text
from marketpulse.llm.simhash import fingerprint_links, near_duplicate_groups, text_fingerprint, without_near_duplicates

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(seed, n=60):
    """Made-up words, the same for the same seed."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), 5)) for _ in range(n))


BASE = sentence(1, 120)
TEXTS = {
    1: BASE,
    2: BASE,  # exact copy
    3: BASE.replace(" ", "  ", 3) + " more",
    4: f"{sentence(2)}\n{sentence(3)}\n{sentence(4)}",
    5: f"{sentence(5)}\n{sentence(3)}\nshort line",
    6: "",
    7: None,
    8: "one",
    9: "déjà vu — Ünïcode İ 漢字 " * 30,
    10: "x" * 3000,
    11: "the same words again and again\n" * 40,
    12: sentence(6, 9) + "\r\n\t" + sentence(7, 5000),
    13: "A B C d e f g h i j k",
    14: "\u0000 \u000b nul and tab",
}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "src0", len(t or "")) for i, t in TEXTS.items()]
    rows += [(None, sentence(8), None, None, None), rows[3]]  # a row without an id, and a repeated row
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def bytes_of(text):
    return (text or "").encode()


def test_fingerprint_bits_follow_the_majority():
    for text in TEXTS.values():
        words = bytes_of(text).lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert text_fingerprint(None if text is None else text.encode()) == expected


def test_near_duplicate_groups_equal_brute_force(documents, empty):
    found = [(r[0], r[1] % 2**64, r[2]) for r in near_duplicate_groups(documents, distance=6).collect()]
    prints = {f for _, f, _ in found}
    group = {f: {f} for f in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 6 and group[a] is not group[b]:
                group[a] |= group[b]
                for f in group[a]:
                    group[f] = group[a]
    for _, f, component in found:
        assert component == min((i for i, g, _ in found if g in group[f] and i is not None), default=None)
    assert len(found) == documents.count()
    assert near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("tree_size", [7, 20_000])
def test_large_shards_lose_no_link(spark, tree_size):
    rng = np.random.default_rng(3)
    flips = (np.uint64(1) << rng.integers(0, 64, (120, 3), np.uint64)).sum(axis=1, dtype=np.uint64)
    values = sorted({int(v) for v in np.concatenate([flips, ~flips[:60], rng.integers(0, 2**63, 40, np.uint64)]).view(np.int64)})
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, tree_size).collect()

    def groups(pairs):
        name = {v: v for v in values}
        for a, b in pairs:
            old, new = name[a], name[b]
            name = {v: new if n == old else n for v, n in name.items()}
        return {frozenset(v for v in values if name[v] == n) for n in name.values()}

    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4
    assert all(near(a, b) for a, b in links)
    assert groups(links) == groups((a, b) for a in values for b in values if a < b and near(a, b))


def test_one_row_of_each_group_stays(documents):
    kept = without_near_duplicates(documents)
    ids = [r["doc_id"] for r in kept.collect()]
    assert 1 in ids and 2 not in ids and ids.count(4) == 1 and None in ids
    assert kept.columns == documents.columns


WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def ascii_lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def test_benchmark_hits_equal_brute_force(spark, documents, empty):
    items = {
        "a": " ".join(TEXTS[1].split()[20:45]).upper(),
        "b": " ".join(TEXTS[1].split()[30:40]),
        "c": "One",
        "d": "",
        "e": None,
        "f": sentence(99, 30),
        "g": "c d",
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    got = by_id(benchmark_hits(documents, benchmark), "n_words", "n_hit", "item_ids")
    windows = [
        (name, words[i : i + 10])
        for name, text in items.items()
        if (words := WORD.findall(ascii_lower(text)))
        for i in range(max(len(words) - 9, 1))
    ]
    for i, text in TEXTS.items():
        words = WORD.findall(ascii_lower(text))
        hit, names = set(), set()
        for name, window in windows:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    names.add(name)
        assert (got[i][0], got[i][1], set(got[i][2])) == (len(words), len(hit), names), i
    assert {r["doc_id"] for r in without_contaminated(documents, benchmark).collect()} == {
        i for i in [*TEXTS, None] if got[i][1] == 0
    }
    assert benchmark_hits(empty, benchmark).count() == 0
    assert benchmark_hits(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def without_repeated_runs(texts, min_words):
    """Text and removed lines of all ``texts``, by comparing every run of lines of every length."""
    seen, out = set(), {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        worded = [k for k, line in enumerate(lines) if line.split()]
        gone = set()
        for a in range(len(worded)):
            total, runs = 0, set()
            for b in range(a, len(worded)):
                total += len(re.split("[ \t\n\x0b\f\r]+", lines[worded[b]].strip(" \t\n\x0b\f\r")))
                run = tuple(lines[k] for k in worded[a : b + 1])
                if total >= min_words and run in seen:
                    gone |= set(worded[a : b + 1])
                elif total >= min_words:
                    runs.add(run)
            seen |= runs
        out[i] = (None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone), sorted(gone))
    return out


def test_repeated_line_runs_equal_brute_force(documents, empty):
    out = by_id(without_repeated_lines(documents, min_words=50), "text", "removed_lines")
    expected = without_repeated_runs(TEXTS, 50)
    assert {i: out[i] for i in TEXTS} == expected
    assert without_repeated_lines(empty).count() == 0


def test_repeated_line_runs_go_to_their_last_line(spark):
    long, short, other = sentence(20, 60), sentence(21, 5), sentence(22, 5)
    # The earliest copy of the long line is followed by another line than the later ones.
    texts = {1: f"{long}\n{other}", 2: f"{long}\n{short}", 3: f"{long}\n{short}", 4: f"{other}\n{long}\n{short}\n{other}"}
    out = by_id(without_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")), "text", "removed_lines")
    assert out == without_repeated_runs(texts, 50)
    assert out[3] == ("", [0, 1])

    rng = np.random.default_rng(5)
    pool = [sentence(30 + i, n) for i, n in enumerate([1, 1, 2, 3, 7, 12])]
    texts = {i: "\n".join(rng.choice(pool, rng.integers(1, 14))) for i in range(120)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert by_id(without_repeated_lines(rows, min_words=10), "text", "removed_lines") == without_repeated_runs(texts, 10)


def test_repeated_rows_do_not_hide_their_lines_from_other_documents(spark):
    passage = "\n".join(f"{sentence(i, 3)}" for i in range(4))
    rows = [(1, f"first\n{passage}\nend")] * 3 + [(2, f"second\n{passage}"), (None, passage)]
    out = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=10).collect()
    assert sorted((r["doc_id"] or 9, r["text"]) for r in out) == [(1, rows[0][1])] * 3 + [(2, "second"), (9, "")]


@pytest.mark.parametrize("length, strings_per_key", [(50, STRINGS_PER_KEY), (21, STRINGS_PER_KEY), (50, 5)])
def test_repeated_text_equals_brute_force(documents, empty, length, strings_per_key):
    edited = without_repeated_text(documents.dropDuplicates(["doc_id"]), length, strings_per_key)
    got = {r["doc_id"]: r for r in edited.collect()}
    seen = set()
    for i, text in TEXTS.items():
        data = bytes_of(text)
        strings = [data[k : k + length] for k in range(len(data) - length + 1)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(length)}
        seen |= set(strings)
        assert bytes(got[i]["kept"]) == bytes(c for k, c in enumerate(data) if k not in gone), i
        assert sum(got[i]["ends"]) - sum(got[i]["starts"]) == len(gone)
    assert without_repeated_text(empty).count() == 0


def test_strings_around_a_shared_passage_are_dealt_out():
    texts = [bytes_of(f"{sentence(i, 12)} {sentence(1000, 12)} {sentence(2000 + i, 12)}") for i in range(600)]
    text = np.frombuffer(b"".join(texts), np.uint8)
    keys, starts, counts, docs = stretches(text, np.array([len(t) for t in texts]), 50)
    names, place = np.unique(keys, return_inverse=True)
    common = np.flatnonzero(np.bincount(place) == len(texts))
    assert len(common)
    for name in common:
        own = place == name
        strings = {text[a + i : a + i + 50].tobytes() for a, c in zip(starts[own], counts[own]) for i in range(c)}
        parts = np.full(own.sum(), counts[own].sum() // 100 + 1)
        rows, settled = single_strings(text, keys[own], parts, starts[own], counts[own], docs[own], 50)
        sizes = [len(unpack(r["ids"], np.int64)) for r in rows]
        assert sum(sizes) == len(strings) and max(sizes) <= 200
        assert sum(unpack(r["counts"], np.int64).sum() for r in rows) + len(settled) == counts[own].sum()


def test_texts_with_equal_hashes_are_not_taken_for_copies(monkeypatch):
    rng = np.random.default_rng(6)
    passages = [rng.integers(97, 100, 60, np.uint8) for _ in range(12)]
    text = np.concatenate([passages[i] for i in rng.integers(0, 12, 80)])
    starts, counts, ids = np.arange(0, len(text), 60), np.full(80, 11), rng.permutation(80)
    keys = np.zeros(80, np.uint64)
    whole = [text[s : s + 60].tobytes() for s in starts]
    # Nearly all hashes collide.
    monkeypatch.setattr(repeated_text, "mixed", lambda values: values & np.uint64(1))
    kept = repeated_text.without_copies(text, keys, starts, counts, ids, 50)
    for i in np.flatnonzero(~kept):
        assert any(whole[j] == whole[i] and ids[j] < ids[i] for j in range(80))
    assert {whole[i] for i in np.flatnonzero(kept)} == set(whole) and not kept.all()

    rows, settled = single_strings(text, keys, np.ones(80, np.int64), starts, counts, ids, 50)
    owner = dict(zip((starts[:, None] + np.arange(11)).ravel().tolist(), np.repeat(ids, 11).tolist()))
    string = {at: text[at : at + 50].tobytes() for at in owner}
    for at in settled.tolist():
        assert any(string[b] == string[at] and owner[b] < owner[at] for b in owner)
    sent = {bytes(part) for r in rows for part in unpack(r["text"], np.uint8).reshape(-1, 50)}
    assert sent == set(string.values())


def test_suffixes_are_in_order():
    rng = np.random.default_rng(3)
    for alphabet in (2, 3, 256):
        text = rng.integers(0, alphabet, 400).astype(np.uint8)
        ends = np.array([150, 151, 400])
        order = suffix_order(text, ends, np.arange(400), 50)
        suffixes = [text[i : ends[ends > i][0]].tobytes()[:50] for i in order]
        assert suffixes == sorted(suffixes) and len(set(order.tolist())) == 400


def test_language_model_counts_and_improves_on_word_counts(spark, empty):
    rng = np.random.default_rng(1)
    # Made-up texts in which each word mostly decides the next.
    texts = []
    for _ in range(200):
        at, words = 0, []
        for _ in range(80):
            at = (at * 3 + 1) % 50 if rng.random() < 0.9 else int(rng.integers(50))
            words.append(f"W{at}")
        texts.append(" ".join(words))
    rows = [(i, t, i % 5 != 0) for i, t in enumerate([*texts, None, "", "never seen"])]
    out = language_model_scores(spark.createDataFrame(rows, "doc_id long, text string, learns boolean").repartition(4)).toPandas()
    counts = Counter(w for _, t, learns in rows if learns for w in [*bytes_of(t).lower().split(), None])
    n, v = sum(counts.values()), len(counts)
    for r in out.itertuples():
        words = [*bytes_of(rows[r.doc_id][1]).lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.score < 0
    held = out[~out.learns & (out.n_tokens > 50)]
    assert held.score.sum() > 0.6 * held.base_score.sum()
    assert language_model_scores(empty.withColumn("learns", F.lit(True))).count() == 0


def test_quality_rules_count_like_brute_force(documents, empty):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = by_id(judged_documents(documents), *columns, "kept")
    word = re.compile("[^\x20\x09-\x0d]+")
    for i, text in TEXTS.items():
        text = text or ""
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert got[i][:6] == (*expected, failed), i
        assert not (failed and got[i][6])
    assert got[1][6] and got[4][6]
    assert judged_documents(empty).count() == 0


def test_unusual_repetition_is_rejected_below_the_base_rule(spark):
    words = sentence(500, 100).split()
    rows = [(i, sentence(i, 100), "en", "src0") for i in range(150)] + [(150, " ".join(words[:90] + words[:10]), "en", "src0")]
    out = by_id(judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "n_repeat_words", "base_failed", "kept")
    assert out[150] == (20, False, False)
    assert all(out[i] == (0, False, True) for i in range(150))


def test_long_words_of_a_rare_language_are_usual(spark):
    rows = [(i, sentence(i, 40), "en", "src0") for i in range(150)]
    rows += [(i, " ".join(a + b + c + d for a, b, c, d in zip(*[iter(sentence(i, 160).split())] * 4)), "rare", f"src{i % 2}") for i in range(150, 155)]
    out = by_id(judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "base_failed", "kept")
    assert set(out.values()) == {(False, True)}


def test_quality_classifier_on_held_out_rows(spark, empty):
    # Made-up labels: shouted texts full of symbols are bad.
    good = [(i, sentence(i, 40 + i % 50), 1) for i in range(300)]
    bad = [(300 + i, sentence(300 + i, 40 + i % 50).upper().replace(" ", "!! "), 0) for i in range(150)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    learned = rows.where("doc_id % 4 <> 2")
    model = fit_quality_model(rows, learned.select("doc_id", "quality"))
    held = rows.where("doc_id % 4 = 2").select("quality", quality_score(model, F.col("text")).alias("score")).toPandas()
    assert ((held.score >= 0.7) == (held.quality == 1)).mean() > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string").select(quality_score(model, F.col("text")).alias("s"))
    assert all(0 <= r["s"] <= 1 for r in odd.collect())
    assert fit_quality_model(empty, learned.select("doc_id", "quality")) is None
    assert rows.limit(1).select(quality_score(None, F.col("text"))).first()[0] == 1.0


def test_other_columns_may_have_any_name(spark, documents):
    names = ["row", "document", "version", "words", "_places", "_edit", "_doc_id", "_version", "n_lines", "key", "a.b", "first"]
    wide = documents.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    benchmark = spark.createDataFrame([("a", "one", 1)], "item_id string, text string, words int")
    for out in (without_contaminated(wide, benchmark), without_near_duplicates(wide)):
        assert out.columns == wide.columns
        assert {tuple(r[5:]) for r in out.collect()} == {tuple(range(len(names)))}
    edited = without_repeated_lines(wide)
    own = [n for n in names if n != "n_lines"]
    assert edited.columns == [*documents.columns, *own, "n_lines", "removed_lines"]
    assert {tuple(r[5:-2]) for r in edited.collect()} == {tuple(i for i, n in enumerate(names) if n != "n_lines")}
    assert judged_documents(wide).count() == near_duplicate_groups(wide).count() == without_repeated_text(wide).count() == len(TEXTS) + 2
    assert language_model_scores(wide.withColumn("learns", F.lit(True))).count() == len(TEXTS) + 2
