"""Whole corpus jobs over a folder of small tables, and learned scores, against plain Python."""

import hashlib
import math
import os
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketpulse.llm import queries
from marketpulse.llm.language_model import language_model_scores
from marketpulse.llm.quality_rules import MEASURES, judged_documents
from tests.llm.test_corpus_operators import DOCUMENTS, TEXTS, WORD, ascii_lower, bytes_of, sentence

ITEMS = {
    "b": " ".join(TEXTS[1].split()[20:45]).upper(),
    "a": " ".join(TEXTS[1].split()[30:41]),
    "c": "One!",
    "d": None,
    "e": "not in any text",
}
PAGE = "<p>made up</p>" * 100


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i % 3 > 0), 0) for i in TEXTS]
    pages = [(1, "https://www.Example.com/en/1?x", PAGE), (2, "http://a.net/es/", PAGE), (3, None, None), (4, "http://example.com/en/", "x")]
    tables = {
        "documents": ([(i, t, "en", "src0", len(t or "")) for i, t in TEXTS.items()], DOCUMENTS),
        "benchmark": (list(ITEMS.items()), "item_id string, text string"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "pages": (pages, "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_by(key, df):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_benchmark_hits_name_their_items(spark, base_dir):
    found = rows_by("doc_id", queries.document_benchmark_hits(spark, base_dir))
    assert found.keys() == TEXTS.keys()
    for i, text in TEXTS.items():
        words = WORD.findall(ascii_lower(text))
        hit, items = set(), set()
        for item, passage in ITEMS.items():
            wanted = WORD.findall(ascii_lower(passage))
            for window in [wanted[k : k + 10] for k in range(max(len(wanted) - 9, 1))] if wanted else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        items.add(item)
        expected = (i, len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()), bool(hit))
        assert tuple(found[i]) == expected
    assert found[1]["n_items"] == 2 and found[8]["n_items"] == 1


def test_repeated_text_digests(spark, base_dir):
    found = rows_by("doc_id", queries.document_repeated_text(spark, base_dir))
    seen = set()
    for i, text in TEXTS.items():
        data = bytes_of(text)
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen |= set(strings)
        kept = bytes(c for k, c in enumerate(data) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert tuple(found[i]) == (i, len(data), len(gone), spans, sha256(kept))


def test_packed_pieces_carry_their_ids(spark, base_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = queries.document_packing(spark, base_dir).collect()
    filled, covered = defaultdict(list), Counter()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in TEXTS.items()}
    for p in pieces:
        part = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert (len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))) == (p["length"], p["ids_crc32"])
        assert p["doc_tokens"] == len(ids[p["doc_id"]])
        covered.update((p["doc_id"], k) for k in range(p["start"], p["start"] + p["length"]))
        filled[p["sequence_id"]].append((p["offset"], p["length"]))
    assert set(covered.values()) == {1} and len(covered) == sum(map(len, ids.values()))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_page_jobs(spark, base_dir):
    records = rows_by("page_id", queries.page_archive_records(spark, base_dir))
    digest = hashlib.sha1(PAGE.encode()).hexdigest()
    columns = ("payload_bytes", "payload_digest", "record_type", "refers_to")
    assert [tuple(records[i][c] for c in columns) for i in (1, 2)] == [(1400, digest, "revisit", 2), (1400, digest, "response", None)]
    verdicts = rows_by("page_id", queries.page_url_verdicts(spark, base_dir))
    assert [tuple(verdicts[i])[1:] for i in (1, 2, 4)] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("a.net", "/es/", "net/es/", "block"),
        ("example.com", "/en/", "example.com/en/", "block"),
    ]
    assert tuple(verdicts[3])[1:4] == ("", "", None) and verdicts[3]["verdict"] in ("allow", "block")


def test_held_out_rows_and_fingerprints(spark, base_dir):
    quality = rows_by("doc_id", queries.document_quality(spark, base_dir))
    scores = rows_by("doc_id", queries.document_language_scores(spark, base_dir))
    groups = rows_by("doc_id", queries.document_near_duplicates(spark, base_dir))
    assert quality.keys() == scores.keys() == groups.keys() == TEXTS.keys()
    for i in TEXTS:
        assert quality[i]["held_out"] == (remainder(i, 4) == 2) and scores[i]["held_out"] == (remainder(i, 7) == 2)
        assert 0 <= quality[i]["score"] <= 1 and quality[i]["predicted"] == int(quality[i]["score"] >= 0.7)
        near = [j for j in TEXTS if groups[j]["component_id"] == groups[i]["component_id"]]
        assert groups[i]["component_id"] == min(near) and len(groups[i]["fingerprint"]) == 16
    assert groups[6]["fingerprint"] == groups[7]["fingerprint"] == "0" * 16
    assert groups[2]["component_id"] == 1


def test_language_scores_follow_deleted_interpolation(spark):
    rng = np.random.default_rng(4)
    # Made-up texts in which a word often follows the one before it in the alphabet.
    def text():
        at, out = 0, []
        for _ in range(60):
            at = (at + 1) % 26 if rng.random() < 0.7 else int(26 * rng.random() ** 2)
            out.append(chr(97 + at))
        return " ".join(out)

    rows = [(i, text(), i % 4 != 0) for i in range(120)] + [(120, "a zz b", False), (121, "", False)]
    pairs_of = lambda t: list(zip([None, *t.split()], [*t.split(), None]))
    learned = [p for _, t, learns in rows if learns for p in pairs_of(t)]
    pairs, words = Counter(learned), Counter(w for _, w in learned)
    n, uniform = len(learned), 1 / (len(words) + 1)
    bucket = lambda context: int(math.log2(context + 1))

    # Every occurrence is judged by the counts of all others.
    parts = np.array([[(pairs[a, b] - 1) / max(words[a] - 1, 1), (words[b] - 1) / (n - 1), uniform] for a, b in learned])
    buckets = np.array([bucket(words[a] - 1) for a, _ in learned])
    weights = {}
    for k in set(buckets):
        own, w = parts[buckets == k], np.full(3, 1 / 3)
        for _ in range(60):
            share = own * w
            w = (share / share.sum(axis=1, keepdims=True)).mean(axis=0)
        weights[k] = w
    found = rows_by("doc_id", language_model_scores(spark.createDataFrame(rows, "doc_id long, text string, learns boolean").repartition(3)))
    for i, t, _ in rows:
        if "zz" in t:
            assert found[i]["score"] < -2  # an unknown word, and a context that was never seen
            continue
        expected = sum(
            math.log10(np.dot(weights[bucket(words[a])], [pairs[a, b] / words[a], words[b] / n, uniform])) for a, b in pairs_of(t)
        )
        assert found[i]["score"] == pytest.approx(expected, rel=0.02), i


def test_adaptive_limits_equal_plain_quartiles(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(240):
        words = sentence(i, 60).split()
        for k in range(int(rng.integers(0, 12))):
            words[k] = "#" * int(rng.integers(1, 9 if i % 9 else 60))
        lang, source = [("en", "a"), ("en", "b"), ("de", "a"), (None, None)][i % 4 if i % 5 else 0]
        rows.append((i, " ".join(words), lang, source))
    found = rows_by("doc_id", judged_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    measured = {}
    for i, text, _, _ in rows:
        r = found[i]
        assert not r["base_failed"] and r["n_dup_lines"] == 0
        measured[i] = [r["n_symbols"] / r["n_words"], 0.0, r["n_repeat_words"] / r["n_words"], r["word_chars"] / r["n_words"]]

    def quartiles(ids, m):
        values = sorted(measured[i][m] for i in ids)
        return np.array([values[max(math.ceil(q * len(values)) - 1, 0)] for q in (0.25, 0.75)])

    ids = [r[0] for r in rows]
    rejected = set()
    for i, _, lang, source in rows:
        same_lang = [r[0] for r in rows if r[2] == lang]
        own = [r[0] for r in rows if r[2:] == (lang, source)]
        for m, (name, spread) in enumerate(MEASURES.items()):
            wide = quartiles(same_lang, m)
            if name != "word_length":
                share = len(same_lang) / (len(same_lang) + 100)
                wide = share * wide + (1 - share) * quartiles(ids, m)
            share = len(own) / (len(own) + 100)
            low, high = share * quartiles(own, m) + (1 - share) * wide
            if measured[i][m] > high + 6 * max(high - low, spread):
                rejected.add(i)
    assert {i for i in ids if not found[i]["kept"]} == rejected
    assert 0 < len(rejected) < 60


def test_pipeline_stages_on_odd_and_no_rows(spark, base_dir):
    odd = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "", "en", "a", 0), (4, None, "en", "a", 0), (5, sentence(77), "en", "a", 359)]
    documents = spark.createDataFrame(odd, DOCUMENTS)
    alone = {name: stage(spark, documents, base_dir) for name, stage in corpus_pipeline.STAGES}
    for name in ("line dedup", "benchmark decontamination"):
        assert sorted(r["doc_id"] for r in alone[name].collect()) == [1, 2, 3, 4, 5]
    assert sorted(r["doc_id"] for r in alone["near-duplicates"].collect()) == [1, 5]
    assert [r["length"] for r in alone["packing"].where("doc_id < 5").collect()] == [1] * 4
    assert alone["quality classifier"].count() <= 5
    for name, stage in corpus_pipeline.STAGES:
        none = stage(spark, documents.limit(0), base_dir)
        assert none.count() == 0 and none.columns == alone[name].columns, name
