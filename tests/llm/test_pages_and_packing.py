"""Exact round trips of WARC archives and packed sequences; URL rules."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marketpulse.llm.packing import hilbert_index, load_tokenizer, packed_pieces, token_ids
from marketpulse.llm.url_filter import UrlRule, judged_urls
from marketpulse.llm.warc import capture_history, merged_runs, read_captures, sort_key, write_archives

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LONG = "<p>déjà</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (1, "https://a.example.com/x?q=1", LONG),
        (2, "https://a.example.com/x?q=1", LONG),
        (3, "HTTP://B.Example.com", LONG),
        (4, None, None),
        (5, "no scheme\r\nWARC-Type: evil", ""),
        (6, "https://c.example.org/", "small"),
        (7, "https://c.example.org/", "small"),
        (None, "https://c.example.org/", LONG),
        (8, "https://long.example.org/", "y" * 300_000),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)


def test_archives_give_back_every_page(spark, pages):
    out = {r["page_id"]: r for r in capture_history(read_captures(spark, write_archives(pages))).collect()}
    assert len(out) == pages.count()
    for page in pages.collect():
        payload = (page["html"] or "").encode()
        row = out[page["page_id"]]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page["html"] == LONG and page["page_id"] != 3
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
    assert capture_history(read_captures(spark, write_archives(pages.limit(0)))).count() == 0


def test_archives_and_merge_tasks_stay_small(spark):
    rows = [(i, f"https://host{i % 7}.example.com/{i % 50}", f"page {i}") for i in range(2000)]
    path = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), pages_per_archive=100)
    assert spark.read.format("binaryFile").load(path).select("path").count() >= 20
    history = capture_history(read_captures(spark, path), captures_per_task=100)
    per_task = [r["count"] for r in history.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 15 and max(per_task) < 400
    got = [sort_key(r.asDict()) for r in history.collect()]
    assert got == sorted(got) and sorted(k[-1] for k in got) == list(range(2000))


def test_loser_tree_merges_any_number_of_runs():
    rng = np.random.default_rng(5)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [
            [{"url_key": k, "captured_at": "", "page_id": None} for k in sorted(rng.choice(list("abcdefg"), rng.integers(0, 9)))]
            for _ in range(count)
        ]
        merged = [sort_key(r) for r in merged_runs(runs)]
        assert merged == sorted(sort_key(r) for run in runs for r in run)


def test_longest_url_rule_wins(spark):
    rules = [UrlRule("allow", "com/"), UrlRule("block", "example.com/en/"), UrlRule("allow", "www.example.com/en/")]
    urls = {
        "https://Example.COM/en/1": ("example.com/en/", "block"),
        "https://www.example.com/en/1": ("www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("com/", "allow"),
        "http://example.com": (None, None),
        "http://x.org?u=http://a.com/": (None, None),
        "mailto:x": (None, None),
        None: (None, None),
    }
    pages = spark.createDataFrame([(u, "x", 1, 2, 3) for u in urls], "url string, host string, length int, page int, ruled int")
    rows = judged_urls(pages, rules).collect()
    assert all((r["length"], r["page"], r["ruled"]) == (1, 2, 3) for r in rows)
    for r in rows:
        rule, verdict = urls[r["url"]]
        assert r["rule"] == rule and (verdict is None or r["verdict"] == verdict) and r["verdict"] in ("allow", "block")
    assert {r["url"]: r["host"] for r in rows}["http://x.org?u=http://a.com/"] == "x.org"
    assert judged_urls(spark.createDataFrame([], "url string"), rules).count() == 0


def test_trees_learn_from_ruled_urls(spark):
    # Made-up URLs: blocked ones are long and full of digits.
    good = [f"https://site{i % 7}.good/page" for i in range(200)]
    bad = [f"https://s{i}.bad/{i * 7919}/{i * 104729}?id={i}&x={i}" for i in range(200)]
    asked = [("https://a.new/page", "allow"), ("https://b1.new/83838383/747474747?id=3&x=3", "block")]
    rows = spark.createDataFrame([(u,) for u in [*good, *bad, *(a for a, _ in asked)]], "url string")
    out = {r["url"]: r["verdict"] for r in judged_urls(rows, [UrlRule("allow", "good/"), UrlRule("block", "bad/")]).collect()}
    assert all(out[url] == verdict for url, verdict in asked)


def test_tokens_equal_those_of_the_tokenizer_file():
    reference = Tokenizer.from_file(TOKENIZER)
    for text in ("", " ", "Hello  world\n\n 123 déjà 漢字\u0000", "a" * 5000, "x <|endoftext|> y", "it's  \t tab", "x" + " " * 1_000_000):
        assert token_ids(TOKENIZER, text) == reference.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(spark):
    texts = {1: "word " * 3000, 2: None, 3: "", 4: "short", 5: "word " * 3000, **{i: f"text {i} " * (i % 40) for i in range(6, 90)}}
    rows = packed_pieces(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3), TOKENIZER).toPandas()
    encoding = load_tokenizer(TOKENIZER)
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in pieces.ids])
        assert ids.tolist() == [*encoding.encode(texts[doc_id] or ""), 0]
        assert (pieces.start == pieces.length.cumsum() - pieces.length).all() and (pieces.doc_tokens == len(ids)).all()
    assert rows.doc_id.nunique() == len(texts)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        size = pieces.length.sum()
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all()
        assert size <= 1024 and size & (size - 1) == 0


def test_hilbert_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        place = hilbert_index(cells, bits)
        assert sorted(place) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name in ("n_lines", "removed_lines", "version", "fingerprint", "words", "at", "label"):
        docs = docs.withColumn(name, F.lit("kept as it is"))
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
    assert 0.5 * count < docs.count() < count
    assert docs.where("n_lines = 'kept as it is'").count() == docs.count()
    assert corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count() == docs.count()


def test_suffixes_outside_the_fitted_sample_count(spark):
    # Made-up hosts that differ in nothing but whether their suffix is blocked.
    suffixes = {f"{a}{b}": "block" if (i + j) % 2 else "allow" for i, a in enumerate("abcdef") for j, b in enumerate("ghijkl")}
    rules = [UrlRule(verdict, f"{suffix}/known/") for suffix, verdict in suffixes.items()]
    urls = [f"http://host.{s}/known/{n:04}" for s in suffixes for n in range(150)]
    asked = {f"http://host.{s}/other/{n:04}": verdict for s, verdict in suffixes.items() for n in range(3)}
    rows = spark.createDataFrame([(u,) for u in [*urls, *asked]], "url string")
    out = {r["url"]: r["verdict"] for r in judged_urls(rows, rules, max_rows=60).collect()}
    assert {u: out[u] for u in asked} == asked
