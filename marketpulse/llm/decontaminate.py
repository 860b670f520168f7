"""Benchmark decontamination: find benchmark passages in documents by a prefix-filtered join.

Every benchmark item is cut into windows of consecutive words. A document holds a window
only if it holds all its shingles, so it is enough to join on one of them: the one that is
rarest in the documents. Each match is then bounded by the window's length and position
and compared word by word. All steps are built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.storage import saved, with_version

UPPER = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
LETTERS_AND_DIGITS = {*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *map(ord, UPPER)}
SEPARATORS = "".join(chr(c) for c in range(128) if c not in LETTERS_AND_DIGITS)
SHINGLE = 3
BROADCAST_BYTES = 32 << 20


def words(text: Column) -> Column:
    """Words of lower-case ASCII letters, digits and any non-ASCII characters; none for null."""
    plain = F.translate(text, UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def shingle_key(tokens: Column, at: Column, width: Column | int) -> Column:
    """Hash of up to three words from index ``at`` on."""
    later = [F.when(F.lit(i) < width, F.get(tokens, at + i)) for i in range(1, SHINGLE)]
    return F.xxhash64(F.get(tokens, at), *later)


def in_blocks(df: DataFrame, key: str, size: Column) -> list[DataFrame]:
    """``df`` in parts that are each small enough to broadcast, split by a hash of ``key``."""
    total = df.agg(F.sum(size)).first()[0] or 0
    count = int(total // BROADCAST_BYTES) + 1
    return [F.broadcast(df.where(F.pmod(F.hash(key), F.lit(count)) == i)) for i in range(count)]


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``item_id, tokens``: each run of ``window`` words; a shorter item is one window, an empty one none."""
    items = benchmark.select("item_id", words(F.col("text")).alias("all")).where(F.size("all") > 0)
    last = F.greatest(F.size("all") - window, F.lit(0))
    return items.select("item_id", "all", F.explode(F.sequence(F.lit(1), last + 1)).alias("start")).select(
        "item_id", F.slice("all", F.col("start"), window).alias("tokens")
    )


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Benchmark passages in every document: ``doc_id, version, n_words, n_hit, item_ids``.

    ``version`` is a hash of the text. ``n_hit`` counts the document's words inside any occurrence of an item's window and
    ``item_ids`` lists the items with such windows. Null and empty texts have no words and
    no hits. Rows with the same id and text give one row; items without an id mark words
    but are not listed. The benchmark is broadcast in blocks of bounded size.
    """
    windows = saved(
        item_windows(benchmark, window).withColumn("window_id", F.xxhash64("tokens")), "benchmark_windows"
    )
    width = F.least(F.size("tokens"), F.lit(SHINGLE))
    distinct = windows.select("window_id", "tokens", width.alias("width")).dropDuplicates(["tokens"])
    shingles = distinct.select(
        "window_id", "tokens", "width", F.explode(F.sequence(F.lit(0), F.size("tokens") - F.col("width"))).alias("offset")
    ).withColumn("key", shingle_key(F.col("tokens"), F.col("offset"), F.col("width")))
    widths = [r[0] for r in shingles.select("width").distinct().collect()]  # at most three values

    texts = documents.select("doc_id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("words"))
    places = texts.where(F.size("words") > 0).select(
        "doc_id", "version", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at")
    )
    if len(widths) > 1:
        places = places.withColumn("wide", F.explode(F.array(*map(F.lit, widths))))
    else:
        places = places.withColumn("wide", F.lit(widths[0] if widths else SHINGLE))
    places = places.withColumn("key", shingle_key(F.col("words"), F.col("at"), F.col("wide")))

    known = shingles.select("key").distinct()
    counts = [places.join(part, "key").groupBy("key").count() for part in in_blocks(known, "key", F.lit(8))]
    rarity = saved(reduce(DataFrame.unionByName, counts), "shingle_counts")
    rarest = shingles.join(rarity, "key").groupBy("window_id", "tokens", "width").agg(
        F.count("*").alias("found"), F.min(F.struct("count", "key", "offset")).alias("first")
    )
    # A window with a shingle that no document holds cannot occur.
    possible = rarest.where(F.col("found") == F.size("tokens") - F.col("width") + 1).select(
        F.col("first.key").alias("key"), F.col("first.offset").alias("offset"), "window_id", "tokens", "width"
    )
    start = F.col("at") - F.col("offset")
    length = F.size("tokens")
    fits = (start >= 0) & (start + length <= F.size("words")) & (F.col("wide") == F.col("width"))
    equal = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("tokens")
    spans = [
        places.alias("p")
        .join(part.alias("w"), (F.col("p.key") == F.col("w.key")) & fits & equal)
        .select("doc_id", "version", F.lit(None).cast("int").alias("n_words"), start.alias("low"), (start + length).alias("high"), "window_id")
        for part in in_blocks(saved(possible, "rarest_shingles"), "key", F.length(F.array_join("tokens", " ")) * 2 + 64)
    ]
    whole = texts.select("doc_id", "version", F.size("words").alias("n_words"), *[F.lit(None).cast(t).alias(n) for n, t in (("low", "int"), ("high", "int"), ("window_id", "long"))])
    merged = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach")),
        lambda a, s: F.struct(
            (a["total"] + F.greatest(F.lit(0), s["high"] - F.greatest(a["reach"], s["low"]))).alias("total"),
            F.greatest(a["reach"], s["high"]).alias("reach"),
        ),
        lambda a: a["total"],
    )
    hits = saved(
        reduce(DataFrame.unionByName, [whole, *spans])
        .groupBy("doc_id", "version")
        .agg(
            F.max("n_words").alias("n_words"),
            F.collect_set(F.when(F.col("low").isNotNull(), F.struct("low", "high"))).alias("spans"),
            F.collect_set("window_id").alias("windows"),
        )
        .select("doc_id", "version", F.col("n_words").cast("long"), merged.cast("long").alias("n_hit"), "windows"),
        "benchmark_hits",
    )
    items = (
        hits.select("doc_id", "version", F.explode("windows").alias("window_id"))
        .join(windows.select("window_id", "item_id").distinct(), "window_id")
        .groupBy("doc_id", "version")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.col("doc_id").alias("_doc_id"), F.col("version").alias("_version"), "item_ids")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("version").eqNullSafe(F.col("_version"))
    return hits.join(items, same, "left").select(
        "doc_id", "version", "n_words", "n_hit", F.coalesce("item_ids", F.expr("array()")).alias("item_ids")
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``documents`` that hold no window of a benchmark item.

    Null and empty texts hold none. Rows keep all their columns and their number.
    """
    hits = benchmark_hits(documents, benchmark, window).where("n_hit > 0")
    found = hits.select(F.struct("doc_id", "version").alias("row"))
    return with_version(documents).join(found, "row", "left_anti").select("document.*")
