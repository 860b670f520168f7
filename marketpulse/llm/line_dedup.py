"""Removal of repeated runs of lines by prefix doubling over line ids.

Every position in a document starts a suffix of its line sequence. The name of a suffix's
first 1, 2, 4, ... lines is a hash of the names of its two halves, so equal names mean equal
runs of lines. Two overlapping powers of two name a run of any length. Suffixes that share
the name of a run form an interval of the suffix order in which the common prefix has at
least that length; the earliest of them is kept and the later copies are deleted.

Repeated runs are found whole without comparing all their lengths. A line of a repeated run
either has enough words before it in the run, so that the shortest sufficient run that ends
with the line is repeated too, or lies in the shortest sufficient run from the start. So it is
enough to name the runs that no longer suffice without their last or without their first
line, at most two for each line. All steps are built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.quality_rules import WHITE_SPACE, let
from marketpulse.llm.storage import saved


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_suffixes(documents: DataFrame, min_words: int) -> DataFrame:
    """One row per line with a word: ``doc, at, line, name, run, last_run``.

    ``run`` is the number of lines from here on that together reach ``min_words`` words,
    null where the document ends before; at most ``min_words`` lines are looked at, as each
    has a word. Runs of up to ``last_run`` lines reach it only together with this line, or
    are the shortest from here. ``doc`` orders documents by id, rows without an id last.
    """
    parts = F.transform(
        text_lines(F.col("text")),
        lambda x, i: F.struct(
            i.alias("line"),
            F.xxhash64(x).alias("name"),
            F.size(F.array_remove(F.split(F.translate(x, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")).alias("words"),
        ),
    )
    doc = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("version"))
    worded = documents.select(doc.alias("doc"), F.filter(parts, lambda p: p["words"] > 0).alias("parts"))
    # Repeated rows go while a document is one row: their lines would mix in the windows below.
    rows = worded.dropDuplicates(["doc"]).select("doc", F.posexplode("parts").alias("at", "part"))
    order = Window.partitionBy("doc").orderBy("at")
    rows = rows.select("doc", "at", "part.line", "part.name", "part.words").withColumn("total", F.sum("words").over(order))
    ahead = F.collect_list("total").over(order.rowsBetween(0, min_words - 1))
    short = F.size(F.filter(ahead, lambda t: t < F.col("total") - F.col("words") + min_words))
    rows = rows.withColumn("ahead", F.size(ahead)).withColumn("run", short + 1)
    rows = rows.withColumn("run", F.when(F.col("run") <= F.col("ahead"), F.col("run")))
    # Where the next line starts no run, all lines up to the end of the document need this one.
    needed = F.coalesce(F.lead("run").over(order), F.col("ahead"))
    return rows.select("doc", "at", "line", "name", "run", F.when(F.col("run").isNotNull(), F.greatest("run", needed)).alias("last_run"))


def named_runs(suffixes: DataFrame, min_words: int) -> DataFrame:
    """``doc, at, run, key``: equal keys mean equal runs of ``run`` lines."""
    order = Window.partitionBy("doc").orderBy("at")
    levels = max(min_words - 1, 1).bit_length()
    doubled = suffixes.withColumnRenamed("name", "name0")
    for k in range(1, levels):
        half = f"name{k - 1}"
        doubled = doubled.withColumn(f"name{k}", F.xxhash64(half, F.lead(half, 1 << (k - 1)).over(order)))
    doubled = saved(doubled, "line_names")
    runs = doubled.where("run is not null").withColumn("run", F.explode(F.sequence("run", "last_run")))
    single = runs.where("run = 1").select("doc", "at", "run", F.col("name0").alias("key"))
    names = F.array(*[f"name{k}" for k in range(levels)])
    level = F.floor(F.log2("run") + 1e-9).cast("int")
    firsts = runs.where("run > 1").select(
        "doc", "at", "run", level.alias("level"), F.get(names, level).alias("first"), (F.col("at") + F.col("run") - F.pow(F.lit(2), level).cast("int")).alias("then")
    )
    seconds = doubled.select("doc", F.col("at").alias("then"), names.alias("names"))
    longer = firsts.join(seconds, ["doc", "then"]).select(
        "doc", "at", "run", F.xxhash64("run", "first", F.get("names", F.col("level"))).alias("key")
    )
    return single.unionByName(longer)


def without_repeated_lines(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """``documents`` with later copies of repeated line runs deleted from ``text``.

    A run is deleted where the same lines, holding ``min_words`` words or more, start
    earlier: in a document with a smaller id or further up in the same one. Lines without a
    word never count and stay. Adds ``n_lines`` and ``removed_lines``, the deleted line
    numbers from 0, in place of any columns of these names. Texts without a repeated run, null
    ones included, are returned as they are. Rows that agree in id and text are treated alike.
    """
    runs = saved(named_runs(line_suffixes(documents, min_words), min_words), "line_runs")
    intervals = (
        runs.groupBy("key").agg(F.min(F.struct("doc", "at")).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    )
    copies = runs.join(intervals, "key").where(F.struct("doc", "at") != F.col("kept"))
    removed = (
        copies.select("doc", F.explode(F.sequence("at", F.col("at") + F.col("run") - 1)).alias("at"))
        .distinct()
        .groupBy("doc")
        .agg(F.collect_list("at").alias("_places"))
        .select(F.col("doc.doc_id").alias("_doc_id"), F.col("doc.version").alias("_version"), "_places")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_version"))
    lines = text_lines(F.col("text"))

    def edited(s: Column) -> Column:
        worded = F.filter(
            F.transform(s["lines"], lambda x, i: F.when(F.length(F.translate(x, WHITE_SPACE, "")) > 0, i)), lambda i: i.isNotNull()
        )
        gone = let(worded, lambda w: F.array_sort(F.transform(s["places"], lambda p: F.get(w, p))))
        return let(
            F.struct(s["lines"].alias("lines"), gone.alias("gone")),
            lambda t: F.struct(
                F.array_join(
                    F.transform(
                        F.array_except(F.sequence(F.lit(0), F.size(t["lines"]) - 1), t["gone"]), lambda i: F.get(t["lines"], i)
                    ),
                    "\n",
                ).alias("text"),
                t["gone"].alias("gone"),
            ),
        )

    result = let(F.struct(lines.alias("lines"), F.col("_places").alias("places")), edited)
    columns = [c for c in documents.columns if c not in ("n_lines", "removed_lines")]
    # Other columns travel as one, so that they may have any names.
    others = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("document")
    joined = documents.select("doc_id", "text", others).join(removed, same, "left")
    joined = joined.withColumn("_edit", F.when(F.col("_places").isNotNull(), result))
    return joined.select(
        *[F.coalesce("_edit.text", "text").alias("text") if c == "text" else F.col(f"document.`{c}`").alias(c) for c in columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
        F.coalesce("_edit.gone", F.expr("cast(array() as array<int>)")).alias("removed_lines"),
    )
