"""Quality rules whose thresholds follow the data of each language and source.

Texts are measured with built-in functions only. For every measure, mergeable quantile
sketches per language and source give its usual range, and a text far outside that range
is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.storage import saved

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
#: Measures of a text, each with the least spread that counts as ordinary variation.
MEASURES = {"symbols_per_word": 0.05, "duplicate_line_share": 0.1, "repeated_word_share": 0.02, "word_length": 1.0}


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    spaces = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(F.coalesce(spaces, F.lit("")), " "), "")


def repeated_words(tokens: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside any run of ``window`` words that occurs at least twice in the text."""
    last = F.size(tokens) - window
    hashes = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(tokens, i, window)))

    def covered(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda s: F.filter(s, lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"])),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        steps = let(starts, lambda s: F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(last > 0, counted).otherwise(0)


def text_measures(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text`` but with the counts that the rules use; null has no words."""
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    hashed = F.transform(lines, lambda x: F.xxhash64(x))
    others = [c for c in documents.columns if c != "text"]
    split = documents.select(
        *others,
        split_words(F.col("text")).alias("_words"),
        F.coalesce(F.length(F.translate("text", WHITE_SPACE, "")), F.lit(0)).alias("word_chars"),
        F.coalesce(F.length("text") - F.length(F.translate("text", SYMBOLS, "")), F.lit(0)).alias("n_symbols"),
        let(hashed, lambda h: F.struct(F.size(h).alias("all"), F.size(F.array_distinct(h)).alias("distinct"))).alias("_lines"),
    )
    return split.select(
        *others,
        F.size("_words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"),
        F.col("_lines.all").cast("long").alias("n_lines"),
        (F.col("_lines.all") - F.col("_lines.distinct")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    )


def usual_limits(measured: DataFrame, by: list[str], reach: float, least_rows: int) -> DataFrame:
    """Upper limit of every measure per group of ``by``, from quantile sketches.

    The sketches of single groups are merged into one per first column of ``by`` and one of
    all rows. Quartiles of a group are blended with the wider ones by its number of texts;
    at ``least_rows`` both weigh the same. How long words are depends on the language, so
    for that nothing wider than the first column of ``by`` counts.
    """
    sketches = measured.groupBy(*by).agg(
        F.count("*").alias("rows"), *[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES]
    )
    sketches = saved(sketches, "quantile_sketches")

    def quartiles(suffix: str) -> list[Column]:
        return [
            F.expr(f"kll_sketch_get_quantile_double({m}, {q}D)").alias(f"{m}_{name}{suffix}")
            for m in MEASURES
            for name, q in (("low", 0.25), ("high", 0.75))
        ]

    def blended(quartile: str, rows: str, wider: Column) -> Column:
        own = F.col(rows) / (F.col(rows) + least_rows)
        return own * F.col(quartile) + (1 - own) * wider

    def limit(m: str, spread: float) -> Column:
        low, high = (
            blended(f"{q}_a", "rows_a", F.col(f"{q}_b") if m == "word_length" else blended(f"{q}_b", "rows_b", F.col(f"{q}_c")))
            for q in (f"{m}_low", f"{m}_high")
        )
        return high + reach * F.greatest(high - low, F.lit(spread))

    merge = [F.expr(f"kll_merge_agg_double({m})").alias(m) for m in MEASURES]
    wide = sketches.groupBy(by[0]).agg(F.sum("rows").alias("rows"), *merge)
    every = sketches.agg(F.sum("rows").alias("rows"), *merge)
    a, b, c = (
        df.select(*keys, F.col("rows").alias(f"rows{s}"), *quartiles(s))
        for df, keys, s in ((sketches, by, "_a"), (wide, [F.col(by[0]).alias("_wide")], "_b"), (every, [], "_c"))
    )
    return (
        a.join(b, F.col(by[0]).eqNullSafe(F.col("_wide")), "left")
        .join(F.broadcast(c))
        .select(*by, *[limit(m, spread).alias(f"{m}_limit") for m, spread in MEASURES.items()])
    )


def judged_documents(
    documents: DataFrame,
    by: tuple[str, str] = ("lang", "source"),
    least_words: int = 20,
    most_repeated_percent: int = 30,
    reach: float = 6.0,
    least_rows: int = 100,
) -> DataFrame:
    """Counts of every text and whether the rules keep it.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more than
    ``most_repeated_percent`` of their words in repeated runs. Of the others, ``kept`` is
    false if any measure lies more than ``reach`` interquartile ranges above the upper
    quartile of the text's language and source, which in small groups lean on those of more
    texts. Null languages and sources are groups of
    their own; all other columns of ``documents`` are dropped but for ``doc_id``.
    """
    counted = text_measures(documents.select("doc_id", *by, "text"))
    n = F.greatest("n_words", F.lit(1))
    measured = saved(
        counted.select(
            "*",
            (F.col("n_symbols") / n).alias("symbols_per_word"),
            (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_share"),
            (F.col("n_repeat_words") / n).alias("repeated_word_share"),
            (F.col("word_chars") / n).alias("word_length"),
            ((F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))).alias("base_failed"),
        ),
        "text_measures",
    )
    limits = usual_limits(measured.where("not base_failed"), list(by), reach, least_rows)
    limits = limits.select(*[F.col(c).alias(f"_{c}") for c in by], *[f"{m}_limit" for m in MEASURES])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    usual = [F.coalesce(F.col(m) <= F.col(f"{m}_limit"), F.lit(True)) for m in MEASURES]
    kept = ~F.col("base_failed")
    for rule in usual:
        kept = kept & rule
    return measured.join(limits, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")
    )
