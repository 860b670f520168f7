"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often it has them. Each of a fingerprint's samples
draws gamma variates for every word from the word's hash and keeps the word and weight step
with the smallest draw. Two texts keep the same one with a probability of exactly their
generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger
ones. So the share of equal samples estimates that similarity. All steps are built-in
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.decontaminate import words

SAMPLES = 48
# The second gamma variate takes two logarithms, so samples share this many of them. The expected
# likeness stays exact; 48 samples then scatter like 42 independent ones.
SHARED_VARIATES = 8
DIGITS = 4  # hexadecimal digits a sample; different samples agree in them once in 65,536
UNIFORM_BITS = 21


def _uniform(bits: str, part: int) -> str:
    """SQL for a number above 0 and below 1 from the ``part``-th 21 of 64 random bits."""
    return f"((shiftrightunsigned({bits}, {part * UNIFORM_BITS}) & {(1 << UNIFORM_BITS) - 1}) + 0.5D) * {2.0**-UNIFORM_BITS!r}D"


def _gamma(bits: str) -> str:
    """SQL for a variate of the gamma distribution of shape 2."""
    return f"-ln({_uniform(bits, 0)} * {_uniform(bits, 1)})"


def text_fingerprints(texts: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """``(*keys, fingerprint)`` of each row of ``texts (*keys, text)`` that has a word.

    The keys must identify a row. A frame partitioned by one of them is not shuffled again.
    """
    keys = [c for c in texts.columns if c != "text"]
    # Equal hashes are neighbours once sorted, so the words of a text are counted in its own row.
    # Grouped as rows instead, all words of a task would be held in memory or spilled.
    terms = F.sort_array(F.transform(words(F.col("text")), lambda word: F.xxhash64(word)))
    ends = F.filter(
        F.sequence(F.lit(0), F.size("terms")),
        lambda i: (i > 0) & ~F.get("terms", i - 1).eqNullSafe(F.get("terms", i)),
    )
    counted = F.transform(
        "ends",
        lambda end, i: F.struct(F.get("terms", end - 1).alias("term"), (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).alias("count")),
    )
    weighted = texts.select(*keys, terms.alias("terms")).withColumn("ends", ends).select(*keys, F.inline(counted))
    drawn = weighted.select(
        *keys,
        "term",
        F.log("count").alias("log_weight"),
        *[F.expr(f"ln({_gamma(f'xxhash64(term, {-1 - i})')})").alias(f"log_c{i}") for i in range(SHARED_VARIATES)],
    )
    smallest = []
    for i in range(samples):
        bits = f"xxhash64(term, {i})"
        r, beta = f"({_gamma(bits)})", f"({_uniform(bits, 2)})"
        # Equal draws mean the same word at the same weight step, so the draw itself is the sample.
        draw = f"log_c{i % SHARED_VARIATES} - {r} * (floor(log_weight / {r} + {beta}) - {beta} + 1)"
        smallest.append(F.expr(f"min({draw})").alias(f"s{i}"))
    digits = [f"lpad(hex(hash(s{i}) & {(1 << 4 * DIGITS) - 1}), {DIGITS}, '0')" for i in range(samples)]
    return drawn.groupBy(*keys).agg(*smallest).select(*keys, F.expr(f"lower(concat({', '.join(digits)}))").alias("fingerprint"))


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """Share of equal samples of the fingerprints in columns ``a`` and ``b``, from 0 to 1."""
    places = [1 + i * DIGITS for i in range(samples)]
    same = [f"int(substring({a}, {p}, {DIGITS}) = substring({b}, {p}, {DIGITS}))" for p in places]
    return F.expr(f"({' + '.join(same)}) / {float(samples)}D")


def first_ids(documents: DataFrame, parts: int) -> list:
    """Ascending ids that each start one of up to ``parts`` runs of about as many documents."""
    ids = documents.select("doc_id").where("doc_id is not null").repartitionByRange(parts, "doc_id")
    return sorted(r[0] for r in ids.groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("first")).select("first").collect())


def run_of(doc_id: Column, firsts: list) -> Column:
    """Index of the last of ``firsts`` up to ``doc_id``, by binary search; 0 for a null id."""
    steps = [1 << b for b in reversed(range(len(firsts).bit_length()))]
    starts = F.lit(firsts)
    return F.aggregate(
        F.lit(steps or [1]),
        F.lit(0),
        lambda at, step: F.when(F.get(starts, at + step) <= doc_id, at + step).otherwise(at),
    )


def with_next_text(documents: DataFrame) -> DataFrame:
    """``part, place, doc_id, text, next_text, is_guest``: every document with the text of the next one by id.

    Each part holds a run of neighbouring ids, and as a guest the first document of the
    next part (the last part that of the first), so that every document finds its successor
    in its own part. ``place`` numbers the rows of a part. Among equal ids a hash of the
    text decides; a null id comes first.
    """
    spark = documents.sparkSession
    firsts = first_ids(documents, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    part = run_of(F.col("doc_id"), firsts)
    rows = documents.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"), part.alias("run"))
    is_first = F.col("doc_id").isNull() | (F.col("doc_id") == F.get(F.lit(firsts or [0]), F.col("run")))
    before = F.pmod(F.col("run") - 1, F.lit(max(1, len(firsts))))
    own = F.struct(F.col("run").alias("part"), F.lit(False).alias("is_guest"))
    guest = F.struct(before.alias("part"), F.lit(True).alias("is_guest"))
    placed = rows.select("doc_id", "version", "text", F.inline(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
    order = Window.partitionBy("part").orderBy("is_guest", "doc_id", "version")
    key = F.struct("is_guest", "doc_id", "version")
    single = placed.withColumn("above", F.lag(key).over(order)).where(~key.eqNullSafe(F.col("above")))
    return single.select(
        "part", F.row_number().over(order).alias("place"), "doc_id", "text", F.lead("text").over(order).alias("next_text"), "is_guest"
    )


def edited_fingerprints(documents: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprint of every document and of its edited text, and how alike they are.

    The edited text has its last ``n_chars // 2`` characters replaced by the first as many
    of the next document by id (all of a shorter one); the first document follows the last.
    Returns ``doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next``, where ``edited`` is the SHA-256 of the edited text. A null text is empty;
    texts without words share one fingerprint. Rows with the same id and text give one row;
    other columns are ignored.

    Texts are shuffled once, into parts of neighbouring ids; words never leave their part.
    """
    texts = with_next_text(documents)
    edited = F.expr("concat(substring(text, 1, length(text) - length(text) div 2), substring(coalesce(next_text, ''), 1, int(length(text) div 2)))")
    both = texts.select("part", "place", "doc_id", "is_guest", F.length("text").cast("long").alias("n_chars"), "text", edited.alias("edited"))
    # Odd slots hold edited texts.
    variants = F.array(F.struct((F.col("place") * 2).alias("slot"), "text"), F.struct((F.col("place") * 2 + 1).alias("slot"), F.col("edited").alias("text")))
    prints = text_fingerprints(both.select("part", F.inline(variants)), samples)
    wordless = "0" * DIGITS * samples
    facts = both.select(
        "part", "place", "doc_id", "is_guest", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited"),
        F.lit(wordless).alias("fingerprint"), F.lit(wordless).alias("edited_fingerprint"),
    )
    found = prints.select(
        "part",
        F.floor(F.col("slot") / 2).cast("int").alias("place"),
        F.when(F.col("slot") % 2 == 0, F.col("fingerprint")).alias("fingerprint"),
        F.when(F.col("slot") % 2 == 1, F.col("fingerprint")).alias("edited_fingerprint"),
    )
    joined = (
        facts.unionByName(found, allowMissingColumns=True)
        .repartition("part")
        .groupBy("part", "place")
        .agg(*[F.max(c).alias(c) for c in facts.columns[2:]])
    )
    following = F.lead("fingerprint").over(Window.partitionBy("part").orderBy("place"))
    return (
        joined.withColumn("next_fingerprint", following)
        .where(~F.col("is_guest"))
        .select(
            "doc_id",
            "n_chars",
            "edited",
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint", samples).alias("near_edited"),
            likeness("fingerprint", "next_fingerprint", samples).alias("near_next"),
        )
    )
