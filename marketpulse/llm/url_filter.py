"""URL filter: explicit rules first, gradient-boosted trees on lexical features for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.storage import saved

FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "host_length", "suffix_blocked"]


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host with its subdomains and a path prefix, written ``host/path``."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, slash, rest = self.pattern.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features that need no labels to rows with ``url, host, path``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    occurrences = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    )
    return urls.select(
        "*",
        F.length(url).cast("double").alias("length"),
        (F.size(F.split("path", "/")) - 1).cast("double").alias("depth"),
        ((F.length(url) - F.length(F.translate(url, "0123456789", ""))) / size).alias("digit_ratio"),
        F.aggregate(occurrences, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0)).alias("entropy"),
        (F.length(url) - F.length(F.translate(url, "=", ""))).cast("double").alias("parameters"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        F.length("host").cast("double").alias("host_length"),
        url_suffix(F.col("host")).alias("suffix"),
    )


def judged_urls(pages: DataFrame, rules: list[UrlRule], max_rows: int = 100_000, trees: int = 20, depth: int = 4) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``, which replace columns of these names.

    The longest rule that fits a URL decides. The URLs that rules decide are also the
    labelled ones from which the trees learn to judge the others. How often a suffix is
    blocked is counted over all of them; the trees are fitted to about ``max_rows``, chosen
    by a hash of the URL. Null and malformed URLs have an empty host
    and path and are judged by the trees. Where the rules give no examples of both
    verdicts, URLs without a rule are allowed.
    """
    # The page's own columns travel as one, so that they may have any names.
    named = pages.select(F.struct("*").alias("page"), "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    own = [F.col(f"page.`{c}`").alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    columns = [*own, "host", "path", "rule", "verdict"]
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.pattern)):  # a longer rule goes before those already there
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.pattern).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    ruled = named.withColumn("rule", rule).withColumn("ruled", verdict)

    labelled = ruled.where("rule is not null").select("url", "host", "path", (F.col("ruled") == "block").cast("double").alias("label"))
    suffixes = labelled.groupBy(url_suffix(F.col("host")).alias("suffix")).agg(F.count("*").alias("urls"), F.sum("label").alias("blocked"))
    suffixes = saved(suffixes, "labelled_suffixes")
    total, blocked = suffixes.agg(F.sum("urls"), F.sum("blocked")).first()
    share = int(min(1.0, max_rows / max(total or 0, 1)) * 1_000_000)
    sample = saved(lexical_features(labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share)), "labelled_urls")
    base = sample.agg(F.avg("label")).first()[0]
    if base is None or base in (0.0, 1.0):
        return ruled.withColumn("verdict", F.coalesce("ruled", F.lit("allow"))).select(columns)

    # Both verdicts weigh the same in all, however many URLs the rules allow or block. A
    # suffix with few examples leans towards neither.
    sample = sample.withColumn("weight", F.when(F.col("label") == 1, 0.5 / base).otherwise(0.5 / (1 - base)))
    block_weight, allow_weight = 0.5 * total / blocked, 0.5 * total / (total - blocked)
    weighted = F.col("blocked") * block_weight
    weights = weighted + (F.col("urls") - F.col("blocked")) * allow_weight
    known = suffixes.select("suffix", ((weighted + 10) / (weights + 20)).alias("suffix_blocked"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = assembler.transform(sample.join(known, "suffix")).select("label", "weight", "features")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=5, weightCol="weight").fit(training)

    open_urls = lexical_features(ruled.where("rule is null")).join(known, "suffix", "left").fillna(0.5, ["suffix_blocked"])
    guessed = model.transform(assembler.transform(open_urls)).withColumn(
        "verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow")
    )
    return ruled.where("rule is not null").withColumnRenamed("ruled", "verdict").select(columns).unionByName(guessed.select(columns))
