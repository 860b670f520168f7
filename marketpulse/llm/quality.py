"""Quality classifier: kernel ridge regression over document statistics.

Each text is reduced to a few statistics (lengths, character classes, repetition). Random
Fourier features turn them into a space where a linear model approximates a Gaussian
kernel. The normal equations are summed per partition and solved once; isotonic regression
on labelled rows kept out of the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.llm.storage import saved

UPPER = np.arange(ord("A"), ord("Z") + 1)
LOWER = np.arange(ord("a"), ord("z") + 1)
DIGITS = np.arange(ord("0"), ord("9") + 1)
SYMBOLS = np.frombuffer(b"#*$%&|<>{}[]\\^~_=+@/", np.uint8)
STOPS = np.frombuffer(b".,;:?", np.uint8)
N_STATISTICS = 17


def text_statistics(text: bytes | None) -> np.ndarray:
    """Statistics of one UTF-8 text; null counts as empty, and an empty text is all zeros."""
    if not text:
        return np.zeros(N_STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n, n_words = len(text), max(len(words), 1)
    letters = counts[UPPER].sum() + counts[LOWER].sum()
    share = counts[counts > 0] / n
    halves = len(set(zip(words, words[1:], words[2:])))
    return np.array(
        [
            np.log1p(n),
            np.log1p(len(words)),
            np.log1p(n / n_words),
            counts[UPPER].sum() / max(letters, 1),
            counts[DIGITS].sum() / n,
            np.sqrt(counts[SYMBOLS].sum() / n_words),
            np.sqrt(counts[ord("!")] / n_words),
            np.sqrt(counts[ord("|")] / n_words),
            counts[STOPS].sum() / n_words,
            counts[192:].sum() / n,
            len(lines) / n_words,
            len(set(words)) / n_words,
            halves / max(len(words) - 2, 1),
            len(set(lines)) / len(lines),
            -(share * np.log2(share)).sum(),
            max(map(len, words), default=0) ** 0.5,
            counts[:32].sum() / n,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; small enough to travel with every task."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_knots: np.ndarray
    probability_knots: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.features(statistics) @ self.weights
        return np.interp(raw, self.raw_knots, self.probability_knots)


def statistics_of(texts: list[bytes | None]) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts]).reshape(len(texts), N_STATISTICS)


def isotonic_knots(raw: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares non-decreasing fit of ``label`` over ascending ``raw`` values."""
    blocks: list[list[float]] = []  # mean label, weight, first raw value, last raw value
    for x, y, w in zip(raw, label, weight):
        blocks.append([y, w, x, x])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            y1, w1, _, last = blocks.pop()
            y0, w0, first, _ = blocks[-1]
            blocks[-1] = [(y0 * w0 + y1 * w1) / (w0 + w1), w0 + w1, first, last]
    return np.array([x for b in blocks for x in b[2:]]), np.array([b[0] for b in blocks for _ in "ab"])


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 200_000,
    n_features: int = 384,
    width: float = 4.0,
    ridge: float = 1e-3,
    seed: int = 7,
) -> QualityModel | None:
    """Fit on the texts of ``documents`` whose id has a 0/1 ``quality`` in ``labels``.

    At most about ``max_rows`` labels are used, chosen by a hash of the id, so the labels
    broadcast to the scan of the texts stay within a fixed size. A fifth of the rows is
    kept for calibration. Null ids and null labels are skipped. Returns None when nothing
    is labelled.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    total = usable.count()
    if not total:
        return None
    share = int(min(1.0, max_rows / total) * 1_000_000)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(5)) == 0
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = statistics_of(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["label"], batch["calibrate"], pa.array(list(values), pa.list_(pa.float64()))],
                ["label", "calibrate", "x"],
            )

    # The sample is bounded, so its statistics (17 numbers a row) may come to the driver's side of the fit.
    table = saved(
        rows.select(F.col("quality").cast("double").alias("label"), fold.alias("calibrate"), "text")
        .mapInArrow(statistics, "label double, calibrate boolean, x array<double>"),
        "training",
    )
    moments = table.select(
        *[f(F.col("x")[i]).alias(f"{n}{i}") for i in range(N_STATISTICS) for n, f in (("m", F.avg), ("s", F.stddev_pop))]
    ).first()
    if moments["m0"] is None:
        return None
    mean, scale = (np.array([moments[f"{n}{i}"] for i in range(N_STATISTICS)]) for n in "ms")
    rng = np.random.default_rng(seed)
    start = QualityModel(
        mean,
        np.where(scale > 1e-9, scale, 1.0),
        rng.normal(size=(N_STATISTICS, n_features)) / width,
        rng.uniform(0, 2 * np.pi, n_features),
        np.zeros(n_features + 1),
        np.array([0.0]),
        np.array([0.5]),
    )

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, right = np.zeros((n_features + 1, n_features + 1)), np.zeros(n_features + 1)
        for batch in batches:
            if batch.num_rows:
                z = start.features(np.array(batch["x"].to_pylist()))
                gram += z.T @ z
                right += z.T @ batch["label"].to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array([gram.tobytes()]), pa.array([right.tobytes()])], ["gram", "right"]
        )

    parts = table.where("not calibrate").coalesce(8).mapInArrow(sums, "gram binary, right binary").collect()
    gram = sum(np.frombuffer(p["gram"]) for p in parts).reshape(n_features + 1, n_features + 1)
    right = sum(np.frombuffer(p["right"]) for p in parts)
    count = max(gram[-1, -1], 1.0)
    weights = np.linalg.solve(gram + ridge * count / n_features * np.eye(n_features + 1), right)
    fitted = QualityModel(**{**start.__dict__, "weights": weights})

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                value = fitted.features(np.array(batch["x"].to_pylist())) @ weights
                yield pa.RecordBatch.from_arrays([pa.array(np.round(value, 3)), batch["label"]], ["raw", "label"])

    kept = table.where("calibrate").mapInArrow(raw, "raw double, label double")
    bins = kept.groupBy("raw").agg(F.avg("label").alias("y"), F.count("*").alias("n")).orderBy("raw").toPandas()
    if bins.empty:
        return QualityModel(**{**fitted.__dict__, "raw_knots": np.array([0.0, 1.0]), "probability_knots": np.array([0.0, 1.0])})
    knots = isotonic_knots(bins["raw"].to_numpy(), bins["y"].to_numpy(), bins["n"].to_numpy())
    return QualityModel(**{**fitted.__dict__, "raw_knots": knots[0], "probability_knots": knots[1]})


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """Probability that ``text`` is of good quality, from 0 to 1.

    Null and empty texts get the score of an empty text. Without a model there is no
    ground to reject anything and every text scores 1.
    """
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(statistics_of(texts.tolist())), dtype="float64")

    return score(text.cast("binary"))
