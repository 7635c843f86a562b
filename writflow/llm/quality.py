"""Quality scores from a kernel ridge regression on document statistics.

A Gaussian kernel over a few statistics of a text is approximated by random
Fourier features. The normal equations of the ridge regression are sums over
rows, so every partition adds up its own share and only these sums are
combined. Isotonic regression on rows kept aside turns scores into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from writflow.llm.common import checkpointed, ready_for_python, vectorised

FEATURES = 256
_CLASSES = np.full(256, 7)
for _number, _members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:?'\"-()"]):
    _CLASSES[list(_members)] = _number
_CLASSES[128:] = 6


def statistics_of(text: str) -> list[float]:
    """Length, word length, shares of character classes, and share of distinct words."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = text.split()
    shares = np.bincount(_CLASSES[data], minlength=8) / max(len(data), 1)
    return [np.log1p(len(data)), np.log1p(len(words)), len(data) / (len(words) + 1), *np.sqrt(shares), len(set(words)) / (len(words) + 1)]


def statistics(text: Column) -> Column:
    """The statistics of whole texts as an array; null texts count as empty ones."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics_of(t if isinstance(t, str) else "") for t in batch], dtype=object)

    return vectorised(run, "array<double>")(text)


@dataclass
class QualityModel:
    """Scaling of the statistics, random frequencies, ridge weights, and the calibration curve."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        scaled = np.clip((rows - self.mean) / self.spread, -6, 6)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.frequencies + self.phases)
        return np.column_stack([waves, np.ones(len(rows))])

    def raw(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def chance(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.scores, self.chances)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing sequence: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value * weight, weight, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            top = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], top, strict=True)]
    return np.repeat([p[0] / p[1] for p in pools], [int(p[2]) for p in pools])


def train(rows: DataFrame, stats: str = "stats", label: str = "quality", key: str = "doc_id", ridge: float = 1e-3, width: float = 3.0) -> QualityModel:
    """Learn from all rows of statistics with a label of 0 or 1.

    A fifth of the rows, by hash, is kept aside for the calibration. Without
    any label the score is 0.5 everywhere.
    """
    ready_for_python(rows.sparkSession)
    rows = rows.where(F.col(label).isin(0, 1)).withColumn("_aside", F.pmod(F.xxhash64(key, F.lit("aside")), F.lit(5)) == 0)
    size = len(statistics_of(""))
    moments = rows.agg(F.count("*"), *[f(F.col(stats)[i]) for i in range(size) for f in (F.avg, F.stddev_pop)]).first()
    random = np.random.default_rng(7)
    model = QualityModel(np.array(moments[1::2], float), np.maximum(np.array(moments[2::2], float), 1e-6),
                         random.standard_normal((size, FEATURES)) / width, random.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    if not moments[0]:
        model.mean, model.spread = np.zeros(size), np.ones(size)
        return model

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                part = batch.slice(start, 5000)
                x = model.features(np.array(part.column(0).to_pylist(), float).reshape(-1, size))
                total += x.T @ np.column_stack([x, part.column(1).to_numpy(zero_copy_only=False)])
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total))], names=["line", "sums"])

    def add_up(line: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": line["line"].iloc[:1], "sums": [np.sum(line["sums"].tolist(), axis=0)]})

    summed = rows.where("NOT _aside").select(stats, F.col(label).cast("double")).mapInArrow(equations, "line long, sums array<double>")
    lines = summed.groupBy("line").applyInPandas(add_up, "line long, sums array<double>").toPandas().sort_values("line")
    if len(lines):
        total = np.array(lines["sums"].tolist())
        model.weights = np.linalg.solve(total[:, :-1] + ridge * max(total[-1, -2], 1) * np.eye(FEATURES + 1), total[:, -1])

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.raw(np.array(batch.tolist(), float).reshape(-1, size)))

    # Scores rounded to hundredths keep the curve's size fixed.
    binned = rows.where("_aside").groupBy(F.round(vectorised(rate, "double")(F.col(stats)), 2).alias("score")).agg(
        F.avg(label).alias("share"), F.count("*").alias("n")).orderBy("score").toPandas()
    if len(binned):
        model.scores = binned["score"].to_numpy(float)
        model.chances = rising(binned["share"].to_numpy(float), binned["n"].to_numpy(float))
    return model


def score(stats: Column, model: QualityModel) -> Column:
    """The calibrated probability that a text is of good quality."""

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.chance(np.array(batch.tolist(), float).reshape(len(batch), -1)))

    return vectorised(rate, "double")(stats)


def document_statistics(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and statistics of every document, kept in the checkpoint folder for training and scoring."""
    return checkpointed(documents.select(key, statistics(F.col(text)).alias("stats")))
