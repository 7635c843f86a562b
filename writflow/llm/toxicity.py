"""Toxicity scores from a linear classifier over character n-grams.

A feature counts the distinct words of a text that contain an n-gram. It is
scaled by the n-gram's naive Bayes log-count ratio, so that n-grams equally
common in both classes hardly count, before a logistic regression weighs it.
Because features add up over words, the score of each distinct word is computed
once and summed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from writflow.llm.common import WordMemo, bounded_sample, by_length, slices, vectorised

WORDS = re.compile(r"\w+")
ORDERS = (3, 4, 5)
FEATURE_BITS = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """The distinct lower-cased words of a text, in order."""
    return sorted(set(WORDS.findall(text.lower()))) if text else []


def _ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words, with the word each belongs to; blanks mark the word's ends."""
    grams, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length, rows in by_length(words):
        joined = "".join(f" {words[i]} " for i in rows).encode("utf-32-le", "surrogatepass")
        matrix = np.frombuffer(joined, np.uint32).reshape(len(rows), length + 2).astype(np.uint64)
        for order in ORDERS:
            if order <= length + 2:
                code = np.full((len(rows), length + 3 - order), order, np.uint64)
                for k in range(order):
                    code = (code ^ matrix[:, k : k + code.shape[1]]) * _BASE
                    code ^= code >> np.uint64(29)
                grams.append((code >> np.uint64(64 - FEATURE_BITS)).astype(np.int64).ravel())
                owners.append(np.repeat(rows, code.shape[1]))
    return np.concatenate(grams), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """A weight per hashed n-gram and the intercept."""

    weights: np.ndarray
    intercept: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        grams, owners = _ngrams(words)
        return np.bincount(owners, self.weights[grams], len(words)).reshape(-1, 1)


def _log_odds(toxic: float, clean: float) -> float:
    """The log-odds of two counts, each raised by one so that neither is zero."""
    return float(np.log((toxic + 1) / (clean + 1)))


def fit(texts: list[str | None], labels: np.ndarray, ridge: float = 1e-3, steps: int = 100) -> ToxicityModel:
    """Logistic regression on scaled n-gram counts, by gradient steps over all given texts."""
    size = 1 << FEATURE_BITS
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(size), _log_odds(labels.sum(), (1 - labels).sum()))
    per_text = [words_of(t) for t in texts]
    words = sorted(set().union(*per_text))
    index = {w: i for i, w in enumerate(words)}
    word = np.fromiter((index[w] for ws in per_text for w in ws), np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(ws) for ws in per_text])
    grams, gram_word = _ngrams(words)

    def counts(of: np.ndarray) -> np.ndarray:
        return np.bincount(grams, np.bincount(word, of[owner], len(words))[gram_word], size)

    toxic, clean = counts(labels) + 1, counts(1 - labels) + 1
    ratio = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    # N-grams that no text holds keep a weight of zero; the others are renumbered.
    present, local = np.unique(grams, return_inverse=True)
    scale = ratio[present]
    beta, intercept = np.zeros(len(present)), 0.0
    mean, spread, bias = np.zeros(len(present)), np.zeros(len(present)), np.zeros(2)
    for step in range(1, steps + 1):
        scores = np.bincount(gram_word, (beta * scale)[local], len(words))
        odds = intercept + np.bincount(owner, scores[word], len(texts))
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(texts)
        pull = np.bincount(word, error[owner], len(words))
        slope = np.bincount(local, pull[gram_word], len(present)) * scale + ridge * beta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        beta -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        bias = np.array([0.9, 0.99]) * bias + np.array([0.1 * error.sum(), 0.01 * error.sum() ** 2])
        intercept -= 0.05 * (bias[0] / (1 - 0.9**step)) / (np.sqrt(bias[1] / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(size)
    weights[present] = beta * scale
    return ToxicityModel(weights, float(intercept))


def train(documents: DataFrame, labels: DataFrame, label: str = "toxic", text: str = "text", key: str = "doc_id",
          sample_rows: int = 1_500) -> ToxicityModel:
    """Learn from about `sample_rows` labelled documents of each class.

    Labels other than 0 and 1 are skipped. The sample evens the classes out, so
    the intercept is moved by the difference between their log-odds among all
    labelled documents and those in the sample.
    """
    known = labels.select(key, label).where(F.col(label).isin(0, 1)).dropDuplicates([key])
    labelled = documents.select(key, text).join(known, key)
    rows = bounded_sample(labelled, label, sample_rows, key).select(text, label).toPandas()
    drawn = rows[label].to_numpy(float)
    model = fit(rows[text].tolist(), drawn)
    counts = {int(r[0]): r[1] for r in labelled.groupBy(label).count().collect()}
    model.intercept += _log_odds(counts.get(1, 0), counts.get(0, 0)) - _log_odds(drawn.sum(), (1 - drawn).sum())
    return model


def score(text: Column, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; null and empty texts get that of a text without words."""

    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo = WordMemo(model.word_scores)
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch]
            odds = np.zeros(len(texts))
            for start, stop in slices(texts):
                odds[start:stop] = memo.sums([words_of(t) for t in texts[start:stop]])[:, 0]
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds + model.intercept, -30, 30))))

    return vectorised(rate, "double")(text)
