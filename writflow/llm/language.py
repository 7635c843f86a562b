"""Language identification with unigram pieces, summed over all segmentations.

Every language gets a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, which
a forward pass over its bytes gives without listing them, in logarithms, so that
words may have any length; a text's score is the product over its words. Learning is expectation-maximisation over the word
counts of a bounded sample of labelled documents.
"""

from __future__ import annotations

import base64
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from writflow.llm.common import WordMemo, bounded_sample, by_length, slices, vectorised

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
# Bytes of the words that are scored together; a longer word is scored by itself.
LATTICE_BYTES = 1 << 18
FLOOR = 1e-9
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: one Base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    found = LETTERS.findall(text.lower()) if text else []
    if found and not all(map(str.isalpha, found)):
        found = [w for w in found if any(map(str.isalpha, w))]
    return found


def _bytes_of(word: str) -> bytes:
    return b" " + word.encode("utf-8", "replace")


def _codes(pieces: list[bytes]) -> np.ndarray:
    """A 64-bit code per piece, computed from left to right."""
    codes = np.zeros(len(pieces), np.uint64)
    for size, rows in by_length(pieces):
        matrix = np.frombuffer(b"".join(pieces[i] for i in rows), np.uint8).reshape(len(rows), size)
        code = np.zeros(len(rows), np.uint64)
        for column in range(size):
            code = (code + matrix[:, column] + np.uint64(1)) * _BASE
        codes[rows] = code
    return codes


@dataclass
class Lattice:
    """All ways to cut some words into pieces: an edge per piece, from its first byte to the byte after it.

    Every word has a node before each of its bytes and one at its end.
    """

    first: np.ndarray
    last: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray


def _path_sums(steps: np.ndarray, source: np.ndarray, target: np.ndarray, weights: np.ndarray, nodes: int) -> np.ndarray:
    """The logarithm of the summed weight of all paths to each node.

    `steps` orders the targets: paths come from nodes of earlier steps only.
    All words advance together, one byte a step.
    """
    sums = np.zeros((nodes, weights.shape[1]))
    order = np.argsort(steps * nodes + target)
    steps, source, target, weights = steps[order], source[order], target[order], weights.take(order, axis=0)
    new = np.diff(target, prepend=-1) != 0
    cuts = np.flatnonzero(np.diff(steps, prepend=-1, append=-1))
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        paths = sums.take(source[start:stop], axis=0) + weights[start:stop]
        group = np.flatnonzero(new[start:stop])
        top = np.maximum.reduceat(paths, group)
        paths -= top.take(np.cumsum(new[start:stop]) - 1, axis=0)
        sums[target[start + group]] = top + np.log(np.add.reduceat(np.exp(paths, out=paths), group))
    return sums


@dataclass
class PieceModel:
    """Piece probabilities: one row per known piece, one column per language."""

    languages: list[str]
    codes: np.ndarray
    sizes: list[int]
    probabilities: np.ndarray

    def _lattices(self, words: list[str]) -> Iterator[tuple[slice, Lattice]]:
        """Lattices of runs of words of about `LATTICE_BYTES`."""
        data = [_bytes_of(word) for word in words]
        cuts = np.cumsum([0, *map(len, data)]) // LATTICE_BYTES
        for start in np.flatnonzero(np.diff(cuts[:-1], prepend=-1)) if data else ():
            stop = int(np.searchsorted(cuts[:-1], cuts[start], side="right"))
            yield slice(start, stop), self._lattice(data[start:stop])

    def _lattice(self, words: list[bytes]) -> Lattice:
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        word = np.repeat(np.arange(len(words)), lengths)
        left = ends[word] - np.arange(len(text))
        # Most substrings are no piece; a bitmap over the codes' leading bits sorts them out cheaply.
        known = np.zeros(1 << 20, bool)
        known[self.codes >> np.uint64(44)] = True
        at, code, edges = np.arange(len(text)), np.zeros(len(text), np.uint64), []
        for size in range(1, max(self.sizes) + 1):
            inside = left[at] >= size
            at, code = at[inside], code[inside]
            code = (code + text[at + size - 1]) * _BASE
            maybe = np.flatnonzero(known[code >> np.uint64(44)])
            found = np.minimum(np.searchsorted(self.codes, code[maybe]), len(self.codes) - 1)
            hit = self.codes[found] == code[maybe]
            source = at[maybe[hit]] + word[at[maybe[hit]]]
            edges.append((source, source + size, found[hit]))
        nodes = np.arange(len(words))
        return Lattice(ends - lengths + nodes, ends + nodes, *map(np.concatenate, zip(*edges, strict=True)))

    def _forward(self, lattice: Lattice, weights: np.ndarray) -> np.ndarray:
        """Summed probability of all segmentations up to each node, in logarithms."""
        word = np.searchsorted(lattice.last, lattice.target)
        return _path_sums(lattice.target - lattice.first[word], lattice.source, lattice.target, weights, lattice.last[-1] + 1)

    def _backward(self, lattice: Lattice, weights: np.ndarray) -> np.ndarray:
        """The same from each node to the end of its word."""
        word = np.searchsorted(lattice.last, lattice.source)
        return _path_sums(lattice.last[word] - lattice.source, lattice.target, lattice.source, weights, lattice.last[-1] + 1)

    def log_likelihoods(self, words: list[str]) -> np.ndarray:
        """The log-probability of each word in each language."""
        out, logs = np.zeros((len(words), len(self.languages))), np.log(self.probabilities)
        for own, lattice in self._lattices(words):
            out[own] = self._forward(lattice, logs.take(lattice.piece, axis=0))[lattice.last]
        return out

    def refine(self, words: list[str], counts: np.ndarray) -> None:
        """One expectation-maximisation step: expected piece counts become the new probabilities."""
        expected, logs = np.zeros_like(self.probabilities), np.log(self.probabilities)
        for own, lattice in self._lattices(words):
            weights = logs[lattice.piece]
            before, after = self._forward(lattice, weights), self._backward(lattice, weights)
            word = np.searchsorted(lattice.last, lattice.source)
            share = np.exp(before[lattice.source] + weights + after[lattice.target] - before[lattice.last][word]) * counts[own][word]
            for k in range(len(self.languages)):
                expected[:, k] += np.bincount(lattice.piece, share[:, k], len(expected))
        smoothed = expected / expected.sum(axis=0) + FLOOR
        self.probabilities = smoothed / smoothed.sum(axis=0)


def _model(languages: list[str], pieces: list[bytes]) -> PieceModel:
    """A model in which all pieces are equally likely."""
    codes = _codes(pieces)
    order = np.argsort(codes)
    return PieceModel(languages, codes[order], [len(pieces[i]) for i in order], np.full((len(pieces), len(languages)), 1 / len(pieces)))


def train(documents: DataFrame, vocabulary: list[bytes], label: str = "lang", text: str = "text",
          key: str = "doc_id", sample_rows: int = 250, rounds: int = 3) -> PieceModel:
    """Learn from about `sample_rows` documents of each language; rows without text or language are skipped."""
    labelled = documents.select(key, text, label).where(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts: dict[str, Counter] = {}
    for row in bounded_sample(labelled, label, sample_rows, key).select(label, text).toLocalIterator():
        counts.setdefault(row[0], Counter()).update(words_of(row[1]))
    languages = sorted(counts)
    words = sorted(set().union(*counts.values()))
    matrix = np.array([[counts[k][w] for k in languages] for w in words], float).reshape(len(words), len(languages))
    single = {bytes([b]) for b in range(256)}
    model = _model(languages, sorted({*vocabulary, *single}))
    # Pieces that no sampled word contains would keep the floor in every language; only single bytes stay.
    seen = np.array(model.sizes) == 1
    for _, lattice in model._lattices(words):
        seen[lattice.piece] = True
    model = PieceModel(languages, model.codes[seen], list(np.array(model.sizes)[seen]), np.full((seen.sum(), len(languages)), 1 / seen.sum()))
    for _ in range(rounds if words else 0):
        model.refine(words, matrix)
    return model


def has_letters(text: Column) -> Column:
    """Whether a text holds a letter; false for null."""

    def check(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([isinstance(t, str) and bool(words_of(t)) for t in batch], dtype=bool)

    return vectorised(check, "boolean")(text)


def predict(text: Column, model: PieceModel) -> Column:
    """The likeliest language of a text and its probability among the learned ones.

    Null texts, texts without a letter, and every text when no language was
    learned give `und` with score 0. Equally likely languages go by name.
    """

    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo = WordMemo(model.log_likelihoods)
        for batch in batches:
            texts = [t if isinstance(t, str) else None for t in batch]
            languages, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for start, stop in slices(texts) if model.languages else ():
                words = [words_of(t) for t in texts[start:stop]]
                sums = memo.sums(words)
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                best = odds.argmax(axis=1)
                for i, found in enumerate(words):
                    if found:
                        languages[start + i] = model.languages[best[i]]
                        scores[start + i] = odds[i, best[i]] / odds[i].sum()
            yield pd.DataFrame({"lang": languages, "score": scores})

    return vectorised(identify, "lang string, score double")(text)
