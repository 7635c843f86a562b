"""Byte-pair encoding with a backtracking encoder, and decoding with an offset table.

The encoder walks a word from left to right, takes the longest vocabulary token
at each position (found for all positions by one Aho-Corasick pass) and keeps it
if it is compatible with the token before it: merging the text of both must give
exactly these two tokens. Otherwise it tries shorter tokens and steps back when
none is left. Positions found impossible are remembered, so the work stays
linear, and the result equals that of applying the merges one by one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from tokenizers import pre_tokenizers

from writflow.llm.common import vectorised

# The split rule of byte-level vocabularies: contractions, words, numbers, symbols, blanks.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{other}+|\s+(?!\S)|\s+"
MEMO_WORDS = 200_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _splitters() -> tuple[regex.Pattern, regex.Pattern, re.Pattern, frozenset[str]]:
    """The split pattern, an exact one for texts with newer letters, and these letters.

    The third item quickly finds texts that may hold one.

    Python's Unicode tables know letters that the tokenizer's do not; there,
    such characters count as symbols.
    """
    plain = regex.compile(SPLIT.format(letter=r"\p{L}", number=r"\p{N}", other=r"[^\s\p{L}\p{N}]"))
    pre = pre_tokenizers.ByteLevel(add_prefix_space=False)
    named = regex.compile(r"[\p{L}\p{N}]")
    newer = "".join(
        c for c in map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)])
        if named.match(c) and len(pre.pre_tokenize_str("a" + c)) > 1 and len(pre.pre_tokenize_str("1" + c)) > 1
    )
    if not newer:
        return plain, plain, re.compile(r"(?!)"), frozenset()
    exact = SPLIT.format(letter=rf"[\p{{L}}--[{newer}]]", number=rf"[\p{{N}}--[{newer}]]",
                         other=rf"[[^\s\p{{L}}\p{{N}}]||[{newer}]]")
    return plain, regex.compile(exact, regex.V1), re.compile(f"[{min(newer)}-\U0010ffff]"), frozenset(newer)


class BytePairCodec:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, vocabulary: str):
        """`vocabulary` is the text of a tokenizer file with a byte-level BPE model."""
        described = json.loads(vocabulary)
        model, symbols = described["model"], _byte_symbols()
        ids = {bytes(symbols[c] for c in piece): i for piece, i in model["vocab"].items()
               if all(c in symbols for c in piece)}
        self.specials = {t["content"]: t["id"] for t in described["added_tokens"]}
        for content in self.specials:
            ids.pop(content.encode(), None)
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        made = -1
        for merge in model["merges"]:
            left, right = (bytes(symbols[c] for c in half) for half in (merge.split(" ") if isinstance(merge, str) else merge))
            joined = ids[left + right]
            if joined <= made:
                raise ValueError("the ids of merged tokens must follow the order of the merges")
            made = joined
            self.merged[ids[left], ids[right]] = joined
            self.halves[joined] = ids[left], ids[right]
        if max(ids[bytes([b])] for b in range(256)) > min(self.halves, default=256):
            raise ValueError("the single bytes must come before merged tokens")
        self.tokens = ids
        texts = {i: piece for piece, i in ids.items()} | {i: content.encode() for content, i in self.specials.items()}
        pieces = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.lengths = np.array([len(p) for p in pieces])
        self.sizes = self.lengths.tolist()
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.forget()

    def forget(self) -> None:
        """Empty the memos of words and token pairs."""
        self.recent: dict[str, list[int]] = {}
        self.earlier: dict[str, list[int]] = {}
        self.compatible: dict[tuple[int, int], bool] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for piece, i in self.tokens.items():
            found.add_word(piece.decode("latin-1"), i)
        found.make_automaton()
        return found

    @cached_property
    def shorter(self) -> dict[int, int]:
        """For each token, the longest other token that it starts with."""
        out = {}
        for piece, i in self.tokens.items():
            for size in range(len(piece) - 1, 0, -1):
                if piece[:size] in self.tokens:
                    out[i] = self.tokens[piece[:size]]
                    break
        return out

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins the border between two neighbouring tokens.

        Undoes the merges that made the two tokens, latest first. At each stage
        the pieces on both sides of the border must not merge before the next
        of these merges happens.
        """
        key, limit, apart = (left, right), float("inf"), None
        while apart is None:
            joined = self.merged.get((left, right))
            if joined is not None and joined < limit:
                apart = False
            elif left not in self.halves and right not in self.halves:
                apart = True
            elif left > right:
                limit, left = left, self.halves[left][1]
            else:
                limit, right = right + 1, self.halves[right][0]
        if len(self.compatible) >= MEMO_WORDS:
            self.compatible.clear()
        self.compatible[key] = apart
        return apart

    def encode_word(self, word: str) -> list[int]:
        """The tokens of one word, as produced by applying all merges in order."""
        data = word.encode("utf-8", "replace").decode("latin-1")
        longest = [0] * len(data)
        sizes, known = self.sizes, self.compatible
        for end, token in self.automaton.iter(data):
            longest[end - sizes[token] + 1] = token  # matches come by their end, so the longest is last
        tokens, position, impossible = [], 0, set()
        token = longest[0]
        while True:
            end = position + sizes[token]
            if end not in impossible and (
                not tokens or (known[pair] if (pair := (tokens[-1], token)) in known else self._stay_apart(*pair))
            ):
                tokens.append(token)
                if end == len(data):
                    return tokens
                position, token = end, longest[end]
            elif token in self.shorter:
                token = self.shorter[token]
            else:
                impossible.add(position)
                token = tokens.pop()
                position -= sizes[token]

    def _words(self, text: str) -> list[str]:
        plain, exact, rare, newer = _splitters()
        return (exact if rare.search(text) and not newer.isdisjoint(text) else plain).findall(text)

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text; strings of special tokens become these tokens."""
        parts = re.split("(" + "|".join(map(re.escape, self.specials)) + ")", text) if self.specials else [text]
        if len(self.recent) >= MEMO_WORDS:
            # Words used since the last turn are kept, the others are forgotten.
            self.recent, self.earlier = {}, self.recent
        out, recent = [], self.recent
        for part in parts:
            if part in self.specials:
                out.append([self.specials[part]])
                continue
            for word in self._words(part):
                tokens = recent.get(word)
                if tokens is None:
                    tokens = self.earlier.get(word) or self.encode_word(word)
                    recent[word] = tokens
                out.append(tokens)
        return np.fromiter(chain.from_iterable(out), np.int32)

    def decode(self, tokens: np.ndarray) -> str:
        """The text of token ids: every id's bytes lie at its offset in one long string.

        Bytes that are no valid UTF-8 become replacement characters.
        """
        sizes = self.lengths[tokens]
        ends = np.cumsum(sizes)
        where = np.repeat(self.offsets[tokens] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.bytes[where].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> BytePairCodec:
    return BytePairCodec(vocabulary)


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids (`array<int>`) of each text; null and empty texts have none."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(vocabulary)
        for batch in batches:
            yield pd.Series([codec.encode(t) if isinstance(t, str) else np.zeros(0, np.int32) for t in batch], dtype=object)
        codec.forget()  # the worker lives on and may serve other operators next

    return vectorised(run, "array<int>")(text)


def encode_checked(text: Column, vocabulary: str) -> Column:
    """Each text's token ids (`tokens`), and whether they decode to exactly this text (`exact`).

    Both directions share one Python worker and its vocabulary. Null and empty
    texts have no tokens and are exact.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(vocabulary)
        for batch in batches:
            texts = [t if isinstance(t, str) else "" for t in batch]
            tokens = [codec.encode(t) for t in texts]
            exact = [codec.decode(ids) == t for ids, t in zip(tokens, texts, strict=True)]
            yield pd.DataFrame({"tokens": pd.Series(tokens, dtype=object), "exact": pd.Series(exact, dtype=bool)})
        codec.forget()

    return vectorised(run, "tokens array<int>, exact boolean")(text)


def decode(tokens: Column, vocabulary: str) -> Column:
    """The text of each array of token ids; null and empty arrays give the empty text."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(vocabulary)
        for batch in batches:
            yield pd.Series([codec.decode(np.asarray(t, np.int64)) if t is not None else "" for t in batch], dtype=object)

    return vectorised(run, "string")(tokens)
