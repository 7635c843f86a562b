"""Secrets in text: fixed patterns, plus formats learned by grammar inference.

The fixed patterns find credentials by their surroundings or shape. Those found
are labelled examples of their kind; from each kind's examples a
prefix tree is built, and states whose continuations agree statistically are
merged into a probabilistic automaton. The automata then score every token that is
as long as an example by how likely its characters are under a credential format,
compared with an automaton learned from ordinary tokens.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from writflow.llm.common import checkpointed, ready_for_python, vectorised

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# No labelled credential is shorter.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
KINDS = ("assign", "access", "hex")
LEARNED = "learned"
END = ""
# Characters a token can have, and the count that each has beforehand in every state.
SYMBOLS = 66
PRIOR = 0.05
# A state that fewer examples pass through says too little to stand by itself.
EVIDENCE = 8


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all matches of the fixed patterns, by start and then kind."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def _other_tokens(text: str, spans: list[tuple[int, int, str]], touching: bool = False) -> list[tuple[int, int]]:
    """Tokens that no fixed pattern touches; with `touching`, all that do not lie inside a match."""
    out, i, covered = [], 0, []
    for start, end, _ in spans:  # ordered by start; overlapping spans become one
        if covered and start < covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], end)
        else:
            covered.append([start, end])
    for m in CANDIDATE.finditer(text):
        while i < len(covered) and covered[i][1] <= m.start():
            i += 1
        if i == len(covered) or covered[i][0] >= m.end() or (touching and not covered[i][0] <= m.start() < m.end() <= covered[i][1]):
            out.append(m.span())
    return out


class Automaton:
    """A probabilistic automaton inferred from example strings."""

    def __init__(self, examples: Counter, tolerance: float = 0.5):
        """`tolerance` is the error probability allowed when two states are called alike."""
        self.total, self.counts, self.next = [0], [Counter()], [{}]
        for example, n in sorted(examples.items()):
            state = 0
            for symbol in example:
                self.total[state] += n
                self.counts[state][symbol] += n
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.total)
                    self.total.append(0)
                    self.counts.append(Counter())
                    self.next.append({})
                state = self.next[state][symbol]
            self.total[state] += n
            self.counts[state][END] += n
        self.margin = math.sqrt(0.5 * math.log(2 / tolerance))
        self._merge()

    def _alike(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them have compatible frequencies."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            bound = self.margin * (1 / math.sqrt(self.total[a]) + 1 / math.sqrt(self.total[b]))
            if self.total[b] >= EVIDENCE and bound < 1:
                for symbol in self.counts[a].keys() | self.counts[b].keys():
                    if abs(self.counts[a][symbol] / self.total[a] - self.counts[b][symbol] / self.total[b]) > bound:
                        return False
                pending += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _distance(self, a: int, b: int) -> float:
        """How much the next characters of two states differ; the closest state is the one to merge with."""
        symbols = self.counts[a].keys() | self.counts[b].keys()
        return sum(abs(self.counts[a][s] / self.total[a] - self.counts[b][s] / self.total[b]) for s in symbols)

    def _merge(self) -> None:
        """Settle states from the root outwards; each joins the closest settled one that is alike, if any."""
        settled: set[int] = set()
        # Settled states by the characters that can follow them, and edges that lead out of them.
        followed: defaultdict[str, set[int]] = defaultdict(set)
        frontier: deque[tuple[int, str]] = deque()

        def settle(state: int) -> None:
            settled.add(state)
            for symbol in self.counts[state]:
                followed[symbol].add(state)
            frontier.extend((state, symbol) for symbol in sorted(self.next[state]))

        def fold(into: int, tree: int) -> None:
            """Add the counts of a subtree to a state and what follows it."""
            pending = [(into, tree)]
            while pending:
                a, b = pending.pop()
                self.total[a] += self.total[b]
                self.counts[a].update(self.counts[b])
                if a in settled:
                    for symbol in self.counts[b]:
                        followed[symbol].add(a)
                for symbol, child in self.next[b].items():
                    if symbol in self.next[a]:
                        pending.append((self.next[a][symbol], child))
                    else:
                        self.next[a][symbol] = child
                        if a in settled:
                            frontier.append((a, symbol))

        settle(0)
        while frontier:
            parent, symbol = frontier.popleft()
            state = self.next[parent][symbol]
            near = set().union(*(followed[c] for c in self.counts[state]))
            match = next((s for s in sorted(near, key=lambda s: (self._distance(s, state), s)) if self._alike(s, state)), None)
            if match is None:
                settle(state)
            else:
                self.next[parent][symbol] = match
                fold(match, state)
        self.total = {s: self.total[s] for s in settled}
        self.counts = {s: self.counts[s] for s in settled}
        self.next = {s: self.next[s] for s in settled}

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a string's characters; unseen ones get a small smoothed share."""
        state, total = 0, 0.0
        for symbol in text:
            if state is None:
                total -= math.log(SYMBOLS)
                continue
            total += math.log((self.counts[state][symbol] + PRIOR) / (self.total[state] + PRIOR * SYMBOLS))
            state = self.next[state].get(symbol)
        return total / max(len(text), 1)


class SecretFormats:
    """One automaton per kind of credential, and one for ordinary tokens."""

    def __init__(self, examples: dict[str, Counter], ordinary: Counter):
        self.kinds: dict[str, Automaton] = {}
        self.least: dict[str, float] = {}
        self.shortest = {kind: min(map(len, found)) for kind, found in examples.items() if found}
        for kind, found in sorted(examples.items()):
            if found:
                # Every fifth example is kept aside; a format accepts what scores as well as nearly all of these.
                aside = sorted(found)[::5]
                self.kinds[kind] = Automaton(found - Counter(aside) or found)
                scores = sorted(self.kinds[kind].likelihood(e) for e in aside)
                self.least[kind] = scores[len(scores) // 50]
        self.ordinary = Automaton(ordinary)

    def accepts(self, token: str) -> bool:
        """Whether a token fits a credential format, and fits it clearly better than ordinary tokens."""
        best = max((own for kind, a in self.kinds.items() if len(token) >= self.shortest[kind] and (own := a.likelihood(token)) >= self.least[kind]),
                   default=None)
        return best is not None and (best - self.ordinary.likelihood(token)) * len(token) > 5


def _place(item: str) -> int:
    """Where a string stands in the order by hash."""
    return int.from_bytes(xxhash.xxh64_digest(item.encode("utf-8", "replace"), 42), "big", signed=True)


def train(documents: DataFrame, text: str = "text", examples: int = 600, longest: int = 2000) -> SecretFormats:
    """Learn formats from the credentials that the fixed patterns label in all documents.

    At most `examples` different strings of each kind are used, chosen by hash
    among those of up to `longest` characters, which are always used whole.
    """
    def harvest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A string that is not among the first of its task is not among the first of all.
        first: dict[str, set[str]] = {kind: set() for kind in (*KINDS, LEARNED)}
        for batch in batches:
            for t in batch["text"]:
                spans = fixed_spans(t)
                for a, b, k in spans:
                    start = ASSIGN.match(t, a).start(2) if k == "assign" else a
                    if b - start <= longest:
                        first[k].add(f"{k} {t[start:b]}")
                first[LEARNED].update(f"{LEARNED} {t[a:b]}" for a, b in _other_tokens(t, spans) if b - a <= longest)
                for kind, items in first.items():
                    if len(items) > 20 * examples:
                        first[kind] = set(heapq.nsmallest(examples, items, _place))
        items = [i for own in first.values() for i in heapq.nsmallest(examples, own, _place)]
        yield pd.DataFrame({"item": items, "place": [_place(i) for i in items]}).astype({"item": object, "place": "int64"})

    ready_for_python(documents.sparkSession)
    texts = documents.select(F.col(text).alias("text")).where("text IS NOT NULL")
    found = checkpointed(texts.mapInPandas(harvest, "item string, place long")).distinct()
    by_kind: dict[str, Counter] = {}
    for kind in (*KINDS, LEARNED):
        chosen = found.where(F.col("item").startswith(kind + " ")).orderBy("place", "item").limit(examples)
        by_kind[kind] = Counter({r[0].split(" ", 1)[1]: 1 for r in chosen.collect()})
    return SecretFormats({k: by_kind[k] for k in KINDS}, by_kind[LEARNED])


def find(text: Column, formats: SecretFormats) -> Column:
    """All spans (start, end, kind) of secrets in a text, in code points, by start and then kind.

    Kinds are those of the fixed patterns and `learned` for tokens that only fit
    a learned format. Null and empty texts have none.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[str, bool] = {}
        for batch in batches:
            out = []
            for t in batch:
                t = t if isinstance(t, str) else ""
                spans = fixed_spans(t)
                added = []
                for start, end in _other_tokens(t, spans, touching=True):
                    token = t[start:end]
                    if token not in memo:
                        if len(memo) >= 100_000:
                            memo.clear()
                        memo[token] = formats.accepts(token)
                    if memo[token]:
                        added.append((start, end, LEARNED))
                order = {k: i for i, k in enumerate((*KINDS, LEARNED))}
                out.append([{"start": a, "end": b, "kind": k} for a, b, k in sorted(spans + added, key=lambda s: (s[0], order[s[2]]))])
            yield pd.Series(out, dtype=object)

    return vectorised(run, "array<struct<start: long, end: long, kind: string>>")(text)
