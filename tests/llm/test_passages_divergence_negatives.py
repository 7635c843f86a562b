"""Shared passages, word use of sources, and hard negatives against brute force. All texts and vectors are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from writflow.llm import divergence, negatives, passages


def without_repeats(rows, size):
    windows = Counter(tuple(words[i:i + size]) for _, words in rows for i in range(len(words) - size + 1))
    for key, words in rows:
        keep = [True] * len(words)
        for i in range(len(words) - size + 1):
            if windows[tuple(words[i:i + size])] > 1:
                keep[i:i + size] = [False] * size
        yield key, " ".join(w for w, k in zip(words, keep, strict=True) if k), len(words), keep.count(False)


@pytest.mark.parametrize("size", [1, 7, 35])
def test_shared_passages_equal_brute_force(spark, size):
    chance = random.Random(size)
    passage = [chance.choice("abcdefg") * chance.randint(1, 3) for _ in range(150)]
    texts = []
    for _ in range(60):
        start, stop = sorted(chance.sample(range(150), 2))
        around = [[f"w{chance.random()}" for _ in range(chance.randint(0, 30))] for _ in range(2)]
        texts.append(around[0] + passage[start:stop] + around[1])
    texts += [["same"] * 100, texts[3], texts[3], ["x", "y"] * 45, [], ["é\x1c", " "] * 20]
    rows = [(i, chance.choice([" ", "\n\t ", "\x0b"]).join(t)) for i, t in enumerate(texts)]
    rows += [(None, rows[5][1]), (3, None), (7, rows[9][1]), (7, rows[9][1]), (900, "  \r\n ")]
    want = list(without_repeats([(k, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in rows], size))
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, _text int, passages string").repartition(3)
    got = [tuple(r) for r in passages.remove_shared_passages(df, min_words=size).collect()]
    assert Counter(got) == Counter(want)


def test_suffixes_of_a_common_passage_in_many_subtrees(spark, monkeypatch):
    monkeypatch.setattr(passages, "SUBTREE_SUFFIXES", 50)
    common = [f"c{i}" for i in range(40)]
    rows = [(i, [f"a{i}"] * (i % 3) + common + [f"b{i}"]) for i in range(200)]
    df = spark.createDataFrame([(k, " ".join(w)) for k, w in rows], "doc_id long, text string").repartition(8)
    assert {tuple(r) for r in passages.remove_shared_passages(df).collect()} == set(without_repeats(rows, 35))


def test_no_documents_have_no_passages(spark):
    assert passages.remove_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def word_use(rows):
    uses, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in [tuple(v or "" for v in r) for r in rows]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
    for lang in {g[0] for g in groups}:
        kept, sources = [t for t, n in documents[lang].items() if n >= 3], [s for g, s in groups if g == lang]

        def shares(counts, kept=kept):
            return {t: 1 + 10**9 * (counts[t] + 1) // (sum(counts[k] for k in kept) + len(kept)) for t in kept}

        of, whole = {s: shares(uses[lang, s]) for s in sources}, shares(sum((uses[lang, s] for s in sources), Counter()))
        for own in sources:
            pairs = [(s, sum((of[own][t] - of[s][t]) ** 2 // of[s][t] for t in kept)) for s in sources if s != own]
            terms = [(t, (of[own][t] - whole[t]) ** 2 // whole[t]) for t in kept if uses[lang, own][t] and of[own][t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda f: (-f[1], f[0].encode()))[: 200 if part == "term" else None]
                yield from ((lang, own, part, item, value, i + 1) for i, (item, value) in enumerate(ranked))


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 50)
    monkeypatch.setattr(divergence, "TASK_TERMS", 30)
    chance = random.Random(4)
    vocabulary = [chance.choice(["A", "é", "z", "Ω", "文"]) + "x" * (i % 5) + chr(97 + i % 26) + chr(65 + i // 26) for i in range(400)]
    rows = [(chance.choice(["en", "fr", None]), chance.choice(["s1", "s2", "S3", "é", None]),
             chance.choice([" ", "-", "7"]).join(chance.choices(vocabulary, range(1, 401), k=chance.randint(0, 80)))) for _ in range(300)]
    rows += [("en", "silent", None), ("en", "blank", ""), ("one", "only", "a few words"), ("xx", "p", "rare"), ("xx", "q", "words"), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, source string, text string, term string").repartition(3)
    assert sorted(map(tuple, divergence.source_divergence(df).collect())) == sorted(word_use(rows))


def test_shares_stay_exact_beyond_longs(spark):
    count, total, terms = 3 * 10**11, 10**13 + 7, 12_345
    share = spark.range(1).select(divergence._share(F.lit(count), F.lit(total), F.lit(terms))).first()[0]
    want = 1 + 10**9 * (count + 1) // (total + terms)
    assert share == want == divergence._shares(np.array([count]), np.array([total + terms]))[0]


def test_source_divergence_of_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def nearest_others(rows):
    rows = [(k, label, [int(x) for x in v]) for k, label, v in rows if None not in (k, label, v) and all(x is not None and np.isfinite(x) for x in v)]
    for key, label, vector in rows:
        if key % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), k, other) for k, other, v in rows if len(v) == len(vector))
        for own, positive, _ in [s for s in scored if s[2] == label and s[1] != key][:5]:
            found = [(s, k) for s, k, other in scored if other != label and 30 * -own <= 100 * -s <= 90 * -own][:10]
            yield from ((key, positive, i + 1, k, -own, -s) for i, (s, k) in enumerate(found))


@pytest.mark.parametrize("size,scale,byte_limit", [(6, 3, 0), (40, 256, 10**9), (3, 3 * 10**7, 10**9)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, size, scale, byte_limit):
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(negatives, "ROW_BLOCK", 64)
    monkeypatch.setattr(negatives, "BROADCAST_BYTES", byte_limit)
    numbers = np.random.default_rng(size)
    vectors = np.floor(scale * numbers.standard_normal((300, size)) + (scale / 2) * numbers.integers(0, 2, (300, 1)))
    rows = [(i, int(numbers.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, 1, [0.0] * size), (410, None, rows[1][2]), (420, 1, None), (430, 1, [None] * size), (440, 1, [float("inf")] * size),
             (450, 2, [1.0]), (451, 2, [1.0]), (452, 0, [0.0]), (460, 1, rows[0][2]), (None, 1, rows[1][2])]
    df = spark.createDataFrame([(*r, 5) for r in rows + rows[:9]], "vec_id long, label int, embedding array<double>, size int").repartition(3)
    got = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(nearest_others(rows))


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
