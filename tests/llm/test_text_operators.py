"""Operators that work on one text at a time. Texts, labels and credentials are made up."""

import math
import os
import random
import string
import time
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from writflow.llm import bpe, credentials, language, quality, toxicity
from writflow.llm.common import held_out, table

ODD_TEXTS = [None, "", " \n", "1234", "x" * 50_000, "häuser 漢字 \U0001f600 don't", "a" + " b" * 20_000]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pieces():
    return language.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def odd_table(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score string")


def test_encoding_equals_the_tokenizers_library(vocabulary):
    codec, library = bpe.BytePairCodec(vocabulary), Tokenizer.from_str(vocabulary)
    pick = random.Random(5)
    letters = [*" \n\t'abcdestl129_", "é", "漢", "՘", "\U0001f600", "<|endoftext|>", " the", "ation"]
    texts = ["".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(3000)] + [t or "" for t in ODD_TEXTS]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(np.array(ids, int)) == text


def test_encoding_round_trip_in_spark(spark, vocabulary):
    df = odd_table(spark).select("text", bpe.encode(F.col("text"), vocabulary).alias("tokens"))
    assert all(r[1] == (r[0] or "") for r in df.select("text", bpe.decode(F.col("tokens"), vocabulary)).collect())
    checked = odd_table(spark).select("text", bpe.encode(F.col("text"), vocabulary).alias("tokens"), bpe.encode_checked(F.col("text"), vocabulary).alias("found"))
    assert all(r.found.exact and r.found.tokens == r.tokens for r in checked.collect())


def test_forward_pass_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b" ab"]
    codes = language._codes(pieces)
    order = np.argsort(codes)
    chance = np.array([0.1, 0.2, 0.15, 0.25, 0.2, 0.1])
    model = language.PieceModel(["x"], codes[order], [len(p) for p in pieces], chance[order].reshape(-1, 1))
    by_piece = dict(zip(pieces, chance, strict=True))

    def total(text):
        return sum(by_piece[p] * total(text[len(p) :]) for p in pieces if text.startswith(p)) if text else 1.0

    assert np.exp(model.log_likelihoods(["ab", "abab"])[:, 0]) == pytest.approx([total(b" ab"), total(b" abab")])

    # A word far beyond the range of doubles, summed step by step in exact fractions.
    word, sums = b" " + b"abb" * 700, [Fraction(1)]
    for end in range(1, len(word) + 1):
        sums.append(sum(sums[end - len(p)] * Fraction(by_piece[p]) for p in pieces if len(p) <= end and word[end - len(p) : end] == p))
    want = math.log(sums[-1].numerator) - math.log(sums[-1].denominator)
    assert model.log_likelihoods(["b", "abb" * 700, "a"])[1, 0] == pytest.approx(want)


def test_learning_counts_pieces_over_whole_words():
    """Expected counts of one step, against all segmentations listed one by one."""
    pieces, words, counts = [b" ", b"a", b"b", b" a", b"ab", b"bab"], ["ab", "babab", "aab"], [[2.0], [1.0], [3.0]]
    codes = language._codes(pieces)
    order = np.argsort(codes)
    chance = np.array([0.1, 0.2, 0.15, 0.25, 0.2, 0.1])
    model = language.PieceModel(["x"], codes[order], [len(pieces[i]) for i in order], chance[order].reshape(-1, 1))

    def cuts(text):
        return [[i, *rest] for i, p in enumerate(pieces) if text.startswith(p) for rest in cuts(text[len(p) :])] if text else [[]]

    expected = np.zeros(len(pieces))
    for word, [n] in zip(words, counts, strict=True):
        ways = cuts(b" " + word.encode())
        weights = np.array([np.prod(chance[way]) for way in ways])
        for way, weight in zip(ways, weights / weights.sum(), strict=True):
            np.add.at(expected, way, n * weight)
    model.refine(words, np.array(counts))
    assert model.probabilities[:, 0] == pytest.approx((expected / expected.sum())[order], abs=1e-6)


def test_languages_of_held_out_documents(spark, sf001, pieces):
    documents = table(spark, sf001, "documents")
    model = language.train(documents.where(~held_out()), pieces)
    found = documents.where(held_out()).select("lang", language.predict(F.col("text"), model)["lang"].alias("found")).collect()
    assert np.mean([r.lang == r.found for r in found]) > 0.95
    odd = [tuple(r[0]) for r in odd_table(spark).select(language.predict(F.col("text"), model)).collect()]
    assert odd[:4] == [("und", 0.0)] * 4 and all(name != "und" and 0 <= score <= 1 for name, score in odd[4:])
    nothing = language.train(documents.limit(0), pieces)
    assert odd_table(spark).select(language.predict(F.col("text"), nothing)["lang"].alias("l")).distinct().collect()[0].l == "und"


def test_toxicity_of_held_out_documents(spark, sf001):
    documents, labels = table(spark, sf001, "documents"), table(spark, sf001, "labels")
    model = toxicity.train(documents.where(~held_out()), labels)
    rated = documents.where(held_out()).join(labels, "doc_id").select("toxic", toxicity.score(F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.toxic == 1) for r in rated]) > 0.93
    assert all(0 <= r[0] <= 1 for r in odd_table(spark).select(toxicity.score(F.col("text"), model)).collect())
    unlabelled = toxicity.train(documents, labels.limit(0))
    assert odd_table(spark).select(toxicity.score(F.col("text"), unlabelled)).first()[0] == 0.5


def test_toxicity_keeps_the_share_of_toxic_labels(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same words").alias("text"), (F.col("id") % 20 == 0).cast("int").alias("toxic"))
    model = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), sample_rows=100)
    assert rows.select(toxicity.score(F.col("text"), model)).first()[0] == pytest.approx(0.05, abs=0.01)


def test_quality_of_held_out_documents(spark, sf001):
    stats = quality.document_statistics(table(spark, sf001, "documents"))
    labelled = stats.join(table(spark, sf001, "labels"), "doc_id")
    model = quality.train(labelled.where(~held_out()))
    rated = labelled.where(held_out()).select("quality", quality.score(F.col("stats"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.quality == 1) for r in rated]) > 0.93
    odd = quality.document_statistics(odd_table(spark))
    assert all(0 <= r[0] <= 1 for r in odd.select(quality.score(F.col("stats"), model)).collect())
    assert odd.select(quality.score(F.col("stats"), quality.train(labelled.limit(0)))).first()[0] == 0.5


def test_calibration_curve_rises():
    assert quality.rising(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1, 1, 3, 1])).tolist() == pytest.approx([0.1, 0.35, 0.35, 0.9])


def test_fixed_credential_patterns():
    text = 'ß Api_Key = "abc.def" secret: token: abcdefgh AKIA' + "Q" * 16 + " " + "0f" * 12 + " password=12345"
    assert [(text[a:b], k) for a, b, k in credentials.fixed_spans(text)] == [
        ('Api_Key = "abc.def', "assign"), ("AKIA" + "Q" * 16, "access"), ("0f" * 12, "hex")]


def test_learned_formats_find_credentials_without_a_marker(spark):
    pick = random.Random(3)
    keys = ["".join(pick.choices("0123456789abcdef", k=18)) for _ in range(400)]
    rows = [(i, f"see password={k} and Unverständlichkeiten internationalisation {'thandonoring' * 2}") for i, k in enumerate(keys)]
    formats = credentials.train(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "the key 9f8e7d6c5b4a39281d stays, responsibilitiesand do not"
    [spans] = spark.createDataFrame([(text,)], "text string").select(credentials.find(F.col("text"), formats)).first()
    assert [(text[s.start : s.end], s.kind) for s in spans] == [("9f8e7d6c5b4a39281d", "learned")]
    assert odd_table(spark).select(F.size(credentials.find(F.col("text"), formats)).alias("n")).agg(F.count("n")).first()[0] == len(ODD_TEXTS)


def test_a_format_is_learned_from_one_document_among_many(spark):
    # A made-up key.
    text = F.when(F.col("id") == 77_777, "AKIA" + "Q7" * 8).otherwise("nothing to see")
    formats = credentials.train(spark.range(200_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert set(formats.kinds) == {"access"}


def test_tokens_beside_many_secrets_are_found_quickly():
    # Made-up keys between ordinary long tokens.
    text = " ".join(f"password=abc{i:06d} ordinary_token_{i:06d}" for i in range(30_000))
    spans = credentials.fixed_spans(text)
    others = credentials._other_tokens(text, spans)
    assert len(spans) == len(others) == 30_000 and all(text[a:b].startswith("ordinary") for a, b in others)


def made_up_keys(pick, count, size, letters=string.ascii_letters + string.digits):
    return ["".join(pick.choices(letters, k=size)) for _ in range(count)]


def test_formats_of_many_long_keys_are_learned_in_seconds():
    start = time.perf_counter()
    automaton = credentials.Automaton(Counter(made_up_keys(random.Random(1), 600, 200)))
    assert time.perf_counter() - start < 30
    assert len(automaton.total) < 20


@pytest.mark.parametrize("size", [8, 12, 32])
def test_unmarked_credentials_of_a_learned_format_are_found(size):
    pick = random.Random(size)
    words = ["".join(pick.choices(["ka", "lo", "mi", "ter", "son", "ing", "ver"], k=pick.randint(2, 8))) for _ in range(600)]
    examples = {"assign": Counter(f"sk-{k}" for k in made_up_keys(pick, 300, size))}
    formats = credentials.SecretFormats(examples, Counter(words[:300]))
    unmarked = [f"sk-{k}" for k in made_up_keys(pick, 300, size)]
    assert sum(map(formats.accepts, unmarked)) >= 0.9 * len(unmarked)
    assert not any(map(formats.accepts, words))
    # Shorter than every example.
    assert not formats.accepts("sk-Q7x")


def test_tokens_that_overlap_a_fixed_match_are_candidates_too():
    text = "x/AKIA" + "Q7" * 8 + " password=abcdefgh other_token"
    spans = credentials.fixed_spans(text)
    assert [text[a:b] for a, b in credentials._other_tokens(text, spans)] == ["other_token"]
    assert [text[a:b] for a, b in credentials._other_tokens(text, spans, touching=True)] == ["x/AKIA" + "Q7" * 8, "other_token"]
