"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

Two fingerprints of 64 bits are linked when at most four bits differ. To find
such pairs without comparing all, a fingerprint is cut into three segments. The
binary Golay code gives every segment a short list of codewords within distance
four, and two segments that differ in at most two bits always share one: some
codeword lies within three bits of the word halfway between them.

Four differing bits fall on the segments in one of two ways:

* one segment is unchanged, and one of the others differs in two bits or fewer:
  the key is the unchanged segment with a codeword of the other one;
* every segment differs, so two differ in a single bit and the third in two at
  most: the key is a codeword of the third with the unchanged half of each of
  the other two.

Every such pair therefore shares a key of some 32 bits; pairs that share one are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from writflow.llm.buckets import deal_out, in_groups, spanning_links
from writflow.llm.common import checkpointed, ready_for_python, vectorised
from writflow.llm.components import components

SHINGLE_WORDS = 4
MAX_BITS = 4
TASK_FINGERPRINTS = 50_000
# The code's generator polynomial, and the lowest bit and width of each segment.
GOLAY = 0b110001110101
SEGMENTS = ((0, 22), (22, 21), (43, 21))
RADIUS = 4


def fingerprint_of(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, stops = (ends - [len(w) + 1 for w in words]).tolist(), (ends - 1).tolist()
    digest = xxhash.xxh64_digest
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for i in range(0, total, 100_000):
        spans = zip(starts[i : min(i + 100_000, total)], stops[i + size - 1 :], strict=False)
        hashes = b"".join([digest(joined[a:b], 42) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of whole texts over word shingles; null texts count as empty ones."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) if isinstance(t, str) else 0 for t in batch], dtype="int64")

    return vectorised(run, "long")(text)


@lru_cache(maxsize=1)
def _code() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of the low 12 and high 11 bits, and for each syndrome the error patterns of weight 4 or less."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word

    low = np.array([remainder(w) for w in range(1 << 12)])
    high = np.array([remainder(w << 12) for w in range(1 << 11)])
    single = [remainder(1 << bit) for bit in range(23)]
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(RADIUS + 1):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            patterns[syndrome].append(sum(1 << bit for bit in bits))
    width = max(map(len, patterns))
    return low, high, np.array([p + [-1] * (width - len(p)) for p in patterns])


def codewords(segments: np.ndarray) -> np.ndarray:
    """Indices of all codewords near each segment, one row per segment; -1 fills up the row."""
    low, high, patterns = _code()
    near = patterns[low[segments & 0xFFF] ^ high[segments >> 12]]
    # The upper 12 of 23 bits are the message that a codeword stands for.
    return np.where(near < 0, -1, (segments[:, None] ^ near) >> 11)


def keys_of(fingerprints: np.ndarray) -> np.ndarray:
    """The join keys of each fingerprint, one row per fingerprint; -1 fills up the row."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    near = [codewords(p) for p in parts]
    recipes = []
    for same, other in permutations(range(3), 2):
        recipes.append((near[other], parts[same]))
    for third, halves in product(range(3), product((0, 11), repeat=2)):
        (a, cut_a), (b, cut_b) = zip([i for i in range(3) if i != third], halves, strict=True)
        recipes.append((near[third], (parts[a] >> cut_a & 0x7FF) << 11 | parts[b] >> cut_b & 0x7FF))
    return np.hstack([np.where(code < 0, -1, (n << 22 | exact[:, None]) << 12 | code) for n, (code, exact) in enumerate(recipes)])


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints differing in at most `max_bits` bits (up to 4).

    Chains of links are kept whole, but not every pair is listed.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find pairs of up to {MAX_BITS} differing bits")
    ready_for_python(fingerprints.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for part in np.array_split(own, len(own) // 5000 + 1):
                keys = keys_of(part)
                row, column = np.nonzero(keys >= 0)
                yield pa.record_batch([pa.array(keys[row, column]), pa.array(part[row])], names=["key", "fingerprint"])

    def compare(columns: dict, start: int, stop: int) -> tuple[np.ndarray, ...]:
        own = columns["fingerprint"][start:stop]
        member, first = spanning_links(np.bitwise_count((own[:, None] ^ own).view(np.uint64)) <= max_bits)
        return own[member], own[first]

    distinct = checkpointed(fingerprints.select(F.col(fingerprints.columns[0]).alias("fingerprint")).distinct())
    # A fingerprint has some 90 keys, so few bytes become many: tasks are dealt by rows.
    tasks = max(distinct.count() // TASK_FINGERPRINTS + 1, distinct.sparkSession.sparkContext.defaultParallelism)
    keyed = distinct.repartition(tasks, "fingerprint").mapInArrow(spread, "key long, fingerprint long")
    return in_groups(deal_out(keyed, ["key"]), ["key", "block_a", "block_b"], compare, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (key, fingerprint, component_id): documents linked directly or through others share a component.

    `component_id` is the component's smallest key. Documents without words all
    have fingerprint 0 and are linked like any others. A null key keeps its row
    and never names a component unless all its keys are null. Repeated rows
    stay repeated; an empty table gives an empty result.
    """
    own = checkpointed(documents.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint")))
    groups = components(near_fingerprints(own.select("fingerprint"), max_bits))
    rooted = own.join(groups, own.fingerprint == groups.node, "left").select(
        "key", "fingerprint", F.coalesce("component", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    return rooted.join(lowest, "root").select(F.col("key").alias(key), "fingerprint", "component_id")
