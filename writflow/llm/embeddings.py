"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction; a vector passes it when the angle between them is small
enough, so near vectors pass many of the same filters and far ones hardly any.
The directions form a product code: each is one of a few random directions for
the first half of the coordinates next to one for the second half. A vector's
filters are listed from its products with the two small codes, without visiting
all directions. Vectors that pass the same filter are compared exactly.

Every vector passes about 48 directions, spread over independent codes so that
none is left with few. Two vectors at the usual threshold of 0.93 share half of
them on average; fewer than one such pair in a thousand shares none. The links
inside each connected group are then counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writflow.llm.buckets import deal_out, in_groups, spanning_links
from writflow.llm.common import by_length, checkpointed, ready_for_python
from writflow.llm.components import components

MIN_COSINE = 0.93
# Filters that a vector passes on average, over all codes.
FILTERS = 48
CODES = 24
# Share of random vectors that pass a filter; smaller values suit larger tables.
PASS_SHARE = 1e-3


@lru_cache(maxsize=16)
def _codes(size: int, min_cosine: float, pass_share: float) -> tuple[list[tuple[np.ndarray, np.ndarray]], float]:
    """Half directions of each code for vectors of `size` coordinates, and the product that a passing vector reaches."""
    angles = np.linspace(0, np.pi, 200_001)
    density = np.sin(angles) ** max(size - 2, 0)
    cap = np.cumsum(density) / density.sum()
    # In few dimensions such a small cap would be narrower than the angle between linked vectors.
    angle = max(angles[np.searchsorted(cap, pass_share)], min(2 * np.arccos(min_cosine), np.pi / 2))
    count = int(np.ceil(np.sqrt(FILTERS / CODES / cap[np.searchsorted(angles, angle)])))
    random, codes, half = np.random.default_rng(size), [], size // 2
    for _ in range(CODES):
        turned = np.linalg.qr(random.standard_normal((size, size)))[0]
        halves = random.standard_normal((count, half)), random.standard_normal((count, size - half))
        # Halves get their expected share of the length, so that every pair has length one.
        first, second = (np.sqrt(h.shape[1] / size) * h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) for h in halves)
        codes.append((first @ turned[:half], second @ turned[half:]))
    return codes, float(np.cos(angle))


def filters_of(vectors: np.ndarray, min_cosine: float = MIN_COSINE, pass_share: float = PASS_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and filter numbers of all filters that unit vectors pass."""
    codes, least = _codes(vectors.shape[1], min_cosine, pass_share)
    rows, filters = [], []
    for number, (first, second) in enumerate(codes):
        left, right = vectors @ first.T, vectors @ second.T
        # Only first halves that some second half can lift over the bound are paired with second halves.
        row, i = np.nonzero(left >= least - right.max(axis=1, keepdims=True))
        k, j = np.nonzero(left[row, i][:, None] + right[row] >= least)
        rows.append(row[k])
        filters.append((number * len(first) + i[k]) * len(second) + j)
    return np.concatenate(rows), np.concatenate(filters)


def _unit(packed: list[bytes], kind: str) -> np.ndarray:
    """Unit vectors in double precision."""
    vectors = np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)
    # Scaling by the largest component first keeps squares of extreme values finite.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 min_cosine: float = MIN_COSINE, pass_share: float = PASS_SHARE) -> DataFrame:
    """Per vector: key, n_links (others of its label at `min_cosine` or more), component_id and kept.

    `component_id` is the smallest key reachable by links; `kept` marks the
    vector that has it. A vector that is null, empty or zero, or holds a null or
    non-finite component, and one without key or label, links with nothing.
    Vectors of different lengths do not link. Rows that repeat a key count as
    separate vectors of one component.
    """
    ready_for_python(vectors.sparkSession)
    kind = "<f4" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "<f8"
    own = vectors.select(F.col(key).alias("key"), F.col(label).cast("string").alias("label"),
                         F.col(vector).cast("array<float>" if kind == "<f4" else "array<double>").alias("vector"))
    usable = F.coalesce(
        F.col("key").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
    own = own.withColumn("usable", usable)
    # Equal vectors are compared once: the smallest key stands for all of them.
    distinct = checkpointed(own.where("usable").groupBy("label", "vector").agg(F.min("key").alias("node"), F.count("*").alias("copies")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                packed = [np.asarray(v, kind).tobytes() for v in part.column("vector").to_pylist()]
                for size, rows in by_length(packed):
                    at, filters = filters_of(_unit([packed[i] for i in rows], kind), min_cosine, pass_share)
                    take = pa.array(rows[at])
                    yield pa.record_batch(
                        [part.column("label").take(take), pa.array(np.full(len(at), size)), pa.array(filters),
                         part.column("node").take(take), pa.array([packed[i] for i in rows[at]], pa.binary())],
                        names=["label", "size", "filter", "node", "vector"])

    def link(columns: dict, start: int, stop: int) -> tuple[np.ndarray, ...]:
        unit, nodes = _unit(columns["vector"][start:stop], kind), columns["node"][start:stop]
        member, first = spanning_links(unit @ unit.T >= min_cosine)
        return nodes[member], nodes[first]

    filtered = distinct.mapInArrow(pack, "label string, size long, filter long, node long, vector binary")
    buckets = deal_out(filtered, ["label", "size", "filter"])
    links = in_groups(buckets, ["label", "size", "filter", "block_a", "block_b"], link, "a long, b long")
    groups = checkpointed(components(links))

    def count(columns: dict, start: int, stop: int) -> tuple[np.ndarray, ...]:
        unit = _unit(columns["vector"][start:stop], kind)
        nodes, copies, in_b = (columns[c][start:stop] for c in ("node", "copies", "in_b"))
        linked = unit @ unit.T >= min_cosine
        if columns["block_a"][start] != columns["block_b"][start]:
            linked &= in_b[:, None] != in_b
        np.fill_diagonal(linked, False)
        return nodes, linked @ copies

    def flat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([np.asarray(v, kind).tobytes() for v in batch.column("vector").to_pylist()], pa.binary())
            yield pa.record_batch([batch.column("component"), batch.column("node"), batch.column("copies"), packed],
                                  names=["component", "node", "copies", "vector"])

    members = distinct.join(groups, "node").mapInArrow(flat, "component long, node long, copies long, vector binary")
    counted = in_groups(deal_out(members, ["component"]), ["component", "block_a", "block_b"], count, "node long, links long")
    others = counted.groupBy("node").agg(F.sum("links").alias("links"))
    per_vector = distinct.join(groups, "node", "left").join(others, "node", "left").select(
        F.col("label").alias("_label"), F.col("vector").alias("_vector"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    same = F.col("usable") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return own.join(per_vector, same, "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "key") == F.col("key"), F.lit(False)).alias("kept"))
