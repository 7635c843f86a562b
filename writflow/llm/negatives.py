"""Hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

Every vector's angles to a few reference directions are stored with it. By the
triangle inequality on the sphere, the angle between an anchor and a row lies
between the difference and the sum of their angles to any reference; the
narrowest such interval, turned into cosines and multiplied by both norms, bounds
their score. Scores are computed, in whole numbers, only for rows whose bounds
overlap the wanted window of scores.

Anchors and rows are compared in blocks. A task passes on only the best few rows of
each anchor in a block, so its memory and its output do not depend on the size of
the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from writflow.llm.common import BROADCAST_BYTES, checkpointed, measured_bytes, ready_for_python

POSITIVES = 5
NEGATIVES = 10
# Negatives score between these percentages of the positive's score.
LOWEST, HIGHEST = 30, 90
REFERENCES = 8
ANCHOR_BLOCK, ROW_BLOCK = 1024, 4096
# Widens intervals of angles, in radians, well beyond the rounding of arccos.
SLACK = 1e-6


def _references(size: int) -> np.ndarray:
    """Fixed orthogonal directions for vectors of `size` coordinates."""
    turned = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]
    return turned[:REFERENCES]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's length, norm and angles to the references."""
    for batch in batches:
        sizes = pa.compute.list_value_length(batch.column("vector")).to_numpy()
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            values = own.column("vector").flatten().to_numpy().reshape(own.num_rows, size)
            norms = np.linalg.norm(values, axis=1)
            cosines = values @ _references(size).T / np.where(norms > 0, norms, 1)[:, None]
            angles = list(np.arccos(np.clip(cosines, -1, 1)))
            yield pa.record_batch([*own.columns, pa.repeat(int(size), len(own)), pa.array(norms), pa.array(angles, pa.list_(pa.float64()))],
                                  names=[*own.schema.names, "size", "norm", "angles"])


def _bounds(anchor: dict, i: int, rows: dict) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each row with anchor `i`."""
    apart, joint = np.abs(rows["angles"] - anchor["angles"][i]), rows["angles"] + anchor["angles"][i]
    nearest = np.maximum(apart.max(axis=1) - SLACK, 0)
    furthest = np.minimum(np.minimum(joint, 2 * np.pi - joint).min(axis=1) + SLACK, np.pi)
    scale = rows["norm"] * anchor["norm"][i]
    # One more than the product can be off by, as scores are whole numbers.
    return scale * np.cos(furthest) - 1 - scale * SLACK, scale * np.cos(nearest) + 1 + scale * SLACK


def _scores(anchor: dict, i: int, rows: dict, wanted: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    own, other = anchor["vector"][i], rows["vector"][wanted]
    if anchor["norm"][i] * rows["norm"].max(initial=0) < 2**52:
        return (other @ own).astype(np.int64)
    return other.astype(np.int64) @ own.astype(np.int64)


def _best(keys: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort([keys, -scores])[:count]


def _positives(anchor: dict, i: int, rows: dict, count: int) -> Iterator[tuple[int, int, int, int]]:
    same = np.flatnonzero((rows["label"] == anchor["label"][i]) & (rows["key"] != anchor["key"][i]))
    least, greatest = (bound[same] for bound in _bounds(anchor, i, rows))
    if len(same) > count:
        # `count` rows score at least this much, so rows that cannot are left out.
        same = same[greatest >= np.partition(least, -count)[-count]]
    scores = _scores(anchor, i, rows, same)
    for j in _best(rows["key"][same], scores, count):
        yield anchor["key"][i], rows["key"][same[j]], scores[j], 0


def _negatives(anchor: dict, i: int, rows: dict, count: int, lowest: int, highest: int) -> Iterator[tuple[int, int, int, int]]:
    positives = anchor["positives"][i].as_py()
    least, greatest = _bounds(anchor, i, rows)
    windows = [(lowest * p["score"], highest * p["score"]) for p in positives]
    may = np.any([(100 * greatest >= low) & (100 * least <= high) for low, high in windows], axis=0)
    other = np.flatnonzero(may & (rows["label"] != anchor["label"][i]))
    scores, keys = _scores(anchor, i, rows, other), rows["key"][other]
    for positive, (low, high) in zip(positives, windows, strict=True):
        inside = np.flatnonzero((low <= 100 * scores) & (100 * scores <= high))
        for j in inside[_best(keys[inside], scores[inside], count)]:
            yield anchor["key"][i], keys[j], scores[j], positive["other"]


def _in_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows (size, number, block) with about `rows` equally long vectors each."""
    number = F.pmod(F.xxhash64("key"), F.lit(-(-vectors.count() // rows) or 1))
    return vectors.groupBy("size", number.alias("number")).agg(F.collect_list(F.struct(*vectors.columns)).alias("block"))


def _unpack(block: pa.StructArray) -> dict:
    found = {name: block.field(name) for name in (f.name for f in block.type)}
    matrices = {name: found[name].flatten().to_numpy().reshape(len(block), -1) for name in ("vector", "angles")}
    return found | {name: found[name].to_numpy() for name in ("key", "label", "norm")} | matrices


def _compare(anchors: DataFrame, blocks: DataFrame, find: Callable, *options: int) -> DataFrame:
    """Rows (anchor, other, score, positive) that `find` gives for each anchor in each block of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                anchor, rows = (_unpack(batch.column(c)[row].values) for c in ("anchors", "block"))
                found = [hit for i in range(len(anchor["key"])) for hit in find(anchor, i, rows, *options)]
                yield pa.record_batch([pa.array(c) for c in np.array(found, np.int64).reshape(-1, 4).T], names=["anchor", "other", "score", "positive"])

    asked = checkpointed(_in_blocks(anchors, ANCHOR_BLOCK).select("size", F.col("block").alias("anchors")))
    fits = measured_bytes(asked) <= BROADCAST_BYTES
    # Anchors too large to broadcast are repeated for each slice of the rows, so that all tasks take part.
    slices = 1 if fits else int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    sliced = blocks.withColumn("slice", F.pmod("number", F.lit(slices)).cast("int"))
    pairs = sliced.join(F.broadcast(asked) if fits else asked, ["size", "slice"]).select("anchors", "block")
    return pairs.mapInArrow(run, "anchor long, other long, score long, positive long")


def _ranked(found: DataFrame, count: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def whole_numbers(vector: Column, factor: int = 256) -> Column:
    """Every component times `factor`, rounded down, as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products; vectors must hold whole numbers. An anchor's
    positives are the best `positives` other rows of its label, and each
    positive's negatives the best `negatives` rows of other labels that score
    between `lowest` and `highest` percent of it. Ties go to the smaller key.

    Rows with a null key or label, or a vector that is null or holds null or
    non-finite components, take no part; neither do vectors of different lengths
    meet. Of rows that repeat a key, the one with the smallest label and vector
    counts. `is_anchor` is a condition on the columns of `vectors`.
    """
    ready_for_python(vectors.sparkSession)
    own = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
                         F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asked"))
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    single = own.where(usable).groupBy("key").agg(F.min(F.struct("label", "vector", "asked")).alias("row")).select("key", "row.*")
    measured = checkpointed(single.mapInArrow(
        _measure, "key long, label long, vector array<double>, asked boolean, size long, norm double, angles array<double>"))
    rows = checkpointed(_in_blocks(measured.drop("asked"), ROW_BLOCK))
    anchors = measured.where("asked").drop("asked")
    best = _ranked(_compare(anchors, rows, _positives, positives), positives, "anchor")
    pairs = checkpointed(best.select("anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score")))
    wanted = pairs.groupBy(F.col("anchor").alias("key")).agg(
        F.collect_list(F.struct(F.col("positive").alias("other"), F.col("positive_score").alias("score"))).alias("positives"))
    found = _compare(anchors.join(wanted, "key"), rows, _negatives, negatives, lowest, highest)
    return _ranked(found, negatives, "anchor", "positive").join(pairs, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
