"""Comparing the rows of a bucket with each other, without listing its pairs.

Rows that share a key are sorted together and compared inside one task, which
reports links that connect them rather than all their pairs. Keys with more rows
than a block are dealt out as pairs of blocks first, so no task ever holds more
than two blocks of a key, however common it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writflow.llm.common import checkpointed, ready_for_python, small

BLOCK_ROWS = 1024


def deal_out(rows: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add `block_a`, `block_b` and `in_b`: each two rows of a key meet in at least one (keys, block_a, block_b).

    Keys of up to `block_rows` rows stay whole (blocks 0, 0). Rows of larger
    keys are repeated once per block; `in_b` tells the two blocks of a pair apart.
    """
    common = rows.groupBy(*keys).count().where(F.col("count") > block_rows)
    blocks = checkpointed(common.select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks")))
    if blocks.isEmpty():
        return rows.select("*", F.lit(0).alias("block_a"), F.lit(0).alias("block_b"), F.lit(False).alias("in_b"))
    mine = F.pmod(F.xxhash64(*rows.columns), F.col("_blocks")).cast("int")
    spread = (
        rows.join(small(blocks), keys, "left")
        .withColumn("_mine", F.coalesce(mine, F.lit(0)))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_blocks"), F.lit(1)) - 1)))
    )
    return spread.select(
        *rows.columns,
        F.least("_mine", "_other").alias("block_a"),
        F.greatest("_mine", "_other").alias("block_b"),
        (F.col("_mine") > F.col("_other")).alias("in_b"),
    )


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from sorted batches; a group may span batches."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows - 1, bool)
        for k in keys:
            values = batch.column(k).to_numpy(zero_copy_only=False)
            changed |= values[1:] != values[:-1]
        cuts = np.flatnonzero(changed) + 1
        if kept and any(kept[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(kept)
            kept = []
        if len(cuts):
            yield pa.Table.from_batches([*kept, batch.slice(0, int(cuts[-1]))])
            kept = [batch.slice(int(cuts[-1]))]
        else:
            kept.append(batch)
    if kept:
        yield pa.Table.from_batches(kept)


def in_groups(rows: DataFrame, keys: list[str], compare: Callable[[dict, int, int], tuple[np.ndarray, ...]],
              schema: str) -> DataFrame:
    """Run `compare(columns, start, stop)` for the rows of every group of two or more.

    `columns` holds arrays, and lists of bytes for binary columns; `compare`
    returns the columns of its result rows.
    """
    names = [column.split()[0] for column in schema.split(",")]
    ready_for_python(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, keys):
            columns = {n: c.to_pylist() if pa.types.is_binary(c.type) else c.to_numpy() for n, c in zip(table.column_names, table.columns, strict=True)}
            changed = np.zeros(table.num_rows - 1, bool)
            for k in keys:
                changed |= columns[k][1:] != columns[k][:-1]
            edges = np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])
            large = np.flatnonzero(np.diff(edges) > 1)
            found = [compare(columns, int(edges[g]), int(edges[g + 1])) for g in large]
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=names)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what a symmetric matrix of links connects: each row with its group's first row."""
    first = np.arange(len(linked))
    while True:
        lowest = np.where(linked, first, len(linked)).min(axis=1)
        lowest = np.minimum(first, lowest)
        lowest = lowest[lowest]
        if np.array_equal(lowest, first):
            members = np.flatnonzero(first != np.arange(len(linked)))
            return members, first[members]
        first = lowest
