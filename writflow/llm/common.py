"""Helpers the operators share: table access, training splits, checkpoints and word memos."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from writflow.session import checkpoint_root, ship_package

# Tables up to this size may be broadcast; larger ones are shuffled.
BROADCAST_BYTES = 64_000_000
BATCH_ROWS = 512


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A fifth of the keys, chosen by checksum, that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def ready_for_python(spark: SparkSession) -> None:
    """Let Python workers import this package, and keep their batches small.

    A row can hold a long document, and Spark's default batch has 10,000 rows;
    sessions that still have that default are set to `BATCH_ROWS`.
    """
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(setting) == "10000":
        spark.conf.set(setting, str(BATCH_ROWS))


def vectorised(function: Callable, returns: str) -> Callable[..., Column]:
    """A pandas function on columns whose Python workers can import this package."""
    ready_for_python(SparkSession.active())
    return F.pandas_udf(function, returns)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the shared checkpoint folder, cutting its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def _bytes(value: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in Spark's row format."""
    if isinstance(kind, StringType | BinaryType):
        content = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        content = F.aggregate(value, F.lit(8).cast("long"), lambda total, item: total + _bytes(item, kind.elementType))
    elif isinstance(kind, StructType):
        content = sum((_bytes(value[field.name], field.dataType) for field in kind), F.lit(8))
    else:
        return F.lit(8)
    return F.coalesce(content, F.lit(0)) + 8


def measured_bytes(df: DataFrame) -> int:
    """The summed size of all rows."""
    row = sum((_bytes(F.col(field.name), field.dataType) for field in df.schema), F.lit(8))
    return df.select(F.sum(row)).first()[0] or 0


def small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Mark a checkpointed table for broadcast when its measured bytes allow it."""
    return F.broadcast(df) if measured_bytes(df) <= (BROADCAST_BYTES if limit is None else limit) else df


def bounded_sample(df: DataFrame, stratum: str, rows: int, key: str = "doc_id") -> DataFrame:
    """About `rows` rows of each value of `stratum`, chosen by a hash of `key`.

    The counts come from a pass over the two narrow columns; the share to keep
    follows from them, so the sample does not grow with the table. Values are
    expected to be few (labels, languages).
    """
    counts = {r[0]: r[1] for r in df.groupBy(stratum).count().collect()}
    keep = F.lit(False)
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    for value, n in counts.items():
        if value is not None:
            keep = keep | ((F.col(stratum) == F.lit(value)) & (drawn < F.lit(rows / n)))
    return df.where(keep)


def slices(texts: Sequence[str | None], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows of about `chars` characters, so word lists stay small."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


class WordMemo:
    """Per-word vectors, computed once for each distinct word and remembered up to `limit` words."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 100_000):
        self.compute, self.limit = compute, limit
        self._forget()

    def _forget(self) -> None:
        # A word that is looked up for the first time gets the next number.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.rows = self.compute([])

    def sums(self, documents: Sequence[Sequence[str]]) -> np.ndarray:
        """The sum of the vectors of each document's words; zeros for a document without words."""
        if len(self.numbers) > self.limit:
            self._forget()
        sizes = np.fromiter(map(len, documents), np.int64, len(documents))
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(documents)), np.int64, sizes.sum())
        fresh = list(islice(self.numbers, len(self.rows), None))
        if fresh:
            self.rows = np.concatenate([self.rows, self.compute(fresh)])
        out = np.zeros((len(documents), self.rows.shape[1]))
        if len(words):
            starts = np.cumsum(sizes) - sizes
            out[sizes > 0] = np.add.reduceat(self.rows[words], starts[sizes > 0])
        return out


def by_length(words: Sequence[bytes] | Sequence[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the words of each length, so that equally long words form a matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for rows in np.split(order, cuts):
        if len(rows):
            yield int(lengths[rows[0]]), rows
