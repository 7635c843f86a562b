"""Removing repeated runs of lines across documents, with a suffix array built by prefix doubling.

The lines of all documents form one long sequence of line ids, and each line starts
a suffix of it. Suffixes are ranked by their first line, then by their first 2, 4, 8,
... lines: a rank of the next round is the place of a pair of ranks, that of the
suffix and that of the suffix as many lines further on, among all sorted pairs.
Suffixes of equal rank form an interval of the suffix array with a common prefix of
that length.

A suffix alone in its interval starts no repeat and is left out of later rounds, so
these only handle text that occurs more than once. Two overlapping prefixes of known
rank tell whether runs of any length between are equal. Runs that are long enough and
equal keep their first copy, in document order, and lose the later ones; the shortest
such runs from and up to every line together cover all repeated runs of maximal length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from writflow.llm.common import checkpointed, ready_for_python, slices, small, vectorised
from writflow.llm.passages import join_by_count
from writflow.session import new_scratch_dir

MIN_WORDS = 50


def _line_table(texts: list[str], min_words: int) -> dict[str, np.ndarray]:
    """Text, number, id (`a`, `b`) and shortest long-enough runs of every line, for texts with any such run.

    `stop` ends the run that starts with the line and `start` begins the one that
    ends with it; -1 stands for none.
    """
    found = []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        words = np.cumsum([0] + [len(line.split()) for line in lines])
        if words[-1] >= min_words:
            ids = b"".join([xxhash.xxh3_128_digest(line.encode("utf-8", "replace")) for line in lines])
            stop = np.searchsorted(words, words[:-1] + min_words)
            found.append((np.full(len(lines), i), np.arange(len(lines)), *np.frombuffer(ids, np.int64).reshape(-1, 2).T,
                          np.where(stop <= len(lines), stop, -1), np.searchsorted(words, words[1:] - min_words, side="right") - 1))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 6
    return dict(zip(("text", "line", "a", "b", "stop", "start"), columns, strict=True))


def _lines(rows: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("content").to_pylist()
            for first, stop in slices(texts):
                table = _line_table(texts[first:stop], min_words)
                owner = pa.array(table.pop("text") + first)
                yield pa.record_batch([batch.column("key").take(owner), batch.column("text").take(owner), *map(pa.array, table.values())],
                                      names=["key", "text", *table])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, text binary, line long, a long, b long, stop long, start long")


def _places(values: DataFrame, *by: str) -> DataFrame:
    """Each value that occurs more than once, with its place in the order of all of them and its count `n`."""
    repeated = values.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1")
    # Ids grow from row to row and from partition to partition, hence in sorted order.
    return repeated.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id())


def repeated_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (key, text, cuts) of documents that hold later copies.

    `text` is the MD5 of the text, and `cuts` lists the runs as (start, stop) line numbers.
    """
    spark = documents.sparkSession
    ready_for_python(spark)
    folder = new_scratch_dir(spark, "lines")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = documents.select(F.col(key).alias("key"), F.unhex(F.md5(text)).alias("text"), F.col(text).alias("content"))
    lines = written(_lines(rows.where("key IS NOT NULL AND content IS NOT NULL"), min_words), "lines")
    # Rows equal in key and text are one document.
    lines = lines.dropDuplicates(["key", "text", "line"])
    places = written(_places(lines, "a", "b"), "places-0")
    found = written(join_by_count(lines, places, ["a", "b"], "n").drop("a", "b", "n"), "suffixes-0")
    runs = found.where("stop >= 0").select("key", "text", F.col("line").alias("start"), "stop").union(
        found.where("start >= 0").select("key", "text", "start", F.col("line") + 1)).distinct()
    runs = runs.withColumn("size", F.col("stop") - F.col("start")).withColumn("level", F.length(F.bin("size")) - 1)

    suffixes = found.select("key", "text", "line", F.col("place").alias("rank"))
    levels = [suffixes.withColumn("level", F.lit(0))]
    for level in range(1, (runs.agg(F.max("level")).first()[0] or 0) + 1):
        ahead = suffixes.select("key", "text", (F.col("line") - (1 << level - 1)).alias("line"), F.col("rank").alias("next"))
        pairs = written(suffixes.join(ahead, ["key", "text", "line"]), f"pairs-{level}")
        places = written(_places(pairs, "rank", "next"), f"places-{level}")
        suffixes = written(join_by_count(pairs, places, ["rank", "next"], "n").select("key", "text", "line", F.col("place").alias("rank")), f"suffixes-{level}")
        levels.append(suffixes.withColumn("level", F.lit(level)))

    ranked = levels[0]
    for level in levels[1:]:
        ranked = ranked.union(level)
    heads = ranked.select("key", "text", "level", F.col("line").alias("start"), F.col("rank").alias("head"))
    tails = ranked.select("key", "text", "level", F.col("line").alias("tail_start"), F.col("rank").alias("tail"))
    named = runs.withColumn("tail_start", F.expr("stop - shiftleft(1L, level)"))
    named = written(named.join(heads, ["key", "text", "level", "start"]).join(tails, ["key", "text", "level", "tail_start"]).select(
        "key", "text", "start", "stop", "size", "head", "tail"), "runs")
    name = ["size", "head", "tail"]
    first = named.groupBy(*name).agg(F.min(F.struct("key", "text", "start", "stop")).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = join_by_count(named, written(first, "first"), name, "n")
    # In the document of the first copy, a run that overlaps it is no copy yet.
    elsewhere = (F.col("key") != F.col("first.key")) | (F.col("text") != F.col("first.text"))
    later = copies.where(elsewhere | (F.col("start") >= F.col("first.stop")))
    return later.groupBy("key", "text").agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))


def _without(text: Column, cuts: Column) -> Column:
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, all_cuts in batches:
            out = []
            for text, cuts in zip(texts, all_cuts, strict=True):
                if not isinstance(text, str) or cuts is None:
                    out.append((text if isinstance(text, str) else None, 0))
                    continue
                lines = text.split("\n")
                depth = np.zeros(len(lines) + 1, np.int64)
                for cut in cuts:
                    depth[cut["start"]] += 1
                    depth[cut["stop"]] -= 1
                keep = np.cumsum(depth)[:-1] == 0
                out.append(("\n".join([line for line, k in zip(lines, keep, strict=True) if k]), int((~keep).sum())))
            yield pd.DataFrame(out, columns=["text", "removed"])

    return vectorised(run, "text string, removed long")(text, cuts)


def remove_repeated_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                         removed: str = "n_removed_lines") -> DataFrame:
    """`documents` without later copies of line runs of `min_words` words or more, plus the count of removed lines.

    A run's first copy, by key and line number, stays; therefore at least one
    copy of every distinct line stays somewhere. Runs within one document count
    too, from the end of the first copy on. Lines must be equal to the character.
    Documents with a null key or a null text stay as they are. Rows that repeat a
    key with another text are documents of their own; rows equal in both are one
    document and keep the same lines. A column named like `removed` is replaced;
    other columns may have any name.
    """
    columns = [c for c in documents.columns if c != removed]
    longest = max(map(len, columns))
    # Longer than every name of the table, so they clash with none.
    own, digest, cuts, edited = (f"{name}{'_' * longest}" for name in ("key", "digest", "cuts", "edited"))
    found = checkpointed(repeated_runs(documents, key, text, min_words).toDF(own, digest, cuts))
    same = (F.col(key) == F.col(own)) & (F.unhex(F.md5(text)) == F.col(digest))
    joined = documents.select(*columns).join(small(found), same, "left")
    changed = joined.withColumn(edited, F.when(F.col(cuts).isNotNull(), _without(F.col(text), F.col(cuts))))
    return changed.select(
        *[F.when(F.col(cuts).isNull(), F.col(c)).otherwise(F.col(edited)["text"]).alias(c) if c == text else F.col(c) for c in columns],
        F.coalesce(F.col(edited)["removed"], F.lit(0)).alias(removed),
    )
