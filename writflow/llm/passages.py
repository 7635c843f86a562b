"""Removing passages that documents share, found with prefix-partitioned suffix trees.

A window is `min_words` consecutive words. A window that starts in more than one
place is a repeat, and the words of all its copies are removed.

The suffixes of all documents, cut to the length of a window, are dealt out by
their beginnings: range partitioning makes groups of about equal size, so a rare
beginning shares its group with others while a frequent one is told apart by
further words. Each group is one subtree: its suffixes are sorted, the common
prefixes of neighbours give the internal nodes, and the nodes as deep as a window
are the repeats. An edge is labelled with the hash of a third of a window.

Most suffixes never get there. The anchor of a window is the least, by hash, of its
grams of a few words, so equal windows have equal anchors, and neighbouring windows
mostly share theirs. Such a stretch of windows travels as one row. Stretches whose
anchor occurs nowhere else hold no repeats, and equal stretches enter the trees
once, with a mark that they stand for several.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writflow.llm.common import checkpointed, ready_for_python, slices, small
from writflow.session import new_scratch_dir

MIN_WORDS = 35
# Suffixes of a subtree; they are sorted in a task that may spill.
SUBTREE_SUFFIXES = 2_000_000
# Windows that may share an anchor; a stretch lists its repeats in the bits of a long.
SHARING = 31
_ODD = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 28) - 1)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Runs:
    """Hashes of any runs of a sequence of values, equal for equal runs wherever they start."""

    powers, inverses = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        if len(Runs.powers) <= len(values):
            size = 2 * len(values)
            Runs.powers, Runs.inverses = (np.cumprod(np.r_[np.uint64(1), np.full(size, base % 2**64, np.uint64)]) for base in (_ODD, pow(_ODD, -1, 2**64)))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * Runs.powers[: len(values)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return _mix((self.sums[stops] - self.sums[starts]) * Runs.inverses[starts])


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and where each text's words start in it."""
    texts = pa.array(texts.cast(pa.large_binary()).to_pylist(), pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    # A blank at the end closes the last word; a text's first byte never continues the word before it.
    blank = np.r_[_BLANK[data], True]
    first = np.r_[True, blank[:-1]]
    first[offsets] = True
    starts = np.flatnonzero(first & ~blank)
    last = np.r_[first[1:] | blank[1:], True]
    stops = np.flatnonzero(last & ~blank) + 1
    return Runs(data.astype(np.uint64) + np.uint64(1)).hashes(starts, stops), np.searchsorted(starts, offsets)


class Stretches:
    """Runs of neighbouring windows that share an anchor, for several texts in a row."""

    def __init__(self, texts: pa.Array, min_words: int):
        words, bounds = words_of(texts)
        self.runs, self.bounds, gram = Runs(words), bounds, max(1, min_words - SHARING + 1)
        places = np.arange(max(0, len(words) - gram + 1))
        grams = self.runs.hashes(places, places + gram)
        least, width = (grams & ~_PLACE) | places.astype(np.uint64), 1
        while width < min_words - gram + 1:
            step = min(width, min_words - gram + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[: len(least)]
        inside = np.arange(len(least)) + min_words <= bounds[owner + 1]
        windows, owner = np.flatnonzero(inside), owner[inside]
        anchors = (least[inside] & _PLACE).astype(np.int64)
        cut = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])][: len(windows)])
        self.text, self.start = owner[cut], windows[cut]
        self.windows = np.diff(np.r_[cut, len(windows)])
        self.anchor = grams[anchors[cut]]
        self.name = self.runs.hashes(self.start, self.start + self.windows - 1 + min_words)


def _stretches(rows: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in slices(batch.column("content").to_pylist()):
                part = batch.slice(first, stop - first)
                found = Stretches(part.column("content"), min_words)
                start = found.start - found.bounds[found.text]
                yield pa.record_batch(
                    [part.column("text").take(pa.array(found.text)), pa.array(start.astype(np.int32)), pa.array(found.windows.astype(np.int32)),
                     pa.array(found.anchor.view(np.int64)), pa.array(found.name.view(np.int64))],
                    names=["text", "start", "windows", "anchor", "name"])

    return rows.select("text", "content").mapInArrow(run, "text binary, start int, windows int, anchor long, name long")


def join_by_count(rows: DataFrame, lookup: DataFrame, keys: list[str], count: str) -> DataFrame:
    """Inner join with a table that says how many of `rows` have each key.

    Keys that hold over a thousandth of the rows, a thousand at most, are
    broadcast; only the rows of other keys are shuffled.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    hot = F.broadcast(lookup.where(F.col(count) * 1000 > total))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(lookup.where(F.col(count) * 1000 <= total), keys)
    return rows.join(hot, keys).unionByName(rest)


def _suffixes(rows: DataFrame, min_words: int) -> DataFrame:
    """A row per window of the chosen stretches: the hashes of its thirds, its stretch and its place in that.

    `several` marks windows known to be repeats. Where windows of one batch are
    equal, one stands for all of them in the tree; the others keep a place of their own.
    """
    third = -(-min_words // 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in slices(batch.column("content").to_pylist()):
                part = batch.slice(first, stop - first)
                found = Stretches(part.column("content"), min_words)
                chosen = part.column("chosen")
                marks, owner = chosen.flatten().to_numpy(), pa.compute.list_parent_indices(chosen).to_numpy()
                own = np.searchsorted(found.start, found.bounds[owner] + marks // 2)
                sizes = found.windows[own]
                at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                places = np.repeat(found.start[own], sizes) + at
                parts = [found.runs.hashes(places + skip, places + skip + third) for skip in (0, min(third, min_words - third), min_words - third)]
                order = np.lexsort(parts[::-1])
                again = np.zeros(len(order), bool)
                again[1:] = np.all([p[order][1:] == p[order][:-1] for p in parts], axis=0)
                copies, several = np.zeros(len(order), bool), np.repeat(marks % 2 == 1, sizes)
                copies[order] = again
                several[order] |= again | np.r_[again[1:], False][: len(order)]
                anchor, name = np.repeat(found.anchor[own], sizes), np.repeat(found.name[own], sizes)
                parts = [np.where(copies, apart, p) for p, apart in zip(parts, (name, anchor, at.astype(np.uint64)), strict=True)]
                yield pa.record_batch([*(pa.array(c.view(np.int64)) for c in (*parts, anchor, name)), pa.array(at.astype(np.int32)), pa.array(several)],
                                      names=["a", "b", "c", "anchor", "name", "at", "several"])

    return rows.select("content", "chosen").mapInArrow(run, "a long, b long, c long, anchor long, name long, at int, several boolean")


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves below the nodes of a sorted subtree that are as deep as a window."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([b for b in (held, batch) if b is not None and b.num_rows]).combine_chunks()
        if not table.num_rows:
            continue
        # Neighbours with a common prefix of a whole window hang below the same deep node.
        joined = np.all([np.diff(table[c].to_numpy()) == 0 for c in "abc"], axis=0)
        several = table["several"].to_numpy().copy()
        several[1:] |= joined
        several[:-1] |= joined
        table = table.set_column(table.schema.get_field_index("several"), "several", pa.array(several))
        # The last leaf waits for its next neighbour.
        held = table.slice(table.num_rows - 1).to_batches()[0]
        yield from _repeats(table.slice(0, table.num_rows - 1))
    if held is not None:
        yield from _repeats(pa.Table.from_batches([held]))


def _repeats(leaves: pa.Table) -> Iterator[pa.RecordBatch]:
    found = leaves.filter(leaves["several"])
    bits = np.left_shift(np.int64(1), found["at"].to_numpy().astype(np.int64))
    yield from found.select(["anchor", "name"]).append_column("repeats", pa.array(bits)).to_batches()


def _merge(windows: np.ndarray, min_words: int) -> list[int]:
    """First word and end of each run of words covered by the given windows, one after the other."""
    windows = np.unique(windows)
    new = np.flatnonzero(np.r_[True, np.diff(windows) > min_words][: len(windows)])
    return np.column_stack([windows[new], windows[np.r_[new[1:] - 1, len(windows) - 1][: len(new)]] + min_words]).ravel().tolist()


def repeated_passages(rows: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (text, passages) for texts with repeats, from rows (text, owner, content).

    `text` names a text by its content and `owner` a row; `passages` lists the
    first word and the end of each repeated passage, one after the other.
    """
    spark = rows.sparkSession
    folder = new_scratch_dir(spark, "passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    everything = written(_stretches(rows, min_words), "stretches")
    anchors = written(everything.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchors")
    candidates = written(join_by_count(everything, anchors, ["anchor"], "n").drop("n"), "candidates")
    distinct = written(candidates.groupBy("anchor", "name").agg(
        F.count("*").alias("n"), F.min(F.struct("text", "start", "windows")).alias("first")), "distinct")

    # One row of each text stands for its copies.
    owners = rows.groupBy("text").agg(F.min("owner").alias("owner"))
    mark = F.col("first.start").cast("long") * 2 + F.when(F.col("n") > 1, 1).otherwise(0)
    chosen = distinct.groupBy(F.col("first.text").alias("text")).agg(F.collect_list(mark).alias("chosen"))
    chosen = checkpointed(chosen.join(owners, "text"))
    suffixes = _suffixes(rows.join(small(chosen), ["text", "owner"]), min_words)
    subtrees = -(-(distinct.agg(F.sum("first.windows")).first()[0] or 0) // SUBTREE_SUFFIXES)
    spread = max(subtrees, int(spark.conf.get("spark.sql.shuffle.partitions")))
    leaves = suffixes.repartitionByRange(spread, "a", "b", "c").sortWithinPartitions("a", "b", "c")
    repeats = leaves.mapInArrow(_deep_nodes, "anchor long, name long, repeats long").groupBy("anchor", "name").agg(F.bit_or("repeats").alias("repeats"))
    repeats = written(repeats.join(distinct.select("anchor", "name", "n"), ["anchor", "name"]), "repeats")
    found = join_by_count(candidates, repeats, ["anchor", "name"], "n").select("text", "start", "repeats").distinct()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = []
            for row in batch.column("found"):
                starts, bits = (row.values.field(c).to_numpy() for c in ("start", "repeats"))
                stretch, at = np.nonzero((bits[:, None] >> np.arange(SHARING)) & 1)
                passages.append(_merge(starts[stretch] + at, min_words))
            yield pa.record_batch([batch.column("text"), pa.array(passages, pa.list_(pa.int32()))], names=["text", "passages"])

    grouped = found.groupBy("text").agg(F.collect_list(F.struct("start", "repeats")).alias("found"))
    return grouped.mapInArrow(merge, "text binary, passages array<int>")


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words outside its passages, joined by blanks, with the counts of all and of removed words."""
    for batch in batches:
        kept, totals, removed = [], [], []
        for text, passages in zip(batch.column("_content").to_pylist(), batch.column("_passages").to_pylist(), strict=True):
            words = text.encode("utf-8", "replace").split()
            totals.append(len(words))
            edges = [0, *(passages or []), len(words)]
            parts = [words[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
            removed.append(len(words) - sum(map(len, parts)))
            kept.append(b" ".join(word for part in parts for word in part))
        yield pa.record_batch(
            [*(batch.column(c) for c in batch.schema.names if c not in ("_content", "_passages")),
             pa.array(kept, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())],
            names=[*(c for c in batch.schema.names if c not in ("_content", "_passages")), "kept_text", "n_words", "n_removed"])


def remove_shared_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Rows (key, kept_text, n_words, n_removed), one for each row of `documents`.

    Every word inside a window of `min_words` words that also starts elsewhere,
    in the same document or another, is removed; no copy stays. Windows are
    judged on the input. Words are told apart at ASCII white space and compared
    to the byte; `kept_text` joins those that stay by one blank. A null text has
    no words. Repeated rows are copies of each other, and null keys are kept.
    """
    ready_for_python(documents.sparkSession)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(key).alias(key), F.unhex(F.md5(content)).alias("_text"), content.alias("_content"))
    named = rows.select(F.col("_text").alias("text"), F.xxhash64(key).alias("owner"), F.col("_content").alias("content"))
    passages = checkpointed(repeated_passages(named, min_words).select(F.col("text").alias("_text"), F.col("passages").alias("_passages")))
    joined = rows.join(small(passages), "_text", "left").select(key, "_content", "_passages")
    kind = documents.schema[key].dataType.simpleString()
    return joined.mapInArrow(_keep, f"`{key}` {kind}, kept_text string, n_words long, n_removed long")
