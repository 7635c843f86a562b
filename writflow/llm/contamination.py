"""Benchmark passages in documents, found with Spark SQL functions only.

Both sides are cut into words of digits, lower-case letters and characters
beyond ASCII. Every run of 13 consecutive words of a benchmark item is a window;
a shorter item is one window.

A document's words are cut into consecutive grams of 7 words. Any 13 words in a
row contain a whole such gram, so it is enough to look these up among the hashes
of all 7-word grams of the benchmark. Only around a match are the document's own
windows looked up among those of the benchmark, by a 128-bit hash of their words.

Each distinct window is one row, however many items share it; which items these
are is kept in a table of its own and looked up once per document. All lookup
tables are broadcast when their measured size is small, and shuffled otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from writflow.llm.common import checkpointed, small

WINDOW_WORDS = 13
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order, with A to Z in lower case; none for null."""
    # lower() also changes letters beyond ASCII, so it serves ASCII texts only; there it is much faster.
    folded = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(folded, SEPARATORS), ""), F.array().cast("array<string>"))


def _gram_words(width: int) -> int:
    """Words per gram such that any `width` words contain a whole gram of the text cut up from its start."""
    return (width + 1) // 2


def _grams(words: Column, size: int, step: int) -> Column:
    """Hashes of `size` words at every `step`-th place."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1), F.lit(step)))
    return F.explode(F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i, size)).alias("gram"))))


def _starts_around(places: Column, n_words: Column, width: int) -> Column:
    """Where windows of `width` words start that contain the whole gram at one of `places`."""
    starts = F.flatten(F.transform(places, lambda at: F.sequence(at - (width - _gram_words(width)), at)))
    return F.filter(starts, lambda i: (i >= 1) & (i + (width - 1) <= n_words))


def _windows(words: Column, starts: Column, width: Column) -> Column:
    """Start and hash of the `width` words from each of the places `starts`."""
    # Words hold no blanks, so different windows give different texts.
    return F.explode(F.transform(starts, lambda i: F.struct(i.alias("at"), F.md5(F.array_join(F.slice(words, i, width), " ")).alias("window"))))


def benchmark_items(benchmark: DataFrame, item: str = "item_id", text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """The words of every item that has any, and the width of its windows."""
    words = benchmark.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words")).where("size(words) > 0")
    return words.withColumn("width", F.least(F.size("words"), F.lit(size)))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Every distinct window with the items that have it; `owners` names equal lists of items."""
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    windows = items.select("item", _windows(F.col("words"), starts, F.col("width")).alias("w"))
    lists = windows.groupBy("w.window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return lists.select("window", F.md5(F.to_json("items")).alias("owners"), "items")


def contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
                  item_text: str = "text", size: int = WINDOW_WORDS) -> DataFrame:
    """Per document: key, n_words, n_hit (words inside benchmark windows) and `items`, sorted as strings.

    Null and empty texts have no words; items without words match nothing.
    Benchmark rows that repeat an item count once, and an item without an id
    gives hits but is not listed. Repeated rows of a document are each reported.
    """
    passages = checkpointed(benchmark_items(benchmark, item, item_text, size))
    # A document is told by its key and the hash of its text, so repeated keys stay apart.
    own = documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    total = own.select("key", "text_hash", F.size(words_of(F.col("text"))).alias("n_words"))
    near = None
    for width in sorted(r[0] for r in passages.select("width").distinct().collect()):
        gram = _gram_words(width)
        known = passages.where(F.col("width") == width).select(_grams(F.col("words"), gram, 1).alias("g")).select("g.gram").distinct()
        placed = own.select("key", "text_hash", words_of(F.col("text")).alias("words")).select(
            "key", "text_hash", _grams(F.col("words"), gram, width - gram + 1).alias("g")).select("key", "text_hash", "g.*")
        # Most documents share no gram with the benchmark; only the others are opened again.
        suspects = placed.join(small(checkpointed(known)), "gram").groupBy("key", "text_hash").agg(
            F.collect_set("at").alias("places")).select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"), "places")
        same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash"))
        opened = own.join(small(checkpointed(suspects)), same).select("key", "text_hash", words_of(F.col("text")).alias("words"), "places")
        found = opened.select("key", "text_hash", F.lit(width).alias("width"), _windows(F.col("words"), _starts_around(F.col("places"), F.size("words"), width), F.lit(width)).alias("w")).select(
            "key", "text_hash", "width", "w.*")
        near = found if near is None else near.union(found)
    if near is None:
        return total.select(F.col("key").alias(key), "n_words", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"))
    windows = checkpointed(benchmark_windows(passages))
    owners = checkpointed(windows.dropDuplicates(["owners"]).select("owners", F.explode("items").alias("item")))
    hits = checkpointed(near.join(small(windows.select("window", "owners")), "window").select(
        "key", "text_hash", F.struct("at", "width").alias("place"), "owners"))
    listed = hits.select("key", "text_hash", "owners").distinct().join(small(owners), "owners").select("key", "text_hash", "item")
    # Windows in order of their start: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort("places"), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, p: F.struct(
            F.greatest(seen["end"], p["at"] + p["width"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), p["at"] + p["width"] - F.greatest(seen["end"], p["at"]))).alias("n")),
        lambda seen: seen["n"])
    per_document = hits.select("key", "text_hash", "place").unionByName(listed, allowMissingColumns=True).groupBy("key", "text_hash").agg(
        F.collect_set("place").alias("places"), F.array_sort(F.collect_set("item")).alias("items")
    ).select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"), covered.alias("n_hit"), "items")
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash"))
    return total.join(small(checkpointed(per_document)), same, "left").select(
        F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated(words: Column, hit: Column) -> Column:
    """At least one word in twenty, and at least one word, lies inside benchmark windows."""
    return (hit > 0) & (20 * hit >= words)
