"""Finding stored documents by the Chinese names and phrases they hold.

Chinese text has no blanks between words, so a term is every two neighbouring
characters. The index lists the documents of each term, sorted by term, so a search
reads only the parts of it that hold the terms of the phrase. These name all documents
that can hold the phrase, and only their texts are read to tell which ones do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.functions.binary import content_kind
from writflow.operators.fetch import asked_documents
from writflow.session import new_scratch_dir, remove_scratch_dir, ship_package
from writflow.sources.tables import document_store

HAN = "[一-龥]{2,}"
POSTINGS_PER_BATCH = 50_000
# Bytes that can be GBK text: single bytes and pairs.
GBK = re.compile(rb"(?:[\x00-\x7f]|[\x81-\xfe][\x40-\x7e\x80-\xfe])*+")


def text_of(content: bytes, kind: str) -> str | None:
    """The text of UTF-8 content, or of other content if it can be GBK."""
    if kind == "utf8":
        return content.decode("utf-8", "replace")
    if kind == "other" and GBK.fullmatch(content):
        # GB 18030 gives every pair the character it has in GBK, and one to the pairs that GBK leaves open.
        return content.decode("gb18030", "replace")
    return None


def terms_of(text: str) -> Iterator[str]:
    """Every two neighbouring characters of the Chinese runs of a text."""
    for run in re.findall(HAN, text):
        yield from map("".join, zip(run, run[1:]))


def _with_kind(store: DataFrame) -> DataFrame:
    ship_package(store.sparkSession)
    kinds = store.select("locator", "content", content_kind(F.col("content")).alias("kind"))
    return kinds.where(F.col("kind").isin("utf8", "other"))


def postings(store: DataFrame) -> DataFrame:
    """`(term, locator, occurrences)` for every term of every stored text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, locators, occurrences = [], [], []
        for batch in batches:
            for i, (locator, content, kind) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True), 1):
                found = Counter(terms_of(text_of(content, kind) or ""))
                terms += found.keys()
                locators += [locator] * len(found)
                occurrences += found.values()
                # Short texts share a batch; long ones don't pile up in memory.
                if len(terms) >= POSTINGS_PER_BATCH or i == batch.num_rows:
                    yield pa.record_batch([pa.array(terms, pa.string()), pa.array(locators, pa.string()), pa.array(occurrences, pa.int64())],
                                          names=["term", "locator", "occurrences"])
                    terms, locators, occurrences = [], [], []

    return _with_kind(store).mapInArrow(run, "term string, locator string, occurrences long")


def write_index(store: DataFrame, path: str) -> None:
    """Write the postings of a store, sorted by term; the documents of a frequent term may fill several files."""
    spark = store.sparkSession
    staging = new_scratch_dir(spark, "postings")
    try:
        # Sorting reads its input twice, first for the ranges; the texts are read only once.
        found = postings(store)
        found.write.parquet(f"{staging}/rows")
        rows = spark.read.schema(found.schema).parquet(f"{staging}/rows")
        rows.repartitionByRange("term", "locator").sortWithinPartitions("term", "locator").write.parquet(path)
    finally:
        remove_scratch_dir(spark, staging)


def find_phrase(index: DataFrame, store: DataFrame, phrase: str) -> DataFrame:
    """The `locator` of every document whose text holds `phrase`: two or more Chinese characters."""
    if not re.fullmatch(HAN, phrase):
        raise ValueError("a phrase has two or more characters from U+4E00 to U+9FA5")
    terms = sorted(set(terms_of(phrase)))
    likely = index.where(F.col("term").isin(terms)).groupBy("locator").count().where(F.col("count") == len(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holds = [phrase in (text_of(c, k) or "") for c, k in zip(batch.column("content").to_pylist(), batch.column("kind").to_pylist(), strict=True)]
            yield batch.select(["locator"]).filter(pa.array(holds, pa.bool_()))

    return _with_kind(asked_documents(likely, store, "locator")).mapInArrow(run, "locator string")


def search_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Index the stored documents' texts; per term, the documents that hold it and its occurrences.

    The index is written to `index_dir` (default: a new folder under the
    checkpoint directory), for `find_phrase`. Equal texts under several locators
    each count.
    """
    index_dir = index_dir or f"{new_scratch_dir(spark, 'search')}/index"
    write_index(document_store(spark, tables_dir), index_dir)
    return spark.read.parquet(index_dir).groupBy("term").agg(F.count("*").alias("documents"), F.sum("occurrences").alias("occurrences"))
