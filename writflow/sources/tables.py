"""The ingestion's tables, stored as `<tables_dir>/<name>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.operators.fetch import asked_documents, store_digests

REQUEST_MESSAGES = "request_messages"
DOCUMENT_STORE = "document_store"
PUBLISHED_ENVELOPES = "published_envelopes"
DEAD_LETTERS = "dead_letters"
ARCHIVE_FILES = "archive_files"
PUBLICATIONS = "publications"
STORE_WRITES = "store_writes"

# The root under which archive_files paths were listed.
ARCHIVE_LISTING_ROOT = "/srv/wsarchive/"

# Slots by which the files of a bucketed store are found, and the size aimed at for each file.
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
FILE_BYTES = 128 << 20

# Dead-letter topics: parse and write errors share the first.
BAD_INPUT_TOPIC = "doc-bad-input"
FETCH_FAILED_TOPIC = "doc-fetch-failed"


def table_path(tables_dir: str, name: str) -> str:
    """Where table `name` is stored in a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer partitions than that.

    Parsing and hashing cost far more per row than reading, so a table that
    arrives as one small file should not be processed by one task. A large
    table already scans into many more splits than there are cores, and is
    left alone (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table `name` of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def request_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request topic: one row per record, replays included.

    Requests are small, so a table with few splits is spread over the cores;
    tables that hold document bytes are read where they are.
    """
    return spread(read_table(spark, tables_dir, REQUEST_MESSAGES))


def document_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key-to-bytes store: `(locator, content)` with unique locators."""
    return read_table(spark, tables_dir, DOCUMENT_STORE)


def document_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(locator, size, md5)` per stored document, hashed where the store is read."""
    return store_digests(document_store(spark, tables_dir))


def published_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output topic's backlog of envelope messages."""
    return read_table(spark, tables_dir, PUBLISHED_ENVELOPES)


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter topics' backlog, one row per letter with its topic."""
    return read_table(spark, tables_dir, DEAD_LETTERS)


def archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A listing of the archive: path, modification time, length and bytes per file."""
    return read_table(spark, tables_dir, ARCHIVE_FILES)


def publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which request each record of the output topic answers."""
    return read_table(spark, tables_dir, PUBLICATIONS)


def store_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document store's log of writes."""
    return read_table(spark, tables_dir, STORE_WRITES)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A table of the tables folder read as a file stream (new files arrive as new batches)."""
    return spark.readStream.schema(schema).parquet(stream_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Where a file stream finds a table, be it one file or a folder of part files.

    A stream accepts a single file only through a pattern, so this is one that
    matches just the table's own name.
    """
    return table_path(tables_dir, name)[:-1] + "[t]"


def locator_slot(locator: Column) -> Column:
    """The slot of a locator: the leading bits of its hash, spread evenly over 0 to SLOTS - 1."""
    return F.shiftrightunsigned(F.xxhash64(locator), 64 - SLOT_BITS)


class BucketedStore:
    """A document store laid out for lookups by locator.

    The store is written once, in files that each hold a range of slots (hashes
    of locators), together with an index of the files by slot. A lookup finds in
    the index which files can hold the requested documents and opens only these,
    so a micro-batch of a stream does not scan the store.
    """

    def __init__(self, path: str) -> None:
        self.path = path

    @classmethod
    def write(cls, store: DataFrame, path: str, buckets: int | None = None) -> BucketedStore:
        """Write `store` as `buckets` files, by default as many as keep them near `FILE_BYTES`."""
        if buckets is None:
            buckets = -(-(store.agg(F.sum(F.octet_length("content"))).first()[0] or 0) // FILE_BYTES) or 1
        slot = locator_slot(F.col("locator"))
        files = store.repartitionById(buckets, F.floor(slot * buckets / SLOTS).cast("int")).sortWithinPartitions(slot)
        files.write.parquet(f"{path}/documents")
        written = store.sparkSession.read.schema(store.schema).parquet(f"{path}/documents")
        written.select(slot.alias("slot"), F.col("_metadata.file_path").alias("file")).distinct().write.parquet(f"{path}/index")
        return cls(path)

    @classmethod
    def open(cls, path: str) -> BucketedStore:
        """A store written by `write`."""
        return cls(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """The whole store as `(locator, content)`."""
        return spark.read.parquet(f"{self.path}/documents").select("locator", "content")

    def files_for(self, requests: DataFrame, locator_col: str) -> list[str]:
        """The files that can hold a requested document: at most all files, and few for a small batch."""
        asked = requests.where(F.col(locator_col).isNotNull()).select(locator_slot(F.col(locator_col)).alias("slot")).distinct()
        index = requests.sparkSession.read.parquet(f"{self.path}/index")
        return [row.file for row in index.join(asked, "slot").select("file").distinct().collect()]

    def for_locators(self, requests: DataFrame, locator_col: str) -> DataFrame:
        """The requested store entries, as `(locator, content)`."""
        files = self.files_for(requests, locator_col)
        if not files:
            return requests.sparkSession.createDataFrame([], "locator string, content binary")
        return asked_documents(requests, requests.sparkSession.read.parquet(*files).select("locator", "content"), locator_col)
