"""Jobs over the document store: digests, duplicates, text quality, content kinds, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.functions.binary import content_kind, is_valid_utf8, replacement_count, size_bytes, utf8_text
from writflow.operators.fetch import store_digests
from writflow.sources.tables import document_digests, document_store

# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# store jobs return; the tests compare the jobs with it.
STORE_DIGESTS_SQL = """
SELECT locator, octet_length(content) AS size, md5(content) AS md5
FROM document_store
"""

CONTENT_KINDS_SQL = """
SELECT CASE WHEN content IS NULL THEN 'missing'
            WHEN octet_length(content) = 0 THEN 'empty'
            WHEN starts_with(hex(content), '255044462D') THEN 'pdf'
            WHEN starts_with(hex(content), '504B0304') THEN 'zip'
            WHEN try(decode(content)) IS NOT NULL THEN 'utf8'
            ELSE 'other' END AS kind,
       count(*) AS entries, coalesce(sum(octet_length(content)), 0) AS bytes
FROM document_store
GROUP BY 1
"""

SHARED_CONTENT_SQL = """
SELECT md5(content) AS md5, octet_length(content) AS size, count(*) AS locators, min(locator) AS first_locator
FROM document_store
WHERE content IS NOT NULL AND octet_length(content) > 0
GROUP BY content
HAVING count(*) >= 2
"""


def content_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and MD5 of every stored document; null for null content."""
    return store_digests(document_store(spark, tables_dir))


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty contents held under two or more locators.

    Contents are grouped by (MD5, size), computed where the store is read, so
    the shuffle carries digests, never document bytes.
    """
    digests = document_digests(spark, tables_dir).where(F.col("size") > 0)
    return (
        digests.groupBy("md5", "size")
        .agg(F.count("*").alias("locators"), F.min("locator").alias("first_locator"))
        .where(F.col("locators") >= 2)
        .select("md5", "size", "locators", "first_locator")
    )


def text_decode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry: whether the bytes are valid UTF-8, replacements made by decoding, code points."""
    c = F.col("content")
    return document_store(spark, tables_dir).select(
        "locator",
        is_valid_utf8(c).alias("valid_utf8"),
        replacement_count(c).alias("replacements"),
        F.char_length(utf8_text(c)).cast("bigint").alias("chars"),
    )


def content_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and bytes per content kind: missing, empty, pdf, zip, utf8, other."""
    c = F.col("content")
    rows = document_store(spark, tables_dir).select(content_kind(c).alias("kind"), size_bytes(c).alias("size"))
    return rows.groupBy("kind").agg(
        F.count("*").alias("entries"), F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes")
    )


def content_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact count and maximum, and approximate median, 90th and 99th percentile of sizes.

    `percentile_approx` keeps a mergeable summary per task; its rank error is
    at most 1/`accuracy` of the count.
    """
    sizes = document_store(spark, tables_dir).select(size_bytes(F.col("content")).alias("size")).where(
        F.col("size").isNotNull()
    )
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sizes.agg(F.count("*").alias("entries"), q.alias("q"), F.max("size").alias("max_size")).select(
        "entries",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_size").cast("bigint").alias("max_size"),
    )

