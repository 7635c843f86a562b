"""Jobs over an archive listing: `(path, modificationTime, length, content)` per file.

A listing comes from `writflow.operators.archive.list_files` or from a table
of files read back from the archive. Paths are split into the directory
levels host/database/schema/date and the escaped file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.functions.binary import md5_hex, size_bytes
from writflow.operators.archive import digest_files, run_date_column, write_files
from writflow.operators.fetch import asked_documents, attach_content
from writflow.session import checkpoint_root, new_scratch_dir
from writflow.sources.keyed import KeyedTable
from writflow.sources.tables import ARCHIVE_LISTING_ROOT, archive_files, document_digests, document_store

# Expected-result SQL (DuckDB) for the jobs over the archive listing, whose paths
# start with the 15-character root /srv/wsarchive/.
ARCHIVED_FILES_SQL = """
SELECT substr(path, 16) AS rel_path, split_part(substr(path, 16), '/', 4) AS archive_date,
       octet_length(content) AS size, md5(content) AS md5
FROM archive_files
"""

ARCHIVE_INVENTORY_SQL = """
SELECT split_part(substr(path, 16), '/', 1) AS host, split_part(substr(path, 16), '/', 2) AS database,
       split_part(substr(path, 16), '/', 3) AS schema, split_part(substr(path, 16), '/', 4) AS archive_date,
       count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE length = 0) AS empty_files
FROM archive_files
GROUP BY ALL
"""

LATEST_ARCHIVED_VERSIONS_SQL = """
WITH f AS (
  SELECT substr(path, 16) AS rel_path, modificationTime, octet_length(content) AS size, md5(content) AS md5,
         string_split(substr(path, 16), '/') AS parts
  FROM archive_files
), d AS (
  SELECT *, array_to_string(list_concat(parts[1:3], parts[5:]), '/') AS doc_path FROM f
), r AS (
  SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY modificationTime DESC, rel_path DESC) AS rn,
         count(*) OVER (PARTITION BY doc_path) AS versions
  FROM d
)
SELECT doc_path, rel_path AS latest_path, modificationTime AS latest_time, size, md5, versions
FROM r WHERE rn = 1
"""

STALE_FILES_SQL = """
WITH f AS (
  SELECT substr(path, 16) AS rel_path, content,
         replace(string_split(string_split(substr(path, 16), '/')[-1], '&')[-1], '#', '/') AS locator
  FROM archive_files
)
SELECT f.rel_path, f.locator,
       CASE WHEN s.locator IS NULL THEN 'not_in_store'
            WHEN s.content = f.content THEN 'same' ELSE 'changed' END AS status
FROM f LEFT JOIN document_store s ON s.locator = f.locator
"""


def relative_path(path: Column, root: str) -> Column:
    """The path below `root` (the root's trailing slash is optional)."""
    prefix = root if root.endswith("/") else root + "/"
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30))


def segment(rel_path: Column, i: int) -> Column:
    """The i-th (1-based) `/`-separated segment of a relative path."""
    return F.try_element_at(F.split(rel_path, "/"), F.lit(i))


def doc_path_of(rel_path: Column) -> Column:
    """The path without its date directory (the fourth segment)."""
    parts = F.split(rel_path, "/")
    return F.array_join(F.concat(F.slice(parts, 1, 3), F.slice(parts, 5, 1 << 30)), "/")


def undated(rel_path: Column) -> Column:
    """The path without its date directory, wherever a `/` in the host or a later segment has moved it."""
    return F.regexp_replace(rel_path, r"^((?:[^/]*/){3,}?)[0-9]{4}-[0-9]{2}-[0-9]{2}/", "$1")


def file_locator(rel_path: Column) -> Column:
    """The locator encoded in a file name: text after the last `&`, `#` back to `/`."""
    name = F.substring_index(rel_path, "/", -1)
    return F.translate(F.substring_index(name, "&", -1), "#", "/")


def _listing(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    files = archive_files(spark, tables_dir)
    return files.withColumn("rel_path", relative_path(F.col("path"), root))


def read_archive(spark: SparkSession, tables_dir: str, root: str = ARCHIVE_LISTING_ROOT) -> DataFrame:
    """Every archived file: relative path, date directory, size and MD5."""
    files = _listing(spark, tables_dir, root)
    c = F.col("content")
    return files.select(
        "rel_path", segment(F.col("rel_path"), 4).alias("archive_date"), size_bytes(c).alias("size"), md5_hex(c).alias("md5")
    )


def archive_inventory(spark: SparkSession, tables_dir: str, root: str = ARCHIVE_LISTING_ROOT) -> DataFrame:
    """Files, bytes and empty files per host/database/schema/date directory."""
    files = _listing(spark, tables_dir, root).select("rel_path", "length")
    r = F.col("rel_path")
    return files.groupBy(
        segment(r, 1).alias("host"), segment(r, 2).alias("database"),
        segment(r, 3).alias("schema"), segment(r, 4).alias("archive_date"),
    ).agg(
        F.count("*").alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("length") == 0).alias("empty_files"),
    )


def file_index(listing: DataFrame, root: str) -> DataFrame:
    """Per file: `rel_path`, `doc_path`, `modificationTime`, `size`, `md5`."""
    c = F.col("content")
    rel = relative_path(F.col("path"), root)
    return listing.select(
        rel.alias("rel_path"),
        doc_path_of(rel).alias("doc_path"),
        "modificationTime",
        size_bytes(c).alias("size"),
        md5_hex(c).alias("md5"),
    )


def catalog_from_index(index: DataFrame) -> DataFrame:
    """Per document: its newest file (ties to the greater path) and number of versions."""
    latest = F.max_by(
        F.struct("rel_path", "modificationTime", "size", "md5"), F.struct("modificationTime", "rel_path")
    )
    return index.groupBy("doc_path").agg(latest.alias("l"), F.count("*").alias("versions")).select(
        "doc_path",
        F.col("l.rel_path").alias("latest_path"),
        F.col("l.modificationTime").alias("latest_time"),
        F.col("l.size").alias("size"),
        F.col("l.md5").alias("md5"),
        "versions",
    )


def upsert_catalog(spark: SparkSession, catalog_dir: str, listing: DataFrame, root: str, buckets: int = 64) -> DataFrame:
    """Merge an archive listing into the catalog kept at `catalog_dir`; return the catalog.

    What is stored is a row per archived path, and of a path listed twice the
    newest. The latest version of each document follows from these rows, so
    merging a listing twice, or in parts, gives the same catalog as computing it
    over all files at once. All versions of a document lie in one bucket, and a
    merge rewrites only the buckets of documents with new files.
    """
    table = KeyedTable(spark, catalog_dir, "rel_path", ["modificationTime", "md5", "size"], buckets, bucket_by="doc_path")
    files = file_index(listing, root)
    table.merge(files)
    index = table.read()
    return catalog_from_index(files.limit(0) if index is None else index)


def archive_catalog_upsert(
    spark: SparkSession,
    tables_dir: str,
    catalog_dir: str | None = None,
    root: str = ARCHIVE_LISTING_ROOT,
) -> DataFrame:
    """Merge the archive listing into a catalog of each document's latest version.

    Without `catalog_dir`, a new catalog is started under the session's
    checkpoint directory.
    """
    return upsert_catalog(spark, catalog_dir or new_scratch_dir(spark, "archive-catalog"), archive_files(spark, tables_dir), root)


def outdated_documents(listing: DataFrame, digests: DataFrame, root: str) -> DataFrame:
    """`latest_path` and `locator` of documents whose newest file differs from the store's current content.

    `digests` is `(locator, size, md5)` per stored document.
    """
    latest = catalog_from_index(file_index(listing, root))
    latest = latest.select("latest_path", file_locator(F.col("latest_path")).alias("locator"), F.struct("size", "md5").alias("archived"))
    current = digests.where("size IS NOT NULL").select("locator", F.struct("size", "md5").alias("stored"))
    return latest.join(current, "locator").where(F.col("archived") != F.col("stored")).select("latest_path", "locator")


def refresh_archive(
    spark: SparkSession, tables_dir: str, root: str | None = None, run_date: str | None = None, listing_root: str = ARCHIVE_LISTING_ROOT
) -> DataFrame:
    """Archive again every document whose newest file is outdated or damaged.

    The store's current content goes to the same path under `root` (default: a
    new folder under the checkpoint directory), dated `run_date` (default:
    today). Returns `rel_path`, `latest_path` (the file it replaces as newest),
    and the size and MD5 of the bytes now on disk. Older files stay.

    Digests tell which documents are outdated, and only their content is read
    again. Once the new files belong to the archive, another run finds nothing to
    do. A file that could not be written has no row; its document stays outdated,
    so the next run tries again.
    """
    root = root or new_scratch_dir(spark, "archive")
    checkpoint_root(spark)
    outdated = outdated_documents(archive_files(spark, tables_dir), document_digests(spark, tables_dir), listing_root).checkpoint()
    parts = F.split("latest_path", "/")
    day = F.array(F.date_format(run_date_column(run_date), "yyyy-MM-dd"))
    dated = outdated.withColumn("rel_path", F.array_join(F.concat(F.slice(parts, 1, 3), day, F.slice(parts, 5, 1 << 30)), "/"))
    store = asked_documents(dated, document_store(spark, tables_dir), "locator")
    written = write_files(attach_content(dated, store, "locator"), root).where("written").select("rel_path", "latest_path").checkpoint()
    return digest_files(written, root).join(written, "rel_path").select("rel_path", "latest_path", "size", "md5")


def stale_archive_files(spark: SparkSession, tables_dir: str, root: str = ARCHIVE_LISTING_ROOT) -> DataFrame:
    """Per archived file: same, changed or not_in_store against the store's current bytes.

    Bytes are compared by (MD5, size) on both sides, so only digests are shuffled.
    """
    files = _listing(spark, tables_dir, root).select(
        "rel_path", md5_hex(F.col("content")).alias("f_md5"), size_bytes(F.col("content")).alias("f_size")
    ).withColumn("locator", file_locator(F.col("rel_path")))
    store = document_digests(spark, tables_dir).withColumn("_in", F.lit(True))
    status = (
        F.when(F.col("_in").isNull(), F.lit("not_in_store"))
        .when((F.col("md5") == F.col("f_md5")) & (F.col("size") == F.col("f_size")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    joined = files.join(store, "locator", "left")
    return joined.select("rel_path", "locator", status.alias("status"))
