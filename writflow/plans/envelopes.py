"""Jobs over published envelope messages: decoding, validation, duplicates, re-archiving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.functions.binary import md5_hex, size_bytes
from writflow.functions.json import bean_field, with_envelope_parts
from writflow.operators.archive import run_date_column, undated_path, with_archive_paths, write_files
from writflow.operators.envelope import decode_envelopes
from writflow.operators.parse import parse_requests
from writflow.plans.archive import undated, relative_path
from writflow.schema import REQUEST_FIELDS, STAGE_WRITE
from writflow.session import new_scratch_dir, remove_scratch_dir
from writflow.sources.keyed import KeyedTable
from writflow.sources.tables import ARCHIVE_LISTING_ROOT, archive_files, published_envelopes, request_messages

# Expected-result SQL (DuckDB): envelope texts published more than once.
REPEATED_ENVELOPES_SQL = """
SELECT md5(value) AS value_md5, count(*) AS copies
FROM published_envelopes WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

WRITTEN = "written"
WRITE_ERROR = "write_error"


def envelope_problem() -> Column:
    """Why a decoded envelope cannot become a file, or null when it can."""
    return (
        F.when(~F.col("is_object"), F.lit("the message is not one strict JSON object"))
        .when(~F.col("bean_ok"), F.lit("wsBean is missing or not an object"))
        .when(F.col("content").isNull(), F.lit("base64File is missing or not valid Base64"))
        .otherwise(F.col("path_problem"))
    )


def checked_envelopes(envelopes: DataFrame, date: Column, value_col: str = "value") -> DataFrame:
    """Decode envelopes and add archive paths and `problem` (null when writable)."""
    decoded = decode_envelopes(envelopes, value_col)
    with_paths = with_archive_paths(decoded, date)
    return with_paths.withColumn("problem", envelope_problem())


def superseded(rows: DataFrame, newest_by: list[str], archived: KeyedTable | None = None) -> DataFrame:
    """`msg_id` of writable envelopes that a newer one for the same path replaces, in `rows` or archived before."""
    age = F.struct(*newest_by, "msg_id").alias("_age")
    rows = rows.where("problem IS NULL").select("rel_path", age)
    before = archived.read_for(rows) if archived is not None else None
    known = rows if before is None else rows.unionByName(before.select("rel_path", age))
    newest = known.groupBy("rel_path").agg(F.max("_age").alias("_newest"), F.count("*").alias("_n")).where("_n > 1")
    return rows.join(newest, "rel_path").where("_age < _newest").select("_age.msg_id").distinct()


def archive_envelope_rows(
    envelopes: DataFrame, root: str, date: Column, newest_by: list[str], archived: KeyedTable | None = None
) -> DataFrame:
    """Write the file of every writable envelope under `root`; report each row.

    Returns the input columns without `value`, plus `rel_path`, `status` (written
    or write_error), `size`, `md5` and `problem`. Of several envelopes for one
    path only the newest by the columns `newest_by` is written; the older ones,
    which it would have replaced, are reported as written.

    `archived` remembers across calls which envelope each path holds, so that an
    older one that arrives later does not replace it.

    The envelopes are decoded once, into a scratch table from which the newest
    are found and the files are written.
    """
    spark = envelopes.sparkSession
    staging = new_scratch_dir(spark, "decoded")
    c, kept = F.col("content"), [name for name in envelopes.columns if name != "value"]
    checked_envelopes(envelopes, date).select(
        *kept,
        F.when(F.col("archive_dir").isNotNull() & F.col("file_name").isNotNull(), F.col("rel_path")).alias("rel_path"),
        "problem", size_bytes(c).alias("size"), md5_hex(c).alias("md5"), F.when(F.col("problem").isNull(), c).alias("content"),
    ).write.parquet(f"{staging}/rows")
    rows = spark.read.parquet(f"{staging}/rows")
    try:
        old = superseded(rows, newest_by, archived).withColumn("_old", F.lit(True)).checkpoint()
        # Broadcasting the few replaced ones spares the documents a shuffle.
        marked = rows.join(F.broadcast(old) if old.count() <= 1_000_000 else old, "msg_id", "left")
        target = F.when(F.col("problem").isNull() & F.col("_old").isNull(), F.col("rel_path"))
        written = write_files(marked.withColumn("_target", target), root, rel_path_col="_target")
        ok = F.col("problem").isNull() & (F.col("written") | F.col("_old").isNotNull())
        report = written.select(
            *kept,
            "rel_path",
            F.when(ok, F.lit(WRITTEN)).otherwise(F.lit(WRITE_ERROR)).alias("status"),
            F.when(ok, F.col("size")).alias("size"),
            F.when(ok, F.col("md5")).alias("md5"),
            F.when(~ok, F.coalesce(F.col("problem"), F.col("write_error"))).alias("problem"),
        ).checkpoint()
        if archived is not None:
            archived.merge(report.where(F.col("status") == WRITTEN).select("rel_path", *newest_by, "msg_id"))
    finally:
        remove_scratch_dir(spark, staging)
    return report


def write_error_letters(envelopes: DataFrame, report: DataFrame) -> DataFrame:
    """A dead letter, with the message unchanged, for every envelope that was not archived."""
    failed = report.where(F.col("status") == WRITE_ERROR).select("msg_id", F.col("problem").alias("reason")).dropDuplicates(["msg_id"])
    return envelopes.join(failed, "msg_id").select("msg_id", "value", F.lit(STAGE_WRITE).alias("stage"), "reason")


def decode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published envelope: whether its Base64 content decodes, and the size and MD5 of the bytes."""
    decoded = decode_envelopes(published_envelopes(spark, tables_dir).select("msg_id", "value"))
    c = F.col("content")
    return decoded.select(
        "msg_id",
        F.col("ok"),
        F.when(F.col("ok"), size_bytes(c)).alias("size"),
        F.when(F.col("ok"), md5_hex(c)).alias("md5"),
    )


def duplicate_publications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope texts the output topic holds more than once, by MD5 of the text.

    Grouping on (MD5, length) computed in the scan keeps multi-megabyte
    messages out of the shuffle.
    """
    values = published_envelopes(spark, tables_dir).where(F.col("value").isNotNull())
    keyed = values.select(F.md5(F.col("value")).alias("value_md5"), F.octet_length("value").alias("n"))
    return (
        keyed.groupBy("value_md5", "n")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
        .select("value_md5", "copies")
    )


def validate_envelopes(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Per envelope: whether it can become an archive file, and why not.

    The invalid records are also written unchanged, as Parquet, to
    `quarantine_dir` (default: a new folder under the checkpoint directory).
    """
    quarantine_dir = quarantine_dir or new_scratch_dir(spark, "quarantine")
    envelopes = published_envelopes(spark, tables_dir)
    checked = checked_envelopes(envelopes, run_date_column(run_date))
    invalid = checked.where(F.col("problem").isNotNull()).select(*envelopes.columns)
    invalid.write.mode("overwrite").parquet(quarantine_dir)
    return checked.select("msg_id", F.col("problem").isNull().alias("valid"), "problem")


def archive_envelopes(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    run_date: str | None = None,
    write_errors_dir: str | None = None,
) -> DataFrame:
    """Re-archive every published envelope; report written or write_error per record.

    Files go under `root` (default: a new folder under the checkpoint
    directory). The failing envelopes are also written unchanged, as write-error
    dead letters, to `write_errors_dir` (default: a new folder likewise).
    """
    root = root or new_scratch_dir(spark, "archive")
    write_errors_dir = write_errors_dir or new_scratch_dir(spark, "write-errors")
    envelopes = published_envelopes(spark, tables_dir).select("msg_id", "arrival_ts", "msg_offset", "value")
    report = archive_envelope_rows(envelopes, root, run_date_column(run_date), newest_by=["arrival_ts", "msg_offset"])
    write_error_letters(envelopes, report).write.mode("overwrite").parquet(write_errors_dir)
    return report.select("msg_id", "rel_path", "status", "size", "md5")


def merge_published_documents(table: KeyedTable, envelopes: DataFrame, quarantine: str) -> int:
    """Merge envelope messages into a table of documents by locator; return how many of its buckets changed.

    The table keeps each document's newest envelope whole: the request fields, the
    bytes, and when it was published. Messages without a readable request, locator
    or content are added unchanged to the folder `quarantine`.
    """
    decoded = decode_envelopes(envelopes)
    usable = F.coalesce(F.col("ok") & F.col("bean_ok") & F.col("ws_c_nr").isNotNull(), F.lit(False))
    decoded.where(~usable).select(*envelopes.columns).write.mode("append").parquet(quarantine)
    return table.merge(decoded.where(usable).select(*REQUEST_FIELDS, F.col("arrival_ts").alias("published_ts"), "msg_id", "content"))


def upsert_published_documents(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None, buckets: int = 64
) -> DataFrame:
    """Load the published envelopes into a stored table of each document's latest metadata and bytes.

    The table is kept at `table_dir` and the unusable messages at `quarantine_dir`
    (default: new folders under the checkpoint directory). Run again on the same
    folders, it takes up what is new. Returns the table with the size and MD5 of
    the bytes in their place.
    """
    table = KeyedTable(spark, table_dir or new_scratch_dir(spark, "documents"), "ws_c_nr", ["published_ts", "msg_id"], buckets)
    merge_published_documents(table, published_envelopes(spark, tables_dir), quarantine_dir or new_scratch_dir(spark, "quarantine"))
    columns = ["ws_c_nr", *[n for n in REQUEST_FIELDS if n != "ws_c_nr"], "published_ts"]
    rows = table.read()
    if rows is None:
        kinds = ", ".join(f"`{c}` {'timestamp_ntz' if c == 'published_ts' else 'string'}" for c in columns)
        return spark.createDataFrame([], f"{kinds}, size bigint, md5 string")
    return rows.select(*columns, size_bytes(F.col("content")).alias("size"), md5_hex(F.col("content")).alias("md5"))


def archive_reconcile(spark: SparkSession, tables_dir: str, root: str = ARCHIVE_LISTING_ROOT) -> DataFrame:
    """Per published document: archived (an identical file exists), differs, or missing.

    Documents are matched on their path without the date directory; bytes
    are compared by (MD5, size), so both sides are reduced to digests before
    the joins and no content is shuffled.
    """
    decoded = decode_envelopes(published_envelopes(spark, tables_dir).select("msg_id", "value"))
    c = F.col("content")
    published = decoded.where(F.col("ok") & F.col("ws_c_nr").isNotNull()).select(
        undated_path().alias("doc_path"), md5_hex(c).alias("md5"), size_bytes(c).alias("size")
    )
    files = archive_files(spark, tables_dir)
    archived = files.select(
        undated(relative_path(F.col("path"), root)).alias("doc_path"),
        md5_hex(F.col("content")).alias("md5"),
        size_bytes(F.col("content")).alias("size"),
    )
    archived_versions = archived.distinct().withColumn("_same", F.lit(True))
    present = archived.select("doc_path").distinct().withColumn("_present", F.lit(True))
    per_doc = (
        published.distinct()
        .join(archived_versions, ["doc_path", "md5", "size"], "left")
        .groupBy("doc_path")
        .agg(F.max(F.coalesce(F.col("_same"), F.lit(False))).alias("_same"))
    )
    status = (
        F.when(F.col("_same"), F.lit("archived")).when(F.col("_present"), F.lit("differs")).otherwise(F.lit("missing"))
    )
    return per_doc.join(present, "doc_path", "left").select("doc_path", status.alias("status"))


def archive_orphans(spark: SparkSession, tables_dir: str, root: str = ARCHIVE_LISTING_ROOT) -> DataFrame:
    """Archived files whose document no valid request and no published envelope names.

    Documents are matched on their path without the date directory. Such files
    are left over from renamed or withdrawn documents and are candidates for
    clean-up. Only the request fields of envelopes are read; their content is
    not decoded.
    """
    requested = (
        parse_requests(request_messages(spark, tables_dir).select("value"))
        .where(F.col("valid") & F.col("ws_c_nr").isNotNull())
        .select(undated_path().alias("doc_path"))
    )
    beans = with_envelope_parts(published_envelopes(spark, tables_dir).select("value"), "value")
    beans = beans.where(F.col("is_object") & F.col("bean_keys").isNotNull()).select(
        *[bean_field(n).alias(n) for n in REQUEST_FIELDS]
    )
    published = beans.where(F.col("ws_c_nr").isNotNull()).select(undated_path().alias("doc_path"))
    named = requested.unionByName(published).distinct()
    files = archive_files(spark, tables_dir).select(relative_path(F.col("path"), root).alias("rel_path"), "length")
    return (
        files.withColumn("doc_path", undated(F.col("rel_path")))
        .join(named, "doc_path", "left_anti")
        .select("rel_path", "doc_path", F.col("length").alias("size"))
    )
