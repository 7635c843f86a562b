"""Backing up the archive's many small files in few large ones.

A backup has two tables: the contents, each stored once under its SHA-256, with the
first day that has it; and a list of the files of every day, which names their
contents. Both only grow. A run that fails between the two leaves contents without
files, which the next run finds and uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.session import checkpoint_root, new_scratch_dir, path_exists
from writflow.sources.tables import archive_files

CONTENTS = "sha256 string, day date, size bigint, content binary"
FILES = "path string, modificationTime timestamp_ntz, day date, size bigint, sha256 string"


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of a backup, empty before the first run."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else spark.createDataFrame([], schema)


def back_up(listing: DataFrame, backup_dir: str) -> None:
    """Add the files of an archive listing that the backup lacks; listings must come in the order of their days.

    `listing` has `path`, `modificationTime` and `content`; a file belongs to the day of its time.
    """
    spark = listing.sparkSession
    checkpoint_root(spark)
    contents, files = f"{backup_dir}/contents", f"{backup_dir}/files"
    found = listing.select(
        "path", "modificationTime", F.to_date("modificationTime").alias("day"),
        F.octet_length("content").cast("bigint").alias("size"), F.sha2("content", 256).alias("sha256"))
    new = found.join(_table(spark, files, FILES).select("path", "modificationTime"), ["path", "modificationTime"], "left_anti").checkpoint()
    # One file gives its bytes for all that are equal to it.
    givers = new.groupBy("sha256").agg(F.min(F.struct("day", "path", "modificationTime", "size")).alias("f"))
    givers = givers.join(_table(spark, contents, CONTENTS).select("sha256"), "sha256", "left_anti").select("sha256", "f.*")
    bytes_of = listing.select("path", "modificationTime", "content")
    stored = givers.join(bytes_of, ["path", "modificationTime"]).dropDuplicates(["sha256"]).select("sha256", "day", "size", "content")
    stored.hint("rebalance").write.mode("append").parquet(contents)
    new.hint("rebalance").write.mode("append").parquet(files)


def restore(spark: SparkSession, backup_dir: str, day: str) -> DataFrame:
    """The archive as it was at the end of `day` (yyyy-MM-dd): `path`, `modificationTime` and `content` of every file."""
    files = _table(spark, f"{backup_dir}/files", FILES).where(F.col("day") <= F.lit(day).cast("date"))
    newest = files.groupBy("path").agg(F.max(F.struct("modificationTime", "sha256")).alias("f")).select("path", "f.*")
    return newest.join(_table(spark, f"{backup_dir}/contents", CONTENTS).select("sha256", "content"), "sha256").select(
        "path", "modificationTime", "content")


def damaged_files(listing: DataFrame, backup_dir: str, day: str) -> DataFrame:
    """`path` of files up to `day` that a restored archive lacks or holds with other bytes; empty for a sound backup."""
    digest = F.sha2("content", 256).alias("sha256")
    wanted = listing.where(F.to_date("modificationTime") <= F.lit(day).cast("date")).select("path", digest)
    return wanted.join(restore(listing.sparkSession, backup_dir, day).select("path", digest), ["path", "sha256"], "left_anti").select("path")


def backup_archive(spark: SparkSession, tables_dir: str, backup_dir: str | None = None) -> DataFrame:
    """Back up the archive; per day: its files and bytes, and the contents that no earlier day had.

    The backup is kept at `backup_dir` (default: a new folder under the checkpoint
    directory). Run again on the same folder, it adds what is new and nothing else.
    """
    backup_dir = backup_dir or new_scratch_dir(spark, "backup")
    back_up(archive_files(spark, tables_dir), backup_dir)
    files = _table(spark, f"{backup_dir}/files", FILES).groupBy("day").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
    new = _table(spark, f"{backup_dir}/contents", CONTENTS).groupBy("day").agg(F.count("*").alias("new_contents"), F.sum("size").alias("new_bytes"))
    return files.join(new, "day", "left").na.fill(0).select("day", "files", "bytes", "new_contents", "new_bytes")
