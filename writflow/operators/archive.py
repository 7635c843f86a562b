"""The document archive: one file per document under root/host/database/schema/date/.

Paths are columns computed by Spark; the files are written and read by Python
on the executors, next to the data, with atomic replacement. Nothing is
collected to the driver.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import stat
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from writflow.schema import LOCATOR, MAX_NAME_BYTES
from writflow.session import ship_package

_TMP_PREFIX = ".writflow-"
_TMP_SUFFIX = ".part"
_COMPARED_BYTES = 1 << 20


def _text(name: str) -> Column:
    """A request field as path text: null becomes the word null."""
    return F.coalesce(F.col(name), F.lit("null"))


def archive_dir(date: Column) -> Column:
    """`host/database/schema/yyyy-MM-dd/`, relative to the archive root."""
    return F.concat(
        _text("host"), F.lit("/"), _text("database"), F.lit("/"), _text("schema"), F.lit("/"),
        F.date_format(date, "yyyy-MM-dd"), F.lit("/"),
    )


def archive_name() -> Column:
    """`fbId&schema&t_c_stm&t_c_baah&locator`, each `/` of the locator as `#`.

    Null when the locator is null, which makes the row a write error.
    """
    return F.when(
        F.col(LOCATOR).isNotNull(),
        F.concat_ws(
            "&", _text("fbId"), _text("schema"), _text("t_c_stm"), _text("t_c_baah"),
            F.translate(F.col(LOCATOR), "/", "#"),
        ),
    )


def undated_path() -> Column:
    """`host/database/schema/file_name`: a document's path whatever the date directory."""
    return F.concat(
        _text("host"), F.lit("/"), _text("database"), F.lit("/"), _text("schema"), F.lit("/"), archive_name()
    )


def path_problem(rel_path: Column) -> Column:
    """Why a relative archive path cannot be written, or null when it can.

    A segment longer than the file-name limit in UTF-8 bytes fails, a NUL
    character does, and so does a path whose `..` segments climb above the root at any point.
    """
    segments = F.split(rel_path, "/")

    def step(s: Column) -> Column:
        return F.when(s == "..", -1).when((s == ".") | (s == ""), 0).otherwise(1)

    walk = F.aggregate(
        segments,
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("low")),
        lambda acc, s: F.struct(
            (acc["depth"] + step(s)).alias("depth"),
            F.least(acc["low"], acc["depth"] + step(s)).alias("low"),
        ),
    )
    return (
        F.when(rel_path.isNull(), F.lit("no file name: the locator is null"))
        .when(
            F.exists(segments, lambda s: F.octet_length(s) > MAX_NAME_BYTES),
            F.lit(f"a path segment is longer than {MAX_NAME_BYTES} bytes"),
        )
        .when(F.contains(rel_path, F.lit("\0")), F.lit("the path holds a NUL character"))
        .when(walk["low"] < 0, F.lit("the path leaves the archive root"))
    )


def with_archive_paths(df: DataFrame, date: Column) -> DataFrame:
    """Add `archive_dir`, `file_name`, `rel_path` and `path_problem`."""
    return (
        df.withColumns({"archive_dir": archive_dir(date), "file_name": archive_name()})
        .withColumn("rel_path", F.concat(F.col("archive_dir"), F.col("file_name")))
        .withColumn("path_problem", path_problem(F.col("rel_path")))
    )


def run_date_column(run_date: str | None) -> Column:
    """The processing date: the given `yyyy-MM-dd`, else today's date."""
    return F.to_date(F.lit(run_date)) if run_date else F.current_date()


def _holds(path: str, data: pa.Buffer | bytes) -> bool:
    """Whether `path` is a regular file with exactly these bytes."""
    try:
        found = os.lstat(path)
        if not stat.S_ISREG(found.st_mode) or found.st_size != len(data):
            return False
        view = memoryview(data).cast("B")
        with open(path, "rb", buffering=0) as fh:
            return all(fh.read(_COMPARED_BYTES) == view[i : i + _COMPARED_BYTES] for i in range(0, len(view), _COMPARED_BYTES))
    except (OSError, ValueError):
        return False


def _write_one(root: str, rel: str, data: pa.Buffer | bytes, made: set[str] | None = None) -> str | None:
    """Write one file atomically, unless it is already there; return None or the failure text.

    Replacing a file costs several times as much as reading it, so a batch
    that runs again leaves the files of its first attempt alone. `made`
    remembers folders this task has already created, so each one is created
    (or checked) once rather than once per file.
    """
    base = os.path.abspath(root)
    target = os.path.abspath(f"{base}/{rel}")
    if not target.startswith(os.path.join(base, "")) or target == base:
        return "the path leaves the archive root"
    if _holds(target, data):
        return None
    folder = os.path.dirname(target)
    tmp = os.path.join(folder, f"{_TMP_PREFIX}{uuid.uuid4().hex}{_TMP_SUFFIX}")
    made_tmp = False
    try:
        if made is None or folder not in made:
            os.makedirs(folder, exist_ok=True)
            if made is not None:
                made.add(folder)
        with open(tmp, "wb") as fh:
            made_tmp = True
            fh.write(data)
        os.replace(tmp, target)
        made_tmp = False
        return None
    except (OSError, ValueError) as exc:
        return f"{type(exc).__name__}: {getattr(exc, 'strerror', None) or exc}"
    finally:
        if made_tmp and os.path.exists(tmp):
            os.remove(tmp)


def remote_storage(root: str) -> tuple[pafs.FileSystem, str] | None:
    """`(filesystem, base path)` when `root` is a URI (s3://, gs://, hdfs://, file://...), else None.

    Plain paths are written with POSIX calls, which need a file system
    mounted on every executor; URIs go through Arrow's file systems instead.
    On object stores a move is a copy, so replacement there is not atomic.
    """
    if "://" not in root:
        return None
    fs, base = pafs.FileSystem.from_uri(root)
    return fs, base.rstrip("/")


def _write_remote(fs: pafs.FileSystem, base: str, rel: str, data, made: set[str]) -> str | None:
    """`_write_one` for a root reached through an Arrow file system."""
    target = posixpath.normpath(f"{base}/{rel}")
    if not target.startswith(base + "/"):
        return "the path leaves the archive root"
    folder = posixpath.dirname(target)
    tmp = f"{folder}/{_TMP_PREFIX}{uuid.uuid4().hex}{_TMP_SUFFIX}"
    made_tmp = False
    try:
        if folder not in made:
            fs.create_dir(folder, recursive=True)
            made.add(folder)
        with fs.open_output_stream(tmp) as out:
            made_tmp = True
            out.write(data)
        fs.move(tmp, target)
        made_tmp = False
        return None
    except (OSError, ValueError, pa.ArrowException) as exc:
        return f"{type(exc).__name__}: {exc}"
    finally:
        if made_tmp:
            try:
                fs.delete_file(tmp)
            except (OSError, pa.ArrowException):
                pass


def write_files(
    df: DataFrame, root: str, rel_path_col: str = "rel_path", content_col: str = "content", keep_content: bool = False
) -> DataFrame:
    """Write each row's content to root/rel_path; report `written` and `write_error` per row.

    Runs on the executors, next to the data, without a shuffle. Missing
    directories are created and an existing file is replaced atomically
    (temporary file, then rename), so readers never see a partial file and
    the last writer wins. On a mounted file system, a file that already holds
    the row's bytes is left as it is. A task writes each path once; later rows with the
    same path share that result. Rows whose path is null are not written.
    The content column is dropped from the output unless `keep_content` is set.
    """
    ship_package(df.sparkSession)
    keep = [f for f in df.schema.fields if keep_content or f.name != content_col]
    out_schema = T.StructType(
        keep
        + [
            T.StructField("written", T.BooleanType(), False),
            T.StructField("write_error", T.StringType(), True),
        ]
    )
    keep_names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: dict[str, str | None] = {}
        made: set[str] = set()
        remote = remote_storage(root)
        for batch in batches:
            rels = batch.column(rel_path_col).to_pylist()
            contents = batch.column(content_col)
            errors: list[str | None] = []
            for i, rel in enumerate(rels):
                if rel is None:
                    errors.append("no path")
                    continue
                if rel not in done:
                    cell = contents[i]
                    if not cell.is_valid:
                        done[rel] = "no content"
                    else:
                        data = cell.as_buffer() or b""
                        if remote is None:
                            done[rel] = _write_one(root, rel, data, made)
                        else:
                            done[rel] = _write_remote(remote[0], remote[1], rel, data, made)
                errors.append(done[rel])
            cols = [batch.column(n) for n in keep_names] + [
                pa.array([e is None for e in errors], pa.bool_()),
                pa.array(errors, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=keep_names + ["written", "write_error"])

    return df.mapInArrow(run, out_schema)


def _list_level(root: str):
    """List the files and sub-folders of the given folders."""

    def is_temporary(name: str) -> bool:
        return name.startswith(_TMP_PREFIX) and name.endswith(_TMP_SUFFIX)

    def remote_entries(fs: pafs.FileSystem, base: str, rel_dir: str):
        folder = f"{base}/{rel_dir}".rstrip("/")
        for info in fs.get_file_info(pafs.FileSelector(folder)):
            rel = info.path[len(base) + 1 :]
            if info.type == pafs.FileType.Directory:
                yield ("dir", rel + "/", 0)
            elif info.type == pafs.FileType.File and not is_temporary(posixpath.basename(rel)):
                yield ("file", rel, info.size)

    def entries(rel_dir: str):
        with os.scandir(os.path.join(root, rel_dir)) as it:
            for entry in it:
                rel = f"{rel_dir}{entry.name}"
                if entry.is_dir(follow_symlinks=False):
                    yield ("dir", rel + "/", 0)
                elif entry.is_file(follow_symlinks=False):
                    if is_temporary(entry.name):
                        continue
                    yield ("file", rel, entry.stat(follow_symlinks=False).st_size)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        remote = remote_storage(root)
        for pdf in frames:
            rows: list[tuple[str, str, int]] = []
            for rel_dir in pdf["dir"]:
                found = entries(rel_dir) if remote is None else remote_entries(remote[0], remote[1], rel_dir)
                for row in found:
                    rows.append(row)
                    if len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=["kind", "rel_path", "size"])
                        rows = []
            yield pd.DataFrame(rows, columns=["kind", "rel_path", "size"])

    return run


def _digest(root: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        remote = remote_storage(root)
        for pdf in frames:
            sizes, digests = [], []
            for rel in pdf["rel_path"]:
                h, n = hashlib.md5(), 0
                if remote is None:
                    fh = open(os.path.join(root, rel), "rb")
                else:
                    fh = remote[0].open_input_stream(f"{remote[1]}/{rel}")
                with fh:
                    for chunk in iter(lambda: fh.read(1 << 20), b""):
                        h.update(chunk)
                        n += len(chunk)
                sizes.append(n)
                digests.append(h.hexdigest())
            yield pd.DataFrame({"rel_path": pdf["rel_path"], "size": sizes, "md5": digests})

    return run


def digest_files(paths: DataFrame, root: str) -> DataFrame:
    """`rel_path`, `size` and `md5` of the files under `root` that the column `rel_path` names, read on the executors."""
    ship_package(paths.sparkSession)
    return paths.select("rel_path").mapInPandas(_digest(root), "rel_path string, size bigint, md5 string")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under `root`: `rel_path`, `size` and `md5`, read on the executors.

    The tree is listed one directory level per Spark job, every folder of a
    level in parallel, so a large subtree is shared by all tasks. Empty files and names with `:`, `&`, `#` or a leading `_`
    are all included. The listing is checkpointed (to the session's
    checkpoint directory) and the files are then hashed in parallel.
    """
    remote = remote_storage(root)
    if remote is None:
        exists = os.path.isdir(root)
    else:
        exists = remote[0].get_file_info(remote[1]).type == pafs.FileType.Directory
    if not exists:
        return spark.createDataFrame([], "rel_path string, size bigint, md5 string")
    ship_package(spark)
    cores = spark.sparkContext.defaultParallelism
    schema = "kind string, rel_path string, size bigint"
    frontier = spark.createDataFrame([("",)], "dir string")
    levels = []
    files = None
    while True:
        listed = frontier.repartition(cores).mapInPandas(_list_level(root), schema).persist()
        levels.append(listed)
        level_files = listed.where(F.col("kind") == "file").select("rel_path")
        files = level_files if files is None else files.unionByName(level_files)
        frontier = listed.where(F.col("kind") == "dir").select(F.col("rel_path").alias("dir"))
        if frontier.isEmpty():
            break
    stable = files.checkpoint(eager=True)
    for level in levels:
        level.unpersist()
    return stable.repartition(cores).mapInPandas(_digest(root), "rel_path string, size bigint, md5 string")
