"""Running the ingestion: once over a table, continuously over a stream, or gated.

Outputs and archive files go under a folder given by the caller, or by
default a new folder under the session's checkpoint directory (which on a
cluster must be shared storage).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.operators.archive import list_files, run_date_column, with_archive_paths
from writflow.operators.archive import write_files as write_rows
from writflow.operators.fetch import asked_documents, attach_content
from writflow.operators.parse import parse_requests
from writflow.plans.flow import publish_fetchable_requests
from writflow.schema import DEFAULT_GATE_HOURS, MESSAGE_TYPE
from writflow.session import checkpoint_root, new_scratch_dir
from writflow.sources.tables import REQUEST_MESSAGES, document_store, request_messages, stream_path, stream_table
from writflow.sources.topics import Destination, publish
from writflow.sources.topics import read_requests as read_request_stream
from writflow.streaming.clock import ArrivalClock
from writflow.streaming.ingest import IngestDestinations, read_outputs, start_ingest


def request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request table of a tables folder, read as a file stream."""
    return stream_table(spark, tables_dir, REQUEST_MESSAGES, MESSAGE_TYPE)


def run_ingest(
    spark: SparkSession,
    tables_dir: str,
    folder: str | None = None,
    run_date: str | None = None,
    gate: tuple[int, int] | None = None,
    continuous: bool = False,
) -> tuple[str, IngestDestinations]:
    """Ingest every request message of the table; return the folder and its destinations.

    With `continuous`, the query runs on a processing-time trigger until all
    available input is processed and is then stopped; otherwise it is an
    `availableNow` run. The checkpoint lives in the folder, so running again
    on the same folder processes only records added since.
    """
    folder = folder or new_scratch_dir(spark, "ingest")
    destinations = IngestDestinations.under(os.path.join(folder, "topics"))
    clock = ArrivalClock() if gate is not None else None
    query = start_ingest(
        request_stream(spark, tables_dir),
        root=os.path.join(folder, "archive"),
        destinations=destinations,
        checkpoint=os.path.join(folder, "checkpoint"),
        store=document_store(spark, tables_dir),
        run_date=run_date,
        gate=gate,
        clock=clock,
        trigger="1 second" if continuous else None,
    )
    try:
        if continuous:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return folder, destinations


def ingest_stream(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Ingest the request stream; return `(destination, value)` for every row written."""
    _, destinations = run_ingest(spark, tables_dir, run_date=run_date, continuous=True)
    return read_outputs(spark, destinations)


def ingest_batch(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Ingest all current request messages once and stop; return the rows written."""
    _, destinations = run_ingest(spark, tables_dir, run_date=run_date)
    return read_outputs(spark, destinations)


def gated_ingest(
    spark: SparkSession, tables_dir: str, hours: tuple[int, int] = DEFAULT_GATE_HOURS
) -> DataFrame:
    """Ingest with the hour gate on, on a clock that follows arrival times.

    Each record is archived under the date it was released. Returns every
    file under the archive root afterwards: `rel_path`, `size`, `md5`.
    """
    folder, _ = run_ingest(spark, tables_dir, gate=hours)
    return list_files(spark, os.path.join(folder, "archive"))


def write_files(
    spark: SparkSession, tables_dir: str, root: str | None = None, run_date: str | None = None
) -> DataFrame:
    """Archive every fetched document once per path; return the files found under `root`.

    Paths are computed from the requests alone and collapsed to one row per
    document and path (combined map-side, so a hot document costs one row per
    task) before content is joined. The store's bytes are read once and each
    file's bytes cross the network once.
    """
    root = root or new_scratch_dir(spark, "archive")
    checkpoint_root(spark)
    msgs = request_messages(spark, tables_dir).select("msg_id", "value")
    valid = parse_requests(msgs).where(F.col("valid") & F.col("ws_c_nr").isNotNull())
    paths = with_archive_paths(valid, run_date_column(run_date)).where(F.col("path_problem").isNull())
    paths = paths.select("rel_path", "ws_c_nr").distinct().checkpoint()
    store = document_store(spark, tables_dir)
    # The count is the action that runs the writer; the files are the result.
    write_rows(attach_content(paths, store).where("fetched").select("rel_path", "content"), root).count()
    # File names do not tell `a/b` from `a#b`. Such paths are few; the greatest locator that has a document keeps the file.
    shared = paths.groupBy("rel_path").agg(F.collect_list("ws_c_nr").alias("all")).where("size(all) > 1")
    shared = shared.select("rel_path", F.explode("all").alias("ws_c_nr")).checkpoint()
    if not shared.isEmpty():
        rivals = attach_content(shared, asked_documents(shared, store)).where("fetched")
        write_rows(rivals.groupBy("rel_path").agg(F.max_by("content", "ws_c_nr").alias("content")), root).count()
    return list_files(spark, root)


def publish_documents(spark: SparkSession, tables_dir: str, destination: Destination | None = None) -> DataFrame:
    """Publish every fetchable request's envelope, keyless, and read the messages back."""
    destination = destination or Destination(new_scratch_dir(spark, "published"))
    publish(publish_fetchable_requests(spark, tables_dir), destination)
    return destination.read(spark, "output").select("value")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the request topic as a stream into a folder and return what was read."""
    folder = new_scratch_dir(spark, "requests")
    stream = read_request_stream(spark, stream_path(tables_dir, REQUEST_MESSAGES))
    query = (
        stream.select("msg_id", "arrival_ts", "value")
        .writeStream.format("parquet")
        .option("path", os.path.join(folder, "rows"))
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(folder, "rows"))

