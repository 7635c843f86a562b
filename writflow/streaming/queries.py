"""Streaming jobs over the request and output topics.

Stateful ones (running counts, hourly totals, de-duplication) keep their
state in the query's checkpoint, so a restart continues the same totals.
Jobs that write files or outputs use `foreachBatch` with outputs keyed by
batch id, so a replayed batch replaces its own earlier attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from writflow.operators.archive import run_date_column, with_archive_paths
from writflow.operators.fetch import attach_digests
from writflow.operators.gate import gate_by_hour
from writflow.operators.parse import parse_requests
from writflow.plans.envelopes import archive_envelope_rows, write_error_letters
from writflow.schema import DEFAULT_GATE_HOURS, MESSAGE_TYPE
from writflow.session import new_scratch_dir
from writflow.sources.keyed import KeyedTable
from writflow.sources.tables import PUBLISHED_ENVELOPES, REQUEST_MESSAGES, document_digests, spread, stream_table
from writflow.sources.topics import Destination
from writflow.streaming.clock import ArrivalClock, WallClock, is_open, next_opening

ENVELOPE_TYPE = "msg_id bigint, msg_partition int, msg_offset bigint, arrival_ts timestamp_ntz, value string"


def _run(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def routed_stream(messages: DataFrame, digests: DataFrame, date: Column) -> DataFrame:
    """Each streamed record's destinations in the ingestion, one row per (record, destination).

    The store is joined as a static table (a stream-static join), by digest,
    so the stream never carries document bytes. A published record whose
    file cannot be written also goes to write_errors.
    """
    parsed = parse_requests(messages)
    rows = with_archive_paths(attach_digests(parsed, digests), date)
    primary = (
        F.when(~F.col("valid"), F.lit("parse_errors"))
        .when(~F.col("fetched"), F.lit("fetch_errors"))
        .otherwise(F.lit("output"))
    )
    fails_write = F.col("valid") & F.col("fetched") & F.col("path_problem").isNotNull()
    destinations = F.when(fails_write, F.array(F.lit("output"), F.lit("write_errors"))).otherwise(F.array(primary))
    return rows.select("msg_id", F.explode(destinations).alias("destination"))


def stream_dead_letter_counts(
    spark: SparkSession,
    tables_dir: str,
    run_date: str | None = None,
    folder: str | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """Running record counts per ingestion destination, kept in the checkpoint.

    The aggregation state is one row per destination; the complete counts are
    rewritten after every batch. `messages` replaces the request table as the
    stream; running again on the same `folder` continues the same counts.
    """
    folder = folder or new_scratch_dir(spark, "routing-counts")
    msgs = messages if messages is not None else stream_table(spark, tables_dir, REQUEST_MESSAGES, MESSAGE_TYPE)
    routed = routed_stream(msgs, document_digests(spark, tables_dir), run_date_column(run_date))
    counts = routed.groupBy("destination").agg(F.count("*").alias("records"))
    snapshot = os.path.join(folder, "counts")

    def save(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot)

    _run(
        counts.writeStream.outputMode("complete")
        .foreachBatch(save)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    names = spark.createDataFrame([(n,) for n in ("output", "parse_errors", "fetch_errors", "write_errors")], "destination string")
    return names.join(spark.read.parquet(snapshot), "destination", "left").select(
        "destination", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    )


def stream_hourly_published(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Published documents and bytes per arrival hour, late records counted in their own hour.

    No watermark is set, since a record may arrive arbitrarily late; the
    state is one row per hour window of the topic's time span.
    """
    folder = folder or new_scratch_dir(spark, "hourly-published")
    msgs = stream_table(spark, tables_dir, REQUEST_MESSAGES, MESSAGE_TYPE)
    parsed = parse_requests(msgs).where(F.col("valid"))
    fetched = attach_digests(parsed, document_digests(spark, tables_dir)).where(F.col("fetched"))
    hourly = fetched.groupBy(F.window("arrival_ts", "1 hour").alias("w")).agg(
        F.count("*").alias("published"), F.sum("size").cast("bigint").alias("bytes")
    )
    snapshot = os.path.join(folder, "hourly")

    def save(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(snapshot)

    _run(
        hourly.writeStream.outputMode("complete")
        .foreachBatch(save)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(snapshot).select(F.col("w.start").alias("window_start"), "published", "bytes")


def stream_dedupe_requests(
    spark: SparkSession, tables_dir: str, folder: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Records with each msg_id kept once; the set of seen ids lives in the checkpoint.

    Copies of a record are identical, including arrival time, and a replay
    may come arbitrarily late, so the de-duplication state is not expired by
    a watermark: every id stays known across restarts (run again on the same
    `folder`). `messages` replaces the request table as the stream.
    """
    folder = folder or new_scratch_dir(spark, "dedupe")
    msgs = messages if messages is not None else stream_table(spark, tables_dir, REQUEST_MESSAGES, MESSAGE_TYPE)
    unique = msgs.dropDuplicates(["msg_id"]).select("msg_id", "arrival_ts", "value")
    _run(
        unique.writeStream.format("parquet")
        .option("path", os.path.join(folder, "rows"))
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(os.path.join(folder, "rows"))


def stream_archive_envelopes(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    run_date: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Archive envelopes as they are published; failures go to the write-error output.

    Each batch writes its files and its per-row report (keyed by batch id),
    then its write errors; a replayed batch replaces both and rewrites the
    same files, so each file exists once. A path holds its newest envelope,
    whatever the order in which they arrive.
    """
    folder = folder or new_scratch_dir(spark, "envelope-archiver")
    root = root or os.path.join(folder, "archive")
    reports = Destination(os.path.join(folder, "reports"))
    write_errors = Destination(os.path.join(folder, "write-errors"))
    envelopes = stream_table(spark, tables_dir, PUBLISHED_ENVELOPES, ENVELOPE_TYPE)
    stamped = envelopes.withColumn("_stamp", F.current_timestamp())
    date = F.to_date(F.lit(run_date)) if run_date else F.to_date("_stamp")

    age = ["arrival_ts", "msg_offset"]
    archived = KeyedTable(spark, os.path.join(folder, "archived"), "rel_path", [*age, "msg_id"], buckets=64)

    def archive(batch: DataFrame, batch_id: int) -> None:
        envelopes = spread(batch.select("msg_id", *age, "value", "_stamp"))
        report = archive_envelope_rows(envelopes, root, date, age, archived)
        reports.write(report.select("msg_id", "rel_path", "status", "size", "md5"), "report", batch_id)
        write_errors.write(write_error_letters(envelopes, report), "write_errors", batch_id)

    _run(
        stamped.writeStream.foreachBatch(archive)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return reports.read(spark, "report").select("msg_id", "rel_path", "status", "size", "md5")


def stream_gate_release(
    spark: SparkSession,
    tables_dir: str,
    hours: tuple[int, int] = DEFAULT_GATE_HOURS,
    clock: WallClock | ArrivalClock | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Hold the request stream outside working hours and release it at the next opening.

    A batch that arrives while the gate is closed waits (on `clock`, by
    default one that follows arrival times) until the opening and only then
    is delivered and committed; nothing is dropped. Each delivered row records
    `delivered_at`, never before its `release_ts`.
    """
    folder = folder or new_scratch_dir(spark, "gate")
    clock = clock or ArrivalClock()
    out = Destination(os.path.join(folder, "released"))
    msgs = stream_table(spark, tables_dir, REQUEST_MESSAGES, MESSAGE_TYPE)
    gated = gate_by_hour(msgs.select("msg_id", "arrival_ts"), "arrival_ts", hours)

    def release(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max("arrival_ts")).first()[0]
        clock.observe(latest)
        now = clock.now()
        if not is_open(now, hours):
            clock.sleep_until(next_opening(now, hours))
        delivered = F.lit(clock.now()).cast("timestamp_ntz")
        out.write(batch.withColumn("delivered_at", delivered), "released", batch_id)

    _run(
        gated.writeStream.foreachBatch(release)
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return out.read(spark, "released").select("msg_id", "arrival_ts", "admitted", "release_ts")
