"""Publishing what the output topic still lacks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.plans.flow import fetched_digests
from writflow.session import checkpoint_root, new_scratch_dir
from writflow.sources.tables import document_store, publications, store_writes
from writflow.streaming.ingest import IngestBatch, IngestDestinations

MISSING = "missing"
CORRECTED = "corrected"


def due_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`(msg_id, value, cause)` of requests whose document exists and should be published now.

    A request is `missing` when it was never answered, and `corrected` when its
    document was written again after its last answer and the bytes then differ
    from those of the answer, or cannot be told to be equal. Bytes changed and
    changed back need no new answer. Replays of a request count once.
    """
    requests = fetched_digests(spark, tables_dir).where("fetched").select("msg_id", "value", "ws_c_nr").dropDuplicates(["msg_id"])
    answers = publications(spark, tables_dir).where("request_msg_id IS NOT NULL").groupBy(F.col("request_msg_id").alias("msg_id")).agg(
        F.max("published_ts").alias("answered"))
    known = requests.join(answers, "msg_id", "left")
    writes = store_writes(spark, tables_dir).select(F.col("locator").alias("ws_c_nr"), F.struct("written_ts", "write_id", "sha256").alias("write"))
    last = writes.groupBy("ws_c_nr").agg(F.max("write").alias("last"))
    # Few documents are written after their last answer; only these need the older part of the log.
    rewritten = known.join(last, "ws_c_nr").where("last.written_ts > answered")
    then = rewritten.select("msg_id", "ws_c_nr", "answered").join(writes, "ws_c_nr").where("write.written_ts <= answered")
    compared = rewritten.join(then.groupBy("msg_id").agg(F.max("write").alias("then")), "msg_id", "left")
    same = F.coalesce(F.col("then.sha256") == F.col("last.sha256"), F.lit(False))
    return known.where("answered IS NULL").select("msg_id", "value", F.lit(MISSING).alias("cause")).unionByName(
        compared.where(~same).select("msg_id", "value", F.lit(CORRECTED).alias("cause")))


def catch_up_output(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    run_date: str | None = None,
    destinations: IngestDestinations | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Publish and archive every due request; return its `msg_id`, `cause` and envelope.

    Files go under `root`, and envelopes and write errors to `destinations`.
    `log_dir` gets a row for every publication, in the form of the table of
    publications; once these rows are added to it, another run finds nothing due.
    All three default to new folders under the checkpoint directory.
    """
    folder = new_scratch_dir(spark, "catch-up")
    checkpoint_root(spark)
    destinations = destinations or IngestDestinations.under(os.path.join(folder, "topics"))
    due = due_requests(spark, tables_dir).checkpoint()
    IngestBatch(root or os.path.join(folder, "archive"), destinations, store=document_store(spark, tables_dir), run_date=run_date or _today(spark))(
        due.select("msg_id", "value"), 0)
    sent = destinations.output.read(spark, "output").select("msg_id", "value")
    now = F.current_timestamp().cast("timestamp_ntz")
    sent.select(F.xxhash64("msg_id", now).alias("msg_id"), F.col("msg_id").alias("request_msg_id"), now.alias("published_ts")).write.mode("append").parquet(
        log_dir or os.path.join(folder, "publications"))
    return due.select("msg_id", "cause").join(sent, "msg_id")


def _today(spark: SparkSession) -> str:
    return str(spark.range(1).select(F.current_date()).first()[0])
