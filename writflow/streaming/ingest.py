"""The ingestion as one Structured Streaming query.

Each micro-batch is parsed, fetched once, encoded, archived and routed:

    messages ─► [hour gate] ─► parse ─► fetch ─► envelope ─┬─► output
                                 │        │                 └─► archive file ─► write errors
                                 ▼        ▼
                          parse errors  fetch errors

The fetched rows pass through the file writer, whose per-row report is
stored in a scratch folder until the batch ends; every output reads its columns
from there, so a document is fetched once and written once per batch however
many outputs use it, even if an executor is lost. Folder outputs are keyed by output name and batch id and overwritten on
replay, and archive files are replaced atomically, so a batch that fails
between two outputs and runs again leaves each row and file once. The
archive date is stamped on the stream before `foreachBatch` (or taken from
the release time when the gate is on), so a replayed batch uses the same date.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from writflow.functions.binary import base64_single_line
from writflow.functions.json import envelope_json, request_json
from writflow.operators.archive import with_archive_paths, write_files
from writflow.operators.fetch import DocumentClient, asked_documents, attach_content, fetch_from_service
from writflow.operators.gate import gate_by_hour
from writflow.operators.parse import parse_requests
from writflow.plans.flow import FETCH_ERROR, OUTPUT, PARSE_ERROR, fetch_failure_reason, parse_failure_reason
from writflow.schema import REQUEST_FIELDS, STAGE_FETCH, STAGE_PARSE, STAGE_WRITE
from writflow.session import new_scratch_dir, path_exists, remove_scratch_dir
from writflow.sources.tables import BucketedStore, spread
from writflow.sources.topics import Destination, from_offsets
from writflow.streaming.clock import ArrivalClock, WallClock, is_open, next_opening

OUTPUTS = ("output", "parse_errors", "fetch_errors", "write_errors")


@dataclass(frozen=True)
class IngestDestinations:
    """The four outputs; parse and write errors may share one destination."""

    output: Destination
    parse_errors: Destination
    fetch_errors: Destination
    write_errors: Destination

    @classmethod
    def under(cls, folder: str, shared_bad_input: bool = True) -> IngestDestinations:
        """Folder destinations below `folder`; by default parse and write errors share one."""
        bad = Destination(os.path.join(folder, "bad-input"))
        return cls(
            output=Destination(os.path.join(folder, "output")),
            parse_errors=bad if shared_bad_input else Destination(os.path.join(folder, "parse-errors")),
            fetch_errors=Destination(os.path.join(folder, "fetch-failed")),
            write_errors=bad if shared_bad_input else Destination(os.path.join(folder, "write-errors")),
        )

    def get(self, output: str) -> Destination:
        return getattr(self, output)


class IngestBatch:
    """The `foreachBatch` function of the ingestion.

    `store` is a `(locator, content)` table, or a `BucketedStore` so that each
    batch reads only the part of the store it needs; alternatively
    `client_factory` builds one service client per task. `reports` optionally
    receives a row per record: msg_id, outcome (parse_error, fetch_error or
    output), release_ts (when the gate is on) and the rel_path of its file.
    `listener(output, batch_id)` is called after each output of a batch is written.
    """

    def __init__(
        self,
        root: str,
        destinations: IngestDestinations,
        store: DataFrame | BucketedStore | None = None,
        client_factory: Callable[[], DocumentClient] | None = None,
        run_date: str | None = None,
        gate: tuple[int, int] | None = None,
        clock: WallClock | ArrivalClock | None = None,
        fetch_partitions: int | None = None,
        listener: Callable[[str, int], None] | None = None,
        reports: Destination | None = None,
    ) -> None:
        if (store is None) == (client_factory is None):
            raise ValueError("give either a store table or a service client factory")
        self.root = root
        self.destinations = destinations
        self.store = store
        self.client_factory = client_factory
        self.run_date = run_date
        self.gate = gate
        self.clock = clock or WallClock()
        self.fetch_partitions = fetch_partitions
        self.listener = listener
        self.reports = reports

    def wait_for_opening(self, batch: DataFrame) -> None:
        """Block until the gate is open; the batch is neither dropped nor committed early."""
        latest = batch.agg(F.max("arrival_ts")).first()[0]
        self.clock.observe(latest)
        now = self.clock.now()
        if not is_open(now, self.gate):
            self.clock.sleep_until(next_opening(now, self.gate))

    def archive_date(self) -> Column:
        if self.gate is not None:
            return F.to_date("release_ts")
        if self.run_date:
            return F.to_date(F.lit(self.run_date))
        return F.to_date("_stamp")

    def _emit(self, output: str, df: DataFrame, batch_id: int) -> None:
        self.destinations.get(output).write(df, output, batch_id)
        if self.listener is not None:
            self.listener(output, batch_id)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch has as many partitions as the source gives it (a few
        # topic partitions, or one small file); parsing, fetching and writing
        # cost far more than moving request rows, so it is spread over the
        # cores. The parsed requests are kept for a store, which is first asked
        # for the documents they need. Only texts that do not parse are needed further on.
        if self.gate is not None:
            self.wait_for_opening(batch_df)
        parsed = parse_requests(spread(batch_df)).withColumn("value", F.when(~F.col("valid"), F.col("value")))
        if self.store is not None:
            parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        scratch = new_scratch_dir(batch_df.sparkSession, "report")
        try:
            if isinstance(self.store, BucketedStore):
                fetched = attach_content(parsed, self.store.for_locators(parsed, "ws_c_nr"))
            elif self.store is not None:
                fetched = attach_content(parsed, asked_documents(parsed, self.store))
            else:
                fetched = fetch_from_service(parsed, self.client_factory, partitions=self.fetch_partitions)
            rows = with_archive_paths(fetched, self.archive_date())
            target = F.when(F.col("fetched") & F.col("path_problem").isNull(), F.col("rel_path"))
            rows = rows.withColumn("_target", target).select(
                "msg_id", "valid", "value", *REQUEST_FIELDS, "fetched", "path_problem", "_target", "content",
                (F.col("release_ts") if self.gate is not None else F.lit(None).cast("timestamp_ntz")).alias("release_ts"),
            )
            # The documents are stored as they are; the outputs that need envelopes build them from there.
            written = write_files(rows, self.root, rel_path_col="_target", keep_content=True)
            written.write.parquet(f"{scratch}/rows")
            report = batch_df.sparkSession.read.schema(written.schema).parquet(f"{scratch}/rows")

            envelope = envelope_json(base64_single_line(F.col("content")))

            self._emit("output", report.where(F.col("fetched")).select("msg_id", envelope.alias("value")), batch_id)
            self._emit(
                "parse_errors",
                report.where(~F.col("valid")).select(
                    "msg_id", "value", F.lit(STAGE_PARSE).alias("stage"), parse_failure_reason(F.col("value")).alias("reason")
                ),
                batch_id,
            )
            failed = report.where(F.col("valid") & ~F.col("fetched")).withColumns(
                {"size": F.lit(None).cast("bigint"), "md5": F.lit(None).cast("string")}
            )
            self._emit(
                "fetch_errors",
                failed.select(
                    "msg_id", request_json().alias("value"), F.lit(STAGE_FETCH).alias("stage"), fetch_failure_reason().alias("reason")
                ),
                batch_id,
            )
            self._emit(
                "write_errors",
                report.where(F.col("fetched") & ~F.col("written")).select(
                    "msg_id",
                    envelope.alias("value"),
                    F.lit(STAGE_WRITE).alias("stage"),
                    F.coalesce(F.col("path_problem"), F.col("write_error")).alias("reason"),
                ),
                batch_id,
            )
            if self.reports is not None:
                outcome = F.when(~F.col("valid"), PARSE_ERROR).when(~F.col("fetched"), FETCH_ERROR).otherwise(OUTPUT)
                path = F.when(F.col("fetched") & F.col("written"), F.col("_target"))
                self.reports.write(report.select("msg_id", outcome.alias("outcome"), "release_ts", path.alias("rel_path")), "report", batch_id)
        finally:
            remove_scratch_dir(batch_df.sparkSession, scratch)
            if self.store is not None:
                parsed.unpersist()


def first_offsets(spark: SparkSession, checkpoint: str, committed: dict[int, int]) -> dict[int, int]:
    """The offsets with which the query of a checkpoint first started.

    They are saved next to the checkpoint's own files at the first start. Later
    starts go on from the checkpoint, so offsets given to them are ignored.
    """
    saved = f"{checkpoint.rstrip('/')}/first-offsets"
    if not path_exists(spark, saved):
        if not committed or path_exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
            return {}
        spark.createDataFrame(list(committed.items()), "msg_partition int, msg_offset bigint").coalesce(1).write.parquet(saved)
    return dict(spark.read.parquet(saved).collect())


def start_ingest(
    messages: DataFrame,
    root: str,
    destinations: IngestDestinations,
    checkpoint: str,
    store: DataFrame | BucketedStore | None = None,
    client_factory: Callable[[], DocumentClient] | None = None,
    run_date: str | None = None,
    gate: tuple[int, int] | None = None,
    clock: WallClock | ArrivalClock | None = None,
    trigger: str | None = None,
    listener: Callable[[str, int], None] | None = None,
    fetch_partitions: int | None = None,
    reports: Destination | None = None,
    committed_offsets: dict[int, int] | None = None,
) -> StreamingQuery:
    """Start the ingestion over a streaming DataFrame of request messages.

    `trigger` is a processing-time interval such as "1 minute"; None runs
    every available record once and stops (`availableNow`). The checkpoint
    holds the source offsets, so a restart resumes where the last committed
    batch ended. The gate and the archive dates follow the session's time
    zone (`spark.sql.session.timeZone`).

    `committed_offsets` (partition to offset) takes over from another consumer
    of a topic kept in a folder: the first start skips what lies before them. A
    Kafka source does this itself (see `kafka_starting_offsets`).
    """
    clock = clock or WallClock(messages.sparkSession)
    messages = from_offsets(messages, first_offsets(messages.sparkSession, checkpoint, committed_offsets or {}))
    stream = messages.withColumn("_stamp", F.current_timestamp())
    if gate is not None:
        stream = gate_by_hour(stream, "arrival_ts", gate)
    processor = IngestBatch(
        root, destinations, store, client_factory, run_date, gate, clock, fetch_partitions, listener, reports
    )
    writer = stream.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_outputs(spark: SparkSession, destinations: IngestDestinations) -> DataFrame:
    """`(destination, value)` for every row written to the four folder outputs."""
    parts = []
    for output in OUTPUTS:
        dest = destinations.get(output)
        if not path_exists(spark, f"{dest.target.rstrip('/')}/output={output}"):
            continue
        parts.append(dest.read(spark, output).select(F.lit(output).alias("destination"), "value"))
    if not parts:
        return spark.createDataFrame([], "destination string, value string")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
