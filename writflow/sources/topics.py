"""Reading request messages and writing messages: Kafka topics or folders.

A folder destination is keyed by output name and micro-batch id
(`<folder>/output=<name>/batch=<id>/`), so a replayed batch overwrites exactly
its own earlier attempt and two outputs can share one folder. Kafka
destinations publish keyless messages with the producer limits of
`writflow.schema.PRODUCER_OPTIONS`; Spark's Kafka sink is at-least-once.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.schema import MESSAGE_TYPE, PRODUCER_OPTIONS

MESSAGE_COLUMNS = ("msg_id", "arrival_ts", "value")
FILES_PER_TASK = 4


def read_requests(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    stream: bool = True,
    max_records: int | None = None,
) -> DataFrame:
    """Request messages as `(msg_id, msg_partition, msg_offset, arrival_ts, value)`.

    `fmt` is `parquet` or `json` (a folder of message rows; `source` may also
    be a glob), `text` (a folder with one message per file; its path gives the
    id and its modification time the arrival) or `kafka` (`source` is the
    topic). A stream starts from its
    checkpoint, or else from the earliest record (see `kafka_starting_offsets`
    and `from_offsets` for other places). Every record is kept, and a null value
    stays null.

    `max_records` limits each micro-batch of a stream; the records beyond it
    follow in the next ones. A folder can only be limited by file: then every
    micro-batch reads one file, and `write_requests` keeps files that small.
    """
    options = dict(options or {})
    if max_records is not None and stream:
        options = {"maxOffsetsPerTrigger": str(max_records)} | options if fmt == "kafka" else {"maxFilesPerTrigger": "1"} | options
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        # A topic has few partitions; minPartitions splits each micro-batch's
        # offset ranges so every core of the cluster takes a share.
        opts = {
            "subscribe": source,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **options,
        }
        raw = reader.format("kafka").options(**opts).load()
        return raw.select(
            kafka_record_id(F.col("partition"), F.col("offset")).alias("msg_id"),
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    if fmt == "text":
        raw = reader.options(**{"wholetext": "true", **options}).text(source)
        return raw.select(
            F.xxhash64("_metadata.file_path").alias("msg_id"),
            F.lit(None).cast("int").alias("msg_partition"),
            F.lit(None).cast("bigint").alias("msg_offset"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrival_ts"),
            F.col("value"),
        )
    if fmt not in ("parquet", "json"):
        raise ValueError(f"unsupported request source format: {fmt}")
    df = reader.schema(MESSAGE_TYPE).options(**options).format(fmt).load(source)
    return df.select("msg_id", "msg_partition", "msg_offset", "arrival_ts", "value")


def write_requests(messages: DataFrame, folder: str, max_records: int) -> None:
    """Add messages to a folder that `read_requests` streams from, at most `max_records` in a file.

    Each file becomes a micro-batch, so every task writes several full files
    and only its last one may hold less.
    """
    files = -(-messages.count() // max_records)
    tasks = min(messages.sparkSession.sparkContext.defaultParallelism, max(files // FILES_PER_TASK, 1))
    messages.coalesce(tasks).write.mode("append").option("maxRecordsPerFile", max_records).parquet(folder)


def kafka_starting_offsets(topic: str, committed: dict[int, int], partitions: int) -> str:
    """The `startingOffsets` option that takes over from a consumer group.

    `committed` holds the group's offset of each partition that has one; the
    others of the topic's `partitions` start at their earliest record. Spark
    uses it only for the first start on a checkpoint.
    """
    earliest = -2
    return json.dumps({topic: {str(p): committed.get(p, earliest) for p in range(partitions)}})


def from_offsets(messages: DataFrame, committed: dict[int, int]) -> DataFrame:
    """The messages from each partition's committed offset on; all of a partition that has none."""
    behind = [(F.col("msg_partition") == p) & (F.col("msg_offset") < offset) for p, offset in committed.items()]
    skipped = F.lit(False)
    for condition in behind:
        skipped = skipped | condition
    return messages.where(~F.coalesce(skipped, F.lit(False)))


def kafka_record_id(partition: Column, offset: Column) -> Column:
    """A record's ingest id from its position: partition * 2^40 + offset.

    A topic record is identified by (partition, offset), so a record delivered
    again gets the same id. Offsets below 2^40 (about 10^12 per partition) and
    partitions below 2^23 keep ids distinct.
    """
    return (partition.cast("bigint") * F.lit(1 << 40) + offset).cast("bigint")


def kafka_producer_options(brokers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for publishing to `topic`: brokers, producer limits, gzip."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic, **PRODUCER_OPTIONS, **(extra or {})}


@dataclass(frozen=True)
class Destination:
    """Where one output goes: a folder (`parquet`) or a Kafka topic (`kafka`)."""

    target: str
    kind: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    # Folder outputs are compressed like the topics they stand in for.
    compression: str = "gzip"

    def write(self, df: DataFrame, output: str, batch_id: int) -> None:
        """Write one micro-batch of `output`; fails the batch when the write fails."""
        if self.kind == "kafka":
            opts = dict(self.options)
            brokers = opts.pop("kafka.bootstrap.servers")
            df.select("value").write.format("kafka").options(
                **kafka_producer_options(brokers, self.target, opts)
            ).save()
            return
        if self.kind != "parquet":
            raise ValueError(f"unsupported destination kind: {self.kind}")
        path = f"{self.target.rstrip('/')}/output={output}/batch={batch_id}"
        df.write.mode("overwrite").option("compression", self.compression).parquet(path)

    def read(self, spark: SparkSession, output: str | None = None) -> DataFrame:
        """Rows written to a folder destination (all outputs, or one)."""
        if self.kind != "parquet":
            raise ValueError("only folder destinations can be read back here")
        df = spark.read.option("basePath", self.target).parquet(self.target)
        return df if output is None else df.where(F.col("output") == output)


def publish(df: DataFrame, destination: Destination, output: str = "output", batch_id: int = 0) -> None:
    """Publish a DataFrame of `value` messages, keyless."""
    destination.write(df.select("value"), output, batch_id)
