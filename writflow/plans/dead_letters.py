"""Jobs over the dead-letter topics: routing, counts and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.functions.json import envelope_json, request_json, with_envelope_parts
from writflow.operators.archive import run_date_column, with_archive_paths, write_files
from writflow.operators.envelope import encode_documents
from writflow.operators.fetch import asked_documents, attach_content, attach_digests
from writflow.operators.parse import parse_requests
from writflow.plans.envelopes import archive_envelope_rows, write_error_letters
from writflow.schema import STAGE_FETCH, STAGE_PARSE, STAGE_WRITE
from writflow.session import new_scratch_dir
from writflow.sources.tables import BAD_INPUT_TOPIC, FETCH_FAILED_TOPIC, dead_letters, document_digests, document_store
from writflow.streaming.ingest import IngestDestinations


# Expected-result SQL (DuckDB): the stage of every dead letter, and the counts per topic, stage and day.
DEAD_LETTER_STAGES_SQL = """
SELECT msg_id, topic,
       CASE WHEN topic = 'doc-fetch-failed' THEN 'fetch'
            WHEN topic = 'doc-bad-input' AND coalesce(json_valid(value), false)
                 AND json_type(value) = 'OBJECT' AND json_type(value, '$.wsBean') = 'OBJECT' THEN 'write'
            WHEN topic = 'doc-bad-input' THEN 'parse' END AS stage
FROM dead_letters
"""

DEAD_LETTER_COUNTS_SQL = f"""
WITH s AS ({DEAD_LETTER_STAGES_SQL}), d AS (SELECT msg_id, CAST(arrival_ts AS DATE) AS day FROM dead_letters)
SELECT s.topic, s.stage, d.day, count(*) AS letters
FROM s JOIN d USING (msg_id)
GROUP BY ALL
"""


def with_stage(letters: DataFrame) -> DataFrame:
    """Add `stage`: fetch on the fetch-failed topic; on the shared bad-input topic,
    write for envelopes (a strict JSON object whose wsBean is an object), else parse."""
    parts = with_envelope_parts(letters, "value")
    is_envelope = F.coalesce(F.col("is_object") & F.col("bean_keys").isNotNull(), F.lit(False))
    topic = F.col("topic")
    stage = (
        F.when(topic == FETCH_FAILED_TOPIC, F.lit(STAGE_FETCH))
        .when((topic == BAD_INPUT_TOPIC) & is_envelope, F.lit(STAGE_WRITE))
        .when(topic == BAD_INPUT_TOPIC, F.lit(STAGE_PARSE))
    )
    return parts.withColumn("stage", stage).drop("is_object", "base64File_text", "bean_keys", "bean_values")


def route_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dead letter: the stage that produced it."""
    return with_stage(dead_letters(spark, tables_dir)).select("msg_id", "topic", "stage")


def dead_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters per topic, stage and day written."""
    staged = with_stage(dead_letters(spark, tables_dir))
    return staged.groupBy("topic", "stage", F.to_date("arrival_ts").alias("day")).agg(F.count("*").alias("letters"))


def rearchive_write_errors(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    run_date: str | None = None,
    write_errors_dir: str | None = None,
) -> DataFrame:
    """Retry archiving the write-error dead letters; report written or write_error per record.

    Rows that still fail are sent back, unchanged, to `write_errors_dir`
    (default: a new folder under the checkpoint directory, as for `root`).
    """
    root = root or new_scratch_dir(spark, "archive")
    write_errors_dir = write_errors_dir or new_scratch_dir(spark, "write-errors")
    letters = dead_letters(spark, tables_dir)
    writes = with_stage(letters).where(F.col("stage") == STAGE_WRITE).select("msg_id", "arrival_ts", "msg_offset", "value")
    report = archive_envelope_rows(writes, root, run_date_column(run_date), newest_by=["arrival_ts", "msg_offset"])
    write_error_letters(writes, report).write.mode("overwrite").parquet(write_errors_dir)
    return report.select("msg_id", "rel_path", "status", "size", "md5")


def replay_fetch_errors(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    run_date: str | None = None,
    destinations: IngestDestinations | None = None,
) -> DataFrame:
    """Feed fetch-error dead letters back through parsing and fetching.

    outcome is output (value: the envelope) when the document now exists,
    fetch_error (value: the request JSON) when it still does not, and
    parse_error (value unchanged) when the letter does not parse.

    The recovered documents are archived under `root`. Of `destinations`,
    recovered envelopes are published to the output, requests that still fail
    go back to the fetch errors, unparseable letters to the parse errors and
    unwritable files to the write errors. Both default to new folders under
    the checkpoint directory. The rows are saved there before they are sent.
    """
    root = root or new_scratch_dir(spark, "archive")
    destinations = destinations or IngestDestinations.under(new_scratch_dir(spark, "replayed"))
    letters = dead_letters(spark, tables_dir).where(F.col("topic") == FETCH_FAILED_TOPIC).select("msg_id", "value")
    parsed = parse_requests(letters.withColumnRenamed("value", "raw"), "raw")
    store = asked_documents(parsed, document_store(spark, tables_dir))
    fetched = encode_documents(attach_content(parsed, store))
    outcome = (
        F.when(~F.col("valid"), F.lit("parse_error"))
        .when(F.col("fetched"), F.lit("output"))
        .otherwise(F.lit("fetch_error"))
    )
    value = (
        F.when(~F.col("valid"), F.col("raw"))
        .when(F.col("fetched"), envelope_json(F.col("base64File")))
        .otherwise(request_json())
    )
    rows = fetched.withColumns({"outcome": outcome, "value": value})
    rows = with_archive_paths(rows, run_date_column(run_date)).withColumn(
        "_target", F.when(F.col("fetched") & F.col("path_problem").isNull(), F.col("rel_path"))
    )
    kept = rows.select("msg_id", "outcome", "value", "fetched", "path_problem", "_target", "content")
    saved = new_scratch_dir(spark, "replay")
    write_files(kept, root, rel_path_col="_target").write.mode("overwrite").parquet(saved)
    report = spark.read.parquet(saved)

    def letters_of(kind: str, stage: str) -> DataFrame:
        return report.where(F.col("outcome") == kind).select(
            "msg_id", "value", F.lit(stage).alias("stage"), F.lit(f"replayed: {kind}").alias("reason")
        )

    destinations.output.write(report.where(F.col("outcome") == "output").select("msg_id", "value"), "output", 0)
    destinations.fetch_errors.write(letters_of("fetch_error", STAGE_FETCH), "fetch_errors", 0)
    destinations.parse_errors.write(letters_of("parse_error", STAGE_PARSE), "parse_errors", 0)
    failed = report.where((F.col("outcome") == "output") & ~F.col("written")).select(
        "msg_id",
        "value",
        F.lit(STAGE_WRITE).alias("stage"),
        F.coalesce(F.col("path_problem"), F.col("write_error")).alias("reason"),
    )
    destinations.write_errors.write(failed, "write_errors", 0)
    return report.select("msg_id", "outcome", "value")


def fetch_retry_backlog(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Fetch-error dead letters per handling court: how many, how many the store could now serve, how old.

    Tells operators which courts' documents to chase before replaying the
    fetch-error topic. `as_of` (a timestamp text) defaults to the latest time
    a dead letter was written, so the ages follow from the data. Letters that
    do not parse are counted under a null court.
    """
    letters = dead_letters(spark, tables_dir)
    fetch_letters = letters.where(F.col("topic") == FETCH_FAILED_TOPIC).select("msg_id", "arrival_ts", "value")
    parsed = parse_requests(fetch_letters)
    digests = attach_digests(parsed, document_digests(spark, tables_dir))
    if as_of is None:
        as_of_ts = letters.agg(F.max("arrival_ts")).first()[0]
    else:
        as_of_ts = as_of
    age_days = F.timestamp_diff("MICROSECOND", F.col("arrival_ts"), F.lit(as_of_ts).cast("timestamp_ntz")) / 86_400e6
    return digests.groupBy("t_n_jbfy").agg(
        F.count("*").alias("letters"),
        F.count_if(F.col("fetched")).alias("replayable"),
        F.max(age_days).cast("double").alias("oldest_days"),
        F.avg(age_days).cast("double").alias("mean_days"),
    )
