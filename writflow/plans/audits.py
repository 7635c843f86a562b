"""Checks on a running ingestion: the store against its log, growth, delays, and a trial run against the old output.

None of them moves document bytes: contents are reduced to digests where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from writflow.functions.binary import base64_single_line, md5_hex, size_bytes
from writflow.functions.json import envelope_json
from writflow.operators.envelope import decode_envelopes
from writflow.operators.fetch import attach_digests
from writflow.plans.requests import valid_requests
from writflow.schema import LOCATOR
from writflow.sources.tables import document_digests, document_store, publications, published_envelopes, store_writes

# Expected-result SQL (DuckDB, tables as views under their names).
STORE_AUDIT_SQL = """
WITH logged AS (
  SELECT locator, arg_max(struct_pack(sha256 := sha256), (written_ts, write_id)) AS v FROM store_writes GROUP BY locator
)
SELECT coalesce(s.locator, l.locator) AS locator,
       CASE WHEN l.locator IS NULL THEN 'unlogged'
            WHEN s.content IS NULL THEN 'lost'
            WHEN l.v.sha256 IS NULL THEN 'unverifiable'
            WHEN sha256(s.content) = l.v.sha256 THEN 'intact'
            ELSE 'altered' END AS status
FROM document_store s FULL JOIN logged l ON s.locator = l.locator
"""

STORE_GROWTH_SQL = """
WITH daily AS (
  SELECT *, written_ts::DATE AS day FROM store_writes
  QUALIFY row_number() OVER (PARTITION BY locator, written_ts::DATE ORDER BY written_ts DESC, write_id DESC) = 1
), compared AS (
  SELECT *, row_number() OVER w AS n, lag(sha256) OVER w AS before FROM daily WINDOW w AS (PARTITION BY locator ORDER BY day)
), judged AS (
  SELECT day, size, n = 1 AS is_new, n > 1 AND (before IS NULL OR sha256 IS NULL OR before <> sha256) AS is_changed FROM compared
)
SELECT day, count(*) FILTER (WHERE is_new) AS added, count(*) FILTER (WHERE is_changed) AS changed,
       coalesce(sum(size) FILTER (WHERE is_new OR is_changed), 0)::BIGINT AS bytes
FROM judged GROUP BY day
"""


def audit_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether the store still holds what its log says was written last.

    A document is `unlogged` without any write in the log, `lost` when the store
    has no content for it, `unverifiable` when its last write has no digest, and
    else `intact` or `altered`. Bytes of an older write count as altered.
    """
    last = F.max(F.struct("written_ts", "write_id", "sha256"))["sha256"]
    logged = store_writes(spark, tables_dir).groupBy("locator").agg(last.alias("logged"), F.lit(True).alias("in_log"))
    stored = document_store(spark, tables_dir).select("locator", F.sha2("content", 256).alias("stored"))
    status = (
        F.when(F.col("in_log").isNull(), "unlogged")
        .when(F.col("stored").isNull(), "lost")
        .when(F.col("logged").isNull(), "unverifiable")
        .when(F.col("stored") == F.col("logged"), "intact")
        .otherwise("altered")
    )
    return stored.join(logged, "locator", "full").select("locator", status.alias("status"))


def store_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: documents added to or changed in the store, and their bytes.

    Only a document's last write of a day counts, compared with its last one
    before that day; a change undone within the day is none. Without a digest on
    either side the document counts as changed.
    """
    last = F.max(F.struct("written_ts", "write_id", "size", "sha256")).alias("w")
    daily = store_writes(spark, tables_dir).groupBy("locator", F.to_date("written_ts").alias("day")).agg(last)
    days = Window.partitionBy("locator").orderBy("day")
    before = F.lag("w").over(days)
    same = F.coalesce(F.col("w.sha256") == F.col("before.sha256"), F.lit(False))
    compared = daily.withColumn("before", before).select(
        "day", F.col("w.size").alias("size"), F.col("before").isNull().alias("added"), (F.col("before").isNotNull() & ~same).alias("changed"))
    return compared.groupBy("day").agg(
        F.count_if("added").alias("added"),
        F.count_if("changed").alias("changed"),
        F.coalesce(F.sum(F.when(F.col("added") | F.col("changed"), F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def publish_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per handling court and arrival day: requests, those never published, and the mean and longest wait in seconds.

    A request counts once however often the topic delivered it, and its earliest
    publication ends the wait. Clocks differ, so a wait can be negative.
    """
    requests = valid_requests(spark, tables_dir, "arrival_ts").select("msg_id", "t_n_jbfy", "arrival_ts").dropDuplicates(["msg_id"])
    answered = publications(spark, tables_dir).where("request_msg_id IS NOT NULL").groupBy(F.col("request_msg_id").alias("msg_id")).agg(
        F.min("published_ts").alias("published_ts"))
    wait = F.timestamp_diff("MICROSECOND", F.col("arrival_ts"), F.col("published_ts"))
    return requests.join(answered, "msg_id", "left").groupBy("t_n_jbfy", F.to_date("arrival_ts").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("published_ts").isNull()).alias("unpublished"),
        (F.avg(wait) / 1e6).alias("mean_latency_s"),
        (F.max(wait) / 1e6).alias("max_latency_s"),
    )


def shadow_run_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published envelope: how it compares with the one this library makes for the same request.

    `same` to the byte, `format` when only the JSON or Base64 text differs,
    `content` when the document does, `not_fetched` when the store has no such
    document now, `unreadable` when the message holds no request.

    An envelope is the same exactly when it is what this library makes of its own
    decoded bytes and these are the stored ones, so digests are all that is joined.
    """
    decoded = decode_envelopes(published_envelopes(spark, tables_dir).select("msg_id", "value"))
    c = F.col("content")
    published = decoded.select(
        "msg_id", LOCATOR,
        F.coalesce(F.col("is_object") & F.col("bean_ok"), F.lit(False)).alias("readable"),
        F.coalesce(F.col("value") == envelope_json(base64_single_line(c)), F.lit(False)).alias("own_format"),
        F.when(F.col("ok"), size_bytes(c)).alias("old_size"),
        F.when(F.col("ok"), md5_hex(c)).alias("old_md5"),
    )
    found = attach_digests(published, document_digests(spark, tables_dir))
    equal = F.coalesce((F.col("old_size") == F.col("size")) & (F.col("old_md5") == F.col("md5")), F.lit(False))
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(~F.col("fetched"), "not_fetched")
        .when(equal & F.col("own_format"), "same")
        .when(equal, "format")
        .otherwise("content")
    )
    return found.select("msg_id", status.alias("status"))
