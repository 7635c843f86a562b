"""Jobs over the request topic: parsing, the hour gate, volumes and data quality.

Every job takes the session and the folder holding the tables, and returns a
DataFrame; nothing is collected. Aggregations are plain `groupBy`s, which
Spark combines map-side before the shuffle, so a hot court or document costs
one partial row per task rather than one shuffled row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from writflow.operators.gate import gate_by_hour as gate_rows
from writflow.operators.parse import parse_requests as parse_rows
from writflow.schema import DEFAULT_GATE_HOURS, REQUEST_FIELDS
from writflow.sources.tables import request_messages

# Expected-result SQL (DuckDB) for the request-topic jobs that need no JSON parsing.
REDELIVERED_RECORDS_SQL = """
SELECT msg_id, count(*) AS copies FROM request_messages GROUP BY msg_id HAVING count(*) >= 2
"""

OUT_OF_ORDER_ARRIVALS_SQL = """
WITH w AS (
  SELECT msg_id, msg_partition, msg_offset, arrival_ts,
         max(arrival_ts) OVER (PARTITION BY msg_partition ORDER BY msg_offset
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM request_messages
)
SELECT msg_id, msg_partition, msg_offset, (epoch_us(prev) - epoch_us(arrival_ts)) / 1e6 AS lateness_s
FROM w WHERE prev > arrival_ts
"""

NIGHTLY_GATE_SQL = """
SELECT msg_id, arrival_ts, (hour(arrival_ts) >= 22 OR hour(arrival_ts) < 5) AS admitted,
       CASE WHEN hour(arrival_ts) >= 22 OR hour(arrival_ts) < 5 THEN arrival_ts
            ELSE date_trunc('day', arrival_ts) + INTERVAL 22 HOUR END AS release_ts
FROM request_messages
"""

NIGHTLY_RELEASES_SQL = """
SELECT date_trunc('day', arrival_ts) + INTERVAL 22 HOUR AS release_ts, count(*) AS held
FROM request_messages
WHERE hour(arrival_ts) >= 5 AND hour(arrival_ts) < 22
GROUP BY 1
"""

NIGHTLY_WAITS_SQL = """
WITH g AS (
  SELECT arrival_ts, hour(arrival_ts) >= 5 AND hour(arrival_ts) < 22 AS held,
         CASE WHEN hour(arrival_ts) >= 5 AND hour(arrival_ts) < 22
              THEN (epoch_us(date_trunc('day', arrival_ts) + INTERVAL 22 HOUR) - epoch_us(arrival_ts)) / 1e6
              ELSE 0 END AS wait_s
  FROM request_messages
)
SELECT CAST(arrival_ts AS DATE) AS day, count(*) AS records, count(*) FILTER (WHERE held) AS held,
       avg(wait_s) AS mean_wait_s, max(wait_s) AS max_wait_s
FROM g GROUP BY 1
"""

# Offsets per block in the parallel running maximum of `late_arrivals`.
LATE_ARRIVAL_BLOCK = 1 << 20


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request record with `valid` and its 12 request fields."""
    msgs = request_messages(spark, tables_dir)
    return parse_rows(msgs.select("msg_id", "value")).select("msg_id", "valid", *REQUEST_FIELDS)


def valid_requests(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """The request messages that parse, with msg_id, the raw value, `extra` columns and the fields."""
    msgs = request_messages(spark, tables_dir).select("msg_id", "value", *extra)
    return parse_rows(msgs).where(F.col("valid"))


def gate_by_hour(
    spark: SparkSession,
    tables_dir: str,
    enabled: bool = True,
    hours: tuple[int, int] = DEFAULT_GATE_HOURS,
) -> DataFrame:
    """Every record with `admitted` and `release_ts`; nothing is dropped."""
    msgs = request_messages(spark, tables_dir).select("msg_id", "arrival_ts")
    return gate_rows(msgs, "arrival_ts", hours, enabled).select(
        "msg_id", "arrival_ts", "admitted", "release_ts"
    )


def gate_release_counts(
    spark: SparkSession, tables_dir: str, hours: tuple[int, int] = DEFAULT_GATE_HOURS
) -> DataFrame:
    """How many held records each opening of the gate releases."""
    gated = gate_by_hour(spark, tables_dir, True, hours)
    return gated.where(~F.col("admitted")).groupBy("release_ts").agg(F.count("*").alias("held"))


def gate_wait_stats(
    spark: SparkSession, tables_dir: str, hours: tuple[int, int] = DEFAULT_GATE_HOURS
) -> DataFrame:
    """Per arrival day: records, held records, mean and longest wait in seconds."""
    gated = gate_by_hour(spark, tables_dir, True, hours)
    wait = F.timestamp_diff("MICROSECOND", F.col("arrival_ts"), F.col("release_ts")) / 1e6
    return gated.groupBy(F.to_date("arrival_ts").alias("day")).agg(
        F.count("*").alias("records"),
        F.count_if(~F.col("admitted")).alias("held"),
        F.avg(wait).cast("double").alias("mean_wait_s"),
        F.max(wait).cast("double").alias("max_wait_s"),
    )


def court_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests and distinct documents per handling court and arrival day."""
    valid = valid_requests(spark, tables_dir, "arrival_ts")
    return valid.groupBy("t_n_jbfy", F.to_date("arrival_ts").alias("day")).agg(
        F.count("*").alias("messages"), F.count_distinct("fbId").alias("documents")
    )


def top_courts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The `n` handling courts with the most valid requests, ties by court id."""
    counts = (
        valid_requests(spark, tables_dir)
        .where(F.col("t_n_jbfy").isNotNull())
        .groupBy("t_n_jbfy")
        .agg(F.count("*").alias("messages"))
    )
    order = [F.col("messages").desc(), F.col("t_n_jbfy").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "t_n_jbfy", "messages"
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the topic delivered more than once: msg_id and number of copies."""
    msgs = request_messages(spark, tables_dir).select("msg_id")
    return msgs.groupBy("msg_id").agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)


def dedupe_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct request (null equals null), with count and first arrival."""
    valid = valid_requests(spark, tables_dir, "arrival_ts")
    return valid.groupBy(*REQUEST_FIELDS).agg(
        F.count("*").alias("messages"), F.min("arrival_ts").alias("first_arrival")
    )


def late_arrivals(spark: SparkSession, tables_dir: str, block: int = LATE_ARRIVAL_BLOCK) -> DataFrame:
    """Records that arrived earlier than some record before them in their partition.

    The running maximum of arrival time per topic partition is computed as a
    parallel prefix scan: offsets are cut into blocks, each block's own
    running maximum is a window over that block alone, and the maximum of all
    earlier blocks comes from a small per-block table. A topic has few
    partitions, so a window over a whole partition would run on one task each.
    """
    msgs = request_messages(spark, tables_dir).select(
        "msg_id", "msg_partition", "msg_offset", "arrival_ts"
    )
    msgs = msgs.withColumn("block", F.floor(F.col("msg_offset") / F.lit(block)))
    in_block = Window.partitionBy("msg_partition", "block").orderBy("msg_offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    msgs = msgs.withColumn("prev_in_block", F.max("arrival_ts").over(in_block))
    blocks = msgs.groupBy("msg_partition", "block").agg(F.max("arrival_ts").alias("block_max"))
    earlier = Window.partitionBy("msg_partition").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "msg_partition", "block", F.max("block_max").over(earlier).alias("prev_blocks")
    )
    joined = msgs.join(blocks, ["msg_partition", "block"], "left")
    prev = F.greatest(F.col("prev_in_block"), F.col("prev_blocks"))
    late = joined.where(prev > F.col("arrival_ts"))
    return late.select(
        "msg_id",
        "msg_partition",
        "msg_offset",
        (F.timestamp_diff("MICROSECOND", F.col("arrival_ts"), prev) / 1e6).cast("double").alias("lateness_s"),
    )


def request_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request field: nulls, empty strings, distinct values and longest value in bytes.

    The fields are unpivoted into (field, value) rows so that one aggregation
    covers all twelve; the distinct count is computed per (field, value)
    first, so no single task sees all values of a field.
    """
    valid = valid_requests(spark, tables_dir)
    long = valid.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in REQUEST_FIELDS])
        ).alias("kv")
    ).select("kv.field", "kv.value")
    return long.groupBy("field").agg(
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value") == "").alias("empties"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.octet_length("value")).cast("bigint").alias("max_bytes"),
    )


def approx_distinct_locators_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requested locators per arrival day.

    The counts are exact, which meets any error bound. Repeated locators are
    removed map-side and the distinct ones are spread over all tasks, so a
    day's locators never meet in one task.
    """
    valid = valid_requests(spark, tables_dir, "arrival_ts")
    return valid.groupBy(F.to_date("arrival_ts").alias("day")).agg(F.count_distinct("ws_c_nr").alias("locators"))


def approx_top_locators(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Locators requested by at least `share` of all valid requests, with request counts.

    The counts are exact, which meets any error bound.

    Counts are combined map-side before the shuffle, so even a locator with a
    third of all requests adds only one partial row per task.
    """
    counts = valid_requests(spark, tables_dir).groupBy("ws_c_nr").agg(F.count("*").alias("requests"))
    # One parse feeds both the total and the filter: the per-locator counts are
    # checkpointed (to the session's checkpoint directory), then summed.
    counts = counts.checkpoint(eager=True)
    n = counts.agg(F.sum("requests")).first()[0] or 0
    return counts.where(F.col("ws_c_nr").isNotNull() & (F.col("requests") >= F.lit(n * share))).select(
        F.col("ws_c_nr").alias("locator"), "requests"
    )
