"""Jobs that follow requests through the ingestion: fetch, encode, publish, route.

Jobs that only need to know whether and what was fetched join per-entry
digests (size, MD5) instead of content, so no document bytes are shuffled.
Only jobs that must emit the bytes (Base64, envelopes, text) join content, and
`write_errors` joins it for its failing rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from writflow.functions.binary import utf8_text
from writflow.functions.json import envelope_json, request_json
from writflow.operators.archive import run_date_column, undated_path, with_archive_paths
from writflow.operators.envelope import encode_documents as encode_rows
from writflow.operators.fetch import asked_documents, attach_content, attach_digests
from writflow.operators.parse import parse_requests as parse_rows
from writflow.plans.requests import valid_requests
from writflow.schema import MAX_MESSAGE_BYTES, REQUEST_FIELDS, STAGE_FETCH, STAGE_PARSE, STAGE_WRITE
from writflow.session import checkpoint_root, new_scratch_dir
from writflow.sources.tables import document_digests, document_store, request_messages
from writflow.sources.topics import Destination

OUTPUT = "output"
PARSE_ERROR = "parse_error"
FETCH_ERROR = "fetch_error"


def _parsed(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return parse_rows(request_messages(spark, tables_dir).select("msg_id", "value", *extra))


def fetched_digests(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Valid requests with `fetched`, `size` and `md5` of their document."""
    return attach_digests(valid_requests(spark, tables_dir, *extra), document_digests(spark, tables_dir))


def fetched_content(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Valid requests with `fetched` and `content`."""
    return attach_content(valid_requests(spark, tables_dir, *extra), document_store(spark, tables_dir))


def parse_failure_reason(value: Column) -> Column:
    """Why a message did not parse, as text for the dead letter's `reason`."""
    return (
        F.when(value.isNull(), F.lit("the message has no value"))
        .when(F.trim(value) == "", F.lit("the message is empty"))
        .otherwise(F.lit("the message is not exactly one JSON object"))
    )


def fetch_failure_reason() -> Column:
    """Why a request's document could not be fetched, as text for the dead letter's `reason`."""
    return (
        F.when(F.col("ws_c_nr").isNull(), F.lit("the request has no locator"))
        .when(F.col("size").isNull() & F.col("md5").isNull(), F.lit("no stored content under the locator"))
        .otherwise(F.lit("the document could not be fetched"))
    )


def fetch_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid record: its locator, whether it was fetched, and the size and MD5 of the bytes."""
    return fetched_digests(spark, tables_dir).select(
        "msg_id", F.col("ws_c_nr").alias("locator"), "fetched", "size", "md5"
    )


def fetch_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid record: the document as UTF-8 text, invalid bytes replaced; null when not fetched."""
    rows = fetched_content(spark, tables_dir)
    return rows.select("msg_id", F.when(F.col("fetched"), utf8_text(F.col("content"))).alias("text"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched record: the content as single-line padded Base64."""
    rows = fetched_content(spark, tables_dir).where(F.col("fetched"))
    return encode_rows(rows).select("msg_id", "base64File")


def serialize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched record: the envelope JSON message that is published."""
    rows = encode_rows(fetched_content(spark, tables_dir).where(F.col("fetched")))
    return rows.select("msg_id", envelope_json(F.col("base64File")).alias("value"))


def publish_fetchable_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published message for every request that parses and whose document exists."""
    return serialize_documents(spark, tables_dir)


def _sent(letters: DataFrame, output: str, destination: Destination | None) -> DataFrame:
    """Save dead letters in a new folder, publish them to `destination` if given, and return them as saved."""
    saved = Destination(new_scratch_dir(letters.sparkSession, "dead-letters"))
    saved.write(letters, output, 0)
    letters = saved.read(letters.sparkSession, output).select(*letters.columns)
    if destination is not None:
        destination.write(letters, output, 0)
    return letters


def parse_errors(spark: SparkSession, tables_dir: str, destination: Destination | None = None) -> DataFrame:
    """Dead letters for messages that do not parse: the raw value, unchanged.

    They are written to `destination` (default: a new folder under the
    checkpoint directory) and returned.
    """
    bad = _parsed(spark, tables_dir).where(~F.col("valid"))
    letters = bad.select(
        "msg_id", "value", F.lit(STAGE_PARSE).alias("stage"), parse_failure_reason(F.col("value")).alias("reason")
    )
    return _sent(letters, "parse_errors", destination)


def fetch_error_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dead letter for every request whose document cannot be fetched, as re-playable request JSON."""
    failed = fetched_digests(spark, tables_dir).where(~F.col("fetched"))
    return failed.select(
        "msg_id",
        request_json().alias("value"),
        F.lit(STAGE_FETCH).alias("stage"),
        fetch_failure_reason().alias("reason"),
    )


def fetch_errors(spark: SparkSession, tables_dir: str, destination: Destination | None = None) -> DataFrame:
    """Write and return `fetch_error_letters`, like `parse_errors` does with its own."""
    return _sent(fetch_error_letters(spark, tables_dir), "fetch_errors", destination)


def routed(spark: SparkSession, tables_dir: str, run_date: str | None = None, *extra: str) -> DataFrame:
    """Every record with its outcome, archive path and whether its file can be written.

    `outcome` is parse_error, fetch_error or output; `archived` is true for
    output rows whose path passes the archive rules.
    """
    parsed = _parsed(spark, tables_dir, *extra)
    digests = attach_digests(parsed, document_digests(spark, tables_dir))
    rows = with_archive_paths(digests, run_date_column(run_date))
    outcome = (
        F.when(~F.col("valid"), F.lit(PARSE_ERROR))
        .when(~F.col("fetched"), F.lit(FETCH_ERROR))
        .otherwise(F.lit(OUTPUT))
    )
    return rows.withColumns(
        {"outcome": outcome, "archived": (outcome == OUTPUT) & F.col("path_problem").isNull()}
    )


def archive_dirs(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Per valid record: its dated archive directory host/database/schema/yyyy-MM-dd/."""
    rows = with_archive_paths(valid_requests(spark, tables_dir), run_date_column(run_date))
    return rows.select("msg_id", "archive_dir")


def archive_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid record: its archive file name (null when the locator is null)."""
    rows = with_archive_paths(valid_requests(spark, tables_dir), run_date_column(None))
    return rows.select("msg_id", "file_name")


def write_errors(
    spark: SparkSession, tables_dir: str, run_date: str | None = None, destination: Destination | None = None
) -> DataFrame:
    """Dead letters for fetched documents whose archive file cannot be written.

    The rule checks run on the request columns; only the failing rows are
    joined with their own documents for the envelope, which carries the
    content. Written and returned like `parse_errors`.
    """
    checkpoint_root(spark)
    failing = (
        routed(spark, tables_dir, run_date)
        .where((F.col("outcome") == OUTPUT) & F.col("path_problem").isNotNull())
        .select("msg_id", *REQUEST_FIELDS, "path_problem")
        .checkpoint()
    )
    with_bytes = encode_rows(attach_content(failing, asked_documents(failing, document_store(spark, tables_dir))))
    letters = with_bytes.select(
        "msg_id",
        envelope_json(F.col("base64File")).alias("value"),
        F.lit(STAGE_WRITE).alias("stage"),
        F.col("path_problem").alias("reason"),
    )
    return _sent(letters, "write_errors", destination)


def message_outcomes(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Per record: parse_error, fetch_error or output, and whether its file is written."""
    return routed(spark, tables_dir, run_date).select("msg_id", "outcome", "archived")


def routing_balance(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Per arrival day: how records split over the destinations."""
    rows = routed(spark, tables_dir, run_date, "arrival_ts")
    out = F.col("outcome") == OUTPUT
    return rows.groupBy(F.to_date("arrival_ts").alias("arrival_date")).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("outcome") == PARSE_ERROR).alias("parse_errors"),
        F.count_if(F.col("outcome") == FETCH_ERROR).alias("fetch_errors"),
        F.count_if(out).alias("output"),
        F.count_if(out & F.col("archived")).alias("archived"),
        F.count_if(out & ~F.col("archived")).alias("write_errors"),
    )


def schema_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province database and case type: requests, published documents and bytes."""
    rows = fetched_digests(spark, tables_dir)
    return rows.groupBy("database", "schema").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("fetched")).alias("published"),
        F.coalesce(F.sum(F.when(F.col("fetched"), F.col("size"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def fetch_error_rate_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source host: requests, failed fetches and their share."""
    rows = fetched_digests(spark, tables_dir)
    return rows.groupBy("host").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("fetched")).alias("fetch_errors")
    ).withColumn("error_rate", (F.col("fetch_errors") / F.col("requests")).cast("double"))


def unrequested_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store entries that no valid request names, with their size."""
    wanted = valid_requests(spark, tables_dir).select(F.col("ws_c_nr").alias("locator")).where(
        F.col("locator").isNotNull()
    ).distinct()
    return document_digests(spark, tables_dir).join(wanted, "locator", "left_anti").select(
        "locator", "size"
    )


def _loose_key(col: Column) -> Column:
    """A locator trimmed of surrounding white space and lower-cased, each character by itself.

    Lower-casing a whole word changes a final capital sigma, and the dotted capital I, differently.
    """
    return F.lower(F.translate(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""), "Σİ", "σi"))


def locator_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed lookups whose locator matches a stored one up to surrounding blanks and case."""
    store = document_store(spark, tables_dir).select("locator")
    misses = (
        valid_requests(spark, tables_dir)
        .where(F.col("ws_c_nr").isNotNull())
        .join(store, F.col("ws_c_nr") == F.col("locator"), "left_anti")
        .select("msg_id", F.col("ws_c_nr").alias("locator"))
    )
    loose_store = store.groupBy(_loose_key(F.col("locator")).alias("key")).agg(
        F.min("locator").alias("store_locator")
    )
    return misses.join(loose_store, _loose_key(F.col("locator")) == F.col("key"), "inner").select(
        "msg_id", "locator", "store_locator"
    )


def envelope_bytes(size: Column) -> Column:
    """UTF-8 length of the envelope for content of `size` bytes and the current request row.

    `{"base64File":"` + Base64 + `","wsBean":` + request JSON + `}`; Base64
    needs no JSON escaping, so the length follows from the sizes alone.
    """
    b64 = F.ceil(size / 3) * 4
    return (F.lit(27) + b64 + F.octet_length(request_json())).cast("bigint")


def oversize_envelopes(spark: SparkSession, tables_dir: str, limit: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Fetched records whose envelope exceeds the output topic's message size limit."""
    rows = fetched_digests(spark, tables_dir).where(F.col("fetched"))
    sized = rows.select("msg_id", envelope_bytes(F.col("size")).alias("bytes"))
    return sized.where(F.col("bytes") > limit)


def archive_collisions(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Archive paths that two or more fetched records write to.

    Contents are told apart by (MD5, size) of the stored bytes, so no bytes
    are shuffled; requests by their 12 fields.
    """
    rows = routed(spark, tables_dir, run_date).where(F.col("archived"))
    return (
        rows.groupBy("rel_path")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(F.struct("md5", "size")).alias("contents"),
            F.count_distinct(F.struct(*REQUEST_FIELDS)).alias("requests"),
        )
        .where(F.col("records") >= 2)
    )


def locator_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents requested under differing metadata, so archived under several paths.

    Per non-null locator among valid requests: how many records ask for it,
    how many distinct requests (12 fields) and how many distinct undated
    archive paths they give. Only locators with two or more paths are listed;
    each such document ends up as several files. Counts are combined
    map-side, so a hot document adds one partial row per task.
    """
    valid = valid_requests(spark, tables_dir).where(F.col("ws_c_nr").isNotNull())
    rows = valid.select("ws_c_nr", undated_path().alias("doc_path"), F.struct(*REQUEST_FIELDS).alias("request"))
    return (
        rows.groupBy(F.col("ws_c_nr").alias("locator"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("request").alias("requests"),
            F.count_distinct("doc_path").alias("paths"),
        )
        .where(F.col("paths") >= 2)
    )
