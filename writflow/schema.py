"""Record layouts shared by every step of the ingestion."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 request fields, in the order requests list them.
REQUEST_FIELDS = (
    "fbId",
    "host",
    "database",
    "schema",
    "t_c_baah",
    "t_n_jbfy",
    "t_c_jbfymc",
    "ws_c_nr",
    "ws_n_lb",
    "t_d_sarq",
    "t_c_stm",
    "ws_c_mc",
)

# The same fields in code-point order: published JSON lists keys this way.
SORTED_REQUEST_FIELDS = tuple(sorted(REQUEST_FIELDS))

LOCATOR = "ws_c_nr"

REQUEST_TYPE = T.StructType([T.StructField(f, T.StringType(), True) for f in REQUEST_FIELDS])

MESSAGE_TYPE = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("arrival_ts", T.TimestampNTZType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

STORE_TYPE = T.StructType(
    [T.StructField("locator", T.StringType(), False), T.StructField("content", T.BinaryType(), True)]
)

# Kafka producer limits the output and write-error topics are configured with.
MAX_MESSAGE_BYTES = 214_748_364
PRODUCER_OPTIONS = {
    "kafka.max.request.size": str(MAX_MESSAGE_BYTES),
    "kafka.compression.type": "gzip",
    "kafka.buffer.memory": "335544320",
    "kafka.batch.size": "1638400",
    "kafka.max.block.ms": "214748364",  # about 2.5 days
}

# Nightly working hours [start, stop) during which the hour gate is open.
DEFAULT_GATE_HOURS = (22, 5)

# Dead-letter stages.
STAGE_PARSE = "parse"
STAGE_FETCH = "fetch"
STAGE_WRITE = "write"

# Longest file or directory name most file systems accept, in bytes.
MAX_NAME_BYTES = 255
