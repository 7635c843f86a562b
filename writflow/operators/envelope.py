"""Envelopes: the published JSON form of a fetched document.

An envelope is `{"base64File": <content as Base64>, "wsBean": {request}}`,
with the request's non-null fields in code-point order. Encoding keeps the
content as BINARY until the message is built; decoding recovers the bytes from
published or dead-lettered envelope text and rejects anything that is not
strict, padded-or-unpadded standard Base64.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from writflow.functions.binary import base64_single_line, strict_base64_decode
from writflow.functions.json import bean_field, envelope_json, with_envelope_parts
from writflow.schema import REQUEST_FIELDS


def encode_documents(fetched: DataFrame, content_col: str = "content") -> DataFrame:
    """Add `base64File`: the content as one line of padded standard Base64."""
    return fetched.withColumn("base64File", base64_single_line(F.col(content_col)))


def serialize_documents(encoded: DataFrame, out_col: str = "envelope") -> DataFrame:
    """Add the envelope JSON text built from `base64File` and the request fields."""
    return encoded.withColumn(out_col, envelope_json(F.col("base64File")))


def decode_envelopes(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse envelope text and decode its content.

    Adds `is_object` (strict JSON object), `bean_ok` (wsBean is an object),
    the 12 request fields read from wsBean like request messages, `content`
    (decoded bytes, null unless base64File is valid) and `ok`.
    """
    parts = with_envelope_parts(messages, value_col)
    return (
        parts.withColumns(
            {
                "content": strict_base64_decode(F.col("base64File_text")),
                "bean_ok": F.col("bean_keys").isNotNull(),
                **{n: bean_field(n) for n in REQUEST_FIELDS},
            }
        )
        .withColumn("ok", F.col("is_object") & F.col("content").isNotNull())
        .drop("base64File_text", "bean_keys", "bean_values")
    )
