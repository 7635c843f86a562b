"""Turn raw request messages into the 12 request fields."""

from __future__ import annotations

from pyspark.sql import DataFrame

from writflow.functions.json import with_request_fields
from writflow.schema import REQUEST_FIELDS


def parse_requests(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add `valid` and the 12 request fields to every message row.

    A message is valid when its text, apart from surrounding white space, is
    exactly one JSON object (keys may be unquoted or single-quoted). Each field
    takes the last key equal to its name once `_` and `-` are removed and case
    is ignored; numbers, booleans, objects and arrays keep their JSON text.
    Invalid rows keep every field null. Input columns are kept, so `msg_id`,
    `arrival_ts` and the raw `value` travel with the parsed request.
    """
    existing = [c for c in messages.columns if c not in ("valid",) + REQUEST_FIELDS]
    return with_request_fields(messages, value_col, existing)

