"""JSON column expressions: lenient request parsing, strict envelope parsing, output.

Everything here is a built-in Spark expression, so it stays inside the JVM
and whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from writflow.schema import REQUEST_FIELDS, SORTED_REQUEST_FIELDS

# An object appended after the message text. Spark's JSON reader ignores text
# after the first complete value, so the message is parsed inside an array
# together with this marker: exactly one object followed by the marker proves
# the message was one JSON object with nothing before or after it.
_MARKER_KEY = "#writflow-end-of-message#"
_MARKER = '{"' + _MARKER_KEY + '":"#"}'

# Reader options for request messages: keys may be unquoted or single-quoted,
# strings single- or double-quoted; comments and NaN/Infinity are not JSON.
# The reader's own limit of 20 million characters per string would reject the
# Base64 text of documents above 15 MB.
LENIENT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "maxStringLen": "2147483647",
}

# Reader options for envelopes and dead letters: standard JSON only.
STRICT_OPTIONS = dict(LENIENT_OPTIONS, allowUnquotedFieldNames="false", allowSingleQuotes="false")

_WRITE_OPTIONS = {"ignoreNullFields": "true"}

# The JSON reader turns 1.50 into 1.5. Numbers are therefore read as strings that
# begin with this mark, which is removed again from the values.
_NUMBER_MARK = "#writflow-number#"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
_QUOTED = r""""[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'"""
_NUMBER_END = r"\d\s*+[,}\]]"
_NEXT_NUMBER = rf"""(?s)\G((?:{_QUOTED}|(?!{_NUMBER})[^\s"'\[\]{{}}:,]++|[\s\[\]{{}}:,]++)*+)({_NUMBER})"""


def mark_numbers(text: Column) -> Column:
    """JSON text whose numbers have become marked strings; text inside strings stays as it is.

    Most texts hold strings only, which a search for the end of a number tells at less cost.
    """
    return F.when(text.rlike(_NUMBER_END), F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARK}$2"')).otherwise(text)


def unmark_numbers(value: Column) -> Column:
    """A value read from marked text, with the original text of its numbers."""
    marked = F.contains(value, F.lit(_NUMBER_MARK))
    return F.when(marked, F.regexp_replace(value, f'"?{_NUMBER_MARK}([^"]*+)"?', "$1")).otherwise(value)


def normalized_key(name: str) -> str:
    """Key under which a field matches: `_` and `-` removed, case ignored."""
    return name.replace("_", "").replace("-", "").lower()


def json_array(text: Column, strict: bool = False) -> Column:
    """The message parsed inside an array, followed by the end marker (one `from_json`)."""
    wrapped = F.concat(F.lit("["), text, F.lit("\n," + _MARKER + "]"))
    options = STRICT_OPTIONS if strict else LENIENT_OPTIONS
    return F.from_json(wrapped, "array<map<string,string>>", options)


def entries_of(parsed: Column) -> Column:
    """Entries of the one object when `parsed` is exactly [object, marker], else null.

    Values that are not strings keep their compact JSON text; duplicate keys
    are all kept, in document order.
    """
    first = F.try_element_at(parsed, F.lit(1))
    marker = F.try_element_at(F.try_element_at(parsed, F.lit(2)), F.lit(_MARKER_KEY))
    one_object = (F.size(parsed) == 2) & first.isNotNull() & (marker == F.lit("#"))
    return F.when(F.coalesce(one_object, F.lit(False)), F.map_entries(first))


def newest_keys(entries: Column, normalize: bool) -> Column:
    """The entries' keys, last first; `normalize` applies the field-name matching rule."""
    if not normalize:
        return F.reverse(entries["key"])
    return F.reverse(F.transform(entries["key"], lambda k: F.lower(F.translate(k, "_-", ""))))


def newest_values(entries: Column) -> Column:
    """The entries' values, last first, aligned with `newest_keys`."""
    return F.reverse(entries["value"])


def lookup(keys: Column, values: Column, key: str) -> Column:
    """The value of the last entry in the document whose key equals `key`, or null.

    `array_position` finds the first match in the reversed keys, which is the
    last one in the document; both it and `element_at` are compiled built-ins.
    """
    position = F.array_position(keys, F.lit(key)).cast("int")
    return F.when(position > 0, F.element_at(values, position))


def settle(df: DataFrame, keep: list[str], cols: dict[str, Column]) -> DataFrame:
    """Select `keep` plus `cols`, with `cols` computed once per row.

    The new columns come out of a one-row generator. Without it the optimizer
    pushes a later filter on, say, `valid` below the projections and rewrites
    it into fresh copies of the expressions that compute it, so each message
    would be parsed again for every filter. Filters on generated columns stay
    above the generator and only read the finished values.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def with_request_fields(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """`keep` columns plus `valid` and the 12 request fields parsed from `text_col`.

    A text is valid when, apart from surrounding white space, it is exactly
    one JSON object (keys may be unquoted or single-quoted). Each field takes
    the last key equal to its name once `_` and `-` are removed and case is
    ignored. The parse runs in stages (array, entries, normalized entries,
    fields), each a projection over the previous stage's column, so the
    expensive steps run once per row however many fields read them.
    """
    staged = (
        df.withColumn("_wf_arr", json_array(mark_numbers(F.col(text_col))))
        .withColumn("_wf_entries", entries_of(F.col("_wf_arr")))
        .withColumns(
            {
                "_wf_keys": newest_keys(F.col("_wf_entries"), normalize=True),
                "_wf_values": F.transform(newest_values(F.col("_wf_entries")), unmark_numbers),
            }
        )
    )
    keys, values = F.col("_wf_keys"), F.col("_wf_values")
    fields = {"valid": F.col("_wf_entries").isNotNull()}
    fields.update({n: lookup(keys, values, normalized_key(n)) for n in REQUEST_FIELDS})
    return settle(staged, keep, fields)


def _typed_member(text: Column, name: str, kind: str) -> Column:
    """A top-level member read with a type; null when its value has another type."""
    return F.from_json(text, f"`{name}` {kind}", STRICT_OPTIONS)[name]


def _is_object_member(text: Column, bean: Column) -> Column:
    """Whether `wsBean`, whose value reads `bean`, is an object and not a string that looks like one.

    Such a string starts with a quote and a brace (or the brace's escape), so
    only texts that hold these are read a second time.
    """
    maybe_string = F.contains(text, F.lit('"{')) | F.contains(text, F.lit("\\u007"))
    is_map = F.when(maybe_string, _typed_member(text, "wsBean", "map<string,string>").isNotNull()).otherwise(F.lit(True))
    return F.startswith(bean, F.lit("{")) & is_map


def _is_string_member(text: Column, base64: Column) -> Column:
    """Whether `base64File`, whose value in marked text reads `base64`, can be a Base64 string.

    Objects and arrays are none by their first character, and numbers carry a
    mark. Booleans could pass for Base64, so values that look like one are read
    again with their type.
    """
    other = F.startswith(base64, F.lit("{")) | F.startswith(base64, F.lit("[")) | F.startswith(base64, F.lit(_NUMBER_MARK))
    boolean = F.when(base64.isin("true", "false"), _typed_member(text, "base64File", "boolean").isNotNull()).otherwise(F.lit(False))
    return ~other & ~boolean


def with_envelope_parts(df: DataFrame, text_col: str) -> DataFrame:
    """Add `is_object`, `base64File_text`, `bean_keys` and `bean_values` parsed from envelope text.

    `is_object` is true when the text is one strict JSON object (double-quoted
    keys and strings, nothing after it); `base64File_text` is that member's
    text when it is a JSON string; `bean_keys` / `bean_values` hold the
    normalized keys and the values of `wsBean`, last first, when it is an
    object, else null. Numbers keep their text, as in request messages. Staged
    like `with_request_fields`.
    """
    staged = (
        df.withColumn("_wf_arr", json_array(mark_numbers(F.col(text_col)), strict=True))
        .withColumn("_wf_entries", entries_of(F.col("_wf_arr")))
        .withColumns(
            {
                "_wf_keys": newest_keys(F.col("_wf_entries"), normalize=False),
                "_wf_values": newest_values(F.col("_wf_entries")),
            }
        )
        .withColumn("_wf_bean_text", lookup(F.col("_wf_keys"), F.col("_wf_values"), "wsBean"))
        .withColumn("_wf_base64", lookup(F.col("_wf_keys"), F.col("_wf_values"), "base64File"))
        .withColumn(
            "_wf_bean_arr",
            F.when(_is_object_member(F.col(text_col), F.col("_wf_bean_text")), json_array(F.col("_wf_bean_text"))),
        )
        .withColumn("_wf_bean_entries", entries_of(F.col("_wf_bean_arr")))
    )
    return settle(
        staged,
        list(df.columns),
        {
            "is_object": F.col("_wf_entries").isNotNull(),
            "base64File_text": F.when(_is_string_member(F.col(text_col), F.col("_wf_base64")), F.col("_wf_base64")),
            "bean_keys": newest_keys(F.col("_wf_bean_entries"), normalize=True),
            "bean_values": F.transform(newest_values(F.col("_wf_bean_entries")), unmark_numbers),
        },
    )


def bean_field(name: str) -> Column:
    """A request field from `bean_keys` / `bean_values` (see `with_envelope_parts`)."""
    return lookup(F.col("bean_keys"), F.col("bean_values"), normalized_key(name))


def request_struct() -> Column:
    """The request as a struct with fields in code-point order."""
    return F.struct(*[F.col(n).alias(n) for n in SORTED_REQUEST_FIELDS])


def request_json() -> Column:
    """Compact request JSON: non-null fields, keys in code-point order."""
    return F.to_json(request_struct(), _WRITE_OPTIONS)


def envelope_json(base64_file: Column) -> Column:
    """Published envelope: `{"base64File": ..., "wsBean": {request}}`."""
    return F.to_json(F.struct(base64_file.alias("base64File"), request_struct().alias("wsBean")), _WRITE_OPTIONS)
