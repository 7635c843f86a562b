"""Binary column expressions: digests, Base64, UTF-8 and content kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FFFD = "�"

# Standard Base64: alphabet, then at most two `=` of padding, nothing else.
# `\z` rather than `$`: in Java regular expressions `$` also matches before a
# final line break.
_BASE64_SHAPE = r"\A[A-Za-z0-9+/]*+={0,2}\z"


def md5_hex(content: Column) -> Column:
    """Lower-case hex MD5 of a binary column; null stays null."""
    return F.md5(content)


def size_bytes(content: Column) -> Column:
    """Length of a binary column in bytes; null stays null."""
    return F.octet_length(content).cast("bigint")


def base64_single_line(content: Column) -> Column:
    """Padded standard Base64 without line breaks.

    Spark may break Base64 output into 76-character lines depending on a
    session setting; removing the CR LF pairs gives one line either way.
    """
    return F.replace(F.base64(content), F.lit("\r\n"), F.lit(""))


def strict_base64_decode(text: Column) -> Column:
    """Bytes of strict standard Base64 text, or null.

    Padding is optional, but when present the text length is a multiple of 4;
    a data length of 1 modulo 4 cannot be Base64; any other character,
    including a line break or blank, rejects the text.
    """
    data_len = F.length(F.regexp_replace(text, r"=+\z", ""))
    has_pad = F.length(text) > data_len
    ok = (
        text.rlike(_BASE64_SHAPE)
        & ((data_len % 4) != 1)
        & (~has_pad | ((F.length(text) % 4) == 0))
    )
    return F.when(ok, F.try_to_binary(text, F.lit("base64")))


def utf8_text(content: Column) -> Column:
    """Content decoded as UTF-8, one U+FFFD per maximal invalid subpart."""
    return F.make_valid_utf8(content.cast("string"))


def is_valid_utf8(content: Column) -> Column:
    """Whether the bytes are well-formed UTF-8 (empty counts as valid)."""
    return F.is_valid_utf8(content.cast("string"))


def _fffd_count(text: Column) -> Column:
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(_FFFD), F.lit("")))) / 3).cast(
        "bigint"
    )


def replacement_count(content: Column) -> Column:
    """How many U+FFFD decoding inserts: those in the text minus those already encoded in it.

    A stored EF BF BD sequence is always a complete, valid U+FFFD, so the
    difference counts exactly the replaced invalid subparts.
    """
    raw = content.cast("string")
    return _fffd_count(F.make_valid_utf8(raw)) - _fffd_count(raw)


def content_kind(content: Column) -> Column:
    """missing, empty, pdf, zip, utf8 or other, judged by the leading bytes."""
    head = F.hex(F.substring(content, 1, 5))
    return (
        F.when(content.isNull(), F.lit("missing"))
        .when(F.octet_length(content) == 0, F.lit("empty"))
        .when(head.startswith("255044462D"), F.lit("pdf"))
        .when(head.startswith("504B0304"), F.lit("zip"))
        .when(is_valid_utf8(content), F.lit("utf8"))
        .otherwise(F.lit("other"))
    )
