"""Plain-Python versions of the ingestion rules, used as test oracles.

They process rows one at a time on the test machine, which is fine for the
small tables the tests use, and are written independently of the Spark code.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import hashlib
import json
import re

FIELDS = (
    "fbId", "host", "database", "schema", "t_c_baah", "t_n_jbfy",
    "t_c_jbfymc", "ws_c_nr", "ws_n_lb", "t_d_sarq", "t_c_stm", "ws_c_mc",
)

_WS = " \t\n\r"
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_ESCAPES = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


class Invalid(Exception):
    pass


class _Parser:
    def __init__(self, text: str, lenient: bool) -> None:
        self.s, self.i, self.lenient = text, 0, lenient

    def ws(self) -> None:
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def take(self, ch: str) -> None:
        if self.s[self.i : self.i + 1] != ch:
            raise Invalid(f"expected {ch!r} at {self.i}")
        self.i += 1

    def string(self, quote: str) -> str:
        self.take(quote)
        out = []
        while True:
            if self.i >= len(self.s):
                raise Invalid("unterminated string")
            c = self.s[self.i]
            self.i += 1
            if c == quote:
                return "".join(out)
            if ord(c) < 0x20:
                raise Invalid("control character in string")
            if c != "\\":
                out.append(c)
                continue
            e = self.s[self.i : self.i + 1]
            self.i += 1
            if e in _ESCAPES:
                out.append(_ESCAPES[e])
            elif e == "'" and quote == "'":
                out.append("'")
            elif e == "u":
                code = int(self.s[self.i : self.i + 4], 16)
                self.i += 4
                if 0xD800 <= code < 0xDC00 and self.s[self.i : self.i + 2] == "\\u":
                    low = int(self.s[self.i + 2 : self.i + 6], 16)
                    if 0xDC00 <= low < 0xE000:
                        self.i += 6
                        code = 0x10000 + ((code - 0xD800) << 10) + (low - 0xDC00)
                out.append(chr(code))
            else:
                raise Invalid("bad escape")

    def key(self) -> str:
        c = self.s[self.i : self.i + 1]
        if c == '"' or (c == "'" and self.lenient):
            return self.string(c)
        if not self.lenient:
            raise Invalid("unquoted key")
        start = self.i
        while self.i < len(self.s) and (self.s[self.i].isalnum() or self.s[self.i] in "_$"):
            self.i += 1
        if self.i == start:
            raise Invalid("bad key")
        return self.s[start : self.i]

    def value(self):
        self.ws()
        c = self.s[self.i : self.i + 1]
        if c == "{":
            self.i += 1
            pairs = []
            self.ws()
            if self.s[self.i : self.i + 1] == "}":
                self.i += 1
                return ("obj", pairs)
            while True:
                self.ws()
                k = self.key()
                self.ws()
                self.take(":")
                pairs.append((k, self.value()))
                self.ws()
                if self.s[self.i : self.i + 1] == ",":
                    self.i += 1
                    continue
                self.take("}")
                return ("obj", pairs)
        if c == "[":
            self.i += 1
            items = []
            self.ws()
            if self.s[self.i : self.i + 1] == "]":
                self.i += 1
                return ("arr", items)
            while True:
                items.append(self.value())
                self.ws()
                if self.s[self.i : self.i + 1] == ",":
                    self.i += 1
                    continue
                self.take("]")
                return ("arr", items)
        if c == '"' or (c == "'" and self.lenient):
            return ("str", self.string(c))
        for lit in ("true", "false", "null"):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return ("lit", lit)
        m = _NUMBER.match(self.s, self.i)
        if m and m.end() > self.i:
            self.i = m.end()
            return ("num", m.group(0))
        raise Invalid(f"unexpected {c!r}")


def _text(node) -> str:
    kind, v = node
    if kind == "str":
        return json.dumps(v, ensure_ascii=False)
    if kind in ("num", "lit"):
        return v
    if kind == "arr":
        return "[" + ",".join(_text(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _text(x) for k, x in v) + "}"


def object_pairs(text: str | None, lenient: bool = True):
    """The (key, node) pairs of a text that is exactly one JSON object, else None."""
    if text is None:
        return None
    p = _Parser(text, lenient)
    try:
        p.ws()
        if p.s[p.i : p.i + 1] != "{":
            return None
        node = p.value()
        p.ws()
        if p.i != len(p.s):
            return None
        return node[1]
    except (Invalid, IndexError, ValueError):
        return None


def value_text(node) -> str | None:
    kind, v = node
    if kind == "str":
        return v
    if kind == "lit" and v == "null":
        return None
    return _text(node)


def fields_from_pairs(pairs) -> dict[str, str | None]:
    out = {f: None for f in FIELDS}
    norm = {f.replace("_", "").lower(): f for f in FIELDS}
    for k, node in pairs:
        f = norm.get(k.replace("_", "").replace("-", "").lower())
        if f is not None:
            out[f] = value_text(node)
    return out


def parse_request(text: str | None) -> dict[str, str | None] | None:
    pairs = object_pairs(text)
    return None if pairs is None else fields_from_pairs(pairs)


def request_json(fields: dict) -> str:
    obj = {k: fields[k] for k in sorted(FIELDS) if fields.get(k) is not None}
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


def b64(content: bytes) -> str:
    return base64.b64encode(content).decode("ascii")


def envelope(content: bytes, fields: dict) -> str:
    return '{"base64File":' + json.dumps(b64(content)) + ',"wsBean":' + request_json(fields) + "}"


def strict_b64decode(text) -> bytes | None:
    if not isinstance(text, str) or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", text):
        return None
    data = text.rstrip("=")
    if len(data) % 4 == 1 or (len(data) != len(text) and len(text) % 4 != 0):
        return None
    try:
        return base64.b64decode(data + "=" * (-len(data) % 4), validate=True)
    except binascii.Error:
        return None


def md5(data: bytes | str | None) -> str | None:
    if data is None:
        return None
    if isinstance(data, str):
        data = data.encode("utf-8")
    return hashlib.md5(data).hexdigest()


def gate(ts: dt.datetime, hours=(22, 5)) -> tuple[bool, dt.datetime]:
    start, stop = hours
    admitted = ts.hour >= start or ts.hour < stop
    if admitted:
        return True, ts
    return False, ts.replace(hour=start, minute=0, second=0, microsecond=0)


def _t(fields: dict, key: str) -> str:
    return "null" if fields.get(key) is None else fields[key]


def archive_dir(fields: dict, day: str) -> str:
    return f"{_t(fields, 'host')}/{_t(fields, 'database')}/{_t(fields, 'schema')}/{day}/"


def archive_name(fields: dict) -> str | None:
    if fields.get("ws_c_nr") is None:
        return None
    parts = [_t(fields, k) for k in ("fbId", "schema", "t_c_stm", "t_c_baah")]
    return "&".join(parts + [fields["ws_c_nr"].replace("/", "#")])


def path_ok(rel_path: str | None) -> bool:
    """Writable: every segment at most 255 UTF-8 bytes and never climbing above the root."""
    if rel_path is None:
        return False
    depth = 0
    for seg in rel_path.split("/"):
        if len(seg.encode("utf-8")) > 255:
            return False
        if seg == "..":
            depth -= 1
            if depth < 0:
                return False
        elif seg not in ("", "."):
            depth += 1
    return True


def fold_escapes(text: str) -> str:
    """JSON text with the hex digits of `\\uXXXX` escapes lower-cased (both cases denote the same string)."""
    return re.sub(r"\\u[0-9A-Fa-f]{4}", lambda m: m.group(0).lower(), text)
