"""HTTP message parsing.

Status line and headers are parsed with built-in expressions inside the JVM:
the head of the message (up to the first empty line) is a short prefix of the
record, and everything derived from it stays in whole-stage code.  Only the
payload needs Python: de-chunking, inflating and charset decoding are done by
the small Arrow-batched helpers at the end of this module, which receive the
framing decisions (chunked or not, declared length) as columns.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRLF = "\r\n"
STATUS_LINE = r"^HTTP/[0-9]\.[0-9] ([0-9]{3}) "
STATUS_PARTS = r"^(HTTP/[0-9]\.[0-9]) ([0-9]{3}) (.*)$"
REQUEST_LINE = r"^(\S+) (\S+) HTTP/[0-9]\.[0-9]$"
ENTITY_METHODS = ["POST", "PUT", "PATCH"]


def message_head(content: Column | str) -> Column:
    """The start line and header lines of an HTTP message (as text)."""
    col = F.col(content) if isinstance(content, str) else content
    return F.substring_index(col.cast("string"), CRLF + CRLF, 1)


def head_lines(head: Column) -> Column:
    return F.split(head, CRLF)


def start_line(head: Column) -> Column:
    return F.get(head_lines(head), 0)


def header_fields(head: Column) -> Column:
    """Header lines as ``array<struct<name, value>>``, in message order."""
    lines = head_lines(head)
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    with_colon = F.filter(rest, lambda line: F.instr(line, ":") > 0)
    return F.transform(with_colon, lambda line: F.struct(
        F.trim(F.substring_index(line, ":", 1)).alias("name"),
        F.trim(F.substring(line, F.instr(line, ":") + 1, F.lit(1 << 30))).alias("value")))


def first_header(headers: Column, name: str) -> Column:
    """Value of the first header called ``name`` (compared without case)."""
    lname = name.lower()
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == F.lit(lname)), 0)["value"]


def last_header(headers: Column, name: str) -> Column:
    lname = name.lower()
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == F.lit(lname)), F.lit(-1))["value"]


def any_header_contains(headers: Column, name: str, text: str) -> Column:
    lname = name.lower()
    return F.exists(headers, lambda h: (F.lower(h["name"]) == F.lit(lname))
                    & F.lower(h["value"]).contains(text))


def status_code(head: Column) -> Column:
    """The 3-digit status of a valid status line, else null."""
    code = F.regexp_extract(start_line(head), STATUS_LINE, 1)
    return F.when(code != "", code.cast("int"))


def charset_param(content_type: Column) -> Column:
    """Lower-cased value of a ``charset=`` parameter, else null."""
    raw = F.lower(F.trim(F.regexp_extract(content_type, r"(?i)charset=([^;]*)", 1)))
    return F.when(content_type.rlike(r"(?i)charset=") & (raw != ""), raw)


def media_type(content_type: Column) -> Column:
    return F.trim(F.substring_index(content_type, ";", 1))


def declared_length(value: Column) -> Column:
    n = F.trim(value).try_cast("bigint")
    return F.when(n >= 0, n)


# -- payload helpers, run in Python workers on Arrow batches ------------------

_META_CHARSET = re.compile(rb"""<meta[^>]*?charset\s*=\s*["']?\s*([A-Za-z0-9_.:\-]+)""", re.I)


def body_of(message: bytes) -> bytes:
    cut = message.find(b"\r\n\r\n")
    return b"" if cut < 0 else message[cut + 4:]


def dechunk(body: bytes) -> bytes:
    """Chunked transfer decoding; bytes missing at the end shorten the payload."""
    out = bytearray()
    pos = 0
    size_line = re.compile(rb"[ \t]*([0-9A-Fa-f]+)")
    while pos < len(body):
        eol = body.find(b"\r\n", pos)
        line = body[pos:] if eol < 0 else body[pos:eol]
        match = size_line.match(line)
        if not match:
            break
        size = int(match.group(1), 16)
        if size == 0 or eol < 0:
            break
        start = eol + 2
        out += body[start:start + size]
        pos = start + size + 2
    return bytes(out)


def payload_of(message: bytes, chunked: bool, length) -> bytes:
    body = body_of(message)
    if chunked:
        return dechunk(body)
    if length is not None and not pd.isna(length):
        return body[:int(length)]
    return body


def _gunzip(data: bytes) -> bytes:
    """All gzip members of ``data``; a cut or damaged later member ends the text there."""
    out = b""
    while data:
        member = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            out += member.decompress(data)
        except zlib.error:
            if not out:
                raise
            break
        data = member.unused_data
    return out


def inflate(data: bytes, encoding) -> bytes:
    enc = (encoding or "").strip().lower()
    try:
        if enc in ("gzip", "x-gzip"):
            return _gunzip(data)
        if enc == "deflate":
            try:
                return zlib.decompressobj().decompress(data)
            except zlib.error:
                return zlib.decompressobj(-zlib.MAX_WBITS).decompress(data)
    except zlib.error:
        return data
    return data


def sniff_charset(data: bytes):
    match = _META_CHARSET.search(data[:1024])
    return match.group(1).decode("ascii").lower() if match else None


def decode_text(data: bytes, charset: str) -> str:
    try:
        return data.decode(charset, errors="replace")
    except (LookupError, ValueError):  # unknown names, and names of codecs that do not decode pages
        return data.decode("utf-8", errors="replace")


PAYLOAD_STATS = T.StructType([
    T.StructField("payload_length", T.LongType()),
    T.StructField("payload_sha1", T.StringType()),
])

DECODED = T.StructType([
    T.StructField("charset", T.StringType()),
    T.StructField("html", T.StringType()),
])


@F.pandas_udf(PAYLOAD_STATS)
def payload_stats(content: pd.Series, chunked: pd.Series, length: pd.Series) -> pd.DataFrame:
    """Length and SHA-1 of the de-framed payload (the payload stays in Python)."""
    lengths, digests = [], []
    for msg, ch, ln in zip(content, chunked, length):
        payload = payload_of(bytes(msg), bool(ch), ln)
        lengths.append(len(payload))
        digests.append(hashlib.sha1(payload).hexdigest())
    return pd.DataFrame({"payload_length": lengths, "payload_sha1": digests})


@F.pandas_udf(T.StringType())
def payload_digest(content: pd.Series, chunked: pd.Series, length: pd.Series) -> pd.Series:
    """SHA-1 of the de-framed payload as archives record it: ``sha1:`` and base 32."""
    return pd.Series(["sha1:" + base64.b32encode(hashlib.sha1(payload_of(bytes(m), bool(c), n)).digest()).decode("ascii")
                      for m, c, n in zip(content, chunked, length)], dtype=object)


@F.pandas_udf(T.BinaryType())
def payload_bytes(content: pd.Series, chunked: pd.Series, length: pd.Series) -> pd.Series:
    """The de-framed payload itself (Content-Encoding is not undone)."""
    return pd.Series([payload_of(bytes(m), bool(c), n) for m, c, n in zip(content, chunked, length)])


@F.pandas_udf(T.LongType())
def payload_length(content: pd.Series, chunked: pd.Series, length: pd.Series) -> pd.Series:
    return pd.Series([len(payload_of(bytes(m), bool(c), n)) for m, c, n in zip(content, chunked, length)])


@F.pandas_udf(DECODED)
def decode_payload(content: pd.Series, chunked: pd.Series, length: pd.Series,
                   encoding: pd.Series, charset: pd.Series) -> pd.DataFrame:
    """Inflate and decode the payload: header charset, else meta, else UTF-8."""
    names, texts = [], []
    for msg, ch, ln, enc, cs in zip(content, chunked, length, encoding, charset):
        data = inflate(payload_of(bytes(msg), bool(ch), ln), enc)
        name = cs if isinstance(cs, str) and cs else (sniff_charset(data) or "utf-8")
        names.append(name)
        texts.append(decode_text(data, name))
    return pd.DataFrame({"charset": names, "html": texts})
