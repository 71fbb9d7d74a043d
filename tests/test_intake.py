"""What becomes of archived records: intake report, payload digests, copies, header names."""

import base64
import hashlib

from pyspark.sql import Observation

from crawlens.operators import records as W

SCHEMA = ("file_path string, record_offset bigint, warc_type string, target_uri string, "
          "warc_headers array<struct<name:string,value:string>>, content binary")
ARCHIVE = "/crawls/one/CC-1.warc.gz"


def _message(body, content_type="text/html", extra=""):
    return f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{extra}\r\n".encode() + body


def _digest(body):
    return "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()


def _records(spark, *rows):
    """Rows of (type, uri, digest, content), numbered by offset; every record is delivered twice."""
    made = [(ARCHIVE, i, kind, uri, [("Warc-Payload-Digest", digest)] if digest else [("X", " "), ("X", "1")], content)
            for i, (kind, uri, digest, content) in enumerate(rows)]
    return spark.createDataFrame(made * 2, SCHEMA)


def test_intake_counts_each_record_once(spark):
    records = _records(spark, (None, None, None, b""), ("request", "u", None, b""), ("response", None, None, b""),
                       ("response", "u", None, b"nonsense"), ("response", "u", None, _message(b"", "image/png")),
                       ("response", "u", None, _message(b"x")), ("response", "u", None, _message(b"y")))
    listing = spark.createDataFrame([(p,) for p in [
        ARCHIVE, ARCHIVE, "/crawls/one/CC-2.warc.gz", "/crawls/one/deep/CC-3", "/crawls/two/other", "/else/three/CC-4"]], "path string")
    rows = {r.crawl: tuple(r)[1:] for r in W.intake_report(listing, records, "/crawls").collect()}
    assert rows == {"one": (2, 1, 7, 1, 1, 1, 1, 1, 2), "two": (0,) * 9}


def test_damaged_payloads(spark):
    body = b"some text"
    chunked = _message(b"4\r\nsome\r\n5\r\n text\r\n0\r\n\r\n", extra="Transfer-Encoding: chunked\r\n")
    records = _records(spark, ("response", "u", _digest(body), _message(body)), ("response", "u", _digest(body).lower(), chunked),
                       ("response", "u", None, _message(body)), ("response", "u", "md5:abc", _message(body)),
                       ("response", "u", _digest(body), b"nonsense"), ("response", "u", _digest(b"else"), _message(body)),
                       ("request", "u", None, b""))
    rows = {r.record_offset: (r.problem, r.actual) for r in W.damaged_payloads(records).collect()}
    assert rows == {2: ("no_digest", None), 3: ("unknown_digest", None), 4: ("bad_http", None), 5: ("mismatch", _digest(body))}


def test_copies_are_neither_decoded_nor_counted_twice(spark):
    seen = Observation("pages")
    records = _records(spark, ("response", "u", None, _message(b"<p>a")), ("response", "u", None, _message(b"", "image/png")))
    assert [r.html for r in W.html_pages(records, seen).collect()] == ["<p>a"]
    assert seen.get == {"html": 1, "not_html": 1}


def test_header_names_repeated_in_a_record(spark):
    records = _records(spark, ("response", "u", None, b""), ("response", "u", None, b""))
    assert [tuple(r) for r in W.header_profile(records).collect()] == [("response", "X", 2, 4, 2)]
