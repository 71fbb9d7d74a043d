"""Hand-written records: HTTP framing, headers, charsets, WARC framing.

All messages below are made up for the tests.
"""

import gzip
import hashlib
import os
import tempfile

import pytest

from crawlens.functions.urls import url_host
from crawlens.operators import records as W
from crawlens.schemas import WARC_RECORDS

HTML = "<html><body><p>café ok</p></body></html>"


def http(status_line, headers, body: bytes) -> bytes:
    head = status_line + "\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode("latin-1") + body


def chunked(body: bytes, size=7) -> bytes:
    out = b""
    for i in range(0, len(body), size):
        part = body[i:i + size]
        out += f"{len(part):x}\r\n".encode() + part + b"\r\n"
    return out + b"0\r\n\r\n"


CASES = {
    1: http("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", "999"),
                                ("Transfer-Encoding", "chunked")], chunked(HTML.encode())),
    2: http("HTTP/1.1 200 OK", [("content-type", "text/html"), ("Content-Encoding", "gzip")],
            gzip.compress(HTML.encode())),
    3: http("HTTP/1.1 404 Not Found", [("Content-Type", "text/html; charset=windows-1252")],
            HTML.encode("cp1252")),
    4: http("HTTP/1.1 200 OK", [("Content-Type", "Text/HTML")], HTML.encode()),
    5: http("HTTP/1.1 TWO-HUNDRED", [("Content-Type", "text/html")], HTML.encode()),
    6: http("HTTP/1.1 200 OK", [("Content-Type", "text/plain"), ("Content-Type", "text/html")], HTML.encode()),
    7: http("HTTP/1.1 200 OK", [("Content-Type", "text/html"), ("Content-Length", "5")], HTML.encode()),
    8: http("HTTP/1.1 200 OK", [("Content-Type", "text/html")], b"<p>bad \xff\xfe bytes</p>"),
    9: http("HTTP/1.1 200 OK", [("Content-Type", "text/html"), ("Transfer-Encoding", "chunked")],
            chunked(HTML.encode())[:20]),
    10: http("HTTP/1.1 200 OK", [("Content-Type", "text/html")],
             b'<meta charset="windows-1252"><p>caf\xe9</p>'),
    11: http("HTTP/1.1 200 OK", [("Content-Type", "application/xhtml+xml")], HTML.encode()),
}


@pytest.fixture(scope="module")
def responses(spark):
    rows = [("f", off, "response", f"id{off}", f"http://a.example/{off}", None,
             [("Content-Length", str(len(c)))], c) for off, c in CASES.items()]
    rows.append(rows[0])  # a record delivered twice
    return spark.createDataFrame(rows, WARC_RECORDS)


def test_parse_responses(responses):
    got = {r.record_offset: r for r in W.parse_responses(responses).collect()}
    assert len(got) == len(CASES)
    assert got[1].payload_sha1 == hashlib.sha1(HTML.encode()).hexdigest()  # chunking wins
    assert got[2].content_type == "text/html"  # lower-case header name
    assert got[3].status == 404
    assert got[5].error == "bad_status_line" and got[5].status is None and got[5].payload_length is None
    assert got[6].content_type == "text/plain"
    assert got[7].payload_length == 5
    assert got[9].payload_length < len(HTML.encode()) and got[9].error is None
    assert got[11].payload_length == len(HTML.encode())  # no length, no chunking: to the end


def test_html_pages(responses):
    got = {r.record_offset: r for r in W.html_pages(responses).collect()}
    assert set(got) == {1, 2, 3, 7, 8, 9, 10}
    assert got[1].html == HTML and got[2].html == HTML  # de-chunked; gzip inflated
    assert got[3].charset == "windows-1252" and got[3].html == HTML and got[3].status == 404
    assert "�" in got[8].html and got[8].charset == "utf-8"
    assert got[10].charset == "windows-1252" and "café" in got[10].html


def test_requests(spark):
    rows = [("f", 1, "request", "r1", "http://a.example/", None, [],
             http("GET /x HTTP/1.1", [("host", "a.example")], b"")),
            ("f", 2, "request", "r2", "http://a.example/", None, [],
             http("POST /form HTTP/1.1", [("Host", "a.example"), ("Content-Length", "7")], b"a=1&b=2extra")),
            ("f", 3, "request", "r3", "http://a.example/", None, [], b"nonsense\r\n\r\n")]
    got = {r.record_offset: r for r in W.parse_requests(spark.createDataFrame(rows, WARC_RECORDS)).collect()}
    assert (got[1].method, got[1].target, got[1].host, got[1].payload_length) == ("GET", "/x", "a.example", 0)
    assert (got[2].method, got[2].payload_length) == ("POST", 7)
    assert got[3].error == "bad_request_line" and got[3].method is None


def warc(headers, block: bytes) -> bytes:
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block


URLS = [
    ("http://WWW.Example.com:8080/a?b#c", "WWW.Example.com"),
    ("http://u:p@a.example.com/", "a.example.com"),
    ("http://a.example.com./", "a.example.com."),
    ("http://[::1]/", "[::1]"),
    ("http://a_b.example.com/", None),
    ("http://bücher.example/", None),
    ("http://a.example.com/x y", None),
    ("<http://a.example.com/>", None),
    ("dns:a.example.com", None),
]


def test_url_host(spark):
    df = spark.createDataFrame(URLS, "url string, expected string")
    for row in df.select("expected", url_host("url").alias("site")).collect():
        assert row.site == row.expected


def test_command_line_job(spark, capsys):
    """The whole job from a made-up archive folder, through the command line."""
    from crawlens.__main__ import main
    prefix = tempfile.mkdtemp(prefix="job-test-")
    os.makedirs(os.path.join(prefix, "crawl"))
    page = ("<html><body><article><p>On 2016-09-01 at 10:30 the analyst Ada Lovelace told the board "
            "of Acme Corp in Paris that sales rose 5 % to $ 300 over the quarter, which was more than "
            "the board had expected.</p></article></body></html>").encode()
    records = b""
    for n, host in enumerate(["a.example", "b.example", "a.example"]):
        msg = http("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8")], page)
        records += gzip.compress(warc([("WARC-Type", "response"), ("WARC-Target-URI", f"http://{host}/{n}"),
                                       ("Content-Length", str(len(msg)))], msg) + b"\r\n\r\n")
    with open(os.path.join(prefix, "crawl", "CC-0.warc.gz"), "wb") as fh:
        fh.write(records)
    spark.createDataFrame([("Ada Lovelace", "PERSON"), ("Acme Corp", "ORGANIZATION"), ("Paris", "LOCATION")],
                          "phrase string, entity_type string").write.parquet(os.path.join(prefix, "gazetteer.parquet"))
    assert main([prefix, "4"], spark=spark) == 0
    out = capsys.readouterr().out
    assert "Mean squared error" in out
    names = os.listdir(prefix)
    counts = [n for n in names if n.startswith("count-per-site")]
    preds = [n for n in names if n.startswith("predictions")]
    assert len(counts) == 1 and len(preds) == 1 and counts[0][len("count-per-site"):] == preds[0][len("predictions"):]
    lines = "".join(open(os.path.join(prefix, counts[0], p)).read()
                    for p in sorted(os.listdir(os.path.join(prefix, counts[0]))) if p.startswith("part-"))
    assert "((a.example,(Paris,LOCATION)),2)" in lines


def test_http_responses_table(responses):
    got = {r.record_offset: r for r in W.http_responses(responses).collect()}
    assert len(got) == len(CASES)
    assert got[1].payload == HTML.encode() and got[1].version == "HTTP/1.1" and got[1].reason == "OK"
    assert [h.name for h in got[1].http_headers] == ["Content-Type", "Content-Length", "Transfer-Encoding"]
    assert gzip.decompress(got[2].payload) == HTML.encode()  # content coding is kept
    assert got[3].status == 404 and got[3].reason == "Not Found"
    assert got[5].error == "bad_status_line" and got[5].payload is None
    assert got[7].payload == HTML.encode()[:5]
