"""Input made up to be damaged or unusual: nothing behind the damage is lost."""

import gzip
import io
import os

import pytest

from crawlens.functions.http import decode_text, inflate
from crawlens.operators.maintext import main_text
from crawlens.plans.merge import current, merge_crawl
from crawlens.session import local_path, work_dir


def record(body=b"body", length=None, extra=b""):
    length = len(body) if length is None else length
    return b"WARC/1.0\r\nWARC-Type: response\r\n" + extra + b"Content-Length: %s\r\n\r\n" % str(length).encode() + body + b"\r\n\r\n"


def test_all_gzip_members_of_a_payload():
    assert inflate(gzip.compress(b"one ") + gzip.compress(b"two"), "gzip") == b"one two"


@pytest.mark.parametrize("charset", ["undefined", "idna", "no-such", "a\0b", "utf-8"])
def test_unusable_charsets_fall_back(charset):
    assert decode_text("é".encode(), charset) == "é"


@pytest.mark.parametrize("element", ["head", "nav", "footer", "aside"])
def test_unclosed_elements_keep_the_article(spark, element):
    text = "This sentence belongs to the article and is long enough to be taken for content by any rule. " * 4
    html = f"<html><{element}><title>t</title><body><article><p>{text}</p><p>{text}</p></article></body></html>"
    row = main_text(spark.createDataFrame([("1", "u", html)], "page_id string, url string, html string")).first()
    assert text.strip() in " ".join(row.text.split())


def test_merge_can_be_repeated_after_a_stop(spark, monkeypatch):
    table = work_dir(spark, "stopped_merge")
    counts = spark.createDataFrame([("s", "w", "PERSON", 2)], "site string, word string, entity_type string, n bigint")
    with monkeypatch.context() as patched:
        patched.setattr("crawlens.plans.merge.write_marker", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            merge_crawl(spark, table, "c1", counts)
    assert current(spark, table).count() == 0
    assert merge_crawl(spark, table, "c1", counts) and not merge_crawl(spark, table, "c1", counts)
    assert [r.n for r in current(spark, table).collect()] == [2]
    assert not [f for f in os.listdir(f"{local_path(table)}/_commits") if f.startswith(".") and not f.endswith(".crc")]
