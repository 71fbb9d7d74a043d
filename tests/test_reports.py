"""Reports on tagged tokens against their reference SQL, also on tables with odd rows."""

import datetime as dt

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from crawlens.operators.records import untagged_pages
from crawlens.operators.reports import full_name_counts
from crawlens.plans import queries as Q
from crawlens.plans import reference_sql as S

REPORTS = [
    (Q.full_name_counts_query, S.FULL_NAME_COUNTS),
    (Q.trending_entities_query, S.TRENDING_ENTITIES),
    (Q.distinctive_site_entities_query, S.DISTINCTIVE_SITE_ENTITIES),
    (Q.mention_contexts_query, S.MENTION_CONTEXTS),
    (Q.entity_spelling_variants_query, S.ENTITY_SPELLING_VARIANTS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_report_matches_sql(spark, data_root, folder, query, sql):
    assert_same(query(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def test_pages_without_tokens_are_listed_once(spark):
    now, later = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    html, text = (b"HTTP/1.1 200 OK\r\ncontent-type: %s\r\n\r\n<p>x" % kind for kind in (b"text/html", b"text/plain"))
    rows = [("f", 0, "response", "http://a.example/", now, html), ("f", 1, "response", "http://a.example/", later, html),
            ("f", 1, "response", "http://a.example/", later, html), ("f", 2, "response", "http://b.example/", None, html),
            ("f", 3, "response", "http://c.example/", now, text), ("f", 4, "request", "http://c.example/", now, html),
            ("f", 5, "response", None, now, html), ("f", 6, "response", "http://d.example/", now, b"oops")]
    records = spark.createDataFrame(rows, "file_path string, record_offset bigint, warc_type string, target_uri string, "
                                          "warc_date timestamp, content binary")
    tokens = spark.createDataFrame([("http://a.example/", now)] * 2, "page_url string, fetched_at timestamp")
    assert sorted(r.record_offset for r in untagged_pages(records, tokens).collect()) == [1, 2]


def test_tokens_are_dealt_out_before_they_are_sorted(spark):
    tokens = spark.createDataFrame([("http://a.test/", "c", 1, 0, i, w, t) for i, w, t in [(0, "Ada", "PERSON"), (1, "Byron", "PERSON"), (1, "Byron", None)]],
                                   "page_url string, crawl string, at long, sent int, pos int, word string, tag string")
    names = full_name_counts(tokens.withColumn("fetched_at", F.timestamp_seconds("at")))
    assert [r.name for r in names.collect()] == ["Ada Byron"]
    scan_side = names._jdf.queryExecution().sparkPlan().toString().rsplit("REPARTITION_BY_COL", 1)
    assert len(scan_side) == 2 and "Aggregate" not in scan_side[1] and "Sort" not in scan_side[1]
