"""Factor model laws and the exact text output formats, on small made-up input."""

import os

from pyspark.sql import functions as F

from crawlens.operators import mentions as M
from crawlens.operators import recommend as R
from crawlens.plans import jobs
from crawlens.session import work_dir
from crawlens.sources.sinks import prediction_line

# Tagged sentences of four made-up pages; unmarked tokens are O.
GOLDEN = [
    ("http://a.example.com/1", "Ada/PERSON visited Paris/LOCATION . Paris/LOCATION was warm ."),
    ("http://a.example.com/2", "Paris/PERSON left Paris/LOCATION ."),
    ("https://b.example.org/x", "New/LOCATION York/LOCATION is not Paris/LOCATION . New/LOCATION York/LOCATION grew ."),
    ("http://c.example.net/", "nothing here ."),
]


def golden_tokens(spark):
    rows = []
    for url, text in GOLDEN:
        for pos, tok in enumerate(text.split()):
            word, _, tag = tok.partition("/")
            rows.append((url, "C", "2026-01-01 00:00:00", 0, pos, word, tag or "O"))
    df = spark.createDataFrame(rows, "page_url string, crawl string, fetched_at string, sent int, pos int, word string, tag string")
    return df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))


def test_golden_counts_and_lines(spark):
    out = work_dir(spark, "golden")
    result = jobs.tagged_counts_job(spark, golden_tokens(spark), out, ts=123)
    ranked = [(r.site, r.word, r.entity_type, r.n) for r in result.counts.orderBy("rank").collect()]
    assert ranked == [("a.example.com", "Paris", "LOCATION", 3), ("b.example.org", "New", "LOCATION", 2),
                      ("b.example.org", "York", "LOCATION", 2), ("a.example.com", "Ada", "PERSON", 1),
                      ("a.example.com", "Paris", "PERSON", 1), ("b.example.org", "Paris", "LOCATION", 1)]
    path = result.lines_path
    assert path.endswith("/count-per-site123")
    local = path[len("file:"):] if path.startswith("file:") else path
    parts = sorted(p for p in os.listdir(local) if p.startswith("part-"))
    lines = [ln for p in parts for ln in open(os.path.join(local, p), encoding="utf-8").read().splitlines()]
    assert lines[0] == "((a.example.com,(Paris,LOCATION)),3)" and len(lines) == 6


def test_prediction_line_format(spark):
    df = spark.createDataFrame([("a.example.com", "Paris", "PERSON", 0.5)],
                               "site string, word string, entity_type string, prediction double")
    assert df.select(prediction_line()).first()[0] == "((Paris,PERSON),a.example.com,0.5)"


def test_constant_matrix_closed_form(spark):
    rows = [(s, e, 4.0) for s in range(3) for e in range(4)]
    rated = spark.createDataFrame(rows, "site_id int, entity_id int, rating double")
    model = R.fit(rated)
    scored = R.score(model, rated).collect()
    assert all(abs(r.prediction - 3.0) < 0.01 for r in scored)
    assert abs(R.mse(R.score(model, rated)).first().mse - 1.0) < 0.02


def test_lower_reg_fits_better(spark):
    mentions = M.entity_mentions(golden_tokens(spark))
    _, _, _, rated = jobs.model_inputs(mentions)
    strong = R.mse(R.score(R.fit(rated, reg=1.0), rated)).first().mse
    weak = R.mse(R.score(R.fit(rated, reg=0.01), rated)).first().mse
    assert weak <= strong


def test_no_pairs_gives_null_mse(spark):
    empty = golden_tokens(spark).where("false")
    result = jobs.recommend_job(spark, M.entity_mentions(empty), None)
    assert result.pairs == 0 and result.mse is None and result.predictions.count() == 0


def test_line_order_across_part_files(spark, sf_small):
    from crawlens.sources.tables import read_table
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tokens = read_table(spark, sf_small, "tagged_tokens")
        result = jobs.tagged_counts_job(spark, tokens, work_dir(spark, "order"))
        local = result.lines_path[len("file:"):] if result.lines_path.startswith("file:") else result.lines_path
        parts = sorted(p for p in os.listdir(local) if p.startswith("part-"))
        assert len(parts) > 1
        lines = [ln for p in parts for ln in open(os.path.join(local, p), encoding="utf-8").read().splitlines()]
        from crawlens.sources.sinks import count_line
        expected = [r.line for r in result.counts.select(count_line().alias("line"), "rank").orderBy("rank").collect()]
        assert lines == expected
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_drop_failed_counts_rejects(spark):
    from pyspark.sql import Observation
    from crawlens.plans.pipeline import articles
    # Made-up pages: one article, one page of navigation only, one missing body.
    pages = spark.createDataFrame([
        ("1", "http://a.example/1", "<html><body><article><p>" + "word " * 30 + "</p></article></body></html>"),
        ("2", "http://a.example/2", "<html><body><nav><a href='/'>home</a></nav></body></html>"),
        ("3", "http://a.example/3", None)], "page_id string, url string, html string")
    seen = Observation("pages")
    got = {r.page_id: r.text for r in articles(pages, observation=seen).collect()}
    assert set(got) == {"1", "2"} and got["2"] == "" and got["1"].startswith("word")
    assert seen.get == {"dropped": 1, "kept": 2}
