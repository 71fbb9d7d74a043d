"""Revisits, site templates, repeated deliveries, rolling reach and resampling, on rows made up for these tests."""

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlens.operators.reach import daily_sites, rolling_reach
from crawlens.operators.resampling import mean_interval
from crawlens.operators.revisits import resolve_revisits
from crawlens.operators.templates import remove_templates
from crawlens.plans.deliveries import deliver, delivered_counts
from crawlens.session import work_dir

START = dt.datetime(2026, 3, 1, 23, 30)


def test_revisits_take_the_latest_earlier_capture(spark):
    rnd = random.Random(1)
    when = lambda: START + dt.timedelta(minutes=rnd.choice([0, 1, 29, 30, 31, 90, 600, 5000]))
    captures = [(f"f{rnd.randint(0, 3)}", rnd.randint(0, 9), when(), rnd.choice("aaaaab")) for _ in range(60)]
    asked = [(i, when() - dt.timedelta(minutes=rnd.randint(0, 2)), rnd.choice(["a", "b", "c", None])) for i in range(80)] + [(80, None, "a")]
    found = resolve_revisits(spark.createDataFrame(asked, "id int, warc_date timestamp, digest string"),
                             spark.createDataFrame(captures + captures[:9], "file_path string, record_offset bigint, warc_date timestamp, digest string"))
    expected = []
    for i, date, digest in asked:
        known = [c for c in captures if c[3] == digest and date and c[2] <= date]
        source = min(known, key=lambda c: (-c[2].timestamp(), c[0], c[1]))[:3] if known else (None, None, None)
        expected.append((i, date, digest, *source))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


BLOCKS = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)(?=[\s/>]|\Z).*?(?:</\1(?=[\s/>]|\Z)[^>]*>?|\Z)|<[A-Za-z/!][^>]*>?", re.S | re.I)


def test_templates_are_what_most_pages_repeat(spark):
    rnd = random.Random(2)
    pieces = ["<nav>Home \t news</nav>", "<!-- > note -->", "<SCRIPT>if (a<b) '</p>'</script >", "<style\n>x</style>", "a < b", "<p>Own {i}", "<b>&amp;</b>",
              "<scripty>kept</scripty>", "  \n ", "<footer>All rights</footer>", "<!doctype html>", "x<1y"]
    rows = []
    for i in range(60):
        site = rnd.choice(["a.example", "a.example", "b.example", "c_d.example"])
        html = "".join(rnd.choices(pieces, k=8)).format(i=i) + rnd.choice(["", "", "<!-- open", "<script>open", "<p open"])
        rows.append((i, f"http://{site}/{i}", html))
    rows += [(60, "http://b.example/", None), (61, "http://once.example/", "<p>one</p>")]
    blocks = {i: [b for b in (" ".join(re.split(r"[\x09-\x0D\x20]+", p)).strip(" ") for p in _split(html)) if b] for i, _, html in rows}
    on, pages = defaultdict(Counter), Counter()
    site_of = {i: None if "_" in url else url.split("/")[2] for i, url, _ in rows}
    for i, found in blocks.items():
        pages[site_of[i]] += 1
        on[site_of[i]].update(set(found))
    expected = []
    for i, found in blocks.items():
        site = site_of[i]
        kept = [b for b in found if site is None or on[site][b] < 3 or 2 * on[site][b] <= pages[site]]
        expected.append((i, site, len(found), len(found) - len(kept), "\n".join(kept)))
    df = spark.createDataFrame(rows, "id int, url string, html string")
    got = sorted(map(tuple, remove_templates(df, ["id"]).collect()))
    assert got == sorted(expected) and sum(r[3] for r in got) > 50


def _split(html):
    at = 0
    for m in BLOCKS.finditer(html or ""):
        yield html[at:m.start()]
        at = m.end()
    yield (html or "")[at:]


def test_markup_of_any_length(spark):
    html = "<p>a</p>" + "<!--" + "x" * 200_000 + "--><script>" + "y<" * 100_000 + "</script>" + "<b " + "z" * 200_000 + ">end"
    assert remove_templates(spark.createDataFrame([(1, "http://a.example/", html)], "id int, url string, html string"), ["id"]).first().text == "a\nend"


def test_deliveries_equal_a_fresh_count(spark):
    table, rnd, last = work_dir(spark, "deliveries"), random.Random(3), {}
    schema = "site string, word string, entity_type string, n bigint"
    make = lambda size: [(rnd.choice(["s1", "s2", None]), f"w{i}", "PERSON", rnd.randint(1, 5)) for i in rnd.sample(range(60), size)]
    for crawl, rows in [("a", make(40)), ("b", make(40)), ("a", make(30)), ("c", []), ("b", [])]:
        deliver(spark, table, crawl, spark.createDataFrame(rows, schema), 8)
        last[crawl] = rows
        n, crawls = Counter(), Counter()
        for row in (row for rows in last.values() for row in rows):
            n[row[:3]] += row[3]
            crawls[row[:3]] += 1
        assert {tuple(r[:3]): tuple(r[3:]) for r in delivered_counts(spark, table).collect()} == {k: (n[k], crawls[k]) for k in n}
    assert deliver(spark, table, "a", spark.createDataFrame(last["a"], schema), 8) == []
    one = [*last["a"][1:], (*last["a"][0][:3], 99)]
    assert len(deliver(spark, table, "a", spark.createDataFrame(one, schema), 8)) == 1


def test_rolling_reach_is_close_to_exact(spark):
    rnd = random.Random(4)
    rows = [(f"http://s{int(rnd.paretovariate(.6)) % 3000}.example/", dt.datetime(2026, 3, 1) + dt.timedelta(hours=rnd.randint(0, 400)), rnd.choice("aaab"), "PERSON")
            for _ in range(20_000)]
    rows += [("no host", dt.datetime(2026, 3, 2), "nowhere", "DATE"), ("http://s1.example/", dt.datetime(2026, 3, 3), "x", "O"), ("http://s1.example/", dt.datetime(2026, 3, 3), "x", None)]
    df = spark.createDataFrame(rows + rows[:500], "page_url string, fetched_at timestamp, word string, tag string")
    exact, last = defaultdict(set), max(r[1] for r in rows).date()
    for url, at, word, tag in rows:
        for ahead in range(7):
            if tag not in ("O", None) and (day := at.date() + dt.timedelta(ahead)) <= last:
                exact[word, tag, day] |= {url} - {"no host"}
    found = {(r.word, r.entity_type, r.day): r.sites_estimate for r in rolling_reach(daily_sites(df)).collect()}
    assert found.keys() == exact.keys()
    errors = [abs(found[k] - len(v)) / max(1, len(v)) for k, v in exact.items()]
    assert max(errors) < .15 and np.mean(np.array(errors) < .05) >= .95
    assert found["nowhere", "DATE", dt.date(2026, 3, 2)] == 0


@pytest.mark.parametrize("spread", [0.5, 1.5])
def test_interval_equals_plain_resampling(spark, spread):
    rng = np.random.default_rng(5)
    values = rng.lognormal(0, spread, 3000)
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(values)] + [(-1, None)], "id int, x double").repartition(5)
    row = mean_interval(df, "x", ["id"]).first()
    plain = np.percentile([values[rng.integers(0, 3000, 3000)].mean() for _ in range(10_000)], [2.5, 97.5])
    assert row.n == 3000 and abs(row["mean"] - values.mean()) < 1e-9
    assert np.abs(np.array([row.low, row.high]) - plain).max() < .1 * (plain[1] - plain[0])
    same = mean_interval(df.where("x is not null").withColumn("x", F.lit(0.1)), "x", ["id"]).first()
    assert abs(same.low - .1) < 1e-7 and abs(same.high - .1) < 1e-7
    assert tuple(mean_interval(df.limit(0), "x", ["id"]).first()) == (0, None, None, None)
