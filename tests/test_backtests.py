"""Backtest of recommendations and scores of a whole extraction, on rows made up for these tests."""

import random
from collections import Counter
from crawlens.operators.backtest import backtest, popular_entities

COUNTS = "site string, word string, entity_type string, n bigint"


def made_up_counts(seed, words):
    rnd = random.Random(seed)
    return [(f"s{i}", f"w{j}", kind, rnd.randint(1, 3)) for i in range(6) for j in range(words)
            for kind in ("PERSON", "é") if rnd.random() < 0.15 * i]


def test_backtest_equals_brute_force(spark):
    old, new = made_up_counts(1, 15), made_up_counts(2, 20)
    old += [("all", *pair, 1) for pair in sorted({row[1:3] for row in old})]
    listed = ["s1", "s3", "s5", "all"]
    sites = spark.createDataFrame([(s,) for s in listed], "site string")
    earlier, later = spark.createDataFrame(old, COUNTS), spark.createDataFrame(new, COUNTS)
    totals = Counter()
    for _, word, kind, n in old:
        totals[word, kind] += n
    mentions = lambda rows, site: {row[1:3] for row in rows if row[0] == site}
    popular, wanted, chosen = [], [], []
    for site in listed:
        candidates = sorted(set(totals) - mentions(old, site), key=lambda e: (-totals[e], e))
        picks, arrived = candidates[-4:], set(candidates) & mentions(new, site)
        popular += [(site, place, *e) for place, e in enumerate(candidates[:5], 1)]
        chosen += [(site, *e) for e in picks]
        wanted.append((site, len(candidates), len(arrived), len(arrived & set(picks)), len(arrived & set(candidates[:5]))))
    found = popular_entities(sites, earlier, 5)
    assert sorted(map(tuple, found.collect())) == sorted(popular)
    recommended = spark.createDataFrame(chosen, "site string, word string, entity_type string")
    assert sorted(map(tuple, backtest(sites, earlier, later, recommended, found).collect())) == sorted(wanted)
    assert ("all", 0, 0, 0, 0) in wanted and any(row[4] for row in wanted)
