"""Top entities and nearest entities against brute force, on vectors made up for these tests."""

import random

import numpy as np
import pytest

from crawlens.operators import neighbours as N
from crawlens.operators import recommend as R
from crawlens.operators.mentions import KEY


def made_up_vectors(n, seed, size=4):
    """Clustered vectors with repeated, parallel and zero ones."""
    rnd = random.Random(seed)
    middles = [[rnd.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    out = [[float(np.float32(x + rnd.gauss(0, .1))) for x in rnd.choice(middles)] for _ in range(n)]
    for i in range(0, n - 3, 17):
        out[i + 1], out[i + 2] = out[i], [2 * x for x in out[i]]
    out[5] = [0.0] * size
    return out


@pytest.fixture(scope="module")
def entities(spark):
    rows = [(f"w{i % 150}", ["PERSON", "é", "LOCATION"][i // 150], v) for i, v in enumerate(made_up_vectors(400, 1))]
    return rows, spark.createDataFrame(rows, "word string, entity_type string, v array<float>").repartition(3).cache()


@pytest.mark.parametrize("block,chunk", [(50, 3), (10_000, 500)])
def test_recommendations_equal_brute_force(spark, entities, monkeypatch, block, chunk):
    monkeypatch.setattr(N, "BLOCK_ROWS", block)
    monkeypatch.setattr(N, "CHUNK_ROWS", chunk)
    rows, df = entities
    rnd = random.Random(2)
    sites = [(f"s{i}", v) for i, v in enumerate(made_up_vectors(12, 3))]
    known = {(site, word, kind) for site, _ in sites[:-1] for word, kind, _ in rnd.sample(rows, 100)}
    known |= {("s0", word, kind) for word, kind, _ in rows[4:]} | {("unlisted", "w1", "PERSON")}
    found = N.recommend_entities(spark.createDataFrame(sites, "site string, v array<float>"), df,
                                 spark.createDataFrame(sorted(known), "site string, word string, entity_type string"), 10)
    expected = []
    for site, v in sites:
        scored = []
        for word, kind, w in rows:
            if (site, word, kind) not in known:
                total = np.float32(0)
                for a, b in zip(v, w):
                    total += np.float32(a) * np.float32(b)
                scored.append((-float(total), word, kind))
        expected += [(site, i, word, kind, -s) for i, (s, word, kind) in enumerate(sorted(scored)[:10], 1)]
    got = sorted(map(tuple, found.collect()))
    assert got == sorted(expected)
    assert sum(row[0] == "s0" for row in got) == 4


@pytest.mark.parametrize("pivots,block", [(1, 1000), (8, 30), (64, 1000), (1000, 5)])
def test_nearest_entities_equal_brute_force(spark, entities, pivots, block):
    rows, df = entities
    asked = [rows[i][:2] for i in range(0, 400, 9)] + [rows[5][:2], rows[0][:2], ("unknown", "PERSON"), ("w1", None)]
    found = N.nearest_entities(df, spark.createDataFrame(asked, "word string, entity_type string"), 5, pivots, block).collect()
    unit = {(w, t): np.array(v) / np.linalg.norm(v) for w, t, v in rows if any(v)}
    wanted = {pair for pair in asked if pair in unit}
    assert {(r.word, r.entity_type) for r in found} == wanted and len(found) == 5 * len(wanted)
    for pair in wanted:
        best = sorted((float(unit[pair] @ u) for other, u in unit.items() if other != pair), reverse=True)[:5]
        got = sorted((r for r in found if (r.word, r.entity_type) == pair), key=lambda r: r.place)
        assert [r.place for r in got] == [1, 2, 3, 4, 5]
        assert np.allclose([r.similarity for r in got], best, atol=1e-12)
        for r in got:
            assert (r.other_word, r.other_type) != pair and abs(unit[pair] @ unit[r.other_word, r.other_type] - r.similarity) < 1e-12
        order = [(-r.similarity, r.other_word, r.other_type) for r in got]
        assert order == sorted(order)


def test_scores_are_the_model_s_predictions(spark):
    rnd = random.Random(4)
    counts = spark.createDataFrame([(f"s{i}", f"w{j}", "PERSON", rnd.randint(1, 9)) for i in range(8) for j in range(20) if rnd.random() < .6],
                                   "site string, word string, entity_type string, n bigint")
    sites, entities = R.site_index(counts), R.entity_index(counts)
    model = R.fit(R.ratings(counts, sites, entities), iterations=3)
    top = N.recommend_entities(R.site_vectors(model, sites), R.entity_vectors(model, entities), counts, 3)
    pairs = top.join(sites, "site").join(entities, ["word", "entity_type"])
    rows = R.score(model, pairs).collect()
    assert len(rows) == 24 and all(r.score == r.prediction for r in rows)
    assert top.join(counts, KEY).count() == 0
