"""Ratings, predictions, training curve, parameter sweep and new sites, on small counts."""

import os

import pytest
from pyspark.sql import functions as F

from crawlens.operators import mentions as M
from crawlens.operators import recommend as R
from crawlens.plans import jobs
from crawlens.plans import queries as Q
from crawlens.session import local_path, work_dir

MENTIONS = "site string, word string, entity_type string"
# Made-up counts: two sites with several names each, one without a site.
COUNTS = {("a.example", "Ada", "PERSON"): 3, ("a.example", "Oslo", "LOCATION"): 1, ("b.example", "Ada", "PERSON"): 2,
          ("b.example", "Ada", "LOCATION"): 1, (None, "Oslo", "LOCATION"): 4}


@pytest.fixture(scope="module")
def mentions(spark):
    return spark.createDataFrame([key for key, n in COUNTS.items() for _ in range(n)], MENTIONS)


def test_ratings_are_counts_with_dense_ids(mentions):
    _, _, _, rated = jobs.model_inputs(mentions)
    rows = rated.collect()
    assert {(r.site, r.word, r.entity_type): r.rating for r in rows} == {k: n for k, n in COUNTS.items() if k[0]}
    assert {r.site_id for r in rows} == {0, 1} and {r.entity_id for r in rows} == {0, 1, 2}
    assert len({(r.word, r.entity_type, r.entity_id) for r in rows}) == 3


def test_outputs_hold_every_pair_in_order_and_the_error(spark, mentions):
    out = work_dir(spark, "test_recommend")
    result = jobs.recommend_job(spark, mentions, out, ts=7)
    rows = result.predictions.collect()
    assert {(r.site, r.word, r.entity_type): r.n for r in rows} == {k: n for k, n in COUNTS.items() if k[0]}
    assert abs(result.mse - sum((r.n - r.prediction) ** 2 for r in rows) / len(rows)) < 1e-9
    folder = local_path(result.lines_path)
    lines = [line for part in sorted(os.listdir(folder)) if part.startswith("part-")
             for line in open(os.path.join(folder, part), encoding="utf-8").read().splitlines()]
    expected = sorted(rows, key=lambda r: (r.prediction, r.site, r.word, r.entity_type))
    assert lines == [f"(({r.word},{r.entity_type}),{r.site},{r.prediction})" for r in expected]
    assert spark.read.text(f"{out}/training-error7").first()[0] == f"{result.mse},4"


def test_training_curve_falls_and_ends_at_the_training_error(spark, sf_small):
    curve = Q.als_training_curve_query(spark, sf_small, iterations=3).orderBy("iteration").collect()
    assert [r.iteration for r in curve] == [1, 2, 3]
    assert all(b.objective <= a.objective * (1 + 1e-6) for a, b in zip(curve, curve[1:]))
    _, _, _, rated = jobs.model_inputs(Q._mentions(spark, sf_small))
    assert abs(R.mse(R.score(R.fit(rated, iterations=3), rated)).first().mse - curve[-1].mse) < 1e-6


def test_sweep_fits_better_with_less_regularization(spark, sf_small):
    rows = Q.als_reg_sweep_query(spark, sf_small, ranks=(5,), regs=(0.01, 1.0)).collect()
    error = {r.reg: r.train_mse for r in rows}
    assert len(rows) == 2 and error[0.01] < error[1.0] and all(r.test_rmse > 0 for r in rows)


def test_a_new_site_is_predicted_like_a_known_one_with_its_counts(spark, mentions):
    counts, sites, entities, rated = jobs.model_inputs(mentions)
    model = R.fit(rated)
    known = {(r.word, r.entity_type): r.prediction for r in R.score(model, rated.where("site = 'a.example'")).collect()}
    new = counts.where("site = 'a.example'").withColumn("site", F.lit("new.example"))
    unknown = spark.createDataFrame([("new.example", "Nobody", "PERSON", 5), ("other.example", "Ada", "PERSON", 9)],
                                    "site string, word string, entity_type string, n bigint")
    got = R.score_new_sites(model, entities, new.select(*M.KEY, "n").union(unknown)).collect()
    mine = {(r.word, r.entity_type): r.prediction for r in got if r.site == "new.example"}
    assert mine.keys() == known.keys() and len(got) == 3
    assert all(abs(mine[k] - known[k]) <= 1e-3 * abs(known[k]) for k in known)
