"""The batch jobs: tagged tokens to counts, and counts to a factor model.

``tagged_counts_job`` and ``recommend_job`` are the two halves of the whole
crawl job; the full archive and page pipelines feed them.  Outputs of one run
share one epoch-seconds suffix under an output prefix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.operators import mentions as M
from crawlens.operators import recommend as R
from crawlens.plans.checkpoints import checkpointed
from crawlens.schemas import MENTIONS
from crawlens.session import durable, epoch_seconds
from crawlens.sources.sinks import count_line, prediction_line, write_lines
from crawlens.operators.numbering import number_rows


@dataclass
class CountsResult:
    counts: DataFrame          # site, word, entity_type, n, rank
    lines_path: str
    reused_checkpoint: bool


@dataclass
class RecommendResult:
    predictions: DataFrame     # site, word, entity_type, n, prediction
    mse: float | None
    pairs: int
    lines_path: str | None


def mentions_checkpoint(spark: SparkSession, tokens: DataFrame, folder: str) -> tuple[DataFrame, bool]:
    """Mentions (site, word, entity_type) stored durably; reused on restart."""
    return checkpointed(spark, folder, lambda: M.entity_mentions(tokens), MENTIONS)


def tagged_counts_job(spark: SparkSession, tokens: DataFrame, out_prefix: str,
                      ts: int | None = None, checkpoint: str | None = None) -> CountsResult:
    """Count each site's mentions of each entity and write count-per-site<ts>.

    With ``checkpoint`` the mentions are written there first and counting
    reads them back, so a restarted run skips extraction.
    """
    ts = ts if ts is not None else epoch_seconds()
    if checkpoint:
        mentions, reused = mentions_checkpoint(spark, tokens, checkpoint)
    else:
        mentions, reused = M.entity_mentions(tokens), False
    ranked = M.rank_counts(M.site_entity_counts(mentions))
    path = f"{out_prefix.rstrip('/')}/count-per-site{ts}"
    write_lines(ranked, count_line(), path)
    return CountsResult(ranked, path, reused)


def model_inputs(mentions: DataFrame):
    """Counts, dictionaries and ratings of the factor model.

    Counts are computed once and stored; the dictionaries and ratings are
    derived from them, so the mentions are read a single time.
    """
    counts = durable(M.site_entity_counts(mentions))
    sites = R.site_index(counts)
    entities = R.entity_index(counts)
    return counts, sites, entities, R.ratings(counts, sites, entities)


def recommend_job(spark: SparkSession, mentions: DataFrame, out_prefix: str | None,
                  ts: int | None = None, **als_params) -> RecommendResult:
    """Fit ALS to the counts; write predictions<ts> and training-error<ts> (``mse,pairs``)."""
    ts = ts if ts is not None else epoch_seconds()
    _, _, _, rated = model_inputs(mentions)
    rated = durable(rated)
    model = R.fit(rated, **als_params)
    scored = R.score(model, rated).select(*M.KEY, F.col("rating").cast("bigint").alias("n"),
                                          "prediction")
    scored = durable(scored)
    stats = R.mse(scored.withColumnRenamed("n", "rating")).first()
    path = None
    if out_prefix is not None:
        path = f"{out_prefix.rstrip('/')}/predictions{ts}"
        ranked = number_rows(scored, [F.col("prediction").asc(), F.col("site"), F.col("word"),
                                      F.col("entity_type")], "rank")
        write_lines(ranked, prediction_line(), path)
        error = spark.createDataFrame([(f"{stats.mse},{stats.pairs}",)], "line string")
        error.coalesce(1).write.mode("error").text(f"{out_prefix.rstrip('/')}/training-error{ts}")
    return RecommendResult(scored, stats.mse, stats.pairs, path)
