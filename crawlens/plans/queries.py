"""Named queries over a folder of input tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Queries that write outputs put them in
a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlens.operators import mentions as M
from crawlens.operators import recommend as R
from crawlens.operators import records as W
from crawlens.operators import reports as P
from crawlens.operators.backtest import backtest, popular_entities
from crawlens.operators.neighbours import NEAREST, nearest_entities, recommend_entities
from crawlens.operators.numbering import number_rows
from crawlens.operators.reach import daily_sites, rolling_reach
from crawlens.operators.resampling import mean_interval
from crawlens.operators.templates import remove_templates
from crawlens.plans import jobs
from crawlens.plans.checkpoints import checkpointed
from crawlens.plans.merge import current, merge_crawl
from crawlens.plans.pipeline import articles, pages_from_records, pages_job
from crawlens.schemas import MENTIONS
from crawlens.session import durable, epoch_seconds, work_dir
from crawlens.sources.sinks import count_line, global_count_line, prediction_line, write_json, write_lines
from crawlens.sources.tables import read_table, table_path

OLD_CRAWL = "CRAWL-2026-09"
NEW_CRAWL = "CRAWL-2026-13"
STREAM_FILES = 100  # new files read in one micro-batch


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_tokens")


def _mentions(spark: SparkSession, data_dir: str, extra=None) -> DataFrame:
    return M.entity_mentions(_tokens(spark, data_dir), extra)


# -- mentions and counts ------------------------------------------------------

def entity_mentions_query(spark, data_dir):
    return _mentions(spark, data_dir, ["page_url", "sent", "pos"])


def site_entity_counts_query(spark, data_dir):
    return M.site_entity_counts(_mentions(spark, data_dir))


def global_entity_counts_query(spark, data_dir):
    ranked = M.global_entity_counts(_mentions(spark, data_dir))
    write_lines(ranked, global_count_line(), f"{work_dir(spark, 'global_entity_counts')}/count-global")
    return ranked.select("word", "entity_type", "n", "rank")


def label_frequencies_query(spark, data_dir):
    return M.label_frequencies(_mentions(spark, data_dir)).select("label", "n", "rank")


def union_crawl_mentions_query(spark, data_dir):
    mentions = _mentions(spark, data_dir, ["crawl"])
    return M.site_entity_counts(mentions, by=["crawl"]).select("crawl", *M.KEY, "n")


def entity_site_reach_query(spark, data_dir):
    return M.entity_site_reach(_mentions(spark, data_dir))


def approx_entity_site_reach_query(spark, data_dir):
    return M.approx_entity_site_reach(_mentions(spark, data_dir))


def rolling_entity_reach_query(spark, data_dir):
    """Sites that mention each entity in the last seven days, from daily summaries that are stored first."""
    path = f"{work_dir(spark, 'rolling_entity_reach')}/daily"
    daily_sites(_tokens(spark, data_dir)).write.partitionBy("day").parquet(path)
    daily = spark.read.schema("word string, entity_type string, sites binary, day date").parquet(path)
    return rolling_reach(daily)


def approx_count_quantiles_query(spark, data_dir):
    return M.approx_count_quantiles(M.site_entity_counts(_mentions(spark, data_dir)))


def top_entities_per_site_query(spark, data_dir):
    return M.top_entities_per_site(M.site_entity_counts(_mentions(spark, data_dir)))


def top_sites_per_entity_query(spark, data_dir):
    return M.top_sites_per_entity(M.site_entity_counts(_mentions(spark, data_dir)))


def entity_type_conflicts_query(spark, data_dir):
    return M.entity_type_conflicts(_mentions(spark, data_dir))


def site_type_profile_query(spark, data_dir):
    return M.site_type_profile(_tokens(spark, data_dir))


def crawl_count_delta_query(spark, data_dir):
    return M.crawl_count_delta(_mentions(spark, data_dir, ["crawl"]), OLD_CRAWL, NEW_CRAWL)


def page_entity_cooccurrence_query(spark, data_dir):
    return M.page_entity_cooccurrence(_tokens(spark, data_dir))


def full_name_counts_query(spark, data_dir):
    return P.full_name_counts(_tokens(spark, data_dir))


def trending_entities_query(spark, data_dir):
    return P.trending_entities(_tokens(spark, data_dir))


def distinctive_site_entities_query(spark, data_dir):
    return P.distinctive_entities(M.site_entity_counts(_mentions(spark, data_dir)))


def mention_contexts_query(spark, data_dir):
    return P.mention_contexts(_tokens(spark, data_dir), read_table(spark, data_dir, "entity_watchlist"))


def entity_spelling_variants_query(spark, data_dir):
    return P.spelling_variants(_mentions(spark, data_dir))


def pages_to_tag_query(spark, data_dir):
    return W.untagged_pages(read_table(spark, data_dir, "warc_records"), _tokens(spark, data_dir))


# -- outputs, checkpoints, incremental merge -----------------------------------

def write_counts_text_query(spark, data_dir):
    result = jobs.tagged_counts_job(spark, _tokens(spark, data_dir), work_dir(spark, "write_counts_text"))
    return result.counts.select(count_line().alias("line"), "rank")


def tagged_counts_job_query(spark, data_dir):
    result = jobs.tagged_counts_job(spark, _tokens(spark, data_dir), work_dir(spark, "tagged_counts_job"))
    return result.counts.select(*M.KEY, "n", "rank")


def export_entity_json_query(spark, data_dir):
    path = f"{work_dir(spark, 'export_entity_json')}/entities-json"
    write_json(M.site_entity_counts(_mentions(spark, data_dir)), path)
    return spark.read.schema("site string, word string, entity_type string, n bigint").json(path)


def checkpoint_mentions_query(spark, data_dir):
    folder = work_dir(spark, "checkpoint_mentions")
    mentions, _ = checkpointed(spark, folder, lambda: _mentions(spark, data_dir), MENTIONS)
    return mentions


def resume_after_stop_query(spark, data_dir):
    """Runs the counting job twice on one checkpoint folder; the second run
    finds the complete checkpoint and counts from it without extracting."""
    folder = work_dir(spark, "resume_after_stop")
    out = work_dir(spark, "resume_after_stop_out")
    tokens = _tokens(spark, data_dir)
    jobs.tagged_counts_job(spark, tokens, out, ts=1, checkpoint=f"{folder}/mentions")
    again = jobs.tagged_counts_job(spark, tokens, out, ts=2, checkpoint=f"{folder}/mentions")
    if not again.reused_checkpoint:
        raise RuntimeError("restart did not reuse the complete checkpoint")
    return again.counts.select(*M.KEY, "n")


def merge_crawl_counts_query(spark, data_dir):
    table = work_dir(spark, "merge_crawl_counts")
    tokens = _tokens(spark, data_dir)
    crawls = sorted(r.crawl for r in tokens.select("crawl").distinct().collect())
    for crawl in crawls:
        counts = M.site_entity_counts(M.entity_mentions(tokens.where(F.col("crawl") == crawl)))
        merge_crawl(spark, table, crawl, counts)
    # Merging a crawl again is a no-op.
    if crawls:
        merge_crawl(spark, table, crawls[-1], M.site_entity_counts(M.entity_mentions(tokens)))
    return current(spark, table)


# -- factor model --------------------------------------------------------------

def site_index_query(spark, data_dir):
    return R.site_index(M.site_entity_counts(_mentions(spark, data_dir)))


def entity_index_query(spark, data_dir):
    return R.entity_index(M.site_entity_counts(_mentions(spark, data_dir)))


def site_entity_ratings_query(spark, data_dir):
    _, _, _, rated = jobs.model_inputs(_mentions(spark, data_dir))
    return rated


def recommend_job_query(spark, data_dir):
    result = jobs.recommend_job(spark, _mentions(spark, data_dir), work_dir(spark, "recommend_job"))
    return result.predictions


def training_mse_query(spark, data_dir):
    result = jobs.recommend_job(spark, _mentions(spark, data_dir), None)
    return spark.createDataFrame([(result.pairs, result.mse)], "pairs bigint, mse double")


def write_predictions_text_query(spark, data_dir):
    result = jobs.recommend_job(spark, _mentions(spark, data_dir), None)
    ranked = number_rows(result.predictions, [F.col("prediction").asc(), F.col("site"),
                                              F.col("word"), F.col("entity_type")], "rank")
    return write_lines(ranked, prediction_line(),
                       f"{work_dir(spark, 'write_predictions_text')}/predictions{epoch_seconds()}")


def save_and_reload_model_query(spark, data_dir):
    _, sites, entities, rated = jobs.model_inputs(_mentions(spark, data_dir))
    rated = durable(rated)
    model = R.fit(rated)
    path = work_dir(spark, "save_and_reload_model")
    before = R.score(model, rated).select(*M.KEY, F.col("prediction").alias("prediction_before"))
    if model is None:
        return before.withColumn("prediction_after", F.col("prediction_before"))
    R.save_model(model, sites, entities, path)
    loaded, sites2, entities2 = R.load_model(spark, path)
    pairs = rated.select(*M.KEY).join(sites2, "site").join(entities2, M.ENTITY)
    after = loaded.transform(pairs).select(*M.KEY, F.col("prediction").cast("double").alias("prediction_after"))
    return before.join(after, M.KEY)


def als_training_curve_query(spark, data_dir, iterations: int = R.ITERATIONS):
    _, _, _, rated = jobs.model_inputs(_mentions(spark, data_dir))
    rated = durable(rated)
    rows = []
    for k in range(1, iterations + 1):
        model = R.fit(rated, iterations=k)
        if model is None:
            break
        stats = R.objective(model, rated).first()
        rows.append((k, float(stats.mse), float(stats.objective)))
    return spark.createDataFrame(rows, "iteration int, mse double, objective double")


def _split(spark, data_dir):
    _, _, _, rated = jobs.model_inputs(_mentions(spark, data_dir))
    return durable(R.holdout_split(rated))


def als_holdout_evaluation_query(spark, data_dir):
    split = _split(spark, data_dir)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    model = R.fit(train)
    mean = train.agg(F.avg("rating")).first()[0]
    scored = R.score(model, test, drop_unknown=True)
    stats = scored.agg(
        F.count(F.lit(1)).alias("scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))).alias("baseline")).first()
    counts = split.agg(F.sum(F.when(~F.col("is_test"), 1).otherwise(0)).alias("tr"),
                       F.sum(F.when(F.col("is_test"), 1).otherwise(0)).alias("te")).first()
    return spark.createDataFrame(
        [(int(counts.tr or 0), int(counts.te or 0), int(stats.scored), stats.rmse, stats.baseline)],
        "train_pairs bigint, test_pairs bigint, scored_pairs bigint, rmse double, baseline_rmse double")


def model_gain_interval_query(spark, data_dir):
    """How much closer than their plain mean the model comes to unseen counts, with a 95% interval."""
    split = _split(spark, data_dir)
    train = split.where(~F.col("is_test"))
    mean = train.agg(F.avg("rating")).first()[0]
    scored = R.score(R.fit(train), split.where(F.col("is_test")), drop_unknown=True)
    gain = F.pow(F.col("rating") - F.lit(mean), 2) - F.pow(F.col("rating") - F.col("prediction"), 2)
    return mean_interval(durable(scored.select(*M.KEY, gain.alias("gain"))), "gain", M.KEY).select(
        F.col("n").alias("scored_pairs"), F.col("mean").alias("gain"), F.col("low").alias("gain_low"), F.col("high").alias("gain_high"))


def als_reg_sweep_query(spark, data_dir, ranks=(5, 10), regs=(0.01, 0.1, 1.0)):
    split = _split(spark, data_dir)
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    rows = []
    for rank in ranks:
        for reg in regs:
            model = R.fit(train, rank=rank, reg=reg)
            tr = R.mse(R.score(model, train)).first().mse
            te = R.score(model, test, drop_unknown=True).agg(
                F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
            rows.append((rank, float(reg), tr, te))
    return spark.createDataFrame(rows, "rank int, reg double, train_mse double, test_rmse double")


def score_new_sites_query(spark, data_dir):
    """Predicted counts of sites that only the newer crawl has, by the older crawl's model."""
    counts = durable(M.site_entity_counts(_mentions(spark, data_dir, ["crawl"]), by=["crawl"])
                     .where(F.col("site").isNotNull()))
    known = counts.where(F.col("crawl") == OLD_CRAWL).drop("crawl")
    sites, entities = R.site_index(known), durable(R.entity_index(known))
    new = counts.where(F.col("crawl") == NEW_CRAWL).drop("crawl").join(sites, "site", "left_anti")
    model = R.fit(durable(R.ratings(known, sites, entities)))
    if model is None:
        return new.withColumn("prediction", F.lit(None).cast("double")).where("false").select(*M.KEY, "n", "prediction")
    return R.score_new_sites(model, entities, new)


def _fitted(spark, counts):
    """The factor model of some counts with its dictionaries; the model is None without named sites."""
    counts = durable(counts)
    sites, entities = R.site_index(counts), R.entity_index(counts)
    return counts, sites, entities, R.fit(durable(R.ratings(counts, sites, entities)))


def recommend_for_sites_query(spark, data_dir, k: int = 10):
    """The entities that each listed site would mention most among those it has not mentioned."""
    counts, sites, entities, model = _fitted(spark, M.site_entity_counts(_mentions(spark, data_dir)))
    if model is None:
        return spark.createDataFrame([], "site string, place int, word string, entity_type string, score double")
    listed = sites.join(read_table(spark, data_dir, "site_watchlist").select("site").distinct(), "site")
    return recommend_entities(R.site_vectors(model, listed), R.entity_vectors(model, entities), counts, k)


def similar_to_entities_query(spark, data_dir, k: int = 5):
    """The entities whose factor vectors are closest to those of each listed entity."""
    _, _, entities, model = _fitted(spark, M.site_entity_counts(_mentions(spark, data_dir)))
    if model is None:
        return spark.createDataFrame([], NEAREST)
    return nearest_entities(R.entity_vectors(model, entities), read_table(spark, data_dir, "entity_watchlist"), k)


def recommendation_backtest_query(spark, data_dir, k: int = 10):
    """How many entities recommended from the older crawl each listed site mentions in the newer one."""
    counts = durable(M.site_entity_counts(_mentions(spark, data_dir, ["crawl"]), by=["crawl"])
                     .where(F.col("site").isNotNull()))
    later = counts.where(F.col("crawl") == NEW_CRAWL).drop("crawl")
    earlier, sites, entities, model = _fitted(spark, counts.where(F.col("crawl") == OLD_CRAWL).drop("crawl"))
    if model is None:
        return spark.createDataFrame([], "site string, candidates bigint, new_mentions bigint, hits int, popular_hits int")
    listed = durable(sites.join(read_table(spark, data_dir, "site_watchlist").select("site").distinct(), "site"))
    recommended = recommend_entities(R.site_vectors(model, listed), R.entity_vectors(model, entities), earlier, k)
    return backtest(listed, earlier, later, recommended, popular_entities(listed, earlier, k))


# -- WARC records and HTTP -----------------------------------------------------

CRAWL_ROOT = "/data/crawls"
CRAWL_WINDOWS = {
    "CRAWL-2026-09": dt.datetime(2026, 2, 22, tzinfo=dt.timezone.utc),
    "CRAWL-2026-13": dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc),
}
CRAWL_DAYS = 13


def _records(spark, data_dir):
    return read_table(spark, data_dir, "warc_records")


def response_records_query(spark, data_dir):
    return W.response_records(_records(spark, data_dir))


def validate_warc_records_query(spark, data_dir):
    """Quarantine invalid records to a table and report counts per reason."""
    valid, quarantined = W.validate_records(_records(spark, data_dir))
    folder = work_dir(spark, "validate_warc_records")
    quarantined.write.mode("error").parquet(f"{folder}/quarantine")
    stored = spark.read.parquet(f"{folder}/quarantine")
    stored.groupBy("reason").count().write.mode("error").parquet(f"{folder}/reject_counts")
    return stored.select("file_path", "record_offset", "warc_type", "reason")


def duplicate_record_report_query(spark, data_dir):
    return W.duplicate_records(_records(spark, data_dir))


def late_record_report_query(spark, data_dir):
    return W.late_records(_records(spark, data_dir), CRAWL_WINDOWS, CRAWL_DAYS, CRAWL_ROOT)


def warc_header_profile_query(spark, data_dir):
    return W.header_profile(_records(spark, data_dir))


def url_site_query(spark, data_dir):
    return W.url_sites(_records(spark, data_dir))


def unparsable_urls_query(spark, data_dir):
    return W.unparsable_urls(_records(spark, data_dir))


def repeated_captures_query(spark, data_dir):
    return W.repeated_captures(_records(spark, data_dir))


def http_status_by_site_query(spark, data_dir):
    return W.status_by_site(_records(spark, data_dir))


def content_type_profile_query(spark, data_dir):
    return W.content_type_profile(_records(spark, data_dir))


def archive_ingest_report_query(spark, data_dir):
    return W.ingest_report(_records(spark, data_dir))


def crawl_intake_report_query(spark, data_dir):
    return W.intake_report(read_table(spark, data_dir, "archive_files"), _records(spark, data_dir), CRAWL_ROOT)


def payload_digest_check_query(spark, data_dir):
    return W.damaged_payloads(_records(spark, data_dir))


def parse_http_responses_query(spark, data_dir):
    return W.parse_responses(_records(spark, data_dir))


def parse_http_requests_query(spark, data_dir):
    return W.parse_requests(_records(spark, data_dir))


def html_pages_query(spark, data_dir):
    seen = Observation("html_pages")
    pages = W.html_pages(_records(spark, data_dir), seen)
    folder = work_dir(spark, "html_pages")
    pages.write.mode("error").parquet(f"{folder}/pages")
    counts = seen.get
    spark.createDataFrame([(int(counts.get("html") or 0), int(counts.get("not_html") or 0))],
                          "html bigint, not_html bigint").write.mode("error").parquet(f"{folder}/drops")
    return spark.read.parquet(f"{folder}/pages")


def remove_site_templates_query(spark, data_dir):
    """Each HTML page's text without what most pages of its site repeat."""
    pages = durable(W.html_pages(_records(spark, data_dir)).select(*W.RECORD, "url", "html"))
    return remove_templates(pages, W.RECORD)


# -- tokenizing and rule tagging -------------------------------------------------


# -- streaming ----------------------------------------------------------------------


# -- main text and whole jobs -------------------------------------------------------

def extract_main_text_query(spark, data_dir):
    """Article text of the decoded HTML responses and of the pages table."""
    from_records = articles(pages_from_records(_records(spark, data_dir)))
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").cast("string").alias("page_id"),
                                                        "url", "html")
    return from_records.withColumn("source", F.lit("warc_records")).unionByName(
        articles(pages).withColumn("source", F.lit("pages")))


def pages_entity_job_query(spark, data_dir):
    root = work_dir(spark, "pages_entity_job")
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").cast("string").alias("page_id"),
                                                        "url", "html")
    result = pages_job(spark, pages, read_table(spark, data_dir, "gazetteer"), f"{root}/out",
                       f"{root}/mentions")
    return result.counts


# -- learned tagger -----------------------------------------------------------------
