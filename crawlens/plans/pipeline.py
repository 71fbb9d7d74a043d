"""The whole crawl job, from archives or from decoded pages.

archives -> records -> responses -> HTML pages -> main text -> tokens ->
rule tags -> mentions (checkpointed) -> count-per-site<ts>, training MSE and
predictions<ts>.  Mentions are written durably once and every later step
reads them back, so a restarted job skips extraction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlens.functions.urls import url_host
from crawlens.operators import records as W
from crawlens.operators.maintext import drop_failed, main_text
from crawlens.operators import mentions as M
from crawlens.operators import tagger as learned
from crawlens.operators.mentions import union_mentions
from crawlens.operators.partitioning import rebalance
from crawlens.operators.tagging import rule_tags, tokenize
from crawlens.plans import jobs
from crawlens.plans.checkpoints import checkpointed
from crawlens.schemas import MENTIONS, OUTSIDE
from crawlens.session import epoch_seconds
from crawlens.sources.sinks import count_line, write_lines
from crawlens.sources.warc import list_archives, scan_archives

PAGE = ["page_id", "url"]


@dataclass
class JobResult:
    counts: DataFrame
    mse: float | None
    pairs: int
    counts_path: str
    predictions_path: str | None
    reused_checkpoint: bool


def articles(pages: DataFrame, partitions: int | None = None, observation=None) -> DataFrame:
    """Main text of each page (page_id, url, text); failed pages dropped.

    ``partitions`` spreads the pages evenly before the costly text steps;
    ``observation`` records how many pages were kept and dropped.
    """
    spread = rebalance(pages.select("page_id", "url", "html"), partitions)
    return drop_failed(main_text(spread), observation)


def article_mentions(arts: DataFrame, gazetteer: DataFrame | None, tagger_path: str | None = None,
                     clusters: DataFrame | None = None) -> DataFrame:
    """Entity mentions (site, word, entity_type) of article texts.

    Tags come from the rule tagger (gazetteer plus numeric patterns), or,
    with ``tagger_path``, from a learned sequence tagger saved there (its
    weights are loaded once; ``clusters`` is its word-cluster lexicon).
    """
    tokens = tokenize(arts, PAGE)
    if tagger_path:
        model = learned.load(tagger_path)
        sents = learned.sentence_rows(tokens, clusters, PAGE)
        tagged = (learned.predict(model, learned.token_features(sents, PAGE, hashed=True), PAGE)
                  .withColumnRenamed("predicted_tag", "predicted"))
    else:
        tagged = rule_tags(tokens, gazetteer, PAGE)
    return (tagged.where(F.col("predicted") != OUTSIDE)
            .select(url_host("url").alias("site"), "word", F.col("predicted").alias("entity_type")))


def pages_from_records(records: DataFrame, **options) -> DataFrame:
    """Decoded HTML pages of WARC response records, keyed ``file#offset``; ``options`` as for ``html_pages``."""
    pages = W.html_pages(records, **options)
    return pages.select(F.concat_ws("#", "file_path", F.col("record_offset").cast("string")).alias("page_id"),
                        "url", "html")


def scanned_records(files: DataFrame) -> DataFrame:
    """Records of the archives in ``files.path``, in the records schema with ``error``."""
    return scan_archives(files).select(
        F.regexp_replace("file_path", "^file:", "").alias("file_path"), F.col("record_index").alias("record_offset"),
        "warc_type", "target_uri", "warc_headers", "content", "error")


def archive_records(spark: SparkSession, crawl_dirs: list[str], prefix: str = "CC") -> DataFrame:
    """Records of every archive in the crawl folders, in the records schema."""
    frames = [scanned_records(list_archives(spark, folder, prefix)) for folder in crawl_dirs]
    scanned = frames[0]
    for frame in frames[1:]:
        scanned = scanned.unionByName(frame)
    return scanned


def run_from_mentions(spark: SparkSession, extract, out_prefix: str, checkpoint: str,
                      ts: int | None = None) -> JobResult:
    ts = ts if ts is not None else epoch_seconds()
    mentions, reused = checkpointed(spark, checkpoint, extract, MENTIONS)
    ranked = M.rank_counts(M.site_entity_counts(mentions))
    counts_path = f"{out_prefix.rstrip('/')}/count-per-site{ts}"
    write_lines(ranked, count_line(), counts_path)
    model = jobs.recommend_job(spark, mentions, out_prefix, ts)
    return JobResult(ranked, model.mse, model.pairs, counts_path, model.lines_path, reused)


def pages_job(spark: SparkSession, pages: DataFrame, gazetteer: DataFrame | None, out_prefix: str,
              checkpoint: str, partitions: int | None = None, ts: int | None = None,
              tagger_path: str | None = None, clusters: DataFrame | None = None) -> JobResult:
    """The whole job from a table of raw pages (page_id, url, html)."""
    def extract():
        return article_mentions(articles(pages, partitions), gazetteer, tagger_path, clusters)
    return run_from_mentions(spark, extract, out_prefix, checkpoint, ts)


def crawl_job(spark: SparkSession, crawl_dirs: list[str], gazetteer: DataFrame | None, out_prefix: str,
              checkpoint: str, prefix: str = "CC", partitions: int = 8,
              ts: int | None = None, tagger_path: str | None = None,
              clusters: DataFrame | None = None) -> JobResult:
    """The whole job from crawl folders of WARC archives; ``partitions`` tasks share the pages of each archive.

    Input that gave no mentions is counted, by crawl folder and reason, in
    ``rejected<ts>`` (``folder,reason,n``), written by the run that extracts.
    """
    ts = ts if ts is not None else epoch_seconds()
    seen = []

    def extract():
        per_crawl = []
        for folder in crawl_dirs:
            archives = list_archives(spark, folder, prefix).count()
            scanned, decoded, kept = (Observation(f"{part} {len(seen)}") for part in ("records", "pages", "articles"))
            seen.append((folder, archives, [scanned, decoded, kept]))
            records = (archive_records(spark, [folder], prefix)
                       .observe(scanned, F.count("error").alias("damaged")).where(F.col("error").isNull()))
            pages = pages_from_records(records, observation=decoded, copies=False,
                                       partitions=partitions * max(1, archives))
            arts = articles(pages, observation=kept)
            per_crawl.append(article_mentions(arts, gazetteer, tagger_path, clusters))
        return union_mentions(*per_crawl)
    if not crawl_dirs:
        raise ValueError("no crawl folders given")
    result = run_from_mentions(spark, extract, out_prefix, checkpoint, ts)
    rejected = []
    for folder, archives, parts in seen:
        counts = {name: n for part in parts for name, n in part.get.items()} if archives else {}
        reasons = {"no archives": int(not archives), "damaged record": counts.get("damaged"),
                   "not HTML": counts.get("not_html"), "no text": counts.get("dropped")}
        rejected += [(f"{folder},{reason},{n or 0}",) for reason, n in reasons.items()]
    if rejected:
        lines = spark.createDataFrame(rejected, "line string").coalesce(1)
        lines.write.mode("error").text(f"{out_prefix.rstrip('/')}/rejected{ts}")
    return result
