"""Restart from checkpoints and incremental merging of crawl counts."""

import os

from compare import assert_same, rows_of
from crawlens.operators import mentions as M
from crawlens.plans import jobs
from crawlens.plans import reference_sql as S
from crawlens.plans.checkpoints import MARKER, complete_checkpoint
from crawlens.plans.merge import current, merge_crawl, merged_crawls
from crawlens.session import local_path, work_dir
from crawlens.sources.tables import read_table


def test_incomplete_checkpoint_is_ignored(spark, sf_small):
    folder = work_dir(spark, "test_resume")
    tokens = read_table(spark, sf_small, "tagged_tokens")
    # An attempt cut short: data files but no completion marker.
    M.entity_mentions(tokens).limit(3).write.parquet(f"{folder}/attempt-partial")
    assert complete_checkpoint(spark, folder) is None
    first = jobs.tagged_counts_job(spark, tokens, work_dir(spark, "test_resume_out"), checkpoint=folder)
    assert not first.reused_checkpoint
    assert os.path.exists(os.path.join(local_path(folder), MARKER))
    again = jobs.tagged_counts_job(spark, tokens, work_dir(spark, "test_resume_out"), checkpoint=folder)
    assert again.reused_checkpoint
    assert sorted(rows_of(first.counts)) == sorted(rows_of(again.counts))
    assert_same(again.counts.select(*M.KEY, "n"), sf_small, S.SITE_ENTITY_COUNTS)


def test_merge_is_idempotent_and_matches_batch(spark, sf_small):
    table = work_dir(spark, "test_merge")
    tokens = read_table(spark, sf_small, "tagged_tokens")
    crawls = sorted(r.crawl for r in tokens.select("crawl").distinct().collect())
    for crawl in crawls:
        counts = M.site_entity_counts(M.entity_mentions(tokens.where(tokens.crawl == crawl)))
        assert merge_crawl(spark, table, crawl, counts)
    before = sorted(rows_of(current(spark, table)))
    assert not merge_crawl(spark, table, crawls[0], M.site_entity_counts(M.entity_mentions(tokens)))
    assert sorted(rows_of(current(spark, table))) == before
    assert merged_crawls(spark, table) == crawls
    assert_same(current(spark, table), sf_small, S.MERGED_CRAWL_COUNTS)
