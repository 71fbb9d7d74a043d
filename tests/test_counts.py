"""Counting queries agree with their reference SQL; laws hold."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, rows_of
from crawlens.plans import queries as Q
from crawlens.plans import reference_sql as S

CASES = [
    (Q.entity_mentions_query, S.ENTITY_MENTIONS),
    (Q.site_entity_counts_query, S.SITE_ENTITY_COUNTS),
    (Q.global_entity_counts_query, S.GLOBAL_ENTITY_COUNTS),
    (Q.label_frequencies_query, S.LABEL_FREQUENCIES),
    (Q.union_crawl_mentions_query, S.CRAWL_SITE_ENTITY_COUNTS),
    (Q.entity_site_reach_query, S.ENTITY_SITE_REACH),
    (Q.top_entities_per_site_query, S.TOP_ENTITIES_PER_SITE),
    (Q.top_sites_per_entity_query, S.TOP_SITES_PER_ENTITY),
    (Q.entity_type_conflicts_query, S.ENTITY_TYPE_CONFLICTS),
    (Q.site_type_profile_query, S.SITE_TYPE_PROFILE),
    (Q.crawl_count_delta_query, S.CRAWL_COUNT_DELTA),
    (Q.page_entity_cooccurrence_query, S.PAGE_ENTITY_COOCCURRENCE),
    (Q.write_counts_text_query, S.COUNT_PER_SITE_LINES),
    (Q.tagged_counts_job_query, S.RANKED_SITE_ENTITY_COUNTS),
    (Q.export_entity_json_query, S.SITE_ENTITY_COUNTS),
    (Q.checkpoint_mentions_query, S.MENTION_CHECKPOINT),
    (Q.resume_after_stop_query, S.SITE_ENTITY_COUNTS),
    (Q.merge_crawl_counts_query, S.MERGED_CRAWL_COUNTS),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sf_small, sql)


def test_odd_rows_match_reference_sql(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(Q.site_entity_counts_query(spark, odd), odd, S.SITE_ENTITY_COUNTS)
    assert_same(Q.tagged_counts_job_query(spark, odd), odd, S.RANKED_SITE_ENTITY_COUNTS)


def test_counts_sum_to_mentions(spark, sf_small):
    counts = Q.site_entity_counts_query(spark, sf_small)
    mentions = Q.entity_mentions_query(spark, sf_small)
    assert counts.agg(F.sum("n")).first()[0] == mentions.count()


def test_approx_reach_is_close(spark, sf_small):
    exact = {(r.word, r.entity_type): r.sites for r in Q.entity_site_reach_query(spark, sf_small).collect()}
    approx = {(r.word, r.entity_type): r.sites_estimate
              for r in Q.approx_entity_site_reach_query(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert (approx[key] == 0) == (n == 0)
        if n:
            assert abs(approx[key] - n) <= 0.15 * n


def test_quantiles_rank_error(spark, sf_small):
    counts = Q.site_entity_counts_query(spark, sf_small).collect()
    by_type = {}
    for r in counts:
        by_type.setdefault(r.entity_type, []).append(r.n)
    for r in Q.approx_count_quantiles_query(spark, sf_small).collect():
        vals = sorted(by_type[r.entity_type])
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks)


def test_dense_ids(spark, sf_small):
    sites = Q.site_index_query(spark, sf_small)
    ids = sorted(r.site_id for r in sites.collect())
    assert ids == list(range(len(ids)))
    ents = Q.entity_index_query(spark, sf_small)
    ids = sorted(r.entity_id for r in ents.collect())
    assert ids == list(range(len(ids)))
    assert rows_of(Q.site_index_query(spark, sf_small).orderBy("site")) == rows_of(sites.orderBy("site"))
