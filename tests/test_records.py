"""WARC record queries agree with their reference SQL."""

import pytest

from compare import assert_same
from crawlens.plans import queries as Q
from crawlens.plans import reference_sql as S

CASES = [
    (Q.response_records_query, S.RESPONSE_RECORDS),
    (Q.validate_warc_records_query, S.QUARANTINED_RECORDS),
    (Q.duplicate_record_report_query, S.DUPLICATE_RECORDS),
    (Q.late_record_report_query, S.LATE_RECORDS),
    (Q.warc_header_profile_query, S.WARC_HEADER_PROFILE),
    (Q.url_site_query, S.URL_SITES),
    (Q.unparsable_urls_query, S.UNPARSABLE_URLS),
    (Q.repeated_captures_query, S.REPEATED_CAPTURES),
    (Q.http_status_by_site_query, S.STATUS_BY_SITE),
    (Q.content_type_profile_query, S.CONTENT_TYPE_PROFILE),
    (Q.archive_ingest_report_query, S.ARCHIVE_INGEST_REPORT),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    data = f"{data_root}/{folder}"
    assert_same(query(spark, data), data, sql)
