"""Reference SQL (DuckDB dialect) stating what several queries return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare the results with the Spark queries.  ``SITE_OF``
renders the RFC 2396 server-authority host of a URL column as a regular
expression: user info and port removed, case, ``www.``, a trailing dot and
IPv6 brackets kept, null when the URL or its host is not valid.
"""

_HOST_PATTERN = (
    r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[A-Za-z0-9\-._~!$&''()*+,;=:%]*@)?"
    r"(\[[0-9A-Fa-f:.]+\]|(?:[A-Za-z0-9](?:[A-Za-z0-9\-]*[A-Za-z0-9])?\.)*"
    r"[A-Za-z](?:[A-Za-z0-9\-]*[A-Za-z0-9])?\.?|[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})"
    r"(?::[0-9]*)?(?:[/?#][A-Za-z0-9\-._~!$&''()*+,;=:@/?#%\[\]]*)?$"
)


def SITE_OF(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{_HOST_PATTERN}') "
            f"THEN regexp_extract({col}, '{_HOST_PATTERN}', 1) END")


_MENTIONS = f"""m AS (
  SELECT {SITE_OF('page_url')} AS site, word, tag AS entity_type, page_url, sent, pos, crawl, fetched_at
  FROM tagged_tokens WHERE tag IS NOT NULL AND tag <> 'O')"""

_COUNTS = f"""WITH {_MENTIONS},
c AS (SELECT site, word, entity_type, count(*) AS n FROM m GROUP BY site, word, entity_type)"""

ENTITY_MENTIONS = f"WITH {_MENTIONS} SELECT site, word, entity_type, page_url, sent, pos FROM m"

MENTION_CHECKPOINT = f"WITH {_MENTIONS} SELECT site, word, entity_type FROM m"

SITE_ENTITY_COUNTS = f"{_COUNTS} SELECT site, word, entity_type, n FROM c"

RANKED_SITE_ENTITY_COUNTS = f"""{_COUNTS}
SELECT site, word, entity_type, n,
       row_number() OVER (ORDER BY n DESC, site ASC NULLS LAST, word, entity_type) AS rank
FROM c"""

COUNT_PER_SITE_LINES = f"""{_COUNTS}
SELECT '((' || coalesce(site, 'null') || ',(' || word || ',' || entity_type || ')),' || CAST(n AS VARCHAR) || ')' AS line,
       row_number() OVER (ORDER BY n DESC, site ASC NULLS LAST, word, entity_type) AS rank
FROM c"""

GLOBAL_ENTITY_COUNTS = f"""WITH {_MENTIONS},
g AS (SELECT word, entity_type, count(*) AS n FROM m GROUP BY word, entity_type)
SELECT word, entity_type, n, row_number() OVER (ORDER BY n DESC, word, entity_type) AS rank FROM g"""

LABEL_FREQUENCIES = f"""WITH {_MENTIONS},
g AS (SELECT word || ':' || entity_type AS label, count(*) AS n FROM m GROUP BY 1)
SELECT label, n, row_number() OVER (ORDER BY n, label) AS rank FROM g"""

CRAWL_SITE_ENTITY_COUNTS = f"""WITH {_MENTIONS}
SELECT crawl, site, word, entity_type, count(*) AS n FROM m GROUP BY crawl, site, word, entity_type"""

ENTITY_SITE_REACH = f"""WITH {_MENTIONS}
SELECT word, entity_type, count(DISTINCT site) AS sites, count(*) AS mentions
FROM m GROUP BY word, entity_type"""

TOP_ENTITIES_PER_SITE = f"""{_COUNTS},
r AS (SELECT *, row_number() OVER (PARTITION BY site ORDER BY n DESC, word, entity_type) AS place
      FROM c WHERE site IS NOT NULL)
SELECT site, CAST(place AS INTEGER) AS place, word, entity_type, n FROM r WHERE place <= 10"""

TOP_SITES_PER_ENTITY = f"""{_COUNTS},
k AS (SELECT * FROM c WHERE site IS NOT NULL),
w AS (SELECT word, entity_type FROM k GROUP BY word, entity_type HAVING count(*) >= 2),
r AS (SELECT k.*, row_number() OVER (PARTITION BY k.word, k.entity_type ORDER BY n DESC, site) AS place
      FROM k JOIN w USING (word, entity_type))
SELECT word, entity_type, CAST(place AS INTEGER) AS place, site, n FROM r WHERE place <= 5"""

ENTITY_TYPE_CONFLICTS = f"""WITH {_MENTIONS},
t AS (SELECT word, entity_type, count(*) AS n FROM m GROUP BY word, entity_type),
a AS (SELECT word, list_sort(list(entity_type)) AS types, sum(n)::BIGINT AS mentions,
             arg_min(entity_type, (-n, entity_type)) AS top_type
      FROM t GROUP BY word)
SELECT word, types, mentions, top_type FROM a WHERE len(types) >= 2"""

SITE_TYPE_PROFILE = f"""WITH s AS (SELECT {SITE_OF('page_url')} AS site, page_url, fetched_at, tag FROM tagged_tokens),
p AS (SELECT site, count(DISTINCT (page_url, fetched_at)) AS pages,
        count(*) FILTER (WHERE tag = 'PERSON') AS person,
        count(*) FILTER (WHERE tag = 'LOCATION') AS location,
        count(*) FILTER (WHERE tag = 'ORGANIZATION') AS organization,
        count(*) FILTER (WHERE tag = 'DATE') AS date,
        count(*) FILTER (WHERE tag = 'TIME') AS time,
        count(*) FILTER (WHERE tag = 'MONEY') AS money,
        count(*) FILTER (WHERE tag = 'PERCENT') AS percent
      FROM s GROUP BY site)
SELECT *, CAST(person + location + organization + date + time + money + percent AS DOUBLE) / pages AS per_page FROM p"""

CRAWL_COUNT_DELTA = f"""WITH {_MENTIONS}
SELECT site, word, entity_type,
       count(*) FILTER (WHERE crawl = 'CRAWL-2026-09') AS n_old,
       count(*) FILTER (WHERE crawl = 'CRAWL-2026-13') AS n_new,
       count(*) FILTER (WHERE crawl = 'CRAWL-2026-13') - count(*) FILTER (WHERE crawl = 'CRAWL-2026-09') AS delta
FROM m WHERE crawl IN ('CRAWL-2026-09', 'CRAWL-2026-13') GROUP BY site, word, entity_type"""

PAGE_ENTITY_COOCCURRENCE = f"""WITH {_MENTIONS},
e AS (SELECT DISTINCT page_url, fetched_at, word, entity_type FROM m)
SELECT a.word AS word_a, a.entity_type AS type_a, b.word AS word_b, b.entity_type AS type_b, count(*) AS pages
FROM e a JOIN e b USING (page_url, fetched_at)
WHERE a.word < b.word OR (a.word = b.word AND a.entity_type < b.entity_type)
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 5"""

MERGED_CRAWL_COUNTS = f"""WITH {_MENTIONS}
SELECT site, word, entity_type, count(*) AS n, CAST(count(DISTINCT crawl) AS INTEGER) AS crawls,
       max(crawl) AS last_crawl
FROM m GROUP BY site, word, entity_type"""


# -- WARC records ---------------------------------------------------------------
# DuckDB renders a BLOB cast to VARCHAR with non-printable bytes escaped, so a
# CRLF reads as the literal text \x0D\x0A.

_CRLF = r"\x0D\x0A"
_HEAD = f"split_part(CAST(content AS VARCHAR), '{_CRLF}{_CRLF}', 1)"
_STATUS = (f"CAST(nullif(regexp_extract({_HEAD}, '^HTTP/[0-9]\\.[0-9] ([0-9]{{3}}) ', 1), '') AS INTEGER)")
_CONTENT_TYPE = (f"trim(substr(list_filter(string_split({_HEAD}, '{_CRLF}')[2:], "
                 f"lambda l: strpos(l, ':') > 0 AND lower(trim(split_part(l, ':', 1))) = 'content-type')[1], "
                 f"strpos(list_filter(string_split({_HEAD}, '{_CRLF}')[2:], "
                 f"lambda l: strpos(l, ':') > 0 AND lower(trim(split_part(l, ':', 1))) = 'content-type')[1], ':') + 1))")

RESPONSE_RECORDS = """SELECT DISTINCT file_path, record_offset, target_uri, record_id,
       CAST(octet_length(content) AS BIGINT) AS content_length
FROM warc_records WHERE warc_type = 'response'"""

QUARANTINED_RECORDS = """WITH r AS (SELECT DISTINCT file_path, record_offset, warc_type, target_uri,
       octet_length(content) AS len,
       try_cast(trim(list_filter(warc_headers, lambda h: lower(h.name) = 'content-length')[-1].value) AS BIGINT) AS declared
     FROM warc_records),
q AS (SELECT file_path, record_offset, warc_type, CASE
        WHEN warc_type IS NULL THEN 'missing_type'
        WHEN warc_type NOT IN ('warcinfo','response','resource','request','metadata','revisit','conversion','continuation') THEN 'unknown_type'
        WHEN warc_type IN ('request','response','metadata') AND target_uri IS NULL THEN 'missing_uri'
        WHEN declared IS NULL OR declared < 0 THEN 'bad_length'
        WHEN len < declared THEN 'truncated' END AS reason FROM r)
SELECT * FROM q WHERE reason IS NOT NULL"""

DUPLICATE_RECORDS = """SELECT file_path, record_offset, any_value(warc_type) AS warc_type,
       any_value(record_id) AS record_id, count(*) AS copies
FROM warc_records GROUP BY file_path, record_offset HAVING count(*) > 1"""

LATE_RECORDS = """WITH r AS (SELECT DISTINCT file_path, record_offset, warc_date,
        split_part(substr(file_path, length('/data/crawls/') + 1), '/', 1) AS crawl
     FROM warc_records WHERE starts_with(file_path, '/data/crawls/') AND warc_date IS NOT NULL),
w AS (SELECT *, CASE crawl WHEN 'CRAWL-2026-09' THEN TIMESTAMPTZ '2026-02-22 00:00:00+00'
                           WHEN 'CRAWL-2026-13' THEN TIMESTAMPTZ '2026-03-20 00:00:00+00' END AS s
      FROM r WHERE crawl IN ('CRAWL-2026-09', 'CRAWL-2026-13'))
SELECT file_path, record_offset, crawl, warc_date,
       CAST(floor(CASE WHEN warc_date < s THEN epoch(s) - epoch(warc_date)
                       ELSE epoch(warc_date) - epoch(s + INTERVAL 13 DAY) END / 86400) AS INTEGER) AS days_outside
FROM w WHERE warc_date < s OR warc_date >= s + INTERVAL 13 DAY"""

WARC_HEADER_PROFILE = """WITH r AS (SELECT file_path, record_offset, any_value(warc_type) AS warc_type,
        any_value(warc_headers) AS warc_headers FROM warc_records GROUP BY file_path, record_offset),
e AS (SELECT file_path, record_offset, warc_type, unnest(warc_headers) AS h FROM r)
SELECT warc_type, h.name AS name, count(DISTINCT (file_path, record_offset)) AS records,
       count(*) AS occurrences,
       CAST(sum(CASE WHEN h.value IS NULL OR trim(h.value, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_values
FROM e GROUP BY warc_type, h.name"""

URL_SITES = f"""SELECT url, {SITE_OF('url')} AS site
FROM (SELECT DISTINCT target_uri AS url FROM warc_records WHERE target_uri IS NOT NULL)"""

UNPARSABLE_URLS = f"""WITH r AS (SELECT DISTINCT file_path, record_offset, target_uri FROM warc_records
     WHERE warc_type = 'response' AND target_uri IS NOT NULL)
SELECT target_uri AS url, count(*) AS captures FROM r WHERE ({SITE_OF('target_uri')}) IS NULL GROUP BY target_uri"""

REPEATED_CAPTURES = """WITH r AS (SELECT DISTINCT file_path, record_offset, target_uri, warc_date FROM warc_records
     WHERE warc_type = 'response' AND target_uri IS NOT NULL)
SELECT target_uri AS url, count(*) AS captures, min(warc_date) AS first_date, max(warc_date) AS last_date
FROM r GROUP BY target_uri HAVING count(*) >= 2"""

STATUS_BY_SITE = f"""WITH r AS (SELECT DISTINCT file_path, record_offset, {SITE_OF('target_uri')} AS site,
        {_STATUS} AS status FROM warc_records WHERE warc_type = 'response')
SELECT site, status, count(*) AS responses FROM r GROUP BY site, status"""

CONTENT_TYPE_PROFILE = f"""WITH r AS (SELECT DISTINCT file_path, record_offset, {_CONTENT_TYPE} AS ct
     FROM warc_records WHERE warc_type = 'response' AND ({_STATUS}) IS NOT NULL)
SELECT trim(split_part(ct, ';', 1)) AS media_type,
       CASE WHEN regexp_matches(ct, '(?i)charset=') AND lower(trim(regexp_extract(ct, '(?i)charset=([^;]*)', 1))) <> ''
            THEN lower(trim(regexp_extract(ct, '(?i)charset=([^;]*)', 1))) END AS charset,
       coalesce(starts_with(ct, 'text/html'), false) AS is_html, count(*) AS responses
FROM r GROUP BY 1, 2, 3"""

ARCHIVE_INGEST_REPORT = f"""WITH x AS (SELECT file_path, record_offset,
        coalesce(warc_type = 'response', false) AS resp, {_STATUS} AS status,
        coalesce(starts_with({_CONTENT_TYPE}, 'text/html'), false) AS html FROM warc_records),
r AS (SELECT file_path, record_offset, count(*) AS rows, any_value(resp) AS resp,
        any_value(resp AND status IS NULL) AS bad, any_value(resp AND status IS NOT NULL AND html) AS html
      FROM x GROUP BY file_path, record_offset)
SELECT file_path, count(*) AS records,
       CAST(sum(CASE WHEN resp THEN 1 ELSE 0 END) AS BIGINT) AS responses,
       CAST(sum(CASE WHEN bad THEN 1 ELSE 0 END) AS BIGINT) AS bad_http,
       CAST(sum(CASE WHEN html THEN 1 ELSE 0 END) AS BIGINT) AS html,
       CAST(sum(CASE WHEN resp AND NOT bad AND NOT html THEN 1 ELSE 0 END) AS BIGINT) AS not_html,
       CAST(sum(rows) - count(*) AS BIGINT) AS repeated
FROM r GROUP BY file_path"""


# -- streaming results (equal to the batch computation over all rows) -------------

DEDUPED_RECORDS = """SELECT file_path, record_offset, any_value(warc_type) AS warc_type,
       any_value(record_id) AS record_id, any_value(target_uri) AS target_uri, any_value(warc_date) AS warc_date
FROM warc_records GROUP BY file_path, record_offset"""

DAILY_MENTIONS = """WITH m AS (SELECT CAST(to_timestamp(floor(epoch(fetched_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
        tag AS entity_type, page_url, fetched_at FROM tagged_tokens WHERE tag IS NOT NULL AND tag <> 'O')
SELECT day, entity_type, count(*) AS mentions, count(DISTINCT (page_url, fetched_at)) AS pages
FROM m GROUP BY day, entity_type"""

INGESTED_ARCHIVES = """WITH f AS (SELECT path FROM archive_files
     WHERE regexp_matches(path, '^/data/crawls/[^/]+/CC[^/]*$')),
r AS (SELECT file_path, record_offset, any_value(warc_type) AS warc_type FROM warc_records
      GROUP BY file_path, record_offset)
SELECT f.path, count(r.record_offset) AS records,
       CAST(coalesce(sum(CASE WHEN r.warc_type = 'response' THEN 1 ELSE 0 END), 0) AS BIGINT) AS responses
FROM f LEFT JOIN r ON r.file_path = f.path GROUP BY f.path"""


# -- crawl file listing -------------------------------------------------------------

CRAWL_FILES = """SELECT regexp_extract(path, '^/data/crawls/([^/]+)/CC[^/]*$', 1) AS crawl, path, size_bytes
FROM archive_files WHERE regexp_matches(path, '^/data/crawls/[^/]+/CC[^/]*$')"""

_ONCE = """once AS (
  SELECT * FROM tagged_tokens
  QUALIFY row_number() OVER (PARTITION BY page_url, fetched_at, sent, pos ORDER BY tag NULLS LAST, word) = 1)"""

FULL_NAME_COUNTS = f"""WITH {_ONCE},
r AS (SELECT *, pos - row_number() OVER (PARTITION BY page_url, fetched_at, sent, tag ORDER BY pos) AS run
      FROM once WHERE tag IS NOT NULL AND tag <> 'O'),
names AS (SELECT page_url, fetched_at, tag, string_agg(word, ' ' ORDER BY pos) AS name
          FROM r GROUP BY page_url, fetched_at, sent, tag, run)
SELECT {SITE_OF('page_url')} AS site, name, tag AS entity_type, count(*) AS n,
       count(DISTINCT (page_url, fetched_at)) AS pages
FROM names GROUP BY ALL"""

TRENDING_ENTITIES = """WITH c AS (
  SELECT CAST(date_trunc('week', fetched_at) AS DATE) AS week, tag AS entity_type, word, count(*) AS n
  FROM tagged_tokens WHERE tag IS NOT NULL AND tag <> 'O' GROUP BY ALL),
g AS (
  SELECT week, entity_type, word, n,
         (SELECT coalesce(sum(b.n), 0) FROM c b WHERE b.week < c.week AND b.entity_type = c.entity_type AND b.word = c.word) AS n_before,
         (SELECT sum(b.n) FROM c b WHERE b.week = c.week AND b.entity_type = c.entity_type) AS total,
         (SELECT sum(b.n) FROM c b WHERE b.week < c.week AND b.entity_type = c.entity_type) AS total_before
  FROM c WHERE week > (SELECT min(week) FROM c)),
s AS (SELECT *, round(n / total - coalesce(n_before / total_before, 0), 9) AS gain FROM g)
SELECT week, entity_type, row_number() OVER (PARTITION BY week, entity_type ORDER BY gain DESC, word) AS place,
       word, n, CAST(n_before AS BIGINT) AS n_before, gain
FROM s WHERE gain > 0 QUALIFY place <= 10"""

DISTINCTIVE_SITE_ENTITIES = f"""{_COUNTS},
e AS (SELECT *, CAST(sum(n) OVER (PARTITION BY site) AS DOUBLE) * sum(n) OVER (PARTITION BY word, entity_type) / sum(n) OVER () AS expected
      FROM c WHERE site IS NOT NULL),
s AS (SELECT *, round(n * ln(n / expected), 6) AS score FROM e)
SELECT site, row_number() OVER (PARTITION BY site ORDER BY score DESC, word, entity_type) AS place,
       word, entity_type, n, expected, score
FROM s WHERE score > 0 QUALIFY place <= 10"""

MENTION_CONTEXTS = f"""WITH {_ONCE},
s AS (SELECT page_url, fetched_at, sent, string_agg(word, ' ' ORDER BY pos) AS sentence FROM once GROUP BY ALL),
w AS (SELECT DISTINCT word, entity_type FROM entity_watchlist WHERE entity_type <> 'O')
SELECT w.word, w.entity_type, page_url, fetched_at, sent, count(*) AS mentions, any_value(sentence) AS sentence
FROM once JOIN w ON once.word = w.word AND once.tag = w.entity_type JOIN s USING (page_url, fetched_at, sent)
GROUP BY w.word, w.entity_type, page_url, fetched_at, sent"""

ENTITY_SPELLING_VARIANTS = """WITH c AS (
  SELECT nfc_normalize(lower(word)) AS entity, tag AS entity_type, word, count(*) AS n
  FROM tagged_tokens WHERE tag IS NOT NULL AND tag <> 'O' GROUP BY ALL)
SELECT entity, entity_type, word, n,
       first_value(word) OVER (PARTITION BY entity, entity_type ORDER BY n DESC, word) AS preferred
FROM c QUALIFY count(*) OVER (PARTITION BY entity, entity_type) > 1"""
