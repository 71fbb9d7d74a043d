"""Declared schemas of the input tables and of the tables the jobs produce."""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

ARCHIVE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

WARC_RECORDS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("warc_type", T.StringType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("warc_date", T.TimestampType()),
    T.StructField("warc_headers", T.ArrayType(HEADER)),
    T.StructField("content", T.BinaryType()),
])

TAGGED_TOKENS = T.StructType([
    T.StructField("page_url", T.StringType()),
    T.StructField("crawl", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("sent", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("tag", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("phrase", T.StringType()),
    T.StructField("entity_type", T.StringType()),
])

WORD_CLUSTERS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
])

ENTITY_WATCHLIST = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("entity_type", T.StringType()),
])

MENTIONS = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("word", T.StringType()),
    T.StructField("entity_type", T.StringType()),
])

TABLES = {
    "archive_files": ARCHIVE_FILES,
    "warc_records": WARC_RECORDS,
    "tagged_tokens": TAGGED_TOKENS,
    "gazetteer": GAZETTEER,
    "word_clusters": WORD_CLUSTERS,
    "pages": PAGES,
    "documents": DOCUMENTS,
    "entity_watchlist": ENTITY_WATCHLIST,
}

# The seven entity classes of the tagger, and the label for "no entity".
ENTITY_TYPES = ["PERSON", "LOCATION", "ORGANIZATION", "DATE", "TIME", "MONEY", "PERCENT"]
OUTSIDE = "O"
