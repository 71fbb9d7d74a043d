"""From raw documents to encoded training text, in five stages.

Documents that fail the quality rules go, of near copies one stays, secrets are
masked, the rest is sampled to the wanted mix and encoded.  Each stage takes
``(spark, docs, data_dir)`` and works on all rows of the stage before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.llm import mixing, perplexity, pieces, queries, secrets, simhash
from crawlens.session import work_dir
from crawlens.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the simple rules and read like their language."""
    return perplexity.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_copies(docs, shingle=3)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents sampled to the target weights of sources, languages and topics."""
    return mixing.sample(docs, queries.MIX_WEIGHTS, queries.TOPICS, queries.MIX_SHARE)


def piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, ready for training."""
    encoded = pieces.encode(docs.select("doc_id", "source", "lang", "text"), queries.model_path()).drop("text")
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", near_copies),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("SentencePiece encoding", piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
