"""Named queries over the ``documents`` table.

Each takes ``(spark, data_dir)``, applies one operator to all documents and
returns its result, with digests where texts would be too long to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlens.llm import (alignment, bytepairs, context_tree, mixing, perplexity, phrases, pieces, secrets, shards, simhash,
                          substrings)
from crawlens.session import durable
from crawlens.sources.tables import read_table

# Wanted shares of the training mix.  Sources not named share the rest evenly; languages not named keep their natural part.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
SOURCE_WEIGHTS = {"src0": 0.25, mixing.OTHER: 0.75}
TOPIC_WEIGHTS = {"notice": 0.02, "table": 0.08, mixing.OTHER: 0.9}
MIX_WEIGHTS = {"source": SOURCE_WEIGHTS, "lang": LANGUAGE_WEIGHTS, "topic": TOPIC_WEIGHTS}
TOPICS = {"notice": r"(?i)\b(licen[sc]ed under|all rights reserved|copyright)\b", "table": r" \| \S+ \| "}
MIX_SHARE = 0.7


def model_path() -> str:
    """The SentencePiece model that texts are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def vocabulary_path(name: str) -> str:
    """A vocabulary in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def substring_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 13 words or more that a document with a smaller id has too."""
    cleaned = substrings.drop_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability in the training mix, and whether it is drawn."""
    docs = _documents(spark, data_dir)
    sized = docs.select("doc_id", "source", "lang", mixing.topic(docs["text"], TOPICS).alias("topic"),
                        mixing.tokens(docs["text"]).alias("n_tokens"))
    return mixing.mix(sized, MIX_WEIGHTS, MIX_SHARE, F.col("n_tokens"), ["doc_id"])


def context_tree_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each text under a word model and a context-tree model; one document in seven is held out."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(docs["doc_id"].cast("string")) % 7 == 2, F.lit(False))
    scored = context_tree.score(docs.select("doc_id", "text", held_out.alias("held_out")), F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         "bits_per_byte")


def simhash_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    prints = durable(simhash.with_fingerprints(_documents(spark, data_dir).select("doc_id", "text"), 3).drop("text"))
    labelled = simhash.label_groups(prints)
    return labelled.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_spans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secrets.find_secrets(_documents(spark, data_dir).select("doc_id", "text"))
    kinds = F.array(*map(F.lit, secrets.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("bigint")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(F.filter("secrets", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"), count(3).alias("n_linked"))


def quality_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return perplexity.judge(_documents(spark, data_dir).select("doc_id", "lang", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "perplexity")


def piece_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded to piece ids and decoded again."""
    path = model_path()
    encoded = pieces.encode(_documents(spark, data_dir).select("doc_id", "text"), path).drop("text")
    counted = encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                             F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return pieces.decode(counted, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def shard_slots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among 24 shards, and its shard if there were one more."""
    text = F.col("text")
    rows = _documents(spark, data_dir).select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shards.number_slots(shards.assign_shards(rows, 24), "shard", "doc_id")
    return shards.assign_shards(placed, 25, name="grown_shard")


def token_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a subword tokenizer align in each document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    aligned = alignment.align(docs, vocabulary_path("byte_bpe_50k"), model_path()).drop("text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def word_pair_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded to the ids of a lower-case byte-pair vocabulary and decoded again."""
    path = vocabulary_path("word_bpe_49k")
    encoded = bytepairs.encode(_documents(spark, data_dir).select("doc_id", "text"), path).drop("text")
    counted = encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                             F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), "ids")
    return bytepairs.decode(counted, path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_documents(spark, data_dir))
