"""Runnable corpus jobs: each takes (spark, folder) and applies one operator to its whole table.

Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonewatch.llm.exact_dedup import find_duplicates
from zonewatch.llm.fingerprints import compare_with_next
from zonewatch.llm.html_extraction import extract_text
from zonewatch.llm.jaccard_join import link_documents
from zonewatch.llm.packing import pack
from zonewatch.llm.quality_classifier import score_quality
from zonewatch.llm.secret_scan import BASE_RULES, RULES, find_new_secrets, find_secrets
from zonewatch.llm.source_mixing import mix_sources
from zonewatch.llm.substring_dedup import remove_repeats
from zonewatch.llm.token_counts import count_tokens
from zonewatch.llm.toxicity import score_toxicity


#: Shares of the languages in a training mix: smaller languages count for more than they have.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has, as a digest."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("piece_bpe_32k.model"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, and which of them stays."""
    return find_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """A fingerprint of each document, and how it tells an edited copy from another document."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens with an even mix of sources."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("word_bpe_49k.json")).drop("source")


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Places of passwords, access keys, hexadecimal keys and private keys in each document.

    With a table ``ledger`` of earlier scans, only texts and rule versions that are new to it are scanned.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_new_secrets(docs, ledger) if ledger else find_secrets(docs)
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_RULES))

    def joined(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{rule.name}") for kind, rule in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing 85 hundredths of their four-word shingles, and each document's links."""
    return link_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85, count=True)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on each web page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document. A third of the labels, by doc_id, is held out to measure it."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages have their weights in the expected tokens.

    The classifier learns languages from all documents whose language is known.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, docs.select("text", F.col("lang").alias("domain")), LANGUAGE_WEIGHTS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document. A fifth of the labels, by doc_id, is held out to measure it."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
