"""Corpus jobs with production parameters: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents.parquet`` (doc_id, text, ...),
``benchmark.parquet`` (item_id, text), ``labels.parquet`` (doc_id, quality,
toxic) and ``pages.parquet`` (page_id, url, html). Tokenizer files lie in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (
    bpe_stream,
    byte_dedup,
    decontamination,
    html_text,
    license_scan,
    ngram_scores,
    phrases,
    quality_rules,
    rule_ensemble,
    simhash,
    substring_dedup,
)
from . import token_counts as counts

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2048 tokens."""
    return counts.token_counts(table(spark, data_dir, "documents"), tokenizer_path(WORD_TOKENIZER))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again, as counts and digests."""
    return bpe_stream.round_trip_digests(table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for every document."""
    return quality_rules.verdicts(quality_rules.ledger(table(spark, data_dir, "documents")))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those in windows of 35 words that occur elsewhere too, and a digest of the rest."""
    return substring_dedup.repeated_passages(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark items, and whether they contaminate it."""
    return decontamination.benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by rules learned from the labelled ones."""
    return rule_ensemble.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document in strings of 50 bytes that an earlier document has, and a digest of the rest."""
    return byte_dedup.repeated_bytes(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a word-pair model of the training documents."""
    return ngram_scores.scores(table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document states, by similarity to license notices."""
    return license_scan.license_matches(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts and comments."""
    return html_text.main_text(table(spark, data_dir, "pages"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stick together most."""
    return phrases.collocations(table(spark, data_dir, "documents"))
