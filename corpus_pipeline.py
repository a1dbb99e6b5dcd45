"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run``
writes what a stage returns as Parquet and reads it again for the next one, so
no stage depends on executors that an earlier one used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import bpe_stream, decontamination, quality_rules, simhash, substring_dedup
from cohortlab.llm.jobs import BYTE_TOKENIZER, table, tokenizer_path
from cohortlab.operators.lineage import materialize


def reject_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that several places share out of the texts."""
    return substring_dedup.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe_stream.round_trip_digests(docs, tokenizer_path(BYTE_TOKENIZER), with_ids=True)


STAGES = [
    ("quality rules", reject_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
