"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents again; the last one returns their token pieces.  Write a stage's
result before you call the next one, which deletes the copies that it was made from.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from indicalake.llm import credential_links, line_frequency, ngram_join, piece_sampling, semantic_leaks
from indicalake.llm.queries import tokenizer_file
from indicalake.session import materialize, recorded_copies, release

_copies: list[str] = []  # what the last stage called has stored on its way


def stage(work):
    @functools.wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release(spark, _copies)
        with recorded_copies() as made:
            result = work(spark, docs, sf_dir)
        _copies.extend(made)
        return result
    return run_stage


@stage
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return line_frequency.clean_documents(docs)


@stage
def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.drop_near_copies(docs)


@stage
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return semantic_leaks.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@stage
def secret_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return credential_links.redact_credentials(docs)


@stage
def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled SentencePiece segmentations of the documents."""
    return piece_sampling.sample_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secret scan", secret_removal),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before: list[str] = []
    for _, work in STAGES:
        result = work(spark, docs, sf_dir)
        with recorded_copies() as written:
            docs = materialize(result)
        release(spark, before)
        before = written
    release(spark, _copies)
    return docs
