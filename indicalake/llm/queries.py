"""Corpus jobs over the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicalake.llm import (credential_links, host_reputation, id_files, lexical_search, line_frequency, ngram_join,
                            periodic_runs, piece_sampling, repeated_spans, semantic_leaks, source_mixing, token_counts,
                            toxicity)
from indicalake.session import new_workspace


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to shard files and report, from the
    files, where each document starts, its length and a checksum of its ids."""
    manifest = id_files.write_id_files(documents(spark, tables_dir), new_workspace(spark, "token-ids"),
                                       tokenizer_file("word_bpe_49k.json"), end_id=2)
    found = id_files.map_documents(manifest, lambda ids: zlib.crc32(np.asarray(ids, "<u4").tobytes()), "long")
    return found.select("doc_id", "start", F.col("n_ids").alias("n_tokens"), F.col("result").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 1,024."""
    counts = token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    found = line_frequency.judge_documents(documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "n_words_left")


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's url by listed rules and its host's reputation.

    The document a page was made from, the last number of its path, tells its
    quality label; a page of low quality is a bad outcome for its host.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    number = F.regexp_extract(host_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    outcomes = (pages.select(host_reputation.url_host(F.col("url")).alias("host"),
                             number.try_cast("long").alias("doc_id"))
                .join(labels, "doc_id").select("host", (1 - F.col("quality")).alias("bad")))
    return host_reputation.judge_urls(pages, outcomes, URL_RULES)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the plain kinds and all spans."""
    found = credential_links.find_credentials(documents(spark, tables_dir))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
    plain = F.filter("spans", lambda s: ~s["weak"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["name"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.  A third of the ids is held out: its labels are never used."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    scores = toxicity.score_toxicity(documents(spark, tables_dir), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 90 % alike."""
    return (ngram_join.similar_documents(documents(spark, tables_dir), n=3, percent=90)
            .select("doc_id", "n_shingles", "component_id"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sampled segmentation of every document, decoded as a check."""
    return piece_sampling.sample_pieces(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that occur elsewhere too."""
    found = repeated_spans.remove_repeated(documents(spark, tables_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents repeat, word for word or reworded."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return semantic_leaks.find_leaks(documents(spark, tables_dir), benchmark).drop("row")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself periodically, its strongest run, and
    checksums of all runs and of the text with every run cut to one period."""
    found = periodic_runs.find_runs(docs)
    stronger = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(stronger(b, a), b).otherwise(a))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", "n_words", "runs", "collapsed", best.alias("best"))
    return found.select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2, 1, 5, 2, 1
    and so on in the order of their names.  Documents labelled as good are taken
    four times as readily as those labelled as bad."""
    quality = spark.read.parquet(f"{tables_dir}/labels.parquet").select(
        "doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0).alias("quality"))

    def weigh(sources: DataFrame) -> DataFrame:
        place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return sources.withColumn("weight", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS)))

    mix = source_mixing.mix_sources(documents(spark, tables_dir), weigh, quality=quality)
    return mix.select("doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size") + F.col("part")).alias("taken"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return lexical_search.search_documents(documents(spark, tables_dir),
                                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
