"""Quality rules: basic text statistics and lines repeated across a host.

A line is boilerplate when a certain share of the different documents of one
host hold it, so the same line gets the same verdict however large the host has
grown.  Near copies of one text count once: documents are told apart by the
smallest hash of their 3-word windows, which most near copies share.  A document
that loses too many of its words with such lines is depleted and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicalake.llm.text_scan import (LOWER, Block, blocks, codes_of, encode_spans, lists, per_document,
                                      prefix_sums, span_hash, words_of)
from indicalake.session import materialize, number_rows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
DIGITS = LOWER.copy()
DIGITS[48:58] = 48

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "signature long, lines array<long>, line_words array<int>, line_numbers array<int>")


def line_spans(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``starts, ends, documents`` of all lines that hold a word."""
    breaks = np.flatnonzero(block.data == 10)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))[:len(starts)]
    ends = ends - (block.data[ends - 1] == 10)
    words = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    docs = np.searchsorted(block.offsets, starts, side="right") - 1
    return starts[words], ends[words], docs[words]


def describe(block: Block) -> list[pa.Array]:
    """The columns of ``STATISTICS`` for a block of documents."""
    n, offsets = len(block.offsets) - 1, block.word_offsets
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    word_chars = characters[block.ends] - characters[block.starts]

    starts, ends, docs = line_spans(block)
    texts = encode_spans(block.data, starts, ends)
    _, first = np.unique(docs * len(texts.dictionary) + codes_of(texts), return_index=True)
    n_dup = np.bincount(docs, minlength=n) - np.bincount(docs[first], minlength=n)

    words, at = codes_of(words_of(block)), np.arange(len(block.starts))
    at = at[at + 3 <= offsets[1:][block.word_doc]]
    window = block.word_doc[at]
    for shift in range(3):  # number what is equal so far, then add the next word
        _, window = np.unique(window * (len(words) + 1) + words[at + shift], return_inverse=True)
    twice = at[np.bincount(window)[window] > 1]
    covered = np.zeros(len(block.starts) + 2, bool)
    for shift in range(3):
        covered[twice + shift] = True

    signature = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    hashes, of = block.shingles(3)
    np.minimum.at(signature, of, hashes)

    # lines are compared without case, digits and the amount of white space
    words = prefix_sums(span_hash(prefix_sums(DIGITS[block.data]), block.starts, block.ends))
    from_word, to_word = np.searchsorted(block.starts, starts), np.searchsorted(block.starts, ends)
    normal = span_hash(words, from_word, to_word).view(np.int64)
    breaks = np.flatnonzero(block.data == 10)
    numbers = np.searchsorted(breaks, starts) - np.searchsorted(breaks, block.offsets[docs])
    return [pa.array(x) for x in (np.diff(offsets), per_document(word_chars, offsets),
                                  per_document(SYMBOLS[block.data], block.offsets), n_dup,
                                  per_document(covered[:-2], offsets), signature.view(np.int64))] + [
        lists(x, docs, n) for x in (normal, (to_word - from_word).astype(np.int32), numbers.astype(np.int32))]


def text_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and ``STATISTICS`` of every document, from whole texts."""
    names = [x.split()[0] for x in STATISTICS.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in blocks(batch.column(len(keep))):
                kept = [batch.column(i).slice(first, end - first) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(kept + describe(block), keep + names)

    rows = docs.select(*keep, F.col(text_col).alias("_text"))
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(scan, f"{kept}, {STATISTICS}")


def boilerplate_lines(stats: DataFrame, min_share: float, min_docs: int) -> DataFrame:
    """``host, line`` of lines in at least ``min_share`` of a host's different documents.

    Below ``min_docs`` documents a share says nothing; such lines stay.
    """
    hosts = (stats.filter("n_words > 0").select("host", "signature").distinct()
             .groupBy("host").agg(F.count("*").alias("documents")))
    in_docs = stats.select("host", "signature", F.explode(F.array_distinct("lines")).alias("line")).distinct()
    return (in_docs.groupBy("host", "line").agg(F.count("*").alias("different"))
            .filter(F.col("different") >= min_docs).join(hosts, "host")
            .filter(F.col("different") >= min_share * F.col("documents")).select("host", "line"))


def base_failed(min_words: int = 50, max_repeated: int = 50) -> Column:
    """Too short, or over ``max_repeated`` percent of the words in repeated 3-word windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    **limits) -> DataFrame:
    """One row per document: ``row, id_col``, the statistics, ``removed`` (numbers of
    boilerplate lines, from 0), ``n_words_left``, ``base_failed``, ``kept``.

    ``row`` tells the rows of ``docs`` apart.  A null or empty text has no
    words and fails the base rules.  Null hosts form one host.  Repeated rows and
    ids each get a verdict.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    return judge_texts(texts, **limits).withColumnRenamed("id", id_col)


def judge_texts(texts: DataFrame, min_share: float = 0.08, min_docs: int = 20, min_left: float = 0.25) -> DataFrame:
    """``judge_documents`` for ``row, id, host, text``, read once."""
    texts = texts.withColumn("host", F.coalesce(F.col("host").cast("string"), F.lit("")))
    stats = materialize(text_statistics(texts, ["row", "id", "host"]))
    lines = stats.select("row", "host", F.explode(F.arrays_zip("lines", "line_words", "line_numbers")).alias("l"))
    removed = (lines.select("row", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("n"),
                            F.col("l.line_numbers").alias("number"))
               .join(boilerplate_lines(stats, min_share, min_docs), ["host", "line"])
               .groupBy("row").agg(F.collect_list("number").alias("removed"), F.sum("n").alias("n_removed")))
    left = F.col("n_words") - F.coalesce("n_removed", F.lit(0))
    return (stats.drop("lines", "line_words", "line_numbers", "signature", "host").join(removed, "row", "left")
            .withColumn("n_words_left", left).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_words_left") >= min_left * F.col("n_words")))
            .drop("n_removed"))


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    **limits) -> DataFrame:
    """The documents worth keeping, in their own columns, without boilerplate lines."""
    rows = number_rows(docs)
    texts = rows.select("row", *[F.col(f"doc.`{c}`").alias(x) for x, c in
                                 (("id", id_col), ("host", host_col), ("text", text_col))])
    verdicts = judge_texts(texts, **limits).filter("kept").select("row", "removed")

    @F.pandas_udf("string")
    def without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
        gone = (set(() if r is None else r) for r in removed)
        return pd.Series(["\n".join(x for i, x in enumerate(t.split("\n")) if i not in g)
                          for t, g in zip(texts, gone)], dtype=object)

    text = F.col(f"doc.`{text_col}`")
    cleaned = F.when(F.col("removed").isNull(), text).otherwise(without_lines(text, "removed"))
    return (rows.join(verdicts, "row")
            .select(*[cleaned.alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns]))
