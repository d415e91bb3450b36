"""Token counts of documents without tokenizing any document.

A byte-level BPE tokenizer never merges across the start of a run of white
space, so a text's token count is the sum of the counts of its pre-tokens:
runs of white space with the word that follows.  Each distinct pre-token of
the corpus is tokenized once; documents only look the results up.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicalake.session import materialize

WHITE_SPACE = "\t-\r \x85\xa0  -     　"
PRE_TOKEN = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# A worker hands on its counts when it holds this many distinct pre-tokens.
FLUSH_AT = 300_000
ROWS_PER_BATCH = 20_000


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pre_token_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pre-tokens of a partition's texts with their number of uses."""
    def flushed(uses: Counter) -> Iterator[pa.RecordBatch]:
        items = iter(uses.items())
        while chunk := list(islice(items, ROWS_PER_BATCH)):
            pieces, counts = zip(*chunk)
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string()), pa.array(counts, pa.int64())],
                                             ["pre_token", "uses"])
        uses.clear()

    uses: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            uses.update(PRE_TOKEN.findall(text.as_py() or ""))
            if len(uses) >= FLUSH_AT:
                yield from flushed(uses)
    yield from flushed(uses)


def tokenized_vocabulary(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``pre_token, uses, n_tokens``: every distinct pre-token, tokenized once."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(e.ids) for e in encoded], pa.int64())],
                ["pre_token", "uses", "n_tokens"])

    return (texts.mapInArrow(pre_token_uses, "pre_token string, uses long")
            .groupBy("pre_token").agg(F.sum("uses").alias("uses"))
            .mapInArrow(tokenize, "pre_token string, uses long, n_tokens long"))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 frequent: int = 200_000, frequent_length: int = 256) -> DataFrame:
    """``id_col, n_bytes, n_tokens`` per row of ``docs``.

    The most used pre-tokens, up to ``frequent`` and none over ``frequent_length``
    characters, are sent to every worker: a table of bounded size that covers
    most of any text.  All others are joined by pre-token, so the vocabulary may
    grow without limit.

    A null text counts as empty (0 tokens).  Repeated rows and null or repeated
    ids each keep their own row; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = materialize(tokenized_vocabulary(texts.select("text"), tokenizer_path))
    short = vocabulary.filter(F.length("pre_token") <= frequent_length).withColumn("band", F.floor(8 * F.log2("uses")))
    lowest, room = None, frequent
    for band in sorted(short.groupBy("band").count().collect(), reverse=True):  # at most 8 bands for each doubling
        room -= band["count"]
        if room < 0:
            break
        lowest = band["band"]
    top = short.filter(F.col("band") >= F.lit(lowest).cast("long")).select("pre_token", "n_tokens").toPandas()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(top["pre_token"], top["n_tokens"].tolist())))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = known.value.get
        for batch in batches:
            sizes, sums, rest = [], [], []
            for text in batch.column(2).to_pylist():
                text = text or ""
                pieces = PRE_TOKEN.findall(text)
                counts = list(map(get, pieces, repeat(0)))
                sizes.append(len(text.encode()))
                sums.append(sum(counts))
                rest.append(list(Counter(p for p, n in zip(pieces, counts) if not n).items()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array([[p for p, _ in r] for r in rest], pa.list_(pa.string())),
                 pa.array([[n for _, n in r] for r in rest], pa.list_(pa.int64()))],
                ["row", "id", "n_bytes", "known", "pre_tokens", "uses"])

    id_type = texts.schema["id"].dataType.simpleString()
    rows = materialize(
        texts.select(F.monotonically_increasing_id().alias("row"), "id", "text")
        .mapInArrow(look_up, f"row long, id {id_type}, n_bytes long, known long, "
                             "pre_tokens array<string>, uses array<long>"))
    rare = (rows.select("row", F.explode(F.arrays_zip("pre_tokens", "uses")).alias("p"))
            .select("row", F.col("p.pre_tokens").alias("pre_token"), F.col("p.uses").alias("times"))
            .join(vocabulary.select("pre_token", "n_tokens"), "pre_token")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("n_tokens")).alias("rare")))
    return (rows.select("row", "id", "n_bytes", "known").join(rare, "row", "left")
            .select(F.col("id").alias(id_col), "n_bytes",
                    (F.col("known") + F.coalesce("rare", F.lit(0))).alias("n_tokens")))
