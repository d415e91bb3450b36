"""Delimited assessment files: header check, untouched text fields, broken lines marked.

Spark's own CSV reader takes one header for all files and turns a broken line
into shifted or missing fields.  Here each file is checked against the declared
columns first, which may stand in any order, and a line that does not parse
keeps its raw text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_COLUMNS = ("ano", "sigla_uf", "id_municipio", "rede", "media_portugues", "taxa_alfabetizacao")


def read_file_texts(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """``arquivo, conteudo``: every file under ``path`` as one text; gzipped files are unpacked."""
    texts = spark.read.text(path, wholetext=True)
    content = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    return texts.select(F.col("_metadata.file_path").alias("arquivo"), content.alias("conteudo"))


def fields_of(line: Column, delimiter: str, n: int) -> Column:
    """The ``n`` fields of ``line``, or NULL if it has another number or a misplaced quote.

    An unquoted empty field is NULL; a quoted one is an empty text.
    """
    d = re.escape(delimiter)
    field = rf'("(?:[^"]++|"")*+"|[^"{d}]*+)'
    record = r"\A" + d.join([field] * n) + r"\z"

    def value(raw: Column) -> Column:
        quoted = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
        return F.when(raw.startswith('"'), quoted).when(raw != "", raw)

    raw = F.array(*[F.regexp_extract(line, record, i + 1) for i in range(n)])  # the function below reads each once
    return F.when(line.rlike(record), F.transform(raw, value))


def with_header(files: DataFrame, delimiter: str = ",", columns: tuple[str, ...] = CSV_COLUMNS) -> DataFrame:
    """``files`` with ``header``, the names in the first line, and ``accepted``: it names
    exactly ``columns``, once each, in any order.  Null and empty files are not accepted."""
    header = fields_of(F.regexp_extract(F.col("conteudo"), r"\A([^\n]*?)(?:\r?\n|\z)", 1), delimiter, len(columns))
    expected = F.array(*[F.lit(c) for c in sorted(columns)])
    return (files.withColumn("header", header)
            .withColumn("accepted", F.coalesce(F.array_sort("header") == expected, F.lit(False))))


def csv_records(files: DataFrame, delimiter: str = ",", columns: tuple[str, ...] = CSV_COLUMNS) -> DataFrame:
    """``arquivo, linha``, the ``columns`` as text, ``corrupt, _raw``: the lines of accepted files.

    ``files`` has ``arquivo`` and ``conteudo``.  Lines end with LF or CRLF and are
    numbered from 1, the header; blank ones count but give no row.  A corrupt
    line has NULL in all ``columns``.
    """
    lines = (with_header(files, delimiter, columns).filter("accepted")
             .select("arquivo", "header", F.posexplode(F.split("conteudo", r"\r?\n")).alias("place", "_raw"))
             .filter((F.col("place") > 0) & F.col("_raw").rlike(r"[^ \t]"))
             .withColumn("fields", fields_of(F.col("_raw"), delimiter, len(columns))))
    named = [F.get("fields", F.array_position("header", F.lit(c)).cast("int") - 1).alias(c) for c in columns]
    return lines.select("arquivo", (F.col("place") + 1).cast("long").alias("linha"), *named,
                        F.col("fields").isNull().alias("corrupt"), "_raw")


def file_load_status(files: DataFrame, records: DataFrame) -> DataFrame:
    """``fonte, status, linhas, corrompidas, erro`` for every one of ``files``, given the ``records`` loaded."""
    counts = records.groupBy(F.col("arquivo").alias("fonte")).agg(
        F.count("*").alias("linhas"), F.count_if("corrupt").alias("corrompidas"))
    judged = with_header(files).select(F.col("arquivo").alias("fonte"), "accepted")
    zero = F.lit(0).cast("long")
    return judged.join(counts, "fonte", "left").select(
        "fonte", F.when(F.col("accepted"), "SUCCESS").otherwise("FAILED").alias("status"),
        F.coalesce("linhas", zero).alias("linhas"), F.coalesce("corrompidas", zero).alias("corrompidas"),
        F.when(~F.col("accepted"), "the first line does not name the declared columns").alias("erro"))
