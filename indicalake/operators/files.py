"""Per-file reports over the raw assessment rows: fingerprints, drift, row counts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicalake.functions.text import NUMBER, space_trim, strict_number
from indicalake.operators.validation import RAW_FIELDS

FORM = {
    "ano": r"\A[0-9]+\z", "rede": r"\A[0-9]+\z", "id_municipio": r"\A[0-9]{1,7}\z",
    "media_portugues": NUMBER, "taxa_alfabetizacao": NUMBER, "sigla_uf": r"\A[A-Za-z]{2}\z",
}


def file_fingerprints(avaliacao: DataFrame, arquivos: DataFrame) -> DataFrame:
    """Content fingerprint per file and the earliest-received file it repeats.

    Rows are co-located by file and sorted by line, then hashed as a stream
    in Arrow batches (the hashing function is nested so it ships with the
    job, not by module name).
    """
    def _stream_hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Incremental SHA-256 per file over rows arriving sorted by (arquivo, linha).

        Memory is one Arrow batch, whatever the file size; a file is hashed in
        the one task that holds it because SHA-256 is sequential.
        """
        current, h, n = None, None, 0
        for pdf in batches:
            cols = [pdf[c].fillna("").astype(str) for c in RAW_FIELDS]
            lines = cols[0].str.cat(cols[1:], sep=",")
            out = []
            for arquivo, group in lines.groupby(pdf["arquivo"], sort=False):
                if arquivo != current:
                    if current is not None:
                        out.append((current, n, h.hexdigest()))
                    current, h, n = arquivo, hashlib.sha256(), 0
                    text = "\n".join(group)
                else:
                    text = "\n" + "\n".join(group)
                h.update(text.encode("utf-8"))
                n += len(group)
            if out:
                yield pd.DataFrame(out, columns=["arquivo", "linhas", "fingerprint"])
        if current is not None:
            yield pd.DataFrame([(current, n, h.hexdigest())],
                               columns=["arquivo", "linhas", "fingerprint"])

    rows = (avaliacao.select("arquivo", "linha", *RAW_FIELDS)
            .repartition("arquivo").sortWithinPartitions("arquivo", "linha"))
    prints = rows.mapInPandas(_stream_hashes, "arquivo string, linhas long, fingerprint string")
    received = arquivos.select("arquivo", "recebido_em")
    ranked = prints.join(received, "arquivo", "left").select(
        "arquivo", "linhas", "fingerprint",
        F.struct(F.col("recebido_em").isNull().alias("a"), F.col("recebido_em").alias("b"),
                 F.col("arquivo").alias("c")).alias("_order"))
    first = ranked.groupBy("fingerprint").agg(F.min("_order").alias("_first"))
    return (ranked.join(first, "fingerprint")
            .select("arquivo", "linhas", "fingerprint",
                    F.when(F.col("_first.c") != F.col("arquivo"), F.col("_first.c")).alias("copia_de")))


def malformed(c: str) -> Column:
    """Text of the wrong form for its field, or a number beyond the finite range."""
    wrong = ~space_trim(c).rlike(FORM[c])
    return wrong | strict_number(c).isNull() if FORM[c] == NUMBER else wrong


def schema_drift(avaliacao: DataFrame) -> DataFrame:
    """Per file and field: non-NULL values, values of the wrong form, empty columns."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(c).isNotNull().alias("v"),
                 (F.col(c).isNotNull() & malformed(c)).alias("bad"))
        for c in RAW_FIELDS]))
    out = (avaliacao.select("arquivo", cells.alias("c"))
           .groupBy("arquivo", F.col("c.coluna").alias("coluna"))
           .agg(F.count_if("c.v").alias("valores"), F.count_if("c.bad").alias("falhas")))
    return out.withColumn("ausente", F.col("valores") == 0)


def file_row_reconciliation(batch_validation: DataFrame, arquivos: DataFrame) -> DataFrame:
    """Declared rows per file against rows landed and rows that passed validation."""
    landed = (batch_validation.groupBy("arquivo")
              .agg(F.count(F.lit(1)).alias("recebidas"), F.count_if("valido").alias("validas")))
    manifest = arquivos.select("arquivo", "linhas_declaradas", F.lit(True).alias("_listed"))
    j = manifest.join(landed, "arquivo", "full_outer")
    estado = (F.when(F.col("_listed").isNull(), "sem_manifesto")
              .when(F.col("linhas_declaradas").isNull(), "sem_declaracao")
              .when(F.col("linhas_declaradas") == F.coalesce("recebidas", F.lit(0)), "ok")
              .otherwise("divergente"))
    return j.select("arquivo", "linhas_declaradas",
                    F.coalesce("recebidas", F.lit(0)).cast("long").alias("recebidas"),
                    F.coalesce("validas", F.lit(0)).cast("long").alias("validas"),
                    estado.alias("estado"))
