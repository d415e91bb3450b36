"""Dimension enrichment and target comparison (equi-joins on small registers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


LEVELS = ("municipio", "uf", "brasil")


def unique_targets(meta: DataFrame, key: list[str]) -> DataFrame:
    """Targets with identical repeated rows counted once (one row per key)."""
    return meta.select(*key, "meta").distinct()


def enrich(mart: DataFrame, municipio: DataFrame, uf: DataFrame) -> DataFrame:
    """Attach municipality attributes by code and state attributes by the row's
    own state.  Left joins on unique keys, so no row is dropped or multiplied."""
    cities = (municipio.select(
        "id_municipio", F.col("nome").alias("nome_municipio"), "populacao",
        "renda_per_capita", "idhm"))
    states = (uf.select(
        "sigla_uf", F.col("nome").alias("nome_uf"), "codigo_uf", "regiao"))
    return mart.join(cities, "id_municipio", "left").join(states, "sigla_uf", "left")


def attach_targets(mart: DataFrame, meta_municipio: DataFrame, meta_uf: DataFrame,
                   meta_brasil: DataFrame) -> DataFrame:
    """Add the year's targets at the three levels and the most specific non-NULL one."""
    mm = (unique_targets(meta_municipio, ["ano", "id_municipio"])
                           .withColumnRenamed("meta", "meta_municipio"))
    mu = (unique_targets(meta_uf, ["ano", "sigla_uf"])
                           .withColumnRenamed("meta", "meta_uf"))
    mb = (unique_targets(meta_brasil, ["ano"])
                           .withColumnRenamed("meta", "meta_brasil"))
    out = (mart.join(mm, ["ano", "id_municipio"], "left")
               .join(mu, ["ano", "sigla_uf"], "left")
               .join(mb, ["ano"], "left"))
    return out.select(
        "*",
        F.coalesce("meta_municipio", "meta_uf", "meta_brasil").alias("meta"),
        F.when(F.col("meta_municipio").isNotNull(), "municipio")
         .when(F.col("meta_uf").isNotNull(), "uf")
         .when(F.col("meta_brasil").isNotNull(), "brasil").alias("nivel_meta"))


def with_gap(df: DataFrame, rate: str = "taxa", target: str = "meta") -> DataFrame:
    gap = F.col(rate) - F.col(target)
    return df.withColumn("gap", gap).withColumn("atingiu", gap >= 0)


def target_vs_result(with_targets: DataFrame, rede: int = 0) -> DataFrame:
    """Observed rate of one network against its most specific target."""
    one = with_targets.filter(F.col("rede") == rede)
    return with_gap(one.select("ano", "sigla_uf", "id_municipio",
                               F.col("taxa_alfabetizacao_media").alias("taxa"),
                               "meta", "nivel_meta"))


def state_target_vs_result(summary: DataFrame, meta_uf: DataFrame, meta_brasil: DataFrame,
                           rede: int = 0) -> DataFrame:
    """State mean rate against the state target, falling back to the national one."""
    mu = (unique_targets(meta_uf, ["ano", "sigla_uf"])
                           .withColumnRenamed("meta", "meta_uf"))
    mb = (unique_targets(meta_brasil, ["ano"])
                           .withColumnRenamed("meta", "meta_brasil"))
    one = (summary.filter(F.col("rede") == rede)
           .select("ano", "sigla_uf", F.col("taxa_alfabetizacao_media").alias("taxa"))
           .join(mu, ["ano", "sigla_uf"], "left").join(mb, ["ano"], "left"))
    return with_gap(one.select(
        "ano", "sigla_uf", "taxa", F.coalesce("meta_uf", "meta_brasil").alias("meta"),
        F.when(F.col("meta_uf").isNotNull(), "uf")
         .when(F.col("meta_brasil").isNotNull(), "brasil").alias("nivel_meta")))


def national_target_vs_result(silver: DataFrame, meta_brasil: DataFrame,
                              rede: int = 0) -> DataFrame:
    """National mean rate over canonical rows of one network against the national target."""
    mb = unique_targets(meta_brasil, ["ano"])
    yearly = (silver.filter(F.col("rede") == rede).groupBy("ano")
              .agg(F.avg("taxa_alfabetizacao").alias("taxa"), F.count(F.lit(1)).alias("linhas")))
    return with_gap(yearly.join(mb, ["ano"], "left").select("ano", "taxa", "linhas", "meta"))


def state_target_attainment(results: DataFrame) -> DataFrame:
    """Per year and state: municipalities, those with a known outcome, those meeting the target."""
    return (results.groupBy("ano", "sigla_uf")
            .agg(F.count(F.lit(1)).alias("municipios"),
                 F.count("atingiu").alias("com_meta"),
                 F.count_if(F.col("atingiu")).alias("atingiram"))
            .withColumn("fracao", F.try_divide(F.col("atingiram").cast("double"), F.col("com_meta"))))


def gap_trend(results: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Each year's gap to the target beside the latest earlier known one.

    ``fechando`` is true where the earlier year fell short and the gap has since
    risen, and NULL where either gap is unknown.
    """
    earlier = (Window.partitionBy("sigla_uf", "id_municipio").orderBy("ano")
               .rowsBetween(Window.unboundedPreceding, -1))
    known = F.when(F.col("gap").isNotNull(), F.struct("ano", "gap"))
    change = F.col("gap") - F.col("gap_anterior")
    return (results.select("ano", "sigla_uf", "id_municipio", "gap", F.last(known, ignorenulls=True).over(earlier).alias("_e"))
            .select("ano", "sigla_uf", "id_municipio", "gap", F.col("_e.ano").alias("ano_anterior"),
                    F.col("_e.gap").alias("gap_anterior"))
            .withColumn("variacao", F.when(F.abs(change) < tolerance, 0.0).otherwise(change))
            .withColumn("fechando", F.when(F.col("variacao").isNotNull(),
                                           (F.col("gap_anterior") < 0) & (F.col("variacao") > 0))))
