"""Indicator marts over the canonical table and their analytical views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MART_KEY = ["ano", "sigla_uf", "id_municipio", "rede"]
SERIES_KEY = ["sigla_uf", "id_municipio", "rede"]


def municipality_indicators(silver: DataFrame) -> DataFrame:
    """Per year, state, municipality and network: mean rate, mean score, share
    flagged literate among non-NULL flags, row count and latest processing time.

    Means are unweighted over rows and mix batch and event rows; networks are
    never combined.  The aggregation is partial before the shuffle, so a hot
    municipality costs one row per task.
    """
    share = F.when(F.col("alfabetizado"), 1.0).when(~F.col("alfabetizado"), 0.0)
    return (silver.groupBy(*MART_KEY, "rede_label")
            .agg(F.avg("taxa_alfabetizacao").alias("taxa_alfabetizacao_media"),
                 F.avg("media_portugues").alias("media_portugues"),
                 F.avg(share).alias("pct_registros_alfabetizados"),
                 F.count(F.lit(1)).alias("quantidade_registros"),
                 F.max("processed_at").alias("updated_at")))


def state_summary(silver: DataFrame) -> DataFrame:
    """Per year, state and network: mean rate over rows (not over municipality
    means), exact distinct municipalities covered and latest processing time."""
    return (silver.groupBy("ano", "sigla_uf", "rede", "rede_label")
            .agg(F.avg("taxa_alfabetizacao").alias("taxa_alfabetizacao_media"),
                 F.count_distinct("id_municipio").alias("municipios_cobertos"),
                 F.max("processed_at").alias("updated_at")))


def lookup_indicator(mart: DataFrame, id_municipio: str) -> DataFrame:
    """One municipality's rows, matched exactly (the filter reaches the scan)."""
    return mart.filter(F.col("id_municipio") == F.lit(id_municipio))


def busiest_municipality(mart: DataFrame) -> DataFrame:
    """One-row frame: the code with most canonical rows, ties to the smallest code."""
    counts = mart.groupBy("id_municipio").agg(F.sum("quantidade_registros").alias("count"))
    return counts.agg(F.min_by("id_municipio", F.struct(-F.col("count"), F.col("id_municipio")))
                      .alias("id_municipio"))


def rank_municipalities(mart: DataFrame, k: int = 10) -> DataFrame:
    """Rank by rate within year, state and network; ties share a position.

    ``rank() <= k`` plans as a per-partition group limit before the final
    window, so only candidate rows cross the shuffle.
    """
    w = Window.partitionBy("ano", "sigla_uf", "rede").orderBy(F.col("taxa_alfabetizacao_media").desc())
    ranked = (mart.filter(F.col("taxa_alfabetizacao_media").isNotNull())
              .select("ano", "sigla_uf", "rede", "id_municipio",
                      F.col("taxa_alfabetizacao_media").alias("taxa"),
                      F.rank().over(w).alias("posicao")))
    return ranked.filter(F.col("posicao") <= k)


def yearly_evolution(mart: DataFrame) -> DataFrame:
    """Previous year present, its rate, the change and the gap in years."""
    w = Window.partitionBy(*SERIES_KEY).orderBy("ano")
    prev_ano = F.lag("ano").over(w)
    prev_rate = F.lag("taxa_alfabetizacao_media").over(w)
    return (mart.select(*MART_KEY, F.col("taxa_alfabetizacao_media").alias("taxa"),
                        prev_ano.alias("ano_anterior"), prev_rate.alias("taxa_anterior"))
            .withColumn("variacao", F.col("taxa") - F.col("taxa_anterior"))
            .withColumn("year_gap", (F.col("ano") - F.col("ano_anterior")).cast("int")))


def rate_trend(mart: DataFrame) -> DataFrame:
    """First and last observed rate and the least-squares slope per year.

    A plain grouped aggregation (``regr_slope`` with ``min_by``/``max_by``),
    so series of any length aggregate partially without a window sort.
    """
    rated = mart.filter(F.col("taxa_alfabetizacao_media").isNotNull())
    y, x = F.col("taxa_alfabetizacao_media"), F.col("ano").cast("double")
    return (rated.groupBy(*SERIES_KEY)
            .agg(F.count(F.lit(1)).alias("anos"),
                 F.min("ano").alias("primeiro_ano"), F.max("ano").alias("ultimo_ano"),
                 F.min_by(y, F.col("ano")).alias("taxa_primeiro"),
                 F.max_by(y, F.col("ano")).alias("taxa_ultimo"),
                 F.regr_slope(y, x).alias("inclinacao"))
            .withColumn("inclinacao",
                        F.when(F.col("anos") >= 2, F.col("inclinacao"))))


def rate_anomalies(mart: DataFrame, min_history: int = 3, z_limit: float = 3.0) -> DataFrame:
    """z-score of each rate against the mean and sample deviation of all earlier years."""
    rated = mart.filter(F.col("taxa_alfabetizacao_media").isNotNull())
    w = (Window.partitionBy(*SERIES_KEY).orderBy("ano")
         .rowsBetween(Window.unboundedPreceding, -1))
    taxa = F.col("taxa_alfabetizacao_media")
    hist = rated.select(*MART_KEY, taxa.alias("taxa"),
                        F.count(taxa).over(w).alias("historico"),
                        F.avg(taxa).over(w).alias("media_hist"),
                        F.stddev_samp(taxa).over(w).alias("desvio_hist"))
    z = F.when(F.col("desvio_hist") != 0,
               (F.col("taxa") - F.col("media_hist")) / F.col("desvio_hist"))
    return (hist.filter(F.col("historico") >= min_history)
            .withColumn("z", z)
            .withColumn("anomalia", F.coalesce(F.abs(F.col("z")) > z_limit, F.lit(False))))


def batch_event_agreement(silver: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The official rate beside the mean rate of events, for indicators that have both.

    The municipal mart blends the two into one mean; a large difference here shows
    where that mean hides a disagreement.
    """
    rate, official = F.col("taxa_alfabetizacao"), F.col("event_id").isNull()
    both = (silver.filter(rate.isNotNull()).groupBy(*MART_KEY)
            .agg(F.max(F.when(official, rate)).alias("taxa_batch"), F.avg(F.when(~official, rate)).alias("taxa_evento"),
                 F.count_if(~official).alias("eventos"))
            .filter(F.col("taxa_batch").isNotNull() & (F.col("eventos") > 0)))
    apart = F.col("taxa_evento") - F.col("taxa_batch")
    return both.withColumn("diferenca", F.when(F.abs(apart) < tolerance, 0.0).otherwise(apart))


def network_mix(silver: DataFrame) -> DataFrame:
    """Per year and state, the share of rows and of municipalities by school network and origin.

    Rows are first counted by municipality, so both levels add up small counts.
    """
    place = ["ano", "sigla_uf"]
    origin = F.when(F.col("event_id").isNull(), "batch").otherwise("evento")
    counts = (silver.groupBy(*place, "rede", origin.alias("origem"), "id_municipio")
              .agg(F.count(F.lit(1)).alias("_rows")))
    parts = counts.groupBy(*place, "rede", "origem").agg(F.sum("_rows").alias("linhas"), F.count("id_municipio").alias("municipios"))
    whole = (counts.groupBy(*place, "id_municipio").agg(F.sum("_rows").alias("_rows"))
             .groupBy(*place).agg(F.sum("_rows").alias("_all_rows"), F.count("id_municipio").alias("_all_cities")))
    return parts.join(whole, place).select(
        *place, "rede", "origem", "linhas", "municipios", (F.col("linhas") / F.col("_all_rows")).alias("fracao_linhas"),
        F.try_divide("municipios", "_all_cities").alias("fracao_municipios"))
