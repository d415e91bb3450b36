"""What received files change: revision history of measurements, and how much rests on each file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicalake.operators.canonical import BUSINESS_KEY, assessment_rank, keep_extreme

MEASURES = ["media_portugues", "taxa_alfabetizacao"]
DELIVERY_KEY = [*BUSINESS_KEY, "recebido_em"]


def deliveries(batch_validated: DataFrame) -> DataFrame:
    """One row per business key and instant of receipt: the highest line, then seq.

    Files missing from the manifest share one instant, NULL, before all others.
    """
    valid = batch_validated.filter("valido").select(
        *DELIVERY_KEY, *MEASURES, F.struct("linha", "seq").alias("_order"))
    return keep_extreme(valid, DELIVERY_KEY, ["_order"])


def unchanged(a: Column, b: Column, tolerance: float = 1e-9) -> Column:
    return F.coalesce(F.abs(a - b) <= tolerance, a.isNull() & b.isNull())


def measurement_history(delivered: DataFrame) -> DataFrame:
    """Versions of each measurement with the time from which and until which they held.

    A delivery with the measures of the one before it opens no version.
    """
    in_time = Window.partitionBy(*BUSINESS_KEY).orderBy(F.asc_nulls_first("recebido_em"))
    same = F.lit(True)
    for c in MEASURES:
        same = same & unchanged(F.col(c), F.lag(c).over(in_time))
    opened = (delivered.withColumn("_new", (F.row_number().over(in_time) == 1) | ~same).filter("_new"))
    following = F.lead("recebido_em").over(in_time)
    return opened.select(*BUSINESS_KEY, F.row_number().over(in_time).alias("versao"), *MEASURES,
                         F.col("recebido_em").alias("valido_desde"), following.alias("valido_ate"),
                         following.isNull().alias("atual"))


def file_impact(batch_validated: DataFrame, canonical_event_keys: DataFrame, arquivos: DataFrame) -> DataFrame:
    """Per file: valid rows, canonical rows taken from it, and how many of these another
    file could replace, would vanish, or would take their indicator with them.

    ``canonical_event_keys`` has the business keys of the canonical table's event rows.
    """
    rows = batch_validated.select("arquivo", "valido", *BUSINESS_KEY, "recebido_em", "linha", "seq")
    # the winner's file, and whether any other file has the key: one aggregation
    chosen = rows.filter("valido").groupBy(*BUSINESS_KEY).agg(
        F.max(F.struct(assessment_rank().alias("rank"), "arquivo"))["arquivo"].alias("arquivo"),
        (F.min("arquivo") != F.max("arquivo")).alias("_elsewhere"))
    seen = canonical_event_keys.select(*BUSINESS_KEY).distinct().withColumn("_event", F.lit(True))
    rests = (chosen.join(seen, BUSINESS_KEY, "left").groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("canonicas"), F.count_if("_elsewhere").alias("substituiveis"),
        F.count_if(~F.col("_elsewhere")).alias("exclusivas"),
        F.count_if(~F.col("_elsewhere") & F.col("_event").isNull()).alias("indicadores_perdidos")))
    valid = rows.groupBy("arquivo").agg(F.count_if("valido").alias("validas"))
    files = arquivos.select("arquivo").union(valid.select("arquivo")).distinct()
    return (files.join(valid, "arquivo", "left").join(rests, "arquivo", "left").na.fill(0)
            .select("arquivo", "validas", "canonicas", "substituiveis", "exclusivas", "indicadores_perdidos"))
