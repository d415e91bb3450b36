"""Event delay, daily volume and payload-shape reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicalake.operators.canonical import first_deliveries
from indicalake.operators.stats import exact_percentiles
from indicalake.operators.validation import (
    is_json_integer, is_json_number, json_string, parse_payload,
)
from indicalake.session import materialize
from indicalake.sources.schemas import EVENT_FIELDS

FIELD_KINDS = {"ano": "integer", "rede": "integer", "taxa_alfabetizacao": "number"}


def event_lag(event_validation: DataFrame, sla_seconds: float = 3600.0) -> DataFrame:
    """Delay from event time to arrival for the first delivery of each valid event."""
    first = first_deliveries(event_validation.filter("valido").select(
        "event_id", "chegada", "seq", "source", "event_time"))
    lag = (F.unix_micros("chegada") - F.unix_micros("event_time")) / 1e6
    return first.select("event_id", "seq", "source", "event_time", "chegada",
                        lag.alias("atraso_segundos"), (lag > sla_seconds).alias("atrasado"))


def event_lag_summary(lags: DataFrame) -> DataFrame:
    """Per source: events, mean, greatest and 95th-percentile delay, and events beyond the agreed delay."""
    lags = materialize(lags.select("source", "atraso_segundos", "atrasado"))
    base = (lags.groupBy("source")
            .agg(F.count(F.lit(1)).alias("eventos"),
                 F.avg("atraso_segundos").alias("atraso_medio"),
                 F.max("atraso_segundos").alias("atraso_max"),
                 F.count_if("atrasado").alias("atrasados")))
    p95 = exact_percentiles(lags, ["source"], "atraso_segundos", {"atraso_p95": 0.95})
    return base.join(p95, "source", "left").select(
        "source", "eventos", "atraso_medio", "atraso_max", "atraso_p95", "atrasados")


def approx_lag_quantiles(lags: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p95 and p99 per source from mergeable sketches (rank error 1/accuracy)."""
    q = F.percentile_approx("atraso_segundos", [0.5, 0.95, 0.99], accuracy)
    return (lags.groupBy("source").agg(F.count(F.lit(1)).alias("eventos"), q.alias("_q"))
            .select("source", "eventos", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def daily_volume_check(lags: DataFrame, history: int = 7, threshold: float = 0.3) -> DataFrame:
    """Accepted events per UTC arrival day (empty days included) against the
    mean of the previous days.  The calendar has one row per day, so the
    unpartitioned window runs over a few thousand rows at most."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("chegada") / 86_400_000_000).cast("int"))
    daily = lags.groupBy(day.alias("dia")).agg(F.count(F.lit(1)).alias("eventos"))
    span = daily.agg(F.min("dia").alias("a"), F.max("dia").alias("b"))
    days = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("dia"))
    cal = days.join(daily, "dia", "left").select(
        "dia", F.coalesce("eventos", F.lit(0)).cast("long").alias("eventos"))
    w = Window.partitionBy(F.lit(0)).orderBy("dia").rowsBetween(-history, -1)
    out = cal.select("dia", "eventos", F.avg("eventos").over(w).alias("media_recente"))
    var = F.when(F.col("media_recente") != 0, F.col("eventos") / F.col("media_recente") - 1)
    return (out.withColumn("variacao", var)
            .withColumn("alerta", F.when(F.col("variacao") < -threshold, "drop")
                        .when(F.col("variacao") > threshold, "rise")))


def payload_shape(eventos: DataFrame) -> DataFrame:
    """Per schema version and contract field: rows, missing or null values and
    values of the wrong JSON type, plus one 'extra' row for unexpected keys."""
    p = parse_payload(eventos).filter(F.col("_v").isNotNull())
    names = [k for k, _ in EVENT_FIELDS]
    versao = json_string("schema_version")

    def wrong(k):
        t = F.col(f"_t_{k}")
        kind = FIELD_KINDS.get(k, "string")
        good = (is_json_integer(t) if kind == "integer" else
                is_json_number(t) if kind == "number" else t == "STRING")
        return F.when(t.isNull() | (t == "VOID"), 0).when(good, 0).otherwise(1)

    keys = F.json_object_keys("payload")
    extra = F.when(F.size(F.array_except(keys, F.array(*[F.lit(n) for n in names]))) > 0, 1).otherwise(0)
    cells = [F.struct(F.lit(k).alias("campo"),
                      F.when(F.col(f"_t_{k}").isNull() | (F.col(f"_t_{k}") == "VOID"), 1)
                      .otherwise(0).alias("a"), wrong(k).alias("w")) for k in names]
    cells.append(F.struct(F.lit("extra").alias("campo"), F.lit(0).alias("a"), extra.alias("w")))
    rows = p.select(versao.alias("versao"), F.explode(F.array(*cells)).alias("c"))
    return (rows.groupBy("versao", F.col("c.campo").alias("campo"))
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.sum("c.a").cast("long").alias("ausentes"),
                 F.sum("c.w").cast("long").alias("tipo_errado")))
