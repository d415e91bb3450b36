"""Repair and republish quarantined events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from indicalake.sources.sinks import path_exists


REPAIRED = ["chegada", "seq", "event_time", "ano", "sigla_uf", "id_municipio", "rede", "taxa_alfabetizacao", "source"]


def percent_rate_repairs(events_validated: DataFrame) -> DataFrame:
    """``event_id`` and ``REPAIRED`` columns of events rejected only for a rate sent in percent
    (a JSON number in (1, 100]), which is divided by 100.

    An event id keeps its earliest such delivery, and none if any delivery of it is valid.  Both
    follow from one grouping, so every event is read and validated once.
    """
    percent = (F.col("failures") == F.array(F.lit("rate"))) & (F.col("_sent_rate") > 1) & (F.col("_sent_rate") <= 100)
    repaired = F.struct(*[(F.col("_sent_rate") / 100.0).alias(c) if c == "taxa_alfabetizacao" else F.col(c) for c in REPAIRED])
    return (events_validated.filter(F.col("valido") | percent)
            .groupBy("event_id").agg(F.bool_or("valido").alias("_valid"), F.min(F.when(~F.col("valido"), repaired)).alias("_r"))
            .filter(~F.col("_valid")).select("event_id", "_r.*"))


def replay_percent_rates(run, events_validated: DataFrame) -> None:
    """Republish repaired events not delivered validly and not replayed before.

    Each republished event gets a new id derived from the original id and
    the replay run, keeps the original id, and the replay is audited.
    """
    fresh = percent_rate_repairs(events_validated)
    path = run.path("replays")
    if path_exists(run.spark, path):
        done = run.spark.read.parquet(path).select(F.col("event_id_original").alias("event_id"))
        fresh = fresh.join(done, "event_id", "left_anti")
    h = F.sha2(F.concat_ws("|", F.col("event_id"), F.lit(run.run_id)), 256)
    new_id = F.concat_ws("-", *[F.substring(h, a, n) for a, n in
                                ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    out = fresh.select(F.col("event_id").alias("event_id_original"), new_id.alias("event_id"),
                       "seq", "event_time", "ano", "sigla_uf", "id_municipio", "rede",
                       "taxa_alfabetizacao", "source", F.lit(run.run_id).alias("replay_run_id"))
    # append-only: ids already replayed were removed above, so a rerun appends nothing
    with run.task("quarantine_replay") as counts:
        seen = Observation()
        out.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(path)
        counts |= {"rows_read": seen.get["n"], "rows_written": seen.get["n"], "rows_rejected": 0}
