"""Analytics over the run-audit history: volume, alerts, service levels, cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicalake.operators.stats import exact_percentiles, greatest_before, mean_of_previous, time_slices
from indicalake.session import materialize

def seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / 1e6

def distinct_runs(execucoes: DataFrame) -> DataFrame:
    """The audit history with identical repeated rows counted once."""
    return execucoes.distinct()

def volume_check(runs: DataFrame, history: int = 7, threshold: float = 0.3) -> DataFrame:
    """Rows read by each successful run against the mean of the task's previous runs."""
    ok = runs.filter((F.col("status") == "SUCCESS") & F.col("rows_read").isNotNull())
    sliced = time_slices(ok.select("run_id", "task_name", "started_at", "rows_read"), ["task_name"], "started_at")
    out = mean_of_previous(sliced, ["task_name"], ["started_at", "run_id"], "rows_read", history)
    var = F.when(F.col("media_recente") != 0, F.col("rows_read") / F.col("media_recente") - 1)
    return (out.withColumn("variacao", var)
            .withColumn("alerta", F.when(F.col("variacao") < -threshold, "drop")
                        .when(F.col("variacao") > threshold, "rise")))

def operational_alerts(runs: DataFrame, rejection: float = 0.05, lag_hours: float = 1.0,
                       stale_hours: float = 24.0, drop: float = 0.3) -> DataFrame:
    """The six operational alerts, one row per alert fired with its measure."""
    runs = materialize(runs)  # every alert reads them
    def alert(df, name, valor):
        return df.select("run_id", "task_name", F.lit(name).alias("alerta"),
                         valor.cast("double").alias("valor"))

    ok = F.col("status") == "SUCCESS"
    failures = alert(runs.filter(F.col("status") == "FAILED"), "task_failure", F.lit(None))
    bronze_loaded = (runs.filter(ok & F.col("task_name").isin("bronze_batch", "bronze_streaming")
                                 & (F.col("rows_written") > 0))
                     .select("run_id").distinct())
    empty = alert(runs.filter(ok & (F.col("task_name") == "silver") & (F.col("rows_written") == 0))
                  .join(bronze_loaded, "run_id", "left_semi"), "empty_silver", F.col("rows_written"))
    ratio = F.col("rows_rejected") / F.col("rows_read")
    rejected = alert(runs.filter(ok & (F.col("rows_read") > 0) & (ratio > rejection)),
                     "rejection", ratio)
    drops = alert(volume_check(runs, threshold=drop).filter(F.col("alerta") == "drop"),
                  "volume_drop", F.col("variacao"))
    lag = seconds_between("finished_at", "max_event_time") / 3600.0
    lagging = alert(runs.filter(ok & (F.col("task_name") == "bronze_streaming")
                                & (lag > lag_hours)), "event_lag", lag)
    gold = greatest_before(time_slices(runs.filter(F.col("task_name") == "gold"), [], "started_at"), "started_at",
                           F.when(ok, F.unix_micros("finished_at")), "_last_ok")
    age = (F.unix_micros("started_at") - F.col("_last_ok")) / 3.6e9
    stale = alert(gold.filter(age > stale_hours), "stale_gold", age)
    return (failures.unionByName(empty).unionByName(rejected).unionByName(drops)
            .unionByName(lagging).unionByName(stale))

def slo_report(runs: DataFrame, min_success: float = 0.99, max_p95_seconds: float = 900.0,
               max_rejection: float = 0.05) -> DataFrame:
    """Success rate, 95th-percentile duration and rejection rate per task."""
    ok = F.col("status") == "SUCCESS"
    both = ok & F.col("rows_rejected").isNotNull() & F.col("rows_read").isNotNull()
    base = (runs.groupBy("task_name")
            .agg(F.count(F.lit(1)).alias("execucoes"),
                 F.count_if(ok).alias("_ok"),
                 F.count_if(F.col("status") == "FAILED").alias("_failed"),
                 F.sum(F.when(both, F.col("rows_rejected"))).alias("_rej"),
                 F.sum(F.when(both, F.col("rows_read"))).alias("_read")))
    durations = materialize(runs.filter(ok & F.col("finished_at").isNotNull()).select(
        "task_name", seconds_between("finished_at", "started_at").alias("d")))
    p95 = exact_percentiles(durations, ["task_name"], "d", {"duracao_p95": 0.95})
    out = base.join(p95, "task_name", "left").select(
        "task_name", "execucoes",
        F.try_divide(F.col("_ok").cast("double"), F.col("_ok") + F.col("_failed")).alias("taxa_sucesso"),
        "duracao_p95",
        F.when(F.col("_read") != 0, F.col("_rej") / F.col("_read")).alias("taxa_rejeicao"))
    meets = ((F.col("taxa_sucesso") >= min_success) & (F.col("duracao_p95") <= max_p95_seconds)
             & (F.col("taxa_rejeicao") <= max_rejection))
    return out.withColumn("cumpre", F.coalesce(meets, F.lit(False)))

def run_cost(runs: DataFrame, preco_hora: float = 2.0, preco_milhao: float = 0.05) -> DataFrame:
    """Cost per run from task durations and rows read, at the caller's prices."""
    dur = seconds_between("finished_at", "started_at")
    out = (runs.groupBy("run_id")
           .agg(F.count(F.lit(1)).alias("tarefas"),
                F.coalesce(F.sum(dur), F.lit(0.0)).alias("duracao_segundos"),
                F.coalesce(F.sum("rows_read"), F.lit(0)).cast("long").alias("linhas")))
    return out.withColumn("custo", F.col("duracao_segundos") / 3600.0 * preco_hora
                          + F.col("linhas") / 1_000_000.0 * preco_milhao)


# Reference SQL (DuckDB) for the run-audit reports, used by the tests as an
# independent statement of what the DataFrame code computes.
RUN_COST_SQL = """
WITH r AS (SELECT DISTINCT * FROM execucoes)
SELECT run_id, count(*)::BIGINT AS tarefas,
       coalesce(sum((epoch_us(finished_at) - epoch_us(started_at)) / 1e6), 0.0) AS duracao_segundos,
       coalesce(sum(rows_read), 0)::BIGINT AS linhas,
       coalesce(sum((epoch_us(finished_at) - epoch_us(started_at)) / 1e6), 0.0) / 3600.0 * 2.0
         + coalesce(sum(rows_read), 0) / 1000000.0 * 0.05 AS custo
FROM r GROUP BY run_id
"""

VOLUME_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM execucoes),
ok AS (SELECT run_id, task_name, started_at, rows_read FROM r
       WHERE status = 'SUCCESS' AND rows_read IS NOT NULL),
w AS (SELECT *, avg(rows_read) OVER (PARTITION BY task_name ORDER BY started_at, run_id
                                     ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS media_recente
      FROM ok),
v AS (SELECT *, CASE WHEN media_recente <> 0 THEN rows_read / media_recente - 1 END AS variacao FROM w)
SELECT run_id, task_name, started_at, rows_read, media_recente, variacao,
       CASE WHEN variacao < -0.3 THEN 'drop' WHEN variacao > 0.3 THEN 'rise' END AS alerta
FROM v
"""
