"""Named jobs over a folder of raw tables.

Every function here takes ``(spark, tables_dir)``: it reads the raw tables
stored as ``<tables_dir>/<name>.parquet`` and returns the job's result as a
DataFrame.  Jobs that write tables do so under the session's shared folder
(see ``indicalake.session.shared_root``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicalake.operators import events as ev_ops
from indicalake.operators import files as file_ops
from indicalake.operators import lineage, marts, ml, quality, revisions, runs, serving, targets
from indicalake.operators.canonical import BUSINESS_KEY, MERGE_KEY, MERGE_RANK, canonical_events, record_id
from indicalake.operators.replay import replay_percent_rates
from indicalake.plans.lakehouse import Lakehouse
from indicalake.plans.pipeline import (
    MARTS, RAW_EVENT_COLUMNS, Run, census, load_bronze_batch, load_raw_events, run_tasks, silver_table, write_quarantine,
)
from indicalake.rules import LITERACY_CUTS
from indicalake.session import materialize, new_workspace, recorded_copies, release
from indicalake.sources import document_files
from indicalake.sources.schemas import QUARANTINE_SCHEMA, SILVER_COLUMNS
from indicalake.sources.sinks import overwrite_partitions, overwrite_table, read_table
from indicalake.sources.tables import RawTables
from indicalake.streaming import events

CUTOFF = "2026-01-01 00:00:00Z"
PROFILED = [c for c in SILVER_COLUMNS if c != "processed_at"]
NUMERIC = ["ano", "rede", "media_portugues", "taxa_alfabetizacao"]


def lakehouse(spark: SparkSession, tables_dir: str) -> tuple[RawTables, Lakehouse]:
    t = RawTables(spark, tables_dir)
    return t, Lakehouse.from_tables(t)


# --- validation and canonical table -------------------------------------------------

def batch_validation(spark, tables_dir):
    return lakehouse(spark, tables_dir)[1].batch_validation


def event_validation(spark, tables_dir):
    return lakehouse(spark, tables_dir)[1].event_validation


def silver_build(spark, tables_dir, run_id: str = "silver", root: str | None = None):
    """Replace the canonical table under ``root``, rejected rows going to the quarantine."""
    run = _run(spark, tables_dir, run_id, root)
    run_tasks(run, ["silver"])
    return silver_table(run)


def quality_gate(spark, tables_dir, floor: float = 0.8):
    """Every blocking check on the canonical table with its verdict; the daily job fails its task on it."""
    t, lh = lakehouse(spark, tables_dir)
    return quality.blocking_checks(materialize(lh.silver), t.uf, t.municipio, floor)


def municipality_indicators(spark, tables_dir):
    return lakehouse(spark, tables_dir)[1].indicators


def state_summary(spark, tables_dir):
    return lakehouse(spark, tables_dir)[1].state_summary


# --- marts and analytical views ------------------------------------------------------

def enriched_indicators(spark, tables_dir):
    t, lh = lakehouse(spark, tables_dir)
    mart = lh.indicators.select(*BUSINESS_KEY, "taxa_alfabetizacao_media")
    return targets.enrich(mart, t.municipio, t.uf).select(
        *BUSINESS_KEY, "taxa_alfabetizacao_media", "nome_municipio", "populacao",
        "renda_per_capita", "idhm", "nome_uf", "codigo_uf", "regiao")


def _with_targets(t: RawTables, lh: Lakehouse) -> DataFrame:
    mart = lh.indicators.select(*BUSINESS_KEY, "taxa_alfabetizacao_media")
    return targets.attach_targets(mart, t.meta_municipio, t.meta_uf, t.meta_brasil)


def indicators_with_targets(spark, tables_dir):
    t, lh = lakehouse(spark, tables_dir)
    return _with_targets(t, lh).select(
        *BUSINESS_KEY, "taxa_alfabetizacao_media", "meta_municipio", "meta_uf", "meta_brasil",
        "meta", "nivel_meta")


def target_vs_result(spark, tables_dir, rede: int = 0):
    t, lh = lakehouse(spark, tables_dir)
    return targets.target_vs_result(_with_targets(t, lh), rede)


def state_target_vs_result(spark, tables_dir, rede: int = 0):
    t, lh = lakehouse(spark, tables_dir)
    return targets.state_target_vs_result(lh.state_summary, t.meta_uf, t.meta_brasil, rede)


def national_target_vs_result(spark, tables_dir, rede: int = 0):
    t, lh = lakehouse(spark, tables_dir)
    return targets.national_target_vs_result(lh.silver, t.meta_brasil, rede)


def state_target_attainment(spark, tables_dir, rede: int = 0):
    return targets.state_target_attainment(target_vs_result(spark, tables_dir, rede))


def target_gap_trend(spark, tables_dir, rede: int = 0):
    """Whether each municipality's shortfall against its target is closing."""
    return targets.gap_trend(target_vs_result(spark, tables_dir, rede))


def batch_event_agreement(spark, tables_dir):
    """Official rates beside those that events report for the same indicator."""
    return marts.batch_event_agreement(lakehouse(spark, tables_dir)[1].silver)


def network_mix(spark, tables_dir):
    """How each state's measurements divide among school networks and origins."""
    return marts.network_mix(lakehouse(spark, tables_dir)[1].silver)


def rate_trend(spark, tables_dir):
    return marts.rate_trend(lakehouse(spark, tables_dir)[1].indicators)


def yearly_evolution(spark, tables_dir):
    return marts.yearly_evolution(lakehouse(spark, tables_dir)[1].indicators)


def rate_anomalies(spark, tables_dir):
    return marts.rate_anomalies(lakehouse(spark, tables_dir)[1].indicators)


def municipality_ranking(spark, tables_dir, k: int = 10):
    return marts.rank_municipalities(lakehouse(spark, tables_dir)[1].indicators, k)


def municipality_lookup(spark, tables_dir, id_municipio: str | None = None):
    """One municipality's indicators; by default the one with most canonical rows.

    The default code is found in the mart, which is stored for that, by a small aggregation and
    taken to the driver as a single value, so the final filter is a literal the scan can use.
    """
    mart = lakehouse(spark, tables_dir)[1].indicators
    if id_municipio is None:
        mart = materialize(mart)
        row = marts.busiest_municipality(mart).first()
        id_municipio = row[0] if row else None
    if id_municipio is None:
        return mart.limit(0)
    return marts.lookup_indicator(mart, id_municipio)


def literacy_rule_versions(spark, tables_dir, versions: dict[str, float] | None = None):
    versions = versions or LITERACY_CUTS
    silver = lakehouse(spark, tables_dir)[1].silver
    cuts = F.create_map(*[x for k, v in versions.items() for x in (F.lit(k), F.lit(float(v)))])
    scored = silver.filter(F.col("media_portugues").isNotNull()).select(
        "record_id", "media_portugues",
        F.explode(cuts).alias("alfabetizacao_rule_version", "corte"))
    return scored.withColumn("alfabetizado", F.col("media_portugues") >= F.col("corte"))


def indicator_diff(spark, tables_dir, cutoff: str = CUTOFF, tolerance: float = 1e-9):
    t = RawTables(spark, tables_dir)
    old = Lakehouse.received_before(t, cutoff).indicators
    new = Lakehouse.from_tables(t).indicators
    return quality.indicator_diff(old, new, tolerance)


def stable_sample(spark, tables_dir, fraction: float = 0.01):
    return quality.stable_sample(lakehouse(spark, tables_dir)[1].silver, fraction)


# --- quality reports ------------------------------------------------------------------

def column_profile(spark, tables_dir):
    return quality.profile(lakehouse(spark, tables_dir)[1].silver, PROFILED, NUMERIC, ["record_id", "event_id"])


def approx_column_profile(spark, tables_dir):
    """Single aggregation pass with HyperLogLog++ distinct counts."""
    return quality.profile(lakehouse(spark, tables_dir)[1].silver, PROFILED, NUMERIC,
                           approximate=True)


def coverage_check(spark, tables_dir, piso: float = 0.8, cobertura_anterior: float | None = None):
    t, lh = lakehouse(spark, tables_dir)
    return quality.coverage(lh.silver, t.municipio, piso, cobertura_anterior)


def state_coverage(spark, tables_dir):
    t, lh = lakehouse(spark, tables_dir)
    return quality.state_coverage(lh.silver, t.municipio, t.uf)


def dimension_key_check(spark, tables_dir):
    t = RawTables(spark, tables_dir)
    return quality.dimension_key_check({
        "uf": (t.uf, ["sigla_uf"]), "municipio": (t.municipio, ["id_municipio"]),
        "meta_brasil": (t.meta_brasil, ["ano"]), "meta_uf": (t.meta_uf, ["ano", "sigla_uf"]),
        "meta_municipio": (t.meta_municipio, ["ano", "id_municipio"]),
    })


def rejection_summary(spark, tables_dir):
    _, lh = lakehouse(spark, tables_dir)
    return quality.rejection_summary(lh.batch_validation, "batch").unionByName(
        quality.rejection_summary(lh.event_validation, "evento"))


def orphan_municipalities(spark, tables_dir):
    _, lh = lakehouse(spark, tables_dir)
    return quality.find_orphans(lh.batch_validated, "batch").unionByName(
        quality.find_orphans(lh.events_validated, "evento"))


def duplicate_report(spark, tables_dir):
    _, lh = lakehouse(spark, tables_dir)
    return quality.duplicate_report(lh.batch_validated, lh.events_validated)


def count_reconciliation(spark, tables_dir):
    lh = lakehouse(spark, tables_dir)[1].validated_once()
    return quality.count_reconciliation(lh.batch_validation, lh.event_validation, lh.silver)


def freshness_check(spark, tables_dir, as_of: str = "2026-07-01 00:00:00Z",
                    max_age_hours: float = 24.0):
    _, lh = lakehouse(spark, tables_dir)
    return quality.freshness(lh.batch_validated, lh.event_validation, as_of, max_age_hours)


def serving_key_conflicts(spark, tables_dir):
    t, lh = lakehouse(spark, tables_dir)
    return quality.serving_key_conflicts(lh.indicators, t.municipio)


# --- files ----------------------------------------------------------------------------

def file_fingerprints(spark, tables_dir):
    t = RawTables(spark, tables_dir)
    return file_ops.file_fingerprints(t.avaliacao, t.arquivos)


def schema_drift_report(spark, tables_dir):
    return file_ops.schema_drift(RawTables(spark, tables_dir).avaliacao)


def file_row_reconciliation(spark, tables_dir):
    t, lh = lakehouse(spark, tables_dir)
    return file_ops.file_row_reconciliation(lh.batch_validation, t.arquivos)


def measurement_history(spark, tables_dir, run_id: str = "history", root: str | None = None):
    """Every version of every assessment measurement with the time in which it held.

    Deliveries are merged into a lasting table, from which the history follows; a
    later one closes the version before it.
    """
    run = _run(spark, tables_dir, run_id, root)
    delivered = revisions.deliveries(Lakehouse.from_tables(run.tables).batch_validated)
    run.store.merge("entregas", delivered, revisions.DELIVERY_KEY, "_order", run_id, run.buckets)
    run.store.publish({"historico": revisions.measurement_history(run.store.read("entregas"))}, run_id)
    return run.store.read("historico")


def file_impact(spark, tables_dir):
    """How much of the canonical table rests on each assessment file."""
    t, lh = lakehouse(spark, tables_dir)
    return revisions.file_impact(lh.batch_validated, canonical_events(lh.events_validated), t.arquivos)


def record_lineage(spark, tables_dir):
    """What became of every received assessment row and event."""
    lh = lakehouse(spark, tables_dir)[1]
    return lineage.record_lineage(lh.batch_validated, lh.event_validation)


# --- events ---------------------------------------------------------------------------

def event_lag(spark, tables_dir):
    return ev_ops.event_lag(lakehouse(spark, tables_dir)[1].event_validation)


def event_lag_summary(spark, tables_dir):
    return ev_ops.event_lag_summary(event_lag(spark, tables_dir))


def approx_lag_quantiles(spark, tables_dir):
    return ev_ops.approx_lag_quantiles(event_lag(spark, tables_dir))


def event_volume_check(spark, tables_dir):
    return ev_ops.daily_volume_check(event_lag(spark, tables_dir))


def event_schema_drift(spark, tables_dir):
    return ev_ops.payload_shape(RawTables(spark, tables_dir).eventos)


# --- run-audit history ----------------------------------------------------------------

def _runs(spark, tables_dir):
    return runs.distinct_runs(RawTables(spark, tables_dir).execucoes)


def volume_check(spark, tables_dir):
    return runs.volume_check(_runs(spark, tables_dir))


def operational_alerts(spark, tables_dir):
    return runs.operational_alerts(_runs(spark, tables_dir))


def slo_report(spark, tables_dir):
    return runs.slo_report(_runs(spark, tables_dir))


def run_cost(spark, tables_dir, preco_hora: float = 2.0, preco_milhao: float = 0.05):
    return runs.run_cost(_runs(spark, tables_dir), preco_hora, preco_milhao)


# --- models ---------------------------------------------------------------------------

def feature_table(spark, tables_dir):
    t, lh = lakehouse(spark, tables_dir)
    return ml.feature_table(lh.indicators, t.municipio, t.uf)


def rate_regression(spark, tables_dir):
    fit = ml.fit_last_year(feature_table(spark, tables_dir))
    return ml.coefficients(fit.model, spark, fit.n_train)


def model_comparison(spark, tables_dir):
    return ml.compare_models(feature_table(spark, tables_dir))


def vulnerability_clusters(spark, tables_dir, k: int = 4, seed: int = 42):
    t, lh = lakehouse(spark, tables_dir)
    rated = lh.indicators.filter((F.col("rede") == 0) & F.col("taxa_alfabetizacao_media").isNotNull())
    latest = rated.groupBy("id_municipio").agg(F.max("ano").alias("ano"))
    rate = (rated.join(latest, ["id_municipio", "ano"])
            .groupBy("id_municipio").agg(F.avg("taxa_alfabetizacao_media").alias("taxa")))
    pts = (t.municipio.filter(F.col("renda_per_capita").isNotNull() & F.col("idhm").isNotNull()
                              & F.col("populacao").isNotNull())
           .join(rate, "id_municipio")
           .select("id_municipio", "renda_per_capita", "idhm",
                   F.log("populacao").alias("log_populacao"), "taxa"))
    cols = ["renda_per_capita", "idhm", "log_populacao", "taxa"]
    clustered = ml.kmeans_clusters(ml.standardized(pts, cols), cols, k, seed)
    return clustered.select("id_municipio", "cluster")


# --- jobs that write tables -----------------------------------------------------------

def _run(spark, tables_dir, run_id: str, root: str | None = None, **options) -> Run:
    """A run on the lasting store under ``root``, or on a new one."""
    return Run(spark, RawTables(spark, tables_dir), root or new_workspace(spark, run_id), run_id, **options)


def bronze_batch_load(spark, tables_dir, run_id: str = "bronze-load", root: str | None = None):
    """Land the raw assessment rows with lineage, and the registers and targets beside them."""
    run = _run(spark, tables_dir, run_id, root)
    load_bronze_batch(run)
    return run.store.read("bronze_avaliacao")


def quarantine_records(spark, tables_dir, run_id: str = "quarantine", root: str | None = None):
    run = _run(spark, tables_dir, run_id, root)
    write_quarantine(run, Lakehouse.from_tables(run.tables))
    return (read_table(spark, run.quarantine_path, QUARANTINE_SCHEMA)
            .filter(F.col("run_id") == run_id).select(*QUARANTINE_SCHEMA.fieldNames()))


def stage_audit(spark, tables_dir, run_id: str = "stage-audit", root: str | None = None):
    """Build the canonical table and return its audit row."""
    return run_tasks(_run(spark, tables_dir, run_id, root), ["silver"])


def gold_publish(spark, tables_dir, floor: float = 0.8, run_id: str = "gold", root: str | None = None):
    """Publish both marts if the gate passes; else the marts under ``root`` stay as they are."""
    run = _run(spark, tables_dir, run_id, root, floor=floor)
    audit = run_tasks(run, ["silver", "quality", "gold"])
    passed = audit.filter("task_name = 'gold' AND status = 'SUCCESS'").count() == 1
    held = {name: run.store.read(name) for name in MARTS}
    return spark.createDataFrame([(name, passed, mart.count() if mart else 0) for name, mart in held.items()],
                                 "mart string, published boolean, row_count long")


def end_to_end_run(spark, tables_dir, run_id: str = "daily", root: str | None = None):
    """The whole daily job, one audit row per task."""
    return run_tasks(_run(spark, tables_dir, run_id, root)).select(
        "run_id", "task_name", "status", "rows_read", "rows_written", "rows_rejected")


def monitoring_census(spark, tables_dir, run_id: str = "census", root: str | None = None):
    """Build all tables and count them."""
    run = _run(spark, tables_dir, run_id, root)
    load_bronze_batch(run)
    load_raw_events(run)
    run_tasks(run, ["silver"])
    silver = silver_table(run)
    run.store.publish({name: mart(silver) for name, mart in MARTS.items()}, run_id)
    return census(run)


def table_maintenance(spark, tables_dir, retention_days: float = 7.0, run_id: str = "upkeep", root: str | None = None):
    """Merge small files of every table and remove versions superseded for longer than
    the retention period.  The tables are built first, as daily loads leave them."""
    run = _run(spark, tables_dir, run_id, root)
    run_tasks(run, ["setup", "bronze_batch", "bronze_streaming", "silver"])
    silver = silver_table(run)
    run.store.publish({name: mart(silver) for name, mart in MARTS.items()}, run_id)
    rows = []
    for name in ("bronze_avaliacao", "bronze_eventos", "silver", *MARTS):
        before = len(run.store.files(name))
        run.store.compact(name, run_id)
        rows.append((name, run.store.read(name).count(), before, len(run.store.files(name))))
    run.store.expire(retention_days * 86400)
    return spark.createDataFrame(rows, "tabela string, linhas long, arquivos_antes long, arquivos_depois long")


def incremental_partition_load(spark, tables_dir, cutoff: str = CUTOFF, root: str | None = None):
    """First load: files received before ``cutoff``; second: the others (and
    files missing from the manifest), replacing only the years they contain."""
    run = _run(spark, tables_dir, "incremental", root)
    t = run.tables
    early = t.arquivos.filter(F.col("recebido_em") < F.lit(cutoff).cast("timestamp")).select("arquivo")
    for name, how, keep in (("first", "left_semi", False), ("second", "left_anti", True)):
        rows = Lakehouse(t.avaliacao.join(early, "arquivo", how), t.arquivos, None, t.uf, t.municipio).silver
        run.store.publish({"silver_batch": rows}, name, part=F.col("ano"), keep_others=keep)
    return run.store.read("silver_batch")


def silver_merge_upsert(spark, tables_dir, cutoff: str = CUTOFF, root: str | None = None):
    """Merge late files and events into the canonical table built before ``cutoff``."""
    run = _run(spark, tables_dir, "merge", root)
    for received in (Lakehouse.received_before, Lakehouse.received_from):
        run.store.merge("silver", received(run.tables, cutoff).ranked_silver, [MERGE_KEY], MERGE_RANK,
                        received.__name__, run.buckets, unique=True, derived={"record_id": record_id()})
    return silver_table(run)


def serving_documents(spark, tables_dir):
    return serving.serving_documents(lakehouse(spark, tables_dir)[1].indicators)


def serving_sync(spark, tables_dir, cutoff: str = CUTOFF, root: str | None = None):
    """Sync documents built before ``cutoff``, then documents over all data, into
    a document store kept as files, in bounded batches.  All input is validated once."""
    run = _run(spark, tables_dir, "serving", root)
    store = document_files.DocumentFiles(run.path("documents"))
    with recorded_copies() as made:
        lh = Lakehouse.from_tables(run.tables).validated_once()
        for known in (lh.as_of(cutoff), lh):
            documents = materialize(serving.serving_documents(known.indicators))
            run.store.publish({"conflitos": documents.filter("conflito")}, run.run_id)
            store.sync(documents)
        release(spark, made)
    return store.read(spark)


def ml_experiment_log(spark, tables_dir, experiment_run_id: str = "experiment", root: str | None = None):
    """Record both compared models as experiments: parameters, features, a
    content version of the training and test rows, counts and metrics.  The
    experiments table, coefficients and known limitations are kept under ``root``,
    where a rerun of the same id replaces its own rows."""
    root = root or new_workspace(spark, "experiments")
    fit = ml.fit_last_year(feature_table(spark, tables_dir))
    content = F.xxhash64(*["ano", "sigla_uf", "id_municipio", "taxa", *ml.NUMERIC_FEATURES,
                           "regiao"]).cast("decimal(38,0)")
    version = fit.rows.agg(F.sha2(F.concat_ws(":", F.count(F.lit(1)).cast("string"),
                                              F.sum(content).cast("string")), 256)).first()[0]
    meta = spark.createDataFrame(
        [("baseline", "{}", []),
         ("regressao", '{"intercept": true, "regularizacao": 0}', list(ml.TERMS))],
        "modelo string, parametros string, features array<string>")
    limits = ("Unweighted means mixing batch and event rows; last year held out only; "
              "no uncertainty estimates.")
    log = fit.comparison().join(meta, "modelo").select(
        F.lit(experiment_run_id).alias("experiment_run_id"), "modelo", "parametros", "features",
        F.lit(version).alias("versao_dados"), "linhas_treino", "linhas_teste", "rmse", "mae", "r2",
        F.lit(limits).alias("limitacoes"))
    overwrite_partitions(log, f"{root}/experiments", ["experiment_run_id"])
    overwrite_table(ml.coefficients(fit.model, spark, fit.n_train), f"{root}/artefacts/{experiment_run_id}/coefficients")
    return (spark.read.schema(log.schema).parquet(f"{root}/experiments")
            .filter(F.col("experiment_run_id") == experiment_run_id).drop("limitacoes"))


def quarantine_replay(spark, tables_dir, run_id: str = "replay", root: str | None = None):
    """Repair events rejected only for a rate sent in percent and republish
    them once, under a replay audit record (replaying again adds nothing)."""
    run = _run(spark, tables_dir, run_id, root)
    replay_percent_rates(run, Lakehouse.from_tables(run.tables).events_validated)
    return (spark.read.parquet(run.path("replays"))
            .filter(F.col("replay_run_id") == run_id)
            .select("event_id_original", "seq", "event_time", "ano", "sigla_uf", "id_municipio",
                    "rede", "taxa_alfabetizacao", "source", "replay_run_id"))


# --- event streams --------------------------------------------------------------------
# Each drains all landed events and stops; on the same ``root`` the next call reads only new files.

def bronze_stream_ingest(spark, tables_dir, root: str | None = None):
    run = _run(spark, tables_dir, "stream-ingest", root)
    events.ingest_raw(run, run.tables.path("eventos"))
    return spark.read.parquet(run.path("bronze_eventos")).select(*RAW_EVENT_COLUMNS)


def event_routing(spark, tables_dir, root: str | None = None):
    run = _run(spark, tables_dir, "stream-routing", root)
    events.route_events(run, run.tables.path("eventos"))
    return events.routed(run)


def streaming_silver_upsert(spark, tables_dir, root: str | None = None):
    run = _run(spark, tables_dir, "stream-upsert", root)
    events.upsert_event_rows(run, run.tables.path("eventos"))
    return events.canonical_event_rows(run)


def stream_flow_metrics(spark, tables_dir, root: str | None = None):
    run = _run(spark, tables_dir, "stream-flow", root)
    events.measure_flow(run, run.tables.path("eventos"))
    return events.flow_metrics(run)


def stream_event_dedup(spark, tables_dir, root: str | None = None):
    run = _run(spark, tables_dir, "stream-dedup", root)
    events.dedup_within_horizon(run, run.tables.path("eventos"))
    return events.horizon_report(run, run.tables.path("eventos"))
