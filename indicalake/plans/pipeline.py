"""The daily lakehouse job: raw loads, canonical table, gate, marts, serving,
models and monitoring, each task audited under one run id.

Tasks share nothing but the tables under a storage root, which outlives the run.
A task that fails leaves a FAILED row and no half-written table; what needs it is
skipped, and the next attempt repeats only these.  Rerunning a run id grows nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicalake.functions.text import parse_int_text
from indicalake.operators import ml, quality
from indicalake.operators.canonical import MERGE_KEY, canonical_measurements, record_id
from indicalake.operators.marts import municipality_indicators, state_summary
from indicalake.operators.serving import serving_documents
from indicalake.operators.validation import RAW_FIELDS, typed_events, validate_typed_events
from indicalake.plans.lakehouse import Lakehouse
from indicalake.session import recorded_copies, release
from indicalake.sources.schemas import (
    AUDIT_SCHEMA, CENSUS_SCHEMA, LOAD_STATUS_SCHEMA, QUARANTINE_SCHEMA, SILVER_COLUMNS,
)
from indicalake.sources.sinks import append_rows, read_table
from indicalake.sources.store import TableStore
from indicalake.sources.tables import RawTables

# What each task needs; monitoring reports on whatever there is.
TASKS: dict[str, set[str]] = {
    "setup": set(), "bronze_batch": {"setup"}, "bronze_streaming": {"setup"},
    "silver": {"bronze_batch", "bronze_streaming"}, "quality": {"silver"}, "gold": {"quality"},
    "serving": {"gold"}, "mlflow": {"gold"}, "monitoring": set(),
}
MARTS = {"indicador_municipio": municipality_indicators, "resumo_uf": state_summary}
DIMENSIONS = ("uf", "municipio", "meta_brasil", "meta_uf", "meta_municipio")
RAW_EVENT_COLUMNS = ["seq", "event_id", "event_time", "schema_version", "ano", "sigla_uf",
                     "id_municipio", "rede", "taxa_alfabetizacao", "source", "corrupt", "_raw",
                     "_source_file", "_ingestion_timestamp", "_payload_hash"]
ATTEMPTS = T.StructType([*AUDIT_SCHEMA.fields, T.StructField("attempt", T.IntegerType())])


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass
class Run:
    """One run of the job: its id and attempt, storage root and raw inputs.

    ``buckets`` splits a new canonical table; a bucket should hold a few GB at most.
    """

    spark: SparkSession
    tables: RawTables
    root: str
    run_id: str
    attempt: int = 1
    floor: float = 0.8
    buckets: int = 64
    events_loaded: bool = False

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @cached_property
    def store(self) -> TableStore:
        return TableStore(self.spark, self.path("tables"))

    @property
    def audit_path(self) -> str:
        return self.path("observability", "pipeline_metrics")

    @property
    def quarantine_path(self) -> str:
        return self.path("observability", "quarantine_records")

    def audit(self, task: str, status: str, started: dt.datetime, rows_read=None,
              rows_written=None, rows_rejected=None, max_event_time=None,
              error: str | None = None) -> None:
        """Record one task (a rerun of the same run, attempt and task replaces its row)."""
        row = [(self.run_id, task, status, started, now(), rows_read, rows_written, rows_rejected,
                max_event_time, "1.0", None if error is None else error[:1000], self.attempt)]
        append_rows(self.spark.createDataFrame(row, ATTEMPTS), self.audit_path, ATTEMPTS,
                    partition_by=["run_id", "attempt", "task_name"])

    def all_attempts(self) -> DataFrame:
        return read_table(self.spark, self.audit_path, ATTEMPTS).filter(F.col("run_id") == self.run_id)

    def audit_rows(self) -> DataFrame:
        """This attempt's rows."""
        return self.all_attempts().filter(F.col("attempt") == self.attempt).select(*AUDIT_SCHEMA.fieldNames())

    @contextmanager
    def task(self, name: str) -> Iterator[dict]:
        """Audit what happens inside as one task: SUCCESS with the counts put into
        the dictionary, or FAILED with the error, which goes on to the caller."""
        started, counts = now(), {}
        try:
            yield counts
        except Exception as error:
            self.audit(name, "FAILED", started, **{"rows_written": 0, **counts}, error=str(error))
            raise
        self.audit(name, "SUCCESS", started, **counts)


# --- raw layer --------------------------------------------------------------------------

def bronze_assessments(avaliacao: DataFrame, arquivos: DataFrame, run_id: str) -> DataFrame:
    """Raw assessment rows, untouched, with lineage and a hash of the six raw fields."""
    systems = arquivos.select(F.col("arquivo").alias("_f"), F.col("sistema").alias("_source_system"))
    text = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in RAW_FIELDS])
    return (avaliacao.join(systems, avaliacao["arquivo"] == systems["_f"], "left")
            .select("seq", "arquivo", "linha", *RAW_FIELDS,
                    F.col("arquivo").alias("_source_file"), "_source_system",
                    F.lit(run_id).alias("_pipeline_run_id"), F.lit("1.0").alias("_schema_version"),
                    F.sha2(text, 256).alias("_payload_hash"),
                    F.current_timestamp().alias("_ingestion_timestamp")))


def load_bronze_batch(run: Run) -> int:
    """Write the raw assessment table, split by year, and the register and target
    tables, and one load-status row per source; returns the assessment rows.

    A missing optional source is recorded and skipped; any other error fails the task."""
    t = run.tables
    rows = bronze_assessments(t.avaliacao, t.arquivos, run.run_id)
    counts = run.store.publish({"bronze_avaliacao": rows}, run.run_id, part=parse_int_text("ano"))
    status = [("avaliacao", "SUCCESS", counts["bronze_avaliacao"], None)]
    for name in DIMENSIONS:
        try:
            n = run.store.publish({f"bronze_{name}": t.read(name)}, run.run_id)[f"bronze_{name}"]
            status.append((name, "SUCCESS", n, None))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            status.append((name, "NOT_AVAILABLE", 0, str(error)[:1000]))
    loaded = run.spark.createDataFrame(status, "fonte string, status string, linhas long, erro string")
    append_rows(loaded.select("*", F.lit(run.run_id).alias("run_id"), F.lit("tabela").alias("tipo"),
                              F.lit(0).alias("corrompidas")),
                run.path("observability", "load_status"), LOAD_STATUS_SCHEMA, ["run_id"])
    return counts["bronze_avaliacao"]


def raw_events(eventos: DataFrame) -> DataFrame:
    """Landed event lines typed against the nine-field schema, raw line and lineage kept."""
    return typed_events(eventos).select(
        "seq", "event_id", "event_time", "schema_version", "ano", "sigla_uf", "id_municipio", "rede",
        "taxa_alfabetizacao", "source", "corrupt", F.col("payload").alias("_raw"), F.col("arquivo").alias("_source_file"),
        F.col("chegada").alias("_ingestion_timestamp"), F.sha2(F.col("payload"), 256).alias("_payload_hash"))


def load_raw_events(run: Run) -> int:
    """Write the raw event table, which this run's canonical table is then built from."""
    n = run.store.publish({"bronze_eventos": raw_events(run.tables.eventos)}, run.run_id)["bronze_eventos"]
    run.events_loaded = True
    return n


# --- canonical layer --------------------------------------------------------------------

def quarantine_rows(lh: Lakehouse, run_id: str, task: str = "silver") -> DataFrame:
    """Every rejected assessment row and event with reasons and original payload."""
    b = lh.batch_validated.filter(~F.col("valido")).select(
        F.lit("batch").alias("origem"), "seq",
        F.array_join("failures", ";").alias("rejection_reason"),
        F.to_json(F.struct("arquivo", "linha", *[F.col(f"raw_{c}").alias(c) for c in RAW_FIELDS]),
                  {"ignoreNullFields": "false"}).alias("payload"),
        F.col("recebido_em").alias("ingestion_timestamp"))
    out = b
    if lh.events_validated is not None:
        e = lh.events_validated.filter(~F.col("valido")).select(
            F.lit("evento").alias("origem"), "seq",
            F.array_join("failures", ";").alias("rejection_reason"),
            "payload", F.col("chegada").alias("ingestion_timestamp"))
        out = out.unionByName(e)
    return out.select(F.lit(run_id).alias("run_id"), F.lit(task).alias("task_name"), "*")


def write_quarantine(run: Run, lh: Lakehouse) -> None:
    append_rows(quarantine_rows(lh, run.run_id), run.quarantine_path, QUARANTINE_SCHEMA,
                partition_by=["run_id", "task_name"])


def build_silver(run: Run, counts: dict) -> None:
    """Replace the canonical table and quarantine rejected rows.

    All input is validated once, and both read the stored result.  Input, rejected and
    written counts and the newest event time are observed during the writes instead of by
    rereading.
    """
    def observed(validated: DataFrame) -> tuple[DataFrame, Observation]:
        seen = Observation()
        return validated.observe(seen, F.count(F.lit(1)).alias("n"), F.count_if(~F.col("valido")).alias("bad")), seen

    with recorded_copies() as made:
        try:
            lh = Lakehouse.from_tables(run.tables)
            if run.events_loaded:  # their JSON is read already
                typed = run.store.read("bronze_eventos").withColumnsRenamed(
                    {"_raw": "payload", "_source_file": "arquivo", "_ingestion_timestamp": "chegada"})
                lh.events_validated = validate_typed_events(typed, lh.register_keys, lh.rules)
            lh = lh.validated_once()
            write_quarantine(run, lh)
            batch, batch_seen = observed(lh.batch_validated)
            events, events_seen = observed(lh.events_validated)
            newest = Observation()
            silver = canonical_measurements(batch, events, lh.cut, ranked=True).observe(
                newest, F.max("event_time").alias("max_event_time"))
            written = run.store.publish({"silver": silver}, run.run_id, key=[MERGE_KEY], buckets=run.buckets,
                                        derived={"record_id": record_id()})
        finally:
            release(run.spark, made)
    counts |= {"rows_read": batch_seen.get["n"] + events_seen.get["n"], "rows_written": written["silver"],
               "rows_rejected": batch_seen.get["bad"] + events_seen.get["bad"],
               "max_event_time": newest.get["max_event_time"]}


def silver_table(run: Run) -> DataFrame:
    return run.store.read("silver").select(*SILVER_COLUMNS)


# --- the other tasks --------------------------------------------------------------------

def load_batch(run: Run, counts: dict) -> None:
    n = load_bronze_batch(run)
    counts |= {"rows_read": n, "rows_written": n, "rows_rejected": 0}


def load_events(run: Run, counts: dict) -> None:
    n = load_raw_events(run)
    counts |= {"rows_read": n, "rows_written": n, "rows_rejected": 0}


def check_quality(run: Run, counts: dict) -> None:
    """Evaluate every blocking check, keep the report, then fail naming those that did not pass."""
    silver = silver_table(run)
    counts |= {"rows_read": silver.count(), "rows_written": 0, "rows_rejected": 0}
    report = quality.blocking_checks(silver, run.tables.uf, run.tables.municipio, run.floor)
    run.store.publish({"quality_report": report}, run.run_id)
    quality.enforce_gate(run.store.read("quality_report"))


def publish_marts(run: Run, counts: dict) -> None:
    silver = silver_table(run)
    written = run.store.publish({name: mart(silver) for name, mart in MARTS.items()}, run.run_id)
    counts |= {"rows_read": silver.count(), "rows_written": sum(written.values()), "rows_rejected": 0}


def build_documents(run: Run, counts: dict) -> None:
    documents = serving_documents(run.store.read("indicador_municipio"))
    n = run.store.publish({"documentos": documents}, run.run_id)["documentos"]
    conflicts = run.store.read("documentos").filter("conflito").count()
    counts |= {"rows_read": n, "rows_written": n - conflicts, "rows_rejected": conflicts}


def compare_models(run: Run, counts: dict) -> None:
    features = ml.feature_table(run.store.read("indicador_municipio"), run.tables.municipio, run.tables.uf)
    run.store.publish({"modelos": ml.compare_models(features)}, run.run_id)
    compared = run.store.read("modelos").first()
    counts |= {"rows_read": compared["linhas_treino"] + compared["linhas_teste"], "rows_written": 2, "rows_rejected": 0}


def census(run: Run) -> DataFrame:
    """One audit row per table: its row count, or NOT_AVAILABLE with the error."""
    raw = {name: run.tables.read for name in (*DIMENSIONS, "arquivos", "avaliacao", "eventos")}
    kept = {name: run.store.read for name in ("bronze_avaliacao", "bronze_eventos", "silver", *MARTS)}
    counts = []
    for name, read in (raw | kept).items():
        try:
            table = read(name)
            if table is None:
                raise LookupError(f"table {name} was never written")
            counts.append((name, table.count(), "SUCCESS", None))
        except Exception as exc:  # a table that cannot be read is a finding, not a failure
            counts.append((name, 0, "NOT_AVAILABLE", str(exc)[:1000]))
    counted = run.spark.createDataFrame(
        counts, "table_name string, row_count long, status string, error_message string")
    rows = counted.select(F.lit(run.run_id).alias("run_id"), F.lit("monitoring").alias("task_name"), "*")
    path = run.path("observability", "table_census")
    append_rows(rows, path, CENSUS_SCHEMA, partition_by=["run_id", "task_name"])
    return (read_table(run.spark, path, CENSUS_SCHEMA)
            .filter(F.col("run_id") == run.run_id).select(*CENSUS_SCHEMA.fieldNames()))


def monitor(run: Run, counts: dict) -> None:
    n = census(run).count()
    counts |= {"rows_read": n, "rows_written": n, "rows_rejected": 0}


WORK: dict[str, Callable[[Run, dict], None]] = {
    "setup": lambda run, counts: None, "bronze_batch": load_batch, "bronze_streaming": load_events,
    "silver": build_silver, "quality": check_quality, "gold": publish_marts, "serving": build_documents,
    "mlflow": compare_models, "monitoring": monitor,
}


def run_tasks(run: Run, tasks: list[str] | None = None, work: dict[str, Callable[[Run, dict], None]] = WORK) -> DataFrame:
    """Run ``tasks`` (all by default) in order and return this attempt's audit rows.

    Tasks that an earlier attempt finished are not repeated, except monitoring.  A
    task is skipped if one that it needs failed or was skipped.  A failed gate is a
    result; any other error is raised once all tasks have had their turn.
    """
    tasks, error = tasks or list(TASKS), None
    done = set()
    if run.attempt > 1:
        earlier = run.all_attempts().filter((F.col("attempt") < run.attempt) & (F.col("status") == "SUCCESS"))
        done = {r[0] for r in earlier.select("task_name").distinct().collect()}
    for task in tasks:
        if task in done and task != "monitoring":
            continue
        if TASKS[task] & set(tasks) - done:
            run.audit(task, "SKIPPED", now())
            continue
        try:
            with run.task(task) as counts:
                work[task](run, counts)
            done.add(task)
        except quality.QualityGateError:
            pass  # audited with the names of the failed checks
        except Exception as exc:
            error = error or exc
    if error:
        raise error
    return run.audit_rows()
